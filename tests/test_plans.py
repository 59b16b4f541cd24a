"""Check physical plans for column pruning, predicate pushdown, and scan and shuffle counts."""

import re

import pytest

from callgauge.plans import get_all_jobs
from callgauge.session import session_settings
from tests.support import get_data_dir, physical_plan

JOBS = get_all_jobs()


@pytest.fixture
def plan_of(spark):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield lambda name: physical_plan(JOBS[name](spark, get_data_dir("sf0.001")))


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("flatten_call_scores_deep", 0),
        ("expand_tags_given", 0),
        ("stream_event_time_lag", 0),
        ("missing_column_values", 1),
        ("approx_distinct_column_values", 1),
        ("call_measure_correlations", 1),
        ("task_metric_distributions", 1),
        ("task_end_details", 0),
        ("call_scores_profile", 2),
        ("rollup_hour_day_tiers", 2),
        ("rollup_window_changes", 2),
        ("metric_next_hour_forecast", 2),
    ],
)
def test_plan_has_single_scan_and_expected_shuffle_count(plan_of, name, shuffles):
    plan = plan_of(name)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, shuffles)


@pytest.mark.parametrize(
    "name, fields",
    [
        ("library_stock_by_author", "author:struct<uuid:string>"),
        ("score_quartiles", "score:double"),
        ("sip_code_counts_by_carrier", "carrier:string,sip_codes:array<int>"),
        (
            "rollup_silent_gaps",
            "event_time:timestamp_ntz,metric:string,country_code:string",
        ),
    ],
)
def test_unused_columns_are_pruned(plan_of, name, fields):
    assert re.findall(r"ReadSchema: struct<(.*)>", plan_of(name)) == [fields]


@pytest.mark.parametrize(
    "name, condition",
    [
        ("task_failure_signatures", "EqualTo(failed,true)"),
        ("rollup_anomalies", "LessThan(value,Infinity)"),
        ("stream_trigger_overruns", "IsNotNull(duration_ms.total)"),
    ],
)
def test_filters_are_pushed_down(plan_of, name, condition):
    assert condition in plan_of(name).partition("PushedFilters")[2]
