"""Tests that results stay complete under repeated shuffle output loss (simulated executor loss)."""

import pytest

from callgauge.plans import get_all_jobs, get_reference_sql
from tests.support import assert_matches_sql, assert_rows_equal, run_duckdb, to_tuples

JOBS = get_all_jobs()

pytestmark = pytest.mark.usefixtures("vanishing_shuffles")


@pytest.mark.parametrize(
    "name", ["metric_rollup_replay", "call_scores_upsert", "metric_outlier_rows"]
)
def test_task_retries_do_not_change_results(spark, awkward_dir, name):
    assert_matches_sql(
        JOBS[name](spark, awkward_dir), awkward_dir, get_reference_sql(JOBS[name])
    )


def test_task_retries_do_not_inflate_reported_progress(spark, awkward_dir):
    report_df = JOBS["metric_stream_progress"](spark, awkward_dir)
    expected_counts = run_duckdb(
        awkward_dir, "SELECT arrived_at::DATE, count(*) FROM call_metrics GROUP BY 1"
    )
    assert_rows_equal(
        report_df.select("delivery_day", "input_rows"), to_tuples(expected_counts)
    )
