"""Tests that jobs match their reference SQL and handle empty input tables."""

import re

import pytest

from callgauge.plans import get_all_jobs, get_reference_sql
from tests.support import assert_matches_sql, physical_plan, to_tuples

JOBS = get_all_jobs()
UNSCALABLE_OPERATORS = "CartesianProduct|NestedLoopJoin|EvalPython|CollectLimit"

# Jobs that return one row per column, or per pair of columns, even on empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "approx_distinct_column_values": 7,
    "call_measure_correlations": 15,
    "call_numeric_summary": 8,
    "call_scores_profile": 25,
    "distinct_column_values": 6,
    "missing_column_values": 6,
}


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if get_reference_sql(job)]
)
def test_job_matches_reference_sql(spark, data_dir, name):
    result_df = JOBS[name](spark, data_dir)
    assert_matches_sql(result_df, data_dir, get_reference_sql(JOBS[name]))
    assert not re.findall(UNSCALABLE_OPERATORS, physical_plan(result_df))


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_empty_tables(spark, empty_dir, name):
    rows = to_tuples(JOBS[name](spark, empty_dir))
    assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
    assert all(
        isinstance(value, str) or value in (0, None) for row in rows for value in row
    )
