"""Test column profiling and descriptive statistics on arbitrary tables."""

import math
from datetime import date

import pytest

from callgauge import (
    approx_distinct_values,
    column_profile,
    distinct_values,
    missing_values,
)
from callgauge.operators import statistics
from callgauge.operators.drift import compute_missing_share_drift
from callgauge.operators.profile import get_top_values
from tests.support import assert_rows_equal, to_tuples

MIXED_SCHEMA = "text string, x double, pair struct<a int, b int>, list array<int>, map map<string,int>"
MIXED_ROWS = [
    ("a", math.nan, (1, None), [1, 2], [("k", 1), ("l", 2)]),
    ("A", math.nan, (1, None), [2, 1], [("l", 2), ("k", 1)]),
    ("", 0.0, (None, None), [], []),
    (" ", -0.0, (None, 1), [None], None),
    (None, None, None, None, None),
]
EXPECTED_DISTINCT_COUNTS = {"text": 4, "x": 2, "pair": 3, "list": 4, "map": 2}
EXPECTED_NULL_COUNTS = {"text": 2, "x": 1, "pair": 1, "list": 1, "map": 2}


@pytest.fixture
def mixed(frame):
    return frame(MIXED_SCHEMA, MIXED_ROWS)


def test_distinct_counts_compare_entire_nested_values(mixed):
    assert dict(to_tuples(distinct_values(mixed))) == EXPECTED_DISTINCT_COUNTS


def test_approx_distinct_counts_match_exact_semantics(mixed):
    assert (
        dict(to_tuples(approx_distinct_values(mixed).drop("non_null")))
        == EXPECTED_DISTINCT_COUNTS
    )


def test_only_nulls_and_empty_strings_are_missing(mixed):
    assert (
        dict(to_tuples(missing_values(mixed).drop("row_count"))) == EXPECTED_NULL_COUNTS
    )


def test_nan_can_be_counted_as_missing(mixed):
    counts_df = missing_values(mixed, nan_is_missing=True).drop("row_count")
    assert dict(to_tuples(counts_df)) == EXPECTED_NULL_COUNTS | {"x": 3}


def test_profile_combines_distinct_and_missing_counts(mixed):
    expected = [
        (
            name,
            len(MIXED_ROWS),
            EXPECTED_DISTINCT_COUNTS[name],
            EXPECTED_NULL_COUNTS[name],
        )
        for name in mixed.columns
    ]
    assert_rows_equal(column_profile(mixed), expected)


def test_profile_handles_input_names_matching_output_columns(frame):
    df = frame("name string, count int, `a.b` int, index int", [("x", 1, None, 4)] * 2)
    expected = [
        ("name", 2, 1, 0),
        ("count", 2, 1, 0),
        ("a.b", 2, 0, 2),
        ("index", 2, 1, 0),
    ]
    assert_rows_equal(column_profile(df), expected)


def test_top_values_break_ties_lexicographically(frame):
    df = frame("n int", [(9,), (10,), (2,), (2,), (None,)])
    assert_rows_equal(
        get_top_values(df, places=2), [("n", 1, "2", 2, 0.5), ("n", 2, "10", 1, 0.25)]
    )


def test_change_equal_to_tolerance_is_not_flagged_as_drift(frame):
    null_counts_by_day = {1: 7, 2: 8, 3: 6, 5: 0}
    rows = [
        (date(2019, 1, day), None if index < null_count else index)
        for day, null_count in null_counts_by_day.items()
        for index in range(10)
    ]
    drift_df = compute_missing_share_drift(frame("day date, n int", rows), "day")
    assert_rows_equal(
        drift_df.select("missing_share", "previous_share", "drifted"),
        [(0.7, None, False), (0.8, 0.7, False), (0.6, 0.8, True), (0.0, None, False)],
    )


def test_correlation_is_null_for_constant_column(frame):
    rows = [(0.1, float(n), -2.0 * n) for n in range(7)] + [(0.1, math.inf, 1.0)]
    assert_rows_equal(
        statistics.compute_correlations(frame("a double, b double, c double", rows)),
        [("a", "b", 7, None), ("a", "c", 8, None), ("b", "c", 7, -1.0)],
    )


def test_mean_without_element_is_null_when_all_rows_contain_it(frame):
    df = frame(
        "tags array<string>, score double", [(["a", "a", "b"], 1.0), (["a", None], 4.0)]
    )
    assert_rows_equal(
        statistics.compute_element_impact(df, "tags", "score"),
        [("a", 2, 0, 2.5, None), ("b", 1, 1, 1.0, 4.0)],
    )
