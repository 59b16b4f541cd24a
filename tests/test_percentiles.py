"""Test percentiles and distribution distances against a sort-based Python reference."""

import math
from bisect import bisect_right
from fractions import Fraction
from random import Random

import pytest

from callgauge import exact_percentiles, percentiles
from callgauge.operators.drift import compute_distribution_drift
from callgauge.operators.percentiles import percentile_labels
from callgauge.operators.zoom import MAX_SORTED_ROWS
from tests.support import assert_near_rank, assert_rows_equal, at, to_tuples

PROBABILITIES = (0, 0.07, 0.29, 0.5, 0.999, 1)


def compute_expected_percentiles(values):
    sorted_values = sorted(values)
    ranks = (
        max(math.ceil(Fraction(str(p)) * len(sorted_values)), 1) for p in PROBABILITIES
    )
    return len(sorted_values), *(sorted_values[rank - 1] for rank in ranks)


def test_labels_are_sorted_and_not_truncated():
    labels = percentile_labels([0.999, 0.29, 0.57, 1, 0, 0.29])
    assert list(labels) == ["p0", "p29", "p57", "p99.9", "p100"]


@pytest.mark.parametrize(
    "arguments",
    [{"probabilities": []}, {"probabilities": [50]}, {"relative_error": -0.1}],
)
def test_invalid_arguments_are_rejected(frame, arguments):
    with pytest.raises(ValueError):
        percentiles(frame("v double", []), "v", **arguments)


@pytest.mark.parametrize("error", [0, 0.001, 0.25])
def test_labels_match_percentiles_for_unsorted_probabilities(frame, error):
    rng = Random(100)
    values = sorted(rng.random() * scale for scale in range(10_000))
    df = frame("v double", [(v,) for v in [*values, None, math.nan]]).repartition(5)
    actual = to_tuples(percentiles(df, "v", [0.75, 0.25, 0.5], error))
    assert [label for label, _, _ in actual] == ["p25", "p50", "p75"]
    for (_, value, sample_count), probability in zip(actual, (0.25, 0.5, 0.75)):
        assert sample_count == len(values)
        assert_near_rank(value, values, probability, error)


@pytest.mark.parametrize("error", [0, 0.25])
def test_percentiles_are_empty_when_all_values_are_null_or_nan(frame, error):
    df = frame("v double", [(None,), (math.nan,)])
    assert to_tuples(percentiles(df, "v", relative_error=error)) == []


@pytest.mark.parametrize("max_sorted_rows", [MAX_SORTED_ROWS, 3])
def test_exact_percentiles_of_clustered_and_extreme_doubles(frame, max_sorted_rows):
    rng = Random(1)
    groups = {
        "crowded": [1000 + rng.random() * 10 ** -rng.randrange(12) for _ in range(300)],
        "constant": [2.5] * 100,
        "extreme": [-math.inf, -1e308, -5e-324, 0.0, 5e-324, 1e308, math.inf, math.inf],
        None: [rng.gauss(0, 3) for _ in range(100)],
        "": [7.0],
    }
    df = frame(
        "g string, v double", [(g, v) for g, values in groups.items() for v in values]
    )
    assert sorted(
        to_tuples(exact_percentiles(df, "v", PROBABILITIES, ["g"], max_sorted_rows)),
        key=repr,
    ) == sorted(
        ((g, *compute_expected_percentiles(values)) for g, values in groups.items()),
        key=repr,
    )


@pytest.mark.parametrize("frequency", [None, "n"])
def test_group_size_hints_do_not_affect_exact_percentiles(frame, frequency):
    rng = Random(5)
    row_counts = {
        "large": 200,
        "small": 9,
        None: 150,
        "": 1,
        "understated": 80,
        "unlisted": 60,
    }
    rows = [
        (group, rng.randrange(-9, 30) / 7, rng.randint(1, 4) if frequency else 1)
        for group, row_count in row_counts.items()
        for _ in range(row_count)
    ]
    invalid_rows = [("small", None, 1), ("large", math.nan, 1), ("empty", None, 1)]
    size_hints = [
        ("large", 200),
        ("small", 9),
        (None, 150),
        ("", 999),
        ("understated", 0),
    ]
    df = frame("g string, v double, n bigint", rows + invalid_rows).repartition(3)
    sizes_df = frame("g string, size bigint", size_hints)
    assert_rows_equal(
        exact_percentiles(
            df, "v", PROBABILITIES, ["g"], 50, frequency, group_sizes=sizes_df
        ),
        [
            (
                group,
                *compute_expected_percentiles(
                    v for g, v, n in rows if g == group for _ in range(n)
                ),
            )
            for group in row_counts
        ],
    )


def test_exact_percentiles_preserve_bigint_precision(frame, no_broadcasts):
    values = [2**63 - 1 - offset for offset in range(100)]
    df = frame("v bigint", [(v,) for v in values])
    result = exact_percentiles(df, "v", PROBABILITIES, max_sorted_rows=3)
    assert to_tuples(result) == [compute_expected_percentiles(values)]


@pytest.mark.parametrize("max_sorted_rows", [MAX_SORTED_ROWS, 3])
def test_ks_distance_is_exact_within_dense_bucket(frame, max_sorted_rows):
    rng = Random(2)
    first = sorted(500 + rng.random() * 1e-7 for _ in range(150))
    second = sorted(500 + rng.random() ** 2 * 1e-7 for _ in range(90))
    values_by_day = {1: first, 2: second, 3: second, 5: first}
    rows = [
        (at("12:00", day), value)
        for day, values in values_by_day.items()
        for value in values
    ]
    ks_distance = max(
        abs(bisect_right(first, x) / 150 - bisect_right(second, x) / 90)
        for x in first + second
    )
    readings_df = frame("event_time timestamp_ntz, value double", rows)
    assert_rows_equal(
        compute_distribution_drift(readings_df, [], max_sorted_rows).drop("event_day"),
        [(90, 150, ks_distance), (90, 90, 0.0)],
    )
