"""Boundary-value tests for column expressions."""

import math
from datetime import date, datetime, timedelta
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from callgauge.functions import numbers, text, times
from callgauge.functions.columns import column, list_total
from tests.support import to_tuples

EPOCH = datetime(1970, 1, 1)
few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)


@pytest.fixture(scope="module")
def evaluate(frame):
    def evaluate(column_fn, data_type, inputs):
        df = frame(f"x {data_type}", [(x,) for x in inputs])
        return [result for (result,) in to_tuples(df.select(column_fn(F.col("x"))))]

    return evaluate


def test_nearest_long_rounds_half_to_even(evaluate):
    assert evaluate(numbers.nearest_long, "double", [2.5, 3.5, -1.5, 2.51, 7.0]) == [
        2,
        4,
        -2,
        3,
        7,
    ]


def test_nearest_long_never_overflows(evaluate):
    inputs = [None, math.nan, math.inf, -math.inf, 1e300, -1e300, 2.0**63]
    expected = [0, 0, 0, 0, numbers.LONG_MAX, numbers.LONG_MIN, numbers.LONG_MAX]
    assert evaluate(numbers.nearest_long, "double", inputs) == expected


def test_is_finite(evaluate):
    inputs = [0.0, -1e308, math.nan, math.inf, -math.inf, None]
    assert evaluate(numbers.is_finite, "double", inputs) == [
        True,
        True,
        False,
        False,
        False,
        None,
    ]


@few_examples
@given(
    st.lists(st.floats(allow_nan=False), min_size=40), st.sampled_from([2**8, 2**42])
)
def test_log_bucket_is_monotonic(evaluate, values, resolution):
    buckets = evaluate(
        lambda x: numbers.log_bucket(x, resolution), "double", sorted(values)
    )
    assert all(lower <= higher for lower, higher in pairwise(buckets))


def test_from_epoch_millis_returns_utc_timestamps(evaluate):
    expected = {
        1_546_300_800_123: datetime(2019, 1, 1, microsecond=123_000),
        0: EPOCH,
        -1: datetime(1969, 12, 31, 23, 59, 59, 999_000),
        times.FIRST_MS: datetime.min,
        times.LAST_MS: datetime.max.replace(microsecond=999_000),
        times.FIRST_MS - 1: None,
        times.LAST_MS + 1: None,
        numbers.LONG_MIN: None,
        None: None,
    }
    assert evaluate(times.from_epoch_millis, "bigint", expected) == list(
        expected.values()
    )


def test_negative_epoch_millis_round_down(evaluate):
    assert evaluate(times.date_of_millis, "bigint", [-1, 0]) == [
        date(1969, 12, 31),
        EPOCH.date(),
    ]
    assert evaluate(times.hour_of_millis, "bigint", [-1, 0]) == [23, 0]
    assert evaluate(lambda x: times.floor_millis(x, 10), "bigint", [-1, 0, 19]) == [
        -10,
        0,
        10,
    ]


@few_examples
@given(st.lists(st.datetimes(), min_size=20))
def test_timestamps_round_trip_through_instants(evaluate, timestamps):
    # This timestamp falls in the session time zone's daylight saving gap.
    timestamps = [datetime(2019, 3, 10, 2, 30), *timestamps]
    micros = evaluate(
        lambda x: F.unix_micros(times.to_instant(x)), "timestamp_ntz", timestamps
    )
    assert micros == [(ts - EPOCH) // timedelta(microseconds=1) for ts in timestamps]
    round_tripped = evaluate(
        lambda x: times.from_instant(times.to_instant(x)), "timestamp_ntz", timestamps
    )
    assert round_tripped == timestamps


def test_parse_iso_millis_requires_exact_format(evaluate):
    invalid_inputs = [
        "1970-01-01T00:00:01Z",
        "1970-02-30T00:00:00.000Z",
        " 1970-01-01T00:00:01.000Z",
        "",
    ]
    parsed = evaluate(
        times.parse_iso_millis, "string", ["1970-01-01T00:00:01.500Z", *invalid_inputs]
    )
    assert parsed == [1500, None, None, None, None]


def test_error_signature_masks_digits_in_first_line(evaluate):
    signatures = evaluate(
        text.error_signature, "string", ["lost 12 of 345\n\tat 6", "", None]
    )
    assert signatures == ["lost # of #", "", None]


def test_folder_labels_are_short_path_safe_and_unique_ignoring_case(evaluate):
    keys = [
        "jitter_ms",
        "Jitter_MS",
        "jitter_ms ",
        "rtp/reordered",
        "",
        None,
        "..",
        "m" * 300,
    ]
    labels = evaluate(text.folder_label, "string", keys)
    assert labels[0] == "jitter_ms"
    assert len({label.lower() for label in labels}) == len(keys)
    assert all(0 < len(label) <= 64 and "/" not in label for label in labels)


def test_list_total_skips_nulls(evaluate):
    assert evaluate(list_total, "array<bigint>", [[1, None, 2], [], None]) == [3, 0, 0]


def test_column_escapes_dots_and_backticks(frame):
    df = frame("`a.b` int, `c``d` int", [(1, 2)])
    assert to_tuples(df.select(column("c`d"), column("a.b"))) == [(2, 1)]
