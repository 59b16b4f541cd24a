"""Test batch rollups, time series operators and late data detection."""

import math
from datetime import UTC, datetime, timedelta
from itertools import accumulate
from random import Random

import pytest

from callgauge import metric_rollup
from callgauge.operators import lateness, outliers, series
from callgauge.sources.metric_files import arrival_day
from callgauge.streaming.replay import replay_daily
from callgauge.streaming.rollups import rollup_stream
from tests.support import assert_rows_equal, at, to_tuples

MEANS_SCHEMA = "metric string, window_start timestamp_ntz, mean double"


def make_hourly_rows(means):
    return [
        ("m", at("00:00") + timedelta(hours=hour), mean)
        for hour, mean in enumerate(means)
    ]


def test_rollups_count_nulls_and_keep_pre_epoch_windows(frame):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59)
    rows = [(at("12:00"), 1.0), (at("12:09:59.999999"), math.nan), (at("12:10"), None)]
    rows += [(None, 5.0), (before_epoch, 2.0)]
    rollups_df = metric_rollup(
        frame("event_time timestamp_ntz, value double", rows), keys=[]
    )
    assert_rows_equal(
        rollups_df.drop("window_start"),
        [
            (at("12:10"), 1.0, math.nan, math.nan, 2),
            (at("12:20"), None, None, None, 1),
            (datetime(1970, 1, 1), 2.0, 2.0, 2.0, 1),
        ],
    )


def test_timezone_aware_timestamps_use_sliding_utc_windows(frame):
    df = frame(
        "event_time timestamp, value double", [(at("12:05").replace(tzinfo=UTC), 1.0)]
    )
    rollups_df = metric_rollup(df, keys=[], window="2 hours", slide="1 hour")
    assert_rows_equal(
        rollups_df.select("window_start", "window_end"),
        [(at("11:00"), at("13:00")), (at("12:00"), at("14:00"))],
    )


@pytest.mark.parametrize("alpha", [0.001, 0.3, 1])
def test_exponential_smoothing_uses_full_history(frame, alpha):
    rng = Random(5)
    means = [1e200, *(rng.random() for _ in range(5000))]
    levels = list(
        accumulate(means, lambda level, mean: alpha * mean + (1 - alpha) * level)
    )
    smoothed = sorted(
        to_tuples(
            series.with_smoothed_level(
                frame(MEANS_SCHEMA, make_hourly_rows(means)), ["metric"], alpha
            )
        )
    )
    *_, forecasts, actual_levels = zip(*smoothed)
    assert actual_levels == pytest.approx(levels, rel=1e-9)
    assert forecasts == (None, *actual_levels[:-1])


def test_detects_level_shift_despite_daily_seasonality_and_spike(frame):
    means = [
        hour % 24 + 2.0 * (hour >= 90) + 40.0 * (hour == 30) for hour in range(24 * 6)
    ]
    shifts_df = series.detect_level_shifts(
        frame(MEANS_SCHEMA, make_hourly_rows(means)), ["metric"]
    )
    assert_rows_equal(shifts_df, [("m", at("18:00", day=4), 11.5, 13.5, 2.0)])


def test_sigma_clipping_stops_after_five_iterations(frame):
    values = [0.0] * 50 + [1000.0**power for power in range(7)]
    df = frame(
        "metric string, value double", [("m", v) for v in values] + [(None, 4.0)]
    )
    baseline_df = outliers.compute_sigma_clipped_baseline(df, ["metric"]).drop("stddev")
    assert_rows_equal(baseline_df, [("m", 57, 52, 5, 1001 / 52), (None, 1, 1, 0, 4.0)])


def test_late_readings_match_rows_dropped_by_stream(frame, tmp_path):
    times_by_day = {
        1: ["12:01", "13:00"],
        2: ["12:29", "12:30", "14:05"],
        3: ["13:29", "13:31"],
    }
    rows = [
        (at(time), "m", "MX", 1.0, at("23:00", day))
        for day, times in (times_by_day | {4: ["20:00"]}).items()
        for time in times
    ]
    readings_df = frame(
        "event_time timestamp_ntz, metric string, country_code string, value double, "
        "arrived_at timestamp_ntz",
        rows,
    )
    late_df = lateness.find_late_readings(readings_df).select(*readings_df.columns)
    assert sorted(time for time, *_ in to_tuples(late_df)) == [at("12:29"), at("13:29")]
    emitted = replay_daily(
        readings_df, arrival_day(), rollup_stream, str(tmp_path), "late"
    )
    expected_df = metric_rollup(readings_df.exceptAll(late_df)).filter(
        "hour(window_start) < 20"
    )
    assert_rows_equal(emitted, to_tuples(expected_df))
