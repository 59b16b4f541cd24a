"""Time series analysis of rollup windows: changes, gaps, anomalies, level shifts and smoothing.

Each analysis takes one row per series and window, so the rows a task sorts are bounded by the time
range rather than the number of readings: 52,560 per series per year for ten-minute windows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from callgauge.functions.numbers import is_finite
from callgauge.functions.times import epoch_seconds
from callgauge.operators.rollup import SERIES_KEYS, WINDOW, aggregate_windows

_HOURS_PER_DAY = 24
_SECONDS_PER_DAY = 86_400
# Smaller divisors would amplify floating-point error into huge ratios and z-scores.
_MEAN_EPSILON = 1e-9
_STDDEV_EPSILON = 1e-6
# Spark's maximum lag offset, in rows: about 40,000 years of ten-minute windows.
_MAX_LAG = 2**31 - 1


def _time_ordered_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("window_start")


def compute_window_means(
    readings: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    window_duration: str = WINDOW,
) -> DataFrame:
    """Compute the ``mean`` of the finite values per series and ``window_start``."""
    finite_readings = readings.filter(is_finite("value"))
    return aggregate_windows(
        finite_readings, {"mean": F.avg("value")}, keys, window_duration
    ).drop("window_end")


def with_window_changes(
    means: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Add the previous window's start and mean, the ratio to it, and the mean 24 hours earlier."""
    series_window = Window.partitionBy(*keys).orderBy("_second")
    previous_mean = F.lag("mean").over(series_window)
    change_cols = {
        "previous_start": F.lag("window_start").over(series_window),
        "previous_mean": previous_mean,
        "ratio": F.when(
            F.abs(previous_mean) > _MEAN_EPSILON, F.col("mean") / previous_mean
        ),
        "day_before_mean": F.max("mean").over(
            series_window.rangeBetween(-_SECONDS_PER_DAY, -_SECONDS_PER_DAY)
        ),
    }
    with_seconds = means.withColumn("_second", epoch_seconds(F.col("window_start")))
    return with_seconds.withColumns(change_cols).drop("_second")


def find_gaps(
    rollups: DataFrame, keys: Sequence[str] = SERIES_KEYS, min_minutes: int = 60
) -> DataFrame:
    """Find gaps of at least ``min_minutes`` between consecutive windows of a series."""
    start = F.col("window_start")
    end = F.col("window_end")
    gap_seconds = (start - F.col("gap_start")).cast("bigint")
    return (
        rollups.withColumn("gap_start", F.lag(end).over(_time_ordered_window(keys)))
        .filter(gap_seconds >= min_minutes * 60)
        .select(
            *keys,
            "gap_start",
            start.alias("gap_end"),
            F.floor(gap_seconds / (end - start).cast("bigint")).alias("empty_windows"),
        )
    )


def detect_anomalies(
    means: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    lookback: int = 36,
    min_periods: int = 6,
    threshold: float = 3.0,
) -> DataFrame:
    """Return the windows whose z-score (``z``) exceeds ``threshold`` in absolute value.

    The baseline is the previous ``lookback`` windows, of which at least ``min_periods`` must exist.
    """
    baseline_window = _time_ordered_window(keys).rowsBetween(-lookback, -1)
    baseline_cols = {
        "baseline_windows": F.count("mean").over(baseline_window),
        "baseline_mean": F.avg("mean").over(baseline_window),
        "baseline_stddev": F.stddev_samp("mean").over(baseline_window),
    }
    return (
        means.withColumns(baseline_cols)
        .withColumn(
            "z", F.try_divide(F.col("mean") - F.col("baseline_mean"), "baseline_stddev")
        )
        .filter(F.col("baseline_windows") >= min_periods)
        .filter((F.col("baseline_stddev") > _STDDEV_EPSILON) & (F.abs("z") > threshold))
    )


def detect_level_shifts(hourly_means: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the hour with the largest ``shift`` from ``mean_before`` to ``mean_after`` per series.

    Each mean requires a full day with no missing hours. This cancels out daily seasonality and
    dampens short incidents relative to sustained changes.
    """
    series_window = Window.partitionBy(*keys).orderBy("_second")
    day_before = series_window.rangeBetween(-_SECONDS_PER_DAY, -1)
    day_after = series_window.rangeBetween(0, _SECONDS_PER_DAY - 1)
    mean_cols = {
        name: F.when(
            F.count("*").over(frame) == _HOURS_PER_DAY, F.avg("mean").over(frame)
        )
        for name, frame in (("mean_before", day_before), ("mean_after", day_after))
    }
    change_point = F.struct(
        F.col("window_start").alias("hour_start"), *mean_cols, "shift"
    )
    return (
        hourly_means.withColumn("_second", epoch_seconds(F.col("window_start")))
        .withColumns(mean_cols)
        .withColumn("shift", F.col("mean_after") - F.col("mean_before"))
        .filter(F.col("shift").isNotNull())
        .groupBy(*keys)
        .agg(
            F.min_by(change_point, F.struct(-F.abs("shift"), "window_start")).alias(
                "largest"
            )
        )
        .select(*keys, "largest.*")
    )


def with_smoothed_level(
    means: DataFrame, keys: Sequence[str] = SERIES_KEYS, alpha: float = 0.3
) -> DataFrame:
    """Add the exponentially smoothed ``level``, and the previous window's level as ``expected``.

    A series starts at its first mean; after that ``level = alpha * mean + (1 - alpha) * expected``.
    Each level is thus a weighted sum of all means so far, computed by recursive doubling: a sum over
    the last ``offset`` windows, plus the decayed sum from ``offset`` windows earlier, covers twice
    as many. This repeats until the weight of older windows underflows to zero.
    """
    if not 0 < alpha <= 1:
        raise ValueError("alpha must be above 0 and at most 1")
    series_window = _time_ordered_window(keys)
    mean = F.col("mean")
    level = F.col("level")
    is_first = F.row_number().over(series_window) == 1
    smoothed = means.withColumn("level", F.when(is_first, mean).otherwise(alpha * mean))
    offset, decay = 1, 1 - alpha
    while decay > 0 and offset <= _MAX_LAG:
        smoothed = smoothed.withColumn(
            "level", level + decay * F.lag(level, offset, 0.0).over(series_window)
        )
        offset, decay = 2 * offset, decay * decay
    return smoothed.select(
        *means.columns, F.lag(level).over(series_window).alias("expected"), level
    )
