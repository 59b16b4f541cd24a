"""Event-time rollups of metric readings, for both batch and streaming DataFrames."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callgauge.functions.columns import explode_rows, alias_columns
from callgauge.functions.times import from_instant
from callgauge.operators.event_clock import (
    shifted_window,
    has_ntz_event_time,
    shift_and_watermark,
    unshift_time,
)

# Rollup defaults: grouping keys, window duration and watermark delay.
SERIES_KEYS = ("metric", "country_code")
WINDOW_MINUTES = 10
WATERMARK_MINUTES = 30
WINDOW = f"{WINDOW_MINUTES} minutes"
WATERMARK = f"{WATERMARK_MINUTES} minutes"


def aggregate_windows(
    readings: DataFrame,
    aggregates: Mapping[str, Column],
    keys: Sequence[str] = SERIES_KEYS,
    window: str = WINDOW,
    slide: str | None = None,
    watermark: str = WATERMARK,
) -> DataFrame:
    """Compute ``aggregates`` per key and epoch-aligned ``event_time`` window.

    ``window_start`` is inclusive and ``window_end`` exclusive; both are UTC. Readings with a null
    event time are skipped. On a stream, a window closes once the maximum event time is
    ``watermark`` past its end. Partial aggregation runs before the shuffle, so hot keys do not
    skew it.
    """
    if readings.isStreaming:
        grouped = shift_and_watermark(readings, watermark).groupBy(
            *keys, shifted_window(window, slide)
        )
        start = unshift_time(F.col("window.start"))
        end = unshift_time(F.col("window.end"))
    else:
        # Only watermarking needs the window struct. Grouping by flat columns is a third faster.
        window_col = F.window("event_time", window, slide)
        grouped = readings.groupBy(
            *keys, window_col.start.alias("_start"), window_col.end.alias("_end")
        )
        start, end = F.col("_start"), F.col("_end")
        if not has_ntz_event_time(readings):
            start = from_instant(start)
            end = from_instant(end)
    bounds = alias_columns({"window_start": start, "window_end": end})
    return grouped.agg(*alias_columns(aggregates)).select(*keys, *bounds, *aggregates)


def metric_rollup(
    readings: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    window: str = WINDOW,
    slide: str | None = None,
    watermark: str = WATERMARK,
) -> DataFrame:
    """Return ``min``, ``mean`` and ``max`` of non-null values and the ``total`` rows per window."""
    aggregates = {
        "min": F.min("value"),
        "mean": F.avg("value"),
        "max": F.max("value"),
        "total": F.count("*"),
    }
    return aggregate_windows(readings, aggregates, keys, window, slide, watermark)


def compute_partial_rollup(
    readings: DataFrame, keys: Sequence[str] = SERIES_KEYS, window: str = WINDOW
) -> DataFrame:
    """Compute a mergeable rollup that stores a sum and a count instead of the mean."""
    aggregates = {
        "min": F.min("value"),
        "max": F.max("value"),
        "value_sum": F.sum("value"),
        "valued": F.count("value"),
        "total": F.count("*"),
    }
    return aggregate_windows(readings, aggregates, keys, window)


def partial_merge_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge partial rollup rows."""
    sums = (F.sum(name).alias(name) for name in ("value_sum", "valued", "total"))
    return [F.min("min").alias("min"), F.max("max").alias("max"), *sums]


def partial_mean() -> Column:
    """Compute the mean from a partial rollup row's sum and count."""
    return F.try_divide("value_sum", "valued")


def roll_up_hourly_and_daily(
    partials: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Merge partial rollups into hourly and daily rows for each key.

    ``mean`` weights every reading equally; ``mean_of_means`` weights every window equally.
    """
    day_start = F.to_date("window_start").cast("timestamp_ntz")
    hour_start = F.timestamp_add("HOUR", F.hour("window_start"), day_start)
    periods = explode_rows(
        {"tier": F.lit(tier), "period_start": start}
        for tier, start in (("hour", hour_start), ("day", day_start))
    )
    group_cols = ["tier", *keys, "period_start"]
    return (
        partials.select("*", periods)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("windows"),
            F.avg(partial_mean()).alias("mean_of_means"),
            *partial_merge_aggregates(),
        )
        .select(
            *group_cols,
            "windows",
            "total",
            "min",
            partial_mean().alias("mean"),
            "max",
            "mean_of_means",
        )
    )
