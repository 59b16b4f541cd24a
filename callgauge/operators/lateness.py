"""Use arrival times to determine in batch which readings a streaming watermark would drop.

An arrival's ``horizon`` is the maximum ``event_time`` across all earlier arrivals, as seen by a
stream that processes arrivals sequentially. A reading is late if its window ends at or before
the watermark, which is that horizon minus the watermark delay.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callgauge.functions.columns import explode_rows, sum_or_zero
from callgauge.functions.numbers import percent
from callgauge.functions.times import epoch_micros, minutes
from callgauge.operators.lookup import Lookup
from callgauge.operators.rollup import (
    SERIES_KEYS,
    WATERMARK_MINUTES,
    WINDOW,
    aggregate_windows,
)
from callgauge.operators.running import with_preceding_max
from callgauge.sources.scratch import checkpoint


def find_late_readings(
    readings: DataFrame, window: str = WINDOW, delay_minutes: int = WATERMARK_MINUTES
) -> DataFrame:
    """Return the late readings with their ``window_end`` and the ``watermark`` at arrival."""
    watermark = (F.col("horizon") - minutes(delay_minutes)).alias("watermark")
    watermarks = _compute_arrival_horizons(readings, "event_time").select(
        "arrived_at", watermark
    )
    windowed = readings.withColumn("window_end", F.window("event_time", window).end)
    with_watermark = Lookup(watermarks, ["arrived_at"]).attach_to(windowed)
    return with_watermark.filter(F.col("window_end") <= F.col("watermark"))


def compute_loss_by_delay(
    readings: DataFrame,
    delays_minutes: Sequence[int],
    by: Sequence[str],
    window: str = WINDOW,
) -> DataFrame:
    """Return ``row_count``, ``late_rows`` and ``loss_pct`` per group and watermark delay."""
    delay_stats = explode_rows(
        {
            "delay_minutes": F.lit(delay),
            "row_count": F.sum("total"),
            "late_rows": sum_or_zero(F.when(_is_late(delay), F.col("total"))),
        }
        for delay in delays_minutes
    )
    losses = _aggregate_by_arrival(readings, by, window).groupBy(*by).agg(delay_stats)
    return losses.withColumn("loss_pct", percent("late_rows", "row_count"))


def compute_late_corrections(
    readings: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    window: str = WINDOW,
    delay_minutes: int = WATERMARK_MINUTES,
) -> DataFrame:
    """Return the windows that have ``late_rows``, with their corrected ``total`` and ``mean``.

    ``emitted_mean`` is the mean of the on-time values, or null if there were none.
    """
    is_late = _is_late(delay_minutes)
    on_time_sums = (
        F.sum(F.when(~is_late, F.col(name))) for name in ("value_sum", "valued")
    )
    return (
        _aggregate_by_arrival(
            readings, keys, window, value_sum=F.sum("value"), valued=F.count("value")
        )
        .groupBy(*keys, "window_start")
        .agg(
            F.sum(F.when(is_late, F.col("total"))).alias("late_rows"),
            F.sum("total").alias("total"),
            F.try_divide(F.sum("value_sum"), F.sum("valued")).alias("mean"),
            F.try_divide(*on_time_sums).alias("emitted_mean"),
        )
        .filter(F.col("late_rows") > 0)
    )


def _compute_arrival_horizons(df: DataFrame, time_col: str) -> DataFrame:
    """Return the ``horizon`` per ``arrived_at``; null if no earlier arrival has an event time."""
    arrivals = df.groupBy("arrived_at").agg(F.max(time_col).alias("newest"))
    order = epoch_micros(F.col("arrived_at"))
    return with_preceding_max(arrivals, [], order, F.col("newest"), "horizon").drop(
        "newest"
    )


def _aggregate_by_arrival(
    readings: DataFrame, by: Sequence[str], window: str, **extra_aggs: Column
) -> DataFrame:
    """Aggregate readings by group, window and arrival, and add each arrival's ``horizon``.

    The readings in each aggregate are all late or all on time, so the input is scanned only once.
    """
    aggregates = {"total": F.count("*"), "newest": F.max("event_time"), **extra_aggs}
    partials = checkpoint(
        aggregate_windows(readings, aggregates, [*by, "arrived_at"], window)
    )
    return Lookup(
        _compute_arrival_horizons(partials, "newest"), ["arrived_at"]
    ).attach_to(partials)


def _is_late(delay_minutes: int) -> Column:
    is_closed = F.col("window_end") <= F.col("horizon") - minutes(delay_minutes)
    return F.coalesce(is_closed, F.lit(False))
