"""Streaming query health metrics, computed from batch reports in the ``stream_progress`` feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callgauge.functions.columns import explode_rows, list_total, sum_or_zero
from callgauge.functions.numbers import nearest_long, percent
from callgauge.functions.times import from_epoch_millis, parse_iso_millis
from callgauge.operators.lookup import Lookup, join_one_to_one
from callgauge.operators.percentiles import exact_percentiles

STREAM_KEY = ("app_name", "stream_name")
BATCH_KEY = ("query_id", "run_id", "batch_id")
TRIGGER_MS = 300_000


def input_rows() -> Column:
    """Return a batch's input row count, summed across all sources."""
    return list_total("sources.input_rows")


def reported_millis(field: str) -> Column:
    """Return a batch's ``event_time`` statistic in epoch milliseconds, or null if it is missing."""
    millis = parse_iso_millis(F.col("event_time")[field])
    # Spark reports an uninitialized watermark as the Unix epoch.
    return F.nullif(millis, F.lit(0)) if field == "watermark" else millis


def rates() -> dict[str, Column]:
    """Return a batch's input and processing rates, rounded to whole rows per second."""
    return {
        kind: nearest_long(F.col(f"{kind}_rate")) for kind in ("input", "processed")
    }


def rate_distributions(
    progress: DataFrame, by: Sequence[str] = STREAM_KEY
) -> DataFrame:
    """Compute exact distributions of input and processing rates, in whole rows per second."""
    group_keys = [*by, "rate_kind"]
    stacked = explode_rows(
        {"rate_kind": F.lit(kind), "rate": rate} for kind, rate in rates().items()
    )
    samples = progress.select(*by, stacked)
    summary = samples.groupBy(*group_keys).agg(
        F.count("*").alias("samples"),
        F.count_if(F.col("rate") == 0).alias("zero_samples"),
        F.min("rate").alias("min"),
        F.avg("rate").alias("mean"),
        F.max("rate").alias("max"),
    )
    percentiles = exact_percentiles(samples, "rate", (0.5, 0.95), group_keys).drop(
        "samples"
    )
    return join_one_to_one(summary, percentiles, group_keys)


def source_offsets(progress: DataFrame) -> DataFrame:
    """Return deduplicated offsets and row counts per batch and source.

    ``continues`` is true if the start offset matches the end offset of an earlier batch in any run
    of the query. False indicates a missing report or missing data; null means no start offset.
    """
    offsets = (
        progress.select(
            *BATCH_KEY, F.posexplode("sources").alias("source_index", "source")
        )
        .filter(F.col("source").isNotNull())
        .select(*BATCH_KEY, "source_index", "source.*")
    )
    join_keys = ["query_id", "source_index", "start_offset"]
    end_offsets = offsets.groupBy(
        "query_id", "source_index", F.col("end_offset").alias("start_offset")
    ).agg(F.min("batch_id").alias("reached_by"))
    is_contiguous = F.coalesce(F.col("reached_by") < F.col("batch_id"), F.lit(False))
    return (
        Lookup(end_offsets, join_keys)
        .attach_to(offsets, "left")
        .withColumn(
            "continues", F.when(F.col("start_offset").isNotNull(), is_contiguous)
        )
        .drop("reached_by")
        .distinct()
    )


def event_time_lag(progress: DataFrame) -> DataFrame:
    """Return each batch's event timestamps and its data and watermark lag at trigger time."""
    trigger_ms = F.col("trigger_ms")
    return progress.filter(F.col("event_time").isNotNull()).select(
        *BATCH_KEY,
        trigger_ms,
        from_epoch_millis(reported_millis("min")).alias("event_min"),
        from_epoch_millis(reported_millis("avg")).alias("event_avg"),
        from_epoch_millis(reported_millis("max")).alias("event_max"),
        from_epoch_millis(reported_millis("watermark")).alias("watermark"),
        (trigger_ms - reported_millis("max")).alias("data_lag_ms"),
        (trigger_ms - reported_millis("watermark")).alias("watermark_lag_ms"),
    )


def late_data_rates(progress: DataFrame, by: Sequence[str] = STREAM_KEY) -> DataFrame:
    """Compute the percentage of each stream's input dropped as late; replayed batches count once.

    Spark counts dropped rows after partial aggregation per window, so for aggregations this is a
    lower bound. Use ``callgauge.operators.lateness`` to identify the exact rows.
    """
    batches = progress.groupBy(*by, "query_id", "batch_id").agg(
        F.max(input_rows()).alias("taken"),
        F.max(list_total("state_operators.rows_dropped")).alias("dropped"),
    )
    return (
        batches.groupBy(*by)
        .agg(
            F.count("*").alias("batches"),
            F.count_if(F.col("dropped") > 0).alias("lossy_batches"),
            F.sum("taken").alias("input_rows"),
            F.sum("dropped").alias("dropped_rows"),
        )
        .withColumn("loss_pct", percent("dropped_rows", "input_rows"))
    )


def state_growth(progress: DataFrame) -> DataFrame:
    """Return the first, last and peak state size of each stateful query, across restarts."""
    batches = (
        progress.filter(F.array_max("state_operators.rows_total").isNotNull())
        .groupBy("query_id", "batch_id")
        .agg(
            F.max(list_total("state_operators.rows_total")).alias("size"),
            F.max(list_total("state_operators.rows_updated")).alias("updates"),
        )
    )
    growth = F.try_divide(
        F.col("last_rows") - F.col("first_rows"), F.col("batches") - 1
    )
    return (
        batches.groupBy("query_id")
        .agg(
            F.count("*").alias("batches"),
            F.min_by("size", "batch_id").alias("first_rows"),
            F.max_by("size", "batch_id").alias("last_rows"),
            F.max("size").alias("peak_rows"),
            F.sum("updates").alias("updated_rows"),
        )
        .withColumn("growth_per_batch", growth)
    )


def trigger_overruns(
    progress: DataFrame, by: Sequence[str] = STREAM_KEY, trigger_ms: int = TRIGGER_MS
) -> DataFrame:
    """Summarize each stream's batch duration by phase and count trigger interval overruns."""
    duration = F.col("duration_ms")
    overrun_ms = F.when(duration.total > trigger_ms, duration.total - trigger_ms)
    phases = ("add_batch", "planning", "wal_commit")
    return (
        progress.filter(duration.total.isNotNull())
        .groupBy(*by)
        .agg(
            F.count("*").alias("batches"),
            F.count(overrun_ms).alias("overruns"),
            sum_or_zero(overrun_ms).alias("overrun_ms"),
            F.avg(duration.total).alias("mean_ms"),
            F.max(duration.total).alias("max_ms"),
            *(sum_or_zero(duration[phase]).alias(f"{phase}_ms") for phase in phases),
        )
    )
