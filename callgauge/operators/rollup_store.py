"""Persist rollups by batch backfill, per-delivery append or incremental merge."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgauge.operators.maintenance import latest_per_key, merge_into
from callgauge.operators.rollup import (
    SERIES_KEYS,
    WINDOW,
    partial_merge_aggregates,
    metric_rollup,
    partial_mean,
    compute_partial_rollup,
)
from callgauge.sources.files import FileSystem
from callgauge.sources.folder_swap import overwrite_partitions
from callgauge.sources.metric_files import (
    ROLLUP_PARTITION_COLUMNS,
    rollup_partition_exprs,
)
from callgauge.sources.scratch import cached
from callgauge.sources.versioned import LoadId, VersionedTable

_WINDOW_KEY = (*SERIES_KEYS, "window_start", "window_end", "window_date")
_ARRIVAL_KEY = ("arrived_at", *SERIES_KEYS, "window_start")


def backfill(readings: DataFrame, root: str, window: str = WINDOW) -> DataFrame:
    """Rebuild each day covered by ``readings``, including late data, and return the whole table.

    ``root`` is plain Parquet with the rollup stream's schema and partitioning. Other days are
    unchanged. A streaming sink's directory is rejected, since its readers would not see the change;
    use ``read_corrected`` to overlay the backfilled days on it.
    """
    rollups = metric_rollup(readings, window=window)
    rebalanced = rollups.withColumns(rollup_partition_exprs()).hint(
        "rebalance", *ROLLUP_PARTITION_COLUMNS
    )
    overwrite_partitions(rebalanced, root, ROLLUP_PARTITION_COLUMNS, depth=1)
    return (
        readings.sparkSession.read.schema(rollups.schema)
        .parquet(root)
        .drop(*ROLLUP_PARTITION_COLUMNS)
    )


def read_corrected(
    spark: SparkSession, stream_output: str, backfill_root: str
) -> DataFrame:
    """Read the streaming rollups, with backfilled days replacing the stream's output for them."""
    partition_dirs = FileSystem(spark, backfill_root).names_in(backfill_root)
    is_backfilled = (
        F.col("window_date")
        .cast("string")
        .isin([d.partition("=")[2] for d in partition_dirs])
    )
    emitted = spark.read.parquet(stream_output)
    return emitted.filter(~is_backfilled).union(
        spark.read.schema(emitted.schema).parquet(backfill_root)
    )


def open_rollup_table(spark: SparkSession, root: str) -> VersionedTable:
    """Open a table for appended rollups, partitioned like the rollup stream's output."""
    return VersionedTable(spark, root, ROLLUP_PARTITION_COLUMNS)


def append_deliveries(
    readings: DataFrame, table: VersionedTable, window: str = WINDOW
) -> None:
    """Append each delivery day's rollups. A window gets one row for each day it received data.

    Previously appended days are skipped, or replaced if they now have more readings.
    """

    def finalize_rollups(partials: DataFrame) -> DataFrame:
        windows = partials.groupBy(*_WINDOW_KEY, "delivery_day").agg(
            *partial_merge_aggregates()
        )
        derived_cols = {"mean": partial_mean(), **rollup_partition_exprs()}
        return windows.withColumns(derived_cols).drop("value_sum", "valued")

    arrivals = _upsert_arrivals(readings, table, window)
    table.create(finalize_rollups(arrivals.read([])).schema)
    for load in _get_pending_loads(arrivals, table):
        updates = finalize_rollups(arrivals.read([(load.name,)]))
        if load.name in table.loads:
            affected = table.rows_per_partition(updates)
            other_days = table.read(affected).filter(F.col("delivery_day") != load.name)
            table.replace_partitions(other_days.unionByName(updates), affected, load)
        else:
            table.append(updates, load)


def merge_deliveries(readings: DataFrame, root: str, window: str = WINDOW) -> DataFrame:
    """Merge each delivery day into the complete rollups at ``root`` and return them.

    Late readings update their original windows. The job is idempotent, resumable and safe to run
    at any time of day: a day that gained readings since its merge is reapplied without double
    counting. Readings are aggregated once, and each merge rewrites only the affected window dates.
    """
    table = VersionedTable(readings.sparkSession, root, ["window_date"], gather=False)
    arrivals = _upsert_arrivals(readings, table, window)
    table.create(_combine_deliveries(_aggregate_by_delivery(arrivals.read([]))).schema)
    for load in _get_pending_loads(arrivals, table):
        updates = arrivals.read([(load.name,)])
        affected = table.rows_per_partition(updates)
        if load.name in table.loads:
            # A day cannot be subtracted from a merged window, so re-aggregate the other days.
            other_days = arrivals.read((day,) for day in table.loads - {load.name})
            existing = _aggregate_by_delivery(other_days.filter(table.is_in(affected)))
        else:
            existing = table.read(affected)
        merged = _combine_deliveries(
            existing.unionByName(_aggregate_by_delivery(updates))
        )
        table.replace_partitions(merged, affected, load)
    statistics = ["min", partial_mean().alias("mean"), "max", "total", "valued"]
    return table.read().select(
        *SERIES_KEYS, "window_start", *statistics, "deliveries", "last_delivery"
    )


def _upsert_arrivals(
    readings: DataFrame, table: VersionedTable, window: str
) -> VersionedTable:
    """Upsert partial rollups per arrival and window into the arrivals table under ``table.root``.

    A replayed arrival replaces a stored row only if it now has more readings.
    """
    arrivals = VersionedTable(
        table.spark, f"{table.root}/arrivals", ["delivery_day"], gather=False
    )
    partials = compute_partial_rollup(
        readings, ("arrived_at", *SERIES_KEYS), window
    ).withColumns(
        {
            "window_date": F.to_date("window_start"),
            "delivery_day": F.to_date("arrived_at"),
        }
    )
    if not arrivals.exists:
        arrivals.replace(partials)
        return arrivals
    existing = arrivals.read()
    key_conditions = [
        partials[name].eqNullSafe(existing[name]) for name in _ARRIVAL_KEY
    ]
    with cached(
        partials.join(
            existing, [*key_conditions, partials.total <= existing.total], "anti"
        )
    ) as updates:
        merge_into(
            arrivals, updates, lambda df: latest_per_key(df, _ARRIVAL_KEY, ["total"])
        )
    return arrivals


def _get_pending_loads(arrivals: VersionedTable, table: VersionedTable) -> list[LoadId]:
    """Return a load for each day with readings not yet applied to ``table``, oldest first."""
    daily_counts = (
        arrivals.read()
        .groupBy(F.col("delivery_day").cast("string"))
        .sum("total")
        .collect()
    )
    return [
        load
        for load in sorted(map(LoadId._make, daily_counts))
        if not table.has_applied(load)
    ]


def _aggregate_by_delivery(partials: DataFrame) -> DataFrame:
    return partials.groupBy(
        *_WINDOW_KEY, F.col("delivery_day").alias("last_delivery")
    ).agg(*partial_merge_aggregates(), F.lit(1).alias("deliveries"))


def _combine_deliveries(partials: DataFrame) -> DataFrame:
    return partials.groupBy(*_WINDOW_KEY).agg(
        *partial_merge_aggregates(),
        F.sum("deliveries").alias("deliveries"),
        F.max("last_delivery").alias("last_delivery"),
    )
