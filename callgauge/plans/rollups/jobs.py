"""Build, merge and compact the ten-minute rollups, and analyse them as time series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgauge.operators import lateness, rollup, rollup_store, series
from callgauge.operators.lookup import join_one_to_one
from callgauge.operators.maintenance import compact, count_files
from callgauge.sources.scratch import resolve_output_dir
from callgauge.sources.tables import read_table


def _read_call_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "call_metrics")


def metric_rollup_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the stored rollups from the readings, including those the stream dropped as late.

    ``output_dir`` holds plain Parquet with the stream's schema and partitioning. Each day present
    in the readings is fully overwritten; other days are unchanged.
    """
    output_path = resolve_output_dir(spark, output_dir, "rollups")
    return rollup_store.backfill(_read_call_metrics(spark, data_dir), output_path)


def rollup_late_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge each daily batch into a rollup table, so late readings update earlier windows.

    Unlike the stream, this drops no data. The table tracks how much of each day has been ingested,
    so reruns and resumed runs never double-count, and a later run completes a partial day.
    """
    output_path = resolve_output_dir(spark, output_dir, "merged-rollups")
    return rollup_store.merge_deliveries(
        _read_call_metrics(spark, data_dir), output_path
    )


def rollup_compaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each day's rollups to a table, compact it, and count rows and files per partition.

    Late readings add a small file to old partitions with every batch, and reads slow down as the
    file count grows. Compaction commits atomically and does not change any rows.
    """
    table = rollup_store.open_rollup_table(
        spark, resolve_output_dir(spark, output_dir, "appended-rollups")
    )
    rollup_store.append_deliveries(_read_call_metrics(spark, data_dir), table)
    partition_cols = ["window_date", "metric"]
    counts_before = count_files(table, partition_cols).select(
        *partition_cols, F.col("files").alias("files_before")
    )
    compact(table)
    return join_one_to_one(
        count_files(table, partition_cols, totals=["total"]),
        counts_before,
        partition_cols,
    ).select(
        *partition_cols,
        F.col("rows").alias("stored_rows"),
        "total",
        "files_before",
        F.col("files").alias("files_after"),
    )


def rollup_hour_day_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll ten-minute windows up to hours and days, with weighted and unweighted means.

    ``mean`` weights every reading equally, while ``mean_of_means`` weights every window equally.
    They differ when traffic is uneven.
    """
    return rollup.roll_up_hourly_and_daily(
        rollup.compute_partial_rollup(_read_call_metrics(spark, data_dir))
    )


def rollup_window_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each window's mean with the previous window and the same window a day earlier.

    The first comparison shows step changes, and the second removes daily seasonality. Only finite
    values are included.
    """
    return series.with_window_changes(
        series.compute_window_means(_read_call_metrics(spark, data_dir))
    )


def rollup_silent_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of at least an hour in which a country reported no readings for a metric.

    A failed producer causes missing data rather than invalid values, so value checks miss it.
    """
    return series.find_gaps(rollup.metric_rollup(_read_call_metrics(spark, data_dir)))


def rollup_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect windows whose mean is anomalous relative to the recent history of their series.

    A window is anomalous if it deviates from the preceding 36 windows by more than three standard
    deviations. At least six preceding windows are required.
    """
    return series.detect_anomalies(
        series.compute_window_means(_read_call_metrics(spark, data_dir))
    )


def rollup_smoothed_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' exponentially smoothed level, which forecasts its next window.

    The smoothing factor applied to each window's mean is 0.3. Windows without readings are skipped.
    """
    return series.with_smoothed_level(
        series.compute_window_means(_read_call_metrics(spark, data_dir))
    )


def rollup_late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows the stream undercounts due to late readings, with corrected aggregates.

    Use this to decide whether late data justifies a backfill, and for which days.
    """
    return lateness.compute_late_corrections(_read_call_metrics(spark, data_dir))


def metric_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hour of each metric's largest day-over-day level shift.

    This locates persistent changes, such as a new route, that the anomaly baseline soon adapts to.
    """
    hourly = series.compute_window_means(
        _read_call_metrics(spark, data_dir), ["metric"], "1 hour"
    )
    return series.detect_level_shifts(hourly, ["metric"])
