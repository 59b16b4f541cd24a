"""Streaming rollups that read metric files and append each closed window to Parquet once."""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callgauge.functions.numbers import nearest_long
from callgauge.functions.times import from_epoch_millis, parse_iso_millis
from callgauge.monitoring.progress import input_rows
from callgauge.operators.rollup import SERIES_KEYS, metric_rollup
from callgauge.sources.metric_files import rollup_partition_exprs
from callgauge.sources.scratch import checkpoint
from callgauge.streaming.endpoints import AppendStream, read_metrics
from callgauge.streaming.settings import RollupSettings

# Input columns required to replay the rollup stream.
ROLLUP_INPUT_COLUMNS = ("event_time", *SERIES_KEYS, "value", "arrived_at")

_DELIVERY_KEY = ("query_id", "delivery_day")


def rollup_stream(
    spark: SparkSession, settings: RollupSettings, readings: DataFrame | None = None
) -> AppendStream:
    """Roll up a stream of ``readings``, defaulting to the metric files in the input directory."""
    if readings is None:
        readings = read_metrics(spark, settings, for_watermark=True)
    rollups = metric_rollup(
        readings, settings.keys, settings.window, settings.slide, settings.watermark
    )
    # Repartition to avoid small files: otherwise every state task writes to each output partition.
    partition_exprs = rollup_partition_exprs()
    file_bucket = F.pmod(F.hash(*settings.keys), F.lit(settings.files_per_folder))
    return AppendStream(
        rollups.repartition(*partition_exprs.values(), file_bucket),
        settings,
        partition_exprs,
    )


def observed_rollup_stream(
    spark: SparkSession, settings: RollupSettings
) -> AppendStream:
    """Build a rollup stream whose progress reports include each batch's arrival day.

    Spark does not push filters past ``observe``, so the reported input count includes every row.
    Rows are counted again when a task is retried after executor loss, so the stream also reports
    each repeated read of a file's first row.
    """
    readings = read_metrics(spark, settings, for_watermark=True)
    metadata = F.col("_metadata")
    readings = readings.withColumn(
        "opened", F.when(metadata.row_index == 0, metadata.file_path)
    )
    opened_paths = F.sort_array(F.collect_list("opened"))
    reread_paths = F.filter(
        opened_paths, lambda path, index: path == F.get(opened_paths, index + 1)
    )
    observed_df = readings.observe(
        "delivery",
        F.to_date(F.max("arrived_at")).cast("string").alias("day"),
        F.array_join(reread_paths, " ").alias("reread"),
    )
    return rollup_stream(spark, settings, observed_df)


def summarize_delivery_progress(progress: DataFrame) -> DataFrame:
    """Aggregate progress metrics per observed stream and ``delivery_day``.

    A delivery includes the batches that read it and the no-data batches that follow, which emit
    the windows it closed and report the updated watermark.
    """

    def parse_event_time(field: str) -> Column:
        return from_epoch_millis(parse_iso_millis(F.col("event_time")[field]))

    delivery = F.col("observed")["delivery"]
    running_window = Window.partitionBy("query_id").orderBy("batch_id")
    day = F.last(delivery["day"].cast("date"), ignorenulls=True).over(running_window)
    batches = checkpoint(
        progress.withColumns({"delivery_day": day, "reread": delivery["reread"]})
        .filter(F.col("delivery_day").isNotNull())
        .select(
            *_DELIVERY_KEY,
            "reread",
            "event_time",
            "duration_ms",
            input_rows().alias("rows"),
        )
    )
    rate = F.try_divide(F.sum("rows") * 1000.0, F.sum("duration_ms.total"))
    return (
        _subtract_reprocessed_rows(batches)
        .groupBy(*_DELIVERY_KEY)
        .agg(
            F.sum("rows").alias("input_rows"),
            F.min(parse_event_time("min")).alias("event_min"),
            F.max(parse_event_time("max")).alias("event_max"),
            F.max(parse_event_time("watermark")).alias("watermark"),
            nearest_long(rate).alias("processed_rate"),
        )
    )


def _subtract_reprocessed_rows(batches: DataFrame) -> DataFrame:
    """Append a negative ``rows`` adjustment for each file reread. Rereads are rare."""
    rereads = batches.filter(F.col("reread") != "").select(
        *_DELIVERY_KEY, F.explode(F.split("reread", " ")).alias("file_path")
    )
    if not (paths := {unquote(row.file_path) for row in rereads.collect()}):
        return batches
    row_counts = (
        batches.sparkSession.read.parquet(*paths).groupBy("_metadata.file_path").count()
    )
    adjustments = rereads.join(row_counts, "file_path").select(
        *_DELIVERY_KEY, (-F.col("count")).alias("rows")
    )
    return batches.unionByName(adjustments, allowMissingColumns=True)
