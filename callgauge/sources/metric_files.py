"""Input schema for metric streams and partition layout for rollup tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from callgauge.functions.text import folder_label
from callgauge.sources.tables import stream_files

METRIC_SCHEMA = StructType(
    [
        StructField("event_time", TimestampNTZType()),
        StructField("uuid", StringType()),
        StructField("metric", StringType()),
        StructField("value", DoubleType()),
        StructField("country_code", StringType()),
        StructField("call_direction", StringType()),
    ]
)

# Arrival time of a record's source file. Not part of the metric record; null if the file omits it.
ARRIVED_AT = StructField("arrived_at", TimestampNTZType())

ROLLUP_PARTITION_COLUMNS = ("window_date", "metric_folder")


def stream_metrics(
    spark: SparkSession,
    path: str,
    files_per_trigger: int | None = None,
    file_columns: Mapping[str, str] | None = None,
    for_watermark: bool = False,
) -> DataFrame:
    """Stream the metric files under ``path``, with ``arrived_at`` as the last column.

    ``file_columns`` maps schema field names to source column names where they differ.
    ``for_watermark`` reads ``event_time`` directly as the ``timestamp`` type that watermarks
    require, avoiding a per-row cast.
    """
    fields = {field.name: field.dataType for field in [*METRIC_SCHEMA, ARRIVED_AT]}
    if for_watermark:
        fields["event_time"] = TimestampType()
    file_columns = file_columns or {}
    if unknown_fields := set(file_columns) - set(fields):
        raise ValueError(f"metric records have no fields {sorted(unknown_fields)}")
    schema = StructType(
        [
            StructField(file_columns.get(name, name), data_type)
            for name, data_type in fields.items()
        ]
    )
    return stream_files(spark, path, schema, files_per_trigger).toDF(*fields)


def arrival_day() -> Column:
    """Return the arrival date of a record's source file."""
    return F.to_date(ARRIVED_AT.name)


def rollup_partition_exprs() -> dict[str, Column]:
    """Return the column expressions that partition rollups by day, then by metric."""
    return dict(
        zip(
            ROLLUP_PARTITION_COLUMNS,
            (F.to_date("window_start"), folder_label(F.col("metric"))),
        )
    )
