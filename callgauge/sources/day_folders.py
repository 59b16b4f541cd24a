"""Read and write individual days of tables partitioned as ``year=2019/month=1/day=2``."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callgauge.sources.files import FileSystem
from callgauge.sources.folder_swap import overwrite_partitions

DAY_PARTITION_COLUMNS = ("year", "month", "day")


def overwrite_day_partitions(
    df: DataFrame, day: Column, root: str, rebalance: bool = False
) -> StructType:
    """Overwrite only the ``day`` partitions present in ``df`` and return the table's schema.

    Rows with a null day go to the default partition. By default there is no shuffle, so each task
    writes one file per day in its input. If input files span many days, set ``rebalance`` to write
    fewer files at the cost of a shuffle.
    """
    dated_df = df.withColumns(
        {"year": F.year(day), "month": F.month(day), "day": F.day(day)}
    )
    output_df = (
        dated_df.hint("rebalance", *DAY_PARTITION_COLUMNS) if rebalance else dated_df
    )
    overwrite_partitions(
        output_df, root, DAY_PARTITION_COLUMNS, depth=len(DAY_PARTITION_COLUMNS)
    )
    return dated_df.schema


def read_day_partitions(
    spark: SparkSession,
    root: str,
    days: Iterable[date],
    schema: StructType | None = None,
) -> DataFrame:
    """Read the partitions for ``days`` without listing or scanning other partitions.

    ``schema`` is required only if the table may contain no files.
    """
    fs = FileSystem(spark, root)
    reader = spark.read.schema(schema) if schema else spark.read
    partition_paths = {
        f"{root}/year={day.year}/month={day.month}/day={day.day}" for day in days
    }
    if existing_paths := sorted(filter(fs.exists, partition_paths)):
        return reader.option("basePath", root).parquet(*existing_paths)
    return reader.parquet(root).filter(F.lit(False))
