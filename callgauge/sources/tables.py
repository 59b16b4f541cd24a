"""Batch and streaming I/O helpers for plain Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from callgauge.session import get_conf_bytes
from callgauge.sources.files import FileSystem
from callgauge.sources.versioned import VersionedTable

_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``, which may be a file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``name`` from ``data_dir`` as a versioned table, falling back to plain Parquet."""
    if (versioned_table := VersionedTable(spark, f"{data_dir}/{name}")).exists:
        return versioned_table.read()
    return spark.read.parquet(table_path(data_dir, name))


def read_repartitioned(
    spark: SparkSession, data_dir: str, name: str, key: str
) -> DataFrame:
    """Read a table, repartitioning if needed so that expensive per-row work uses every core.

    A small single-file table is often one row group, read by one task. It is repartitioned by
    ``key``, which shuffles at most one split. Other tables keep their existing partitioning.
    """
    df = read_table(spark, data_dir, name)
    path = table_path(data_dir, name)
    fs = FileSystem(spark, path)
    split_size = get_conf_bytes(spark, _MAX_PARTITION_BYTES_KEY)
    if fs.is_file(path) and fs.size(path) <= split_size:
        return df.repartition(spark.sparkContext.defaultParallelism, key)
    return df


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new table and read it back. Fails if ``path`` already exists."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files under ``path`` with an explicit schema.

    Without ``files_per_trigger``, each micro-batch processes all available files.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if FileSystem(spark, path).is_file(path):
        # The file source accepts only directories and globs, so match a single file with a glob.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    return reader.parquet(path)
