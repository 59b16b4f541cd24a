"""Incrementally ingest Spark event log files into a table, loading each line exactly once.

A log is a single file or a directory of rolled files named ``events_1_...``, ``events_2_...``, etc.
"""

import json
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgauge.functions.columns import sum_preceding
from callgauge.operators.lookup import Lookup
from callgauge.session import get_conf_bytes, session_settings
from callgauge.sources.files import FileSystem, escape_glob, load_files

# File extensions of the compression codecs that Spark's text reader does and does not support.
_SUPPORTED_CODEC_PATTERN = r"\.(?:zstd|zst|gz|bz2|deflate)$"
_UNSUPPORTED_CODEC_PATTERN = (
    r"\.(?:lz4|lzf|snappy|lzo|xz|lzma|br|zip|7z|Z|(?:zstd|lz4|lzf|snappy)\.compact)$"
)
_ROLLED_FILE_PATTERN = r"\Aevents_(\d+)_"
_IN_PROGRESS_SUFFIX = ".inprogress"
_STATUS_FILE_PREFIX = "appstatus_"

_BITS_PER_FILE = 40
_ROW_IN_TASK_BITS = 33
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_OPEN_COST_KEY = "spark.sql.files.openCostInBytes"
_FILES_PER_TASK = 512
_MANIFEST = "_files.json"


def ingest_log_lines(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Append new, completed log files under ``root`` to the table at ``path`` and return the table.

    The table is plain Parquet with one ``collection`` partition per ingestion batch. Each partition
    includes a manifest of its source files and is committed by a single rename, so an interrupted
    run has no effect. In-progress files are deferred to a later run. A file whose codec Spark
    cannot read as text, such as lz4, raises ``ValueError``.
    """
    fs = FileSystem(spark, path)
    collections = fs.names_in(path)
    manifests = (
        fs.read_text(f"{path}/{collection}/{_MANIFEST}") for collection in collections
    )
    ingested = {name for manifest in manifests for name in json.loads(manifest)}
    # Ignore the codec extension, so a file compressed after ingestion is not ingested again.
    new_files = {
        re.sub(_SUPPORTED_CODEC_PATTERN, "", name): name
        for name in _list_completed_files(spark, root)
    }
    new_files = {
        file_key: name
        for file_key, name in new_files.items()
        if file_key not in ingested
    }

    if new_files or not collections:
        names = list(new_files.values())
        split_settings = _get_split_settings(spark, root, names)
        with session_settings(spark, split_settings), fs.temporary_folder(
            path, "_draft"
        ) as staging_dir:
            read_log_lines(spark, root, names).write.parquet(f"{staging_dir}/lines")
            fs.publish_text(
                f"{staging_dir}/lines", _MANIFEST, json.dumps(list(new_files))
            )
            fs.move(f"{staging_dir}/lines", f"{path}/collection={len(collections) + 1}")
    return spark.read.parquet(path).drop("collection")


def read_log_lines(
    spark: SparkSession, root: str, names: list[str] | None = None
) -> DataFrame:
    """Read the log lines under ``root``, optionally only from the relative paths in ``names``.

    ``log_dir`` is the log's path relative to ``root``, without its codec extension. ``line_no``
    increases within a log but is not consecutive: it is based on ``split_start``, the offset of
    the file split containing the line, so numbering needs no shuffle.
    """
    lines_df = load_files(
        spark, "text", [root] if names is None else _build_glob_patterns(root, names)
    )
    encoded_path = F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    absolute_path = F.url_decode(
        F.regexp_replace(encoded_path, r"\A[\w.-]+:(//[^/]*)?", "")
    )
    relative_path = F.substr(
        absolute_path, F.lit(len(FileSystem(spark, root).absolute(root)) + 2)
    )
    file_index = F.regexp_extract(
        "_metadata.file_name", _ROLLED_FILE_PATTERN, 1
    ).try_cast("bigint")
    log_dir = F.regexp_replace(
        relative_path,
        F.when(file_index.isNull(), _SUPPORTED_CODEC_PATTERN).otherwise("/?[^/]*$"),
        "",
    )

    file_start = F.shiftleft(F.coalesce(file_index, F.lit(0)), _BITS_PER_FILE)
    split_start = file_start + F.col("_metadata.file_block_start")
    row_in_task = F.monotonically_increasing_id() % 2**_ROW_IN_TASK_BITS
    return lines_df.select(
        log_dir.alias("log_dir"),
        (split_start + row_in_task).alias("line_no"),
        F.col("value").alias("line"),
        split_start.alias("split_start"),
    )


def with_positions(lines_df: DataFrame) -> DataFrame:
    """Add ``position``, a consecutive 1-based row number over each log's ingested lines.

    ``line_no`` is consecutive within a split, so only one row per split needs sorting.
    """
    split_keys = ["log_dir", "split_start"]
    splits_df = lines_df.groupBy(*split_keys).agg(
        F.count("*").alias("lines"), F.min("line_no").alias("first")
    )
    offset = sum_preceding("lines", ["log_dir"], "split_start") - F.col("first") + 1
    joined_df = Lookup(
        splits_df.withColumn("shift", offset), split_keys, weight="lines"
    ).attach_to(lines_df)
    return joined_df.select(
        *lines_df.columns, (F.col("line_no") + F.col("shift")).alias("position")
    )


def _build_glob_patterns(root: str, names: list[str]) -> list[str]:
    return [escape_glob(f"{root}/{name}") for name in names]


def _get_split_settings(
    spark: SparkSession, root: str, names: list[str]
) -> dict[str, str]:
    """Return settings that pack many small files into each task and never split a zstd file."""
    split_size = get_conf_bytes(spark, _MAX_PARTITION_BYTES_KEY)
    # Most logs are small, and each task adds startup overhead and another Parquet file.
    packing_settings = {_OPEN_COST_KEY: str(split_size // _FILES_PER_TASK)}
    # Spark would otherwise split a large zstd file and then fail to read the splits.
    if zstd_files := [name for name in names if name.endswith((".zstd", ".zst"))]:
        with session_settings(spark, packing_settings):
            files_df = load_files(
                spark, "binaryFile", _build_glob_patterns(root, zstd_files)
            )
            split_size = max(split_size, files_df.agg(F.max("length")).first()[0] or 0)
    return packing_settings | {
        _MAX_PARTITION_BYTES_KEY: str(split_size),
        "spark.sql.files.minPartitionNum": "1",
    }


def _list_completed_files(spark: SparkSession, root: str) -> list[str]:
    """List the log files under ``root`` that are no longer being written."""
    log_files = []
    latest_by_dir: dict[str, tuple[int, str]] = {}
    active_dirs = set()
    for name in FileSystem(spark, root).files_below(root):
        log_dir, _, file_name = name.rpartition("/")
        if rolled_match := re.match(_ROLLED_FILE_PATTERN, file_name):
            latest_by_dir[log_dir] = max(
                latest_by_dir.get(log_dir, (0, "")), (int(rolled_match[1]), name)
            )
        if file_name.startswith(_STATUS_FILE_PREFIX) and file_name.endswith(
            _IN_PROGRESS_SUFFIX
        ):
            active_dirs.add(log_dir)
        if file_name.startswith(_STATUS_FILE_PREFIX) or file_name.endswith(
            _IN_PROGRESS_SUFFIX
        ):
            continue
        if re.search(_UNSUPPORTED_CODEC_PATTERN, file_name):
            raise ValueError(
                f"{root}/{name}: this compression is not supported; use zstd or none"
            )
        log_files.append(name)
    active_files = {
        name for log_dir, (_, name) in latest_by_dir.items() if log_dir in active_dirs
    }
    return [name for name in log_files if name not in active_files]
