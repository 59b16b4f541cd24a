"""Crash-safe partition overwrites for plain Parquet tables that any reader can open.

Spark's overwrite deletes before it renames, so a job that fails midway loses data. This module
first stages new partitions in the hidden ``_swaps`` directory and writes a commit marker. It then
moves each old partition aside and renames the new one into place. An interrupted swap is completed
by the next run. Nothing is deleted: replaced partitions are archived in the hidden ``_superseded``
directory for a retention policy to expire. Requires a single writer per table and a file system
with atomic directory renames.
"""

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from callgauge.session import PARTITIONED_WRITE_SETTINGS, session_settings
from callgauge.sources.files import FileSystem

_COMMIT_MARKER = "complete.json"


def overwrite_partitions(
    df: DataFrame, root: str, partition_by: Sequence[str], depth: int
) -> None:
    """Overwrite each partition ``depth`` levels under ``root`` that has rows in ``df``."""
    spark = df.sparkSession
    fs = FileSystem(df.sparkSession, root)
    fs.refuse_stream_output(root)
    if unexpected := [
        n for n in fs.names_in(root) if not n.startswith(f"{partition_by[0]}=")
    ]:
        raise ValueError(
            f"{root} is not laid out by {partition_by[0]}: it holds {unexpected[0]}"
        )
    complete_pending_swaps(spark, root)

    swap_dir = f"{root}/_swaps/{uuid.uuid4().hex}"
    with session_settings(spark, PARTITIONED_WRITE_SETTINGS):
        df.write.partitionBy(*partition_by).parquet(f"{swap_dir}/new")
    fs.publish_text(
        swap_dir, _COMMIT_MARKER, json.dumps(fs.paths_below(f"{swap_dir}/new", depth))
    )
    complete_pending_swaps(spark, root)


def complete_pending_swaps(spark: SparkSession, root: str) -> None:
    """Move the partitions of all committed swaps into place. Every step is idempotent."""
    fs = FileSystem(spark, root)
    for swap_id in fs.names_in(f"{root}/_swaps"):
        swap_dir = f"{root}/_swaps/{swap_id}"
        if fs.exists(f"{swap_dir}/{_COMMIT_MARKER}"):
            for partition_dir in json.loads(
                fs.read_text(f"{swap_dir}/{_COMMIT_MARKER}")
            ):
                if fs.exists(f"{swap_dir}/new/{partition_dir}"):
                    if fs.exists(f"{root}/{partition_dir}"):
                        fs.move(
                            f"{root}/{partition_dir}", f"{swap_dir}/old/{partition_dir}"
                        )
                    fs.move(
                        f"{swap_dir}/new/{partition_dir}", f"{root}/{partition_dir}"
                    )
        fs.move(swap_dir, f"{root}/_superseded/{swap_id}")
