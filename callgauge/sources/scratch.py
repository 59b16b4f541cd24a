"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Everything kept here is readable from every executor and outlives the loss of any of them.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from callgauge.session import is_local
from callgauge.sources.files import FileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the session's shared directory.

    It must be configured except in local mode, where it defaults to a temporary directory that
    is deleted at process exit.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="callgauge-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, chosen: str | None, label: str) -> str:
    """Return ``chosen`` if provided, otherwise a unique path under the shared directory."""
    return chosen or f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def temporary_folder(spark: SparkSession, label: str) -> AbstractContextManager[str]:
    """Return a context manager for a temporary directory under the shared directory."""
    shared_dir = get_shared_dir(spark)
    return FileSystem(spark, shared_dir).temporary_folder(shared_dir, label)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, truncating its lineage."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` and unpersist it on exit. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
