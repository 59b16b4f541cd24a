"""Spark session defaults, temporary configuration overrides and concurrent actions."""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_SIZE_UNITS = ("", "k", "m", "g", "t", "p")

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    # Percentile sketches for a few thousand series fit in a hash table; by default Spark falls
    # back to sort-based aggregation once a task reaches 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
}

# Configuration overrides for partitioned writes.
PARTITIONED_WRITE_SETTINGS = {
    # Writes have per-file overhead, so keep small writes to many partitions parallel.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    # Let each task keep several writers open instead of sorting its rows by partition columns.
    "spark.sql.maxConcurrentOutputFileWriters": "12",
}


def build_session(
    app_name: str = "callgauge", settings: Mapping[str, object] | None = None
) -> SparkSession:
    """Get or create a session with ``settings``, applying library defaults to unset keys."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=dict(settings or {}))
        .getOrCreate()
    )
    for key, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Return a size setting, such as "64m", in bytes."""
    raw_value = spark.conf.get(key).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", raw_value).groups()
    return int(number) * 1024 ** _SIZE_UNITS.index(unit)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the original values on exit."""
    current = {key: spark.conf.get(key, None) for key in settings}
    # Skip settings that already match, so overlapping contexts never restore each other's values.
    original_values = {
        key: value for key, value in current.items() if value != settings[key]
    }
    try:
        for key in original_values:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run a few independent Spark actions concurrently, as a small one underutilizes the cluster.

    The actions inherit the caller's job group, so cancelling the group cancels them.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
