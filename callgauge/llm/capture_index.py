"""Sort captures from many archives by URL and time using an external merge sort.

Each read task sorts its captures into a run and writes it to shared storage. The runs are then
range-partitioned into partitions of bounded size. Each merge task receives its segment of every
run and performs a k-way merge with a loser tree. The history of a frequently captured URL can
span consecutive partitions.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callgauge.functions.columns import sum_preceding
from callgauge.llm.arrays import element_positions, run_start_indices
from callgauge.llm.frames import workspace
from callgauge.llm.loser_tree import merge_runs
from callgauge.llm.tasks import Batches, map_batches
from callgauge.sources.scratch import checkpoint

_SORT_COLUMNS = ("url_key", "time", "page", "archive", "offset")
# Captures the host, port (unless 80 or 443), path and query of a lowercase URL.
_URL_PATTERN = (
    r"(?s)^[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?(?:www\d*\.)?(\[[^\]]*\]|[^/?#:]+)"
    r"(?::(?:80|443)(?!\d))?(:\d*)?([^?#]*)(?:\?([^#]*))?"
)


def url_key(url: Column) -> Column:
    """Build a SURT-style sort key that groups URLs by site: ``com,example)/path?a=1&b=2``.

    Case, scheme, user info, "www", default port, fragment and query parameter order are ignored.
    Values that are not URLs with a host are only lowercased, and null becomes an empty string.
    """
    url = F.lower(F.coalesce(url, F.lit("")))
    host, port, path, query = (
        F.regexp_extract(url, _URL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    reversed_host = F.array_join(F.reverse(F.split(host, r"\.")), ",")
    sorted_query = F.array_join(
        F.sort_array(F.split(F.nullif(query, F.lit("")), "&")), "&"
    )
    base_key = F.concat(
        reversed_host, port, F.lit(")"), F.when(path == "", "/").otherwise(path)
    )
    return F.when(host == "", url).otherwise(F.concat_ws("?", base_key, sorted_query))


def build_capture_index(
    records: DataFrame, captures_per_merge: int = 1 << 17
) -> DataFrame:
    """Index ``records`` (``read_archives`` output without payloads) by URL key and capture time.

    Adds ``url_key``, the global ``index_position`` and the per-key ``capture_number`` (both
    1-based), replacing any columns with these names. Null URLs and times sort first. Ties are
    broken by page ID, then archive and offset. Duplicates are preserved, and empty input produces
    empty output. ``captures_per_merge`` is the approximate maximum number of rows per merge task.
    """
    spark = records.sparkSession
    min_long = F.lit(np.iinfo(np.int64).min)
    records = records.drop("url_key", "index_position", "capture_number")
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    keyed = records.select(
        url_key(F.col("url")).alias("url_key"),
        F.coalesce(
            F.timestamp_diff("MICROSECOND", epoch, "captured_at"), min_long
        ).alias("time"),
        F.coalesce("page_id", min_long).alias("page"),
        "archive",
        "offset",
        F.struct("*").alias("record"),
    )
    with workspace(spark, "capture-index") as materialize:
        run_columns = {
            "run": F.spark_partition_id(),
            "place": F.monotonically_increasing_id(),
        }
        runs = materialize(
            keyed.sortWithinPartitions(*_SORT_COLUMNS).withColumns(run_columns)
        )
        min_partitions = math.ceil(runs.count() / captures_per_merge)
        num_partitions = max(min_partitions, spark.sparkContext.defaultParallelism)
        merged = _merge(
            runs.repartitionByRange(
                num_partitions, *_SORT_COLUMNS
            ).sortWithinPartitions("place")
        )
        merged = materialize(merged.withColumn("range", F.spark_partition_id()))

        capture_offset = F.when(
            F.col("url_key") == F.col("open_key"), F.col("open_captures")
        )
        indexed = merged.join(
            F.broadcast(_compute_range_offsets(merged)), "range"
        ).select(
            "record.*",
            "url_key",
            (F.col("earlier") + F.col("position")).alias("index_position"),
            (capture_offset.otherwise(0) + F.col("number")).alias("capture_number"),
        )
        return checkpoint(indexed)


def _merge(runs: DataFrame) -> DataFrame:
    """Merge sorted runs, adding row numbers per partition (``position``) and key (``number``)."""

    def merge_partition(batches: Batches) -> Batches:
        if not (batches := list(batches)):
            return
        table = pa.Table.from_batches(batches)
        entries = list(
            zip(*(table[name].to_pylist() for name in _SORT_COLUMNS), range(len(table)))
        )
        bounds = pairwise([*run_start_indices(table["run"].to_numpy()), len(table)])
        order = [
            entry[-1]
            for entry in merge_runs([entries[start:stop] for start, stop in bounds])
        ]
        merged = table.select(["url_key", "record"]).take(order)
        key_counts = np.diff(
            run_start_indices(merged["url_key"].to_numpy()), append=len(merged)
        )
        merged = merged.append_column("position", [np.arange(len(merged)) + 1])
        yield from merged.append_column(
            "number", [element_positions(key_counts) + 1]
        ).to_batches(8192)

    base_schema = runs.select("url_key", "record").schema.toDDL()
    return map_batches(
        runs, merge_partition, f"{base_schema}, position bigint, number bigint"
    )


def _compute_range_offsets(merged: DataFrame) -> DataFrame:
    """Compute the offsets that convert each range partition's row numbers to global ones.

    ``earlier`` is the row count of all preceding partitions. ``open_key`` and ``open_captures``
    are the previous partition's last URL key and that key's cumulative capture count.
    """
    last_row = F.max(F.struct("position", "url_key", "number"))
    range_ends = (
        merged.groupBy("range").agg(last_row.alias("last")).select("range", "last.*")
    )
    range_ends = range_ends.withColumn(
        "so_far", sum_preceding("number", ["url_key"], "range") + F.col("number")
    )
    range_window = Window.orderBy("range")
    return range_ends.select(
        "range",
        sum_preceding("position", [], "range").alias("earlier"),
        F.lag("url_key").over(range_window).alias("open_key"),
        F.lag("so_far").over(range_window).alias("open_captures"),
    )
