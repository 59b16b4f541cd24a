"""Tests for the DataFrame and batching utilities shared by all operators."""

from pathlib import Path

import pyarrow as pa
from pyspark.sql import functions as F

from callgauge.llm.frames import skew_safe_join, replicate_rows, row_key, workspace
from callgauge.llm.tasks import rebatch_by_group
from callgauge.session import session_settings
from callgauge.sources.scratch import get_shared_dir
from tests.support import physical_plan, to_tuples


def test_skew_safe_join_splits_hot_key_against_unmaterialized_aggregate(
    spark, no_broadcasts
):
    skewed_df = spark.range(60_000, numPartitions=16).selectExpr(
        "id", "if(id % 3 = 0, NULL, id % 99) k"
    )
    skew_settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, skew_settings), workspace(
        spark, "skew"
    ) as materialize:
        joined_df = skew_safe_join(skewed_df, skewed_df.groupBy("k").count(), "k")
        counts_df = (
            materialize(joined_df.withColumn("task", F.spark_partition_id()))
            .groupBy("task")
            .count()
        )
        partition_sizes = [size for _, size in to_tuples(counts_df)]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 20_000 / 4


def test_workspace_writes_to_shared_dir_and_cleans_up_on_exit(spark):
    with workspace(spark, "trial") as materialize:
        [file_uri] = materialize(spark.range(3, numPartitions=1)).inputFiles()
        path = Path(file_uri.removeprefix("file://"))
        assert path.exists() and Path(get_shared_dir(spark)).name in path.parts
    assert not path.exists()


def test_only_duplicate_rows_share_row_key(frame):
    rows = [
        (None, "x", None),
        (None, None, "x"),
        (None, None, None),
        (1, "", None),
        (1, None, ""),
    ]
    df = frame("id bigint, a string, b string", rows * 2)
    assert df.select(row_key(df, "id")).distinct().count() == len(rows)


def test_replicate_rows_shuffles_each_side_once(spark, frame, no_broadcasts):
    df = frame("id bigint, text string", [(1, "a"), (1, "a"), (2, "b"), (3, "c")])
    counts_df = (
        df.filter("id < 3").distinct().select(row_key(df, "id"), F.col("id") + 1)
    )
    with workspace(spark, "repeat") as materialize:
        replicated_df = replicate_rows(
            df, "id", materialize(counts_df.toDF("key", "times"))
        )
        assert physical_plan(replicated_df).count("Exchange") == 2
        assert sorted(to_tuples(replicated_df)) == [(1, "a")] * 2 + [(2, "b")] * 3


def test_rebatching_does_not_split_groups():
    batches = (
        pa.record_batch({"key": keys}) for keys in ([1, 1], [1, 2, 3], [3], [3, 4])
    )
    rebatched = [
        (batch["key"].tolist(), [*offsets])
        for batch, offsets in rebatch_by_group(batches, "key")
    ]
    assert rebatched == [([1, 1, 1, 2], [0, 3, 4]), ([3, 3, 3], [0, 3]), ([4], [0, 1])]
