"""Test that joins and cumulative aggregations stay correct and balanced under data skew."""

from itertools import accumulate
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from callgauge.operators.lookup import Lookup, get_broadcast_threshold
from callgauge.operators.maintenance import latest_per_key
from callgauge.operators.running import (
    compute_counter_range,
    with_preceding_max,
    with_following_min,
)
from callgauge.plans.readings.jobs import metric_tail_percentiles
from callgauge.session import session_settings
from tests.support import assert_rows_equal, physical_plan, to_tuples

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


def generate_sparse_positions(rng, count):
    """Return sorted distinct positions, some adjacent and some spread across the 64-bit range."""
    bit_widths = (rng.choice([3, 17, 23, 41, 63]) for _ in range(count))
    return sorted({rng.randrange(-(2**width), 2**width) for width in bit_widths})


@pytest.mark.parametrize(
    "setting, size", [("-1", -1), ("10MB", 10 * 2**20), ("1g", 2**30)]
)
def test_broadcast_threshold_is_read_from_session(spark, setting, size):
    with session_settings(spark, {BROADCAST_THRESHOLD_KEY: setting}):
        assert get_broadcast_threshold(spark) == size


@pytest.mark.parametrize("limit, broadcast", [("10k", True), ("1k", False)])
def test_lookup_is_broadcast_only_within_threshold(spark, frame, limit, broadcast):
    lookup_df = frame("k string, note string", [(None, "null key"), ("", "x" * 2000)])
    df = frame("k string", [(None,), ("",), ("other",)])
    with session_settings(spark, {BROADCAST_THRESHOLD_KEY: limit}):
        joined_df = Lookup(lookup_df, ["k"]).attach_to(df, "left")
        assert ("BroadcastHashJoin" in physical_plan(joined_df)) == broadcast
        assert_rows_equal(
            joined_df, [(None, "null key"), ("", "x" * 2000), ("other", None)]
        )


@pytest.mark.parametrize("weight", [None, "count"])
def test_identical_hot_key_rows_are_distributed_across_partitions(
    spark, no_broadcasts, weight
):
    join_key = F.when(F.col("id") % 3 != 0, F.col("id")).alias("k")
    df = spark.range(30_000, numPartitions=32).select(join_key)
    joined_df = Lookup(df.groupBy("k").count(), ["k"], weight).attach_to(df)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        hot_key_count = F.count_if(F.col("count") == 10_000)
        counts = to_tuples(
            joined_df.groupBy(F.spark_partition_id()).agg(F.count("*"), hot_key_count)
        )
    _, row_counts, hot_key_counts = zip(*counts)
    assert (sum(row_counts), sum(hot_key_counts)) == (30_000, 10_000)
    assert max(hot_key_counts) < 10_000 / 3


def test_tail_percentiles_avoid_shuffling_entire_skewed_series(spark, tmp_path):
    key_exprs = ["if(id % 10 < 9, 'busy', 'quiet') AS metric", "'MX' AS country_code"]
    df = spark.range(200_000, numPartitions=4).selectExpr(
        *key_exprs, "exp(id / 2e4) AS value"
    )
    df.write.parquet(f"{tmp_path}/call_metrics.parquet")
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def list_shuffle_files():
        return {
            file
            for root in disk_manager.localDirs()
            for file in Path(str(root)).glob("*/shuffle*.data")
        }

    existing = list_shuffle_files()
    result = metric_tail_percentiles(spark, str(tmp_path))
    assert len(to_tuples(result)) == 12
    # Total shuffle size must be under a quarter of the hot key's data, at 8 bytes per value.
    assert (
        0
        < sum(file.stat().st_size for file in list_shuffle_files() - existing)
        < 180_000 * 8 / 4
    )


def test_latest_per_key_deduplicates_before_shuffle(spark):
    df = spark.range(100, numPartitions=4).withColumn("k", F.col("id") % 2)
    latest_df = latest_per_key(df, ["k"], ["id"])
    assert "WindowGroupLimit" in physical_plan(latest_df).partition("Exchange")[2]
    assert_rows_equal(latest_df, [(98, 0), (99, 1)])


def test_counter_accumulates_across_blocks(frame):
    rng = Random(3)
    rows, expected = [], []
    for key in ("a", None):
        positions = generate_sparse_positions(rng, 300)
        deltas = [rng.randint(-3, 3) for _ in positions]
        rows += [
            (key, position, delta, delta, delta)
            for position, delta in zip(positions, deltas)
        ]
        expected.append(
            (key, sum(deltas), min(accumulate(deltas)), max(accumulate(deltas)))
        )
    rng.shuffle(rows)
    deltas_df = frame("k string, at bigint, net bigint, low bigint, high bigint", rows)
    assert_rows_equal(compute_counter_range(deltas_df, ["k"], "at"), expected)


def test_preceding_max_and_following_min_propagate_across_blocks(frame):
    rng = Random(4)
    times = generate_sparse_positions(rng, 200)
    values = [
        rng.choice([None, index + rng.randrange(40)]) for index in range(len(times))
    ]

    def drop_nulls(items):
        return [value for value in items if value is not None]

    df = frame("k int, t bigint, v int", [(None, t, v) for t, v in zip(times, values)])
    df = with_preceding_max(df, ["k"], F.col("t"), F.col("v"), "before")
    df = with_following_min(df, ["k"], F.col("t"), F.col("v"), "after")
    assert_rows_equal(
        df.select("t", "before", "after"),
        [
            (
                t,
                max(drop_nulls(values[:i]), default=None),
                min(drop_nulls(values[i + 1 :]), default=None),
            )
            for i, t in enumerate(times)
        ],
    )
