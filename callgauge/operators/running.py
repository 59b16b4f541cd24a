"""Running aggregates over ordered groups that may be far too large for one task.

A window partitioned only by the group key sorts the whole group in one task. These operators split
each group into blocks of adjacent positions, aggregate within each block, and pass one summary row
per block to the next level. The input has one row per key and position, so a block's size is
bounded by its width regardless of data skew.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callgauge.functions.columns import preceding_rows_window, sum_preceding

# Three levels cover all 64 bits of a position: 2**16, then 2**24, then 2**24 rows at most.
_LEVEL_BITS = (16, 24)
# A time block spans about 70 minutes for millisecond timestamps, or 4 seconds for microseconds.
_TIME_BLOCK_BITS = 22


def compute_counter_range(
    deltas: DataFrame,
    keys: Sequence[str],
    position_col: str,
    totals: Sequence[str] = (),
) -> DataFrame:
    """Return the minimum, maximum and final value per key of a counter that starts at 0.

    ``deltas`` has one row per key and integer ``position_col``: ``net`` is the counter's change at
    that position, and ``low`` and ``high`` are its minimum and maximum relative to its prior value.
    The result has the same three columns over all positions, plus the sums of the ``totals`` columns.
    """

    def merge_deltas(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        return (
            df.withColumn("_start", sum_preceding("net", partition_cols, position_col))
            .groupBy(*partition_cols)
            .agg(
                F.sum("net").alias("net"),
                F.min(F.col("_start") + F.col("low")).alias("low"),
                F.max(F.col("_start") + F.col("high")).alias("high"),
                *(F.sum(name).alias(name) for name in totals),
            )
        )

    for bits in _LEVEL_BITS:
        blocks = merge_deltas(
            deltas.withColumn("_block", F.shiftright(position_col, bits)),
            [*keys, "_block"],
        )
        deltas = blocks.withColumnRenamed("_block", position_col)
    return merge_deltas(deltas, keys)


def with_preceding_max(
    df: DataFrame, keys: Sequence[str], time: Column, value: Column, output_col: str
) -> DataFrame:
    """Add ``output_col``: the maximum ``value`` of the key's rows with a strictly earlier ``time``.

    ``df`` must have one row per key and ``time``, an integer in milliseconds or microseconds.
    """
    return _with_running_aggregate(df, keys, time, value, output_col, F.max)


def with_following_min(
    df: DataFrame, keys: Sequence[str], time: Column, value: Column, output_col: str
) -> DataFrame:
    """Add ``output_col``: the minimum ``value`` of the key's rows with a strictly later ``time``.

    ``df`` must have one row per key and ``time``, an integer in milliseconds or microseconds.
    """
    return _with_running_aggregate(
        df, keys, F.bitwise_not(time), value, output_col, F.min
    )


def _with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Column,
    value: Column,
    output_col: str,
    agg_func: Callable[[str], Column],
) -> DataFrame:
    rows = df.withColumns(
        {
            "_order": order,
            "_block": F.shiftright(order, _TIME_BLOCK_BITS),
            "_value": value,
        }
    )
    block_keys = [*keys, "_block"]
    # Add one row per block with the aggregate of all earlier blocks; its null _order sorts first.
    block_prefixes = (
        rows.groupBy(*block_keys)
        .agg(agg_func("_value").alias("_value"))
        .withColumn(
            "_value", agg_func("_value").over(preceding_rows_window(keys, "_block"))
        )
    )
    return (
        rows.unionByName(block_prefixes, allowMissingColumns=True)
        .withColumn(
            output_col,
            agg_func("_value").over(preceding_rows_window(block_keys, "_order")),
        )
        .filter(F.col("_order").isNotNull())
        .drop("_order", "_block", "_value")
    )
