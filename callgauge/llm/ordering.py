"""Compute running totals over a global ordering without a single-partition sort."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callgauge.functions.columns import sum_preceding
from callgauge.llm.frames import Materializer


def with_running_totals(
    df: DataFrame,
    order: Sequence[str | Column],
    totals: Mapping[str, Column],
    materialize: Materializer,
) -> DataFrame:
    """Add a cumulative sum, including the current row, for each name and expression in ``totals``.

    Rows are range-partitioned by ``order``. Each partition computes its own cumulative sums, offset
    by the totals of the preceding partitions. The partitioned data is materialized because the
    range boundaries are sampled and would change on recomputation.
    """
    partitioned = materialize(
        df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    )
    subtotals = partitioned.groupBy("_range").agg(
        *(F.sum(v).alias(name) for name, v in totals.items())
    )
    preceding_sums = F.struct(
        *(sum_preceding(name, [], "_range").alias(name) for name in totals)
    )
    # Small enough to broadcast: one row per shuffle partition.
    offsets = F.broadcast(subtotals.select("_range", preceding_sums.alias("_before")))
    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: F.col("_before")[name] + F.sum(v).over(window)
        for name, v in totals.items()
    }
    return (
        partitioned.join(offsets, "_range")
        .withColumns(running_totals)
        .drop("_range", "_before")
    )
