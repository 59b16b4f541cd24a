"""Compute exact order statistics per group without sorting the whole group.

The first pass builds a log-scale histogram of each group's values. Its counts identify the buckets
that can contain the result, and a second pass examines individual values in only those buckets. If
a selected bucket is too large, it is first split at a finer resolution. Every pass is a scan and a
partial aggregation, so even a group with a third of all rows does not cause task skew.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callgauge.functions.numbers import log_bucket
from callgauge.operators.lookup import Lookup

# Maximum number of rows in a bucket for it to be sorted in a single task.
MAX_SORTED_ROWS = 1_000_000

# Each resolution's buckets nest within those of the previous one. At the finest resolution, a
# bucket spans only about two million 64-bit integers, and far fewer doubles.
_RESOLUTIONS = (2**8, 2**20, 2**32, 2**42)


def bucket_extent_aggregates(frequency_col: str | None = None) -> list[Column]:
    """Return the size, min and max aggregates that tell ``refine_buckets`` when to split a bucket."""
    min_value = F.min("_value").alias("_least")
    max_value = F.max("_value").alias("_greatest")
    size = F.sum(frequency_col) if frequency_col else F.count("*")
    return [size.alias("_size"), min_value, max_value]


def extent_merge_aggregates() -> list[Column]:
    """Return the aggregates that merge a bucket's partial extents (size, min and max)."""
    min_value = F.min("_least").alias("_least")
    max_value = F.max("_greatest").alias("_greatest")
    return [F.sum("_size").alias("_size"), min_value, max_value]


def refine_buckets(
    values: DataFrame,
    group_cols: Sequence[str],
    select_initial: Callable[[DataFrame], DataFrame],
    select_refined: Callable[[DataFrame], DataFrame],
    max_sorted_rows: int = MAX_SORTED_ROWS,
) -> DataFrame:
    """Narrow each group's ``_value`` down to the individual values that the two callbacks select.

    Both callbacks receive rows with an ordered bucket id in ``_piece``, aggregate them per bucket
    with ``bucket_extent_aggregates``, and return the candidate buckets. ``select_refined`` receives
    only rows from previously selected buckets, joined with the columns of that parent bucket, whose
    id is now ``_cell``. In the result, ``_piece`` is the value itself. ``values`` is scanned once
    per pass.
    """

    def bucketize(resolution: int) -> Column:
        return log_bucket(F.col("_value"), resolution)

    needs_split = (F.col("_least") < F.col("_greatest")) & (
        F.col("_size") > max_sorted_rows
    )
    resolution, *finer_resolutions = _RESOLUTIONS
    selected_buckets = select_initial(
        values.withColumn("_piece", bucketize(resolution))
    )
    while True:
        bucket_lookup = Lookup(
            selected_buckets.withColumnRenamed("_piece", "_cell"),
            [*group_cols, "_cell"],
        )
        candidate_rows = bucket_lookup.attach_to(
            values.withColumn("_cell", bucketize(resolution))
        )
        if not finer_resolutions or bucket_lookup.table.filter(needs_split).isEmpty():
            return select_refined(candidate_rows.withColumn("_piece", F.col("_value")))
        resolution, *finer_resolutions = finer_resolutions
        selected_buckets = select_refined(
            candidate_rows.withColumn("_piece", bucketize(resolution))
        ).drop("_cell")
