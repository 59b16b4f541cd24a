"""Labelled percentiles per group: approximate in one pass, or exact without a large sort."""

import math
from collections.abc import Iterable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callgauge.functions.columns import (
    explode_rows,
    column,
    alias_columns,
    sum_preceding,
)
from callgauge.operators.lookup import Lookup
from callgauge.operators.zoom import (
    MAX_SORTED_ROWS,
    bucket_extent_aggregates,
    refine_buckets,
)

# Default to quartiles, with a rank error of up to 25% of the sample count.
QUARTILES = (0.25, 0.5, 0.75)
DEFAULT_RELATIVE_ERROR = 0.25

# Pre-aggregation barely reduces a group this small, spread over many tasks and hundreds of buckets.
# It is also the most rows a Spark window buffers by default before using an external sorter.
_SMALL_GROUP_ROWS = 4096


def percentile_labels(probabilities: Iterable[float]) -> dict[str, float]:
    """Map labels such as ``p50`` and ``p99.9`` to their probabilities, in ascending order."""
    ordered = sorted(set(map(float, probabilities)))
    if not ordered or not all(0 <= p <= 1 for p in ordered):
        raise ValueError("give at least one probability, each between 0 and 1")
    return {f"p{(Decimal(repr(p)) * 100).normalize():f}": p for p in ordered}


def approx_percentile_columns(
    value: Column | str, probabilities: Iterable[float], relative_error: float
) -> dict[str, Column]:
    """Return one aggregate per label; Spark computes them all from a single mergeable sketch.

    Each result is an input value whose rank is off by at most ``relative_error`` times the number
    of values. The sketch uses half of that error budget, which leaves room for merge error.
    """
    if not 0 < relative_error <= 1:
        raise ValueError("relative_error must be above 0 and at most 1")
    labels = percentile_labels(probabilities)
    estimates = F.percentile_approx(
        value, list(labels.values()), math.ceil(2 / relative_error)
    )
    return {label: estimates[index] for index, label in enumerate(labels)}


def percentiles(
    df: DataFrame,
    value: Column | str,
    probabilities: Iterable[float] = QUARTILES,
    relative_error: float = DEFAULT_RELATIVE_ERROR,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``percentile`` (the label), ``value`` and ``samples`` per group and probability.

    Nulls and NaN are ignored, and groups with no valid values are omitted. Set
    ``relative_error`` to 0 for exact percentiles.
    """
    labels = percentile_labels(probabilities)
    if relative_error == 0:
        wide = exact_percentiles(df, value, labels.values(), by)
    else:
        aggregates = approx_percentile_columns(
            "_value", labels.values(), relative_error
        )
        wide = (
            _select_valid_values(df, value, by)
            .groupBy(*by)
            .agg(F.count("*").alias("samples"), *alias_columns(aggregates))
            .filter(F.col("samples") > 0)
        )
    rows = (
        {"percentile": F.lit(label), "value": column(label).cast("double")}
        for label in labels
    )
    return wide.select(*by, explode_rows(rows), "samples")


def exact_percentiles(
    df: DataFrame,
    value: Column | str,
    probabilities: Iterable[float],
    by: Sequence[str] = (),
    max_sorted_rows: int = MAX_SORTED_ROWS,
    frequency: str | None = None,
    group_sizes: DataFrame | None = None,
) -> DataFrame:
    """Return one row per group with ``samples`` and, per label, the value at rank ``ceil(p * n)``.

    Instead of sorting a group, this iteratively refines the bucket containing each target rank.
    That usually scans ``df`` twice, so checkpoint it first if it is expensive to compute. For
    pre-aggregated input, ``frequency`` names the column holding the count each row represents.

    If many groups are small, pass ``group_sizes`` with each group's row count in ``df`` as
    ``size``. Small groups are then sorted in one shuffle, and the selected buckets of the rest are
    usually few enough to broadcast. The sizes affect only performance, never the result.
    """
    labels = percentile_labels(probabilities)
    extent_aggs = bucket_extent_aggregates(frequency)

    def compute_rank(probability: float) -> Column:
        fractional_rank = F.col("samples").cast("decimal(19,0)") * F.lit(
            Decimal(repr(probability))
        )
        return F.greatest(F.ceil(fractional_rank).cast("bigint"), F.lit(1))

    def select_target_buckets(buckets: DataFrame) -> DataFrame:
        with_offsets = buckets.withColumns(
            {
                "_below": sum_preceding("_size", by, "_piece"),
                "samples": F.sum("_size").over(Window.partitionBy(*by)),
            }
        )
        target_ranks = explode_rows(
            {"_label": F.lit(label), "_rank": compute_rank(p)}
            for label, p in labels.items()
        )
        return _select_rank_buckets(with_offsets.select("*", target_ranks))

    def select_initial_buckets(rows: DataFrame) -> DataFrame:
        return select_target_buckets(rows.groupBy(*by, "_piece").agg(*extent_aggs))

    def select_sub_buckets(rows: DataFrame) -> DataFrame:
        buckets = rows.groupBy(*by, "samples", "_label", "_rank", "_piece").agg(
            *extent_aggs
        )
        offset = sum_preceding("_size", [*by, "_label"], "_piece")
        return _select_rank_buckets(buckets.withColumn("_below", offset))

    values = _select_valid_values(df, value, [*by, frequency] if frequency else by)
    large, small = _split_by_group_size(
        values, by, group_sizes, min(_SMALL_GROUP_ROWS, max_sorted_rows)
    )
    selected = refine_buckets(
        large, by, select_initial_buckets, select_sub_buckets, max_sorted_rows
    )
    if small is not None:
        size = F.col(frequency) if frequency else F.lit(1)
        buckets = small.select(
            *by, F.col("_value").alias("_piece"), size.alias("_size")
        )
        selected = selected.unionByName(
            select_target_buckets(buckets), allowMissingColumns=True
        )
    aggregates = {
        label: F.max(F.when(F.col("_label") == label, F.col("_piece")))
        for label in labels
    }
    return selected.groupBy(*by, "samples").agg(*alias_columns(aggregates))


def _select_valid_values(
    df: DataFrame, value: Column | str, by: Sequence[str]
) -> DataFrame:
    value = F.col(value) if isinstance(value, str) else value
    return df.filter(value.isNotNull() & ~F.isnan(value)).select(
        *by, value.alias("_value")
    )


def _split_by_group_size(
    values: DataFrame, by: Sequence[str], sizes: DataFrame | None, threshold: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into large and small groups. Without a broadcastable lookup, all count as large."""
    if sizes is None:
        return values, None
    large_groups = Lookup(
        sizes.filter(F.col("size") > threshold).select(
            *by, F.lit(True).alias("_large")
        ),
        by,
    )
    if not large_groups.fits_broadcast:
        return values, None
    small_group_rows = large_groups.attach_to(values, "left").filter(
        F.col("_large").isNull()
    )
    return large_groups.attach_to(values).drop("_large"), small_group_rows.drop(
        "_large"
    )


def _select_rank_buckets(buckets: DataFrame) -> DataFrame:
    """Keep the buckets that contain their target rank, and make the rank relative to the bucket."""
    with_relative_rank = buckets.withColumn(
        "_rank", F.col("_rank") - F.col("_below")
    ).drop("_below")
    return with_relative_rank.filter(F.col("_rank").between(1, F.col("_size")))
