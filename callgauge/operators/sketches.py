"""Compact sketch summaries that can be stored and later merged across days or batches."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callgauge.functions.columns import explode_rows, alias_columns
from callgauge.functions.numbers import is_finite
from callgauge.operators.percentiles import percentile_labels
from callgauge.operators.profile import HLL_PRECISION

# A KLL sketch of this size retains about 3,000 values and has a rank error of about 0.3%.
KLL_SIZE = 1024


def build_value_summaries(
    df: DataFrame, value_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the exact count, min and max and a KLL ``sketch`` of each group's finite values."""
    return (
        df.filter(is_finite(value_col))
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("samples"),
            F.min(value_col).alias("min"),
            F.max(value_col).alias("max"),
            F.kll_sketch_agg_double(F.col(value_col).cast("double"), KLL_SIZE).alias(
                "sketch"
            ),
        )
    )


def compute_trailing_percentiles(
    summaries: DataFrame,
    keys: Sequence[str],
    date_col: str,
    days: int,
    probabilities: Iterable[float],
) -> DataFrame:
    """Compute count, min, max and percentiles over the ``days`` days ending on each summary date."""
    merged = _merge_trailing_days(
        summaries,
        keys,
        date_col,
        days,
        {
            "samples": F.sum("samples"),
            "min": F.min("min"),
            "max": F.max("max"),
            "sketch": F.kll_merge_agg_double("sketch", KLL_SIZE),
        },
    )
    percentile_cols = {
        label: F.kll_sketch_get_quantile_double("sketch", F.lit(probability))
        for label, probability in percentile_labels(probabilities).items()
    }
    return merged.withColumns(percentile_cols).drop("sketch")


def build_measure_summaries(
    df: DataFrame,
    group_cols: Sequence[str],
    label_col: str,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Compute exact statistics and a KLL ``sketch`` per group and integer measure.

    ``label_col`` holds the measure name. ``total`` is a decimal so that sums of 64-bit integers do
    not overflow. Measures are unpivoted after aggregation to avoid multiplying the input rows.
    """
    summaries = explode_rows(
        {
            label_col: F.lit(name),
            "samples": F.count(value),
            "min": F.min(value),
            "max": F.max(value),
            "total": F.sum(value.cast("decimal(38,0)")),
            "sketch": F.kll_sketch_agg_bigint(value, KLL_SIZE),
        }
        for name, value in measures.items()
    )
    return df.groupBy(*group_cols).agg(summaries).filter(F.col("samples") > 0)


def merge_measure_summaries(
    summaries: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Merge ``build_measure_summaries`` rows into one per group, keeping the same sketch size."""
    return summaries.groupBy(*group_cols).agg(
        F.sum("samples").alias("samples"),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
        F.sum("total").alias("total"),
        F.kll_merge_agg_bigint("sketch", KLL_SIZE).alias("sketch"),
    )


def measure_percentiles(probabilities: Iterable[float]) -> dict[str, Column]:
    """Return percentile expressions for ``build_measure_summaries`` rows, keyed by label."""
    return {
        label: F.kll_sketch_get_quantile_bigint("sketch", F.lit(probability))
        for label, probability in percentile_labels(probabilities).items()
    }


def build_distinct_summaries(
    df: DataFrame, value_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the non-null ``row_count`` and an HLL ``sketch`` of distinct values per group."""
    return (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(F.xxhash64(value_col), HLL_PRECISION).alias("sketch"),
        )
    )


def count_trailing_distinct(
    summaries: DataFrame, keys: Sequence[str], date_col: str, days: int
) -> DataFrame:
    """Estimate distinct counts for each date (``on_day``) and its trailing ``days`` (``in_span``)."""
    is_current_day = F.col("age") == 0
    return _merge_trailing_days(
        summaries,
        keys,
        date_col,
        days,
        {
            "row_count": F.sum(F.when(is_current_day, F.col("row_count"))),
            "on_day": F.hll_sketch_estimate(
                F.hll_union_agg(F.when(is_current_day, F.col("sketch")))
            ),
            "in_span": F.hll_sketch_estimate(F.hll_union_agg("sketch")),
        },
    )


def _merge_trailing_days(
    summaries: DataFrame,
    keys: Sequence[str],
    date_col: str,
    days: int,
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Merge summaries over a trailing window, keeping only dates that have their own summary."""
    if days < 1:
        raise ValueError("days must be at least 1")
    return (
        summaries.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .groupBy(*keys, F.date_add(date_col, F.col("age")).alias(date_col))
        .agg(*alias_columns(aggregates), F.min("age").alias("youngest"))
        .filter(F.col("youngest") == 0)
        .drop("youngest")
    )
