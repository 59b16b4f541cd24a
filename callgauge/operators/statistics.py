"""Descriptive statistics over numeric columns. Each reads the table once and skips NaN."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callgauge.functions.columns import explode_rows, column
from callgauge.functions.numbers import finite_or_null, is_finite
from callgauge.operators.percentiles import QUARTILES, approx_percentile_columns
from callgauge.sources.scratch import checkpoint

# Values in the same magnitude band differ by a factor of at most 2**_BAND_BITS.
_BAND_BITS = 8


def _nullify_non_finite(df: DataFrame) -> DataFrame:
    return df.select(*(finite_or_null(column(name)).alias(name) for name in df.columns))


def summarize_numeric_columns(
    df: DataFrame, relative_error: float = 0.001
) -> DataFrame:
    """Compute the count, min, max, mean, stddev and quartiles of each column's finite values."""

    def summarize_column(name: str) -> dict[str, Column]:
        value = column(name)
        return {
            "name": F.lit(name),
            "samples": F.count(value),
            "min": F.min(value),
            "mean": F.avg(value),
            "max": F.max(value),
            "stddev": F.stddev_samp(value),
            **approx_percentile_columns(value, QUARTILES, relative_error),
        }

    return _nullify_non_finite(df).agg(explode_rows(map(summarize_column, df.columns)))


def compute_correlations(df: DataFrame) -> DataFrame:
    """Compute the Pearson ``correlation`` of each column pair over rows where both are finite.

    The result is null if either column is constant on those rows. Pairs are unpivoted into rows,
    because the wide format has too many aggregates for Spark's codegen and takes twice as long.
    """
    pairs = list(combinations(df.columns, 2))
    pair_rows = [
        {
            "pair": F.lit(index),
            "a": F.when(column(b).isNotNull(), column(a)),
            "b": F.when(column(a).isNotNull(), column(b)),
        }
        for index, (a, b) in enumerate(pairs)
    ]
    # Compare min and max, since rounding can give a constant column a variance just above 0.
    both_vary = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    pearson = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    clamped = F.when(F.abs(pearson) > 1, F.signum(pearson)).otherwise(pearson)
    # One row of nulls keeps every pair in the result if ``df`` is empty.
    placeholder_row = df.sparkSession.range(0, 1, numPartitions=1).select()
    correlations = (
        _nullify_non_finite(df)
        .unionByName(placeholder_row, allowMissingColumns=True)
        .select(explode_rows(pair_rows))
        .groupBy("pair")
        .agg(
            F.count("a").alias("samples"),
            F.when(both_vary, clamped).alias("correlation"),
        )
    )
    return correlations.select(
        F.lit([a for a, _ in pairs])[F.col("pair")].alias("name_a"),
        F.lit([b for _, b in pairs])[F.col("pair")].alias("name_b"),
        "samples",
        "correlation",
    )


def compute_element_impact(df: DataFrame, array_col: str, value_col: str) -> DataFrame:
    """Compute the mean of ``value_col`` for rows with and without each array ``element``.

    Only rows with a finite value are included. "Without" is the total minus "with", which avoids
    joining rows to the elements they lack. The subtraction is done per magnitude band, so that very
    large values on one side do not cause precision loss for small values on the other.
    """
    # Include one null element in every row, so that the null group holds the grand total.
    elements_with_null = F.array_union(
        F.coalesce(column(array_col), F.array()), F.array(F.lit(None))
    )
    band = F.floor(F.log2(F.abs("value")) / _BAND_BITS)
    element_totals = checkpoint(
        df.filter(is_finite(value_col))
        .select(
            F.explode(elements_with_null).alias("element"),
            F.col(value_col).alias("value"),
        )
        .groupBy("element", F.coalesce(band, F.lit(0)).alias("band"))
        .agg(
            F.struct(F.count("*").alias("rows"), F.sum("value").alias("sum")).alias(
                "part"
            )
        )
        .groupBy("element")
        .agg(
            F.sum("part.rows").alias("rows"),
            F.sum("part.sum").alias("sum"),
            F.map_from_entries(F.collect_list(F.struct("band", "part"))).alias("bands"),
        )
    )

    def subtract_band_sum(_: Column, total: Column, element: Column) -> Column:
        return F.when(element.isNull(), total.sum).when(
            element.rows < total.rows, total.sum - element.sum
        )

    grand_total = (
        element_totals.filter(F.col("element").isNull())
        .select(F.struct("rows", "bands"))
        .scalar()
    )
    remainders = F.array_compact(
        F.map_values(F.map_zip_with("whole.bands", "bands", subtract_band_sum))
    )
    sum_without = F.aggregate(remainders, F.lit(0.0), lambda acc, x: acc + x)
    rows_without = F.col("whole.rows") - F.col("rows")
    return (
        element_totals.filter(F.col("element").isNotNull())
        .withColumn("whole", grand_total)
        .select(
            "element",
            F.col("rows").alias("rows_with"),
            rows_without.alias("rows_without"),
            (F.col("sum") / F.col("rows")).alias("mean_with"),
            F.try_divide(sum_without, rows_without).alias("mean_without"),
        )
    )
