"""Column profiling for any table. Each profile scans the table once, regardless of column count."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StringType,
    StructField,
)

from callgauge.functions.columns import NESTED_TYPES, explode_rows, column, sum_or_zero

# 2**14 registers give a distinct count a standard error of about 0.8%.
HLL_PRECISION = 14

# Lossless type widening: distinct values stay distinct after the cast.
_WIDEST_TYPES = {
    BooleanType(): LongType(),
    ByteType(): LongType(),
    ShortType(): LongType(),
    IntegerType(): LongType(),
    FloatType(): DoubleType(),
}


def is_missing(
    value: Column, data_type: DataType, nan_is_missing: bool = False
) -> Column:
    """Return true for nulls and empty strings; whitespace and empty arrays are not missing."""
    if isinstance(data_type, StringType):
        return value.isNull() | (value == "")
    if nan_is_missing and isinstance(data_type, FloatType | DoubleType):
        return value.isNull() | F.isnan(value)
    return value.isNull()


def missing_values(
    df: DataFrame, by: Sequence[str] = (), nan_is_missing: bool = False
) -> DataFrame:
    """Return ``name``, ``row_count`` and the ``missing`` count for each group and column."""
    rows = (
        {
            "name": F.lit(field.name),
            "row_count": F.count("*"),
            "missing": F.count_if(
                is_missing(column(field.name), field.dataType, nan_is_missing)
            ),
        }
        for field in df.schema
        if field.name not in by
    )
    return df.groupBy(*by).agg(explode_rows(rows))


def column_profile(df: DataFrame) -> DataFrame:
    """Return ``name``, ``row_count``, exact non-null ``distinct_values`` and ``missing`` per column.

    The table is unpivoted with one value column per widened type, so values need no cast to string
    and shuffled rows stay narrow even for wide tables. Duplicate values are aggregated before the
    shuffle, which distributes each column's values across the cluster.
    """
    types = [_WIDEST_TYPES.get(field.dataType, field.dataType) for field in df.schema]
    value_cols = {
        dtype: f"slot_{index}" for index, dtype in enumerate(dict.fromkeys(types))
    }
    null_cols = {
        value_col: F.lit(None).cast(dtype) for dtype, value_col in value_cols.items()
    }
    cells = (
        {
            "index": F.lit(index),
            **null_cols,
            value_cols[dtype]: column(name).cast(dtype),
        }
        for index, (name, dtype) in enumerate(zip(df.columns, types))
    )
    value_counts = df.select(explode_rows(cells)).groupBy("index", *null_cols).count()

    is_not_null = F.lit(False)
    is_not_missing = F.lit(False)
    for dtype, value_col in value_cols.items():
        is_not_null |= F.col(value_col).isNotNull()
        is_not_missing |= ~is_missing(F.col(value_col), dtype)
    # Add a placeholder row with a null count per column so that an empty table reports zeros.
    placeholders = df.sparkSession.range(0, len(df.columns), numPartitions=1).toDF(
        "index"
    )
    profile = (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("index")
        .agg(
            sum_or_zero("count").alias("row_count"),
            F.count_if(is_not_null).alias("distinct_values"),
            sum_or_zero(F.when(~is_not_missing, F.col("count"))).alias("missing"),
        )
    )
    name = F.lit(df.columns)[F.col("index")].alias("name")
    return profile.select(name, "row_count", "distinct_values", "missing")


def distinct_values(df: DataFrame) -> DataFrame:
    """Return ``name`` and the exact number of ``distinct`` non-null values per column.

    Structs and arrays are compared as whole values. The empty string and NaN each count as one.
    """
    return column_profile(df).select("name", F.col("distinct_values").alias("distinct"))


def approx_distinct_values(df: DataFrame, precision: int = HLL_PRECISION) -> DataFrame:
    """Return ``name``, estimated ``distinct_values`` and the exact ``non_null`` count per column.

    Each task shuffles one small HyperLogLog sketch per column instead of the raw values.
    """
    rows = (
        {
            "name": F.lit(field.name),
            "distinct_values": F.hll_sketch_estimate(
                F.hll_sketch_agg(_hash_field(field), precision)
            ),
            "non_null": F.count(column(field.name)),
        }
        for field in df.schema
    )
    return df.agg(explode_rows(rows))


def _hash_field(field: StructField) -> Column:
    value = column(field.name)
    if isinstance(field.dataType, MapType):
        value = F.sort_array(F.map_entries(value))
    if isinstance(field.dataType, NESTED_TYPES):
        # Spark's hash functions skip nested nulls, so (1, null) and (null, 1) would collide.
        value = F.to_json(value)
    return F.when(value.isNotNull(), F.xxhash64(value))


def get_top_values(df: DataFrame, places: int = 10) -> DataFrame:
    """Return each column's most frequent non-missing values as strings, breaking ties by value.

    Outputs ``name``, ``place``, ``value``, ``occurrences`` and ``share``. Spark applies the limit
    on ``place`` within each task first, so only each task's top values reach the final ranking.
    """
    cells = (
        {"name": F.lit(name), "value": column(name).cast("string")}
        for name in df.columns
    )
    counts = (
        df.select(explode_rows(cells))
        .filter(F.col("value") != "")
        .groupBy("name", "value")
        .agg(F.count("*").alias("occurrences"))
    )
    window_spec = Window.partitionBy("name").orderBy(F.desc("occurrences"), "value")
    top_values = counts.withColumn("place", F.row_number().over(window_spec)).filter(
        F.col("place") <= places
    )
    column_totals = counts.groupBy("name").agg(F.sum("occurrences").alias("total"))
    share = (F.col("occurrences") / F.col("total")).alias("share")
    return top_values.join(F.broadcast(column_totals), "name").select(
        "name", "place", "value", "occurrences", share
    )
