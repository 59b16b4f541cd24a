"""DataFrame helpers shared by the operators: intermediate tables, row keys and skew-safe joins."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, NumericType, StringType

from callgauge.functions.columns import column
from callgauge.session import session_settings
from callgauge.sources.scratch import temporary_folder
from callgauge.sources.tables import write_table

# Materializes a DataFrame in the shared directory and returns the written table.
Materializer = Callable[[DataFrame], DataFrame]

_WORKSPACE_SETTINGS = {
    # Split the rows of a skewed join key across tasks, even at the cost of an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A step's shuffle files are no longer needed once its table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a materializer whose tables survive executor loss and are deleted on exit.

    Any result needed after the block must be checkpointed inside it.
    """
    with temporary_folder(spark, label) as temp_dir, session_settings(
        spark, _WORKSPACE_SETTINGS
    ):
        yield lambda df: write_table(df, f"{temp_dir}/{uuid.uuid4().hex}")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {existing.lower() for existing in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_fields(df: DataFrame, struct: Column, names: Sequence[str]) -> DataFrame:
    """Add the fields ``names`` of ``struct`` as columns, replacing columns of the same names."""
    struct_column = unique_column_name(df, "fields")
    fields = {name: F.col(struct_column)[name] for name in names}
    return df.withColumn(struct_column, struct).withColumns(fields).drop(struct_column)


def text_or_empty(name: str) -> Column:
    """Cast a column to string, mapping null to an empty string and invalid UTF-8 to U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column(name).cast("string")), F.lit(""))


def bytes_or_empty(name: str) -> Column:
    """Cast a text column to binary, mapping null to empty bytes."""
    return F.coalesce(column(name).cast("binary"), F.lit(b""))


def row_key(df: DataFrame, id_column: str) -> Column:
    """Return a struct of a row's ``id`` and ``content`` hash, equal only for duplicate rows.

    It serves as a surrogate key when ids may be null or duplicated. Unlike a row number, it is
    deterministic across scans and retries.
    """
    hash_inputs = []
    for field in df.schema:
        value = column(field.name)
        is_hashable = isinstance(field.dataType, StringType | BinaryType | NumericType)
        hash_inputs += [value.isNull(), value if is_hashable else value.cast("string")]
    return F.struct(
        column(id_column).alias("id"), F.xxhash64(*hash_inputs).alias("content")
    )


def skew_safe_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    on: Column | None = None,
) -> DataFrame:
    """Join the non-key columns of ``lookup`` to ``df`` by ``key``; ``on`` overrides the left key.

    ``df`` may be arbitrarily skewed. Adaptive query execution splits a hot key only if both sides
    come directly from a shuffle, which a freshly aggregated table does not. The null-safe join
    partitions differently from any aggregation, so it forces a separate shuffle on each side.
    """
    struct_column = unique_column_name(df, "attached")
    right_key = unique_column_name(df, "attached_key")
    value_columns = [name for name in lookup.columns if name != key]
    values = [F.struct(*value_columns).alias(struct_column)] if value_columns else []
    packed = lookup.select(F.col(key).alias(right_key), *values)
    left_key = column(key) if on is None else on
    joined = df.join(packed, left_key.eqNullSafe(F.col(right_key)), how)
    return joined.withColumns(
        {name: F.col(struct_column)[name] for name in value_columns}
    ).drop(struct_column, right_key)


def replicate_rows(df: DataFrame, id_column: str, counts: DataFrame) -> DataFrame:
    """Repeat each distinct row per ``counts``, which has ``key`` (a ``row_key``) and ``times``."""
    key_column = unique_column_name(df, "key")
    count_column = unique_column_name(df, "times")
    counts = counts.select(
        F.col("key").alias(key_column), F.col("times").cast("int").alias(count_column)
    )
    # Identical key types on both sides let the deduplication and the join share one shuffle.
    return (
        df.withColumn(
            key_column, row_key(df, id_column).cast(counts.schema[key_column].dataType)
        )
        .dropDuplicates([key_column])
        .join(counts, key_column)
        .withColumn(
            count_column, F.explode(F.array_repeat(F.lit(0), F.col(count_column)))
        )
        .select(*map(column, df.columns))
    )
