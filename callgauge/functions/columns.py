"""Helpers for aliasing, stacking, hashing and summing columns."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

NESTED_TYPES = (ArrayType, MapType, StructType)


def column(name: str) -> Column:
    """Reference a top-level column by its literal name, escaping dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def alias_columns(exprs: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [expr.alias(name) for name, expr in exprs.items()]


def explode_rows(rows: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator for ``select`` that explodes each input row into one row per mapping."""
    return F.inline(F.array(*(F.struct(*alias_columns(row)) for row in rows)))


def content_hash(names: Iterable[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of the columns. Unlike plain ``xxhash64``, null positions affect it."""
    inputs = (expr for name in names for expr in (column(name).isNull(), column(name)))
    return F.xxhash64(F.lit(seed), *inputs)


def sum_or_zero(value: Column | str) -> Column:
    """Sum ``value``, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def list_total(numbers: Column | str) -> Column:
    """Sum an integer array, treating null elements and null arrays as 0."""
    zero = F.lit(0).cast("bigint")
    total = F.aggregate(numbers, zero, lambda acc, x: acc + F.coalesce(x, zero))
    return F.coalesce(total, zero)


def preceding_rows_window(partition_by: Sequence[str], order: str) -> WindowSpec:
    """Return a window over all preceding rows in the partition, excluding the current row."""
    return (
        Window.partitionBy(*partition_by)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def sum_preceding(value: str, partition_by: Sequence[str], order: str) -> Column:
    """Return the exclusive running sum of ``value`` per partition; 0 for the first row."""
    return F.coalesce(
        F.sum(value).over(preceding_rows_window(partition_by, order)), F.lit(0)
    )
