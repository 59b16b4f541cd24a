"""Reshape nested columns: flatten structs and multi-hot encode arrays as 0/1 flags."""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import count
from types import MappingProxyType
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from callgauge.functions.columns import column

FillValues = Mapping[str | DataType, Any]
"""Null replacements (literals or column expressions), keyed by SQL type name or ``DataType``."""

# Default fill values by type: empty string, zero and false. Other types stay null.
DEFAULT_FILL_VALUES: FillValues = MappingProxyType(
    {
        "string": "",
        "tinyint": 0,
        "smallint": 0,
        "int": 0,
        "bigint": 0,
        "float": 0.0,
        "double": 0.0,
        "decimal": 0,
        "boolean": False,
    }
)
NO_FILL_VALUES: FillValues = MappingProxyType({})

_FLAGS_PER_METHOD = 16


class _LeafField(NamedTuple):
    name: str
    value: Column
    data_type: DataType


def _iter_leaf_fields(
    name: str, value: Column, data_type: DataType
) -> Iterator[_LeafField]:
    if not isinstance(data_type, StructType):
        yield _LeafField(name, value, data_type)
        return
    for field in data_type:
        yield from _iter_leaf_fields(
            f"{name}_{field.name}", value.getField(field.name), field.dataType
        )


def _filled(leaf: _LeafField, fill_values: FillValues) -> Column:
    type_name = leaf.data_type.simpleString()
    for key in (leaf.data_type, type_name, type_name.partition("(")[0]):
        if key in fill_values:
            return F.coalesce(leaf.value, F.lit(fill_values[key]).cast(leaf.data_type))
    return leaf.value


def _case_insensitive_key(name: str) -> str:
    """Normalize a column name to match Spark's case-insensitive name resolution."""
    uppercased = "".join(
        char.upper() if len(char.upper()) == 1 else char for char in name
    )
    return uppercased.lower().replace("i\N{COMBINING DOT ABOVE}", "i")


def _add_columns(df: DataFrame, new_columns: Sequence[tuple[str, Column]]) -> DataFrame:
    name_counts = Counter(
        _case_insensitive_key(name)
        for name in [*df.columns, *(name for name, _ in new_columns)]
    )
    if collisions := [
        name for name, _ in new_columns if name_counts[_case_insensitive_key(name)] > 1
    ]:
        raise ValueError(
            f"new columns would share their name with another column: {collisions}"
        )
    return df.select("*", *(value.alias(name) for name, value in new_columns))


def flatten_struct(
    df: DataFrame, name: str, fill_values: FillValues = DEFAULT_FILL_VALUES
) -> DataFrame:
    """Add a ``name_field_subfield`` column for every leaf field of a struct, at any depth.

    Types are preserved. If a leaf or any parent struct is null, the type's fill value is used, if
    it has one. The struct column is kept, and ``df`` is returned unchanged if ``name`` is missing.
    """
    if name not in df.columns:
        return df
    data_type = df.schema[name].dataType
    if not isinstance(data_type, StructType):
        raise TypeError(f"{name} is {data_type.simpleString()}, not a struct")
    leaves = _iter_leaf_fields(name, column(name), data_type)
    return _add_columns(
        df, [(leaf.name, _filled(leaf, fill_values)) for leaf in leaves]
    )


def flatten(df: DataFrame, fill_values: FillValues = DEFAULT_FILL_VALUES) -> DataFrame:
    """Flatten every struct column with ``flatten_struct`` and drop the original structs."""
    struct_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StructType)
    ]
    for name in struct_cols:
        df = flatten_struct(df, name, fill_values)
    return df.drop(*struct_cols)


def collect_distinct_elements(
    df: DataFrame, name: str, max_values: int | None = None
) -> list:
    """Return the sorted, distinct, non-null elements of an array column across all rows.

    Elements are collected to the driver because each one becomes a column. If ``max_values`` is
    set and exceeded, a ``ValueError`` is raised; the result is never truncated.
    """
    elements = df.select(F.explode(column(name)).alias("element"))
    distinct = (
        elements.filter(F.col("element").isNotNull()).distinct().orderBy("element")
    )
    rows = distinct.collect() if max_values is None else distinct.take(max_values + 1)
    if max_values is not None and len(rows) > max_values:
        raise ValueError(
            f"{name} holds more than {max_values} values; pass the ones to flag"
        )
    return [row.element for row in rows]


def build_flag_mapping(df: DataFrame, name: str, values: Iterable) -> dict[str, Any]:
    """Return a mapping from flag column name to value for the given ``values``.

    Flags are named ``name_value``. Spark column names are case-insensitive, so a name that collides
    with an existing column or earlier flag, ignoring case, gets a numeric suffix: ``tags_echo_2``.
    """
    requested = {
        f"{name}_{str(value).lower() if isinstance(value, bool) else value}": value
        for value in values
        if value is not None
    }
    used_names = set(map(_case_insensitive_key, df.columns))
    reserved_names = set(map(_case_insensitive_key, requested))
    flags = {}
    for flag, value in requested.items():
        if _case_insensitive_key(flag) in used_names:
            candidates = (f"{flag}_{suffix}" for suffix in count(2))
            flag = next(
                n
                for n in candidates
                if _case_insensitive_key(n) not in used_names | reserved_names
            )
        used_names.add(_case_insensitive_key(flag))
        flags[flag] = value
    return flags


def expand_array(
    df: DataFrame,
    name: str,
    values: Iterable | None = None,
    max_values: int | None = None,
) -> DataFrame:
    """Add a flag column per value: 1 if the array contains it, else 0 (including null arrays).

    If ``values`` is omitted, ``collect_distinct_elements`` finds them with an extra column scan.
    """
    data_type = df.schema[name].dataType
    if not isinstance(data_type, ArrayType):
        raise TypeError(f"{name} is {data_type.simpleString()}, not an array")

    if values is None:
        values = collect_distinct_elements(df, name, max_values)
    flags = build_flag_mapping(df, name, values)
    # Dropping null elements does not affect the flags, but makes Spark codegen emit many small
    # methods. One method with many flags is too large to JIT-compile and runs ten times slower.
    elements = (
        column(name)
        if len(flags) <= _FLAGS_PER_METHOD
        else F.array_compact(column(name))
    )

    def build_flag(value: Any) -> Column:
        contains_value = F.array_contains(
            elements, F.lit(value).cast(data_type.elementType)
        )
        return F.when(contains_value, 1).otherwise(0)

    return _add_columns(
        df, [(flag, build_flag(value)) for flag, value in flags.items()]
    )


def count_flags(df: DataFrame, flags: Mapping[str, str]) -> DataFrame:
    """Return ``value``, ``column_name`` and the counts of ``ones`` and ``zeros`` for each flag."""
    sums = F.array(*(F.sum(column(flag)) for flag in flags)).cast("array<bigint>")
    counts = df.agg(F.count("*").alias("rows"), sums.alias("sums"))
    return counts.select("rows", F.posexplode("sums").alias("index", "ones")).select(
        F.lit(list(flags.values()))
        .cast("array<string>")[F.col("index")]
        .alias("value"),
        F.lit(list(flags)).cast("array<string>")[F.col("index")].alias("column_name"),
        "ones",
        (F.col("rows") - F.col("ones")).alias("zeros"),
    )
