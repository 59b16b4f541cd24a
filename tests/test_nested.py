"""Test struct flattening and array expansion."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from callgauge import expand_array, flatten, flatten_struct
from callgauge.operators.nested import NO_FILL_VALUES, collect_distinct_elements
from tests.support import assert_rows_equal, to_tuples

NESTED_SCHEMA = "id int, a struct<p string, b struct<q string, r int>>"
NESTED_ROWS = [
    (1, ("x", ("y", 2))),
    (2, (None, (" ", None))),
    (3, ("x", None)),
    (4, None),
]


def test_flatten_struct_keeps_source_column_and_fills_nested_nulls(frame):
    flat_df = flatten_struct(frame(NESTED_SCHEMA, NESTED_ROWS), "a")
    assert flat_df.columns == ["id", "a", "a_p", "a_b_q", "a_b_r"]
    expected = [(1, "x", "y", 2), (2, "", " ", 0), (3, "x", "", 0), (4, "", "", 0)]
    assert_rows_equal(flat_df.drop("a"), expected)


def test_flat_columns_can_be_queried_in_sql(spark, frame):
    flatten_struct(frame(NESTED_SCHEMA, NESTED_ROWS), "a").createOrReplaceTempView(
        "flat"
    )
    assert_rows_equal(
        spark.sql("SELECT a_p, count(*) FROM flat GROUP BY a_p"), [("x", 2), ("", 2)]
    )


def test_flatten_preserves_leaf_types(frame):
    fill_values = {
        "tinyint": 0,
        "smallint": 0,
        "bigint": 0,
        "float": 0.0,
        "boolean": False,
    }
    fill_values |= {
        "decimal(5,2)": Decimal(0),
        "date": None,
        "binary": None,
        "array<int>": None,
    }
    fields = ", ".join(
        f"f{index} {data_type}" for index, data_type in enumerate(fill_values)
    )
    flat_df = flatten(frame(f"s struct<{fields}>", [(None,)]))
    assert [data_type for _, data_type in flat_df.dtypes] == list(fill_values)
    assert to_tuples(flat_df) == [tuple(fill_values.values())]


@pytest.mark.parametrize(
    "fills, expected",
    [
        (NO_FILL_VALUES, (4, None, None, None)),
        ({"string": "?"}, (4, "?", "?", None)),
        ({IntegerType(): -1}, (4, None, None, -1)),
    ],
)
def test_custom_fill_values_replace_defaults(frame, fills, expected):
    assert to_tuples(flatten(frame(NESTED_SCHEMA, [(4, None)]), fills)) == [expected]


def test_fill_value_accepts_date_or_column(frame):
    df = frame("id int, s struct<n int, d date>", [(7, None)])
    flat_df = flatten(df, {"int": F.col("id"), "date": date(2019, 1, 1)})
    assert to_tuples(flat_df) == [(7, 7, date(2019, 1, 1))]


def test_flatten_struct_is_noop_for_missing_column(frame):
    df = frame(NESTED_SCHEMA, NESTED_ROWS)
    assert flatten_struct(df, "absent") is df


def test_flatten_supports_dots_in_column_names(frame):
    flat_df = flatten(frame("`s.t` struct<`u.v` int>", [((5,),)]))
    assert (flat_df.columns, to_tuples(flat_df)) == (["s.t_u.v"], [(5,)])


def test_flatten_struct_raises_on_column_name_collision(frame):
    with pytest.raises(ValueError, match="s_n"):
        flatten_struct(frame("S_N int, s struct<n int>", []), "s")


def test_columns_of_the_wrong_type_are_rejected(frame):
    df = frame(NESTED_SCHEMA, [])
    with pytest.raises(TypeError, match="not a struct"):
        flatten_struct(df, "id")
    with pytest.raises(TypeError, match="not an array"):
        expand_array(df, "a")


def test_expand_array_infers_sorted_indicator_columns(frame):
    arrays = [["b", "a", "b"], None, ["a", None], [None], [], ["noise-free"]]
    expanded_df = expand_array(
        frame("id int, tags array<string>", list(enumerate(arrays))), "tags"
    )
    assert expanded_df.columns == ["id", "tags", "tags_a", "tags_b", "tags_noise-free"]
    assert_rows_equal(
        expanded_df.drop("tags"),
        [
            (0, 1, 1, 0),
            (1, 0, 0, 0),
            (2, 1, 0, 0),
            (3, 0, 0, 0),
            (4, 0, 0, 0),
            (5, 0, 0, 1),
        ],
    )


def test_expand_array_deduplicates_explicit_values_and_preserves_order(frame):
    df = frame("codes array<smallint>", [([200, 100],)])
    expanded_df = expand_array(df, "codes", [503, 200, 503, None]).drop("codes")
    assert (expanded_df.columns, to_tuples(expanded_df)) == (
        ["codes_503", "codes_200"],
        [(0, 1)],
    )


def test_expand_array_resolves_case_insensitive_name_collisions(spark, frame, tmp_path):
    df = frame("t_x int, t array<string>", [(8, ["A", "a_2"]), (9, ["a", "x"])])
    expand_array(df, "t").drop("t").write.parquet(f"{tmp_path}/flags")
    stored_df = spark.read.parquet(f"{tmp_path}/flags")
    assert stored_df.columns == ["t_x", "t_A", "t_a_3", "t_a_2", "t_x_2"]
    assert_rows_equal(stored_df, [(8, 1, 0, 1, 0), (9, 0, 1, 0, 1)])


def test_exceeding_max_values_raises_instead_of_truncating(frame):
    df = frame("codes array<int>", [([1, 2, 3],)])
    assert collect_distinct_elements(df, "codes", max_values=3) == [1, 2, 3]
    with pytest.raises(ValueError, match="more than 2"):
        collect_distinct_elements(df, "codes", max_values=2)
    with pytest.raises(ValueError, match="more than 2"):
        expand_array(df, "codes", max_values=2)


def test_collect_distinct_elements_has_no_default_limit(spark):
    df = spark.range(10_001).selectExpr("array(id) AS codes")
    assert collect_distinct_elements(df, "codes") == list(range(10_001))
