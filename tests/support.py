"""Shared helpers for locating test data, querying DuckDB, building inputs and comparing results."""

import math
import os
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def get_data_dir(name: str) -> str:
    """Return the directory of a test dataset, such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def run_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table()


def query_sorted_groups(data_dir: str, sql: str) -> dict[tuple, list]:
    """Run ``sql`` and return the last column's sorted values, grouped by the other columns."""
    groups = defaultdict(list)
    for *key, value in to_tuples(run_duckdb(data_dir, sql)):
        groups[tuple(key)].append(value)
    return {key: sorted(values) for key, values in groups.items()}


def at(clock: str, day: int = 1) -> datetime:
    """Return the datetime for a time such as "12:05" on the given day of January 2019."""
    return datetime.fromisoformat(f"2019-01-{day:02d}T{clock}")


def arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from ``rows`` and a Spark DDL schema."""
    fields = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(fields.names, row, strict=True)) for row in rows], fields
    )


def write_stream_input(
    input_dir: str | Path, schema: str, rows: Iterable[Sequence]
) -> None:
    """Add a Parquet file to ``input_dir``, timestamped so a stream reads it after existing files."""
    input_dir = Path(input_dir)
    input_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(input_dir.iterdir()))
    temp_file = input_dir / "_draft"
    pq.write_table(arrow_table(schema, rows), temp_file)
    mtime = temp_file.stat().st_mtime + file_index
    os.utime(temp_file, (mtime, mtime))
    temp_file.rename(input_dir / f"{file_index}.parquet")


def to_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: Sequence) -> tuple:
    exact = [repr(cell) for cell in row if not isinstance(cell, float)]
    return exact, [f"{cell + 0.0:.6e}" for cell in row if isinstance(cell, float)]


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(
            _values_match(a[field], b[field]) for field in a
        )
    return a == b


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, with a float tolerance and NaN equal to NaN."""
    actual_rows = sorted(to_tuples(actual), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        equal = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert equal, f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, column types and rows match the DuckDB result for ``sql``."""
    actual_table = actual.toArrow()
    expected_table = run_duckdb(data_dir, sql)
    assert actual_table.column_names == expected_table.column_names
    assert actual_table.schema.types == expected_table.schema.types
    assert_rows_equal(actual_table, to_tuples(expected_table))


def assert_near_rank(
    value: float, sorted_values: Sequence, probability: float, error: float
) -> None:
    """Assert that ``value`` is present, at a relative rank within ``error`` of ``probability``."""
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    assert min_rank <= max_rank, f"{value} is not among the values"
    tolerance = error * len(sorted_values) + 1
    assert (
        min_rank - tolerance <= probability * len(sorted_values) <= max_rank + tolerance
    )


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_stages(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for each Spark stage run in the block."""
    context, stages = spark.sparkContext._jsc.sc(), []
    first_stage_id = context.dagScheduler().nextStageId()
    yield stages
    context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, context.dagScheduler().nextStageId()):
        info = spark.sparkContext.statusTracker().getStageInfo(stage_id)
        if info and info.numCompletedTasks:
            stages.append(context.statusStore().lastStageAttempt(stage_id))
