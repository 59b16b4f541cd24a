"""Small tables with the real schemas and hostile content, all of it made up for the tests.

Values come from short pools, so ties, repeats and boundary cases are the rule: nulls at every
level, NaN and infinities, keys that differ only in case or padding, and times on window edges.
"""

import json
import math
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import get_data_dir

# Table name -> (row count, space-separated non-nullable columns).
TABLES = {
    "call_metrics": (6000, "arrived_at"),
    "call_scores": (900, "call_id scored_ms"),
    "user_profiles": (120, ""),
    "library_books": (200, ""),
    "task_ends": (
        900,
        "app_id app_name attempt executor_id failed finish_ms launch_ms stage_attempt stage_id "
        "task_id task_index",
    ),
    "executor_changes": (70, "app_id app_name executor_id kind time_ms"),
    "sql_events": (500, "app_id app_name execution_id kind time_ms"),
    "stream_progress": (500, "app_name batch_id query_id run_id trigger_ms"),
    "stream_lifecycle": (260, "app_name kind query_id run_id time_ms"),
    "event_log_lines": (900, "line line_no log_dir"),
}

NEW_YEAR = datetime(2019, 1, 1)
NEW_YEAR_MS = 1_546_300_800_000
DAY_MS = 86_400_000
EDGE_CASE_STRINGS = [
    "a",
    "A",
    "a ",
    "",
    " ",
    "é",
    "e\u0301",
    "x/y=z%",
    "dot.ted",
    "back`tick",
    "it's",
    "静",
]
EDGE_CASE_FLOATS = [math.nan, math.inf, -math.inf, 0.0, -0.0]
TIMESTAMPS_MS = [
    NEW_YEAR_MS + offset
    for offset in (0, 1, 2, 999, 65_536, 5_000_000, DAY_MS, 9 * DAY_MS)
]
REPORTED_TIMES = [
    "2019-01-01T19:18:05.000Z",
    "2019-03-10T02:30:00.123Z",
    "1970-01-01T00:00:00.000Z",
    "1969-12-31T23:59:59.999Z",
    "2019-02-30T00:00:00.000Z",
    "2019-01-01T24:00:00.000Z",
    "2019-01-01T19:18:60.000Z",
    "2019-01-01T19:18:05Z",
    "2019-01-01T19:18:05.000Z\n",
    "2019-01-01 19:18:05.000",
    "",
]

VALUE_POOLS_BY_COLUMN = {
    "metric": ["packet_loss_pct"] * 5
    + ["jitter_ms", "Jitter_MS", "rtp/reordered", "", "m" * 300],
    "country_code": ["MX"] * 4 + ["mx", "NA", ""],
    "call_direction": ["inbound", "outbound", ""],
    "arrived_at": [
        NEW_YEAR + timedelta(days=day, microseconds=offset)
        for day in (-1, 0, 1, 3)
        for offset in (0, 1, 3_000_000, 40_000_000_000, 86_399_999_999)
    ],
    "call_id": list(range(-5, 300)),
    "start_ms": [-1, 0, -(2**62), 2**62, -62_135_596_800_000, 253_402_300_800_000]
    + [
        NEW_YEAR_MS + day * DAY_MS + offset
        for day in range(-1, 5)
        for offset in (-1, 0)
    ],
    "scored_ms": [
        NEW_YEAR_MS + day * DAY_MS + offset for day in (0, 3) for offset in (-1, 0, 7)
    ],
    "sip_codes": [200, 408, 486, 503, 100, -1],
    "app_id": ["app-1", "app-1", "APP-1", "", "app-2"],
    "app_name": ["nightly", ""],
    "executor_id": ["1", "2", "10", "01", ""],
    "stage_id": [0, 1],
    "stage_attempt": [0, 0, 1],
    "task_id": list(range(30)),
    "execution_id": list(range(-2, 30)),
    "batch_id": list(range(12)),
    "query_id": [f"query-{i}" for i in range(8)] + [""],
    "run_id": ["run-1", "run-1", "run-1", "run-2", "run-3"],
    "reason": ["Success"] * 6 + ["success", "TaskKilled", "Resubmitted", ""],
    "error_text": [
        "lost 12 of 34\n\tat",
        "lost 6 of 7",
        "\nlate",
        "",
        "a\r\nb",
        "٣ 😀",
        "\uffff",
    ],
    "total": [0, 299_999, 300_000, 300_001, 900_000],
    "start_offset": ["1", "2", "3", ""],
    "end_offset": ["1", "2", "4", "5", ""],
    **dict.fromkeys(
        ["time_ms", "launch_ms", "finish_ms", "trigger_ms"], [*TIMESTAMPS_MS, -1]
    ),
    **dict.fromkeys(["min", "avg", "max", "watermark"], REPORTED_TIMES),
    "input_rate": [*EDGE_CASE_FLOATS, 0.5, 1.5, 2.5, 3.5, -1.5, 2.4999, 1e300],
    "processed_rate": [*EDGE_CASE_FLOATS, 0.5, 7.5, 100.25, -1e300],
}
KINDS = {
    "executor_changes": ["added", "added", "removed", "removed", "Added"],
    "sql_events": ["start", "start", "end", "end", "END"],
    "stream_lifecycle": ["started", "started", "terminated", "terminated", "idle"],
}


def _random_reading_time(rng: Random, column: str) -> object:
    if column == "value":
        edge_value = rng.choice(
            [*EDGE_CASE_FLOATS, 3.0, -40.0, 10.0 ** rng.randrange(2, 6)]
        )
        return edge_value if rng.random() < 0.1 else round(rng.gauss(4, 1), 1)
    if rng.random() < 0.02:
        return datetime(1970, 1, 1) + timedelta(
            milliseconds=rng.choice([-DAY_MS, -1, 0])
        )
    minutes = 5 * rng.randrange(288) if rng.random() < 0.7 else 5 * rng.randrange(-9, 9)
    offset_ms = rng.choice([0, 0, -1, 1, 61_000])
    day = rng.choice([-1, 0, 1, 3])
    return NEW_YEAR + timedelta(days=day, minutes=minutes, milliseconds=offset_ms)


def _cell(
    rng: Random, table: str, column: str, dtype: pa.DataType, nullable: bool
) -> object:
    if nullable and rng.random() < 0.1:
        return None
    if pa.types.is_struct(dtype):
        return {
            field.name: _cell(rng, table, field.name, field.type, True)
            for field in dtype
        }
    if pa.types.is_list(dtype):
        length = rng.randrange(4)
        return [
            _cell(rng, table, column, dtype.value_type, True) for _ in range(length)
        ]
    if table == "call_metrics" and column in ("value", "event_time"):
        return _random_reading_time(rng, column)
    if pool := (
        KINDS.get(table) if column == "kind" else VALUE_POOLS_BY_COLUMN.get(column)
    ):
        return rng.choice(pool)
    if pa.types.is_floating(dtype):
        is_edge_case = rng.random() < 0.15
        return (
            rng.choice(EDGE_CASE_FLOATS) if is_edge_case else rng.randrange(-2, 40) / 4
        )
    if pa.types.is_integer(dtype):
        return rng.randrange(-2, 50)
    pools_by_type = {
        pa.string(): EDGE_CASE_STRINGS,
        pa.bool_(): [True, False],
        pa.date32(): [date(2018, 5, 20)],
    }
    return rng.choice(pools_by_type[dtype])


def _random_event(rng: Random) -> dict:
    def sample_fields(fields: dict) -> dict:
        return {key: value for key, value in fields.items() if rng.random() < 0.85}

    def generate_source() -> dict:
        rates = [0.5, 1.25, 2.0, 10, "NaN", "Infinity", None]
        return sample_fields(
            {
                "numInputRows": rng.choice([0, 7, 2**40]),
                "inputRowsPerSecond": rng.choice(rates),
                "processedRowsPerSecond": rng.choice(rates),
            }
        )

    time_ms = rng.choice(TIMESTAMPS_MS)
    query = {
        "id": rng.choice(["q1", "q2", "", None]),
        "name": rng.choice([*EDGE_CASE_STRINGS, None]),
    }
    task_info = {
        "Launch Time": NEW_YEAR_MS,
        "Finish Time": time_ms,
        "Failed": rng.random() < 0.3,
    }
    task_metrics = {
        "Executor CPU Time": 2**40,
        "JVM GC Time": 3,
        "Disk Bytes Spilled": 2**33,
    }
    execution = {"executionId": rng.choice([None, *range(6)]), "time": time_ms}
    streaming_prefix = "org.apache.spark.sql.streaming.StreamingQueryListener$"
    payloads_by_type = {
        "SparkListenerApplicationStart": {
            "App Name": rng.choice(EDGE_CASE_STRINGS),
            "App ID": str(time_ms),
        },
        "SparkListenerTaskEnd": {
            "Task Info": sample_fields(task_info),
            "Task Metrics": sample_fields(task_metrics),
        },
        "SparkListenerExecutorAdded": {"Timestamp": time_ms, "Executor ID": "1"},
        "SparkListenerExecutorRemoved": {"Timestamp": time_ms, "Executor ID": "1"},
        "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart": execution,
        "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionEnd": execution,
        f"{streaming_prefix}QueryStartedEvent": query
        | {"timestamp": REPORTED_TIMES[0]},
        f"{streaming_prefix}QueryTerminatedEvent": {
            "id": query["id"],
            "exception": query["name"],
        },
        f"{streaming_prefix}QueryProgressEvent": {
            "progress": sample_fields(
                query
                | {"sources": [generate_source() for _ in range(rng.randrange(3))]}
            )
        },
        "demo.Odd$Thing": {
            "time": "noon",
            "progress": [1],
            "Task Info": 5,
            "id": {"a": 1},
        },
        "ends.with.": {},
    }
    event_type = rng.choice(list(payloads_by_type))
    return {"Event": event_type, **sample_fields(payloads_by_type[event_type])}


def _random_log_lines(rng: Random, count: int) -> list[dict]:
    def corrupt_line(line: str) -> str:
        # These corruption patterns are synthetic.
        invalid_lines = [
            "",
            "  ",
            "log rolled over",
            "{}",
            '{"Event":null}',
            '{"Event":5}',
            '"Event"',
        ]
        return rng.choice(
            [
                line[: rng.randrange(len(line))],
                line + " x",
                line + line,
                f"[{line}]",
                line + "]",
            ]
            + [
                line.replace('"', "'"),
                f" {line}\t",
                line.replace("Start", "St\\u0061rt"),
                *invalid_lines,
            ]
        )

    rows = [{"log_dir": "only-junk", "line_no": 0, "line": "?"}]
    for position in rng.sample(range(-count, count), count):
        line = json.dumps(_random_event(rng))
        rows.append(
            {
                "log_dir": rng.choice(["hot"] * 20 + [f"log-{i}" for i in range(40)]),
                "line_no": position**5,
                "line": corrupt_line(line) if rng.random() < 0.2 else line,
            }
        )
    return rows


def _read_schema(table: str) -> pa.Schema:
    return pq.read_schema(Path(get_data_dir("sf0.001")) / f"{table}.parquet")


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    """Write each table as a directory of three Parquet files and return ``output_dir``."""
    rng = Random(seed)
    for table, (row_count, non_null_spec) in TABLES.items():
        schema, non_null_cols = _read_schema(table), non_null_spec.split()
        if table == "event_log_lines":
            rows = _random_log_lines(rng, row_count)
        else:
            rows = [
                {
                    f.name: _cell(
                        rng, table, f.name, f.type, f.name not in non_null_cols
                    )
                    for f in schema
                }
                for _ in range(row_count)
            ]
            rows += rng.sample(rows, row_count // 10)
        if table == "call_metrics":
            arrival_times = VALUE_POOLS_BY_COLUMN["arrived_at"]
            rows += [
                row | {"arrived_at": rng.choice(arrival_times)} for row in rows[::10]
            ]
        path = output_dir / f"{table}.parquet"
        path.mkdir()
        for part in range(3):
            pq.write_table(
                pa.Table.from_pylist(rows[part::3], schema), path / f"{part}.parquet"
            )
    return str(output_dir)


def write_empty_tables(output_dir: Path) -> str:
    """Write an empty Parquet file for each table and return ``output_dir``."""
    for table in TABLES:
        pq.write_table(
            _read_schema(table).empty_table(), output_dir / f"{table}.parquet"
        )
    return str(output_dir)
