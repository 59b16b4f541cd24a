"""End-to-end tests from Spark-generated event logs through the ingested feeds to the monitors."""

import json
import subprocess
import sys

import pytest

from callgauge.monitoring import feeds
from callgauge.plans import get_all_jobs
from callgauge.sources.event_logs import parse_events
from callgauge.sources.log_files import ingest_log_lines
from callgauge.sources.tables import read_table, table_path
from tests import logged_application
from tests.support import assert_rows_equal, physical_plan, to_tuples

JOBS = get_all_jobs()
LOG_LINE_SCHEMA = "log_dir string, line_no bigint, line string"
FEED_JOBS = [
    name
    for name, job in JOBS.items()
    if job.__module__.split(".")[-2] in ("applications", "stream_health")
]


@pytest.fixture(scope="module")
def lines_dir(spark, tmp_path_factory):
    log_dir = tmp_path_factory.mktemp("logs")
    work_dir = tmp_path_factory.mktemp("work")
    command = [sys.executable, logged_application.__file__, log_dir, work_dir]
    subprocess.run(command, check=True, capture_output=True, timeout=300)
    ingest_log_lines(spark, str(log_dir), table_path(work_dir, "event_log_lines"))
    return str(work_dir)


@pytest.fixture(scope="module")
def feeds_dir(spark, lines_dir):
    JOBS["event_log_ingest"](spark, lines_dir, f"{lines_dir}/feeds")
    return f"{lines_dir}/feeds"


def test_monitor_reports_from_real_event_log(spark, lines_dir):
    [application] = JOBS["application_monitor_report"](spark, lines_dir).collect()
    assert application.app_name == "logged-application"
    assert (application.tasks_failed, application.max_executors) == (1, 1)
    assert (
        application.tasks_completed > 3
        and application.cpu_ns > 0
        and application.sql_ms > 0
    )

    [stream] = JOBS["stream_monitor_report"](spark, lines_dir).collect()
    assert (stream.stream_name, stream.batches, stream.input_rows) == (
        "numbers",
        1,
        100,
    )
    assert (stream.starts, stream.failures) == (2, 1)


def test_feeds_from_real_event_log_include_task_io_and_failures(spark, feeds_dir):
    assert read_table(spark, feeds_dir, "quarantine").isEmpty()
    [totals] = JOBS["task_io_totals"](spark, feeds_dir).collect()
    assert (totals.app_name, totals.records_written) == ("logged-application", 100)
    [failure] = JOBS["task_failure_signatures"](spark, feeds_dir).collect()
    assert (
        failure.reason == "ExceptionFailure"
        and "made-up failure #" in failure.signature
    )


def test_stream_failure_time_is_inferred_when_not_logged(spark, feeds_dir):
    [failure] = JOBS["stream_query_failures"](spark, feeds_dir).collect()
    assert "made-up failure 42" in failure.error_line
    assert failure.last_batch_id is None and failure.downtime_ms > 0


@pytest.mark.parametrize("name", FEED_JOBS)
def test_monitors_find_application_in_ingested_feeds(spark, feeds_dir, name):
    # The application loses no executors, and its stream is stateless and has no event times.
    expect_empty = name in (
        "executor_loss_causes",
        "stream_event_time_lag",
        "stream_state_growth",
    )
    rows = JOBS[name](spark, feeds_dir).toArrow().to_pylist()
    assert bool(rows) != expect_empty
    assert {row["app_name"] for row in rows if "app_name" in row} <= {
        "logged-application"
    }


def test_ingest_is_idempotent(spark, awkward_dir, tmp_path):
    for _ in range(2):
        summary_df = JOBS["event_log_ingest"](spark, awkward_dir, str(tmp_path))
    group_cols = ["log_dir", "app_name", "app_id"]
    for table, kind in (("quarantine", None), ("task_ends", "SparkListenerTaskEnd")):
        counts_df = summary_df.filter(summary_df.event_kind.eqNullSafe(kind)).select(
            *group_cols, "line_count"
        )
        assert_rows_equal(
            read_table(spark, tmp_path, table).groupBy(group_cols).count(),
            to_tuples(counts_df),
        )
    quarantine_df = read_table(spark, tmp_path, "quarantine").select(
        "log_dir", "line_no", "line"
    )
    assert set(to_tuples(quarantine_df)) < set(
        to_tuples(read_table(spark, awkward_dir, "event_log_lines"))
    )


def test_executor_table_totals_match_report(spark, awkward_dir, tmp_path):
    report = JOBS["application_monitor_report"](
        spark, awkward_dir, str(tmp_path)
    ).groupBy()
    outcomes = read_table(spark, tmp_path, "task_outcomes").groupBy()
    count_cols = ("tasks_completed", "tasks_failed")
    assert to_tuples(outcomes.sum(*count_cols)) == to_tuples(report.sum(*count_cols))
    totals_df = (
        read_table(spark, tmp_path, "task_distributions")
        .groupBy("measure")
        .sum("total")
    )
    totals = dict(to_tuples(totals_df))
    assert [(totals["duration_ms"], totals["cpu_ns"])] == to_tuples(
        report.sum("task_ms", "cpu_ns")
    )


def test_valid_line_requires_single_json_object_with_string_event_field(frame):
    # Synthetic malformed and edge-case lines, mapped to the expected event kind.
    expected_kinds = {
        '{"Event":"a.b$Kind","time":"noon"}': "Kind",
        ' {"Event":""} ': "",
        '{"Event":"C","time":1.5,"k":1,"k":2}': "C",
        '{"Event":"J"},{"name":"end of line"}]}junk': None,
        '{"Event":"Kind"': None,
        '{"Event":"Kind"} x': None,
        '{"Event":"Kind","Executor Info":{]"Host":"h","Total Cores":2}}': None,
        '{"Event":"Kind"},{"Event":"Kind"}': None,
        '[{"Event":"Kind"}]': None,
        '{"Event":7}': None,
        '{"event":"Kind"}': None,
        '{"inner":{"Event":"Kind"}}': None,
        "": None,
    }
    events_df = parse_events(
        frame(LOG_LINE_SCHEMA, [("log", *entry) for entry in enumerate(expected_kinds)])
    )
    assert sorted(to_tuples(events_df.select("line_no", "event_kind"))) == list(
        enumerate(expected_kinds.values())
    )


def test_validation_matches_strict_json_parser_on_corrupted_lines(frame):
    def is_valid_event(text):
        try:
            return "Event" in json.loads(text)
        except ValueError:
            return False

    # Corrupt a synthetic line by truncating it or inserting a character at every position.
    progress = {
        "id": "q",
        "sources": [{"numInputRows": 10}, {}],
        "sink": {"description": "s"},
    }
    line = json.dumps(
        {"Event": "Kind", "progress": progress, "unknown": [{"a": 1}], "time": 5}
    )
    splits = [(line[:position], line[position:]) for position in range(len(line) + 1)]
    variants = [prefix for prefix, _ in splits]
    variants += [
        prefix + char + suffix for prefix, suffix in splits for char in 'x0"{}[],:'
    ]
    events_df = parse_events(
        frame(LOG_LINE_SCHEMA, [("log", *entry) for entry in enumerate(variants)])
    )
    valid_rows = to_tuples(
        events_df.filter(events_df.event_kind.isNotNull()).select("line_no")
    )
    assert {variants[line_no] for (line_no,) in valid_rows} == set(
        filter(is_valid_event, variants)
    )


def test_lines_are_parsed_once_except_for_fallback(spark, awkward_dir):
    events_df = parse_events(read_table(spark, awkward_dir, "event_log_lines"))
    plan = physical_plan(feeds.task_ends(events_df))
    fallback_parse_count = plan.count(".stumbled) OR isnull(from_json")
    assert (plan.count("from_json") - fallback_parse_count, fallback_parse_count) == (
        1,
        1,
    )
