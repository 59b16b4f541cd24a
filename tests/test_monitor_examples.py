"""Test the monitoring jobs on small synthetic inputs with hand-computed expected results.

The inputs cover threshold boundaries and ties, so changing any such rule fails a test.
"""

import json
import math
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from callgauge.plans import get_all_jobs
from tests.support import assert_rows_equal, at, get_data_dir, to_tuples

HOUR = 3_600_000
TASK_END = "SparkListenerTaskEnd"
DEFAULTS = {
    **dict.fromkeys(
        ["app_name", "app_id", "executor_id", "query_id", "run_id", "log_dir"], "a"
    ),
    **dict.fromkeys(
        ["task_id", "stage_id", "stage_attempt", "launch_ms", "batch_id"], 0
    ),
    "failed": False,
    "metric": "m",
}


def rows(column_names, *values):
    return [dict(zip(column_names.split(), row, strict=True)) for row in values]


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on the given rows per table. Omitted columns use their default or null."""

    def run_job(name, **tables):
        for table, input_rows in tables.items():
            schema = pq.read_schema(f"{get_data_dir('sf0.001')}/{table}.parquet")
            records = [DEFAULTS | row for row in input_rows]
            pq.write_table(
                pa.Table.from_pylist(records, schema), tmp_path / f"{table}.parquet"
            )
        return get_all_jobs()[name](spark, str(tmp_path))

    return run_job


def make_log_lines(*events):
    return rows("line_no line", *enumerate(map(json.dumps, events)))


def test_stragglers_exceed_three_times_median_duration(run):
    durations = [(1, 10), (2, 10), (3, 10), (4, 10), (5, 30), (7, 31), (6, 31), (6, 2)]
    task_ends = [(*task, "Success") for task in durations] + [(8, 99, "TaskKilled")]
    tasks = rows("task_id finish_ms reason", *task_ends)
    assert_rows_equal(
        run("stage_stragglers", task_ends=tasks), [("a", 0, 0, 7, 10, 31, 2, 6)]
    )


def test_back_to_back_tasks_are_not_concurrent(run):
    intervals = [(1, 0, 10), (1, 0, 10), (2, 10, 20), (3, 5, 15), (4, 7, 7)]
    tasks = rows("task_id launch_ms finish_ms", *intervals)
    assert_rows_equal(
        run("task_concurrency_peaks", task_ends=tasks), [("a", "a", 3, 30, 2)]
    )


def test_memory_pressure(run):
    fields = "disk_spilled memory_spilled peak_memory gc_ms run_ms"
    metrics = [
        *rows(fields, (1, 0, 7, 10, 100), (0, 2, 9, None, 50), (0, None, 8, 20, 50)),
        None,
    ]
    result = run("stage_memory_pressure", task_ends=[{"metrics": m} for m in metrics])
    assert_rows_equal(result, [("a", 0, 0, 3, 2, 1, 2, 9, 15.0)])


@pytest.mark.parametrize(
    "tasks, failures, other_failures, z, suspect",
    [(8, 8, 0, 4.0, True), (7, 7, 0, 14**0.5, False), (120, 60, 30, 4.0, False)],
)
def test_suspect_host_requires_high_z_score_and_over_double_failure_rate(
    run, tasks, failures, other_failures, z, suspect
):
    failure_counts = (("h", failures), ("other", other_failures), (None, tasks))
    ends = rows(
        "host failed",
        *((host, n < k) for host, k in failure_counts for n in range(tasks)),
    )
    result = run("host_failure_outliers", task_ends=ends).filter("host = 'h'")
    host_rate = failures / tasks
    other_hosts_rate = other_failures / tasks
    assert_rows_equal(
        result, [("h", tasks, failures, host_rate, other_hosts_rate, z, suspect)]
    )


def test_executor_loss_uses_first_removal_reason(run):
    removals = [
        ("1", 5, "exit 137"),
        ("1", 9, "idle"),
        ("2", 5, "exit 1"),
        ("3", 5, "idle"),
    ]
    changes = rows(
        "kind executor_id time_ms reason", *(("removed", *row) for row in removals)
    )
    ends = [
        ("1", 1, 4, "Resubmitted"),
        ("1", 1, 6, "ExecutorLostFailure"),
        ("3", 2, 50, "Success"),
    ]
    tasks = rows(
        "executor_id task_id finish_ms reason", *ends, ("2", 3, 1, "Resubmitted")
    )
    result = run("executor_loss_causes", executor_changes=changes, task_ends=tasks)
    assert_rows_equal(result, [("exit #", 2, 1, 2, 7), ("idle", 1, 1, 0, 0)])


def test_executor_lifetime_ends_at_removal_or_last_activity(run):
    events = [
        ("1", "removed", 5, None),
        ("1", "added", 10, 2),
        ("1", "removed", 60, None),
    ]
    changes = rows(
        "executor_id kind time_ms total_cores", *events, ("2", "added", 0, 1)
    )
    tasks = rows(
        "executor_id launch_ms finish_ms", ("1", 10, 35), ("1", 10, 35), ("2", 120, 200)
    )
    result = run("executor_utilization", executor_changes=changes, task_ends=tasks)
    assert_rows_equal(
        result, [("a", "1", 2, 10, 60, 25, 0.25), ("a", "2", 1, 0, 200, 80, 0.4)]
    )


def test_sql_execution_time_spans_first_start_to_first_end(run):
    starts = [(n, "start", 10) for n in (1, 2, 3, 4)]
    ends = [
        (1, "end", 10),
        (2, "end", 50),
        (2, "end", 90),
        (3, "end", 9),
        (5, "end", 10),
    ]
    events = rows("execution_id kind time_ms", *starts, *ends)
    result = run("sql_execution_times", sql_events=events)
    assert_rows_equal(result, [("a", "a", 2, 1, 2, 0, 20.0, 40, 0, 40)])


def test_baseline_is_lower_median_of_previous_five_runs(run):
    starts = [0, 0, HOUR, 3 * HOUR, 3 * HOUR + 1, 4 * HOUR, 9 * HOUR]
    durations = [0, 20, 10, 40, 30, 50, 60]
    runs = [
        (app, start, start + ms) for app, start, ms in zip("Babcdef", starts, durations)
    ]
    tasks = rows("app_id launch_ms finish_ms", *runs * 2)
    result = run("application_run_regressions", task_ends=tasks)
    baselines = [None, 0, 0, 10, 10, 20, 30]
    ratios = [None, None, None, 4.0, 3.0, 2.5, 2.0]
    expected = zip("Babcdef", [0, 1, 2, 3, 4, 5, 5], baselines, ratios)
    assert_rows_equal(
        result.select("app_id", "baseline_runs", "baseline_ms", "ratio"), expected
    )


def test_log_counters_group_by_task_finish_hour(run):
    fields = ("Executor ID", "Launch Time", "Finish Time", "Failed")
    tasks = [
        ("1", HOUR - 11, HOUR - 1, False),
        ("1", 0, 30, True),
        ("1", HOUR - 5, HOUR, False),
    ]
    events = [
        {"Event": TASK_END, "Task Info": dict(zip(fields, task))} for task in tasks
    ]
    hours = [datetime(1970, 1, 1, hour) for hour in (0, 1)]
    assert_rows_equal(
        run(
            "event_log_stream_counters",
            event_log_lines=make_log_lines(*events, "TaskEnd"),
        ),
        [("a", "1", hours[0], 1, 1, 40, 30), ("a", "1", hours[1], 1, 0, 5, 5)],
    )


def test_task_end_details_include_only_reason_specific_fields(run):
    text_keys = (
        "Class Name,Full Stack Trace,Kill Reason,Message,Loss Reason,Executor ID".split(
            ","
        )
    )
    other_fields = {"Exit Caused By App": False, "Job ID": 2**40, "Attempt Number": 3}
    expected = {
        "ExceptionFailure": ["c", "t"],
        "TaskKilled": ["k"],
        "FetchFailed": ["m"],
        "ExecutorLostFailure": ["l", "e", False],
        "TaskCommitDenied": [2**40, 3],
        None: [],
    }
    fields = dict(zip(text_keys, "ctkmle")) | other_fields
    ends = [
        {"Event": TASK_END, "Task End Reason": fields | {"Reason": reason}}
        for reason in [*expected, "Success"]
    ]
    result = run(
        "task_end_details",
        event_log_lines=make_log_lines(*ends, {"Event": "x.TaskEnd"}),
    )
    actual = [
        (row[4], [cell for cell in row[5:] if cell is not None])
        for row in to_tuples(result)
    ]
    assert actual == list(expected.items())


def test_ingest_reads_app_name_and_id_only_from_spark_start_event(run):
    plugin_event = {"Event": "com.example.PluginApplicationStart"}
    start_event = {
        "Event": "SparkListenerApplicationStart",
        "App Name": "name",
        "App ID": "id",
    }
    result = run(
        "event_log_ingest", event_log_lines=make_log_lines(plugin_event, start_event)
    )
    assert_rows_equal(result.select("app_name", "app_id"), [("name", "id")] * 2)


def test_rates_round_half_to_even_and_treat_non_finite_as_zero(run):
    reports = rows("input_rate", (2.5,), (3.5,), (math.nan,), (math.inf,), (9.0,))
    result = run("stream_progress_rates", stream_progress=reports).filter(
        "rate_kind = 'input'"
    )
    assert_rows_equal(result, [("a", None, "input", 5, 2, 0, 3.0, 9, 2, 9)])


def test_batch_overruns_only_when_duration_exceeds_trigger_interval(run):
    durations = rows("total add_batch", (300_000, 5), (300_004, 6), (None, 100))
    result = run(
        "stream_trigger_overruns",
        stream_progress=[{"duration_ms": d} for d in durations],
    )
    assert_rows_equal(result, [("a", None, 2, 1, 4, 300_002.0, 300_004, 11, 0, 0)])


def test_watermark_loss_and_state_growth_deduplicate_replayed_batches(run):
    def report(batch_id, row_count, *operators):
        state = rows("rows_total rows_updated rows_dropped", *operators)
        return {
            "batch_id": batch_id,
            "sources": [{"input_rows": row_count}],
            "state_operators": state,
        }

    replayed = report(1, 50, (30, 2, 1), (10, 1, 3))
    reports = [
        report(2, 100, (16, 1, 0)),
        replayed,
        replayed,
        report(0, 50, (10, 5, None)),
    ]
    losses = run("stream_watermark_loss", stream_progress=reports)
    assert_rows_equal(losses, [("a", None, 3, 1, 200, 4, 2.0)])
    assert_rows_equal(run("stream_state_growth"), [("a", 3, 10, 16, 40, 9, 3.0)])


def test_offset_continuity_considers_only_earlier_batches(run):
    sources = rows(
        "start_offset end_offset", (None, "1"), ("1", "2"), ("4", "3"), ("3", "4")
    )
    reports = rows(
        "batch_id sources", *((n, [source]) for n, source in enumerate(sources))
    )
    result = run("stream_source_offsets", stream_progress=reports).select(
        "batch_id", "continues"
    )
    assert_rows_equal(result, enumerate([None, True, False, True]))


def test_epoch_watermark_is_treated_as_unset(run):
    times = {"max": "1970-01-01T00:00:02.500Z", "watermark": "1970-01-01T00:00:00.000Z"}
    reports = rows("trigger_ms event_time", (4000, times))
    result = run("stream_event_time_lag", stream_progress=reports)
    assert_rows_equal(result.select("data_lag_ms", "watermark_lag_ms"), [(1500, None)])


def test_query_downtime_ends_when_next_run_starts(run):
    failures = [("a", "terminated", 10, "boom\n\tat"), ("a", "terminated", 30, "again")]
    starts = [
        (run_id, "started", time, None)
        for run_id, time in (("b", 9), ("a", 11), ("c", 17))
    ]
    lifecycle = rows("run_id kind time_ms error_text", *failures, *starts)
    reports = rows("run_id batch_id", ("a", 4), ("a", 3), ("c", 5))
    result = run(
        "stream_query_failures", stream_lifecycle=lifecycle, stream_progress=reports
    )
    assert_rows_equal(result, [("a", "a", 10, "boom", 4, 17, 7)])


def test_reading_is_late_once_watermark_reaches_window_end(run):
    arrivals = [
        ("12:01", 1.0),
        ("12:39:59", 0.0),
        ("12:02", 3.0),
        ("12:40", 0.0),
        ("12:03", 8.0),
    ]
    records = (
        (at(time), value, at(f"13:0{n}")) for n, (time, value) in enumerate(arrivals)
    )
    readings = rows("event_time value arrived_at", *records)
    result = run("rollup_late_corrections", call_metrics=readings)
    assert_rows_equal(result, [("m", None, at("12:00"), 1, 3, 4.0, 2.0)])


def test_anomaly_requires_over_three_stddevs_and_at_least_six_baseline_windows(run):
    baseline = [7.0, 13.0, 9.0, 11.0, 10.0, 10.0]
    series = {
        "edge": [*baseline, 15.9],
        "off": [*baseline, 3.8],
        "young": [*baseline[:5], 99.0],
    }
    readings = [
        (m, at(f"0{n}:00"), value) for m in series for n, value in enumerate(series[m])
    ]
    result = run(
        "rollup_anomalies", call_metrics=rows("metric event_time value", *readings)
    )
    assert_rows_equal(result, [("off", None, at("06:00"), 3.8, 6, 10.0, 2.0, -3.1)])


def test_tag_impact_preserves_precision_with_extreme_score(run):
    calls = rows(
        "tags score", (["t", "t"], 1e18), (["u"], 3.0), (None, 4.0), (["t"], math.nan)
    )
    result = run("call_tag_impact", call_scores=calls)
    assert_rows_equal(result, [("t", 1, 2, 1e18, 3.5), ("u", 1, 2, 3.0, 5e17)])


def test_scorecard_distinguishes_null_keys_from_subtotals(run):
    null_country_rows = [(None, 1, 1.0, True), (None, 1, 1.0, None)]
    mx_rows = [
        ("MX", 1, 2.0, False),
        ("MX", 2, 5.0, False),
        ("MX", None, math.inf, False),
    ]
    calls = rows(
        "country_code account_id score complaint", *null_country_rows, *mx_rows
    )
    scorecard = run("call_quality_scorecard", call_scores=calls)
    result = scorecard.filter("level IN ('all', 'country_code')")
    assert_rows_equal(
        result.drop("carrier", "network_kind"),
        [
            ("all", None, 5, 2, 4, 2.25, 1.0, 1.0, 2.0, 0.25),
            ("country_code", None, 2, 1, 2, 1.0, 1.0, 1.0, 1.0, 1.0),
            ("country_code", "MX", 3, 2, 2, 3.5, 2.0, 2.0, 5.0, 0.0),
        ],
    )
