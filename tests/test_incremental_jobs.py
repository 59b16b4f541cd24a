"""Tests that incremental runs pick up unprocessed rows and that I/O scales with batch size."""

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from callgauge.functions.times import DAY_MS
from callgauge.operators.current_scores import CurrentScores
from callgauge.operators.maintenance import MergeOnReadTable
from callgauge.plans import get_all_jobs, get_reference_sql
from callgauge.sources.tables import table_path
from callgauge.sources.versioned import VersionedTable
from callgauge.streaming.cleaning import DedupStream
from callgauge.streaming.replay import run_until_drained
from callgauge.streaming.settings import StreamSettings
from callgauge.streaming.upserts import ExecutionStream
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    run_duckdb,
    write_stream_input,
    to_tuples,
)

JOBS = get_all_jobs()
RECORD_SCHEMA = (
    "event_time timestamp_ntz, uuid string, metric string, value double, country_code string, "
    "call_direction string, arrived_at timestamp_ntz"
)
LOADS, LOAD_ROWS = 20, 10


def make_reading(value, arrival_time, day=1, time=at("23:00", 2)):
    return time, "u", "m", value, "MX", None, at(arrival_time, day)


def run_incrementally(spark, job_name, data_dir):
    """Run a job on three loads; the second has later, tied and earlier arrivals and a duplicate."""
    first_load = [make_reading(1.0, "09:00"), make_reading(2.0, "09:00", day=2)]
    second_load = [
        make_reading(4.0, "18:00"),
        make_reading(None, "09:00"),
        make_reading(8.0, "03:00"),
        first_load[1],
    ]
    for rows in (first_load, second_load, []):
        write_stream_input(table_path(data_dir, "call_metrics"), RECORD_SCHEMA, rows)
        result_df = JOBS[job_name](spark, str(data_dir), f"{data_dir}/work")
    return result_df


@pytest.mark.parametrize(
    "name",
    ["rollup_late_merge", "metric_stream_dedup", "metric_stream_missing_profile"],
)
def test_incremental_runs_match_full_load(spark, tmp_path, name):
    result_df = run_incrementally(spark, name, tmp_path)
    assert_matches_sql(result_df, str(tmp_path), get_reference_sql(JOBS[name]))


def test_compaction_after_incremental_appends_leaves_one_row_per_window(
    spark, tmp_path
):
    result_df = run_incrementally(spark, "rollup_compaction", tmp_path)
    assert to_tuples(result_df.select("stored_rows", "total", "files_after")) == [
        (2, 6, 1)
    ]


def test_progress_sums_daily_input_rows_across_runs(spark, tmp_path):
    report_df = run_incrementally(spark, "metric_stream_progress", tmp_path)
    expected_counts = run_duckdb(
        tmp_path, "SELECT arrived_at::DATE, count(*) FROM call_metrics GROUP BY 1"
    )
    assert_rows_equal(
        report_df.select("delivery_day", "input_rows"), to_tuples(expected_counts)
    )


@pytest.mark.parametrize("name", ["rollup_late_merge", "metric_rollup_replay"])
def test_incremental_run_accepts_input_with_only_new_rows(spark, tmp_path, name):
    watermark_reading = make_reading(0.0, "18:00", 3, at("09:00", 3))
    batches = [
        [make_reading(1.0, "09:00")],
        [make_reading(3.0, "18:00"), watermark_reading],
    ]
    for batch_id, rows in enumerate(batches):
        write_stream_input(
            table_path(tmp_path / str(batch_id), "call_metrics"), RECORD_SCHEMA, rows
        )
        result_df = JOBS[name](spark, f"{tmp_path}/{batch_id}", f"{tmp_path}/work")
    assert (at("23:00", 2), 2.0, 2) in to_tuples(
        result_df.select("window_start", "mean", "total")
    )


@pytest.fixture
def commit_costs(monkeypatch):
    """Record (stored rows read, rows written) for each load's commit."""
    original_read = VersionedTable.read
    original_publish = VersionedTable._publish
    costs, read_files, seen_files = [], set(), set()

    def count_rows(files):
        return sum(pq.read_metadata(file).num_rows for file in files)

    def recording_read(table, partitions=None):
        df = original_read(table, partitions)
        read_files.update(file.removeprefix("file:") for file in df.inputFiles())
        return df

    def recording_publish(table, schema, folders, load):
        new_files = set(Path(table.root).rglob("*.parquet")) - seen_files
        if load:
            costs.append((count_rows(read_files), count_rows(new_files)))
        read_files.clear()
        seen_files.update(new_files)
        original_publish(table, schema, folders, load)

    monkeypatch.setattr(VersionedTable, "read", recording_read)
    monkeypatch.setattr(VersionedTable, "_publish", recording_publish)
    return costs


@pytest.fixture
def file_by_file(tmp_path):
    base_settings = StreamSettings.single_delivery(
        f"{tmp_path}/inbox", str(tmp_path), "loads"
    )
    return replace(base_settings, files_per_trigger=1)


def test_sql_execution_stream_has_constant_io_per_batch(
    spark, file_by_file, commit_costs
):
    for load in range(LOADS):
        event_specs = (("start", load), ("end", load - 1))
        events = [
            (str(app), n, kind, load)
            for kind, app in event_specs
            for n in range(LOAD_ROWS // 2)
        ]
        write_stream_input(file_by_file.input_dir, ExecutionStream.input_schema, events)
    executions_df = run_until_drained(ExecutionStream(spark, file_by_file))
    assert commit_costs == [(0, LOAD_ROWS)] * LOADS
    status_counts = dict(to_tuples(executions_df.groupBy("status").count()))
    assert status_counts == {"finished": 95, "unfinished": 5, "broken": 5}
    writes_per_tier = VersionedTable(
        spark, file_by_file.output_dir
    ).writes_per_partition
    assert (writes_per_tier["1",], writes_per_tier["0",]) == divmod(
        LOADS, MergeOnReadTable.FAN_IN
    )


def test_score_upsert_has_constant_io_per_load_and_is_idempotent(
    spark, frame, tmp_path, commit_costs
):
    rows = [
        (9 * day + n, day * DAY_MS, 3.0, 0)
        for day in range(LOADS)
        for n in range(LOAD_ROWS)
    ]
    scores_df = frame(
        "call_id bigint, scored_ms bigint, score double, start_ms bigint", rows
    )
    current_scores = CurrentScores(spark, str(tmp_path))
    for _ in range(2):
        current_scores.upsert(scores_df)
    assert commit_costs == [(0, LOAD_ROWS)] * LOADS
    assert_rows_equal(current_scores.read(), {row[0]: row for row in rows}.values())


def test_deduplication_reads_only_date_partitions_in_batch(
    spark, file_by_file, commit_costs
):
    event_times = [at("08:00") + timedelta(days=day) for day in range(LOADS)]
    daily_batches = [
        [make_reading(float(n), "09:00", time=ts) for n in range(LOAD_ROWS)]
        for ts in event_times
    ]
    for previous_batch, current_batch in zip([[], *daily_batches], daily_batches):
        write_stream_input(
            file_by_file.input_dir, RECORD_SCHEMA, previous_batch[:2] + current_batch
        )
    run_until_drained(DedupStream(spark, file_by_file))
    assert commit_costs == [(0, LOAD_ROWS)] + [(LOAD_ROWS, LOAD_ROWS)] * (LOADS - 1)
