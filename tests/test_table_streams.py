"""Tests that stateful streams preserve state across batches, restarts and failed commits."""

import math
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest

from callgauge.functions.times import DAY_MS
from callgauge.plans.streams import jobs
from callgauge.session import session_settings
from callgauge.sources.tables import table_path
from callgauge.streaming.cleaning import (
    DedupStream,
    MissingProfileStream,
    quarantine_stream,
)
from callgauge.streaming.replay import run_until_drained
from callgauge.streaming.settings import StreamSettings
from callgauge.streaming.supervisor import RestartPolicy
from callgauge.streaming.upserts import ExecutionStream, TaskCounterStream
from tests.support import (
    assert_rows_equal,
    at,
    write_stream_input,
    recorded_stages,
    to_tuples,
)

RECORDS_SCHEMA = (
    "event_time timestamp_ntz, uuid string, metric string, value double, country_code string, "
    "call_direction string, arrived_at timestamp_ntz"
)


@pytest.fixture
def settings(tmp_path):
    base_settings = StreamSettings.single_delivery(
        f"{tmp_path}/inbox", str(tmp_path), "remembering"
    )
    return replace(base_settings, files_per_trigger=1)


def record(uuid="u", value=1.0, time=at("12:00"), arrival_day=1, metric="m"):
    return time, uuid, metric, value, "MX", None, at("23:00", arrival_day)


def delete_checkpoint_commit(settings, batch_id):
    """Delete a batch's checkpoint commit to simulate a crash right after its output is written."""
    for commit_file in Path(settings.checkpoint_dir, "commits").glob(f"*{batch_id}*"):
        commit_file.unlink()


def test_dedup_drops_late_duplicates_after_restart(spark, settings):
    initial_rows = [
        record(),
        record(value=math.nan),
        record(uuid=None, time=None),
        record(value=0.0),
    ]
    write_stream_input(
        settings.input_dir,
        RECORDS_SCHEMA,
        [record(arrival_day=2), *initial_rows, *initial_rows],
    )
    assert_rows_equal(run_until_drained(DedupStream(spark, settings)), initial_rows)

    duplicates = [
        (*fields, at("23:00", 30)) for *fields, _ in [*initial_rows, record(value=-0.0)]
    ]
    new_rows = [record(value=2.0, arrival_day=30), record(uuid="U", arrival_day=30)]
    write_stream_input(settings.input_dir, RECORDS_SCHEMA, duplicates + new_rows)
    assert_rows_equal(
        run_until_drained(DedupStream(spark, settings)), initial_rows + new_rows
    )


@pytest.mark.parametrize("limit", ["10m", "160b", "48b", "-1"])
def test_dedup_handles_null_empty_and_nan_at_any_broadcast_threshold(
    spark, settings, limit
):
    null_row = (*[None] * 6, at("23:00"))
    initial_rows = [
        null_row,
        record(),
        record(""),
        record(None),
        record(value=None),
        record(value=math.nan),
    ]
    duplicates = [(*fields, at("23:00", 2)) for *fields, _ in initial_rows]
    new_rows = [
        record("v", 1.0, time, arrival_day=2)
        for time in (None, at("12:00"), at("12:00", 2))
    ]
    for batch in ([], initial_rows * 2, (duplicates + new_rows) * 2, []):
        write_stream_input(settings.input_dir, RECORDS_SCHEMA, batch)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        assert_rows_equal(
            run_until_drained(DedupStream(spark, settings)), initial_rows + new_rows
        )


def test_dedup_avoids_redundant_batch_scans(spark, settings):
    def count_scans(*rows):
        write_stream_input(settings.input_dir, RECORDS_SCHEMA, rows)
        with recorded_stages(spark) as stages:
            run_until_drained(DedupStream(spark, settings))
        return sum(stage.inputRecords() > 0 for stage in stages)

    assert count_scans(record(), record("v")) == 1
    # One scan each: input file, batch dates, late-record fingerprints, stored fingerprints, dedup.
    assert count_scans(record(), record("late"), record(time=at("12:00", 2))) == 5


def test_cumulative_missing_counts_survive_intraday_restart(spark, settings):
    write_stream_input(
        settings.input_dir, RECORDS_SCHEMA, [record(uuid=""), record(arrival_day=2)]
    )
    run_until_drained(MissingProfileStream(spark, settings))
    write_stream_input(settings.input_dir, RECORDS_SCHEMA, [])
    write_stream_input(
        settings.input_dir,
        RECORDS_SCHEMA,
        [record(None, arrival_day=2), record(" ", arrival_day=3)],
    )
    history_df = run_until_drained(MissingProfileStream(spark, settings))
    assert sorted(to_tuples(history_df.filter("name = 'uuid'").drop("name"))) == [
        (date(2019, 1, 1), 1, 1, 1, 1),
        (date(2019, 1, 2), 2, 1, 3, 2),
        (date(2019, 1, 3), 1, 0, 4, 2),
    ]


def test_quarantine_routes_each_record_unchanged_to_one_output(spark, settings):
    records_by_outcome = {
        "accepted": record(uuid=" "),
        "no_event_time": record(uuid=None, time=None),
        "no_uuid": record(uuid="", value=None),
        "bad_value": record(value=math.inf),
    }
    write_stream_input(settings.input_dir, RECORDS_SCHEMA, records_by_outcome.values())
    run_until_drained(quarantine_stream(spark, settings))
    delete_checkpoint_commit(settings, 0)
    run_until_drained(quarantine_stream(spark, settings))
    assert_rows_equal(
        spark.read.parquet(settings.output_dir),
        [
            (*fields, outcome, "clean" if outcome == "accepted" else "quarantine")
            for outcome, fields in records_by_outcome.items()
        ],
    )


def test_tasks_are_counted_exactly_once_across_failures(spark, settings, fail_commit):
    write_stream_input(
        settings.input_dir, TaskCounterStream.input_schema, [(None, 0, 10, False)]
    )
    write_stream_input(
        settings.input_dir, TaskCounterStream.input_schema, [(None, 0, 30, True)]
    )
    expected = [(None, datetime(1970, 1, 1), 1, 1, 40, 30)]
    fail_commit(3)
    no_backoff_policy = RestartPolicy(first_wait_seconds=0)
    assert (
        to_tuples(
            run_until_drained(TaskCounterStream(spark, settings), no_backoff_policy)
        )
        == expected
    )
    delete_checkpoint_commit(settings, 1)
    assert to_tuples(run_until_drained(TaskCounterStream(spark, settings))) == expected


def test_new_checkpoint_does_not_skip_reused_batch_ids(spark, settings, tmp_path):
    write_stream_input(
        settings.input_dir, TaskCounterStream.input_schema, [("a", 0, 10, False)]
    )
    run_until_drained(TaskCounterStream(spark, settings))
    Path(settings.checkpoint_dir).rename(tmp_path / "retired-checkpoint")
    new_settings = replace(settings, input_dir=f"{tmp_path}/second-inbox")
    write_stream_input(
        new_settings.input_dir, TaskCounterStream.input_schema, [("a", 0, 10, False)]
    )
    assert to_tuples(
        run_until_drained(TaskCounterStream(spark, new_settings)).select(
            "tasks_completed"
        )
    ) == [(2,)]


def test_end_event_matches_late_start_event_after_restart(spark, settings):
    end_ms = 3 * DAY_MS
    events = [("a", 1, "end", end_ms), ("a", 2, "start", 5)]
    write_stream_input(settings.input_dir, ExecutionStream.input_schema, events)
    assert_rows_equal(
        run_until_drained(ExecutionStream(spark, settings)),
        [("a", 1, None, end_ms, "broken", None), ("a", 2, 5, None, "unfinished", None)],
    )
    write_stream_input(
        settings.input_dir, ExecutionStream.input_schema, [("a", 1, "start", 0)]
    )
    write_stream_input(
        settings.input_dir, ExecutionStream.input_schema, [("a", 2, "end", 4), *events]
    )
    assert_rows_equal(
        run_until_drained(ExecutionStream(spark, settings)),
        [("a", 1, 0, end_ms, "finished", end_ms), ("a", 2, 5, 4, "broken", None)],
    )


def test_alerts_keep_thresholds_and_are_not_duplicated_after_restart(spark, tmp_path):
    input_dir = table_path(tmp_path, "call_metrics")
    work_dir = f"{tmp_path}/work"
    baseline = [record(value=value) for value in range(1, 11)]
    write_stream_input(
        input_dir,
        RECORDS_SCHEMA,
        baseline + [record(value=value, arrival_day=2) for value in (10, 11)],
    )
    jobs.metric_stream_alerts(spark, str(tmp_path), work_dir)
    write_stream_input(
        input_dir, RECORDS_SCHEMA, [record(value=99), record(value=12, arrival_day=3)]
    )
    alerts_df = jobs.metric_stream_alerts(spark, str(tmp_path), work_dir)
    assert_rows_equal(
        alerts_df.select("value", "threshold"), [(11.0, 10.0), (12.0, 10.0)]
    )


def test_episode_continues_across_restart(spark, tmp_path):
    for batch_times in (["12:00", "12:10"], ["12:20", "12:30:00.001", "13:05"]):
        high_loss_rows = [
            record(value=4.0, time=at(time), metric="packet_loss_pct")
            for time in batch_times
        ]
        write_stream_input(
            table_path(tmp_path, "call_metrics"), RECORDS_SCHEMA, high_loss_rows
        )
        episodes_df = jobs.metric_stream_episodes(
            spark, str(tmp_path), f"{tmp_path}/work"
        )
    assert to_tuples(episodes_df) == [("MX", at("12:00"), at("12:20"), 3, 4.0, 4.0)]


@pytest.mark.parametrize(
    "newest, closed", [("12:40:00.000499", 0), ("12:40:00.000500", 1)]
)
def test_episode_closes_with_microsecond_precision(spark, tmp_path, newest, closed):
    event_times = map(at, ("12:00:00.000500", newest))
    high_loss_rows = [
        record(value=4.0, time=time, metric="packet_loss_pct") for time in event_times
    ]
    write_stream_input(
        table_path(tmp_path, "call_metrics"), RECORDS_SCHEMA, high_loss_rows
    )
    assert jobs.metric_stream_episodes(spark, str(tmp_path)).count() == closed
