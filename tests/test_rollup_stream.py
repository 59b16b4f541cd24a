"""Test the rollup stream's settings, late data handling, output partitioning and restarts."""

from dataclasses import replace
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from callgauge import metric_rollup
from callgauge.plans import get_reference_sql
from callgauge.plans.calls.jobs import call_scores_to_metrics
from callgauge.plans.streams import jobs
from callgauge.sources.metric_files import arrival_day
from callgauge.sources.tables import read_table, table_path
from callgauge.streaming.endpoints import CLOCK_OFFSET_MARKER, read_metrics
from callgauge.streaming.replay import run_until_drained, replay_daily
from callgauge.streaming.rollups import summarize_delivery_progress, rollup_stream
from callgauge.streaming.settings import RollupSettings
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    get_data_dir,
    write_stream_input,
    to_tuples,
)

READINGS_SCHEMA = "event_time timestamp_ntz, metric string, value double"
EPOCH = datetime(1970, 1, 1)


@pytest.fixture
def settings(tmp_path):
    return RollupSettings.single_delivery(f"{tmp_path}/inbox", str(tmp_path), "rollups")


def write_input_readings(settings, values_by_time):
    rows = [(at(time), "jitter_ms", value) for time, value in values_by_time.items()]
    write_stream_input(settings.input_dir, READINGS_SCHEMA, rows)


def windows(rollups_df):
    rows = to_tuples(rollups_df.select("window_start", "mean", "total"))
    return sorted((f"{start:%H:%M}", mean, total) for start, mean, total in rows)


def test_defaults():
    settings = RollupSettings(
        input_dir="in", output_dir="out", checkpoint_dir="checkpoint"
    )
    assert (settings.window, settings.watermark) == ("10 minutes", "30 minutes")
    assert (settings.timed_trigger, settings.trigger_interval) == (True, "5 minutes")
    assert settings.files_per_trigger == 1


@pytest.mark.parametrize(
    "name, value",
    [
        ("input_dir", ""),
        ("output_dir", None),
        ("checkpoint_dir", " "),
        ("files_per_trigger", 0),
        ("watermark", ""),
        ("keys", ["country_code"]),
    ],
)
def test_invalid_setting_raises_with_field_name(settings, name, value):
    with pytest.raises(ValueError, match=name):
        replace(settings, **{name: value})


def test_restart_restores_open_windows_and_watermark(spark, settings):
    write_input_readings(settings, {"13:20": 1, "14:05": 2})
    assert windows(run_until_drained(rollup_stream(spark, settings))) == [
        ("13:20", 1, 1)
    ]
    assert windows(run_until_drained(rollup_stream(spark, settings))) == [
        ("13:20", 1, 1)
    ]

    # The first two readings are behind the 13:35 watermark, but the 13:30 window is still open.
    write_input_readings(settings, {"13:29": 64, "13:31": 8, "14:06": 4, "14:40": 16})
    emitted = run_until_drained(rollup_stream(spark, settings))
    assert windows(emitted) == [("13:20", 1, 1), ("13:30", 8, 1), ("14:00", 3, 2)]
    assert Path(
        settings.output_dir, "window_date=2019-01-01", "metric_folder=jitter_ms"
    ).is_dir()


def test_incompatible_checkpoints_are_rejected(spark, settings, tmp_path):
    write_input_readings(settings, {"13:20": 1, "14:05": 2})
    run_until_drained(rollup_stream(spark, settings))
    with pytest.raises(ValueError, match="another checkpoint"):
        rollup_stream(
            spark, replace(settings, checkpoint_dir=f"{tmp_path}/new")
        ).start()

    Path(settings.checkpoint_dir, CLOCK_OFFSET_MARKER).unlink()
    with pytest.raises(ValueError, match="another clock"):
        rollup_stream(spark, settings).start()
    assert windows(rollup_stream(spark, settings).emitted()) == [("13:20", 1, 1)]


def test_window_accepts_backlog_readings_until_emitted(spark, settings):
    write_input_readings(settings, {"12:01": 1})
    write_input_readings(settings, {"14:00": 2})
    write_input_readings(settings, {"12:02": 4, "13:35": 8})
    write_input_readings(
        settings, {"12:03": 16, "13:31": 32, "13:20": 64, "18:00": 128}
    )
    emitted = run_until_drained(
        rollup_stream(spark, replace(settings, files_per_trigger=1))
    )
    assert windows(emitted) == [("12:00", 2.5, 2), ("13:30", 20, 2), ("14:00", 2, 1)]


@pytest.mark.parametrize("timed", [True, False])
def test_running_stream_processes_new_files(spark, settings, timed):
    live_settings = replace(
        settings,
        stop_when_drained=False,
        timed_trigger=timed,
        trigger_interval="200 milliseconds",
    )
    write_input_readings(live_settings, {"12:01": 1})
    original_conf = dict(spark.conf.getAll)
    stream = rollup_stream(spark, replace(live_settings, state_partitions=2))
    query = stream.start()
    try:
        query.processAllAvailable()
        write_input_readings(live_settings, {"12:02": 3, "12:40": 9})
        query.processAllAvailable()
        assert query.name == "rollups"
        assert query.lastProgress.stateOperators[0].numShufflePartitions == 2
    finally:
        query.stop()
    assert windows(stream.emitted()) == [("12:00", 2, 2)]
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("files_per_folder", [1, 3])
def test_batch_limits_files_per_output_partition(spark, settings, files_per_folder):
    rows = [
        (at(time), "m", 1.0, str(code))
        for time in ("12:01", "13:00")
        for code in range(50)
    ]
    write_stream_input(
        settings.input_dir, f"{READINGS_SCHEMA}, country_code string", rows
    )
    emitted = run_until_drained(
        rollup_stream(spark, replace(settings, files_per_folder=files_per_folder))
    )
    assert emitted.count() == 50
    assert min(files_per_folder, 2) <= len(emitted.inputFiles()) <= files_per_folder


def test_input_supports_column_mapping_and_timezone_aware_timestamps(spark, settings):
    rows = [
        (at(time).replace(tzinfo=UTC), "m", "BR", 2.0) for time in ("12:01", "13:00")
    ]
    write_stream_input(
        settings.input_dir,
        "time timestamp, metric string, country string, value double",
        rows,
    )
    mapped_settings = replace(
        settings, file_columns={"event_time": "time", "country_code": "country"}
    )
    emitted = run_until_drained(rollup_stream(spark, mapped_settings))
    assert to_tuples(emitted) == [
        ("m", "BR", at("12:00"), at("12:10"), 2.0, 2.0, 2.0, 1)
    ]


def test_streaming_call_score_rollups_match_batch(spark, settings):
    metrics_df = call_scores_to_metrics(
        spark, get_data_dir("sf0.01"), f"{settings.input_dir}/calls"
    )
    is_closed = "window_start <= '2019-01-05'"
    expected = to_tuples(metric_rollup(metrics_df).filter(is_closed))
    assert min(window_end for _, _, _, window_end, *_ in expected) == EPOCH
    assert_rows_equal(
        run_until_drained(rollup_stream(spark, settings)).filter(is_closed), expected
    )


@pytest.mark.parametrize(
    "window, slide", [("10 minutes", None), ("1 hour 7 second", "11 minutes")]
)
def test_windows_match_batch_for_extreme_timestamps(
    spark, frame, settings, window, slide
):
    times = [
        datetime(1, 1, 2),
        EPOCH - timedelta(microseconds=1),
        EPOCH,
        datetime(9999, 12, 30),
    ]
    rows = [(time, "m", 1.0, "MX") for time in times]
    schema = f"{READINGS_SCHEMA}, country_code string"
    write_stream_input(settings.input_dir, schema, rows)
    emitted = run_until_drained(
        rollup_stream(spark, replace(settings, window=window, slide=slide))
    )
    closed_windows_df = metric_rollup(
        frame(schema, rows[:-1]), window=window, slide=slide
    )
    assert_rows_equal(emitted, to_tuples(closed_windows_df))


def test_progress_reports_unshifted_timestamps_near_epoch(spark, tmp_path):
    times = [
        None,
        EPOCH - timedelta(milliseconds=1),
        EPOCH,
        EPOCH + timedelta(minutes=30),
    ]
    rows = [(time, "m", 1.0, at("12:00", day)) for day, time in enumerate(times, 1)]
    schema = f"{READINGS_SCHEMA}, arrived_at timestamp_ntz, country_code string"
    write_stream_input(
        table_path(tmp_path, "call_metrics"), schema, [(*row, "MX") for row in rows]
    )
    progress_df = jobs.metric_stream_progress(spark, str(tmp_path))
    expected = [(time, time and time - timedelta(minutes=30)) for time in times]
    assert_rows_equal(progress_df.select("event_max", "watermark"), expected)


def test_replay_emits_windows_exactly_once_after_failure(spark, awkward_dir, tmp_path):
    input_counts_at_start = []

    def build_fail_once_stream(session, settings):
        readings_df = read_metrics(session, settings, for_watermark=True)
        if not input_counts_at_start:
            failure = F.when(
                arrival_day() == "2019-01-02", F.raise_error("made up for the test")
            )
            readings_df = readings_df.withColumn(
                "value", failure.otherwise(F.col("value"))
            )
        input_counts_at_start.append(len(list(Path(settings.input_dir).iterdir())))
        return rollup_stream(session, settings, readings_df)

    df = read_table(spark, awkward_dir, "call_metrics")
    emitted = replay_daily(
        df, arrival_day(), build_fail_once_stream, str(tmp_path), "failing"
    )
    assert input_counts_at_start[:2] == [0, 3]
    assert_matches_sql(
        emitted, awkward_dir, get_reference_sql(jobs.metric_rollup_replay)
    )


def test_delivery_progress_includes_empty_batches_and_excludes_reread_rows(
    spark, frame, tmp_path
):
    def report(batch_id, day, row_count, watermark, reread=""):
        times = (None, None, f"2019-01-01T{watermark}:00.000Z")
        observed = [("delivery", [("day", day), ("reread", reread)])]
        return "q", batch_id, observed, [(row_count,)], (500,), times

    write_stream_input(tmp_path / "in box", "n int", [(n,) for n in range(5)])
    [file_path] = (
        spark.read.parquet(f"{tmp_path}/in box").select("_metadata.file_path").first()
    )
    progress_df = frame(
        "query_id string, batch_id bigint, observed map<string, map<string, string>>, "
        "sources array<struct<input_rows bigint>>, duration_ms struct<total bigint>, "
        "event_time struct<min string, max string, watermark string>",
        [
            report(0, "2019-01-01", 20, "10:00", reread=f"{file_path} {file_path}"),
            report(1, None, 0, "11:00"),
            report(2, "2019-01-02", 7, "11:00"),
        ],
    )
    assert_rows_equal(
        summarize_delivery_progress(progress_df).select(
            "delivery_day", "input_rows", "watermark"
        ),
        [(date(2019, 1, 1), 10, at("11:00")), (date(2019, 1, 2), 7, at("11:00"))],
    )
