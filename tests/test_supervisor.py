"""Restarting failed streams. All failures here are made up for the tests."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from callgauge.monitoring import feeds
from callgauge.monitoring.failures import failed_runs
from callgauge.sources.event_logs import parse_events
from callgauge.sources.log_files import read_log_lines
from callgauge.sources.tables import stream_files
from callgauge.streaming.journal import StreamJournal
from callgauge.streaming.supervisor import RestartPolicy, supervise
from tests.support import write_stream_input, to_tuples

SINGLE_RESTART_POLICY = RestartPolicy(max_restarts=1, first_wait_seconds=0)


@pytest.fixture
def failing_at(spark, tmp_path):
    """Return a factory for functions that stream 0 to 3, failing each run at the next given number."""
    for number in range(4):
        write_stream_input(tmp_path / "inbox", "n int", [(number,)])

    def make_start_fn(*failing_numbers):
        remaining_failures = iter(failing_numbers)

        def start_query():
            numbers_df = stream_files(
                spark, f"{tmp_path}/inbox", "n int", files_per_trigger=1
            )
            checked_df = numbers_df.filter(
                F.assert_true(F.col("n") != next(remaining_failures, -1)).isNull()
            )
            writer = checked_df.writeStream.queryName("numbers").trigger(
                availableNow=True
            )
            return writer.start(
                f"{tmp_path}/output", checkpointLocation=f"{tmp_path}/checkpoint"
            )

        return start_query

    return make_start_fn


def test_exponential_backoff_is_capped_at_max_wait():
    policy = RestartPolicy(first_wait_seconds=2.0, max_wait_seconds=10)
    assert [policy.wait_seconds(failures) for failures in (1, 2, 3, 4, 5000)] == [
        2,
        4,
        8,
        10,
        10,
    ]


def test_clean_stop_does_not_trigger_restart(failing_at):
    assert supervise(failing_at()) == 0


def test_progress_between_failures_resets_restart_budget(spark, failing_at, tmp_path):
    assert supervise(failing_at(1, 2, 3), policy=SINGLE_RESTART_POLICY) == 3
    assert sorted(to_tuples(spark.read.parquet(f"{tmp_path}/output"))) == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]


def test_raises_when_max_restarts_exceeded(spark, failing_at):
    with pytest.raises(StreamingQueryException):
        supervise(failing_at(1, 1), policy=SINGLE_RESTART_POLICY)
    assert spark.streams.active == []


def test_stops_only_supervised_queries_before_restart(spark, failing_at):
    def start_rate_query():
        return spark.readStream.format("rate").load().writeStream.format("noop").start()

    sibling_queries = []

    def start_sibling_query():
        assert not any(query.isActive for query in sibling_queries)
        sibling_queries.append(start_rate_query())
        if len(sibling_queries) == 2:
            sibling_queries[-1].stop()
        return sibling_queries[-1]

    unrelated_query = start_rate_query()
    try:
        assert (
            supervise(start_sibling_query, failing_at(1), policy=SINGLE_RESTART_POLICY)
            == 1
        )
        assert unrelated_query.isActive
    finally:
        unrelated_query.stop()


def test_journal_records_failure_and_restart(spark, failing_at, tmp_path):
    with StreamJournal(spark, f"{tmp_path}/journal", "numbers") as journal:
        supervise(failing_at(2), policy=SINGLE_RESTART_POLICY)
    events_df = parse_events(read_log_lines(spark, journal.folder))
    progress_df = feeds.stream_progress(events_df)
    lifecycle_df = feeds.stream_lifecycle(events_df)

    assert feeds.applications(events_df).first().app_name == spark.sparkContext.appName
    event_kinds = [event.kind for event in lifecycle_df.sort("line_no").collect()]
    assert event_kinds == ["started", "terminated"] * 2
    batches = progress_df.sort("line_no").collect()
    assert [(batch.stream_name, batch.batch_id) for batch in batches] == [
        ("numbers", batch_id) for batch_id in range(4)
    ]
    assert batches[2].sources[0].start_offset == batches[1].sources[0].end_offset
    [failure] = failed_runs(lifecycle_df, progress_df).collect()
    assert failure.last_batch_id == 1
    assert failure.downtime_ms >= 0
