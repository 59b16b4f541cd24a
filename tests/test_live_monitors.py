"""Tests that streaming distributions match their input across batches, restarts and failures."""

from dataclasses import replace
from random import Random

import pytest

from callgauge.monitoring import progress, tasks
from callgauge.plans.streams import jobs
from callgauge.sources.tables import read_table
from callgauge.sources.versioned import VersionedTable
from callgauge.streaming.replay import run_until_drained
from callgauge.streaming.settings import StreamSettings
from callgauge.streaming.supervisor import RestartPolicy
from callgauge.streaming.upserts import (
    ExecutorCountStream,
    RateDistributionStream,
    TaskDistributionStream,
)
from tests.support import (
    assert_near_rank,
    assert_rows_equal,
    write_stream_input,
    query_sorted_groups,
    to_tuples,
)

HOUR = 3_600_000


@pytest.fixture
def run(spark, tmp_path, fail_commit):
    """Run a stream once per batch of rows, injecting one commit failure in the second run."""
    base_settings = StreamSettings.single_delivery(
        f"{tmp_path}/inbox", str(tmp_path), "live"
    )
    settings = replace(base_settings, files_per_trigger=1)

    def run_batches(stream_cls, batches):
        fail_commit(3)
        for rows in batches:
            write_stream_input(settings.input_dir, stream_cls.input_schema, rows)
            result_df = run_until_drained(
                stream_cls(spark, settings), RestartPolicy(first_wait_seconds=0)
            )
        return to_tuples(result_df)

    return run_batches


def test_streaming_task_distributions_match_batch(spark, data_dir):
    stream_df = jobs.task_stream_distributions(spark, data_dir)
    batch_df = tasks.cost_distributions(read_table(spark, data_dir, "task_ends"))
    assert stream_df.dtypes == batch_df.dtypes
    rows = to_tuples(stream_df)
    assert_rows_equal(batch_df.drop("p50", "p95", "p99"), [row[:-3] for row in rows])
    samples = query_sorted_groups(
        data_dir,
        f"""UNPIVOT (SELECT app_name, app_id, executor_id, finish_ms - launch_ms AS duration_ms,
                     {", ".join(f"metrics.{name}" for name in tasks.COST_MEASURES)} FROM task_ends)
            ON COLUMNS(* EXCLUDE (app_name, app_id, executor_id))""",
    )
    for row in rows:
        for value, probability in zip(row[-3:], (0.5, 0.95, 0.99)):
            assert_near_rank(value, samples[row[:4]], probability, 0.01)


def test_streaming_rates_match_batch(spark, awkward_dir):
    # The sketch retains every sample at this input size, so even the percentiles are exact.
    batch_df = progress.rate_distributions(
        read_table(spark, awkward_dir, "stream_progress")
    )
    stream_df = jobs.stream_live_rates(spark, awkward_dir)
    assert stream_df.dtypes == batch_df.drop("zero_samples").dtypes
    assert_rows_equal(stream_df, to_tuples(batch_df.drop("zero_samples")))


def test_sketch_size_and_rank_error_stay_bounded_on_large_input(spark, run, tmp_path):
    rng = Random(1)
    rates = sorted(round(rng.lognormvariate(8, 2)) for _ in range(90_000))
    progress_rows = [("a", None, float(rate), None) for rate in rates]
    batches = [progress_rows[start : start + 30_000] for start in (0, 30_000, 60_000)]
    input_stats, processed_stats = sorted(run(RateDistributionStream, batches))
    assert processed_stats == ("a", None, "processed", 90_000, 0, 0.0, 0, 0, 0)
    assert input_stats[3:7] == (
        90_000,
        rates[0],
        pytest.approx(sum(rates) / 90_000),
        rates[-1],
    )
    for value, probability in zip(input_stats[7:], (0.5, 0.95)):
        assert_near_rank(value, rates, probability, 0.01)
    stored_df = VersionedTable(spark, f"{tmp_path}/output").read()
    assert (
        max(len(sketch) for (sketch,) in to_tuples(stored_df.select("sketch"))) < 25_000
    )


def test_task_summaries_persist_across_restarts(run):
    batches = [
        [("a", "1", "e", 0, 10, None)],
        [("a", "1", "e", 0, 30, (None, 4, *[None] * 5))],
    ]
    assert sorted(run(TaskDistributionStream, batches)) == [
        ("a", "1", "e", "duration_ms", 2, 10, 30, 40, 10, 30, 30),
        ("a", "1", "e", "gc_ms", 1, 4, 4, 4, 4, 4, 4),
    ]


def test_late_executor_event_updates_its_hour_and_subsequent_hours(run):
    initial_events = [
        ("added", 5),
        ("added", 9),
        ("removed", 2 * HOUR),
        ("removed", 2 * HOUR + 1),
    ]
    late_events = [("removed", 7), ("added", 7), ("removed", 1), ("Added", 3)]
    hourly_rows = run(
        ExecutorCountStream,
        [[("a", "1", *row) for row in rows] for rows in (initial_events, late_events)],
    )
    assert sorted((start.hour, *counts) for _, _, start, *counts in hourly_rows) == [
        (0, 3, 2, -1, 1, 1),
        (2, 0, 2, -1, 1, -1),
    ]
