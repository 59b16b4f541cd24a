"""Parse the raw event logs of many applications into typed tables and summary reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from callgauge.monitoring import feeds, reports
from callgauge.session import run_concurrently
from callgauge.sources.event_logs import feed_prefilter, parse_events, staged_events
from callgauge.sources.scratch import checkpoint, resolve_output_dir
from callgauge.sources.tables import read_table, table_path
from callgauge.sources.versioned import VersionedTable
from callgauge.streaming.replay import run_until_drained
from callgauge.streaming.settings import StreamSettings
from callgauge.streaming.upserts import LogCounterStream


def event_log_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load: str = "initial",
) -> DataFrame:
    """Ingest logs into typed monitoring tables, quarantine malformed lines, and return line counts.

    ``output_dir`` can then be used as the input of every application and stream-health job. The
    result counts lines per log and ``event_kind``, which is null for quarantined lines, so it
    reconciles with the input. Rerunning a ``load`` overwrites it; a new load name appends logs.
    """
    output_path = resolve_output_dir(spark, output_dir, "monitoring-feeds")
    with staged_events(read_table(spark, data_dir, "event_log_lines")) as events:
        return checkpoint(feeds.store_feeds(events, output_path, load))


def application_monitor_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store task distributions and outcomes per executor, and summarize each application.

    Returns one row per log, including logs with no valid lines, with completed and failed task
    counts, task cost metrics, the peak executor count, and the duration of finished SQL executions.
    """
    output_path = resolve_output_dir(spark, output_dir, "application-monitor")
    lines = read_table(spark, data_dir, "event_log_lines")
    prefilter = feed_prefilter(
        ["applications", "task_ends", "executor_changes", "sql_events"]
    )
    with staged_events(lines.filter(prefilter)) as events:
        materialize_report = partial(
            checkpoint, reports.application_report(lines, events)
        )
        table_writes = [
            partial(VersionedTable(spark, f"{output_path}/{name}").replace, df)
            for name, df in reports.executor_tables(events).items()
        ]
        report, *_ = run_concurrently(spark, [materialize_report, *table_writes])
    return report


def stream_monitor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each streaming query in the logs: batches, rows, rates, starts and failures.

    A query keeps its id across restarts, so a high start or failure count indicates an unstable
    stream. Lines unrelated to streaming are filtered out before parsing.
    """
    lines = read_table(spark, data_dir, "event_log_lines")
    prefilter = feed_prefilter(["applications", "stream_progress", "stream_lifecycle"])
    with staged_events(lines.filter(prefilter)) as events:
        return checkpoint(reports.stream_report(events))


def task_end_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every unsuccessful task in the raw logs, with the details of its end reason.

    Details are the error and its stack trace, the kill reason, the lost executor and whether the
    application caused the loss, or the job and attempt of a denied commit. No shuffle is needed.
    """
    lines = read_table(spark, data_dir, "event_log_lines").filter(
        feed_prefilter(["task_ends"])
    )
    return feeds.unsuccessful_task_ends(parse_events(lines))


def event_log_stream_counters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream raw log lines and maintain hourly task counters per log and executor.

    This is the streaming counterpart of the application monitor: a later run with the same
    ``output_dir`` reads only new files and increments the stored counters.
    """
    work_dir = resolve_output_dir(spark, output_dir, "log-counters")
    input_path = table_path(data_dir, "event_log_lines")
    settings = StreamSettings.single_delivery(input_path, work_dir, "log-counters")
    return run_until_drained(LogCounterStream(spark, settings))
