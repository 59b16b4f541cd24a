"""Transform parsed event logs into the typed tables (feeds) used for monitoring."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callgauge.functions.columns import alias_columns
from callgauge.functions.times import parse_iso_millis
from callgauge.operators.lookup import Lookup
from callgauge.session import run_concurrently
from callgauge.sources.event_logs import QUARANTINE
from callgauge.sources.versioned import VersionedTable

# Maps each field of the ``metrics`` struct to its path under "Task Metrics" in an event log.
TASK_METRIC_FIELDS = {
    "cpu_ns": "`Executor CPU Time`",
    "run_ms": "`Executor Run Time`",
    "gc_ms": "`JVM GC Time`",
    "disk_spilled": "`Disk Bytes Spilled`",
    "memory_spilled": "`Memory Bytes Spilled`",
    "peak_memory": "`Peak Execution Memory`",
    "result_size": "`Result Size`",
    "deserialize_ms": "`Executor Deserialize Time`",
    "deserialize_cpu_ns": "`Executor Deserialize CPU Time`",
    "serialize_ms": "`Result Serialization Time`",
    "records_read": "`Input Metrics`.`Records Read`",
    "bytes_read": "`Input Metrics`.`Bytes Read`",
    "records_written": "`Output Metrics`.`Records Written`",
    "bytes_written": "`Output Metrics`.`Bytes Written`",
}

# Fields that may hold a task's error text, depending on the failure type, most detailed first.
_ERROR_TEXT_FIELDS = (
    "Full Stack Trace",
    "Description",
    "Message",
    "Loss Reason",
    "Kill Reason",
)

# Output column -> {task end reason: source field}.
_REASON_ERROR_FIELDS = {
    "error_class": {"ExceptionFailure": "Class Name"},
    "detail": {
        "ExceptionFailure": "Full Stack Trace",
        "TaskKilled": "Kill Reason",
        "FetchFailed": "Message",
        "ExecutorLostFailure": "Loss Reason",
    },
}
_REASON_CONTEXT_FIELDS = {
    "lost_executor_id": {"ExecutorLostFailure": "Executor ID"},
    "caused_by_app": {"ExecutorLostFailure": "Exit Caused By App"},
    "job_id": {"TaskCommitDenied": "Job ID"},
    "attempt_number": {"TaskCommitDenied": "Attempt Number"},
}


def _select_feed(events: DataFrame, feed: str, **columns: Column) -> DataFrame:
    return events.filter(F.col("feed") == feed).select(
        "log_dir", "line_no", *alias_columns(columns)
    )


def _classify_event(suffix: str, match_label: str, default_label: str) -> Column:
    return F.when(F.col("event_kind").endswith(suffix), match_label).otherwise(
        default_label
    )


def task_ends(events: DataFrame) -> DataFrame:
    """Return one row per ended task attempt, with null ``metrics`` if none were reported."""
    event = F.col("event")
    info = event["Task Info"]
    reason = event["Task End Reason"]
    metrics = {
        name: F.col(f"event.`Task Metrics`.{path}")
        for name, path in TASK_METRIC_FIELDS.items()
    }
    return _select_feed(
        events,
        "task_ends",
        task_id=info["Task ID"],
        stage_id=event["Stage ID"],
        stage_attempt=event["Stage Attempt ID"],
        task_index=info["Index"],
        attempt=info["Attempt"],
        task_type=event["Task Type"],
        executor_id=info["Executor ID"],
        host=info["Host"],
        launch_ms=info["Launch Time"],
        finish_ms=info["Finish Time"],
        failed=F.coalesce(info["Failed"], F.lit(False)),
        reason=reason["Reason"],
        error_class=reason["Class Name"],
        error_text=F.coalesce(*(reason[name] for name in _ERROR_TEXT_FIELDS)),
        metrics=F.when(
            event["Task Metrics"].isNotNull(), F.struct(*alias_columns(metrics))
        ),
        **_reason_details(_REASON_CONTEXT_FIELDS),
    )


def unsuccessful_task_ends(events: DataFrame) -> DataFrame:
    """Return one row per task whose end reason is not ``Success``, with the reason's details."""
    info = F.col("event")["Task Info"]
    ended_tasks = _select_feed(
        events.filter(F.col("event_name") == "SparkListenerTaskEnd"),
        "task_ends",
        task_id=info["Task ID"],
        executor_id=info["Executor ID"],
        reason=F.col("event")["Task End Reason"]["Reason"],
        **_reason_details(_REASON_ERROR_FIELDS | _REASON_CONTEXT_FIELDS),
    )
    return ended_tasks.filter(~F.col("reason").eqNullSafe("Success"))


def _reason_details(field_mapping: dict[str, dict[str, str]]) -> dict[str, Column]:
    end = F.col("event")["Task End Reason"]
    return {
        name: F.coalesce(
            *(F.when(end["Reason"] == reason, end[f]) for reason, f in fields.items())
        )
        for name, fields in field_mapping.items()
    }


def executor_changes(events: DataFrame) -> DataFrame:
    """Return one row per executor ``added`` or ``removed`` event."""
    event = F.col("event")
    return _select_feed(
        events,
        "executor_changes",
        executor_id=event["Executor ID"],
        kind=_classify_event("ExecutorAdded", "added", "removed"),
        time_ms=event["time_ms"],
        host=event["Executor Info"]["Host"],
        total_cores=event["Executor Info"]["Total Cores"],
        reason=event["Removed Reason"],
    )


def sql_events(events: DataFrame) -> DataFrame:
    """Return one row per SQL execution ``start`` or ``end`` event."""
    event = F.col("event")
    return _select_feed(
        events,
        "sql_events",
        execution_id=event["executionId"],
        kind=_classify_event("SQLExecutionStart", "start", "end"),
        time_ms=event["time"],
        description=event["description"],
    )


def stream_progress(events: DataFrame) -> DataFrame:
    """Return one row per micro-batch progress report, with rates summed across sources."""
    progress = F.col("event.progress")
    sources = progress["sources"]
    event_time = progress["eventTime"]

    def sum_source_rates(field: str) -> Column:
        zero = F.lit(0.0)
        rates = F.transform(
            sources[field], lambda text: F.coalesce(text.try_cast("double"), zero)
        )
        return F.aggregate(rates, zero, lambda acc, x: acc + x)

    def normalize_source(source: Column) -> Column:
        return source.dropFields("inputRowsPerSecond", "processedRowsPerSecond").cast(
            "struct<description string, start_offset string, end_offset string, input_rows bigint>"
        )

    has_event_time = F.coalesce(event_time["watermark"], event_time["max"]).isNotNull()
    return _select_feed(
        events,
        "stream_progress",
        run_id=progress["runId"],
        query_id=progress["id"],
        stream_name=progress["name"],
        batch_id=progress["batchId"],
        trigger_ms=parse_iso_millis(progress["timestamp"]),
        input_rate=sum_source_rates("inputRowsPerSecond"),
        processed_rate=sum_source_rates("processedRowsPerSecond"),
        duration_ms=progress["durationMs"].cast(
            "struct<total bigint, add_batch bigint, planning bigint, wal_commit bigint>"
        ),
        event_time=F.when(has_event_time, event_time),
        sources=F.transform(sources, normalize_source),
        state_operators=progress["stateOperators"].cast(
            "array<struct<rows_total bigint, rows_updated bigint, rows_dropped bigint>>"
        ),
        sink=progress["sink"]["description"],
        observed=progress["observedMetrics"],
    )


def stream_lifecycle(events: DataFrame) -> DataFrame:
    """Return one row per ``started`` or ``terminated`` event of a streaming query run.

    Termination events have a timestamp in ``StreamJournal`` logs, but not in Spark's own logs.
    """
    event = F.col("event")
    return _select_feed(
        events,
        "stream_lifecycle",
        run_id=event["runId"],
        query_id=event["id"],
        stream_name=event["name"],
        kind=_classify_event("QueryStartedEvent", "started", "terminated"),
        time_ms=parse_iso_millis(event["timestamp"]),
        error_text=event["exception"],
    )


def timed_stream_lifecycle(events: DataFrame) -> DataFrame:
    """Return ``stream_lifecycle``, filling null termination times from the run's last activity."""
    keys = ["log_dir", "run_id"]
    lifecycle = stream_lifecycle(events)
    end_ms = F.col("trigger_ms") + F.col("duration_ms.total")
    times = lifecycle.select(*keys, "time_ms").union(
        stream_progress(events).select(*keys, end_ms)
    )
    last_seen = Lookup(
        times.groupBy(*keys).agg(F.max("time_ms").alias("seen_ms")), keys
    )
    filled = last_seen.attach_to(lifecycle).withColumn(
        "time_ms", F.coalesce("time_ms", "seen_ms")
    )
    return filled.drop("seen_ms")


def quarantine(events: DataFrame) -> DataFrame:
    """Return the log lines that are not valid events, with their raw text."""
    return _select_feed(events, QUARANTINE, line=F.col("line"))


def applications(events: DataFrame) -> DataFrame:
    """Return ``app_name`` and ``app_id`` from the first start event of each log that has one."""
    start_events = events.filter(
        (F.col("feed") == "applications")
        & F.col("event_kind").endswith("ApplicationStart")
    )
    return start_events.groupBy("log_dir").agg(
        F.min_by("event.`App Name`", "line_no").alias("app_name"),
        F.min_by("event.`App ID`", "line_no").alias("app_id"),
    )


STORED_FEEDS = {
    "task_ends": task_ends,
    "executor_changes": executor_changes,
    "sql_events": sql_events,
    "stream_progress": stream_progress,
    "stream_lifecycle": timed_stream_lifecycle,
    "quarantine": quarantine,
}


def store_feeds(events: DataFrame, output_dir: str, load_id: str) -> DataFrame:
    """Write each feed and the quarantined lines to separate tables under ``output_dir``.

    Rows are tagged with their log and application. Reusing a ``load_id`` overwrites its partition,
    while a new ID appends. Returns the line count and line number range per log and ``event_kind``
    for reconciliation.
    """
    spark = events.sparkSession
    start_events = events.filter(F.col("event_name") == "SparkListenerApplicationStart")
    apps = Lookup(applications(start_events), ["log_dir"])

    def write_feed(name: str) -> None:
        df = apps.attach_to(STORED_FEEDS[name](events), "left").withColumn(
            "load", F.lit(load_id)
        )
        table = VersionedTable(spark, f"{output_dir}/{name}", ["load"], gather=False)
        table.replace_partitions(df, [(load_id,)])

    run_concurrently(spark, [partial(write_feed, name) for name in STORED_FEEDS])

    line_stats = events.groupBy("log_dir", "event_kind").agg(
        F.count("*").alias("line_count"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
    )
    return apps.attach_to(line_stats, "left").select(
        "log_dir",
        "event_kind",
        "app_name",
        "app_id",
        "line_count",
        "first_line_no",
        "last_line_no",
    )
