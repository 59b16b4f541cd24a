"""Run each stream over all available data in a stored table, and return its output.

A table is either processed as a single batch or replayed in daily batches by arrival date.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callgauge.functions.numbers import is_finite
from callgauge.functions.times import date_of_millis, utc_literal
from callgauge.monitoring import feeds
from callgauge.operators.rollup import SERIES_KEYS
from callgauge.sources.event_logs import parse_events
from callgauge.sources.log_files import read_log_lines
from callgauge.sources.metric_files import arrival_day
from callgauge.sources.scratch import resolve_output_dir
from callgauge.sources.tables import read_table, table_path
from callgauge.sources.versioned import VersionedTable
from callgauge.streaming import upserts, watch
from callgauge.streaming.cleaning import (
    DedupStream,
    MissingProfileStream,
    quarantine_stream,
)
from callgauge.streaming.endpoints import AppendStream, read_metrics
from callgauge.streaming.journal import StreamJournal
from callgauge.streaming.replay import run_until_drained, replay_daily
from callgauge.streaming.rollups import (
    ROLLUP_INPUT_COLUMNS,
    summarize_delivery_progress,
    observed_rollup_stream,
    rollup_stream,
)
from callgauge.streaming.settings import RollupSettings

# Default cutoff between the history used for thresholds and the readings checked for alerts.
ALERTS_START_TIME = datetime(2019, 1, 2, tzinfo=UTC)
PACKET_LOSS_THRESHOLD_PCT = 3


def _build_single_batch_settings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    name: str,
    table_name: str = "call_metrics",
    **rollup_options,
) -> RollupSettings:
    work_dir = resolve_output_dir(spark, output_dir, name)
    input_path = table_path(data_dir, table_name)
    return RollupSettings.single_delivery(input_path, work_dir, name, **rollup_options)


def _replay_feed_daily(
    feed: DataFrame,
    time_col: str,
    stream_cls: type[upserts.UpsertStream],
    output_dir: str | None,
    name: str,
) -> DataFrame:
    """Replay the feed columns that ``stream_cls`` reads, in daily batches by ``time_col``."""
    required_cols = dict.fromkeys(
        [*StructType.fromDDL(stream_cls.input_schema).names, time_col]
    )
    work_dir = resolve_output_dir(feed.sparkSession, output_dir, name)
    return replay_daily(
        feed.select(*required_cols),
        date_of_millis(F.col(time_col)),
        stream_cls,
        work_dir,
        name,
    )


def metric_rollup_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the readings into ten-minute rollups per metric and country (the main job).

    All available files are processed as one batch. Each window is appended once, partitioned by
    date and metric, when the latest event time is 30 minutes past its end. A rerun with the same
    ``output_dir`` processes only new files. ``callgauge stream`` runs the same stream as a service.
    """
    settings = _build_single_batch_settings(
        spark, data_dir, output_dir, "metric-rollups"
    )
    return run_until_drained(rollup_stream(spark, settings))


def metric_rollup_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the readings in daily batches through the supervised rollup stream.

    Unlike a single-batch run, this drops late readings whose window was closed by an earlier batch.
    After a failure, the stream restores its open windows and watermark from the checkpoint, so no
    window is lost or duplicated.
    """
    work_dir = resolve_output_dir(spark, output_dir, "replayed-rollups")
    readings = read_table(spark, data_dir, "call_metrics").select(*ROLLUP_INPUT_COLUMNS)
    return replay_daily(
        readings, arrival_day(), rollup_stream, work_dir, "replayed-rollups"
    )


def metric_stream_progress(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the rollup stream with a journal and summarize its progress per daily batch.

    Row counts, event times, watermark and rate come from the stream's progress reports. The journal
    in ``output_dir`` also records each batch's offsets and durations, and every start and
    termination event, labelled with the application and stream names.
    """
    name = "monitored-rollups"
    work_dir = resolve_output_dir(spark, output_dir, name)
    readings = read_table(spark, data_dir, "call_metrics").select(*ROLLUP_INPUT_COLUMNS)
    with StreamJournal(spark, f"{work_dir}/journal", name):
        replay_daily(readings, arrival_day(), observed_rollup_stream, work_dir, name)
    # The journal has only two lines per daily batch, so use one partition to avoid a shuffle.
    journal = read_log_lines(spark, f"{work_dir}/journal").coalesce(1)
    progress = feeds.stream_progress(parse_events(journal))
    return summarize_delivery_progress(progress).drop("query_id")


def metric_stream_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream five-minute rollups into the temp view ``metric_windows`` and summarize each series.

    This job uses a two-hour watermark delay. The view reads the stream's committed files, so it has
    no size limit. ``mean`` weights every window equally.
    """
    settings = _build_single_batch_settings(
        spark,
        data_dir,
        output_dir,
        "metric-windows",
        window="5 minutes",
        watermark="2 hours",
    )
    run_until_drained(rollup_stream(spark, settings)).createOrReplaceTempView(
        "metric_windows"
    )
    return spark.sql("""
        SELECT metric, country_code, sum(total) AS total, avg(mean) AS mean
        FROM metric_windows
        GROUP BY metric, country_code
        """)


def metric_stream_sliding(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream 30-minute rollups per metric and call direction, sliding every ten minutes.

    Each reading falls into three windows, which smooths the results without reducing the update
    frequency.
    """
    options = {
        "keys": ("metric", "call_direction"),
        "window": "30 minutes",
        "slide": "10 minutes",
    }
    settings = _build_single_batch_settings(
        spark, data_dir, output_dir, "sliding-rollups", **options
    )
    return run_until_drained(rollup_stream(spark, settings))


def metric_stream_percentiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream hourly percentiles per metric to expose tail values that the mean hides.

    Each window is emitted 30 minutes after it ends. Its count is exact; p50, p95 and p99 have a
    rank error of at most 1%.
    """
    settings = _build_single_batch_settings(
        spark, data_dir, output_dir, "hourly-percentiles"
    )
    hourly = watch.compute_window_percentiles(
        read_metrics(spark, settings, for_watermark=True)
    )
    return run_until_drained(AppendStream(hourly.drop("window_end"), settings))


def metric_stream_episodes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize high packet loss readings into episodes of degraded service per country.

    Readings above 3% belong to the same episode if they are at most ten minutes apart, so an
    incident produces one row instead of hundreds of alerts.
    """
    settings = _build_single_batch_settings(
        spark, data_dir, output_dir, "loss-episodes"
    )
    is_high_loss = is_finite("value") & (F.col("value") > PACKET_LOSS_THRESHOLD_PCT)
    readings = read_metrics(spark, settings, for_watermark=True)
    high_loss_readings = readings.filter(
        (F.col("metric") == "packet_loss_pct") & is_high_loss
    )
    return run_until_drained(watch.EpisodeStream(high_loss_readings, settings))


def metric_stream_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: datetime = ALERTS_START_TIME,
) -> DataFrame:
    """Alert on readings arriving at or after ``start`` that exceed their series' historical p99.

    The exact thresholds are stored once in ``output_dir`` and never updated. Series with fewer than
    ten historical values raise no alerts, and a restart does not duplicate alerts.
    """
    work_dir = resolve_output_dir(spark, output_dir, "metric-alerts")
    is_history = F.col("arrived_at") < utc_literal(start)
    thresholds = VersionedTable(spark, f"{work_dir}/thresholds")
    if not thresholds.exists:
        history = read_table(spark, data_dir, "call_metrics").filter(is_history)
        thresholds.replace(watch.compute_alert_thresholds(history))

    settings = _build_single_batch_settings(spark, data_dir, work_dir, "metric-alerts")
    incoming_metrics = read_metrics(spark, settings).filter(~is_history)
    readings = incoming_metrics.select("uuid", "event_time", *SERIES_KEYS, "value")
    return run_until_drained(
        AppendStream(watch.detect_alerts(readings, thresholds.read()), settings)
    )


def metric_stream_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate records, quarantine incomplete ones with a reason, and count outcomes per day.

    Every record is written unchanged to exactly one of the valid and quarantine outputs, so a spike
    in one ``outcome`` helps identify the faulty producer.
    """
    settings = _build_single_batch_settings(
        spark, data_dir, output_dir, "metric-validation"
    )
    return (
        run_until_drained(quarantine_stream(spark, settings))
        .groupBy(arrival_day().alias("delivery_day"), "outcome")
        .agg(F.count("*").alias("row_count"))
    )


def metric_stream_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay and deduplicate the readings so redeliveries cannot inflate the rollups.

    Duplicates match on all six record fields; the same ID with a different value is a separate
    reading. Each reading keeps its earliest ``arrived_at``, however late its duplicates arrive.
    """
    work_dir = resolve_output_dir(spark, output_dir, "metric-dedup")
    readings = read_table(spark, data_dir, "call_metrics")
    deduplicated = replay_daily(
        readings, arrival_day(), DedupStream, work_dir, "metric-dedup"
    )
    return deduplicated.select("uuid", *deduplicated.drop("uuid").columns)


def metric_stream_missing_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the readings and maintain a running count of missing values per column.

    Each daily batch appends its counts and the cumulative totals to a history table, so the profile
    stays current without rescanning the source.
    """
    work_dir = resolve_output_dir(spark, output_dir, "missing-profile")
    readings = read_table(spark, data_dir, "call_metrics")
    return replay_daily(
        readings, arrival_day(), MissingProfileStream, work_dir, "missing-profile"
    )


def task_stream_counters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain hourly counts of completed and failed tasks per host to detect faulty machines.

    Each batch is merged into a stored table exactly once. Late task events are never dropped.
    """
    settings = _build_single_batch_settings(
        spark, data_dir, output_dir, "host-counters", "task_ends"
    )
    return run_until_drained(upserts.TaskCounterStream(spark, settings))


def sql_stream_durations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match SQL start and end events in any order to track each execution's status and duration.

    Unmatched events are retained in the stored table indefinitely, across batches and restarts,
    until the matching event arrives.
    """
    settings = _build_single_batch_settings(
        spark, data_dir, output_dir, "sql-durations", "sql_events"
    )
    return run_until_drained(upserts.ExecutionStream(spark, settings))


def task_stream_distributions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the distributions of the eight task measures per executor as tasks finish.

    Each batch adds a small sketch per executor and measure, and results use only those sketches.
    Count, min, max and total are exact; p50, p95 and p99 have a rank error well below 1%.
    """
    tasks = read_table(spark, data_dir, "task_ends")
    return _replay_feed_daily(
        tasks, "finish_ms", upserts.TaskDistributionStream, output_dir, "task-costs"
    )


def executor_stream_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each application's active executor count, with the min, max and last value per hour.

    A late event updates its own hour and all subsequent hours. A negative count indicates missing
    executor-added events.
    """
    changes = read_table(spark, data_dir, "executor_changes")
    return _replay_feed_daily(
        changes, "time_ms", upserts.ExecutorCountStream, output_dir, "executors"
    )


def stream_live_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each stream's input and processing rate distributions as progress reports arrive.

    A stream whose input rate exceeds its processing rate is falling behind. Rates are whole rows
    per second, or 0 if Spark could not compute one; p50 and p95 have a rank error well below 1%.
    """
    reports = read_table(spark, data_dir, "stream_progress")
    return _replay_feed_daily(
        reports, "trigger_ms", upserts.RateDistributionStream, output_dir, "rates"
    )
