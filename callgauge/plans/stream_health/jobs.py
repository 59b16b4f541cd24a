"""Rates, offsets, lag, dropped rows, state size and failures of monitored streaming queries."""

from pyspark.sql import DataFrame, SparkSession

from callgauge.monitoring import failures, progress
from callgauge.sources.tables import read_table


def _read_stream_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stream_progress")


def stream_progress_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distributions of each stream's input and processing rates.

    Rates are rounded to whole rows per second, and non-finite rates count as 0. A stream whose
    input rate exceeds its processing rate is falling behind.
    """
    return progress.rate_distributions(_read_stream_progress(spark, data_dir))


def stream_source_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each batch's offsets and row count per source, and flag offset gaps.

    A start offset that matches no earlier end offset suggests lost progress reports or skipped
    data.
    """
    return progress.source_offsets(_read_stream_progress(spark, data_dir))


def stream_event_time_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how far each batch's event time and watermark lag behind processing time.

    ``data_lag_ms`` measures input staleness, and ``watermark_lag_ms`` is a lower bound on output
    staleness.
    """
    return progress.event_time_lag(_read_stream_progress(spark, data_dir))


def stream_watermark_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each stream's input rows dropped by its watermark.

    Batches replayed after a restart count once. A high drop rate means the watermark delay should
    be increased.
    """
    return progress.late_data_rates(_read_stream_progress(spark, data_dir))


def stream_state_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each query's state size across restarts to detect unbounded state growth.

    ``growth_per_batch`` stays near 0 when the watermark is evicting state correctly.
    """
    return progress.state_growth(_read_stream_progress(spark, data_dir))


def stream_trigger_overruns(
    spark: SparkSession, data_dir: str, trigger_ms: int = progress.TRIGGER_MS
) -> DataFrame:
    """Break down each stream's batch duration and count trigger interval overruns.

    A batch that exceeds the interval (five minutes by default) delays the next batch.
    ``overrun_ms`` is the total delay.
    """
    return progress.trigger_overruns(
        _read_stream_progress(spark, data_dir), trigger_ms=trigger_ms
    )


def stream_query_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed run with its error, last batch and time to restart.

    ``restarted_ms`` is null if the stream never restarted.
    """
    lifecycle = read_table(spark, data_dir, "stream_lifecycle")
    return failures.failed_runs(lifecycle, _read_stream_progress(spark, data_dir))
