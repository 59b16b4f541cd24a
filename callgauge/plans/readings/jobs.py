"""Percentile, outlier, drift and late data analysis of the raw metric readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgauge.operators import lateness, outliers, sketches
from callgauge.operators.drift import compute_distribution_drift
from callgauge.operators.percentiles import percentiles
from callgauge.operators.rollup import SERIES_KEYS, WATERMARK_MINUTES
from callgauge.sources.scratch import resolve_output_dir
from callgauge.sources.tables import read_table
from callgauge.sources.versioned import VersionedTable

READING_COLUMNS = ("uuid", "event_time", *SERIES_KEYS, "value")
REPORT_PROBABILITIES = (0.01, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99)
TAIL_PROBABILITIES = (0.99, 0.5, 0.999, 0.01, 0.95, 0.9)
CANDIDATE_DELAYS_MINUTES = (10, 30, 120, 360, 1440)


def _read_call_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "call_metrics")


def metric_exact_percentiles(
    spark: SparkSession,
    data_dir: str,
    probabilities: Sequence[float] = REPORT_PROBABILITIES,
) -> DataFrame:
    """Compute exact percentiles per metric, for reports that cannot use approximations.

    Percentile p is the value at rank ``ceil(p * n)``, excluding nulls and NaN.
    """
    readings = _read_call_metrics(spark, data_dir)
    return percentiles(
        readings, "value", probabilities, relative_error=0, by=["metric"]
    )


def metric_tail_percentiles(
    spark: SparkSession,
    data_dir: str,
    probabilities: Sequence[float] = TAIL_PROBABILITIES,
    relative_error: float = 0.0,
) -> DataFrame:
    """Compute percentiles up to p99.9 per metric and country, exact by default.

    Service levels are defined on tail percentiles, where a coarse sketch would return the maximum.
    A sufficiently precise sketch barely compresses its input, and all sketches for a series are
    merged in one task. The exact algorithm shuffles only counts and distributes a high-volume
    series across many tasks.
    """
    readings = _read_call_metrics(spark, data_dir)
    return percentiles(readings, "value", probabilities, relative_error, by=SERIES_KEYS)


def metric_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier readings per metric and country using the interquartile range (IQR).

    The bounds are 3 * IQR beyond the exact quartiles, which are robust to outliers. Series with
    fewer than ten finite values are skipped.
    """
    return outliers.find_iqr_outliers(
        _read_call_metrics(spark, data_dir).select(*READING_COLUMNS)
    )


def metric_clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a sigma-clipped baseline per metric and country.

    Values more than three standard deviations from the mean are removed for up to five iterations,
    so incidents do not inflate the baseline they are compared against.
    """
    return outliers.compute_sigma_clipped_baseline(_read_call_metrics(spark, data_dir))


def metric_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure day-over-day distribution drift for each metric.

    The exact Kolmogorov-Smirnov ``distance`` ranges from 0 to 1 and also detects changes in shape
    that do not affect the mean.
    """
    return compute_distribution_drift(_read_call_metrics(spark, data_dir), ["metric"])


def stored_percentile_summaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store daily quantile sketches per metric and compute trailing three-day percentiles.

    Unlike percentiles, sketches are mergeable, so a date range needs no rescan of the readings.
    Count, min and max are exact; p50 and p95 have a rank error of up to about 0.3%.
    """
    readings = _read_call_metrics(spark, data_dir).withColumn(
        "event_day", F.to_date("event_time")
    )
    readings = readings.filter(F.col("event_time").isNotNull())
    table = VersionedTable(
        spark, resolve_output_dir(spark, output_dir, "values"), ["event_day"]
    )
    table.rebuild(
        sketches.build_value_summaries(readings, "value", ["metric", "event_day"])
    )
    return sketches.compute_trailing_percentiles(
        table.read(), ["metric"], "event_day", 3, (0.5, 0.95)
    )


def late_metric_rows(
    spark: SparkSession, data_dir: str, delay_minutes: int = WATERMARK_MINUTES
) -> DataFrame:
    """Find the readings the rollup stream drops as late when processing arrivals one at a time.

    The stream only reports a count of dropped rows. This returns the rows themselves so they can
    be inspected or resent.
    """
    readings = _read_call_metrics(spark, data_dir).select(
        *READING_COLUMNS, "arrived_at"
    )
    return lateness.find_late_readings(readings, delay_minutes=delay_minutes)


def watermark_delay_loss(
    spark: SparkSession,
    data_dir: str,
    delays_minutes: Sequence[int] = CANDIDATE_DELAYS_MINUTES,
) -> DataFrame:
    """How many readings of each metric several watermark delays would lose, to choose one.

    A longer delay loses less, but holds every window back for that long.
    """
    return lateness.compute_loss_by_delay(
        _read_call_metrics(spark, data_dir), delays_minutes, ["metric"]
    )
