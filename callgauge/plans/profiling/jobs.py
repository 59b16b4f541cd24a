"""Count distinct, missing and frequent values, and compute summary statistics and correlations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgauge.functions.times import date_of_millis
from callgauge.operators import profile, statistics
from callgauge.operators.drift import compute_missing_share_drift
from callgauge.operators.nested import NO_FILL_VALUES, flatten, flatten_struct
from callgauge.operators.percentiles import (
    DEFAULT_RELATIVE_ERROR,
    QUARTILES,
    percentiles,
)
from callgauge.sources.tables import read_table

CALL_MEASURES = (
    "duration_s",
    "quality_jitter_ms",
    "quality_loss_pct",
    "quality_post_dial_ms",
    "quality_rtt_ms",
    "score",
)
PACKET_COUNTS = ("quality_packets_sent", "quality_packets_lost")
CALL_CATEGORIES = (
    "account_id",
    "country_code",
    "call_direction",
    "carrier",
    "client_platform",
    "client_sdk_name",
    "client_network_kind",
)


def _read_flattened_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and flatten the call scores, preserving nulls so missing values can be counted."""
    return flatten(read_table(spark, data_dir, "call_scores"), NO_FILL_VALUES)


def _read_flattened_books(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_struct(read_table(spark, data_dir, "library_books"), "author")


def call_scores_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct and missing values in every column and nested field of the call scores.

    Use this initial profile to identify keys, categorical columns and fields too sparse to use.
    Columns are derived from the schema, and nulls are not filled before counting.
    """
    return profile.column_profile(_read_flattened_calls(spark, data_dir))


def distinct_column_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct count of every column of the flattened books.

    Filled defaults count as values, and the ``author`` struct is also counted as a whole.
    """
    return profile.distinct_values(_read_flattened_books(spark, data_dir))


def missing_column_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and empty strings in every column of the flattened books.

    A null filled with an empty string still counts as missing; an age filled with 0 does not.
    """
    return profile.missing_values(_read_flattened_books(spark, data_dir)).drop(
        "row_count"
    )


def approx_distinct_column_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every column of the readings without shuffling the rows.

    Use this when exact counts are too expensive. Estimates have an error of about 1%, while
    ``non_null`` is exact.
    """
    return profile.approx_distinct_values(read_table(spark, data_dir, "call_metrics"))


def score_quartiles(
    spark: SparkSession,
    data_dir: str,
    column: str = "score",
    probabilities: Sequence[float] = QUARTILES,
    relative_error: float = DEFAULT_RELATIVE_ERROR,
) -> DataFrame:
    """Compute approximate percentiles of ``column``, by default the call score quartiles.

    Rows have labels such as p25 and p99.9. Nulls and NaN are ignored.
    """
    scores = read_table(spark, data_dir, "call_scores")
    return percentiles(scores, column, probabilities, relative_error).drop("samples")


def call_profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each column's daily missing rate to detect fields that are no longer populated.

    ``drifted`` is true if the rate changed by more than 0.1 since the previous calendar day.
    """
    calls = _read_flattened_calls(spark, data_dir)
    calls_with_day = calls.withColumn("scored_day", date_of_millis(F.col("scored_ms")))
    return compute_missing_share_drift(calls_with_day, "scored_day")


def call_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, min, max, mean, dispersion and quartiles of each numeric call measure.

    Only finite values are included. Quartiles have a rank error of at most 0.1%; all other
    statistics are exact.
    """
    calls = _read_flattened_calls(spark, data_dir)
    return statistics.summarize_numeric_columns(
        calls.select(*CALL_MEASURES, *PACKET_COUNTS)
    )


def call_column_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values per categorical column to reveal skew and dirty data.

    Strings are not normalized, so case and whitespace variants count as separate values. ``share``
    is relative to the column's non-missing rows.
    """
    return profile.get_top_values(
        _read_flattened_calls(spark, data_dir).select(*CALL_CATEGORIES)
    )


def call_measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the call measures, including the score.

    Each pair uses all rows where both values are finite. The result shows which measures are
    predictive of the score and which are redundant.
    """
    return statistics.compute_correlations(
        _read_flattened_calls(spark, data_dir).select(*CALL_MEASURES)
    )


def call_tag_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean score of calls with and without each tag.

    The difference in means ranks problems by their impact on caller satisfaction.
    """
    scores = read_table(spark, data_dir, "call_scores")
    return statistics.compute_element_impact(scores, "tags", "score").withColumnRenamed(
        "element", "tag"
    )
