"""Flatten structs, expand arrays into flag columns and convert epoch times to timestamps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgauge.functions.times import from_epoch_millis
from callgauge.operators.calls import PROBLEM_TAGS
from callgauge.operators.nested import (
    collect_distinct_elements,
    expand_array,
    count_flags,
    build_flag_mapping,
    flatten,
    flatten_struct,
)
from callgauge.sources.scratch import resolve_output_dir
from callgauge.sources.tables import read_table, write_table

# SIP response codes: OK, Request Timeout, Busy Here and Service Unavailable.
MONITORED_SIP_CODES = (200, 408, 486, 503)


def flatten_book_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each book's ``author`` struct into columns, filling nulls with defaults.

    The original struct is retained. Nulls in the flattened columns become an empty string or 0.
    """
    return flatten_struct(read_table(spark, data_dir, "library_books"), "author")


def library_stock_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the flattened books as the temp view ``library`` and count books per author.

    Books without an author ID are grouped under an empty ``author_uuid``, so ``stock`` sums to the
    table's row count.
    """
    flatten_book_authors(spark, data_dir).createOrReplaceTempView("library")
    return spark.sql("SELECT count(*) AS stock, author_uuid FROM library GROUP BY ALL")


def flatten_call_scores_deep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively flatten ``quality`` and ``client``, filling nulls with per-type defaults.

    Each leaf field is named after its path, such as ``client_sdk_major``, and keeps its type.
    Dates have no default and stay null.
    """
    scores = read_table(spark, data_dir, "call_scores")
    return flatten(scores.select("call_id", "scored_ms", "quality", "client"))


def flatten_custom_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively flatten ``client``, filling null names and versions with sentinel values.

    The custom fill values replace the defaults at every nesting level, so nulls of other types are
    not filled.
    """
    scores = read_table(spark, data_dir, "call_scores")
    fill_values = {"string": "unknown", "smallint": -1}
    return flatten(scores.select("call_id", "scored_ms", "client"), fill_values)


def expand_tags_discovered(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_tags: int | None = None,
) -> DataFrame:
    """Write the user profiles with a 0/1 column per distinct tag, and count each column's flags.

    The written schema depends on the data, so the result has one row per ``tag`` with its
    ``column_name``. Tags that differ only in case get separate, numbered columns. Raises an error
    if ``max_tags`` is set and the number of distinct tags exceeds it.
    """
    profiles = read_table(spark, data_dir, "user_profiles")
    tags = collect_distinct_elements(profiles, "tags", max_tags)
    output_path = resolve_output_dir(spark, output_dir, "tag-flags")
    encoded_profiles = write_table(expand_array(profiles, "tags", tags), output_path)
    flags = build_flag_mapping(profiles, "tags", tags)
    return count_flags(encoded_profiles, flags).withColumnRenamed("value", "tag")


def expand_tags_given(
    spark: SparkSession, data_dir: str, tags: Sequence[str] = PROBLEM_TAGS
) -> DataFrame:
    """Multi-hot encode each scored call's tags, with a 0/1 column per known problem tag.

    A fixed tag list avoids a scan to discover the values and keeps the schema stable across runs,
    which a trained model requires.
    """
    scores = read_table(spark, data_dir, "call_scores").select(
        "call_id", "scored_ms", "tags"
    )
    return expand_array(scores, "tags", tags).drop("tags")


def sip_code_counts_by_carrier(
    spark: SparkSession, data_dir: str, codes: Sequence[int] = MONITORED_SIP_CODES
) -> DataFrame:
    """Count the scored calls per carrier that received each monitored SIP response code.

    A code counts once per row even if the call received it repeatedly, so carriers can be compared
    by their timeout and rejection rates.
    """
    scores = read_table(spark, data_dir, "call_scores")
    flags = build_flag_mapping(scores, "sip_codes", codes)
    return (
        expand_array(scores, "sip_codes", codes)
        .groupBy("carrier")
        .agg(
            F.count("*").alias("row_count"),
            *(F.sum(flag).alias(flag) for flag in flags)
        )
    )


def call_start_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each call's start and scoring times from epoch milliseconds to UTC timestamps."""
    return read_table(spark, data_dir, "call_scores").select(
        "call_id",
        "start_ms",
        from_epoch_millis(F.col("start_ms")).alias("started_at"),
        from_epoch_millis(F.col("scored_ms")).alias("scored_at"),
    )
