"""Partition and upsert call scores, and derive metrics, features and summaries from them."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgauge.functions.numbers import finite_or_null
from callgauge.functions.times import date_of_millis
from callgauge.operators import calls, sketches
from callgauge.operators.current_scores import CurrentScores
from callgauge.operators.scorecard import build_scorecard
from callgauge.sources.day_folders import (
    DAY_PARTITION_COLUMNS,
    read_day_partitions,
    overwrite_day_partitions,
)
from callgauge.sources.scratch import resolve_output_dir
from callgauge.sources.tables import read_table, write_table
from callgauge.sources.versioned import VersionedTable

# Default days to summarize.
SELECTED_DAYS = (date(2018, 12, 31), date(2019, 1, 2), date(2019, 1, 4))


def call_scores_day_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: Sequence[date] = SELECTED_DAYS,
) -> DataFrame:
    """Write all calls partitioned by start date, then summarize the selected days' partitions.

    Full rows are written as plain Parquet to ``year=/month=/day=`` partitions in UTC, and a rerun
    overwrites the partitions it writes to. The summary counts rows and calls and averages the
    finite scores per day and country; other partitions are neither listed nor read.
    """
    output_path = resolve_output_dir(spark, output_dir, "calls-by-day")
    scores = read_table(spark, data_dir, "call_scores")
    schema = overwrite_day_partitions(
        scores, date_of_millis(F.col("start_ms")), output_path
    )
    return (
        read_day_partitions(spark, output_path, days, schema)
        .groupBy(*DAY_PARTITION_COLUMNS, "country_code")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("call_id").alias("calls"),
            F.avg(finite_or_null(F.col("score"))).alias("mean_score"),
        )
    )


def call_scores_to_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write call quality measures as metric files that the rollup stream can ingest.

    To feed a running stream, set ``output_dir`` to a new subdirectory of its input directory.
    """
    records = calls.build_metric_records(read_table(spark, data_dir, "call_scores"))
    return write_table(records, resolve_output_dir(spark, output_dir, "metric-inbox"))


def call_scores_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    purge: bool = False,
) -> DataFrame:
    """Upsert scores one day at a time into a table that holds the latest record for each call.

    Rescored calls would otherwise be double-counted in every report. The latest record replaces the
    entire stored row, and each day is one commit, so an interrupted run can safely be retried.
    ``purge`` also rewrites the files that still contain superseded rows.
    """
    current_scores = CurrentScores(
        spark, resolve_output_dir(spark, output_dir, "current-calls")
    )
    current_scores.upsert(read_table(spark, data_dir, "call_scores"))
    if purge:
        current_scores.purge()
    return current_scores.read().select("call_id", "scored_ms", "score", "start_ms")


def call_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the calls as a flat feature table with missing values imputed, ready for modelling.

    Each score record has its UTC hour, its network measures and a flag per problem tag. Missing
    measures are imputed with the table's exact median, and ``filled`` counts the imputed values.
    """
    features = calls.build_feature_table(read_table(spark, data_dir, "call_scores"))
    return write_table(features, resolve_output_dir(spark, output_dir, "call-features"))


def stored_distinct_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store daily HLL sketches of accounts per country, and estimate three-day distinct counts.

    Daily distinct counts are not additive, but their sketches can be merged, so a multi-day window
    does not rescan the calls. A sketch takes at most 16 kB and has a relative error of about 1%.
    """
    scores = read_table(spark, data_dir, "call_scores")
    dated_scores = scores.withColumn("scored_day", date_of_millis(F.col("scored_ms")))
    table = VersionedTable(
        spark, resolve_output_dir(spark, output_dir, "accounts"), ["scored_day"]
    )
    table.rebuild(
        sketches.build_distinct_summaries(
            dated_scores, "account_id", ["country_code", "scored_day"]
        )
    )
    counts = sketches.count_trailing_distinct(
        table.read(), ["country_code"], "scored_day", days=3
    )
    return counts.withColumnsRenamed(
        {"on_day": "day_accounts", "in_span": "three_day_accounts"}
    )


def call_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize call scores, complaints and accounts by country, carrier and network.

    All subtotals and the grand total ("all") are included, so a low-quality segment can be compared
    with its country and carrier. ``level`` names the row's grouping set. Quartiles are exact.
    """
    scores = read_table(spark, data_dir, "call_scores")
    with_network = scores.withColumn("network_kind", F.col("client.network.kind"))
    return build_scorecard(with_network, ["country_code", "carrier", "network_kind"])
