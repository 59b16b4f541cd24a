"""Per-application and per-query summary reports, built directly from parsed event logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callgauge.functions.columns import sum_or_zero
from callgauge.functions.numbers import nearest_long
from callgauge.monitoring import feeds
from callgauge.monitoring.executions import pair_events
from callgauge.monitoring.executors import live_executor_range
from callgauge.monitoring.progress import input_rows
from callgauge.monitoring.tasks import (
    cost_distributions,
    outcome_counters,
    outcome_counts,
    task_duration,
)
from callgauge.operators.lookup import Lookup


def executor_tables(events: DataFrame) -> dict[str, DataFrame]:
    """Return task cost distributions and outcome counts per app and executor, by table name."""
    apps = Lookup(feeds.applications(events), ["log_dir"])
    task_ends = feeds.task_ends(events)
    executor_keys = ["log_dir", "executor_id"]
    return {
        "task_distributions": apps.attach_to(
            cost_distributions(task_ends, executor_keys), "left"
        ),
        "task_outcomes": apps.attach_to(
            outcome_counts(task_ends, executor_keys), "left"
        ),
    }


def application_report(logs: DataFrame, events: DataFrame) -> DataFrame:
    """Summarize task outcomes and costs, peak executors and completed SQL execution time.

    Returns one row per ``log_dir`` in ``logs``.
    """
    keys = ["log_dir"]
    task_stats = (
        feeds.task_ends(events)
        .groupBy(keys)
        .agg(
            *outcome_counters(),
            F.sum(task_duration()).alias("task_ms"),
            *(
                F.sum(f"metrics.{cost}").alias(cost)
                for cost in ("cpu_ns", "gc_ms", "disk_spilled")
            ),
        )
    )
    executor_stats = live_executor_range(
        feeds.executor_changes(events), keys, "line_no"
    ).select(*keys, F.greatest("max_live", F.lit(0)).alias("max_executors"))
    sql_stats = (
        pair_events(feeds.sql_events(events), keys)
        .groupBy(keys)
        .agg(
            F.count("duration_ms").alias("sql_executions"),
            F.sum("duration_ms").alias("sql_ms"),
        )
    )
    report = logs.select(keys).distinct()
    for summary in (feeds.applications(events), task_stats, executor_stats, sql_stats):
        report = report.join(summary, keys, "left")
    return report.fillna(0)


def stream_report(events: DataFrame) -> DataFrame:
    """Summarize batches, rows, mean rates, starts and failures per log and streaming query."""
    common_cols = ["log_dir", "line_no", "query_id", "stream_name"]
    batches = feeds.stream_progress(events).select(
        *common_cols,
        F.lit("batch").alias("kind"),
        input_rows().alias("input_rows"),
        nearest_long(F.col("input_rate")).alias("input_rate"),
        nearest_long(F.col("processed_rate")).alias("processed_rate"),
    )
    lifecycle = feeds.stream_lifecycle(events).select(
        *common_cols, "kind", "error_text"
    )
    kind, name = F.col("kind"), F.col("stream_name")
    query_stats = (
        batches.unionByName(lifecycle, allowMissingColumns=True)
        .filter(F.col("query_id").isNotNull())
        .groupBy("log_dir", "query_id")
        .agg(
            F.min_by(name, F.when(name.isNotNull(), F.col("line_no"))).alias(
                "stream_name"
            ),
            F.count_if(kind == "batch").alias("batches"),
            sum_or_zero("input_rows").alias("input_rows"),
            F.avg("input_rate").alias("mean_input_rate"),
            F.avg("processed_rate").alias("mean_processed_rate"),
            F.count_if(kind == "started").alias("starts"),
            F.count_if((kind == "terminated") & F.col("error_text").isNotNull()).alias(
                "failures"
            ),
        )
    )
    enriched = Lookup(feeds.applications(events), ["log_dir"]).attach_to(
        query_stats, "left"
    )
    return enriched.select("log_dir", "query_id", "app_name", *query_stats.columns[2:])
