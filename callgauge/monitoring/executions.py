"""Compute SQL execution durations from the start and end events in the ``sql_events`` feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callgauge.monitoring.tasks import APPLICATION_KEY
from callgauge.operators.lookup import join_one_to_one
from callgauge.operators.percentiles import exact_percentiles
from callgauge.sources.scratch import checkpoint

STATUSES = ("finished", "unfinished", "broken")


def pair_events(
    sql_events: DataFrame, by: Sequence[str] = APPLICATION_KEY
) -> DataFrame:
    """Pair events into one row per group and ``execution_id``; see ``combine_executions``."""
    kind, time = F.col("kind"), F.col("time_ms")
    boundary_events = sql_events.filter(
        kind.isin("start", "end") & F.col("execution_id").isNotNull()
    )
    time_columns = {
        "start_ms": F.when(kind == "start", time),
        "end_ms": F.when(kind == "end", time),
    }
    return combine_executions(boundary_events.withColumns(time_columns), by)


def combine_executions(
    executions: DataFrame, by: Sequence[str] = APPLICATION_KEY
) -> DataFrame:
    """Aggregate each execution to its earliest start and end, and derive its status.

    ``status`` is "unfinished" if there is no end, "broken" if the start is missing or after the
    end, and otherwise "finished", in which case ``duration_ms`` is set. Taking minima avoids a
    join and makes the result independent of duplicates and arrival order.
    """
    start, end = F.col("start_ms"), F.col("end_ms")
    status = (
        F.when(end.isNull(), "unfinished")
        .when(end >= start, "finished")
        .otherwise("broken")
    )
    return (
        executions.groupBy(*by, "execution_id")
        .agg(F.min(start).alias("start_ms"), F.min(end).alias("end_ms"))
        .withColumns(
            {"status": status, "duration_ms": F.when(end >= start, end - start)}
        )
    )


def execution_times(
    sql_events: DataFrame, by: Sequence[str] = APPLICATION_KEY
) -> DataFrame:
    """Return per-group status counts and exact duration statistics for finished executions."""
    executions = checkpoint(
        pair_events(sql_events, by).select(*by, "status", "duration_ms")
    )
    summary = executions.groupBy(*by).agg(
        *(F.count_if(F.col("status") == status).alias(status) for status in STATUSES),
        F.min("duration_ms").alias("min_ms"),
        F.avg("duration_ms").alias("mean_ms"),
        F.max("duration_ms").alias("max_ms"),
    )
    percentiles = exact_percentiles(executions, "duration_ms", (0.5, 0.95), by).select(
        *by, F.col("p50").alias("p50_ms"), F.col("p95").alias("p95_ms")
    )
    return join_one_to_one(summary, percentiles, by)
