"""Streaming query failures and downtime, derived from ``stream_lifecycle``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callgauge.functions.text import first_line
from callgauge.operators.lookup import Lookup
from callgauge.operators.running import with_following_min
from callgauge.sources.scratch import checkpoint

RUN_KEY = ["query_id", "run_id"]


def failed_runs(lifecycle: DataFrame, progress: DataFrame) -> DataFrame:
    """Return each failed run's first error, last batch and the start of the query's next run."""
    error = F.struct(
        F.col("time_ms").alias("failed_ms"),
        first_line("error_text").alias("error_line"),
    )
    errors = lifecycle.filter(
        (F.col("kind") == "terminated") & F.col("error_text").isNotNull()
    )
    failures = (
        errors.groupBy(*RUN_KEY)
        .agg(F.min(error).alias("first"))
        .select(*RUN_KEY, "first.*")
    )
    last_batches = progress.groupBy(*RUN_KEY).agg(
        F.max("batch_id").alias("last_batch_id")
    )

    starts = lifecycle.filter(F.col("kind") == "started")
    next_starts = _next_starts(starts, errors).withColumnRenamed("time_ms", "failed_ms")
    restarted_ms = F.when(
        F.col("next_run") == F.col("run_id"), F.col("other_ms")
    ).otherwise(F.col("next_ms"))
    return (
        Lookup(next_starts, ["query_id", "failed_ms"])
        .attach_to(failures)
        .join(last_batches, RUN_KEY, "left")
        .select(
            *RUN_KEY,
            "failed_ms",
            "error_line",
            "last_batch_id",
            restarted_ms.alias("restarted_ms"),
            (restarted_ms - F.col("failed_ms")).alias("downtime_ms"),
        )
    )


def _next_starts(starts: DataFrame, lookup_times: DataFrame) -> DataFrame:
    """For each query and time in ``lookup_times``, find the next starts at or after that time.

    ``next_ms`` is the earliest start. If exactly one run started then, ``next_run`` is its id and
    ``other_ms`` is the earliest start of any other run. A forward scan of each query's timeline
    finds both without a many-to-many join of failures and starts.
    """
    unique_run_id = F.when(F.min("run_id") == F.max("run_id"), F.min("run_id"))
    start_event = F.when(
        F.count("run_id") > 0, F.struct("time_ms", unique_run_id.alias("run"))
    )
    timeline = checkpoint(
        starts.select("query_id", "time_ms", "run_id")
        .unionByName(
            lookup_times.select("query_id", "time_ms"), allowMissingColumns=True
        )
        .groupBy("query_id", "time_ms")
        .agg(
            start_event.alias("start"),
            F.bool_or(F.col("run_id").isNull()).alias("asked"),
        )
    )
    time = F.col("time_ms")
    start = F.col("start")
    next_start = F.col("following")
    is_same_run = F.coalesce(start.run == next_start.run, F.lit(False))
    run_change_ms = F.when(start.isNotNull() & ~is_same_run, next_start.time_ms)

    timeline = with_following_min(timeline, ["query_id"], time, start, "following")
    timeline = with_following_min(
        timeline, ["query_id"], time, run_change_ms, "later_handover"
    )
    first_start = F.coalesce(start, next_start)
    return timeline.filter("asked").select(
        "query_id",
        time,
        first_start.time_ms.alias("next_ms"),
        first_start.run.alias("next_run"),
        F.coalesce(run_change_ms, "later_handover").alias("other_ms"),
    )
