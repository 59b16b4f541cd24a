"""How many executors applications held, and how busy they kept them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callgauge.functions.columns import preceding_rows_window, sum_or_zero
from callgauge.functions.text import error_signature
from callgauge.functions.times import HOUR_MS, floor_millis, from_epoch_millis
from callgauge.monitoring.tasks import APPLICATION_KEY, task_duration
from callgauge.operators.lookup import Lookup
from callgauge.operators.running import compute_counter_range

CHANGES = ("additions", "removals")

_EXECUTOR_KEY = ["app_id", "executor_id"]
# The end reasons of tasks whose work went down with their executor.
_EXECUTOR_LOSS_REASONS = ("ExecutorLostFailure", "Resubmitted")


def live_executor_range(
    changes: DataFrame, by: Sequence[str] = APPLICATION_KEY, order: str = "time_ms"
) -> DataFrame:
    """The least, greatest and final number of live executors per group.

    The count moves by one per change along ``order``, additions first where changes coincide.
    It is not clamped, so a negative count reveals additions that were never reported.
    """
    steps = _to_count_deltas(change_counts(changes, by, order))
    return compute_counter_range(steps, by, order, totals=CHANGES).select(
        *by,
        *CHANGES,
        F.col("low").alias("min_live"),
        F.col("high").alias("max_live"),
        F.col("net").alias("final_live"),
    )


def change_counts(
    changes: DataFrame, by: Sequence[str] = APPLICATION_KEY, order: str = "time_ms"
) -> DataFrame:
    """The ``additions`` and ``removals`` per group and value of ``order``."""
    kind = F.col("kind")
    return (
        changes.filter(kind.isin("added", "removed"))
        .groupBy(*by, order)
        .agg(
            F.count_if(kind == "added").alias("additions"),
            F.count_if(kind == "removed").alias("removals"),
        )
    )


def hourly_live_executors(
    counts: DataFrame, by: Sequence[str] = APPLICATION_KEY
) -> DataFrame:
    """From ``change_counts``, the range of live executors in each hour that has a change.

    From a group's second such hour on, the range includes the count that the hour began with.
    """
    steps = _to_count_deltas(counts).withColumn(
        "hour_ms", floor_millis(F.col("time_ms"), HOUR_MS)
    )
    hours = compute_counter_range(steps, [*by, "hour_ms"], "time_ms", totals=CHANGES)
    opening = F.sum("net").over(preceding_rows_window(by, "hour_ms"))
    start = F.coalesce(opening, F.lit(0))
    return hours.select(
        *by,
        from_epoch_millis(F.col("hour_ms")).alias("hour_start"),
        *CHANGES,
        F.least(opening, start + F.col("low")).alias("min_live"),
        F.greatest(opening, start + F.col("high")).alias("max_live"),
        (start + F.col("net")).alias("final_live"),
    )


def _to_count_deltas(counts: DataFrame) -> DataFrame:
    """How far coinciding changes move the count, and the extremes that it has after any of them."""
    added, removed = map(F.col, CHANGES)
    return counts.withColumns(
        {
            "net": added - removed,
            "low": F.least(F.lit(1), added - removed),
            "high": F.when(added > 0, added).otherwise(-1),
        }
    )


def utilization(changes: DataFrame, task_ends: DataFrame) -> DataFrame:
    """Per added executor: the task time it delivered as a share of the core time it held.

    It is held from its first addition to the next removal or, without one, to the application's
    last sign of life. A task that was reported several times counts once.
    """
    executors = Lookup(_summarize_executors(changes, task_ends), _EXECUTOR_KEY)
    removals = (
        executors.attach_to(changes.filter(F.col("kind") == "removed"))
        .filter(F.col("time_ms") >= F.col("added_ms"))
        .groupBy(_EXECUTOR_KEY)
        .agg(F.min("time_ms").alias("removed_ms"))
    )
    last_seen = executors.table.groupBy("app_id").agg(
        F.max("seen_ms").alias("app_seen_ms")
    )
    added = executors.table.filter(F.col("added_ms").isNotNull())
    held_ms = F.col("cores") * (F.col("ended_ms") - F.col("added_ms")).cast("double")
    return (
        Lookup(last_seen, ["app_id"])
        .attach_to(added)
        .join(removals, _EXECUTOR_KEY, "left")
        .withColumn("ended_ms", F.coalesce("removed_ms", "app_seen_ms"))
        .withColumn("utilization", F.when(held_ms > 0, F.col("busy_ms") / held_ms))
        .select(
            *_EXECUTOR_KEY, "cores", "added_ms", "ended_ms", "busy_ms", "utilization"
        )
    )


def _summarize_executors(changes: DataFrame, task_ends: DataFrame) -> DataFrame:
    """Per executor in either feed: its cores, first addition, task time and last sign of life."""
    is_addition = F.col("kind") == "added"
    from_changes = changes.select(
        *_EXECUTOR_KEY,
        F.when(is_addition, F.col("total_cores")).alias("cores"),
        F.when(is_addition, F.col("time_ms")).alias("added_ms"),
        F.col("time_ms").alias("seen_ms"),
    )
    from_tasks = (
        task_ends.select(*_EXECUTOR_KEY, "task_id", "launch_ms", "finish_ms")
        .distinct()
        .select(
            *_EXECUTOR_KEY,
            task_duration().alias("busy_ms"),
            F.col("finish_ms").alias("seen_ms"),
        )
    )
    return (
        from_changes.unionByName(from_tasks, allowMissingColumns=True)
        .groupBy(_EXECUTOR_KEY)
        .agg(
            F.max("cores").alias("cores"),
            F.min("added_ms").alias("added_ms"),
            sum_or_zero("busy_ms").alias("busy_ms"),
            F.max("seen_ms").alias("seen_ms"),
        )
    )


def loss_causes(changes: DataFrame, task_ends: DataFrame) -> DataFrame:
    """Per ``cause`` of removal: the executors and applications hit, and the work lost with them.

    An executor's cause is the signature of its first removal's reason. Lost work is the tasks that
    were running on it, and the finished ones whose output it held; each counts once.
    """
    first_removal = F.min(F.struct("time_ms", error_signature("reason").alias("cause")))
    removed = (
        changes.filter(F.col("kind") == "removed")
        .groupBy(_EXECUTOR_KEY)
        .agg(first_removal.cause.alias("cause"))
    )
    lost = (
        task_ends.filter(F.col("reason").isin(*_EXECUTOR_LOSS_REASONS))
        .groupBy(*_EXECUTOR_KEY, "task_id")
        .agg(F.max(task_duration()).alias("took"))
        .groupBy(_EXECUTOR_KEY)
        .agg(F.count("*").alias("tasks"), F.sum("took").alias("task_ms"))
    )
    return (
        removed.join(lost, _EXECUTOR_KEY, "left")
        .groupBy("cause")
        .agg(
            F.count("*").alias("executors"),
            F.count_distinct("app_id").alias("apps"),
            sum_or_zero("tasks").alias("lost_tasks"),
            sum_or_zero("task_ms").alias("lost_task_ms"),
        )
    )
