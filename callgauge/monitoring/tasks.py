"""Task resource usage and outcome metrics, computed from the ``task_ends`` feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callgauge.functions.columns import explode_rows, sum_or_zero
from callgauge.functions.numbers import percent
from callgauge.functions.text import error_signature
from callgauge.functions.times import MINUTE_MS, floor_millis, from_epoch_millis
from callgauge.operators.lookup import Lookup
from callgauge.operators.percentiles import approx_percentile_columns, exact_percentiles
from callgauge.operators.running import compute_counter_range
from callgauge.sources.scratch import checkpoint

APPLICATION_KEY = ("app_name", "app_id")
EXECUTOR_KEY = (*APPLICATION_KEY, "executor_id")
STAGE_KEY = ("app_id", "stage_id", "stage_attempt")

# Fields of ``metrics``. Cost measures are reported as distributions, I/O measures as totals.
COST_MEASURES = (
    "cpu_ns",
    "gc_ms",
    "run_ms",
    "disk_spilled",
    "memory_spilled",
    "peak_memory",
    "result_size",
)
IO_MEASURES = (
    "records_read",
    "bytes_read",
    "records_written",
    "bytes_written",
    "deserialize_ms",
    "deserialize_cpu_ns",
    "serialize_ms",
)


def task_duration() -> Column:
    """Return a task's duration from launch to finish, in milliseconds."""
    return F.col("finish_ms") - F.col("launch_ms")


def task_measures() -> dict[str, Column]:
    """Return the task duration and cost columns, keyed by measure name."""
    costs = {name: F.col("metrics")[name] for name in COST_MEASURES}
    return {"duration_ms": task_duration(), **costs}


def outcome_counters() -> list[Column]:
    """Return aggregates counting completed and failed tasks. Killed tasks are not failures."""
    return [
        F.count_if(~F.col("failed")).alias("tasks_completed"),
        F.count_if("failed").alias("tasks_failed"),
    ]


def outcome_counts(task_ends: DataFrame, by: Sequence[str] = EXECUTOR_KEY) -> DataFrame:
    """Return ``tasks_completed`` and ``tasks_failed`` per group."""
    return task_ends.groupBy(*by).agg(*outcome_counters())


def cost_distributions(
    task_ends: DataFrame, by: Sequence[str] = EXECUTOR_KEY, relative_error: float = 0.01
) -> DataFrame:
    """Compute count, min, max, total and approximate percentiles of each task measure per group.

    Tasks without metrics still contribute a duration. Measures are aggregated first and unpivoted
    afterwards to avoid multiplying the task rows.
    """
    distributions = explode_rows(
        {
            "measure": F.lit(name),
            "samples": F.count(value),
            "min": F.min(value),
            "max": F.max(value),
            "total": F.sum(value),
            **approx_percentile_columns(value, (0.5, 0.95, 0.99), relative_error),
        }
        for name, value in task_measures().items()
    )
    return task_ends.groupBy(*by).agg(distributions).filter(F.col("samples") > 0)


def cost_timeline(
    task_ends: DataFrame,
    by: Sequence[str] = APPLICATION_KEY,
    window_ms: int = 10 * MINUTE_MS,
) -> DataFrame:
    """Compute ``cost_distributions`` per group over tumbling windows of task finish time."""
    start = from_epoch_millis(floor_millis(F.col("finish_ms"), window_ms))
    return cost_distributions(
        task_ends.withColumn("window_start", start), [*by, "window_start"]
    )


def memory_pressure(task_ends: DataFrame, by: Sequence[str] = STAGE_KEY) -> DataFrame:
    """Summarize spill, peak memory and GC time percentage per group, for tasks with metrics."""
    metrics = F.col("metrics")
    has_spill = (metrics.disk_spilled > 0) | (metrics.memory_spilled > 0)
    return (
        task_ends.filter(metrics.isNotNull())
        .groupBy(*by)
        .agg(
            F.count("*").alias("tasks"),
            F.count_if(has_spill).alias("spilling_tasks"),
            sum_or_zero(metrics.disk_spilled).alias("disk_spilled"),
            sum_or_zero(metrics.memory_spilled).alias("memory_spilled"),
            F.max(metrics.peak_memory).alias("peak_memory"),
            percent(sum_or_zero(metrics.gc_ms), F.sum(metrics.run_ms)).alias("gc_pct"),
        )
    )


def io_totals(task_ends: DataFrame, by: Sequence[str] = EXECUTOR_KEY) -> DataFrame:
    """Sum records, bytes and serialization time per group, and count the tasks reporting them."""
    return task_ends.groupBy(*by).agg(
        F.count("*").alias("tasks"),
        F.count_if(F.col("metrics").isNotNull()).alias("measured_tasks"),
        *(sum_or_zero(F.col("metrics")[name]).alias(name) for name in IO_MEASURES),
    )


def end_reasons(task_ends: DataFrame, by: Sequence[str] = APPLICATION_KEY) -> DataFrame:
    """Return task, executor and stage counts and total task time per group and end ``reason``."""
    return task_ends.groupBy(*by, "reason").agg(
        F.count("*").alias("tasks"),
        F.count_distinct("executor_id").alias("executors"),
        F.count_distinct("stage_id").alias("stages"),
        F.sum(task_duration()).alias("task_ms"),
    )


def failure_signatures(task_ends: DataFrame) -> DataFrame:
    """Count failures, apps and hosts per error signature, with its first and last occurrence."""
    return (
        task_ends.filter("failed")
        .withColumn("signature", error_signature("error_text"))
        .groupBy("reason", "error_class", "signature")
        .agg(
            F.count("*").alias("failures"),
            F.count_distinct("app_id").alias("apps"),
            F.count_distinct("host").alias("hosts"),
            F.min("finish_ms").alias("first_ms"),
            F.max("finish_ms").alias("last_ms"),
        )
    )


def stragglers(task_ends: DataFrame, factor: int = 3) -> DataFrame:
    """Count successful tasks taking over ``factor`` times the median duration, per stage attempt.

    Also reports the median and the slowest task. Task reports are deduplicated, keeping the
    longest duration.
    """
    tasks = checkpoint(
        task_ends.filter(F.col("reason") == "Success")
        .groupBy(*STAGE_KEY, "task_id")
        .agg(F.max(task_duration()).alias("took"))
    )
    medians = Lookup(
        exact_percentiles(tasks, "took", [0.5], STAGE_KEY), STAGE_KEY, weight="samples"
    )
    duration_ms = F.col("took")
    return (
        medians.attach_to(tasks)
        .groupBy(
            *STAGE_KEY, F.col("samples").alias("tasks"), F.col("p50").alias("median_ms")
        )
        .agg(
            F.max(duration_ms).alias("max_ms"),
            F.count_if(duration_ms > factor * F.col("p50")).alias("stragglers"),
            F.min_by("task_id", F.struct(-duration_ms, "task_id")).alias(
                "slowest_task_id"
            ),
        )
    )


def host_failures(
    task_ends: DataFrame, factor: float = 2.0, min_z: float = 4.0
) -> DataFrame:
    """Compare each host's task failure rate with that of all other hosts combined.

    A host is ``suspect`` if its rate exceeds ``factor`` times the others' and the two-proportion
    z-score is at least ``min_z``. The z-test guards against false positives from small samples.
    """
    host_stats = checkpoint(
        task_ends.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.count("*").alias("tasks"), F.count_if("failed").alias("failures"))
    )
    tasks = F.col("tasks")
    failures = F.col("failures")
    totals = F.col("whole")
    cluster = host_stats.agg(
        F.struct(F.sum(tasks).alias("tasks"), F.sum(failures).alias("failures"))
    )
    other_tasks = F.nullif(totals.tasks - tasks, F.lit(0))
    rate = failures / tasks
    other_rate = (totals.failures - failures) / other_tasks
    pooled = totals.failures / totals.tasks
    z = F.try_divide(
        rate - other_rate, F.sqrt(pooled * (1 - pooled) * (1 / tasks + 1 / other_tasks))
    )
    return host_stats.withColumn("whole", cluster.scalar()).select(
        "host",
        tasks,
        failures,
        rate.alias("failure_share"),
        other_rate.alias("others_share"),
        z.alias("z"),
        F.coalesce((rate > factor * other_rate) & (z >= min_z), F.lit(False)).alias(
            "suspect"
        ),
    )


def concurrency(task_ends: DataFrame, by: Sequence[str] = APPLICATION_KEY) -> DataFrame:
    """Compute the task count, total task time and peak concurrency per group.

    Only tasks with a positive duration are included. Each runs over the half-open interval
    ``[launch_ms, finish_ms)``, and duplicate task reports count once.
    """
    intervals = task_ends.filter(task_duration() > 0).select(
        *by, "task_id", "launch_ms", "finish_ms"
    )
    endpoints = explode_rows(
        {"time_ms": F.col(time_col), "step": F.lit(delta)}
        for time_col, delta in (("launch_ms", 1), ("finish_ms", -1))
    )
    is_launch = F.col("step") == 1
    net_change = F.col("net")
    deltas = (
        intervals.distinct()
        .select("*", endpoints)
        .groupBy(*by, "time_ms")
        .agg(
            F.sum("step").alias("net"),
            F.count_if(is_launch).alias("tasks"),
            F.sum(F.when(is_launch, task_duration())).alias("task_ms"),
        )
        .withColumns({"low": net_change, "high": net_change})
    )
    counter_range = compute_counter_range(
        deltas, by, "time_ms", totals=["tasks", "task_ms"]
    )
    return counter_range.select(
        *by, "tasks", "task_ms", F.col("high").alias("peak_running")
    )
