"""Task metrics and outcomes, executor utilization and SQL durations of monitored applications."""

from pyspark.sql import DataFrame, SparkSession

from callgauge.monitoring import executions, executors, runs, tasks
from callgauge.sources.tables import read_table


def task_metric_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distributions of task duration and seven cost metrics per application and executor.

    Each ``measure`` has an exact count, min, max and total, plus p50, p95 and p99 within 1% rank
    error. These show whether an executor is consistently slow or only has high tail latency.
    """
    return tasks.cost_distributions(read_table(spark, data_dir, "task_ends"))


def task_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completed and failed tasks per application and executor.

    The outcome depends only on the ``failed`` flag, so killed and resubmitted tasks count as
    completed. Every task-end event is counted, as it would be by a live counter.
    """
    return tasks.outcome_counts(read_table(spark, data_dir, "task_ends"))


def task_end_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each application's task end reasons and the task time spent on each.

    The executor and stage counts distinguish localized failures from widespread ones.
    """
    return tasks.end_reasons(read_table(spark, data_dir, "task_ends"))


def task_io_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum records, bytes and serialization time per application and executor.

    ``measured_tasks`` is the number of ``tasks`` included in the sums, since lost tasks report no
    metrics. Uneven totals within an application indicate skewed input.
    """
    return tasks.io_totals(read_table(spark, data_dir, "task_ends"))


def task_failure_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group task failures across all applications by error signature.

    The same error recurs with different ids, sizes and ports, so the signature is its first line
    with the digits masked. Each group shows how widespread it was and when it was first and last seen.
    """
    return tasks.failure_signatures(read_table(spark, data_dir, "task_ends"))


def stage_stragglers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stage's slowest tasks with its median task to find skewed stages.

    A straggler is a successful task that took more than three times the exact median of its stage
    attempt.
    """
    return tasks.stragglers(read_table(spark, data_dir, "task_ends"))


def executor_count_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, maximum and final number of live executors per application.

    The range shows how much dynamic allocation scaled the application; a negative count means that
    executor-added events are missing.
    """
    return executors.live_executor_range(
        read_table(spark, data_dir, "executor_changes")
    )


def executor_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each executor's task time with its allocated core time.

    Low ``utilization`` indicates capacity that was paid for but left idle.
    """
    executor_changes = read_table(spark, data_dir, "executor_changes")
    return executors.utilization(
        executor_changes, read_table(spark, data_dir, "task_ends")
    )


def sql_execution_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of SQL execution durations per application.

    Durations are exact and cover finished executions only. Executions with no end event, or with no
    start event before their end, are counted separately so that missing events cannot distort them.
    """
    return executions.execution_times(read_table(spark, data_dir, "sql_events"))


def task_metric_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distributions of task duration and cost metrics per application and ten-minute window.

    This time series is intended for dashboards: it shows when a long-running application began to
    spill or slow down, which its overall distribution hides.
    """
    return tasks.cost_timeline(read_table(spark, data_dir, "task_ends"))


def task_concurrency_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent tasks per application.

    Cores beyond ``peak_running`` would have gone unused, so it is an upper bound on what the
    application should request.
    """
    return tasks.concurrency(read_table(spark, data_dir, "task_ends"))


def stage_memory_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize spills, peak memory and garbage collection per stage attempt.

    ``gc_pct`` is the percentage of run time spent in garbage collection. If most tasks spill, the
    stage needs more partitions; if only a few do, it is skewed.
    """
    return tasks.memory_pressure(read_table(spark, data_dir, "task_ends"))


def host_failure_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each host's task failure rate with the rest of the cluster.

    ``suspect`` flags hosts worth draining: those that fail more than twice as often as the others,
    where the difference is statistically significant.
    """
    return tasks.host_failures(read_table(spark, data_dir, "task_ends"))


def executor_loss_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize executor removal causes and the work lost to each.

    This separates harmless removals, such as idle timeouts, from those that force task retries.
    """
    executor_changes = read_table(spark, data_dir, "executor_changes")
    return executors.loss_causes(
        executor_changes, read_table(spark, data_dir, "task_ends")
    )


def application_run_regressions(
    spark: SparkSession, data_dir: str, baseline_runs: int = 5
) -> DataFrame:
    """Compare each run of an application with its previous runs to find performance regressions.

    ``ratio`` is a run's task time divided by the median of the previous ``baseline_runs`` runs, so
    that a single outlier neither masks a regression nor causes a false positive.
    """
    return runs.run_regressions(read_table(spark, data_dir, "task_ends"), baseline_runs)
