"""Detect performance regressions across runs of an application."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callgauge.functions.times import HOUR_MS, floor_millis
from callgauge.monitoring.tasks import APPLICATION_KEY, task_duration
from callgauge.sources.scratch import checkpoint

_SORT_COLUMNS = ("started_ms", "app_id")


def run_regressions(task_ends: DataFrame, lookback_runs: int = 5) -> DataFrame:
    """Compare each run's task time with the lower median of the previous ``lookback_runs`` runs.

    Duplicate task reports count once. Runs are compared within an ``app_name``. Since one name may
    have very many runs, the window is also partitioned by hour, and each partition is padded with
    the runs immediately preceding it.
    """
    if lookback_runs < 1:
        raise ValueError("baseline_runs must be at least 1")
    runs = checkpoint(
        task_ends.select(*APPLICATION_KEY, "task_id", "launch_ms", "finish_ms")
        .distinct()
        .groupBy(*APPLICATION_KEY)
        .agg(
            F.min("launch_ms").alias("started_ms"),
            F.count("*").alias("tasks"),
            F.sum(task_duration()).alias("task_ms"),
        )
        .withColumn("hour", floor_millis(F.col("started_ms"), HOUR_MS))
    )
    window = (
        Window.partitionBy("app_name", "hour")
        .orderBy(*_SORT_COLUMNS)
        .rowsBetween(-lookback_runs, -1)
    )
    prior_durations = F.col("earlier")
    baseline = F.get(
        prior_durations, F.floor((F.size(prior_durations) - 1) / 2).cast("int")
    )
    return (
        runs.unionByName(_preceding_runs(runs, lookback_runs), allowMissingColumns=True)
        .withColumn("earlier", F.sort_array(F.collect_list("task_ms").over(window)))
        .filter(F.col("tasks").isNotNull())
        .select(
            *(*APPLICATION_KEY, "started_ms", "tasks", "task_ms"),
            F.size(prior_durations).cast("bigint").alias("baseline_runs"),
            baseline.alias("baseline_ms"),
            F.when(baseline > 0, F.col("task_ms") / baseline).alias("ratio"),
        )
    )


def _preceding_runs(runs: DataFrame, num_runs: int) -> DataFrame:
    """Return each app's last ``num_runs`` runs before each ``hour``, omitting ``tasks``."""
    latest_first = Window.partitionBy("app_name", "hour").orderBy(
        *map(F.desc, _SORT_COLUMNS)
    )
    latest_per_hour = (
        runs.withColumn("place", F.row_number().over(latest_first))
        .filter(F.col("place") <= num_runs)
        .groupBy("app_name", "hour")
        .agg(F.collect_list(F.struct(*_SORT_COLUMNS, "task_ms")).alias("tail"))
    )
    lookback_window = (
        Window.partitionBy("app_name").orderBy("hour").rowsBetween(-num_runs, -1)
    )
    recent_runs = F.sort_array(
        F.flatten(F.collect_list("tail").over(lookback_window)), asc=False
    )
    preceding = latest_per_hour.withColumn("tail", F.slice(recent_runs, 1, num_runs))
    return preceding.select("app_name", "hour", F.inline("tail"))
