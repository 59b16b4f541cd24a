"""Streams that upsert mergeable aggregates into a table.

Input can arrive arbitrarily late, so a state store could never evict a key. The table holds the
state instead: each batch is aggregated to one row per key and added to a ``MergeOnReadTable``.
"""

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callgauge.functions.times import HOUR_MS, floor_millis, from_epoch_millis
from callgauge.monitoring import executors, feeds, progress, tasks
from callgauge.monitoring.executions import combine_executions, pair_events
from callgauge.operators import sketches
from callgauge.operators.maintenance import MergeOnReadTable
from callgauge.sources.event_logs import feed_prefilter, parse_events
from callgauge.sources.tables import stream_files
from callgauge.sources.versioned import LoadId, VersionedTable
from callgauge.streaming.endpoints import TableStream
from callgauge.streaming.settings import StreamSettings


class UpsertStream(TableStream):
    """Upserts batches of files with ``input_schema`` into a table. Cost scales with batch size."""

    partition_column = MergeOnReadTable.TIER
    input_schema: str

    def __init__(self, spark: SparkSession, settings: StreamSettings):
        events = stream_files(
            spark, settings.input_dir, self.input_schema, settings.files_per_trigger
        )
        super().__init__(events, settings)

    @abstractmethod
    def summarize(self, events: DataFrame) -> DataFrame:
        """Aggregate events into one table row per key."""

    @abstractmethod
    def combine(self, df: DataFrame) -> DataFrame:
        """Merge partial aggregates into one row per key."""

    def table_schema(self) -> StructType:
        return MergeOnReadTable.stored_schema(self.summarize(self.rows).schema)

    def apply(
        self, batch_df: DataFrame, table: VersionedTable, load_id: LoadId
    ) -> None:
        MergeOnReadTable(table, self.combine).add(self.summarize(batch_df), load_id)

    def emitted(self) -> DataFrame:
        return MergeOnReadTable(self._table(), self.combine).read()


class TaskCounterStream(UpsertStream):
    """Maintains hourly counts of completed and failed tasks per host, across applications."""

    input_schema = "host string, launch_ms bigint, finish_ms bigint, failed boolean"
    keys: Sequence[str] = ("host",)

    def summarize(self, events: DataFrame) -> DataFrame:
        hour_ms = floor_millis(F.col("finish_ms"), HOUR_MS)
        counters = events.groupBy(*self.keys, hour_ms.alias("hour_start")).agg(
            *tasks.outcome_counters(),
            F.sum(tasks.task_duration()).alias("task_ms"),
            F.max(tasks.task_duration()).alias("max_task_ms"),
        )
        return counters.withColumn("hour_start", from_epoch_millis(F.col("hour_start")))

    def combine(self, df: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name)
            for name in ("tasks_completed", "tasks_failed", "task_ms")
        )
        return df.groupBy(*self.keys, "hour_start").agg(
            *sums, F.max("max_task_ms").alias("max_task_ms")
        )


class LogCounterStream(TaskCounterStream):
    """Maintains hourly task counts per log and executor from raw event log lines."""

    input_schema = "log_dir string, line_no bigint, line string"
    keys = ("log_dir", "executor_id")

    def summarize(self, events: DataFrame) -> DataFrame:
        parsed_df = parse_events(events.filter(feed_prefilter(["task_ends"])))
        return super().summarize(feeds.task_ends(parsed_df))


class ExecutionStream(UpsertStream):
    """Tracks the status and duration of each SQL execution, handling out-of-order events."""

    input_schema = "app_id string, execution_id bigint, kind string, time_ms bigint"

    def summarize(self, events: DataFrame) -> DataFrame:
        return pair_events(events, ["app_id"])

    def combine(self, df: DataFrame) -> DataFrame:
        return combine_executions(df, ["app_id"])


class TaskDistributionStream(UpsertStream):
    """Tracks the distribution of each task measure per executor as a sketch with exact totals."""

    input_schema = (
        "app_name string, app_id string, executor_id string, launch_ms bigint, finish_ms bigint, "
        f"metrics struct<{', '.join(f'{name}: bigint' for name in tasks.COST_MEASURES)}>"
    )

    def summarize(self, events: DataFrame) -> DataFrame:
        return sketches.build_measure_summaries(
            events, tasks.EXECUTOR_KEY, "measure", tasks.task_measures()
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return sketches.merge_measure_summaries(df, [*tasks.EXECUTOR_KEY, "measure"])

    def emitted(self) -> DataFrame:
        percentiles = sketches.measure_percentiles((0.5, 0.95, 0.99))
        total = F.col("total").cast("bigint")
        return (
            super()
            .emitted()
            .withColumns({"total": total, **percentiles})
            .drop("sketch")
        )


class RateDistributionStream(UpsertStream):
    """Tracks each stream's input and processing rate distributions, in whole rows per second."""

    input_schema = (
        "app_name string, stream_name string, input_rate double, processed_rate double"
    )

    def summarize(self, events: DataFrame) -> DataFrame:
        return sketches.build_measure_summaries(
            events, progress.STREAM_KEY, "rate_kind", progress.rates()
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return sketches.merge_measure_summaries(df, [*progress.STREAM_KEY, "rate_kind"])

    def emitted(self) -> DataFrame:
        mean = (F.col("total").cast("double") / F.col("samples")).alias("mean")
        summaries = (
            super().emitted().withColumns(sketches.measure_percentiles((0.5, 0.95)))
        )
        return summaries.select(
            *progress.STREAM_KEY,
            "rate_kind",
            "samples",
            "min",
            mean,
            "max",
            "p50",
            "p95",
        )


class ExecutorCountStream(UpsertStream):
    """Tracks hourly live executor counts per application.

    The table counts additions and removals per millisecond, the coarsest granularity that lets a
    late event correct its hour's minimum and maximum. Hourly counts are derived on read.
    """

    input_schema = "app_name string, app_id string, kind string, time_ms bigint"

    def summarize(self, events: DataFrame) -> DataFrame:
        return executors.change_counts(events)

    def combine(self, df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in executors.CHANGES)
        return df.groupBy(*tasks.APPLICATION_KEY, "time_ms").agg(*sums)

    def emitted(self) -> DataFrame:
        return executors.hourly_live_executors(super().emitted())
