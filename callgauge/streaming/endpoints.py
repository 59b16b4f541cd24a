"""The streaming metric source and exactly-once sinks, configured by ``StreamSettings``."""

import json
from abc import ABC, abstractmethod
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from callgauge.operators.event_clock import CLOCK_OFFSET_YEARS
from callgauge.session import session_settings
from callgauge.sources.files import FileSystem
from callgauge.sources.metric_files import stream_metrics
from callgauge.sources.versioned import LoadId, VersionedTable
from callgauge.streaming.settings import StreamSettings

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# Empty marker file that records the event-time offset of a checkpoint's window state.
CLOCK_OFFSET_MARKER = f"event_clock_{CLOCK_OFFSET_YEARS}_years_ahead"

# The jobs depend on these settings, so they override the session config.
_REQUIRED_SETTINGS = {
    # Emit closed windows right after the batch that closed them, without waiting for new input.
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
    # Merge session windows before the shuffle so that a hot key does not overload one task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# Keep state off-heap and upload only each batch's changelog.
_PREFERRED_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Renames on a mounted disk are already atomic; Spark's default manager spawns subprocesses for them.
_MOUNTED_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def read_metrics(
    spark: SparkSession, settings: StreamSettings, for_watermark: bool = False
) -> DataFrame:
    """Read metric records from the input directory as a stream."""
    return stream_metrics(
        spark,
        settings.input_dir,
        settings.files_per_trigger,
        settings.file_columns,
        for_watermark,
    )


class Stream(ABC):
    """A restartable streaming query that writes ``rows`` to the output directory."""

    def __init__(self, rows: DataFrame, settings: StreamSettings):
        self.spark = rows.sparkSession
        self.rows = rows
        self.settings = settings

    @abstractmethod
    def emitted(self) -> DataFrame:
        """Return the output committed so far."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Build the sink writer, without a trigger, query name or checkpoint location."""

    def start(self) -> StreamingQuery:
        """Start the stream, or resume it from its checkpoint with its state and watermark."""
        self._claim_checkpoint()
        settings = self.settings
        writer = self._writer().outputMode("append").queryName(settings.name)
        if settings.stop_when_drained:
            writer = writer.trigger(availableNow=True)
        elif settings.timed_trigger:
            writer = writer.trigger(processingTime=settings.trigger_interval)
        # A query snapshots the session config at startup, so a temporary override is enough.
        with session_settings(self.spark, self._session_settings()):
            return writer.option("checkpointLocation", settings.checkpoint_dir).start()

    def _claim_checkpoint(self) -> None:
        """Mark a new checkpoint; reject unmarked state, whose window times could be wrong."""
        checkpoint_dir = self.settings.checkpoint_dir
        fs = FileSystem(self.spark, checkpoint_dir)
        if fs.exists(f"{checkpoint_dir}/{CLOCK_OFFSET_MARKER}"):
            return
        if fs.exists(f"{checkpoint_dir}/state"):
            raise ValueError(
                f"{checkpoint_dir} lacks {CLOCK_OFFSET_MARKER}, so its windows may be on another clock; "
                "start with a new checkpoint and output folder, and backfill the open day"
            )
        fs.publish_text(checkpoint_dir, CLOCK_OFFSET_MARKER, "")

    def _session_settings(self) -> dict[str, str]:
        defaults = dict(_PREFERRED_SETTINGS)
        if FileSystem(self.spark, self.settings.checkpoint_dir).scheme == "file":
            defaults |= _MOUNTED_DISK_SETTINGS
        resolved = {
            key: self.spark.conf.get(key, value) for key, value in defaults.items()
        }
        return (
            resolved
            | _REQUIRED_SETTINGS
            | {_SHUFFLE_PARTITIONS_KEY: str(self._state_partitions())}
        )

    def _state_partitions(self) -> int:
        # Each state partition commits its own files in every batch, and Spark never coalesces them.
        configured = self.settings.state_partitions or self.spark.conf.get(
            _SHUFFLE_PARTITIONS_KEY, None
        )
        return int(configured or self.spark.sparkContext.defaultParallelism)


class AppendStream(Stream):
    """Appends each row exactly once to a Parquet directory, partitioned by ``partition_exprs``."""

    def __init__(
        self,
        rows: DataFrame,
        settings: StreamSettings,
        partition_exprs: Mapping[str, Column] | None = None,
    ):
        super().__init__(rows, settings)
        self.folders = dict(partition_exprs or {})

    def emitted(self) -> DataFrame:
        output_dir = self.settings.output_dir
        paths = (
            [output_dir]
            if FileSystem(self.spark, output_dir).exists(output_dir)
            else []
        )
        return (
            self.spark.read.schema(self.rows.schema).parquet(*paths).drop(*self.folders)
        )

    def _claim_checkpoint(self) -> None:
        """Also reject a new checkpoint for existing output, as Spark would skip reused batch IDs."""
        output = self.settings.output_dir
        checkpoint = self.settings.checkpoint_dir
        commit_files = FileSystem(self.spark, output).names_in(
            f"{output}/_spark_metadata"
        )
        if commit_files and not FileSystem(self.spark, checkpoint).names_in(
            f"{checkpoint}/offsets"
        ):
            raise ValueError(
                f"{output} was written under another checkpoint than {checkpoint}, so the first "
                "batches would be lost; resume that checkpoint, or take a new output folder"
            )
        super()._claim_checkpoint()

    def _writer(self) -> DataStreamWriter:
        output_df = self.rows.withColumns(self.folders)
        writer = output_df.writeStream.format("parquet").partitionBy(*self.folders)
        return writer.option("path", self.settings.output_dir)


class TableStream(Stream):
    """Applies each batch exactly once to a versioned table, which also serves as its state.

    Writes are idempotent: the table tracks each query's last batch, so replayed batches are skipped.
    """

    partition_column: str
    gather = False

    @abstractmethod
    def table_schema(self) -> StructType:
        """Return the table schema, including ``partition_column``."""

    @abstractmethod
    def apply(
        self, batch_df: DataFrame, table: VersionedTable, load_id: LoadId
    ) -> None:
        """Commit the changes from ``batch_df`` to ``table`` under ``load_id``."""

    def emitted(self) -> DataFrame:
        return self._table().read().drop(self.partition_column)

    def _table(self) -> VersionedTable:
        root = self.settings.output_dir
        table = VersionedTable(self.spark, root, [self.partition_column], self.gather)
        return table if table.exists else table.create(self.table_schema())

    def _writer(self) -> DataStreamWriter:
        return self.rows.writeStream.foreachBatch(
            partial(self._apply_once, self._table())
        )

    def _apply_once(
        self, table: VersionedTable, batch_df: DataFrame, batch_id: int
    ) -> None:
        load_id = LoadId(self._query_id(), batch_id)
        if not table.has_applied(load_id):
            self.apply(batch_df, table, load_id)

    def _query_id(self) -> str:
        """Read the query ID from the checkpoint metadata. It is stable across restarts."""
        path = f"{self.settings.checkpoint_dir}/metadata"
        return json.loads(FileSystem(self.spark, path).read_text(path))["id"]
