"""Versioned Parquet tables with atomic commits.

Overwriting Parquet in place deletes before it writes, so a job that fails midway loses rows, and
a retried append duplicates them. Here every write goes to a new directory and becomes visible
only when a small commit file references it::

    root/commits/0000000002.json
    root/data/table_version=v2-5f0c19ab/year=2019/month=1/day=2/part-....parquet

Nothing is ever deleted, so concurrent readers are safe; ``superseded_folders`` lists what a
retention policy may expire. Each table supports a single writer at a time.
"""

import json
import uuid
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callgauge.functions.columns import column
from callgauge.session import PARTITIONED_WRITE_SETTINGS, session_settings
from callgauge.sources.files import FileSystem

Partition = tuple[str | None, ...]
"""The values of a table's partition columns, as strings."""

_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


class LoadId(NamedTuple):
    """Idempotency key for a write.

    A named delivery needs only ``name``; a stream also passes its batch ID as ``sequence``.
    """

    name: str
    sequence: int = 0


@dataclass(frozen=True)
class _Commit:
    number: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    applied: dict[str, int] = field(default_factory=dict)


def _parse_partition_path(folder: str) -> Partition:
    values = (unquote(segment.partition("=")[2]) for segment in folder.split("/")[1:])
    return tuple(None if value == _NULL_PARTITION_VALUE else value for value in values)


class VersionedTable:
    """The table under ``root`` as of its latest commit, partitioned by ``partition_by``.

    With ``gather``, writes rebalance by the partition columns, producing few files per partition
    and splitting large partitions across tasks. Disable it to skip the shuffle when each task
    already holds many rows from only a few partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        partition_by: Sequence[str] = (),
        gather: bool = True,
        rows_per_file: int = 5_000_000,
    ):
        self.spark = spark
        self.root = root
        self.partition_by = tuple(partition_by)
        self.gather = gather
        self.rows_per_file = rows_per_file
        self._files = FileSystem(spark, root)
        self._commit = _Commit()
        if commit_files := self._files.names_in(f"{root}/commits"):
            commit_json = self._files.read_text(f"{root}/commits/{commit_files[-1]}")
            self._commit = _Commit(**json.loads(commit_json))
        else:
            self._files.refuse_stream_output(root)

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit."""
        return self._commit.number > 0

    @property
    def partitions(self) -> set[Partition]:
        """The non-empty partitions."""
        return set(self.writes_per_partition)

    @property
    def writes_per_partition(self) -> Counter[Partition]:
        """The number of separate writes that make up each partition."""
        return Counter(map(_parse_partition_path, self._commit.folders))

    @property
    def loads(self) -> set[str]:
        """The names of the loads that have been applied."""
        return set(self._commit.applied)

    def has_applied(self, load_id: LoadId | None) -> bool:
        """Return whether ``load_id``, or a later load with the same name, has been committed."""
        return (
            load_id is not None
            and self._commit.applied.get(load_id.name, -1) >= load_id.sequence
        )

    def create(self, schema: StructType) -> "VersionedTable":
        """Create an empty table with ``schema`` if the table does not exist."""
        if not self.exists:
            self._publish(schema, [], None)
        return self

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to ``partitions`` before file listing."""
        if not self.exists:
            raise FileNotFoundError(f"no table has been committed under {self.root}")
        schema = StructType.fromJson(self._commit.schema)
        folders = self._commit.folders
        if partitions is not None:
            requested = set(partitions)
            folders = [
                folder
                for folder in folders
                if _parse_partition_path(folder) in requested
            ]
        reader = self.spark.read.schema(schema)
        if folders:
            reader = reader.option("basePath", f"{self.root}/data")
        snapshot_df = reader.parquet(
            *(f"{self.root}/data/{folder}" for folder in folders)
        )
        return snapshot_df.select(*map(column, schema.names))

    def rows_per_partition(self, rows: DataFrame) -> dict[Partition, int]:
        """Count ``rows`` by partition, collecting one small row per partition to the driver."""
        counts_df = (
            rows.groupBy(*self.partition_by)
            .count()
            .select(self._partition_text(), "count")
        )
        return {tuple(partition): count for partition, count in counts_df.collect()}

    def is_in(self, partitions: Iterable[Partition]) -> Column:
        """Return a predicate that matches rows in any of ``partitions``."""
        literals = [
            F.lit(list(partition)).cast("array<string>") for partition in partitions
        ]
        return self._partition_text().isin(literals)

    def append(self, rows: DataFrame, load_id: LoadId) -> None:
        """Append ``rows``, unless ``load_id`` has already been applied."""
        if not self.has_applied(load_id):
            self._publish(
                rows.schema, self._commit.folders + self._write(rows), load_id
            )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""
        self._publish(rows.schema, self._write(rows), None)

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Iterable[Partition],
        load_id: LoadId | None = None,
    ) -> None:
        """Replace the contents of ``partitions`` with ``rows``."""
        replaced = set(partitions)
        retained_folders = [
            folder
            for folder in self._commit.folders
            if _parse_partition_path(folder) not in replaced
        ]
        self._publish(rows.schema, retained_folders + self._write(rows), load_id)

    def rebuild(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        new_folders = self._write(rows)
        replaced = set(map(_parse_partition_path, new_folders))
        retained_folders = [
            folder
            for folder in self._commit.folders
            if _parse_partition_path(folder) not in replaced
        ]
        self._publish(rows.schema, retained_folders + new_folders, None)

    def superseded_folders(self) -> list[str]:
        """List data directories unreferenced by the latest commit. Do not call during a write."""
        active_folders = set(self._commit.folders)
        return [
            f"{self.root}/data/{folder}"
            for version in self._files.names_in(f"{self.root}/data")
            for folder in self._leaf_folders(version)
            if folder not in active_folders
        ]

    def _partition_text(self) -> Column:
        return F.array(*(F.col(name).cast("string") for name in self.partition_by))

    def _write(self, rows: DataFrame) -> list[str]:
        version = f"table_version=v{self._commit.number + 1}-{uuid.uuid4().hex[:8]}"
        if self.gather and self.partition_by:
            rows = rows.hint("rebalance", *self.partition_by)
        writer = rows.write.option("maxRecordsPerFile", self.rows_per_file)
        with session_settings(rows.sparkSession, PARTITIONED_WRITE_SETTINGS):
            writer.partitionBy(*self.partition_by).parquet(
                f"{self.root}/data/{version}"
            )
        return self._leaf_folders(version)

    def _leaf_folders(self, version: str) -> list[str]:
        leaf_paths = self._files.paths_below(
            f"{self.root}/data/{version}", len(self.partition_by)
        )
        return [f"{version}/{path}".rstrip("/") for path in leaf_paths]

    def _publish(
        self, schema: StructType, folders: list[str], load_id: LoadId | None
    ) -> None:
        applied = self._commit.applied | (
            {load_id.name: load_id.sequence} if load_id else {}
        )
        commit = _Commit(self._commit.number + 1, schema.jsonValue(), folders, applied)
        file_name = f"{commit.number:010d}.json"
        self._files.publish_text(
            f"{self.root}/commits", file_name, json.dumps(asdict(commit))
        )
        self._commit = commit
