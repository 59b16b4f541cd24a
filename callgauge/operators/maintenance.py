"""Upsert into and compact stored tables, rewriting only the affected partitions."""

from collections.abc import Callable, Collection, Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callgauge.sources.versioned import LoadId, Partition, VersionedTable

# Reduces any mix of stored and new rows to one row per key.
CombineFn = Callable[[DataFrame], DataFrame]


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order`` values per key; null sorts lowest, NaN highest.

    Spark keeps only each task's top row per key before the shuffle, so duplicates cause no skew.
    """
    window_spec = Window.partitionBy(*key).orderBy(*map(F.desc_nulls_last, order))
    ranked = rows.withColumn("_place", F.row_number().over(window_spec))
    return ranked.filter(F.col("_place") == 1).drop("_place")


def merge_into(table: VersionedTable, updates: DataFrame, combine: CombineFn) -> None:
    """Upsert ``updates`` in one commit, reading and rewriting only the affected partitions."""
    if affected := table.rows_per_partition(updates):
        table.replace_partitions(
            combine(table.read(affected).unionByName(updates)), affected
        )


class MergeOnReadTable:
    """A table with one row per key, whose write cost depends on load size rather than table size.

    Loads are appended as is and merged on read. Once a tier accumulates ``FAN_IN`` writes, they
    are compacted into a single write in the next tier. Write and read amplification therefore
    grow only logarithmically with the number of loads.
    """

    TIER = "tier"
    FAN_IN = 8

    def __init__(self, table: VersionedTable, combine: CombineFn):
        self.table = table
        self._combine = combine

    @classmethod
    def open(cls, spark: SparkSession, root: str, combine: CombineFn) -> Self:
        """Open the table at ``root``, which need not exist yet."""
        return cls(VersionedTable(spark, root, [cls.TIER], gather=False), combine)

    @classmethod
    def stored_schema(cls, schema: StructType) -> StructType:
        """Return the storage schema: ``schema`` plus the tier partition column."""
        return StructType(list(schema)).add(cls.TIER, "integer")

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        self.table.create(self.stored_schema(schema))

    def add(self, rows: DataFrame, load: LoadId) -> None:
        """Upsert ``rows``, which must be unique by key, unless ``load`` was already applied."""
        self.table.append(rows.withColumn(self.TIER, F.lit(0)), load)
        while full_tiers := [
            t for t, n in self.table.writes_per_partition.items() if n >= self.FAN_IN
        ]:
            self._rewrite(full_tiers[:1], int(full_tiers[0][0]) + 1)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        rows = self.table.read().drop(self.TIER)
        return rows if self._is_settled() else self._combine(rows)

    def settle(self) -> None:
        """Compact all writes into one so that reads can skip the merge."""
        if not self._is_settled():
            tiers = self.table.partitions
            self._rewrite(tiers, max(int(tier) for (tier,) in tiers))

    def _is_settled(self) -> bool:
        return self.table.writes_per_partition.total() <= 1

    def _rewrite(self, tiers: Collection[Partition], target_tier: int) -> None:
        combined = self._combine(self.table.read(tiers).drop(self.TIER))
        self.table.replace_partitions(
            combined.withColumn(self.TIER, F.lit(target_tier)), tiers
        )


def count_files(
    table: VersionedTable, by: Sequence[str], totals: Sequence[str] = ()
) -> DataFrame:
    """Count the stored ``rows`` and ``files`` per group, and sum the ``totals`` columns."""
    stored = table.read().select(*by, *totals, "_metadata.file_path")
    return stored.groupBy(*by).agg(
        F.count("*").alias("rows"),
        F.count_distinct("file_path").alias("files"),
        *(F.sum(name).alias(name) for name in totals),
    )


def compact(table: VersionedTable) -> None:
    """Rewrite partitions that have more files than their row count requires, in one commit."""
    target_files = F.ceil(F.col("rows") / table.rows_per_file)
    fragmented = count_files(table, table.partition_by).filter(
        F.col("files") > target_files
    )
    if partitions := table.rows_per_partition(fragmented):
        table.replace_partitions(table.read(partitions), partitions)
