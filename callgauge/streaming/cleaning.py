"""Data quality streams for the rollup input: validation, deduplication and profiling."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from callgauge.functions.columns import content_hash, alias_columns
from callgauge.functions.numbers import finite_or_null
from callgauge.operators.lookup import get_broadcast_threshold
from callgauge.operators.profile import is_missing, missing_values
from callgauge.sources.metric_files import METRIC_SCHEMA, arrival_day
from callgauge.sources.scratch import cached
from callgauge.sources.versioned import LoadId, Partition, VersionedTable
from callgauge.streaming.endpoints import AppendStream, TableStream, read_metrics
from callgauge.streaming.settings import StreamSettings

ACCEPTED = "accepted"

_FINGERPRINT_BYTES = 16


def validation_outcome() -> Column:
    """Return the first validation error for a metric record, or "accepted" if it is valid."""

    def is_missing_string(name: str) -> Column:
        return is_missing(F.col(name), StringType())

    return (
        F.when(F.col("event_time").isNull(), "no_event_time")
        .when(is_missing_string("uuid"), "no_uuid")
        .when(is_missing_string("metric"), "no_metric")
        .when(finite_or_null(F.col("value")).isNull(), "bad_value")
        .when(is_missing_string("country_code"), "no_country")
        .otherwise(ACCEPTED)
    )


def quarantine_stream(spark: SparkSession, settings: StreamSettings) -> AppendStream:
    """Append each record, with its ``outcome``, to ``route=clean`` or to ``route=quarantine``.

    Both partitions share one sink, so the input is read once and committed atomically: after any
    failure, a record is in exactly one of them. Read them through the parent directory, whose
    commit log excludes files from failed batches.
    """
    validated_df = read_metrics(spark, settings).withColumn(
        "outcome", validation_outcome()
    )
    route = F.when(F.col("outcome") == ACCEPTED, "clean").otherwise("quarantine")
    return AppendStream(validated_df, settings, {"route": route})


class DedupStream(TableStream):
    """Deduplicates readings with no lateness limit, keeping the first ``arrived_at``.

    A state store would have to retain every reading indefinitely, so the output table serves as
    the state instead. Each stored reading has a 128-bit ``fingerprint``. Duplicates share an event
    day, so a batch scans only that column in the matching day partitions.
    """

    partition_column = "event_day"
    gather = True

    def __init__(self, spark: SparkSession, settings: StreamSettings):
        super().__init__(read_metrics(spark, settings), settings)

    def table_schema(self) -> StructType:
        return self._distinct(self.rows).schema

    def apply(
        self, batch_df: DataFrame, table: VersionedTable, load_id: LoadId
    ) -> None:
        readings = self._distinct(batch_df)
        if table.partitions:
            with cached(readings):
                table.append(self._not_stored(readings, table), load_id)
        else:
            table.append(readings, load_id)

    def emitted(self) -> DataFrame:
        return super().emitted().drop("fingerprint")

    @staticmethod
    def _distinct(batch_df: DataFrame) -> DataFrame:
        hashes = {
            f"half_{seed}": content_hash(METRIC_SCHEMA.names, seed) for seed in (1, 2)
        }
        derived_columns = {
            "fingerprint": F.struct(*alias_columns(hashes)),
            "event_day": F.to_date("event_time"),
        }
        first_arrival = F.min("arrived_at").alias("arrived_at")
        return (
            batch_df.groupBy(*METRIC_SCHEMA.names)
            .agg(first_arrival)
            .withColumns(derived_columns)
        )

    def _not_stored(self, readings: DataFrame, table: VersionedTable) -> DataFrame:
        """Return the ``readings`` that are not already in ``table``."""
        row_counts = table.rows_per_partition(readings)
        overlap_counts = {
            day: row_counts[day] for day in row_counts.keys() & table.partitions
        }
        if not overlap_counts:
            return readings
        stored_df = self._stored_fingerprints(readings, overlap_counts, table)
        if 2 * sum(overlap_counts.values()) <= self._broadcast_room():
            # Every day is prefiltered, so ``stored_df`` has at most one row per late reading and
            # both broadcasts together fit the threshold. One anti join then removes the duplicates.
            new_df = readings.join(F.broadcast(stored_df), "fingerprint", "anti")
            return new_df.select(readings.columns)
        new_df = readings.filter(table.is_in(overlap_counts)).join(
            stored_df, "fingerprint", "anti"
        )
        return readings.filter(~table.is_in(overlap_counts)).unionByName(new_df)

    def _stored_fingerprints(
        self,
        readings: DataFrame,
        row_counts: dict[Partition, int],
        table: VersionedTable,
    ) -> DataFrame:
        """Return stored fingerprints for the days in ``row_counts`` that may match ``readings``.

        Usually only a few late readings fall in an existing day partition. Their fingerprints are
        broadcast for as many days as fit the threshold, and a semi join prefilters those days so
        that unmatched fingerprints are not shuffled.
        """
        days = sorted(row_counts, key=row_counts.get)
        max_rows = self._broadcast_room()
        broadcast_days = [
            day
            for day, total in zip(days, accumulate(map(row_counts.get, days)))
            if total <= max_rows
        ]
        stored_df = table.read(days[len(broadcast_days) :]).select("fingerprint")
        if broadcast_days:
            incoming_df = F.broadcast(
                readings.filter(table.is_in(broadcast_days)).select("fingerprint")
            )
            matched_df = (
                table.read(broadcast_days)
                .select("fingerprint")
                .join(incoming_df, "fingerprint", "semi")
            )
            stored_df = (
                matched_df if broadcast_days == days else stored_df.union(matched_df)
            )
        return stored_df

    def _broadcast_room(self) -> int:
        """Return the number of fingerprints that fit within the session's broadcast threshold."""
        return get_broadcast_threshold(self.spark) // _FINGERPRINT_BYTES


class MissingProfileStream(TableStream):
    """Appends per-batch and cumulative missing-value counts to a history table.

    Cumulative counts resume from the latest stored batch, so they survive restarts.
    """

    partition_column = "batch_id"

    def __init__(self, spark: SparkSession, settings: StreamSettings):
        day = arrival_day().alias("delivery_day")
        super().__init__(
            read_metrics(spark, settings).select(*METRIC_SCHEMA.names, day), settings
        )

    def table_schema(self) -> StructType:
        return StructType.fromDDL(
            "delivery_day date, name string, row_count bigint, missing bigint, "
            "batch_id bigint, rows_so_far bigint, missing_so_far bigint"
        )

    def apply(
        self, batch_df: DataFrame, table: VersionedTable, load_id: LoadId
    ) -> None:
        latest_batch = sorted(
            table.partitions, key=lambda partition: int(partition[0])
        )[-1:]
        previous_totals = (
            table.read(latest_batch)
            .groupBy("name")
            .agg(
                F.max("rows_so_far").alias("row_count"),
                F.max("missing_so_far").alias("missing"),
            )
        )
        batch_id = F.lit(load_id.sequence).cast("bigint")
        profile = missing_values(batch_df, by=["delivery_day"]).withColumn(
            "batch_id", batch_id
        )
        combined_df = profile.unionByName(previous_totals, allowMissingColumns=True)
        cumulative_df = combined_df.withColumns(
            _running_counts("batch_id", "delivery_day")
        )
        table.append(cumulative_df.filter(F.col("batch_id").isNotNull()), load_id)

    def emitted(self) -> DataFrame:
        """Return the history per ``delivery_day`` and column, regardless of batch boundaries."""
        by_day = super().emitted().groupBy("delivery_day", "name")
        totals = by_day.agg(
            F.sum("row_count").alias("row_count"), F.sum("missing").alias("missing")
        )
        return totals.withColumns(_running_counts("delivery_day"))


def _running_counts(*order: str) -> dict[str, Column]:
    running_window = Window.partitionBy("name").orderBy(*order)
    return {
        "rows_so_far": F.sum("row_count").over(running_window),
        "missing_so_far": F.sum("missing").over(running_window),
    }
