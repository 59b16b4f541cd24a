"""Replay a stored table to an incremental job as daily deliveries, in arrival order."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callgauge.functions.columns import content_hash
from callgauge.session import PARTITIONED_WRITE_SETTINGS, session_settings
from callgauge.sources.files import FileSystem
from callgauge.sources.scratch import get_shared_dir

# Partition label for rows with a null date. It sorts after all dates.
UNDATED = "undated"
# Small enough that each file is a single row group, which is never split across tasks.
_ROWS_PER_FILE = 1_000_000


def day_label(day: Column) -> Column:
    """Format a date as its delivery label, using ``UNDATED`` for nulls."""
    return F.coalesce(day.cast("string"), F.lit(UNDATED))


def compute_daily_checksums(rows: DataFrame, day: Column) -> dict[str, str]:
    """Return an order-independent checksum of each day's rows, keyed by day label."""
    checksum = F.sum(content_hash(rows.columns).cast("decimal(38,0)")).cast("string")
    return dict(rows.groupBy(day_label(day)).agg(checksum).collect())


class Deliveries:
    """A copy of a table partitioned by day, written in a single pass without a shuffle."""

    def __init__(self, rows: DataFrame, day: Column, staging_dir: str):
        self.spark = rows.sparkSession
        self._folder = staging_dir
        self._reader = self.spark.read.schema(rows.schema)
        self._files = FileSystem(self.spark, staging_dir)
        labelled_df = rows.withColumn("delivery", day_label(day))
        with session_settings(self.spark, PARTITIONED_WRITE_SETTINGS):
            writer = labelled_df.write.option("maxRecordsPerFile", _ROWS_PER_FILE)
            writer.partitionBy("delivery").parquet(staging_dir)
        self.days = [
            name.removeprefix("delivery=") for name in self._files.names_in(staging_dir)
        ]
        self._waiting = iter(self.days)

    def read_each(self) -> Iterator[tuple[str, DataFrame]]:
        """Yield the day label and DataFrame of each delivery, oldest first."""
        for day in self.days:
            yield day, self._reader.parquet(f"{self._folder}/delivery={day}")

    def land_next(self, inbox: str) -> bool:
        """Move the oldest pending delivery, if any, into ``inbox`` as that day's next part."""
        if day := next(self._waiting, None):
            part = 1 + sum(
                name.startswith(f"{day}.") for name in self._files.names_in(inbox)
            )
            self._files.move(f"{self._folder}/delivery={day}", f"{inbox}/{day}.{part}")
        return day is not None


@contextmanager
def daily_deliveries(
    rows: DataFrame, day: Column, parent: str | None = None
) -> Iterator[Deliveries]:
    """Stage a temporary copy of ``rows`` partitioned by ``day``, and delete it on exit.

    The copy goes in the shared directory by default. Pass ``parent`` to stage it next to the
    inbox it will be moved to.
    """
    parent = parent or get_shared_dir(rows.sparkSession)
    with FileSystem(rows.sparkSession, parent).temporary_folder(
        parent, "deliveries"
    ) as temp_dir:
        yield Deliveries(rows, day, f"{temp_dir}/days")


def find_undelivered_rows(rows: DataFrame, day: Column, inbox: str) -> DataFrame:
    """Return the rows not yet delivered to ``inbox``, counting additional duplicates as new.

    Checksums identify the days that changed since delivery, and only those are compared row by
    row. A job can therefore run at any time of day, and later runs pick up the remaining rows.
    """
    spark = rows.sparkSession
    if not (parts := FileSystem(spark, inbox).names_in(inbox)):
        return rows
    source_checksums = compute_daily_checksums(rows, day)
    paths = [
        f"{inbox}/{part}"
        for part in parts
        if part.partition(".")[0] in source_checksums
    ]
    inbox_df = spark.read.schema(rows.schema).parquet(*paths)
    inbox_checksums = compute_daily_checksums(inbox_df, day)
    new_df = rows.filter(~day_label(day).isin(*inbox_checksums))
    if changed_days := [
        label
        for label, checksum in inbox_checksums.items()
        if checksum != source_checksums[label]
    ]:
        has_changed = day_label(day).isin(changed_days)
        return new_df.unionByName(
            rows.filter(has_changed).exceptAll(inbox_df.filter(has_changed))
        )
    return new_df
