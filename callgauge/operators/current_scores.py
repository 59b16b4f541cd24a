"""A persisted table with one row per call, maintained by upserting scores in daily loads."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgauge.functions.numbers import clamp
from callgauge.functions.times import FIRST_MS, LAST_MS, date_of_millis
from callgauge.operators.maintenance import MergeOnReadTable, latest_per_key
from callgauge.sources.deliveries import (
    daily_deliveries,
    compute_daily_checksums,
    day_label,
)
from callgauge.sources.versioned import LoadId

# Keep each call's most recent score. Break ties by highest score, then by latest start time.
DEDUP_ORDER = ("scored_ms", "score", "start_ms")

_latest_per_call = partial(latest_per_key, key=["call_id"], order=DEDUP_ORDER)


class CurrentScores:
    """Merge-on-read score table under ``root``. Loads may be out of order, partial or replayed."""

    def __init__(self, spark: SparkSession, root: str):
        self._merged = MergeOnReadTable.open(spark, root, _latest_per_call)

    def upsert(self, scores: DataFrame) -> None:
        """Insert new calls and update rescored ones, in one load per UTC scoring date.

        Each load is identified by its date and content checksum. Loads already applied are skipped
        without being copied, while a date whose content has changed is applied again.
        """
        day = date_of_millis(clamp(F.col("scored_ms"), FIRST_MS, LAST_MS))
        self._merged.create(scores.schema)
        checksums = compute_daily_checksums(scores.select("call_id", *DEDUP_ORDER), day)
        loads = {
            label: LoadId(f"{label}/{checksum}")
            for label, checksum in checksums.items()
        }
        pending = [
            label
            for label, load in loads.items()
            if not self._merged.table.has_applied(load)
        ]
        with daily_deliveries(
            scores.filter(day_label(day).isin(pending)), day
        ) as deliveries:
            for label, daily_scores in deliveries.read_each():
                self._merged.add(_latest_per_call(daily_scores), loads[label])

    def read(self) -> DataFrame:
        """Return the latest record for each call, with all columns."""
        return self._merged.read()

    def purge(self) -> None:
        """Compact the table by removing superseded rows, so subsequent reads avoid a shuffle."""
        self._merged.settle()
