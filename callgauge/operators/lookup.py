"""Join per-key results back to their source rows, handling key skew."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField

from callgauge.functions.columns import NESTED_TYPES, column, sum_or_zero
from callgauge.session import get_conf_bytes
from callgauge.sources.scratch import checkpoint

# Keys are hashed into this many buckets to detect skew without counting every key.
_NUM_HASH_BUCKETS = 4096
# A bucket is salted once its row count exceeds this multiple of the average.
_MAX_SKEW_FACTOR = 4


class Lookup:
    """A checkpointed lookup table with one row, or a small fixed number of rows, per key.

    If its estimated size is below ``spark.sql.autoBroadcastJoinThreshold``, it is broadcast and
    the other side is never shuffled. Otherwise, both sides are shuffled and hot keys are salted
    to spread their rows across tasks. Joins are null-safe.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], weight: str | None = None
    ):
        """``weight`` names a column of ``table`` that holds the expected row count per key.

        It avoids a counting pass, and is the only way to identify hot keys in a stream.
        """
        # Measure the size during the checkpoint write. Task retries can only inflate the estimate.
        observation = Observation()
        row_bytes = reduce(add, map(_estimate_field_bytes, table.schema))
        self.table = checkpoint(
            table.observe(observation, sum_or_zero(row_bytes).alias("bytes"))
        )
        self.keys = list(keys)
        self.weight = weight
        self.fits_broadcast = observation.get["bytes"] < get_broadcast_threshold(
            table.sparkSession
        )

    def attach_to(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add the table's non-key columns to ``df`` using an ``inner`` or ``left`` join."""
        table, table_keys, conditions = _prepare_null_safe_join(self.table, self.keys)
        if self.fits_broadcast:
            return df.join(F.broadcast(table), conditions, how).drop(*table_keys)

        if salt_counts := self._heavy_slots(df):
            # Salt by partition ID. Unlike a random salt, it is stable across task retries,
            # and unlike a row hash, it also spreads out duplicate rows.
            salt = F.pmod(F.spark_partition_id(), _salt_count(salt_counts, self.keys))
            all_salts = F.sequence(F.lit(0), _salt_count(salt_counts, table_keys) - 1)
            df = df.withColumn("_salt", salt)
            table = table.withColumn("_key_salt", F.explode(all_salts))
            conditions.append(F.col("_salt") == F.col("_key_salt"))
        joined = df.join(table.hint("merge"), conditions, how)
        return joined.drop(*table_keys, "_salt", "_key_salt")

    def _heavy_slots(self, df: DataFrame) -> dict[int, int]:
        """Return the number of salts needed for each skewed hash bucket."""
        if self.weight:
            sizes = self.table.groupBy(_hash_bucket(self.keys)).agg(F.sum(self.weight))
        else:
            sizes = df.groupBy(_hash_bucket(self.keys)).count()
        bucket_sizes = dict(sizes.collect())
        max_rows = _MAX_SKEW_FACTOR * max(
            sum(bucket_sizes.values()) / _NUM_HASH_BUCKETS, 1
        )
        return {
            bucket: math.ceil(n / max_rows)
            for bucket, n in bucket_sizes.items()
            if n > max_rows
        }


def join_one_to_one(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join two tables that each have one row per key, using null-safe equality."""
    right, right_keys, conditions = _prepare_null_safe_join(right, keys)
    return left.join(right, conditions, "left").drop(*right_keys)


def _prepare_null_safe_join(
    table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, list[str], list[Column]]:
    key_aliases = {key: f"_key_{index}" for index, key in enumerate(keys)}
    conditions = [
        column(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return table.withColumnsRenamed(key_aliases), list(key_aliases.values()), conditions


def _hash_bucket(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*map(column, keys)), F.lit(_NUM_HASH_BUCKETS)).cast("int")


def _salt_count(salt_counts: dict[int, int], keys: Sequence[str]) -> Column:
    """Return the salt count for a row's bucket. A string literal avoids a JVM call per element."""
    counts_csv = ",".join(
        str(salt_counts.get(bucket, 1)) for bucket in range(_NUM_HASH_BUCKETS)
    )
    return F.split(F.lit(counts_csv), ",").cast("array<int>")[_hash_bucket(keys)]


def _estimate_field_bytes(field: StructField) -> Column:
    value = column(field.name)
    if isinstance(field.dataType, NESTED_TYPES):
        value = F.to_json(value)
    elif not isinstance(field.dataType, StringType | BinaryType):
        return F.lit(8)
    return F.coalesce(F.octet_length(value), F.lit(0)).cast("bigint") + 16


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast join threshold in bytes; negative if disabled."""
    return get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")
