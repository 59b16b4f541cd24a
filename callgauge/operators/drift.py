"""Detect drift in missing-value rates and value distributions between consecutive calendar days."""

from collections.abc import Sequence
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callgauge.functions.columns import explode_rows, sum_preceding
from callgauge.functions.numbers import is_finite
from callgauge.operators.profile import missing_values
from callgauge.operators.zoom import (
    MAX_SORTED_ROWS,
    extent_merge_aggregates,
    bucket_extent_aggregates,
    refine_buckets,
)

_SAMPLE_COUNT_COLUMNS = ("samples", "previous_samples")


def _to_decimal(count_col: str) -> Column:
    """Cast a count to decimal so that products of two counts cannot overflow or lose precision."""
    return F.col(count_col).cast("decimal(16,0)")


def _previous_day_value(value_col: str, keys: Sequence[str], date_col: str) -> Column:
    previous_day = (
        Window.partitionBy(*keys).orderBy(F.unix_date(date_col)).rangeBetween(-1, -1)
    )
    return F.when(F.col(date_col).isNotNull(), F.max(value_col).over(previous_day))


def compute_missing_share_drift(
    df: DataFrame, date_col: str, tolerance: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Flag day-over-day drift in the missing-value rate of every column except ``date_col``.

    Rates are compared as exact fractions, so a change of exactly ``tolerance`` is not flagged.
    """
    daily_counts = missing_values(df, by=[date_col]).withColumns(
        {
            "rows_before": _previous_day_value("row_count", ["name"], date_col),
            "missing_before": _previous_day_value("missing", ["name"], date_col),
        }
    )
    rows = _to_decimal("row_count")
    prior_rows = _to_decimal("rows_before")
    scaled_diff = F.abs(
        _to_decimal("missing") * prior_rows - _to_decimal("missing_before") * rows
    )
    has_drift = (
        scaled_diff * tolerance.denominator > rows * prior_rows * tolerance.numerator
    )
    return daily_counts.select(
        date_col,
        "name",
        "row_count",
        "missing",
        (F.col("missing") / F.col("row_count")).alias("missing_share"),
        (F.col("missing_before") / F.col("rows_before")).alias("previous_share"),
        F.coalesce(has_drift, F.lit(False)).alias("drifted"),
    )


def compute_distribution_drift(
    readings: DataFrame, keys: Sequence[str], max_sorted_rows: int = MAX_SORTED_ROWS
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov ``distance`` of each ``event_day`` from the prior day.

    Bucket counts give the difference between the two days' empirical CDFs at each bucket's end,
    and an upper bound on that difference within the bucket. Only buckets that could reach the
    largest difference seen so far are refined, so very few values are shuffled or sorted.
    """
    valid_readings = readings.filter(
        F.col("event_time").isNotNull() & is_finite("value")
    )
    day = F.to_date("event_time").alias("day")
    candidates = refine_buckets(
        valid_readings.select(*keys, day, F.col("value").alias("_value")),
        [*keys, "day"],
        partial(_select_initial_candidates, keys=keys),
        partial(_select_refined_candidates, keys=keys),
        max_sorted_rows,
    )
    return candidates.groupBy(*keys, "event_day", *_SAMPLE_COUNT_COLUMNS).agg(
        F.max("distance").alias("distance")
    )


def _select_initial_candidates(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    day_keys = [*keys, "event_day"]
    # Each day appears in two comparisons: as the current day, and as the next day's baseline.
    count = F.col("_size")
    zero = F.lit(0).cast("bigint")
    comparison_rows = [
        {"event_day": F.col("day"), "own": count, "prior": zero},
        {"event_day": F.date_add("day", 1), "own": zero, "prior": count},
    ]
    buckets = (
        rows.groupBy(*keys, "day", "_piece")
        .agg(*bucket_extent_aggregates())
        .select("*", explode_rows(comparison_rows))
        .groupBy(*day_keys, "_piece")
        .agg(
            *(F.sum(name).alias(name) for name in ("own", "prior")),
            *extent_merge_aggregates()
        )
    )
    cdf_cols = {
        "own_below": sum_preceding("own", day_keys, "_piece"),
        "prior_below": sum_preceding("prior", day_keys, "_piece"),
        "samples": F.sum("own").over(Window.partitionBy(*day_keys)),
        "previous_samples": F.sum("prior").over(Window.partitionBy(*day_keys)),
        "distance": F.lit(0.0),
    }
    return _prune_candidate_buckets(
        buckets.withColumns(cdf_cols).filter(F.least(*_SAMPLE_COUNT_COLUMNS) > 0),
        day_keys,
    )


def _select_refined_candidates(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    parent_keys = [*keys, "event_day", "_cell"]
    is_current = F.col("day") == F.col("event_day")
    cdf_cols = {
        "own_below": F.col("own_below") + sum_preceding("own", parent_keys, "_piece"),
        "prior_below": F.col("prior_below")
        + sum_preceding("prior", parent_keys, "_piece"),
    }
    buckets = rows.groupBy(
        *parent_keys, *_SAMPLE_COUNT_COLUMNS, *cdf_cols, "distance", "_piece"
    ).agg(
        F.count_if(is_current).alias("own"),
        F.count_if(~is_current).alias("prior"),
        *bucket_extent_aggregates()
    )
    return _prune_candidate_buckets(buckets.withColumns(cdf_cols), parent_keys)


def _prune_candidate_buckets(
    buckets: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Update the lower bound ``distance`` and drop the buckets that cannot reach it.

    ``distance`` is raised to the largest CDF difference at any bucket's end in the group. Within a
    bucket, the difference is largest if all of one day's values precede the other's. Each retained
    bucket is exploded to one row per compared ``day``, so it can be joined to both days' readings.
    """
    current_start = F.col("own_below")
    prior_start = F.col("prior_below")
    current_end = current_start + F.col("own")
    prior_end = prior_start + F.col("prior")
    lower_bound = F.max(_gap(current_end, prior_end)).over(
        Window.partitionBy(*group_keys)
    )
    upper_bound = F.greatest(
        _gap(current_end, prior_start), _gap(current_start, prior_end)
    )
    return (
        buckets.withColumn("distance", F.greatest("distance", lower_bound))
        .filter(upper_bound >= F.col("distance"))
        .drop("own", "prior")
        .withColumn("day", F.explode(F.array("event_day", F.date_sub("event_day", 1))))
    )


def _gap(current_count: Column, prior_count: Column) -> Column:
    return F.abs(
        current_count / F.col("samples") - prior_count / F.col("previous_samples")
    )
