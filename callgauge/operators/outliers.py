"""Detect outliers in each series and compute baselines that exclude them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callgauge.functions.numbers import is_finite
from callgauge.operators.lookup import Lookup
from callgauge.operators.percentiles import exact_percentiles
from callgauge.operators.rollup import SERIES_KEYS

# Prevents floating-point error in the mean from clipping the values of a constant series.
_CLIP_TOLERANCE = 1e-9


def find_iqr_outliers(
    readings: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    iqr_multiplier: float = 3.0,
    min_samples: int = 10,
) -> DataFrame:
    """Return finite readings more than ``iqr_multiplier`` IQRs outside the series' exact quartiles.

    Adds ``low_fence`` and ``high_fence``. Series with fewer than ``min_samples`` are skipped.
    """
    finite = readings.filter(is_finite("value"))
    p25, p75 = F.col("p25"), F.col("p75")
    fences = (
        exact_percentiles(finite, "value", (0.25, 0.75), keys)
        .filter(F.col("samples") >= min_samples)
        .select(
            *keys,
            "samples",
            (p25 - iqr_multiplier * (p75 - p25)).alias("low_fence"),
            (p75 + iqr_multiplier * (p75 - p25)).alias("high_fence"),
        )
    )
    with_fences = (
        Lookup(fences, keys, weight="samples").attach_to(finite).drop("samples")
    )
    return with_fences.filter(
        ~F.col("value").between(F.col("low_fence"), F.col("high_fence"))
    )


def compute_sigma_clipped_baseline(
    readings: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    sigma: float = 3.0,
    max_iterations: int = 5,
) -> DataFrame:
    """Return each series' ``mean`` and ``stddev`` after iterative sigma clipping.

    ``samples`` and ``kept`` count the finite values before and after clipping, and ``rounds`` the
    iterations that removed any. Retained values always form an interval, so the only state is two
    bounds per series. The retained min and max show whether a series has converged, and each
    iteration aggregates only the series that have not.
    """
    values = readings.filter(is_finite("value")).select(*keys, "value")
    mean = F.col("mean")
    threshold = sigma * F.col("stddev") + _CLIP_TOLERANCE
    max_deviation = F.greatest(F.col("highest") - mean, mean - F.col("lowest"))
    needs_clipping = F.coalesce(max_deviation > threshold, F.lit(False))
    is_inlier = F.col("value").between(F.col("lowest"), F.col("highest")) & (
        F.abs(F.col("value") - mean) <= threshold
    )

    stats = (
        values.groupBy(*keys)
        .agg(*_baseline_aggregates())
        .withColumns({"samples": F.col("kept"), "rounds": F.lit(0)})
    )
    for iteration in range(1, max_iterations + 1):
        lookup = Lookup(stats, keys, weight="samples")
        stats = lookup.table
        if stats.filter(needs_clipping).isEmpty():
            break
        clipped = (
            lookup.attach_to(values)
            .filter(needs_clipping & is_inlier)
            .groupBy(*keys, "samples")
            .agg(*_baseline_aggregates())
            .withColumn("rounds", F.lit(iteration))
        )
        stats = stats.filter(~needs_clipping).unionByName(clipped)
    return stats.select(*keys, "samples", "kept", "rounds", "mean", "stddev")


def _baseline_aggregates() -> list[Column]:
    return [
        F.count("value").alias("kept"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
    ]
