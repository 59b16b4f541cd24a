"""Forecast each series' hourly mean from its daily seasonality and recent residuals."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from callgauge.functions.numbers import clamp

_HOURS_PER_DAY = 24


def next_hour_forecasts(
    hourly_means: DataFrame,
    keys: Sequence[str],
    is_training: Column,
    harmonics: int = 2,
    recent_hours: int = 6,
) -> DataFrame:
    """Train on the hours where ``is_training`` is true and forecast later hours one step ahead.

    The model has two components. Daily seasonality is a short Fourier series, which is far less
    noisy than 24 separate averages. An autoregressive term adds a fitted fraction of the mean
    recent residual, so the forecast adapts to a level shift within hours.

    Returns ``hour_start``, ``actual``, the training average as ``baseline``, and ``forecast``.
    All series are fitted together in a single shuffle, on one row per hour.
    """
    series = Window.partitionBy(*keys)
    lookback_window = series.orderBy("window_start").rowsBetween(-recent_hours, -1)
    mean = F.col("mean")
    seasonal = F.col("usual")
    recent_resid = F.col("recent")
    # Least-squares slope of each hour's residual on the mean residual of the preceding hours.
    slope = F.try_divide(
        _training_sum(recent_resid * (mean - seasonal), series),
        _training_sum(recent_resid * recent_resid, series),
    )
    return (
        hourly_means.withColumn("training", is_training)
        .withColumn("baseline", F.avg(F.when(F.col("training"), mean)).over(series))
        .transform(_with_daily_seasonality, series, harmonics)
        .withColumn(
            "recent",
            F.coalesce(F.avg(mean - seasonal).over(lookback_window), F.lit(0.0)),
        )
        .withColumn("forecast", seasonal + clamp(slope, 0.0, 1.0) * recent_resid)
        .filter(~F.col("training") & F.col("baseline").isNotNull())
        .withColumnsRenamed({"window_start": "hour_start", "mean": "actual"})
        .select(*keys, "hour_start", "actual", "baseline", "forecast")
    )


def _with_daily_seasonality(
    hours: DataFrame, series: WindowSpec, harmonics: int
) -> DataFrame:
    """Add ``usual``: the baseline plus an hour-of-day Fourier series fitted on training rows."""
    hour = F.hour("window_start")
    terms = [
        trig_fn(hour * (2 * math.pi * harmonic / _HOURS_PER_DAY))
        for harmonic in range(1, harmonics + 1)
        for trig_fn in (F.sin, F.cos)
    ]
    # Weight each hour of the day equally, regardless of its number of observations.
    sample_count = F.count_if("training").over(series.orderBy(hour).rangeBetween(0, 0))
    deviation = F.try_divide(F.col("mean") - F.col("baseline"), "sightings")
    seasonality = (
        sum(term * _training_sum(deviation * term, series) for term in terms)
        * 2
        / _HOURS_PER_DAY
    )
    return hours.withColumn("sightings", sample_count).withColumn(
        "usual", F.col("baseline") + seasonality
    )


def _training_sum(value: Column, series: WindowSpec) -> Column:
    return F.sum(F.when(F.col("training"), value)).over(series)
