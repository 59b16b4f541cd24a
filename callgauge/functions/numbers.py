"""Numeric expressions that are safe for null, NaN and infinite input in ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

LONG_MIN = -(2**63)
LONG_MAX = 2**63 - 1

# Strict upper bound on abs(ln(abs(x))) for any finite, non-zero double x.
_LOG_BOUND = 750.0


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null.

    Spark orders NaN above infinity, so two comparisons suffice. Both can be pushed down to Parquet.
    """
    value = F.col(value) if isinstance(value, str) else value
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    """Cast ``value`` to double, replacing NaN and infinities with null."""
    number = value.cast("double")
    return F.when(is_finite(number), number)


def nearest_long(value: Column) -> Column:
    """Round to the nearest 64-bit integer using half-even rounding.

    Null, NaN and infinities become 0, since a rate over an empty interval means no activity.
    Finite values outside the 64-bit range are clamped to it.
    """
    rounded = F.rint(F.coalesce(finite_or_null(value), F.lit(0.0)))
    return (
        F.when(rounded >= float(LONG_MAX), LONG_MAX)
        .when(rounded <= float(LONG_MIN), LONG_MIN)
        .otherwise(rounded.cast("bigint"))
    )


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp ``value`` to ``[lower, upper]``; null becomes ``lower``."""
    return F.least(F.greatest(value, F.lit(lower)), F.lit(upper))


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    part = F.col(part) if isinstance(part, str) else part
    return F.try_divide(part * 100.0, total)


def log_bucket(value: Column, resolution: int) -> Column:
    """Return the bucket index of ``value`` on a signed logarithmic scale.

    Indices are non-decreasing in ``value``, and each bucket has a relative width of about
    ``1 / resolution``. This splits any numeric column into ordered ranges without scanning it.
    """
    number = value.cast("double")
    shifted_log = F.least(F.log(F.abs(number)), F.lit(_LOG_BOUND)) + _LOG_BOUND
    bucket = F.floor(shifted_log * float(resolution))
    return F.when(number > 0, bucket).when(number < 0, -bucket).otherwise(0)
