"""Time conversions that are independent of the session time zone.

The library represents times as ``timestamp_ntz`` in UTC. Casting between that type and
``timestamp`` uses the session time zone, so these helpers use epoch offsets instead.
"""

import re
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Epoch milliseconds of 0001-01-01 00:00:00.000 and of 9999-12-31 23:59:59.999.
FIRST_MS = -62_135_596_800_000
LAST_MS = 253_402_300_799_999

# Timestamp format used in Spark's streaming progress reports: 2019-01-01T19:18:05.000Z.
_ISO_MILLIS_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z\z"
_DURATION_PATTERN = (
    r"(-?[\d.]+)\s*(week|day|hour|minute|second|millisecond|microsecond)"
)


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def utc_literal(dt: datetime) -> Column:
    """Convert a timezone-aware ``datetime`` to a UTC ``timestamp_ntz`` literal."""
    return from_epoch_millis(F.lit(datetime_to_millis(dt)))


def datetime_to_millis(dt: datetime) -> int:
    """Convert a timezone-aware ``datetime`` to epoch milliseconds."""
    return (dt - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(milliseconds=1)


def parse_duration(text: str) -> timedelta:
    """Parse a Spark window duration string, such as "1 hour 30 minutes"."""
    if not (matches := re.findall(_DURATION_PATTERN, text.lower())):
        raise ValueError(f"{text!r} is no length of time")
    return sum(
        (timedelta(**{f"{unit}s": float(count)}) for count, unit in matches),
        timedelta(),
    )


def minutes(count: Column | int) -> Column:
    """Return an interval of ``count`` minutes."""
    return F.make_dt_interval(mins=F.lit(count))


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC ``timestamp_ntz``; null outside the years 1 to 9999."""
    in_range = millis.between(FIRST_MS, LAST_MS)
    return F.when(in_range, F.timestamp_add("MILLISECOND", millis, _epoch()))


def date_of_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC date; null outside the years 1 to 9999."""
    epoch_day = F.floor(millis / DAY_MS).cast("int")
    return F.when(millis.between(FIRST_MS, LAST_MS), F.date_from_unix_date(epoch_day))


def floor_millis(millis: Column, period_ms: int) -> Column:
    """Round ``millis`` down to the start of its epoch-aligned period. Handles negative values."""
    return millis - F.pmod(millis, F.lit(period_ms))


def hour_of_millis(millis: Column) -> Column:
    """Extract the UTC hour of day (0 to 23) from epoch milliseconds. Handles negative values."""
    return F.floor(F.pmod(millis, F.lit(DAY_MS)) / HOUR_MS).cast("int")


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to whole seconds since the epoch."""
    return (timestamp - _epoch()).cast("bigint")


def epoch_micros(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to epoch microseconds."""
    return ((timestamp - _epoch()).cast("decimal(19,6)") * 1_000_000).cast("bigint")


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a UTC ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", micros, _epoch())


def to_instant(timestamp: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to a ``timestamp``."""
    return F.timestamp_micros(epoch_micros(timestamp))


def from_instant(instant: Column) -> Column:
    """Convert a ``timestamp`` to a UTC ``timestamp_ntz``."""
    return from_epoch_micros(F.unix_micros(instant))


def parse_iso_millis(text: Column) -> Column:
    """Epoch milliseconds of text like 2019-01-01T19:18:05.000Z; null for any other text."""
    return F.when(
        text.rlike(_ISO_MILLIS_PATTERN), F.unix_millis(text.try_cast("timestamp"))
    )
