"""Shift event times so that streaming windows and watermarks support pre-1970 data.

Spark's watermark starts at the Unix epoch, so anything ending before 1970 is dropped as late. Event
times are therefore shifted forward by 2000 years, which moves all dates past the epoch and
preserves month, day and hour. Results and the journal show the original times; only Spark's own
progress reports show the shifted ones.
"""

import re
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from callgauge.functions.times import parse_duration, from_epoch_micros, to_instant

CLOCK_OFFSET_YEARS = 2000
# The Gregorian calendar repeats every 400 years (146,097 days).
_CLOCK_OFFSET = timedelta(days=CLOCK_OFFSET_YEARS // 400 * 146_097)
_MICROSECOND = timedelta(microseconds=1)


def has_ntz_event_time(readings: DataFrame) -> bool:
    """Return whether ``event_time`` is a ``timestamp_ntz`` rather than a ``timestamp``."""
    return isinstance(readings.schema["event_time"].dataType, TimestampNTZType)


def shift_and_watermark(readings: DataFrame, watermark_delay: str) -> DataFrame:
    """Drop readings with a null ``event_time``, shift the rest forward and apply a watermark."""
    event_time = F.col("event_time")
    micros = F.unix_micros(
        to_instant(event_time) if has_ntz_event_time(readings) else event_time
    )
    return (
        readings.filter(event_time.isNotNull())
        .withColumn(
            "event_time", F.timestamp_micros(micros + _CLOCK_OFFSET // _MICROSECOND)
        )
        .withWatermark("event_time", watermark_delay)
    )


def shifted_window(window: str, slide: str | None = None) -> Column:
    """Return a window over shifted event times whose unshifted bounds are aligned to the epoch."""
    slide = slide or window
    offset = _CLOCK_OFFSET % parse_duration(slide) // _MICROSECOND
    return F.window("event_time", window, slide, f"{offset} microseconds")


def unshift_time(shifted_time: Column) -> Column:
    """Convert a shifted time back to its original value, as a ``timestamp_ntz`` in UTC."""
    return from_epoch_micros(
        F.unix_micros(shifted_time) - _CLOCK_OFFSET // _MICROSECOND
    )


def unshift_progress_times(times: dict[str, str]) -> dict[str, str]:
    """Restore a progress report's original event times, omitting an uninitialized watermark."""
    parts = {
        name: re.fullmatch(r"\+?(\d+)(.*)", text).groups()
        for name, text in times.items()
    }
    return {
        name: f"{int(year) - CLOCK_OFFSET_YEARS:04d}{suffix}"
        for name, (year, suffix) in parts.items()
        if int(year) >= CLOCK_OFFSET_YEARS
    }
