"""Time arithmetic in UTC microseconds, and parsing of stored time text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000

# Stored tick times: date, 'T' or one space, time, optional 1-9 fraction
# digits, optional 'Z'. Anything else is not a time.
STORED_TIME_PATTERN = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?Z?\z"


def floor_time(ts: Column, unit_s: int) -> Column:
    """Floor a timestamp to a whole number of seconds since the epoch (UTC)."""
    step = unit_s * MICROS
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(step)).cast("long") * F.lit(step))


def minute_of(ts: Column) -> Column:
    return floor_time(ts, 60)


def hour_of(ts: Column) -> Column:
    return floor_time(ts, 3600)


def batch_of(ts: Column, batch_s: float = 2.0) -> Column:
    """Micro-batch number of an arrival time: whole ``batch_s`` periods since the epoch."""
    step = int(round(batch_s * MICROS))
    return F.floor(F.unix_micros(ts) / F.lit(step)).cast("long")


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS))


def parse_stored_time(text: Column) -> Column:
    """Parse a stored tick time; null when the text is not a valid UTC time.

    Accepts ``YYYY-MM-DD``, then ``T`` or one space, ``HH:MM:SS``, an optional
    fraction of 1 to 9 digits (cut to microseconds) and an optional ``Z``.
    Impossible dates and padded or empty text give null.
    """
    utc = F.when(text.endswith("Z"), text).otherwise(F.concat(text, F.lit("Z")))
    # There is no year 0.
    return F.when(text.rlike(STORED_TIME_PATTERN) & ~text.startswith("0000"), utc.try_cast("timestamp"))


def parse_flag(text: Column) -> Column:
    """True only when the text equals 'true' ignoring case (no trimming); null is false."""
    return F.coalesce(F.lower(text) == F.lit("true"), F.lit(False))
