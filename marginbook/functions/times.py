"""Time parsing and bucketing, all in UTC and all native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two forms a fill time may take: ISO with milliseconds and a Z, or the
# same wall time with a space and no zone, which also means UTC.
FILL_TIME_ISO = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$"
FILL_TIME_SPACE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}$"

# ISO 8601 with an optional fraction and a zone: Z, +00:00, +02:00, -05:00.
ISO_OFFSET_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSS]XXX"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_fill_time(c: Column | str) -> Column:
    """Parse a fill time in one of its two accepted forms; null otherwise."""
    c = _col(c)
    return (F.when(c.rlike(FILL_TIME_ISO),
                   F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX")))
            .when(c.rlike(FILL_TIME_SPACE),
                  F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss.SSS"))))


def parse_iso(c: Column | str) -> Column:
    """Parse ISO text with its zone offset into a UTC timestamp; null if it does not parse."""
    return F.try_to_timestamp(_col(c), F.lit(ISO_OFFSET_PATTERN))


def minute(c: Column | str) -> Column:
    """Truncate a timestamp to its minute."""
    return F.date_trunc("minute", _col(c))


def utc_day(c: Column | str) -> Column:
    return F.to_date(_col(c))


def month_start(c: Column | str) -> Column:
    """First day of the UTC month, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from start to end, rounded down, as bigint."""
    return F.floor(F.unix_micros(_col(end)) / F.lit(1_000_000)
                   - F.unix_micros(_col(start)) / F.lit(1_000_000)).cast("bigint")


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(_col(end)) - F.unix_micros(_col(start))


def whole_minutes_between(start: Column | str, end: Column | str) -> Column:
    """Whole minutes from start to end, rounded down, as bigint."""
    return F.floor(micros_between(start, end) / F.lit(60_000_000)).cast("bigint")
