"""Batch time, date and timestamp helpers.

Timestamps are ``TIMESTAMP_NTZ`` values in UTC. A batch is identified by its start time, formatted
as ``yyyy-MM-dd HH:mm:ss`` so that it sorts chronologically. This module avoids ``date_trunc``,
``date_format`` and ``timestamp_diff``: they convert through the session time zone and shift times
that fall into a daylight-saving gap.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Reject year zero, which is not a valid calendar year although Spark's casts accept it.
_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"\d{2}:\d{2}:\d{2}"


def batch_start(timestamp: Column | str, seconds: int = HOUR) -> Column:
    """Return the start of the tumbling window of the given length that contains ``timestamp``."""
    return F.window(timestamp, f"{seconds} seconds")["start"]


def format_timestamp(timestamp: Column | str) -> Column:
    """Format a whole-second timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return F.call_function("string", timestamp)


def batch_time(timestamp: Column | str, seconds: int = HOUR) -> Column:
    """Return the formatted start time that identifies the batch containing ``timestamp``."""
    return format_timestamp(batch_start(timestamp, seconds))


def shift_time(time: str, seconds: int) -> str:
    """Add the given number of seconds to a timestamp string."""
    return (datetime.fromisoformat(time) + timedelta(seconds=seconds)).isoformat(
        sep=" "
    )


def extract_month(time: Column | str) -> Column:
    """Extract ``yyyy-MM`` from a timestamp or date string."""
    return F.substring(time, 1, 7)


def extract_date(time: Column | str) -> Column:
    """Extract ``yyyy-MM-dd`` from a timestamp string."""
    return F.substring(time, 1, 10)


def extract_hour(time: Column | str) -> Column:
    """Extract the two-digit hour from a timestamp string."""
    return F.substring(time, 12, 2)


def parse_date(text: Column) -> Column:
    """Strictly parse a ``yyyy-MM-dd`` date; return null if it is invalid."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Strictly parse a ``yyyy-MM-dd HH:mm:ss`` timestamp; return null if it is invalid."""
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return (end - start).cast("long")


def microseconds_between(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return ((end - start).cast("decimal(19, 6)") * 1_000_000).cast("long")


def to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to whole seconds since the Unix epoch."""
    return seconds_between(_epoch(), timestamp)


def to_utc_ntz(instant: Column) -> Column:
    """Convert a zoned ``TIMESTAMP``, such as a file modification time, to a UTC ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch())


def utc_to_local(timestamp: Column, zone: str) -> Column:
    """Convert a UTC timestamp to local time in the given time zone."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), timestamp)


def local_to_utc(local_time: Column, zone: str) -> Column:
    """Convert a local time to UTC, resolving an ambiguous time to its later occurrence."""
    earlier_utc = F.convert_timezone(F.lit(zone), F.lit("UTC"), local_time)
    next_day = F.timestamp_add("DAY", F.lit(1), earlier_utc)
    candidate_utc = local_time - (utc_to_local(next_day, zone) - next_day)
    return F.when(
        utc_to_local(candidate_utc, zone) == local_time, candidate_utc
    ).otherwise(earlier_utc)


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
