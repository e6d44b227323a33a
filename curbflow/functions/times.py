"""Timestamp parsing and time arithmetic in integer microseconds."""

from __future__ import annotations

import re
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    overlay,
    pmod,
    substring,
    timestamp_micros,
    unix_micros,
    weekday,
    when,
)

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Metric window duration, and the allowed lateness after a window ends.
WINDOW = 5 * MINUTE
LATENESS = 30 * SECOND

# Timestamp format of the window bounds in metric files.
STORED_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# ISO-8601. Spark's own cast is more lenient: it also accepts "2025", "12:30" and time zone names.
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = (
    r"[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?"
)
_MINUTE_PREFIX_LENGTH = len("2025-01-01T00:00")


def read_moment(text: str) -> datetime:
    """Parse an ISO-8601 date (as midnight) or timestamp parameter into a UTC datetime."""
    if not re.fullmatch(f"{_DATE_PATTERN}({_TIME_PATTERN})?", text):
        raise ValueError(f"{text!r} is not an ISO-8601 date, or date and time.")
    dt = datetime.fromisoformat(text)
    return dt.replace(tzinfo=dt.tzinfo or timezone.utc).astimezone(timezone.utc)


def to_micros(dt: datetime) -> int:
    """Convert a timezone-aware datetime to microseconds since the Unix epoch."""
    return (dt - datetime.fromtimestamp(0, timezone.utc)) // timedelta(microseconds=1)


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def parse_instant(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset; null for any other text."""
    # The cast only accepts an offset after the seconds, so insert them if they are missing.
    with_seconds = when(
        substring(text, _MINUTE_PREFIX_LENGTH + 1, 1) == ":", text
    ).otherwise(overlay(text, lit(":00"), _MINUTE_PREFIX_LENGTH + 1, 0))
    return when(
        _matches(text, _DATE_PATTERN + _TIME_PATTERN),
        with_seconds.try_cast("timestamp"),
    )


def parse_bound(text: Column) -> Column:
    """Like `parse_instant`, but also accept a date-only value, interpreted as midnight."""
    is_date = _matches(text, _DATE_PATTERN)
    return when(is_date, text.try_cast("timestamp")).otherwise(parse_instant(text))


def parse_stored_time(text: Column) -> Column:
    """Parse a timestamp in `STORED_TIME_FORMAT`; null for any other text."""
    matches_format = _matches(text, _DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}")
    return when(matches_format, text.try_cast("timestamp"))


def floor_to(micros: Column, step: int) -> Column:
    """Round `micros` down to a multiple of `step`, including negative (pre-epoch) values."""
    return micros - pmod(micros, lit(step))


def window_start_micros(timestamp: Column | str, duration: int = WINDOW) -> Column:
    """Return the start, in microseconds, of the epoch-aligned window containing `timestamp`."""
    return floor_to(unix_micros(timestamp), duration)


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return timestamp_micros(window_start_micros(timestamp, HOUR))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def is_weekend(timestamp: Column | str) -> Column:
    return weekday(timestamp) >= 5


def format_duration(micros: int) -> str:
    """Format a duration as an interval string for Spark's window and watermark functions."""
    return f"{micros} microseconds"
