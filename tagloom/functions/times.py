"""Timestamp helpers for posts and capture file names. All times are UTC, regardless of the session time zone."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    regexp_extract,
    substring,
    timestamp_seconds,
    translate,
    try_to_timestamp,
    unix_seconds,
    when,
)

from tagloom.functions.columns import ColumnOrName, as_column

BATCH_PREFIX = "USA-"

# Example: "Tue Aug 18 09:05:00 +0000 2015".
_CREATED_AT_PATTERN = r"\A[A-Za-z]{3} [A-Za-z]{3} \d\d \d\d:\d\d:\d\d [+-]\d{4} \d{4}\z"
_MINUTE_PATTERN = r"(\d{4}(?:-\d\d){4})"


def today() -> date:
    return datetime.now(timezone.utc).date()


def days_before(day: date, days: int) -> datetime:
    """Return midnight UTC at the start of ``day``, minus ``days`` days."""
    return datetime(day.year, day.month, day.day, tzinfo=timezone.utc) - timedelta(days)


def _parse_utc(text: Column, pattern: str) -> Column:
    return try_to_timestamp(concat(text, lit("Z")), lit(pattern + "X"))


def parse_created_at(created_at: ColumnOrName = "created_at") -> Column:
    """Parse a post's ``created_at`` as UTC, ignoring the weekday and offset; null if it is malformed."""
    created_at = as_column(created_at)
    date_and_time = concat(substring(created_at, 5, 16), substring(created_at, 27, 4))
    return when(
        created_at.rlike(_CREATED_AT_PATTERN),
        _parse_utc(date_and_time, "MMM dd HH:mm:ss yyyy"),
    )


def utc_date(timestamp: ColumnOrName) -> Column:
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def utc_hour(timestamp: ColumnOrName) -> Column:
    return timestamp_seconds(floor(unix_seconds(timestamp) / 3_600) * 3_600)


def as_utc(timestamp_ntz: ColumnOrName) -> Column:
    """Interpret a timestamp without time zone as UTC."""
    return concat(as_column(timestamp_ntz).cast("string"), lit("Z")).cast("timestamp")


def batch_key(timestamp_ntz: ColumnOrName) -> Column:
    """Format a batch's start time, a timestamp without time zone, as the key ``USA-yyyy-MM-dd-HH-mm``."""
    minute = substring(as_column(timestamp_ntz).cast("string"), 1, 16)
    return concat(lit(BATCH_PREFIX), translate(minute, " :", "--"))


def parse_batch_time(key: ColumnOrName, allow_suffix: bool = False) -> Column:
    """Parse the minute-precision timestamp in a batch key; null for non-matching names and invalid dates.

    With ``allow_suffix``, the key may have a dash-separated suffix, as the streaming collector's keys do.
    """
    minute = regexp_extract(
        key,
        rf"\A{BATCH_PREFIX}{_MINUTE_PATTERN}"
        + (r"(?:-|\z)" if allow_suffix else r"\z"),
        1,
    )
    return when(minute != "", _parse_utc(minute, "yyyy-MM-dd-HH-mm"))
