"""Date and timestamp helpers. All are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# PostgreSQL's timestamptz output format: 2025-09-01 13:30:00.25+05:30.
_SERVER_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,6})?[+-]\d\d(?::\d\d)?\z"
)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    """Build a timestamp literal from a timezone-aware `datetime`."""
    return timestamp_micros(lit(to_micros(dt - datetime(1970, 1, 1, tzinfo=UTC))))


def to_epoch_hours(timestamp: Column) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return _to_epoch_units(timestamp, MICROS_PER_HOUR)


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of `timestamp`."""
    return date_from_unix_date(_to_epoch_units(timestamp, MICROS_PER_DAY).cast("int"))


def server_time(text: Column) -> Column:
    """Parse a timestamptz in the server's output format. Anything else, such as `infinity`, returns null."""
    return when(text.rlike(_SERVER_TIMESTAMP_PATTERN), text.try_cast("timestamp_ltz"))


def _to_epoch_units(timestamp: Column, unit_micros: int) -> Column:
    epoch_micros = unix_micros(timestamp)
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, lit(unit_micros)), lit(unit_micros)
    )
