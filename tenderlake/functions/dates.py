"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    date_from_unix_date,
    lit,
    pmod,
    quarter,
    timestamp_micros,
    trunc,
    unix_date,
    unix_micros,
)

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def to_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    if timestamp.tzinfo is None:
        return timestamp.replace(tzinfo=timezone.utc)
    return timestamp.astimezone(timezone.utc)


def to_utc_date(timestamp: datetime) -> date:
    """Return the UTC date of a datetime."""
    return to_utc(timestamp).date()


def to_timestamp_column(timestamp: datetime | Column) -> Column:
    """Convert a datetime to a timestamp literal, or return a column unchanged."""
    return timestamp if isinstance(timestamp, Column) else lit(to_utc(timestamp))


def _floor_micros(timestamp: Column | str, unit_micros: int) -> Column:
    micros = unix_micros(timestamp)
    return micros - pmod(micros, lit(unit_micros))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp column."""
    epoch_days = _floor_micros(timestamp, MICROS_PER_DAY) / MICROS_PER_DAY
    return date_from_unix_date(epoch_days.cast("int"))


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return timestamp_micros(_floor_micros(timestamp, MICROS_PER_HOUR))


def day_start(date_col: Column | str) -> Column:
    """Return the timestamp of 00:00 UTC on the given date."""
    return timestamp_micros(unix_date(date_col).cast("bigint") * MICROS_PER_DAY)


def week_start(date_col: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(date_col, "week")


def month_label(date_col: Column | str) -> Column:
    """Format a date as a month label, such as '2023-11'."""
    return date_format(date_col, "yyyy-MM")


def quarter_label(date_col: Column | str) -> Column:
    """Format a date as a quarter label, such as '2023-Q4'."""
    return concat(date_format(date_col, "yyyy"), lit("-Q"), quarter(date_col))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the time from `start` to `end` in fractional hours."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_HOUR


def is_older_than(
    date_col: Column | str, days: int, as_of: datetime | Column
) -> Column:
    """Return whether 00:00 UTC on the date is more than `days` days before `as_of`."""
    return (
        unix_micros(day_start(date_col))
        < unix_micros(to_timestamp_column(as_of)) - days * MICROS_PER_DAY
    )
