"""UTC date and time arithmetic on epoch microseconds, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def to_utc(ts: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return ts.astimezone(UTC) if ts.tzinfo else ts.replace(tzinfo=UTC)


def start_of_day(day: date) -> datetime:
    return datetime.combine(day, time(), UTC)


def timestamp_literal(ts: datetime) -> Column:
    return F.lit(to_utc(ts))


def in_date_range(first_day: date, last_day: date, ts_col: str = "timestamp") -> Column:
    """Build an inclusive UTC date range filter that supports Parquet predicate pushdown."""
    return (F.col(ts_col) >= start_of_day(first_day)) & (
        F.col(ts_col) < start_of_day(last_day + DAY)
    )


def floor_div(value: Column, divisor: int) -> Column:
    """Perform integer division, rounding toward negative infinity."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def time_bucket_index(ts: Column | str, interval: timedelta) -> Column:
    """Return the epoch-based index of the ``interval``-sized bucket containing ``ts``."""
    return floor_div(F.unix_micros(ts), to_micros(interval))


def floor_time(ts: Column | str, interval: timedelta) -> Column:
    epoch_micros = F.unix_micros(ts)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(interval)))
    )


def shift_timestamp(ts: Column | str, offset: timedelta) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + to_micros(offset))


def utc_hour(ts: Column | str = "timestamp") -> Column:
    return floor_time(ts, HOUR)


def utc_day(ts: Column | str = "timestamp") -> Column:
    return F.date_from_unix_date(time_bucket_index(ts, DAY).cast("int"))


def spanned_dates(start: Column | str, end: Column | str) -> Column:
    """Return an array of the UTC dates from ``start`` to ``end``, inclusive."""
    return F.sequence(utc_day(start), utc_day(end))


def hourly_timestamps(day: Column | str) -> Column:
    """Return an array with the start timestamp of each hour in a UTC day."""
    day_start = F.unix_date(day) * to_micros(DAY)
    hour_starts = F.sequence(
        day_start, day_start + to_micros(DAY - HOUR), F.lit(to_micros(HOUR))
    )
    return F.transform(hour_starts, lambda micros: F.timestamp_micros(micros))


def hour_of_day(ts: Column | str) -> Column:
    return F.pmod(time_bucket_index(ts, HOUR), F.lit(24)).cast("int")


def month_key(day: Column | str) -> Column:
    """Convert a date to a YYYYMM integer key."""
    return F.year(day) * 100 + F.month(day)


def day_key(day: Column | str) -> Column:
    """Convert a date to a YYYYMMDD integer key."""
    return month_key(day) * 100 + F.dayofmonth(day)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / to_micros(SECOND)


def format_utc(ts: Column | str, pattern: str) -> Column:
    """Format a timestamp as a UTC wall-clock time."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.date_format(
        F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch), pattern
    )
