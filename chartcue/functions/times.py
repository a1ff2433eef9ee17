"""Arithmetic on timezone-naive timestamps (`timestamp_ntz`).

`date_trunc`, `timestamp_diff`, `unix_micros` and `lit(datetime)` all use the session time zone,
which shifts wall-clock times around daylight saving transitions. These helpers do not depend on it.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def to_datetime(value: Column | str) -> Column:
    """Cast a date, string or naive timestamp to `timestamp_ntz` without time zone conversion."""
    return _to_column(value).cast("timestamp_ntz")


def run_clock(as_of: datetime | None = None) -> Column:
    """Return `as_of` as a `timestamp_ntz` literal, defaulting to the current local time."""
    return to_datetime(F.lit((as_of or datetime.now()).isoformat(" ")))


def shift_time(timestamp: Column | str, offset: timedelta) -> Column:
    """Add a positive or negative offset to a timestamp. Whole days preserve the time of day."""
    return _to_column(timestamp) + F.lit(offset)


def day_of(timestamp: Column | str) -> Column:
    """Return the calendar date of a timestamp."""
    return _to_column(timestamp).cast("date")


def month_of(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(day_of(timestamp), "month")


def day_floor(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its day."""
    return to_datetime(day_of(timestamp))


def hour_floor(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return day_floor(timestamp) + F.make_dt_interval(hours=F.hour(timestamp))


def day_diff(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar days from `start` to `end`, negative if `end` is earlier."""
    return F.datediff(day_of(end), day_of(start))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from `start` to `end` as a decimal, so sums do not depend on row order."""
    return (_to_column(end) - _to_column(start)).cast("decimal(18, 6)")


def non_negative_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return `seconds_between` clamped to a minimum of 0, or null if either timestamp is null."""
    return F.when(_to_column(end) < _to_column(start), 0).otherwise(
        seconds_between(start, end)
    )


def seconds_to_hours(seconds: Column | str) -> Column:
    """Convert decimal seconds to hours, rounded to the nearest double."""
    return (_to_column(seconds) * 1_000_000).cast("double") / 3_600_000_000


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    if width.microseconds or width <= timedelta(0):
        raise ValueError(
            f"a slot must last a positive number of whole seconds, not {width}"
        )
    seconds = (_to_column(timestamp) - run_clock(datetime.min)).cast("long")
    return F.floor(seconds / int(width.total_seconds()))


def day_window(day: Column | str) -> tuple[Column, Column]:
    """Return the inclusive bounds of a daily report window: 00:00:00 to 23:59:59.000."""
    start = day_floor(day)
    return start, shift_time(start, timedelta(days=1, seconds=-1))


def previous_day_window(as_of: Column | str) -> tuple[Column, Column]:
    """Return the `day_window` for the day before `as_of`."""
    return day_window(shift_time(as_of, timedelta(days=-1)))
