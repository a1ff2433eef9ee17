"""Row filters. Nulls fail every predicate unless stated otherwise.

Timestamp and numeric columns are compared directly to allow predicate pushdown to the Parquet or
database scan. Text comparisons ignore case and trailing spaces.
"""

import operator
from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartcue.functions.text import text_in
from chartcue.functions.times import day_of, shift_time, to_datetime


def _is_in_list(column: str, values: Sequence[str | int]) -> Column:
    if any(isinstance(value, str) for value in values):
        return text_in(column, values)
    return F.col(column).isin(*values)


def is_unexpired(expiry_col: str, as_of: Column, inclusive: bool = False) -> Column:
    """Return whether the expiry is null, after `as_of`, or equal to `as_of` when `inclusive`."""
    expires_at = F.col(expiry_col)
    return expires_at.isNull() | (
        expires_at >= as_of if inclusive else expires_at > as_of
    )


def is_recent(column: str, as_of: Column, days: int) -> Column:
    """Return whether the timestamp is strictly after `as_of` minus `days`, with no upper bound."""
    return F.col(column) > shift_time(as_of, timedelta(days=-days))


def is_on_days(column: str, dates: Sequence[date]) -> Column:
    """Return whether the timestamp falls on one of `dates`. Range bounds enable data skipping."""
    timestamp = F.col(column)
    start = F.lit(min(dates))
    end = F.lit(max(dates) + timedelta(days=1))
    return (
        (timestamp >= to_datetime(start))
        & (timestamp < to_datetime(end))
        & day_of(timestamp).isin(*dates)
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows with no nulls in `columns`. Unlike `dropna`, this supports predicate pushdown."""
    return df.filter(reduce(operator.and_, map(F.isnotnull, columns)))


def filter_equals(df: DataFrame, **values: str | int) -> DataFrame:
    """Keep rows in which every named column has the given value."""
    predicates = (_is_in_list(column, [value]) for column, value in values.items())
    return df.filter(reduce(operator.and_, predicates))


def filter_in_list(
    df: DataFrame, column: str, values: Sequence[str | int]
) -> DataFrame:
    """Keep rows where `column` is in `values`."""
    return df.filter(_is_in_list(column, values))


def filter_not_in_list(
    df: DataFrame, column: str, values: Sequence[str | int]
) -> DataFrame:
    """Keep rows where `column` is non-null and not in `values`."""
    return df.filter(F.col(column).isNotNull() & ~_is_in_list(column, values))


def filter_like(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Keep rows where `column` matches a LIKE pattern, ignoring case."""
    return df.filter(F.col(column).ilike(pattern))


def filter_not_like(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Keep rows where `column` is non-null and does not match a LIKE pattern, ignoring case."""
    return df.filter(~F.col(column).ilike(pattern))


def filter_unexpired(
    df: DataFrame, expiry_col: str, as_of: Column, inclusive: bool = False
) -> DataFrame:
    """Keep rows whose expiry is null, after `as_of`, or equal to `as_of` when `inclusive`."""
    return df.filter(is_unexpired(expiry_col, as_of, inclusive))


def filter_between(df: DataFrame, column: str, start: Column, end: Column) -> DataFrame:
    """Keep rows with a timestamp between `start` and `end`, inclusive."""
    return df.filter(F.col(column).between(start, end))


def filter_lookback(df: DataFrame, column: str, as_of: Column, days: int) -> DataFrame:
    """Keep rows with a timestamp strictly after `as_of` minus `days`."""
    return df.filter(is_recent(column, as_of, days))


def filter_open_or_recent(
    df: DataFrame,
    is_open: Column,
    end_time_cols: Sequence[str],
    as_of: Column,
    days: int,
) -> DataFrame:
    """Keep rows that are still open or have any end time within the lookback window."""
    recency_predicates = (is_recent(column, as_of, days) for column in end_time_cols)
    return df.filter(reduce(operator.or_, recency_predicates, is_open))
