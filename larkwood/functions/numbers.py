"""Arithmetic that handles empty groups and is independent of ANSI mode and session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    floor,
    lit,
    try_divide,
    unix_seconds,
)

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1

_SECONDS_PER_DAY = 86_400


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def utc_date(timestamp: Column | str) -> Column:
    """Return the calendar date of a timestamp in UTC."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
