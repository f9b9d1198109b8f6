"""Expressions over groups of columns, such as one-hot indicators."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    array_remove,
    expr,
    lit,
)


def first_hot_index(indicators: Sequence[str]) -> Column:
    """Return the 0-based index of the first column equal to 1, or -1 if there is none."""
    return (array_position(array(*indicators), 1) - 1).cast("int")


def _nonzero_values(indicators: Sequence[str]) -> Column:
    return array_remove(array(*indicators), 0)


def is_one_hot(indicators: Sequence[str]) -> Column:
    """Check whether exactly one column is 1 and all others are 0."""
    return _nonzero_values(indicators) == array(lit(1))


def has_null_indicator(indicators: Sequence[str]) -> Column:
    """Check whether any column is null.

    Shares a subexpression with `is_one_hot` to keep the generated code small. Zeros have already
    been removed, so `array_contains` never matches and returns null if and only if the array
    contains a null.
    """
    return array_contains(_nonzero_values(indicators), 0).isNull()


def all_not_null(columns: Sequence[str]) -> Column:
    """Check whether all columns are non-null."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))
