"""Strict parsing and formatting of text fields.

Spark's casts accept padding and non-ASCII digits, so numbers are validated with regexes and casts
are used only for conversion.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    collect_list,
    get,
    lit,
    sort_array,
    split,
    struct,
)

_SPACE_AND_CONTROLS = "".join(map(chr, range(0x21)))


def _numeric_range_pattern(max_value: int) -> str:
    """Build a regex for the integers from 0 to `max_value`, inclusive.

    A match has fewer digits than `max_value`, is smaller at the first differing digit, or equals it.
    """
    digits = str(max_value)
    smaller_patterns = [
        f"{digits[:index]}[0-{int(digit) - 1}][0-9]{{{len(digits) - index - 1}}}"
        for index, digit in enumerate(digits)
        if digit != "0"
    ]
    return "|".join([f"[0-9]{{1,{len(digits) - 1}}}+", *smaller_patterns, digits])


def integer_pattern(bits: int) -> str:
    """Build a regex for an optional sign and ASCII digits that fit a `bits`-bit signed integer.

    Short numbers are the common case and are tried first. The group is atomic, so a line with
    many such fields is matched in linear time.
    """
    max_magnitude = 2 ** (bits - 1)
    short_pattern = f"[0-9]{{1,{len(str(max_magnitude)) - 1}}}+"
    positive_pattern = rf"\+?0*(?:{_numeric_range_pattern(max_magnitude - 1)})"
    negative_pattern = rf"-0*(?:{_numeric_range_pattern(max_magnitude)})"
    return f"(?>(?:{short_pattern}|{positive_pattern}|{negative_pattern})(?![0-9]))"


INT_PATTERN = integer_pattern(32)
BIGINT_PATTERN = integer_pattern(64)
DOUBLE_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether `pattern` matches the entire string."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_int_field(line: Column, separator: str, index: int) -> Column:
    """Parse the field at the 0-based `index` as an int, or return null if missing or invalid."""
    return get(split(line, separator), index).try_cast("int")


def substring_after(line: Column, separator: str) -> Column:
    """Return the substring after the first separator, or null if there is no separator."""
    return get(split(line, separator, 2), 1)


def trim_spaces_and_controls(text: Column) -> Column:
    """Trim leading and trailing spaces and control characters (U+0000 to U+0020)."""
    return btrim(text, lit(_SPACE_AND_CONTROLS))


def concat_ordered(value: Column, sort_key: Column, separator: str) -> Column:
    """Aggregate a group's values into one delimited string, in ascending `sort_key` order."""
    entries = sort_array(
        collect_list(struct(sort_key.alias("order"), value.alias("value")))
    )
    return array_join(entries["value"].cast("array<string>"), separator)
