"""Tests for strict parsing of the text formats. The malformed lines are synthetic."""

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from larkwood.functions.text import integer_pattern
from larkwood.sources.formats import ALIAS_LINES, ARTIST_LINES, CELL_LINES, PLAY_LINES
from larkwood.sources.literals import create_dataframe
from tests import made_up
from tests.comparing import assert_rows_equal


def lines(spark, *texts):
    return create_dataframe(spark, zip(texts), "line string")


@given(
    bits=st.sampled_from([8, 32, 64]),
    sign=st.sampled_from(["", "+", "-"]),
    leading_zeros=st.integers(0, 25),
    offset=st.integers(-3, 3) | st.integers(-(10**10), 10**10) | st.integers(),
)
def test_integer_pattern_matches_exactly_the_values_in_range(
    bits, sign, leading_zeros, offset
):
    limit = 2 ** (bits - 1)
    text = f"{sign}{'0' * leading_zeros}{abs(limit + offset)}"
    assert bool(re.fullmatch(integer_pattern(bits), text)) == (
        -limit <= int(text) < limit
    )


def test_play_lines_keep_duplicates_and_non_positive_counts(spark):
    assert_rows_equal(
        PLAY_LINES.parse(lines(spark, *made_up.PLAY_LINES)),
        [
            (1, 10, 5),
            (1, 10, 5),
            (1, 20, 3),
            (2, 7, 0),
            (2, 30, -4),
            (-(2**31), 2**31 - 1, 1),
        ],
    )


def test_artist_names_are_trimmed_of_only_spaces_and_control_characters(spark):
    texts = [
        "10\t Blue Anvil \t",
        "11\tA\tB",
        "12\t",
        "13\t\x00\u00a0x\u3000\x1f",
        "14 \tPadded",
    ]
    assert_rows_equal(
        ARTIST_LINES.parse(lines(spark, *texts)),
        [(10, "Blue Anvil"), (11, "A\tB"), (12, ""), (13, "\u00a0x\u3000")],
    )


def test_every_cell_line_is_parsed_or_rejected(spark):
    valid_line = made_up.csv_line(["+007", "-3", *range(53)])
    expected_rejects = {
        "": "field_count",
        f"{valid_line},": "field_count",
        valid_line.replace("-3", ""): "bad_integer",
    }
    lines_df = lines(spark, valid_line, *expected_rejects)
    assert_rows_equal(CELL_LINES.parse(lines_df), [(7, -3, *range(53))])
    assert_rows_equal(
        CELL_LINES.rejects(lines_df).select("line", "reason"), expected_rejects.items()
    )


@pytest.mark.parametrize(
    ("line_format", "text"),
    [
        (PLAY_LINES, "1 10"),
        (PLAY_LINES, "1 x 5"),
        (ALIAS_LINES, "20\t"),
        (ALIAS_LINES, ""),
    ],
)
def test_strict_mode_raises_on_fatal_parse_error(spark, line_format, text):
    with pytest.raises(PySparkException, match=f"malformed line in {line_format.name}"):
        line_format.parse(lines(spark, text), strict=True).count()


def test_strict_mode_skips_lines_with_non_fatal_errors(spark):
    assert_rows_equal(
        ALIAS_LINES.parse(lines(spark, "\t10", "x\t10", "20\t10"), strict=True),
        [(20, 10)],
    )
    assert_rows_equal(
        ARTIST_LINES.parse(lines(spark, "13", "1\tA"), strict=True), [(1, "A")]
    )
