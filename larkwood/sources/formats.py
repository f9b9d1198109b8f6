"""The four text formats: play counts, artist names, artist aliases and forest cells."""

from pyspark.sql import Column
from pyspark.sql.functions import from_csv, struct

from larkwood.functions.text import (
    INT_PATTERN,
    substring_after,
    parse_int_field,
    trim_spaces_and_controls,
)
from larkwood.sources.lines import BAD_INTEGER, FIELD_COUNT, LineFormat
from larkwood.sources.tables import CELL_COLUMNS, CELL_SCHEMA


def _parse_int_fields(line: Column, separator: str, *field_names: str) -> Column:
    fields = (
        parse_int_field(line, separator, i).alias(name)
        for i, name in enumerate(field_names)
    )
    return struct(*fields)


def _parse_artist_fields(line: Column) -> Column:
    name = trim_spaces_and_controls(substring_after(line, "\t"))
    return struct(parse_int_field(line, "\t", 0).alias("artist_id"), name.alias("name"))


# User, artist and play count, separated by single spaces. Trailing spaces are ignored.
PLAY_LINES = LineFormat(
    name="plays",
    pattern=f"{INT_PATTERN} {INT_PATTERN} {INT_PATTERN} *+",
    shape="[^ ]*+ [^ ]*+ [^ ]++ *+",
    fields=lambda line: _parse_int_fields(
        line, " ", "user_id", "artist_id", "play_count"
    ),
    fatal=(FIELD_COUNT, BAD_INTEGER),
)

# An artist id, a tab and a name that may itself contain tabs. Malformed lines are never fatal.
ARTIST_LINES = LineFormat(
    name="artists",
    pattern=rf"{INT_PATTERN}\t(?s:.*+)",
    shape=r"[^\t]*+\t(?s:.*+)",
    fields=_parse_artist_fields,
    fatal=(),
)

# A misspelt artist's id, a tab and the correct id. Trailing tabs are ignored.
ALIAS_LINES = LineFormat(
    name="aliases",
    pattern=rf"{INT_PATTERN}\t{INT_PATTERN}\t*+",
    shape=r"[^\t]*+\t[^\t]++\t*+",
    fields=lambda line: _parse_int_fields(line, "\t", "bad_id", "good_id"),
    fatal=(FIELD_COUNT,),
)

# A cell's features and cover type as unquoted CSV. Lines are validated first because Spark's CSV
# parser would silently skip empty lines and read empty fields as nulls.
CELL_LINES = LineFormat(
    name="cells",
    pattern=f"{INT_PATTERN}(?:,{INT_PATTERN}){{{len(CELL_COLUMNS) - 1}}}",
    shape=f"[^,]*+(?:,[^,]*+){{{len(CELL_COLUMNS) - 1}}}",
    fields=lambda line: from_csv(line, CELL_SCHEMA),
    fatal=(FIELD_COUNT, BAD_INTEGER),
)
