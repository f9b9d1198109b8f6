"""Parsing and inspection of text files stored as tables of `line_no` and `line`."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from larkwood.operators.listening.aliases import get_latest_aliases
from larkwood.operators.text_files import infer_types, preview
from larkwood.plans.shared import parse_integer_sql
from larkwood.sources.formats import ALIAS_LINES, ARTIST_LINES, PLAY_LINES
from larkwood.sources.tables import CELL_COLUMNS, read_table

_DUMP_FORMATS = {
    "play_lines": PLAY_LINES,
    "artist_lines": ARTIST_LINES,
    "alias_lines": ALIAS_LINES,
}
_LINE_TABLES = (*_DUMP_FORMATS, "cover_lines")


def read_play_lines(
    spark: SparkSession, tables: str, strict: bool = False
) -> DataFrame:
    """Parse valid play lines into user, artist and count; `strict` fails on any malformed line."""
    return PLAY_LINES.parse(read_table(spark, tables, "play_lines"), strict)


READ_PLAY_LINES_SQL = f"""
    SELECT line_no, {parse_integer_sql("f[1]")} AS user_id, {parse_integer_sql("f[2]")} AS artist_id,
           {parse_integer_sql("f[3]")} AS play_count
    FROM (SELECT line_no, string_split(rtrim(line, ' '), ' ') AS f FROM play_lines)
    WHERE len(f) = 3 AND user_id IS NOT NULL AND artist_id IS NOT NULL AND play_count IS NOT NULL
"""


def read_artist_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Parse valid artist lines into an id and a trimmed name."""
    return ARTIST_LINES.parse(read_table(spark, tables, "artist_lines"))


READ_ARTIST_LINES_SQL = rf"""
    SELECT line_no, {parse_integer_sql("line[:tab - 1]")} AS artist_id,
           regexp_replace(line[tab + 1:], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name
    FROM (SELECT *, strpos(line, chr(9)) AS tab FROM artist_lines)
    WHERE tab > 0 AND artist_id IS NOT NULL
"""


def read_alias_map(spark: SparkSession, tables: str, strict: bool = False) -> DataFrame:
    """Return the latest valid alias per `bad_id`; `strict` fails on a line without two fields."""
    return get_latest_aliases(
        ALIAS_LINES.parse(read_table(spark, tables, "alias_lines"), strict)
    )


_ALIAS_FIELDS_SQL = f"""
    SELECT line_no, {parse_integer_sql("f[1]")} AS bad_id, {parse_integer_sql("f[2]")} AS good_id
    FROM (SELECT line_no, string_split(rtrim(line, chr(9)), chr(9)) AS f FROM alias_lines)
    WHERE len(f) = 2 AND bad_id IS NOT NULL AND good_id IS NOT NULL
"""
READ_ALIAS_MAP_SQL = f"""
    SELECT bad_id, arg_max(good_id, line_no) AS good_id, max(line_no) AS line_no
    FROM ({_ALIAS_FIELDS_SQL}) GROUP BY bad_id
"""


def rejected_dump_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every malformed line of the dump, why it is rejected and whether it stops a strict load."""
    rejected_dfs = (
        line_format.rejects(read_table(spark, tables, name))
        for name, line_format in _DUMP_FORMATS.items()
    )
    return reduce(DataFrame.unionByName, rejected_dfs)


REJECTED_DUMP_LINES_SQL = f"""
    WITH rejected AS (
        SELECT 'plays' AS dataset, *, len(string_split(rtrim(line, ' '), ' ')) = 3 AS has_fields
        FROM play_lines ANTI JOIN ({READ_PLAY_LINES_SQL}) USING (line_no)
        UNION ALL
        SELECT 'artists', *, contains(line, chr(9))
        FROM artist_lines ANTI JOIN ({READ_ARTIST_LINES_SQL}) USING (line_no)
        UNION ALL
        SELECT 'aliases', *, len(string_split(rtrim(line, chr(9)), chr(9))) = 2
        FROM alias_lines ANTI JOIN ({_ALIAS_FIELDS_SQL}) USING (line_no))
    SELECT dataset, line_no, line, if(has_fields, 'bad_integer', 'field_count') AS reason,
           dataset = 'plays' OR (dataset = 'aliases' AND NOT has_fields) AS is_fatal
    FROM rejected
"""


def preview_input_files(spark: SparkSession, tables: str) -> DataFrame:
    """Return the first five lines and the line count of each input file."""
    previews = (
        preview(read_table(spark, tables, name)).select(lit(name).alias("source"), "*")
        for name in _LINE_TABLES
    )
    return reduce(DataFrame.unionByName, previews)


PREVIEW_INPUT_FILES_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS source, row_number() OVER (ORDER BY line_no)::INTEGER AS position, line,
           count(*) OVER () AS total_lines
    FROM {name} QUALIFY position <= 5
    """ for name in _LINE_TABLES)


def infer_cover_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Infer each CSV column's type from the whole file and count its empty and non-int values."""
    return infer_types(read_table(spark, tables, "cover_lines"), CELL_COLUMNS)


INFER_COVER_SCHEMA_SQL = rf"""
    WITH fields AS (
        SELECT unnest(range(55)) AS position, unnest(string_split(line, ',')) AS field
        FROM cover_lines WHERE len(string_split(line, ',')) = 55),
    widths AS (
        SELECT *, CASE
            WHEN field = '' THEN NULL
            WHEN {parse_integer_sql("field")} IS NOT NULL THEN 1
            WHEN {parse_integer_sql("field", "BIGINT")} IS NOT NULL THEN 2
            WHEN regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN 3
            ELSE 4 END AS width
        FROM fields)
    SELECT position::INTEGER AS position, {list(CELL_COLUMNS)}[position + 1] AS column_name,
           ['int', 'bigint', 'double', 'string'][coalesce(max(width), 4)] AS inferred_type,
           count(*) FILTER (field = '') AS empty_fields,
           count(*) FILTER (width > 1) AS non_int_fields
    FROM range(55) AS every(position) LEFT JOIN widths USING (position) GROUP BY every.position
"""
