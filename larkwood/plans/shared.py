"""Table readers and SQL fragments shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from larkwood.operators.listening.aliases import (
    apply_artist_aliases,
    get_latest_aliases,
)
from larkwood.operators.listening.plays import aggregate_play_pairs
from larkwood.sources.tables import read_table


def read_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Return the total play count per user and artist, without resolving aliases."""
    return aggregate_play_pairs(read_table(spark, tables, "plays"))


_PAIRS_OF_SQL = """
    SELECT user_id, artist_id, sum(play_count)::BIGINT AS play_count FROM {plays}
    WHERE user_id IS NOT NULL AND artist_id IS NOT NULL AND play_count > 0 GROUP BY ALL
"""
PAIRS_SQL = _PAIRS_OF_SQL.format(plays="plays")


def read_aliases(spark: SparkSession, tables: str) -> DataFrame:
    """Return the latest alias mapping for each misspelt artist."""
    return get_latest_aliases(read_table(spark, tables, "artist_aliases"))


ALIASES_SQL = """
    SELECT bad_id, arg_max(good_id, line_no) AS good_id FROM artist_aliases
    WHERE bad_id IS NOT NULL AND good_id IS NOT NULL GROUP BY ALL
"""


def read_corrected_plays(spark: SparkSession, tables: str) -> DataFrame:
    """Return all play rows with artist aliases resolved."""
    return apply_artist_aliases(
        read_table(spark, tables, "plays"), read_aliases(spark, tables)
    )


CORRECTED_PLAYS_SQL = f"""
    SELECT user_id, coalesce(good_id, artist_id) AS artist_id, play_count
    FROM plays LEFT JOIN ({ALIASES_SQL}) ON artist_id = bad_id
"""


def read_corrected_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Return the total play count per user and artist, after resolving aliases."""
    return aggregate_play_pairs(read_corrected_plays(spark, tables))


CORRECTED_PAIRS_SQL = _PAIRS_OF_SQL.format(plays=f"({CORRECTED_PLAYS_SQL})")

ARTIST_NAMES_SQL = "SELECT artist_id, min(name) AS name FROM artists GROUP BY ALL"

SUBMITTED_PAIRS_SQL = """
    SELECT user_id, artist_id, count(DISTINCT submission_id) AS songs FROM submissions
    WHERE user_id IS NOT NULL AND artist_id IS NOT NULL GROUP BY ALL
"""


def parse_integer_sql(expr: str, sql_type: str = "INTEGER") -> str:
    """Build SQL that strictly parses `expr` as an integer, yielding null if it is invalid."""
    is_integer = f"regexp_full_match({expr}, '[+-]?[0-9]+')"
    return f"CASE WHEN {is_integer} THEN try_cast({expr} AS {sql_type}) END"
