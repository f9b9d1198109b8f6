"""Artist alias resolution. An alias maps a misspelt artist's `bad_id` to its canonical `good_id`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, max_by

from larkwood.operators.listening.plays import USER_ARTIST_KEY
from larkwood.operators.relational.lookup import Lookup


def filter_complete_corrections(corrections: DataFrame) -> DataFrame:
    """Return the corrections where both `bad_id` and `good_id` are non-null."""
    return corrections.filter("bad_id IS NOT NULL AND good_id IS NOT NULL")


def get_latest_aliases(corrections: DataFrame, order: str = "line_no") -> DataFrame:
    """Return the latest complete correction for each `bad_id`, according to the `order` column."""
    by_artist = filter_complete_corrections(corrections).groupBy("bad_id")
    return by_artist.agg(
        max_by("good_id", order).alias("good_id"), F.max(order).alias(order)
    )


def count_alias_conflicts(corrections: DataFrame, order: str = "line_no") -> DataFrame:
    """Return the latest alias per `bad_id`, with counts of its corrections and distinct targets."""
    return (
        filter_complete_corrections(corrections)
        .groupBy("bad_id")
        .agg(
            max_by("good_id", order).alias("good_id"),
            count("*").alias("alias_rows"),
            count_distinct("good_id").alias("targets"),
        )
    )


def apply_artist_aliases(
    df: DataFrame, aliases: DataFrame, spread_by: str | None = None
) -> DataFrame:
    """Replace each aliased `artist_id`, keeping every row. Alias chains are not followed.

    `aliases` must have one row per `bad_id`, as returned by `get_latest_aliases`. If `df` is
    streaming, `spread_by` must name a high-cardinality column used to split skewed artist keys.
    """
    alias_lookup = Lookup(aliases.select(col("bad_id").alias("artist_id"), "good_id"))
    if spread_by:
        joined = alias_lookup.join_stream(df, "artist_id", "left", spread_by)
    else:
        joined = alias_lookup.join(df, "artist_id", "left")
    return joined.withColumn("artist_id", coalesce("good_id", "artist_id")).select(
        df.columns
    )


def aggregate_by_canonical_artist(plays: DataFrame, aliases: DataFrame) -> DataFrame:
    """Sum play counts of any sign per user and canonical artist, skipping null ids and counts.

    `source_rows` and `spellings` count the input rows and distinct original artist ids per group.
    """
    complete_plays = plays.dropna(subset=[*USER_ARTIST_KEY, "play_count"]).withColumn(
        "spelling", col("artist_id")
    )
    return (
        apply_artist_aliases(complete_plays, aliases)
        .groupBy(*USER_ARTIST_KEY)
        .agg(
            F.sum("play_count").alias("play_count"),
            count("*").alias("source_rows"),
            count_distinct("spelling").alias("spellings"),
        )
    )
