"""Fuzzy matching of artist names within an edit distance of one, to find alias candidates.

Each normalised name key is expanded into wildcard patterns by replacing one character with a
wildcard or inserting one. Two distinct keys share a pattern if and only if they are one edit apart.
Only the most popular artist per pattern is needed, which avoids a pairwise self-join.
"""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    concat,
    explode,
    floor,
    left,
    length,
    lit,
    md5,
    sequence,
    struct,
    substr,
    transform,
    unhex,
)

from larkwood.operators.relational.lookup import Lookup
from larkwood.sources.scratch import materialize

# Shorter keys must match exactly, as allowing one edit would give too many false positives.
_MIN_FUZZY_LENGTH = 8


def name_key(name: str) -> str:
    """Normalise a name to its case-folded letters and numbers, with accents removed."""
    normalized = unicodedata.normalize("NFKD", name).casefold()
    return "".join(char for char in normalized if unicodedata.category(char)[0] in "LN")


def find_alias_candidates(artists: DataFrame) -> DataFrame:
    """For each artist that matches a more popular one, return the most popular match and `edits`.

    `artists` has one row per `artist_id`, with `name` and `listeners`. Popularity is ranked by
    listener count, with ties going to the smaller id. Null names and empty keys never match.
    """

    @arrow_udf("string")
    def normalize_names(names: pa.Array) -> pa.Array:
        return pa.array(map(name_key, names.fill_null("").to_pylist()), pa.string())

    popularity_order = struct((-col("listeners")).alias("obscurity"), "artist_id")
    keyed_artists = materialize(
        artists.withColumns(
            {"key": normalize_names("name"), "standing": popularity_order}
        )
    )
    by_key = keyed_artists.filter("key <> ''").groupBy("key")
    top_per_key = materialize(by_key.agg(F.min("standing").alias("own")))

    fuzzy_keys = top_per_key.filter(length("key") >= _MIN_FUZZY_LENGTH)
    # Keys that share a pattern differ by one character, so window partitions stay small.
    top_per_pattern = F.min("own").over(Window.partitionBy("pattern"))
    patterns = fuzzy_keys.select(
        "own", explode(_wildcard_hashes(col("key"))).alias("pattern")
    )
    fuzzy_matches = (
        patterns.withColumn("near", top_per_pattern)
        .groupBy("own")
        .agg(F.min("near").alias("near"))
    )
    best_matches = top_per_key.join(fuzzy_matches, "own", "left").selectExpr(
        "key",
        "coalesce(near, own).artist_id AS good_id",
        "if(near < own, 1, 0) AS edits",
    )

    source_artists = keyed_artists.selectExpr(
        "key", "artist_id bad_id", "name bad_name", "listeners bad_listeners"
    )
    target_artists = keyed_artists.selectExpr(
        "artist_id good_id", "name good_name", "listeners good_listeners"
    )
    candidates = (
        Lookup(best_matches).join(source_artists, "key").filter("bad_id <> good_id")
    )
    return (
        Lookup(target_artists)
        .join(candidates, "good_id")
        .select(
            "bad_id",
            "good_id",
            "bad_name",
            "good_name",
            "edits",
            "bad_listeners",
            "good_listeners",
        )
    )


def _wildcard_hashes(key: Column) -> Column:
    """Return a hash for every single-wildcard insertion into and substitution in the key."""

    def hash_pattern(index: Column) -> Column:
        prefix_length = floor(index / 2).cast("int")
        suffix_offset = ceil(index / 2).cast("int")
        pattern = concat(
            left(key, prefix_length), lit("*"), substr(key, suffix_offset + 1)
        )
        return unhex(md5(pattern))

    return transform(sequence(lit(0), 2 * length(key)), hash_pattern)
