"""Listener similarity for target users, based on the artists they have in common."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, desc, explode, lit, sequence

from larkwood.operators.listening.plays import USER_ARTIST_KEY
from larkwood.operators.listening.popularity import (
    chart_bit,
    chart_head,
    listener_counts,
)
from larkwood.operators.relational.lookup import Lookup
from larkwood.operators.relational.ranking import top_per_group
from larkwood.sources.scratch import materialize

# Number of top artists, by listener count, that are compared with a bitmask instead of a join.
_TOP_ARTIST_COUNT = 8


def find_most_similar_listeners(
    pairs: DataFrame, targets: DataFrame, count: int = 5
) -> DataFrame:
    """Find the `count` other users with the highest exact Jaccard similarity to each target user.

    Returns `user_id`, `rank`, `other_user_id`, `shared` and `similarity`; ties go to the smaller
    id. Joining on a top artist would pair every target with most users, so each user's top artists
    are encoded as a bitmask and only the remaining artists are joined. Among users who share only
    top artists with a target, those with the same mask differ only in artist count, so only the
    few with the lowest counts per mask need to be considered.
    """
    user_artists = materialize(pairs.select(*USER_ARTIST_KEY))
    top_artist_bit = chart_bit(
        chart_head(listener_counts(user_artists), _TOP_ARTIST_COUNT)
    )
    profiles = Lookup(
        user_artists.groupBy("user_id").agg(
            F.count("*").alias("size"), bit_or(top_artist_bit).alias("stars")
        )
    )
    target_profiles = Lookup(
        profiles.join(targets.select("user_id").distinct(), "user_id")
    )
    other_profiles = profiles.renamed(
        user_id="other_user_id", size="other_size", stars="other_stars"
    )

    tail_pairs = user_artists.filter(top_artist_bit == 0)
    target_artists = Lookup(target_profiles.join(tail_pairs, "user_id", "semi"))
    matches = target_artists.join(
        tail_pairs.toDF("other_user_id", "artist_id"), "artist_id"
    )
    candidates = (
        matches.unionByName(
            _match_by_top_artists(target_profiles, other_profiles, count),
            allowMissingColumns=True,
        )
        .filter("user_id <> other_user_id")
        .groupBy("user_id", "other_user_id")
        .agg(F.count("artist_id").alias("met"))
    )
    if not other_profiles.is_small:
        # Joining to a large lookup scans the candidates twice, and they are expensive to recompute.
        candidates = materialize(candidates)

    shared_count = col("met") + bit_count(_shared_top_artist_mask())
    scored = other_profiles.join(
        target_profiles.join(candidates, "user_id"), "other_user_id"
    ).withColumns(
        {
            "shared": shared_count,
            "similarity": shared_count
            / (col("size") + col("other_size") - shared_count),
        }
    )
    top_matches = top_per_group(
        scored, "user_id", [desc("similarity"), "other_user_id"], count
    )
    return top_matches.select(
        "user_id", "rank", "other_user_id", "shared", "similarity"
    )


def _shared_top_artist_mask() -> Column:
    return col("stars").bitwiseAND(col("other_stars"))


def _match_by_top_artists(
    target_profiles: Lookup, other_profiles: Lookup, count: int
) -> DataFrame:
    """Pair each target with the users who have the fewest artists in each overlapping bitmask."""
    # Keep one extra user per mask, since the target itself may be among them.
    order = ["other_size", "other_user_id"]
    smallest_profiles = top_per_group(
        other_profiles.table, "other_stars", order, count + 1
    )
    masks = explode(sequence(lit(1).cast("long"), lit(2**_TOP_ARTIST_COUNT - 1)))
    overlapping = target_profiles.table.withColumn("other_stars", masks).filter(
        _shared_top_artist_mask() != 0
    )
    return (
        Lookup(smallest_profiles)
        .join(overlapping, "other_stars")
        .select("user_id", "other_user_id")
    )
