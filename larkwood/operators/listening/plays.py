"""Operators on the user-artist matrix of play counts.

These operators and the recommender share three column names: `user_id`, `artist_id` and
`play_count`. A *pair* is a user and an artist they played, represented by exactly one row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from larkwood.functions.numbers import INT_MAX, INT_MIN, sum_or_zero
from larkwood.operators.relational.lookup import Lookup
from larkwood.operators.relational.ranking import top_per_group
from larkwood.operators.relational.running import split_hot_groups, with_position
from larkwood.operators.relational.spreading import spread
from larkwood.sources.literals import create_dataframe

USER_ARTIST_KEY = ["user_id", "artist_id"]

_COLD_START_STATUSES = ("both_new", "new_user", "new_artist", "new_pair", "known_pair")


def filter_valid_plays(plays: DataFrame) -> DataFrame:
    """Return the rows with non-null user and artist ids and a positive play count."""
    return plays.filter(
        "user_id IS NOT NULL AND artist_id IS NOT NULL AND play_count > 0"
    )


def aggregate_play_pairs(
    plays: DataFrame, together: Sequence[str] = USER_ARTIST_KEY
) -> DataFrame:
    """Sum `play_count` over the valid rows of each user-artist pair.

    Batch output is partitioned by the `together` columns, so grouping by them needs no shuffle.
    """
    valid_plays = filter_valid_plays(plays)
    partitioned = valid_plays if plays.isStreaming else spread(valid_plays, *together)
    return partitioned.groupBy(*USER_ARTIST_KEY).agg(
        F.sum("play_count").alias("play_count")
    )


def top_artists_per_user(plays: DataFrame, count: int) -> DataFrame:
    """Return each user's `count` most-played pairs with a `rank`; ties go to the smaller artist id.

    Aggregation and ranking run in tasks of bounded size. To handle skew, a hot user's pairs are
    split across several tasks, each of which emits only its local top rows.
    """
    order = [desc("play_count"), "artist_id"]
    regular_plays, skewed_plays = split_hot_groups(filter_valid_plays(plays), "user_id")
    top_artists = top_per_group(
        aggregate_play_pairs(regular_plays, ["user_id"]), "user_id", order, count
    )
    if skewed_plays is None:
        return top_artists
    return top_artists.unionByName(
        top_per_group(aggregate_play_pairs(skewed_plays), "user_id", order, count)
    )


def deduplicate_submissions(submissions: DataFrame) -> DataFrame:
    """Drop submissions with a null user or artist id and remove duplicate deliveries."""
    valid_submissions = submissions.filter(
        "user_id IS NOT NULL AND artist_id IS NOT NULL"
    )
    return valid_submissions.select("submission_id", *USER_ARTIST_KEY).distinct()


def aggregate_submitted_pairs(submissions: DataFrame) -> DataFrame:
    """Aggregate submissions into pairs, counting each distinct submission as one play."""
    return (
        deduplicate_submissions(submissions)
        .groupBy(*USER_ARTIST_KEY)
        .agg(F.count("*").alias("play_count"))
    )


def flag_played_pairs(df: DataFrame, plays: DataFrame) -> DataFrame:
    """Return the distinct non-null pairs in `df`, flagged as `played` if they have a valid play.

    A semi join first reduces `plays` to the requested pairs, which are usually far fewer.
    """
    requested = Lookup(
        df.dropna(subset=USER_ARTIST_KEY).select(*USER_ARTIST_KEY).distinct()
    )
    matched = requested.join(filter_valid_plays(plays), USER_ARTIST_KEY, "semi").select(
        *USER_ARTIST_KEY, lit(True)
    )
    flagged = requested.table.withColumn("played", lit(False)).union(matched)
    return flagged.groupBy(*USER_ARTIST_KEY).agg(bool_or("played").alias("played"))


def find_discovered_pairs(plays: DataFrame, submissions: DataFrame) -> DataFrame:
    """Return the submitted pairs whose user had not played the artist before."""
    return flag_played_pairs(submissions, plays).filter("NOT played").drop("played")


def compute_artist_totals(pairs: DataFrame) -> DataFrame:
    """Compute each artist's number of `listeners` and `play_total`."""
    return pairs.groupBy("artist_id").agg(
        F.count("*").alias("listeners"), F.sum("play_count").alias("play_total")
    )


def compute_user_totals(pairs: DataFrame) -> DataFrame:
    """Compute each user's `artist_count`, `play_total` and number of `replayed` artists."""
    return pairs.groupBy("user_id").agg(
        F.count("*").alias("artist_count"),
        F.sum("play_count").alias("play_total"),
        count_if(col("play_count") > 1).alias("replayed"),
    )


def summarise_matrix(pairs: DataFrame) -> DataFrame:
    """Return a one-row summary of the matrix's size and density, computed in a single pass."""
    marginals = pairs.groupingSets([["user_id"], ["artist_id"]], *USER_ARTIST_KEY).agg(
        F.count("*").alias("entries"), F.sum("play_count").alias("plays")
    )
    is_user = col("user_id").isNotNull()
    user_entries, user_plays = (
        when(is_user, col(name)) for name in ("entries", "plays")
    )
    user_count = F.count("user_id")
    artist_count = F.count("artist_id")
    return marginals.agg(
        sum_or_zero(user_entries).alias("pairs"),
        user_count.alias("users"),
        artist_count.alias("artists"),
        sum_or_zero(user_plays).alias("play_total"),
        try_divide(F.sum(user_entries), user_count.cast("double") * artist_count).alias(
            "density"
        ),
        avg(user_plays / user_entries).alias("mean_user_plays"),
    )


def profile_id_ranges(
    df: DataFrame, table_name: str, columns: Sequence[str]
) -> DataFrame:
    """Return each id column's min, max, null count and count of values outside the 32-bit range."""
    profiles = [
        struct(
            lit(f"{table_name}.{column}").alias("id_column"),
            F.min(column).cast("long").alias("min_id"),
            F.max(column).cast("long").alias("max_id"),
            count_if(col(column).isNull()).alias("null_rows"),
            count_if(~col(column).between(INT_MIN, INT_MAX)).alias("wide_rows"),
        )
        for column in columns
    ]
    column_stats = df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))
    return column_stats.withColumn("fits", col("wide_rows") == 0)


def build_id_index(plays: DataFrame) -> DataFrame:
    """Assign each distinct `id` a contiguous `position` in id order, per `kind` (user or artist)."""
    ids = plays.selectExpr(
        "stack(2, 'user', user_id, 'artist', artist_id) AS (kind, id)"
    )
    return with_position(ids.filter("id IS NOT NULL").distinct(), ["id"], key="kind")


def count_cold_starts(plays: DataFrame, new_pairs: DataFrame) -> DataFrame:
    """Count new songs, pairs and their users by cold-start status for a model trained on `plays`."""
    flagged = new_pairs.join(flag_played_pairs(new_pairs, plays), USER_ARTIST_KEY)
    for key, flag in (("user_id", "has_user"), ("artist_id", "has_artist")):
        known_ids = Lookup(
            filter_valid_plays(plays).select(key).distinct().withColumn(flag, lit(True))
        )
        flagged = known_ids.join(flagged, key, "left")
    status = (
        when(col("played"), "known_pair")
        .when(col("has_user") & col("has_artist"), "new_pair")
        .when(col("has_user"), "new_artist")
        .when(col("has_artist"), "new_user")
        .otherwise("both_new")
    )
    counts = flagged.groupBy(status.alias("status")).agg(
        F.sum("play_count").alias("songs"),
        F.count("*").alias("pairs"),
        count_distinct("user_id").alias("users"),
    )
    statuses = create_dataframe(
        plays.sparkSession, zip(_COLD_START_STATUSES), "status string"
    )
    return statuses.join(counts, "status", "left").fillna(0)
