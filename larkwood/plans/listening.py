"""Profiling, aggregation and maintenance of play counts."""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from larkwood.jobs.play_store import PlayStore
from larkwood.operators.listening import plays, sketches
from larkwood.operators.listening.catalogue import with_names
from larkwood.operators.listening.overlap import find_most_similar_listeners
from larkwood.operators.recommender.export import export_lists
from larkwood.operators.relational.custom import Chunk, GroupFunction, flat_map_groups
from larkwood.operators.relational.lookup import Lookup
from larkwood.operators.relational.ranking import top_n_rows
from larkwood.operators.relational.running import concat_sorted_values
from larkwood.operators.relational.spreading import estimate_partition_count
from larkwood.plans.shared import (
    ARTIST_NAMES_SQL,
    CORRECTED_PAIRS_SQL,
    PAIRS_SQL,
    SUBMITTED_PAIRS_SQL,
    read_corrected_pairs,
    read_corrected_plays,
    read_pairs,
)
from larkwood.sources.scratch import materialize, new_scratch_path
from larkwood.sources.tables import read_table

_ID_COLUMNS = {
    "plays": ("user_id", "artist_id"),
    "artists": ("artist_id",),
    "artist_aliases": ("bad_id", "good_id"),
}


def check_id_range(spark: SparkSession, tables: str) -> DataFrame:
    """Check whether each user or artist id column fits the 32-bit integers that ALS requires."""
    ranges = (
        plays.profile_id_ranges(read_table(spark, tables, name), name, columns)
        for name, columns in _ID_COLUMNS.items()
    )
    return reduce(DataFrame.unionByName, ranges)


CHECK_ID_RANGE_SQL = " UNION ALL ".join(f"""
    SELECT '{name}.{column}' AS id_column, min({column}) AS min_id, max({column}) AS max_id,
           count(*) - count({column}) AS null_rows,
           count({column}) - count(try_cast({column} AS INTEGER)) AS wide_rows,
           wide_rows = 0 AS fits
    FROM {name}
    """ for name, columns in _ID_COLUMNS.items() for column in columns)


def dense_id_index(spark: SparkSession, tables: str) -> DataFrame:
    """Assign contiguous indexes to the distinct users and artists, in id order."""
    return plays.build_id_index(read_table(spark, tables, "plays"))


DENSE_ID_INDEX_SQL = """
    SELECT *, row_number() OVER (PARTITION BY kind ORDER BY id) - 1 AS position
    FROM (SELECT 'user' AS kind, user_id AS id FROM plays
          UNION SELECT 'artist', artist_id FROM plays)
    WHERE id IS NOT NULL
"""


def user_history(spark: SparkSession, tables: str) -> DataFrame:
    """Return each target user's play counts with artist names, after resolving artist aliases."""
    target_users = Lookup(read_table(spark, tables, "target_users").distinct())
    target_plays = target_users.join(
        read_corrected_plays(spark, tables), "user_id", "semi"
    )
    history = with_names(
        plays.aggregate_play_pairs(target_plays), read_table(spark, tables, "artists")
    )
    return history.select("user_id", "artist_id", "name", "play_count")


USER_HISTORY_SQL = f"""
    SELECT user_id, artist_id, name, play_count
    FROM ({CORRECTED_PAIRS_SQL}) LEFT JOIN ({ARTIST_NAMES_SQL}) USING (artist_id)
    WHERE user_id IN (FROM target_users)
"""


def user_artist_sets(spark: SparkSession, tables: str) -> DataFrame:
    """Return each user's distinct artist count and comma-separated artist ids, sorted ascending."""
    pairs = materialize(read_pairs(spark, tables).select(*plays.USER_ARTIST_KEY))
    artist_sets = concat_sorted_values(pairs, "user_id", "artist_id", ",")
    return artist_sets.toDF("user_id", "artist_count", "artist_ids")


USER_ARTIST_SETS_SQL = f"""
    SELECT user_id, count(*) AS artist_count,
           string_agg(artist_id::VARCHAR, ',' ORDER BY artist_id) AS artist_ids
    FROM ({PAIRS_SQL}) GROUP BY user_id
"""


def user_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each user's artist count, total plays and share of artists played more than once."""
    totals = plays.compute_user_totals(read_pairs(spark, tables))
    return totals.withColumn("replayed_share", col("replayed") / col("artist_count"))


USER_ACTIVITY_SQL = f"""
    SELECT user_id, count(*) AS artist_count, sum(play_count)::BIGINT AS play_total,
           count(*) FILTER (play_count > 1) AS replayed, replayed / artist_count AS replayed_share
    FROM ({PAIRS_SQL}) GROUP BY user_id
"""


def top_artists(spark: SparkSession, tables: str, count: int = 100) -> DataFrame:
    """Return the top artists and their names by listeners, then plays, after resolving aliases."""
    totals = plays.compute_artist_totals(read_corrected_pairs(spark, tables))
    sort_cols = ["listeners", "play_total", "artist_id"]
    ranked_artists = top_n_rows(totals, sort_cols, count, "place", ascending=False)
    named_artists = with_names(ranked_artists, read_table(spark, tables, "artists"))
    return named_artists.select("place", "artist_id", "name", "listeners", "play_total")


TOP_ARTISTS_SQL = f"""
    WITH totals AS (
        SELECT artist_id, count(*) AS listeners, sum(play_count)::BIGINT AS play_total
        FROM ({CORRECTED_PAIRS_SQL}) GROUP BY ALL)
    SELECT row_number() OVER (ORDER BY (listeners, play_total, artist_id) DESC)::INTEGER AS place,
           artist_id, name, listeners, play_total
    FROM totals LEFT JOIN ({ARTIST_NAMES_SQL}) USING (artist_id) QUALIFY place <= 100
"""


def play_matrix_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise the size and sparsity of the user-artist matrix."""
    input_row_count = read_table(spark, tables, "plays").select(F.count("*")).scalar()
    summary = plays.summarise_matrix(read_pairs(spark, tables))
    return summary.select(input_row_count.alias("input_rows"), "*")


PLAY_MATRIX_SUMMARY_SQL = f"""
    WITH matrix AS ({PAIRS_SQL})
    SELECT (SELECT count(*) FROM plays) AS input_rows, count(*) AS pairs,
           count(DISTINCT user_id) AS users, count(DISTINCT artist_id) AS artists,
           coalesce(sum(play_count), 0)::BIGINT AS play_total,
           pairs / nullif(users * artists, 0) AS density,
           (SELECT avg(mean) FROM (SELECT avg(play_count) AS mean FROM matrix GROUP BY user_id))
               AS mean_user_plays
    FROM matrix
"""


def similar_listeners(spark: SparkSession, tables: str) -> DataFrame:
    """Find each target user's five most similar users by Jaccard similarity of artist sets."""
    target_users = read_table(spark, tables, "target_users")
    return find_most_similar_listeners(read_pairs(spark, tables), target_users)


SIMILAR_LISTENERS_SQL = f"""
    WITH played AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS size FROM ({PAIRS_SQL})),
    compared AS (
        SELECT mine.user_id, theirs.user_id AS other_user_id, count(*) AS shared,
               shared / (mine.size + theirs.size - shared) AS similarity
        FROM played mine JOIN played theirs USING (artist_id)
        WHERE mine.user_id IN (FROM target_users) AND mine.user_id <> theirs.user_id
        GROUP BY mine.user_id, theirs.user_id, mine.size, theirs.size)
    SELECT user_id, row_number() OVER best::INTEGER AS rank, other_user_id, shared, similarity
    FROM compared WINDOW best AS (PARTITION BY user_id ORDER BY similarity DESC, other_user_id)
    QUALIFY rank <= 5
"""


def cold_start_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report how many submissions a model trained on the play counts would be unable to score."""
    submitted_pairs = plays.aggregate_submitted_pairs(
        read_table(spark, tables, "submissions")
    )
    return plays.count_cold_starts(read_table(spark, tables, "plays"), submitted_pairs)


COLD_START_REPORT_SQL = f"""
    WITH played AS ({PAIRS_SQL}),
    marked AS (
        SELECT *, user_id IN (SELECT user_id FROM played) AS has_user,
               artist_id IN (SELECT artist_id FROM played) AS has_artist
        FROM ({SUBMITTED_PAIRS_SQL}) LEFT JOIN played USING (user_id, artist_id)),
    judged AS (
        SELECT *, CASE WHEN NOT has_user AND NOT has_artist THEN 'both_new'
                       WHEN NOT has_user THEN 'new_user'
                       WHEN NOT has_artist THEN 'new_artist'
                       WHEN play_count IS NULL THEN 'new_pair' ELSE 'known_pair' END AS status
        FROM marked)
    SELECT status, coalesce(sum(songs), 0)::BIGINT AS songs, count(user_id) AS pairs,
           count(DISTINCT user_id) AS users
    FROM unnest(['both_new', 'new_user', 'new_artist', 'new_pair', 'known_pair']) AS every(status)
    LEFT JOIN judged USING (status) GROUP BY status
"""


def _take_until_half_of_total(
    _user_id: object, chunks: Iterator[Chunk]
) -> Iterator[Chunk]:
    rows_emitted = plays_emitted = 0
    for chunk in chunks:
        running_totals = plays_emitted + chunk["play_count"].cumsum()
        rows_needed = running_totals.searchsorted((chunk["total"][0] + 1) // 2) + 1
        rows_to_emit = min(rows_needed, len(running_totals))
        yield {
            "position": np.arange(rows_emitted + 1, rows_emitted + rows_to_emit + 1),
            "artist_id": chunk["artist_id"][:rows_to_emit],
            "play_count": chunk["play_count"][:rows_to_emit],
            "running_total": running_totals[:rows_to_emit],
        }
        if rows_needed == rows_to_emit:
            return
        rows_emitted = rows_emitted + rows_to_emit
        plays_emitted = running_totals[-1]


def heavy_rotation(
    spark: SparkSession,
    tables: str,
    code: GroupFunction = _take_until_half_of_total,
    schema: str = "position int, artist_id bigint, play_count bigint, running_total bigint",
    order: Sequence[Column | str] | None = None,
) -> DataFrame:
    """Apply a function per user, by default finding the artists that make up half of their plays.

    `code` receives all of a user's `artist_id`, `play_count` and `total` values in bounded chunks,
    sorted by `order` (descending play count by default), and yields the columns in `schema`.
    """
    valid_plays = plays.filter_valid_plays(read_table(spark, tables, "plays"))
    pairs = plays.aggregate_play_pairs(valid_plays, together=["user_id"])
    pairs_with_total = pairs.withColumn(
        "total", F.sum("play_count").over(Window.partitionBy("user_id"))
    )
    order = order or [desc("play_count"), "artist_id"]
    return flat_map_groups(
        pairs_with_total,
        "user_id",
        order,
        code,
        schema,
        estimate_partition_count(valid_plays),
    )


HEAVY_ROTATION_SQL = f"""
    SELECT user_id, row_number() OVER so_far::INTEGER AS position, artist_id, play_count,
           sum(play_count) OVER so_far::BIGINT AS running_total
    FROM ({PAIRS_SQL}) WINDOW so_far AS (PARTITION BY user_id ORDER BY play_count DESC, artist_id)
    QUALIFY 2 * (running_total - play_count) < sum(play_count) OVER (PARTITION BY user_id)
"""


def export_recommendation_lines(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write each user's five most-played artists as one line of text, and read the lines back."""
    user_top_artists = plays.top_artists_per_user(read_table(spark, tables, "plays"), 5)
    return export_lists(
        user_top_artists, output or new_scratch_path(spark, "recommendation-lines")
    )


EXPORT_RECOMMENDATION_LINES_SQL = f"""
    SELECT user_id, 'for ' || user_id || ' recommend ' ||
           array_to_string(list(artist_id ORDER BY play_count DESC, artist_id)[:5], '.') AS line
    FROM ({PAIRS_SQL}) GROUP BY user_id
"""


def upsert_play_counts(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Upsert submissions into the stored play counts. Reruns are idempotent."""
    store = PlayStore(spark, output or new_scratch_path(spark, "play-store"))
    store.create(read_pairs(spark, tables))
    store.merge(read_table(spark, tables, "submissions"))
    return store.read()


UPSERT_PLAY_COUNTS_SQL = f"""
    SELECT user_id, artist_id, coalesce(p.play_count, 0) + coalesce(songs, 0) AS play_count,
           coalesce(songs, 0) AS added,
           CASE WHEN songs IS NULL THEN 'unchanged' WHEN p.play_count IS NULL THEN 'inserted'
                ELSE 'updated' END AS status
    FROM ({PAIRS_SQL}) p FULL JOIN ({SUBMITTED_PAIRS_SQL}) USING (user_id, artist_id)
"""


def artist_listeners_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each artist's distinct listeners in the plays, the submissions and their union."""
    return sketches.estimate_listeners(
        play=read_table(spark, tables, "plays"),
        submission=read_table(spark, tables, "submissions"),
    )


def play_count_quantiles_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each artist's play count quantiles, to detect outliers such as stuck counters."""
    return sketches.estimate_play_count_quantiles(read_table(spark, tables, "plays"))
