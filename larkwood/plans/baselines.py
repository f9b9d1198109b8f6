"""Recommender evaluation: data splits, candidates, negative sampling and a popularity baseline."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, when

from larkwood.functions.chance import is_holdout
from larkwood.operators.listening.plays import (
    USER_ARTIST_KEY,
    compute_artist_totals,
    find_discovered_pairs,
    filter_valid_plays,
)
from larkwood.operators.listening.popularity import listener_counts, popular_unplayed
from larkwood.operators.recommender import metrics
from larkwood.operators.recommender.pool import ArtistPool
from larkwood.operators.recommender.trials import Scorer, Trial
from larkwood.operators.relational.lookup import Lookup
from larkwood.plans.shared import PAIRS_SQL, SUBMITTED_PAIRS_SQL, read_pairs
from larkwood.session import run_concurrently
from larkwood.sources.scratch import materialize, new_scratch_path
from larkwood.sources.stored import VersionedTable
from larkwood.sources.tables import read_table

_LIST_LENGTH = 5

_CHART_SQL = f"SELECT artist_id, count(*) AS listeners FROM ({PAIRS_SQL}) GROUP BY ALL"

# Cross join users who submitted a played artist with all played artists, labelling each pair
# positive if it was submitted and negative otherwise.
_JUDGED_SQL = f"""
    WITH chart AS ({_CHART_SQL}),
    later AS (FROM ({SUBMITTED_PAIRS_SQL}) SEMI JOIN chart USING (artist_id))
    SELECT user_id, listeners AS score, songs IS NOT NULL AS is_positive
    FROM (SELECT * FROM (SELECT DISTINCT user_id FROM later), chart)
    LEFT JOIN later USING (user_id, artist_id)
"""


def split_plays(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write a reproducible random 90/10 train/test split of the pairs, partitioned by `side`."""
    split_label = when(is_holdout(USER_ARTIST_KEY), "test").otherwise("train")
    table = VersionedTable(
        spark, output or new_scratch_path(spark, "split-plays"), partition_by=["side"]
    )
    return table.replace(read_pairs(spark, tables).withColumn("side", split_label))


def unplayed_candidates(spark: SparkSession, tables: str) -> DataFrame:
    """Return scoring candidates for each target user: all artists played only by other users."""
    valid_plays = filter_valid_plays(read_table(spark, tables, "plays"))
    return ArtistPool(valid_plays).unplayed(
        read_table(spark, tables, "target_users"), valid_plays
    )


UNPLAYED_CANDIDATES_SQL = f"""
    SELECT user_id, artist_id FROM target_users, ({_CHART_SQL}) WHERE user_id IS NOT NULL
    EXCEPT SELECT user_id, artist_id FROM ({PAIRS_SQL})
"""


def sample_negatives(spark: SparkSession, tables: str) -> DataFrame:
    """Sample as many unplayed artists as each user has played, capped at one attempt per artist."""
    valid_plays = filter_valid_plays(read_table(spark, tables, "plays"))
    pool = ArtistPool(valid_plays)
    return pool.draw_within_budget(pool.own_artists(valid_plays))


def popularity_recommendations(spark: SparkSession, tables: str) -> DataFrame:
    """Recommend the five most popular unplayed artists to each user, including cold-start users."""
    plays, submissions = (
        read_table(spark, tables, name) for name in ("plays", "submissions")
    )
    users = plays.select("user_id").union(submissions.select("user_id"))
    return popular_unplayed(plays, users, _LIST_LENGTH)


POPULARITY_RECOMMENDATIONS_SQL = f"""
    WITH users AS (SELECT user_id FROM plays UNION SELECT user_id FROM submissions)
    SELECT user_id, row_number() OVER best::INTEGER AS rank, artist_id, listeners
    FROM (SELECT * FROM users, ({_CHART_SQL}) WHERE user_id IS NOT NULL)
    ANTI JOIN ({PAIRS_SQL}) USING (user_id, artist_id)
    WINDOW best AS (PARTITION BY user_id ORDER BY listeners DESC, artist_id) QUALIFY rank <= 5
"""


def popularity_precision_recall(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the baseline's precision@k and recall@k on newly discovered artists, for k = 1..5."""
    plays, submissions = (
        read_table(spark, tables, name) for name in ("plays", "submissions")
    )
    discovered_pairs = materialize(find_discovered_pairs(plays, submissions))
    recommendations = popular_unplayed(plays, discovered_pairs, _LIST_LENGTH)
    return metrics.precision_and_recall(recommendations, discovered_pairs, _LIST_LENGTH)


POPULARITY_PRECISION_RECALL_SQL = f"""
    WITH cutoffs AS (SELECT range::INTEGER AS cutoff FROM range(1, 6)),
    discoveries AS (
        SELECT user_id, rank
        FROM ({SUBMITTED_PAIRS_SQL}) ANTI JOIN ({PAIRS_SQL}) USING (user_id, artist_id)
        LEFT JOIN ({POPULARITY_RECOMMENDATIONS_SQL}) USING (user_id, artist_id)),
    per_user AS (
        SELECT cutoff, user_id, count(*) AS wanted, count(*) FILTER (rank <= cutoff) AS found
        FROM discoveries, cutoffs GROUP BY ALL)
    SELECT cutoff, count(user_id) AS users, coalesce(sum(found), 0)::BIGINT AS hits,
           avg(found / cutoff) AS mean_precision, avg(found / wanted) AS mean_recall
    FROM cutoffs LEFT JOIN per_user USING (cutoff) GROUP BY cutoff
"""


def _popularity_ranking(spark: SparkSession, tables: str) -> metrics.SharedRanking:
    scores = listener_counts(read_pairs(spark, tables)).withColumnRenamed(
        "listeners", "score"
    )
    return metrics.SharedRanking(scores, read_table(spark, tables, "submissions"))


def popularity_user_auc(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the baseline's exact per-user AUC, comparing submitted artists with all others."""
    return _popularity_ranking(spark, tables).user_auc()


POPULARITY_USER_AUC_SQL = f"""
    WITH levels AS (
        SELECT user_id, score, count(*) FILTER (is_positive) AS own,
               count(*) FILTER (NOT is_positive) AS other,
               sum(other) OVER (PARTITION BY user_id ORDER BY score) - other AS other_below
        FROM ({_JUDGED_SQL}) GROUP BY user_id, score)
    SELECT user_id, sum(own)::BIGINT AS positives, sum(other)::BIGINT AS negatives,
           sum(own * other_below)::BIGINT AS correct_pairs, sum(own * other)::BIGINT AS tied_pairs,
           correct_pairs / (positives * negatives) AS auc
    FROM levels GROUP BY user_id HAVING negatives > 0
"""


def popularity_roc_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the baseline's ROC curve over all users' submissions."""
    return _popularity_ranking(spark, tables).roc_curve().drop("positives")


POPULARITY_ROC_CURVE_SQL = f"""
    WITH levels AS (
        SELECT score, count(*) FILTER (is_positive) AS own,
               count(*) FILTER (NOT is_positive) AS other
        FROM (SELECT DISTINCT listeners AS score FROM ({_CHART_SQL}))
        LEFT JOIN ({_JUDGED_SQL}) USING (score) GROUP BY score)
    SELECT score AS threshold, sum(own) OVER passed::BIGINT AS true_positives,
           sum(other) OVER passed::BIGINT AS false_positives,
           true_positives / nullif(sum(own) OVER (), 0) AS true_rate,
           false_positives / nullif(sum(other) OVER (), 0) AS false_rate
    FROM levels WINDOW passed AS (ORDER BY score DESC)
"""


def sampled_mean_auc(
    spark: SparkSession, tables: str, scorers: dict[str, Scorer] | None = None
) -> DataFrame:
    """Compute each scorer's mean AUC on the submissions, using one shared negative sample.

    The default scorers use an artist's listener count, total plays and the user's own play count.
    """
    pairs = materialize(read_pairs(spark, tables))
    trial = Trial(read_table(spark, tables, "submissions"), ArtistPool(pairs))

    def evaluate(name: str, scorer: Scorer) -> DataFrame:
        result = metrics.mean_auc(trial.user_auc(scorer))
        return result.select(lit(name).alias("scorer"), "users", "mean_auc")

    named_scorers = (scorers or _baseline_scorers(pairs)).items()
    return reduce(
        DataFrame.union,
        run_concurrently(spark, (partial(evaluate, *item) for item in named_scorers)),
    )


def _baseline_scorers(pairs: DataFrame) -> dict[str, Scorer]:
    totals = Lookup(compute_artist_totals(pairs))
    user_plays = coalesce("play_count", lit(0))
    return {
        "listeners": lambda df: totals.renamed(listeners="score").join(df, "artist_id"),
        "total_plays": lambda df: totals.renamed(play_total="score").join(
            df, "artist_id"
        ),
        "own_plays": lambda df: df.join(pairs, USER_ARTIST_KEY, "left").withColumn(
            "score", user_plays
        ),
    }
