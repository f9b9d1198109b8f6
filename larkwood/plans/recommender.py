"""Training, serving and evaluation of the ALS recommender on play counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from larkwood.jobs.convergence import train_to_convergence
from larkwood.jobs.list_store import ListStore
from larkwood.operators.listening.catalogue import with_names
from larkwood.operators.listening.plays import (
    compute_artist_totals,
    find_discovered_pairs,
    flag_played_pairs,
    aggregate_submitted_pairs,
    filter_valid_plays,
)
from larkwood.operators.recommender.factors import Factors
from larkwood.operators.recommender.metrics import precision_and_recall
from larkwood.operators.recommender.pool import ArtistPool
from larkwood.operators.recommender.serving import serve_everyone
from larkwood.operators.recommender.styles import style_clusters
from larkwood.operators.recommender.training import fit_recommender, fold_in_users
from larkwood.operators.recommender.trials import Trial, cross_validate
from larkwood.plans.shared import read_corrected_pairs, read_pairs
from larkwood.sources.scratch import materialize, new_scratch_path
from larkwood.sources.stored import save_table
from larkwood.sources.tables import read_table


def als_factors(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Fit ALS on the play counts, save the user and artist factors, and read them back."""
    return fit_recommender(read_pairs(spark, tables)).save(
        output or new_scratch_path(spark, "factors")
    )


def als_score_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Score each submitted pair, flagging whether it is known to the model and already played."""
    plays, submissions = (
        read_table(spark, tables, name) for name in ("plays", "submissions")
    )
    scored = fit_recommender(read_pairs(spark, tables)).score(
        flag_played_pairs(submissions, plays)
    )
    is_known = col("score").isNotNull().alias("known")
    return scored.select("user_id", "artist_id", is_known, "played", "score")


def recommend_for_target_users(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top five artists, with names, for each target user known to the model."""
    factors = fit_recommender(read_corrected_pairs(spark, tables))
    recommendations = factors.recommend(users=read_table(spark, tables, "target_users"))
    named_recommendations = with_names(
        recommendations, read_table(spark, tables, "artists")
    )
    return named_recommendations.select("user_id", "rank", "artist_id", "name", "score")


def recommend_for_all_users(
    spark: SparkSession, tables: str, output: str | None = None, recall: float = 1.0
) -> DataFrame:
    """Save and read back each user's top five artists, approximated if `recall` is below 1."""
    recommendations = fit_recommender(read_corrected_pairs(spark, tables)).recommend(
        recall=recall
    )
    return save_table(
        recommendations, output or new_scratch_path(spark, "recommendations")
    )


def recommend_unplayed_artists(spark: SparkSession, tables: str) -> DataFrame:
    """Return each user's top five artists, excluding those they have already played."""
    valid_plays = filter_valid_plays(read_table(spark, tables, "plays"))
    return fit_recommender(read_pairs(spark, tables)).recommend(exclude=valid_plays)


def recommend_users_for_artists(spark: SparkSession, tables: str) -> DataFrame:
    """Return the five highest-scoring users for each artist."""
    return fit_recommender(read_pairs(spark, tables)).audience()


def als_similar_artists(spark: SparkSession, tables: str) -> DataFrame:
    """Return each artist's five nearest neighbours in the latent factor space."""
    return fit_recommender(read_pairs(spark, tables)).similar_artists()


def artist_taste_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Return each artist's listener count, normalised factors and style cluster (one of twenty)."""
    pairs = read_pairs(spark, tables)
    listener_counts = materialize(
        compute_artist_totals(pairs).select("artist_id", "listeners")
    )
    return style_clusters(
        listener_counts.join(fit_recommender(pairs).artists.table, "artist_id")
    )


def als_fold_in_users(spark: SparkSession, tables: str) -> DataFrame:
    """Return the artist factors plus folded-in factors for users seen only in submissions."""
    factors = fit_recommender(read_pairs(spark, tables))
    new_user_factors = fold_in_users(
        factors, aggregate_submitted_pairs(read_table(spark, tables, "submissions"))
    )
    artists = factors.artists.table.selectExpr(
        "'artist' AS kind", "artist_id AS id", "features"
    )
    users = new_user_factors.selectExpr(
        "'new_user' AS kind", "user_id AS id", "features"
    )
    return artists.unionByName(users)


def recommend_with_fallback(spark: SparkSession, tables: str) -> DataFrame:
    """Recommend five unplayed artists per user, falling back to fold-in and then popularity."""
    plays, submissions = (
        read_table(spark, tables, name) for name in ("plays", "submissions")
    )
    return serve_everyone(
        fit_recommender(read_pairs(spark, tables)), plays, submissions
    )


def refresh_recommendations(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Save recommendations for all users, then retrain with submissions and update active users."""
    plays, submissions = (
        read_table(spark, tables, name) for name in ("plays", "submissions")
    )
    store = ListStore(spark, output or new_scratch_path(spark, "list-store"))
    store.create(plays)
    store.refresh(plays, submissions)
    return store.read()


def _build_model_and_holdout(spark: SparkSession, tables: str) -> tuple[Factors, Trial]:
    """Fit a model on the plays and build a holdout set from the submissions."""
    plays, submissions = (
        read_table(spark, tables, name) for name in ("plays", "submissions")
    )
    # Run sequentially so the holdout's shuffle files are freed before training needs the space.
    holdout = Trial(submissions, ArtistPool(filter_valid_plays(plays)))
    return fit_recommender(read_pairs(spark, tables)), holdout


def als_user_auc(spark: SparkSession, tables: str) -> DataFrame:
    """Compute per-user AUC of held-out artists against randomly sampled negatives."""
    factors, holdout = _build_model_and_holdout(spark, tables)
    return holdout.user_auc(factors.score).drop("tied")


def als_roc_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Compute true- and false-positive rates on the holdout set by score threshold."""
    factors, holdout = _build_model_and_holdout(spark, tables)
    return holdout.roc_curve(factors.score)


def als_precision_recall(
    spark: SparkSession, tables: str, longest: int = 5
) -> DataFrame:
    """Compute precision@k and recall@k on newly discovered artists, for k up to `longest`."""
    valid_plays = filter_valid_plays(read_table(spark, tables, "plays"))
    discovered_pairs = materialize(
        find_discovered_pairs(valid_plays, read_table(spark, tables, "submissions"))
    )
    factors = fit_recommender(read_pairs(spark, tables))
    recommendations = factors.recommend(
        longest, users=discovered_pairs, exclude=valid_plays
    )
    return precision_and_recall(recommendations, discovered_pairs, longest)


def als_cross_validate(spark: SparkSession, tables: str) -> DataFrame:
    """Run five-fold cross-validation on the user-artist pairs and return mean AUC per fold."""
    return cross_validate(read_pairs(spark, tables))


def als_train_to_convergence(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train until the loss stops decreasing and return the loss after each iteration."""
    output_dir = output or new_scratch_path(spark, "convergence")
    return train_to_convergence(read_pairs(spark, tables), output_dir)
