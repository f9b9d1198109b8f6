"""Train the recommender on play counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from larkwood.operators.recommender.factors import Factors
from larkwood.operators.recommender.least_squares import (
    AlsIteration,
    HalfStep,
    release_training_resources,
    materialize_pairs,
)
from larkwood.operators.recommender.settings import TUNED, AlsSettings


def fit_recommender(plays: DataFrame, settings: AlsSettings = TUNED) -> Factors:
    """Fit an ALS model. Input rows must have both ids and a positive `play_count`.

    Duplicate pairs count separately. To try several settings, reuse one `AlsIteration` across fits.
    """
    factors = AlsIteration(plays).fit(settings)
    release_training_resources(
        plays.sparkSession, factors.users.count + factors.artists.count
    )
    return factors


def fold_in_users(
    factors: Factors, pairs: DataFrame, settings: AlsSettings = TUNED
) -> DataFrame:
    """Compute vectors for the new users in `pairs`, holding the artist vectors fixed.

    Users who have not played any artist in the model are omitted.
    """
    new_user_pairs = materialize_pairs(factors.users.join(pairs, "user_id", "anti"))
    solutions_df = HalfStep(new_user_pairs, "user_id", "artist_id").solve(
        factors.artists, settings
    )
    return solutions_df.select("user_id", col("features").cast("array<float>"))
