"""Tests for ALS fitting, half steps and resumable training against a dense NumPy reference."""

import weakref
from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pytest

from larkwood.jobs.convergence import train_to_convergence
from larkwood.limits import BLOCK_VECTORS, BROADCAST_BYTES, WAVE_BYTES
from larkwood.operators.recommender import delivery, least_squares
from larkwood.operators.recommender.factors import Factors
from larkwood.operators.recommender.least_squares import AlsIteration, HalfStep
from larkwood.operators.recommender.settings import AlsSettings
from larkwood.operators.recommender.training import fit_recommender, fold_in_users
from larkwood.session import session_settings
from larkwood.sources.literals import create_dataframe
from tests import made_up
from tests.comparing import assert_rows_equal, to_sorted_rows
from tests.stopping import SimulatedCrash, calls_to

PLAYS_SCHEMA = "user_id bigint, artist_id bigint, play_count bigint"
SETTINGS = AlsSettings(rank=4, regularisation=0.05, alpha=3.0, iterations=2)

# If truncated to 32 bits, the 64-bit IDs would collide with user 1 and artist 1.
# -1 is the first surrogate ID assigned.
EDGE_CASE_PAIRS = [
    (made_up.WIDE_ID + 1, 0, 2),
    (-1, 2, 1),
    (4, made_up.WIDE_ID + 1, 5),
    (5, -1, 1),
]
HOT_KEY_PAIRS = [(100, artist, 1) for artist in range(45)] + [
    (user, 100, 2) for user in range(60)
]
PAIRS = made_up.make_clustered_pairs() + EDGE_CASE_PAIRS + HOT_KEY_PAIRS


def as_dict(vectors_df):
    return {
        entity_id: np.array(vector)
        for entity_id, vector, *_ in to_sorted_rows(vectors_df)
    }


def reference_user_vector(user, pairs, artists, settings):
    """Solve for a user's vector by weighted ridge regression over all artists, played or not.

    Duplicate rows for a user-artist pair each contribute to the solution.
    """
    user_plays = [
        (artist, count) for user_id, artist, count in pairs if user_id == user
    ]
    counts_by_artist = [
        [count for artist_id, count in user_plays if artist_id == artist]
        for artist in artists
    ]
    row_counts = np.array([len(counts) for counts in counts_by_artist])
    weights = np.array([settings.alpha * sum(counts) for counts in counts_by_artist])
    matrix = np.array(list(artists.values()))
    ridge = settings.regularisation * row_counts.sum() * np.eye(settings.rank)
    return np.linalg.solve(
        matrix.T * (1 + weights) @ matrix + ridge, matrix.T @ (row_counts + weights)
    )


def dense_loss(pairs, users, artists, settings):
    plays = np.zeros((len(users), len(artists)))
    for user, artist, count in pairs:
        plays[list(users).index(user), list(artists).index(artist)] = count
    user_matrix, artist_matrix = (
        np.array(list(vectors.values())) for vectors in (users, artists)
    )
    played = plays > 0
    penalty = played.sum(1) @ (user_matrix**2).sum(1) + played.sum(0) @ (
        artist_matrix**2
    ).sum(1)
    squared_error = (
        (1 + settings.alpha * plays) * (played - user_matrix @ artist_matrix.T) ** 2
    ).sum()
    return squared_error + settings.regularisation * penalty


def test_fit_preserves_edge_case_ids_and_returns_optimal_user_vectors(
    spark, any_limits
):
    pairs = PAIRS + 300 * PAIRS[:1]
    factors = fit_recommender(create_dataframe(spark, pairs, PLAYS_SCHEMA), SETTINGS)
    users = as_dict(factors.users.table)
    artists = as_dict(factors.artists.table)
    assert (set(users), set(artists)) == tuple(
        {pair[i] for pair in PAIRS} for i in (0, 1)
    )
    assert (factors.users.count, factors.artists.count) == (len(users), len(artists))
    for user, vector in users.items():
        assert vector == pytest.approx(
            reference_user_vector(user, pairs, artists, SETTINGS), abs=1e-4
        )


def test_splitting_hot_keys_does_not_change_model(spark):
    plays_df = create_dataframe(spark, PAIRS, PLAYS_SCHEMA)
    expected = as_dict(fit_recommender(plays_df, SETTINGS).artists.table)
    with session_settings(spark, made_up.LOW_LIMIT_SETTINGS):
        actual = as_dict(fit_recommender(plays_df, SETTINGS).artists.table)
    assert actual == {
        artist: pytest.approx(vector, abs=1e-6) for artist, vector in expected.items()
    }


def test_broadcast_half_step_solves_full_blocks_without_shuffle(spark):
    als = AlsIteration(create_dataframe(spark, PAIRS, PLAYS_SCHEMA))
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        solved_df = als.for_artists.solve(als.random_users(SETTINGS), SETTINGS)
        assert_rows_equal(
            solved_df.select("artist_id"), {(artist,) for _, artist, _ in PAIRS}
        )
    plan = solved_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == plan.count("BroadcastExchange") == 1


def test_fit_learns_preferences_and_scores_unseen_ids_as_null(spark):
    plays_df = create_dataframe(spark, made_up.make_clustered_pairs(), PLAYS_SCHEMA)
    factors = fit_recommender(
        plays_df.filter("user_id <> 0"), replace(SETTINGS, rank=3, iterations=6)
    )
    recommendations = to_sorted_rows(factors.recommend(2, exclude=plays_df))
    assert len(recommendations) == 2 * 59
    assert all(user % 3 == artist % 3 for user, _, artist, _ in recommendations)

    user, _, artist, score = recommendations[0]
    pairs = [(user, artist), (0, artist), (user, 999), (None, artist)]
    scored_df = factors.score(
        create_dataframe(spark, pairs, "user_id bigint, artist_id bigint")
    )
    assert_rows_equal(
        scored_df, [(user, artist, score), *((*pair, None) for pair in pairs[1:])]
    )


def test_fit_on_empty_input_yields_no_recommendations(spark):
    factors = fit_recommender(
        create_dataframe(spark, [], PLAYS_SCHEMA), replace(SETTINGS, iterations=1)
    )
    assert factors.recommend().isEmpty()


def test_fold_in_solves_for_new_users_only(spark, any_limits):
    artists = dict(enumerate(np.random.default_rng(0).normal(size=(45, 4))))
    factors = Factors(
        create_dataframe(
            spark, [(1, [0.0] * 4)], "user_id bigint, features array<double>"
        ),
        create_dataframe(
            spark, artists.items(), "artist_id bigint, features array<double>"
        ),
    )
    pairs = [
        (1, 2, 3),
        (7, 2, 3),
        (7, 999, 8),
        (8, 999, 1),
        *((9, n, 1 + n) for n in range(40)),
    ]
    new_users = as_dict(
        fold_in_users(factors, create_dataframe(spark, pairs, PLAYS_SCHEMA), SETTINGS)
    )
    assert set(new_users) == {7, 9}
    for user, vector in new_users.items():
        assert vector == pytest.approx(
            reference_user_vector(user, pairs, artists, SETTINGS), rel=1e-5
        )


def test_training_resumes_after_crash_and_reports_correct_loss(spark, tmp_path):
    pairs = [*PAIRS, (6, 1, made_up.MAX_PLAY_COUNT)]
    settings = replace(SETTINGS, iterations=20)
    tolerance = 0.1

    def train():
        plays_df = create_dataframe(spark, pairs, PLAYS_SCHEMA)
        return train_to_convergence(plays_df, str(tmp_path), settings, tolerance)

    with calls_to(HalfStep, "solve", stop_at=4), pytest.raises(SimulatedCrash):
        train()
    with calls_to(HalfStep, "solve") as solve_calls:
        iterations, losses, is_last = zip(*to_sorted_rows(train()))

    assert len(solve_calls) == 2 * (len(iterations) - 1)
    assert list(iterations) == list(range(1, len(iterations) + 1))
    assert list(is_last) == [False] * (len(iterations) - 1) + [True]
    improvements = [1 - after / before for before, after in zip(losses, losses[1:])]
    assert 0 <= improvements[-1] < tolerance <= min(improvements[:-1])
    saved_factors = Factors.load(spark, str(tmp_path / "factors"))
    users = as_dict(saved_factors.users.table)
    artists = as_dict(saved_factors.artists.table)
    assert losses[-1] == pytest.approx(
        dense_loss(pairs, users, artists, settings), rel=1e-7
    )


def test_vectors_are_shuffled_in_waves_with_one_row_per_block_and_shard(spark):
    def solve_artists():
        als = AlsIteration(create_dataframe(spark, PAIRS, PLAYS_SCHEMA))
        return as_dict(als.for_artists.solve(als.random_users(SETTINGS), SETTINGS))

    limits = session_settings(
        spark, {BROADCAST_BYTES.setting: -1, WAVE_BYTES.setting: 1}
    )
    with limits, calls_to(delivery, "finished_step") as step_calls:
        actual = solve_artists()
    assert actual == {
        artist: pytest.approx(vector, abs=1e-9)
        for artist, vector in solve_artists().items()
    }
    packed_row_count, *wave_row_counts = (df.count() for (df,) in step_calls)
    assert packed_row_count <= 2 * (8 + 1)
    assert len(wave_row_counts) == 2 and sum(wave_row_counts) == len(actual)


def test_half_step_retains_only_its_input_vectors(spark):
    original_solve = HalfStep.solve
    table_refs = []
    live_counts = []

    def spy_solve(step, vectors, **kwargs):
        table_refs.append(weakref.ref(vectors.table))
        live_counts.append(sum(ref() is not None for ref in table_refs))
        return original_solve(step, vectors, **kwargs)

    with patch.object(HalfStep, "solve", spy_solve), patch.object(
        least_squares, "_FEW_VECTORS", 0
    ):
        fit_recommender(create_dataframe(spark, PAIRS, PLAYS_SCHEMA), SETTINGS)
    assert live_counts[2:] == [1, 1]


def test_half_step_skips_broadcast_when_vectors_exceed_one_block(spark):
    als = AlsIteration(create_dataframe(spark, PAIRS, PLAYS_SCHEMA))
    users = als.random_users(SETTINGS)
    expected = as_dict(als.for_artists.solve(users, SETTINGS))
    with session_settings(spark, {BLOCK_VECTORS.setting: users.count - 1}):
        with calls_to(delivery.PartitionedPairs, "solve") as broadcast_calls:
            actual = as_dict(als.for_artists.solve(users, SETTINGS))
    assert not broadcast_calls
    assert actual == {
        artist: pytest.approx(vector, abs=1e-9) for artist, vector in expected.items()
    }
