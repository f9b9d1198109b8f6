"""Tests that training, scoring and search retain only the scratch files they still need."""

import time
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import pytest
from pyspark.sql.classic.dataframe import DataFrame
from larkwood.limits import BROADCAST_BYTES
from larkwood.operators.recommender import delivery, least_squares
from larkwood.operators.recommender.factors import Factors
from larkwood.operators.recommender.training import fit_recommender, fold_in_users
from larkwood.plans import recommender
from larkwood.session import session_settings
from larkwood.sources.literals import create_dataframe
from larkwood.sources.scratch import finished_step, get_scratch_dir
from tests.stopping import SimulatedCrash, calls_to
from tests.test_recommender_training import PAIRS, PLAYS_SCHEMA, SETTINGS

NO_BROADCAST_SETTINGS = {BROADCAST_BYTES.setting: -1}


def make_tiny_model(spark):
    return Factors(
        create_dataframe(
            spark, [(1, [1.0] * 4)], "user_id bigint, features array<float>"
        ),
        create_dataframe(
            spark, [(7, [1.0] * 4)], "artist_id bigint, features array<float>"
        ),
    )


def list_shuffle_files(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).rglob("shuffle_*.data")
    }


def list_checkpoints(spark):
    return set(Path(urlparse(get_scratch_dir(spark)).path).glob("rdd-*"))


def wait_until(condition):
    deadline = time.monotonic() + 10
    while not condition() and time.monotonic() < deadline:
        time.sleep(0.1)
    return condition()


def test_finished_step_cleans_up_its_shuffle_files(spark):
    shuffles_before = list_shuffle_files(spark)
    df = spark.range(1000).repartition(3)
    materialized_df = finished_step(df)
    assert wait_until(lambda: list_shuffle_files(spark) <= shuffles_before)
    assert materialized_df.count() == 1000


def test_fit_retains_only_user_and_artist_factor_checkpoints(spark):
    shuffles_before = list_shuffle_files(spark)
    checkpoints_before = list_checkpoints(spark)
    with session_settings(spark, NO_BROADCAST_SETTINGS), patch.object(
        least_squares, "_FEW_VECTORS", 0
    ):
        factors = fit_recommender(
            create_dataframe(spark, PAIRS, PLAYS_SCHEMA), SETTINGS
        )
    assert wait_until(
        lambda: list_shuffle_files(spark) <= shuffles_before
        and len(list_checkpoints(spark) - checkpoints_before) == 2
    )
    assert factors.users.table.count() == len({user for user, _, _ in PAIRS})


def test_shuffled_vectors_are_never_widened_to_doubles(spark):
    plays_df = create_dataframe(spark, [(2, 7, 1)], PLAYS_SCHEMA)
    with session_settings(spark, NO_BROADCAST_SETTINGS), calls_to(
        delivery.PackedPairBlocks, "solve"
    ) as solve_calls:
        factors = make_tiny_model(spark)
        fold_in_users(factors, plays_df, SETTINGS)
        step = least_squares.HalfStep(
            least_squares.materialize_pairs(plays_df), "user_id", "artist_id"
        )
        solved_df = step.solve(factors.artists, SETTINGS, "float")
    assert [dict(df.dtypes)["features"] for df in (solve_calls[0][1], solved_df)] == [
        "array<float>"
    ] * 2


@pytest.mark.parametrize(
    "query",
    [
        recommender.als_precision_recall,
        recommender.als_roc_curve,
        recommender.als_user_auc,
        recommender.artist_taste_clusters,
        recommender.recommend_unplayed_artists,
    ],
)
def test_pairs_are_not_checkpointed_before_fit(spark, awkward_tables, query):
    crash_on_fit = calls_to(recommender, "fit_recommender", stop_at=1)
    with crash_on_fit, calls_to(
        DataFrame, "checkpoint"
    ) as checkpoint_calls, pytest.raises(SimulatedCrash):
        query(spark, awkward_tables)
    assert not any("play_count" in df.columns for (df,) in checkpoint_calls)
