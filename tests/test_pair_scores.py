"""Tests for scoring many user-artist pairs when the factors are too large to broadcast."""

from itertools import product

import numpy as np

from larkwood.limits import BLOCK_VECTORS, BROADCAST_BYTES, WAVE_BYTES
from larkwood.operators.recommender import factors
from larkwood.operators.recommender.factors import Factors
from larkwood.session import session_settings
from larkwood.sources.literals import create_dataframe
from tests.comparing import to_sorted_rows
from tests.stopping import calls_to


def test_blockwise_scoring_matches_join_scores_without_sort_merge_join(spark):
    vectors = [
        *enumerate(np.random.default_rng(0).normal(size=(9, 20)).tolist()),
        (9, None),
    ]
    vectors += [vectors[0], (None, vectors[1][1])]
    factor_dfs = [
        create_dataframe(spark, vectors, f"{key} bigint, features array<float>")
        for key in ("user_id", "artist_id")
    ]
    ids = [None, *range(11)]
    pairs_df = create_dataframe(
        spark, product(ids, ids, "ab"), "user_id int, artist_id bigint, tag string"
    )
    expected = to_sorted_rows(Factors(*factor_dfs).score(pairs_df))
    with session_settings(
        spark, {BROADCAST_BYTES.setting: 500, BLOCK_VECTORS.setting: 4}
    ):
        scored_df = Factors(*factor_dfs).score(pairs_df)
    assert to_sorted_rows(scored_df) == expected
    assert (
        "SortMergeJoin" not in scored_df._jdf.queryExecution().executedPlan().toString()
    )


def test_pairs_are_joined_to_vectors_in_batches(spark):
    vectors = list(enumerate(np.random.default_rng(0).normal(size=(40, 20)).tolist()))
    factor_dfs = [
        create_dataframe(spark, vectors, f"{key} bigint, features array<float>")
        for key in ("user_id", "artist_id")
    ]
    pairs = [*product([None, 99, *range(8)], repeat=2), (1, 1)]
    pairs_df = create_dataframe(spark, pairs, "user_id int, artist_id bigint")
    limits = {
        BROADCAST_BYTES.setting: -1,
        BLOCK_VECTORS.setting: 4,
        WAVE_BYTES.setting: 10_000,
    }
    with session_settings(spark, limits), calls_to(factors, "join_each") as join_calls:
        scored_df = Factors(*factor_dfs).score(pairs_df)
    assert to_sorted_rows(scored_df) == to_sorted_rows(
        Factors(*factor_dfs).score(pairs_df)
    )
    assert max(df.count() for df, _ in join_calls) < len(pairs) / 2
