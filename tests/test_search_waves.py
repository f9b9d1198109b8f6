"""Tests that large top-k searches run in waves to bound the data shuffled at once."""

from larkwood.limits import BLOCK_VECTORS, WAVE_BYTES
from larkwood.operators.recommender.factors import Factors
from larkwood.operators.vectors import search
from larkwood.session import session_settings
from larkwood.sources.literals import create_dataframe
from tests.comparing import assert_rows_equal
from tests.stopping import calls_to
from tests.test_vector_search import (
    brute_force_top_k,
    make_clustered_vectors,
    count_computed_scores,
    vectors,
)


def test_search_batches_queries_and_respects_exclusions(spark):
    queries, items = (
        make_clustered_vectors(count, count, spread=30.0, width=32)
        for count in (90, 120)
    )
    exclusions = {
        (query, item) for query, _, item, _ in brute_force_top_k(queries, items, 2)
    }
    exclusions_df = create_dataframe(spark, exclusions, "query_id int, item_id int")
    limits = session_settings(
        spark, {BLOCK_VECTORS.setting: 20, WAVE_BYTES.setting: 180_000}
    )
    with limits, calls_to(search, "apply_to_tiles") as calls:
        top_k_df = search.search_top_k(
            vectors(spark, queries), vectors(spark, items), 5, exclusions_df
        )
    assert_rows_equal(top_k_df, brute_force_top_k(queries, items, 5, exclusions))
    score_counts = [count_computed_scores([call]) for call in calls]
    assert max(score_counts) < sum(score_counts) / 2


def test_large_exclusion_lists_alone_trigger_multiple_waves(spark):
    queries, items = (
        make_clustered_vectors(count, count, spread=30.0, width=32)
        for count in (20, 120)
    )
    exclusions = {
        (query, item) for query, _, item, _ in brute_force_top_k(queries, items, 100)
    }
    exclusions_df = create_dataframe(spark, exclusions, "query_id int, item_id int")
    limits = session_settings(spark, {WAVE_BYTES.setting: 70_000})
    with limits, calls_to(search, "apply_to_tiles") as calls:
        top_k_df = search.search_top_k(
            vectors(spark, queries), vectors(spark, items), 5, exclusions_df
        )
    assert_rows_equal(top_k_df, brute_force_top_k(queries, items, 5, exclusions))
    assert len(calls) == 2


def test_similar_artists_omits_self_matches_without_exclusion_lists(spark):
    data = [*((artist, [2.0, 0.0]) for artist in range(4)), (4, [0.0, 0.0])]
    factor_dfs = (
        create_dataframe(spark, data, f"{key} bigint, features array<float>")
        for key in ("user_id", "artist_id")
    )
    similar_df = Factors(*factor_dfs).similar_artists(2)
    neighbours = {0: (1, 2), 1: (0, 2), 2: (0, 1), 3: (0, 1), 4: (0, 1)}
    expected = [
        (artist, rank, neighbour, float(artist < 4))
        for artist in neighbours
        for rank, neighbour in enumerate(neighbours[artist], start=1)
    ]
    assert_rows_equal(similar_df, expected)
    assert "barred" not in similar_df._jdf.queryExecution().executedPlan().toString()
