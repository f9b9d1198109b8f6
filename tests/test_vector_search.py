"""Tests for vector search and label comparisons against a brute-force NumPy reference."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from larkwood.functions.vectors import from_matrix, is_finite_vector
from larkwood.limits import BLOCK_VECTORS
from larkwood.operators.recommender.factors import Factors
from larkwood.operators.vectors import label_ranks, search
from larkwood.operators.vectors.blocks import partition_into_blocks
from larkwood.operators.vectors.label_ranks import count_label_comparisons
from larkwood.operators.vectors.maxima import best_in_tile
from larkwood.operators.vectors.search import search_top_k
from larkwood.session import session_settings
from larkwood.sources.literals import create_dataframe
from tests.comparing import assert_rows_equal, to_sorted_rows
from tests.stopping import calls_to


def vectors(spark, matrix, id_col="id"):
    return create_dataframe(
        spark, enumerate(matrix.tolist()), f"{id_col} bigint, features array<double>"
    )


def make_clustered_vectors(count, seed, spread=0.3, width=12):
    centroids = np.random.default_rng(0).normal(size=(6, width))
    rng = np.random.default_rng(seed)
    return centroids[rng.integers(6, size=count)] + rng.normal(
        0, spread, (count, width)
    )


def make_edge_case_vectors(count, seed):
    """Return clustered vectors where a third are identical and two are zero vectors."""
    matrix = make_clustered_vectors(count, seed)
    matrix[::3] = matrix[0]
    matrix[[1, 5]] = 0
    return matrix


def all_scores(queries, items):
    return (queries[:, None] * items[None]).cumsum(axis=2)[:, :, -1]


def brute_force_top_k(queries, items, count, excluded=frozenset()):
    for query, scores in enumerate(all_scores(queries, items).tolist()):
        candidates = [
            item for item in range(len(items)) if (query, item) not in excluded
        ]
        top_k = sorted(candidates, key=lambda item: (-scores[item], item))[:count]
        yield from (
            (query, rank, item, scores[item])
            for rank, item in enumerate(top_k, start=1)
        )


def count_computed_scores(tile_calls):
    """Count the dot products requested by the recorded `apply_to_tiles` calls."""
    return sum(
        queries_df.selectExpr("explode(blocks) AS block")
        .join(items_df, "block")
        .count()
        for queries_df, items_df, *_ in tile_calls
    )


def test_is_finite_vector_requires_expected_dimension_and_finite_values(spark):
    cases = [[1.0, -2.0], None, [], [1.0], [1.0, None], [1.0, np.nan], [-np.inf, 1.0]]
    df = create_dataframe(spark, enumerate(cases), "id int, features array<double>")
    actual = df.select("id", is_finite_vector("features", 2))
    assert_rows_equal(actual, [(i, i == 0) for i in range(len(cases))])


@settings(deadline=None)
@given(
    seed=st.integers(0, 10**6),
    item_count=st.integers(1, 1200),
    count=st.integers(1, 7),
    scale=st.sampled_from([1e-30, 1.0, 1e30]),
    jitter=st.sampled_from([0.0, 1e-9, 1.0]),
)
def test_tile_prefilter_never_drops_top_k_items(seed, item_count, count, scale, jitter):
    """Cover exact ties, differences below float32 precision, and large differences."""
    rng = np.random.default_rng(seed)
    queries = rng.normal(size=(9, 6)) * rng.integers(2, size=(9, 1))
    items = rng.normal(size=(20, 6))[rng.integers(20, size=item_count)]
    items = (items + jitter * rng.normal(size=items.shape)) * scale
    is_excluded = rng.random((9, item_count)) < rng.choice([0, 0.5, 1], size=(9, 1))
    min_scores = np.where(
        rng.random(9) < 0.5, -np.inf, all_scores(queries, items).max(axis=1)
    )
    query_columns = {
        "features": from_matrix(queries),
        "barred": list(map(np.flatnonzero, is_excluded)),
    }
    item_columns = {"features": from_matrix(items), "block": np.zeros(item_count, int)}
    actual = best_in_tile(
        pa.table(query_columns | {"id": np.arange(9), "floor": min_scores}),
        pa.table(item_columns | {"id": np.arange(item_count)}).take(
            rng.permutation(item_count)
        ),
        count,
    )
    top_k = brute_force_top_k(queries, items, count, set(zip(*is_excluded.nonzero())))
    assert_rows_equal(
        actual,
        [(q, item, 0, score) for q, _, item, score in top_k if score >= min_scores[q]],
    )


def test_exact_search_with_ties_zero_vectors_and_excluded_items(spark, any_limits):
    queries = make_edge_case_vectors(70, seed=1)
    items = make_edge_case_vectors(300, seed=2)
    excluded = {(0, item) for item in range(300)} | {
        (2, item) for item in range(3, 300)
    }
    excluded |= {
        (query, item) for query, _, item, _ in brute_force_top_k(queries[:30], items, 8)
    }
    excluded_df = create_dataframe(
        spark, [*excluded, (3, 999), (999, 3)], "query_id bigint, item_id bigint"
    )
    actual = search_top_k(
        vectors(spark, queries), vectors(spark, items), 5, excluded_df
    )
    assert_rows_equal(actual, brute_force_top_k(queries, items, 5, excluded))


def test_exact_search_when_every_score_is_negative(spark, cramped):
    queries = -np.abs(make_clustered_vectors(20, seed=3))
    items = np.abs(make_clustered_vectors(100, seed=4))
    actual = search_top_k(vectors(spark, queries), vectors(spark, items), 5)
    assert_rows_equal(actual, brute_force_top_k(queries, items, 5))


@pytest.mark.parametrize(("recall", "block_size"), [(1.0, 100), (0.97, 1)])
@pytest.mark.parametrize(("query_count", "item_count"), [(4, 3), (4, 0), (0, 3)])
def test_search_returns_all_items_when_fewer_than_k_exist(
    spark, recall, block_size, query_count, item_count
):
    queries = make_clustered_vectors(query_count, seed=5)
    items = make_clustered_vectors(item_count, seed=6)
    with session_settings(spark, {BLOCK_VECTORS.setting: block_size}):
        actual = search_top_k(
            vectors(spark, queries), vectors(spark, items), 5, recall=recall
        )
    assert_rows_equal(actual, brute_force_top_k(queries, items, 5))


def test_upper_bounds_hold_and_prune_most_blocks_of_clustered_vectors(spark):
    queries = make_clustered_vectors(50, seed=7)
    items = make_clustered_vectors(600, seed=8)
    partitioned_df, block_stats = partition_into_blocks(
        vectors(spark, items), blocks=54
    )
    block_indices = np.searchsorted(
        block_stats.block, partitioned_df.toArrow().sort_by("id")["block"]
    )
    scores = all_scores(queries, items)
    upper_bounds = block_stats.bounds(queries)
    assert block_stats.size.max() <= 12
    assert (scores <= upper_bounds[:, block_indices]).all()
    assert (upper_bounds >= np.sort(scores)[:, [-5]]).mean() < 0.35


@pytest.mark.parametrize("spread", [0.3, 30.0])
def test_approximate_search_maintains_recall_with_or_without_clusters(
    spark, any_limits, spread
):
    queries = make_clustered_vectors(600, 9, spread, width=32)
    items = make_clustered_vectors(500, 10, spread, width=32)
    scores = all_scores(queries, items)
    top_k_df = search_top_k(
        vectors(spark, queries), vectors(spark, items), 5, recall=0.97
    )
    actual = to_sorted_rows(top_k_df)
    assert len({(query, item) for query, _, item, _ in actual}) == len(actual) == 3000
    assert all(score == scores[query, item] for query, _, item, score in actual)
    fifth_best = np.sort(scores)[:, -5]
    assert (
        0.93
        < np.mean([score >= fifth_best[query] for query, _, _, score in actual])
        < 1
    )


def test_approximate_search_skips_most_scores_for_small_clustered_catalogue(spark):
    queries = make_clustered_vectors(2000, 14, width=32)
    items = make_clustered_vectors(1000, 15, width=32)
    with calls_to(search, "apply_to_tiles") as calls:
        actual = to_sorted_rows(
            search_top_k(vectors(spark, queries), vectors(spark, items), 5, recall=0.97)
        )
    fifth_best = np.sort(queries @ items.T)[:, -5] - 1e-9
    assert np.mean([score >= fifth_best[query] for query, _, _, score in actual]) > 0.9
    assert count_computed_scores(calls) < 0.25 * len(queries) * len(items)


def test_similar_artists_ranks_by_cosine_and_excludes_self_matches(spark):
    artists = np.vstack([make_clustered_vectors(40, seed=11), np.zeros((1, 12))])
    factors = Factors(
        vectors(spark, artists[:0], "user_id"), vectors(spark, artists, "artist_id")
    )
    unit_vectors = artists / np.maximum(
        np.linalg.norm(artists, axis=1, keepdims=True), 1e-300
    )
    self_pairs = {(artist, artist) for artist in range(41)}
    expected = brute_force_top_k(unit_vectors, unit_vectors, 5, self_pairs)
    assert_rows_equal(factors.similar_artists(), expected)


def test_label_comparisons_match_brute_force_pairwise_counts(spark, any_limits):
    queries = make_edge_case_vectors(30, seed=12)
    items = make_edge_case_vectors(90, seed=13)
    query_labels = [None, 9, *(i % 3 for i in range(28))]
    item_labels = np.array([None] + [0] * 50 + [1] * 38 + [2])
    labelled_dfs = (
        create_dataframe(
            spark,
            zip(range(len(matrix)), labels, matrix.tolist()),
            "id bigint, label int, features array<double>",
        )
        for labels, matrix in ((query_labels, queries), (item_labels, items))
    )
    expected = []
    for query, scores in enumerate(all_scores(queries, items[1:])):
        is_same_label = item_labels[1:] == query_labels[query]
        if is_same_label.any():
            margins = scores[is_same_label, None] - scores[None, ~is_same_label]
            expected.append(
                (query, margins.size, (margins > 0).sum(), (margins == 0).sum())
            )
    assert_rows_equal(count_label_comparisons(*labelled_dfs), expected)


@pytest.mark.parametrize("block_size", [100, 20, 3])
def test_label_comparisons_score_each_pair_once_at_any_block_size(spark, block_size):
    queries_df, items_df = (
        vectors(spark, make_clustered_vectors(count, seed=count)).selectExpr(
            "*", "id % 3 AS label"
        )
        for count in (10, 60)
    )
    block_size_override = session_settings(spark, {BLOCK_VECTORS.setting: block_size})
    with block_size_override, calls_to(label_ranks, "apply_to_tiles") as calls:
        counts_df = count_label_comparisons(queries_df, items_df)
    assert_rows_equal(
        counts_df.select("id", "comparisons"), [(query, 20 * 40) for query in range(10)]
    )
    assert count_computed_scores(calls) == 10 * 60


def test_exact_search_prunes_low_norm_items(spark):
    rng = np.random.default_rng(0)
    queries = rng.normal(size=(40, 32))
    items = rng.normal(size=(600, 32)) * rng.lognormal(size=(600, 1))
    with session_settings(spark, {BLOCK_VECTORS.setting: 30}):
        with calls_to(search, "apply_to_tiles") as calls:
            actual = search_top_k(vectors(spark, queries), vectors(spark, items), 5)
    assert_rows_equal(actual, brute_force_top_k(queries, items, 5))
    assert count_computed_scores(calls) < 0.5 * len(queries) * len(items)
