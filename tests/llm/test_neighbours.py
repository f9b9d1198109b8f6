"""Tests for the learned vector index against brute-force cosine similarity search."""

import math

import numpy as np
import pytest

from larkwood.functions.vectors import l2_normalize_rows
from larkwood.llm.neighbours import IndexSettings, VectorIndex
from larkwood.llm.routing import refine_balanced_partitions, build_knn_graph
from larkwood.sources.literals import create_dataframe
from tests.comparing import assert_rows_equal, to_sorted_rows

SCHEMA = "vec_id bigint, embedding array<double>"


def make_clustered_vectors(count, spread, seed=0):
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(20, 16))
    return centroids[rng.integers(20, size=count)] + rng.normal(0, spread, (count, 16))


def brute_force_neighbours(matrix, query_ids):
    unit_vectors = l2_normalize_rows(matrix)
    for query_id in query_ids:
        similarities = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        neighbours = [
            vec_id
            for vec_id in np.argsort(-similarities, kind="stable")[:6].tolist()
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, similarities[vec_id])
            for rank, vec_id in enumerate(neighbours[:5], 1)
        )


def table(spark, rows):
    return create_dataframe(spark, rows, SCHEMA).selectExpr(
        "*", "0 AS ids", "0 AS partition", "0 rank"
    )


@pytest.mark.parametrize(("spread", "most_probed"), [(0.3, 0.2), (30.0, 0.8)])
def test_recall_is_high_on_clustered_and_unclustered_data(spark, spread, most_probed):
    matrix = make_clustered_vectors(4000, spread)
    vectors_df = table(spark, enumerate(matrix.tolist()))
    index = VectorIndex(vectors_df, IndexSettings(sample_rows=1500))
    actual = to_sorted_rows(index.search(vectors_df.filter("vec_id % 10 = 0")))
    expected = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in brute_force_neighbours(
            matrix, range(0, 4000, 10)
        )
    }
    hits = [
        (score, expected[query_id, vec_id])
        for query_id, _, vec_id, score in actual
        if (query_id, vec_id) in expected
    ]
    assert len(actual) == len(expected) and len(hits) > 0.95 * len(expected)
    assert all(
        math.isclose(score, expected_score, rel_tol=1e-12)
        for score, expected_score in hits
    )
    assert (
        index.sizes.sum() == 4000
        and index.probes < most_probed * index.router.partitions
    )


def test_probing_all_partitions_is_exact_with_duplicate_vectors(spark, any_limits):
    matrix = make_clustered_vectors(450, spread=1.0)
    matrix[::3] = matrix[0]
    vectors_df = table(spark, enumerate(matrix.tolist()))
    index = VectorIndex(vectors_df)
    neighbours_df = index.search(
        vectors_df.filter("vec_id < 60"), probes=index.router.partitions
    )
    assert_rows_equal(neighbours_df, brute_force_neighbours(matrix, range(60)))


def test_search_ignores_invalid_vectors_and_may_return_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [
        (0, [1e300, 0.0]),
        (1, [0.0, 2.0]),
        (1, [0.0, 2.0]),
        (2, [0.0, -1.0]),
        (2, [5.0, 5.0]),
    ]
    vectors_df = table(
        spark, [*rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, start=10)]
    )
    assert_rows_equal(
        VectorIndex(vectors_df).search(vectors_df.filter("vec_id <> 2")),
        [(0, 1, 1, 0.0), (0, 2, 2, 0.0), (1, 1, 0, 0.0), (1, 2, 2, -1.0)],
    )


def test_empty_index_returns_no_results(spark):
    assert VectorIndex(table(spark, [])).search(table(spark, [(1, [1.0])])).isEmpty()


def test_refinement_keeps_partitions_balanced_and_reduces_edge_cut():
    graph = build_knn_graph(l2_normalize_rows(make_clustered_vectors(600, spread=0.3)))
    initial_labels = np.arange(600) % 6
    refined_labels = refine_balanced_partitions(
        graph, initial_labels, np.random.default_rng(0)
    )
    assert (
        90
        <= np.bincount(refined_labels).min()
        <= np.bincount(refined_labels).max()
        <= 111
    )
    cut_before, cut_after = (
        (labels[graph] != labels[:, None]).mean()
        for labels in (initial_labels, refined_labels)
    )
    assert cut_after < cut_before / 2
