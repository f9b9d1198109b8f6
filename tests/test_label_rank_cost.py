"""Test that exact per-label AUC limits scores written to disk and is independent of batching."""

import numpy as np

from larkwood.limits import BLOCK_VECTORS, WAVE_BYTES
from larkwood.operators.vectors import label_ranks
from larkwood.session import session_settings
from larkwood.sources.literals import create_dataframe
from tests.comparing import assert_rows_equal
from tests.stopping import calls_to


def test_scores_are_aggregated_locally_or_shuffled_in_batches(spark):
    matrix = np.random.default_rng(0).integers(-2, 3, (40, 2)) * 1.0
    labels = np.arange(40) % 3
    rows = zip(range(40), labels.tolist(), matrix.tolist())
    vectors_df = create_dataframe(
        spark, rows, "id bigint, label int, features array<double>"
    )
    expected = []
    for query_id, scores in enumerate(matrix @ matrix.T):
        is_same_label = labels == labels[query_id]
        margins = scores[is_same_label, None] - scores[None, ~is_same_label]
        expected.append(
            (query_id, margins.size, (margins > 0).sum(), (margins == 0).sum())
        )

    with session_settings(spark, {BLOCK_VECTORS.setting: 20}):
        counts_df = label_ranks.count_label_comparisons(vectors_df, vectors_df)
    assert_rows_equal(counts_df, expected)
    assert "scores#" not in counts_df._jdf.queryExecution().executedPlan().toString()

    batch_settings = session_settings(
        spark, {BLOCK_VECTORS.setting: 5, WAVE_BYTES.setting: 20_000}
    )
    with batch_settings, calls_to(label_ranks, "apply_to_tiles") as batch_calls:
        assert_rows_equal(
            label_ranks.count_label_comparisons(vectors_df, vectors_df), expected
        )
    assert len(batch_calls) == 2
