"""Two-stage top-k search within a single tile.

Screening scores all pairs in single precision, in batches that fit in the CPU cache, and keeps only
the maximum of each *strip* (a contiguous chunk of items). The few strips that may contain one of a
query's top-k items, allowing for rounding error, are then rescored exactly.
"""

import numpy as np
import pyarrow as pa

from larkwood.functions.vectors import to_matrix
from larkwood.operators.vectors.tiles import iter_score_batches

_STRIP_SIZE = 128
_SCREENING_BATCH_SIZE = 1024


def best_in_tile(queries: pa.Table, items: pa.Table, count: int) -> pa.Table:
    """Return up to `count` top items per query that score at least `floor`, excluding `barred`."""
    # Sort by id so that ties resolve to the smallest id.
    items = items.sort_by("id")
    query_matrix = to_matrix(queries["features"])
    item_matrix = to_matrix(items["features"])
    thresholds = queries["floor"].to_numpy()
    exclusions = _exclusions_by_strip(queries, items)
    candidate_mask, lower_bounds = _screen_strips(
        query_matrix, item_matrix, thresholds, exclusions, count
    )

    top_k = _TopKBuffer(query_matrix, item_matrix, count)
    for strip, is_candidate in enumerate(candidate_mask):
        query_idx = np.flatnonzero(is_candidate)
        offset = strip * _STRIP_SIZE
        for start, scores in iter_score_batches(
            query_matrix[query_idx], item_matrix[offset : offset + _STRIP_SIZE]
        ):
            rows = query_idx[start : start + len(scores)]
            _mask_excluded_scores(scores, rows, exclusions[strip])
            # For each query, offer the strip's items by descending score until one is rejected.
            while len(rows):
                positions = scores.argmax(axis=1)
                max_idx = np.arange(len(rows)), positions
                is_accepted = top_k.offer(
                    rows, offset + positions, scores[max_idx] > lower_bounds[rows]
                )
                scores[max_idx] = -np.inf
                rows = rows[is_accepted]
                scores = scores[is_accepted]

    is_match = (top_k.scores > -np.inf) & (top_k.scores >= thresholds[:, None])
    matches = items.select(["id", "block"]).take(top_k.items[is_match])
    return pa.table(
        {
            "query_id": queries["id"].take(is_match.nonzero()[0]),
            "item_id": matches["id"],
            "block": matches["block"].cast(pa.int64()),
            "score": top_k.scores[is_match],
        }
    )


class _TopKBuffer:
    """Running top-k `items` and `scores` for each query, in descending score order."""

    def __init__(self, query_matrix: np.ndarray, item_matrix: np.ndarray, count: int):
        self._left = query_matrix
        self._right = item_matrix
        self.scores = np.full((len(query_matrix), count), -np.inf)
        self.items = np.zeros((len(query_matrix), count), np.int64)

    def offer(
        self, rows: np.ndarray, items: np.ndarray, is_eligible: np.ndarray
    ) -> np.ndarray:
        """Insert eligible items that beat their query's k-th score; return the acceptance mask."""
        # Sum in a fixed order so that a score is identical whichever tile computes it.
        scores = (self._left[rows] * self._right[items]).cumsum(axis=1)[:, -1] + 0.0
        is_accepted = is_eligible & (scores > self.scores[rows, -1])
        rows = rows[is_accepted]
        self.scores[rows, -1], self.items[rows, -1] = (
            scores[is_accepted],
            items[is_accepted],
        )
        order = rows[:, None], np.argsort(-self.scores[rows], kind="stable")
        self.scores[rows], self.items[rows] = self.scores[order], self.items[order]
        return is_accepted


def _screen_strips(
    queries: np.ndarray,
    items: np.ndarray,
    thresholds: np.ndarray,
    exclusions: list[np.ndarray],
    count: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's mask of strips to rescore and a strict lower bound on its top scores."""
    # Scale to at most unit norm so that no score overflows and all share one error bound.
    query_norms = np.linalg.norm(queries, axis=1)
    max_item_norm = np.linalg.norm(items, axis=1).max() or 1.0
    query_norms[query_norms == 0] = 1.0
    strips = np.split(
        (items / max_item_norm).astype(np.float32),
        range(_STRIP_SIZE, len(items), _STRIP_SIZE),
    )
    error_bound = (queries.shape[1] + 2) * np.finfo(np.float32).eps

    maxima = np.empty((len(strips), len(queries)), np.float32)
    for start in range(0, len(queries), _SCREENING_BATCH_SIZE):
        batch = slice(start, start + _SCREENING_BATCH_SIZE)
        unit_queries = (queries[batch].T / query_norms[batch]).astype(
            np.float32, order="C"
        )
        rows = start + np.arange(unit_queries.shape[1])
        for strip, vectors in enumerate(strips):
            scores = vectors @ unit_queries
            _mask_excluded_scores(scores.T, rows, exclusions[strip])
            scores.max(axis=0, out=maxima[strip, batch])

    cutoffs = thresholds / query_norms / max_item_norm
    if len(strips) >= count:
        cutoffs = np.maximum(cutoffs, np.partition(maxima, -count, axis=0)[-count])
    cutoffs -= 2 * error_bound
    return maxima > cutoffs, cutoffs * query_norms * max_item_norm


def _exclusions_by_strip(queries: pa.Table, items: pa.Table) -> list[np.ndarray]:
    """Return each strip's exclusions as two rows: sorted query indices and offsets in the strip."""
    rows = columns = np.empty(0, np.int64)
    if "barred" in queries.column_names:
        excluded_ids = queries["barred"].combine_chunks()
        rows = excluded_ids.value_parent_indices().to_numpy()
        columns = np.searchsorted(
            items["id"].to_numpy(), excluded_ids.flatten().to_numpy()
        )
    order = np.argsort(columns // _STRIP_SIZE, kind="stable")
    starts = np.searchsorted(
        columns[order] // _STRIP_SIZE * _STRIP_SIZE,
        range(_STRIP_SIZE, len(items), _STRIP_SIZE),
    )
    return np.split(
        np.stack([rows[order], columns[order] % _STRIP_SIZE]), starts, axis=1
    )


def _mask_excluded_scores(
    scores: np.ndarray, rows: np.ndarray, exclusions: np.ndarray
) -> None:
    """Set a strip's excluded scores to -inf in place. `rows` must be ascending query indices."""
    if exclusions.size:
        query_idx, positions = exclusions[
            :, slice(*exclusions[0].searchsorted([rows[0], rows[-1] + 1]))
        ]
        row_idx = rows.searchsorted(query_idx)
        in_batch = rows[row_idx] == query_idx
        scores[row_idx[in_batch], positions[in_batch]] = -np.inf
