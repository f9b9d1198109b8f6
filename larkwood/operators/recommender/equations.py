"""Per-task construction and solution of the normal equations for an ALS half step.

The loss for one id is `x'(gram + outer)x - 2 rhs'x + confidence + ridge x'x`, where `gram` covers
all fixed vectors and the other terms are sums over the id's pairs. Everything is expressed in the
eigenbasis of `gram`, where `gram` is diagonal.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from larkwood.functions.vectors import from_matrix, to_matrix
from larkwood.operators.recommender.settings import AlsSettings

_IDS_PER_BATCH = 256
_PAIRS_PER_BATCH = 65_536


class Block(NamedTuple):
    """Fixed `vectors` and per-pair arrays; `partner` is each pair's row index into `vectors`."""

    vectors: np.ndarray
    partner: np.ndarray
    ids: np.ndarray
    is_split: np.ndarray
    plays: np.ndarray
    copies: np.ndarray


class _Batch(NamedTuple):
    """Ids with the same number of pairs, so one batched matrix product computes their sums."""

    ids: np.ndarray
    is_split: bool
    partners: np.ndarray
    boost: np.ndarray
    copies: np.ndarray

    def terms(self) -> np.ndarray:
        """Return one row per id: flattened `outer`, `rhs`, row count and total `confidence`."""
        confidence = self.copies + self.boost
        outer = (self.partners.mT * self.boost[:, None]) @ self.partners
        rhs = np.vecmat(confidence, self.partners)
        sums = [
            outer.reshape(len(self.ids), -1),
            rhs,
            self.copies.sum(1),
            confidence.sum(1),
        ]
        return np.column_stack(sums)


class NormalEquationSolver:
    """Solves for factor vectors against one set of fixed vectors, using their Gram matrix."""

    def __init__(
        self, gram: np.ndarray, settings: AlsSettings, precision: type = np.float64
    ):
        """All computation uses float64; only the output vectors are cast to `precision`."""
        self._spectrum, self._basis = np.linalg.eigh(gram)
        self._settings = settings
        self._precision = precision

    def solve_block(self, block: Block) -> pa.Table:
        """Return solutions for a block's unsplit ids and partial `terms` for its split ids."""
        solutions, tables = [], []
        for batch in self._batches(block):
            if batch.is_split:
                tables.append(
                    pa.table({"id": batch.ids, "terms": from_matrix(batch.terms())})
                )
            elif batch.partners.shape[1] < self._settings.rank:
                solutions.append((batch.ids, *self._minima_of_few(batch)))
            else:
                solutions.append((batch.ids, *self._minima(batch.terms())))
        if solutions:
            tables.append(self._table(*map(np.concatenate, zip(*solutions))))
        return pa.concat_tables(tables, promote_options="default")

    def solve_summed(self, sums: pa.RecordBatch) -> pa.Table:
        """Return solutions for split ids from the sums of their partial `terms`."""
        return self._table(
            sums["id"].to_numpy(), *self._minima(to_matrix(sums["terms"]))
        )

    def _batches(self, block: Block) -> Iterator[_Batch]:
        vectors, vector_indices, ids, is_split, plays, copies = block
        # Rotate float32 vectors into the eigenbasis batch by batch to avoid a full float64 copy.
        is_rotated = vectors.dtype == np.float64
        vectors = vectors @ self._basis if is_rotated else vectors
        id_order = np.argsort(ids, kind="stable")
        _, starts, sizes = np.unique(
            ids[id_order], return_index=True, return_counts=True
        )
        signed_sizes = np.where(is_split[id_order[starts]], -sizes, sizes)
        for signed_size in np.unique(signed_sizes):
            group_starts = starts[signed_sizes == signed_size]
            batch_size = np.clip(
                _PAIRS_PER_BATCH // abs(signed_size), 1, _IDS_PER_BATCH
            )
            for batch_starts in np.split(
                group_starts, range(batch_size, len(group_starts), batch_size)
            ):
                pair_indices = id_order[
                    batch_starts[:, None] + np.arange(abs(signed_size))
                ]
                extra_confidence = self._settings.alpha * plays[pair_indices]
                rows = vectors[vector_indices[pair_indices.ravel()]]
                factors = (rows if is_rotated else rows @ self._basis).reshape(
                    *pair_indices.shape, -1
                )
                yield _Batch(
                    ids[pair_indices[:, 0]],
                    signed_size < 0,
                    factors,
                    extra_confidence,
                    copies[pair_indices],
                )

    def _minima(self, terms: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the optimal vectors, their total losses and their ridge coefficients."""
        rank = self._settings.rank
        outer = terms[:, : rank * rank].reshape(-1, rank, rank)
        rhs = terms[:, rank * rank : -2]
        ridge = self._settings.regularisation * terms[:, -2]
        lhs = outer.copy()
        lhs[:, *np.diag_indices(rank)] += self._spectrum + ridge[:, None]
        solutions = np.linalg.solve(lhs, rhs[..., None])[..., 0]
        return solutions, terms[:, -1] - np.vecdot(rhs, solutions), ridge

    def _minima_of_few(self, batch: _Batch) -> tuple[np.ndarray, ...]:
        """Like `_minima`, but with one unknown per pair, not per dimension (Woodbury identity)."""
        ridge = self._settings.regularisation * batch.copies.sum(1)
        scaled_vectors = batch.partners / (self._spectrum + ridge[:, None])[:, None]
        confidence = batch.copies + batch.boost
        kernel = batch.partners @ scaled_vectors.mT
        lhs = np.eye(kernel.shape[1]) + batch.boost[..., None] * kernel
        weights = np.linalg.solve(lhs / confidence[..., None], np.ones(kernel.shape[1]))
        loss = np.vecdot(confidence, 1 - np.matvec(kernel, weights))
        return np.vecmat(weights, scaled_vectors), loss, ridge

    def _table(
        self,
        ids: np.ndarray,
        solutions: np.ndarray,
        loss: np.ndarray,
        ridge: np.ndarray,
    ) -> pa.Table:
        penalty = ridge * np.vecdot(solutions, solutions)
        features = from_matrix(
            (solutions @ self._basis.T).astype(self._precision, copy=False)
        )
        columns = {
            "id": ids,
            "features": features,
            "misfit": loss - penalty,
            "penalty": penalty,
        }
        return pa.table(columns)
