"""Learn a partitioning of the unit vector space from a sample (Dong et al., 2020).

The sample's k-nearest-neighbour (k-NN) graph is split into balanced partitions with a small edge
cut. A softmax classifier is then trained to predict which partitions contain a vector's neighbours.
"""

from dataclasses import dataclass

import numpy as np

from larkwood.llm.arrays import run_start_mask

_GRAPH_NEIGHBOURS = 10
_ROW_BATCH_SIZE = 512

_SWEEPS = 12
_MAX_IMBALANCE = 0.1

_TRAINING_STEPS = 40
_LEARNING_RATE = 4.0
_INITIAL_LOGIT_SCALE = 8.0


@dataclass(frozen=True)
class Router:
    """A linear classifier with one `weights` column and one `biases` entry per partition."""

    weights: np.ndarray
    biases: np.ndarray

    @property
    def partitions(self) -> int:
        return len(self.biases)

    def odds(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return logits scoring how likely each partition is to contain each vector's neighbours."""
        return unit_vectors.astype(self.weights.dtype) @ self.weights + self.biases


def fit_router(unit_vectors: np.ndarray, num_partitions: int, seed: int) -> Router:
    """Fit a router to unit vectors. Requires at least `num_partitions` vectors."""
    unit_vectors = unit_vectors.astype(np.float32)
    graph = build_knn_graph(unit_vectors)
    labels = refine_balanced_partitions(
        graph,
        _recursive_bisect(unit_vectors, num_partitions),
        np.random.default_rng(seed),
    )

    soft_labels = np.zeros((len(unit_vectors), num_partitions), np.float32)
    np.add.at(
        soft_labels, (np.arange(len(graph))[:, None], labels[graph]), 1 / graph.shape[1]
    )
    centroids = unit_vectors.T @ soft_labels
    weights = (
        _INITIAL_LOGIT_SCALE
        * centroids
        / np.maximum(np.linalg.norm(centroids, axis=0), 1e-9)
    )
    router = Router(weights, np.zeros(num_partitions, np.float32))
    for _ in range(_TRAINING_STEPS):
        logits = router.odds(unit_vectors)
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        errors = soft_labels - exp_logits / exp_logits.sum(axis=1, keepdims=True)
        errors *= num_partitions / len(unit_vectors)
        weights = router.weights + _LEARNING_RATE * (unit_vectors.T @ errors)
        router = Router(weights, router.biases + errors.sum(axis=0) / _LEARNING_RATE)
    return router


def build_knn_graph(unit_vectors: np.ndarray) -> np.ndarray:
    """Return the row indices of each unit vector's nearest neighbours, including itself."""
    k = min(_GRAPH_NEIGHBOURS + 1, len(unit_vectors))
    batches = np.split(
        unit_vectors, range(_ROW_BATCH_SIZE, len(unit_vectors), _ROW_BATCH_SIZE)
    )
    neighbour_indices = (
        np.argpartition(batch @ unit_vectors.T, -k)[:, -k:].copy() for batch in batches
    )
    return np.concatenate(list(neighbour_indices))


def refine_balanced_partitions(
    graph: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Reassign nodes to their neighbours' most common partition, keeping partition sizes balanced."""
    labels, num_partitions = labels.copy(), labels.max() + 1
    mean_size = len(labels) / num_partitions
    min_size = int(np.ceil(mean_size * (1 - _MAX_IMBALANCE)))
    max_size = int(np.ceil(mean_size * (1 + _MAX_IMBALANCE)))
    for _ in range(_SWEEPS):
        neighbour_labels = labels[graph]
        votes = (neighbour_labels[:, :, None] == neighbour_labels[:, None, :]).sum(
            axis=2
        )
        targets = neighbour_labels[np.arange(len(labels)), votes.argmax(axis=1)]
        gains = (
            votes.max(axis=1) - (neighbour_labels == labels[:, None]).sum(axis=1) + 1
        )
        # Randomly skip half of the nodes in each sweep so that neighbours rarely just swap partitions.
        candidates = np.flatnonzero(
            (targets != labels) & (gains > 0) & (rng.random(len(labels)) < 0.5)
        )
        to_move = candidates[np.argsort(-gains[candidates], kind="stable")]
        sizes = np.bincount(labels, minlength=num_partitions)
        to_move = to_move[
            _cumcount(targets[to_move]) < (max_size - sizes)[targets[to_move]]
        ]
        to_move = to_move[
            _cumcount(labels[to_move]) < (sizes - min_size)[labels[to_move]]
        ]
        labels[to_move] = targets[to_move]
    return labels


def _cumcount(keys: np.ndarray) -> np.ndarray:
    """Return, for each entry, the number of earlier entries with the same key."""
    order = np.argsort(keys, kind="stable")
    positions = np.arange(len(keys))
    counts = np.empty_like(positions)
    counts[order] = positions - np.maximum.accumulate(
        positions * run_start_mask(keys[order])
    )
    return counts


def _recursive_bisect(points: np.ndarray, count: int) -> np.ndarray:
    """Build `count` balanced initial partitions by recursively splitting on the first principal component."""
    labels = np.zeros(len(points), np.int64)
    if count > 1:
        centred = points - points.mean(axis=0)
        order = np.argsort(centred @ np.linalg.svd(centred, full_matrices=False).Vh[0])
        lower, upper = np.split(order, [len(points) * (count // 2) // count])
        labels[lower] = _recursive_bisect(points[lower], count // 2)
        labels[upper] = count // 2 + _recursive_bisect(
            points[upper], count - count // 2
        )
    return labels
