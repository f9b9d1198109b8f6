"""Partition vectors into blocks of similar direction so that searches can prune blocks.

Each vector is assigned to the *cell* of its nearest centroid. Each cell is split by angle from its
centroid into ring-shaped *blocks* of bounded size. By the triangle inequality on angles, a block's
angle and norm ranges bound the score of any of its vectors against a query (based on
Abuzaid et al., "To Index or Not to Index", 2019).

When norms vary widely, every block contains a high-norm vector and few can be pruned. It is then
better to partition by norm alone (based on Teflioudi, Gemulla and Mykytiuk, "LEMP", 2015).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc,
    avg,
    col,
    cos,
    desc,
    floor,
    sqrt,
    stddev_pop,
)

from larkwood.functions.chance import random_uniform
from larkwood.functions.vectors import dot, to_matrix, l2_normalize_rows
from larkwood.operators.relational.running import with_position
from larkwood.sources.scratch import materialize

_RINGS_PER_CELL = 3

# Centroids are fitted on a fixed-size sample. They affect pruning efficiency, never the result
# of an exact search.
_MAX_CELLS = 2048
_SAMPLE_PER_CELL = 32
_KMEANS_ITERATIONS = 8

# Threshold on the coefficient of variation (standard deviation / mean) of the sampled norms.
_NORM_VARIATION_THRESHOLD = 0.25
_NORM_SAMPLE_SIZE = 4096

# Allows for floating-point error in arccos at angles near 0, so the score bounds remain valid.
_ANGLE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class BlockBounds:
    """Cell centroids and pruning statistics. Each statistic is an array with one entry per block."""

    centres: np.ndarray
    block: np.ndarray
    cell: np.ndarray
    size: np.ndarray
    inner_angle: np.ndarray
    outer_angle: np.ndarray
    shortest: np.ndarray
    longest: np.ndarray
    mean_reach: np.ndarray

    def promising(self, queries: np.ndarray, count: int) -> np.ndarray:
        """Return a mask of each query's top blocks by expected score, covering `count` vectors."""
        order = np.argsort(-self._expected_scores(queries), axis=1, kind="stable")
        sizes = self.size[order]
        mask = np.empty(order.shape, bool)
        np.put_along_axis(mask, order, sizes.cumsum(axis=1) - sizes < count, axis=1)
        return mask

    def bounds(self, queries: np.ndarray, bound_weight: float = 1.0) -> np.ndarray:
        """Return an upper bound on the score for each query and block.

        A `bound_weight` below 1 interpolates towards the expected score (reached at 0), so the
        result is no longer a guaranteed bound.
        """
        centroid_angles = _angles(l2_normalize_rows(queries) @ self.centres.T)[
            :, self.cell
        ]
        angle_gap = np.maximum(
            centroid_angles - self.outer_angle, self.inner_angle - centroid_angles
        )
        max_cosine = np.cos(np.maximum(angle_gap, 0.0)) + _ANGLE_TOLERANCE
        norm = np.where(max_cosine > 0, self.longest, self.shortest)
        upper_bound = np.linalg.norm(queries, axis=1, keepdims=True) * norm * max_cosine
        return bound_weight * upper_bound + (1 - bound_weight) * self._expected_scores(
            queries
        )

    def _expected_scores(self, queries: np.ndarray) -> np.ndarray:
        return (queries @ self.centres.T)[:, self.cell] * self.mean_reach


def sample_vectors(vectors: DataFrame, sample_size: int) -> DataFrame:
    """Return a reproducible, randomly ordered sample of `sample_size` vectors, or all if fewer."""
    random_value = random_uniform("sample", ["id"])
    # Downsample first so the final merge does not receive `sample_size` rows from every task.
    return (
        vectors.filter(random_value * vectors.count() < 2 * sample_size)
        .orderBy(random_value)
        .limit(sample_size)
    )


def has_high_norm_variation(vectors: DataFrame) -> bool:
    """Return whether the vector norms vary enough to justify partitioning by norm."""
    norm = sqrt(dot("features", "features"))
    exceeds_threshold = stddev_pop(norm) > _NORM_VARIATION_THRESHOLD * avg(norm)
    return bool(
        sample_vectors(vectors, _NORM_SAMPLE_SIZE).agg(exceeds_threshold).first()[0]
    )


def partition_into_blocks(
    vectors: DataFrame, blocks: int, by_norm: bool = False
) -> tuple[DataFrame, BlockBounds]:
    """Return the vectors with their assigned `block`, and the bounds of each block.

    `vectors` must not be empty. Each block holds at most `ceil(vectors.count() / blocks)` vectors;
    the last block in a cell may be smaller. With `by_norm`, all blocks belong to a single cell and
    the first block holds the highest-norm vectors.
    """
    block_size = math.ceil(vectors.count() / blocks)
    if by_norm:
        # A zero centroid has the same angle to every vector, so score bounds depend only on norms.
        centroids, order = np.zeros((1, len(vectors.first()["features"]))), desc(
            "length"
        )
    else:
        num_cells = min(math.ceil(blocks / _RINGS_PER_CELL), _MAX_CELLS)
        centroids, order = _fit_centroids(vectors, num_cells), asc("angle")

    @arrow_udf("cell bigint, angle double, length double")
    def assign_cells(features: pa.Array) -> pa.Array:
        matrix = to_matrix(features)
        cosines = l2_normalize_rows(matrix) @ centroids.T
        arrays = [
            cosines.argmax(1),
            _angles(cosines.max(1)),
            np.linalg.norm(matrix, axis=1),
        ]
        return pa.StructArray.from_arrays(arrays, ["cell", "angle", "length"])

    assigned_df = vectors.withColumn("found", assign_cells("features")).select(
        "id", "features", "found.*"
    )
    ring_index = floor(col("position") / block_size)
    ranked_df = with_position(materialize(assigned_df), [order, "id"], key="cell")
    blocked_df = materialize(
        ranked_df.withColumn("block", ring_index * len(centroids) + col("cell"))
    )
    stats_df = blocked_df.groupBy("block", "cell").agg(
        F.count("*").alias("size"),
        F.min("angle").alias("inner_angle"),
        F.max("angle").alias("outer_angle"),
        F.min("length").alias("shortest"),
        F.max("length").alias("longest"),
        avg(col("length") * cos("angle")).alias("mean_reach"),
    )
    stats = stats_df.toArrow().sort_by("block")
    bounds = BlockBounds(
        centroids, **{name: stats[name].to_numpy() for name in stats.column_names}
    )
    return blocked_df.select("block", "id", "features"), bounds


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1.0, 1.0))


def _fit_centroids(vectors: DataFrame, num_cells: int) -> np.ndarray:
    """Fit unit-norm centroids using spherical k-means on a random sample."""
    sample_table = sample_vectors(vectors, num_cells * _SAMPLE_PER_CELL).toArrow()
    sample = l2_normalize_rows(to_matrix(sample_table["features"]))
    centroids = sample[:num_cells]
    for _ in range(_KMEANS_ITERATIONS):
        cluster_sums = centroids.copy()
        for batch in np.array_split(sample, _SAMPLE_PER_CELL):
            np.add.at(cluster_sums, (batch @ centroids.T).argmax(1), batch)
        centroids = l2_normalize_rows(cluster_sums)
    # Replace zero centroids with a unit vector, since they have no direction to measure angles from.
    centroids[~centroids.any(axis=1), 0] = 1.0
    return centroids
