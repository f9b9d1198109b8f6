"""Vectorised batch inference for random forest classifiers stored as flat arrays.

MLlib sends a forest to every task as millions of objects and traverses all trees row by row. Here
the arrays are broadcast once per worker, and trees are evaluated one at a time for cache locality.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, get

from larkwood.functions.vectors import from_matrix, to_matrix
from larkwood.sources import files
from larkwood.sources.scratch import get_scratch_dir


class FlatTree(NamedTuple):
    """A decision tree stored as flat arrays.

    Each split has a `feature`, a `threshold` and two `children`. `shares` holds each leaf's class
    probabilities. Splits are numbered upwards from 0, and leaves downwards from -1.
    """

    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(cls, nodes: pa.Table) -> "FlatTree":
        """Build a tree from its saved nodes, which must be sorted by ascending id."""
        children = np.column_stack([nodes["leftChild"], nodes["rightChild"]])
        is_leaf = children[:, 0] < 0
        node_ids = np.where(is_leaf, -np.cumsum(is_leaf), np.cumsum(~is_leaf) - 1)
        class_counts = to_matrix(nodes["impurityStats"])[is_leaf]
        totals = class_counts.sum(axis=1, keepdims=True)
        return cls(
            nodes["featureIndex"].to_numpy()[~is_leaf],
            nodes["threshold"].to_numpy()[~is_leaf],
            node_ids[children[~is_leaf]].ravel(),
            class_counts / np.where(totals > 0, totals, 1.0),
        )

    def leaves(self, matrix: np.ndarray) -> np.ndarray:
        """Return the leaf index into `shares` for each row of the feature matrix."""
        node_ids = np.full(len(matrix), 0 if len(self.feature) else -1)
        active_rows = np.flatnonzero(node_ids >= 0)
        while len(active_rows):
            nodes = node_ids.take(active_rows)
            values = matrix.take(
                active_rows * matrix.shape[1] + self.feature.take(nodes)
            )
            node_ids[active_rows] = nodes = self.children.take(
                2 * nodes + ~(values <= self.threshold.take(nodes))
            )
            active_rows = active_rows[nodes >= 0]
        return ~node_ids


def broadcast_flat_trees(
    spark: SparkSession, forest: RandomForestClassificationModel
) -> Broadcast[list[FlatTree]]:
    """Flatten and broadcast a forest by saving it and reading back its node data.

    The forest must not contain categorical splits.
    """
    with files.temporary_folder(spark, get_scratch_dir(spark)) as temp_dir:
        forest.save(f"{temp_dir}/forest")
        nodes_df = spark.read.parquet(f"{temp_dir}/forest/data").select(
            "treeID", "nodeData.*"
        )
        threshold = get("split.leftCategoriesOrThreshold", 0).alias("threshold")
        split_cols = ["leftChild", "rightChild", "split.featureIndex", threshold]
        nodes = nodes_df.select("treeID", "id", "impurityStats", *split_cols).toArrow()
    trees = (
        nodes.filter(pc.field("treeID") == tree_id)
        for tree_id in range(forest.getNumTrees)
    )
    return spark.sparkContext.broadcast(
        [FlatTree.of(tree.sort_by("id")) for tree in trees]
    )


def class_votes(trees: Broadcast[list[FlatTree]], features: Column) -> Column:
    """Sum the trees' class probabilities for a feature array, in tree order."""

    @arrow_udf("array<double>")
    def sum_votes(vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors)
        return from_matrix(
            sum(tree.shares.take(tree.leaves(matrix), 0) for tree in trees.value)
        )

    return sum_votes(features)
