"""Dot products for large numbers of id pairs, without shuffling vectors with each pair.

Both vector tables are hash-partitioned into blocks, and each pair maps to the grid *cell* of its
two blocks. A task receives a bounded shard of one cell's pairs along with the two blocks, so only
ids are shuffled per pair.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    transform,
    xxhash64,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from larkwood.functions.vectors import to_matrix
from larkwood.limits import BLOCK_VECTORS
from larkwood.operators.relational.lookup import Lookup

_PAIRS_PER_TILE = 1_000_000
_PAIRS_PER_BATCH = 2048

_TILE_KEYS = ["_cell", "_share"]


class DotProductGrid:
    """Scores id pairs using two vector tables, each with an integer id and `features`."""

    def __init__(self, left: Lookup, right: Lookup):
        self._sides = left, right
        block_size = BLOCK_VECTORS.of(left.table.sparkSession)
        self._blocks = [math.ceil(side.count / block_size) or 1 for side in self._sides]

    @property
    def copies(self) -> int:
        """The number of vectors shuffled, assuming one tile per cell."""
        return sum(
            side.count * blocks for side, blocks in zip(self._sides, self._blocks[::-1])
        )

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add a `score` column, null if either id has no vector. Reads `pairs` twice."""
        keys, (height, width) = [
            side.table.columns[0] for side in self._sides
        ], self._blocks
        grid_row, grid_col = (
            pmod(F.hash(col(key).cast("long")), lit(block_count)).cast("long")
            for key, block_count in zip(keys, self._blocks)
        )
        cell_pairs = pairs.withColumn("_cell", grid_row * width + grid_col)
        shard_count = ceil(count("*") / _PAIRS_PER_TILE).alias("_shares")
        cells = Lookup(cell_pairs.groupBy("_cell").agg(shard_count))
        tile_count = cells.table.agg(F.sum("_shares")).first()[0] or 1

        # Including the partition id in the salt spreads even identical rows and is stable on retry.
        salt = pmod(xxhash64(*keys, spark_partition_id()), "_shares")
        salted_pairs = cells.join(cell_pairs, "_cell").select(
            *pairs.columns, "_cell", salt.alias("_share")
        )
        target_cells = [
            transform(_index_sequence(lit(width)), lambda i: grid_row * width + i),
            transform(_index_sequence(lit(height)), lambda i: i * width + grid_col),
        ]
        left, right = (
            side.table.select(
                lit(key).alias("side"),
                col(key).cast("long").alias("id"),
                "features",
                explode(cell_ids).alias("_cell"),
            )
            for side, key, cell_ids in zip(self._sides, keys, target_cells)
        )
        vectors = cells.join(left.union(right), "_cell").select(
            "side",
            "id",
            "features",
            "_cell",
            explode(_index_sequence(col("_shares"))).alias("_share"),
        )
        salted_pairs, vectors = (
            side.toDF(*side.columns)
            .repartition(tile_count, *_TILE_KEYS)
            .groupBy(*_TILE_KEYS)
            for side in (salted_pairs, vectors)
        )

        def score_tile(tile_pairs: pa.Table, blocks: pa.Table) -> pa.Table:
            return _scored(tile_pairs.drop_columns(_TILE_KEYS), blocks, keys)

        schema = StructType([*pairs.schema, StructField("score", DoubleType())])
        return salted_pairs.cogroup(vectors).applyInArrow(score_tile, schema)


def _index_sequence(length: Column) -> Column:
    return sequence(lit(0).cast("long"), length.cast("long") - 1)


def _scored(pairs: pa.Table, blocks: pa.Table, keys: list[str]) -> pa.Table:
    """Return one tile's pairs with a `score` column appended."""
    indices = pa.table({key: pairs[key].cast(pa.int64()) for key in keys})
    indices, matrices = indices.append_column("row", [np.arange(len(pairs))]), []
    for key, name in zip(keys, ("left", "right")):
        block = blocks.filter(
            (pc.field("side") == key) & pc.field("features").is_valid()
        )
        id_to_index = pa.table({key: block["id"], name: np.arange(len(block))})
        indices = indices.join(id_to_index, key, use_threads=False)
        matrices.append(to_matrix(block["features"]))
    left_idx, right_idx = (
        indices[name].fill_null(-1).to_numpy() for name in ("left", "right")
    )
    is_matched = (left_idx >= 0) & (right_idx >= 0)
    scores = np.zeros(len(indices))
    matched_rows = np.flatnonzero(is_matched)
    for start in range(0, len(matched_rows), _PAIRS_PER_BATCH):
        batch = matched_rows[start : start + _PAIRS_PER_BATCH]
        # Sum in the same order as `dot` so that both produce identical scores.
        products = matrices[0][left_idx[batch]] * matrices[1][right_idx[batch]]
        scores[batch] = products.cumsum(axis=1)[:, -1] + 0.0
    return pairs.take(indices["row"]).append_column(
        "score", pa.array(scores, mask=~is_matched)
    )
