"""Co-partition query vectors with the blocks of item vectors they probe.

A *tile* is one block of items and a bounded subset of the queries that probe it. Spark shuffles
vectors to tiles, and each tile is one dense matrix product, so individual query-item pairs are
never materialized as rows.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, explode, pmod, sequence, xxhash64

from larkwood.limits import BLOCK_VECTORS, compute_task_count
from larkwood.sources.literals import create_dataframe
from larkwood.sources.scratch import materialize

_MIN_VISITS_PER_TASK = 500

# Scores computed per batch: 32 MB of doubles.
_SCORES_PER_BATCH = 4_000_000


def apply_to_tiles(
    queries: DataFrame,
    items: DataFrame,
    kernel: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    per_visit: DataFrame | None = None,
    most_visits: float = math.inf,
) -> DataFrame:
    """Run `kernel(queries, items)` on every tile.

    Each query lists the `blocks` it probes and each item has a `block`. A hot block is replicated
    across as many tiles as its queries need; a block with no probes is not shuffled at all.
    `per_visit` holds extra columns to join on query `id` and `block`. For kernels with large
    outputs, use `most_visits` to lower the number of queries per tile.
    """
    spark = queries.sparkSession
    probes = materialize(queries).withColumn("block", explode("blocks")).drop("blocks")
    probes_per_block = sorted(probes.groupBy("block").count().collect())
    total_probes = sum(probe_count for _, probe_count in probes_per_block)
    max_per_tile = min(BLOCK_VECTORS.of(spark), most_visits)
    task_count = compute_task_count(
        spark, total_probes, _MIN_VISITS_PER_TASK, max_per_tile
    )

    layout, tile_offset = [], 0
    for block, probe_count in probes_per_block:
        tile_count = math.ceil(probe_count * task_count / total_probes)
        layout.append((block, tile_offset, tile_count))
        tile_offset += tile_count
    # Safe to broadcast: three numbers per block, already held on the driver.
    layout_df = broadcast(
        create_dataframe(spark, layout, "block bigint, first_tile int, tiles int")
    )

    if per_visit is not None:
        probes = probes.join(per_visit, ["id", "block"], "left")
    first_tile = col("first_tile")
    tile_count = col("tiles")
    query_tile = first_tile + pmod(xxhash64("id"), tile_count).cast("int")
    item_tiles = explode(sequence(first_tile, first_tile + tile_count - 1))
    query_groups, item_groups = (
        df.join(layout_df, "block")
        .select(*df.columns, tile)
        .toDF(*df.columns, "tile")
        .repartitionById(task_count, "tile")
        .groupBy("tile")
        for df, tile in ((probes, query_tile), (items, item_tiles))
    )
    return query_groups.cogroup(item_groups).applyInArrow(kernel, schema)


def iter_score_batches(
    queries: np.ndarray, items: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the start row of each batch of queries and its dot products with all items.

    A matrix product may give identical items scores that differ in the last bit. Duplicate items
    therefore reuse the score of their first occurrence, so that they tie exactly.
    """
    as_bytes = np.ascontiguousarray(items + 0.0).view(
        f"V{items.shape[1] * items.itemsize}"
    )
    _, unique_idx, inverse = np.unique(
        as_bytes.ravel(), return_index=True, return_inverse=True
    )
    first_idx = unique_idx[inverse]
    dup_idx = np.flatnonzero(first_idx != np.arange(len(items)))
    batch_size = max(1, _SCORES_PER_BATCH // len(items))
    buffer = np.empty((min(batch_size, len(queries)), len(items)))
    for start in range(0, len(queries), batch_size):
        batch = queries[start : start + batch_size]
        scores = np.matmul(batch, items.T, out=buffer[: len(batch)])
        scores[:, dup_idx] = scores[:, first_idx[dup_idx]]
        yield start, scores
