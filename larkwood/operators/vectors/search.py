"""Maximum inner product search: the top-k item vectors by dot product for each query vector."""

import math
from collections.abc import Callable
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_repeat,
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    desc,
    lit,
    pmod,
    xxhash64,
)

from larkwood.functions.numbers import sum_or_zero
from larkwood.functions.vectors import to_matrix
from larkwood.limits import BLOCK_VECTORS, WAVE_BYTES
from larkwood.operators.relational.lookup import Lookup
from larkwood.operators.relational.ranking import top_per_group
from larkwood.operators.vectors.blocks import (
    BlockBounds,
    partition_into_blocks,
    has_high_norm_variation,
    sample_vectors,
)
from larkwood.operators.vectors.maxima import best_in_tile
from larkwood.operators.vectors.tiles import apply_to_tiles
from larkwood.sources.scratch import finished_step, materialize, ensure_materialized

# Approximate search saves work by pruning blocks, so even a small catalogue gets this many.
_LEAST_APPROXIMATE_BLOCKS = 48

_CALIBRATION_QUERIES = 200
_CHOICES_AT_ONCE = 1_000_000

# Size of a shuffled row, excluding its vector.
_ROW_BYTES = 48

# Maps query vectors and their score thresholds to the blocks that each query should probe.
BlockSelector = Callable[[np.ndarray, np.ndarray], np.ndarray]


def search_top_k(
    queries: DataFrame,
    items: DataFrame,
    count: int,
    barred: DataFrame | None = None,
    recall: float = 1.0,
) -> DataFrame:
    """Find each query's top `count` items, excluding the (`query_id`, `item_id`) pairs in `barred`.

    Returns `query_id`, `rank`, `item_id` and the exact `score` in double precision, with ties
    broken by the smaller item id. Vectors must be finite and have the same dimension.

    Each query probes its most promising block of items first. Its k-th best score there becomes
    its threshold (`floor`), and it then probes only the blocks whose upper bound reaches that
    threshold, which gives exact results. With `recall` below 1, regardless of input size, the
    bounds are lowered as far as possible while a random sample of queries still meets that recall.
    """
    queries = queries.select("id", "features", lit(-math.inf).alias("floor"))
    item_count = items.count()
    block_count = math.ceil(item_count / BLOCK_VECTORS.of(items.sparkSession))
    if recall < 1:
        block_count = max(block_count, min(item_count, _LEAST_APPROXIMATE_BLOCKS))
    if block_count <= 1:
        # Materialize so that Spark cannot constant-fold the join key and plan a nested loop join.
        item_blocks = materialize(items.select(lit(0).alias("block"), "id", "features"))
        search = _BlockSearch(item_blocks, count, barred)
        candidates = search.run(
            queries.withColumn("blocks", array_repeat(lit(0), block_count))
        )
    else:
        by_norm = recall >= 1 and has_high_norm_variation(items)
        item_blocks, block_bounds = partition_into_blocks(items, block_count, by_norm)
        search = _BlockSearch(item_blocks, count, barred)
        query_state, candidates = _first_pass(queries, search, block_bounds)
        caution = (
            1.0
            if recall >= 1
            else _calibrate_pruning_margin(
                recall, query_state, candidates, search, block_bounds
            )
        )
        candidates = candidates.unionByName(
            _second_pass(query_state, search, block_bounds, caution)
        )
    return search.ranked(candidates).select("query_id", "rank", "item_id", "score")


class _BlockSearch:
    """Searches item blocks for each query's top `count` items, skipping excluded pairs."""

    def __init__(self, item_blocks: DataFrame, count: int, barred: DataFrame | None):
        self._blocked = item_blocks
        self.count = count
        self._barred = None
        self._barred_bytes = 0
        if barred is not None:
            barred = ensure_materialized(barred)
            self._barred_bytes = barred.count() * _ROW_BYTES
            # Group exclusions by query and block so that no list can exceed the block size.
            block_lookup = Lookup(
                item_blocks.select(col("id").alias("item_id"), "block")
            )
            grouped = block_lookup.join(barred, "item_id").groupBy(
                col("query_id").alias("id"), "block"
            )
            self._barred = grouped.agg(collect_set("item_id").alias("barred"))

    def run(self, routed: DataFrame) -> DataFrame:
        """Return the top items in each query's `blocks` that score at least its `floor`.

        The number of probes grows with queries times blocks, so queries are processed in
        sequential batches (waves), keeping only each query's top items.
        """
        routed = materialize(routed)
        wave_count = self._waves(routed)
        if wave_count <= 1:
            return self._in_tiles(routed, self._barred)
        query_id = col("id").try_cast(routed.schema["id"].dataType)
        wave_id = pmod(xxhash64(lit("wave"), query_id), lit(wave_count))

        def run_wave(index: int) -> DataFrame:
            barred = (
                None if self._barred is None else self._barred.filter(wave_id == index)
            )
            candidates = self._in_tiles(routed.filter(wave_id == index), barred)
            return finished_step(self.ranked(candidates).drop("rank"))

        return reduce(DataFrame.union, map(run_wave, range(wave_count)))

    def _waves(self, routed: DataFrame) -> int:
        """Compute the number of waves from the estimated shuffle size.

        Each probe shuffles its query, about one item, and the query again if it is joined to an
        exclusion list. Building those lists shuffles all exclusion rows, whatever the probe count.
        """
        element_bytes = 4 if dict(routed.dtypes)["features"] == "array<float>" else 8
        row_bytes = array_size("features").cast("long") * element_bytes + _ROW_BYTES
        probe_bytes = row_bytes * (2 if self._barred is None else 3)
        total_bytes = sum_or_zero(array_size("blocks") * probe_bytes)
        query_count, shuffle_bytes = routed.agg(F.count("*"), total_bytes).first()
        wave_count = math.ceil(
            (shuffle_bytes + self._barred_bytes) / WAVE_BYTES.of(routed.sparkSession)
        )
        return min(wave_count, query_count)

    def _in_tiles(self, routed: DataFrame, barred: DataFrame | None) -> DataFrame:
        query_type, item_type = (
            dict(df.dtypes)["id"] for df in (routed, self._blocked)
        )
        return apply_to_tiles(
            routed,
            self._blocked,
            partial(best_in_tile, count=self.count),
            f"query_id {query_type}, item_id {item_type}, block bigint, score double",
            per_visit=barred,
        )

    def ranked(self, candidates: DataFrame) -> DataFrame:
        """Return each query's top candidates across all its blocks, with their `rank`."""
        return top_per_group(
            candidates, "query_id", [desc("score"), "item_id"], self.count
        )


def _first_pass(
    queries: DataFrame, search: _BlockSearch, block_bounds: BlockBounds
) -> tuple[DataFrame, DataFrame]:
    """Return the queries with their `floor` and probed blocks (`seen`), and their candidates."""
    count = search.count
    routed = finished_step(
        _route_queries(
            queries, block_bounds, lambda query, _: block_bounds.promising(query, count)
        )
    )
    candidates = finished_step(search.run(routed))
    kth_best = search.ranked(candidates).filter(col("rank") == count)
    query_state = routed.join(
        kth_best.selectExpr("query_id AS id", "score"), "id", "left"
    ).select(
        "id",
        "features",
        coalesce("score", "floor").alias("floor"),
        col("blocks").alias("seen"),
    )
    return query_state, candidates


def _second_pass(
    query_state: DataFrame,
    search: _BlockSearch,
    block_bounds: BlockBounds,
    caution: float,
) -> DataFrame:
    routed = _route_queries(
        query_state,
        block_bounds,
        lambda query, threshold: block_bounds.bounds(query, caution) >= threshold,
    )
    remaining = routed.withColumn("blocks", array_except("blocks", "seen")).drop("seen")
    return search.run(finished_step(remaining))


def _calibrate_pruning_margin(
    recall: float,
    query_state: DataFrame,
    candidates: DataFrame,
    search: _BlockSearch,
    block_bounds: BlockBounds,
) -> float:
    """Return the smallest pruning margin (`caution`) that meets `recall` on a sample of queries."""
    sample = materialize(sample_vectors(query_state, _CALIBRATION_QUERIES))
    all_candidates = candidates.unionByName(
        _second_pass(sample, search, block_bounds, caution=1.0)
    )
    ground_truth = search.ranked(
        all_candidates.join(sample.withColumnRenamed("id", "query_id"), "query_id")
    )
    is_seen = array_contains("seen", col("block"))
    features, *columns = (
        ground_truth.select("features", "floor", "block", is_seen).toArrow().columns
    )
    if not len(features):
        return 1.0
    thresholds, blocks, seen = (column.to_numpy() for column in columns)
    bound_idx = np.arange(len(blocks)), np.searchsorted(block_bounds.block, blocks)
    low, high = (
        block_bounds.bounds(to_matrix(features), caution)[bound_idx]
        for caution in (0.0, 1.0)
    )
    margins = np.divide(
        thresholds - low, high - low, out=np.zeros(len(low)), where=~seen & (high > low)
    )
    # Many duplicates of one query may all need exactly this margin, so allow for rounding error.
    return float(
        np.clip(np.quantile(margins, recall, method="higher") + 1e-6, 0.0, 1.0)
    )


def _route_queries(
    queries: DataFrame, block_bounds: BlockBounds, selector: BlockSelector
) -> DataFrame:
    """Add a `blocks` column listing the blocks that each query should probe."""
    batch_size = max(1, _CHOICES_AT_ONCE // len(block_bounds.block))

    @arrow_udf("array<bigint>")
    def select_blocks(features: pa.Array, threshold: pa.Array) -> pa.Array:
        matrix = to_matrix(features)
        thresholds = threshold.to_numpy()[:, None]
        batches = (
            slice(start, start + batch_size)
            for start in range(0, len(matrix), batch_size)
        )
        block_ids = [
            block_bounds.block[row]
            for batch in batches
            for row in selector(matrix[batch], thresholds[batch])
        ]
        return pa.array(block_ids, pa.list_(pa.int64()))

    return queries.withColumn("blocks", select_blocks("features", "floor"))
