"""Exact pairwise counts of how often dot products rank items with a query's label above the rest.

Items are hash-partitioned into blocks, and every query scores every block once. A query's scores
are then range-partitioned into *bands*, with boundaries estimated from a sample of items so that a
band holds about as many scores as a block. Comparisons within a band are counted from its sorted
scores, and those across bands from the band totals, so no task needs all of a query's scores.
Queries are processed in sequential batches (waves) to bound disk usage. If the items fit in a
single block, the comparisons are counted in each tile without shuffling scores.
"""

import math
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    col,
    count,
    expr,
    lit,
    pmod,
    xxhash64,
)

from larkwood.functions.vectors import from_matrix, to_matrix
from larkwood.limits import BLOCK_VECTORS, WAVE_BYTES, compute_task_count
from larkwood.operators.vectors.blocks import sample_vectors
from larkwood.operators.vectors.tiles import apply_to_tiles, iter_score_batches
from larkwood.sources.scratch import finished_step, materialize

# Up to this many blocks are treated as a single block, which avoids shuffling all the scores.
_BLOCKS_IN_ONE_PART = 3

# Size of one shuffled score and its two counts.
_SCORE_BYTES = 24

_MOST_BANDS = 4096
_SAMPLE_PER_BAND = 8

_LEAST_SCORES_PER_TASK = 100_000
_MOST_SCORES_PER_TASK = 4_000_000

# A sorted run: ascending distinct scores, each with its number of positive items (`own`, with the
# query's label) and negative items (`others`).
_RUN = "id bigint, band bigint, scores array<double>, own array<bigint>, others array<bigint>"
_BAND = "id bigint, band bigint, own bigint, others bigint, correct bigint, tied bigint"
_COUNTS = "id bigint, comparisons bigint, correct bigint, tied bigint"


def count_label_comparisons(queries: DataFrame, items: DataFrame) -> DataFrame:
    """For each query, compare every positive item (same `label`) with every negative item.

    Returns the query's `id`, its number of `comparisons`, and how many of them are `correct`
    (the positive item scores higher) and `tied`. Queries with no comparisons are omitted, as are
    rows with a null label.
    """
    spark = items.sparkSession
    queries = queries.filter("label IS NOT NULL")
    grouped = items.filter("label IS NOT NULL").groupBy("label", "features")
    unique_items = materialize(
        grouped.agg(count("*").alias("copies"), F.min("id").alias("id"))
    )
    item_count = unique_items.count()
    block_count = math.ceil(item_count / BLOCK_VECTORS.of(spark))
    queries = queries.select(col("id").cast("long"), "label", "features")
    if block_count <= _BLOCKS_IN_ONE_PART:
        # Materialize so that Spark cannot constant-fold the join key and plan a nested loop join.
        single_block = materialize(unique_items.withColumn("block", lit(0)))
        routed = queries.withColumn("blocks", array_repeat(lit(0), min(block_count, 1)))
        return apply_to_tiles(routed, single_block, _count_in_tile, _COUNTS).filter(
            "comparisons > 0"
        )

    # Identical vectors hash to the same block, which gives them exactly equal scores.
    blocked = unique_items.withColumn(
        "block", pmod(xxhash64("features"), lit(block_count))
    )
    boundaries = _band_boundaries(unique_items, min(block_count, _MOST_BANDS))
    routed = queries.withColumns(
        {"limits": boundaries, "blocks": expr(f"sequence(0, {block_count - 1})")}
    )
    query_count = queries.count()
    wave_count = math.ceil(
        query_count * item_count * _SCORE_BYTES / WAVE_BYTES.of(spark)
    )
    wave_count = min(wave_count, query_count) or 1
    wave_id = pmod(xxhash64(lit("wave"), "id"), lit(wave_count))
    wave_results = (
        finished_step(
            _count_by_bands(
                routed.filter(wave_id == i), blocked, item_count, block_count
            )
        )
        for i in range(wave_count)
    )
    return reduce(DataFrame.union, wave_results)


def _count_by_bands(
    routed: DataFrame, blocked: DataFrame, item_count: int, block_count: int
) -> DataFrame:
    """Count comparisons for one wave of queries with a single shuffle of their sorted scores."""
    spark = routed.sparkSession
    queries_per_tile = math.ceil(
        _MOST_SCORES_PER_TASK * block_count / max(item_count, 1)
    )
    runs = apply_to_tiles(
        routed, blocked, _build_sorted_runs, _RUN, most_visits=queries_per_tile
    )

    score_count = routed.count() * item_count
    task_count = compute_task_count(
        spark, score_count, _LEAST_SCORES_PER_TASK, _MOST_SCORES_PER_TASK
    )
    bucketed_runs = runs.withColumn("task", pmod(F.hash("id", "band"), lit(task_count)))
    band_totals = bucketed_runs.groupBy("task").applyInArrow(_count_in_bands, _BAND)
    negatives_below = F.sum("others").over(
        Window.partitionBy("id").orderBy("band")
    ) - col("others")
    query_totals = (
        band_totals.withColumn("lower", negatives_below)
        .groupBy("id")
        .agg(
            (F.sum("own") * F.sum("others")).alias("comparisons"),
            F.sum(col("correct") + col("own") * col("lower")).alias("correct"),
            F.sum("tied").alias("tied"),
        )
    )
    return query_totals.filter("comparisons > 0")


def _band_boundaries(items: DataFrame, band_count: int) -> Column:
    """Estimate each query's band boundaries: the lower bound of every band after the first."""
    sample = to_matrix(
        sample_vectors(items, band_count * _SAMPLE_PER_BAND).toArrow()["features"]
    )
    quantile_idx = np.arange(1, band_count) * len(sample) // band_count

    @arrow_udf("array<double>")
    def compute_boundaries(features: pa.Array) -> pa.Array:
        batches = iter_score_batches(to_matrix(features), sample)
        return from_matrix(
            np.concatenate([np.sort(scores)[:, quantile_idx] for _, scores in batches])
        )

    return compute_boundaries("features")


def _count_in_tile(queries: pa.Table, items: pa.Table) -> pa.Table:
    """Count comparisons per query id over all items, pooling the scores of rows sharing an id."""
    queries = queries.sort_by("id")
    labels = items["label"].to_numpy()
    copies = items["copies"].to_numpy()
    batches = iter_score_batches(
        to_matrix(queries["features"]), to_matrix(items["features"])
    )
    scores = (row for _, batch in batches for row in batch)
    scored_queries = zip(queries["id"].to_pylist(), queries["label"].to_numpy(), scores)
    counts = []
    for query_id, rows in groupby(scored_queries, itemgetter(0)):
        masked = ((row, labels == label) for _, label, row in rows)
        splits = [
            (row[mask], copies[mask], row[~mask], copies[~mask]) for row, mask in masked
        ]
        counts.append(
            (query_id, *_count_wins_and_ties(*map(np.concatenate, zip(*splits))))
        )
    names = ["id", "comparisons", "correct", "tied"]
    return pa.table(
        [pa.array([row[i] for row in counts], pa.int64()) for i in range(4)], names
    )


def _count_wins_and_ties(
    own: np.ndarray, own_copies: np.ndarray, others: np.ndarray, copies: np.ndarray
) -> tuple[int, int, int]:
    """Count comparisons, wins and ties of `own` against `others`, weighted by duplicate counts."""
    order = np.argsort(own)
    own, own_copies = own[order], own_copies[order]
    # A plain sort is far faster than one that also reorders the counts, and duplicates are rare.
    dup_idx = np.flatnonzero(copies > 1)
    dup_idx = dup_idx[np.argsort(others[dup_idx])]
    sorted_others = np.sort(others)
    dup_cumsum = np.append(0, np.cumsum(copies[dup_idx] - 1))
    below, at_or_below = (
        sorted_others.searchsorted(own, side)
        + dup_cumsum[others[dup_idx].searchsorted(own, side)]
        for side in ("left", "right")
    )
    return (
        own_copies.sum() * copies.sum(),
        own_copies @ below,
        own_copies @ (at_or_below - below),
    )


def _build_sorted_runs(queries: pa.Table, items: pa.Table) -> pa.Table:
    """Return one sorted run of the tile's scores per query and non-empty band."""
    # Hash partitioning can leave a block empty.
    scores = np.empty((len(queries), len(items)))
    if scores.size:
        matrices = (to_matrix(table["features"]) for table in (queries, items))
        for start, batch in iter_score_batches(*matrices):
            scores[start : start + len(batch)] = batch
    boundaries = to_matrix(queries["limits"])
    order = (
        np.argsort(np.hstack([boundaries, scores]), axis=1, kind="stable")
        - boundaries.shape[1]
    )
    query_idx, position = np.nonzero(order >= 0)
    item_idx = order[query_idx, position]
    band = np.cumsum(order < 0, axis=1)[query_idx, position]

    sorted_scores = scores[query_idx, item_idx]
    copies = items["copies"].to_numpy()[item_idx]
    is_positive = (
        queries["label"].to_numpy()[query_idx] == items["label"].to_numpy()[item_idx]
    )
    score_starts = _run_starts(query_idx, sorted_scores)
    columns = {
        "scores": sorted_scores[score_starts],
        "own": np.add.reduceat(copies * is_positive, score_starts),
        "others": np.add.reduceat(copies * ~is_positive, score_starts),
    }
    band_starts = _run_starts(query_idx[score_starts], band[score_starts])
    offsets = np.append(band_starts, len(score_starts))
    first_idx = score_starts[band_starts]
    lists = {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in columns.items()
    }
    return pa.table(
        {
            "id": queries["id"].take(query_idx[first_idx]),
            "band": band[first_idx],
            **lists,
        }
    )


def _count_in_bands(runs: pa.Table) -> pa.Table:
    """Merge the sorted runs per query and band, and count the comparisons within each band."""
    lists = [runs[name].combine_chunks() for name in ("scores", "own", "others")]
    keys = [
        runs[name].to_numpy()[lists[0].value_parent_indices()]
        for name in ("id", "band")
    ]
    columns = [*keys, *(column.flatten().to_numpy() for column in lists)]
    order = np.lexsort(columns[2::-1])
    ids, band, scores, own, others = (column[order] for column in columns)

    score_starts = _run_starts(ids, band, scores)
    ids, band = ids[score_starts], band[score_starts]
    own = np.add.reduceat(own, score_starts)
    others = np.add.reduceat(others, score_starts)
    band_starts = _run_starts(ids, band)
    prefix_sum = np.cumsum(others) - others
    below = prefix_sum - np.repeat(
        prefix_sum[band_starts], np.diff(band_starts, append=len(prefix_sum))
    )
    counts = {
        "own": own,
        "others": others,
        "correct": own * below,
        "tied": own * others,
    }
    sums = {
        name: np.add.reduceat(values, band_starts) for name, values in counts.items()
    }
    return pa.table({"id": ids[band_starts], "band": band[band_starts], **sums})


def _run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal keys."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_start)
