"""Approximate nearest neighbour search by cosine similarity, using learned partitions.

A router fitted on a sample assigns each vector to its most probable partition. A query probes its
most probable partitions, whose vectors are ranked exactly. The probe count is calibrated against
brute-force search, so unclustered data takes more work but does not reduce recall.

Partitions are concatenated and split into equal-sized shards (the `shelf` column). A query is sent
once to each shard it needs, and a skewed partition simply spans several shards.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    desc,
    exists,
    explode,
    floor,
    forall,
    get,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from larkwood.functions.chance import DEFAULT_SEED, random_int_below, random_bits
from larkwood.functions.vectors import to_matrix, l2_normalize_rows
from larkwood.limits import BLOCK_VECTORS, compute_task_count
from larkwood.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    offsets_to_segment_ids,
    expand_ranges,
)
from larkwood.llm.corpus import has_duplicate_keys
from larkwood.llm.routing import Router, fit_router
from larkwood.operators.relational.ranking import top_per_group
from larkwood.sources.scratch import materialize

_SAMPLE_ROWS_PER_PARTITION = 24
_MIN_SHARD_ROWS = 1024
_QUERIES_PER_TILE = 4096
_QUERY_BATCH_SIZE = 256

_PROBE_SCHEMA = (
    "shelf bigint, vec_id bigint, embedding array<double>, partitions array<bigint>"
)
_SEARCH_RESULT_SCHEMA = (
    "query_id bigint, ids array<bigint>, partition bigint, score double"
)


@dataclass(frozen=True)
class IndexSettings:
    """Index settings, including the number of `neighbours` per query and the target `recall`.

    From a sample of at most `sample_rows` vectors, up to `trial_queries` are held out to calibrate
    the search, and the rest are used to fit the router.
    """

    neighbours: int = 5
    recall: float = 0.98
    sample_rows: int = 13_000
    trial_queries: int = 512
    seed: int = DEFAULT_SEED


class VectorIndex:
    """An index over the valid rows of a DataFrame with `vec_id` and `embedding` columns.

    A row is excluded if it has no id, or if its vector is null, is all zeros, contains a null or
    non-finite value, or does not have the most common dimension. Rows with the same id are
    deduplicated by keeping the lexicographically smallest vector. Identical vectors are stored
    once, with only the ids that can appear in a result.
    """

    def __init__(self, vectors: DataFrame, settings: IndexSettings = IndexSettings()):
        self._settings = settings
        spark = vectors.sparkSession
        dimension_counts = (
            vectors.filter(_is_indexable())
            .groupBy(size("embedding").alias("length"))
            .count()
        )
        self._length = (
            dimension_counts.agg(max_by("length", struct("count", "length"))).first()[0]
            or 1
        )
        # Fetch one extra neighbour because self-matches are excluded from the results.
        self._depth = settings.neighbours + 1
        capped_vectors = top_per_group(
            self.usable(vectors), "embedding", ["vec_id"], self._depth
        )
        ids = sort_array(collect_list("vec_id")).alias("ids")
        distinct_vectors = materialize(capped_vectors.groupBy("embedding").agg(ids))

        sampling_key = random_bits("index sample", ["ids"], settings.seed)
        sample = (
            distinct_vectors.orderBy(sampling_key).limit(settings.sample_rows).toArrow()
        )
        holdout = sample[: min(settings.trial_queries, len(sample) // 3)]
        self.router = self._fit(sample[len(holdout) :])
        assigned_vectors = materialize(
            distinct_vectors.withColumn("partition", _predict_partition(self.router))
        )
        partition_counts = dict(assigned_vectors.groupBy("partition").count().collect())
        self.sizes = np.array(
            [
                partition_counts.get(partition, 0)
                for partition in range(self.router.partitions)
            ]
        )

        num_vectors = int(self.sizes.sum())
        num_shards = compute_task_count(
            spark, num_vectors, _MIN_SHARD_ROWS, BLOCK_VECTORS.of(spark)
        )
        self._shelf_rows = num_vectors // num_shards + 1
        partition_start, partition_size = (
            get(lit(values), col("partition").cast("int"))
            for values in (lengths_to_offsets(self.sizes), self.sizes)
        )
        position = partition_start + pmod(xxhash64("ids"), partition_size)
        self._shelved = assigned_vectors.withColumn(
            "shelf", floor(position / self._shelf_rows)
        )
        self.probes = self._calibrate(holdout)

    def usable(self, vectors: DataFrame) -> DataFrame:
        """Return `vec_id` and `embedding` for the rows that are valid to index or query."""
        valid_vectors = vectors.filter(
            _is_indexable() & (size("embedding") == self._length)
        )
        valid_vectors = valid_vectors.select(
            col("vec_id").cast("long"), col("embedding").cast("array<double>")
        )
        if has_duplicate_keys(vectors, "vec_id"):
            return valid_vectors.groupBy("vec_id").agg(
                F.min("embedding").alias("embedding")
            )
        return valid_vectors

    def search(self, queries: DataFrame, probes: int | None = None) -> DataFrame:
        """Return each valid query's nearest neighbours: `query_id`, `rank`, `vec_id` and `score`.

        A query never matches its own id. Scores are exact cosine similarities, and ties go to the
        smaller id. The search is exact when `probes` equals the router's partition count.
        """
        results = self._search(self.usable(queries), probes or self.probes)
        candidates = results.select("query_id", explode("ids").alias("vec_id"), "score")
        sort_keys = [desc("score"), "vec_id"]
        count = self._settings.neighbours
        neighbours = top_per_group(
            candidates.filter("vec_id <> query_id"), "query_id", sort_keys, count
        )
        return neighbours.select("query_id", "rank", "vec_id", "score")

    def _fit(self, sample: pa.Table) -> Router:
        num_partitions = len(sample) // _SAMPLE_ROWS_PER_PARTITION
        if num_partitions < 2:
            return Router(np.zeros((self._length, 1)), np.zeros(1))
        return fit_router(
            _to_unit_vectors(sample["embedding"]), num_partitions, self._settings.seed
        )

    def _calibrate(self, holdout: pa.Table) -> int:
        """Return the smallest probe count that reaches the target recall on the holdout queries."""
        num_partitions = self.router.partitions
        if num_partitions == 1 or not len(holdout):
            return num_partitions
        query_ids = np.array([ids[0] for ids in holdout["ids"].to_pylist()])
        queries = pa.table({"vec_id": query_ids, "embedding": holdout["embedding"]})
        exact_results = self._search(
            self._shelved.sparkSession.createDataFrame(queries), num_partitions
        )
        candidates = exact_results.filter("ids[0] <> query_id")
        sort_keys = [desc("score"), "ids"]
        ground_truth = top_per_group(
            candidates, "query_id", sort_keys, self._settings.neighbours
        )
        ground_truth = ground_truth.select("query_id", "partition").toArrow()

        id_order = np.argsort(query_ids)
        query_indices = id_order[
            np.searchsorted(query_ids[id_order], ground_truth["query_id"].to_numpy())
        ]
        router_scores = self.router.odds(_to_unit_vectors(holdout["embedding"]))[
            query_indices
        ]
        required_probes = (
            router_scores
            >= router_scores[
                np.arange(len(query_indices)),
                ground_truth["partition"].to_numpy(),
                None,
            ]
        ).sum(1)
        return int(np.quantile(required_probes, self._settings.recall, method="higher"))

    def _search(self, queries: DataFrame, probes: int) -> DataFrame:
        """Return each query's top distinct vectors from every shard it probes."""
        router = self.router
        partition_sizes = self.sizes
        rows_per_shard = self._shelf_rows
        count = self._depth

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), _QUERY_BATCH_SIZE):
                    query_batch = batch.slice(start, _QUERY_BATCH_SIZE)
                    router_scores = router.odds(
                        _to_unit_vectors(query_batch["embedding"])
                    )
                    yield _build_probe_batch(
                        query_batch,
                        _select_probe_partitions(
                            router_scores, partition_sizes, probes, count
                        ),
                        partition_sizes,
                        rows_per_shard,
                    )

        def rerank_shard(probe_requests: pa.Table, shard: pa.Table) -> pa.Table:
            return _rerank(probe_requests, shard, count)

        queries = materialize(queries)
        num_tiles = math.ceil(queries.count() / _QUERIES_PER_TILE) or 1
        tile = random_int_below(num_tiles, "tile", ["vec_id"]).cast("int")
        probe_requests = queries.mapInArrow(route_queries, _PROBE_SCHEMA).withColumn(
            "tile", tile
        )
        replicated_vectors = self._shelved.withColumn(
            "tile", explode(sequence(lit(0), lit(num_tiles - 1)))
        )
        cogrouped = probe_requests.groupBy("shelf", "tile").cogroup(
            replicated_vectors.groupBy("shelf", "tile")
        )
        return cogrouped.applyInArrow(rerank_shard, _SEARCH_RESULT_SCHEMA)


def _is_indexable() -> Column:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    return (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )


def _to_unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = to_matrix(vectors)
    # Scale first so that squaring extreme values does not overflow or underflow.
    return l2_normalize_rows(matrix / np.abs(matrix).max(axis=1, keepdims=True))


def _predict_partition(router: Router) -> Column:
    @arrow_udf("long")
    def predict(vectors: pa.Array) -> pa.Array:
        return pa.array(router.odds(_to_unit_vectors(vectors)).argmax(axis=1))

    return predict("embedding")


def _select_probe_partitions(
    router_scores: np.ndarray, partition_sizes: np.ndarray, probes: int, count: int
) -> np.ndarray:
    """Return a mask of the non-empty partitions to probe for each query.

    Select the `probes` most probable partitions, plus more if needed to cover `count` vectors.
    """
    order = np.argsort(-router_scores, axis=1, kind="stable")
    preceding_rows = partition_sizes[order].cumsum(axis=1) - partition_sizes[order]
    probe_mask = np.empty(router_scores.shape, bool)
    np.put_along_axis(
        probe_mask,
        order,
        (np.arange(len(partition_sizes)) < probes) | (preceding_rows < count),
        1,
    )
    return probe_mask & (partition_sizes > 0)


def _build_probe_batch(
    queries: pa.RecordBatch,
    probe_mask: np.ndarray,
    partition_sizes: np.ndarray,
    rows_per_shard: int,
) -> pa.RecordBatch:
    """Build one row per query and shard, listing the partitions to search in that shard."""
    query_indices, partition_ids = np.nonzero(probe_mask)
    offsets = lengths_to_offsets(partition_sizes)
    first_shard = offsets[partition_ids] // rows_per_shard
    last_shard = (offsets[partition_ids + 1] - 1) // rows_per_shard
    shard_ids = expand_ranges(first_shard, last_shard + 1 - first_shard)
    probe_indices = offsets_to_segment_ids(
        lengths_to_offsets(last_shard + 1 - first_shard)
    )
    group_starts = np.flatnonzero(
        run_start_mask(query_indices[probe_indices]) | run_start_mask(shard_ids)
    )
    partitions = pa.ListArray.from_arrays(
        np.append(group_starts, len(probe_indices)), partition_ids[probe_indices]
    )
    probe_requests = queries.take(
        query_indices[probe_indices][group_starts]
    ).add_column(0, "shelf", pa.array(shard_ids[group_starts]))
    return probe_requests.append_column("partitions", partitions)


def _rerank(probe_requests: pa.Table, shard: pa.Table, count: int) -> pa.Table:
    """Return each query's `count` nearest vectors among its probed partitions in this shard."""
    scores = np.full((len(probe_requests), count), -np.inf)
    rows = np.zeros((len(probe_requests), count), np.int64)
    if len(probe_requests) and len(shard):
        ids = shard["ids"].combine_chunks()
        shard = shard.take(
            np.argsort(ids.values.to_numpy()[ids.offsets.to_numpy()[:-1]])
        )
        query_vectors = _to_unit_vectors(probe_requests["embedding"])
        shard_vectors = _to_unit_vectors(shard["embedding"])
        vector_partitions = shard["partition"].to_numpy()
        probe_lists = probe_requests["partitions"].combine_chunks()
        query_indices = probe_lists.value_parent_indices().to_numpy()
        probed_partitions = probe_lists.flatten().to_numpy()
        for partition in np.intersect1d(vector_partitions, probed_partitions):
            vector_rows = np.flatnonzero(vector_partitions == partition)
            query_rows = query_indices[probed_partitions == partition]
            for batch in np.array_split(
                query_rows, math.ceil(len(query_rows) / _QUERY_BATCH_SIZE)
            ):
                top_scores, top_indices = _top_k(
                    query_vectors[batch] @ shard_vectors[vector_rows].T, count
                )
                candidate_scores = np.c_[scores[batch], top_scores]
                candidate_rows = np.c_[rows[batch], vector_rows[top_indices]]
                best_indices = np.lexsort((candidate_rows, -candidate_scores))[
                    :, :count
                ]
                scores[batch] = np.take_along_axis(candidate_scores, best_indices, 1)
                rows[batch] = np.take_along_axis(candidate_rows, best_indices, 1)

    has_match = scores > -np.inf
    return pa.table(
        {
            "query_id": probe_requests["vec_id"].take(np.nonzero(has_match)[0]),
            "ids": shard["ids"].take(rows[has_match]).cast(pa.list_(pa.int64())),
            "partition": shard["partition"].take(rows[has_match]),
            "score": scores[has_match].clip(-1, 1),
        }
    )


def _top_k(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's `count` largest scores and their column indices.

    Ties go to the lowest column index. Modifies `scores` in place.
    """
    rows = np.arange(len(scores))
    values = []
    columns = []
    for _ in range(count):
        columns.append(scores.argmax(axis=1))
        values.append(scores[rows, columns[-1]])
        scores[rows, columns[-1]] = -np.inf
    return np.column_stack(values), np.column_stack(columns)
