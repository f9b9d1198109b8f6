"""Strategies for co-locating each block of pairs with the fixed vectors it needs in an ALS half step.

Pairs are rows of `block`, `given` (the fixed vector's id), `id`, `is_split`, `play_count` and
`copies`, partitioned once and reused across half steps. `PartitionedPairs` broadcasts small vector
tables; `PackedPairBlocks` shuffles large ones in packed form.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_list, lit, pmod, struct
from pyspark.sql.pandas.types import from_arrow_schema

from larkwood.functions.numbers import sum_or_zero
from larkwood.functions.vectors import to_matrix
from larkwood.limits import WAVE_BYTES
from larkwood.operators.recommender.equations import Block
from larkwood.sources.scratch import finished_step, materialize

Batches = Iterator[pa.RecordBatch]
Solver = Callable[[Block], Batches]

_ENTRY = ["id", "is_split", "play_count", "copies"]

# A shard's vectors are sorted in memory together, so shards are smaller than blocks.
_SHARDS_PER_BLOCK = 4

# Training also keeps pairs, blocks and vectors on disk, so waves get this fraction of `WAVE_BYTES`.
_WAVE_SHARE = 0.5

# Cap the number of waves, since each one rescans all the fixed vectors.
_MOST_WAVES = 8

# Each row covers the `size` vectors that a block needs from one shard, indexed from `first`. An extra
# row with the sentinel shard `_PAIRS` holds the block's serialised pairs and total vector count.
_NUMBERS = [(name, pa.int64()) for name in ("block", "shard", "first", "size")]
_PARCEL_SCHEMA = pa.schema([*_NUMBERS, ("content", pa.binary())])
_PARCEL = from_arrow_schema(_PARCEL_SCHEMA)
_PAIRS = -1

# Sentinel block id for rows that hold a shard's packed ids and vectors, using the same schema.
_STOCK = -1
_BATCHES_PER_STOCK = 8


class PartitionedPairs:
    """Pairs materialised with one block per partition, a layout that broadcast joins preserve."""

    def __init__(self, pairs: DataFrame, blocks: int):
        entries = collect_list(struct(*_ENTRY)).alias("entries")
        grouped_pairs = pairs.groupBy("block", "given").agg(entries)
        self._links = materialize(grouped_pairs.repartitionById(blocks, "block"))

    def solve(
        self, vectors: DataFrame, rank: int, solver: Solver, schema: str
    ) -> DataFrame:
        """Apply `solver` to each block. `vectors` must have `given` and `features` columns."""

        def solve_block(batches: Batches) -> Batches:
            if non_empty_batches := [batch for batch in batches if batch.num_rows]:
                table = pa.Table.from_batches(non_empty_batches)
                entries = table["entries"].combine_chunks()
                matrix = to_matrix(table["features"])
                fields = [entries.value_parent_indices(), *entries.flatten().flatten()]
                columns = (field.to_numpy(zero_copy_only=False) for field in fields)
                yield from solver(Block(matrix.reshape(len(table), rank), *columns))

        joined = self._links.join(broadcast(vectors), "given")
        return joined.select("entries", "features").mapInArrow(solve_block, schema)


class PackedPairBlocks:
    """Serialised blocks of pairs, with the ids that each block requests from each vector *shard*.

    A shard responds with one matrix per block, so a half step shuffles a vector once for each
    block that needs it, with no per-vector row, key or sort overhead. Each vector is shuffled to
    its shard only once, regardless of how many waves the blocks are processed in.
    """

    def __init__(self, pairs: DataFrame, blocks: int):
        self._blocks = blocks
        self._shards = blocks * _SHARDS_PER_BLOCK
        by_block = pairs.repartitionById(blocks, "block").withColumn(
            "shard", _shard_id(self._shards)
        )
        self._rows = finished_step(by_block.mapInArrow(_pack_block, _PARCEL))
        packed_pairs = self._rows.where(col("shard") == _PAIRS)
        self._copies = packed_pairs.agg(sum_or_zero("size")).first()[0]

    def solve(
        self, vectors: DataFrame, rank: int, solver: Solver, schema: str
    ) -> DataFrame:
        """Like `PartitionedPairs.solve`, but materialised. Shuffled vectors keep their precision."""
        is_float32 = dict(vectors.dtypes)["features"] == "array<float>"
        vector_dtype = np.dtype((np.float32 if is_float32 else np.float64, (rank,)))
        budget_bytes = _WAVE_SHARE * WAVE_BYTES.of(vectors.sparkSession)
        num_waves = math.ceil(self._copies * vector_dtype.itemsize / budget_bytes)
        blocks_per_wave = math.ceil(self._blocks / min(max(num_waves, 1), _MOST_WAVES))
        is_request = col("shard") != _PAIRS

        def repartition(df: DataFrame, column: str, num_partitions: int) -> DataFrame:
            return df.repartitionById(num_partitions, col(column).cast("int"))

        sharded = vectors.withColumn("shard", _shard_id(self._shards))
        packed_vectors = sharded.mapInArrow(
            partial(_pack_vector_shards, kind=vector_dtype), _PARCEL
        )
        shards = repartition(
            packed_vectors.union(self._rows.where(is_request)), "shard", self._blocks
        )
        shards = materialize(shards) if blocks_per_wave < self._blocks else shards

        def solve_block(batches: Batches) -> Batches:
            block = _unpack_block(batches, vector_dtype)
            if block and len(block.ids):
                yield from solver(block)

        def solve_wave(first_block: int) -> DataFrame:
            in_wave = col("block").between(
                first_block, first_block + blocks_per_wave - 1
            )
            shard_rows = shards.where(in_wave | (col("block") == _STOCK))
            responses = shard_rows.mapInArrow(
                partial(_lookup_requested_vectors, kind=vector_dtype), _PARCEL
            )
            by_block = repartition(
                responses.union(self._rows.where(in_wave & ~is_request)),
                "block",
                blocks_per_wave,
            )
            return finished_step(by_block.mapInArrow(solve_block, schema))

        return reduce(
            DataFrame.union, map(solve_wave, range(0, self._blocks, blocks_per_wave))
        )


def _shard_id(shards: int) -> Column:
    return pmod(F.hash("given"), lit(shards))


def _pack_block(batches: Batches) -> Batches:
    """Serialise a block's pairs as a compressed table, plus one request of sorted ids per shard."""
    if not (non_empty_batches := [batch for batch in batches if batch.num_rows]):
        return
    pairs = pa.Table.from_batches(non_empty_batches)
    fixed_ids, first_indices, inverse_indices = np.unique(
        pairs["given"].to_numpy(), True, True
    )
    shard_ids = pairs["shard"].to_numpy()[first_indices]
    shard_order = np.argsort(shard_ids, kind="stable")
    vector_indices = pa.array(np.argsort(shard_order)[inverse_indices], pa.int32())
    entries = pairs.select(_ENTRY).add_column(0, "partner", vector_indices)
    entries = entries.take(
        np.lexsort([vector_indices.to_numpy(), entries["id"].to_numpy()])
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, entries.schema, options=options) as writer:
        writer.write_table(entries)

    rows = [(_PAIRS, 0, len(fixed_ids), sink.getvalue().to_pybytes())]
    for shard, offset, size in zip(
        *np.unique(shard_ids[shard_order], True, return_counts=True)
    ):
        rows.append(
            (
                int(shard),
                offset,
                size,
                fixed_ids[shard_order[offset : offset + size]].tobytes(),
            )
        )
    columns = [[pairs["block"][0].as_py()] * len(rows), *map(list, zip(*rows))]
    yield pa.record_batch(columns, schema=_PARCEL_SCHEMA)


def _vector_record_dtype(kind: np.dtype) -> np.dtype:
    return np.dtype([("given", np.int64), ("features", kind)])


def _pack_vector_shards(batches: Batches, kind: np.dtype) -> Batches:
    """Pack `given` and `features` into one binary row per `shard` for each chunk of batches."""
    for chunk in batched(
        (batch for batch in batches if batch.num_rows), _BATCHES_PER_STOCK
    ):
        vectors = pa.Table.from_batches(chunk).sort_by("shard")
        records = np.empty(len(vectors), _vector_record_dtype(kind))
        records["given"], records["features"] = vectors["given"], to_matrix(
            vectors["features"]
        )
        shard_ids, offsets, sizes = np.unique(
            vectors["shard"].to_numpy(), True, return_counts=True
        )
        payloads = [part.tobytes() for part in np.split(records, offsets[1:])]
        columns = [
            [_STOCK] * len(shard_ids),
            shard_ids.tolist(),
            offsets,
            sizes,
            payloads,
        ]
        yield pa.record_batch(columns, schema=_PARCEL_SCHEMA)


def _lookup_requested_vectors(batches: Batches, kind: np.dtype) -> Batches:
    """Replace the ids in each request with their vectors, using NaNs for ids without a vector."""
    shard_buffers = defaultdict(bytearray)
    requests = defaultdict(list)
    for row in (row for batch in batches for row in batch.to_pylist()):
        if row["block"] == _STOCK:
            shard_buffers[row["shard"]] += row["content"]
        else:
            requests[row["shard"]].append(row)
    for shard, shard_requests in requests.items():
        records = np.frombuffer(
            shard_buffers.pop(shard, b""), _vector_record_dtype(kind)
        )
        records = records[np.argsort(records["given"], kind="stable")]
        ids = np.ascontiguousarray(records["given"])
        vectors = np.vstack(
            [records["features"], np.full(kind.shape, np.nan)], dtype=kind.base
        )
        for request in shard_requests:
            requested_ids = np.frombuffer(request["content"], np.int64)
            indices = ids.searchsorted(requested_ids)
            indices[ids.searchsorted(requested_ids, "right") == indices] = len(ids)
            response = request | {"content": vectors[indices].tobytes()}
            yield pa.RecordBatch.from_pylist([response], _PARCEL_SCHEMA)


def _unpack_block(batches: Batches, kind: np.dtype) -> Block | None:
    """Deserialise a partition into a `Block`, dropping pairs whose fixed vector is missing."""
    rows_by_shard = {
        row["shard"]: row for batch in batches for row in batch.to_pylist()
    }
    if not rows_by_shard:
        return None
    packed_pairs = rows_by_shard.pop(_PAIRS)
    vectors = np.empty(packed_pairs["size"], kind)
    while rows_by_shard:
        _, row = rows_by_shard.popitem()
        vectors[row["first"] : row["first"] + row["size"]] = np.frombuffer(
            row["content"], kind
        )
    pairs = pa.ipc.open_stream(packed_pairs["content"]).read_all()
    if (is_missing := np.isnan(vectors[:, 0])).any():
        pairs = pairs.filter(~is_missing[pairs["partner"].to_numpy()])
    return Block(vectors, *(column.to_numpy() for column in pairs.columns))
