"""Pack tokenised documents into as few fixed-length training sequences as possible.

Document pieces are hash-partitioned into buckets of a few thousand (the `lot` column). Each bucket
follows the corpus's length distribution, so packing buckets independently loses little efficiency.
Each bucket is packed within a single task using bin completion.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, make_valid_utf8, octet_length

from larkwood.functions.numbers import sum_or_zero
from larkwood.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    expand_ranges,
)
from larkwood.llm.batches import Texts
from larkwood.llm.bin_completion import pack_with_bin_completion
from larkwood.llm.tokens import BatchTokenizer

_TOKEN_ID_DTYPE = np.dtype("<u4")

# Larger tokeniser batches have a smaller share of previously unseen words.
_BATCH_BYTES = 2**25

_SEQUENCES_PER_BUCKET = 2**24


@dataclass(frozen=True)
class PackSettings:
    """Settings for sequence packing.

    Each sequence holds `capacity` tokens, and the `end_id` token is appended to every document.

    A bucket holds about `lot_documents` documents or `lot_bytes` of text, whichever is smaller. The
    search for each bucket is limited to `search_steps`, after which the best packing found is used.
    """

    capacity: int = 1024
    end_id: int = 2
    lot_documents: int = 8192
    lot_bytes: int = 2**24
    search_steps: int = 30_000


def pack_documents(
    docs: DataFrame, tokenizer_file: str, settings: PackSettings = PackSettings()
) -> DataFrame:
    """Tokenise documents and pack them into sequences, returning one row per piece.

    The columns are `doc_id`, `piece`, `start`, `length`, `ids`, `sequence_id` and `offset`. `ids`
    holds the token ids as little-endian unsigned 32-bit integers. `tokenizer_file` is a local
    `tokenizers` definition, which is broadcast to the executors.

    Only documents longer than a sequence are split: the first piece holds the remainder, and each
    later piece fills a sequence. A null or empty text produces only the end token. Every row is
    packed, including duplicates and rows without an id. Other input columns are ignored.
    """
    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    num_docs, total_bytes = docs.agg(
        count("*"), sum_or_zero(octet_length("text"))
    ).first()
    num_buckets = math.ceil(
        max(num_docs / settings.lot_documents, total_bytes / settings.lot_bytes, 1)
    )
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = BatchTokenizer(tokenizer_broadcast.value)
        partitioner = _PiecePartitioner(num_buckets)
        for batch in batches:
            doc_ids = batch["doc_id"]
            batch_texts = Texts.of(batch["text"])
            encoded = map(
                tokenizer.encode, batch_texts.chunks(_BATCH_BYTES, len(batch))
            )
            for token_ids, doc_offsets in chain.from_iterable(encoded):
                pieces = _split_into_pieces(doc_ids, token_ids, doc_offsets, settings)
                doc_ids = doc_ids[len(doc_offsets) - 1 :]
                yield pieces.append_column("lot", partitioner.deal(pieces))

    def pack_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by(
            [(name, "ascending") for name in ("doc_id", "start", "ids")]
        )
        sequence_ids, offsets = _assign_sequence_offsets(
            bucket["length"].to_pylist(), settings
        )
        sequence_ids += bucket["lot"][0].as_py() * _SEQUENCES_PER_BUCKET
        packed = bucket.drop_columns("lot").append_column("sequence_id", [sequence_ids])
        return packed.append_column("offset", [offsets])

    piece_schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    pieces = texts.mapInArrow(tokenize_and_split, f"{piece_schema}, lot bigint")
    return pieces.groupBy("lot").applyInArrow(
        pack_bucket, f"{piece_schema}, sequence_id bigint, offset bigint"
    )


def _split_into_pieces(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    doc_offsets: np.ndarray,
    settings: PackSettings,
) -> pa.RecordBatch:
    token_ids = np.insert(token_ids, doc_offsets[1:], settings.end_id).astype(
        _TOKEN_ID_DTYPE, copy=False
    )
    doc_lengths = np.diff(doc_offsets) + 1
    capacity = settings.capacity
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = offsets_to_segment_ids(lengths_to_offsets(piece_counts))
    piece_indices = expand_ranges(np.zeros_like(piece_counts), piece_counts)
    stops = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    starts = np.maximum(stops - capacity, 0)
    token_bytes = Texts(
        token_ids.view(np.uint8),
        lengths_to_offsets(stops - starts) * _TOKEN_ID_DTYPE.itemsize,
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": starts,
            "length": stops - starts,
            "ids": token_bytes.to_arrow().cast(pa.binary()),
        }
    )


class _PiecePartitioner:
    """Assigns one task's pieces to buckets by hashing their document id, start and token ids.

    Duplicates are salted with their occurrence count and the task's partition id to avoid skew.
    The result does not depend on row order, so a retried task produces the same assignments.
    """

    def __init__(self, num_buckets: int):
        self._lots, self._seen = num_buckets, Counter()
        self._task = TaskContext.get().partitionId()

    def deal(self, pieces: pa.RecordBatch) -> pa.Array:
        bucket_ids = []
        piece_keys = zip(pieces["doc_id"].to_pylist(), pieces["start"].to_pylist())
        for key, token_ids in zip(piece_keys, pieces["ids"]):
            piece_hash = xxhash.xxh3_64_intdigest(
                token_ids.as_buffer(), xxhash.xxh3_64_intdigest(repr(key))
            )
            self._seen[piece_hash] += 1
            if self._seen[piece_hash] > 1:
                piece_hash = xxhash.xxh3_64_intdigest(
                    repr((self._task, self._seen[piece_hash])), piece_hash
                )
            bucket_ids.append(piece_hash % self._lots)
        return pa.array(bucket_ids, pa.int64())


def _assign_sequence_offsets(
    lengths: list[int], settings: PackSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Pack one bucket and return each piece's sequence id and offset within that sequence."""
    unassigned_by_length = defaultdict(list)
    for piece_index, length in enumerate(lengths):
        unassigned_by_length[length].append(piece_index)
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    bins = pack_with_bin_completion(lengths, settings.capacity, settings.search_steps)
    for sequence_id, piece_lengths in enumerate(bins):
        offset = 0
        for length in piece_lengths:
            piece_index = unassigned_by_length[length].pop()
            sequence_ids[piece_index], offsets[piece_index] = sequence_id, offset
            offset += length
    return sequence_ids, offsets
