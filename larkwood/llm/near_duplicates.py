"""Detect near-duplicate documents with a multi-index Hamming join on b-bit MinHash signatures.

Each signature is split into chunks of six symbols. If two signatures with `m` chunks differ in
fewer than `2m` symbols, then by the pigeonhole principle some chunk has at most one mismatch
(Norouzi, Punjani and Fleet, 2012). Each chunk therefore produces one blocking key per symbol
position, with that symbol masked, so all such pairs are guaranteed to share a key. Candidate pairs
are then verified against their full shingle sets.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    expr,
    flatten,
    get,
    lit,
    monotonically_increasing_id,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from larkwood.functions.chance import DEFAULT_SEED
from larkwood.functions.vectors import from_matrix
from larkwood.llm import minhash
from larkwood.llm.batches import Texts, map_texts, to_struct_array
from larkwood.llm.corpus import (
    content_digest,
    drop_duplicate_documents,
    doc_order,
    join_lookup,
    alias_columns,
    unnest_documents,
)
from larkwood.llm.linking import Similarity, find_similar_components
from larkwood.llm.minhash import CHUNK_SYMBOLS, SYMBOL_BITS
from larkwood.operators.relational.lookup import Lookup
from larkwood.sources.scratch import materialize

_SKETCH_SCHEMA = "struct<size: bigint, chunks: array<bigint>, parity: array<bigint>>"

_SYMBOL_MASK = 2**SYMBOL_BITS - 1
_SYMBOL_LSB_MASK = sum(1 << SYMBOL_BITS * position for position in range(CHUNK_SYMBOLS))
_LOWER_BITS_MASK = (_SYMBOL_MASK >> 1) * _SYMBOL_LSB_MASK
_TOP_BITS_MASK = _SYMBOL_MASK * _SYMBOL_LSB_MASK - _LOWER_BITS_MASK


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Settings for near-duplicate detection.

    Two documents match if the Jaccard similarity of their `shingle_words`-word shingles is at
    least `percent` percent.

    Signatures are sized so that a pair exactly at the threshold falls outside the guaranteed radius
    with probability at most `risk`. Such a pair almost always shares a key anyway, and is then
    accepted up to a distance of `tolerance`. With the defaults, its false negative rate is about
    one in a million.
    """

    shingle_words: int = 5
    percent: int = 80
    risk: float = 1e-3
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 75 <= self.percent <= 100
            or not 0 < self.risk < 1
        ):
            raise ValueError(
                f"need 1 word or more, 75 to 100 percent and a risk below 1: {self}"
            )

    @cached_property
    def chunks(self) -> int:
        """The number of chunks in a signature."""
        return next(
            m for m in count(1) if self._chance_beyond(2 * m - 1, m) <= self.risk
        )

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which signatures are guaranteed to share a key."""
        return 2 * self.chunks - 1

    @property
    def tolerance(self) -> int:
        """The maximum Hamming distance at which a candidate pair proceeds to verification."""
        distances = count(self.radius)
        return next(
            d for d in distances if self._chance_beyond(d, self.chunks) <= self.risk**2
        )

    def sketch(self, text: Column) -> Column:
        """Return a struct of the text's shingle count, signature chunks and parity bitmap."""
        width = self.shingle_words
        num_chunks = self.chunks
        seed = self.seed

        def compute_sketches(texts: Texts) -> pa.Array:
            hashes, offsets = minhash.compute_shingle_hashes(texts, width)
            return to_struct_array(
                size=np.diff(offsets),
                chunks=from_matrix(
                    minhash.compute_minhash_signatures(
                        hashes, offsets, num_chunks, seed
                    )
                ),
                parity=from_matrix(minhash.compute_parity_bitmaps(hashes, offsets)),
            )

        return map_texts(compute_sketches, text, _SKETCH_SCHEMA)

    def _chance_beyond(self, distance: int, num_chunks: int) -> float:
        num_symbols = num_chunks * CHUNK_SYMBOLS
        mismatch_prob = 1 - self.percent / 100
        return sum(
            math.comb(num_symbols, k)
            * mismatch_prob**k
            * (1 - mismatch_prob) ** (num_symbols - k)
            for k in range(distance + 1, num_symbols + 1)
        )


def chunk_blocking_keys(chunks: Column) -> Column:
    """Return one blocking key per chunk and masked symbol position."""

    def build_chunk_keys(chunk: Column, chunk_index: Column) -> Column:
        masks = (
            lit(_SYMBOL_MASK << SYMBOL_BITS * position)
            for position in range(CHUNK_SYMBOLS)
        )
        return array(
            *(xxhash64(chunk_index, mask, chunk.bitwiseOR(mask)) for mask in masks)
        )

    return flatten(transform(chunks, build_chunk_keys))


def signature_distance(left: Column, right: Column) -> Column:
    """Return the Hamming distance between two signatures, in symbols."""

    def flag_nonzero_symbols(bits: Column) -> Column:
        # The addition carries into a symbol's top bit if any of its lower bits is set.
        return (
            (bits.bitwiseAND(_LOWER_BITS_MASK) + _LOWER_BITS_MASK)
            .bitwiseOR(bits)
            .bitwiseAND(_TOP_BITS_MASK)
        )

    return _count_set_bits(
        zip_with(left, right, lambda a, b: flag_nonzero_symbols(a.bitwiseXOR(b)))
    )


def _count_set_bits(words: Column) -> Column:
    return aggregate(words, lit(0), lambda acc, word: acc + bit_count(word))


@dataclass(frozen=True)
class _ShingleSimilarity(Similarity):
    docs: DataFrame
    resemblance: NearDuplicateSettings

    def keys(self, sketch: Column) -> Column:
        return chunk_blocking_keys(sketch["chunks"])

    def is_close(self, left: Column, right: Column) -> Column:
        percent = self.resemblance.percent

        def is_within_threshold(min_difference: Column) -> Column:
            return (100 + percent) * min_difference <= (100 - percent) * (
                left["size"] + right["size"]
            )

        parity_diff = zip_with(
            left["parity"], right["parity"], lambda a, b: a.bitwiseXOR(b)
        )
        return (
            is_within_threshold(F.abs(left["size"] - right["size"]))
            & is_within_threshold(_count_set_bits(parity_diff))
            & (
                signature_distance(left["chunks"], right["chunks"])
                <= self.resemblance.tolerance
            )
        )

    def counts_under(self, key: Column, left: Column, right: Column) -> Column:
        """Check whether `key` is the pair's first shared blocking key.

        Similar signatures share dozens of keys, so this deduplicates candidate pairs.
        """
        return get(array_intersect(self.keys(left), self.keys(right)), 0).eqNullSafe(
            key
        )

    def contents(self, items: DataFrame) -> DataFrame:
        texts = self.docs.select(
            *alias_columns(
                digest=content_digest(), order=doc_order(), content=col("text")
            )
        )
        representatives = Lookup(
            items.select("digest", doc_order().alias("order"), "node")
        )
        node_texts = representatives.join(texts, ["digest", "order"])
        return node_texts.select("node", col("content").cast("binary")).distinct()

    def is_similar(self, left: Column, right: Column) -> Column:
        width = self.resemblance.shingle_words
        percent = self.resemblance.percent

        def meets_jaccard_threshold(
            left_text: pa.Scalar, right_text: pa.Scalar
        ) -> bool:
            left_shingles, right_shingles = (
                minhash.shingle_set(text.as_py(), width)
                for text in (left_text, right_text)
            )
            overlap = len(left_shingles & right_shingles)
            return 100 * overlap >= percent * (
                len(left_shingles) + len(right_shingles) - overlap
            )

        @arrow_udf("boolean")
        def verify_pairs(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
            return pa.array(
                map(meets_jaccard_threshold, left_texts, right_texts), pa.bool_()
            )

        return verify_pairs.asNondeterministic()(left, right)


def find_near_duplicate_groups(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for each input row.

    `component_id` is the smallest id in the connected component, and the document with that id is
    kept. A text that is null or has no words has no shingles and never matches. Duplicate rows get
    identical results. A row without an id is kept only if no document in its group has one.
    """
    doc_digests = docs.select("doc_id", content_digest().alias("digest"))
    clustered_docs = Lookup(_cluster_distinct_texts(docs, settings)).join(
        doc_digests, "digest"
    )
    component_id = when(col("size") > 0, col("first_id")).otherwise(col("doc_id"))
    is_representative = component_id.eqNullSafe(col("doc_id"))
    return clustered_docs.select(
        "doc_id",
        *alias_columns(
            n_shingles=col("size"), component_id=component_id, kept=is_representative
        ),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Keep one row, with all its columns, per group from `find_near_duplicate_groups`.

    The row with the smallest id is kept; a hash of the text breaks ties between equal or null ids.
    Documents without words are all kept, except that duplicate rows appear only once.
    """
    duplicate_groups = (
        _cluster_distinct_texts(docs, settings)
        .filter("size > 0 AND has_company")
        .drop("size")
    )
    clustered_docs = join_lookup(
        drop_duplicate_documents(docs), duplicate_groups, digest=content_digest()
    )
    is_representative = "doc.doc_id <=> first_id AND digest = first_digest"
    return unnest_documents(
        clustered_docs.filter(f"has_company IS NULL OR {is_representative}")
    )


def _cluster_distinct_texts(
    docs: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return each distinct text's shingle count (`size`) and its group's representative document.

    `has_company` is true if the text has an exact or near duplicate.
    """
    sketch = settings.sketch(col("text"))
    distinct_texts = materialize(
        docs.select("doc_id", *alias_columns(digest=content_digest(), sketch=sketch))
        .groupBy("digest", "sketch")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    components = find_similar_components(
        distinct_texts.filter("sketch.size > 0"), _ShingleSimilarity(docs, settings)
    )
    sort_key = struct(col("doc_id").isNull(), "doc_id", "digest").alias("own")
    members = distinct_texts.select("digest", "sketch.size", "copies", "node", sort_key)
    members = materialize(members.join(components, "node", "left"))
    matched_members = members.filter("component IS NOT NULL")
    representatives = matched_members.groupBy("component").agg(
        F.min("own").alias("first")
    )
    representative = coalesce("first", "own")
    return (
        Lookup(representatives)
        .join(members, "component", "left")
        .select(
            "digest",
            "size",
            representative["doc_id"].alias("first_id"),
            representative["digest"].alias("first_digest"),
            expr("copies > 1 OR component IS NOT NULL").alias("has_company"),
        )
    )
