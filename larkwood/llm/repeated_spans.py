"""Exact substring deduplication using merged Burrows-Wheeler transforms (BWTs).

A byte is removed if it is in a window of `length` bytes that also occurs elsewhere. A suffix array
of the whole corpus would not fit on one machine, so suffixes are first partitioned without losing
any matches. A window's anchor is its minimum n-gram hash, so identical windows have the same anchor
(minimisers; Roberts et al., 2004). Consecutive windows with the same anchor form a segment, whose
digest is the `stretch` column. A segment whose anchor occurs only once cannot contain a repeat.

The remaining segments are hash-partitioned into buckets by anchor, then into shards within each
bucket. Each shard's suffixes are sorted once to build its BWT. A bucket's BWTs are then merged by
refining their interleave, which yields the longest common prefixes (LCPs) of adjacent suffixes and
therefore the repeated windows.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    get,
    inline,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    substring,
    xxhash64,
    zip_with,
)

from larkwood.functions.numbers import sum_or_zero
from larkwood.llm import bwt
from larkwood.llm.arrays import run_start_mask
from larkwood.llm.batches import Texts, map_texts, to_struct_array
from larkwood.llm.corpus import (
    content_digest,
    doc_order,
    alias_columns,
    nest_documents,
    unnest_documents,
)
from larkwood.llm.minimisers import split_by_minimiser
from larkwood.operators.relational.lookup import Lookup
from larkwood.sources.scratch import release_unused, materialize_to_parquet

# N-gram lengths as fractions of the window. An anchor with too many distinct segments for one
# bucket is split again using the next length; at the last, only identical windows share an anchor.
_NGRAM_LENGTH_FRACTIONS = (0.25, 0.7, 0.93, 1.0)

_SHARDS_PER_BUCKET = 4

_SEGMENTS_SCHEMA = "array<struct<anchor: bigint, start: bigint, stop: bigint>>"
_SHARD_SCHEMA = (
    "bucket bigint, transform binary, stretches array<binary>, copied array<boolean>"
)
_REPEATED_RANGE_SCHEMA = "stretch binary, first bigint, last bigint"


def remove_repeated_spans(
    docs: DataFrame, length: int = 200, bucket_bytes: int = 2**19
) -> DataFrame:
    """Add `removed`, the maximal repeated spans (`start`, `stop`), and `kept`, the remaining bytes.

    Texts are processed as UTF-8 bytes, with null treated as empty. Windows never cross documents,
    but may repeat and overlap within one. Every occurrence is removed at byte level, so `kept` may
    contain partial characters. Duplicate rows count as repeats, and ids do not affect the result.
    `bucket_bytes` only controls task size.
    """
    texts = docs.select(
        *alias_columns(digest=content_digest(), order=doc_order(), content=_to_bytes())
    )
    ngram_lengths = sorted(
        {math.ceil(fraction * length) for fraction in _NGRAM_LENGTH_FRACTIONS}
    )
    regions = _find_candidate_regions(texts, length, ngram_lengths[0])
    candidates = reduce(
        type(docs).union,
        _split_skewed_segments(regions, length, ngram_lengths, bucket_bytes),
    )
    release_unused(docs.sparkSession)
    repeated_ranges = Lookup(
        _find_repeated_ranges(candidates, length, bucket_bytes)
    ).join(candidates, "stretch")
    release_unused(docs.sparkSession)
    span = expr("struct(start + first AS start, start + last + 1 AS stop)")
    removed_spans = Lookup(
        _merge_spans(repeated_ranges.select("digest", span.alias("span")), "digest")
    )

    joined_df = removed_spans.join(
        nest_documents(docs, digest=content_digest()), "digest", "left"
    )
    joined_df = joined_df.withColumn("content", _to_bytes("doc.text"))
    spans = coalesce("spans", array())
    return unnest_documents(
        joined_df, removed=spans, kept=_remove_spans(spans, col("content"))
    )


def _to_bytes(text_col: str = "text") -> Column:
    return coalesce(col(text_col).cast("binary"), lit(b""))


def _segment_content(length: int, ngram_length: int) -> Column:
    """Split the `content` column into segments by minimiser."""

    def split_texts(texts: Texts) -> pa.Array:
        anchors, starts, stops, offsets = split_by_minimiser(
            texts, length, ngram_length
        )
        return pa.ListArray.from_arrays(
            offsets, to_struct_array(anchor=anchors, start=starts, stop=stops)
        )

    return map_texts(split_texts, col("content"), _SEGMENTS_SCHEMA)


def _explode_spans(df: DataFrame, spans: Column, *fields: str) -> DataFrame:
    """Return one row per span of `content`, including the given extra span `fields`.

    In both the input and the output, `start` is the offset of `content` in the original text.
    """
    span = col("span")
    return df.withColumn("span", explode(spans)).select(
        "digest",
        "copied",
        (col("start") + span["start"]).alias("start"),
        _slice_bytes(col("content"), span["start"], span["stop"]).alias("content"),
        *(span[field].alias(field) for field in fields),
    )


def _slice_bytes(content: Column, start: Column, stop: Column) -> Column:
    return substring(content, (start + 1).cast("int"), (stop - start).cast("int"))


def _find_candidate_regions(
    texts: DataFrame, length: int, ngram_length: int
) -> DataFrame:
    """Find the regions of distinct texts whose anchors repeat. Only hashes are shuffled."""
    segmented_df = texts.select(
        "digest", "order", _segment_content(length, ngram_length).alias("stretches")
    )
    segmented_df = materialize_to_parquet(segmented_df, "anchors")
    anchors = segmented_df.select("digest", inline("stretches"))
    shared_anchors = Lookup(
        anchors.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    spans = shared_anchors.join(anchors, "anchor").select(
        "digest", struct("start", "stop").alias("span")
    )
    first_docs = segmented_df.groupBy("digest").agg(
        *alias_columns(order=F.min("order"), copied=count("*") > 1)
    )
    candidate_spans = Lookup(_merge_spans(spans, "digest").join(first_docs, "digest"))
    candidate_texts = candidate_spans.join(texts, ["digest", "order"]).withColumn(
        "start", lit(0)
    )
    return _explode_spans(candidate_texts, col("spans"))


def _split_skewed_segments(
    regions: DataFrame, length: int, ngram_lengths: list[int], bucket_bytes: int
) -> Iterator[DataFrame]:
    """Yield segment DataFrames, splitting anchors whose distinct segments exceed `bucket_bytes`."""
    for ngram_length in ngram_lengths:
        metadata_cols = {
            "stretch": content_digest("content"),
            "size": octet_length("content"),
        }
        segments = _explode_spans(
            regions, _segment_content(length, ngram_length), "anchor"
        ).withColumns(metadata_cols)
        segments = materialize_to_parquet(segments, "stretches")
        anchor_stats = (
            segments.groupBy("anchor", "stretch", "size")
            .agg(_has_multiple_occurrences().alias("copied"))
            .groupBy("anchor")
            .agg(
                _has_multiple_occurrences().alias("is_shared"),
                F.sum("size").alias("size"),
            )
        )
        is_skewed = (col("size") > bucket_bytes) & lit(ngram_length < length)
        excluded_anchors = anchor_stats.filter(is_skewed | ~col("is_shared"))
        excluded_anchors = Lookup(
            excluded_anchors.select("anchor", col("is_shared").alias("is_crowded"))
        )
        yield excluded_anchors.join(segments, "anchor", "anti")
        if excluded_anchors.table.filter("is_crowded").isEmpty():
            return
        regions = excluded_anchors.join(segments, "anchor").filter("is_crowded")


def _has_multiple_occurrences() -> Column:
    """Return an aggregate that is true if a group represents more than one occurrence."""
    return (count("*") > 1) | bool_or("copied")


def _find_repeated_ranges(
    candidates: DataFrame, length: int, bucket_bytes: int
) -> DataFrame:
    """Find the `first` and `last` byte of each run of repeated windows, per distinct segment."""
    total_bytes = candidates.agg(sum_or_zero("size")).first()[0]
    distinct_df = candidates.groupBy("anchor", "stretch", "content").agg(
        _has_multiple_occurrences().alias("copied")
    )
    bucketed_df = distinct_df.select(
        pmod(xxhash64("anchor"), lit(total_bytes // bucket_bytes + 1)).alias("bucket"),
        pmod(xxhash64("stretch"), lit(_SHARDS_PER_BUCKET)).alias("shard"),
        "stretch",
        "content",
        "copied",
    )

    def find_repeats(shards: pa.Table) -> pa.Table:
        return _find_bucket_repeats(shards, length)

    transforms = bucketed_df.groupBy("bucket", "shard").applyInArrow(
        _transform, _SHARD_SCHEMA
    )
    return transforms.groupBy("bucket").applyInArrow(
        find_repeats, _REPEATED_RANGE_SCHEMA
    )


def _transform(shard: pa.Table) -> pa.Table:
    """Build a shard's BWT as a single row. The BWT of similar segments compresses very well."""
    symbols = bwt.transform(Texts.of(shard["content"]))

    def to_list_array(column: str) -> pa.Array:
        return pa.ListArray.from_arrays([0, len(shard)], shard[column].combine_chunks())

    return pa.table(
        {
            "bucket": shard["bucket"][:1],
            "transform": [zstandard.compress(symbols.tobytes(), 1)],
            "stretches": to_list_array("stretch"),
            "copied": to_list_array("copied"),
        }
    )


def _find_bucket_repeats(bucket: pa.Table, length: int) -> pa.Table:
    """Merge a bucket's BWTs and find repeats from adjacent suffixes with an LCP of `length`."""
    transforms = map(zstandard.decompress, bucket["transform"].to_pylist())
    shards = bwt.ShardedBWT(
        [np.frombuffer(symbols, np.uint16) for symbols in transforms]
    )
    merged = shards.merge(length)
    segment_ids, offsets, suffix_lengths = shards.locate()

    is_duplicated = (
        bucket["copied"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    )
    is_repeated = is_duplicated[segment_ids] & (suffix_lengths >= length)
    matches = np.flatnonzero(merged.common == length)
    is_repeated[merged.interleave[matches]] = is_repeated[
        merged.interleave[matches - 1]
    ] = True

    stride = offsets.max() + 1
    windows = np.sort(segment_ids[is_repeated] * stride + offsets[is_repeated])
    is_run_start = run_start_mask(windows - np.arange(len(windows)))
    (run_segments, first), last = (
        np.divmod(windows[is_run_start], stride),
        windows[np.roll(is_run_start, -1)] % stride,
    )
    digests = bucket["stretches"].combine_chunks().flatten()
    return pa.table(
        {
            "stretch": digests.take(run_segments),
            "first": first,
            "last": last + length - 1,
        }
    )


def _merge_spans(df: DataFrame, key: str) -> DataFrame:
    """Merge overlapping or adjacent spans per key into sorted `spans`. Spans must not be nested."""
    grouped_df = df.groupBy(key).agg(sort_array(collect_set("span")).alias("spans"))

    def is_gap_after(index: Column) -> Column:
        has_gap = get("spans", index)["stop"] < get("spans", index + 1)["start"]
        return coalesce(has_gap, lit(True))

    starts = F.filter("spans", lambda _, index: is_gap_after(index - 1))["start"]
    stops = F.filter("spans", lambda _, index: is_gap_after(index))["stop"]
    merged = arrays_zip(starts.alias("start"), stops.alias("stop"))
    return grouped_df.select(key, merged.alias("spans"))


def _remove_spans(spans: Column, content: Column) -> Column:
    """Return `content` with the given byte spans removed. `spans` must be sorted."""
    starts = array_prepend(spans["stop"], lit(0).cast("long"))
    stops = array_append(spans["start"], octet_length(content).cast("long"))
    gaps = zip_with(
        starts, stops, lambda start, stop: _slice_bytes(content, start, stop)
    )
    return array_join(gaps.cast("array<string>"), "").cast("binary")
