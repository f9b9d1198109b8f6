"""Test BWT merging against sorted suffixes and span removal against brute-force window counts."""

import os
from collections import Counter
from itertools import groupby

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from larkwood.llm import bwt
from larkwood.llm.batches import Texts
from larkwood.llm.minimisers import split_by_minimiser
from larkwood.llm.repeated_spans import remove_repeated_spans
from tests.comparing import assert_rows_equal
from tests.llm.made_up import documents, replace_random_words, edge_case_rows, make_text

STRINGS = st.lists(
    st.lists(st.sampled_from(b"\x00a\xff"), max_size=40).map(bytes), min_size=1
)


def as_texts(strings):
    return Texts.of(pa.array(strings, pa.binary()))


def windows(content, length):
    return [
        content[start : start + length] for start in range(len(content) - length + 1)
    ]


def reference_remove_repeats(texts, length):
    """Yield the start and stop offsets of removed spans and the remaining bytes for each text."""
    contents = [(text or "").encode() for text in texts]
    counts = Counter(
        window for content in contents for window in windows(content, length)
    )
    for content in contents:
        removal_mask = bytearray(len(content))
        for start, window in enumerate(windows(content, length)):
            if counts[window] > 1:
                removal_mask[start : start + length] = b"\x01" * length
        runs = [
            list(run)
            for flag, run in groupby(range(len(removal_mask)), removal_mask.__getitem__)
            if flag
        ]
        remaining = bytes(byte for byte, flag in zip(content, removal_mask) if not flag)
        yield [run[0] for run in runs], [run[-1] + 1 for run in runs], remaining


@settings(deadline=None)
@given(shards=st.lists(STRINGS, min_size=1, max_size=4), depth=st.integers(1, 45))
def test_merge_sorts_suffixes_and_computes_lcp_array(shards, depth):
    sharded_bwt = bwt.ShardedBWT([bwt.transform(as_texts(shard)) for shard in shards])
    strings = sum(shards, [])
    merged = sharded_bwt.merge(depth)
    suffixes = [
        strings[string_index][offset:][:depth]
        for string_index, offset, _ in zip(*sharded_bwt.locate())
    ]
    merged_suffixes = [suffixes[row] for row in merged.interleave]
    assert merged_suffixes == sorted(
        s[i : i + depth] for s in strings for i in range(len(s) + 1)
    )
    lcp_lengths = [
        len(os.path.commonprefix(pair))
        for pair in zip(merged_suffixes, merged_suffixes[1:])
    ]
    assert merged.common.tolist() == [0, *lcp_lengths]


@settings(deadline=None)
@given(strings=STRINGS, length=st.integers(1, 20), share=st.floats(0, 1))
def test_duplicate_windows_share_a_minimiser_across_segments(strings, length, share):
    minimisers, starts, stops, bounds = split_by_minimiser(
        as_texts(strings), length, int(share * length) or 1
    )
    assignments = [
        (window, minimisers[segment])
        for i, string in enumerate(strings)
        for segment in range(bounds[i], bounds[i + 1])
        for window in windows(string[starts[segment] : stops[segment]], length)
    ]
    assert [window for window, _ in assignments] == [
        w for s in strings for w in windows(s, length)
    ]
    assert len(set(assignments)) == len(dict(assignments))
    repeated = {
        minimiser for (_, minimiser), count in Counter(assignments).items() if count > 1
    }
    assert all((minimisers == minimiser).sum() > 1 for minimiser in repeated)


def make_corpus():
    passage = make_text(70, seed=1)
    original = make_text(400, seed=2)
    at_threshold, too_short = (
        make_text(90, seed=size).replace("é", "e")[:size] for size in (200, 199)
    )
    texts = [
        f"{make_text(50, seed)} {passage} {make_text(50, -seed - 500)}"
        for seed in range(10, 70)
    ]
    texts += [original] * 30 + [
        replace_random_words(original, 6, seed) for seed in range(20)
    ]
    texts += [
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{too_short}>",
        f"[{too_short}]",
        too_short,
        too_short,
    ]
    texts += [
        "a" * 200,
        "b" * 201,
        "xy" * 50_000,
        "語" * 67,
        "言" * 68,
        make_text(60, 5) * 2,
    ]
    text_to_split = make_text(100, seed=6)
    return [
        *enumerate(
            [*texts, text_to_split[:150], text_to_split[150:300], text_to_split]
        ),
        *edge_case_rows(),
    ]


@pytest.mark.parametrize(
    ("length", "bucket_bytes"), [(200, 2**19), (200, 3000), (12, 2**16)]
)
def test_removed_spans_match_brute_force(spark, length, bucket_bytes):
    doc_ids, texts = zip(*make_corpus())
    cleaned_df = remove_repeated_spans(
        documents(spark, make_corpus()), length, bucket_bytes
    )
    actual_df = cleaned_df.select(
        "doc_id", "removed.start", "removed.stop", "kept", "spans"
    )
    expected = reference_remove_repeats(texts, length)
    assert_rows_equal(
        actual_df,
        [(doc_id, *result, "extra") for doc_id, result in zip(doc_ids, expected)],
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, make_text(100, seed=1))], make_corpus()[55:70]]
)
def test_small_tables_without_broadcasts(spark, cramped, rows):
    cleaned_df = remove_repeated_spans(documents(spark, rows))
    actual_df = cleaned_df.select("removed.start", "removed.stop", "kept")
    assert_rows_equal(
        actual_df, reference_remove_repeats([text for _, text in rows], 200)
    )
