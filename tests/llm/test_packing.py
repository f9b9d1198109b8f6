"""Tests for bin completion against exhaustive search, and for lossless sequence packing."""

import os
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from larkwood.llm.batches import Texts
from larkwood.llm.bin_completion import (
    pack_best_fit_decreasing,
    pack_with_bin_completion,
)
from larkwood.llm.packing import PackSettings, pack_documents
from larkwood.llm.queries import default_tokenizer
from larkwood.llm.tokens import BatchTokenizer
from tests.llm.made_up import documents, edge_case_rows, make_text

FRAGMENTS = [
    *"  \n\t\x1c\x85\xa0 　aZé語\U0001f60019.,#'\x00",
    "'s",
    "ll",
    "<|endoftext|>",
]


@cache
def tokenizers_of(name="byte_bpe_50k.json"):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")
    return Tokenizer.from_str(tokenizer_json), BatchTokenizer(tokenizer_json)


def optimal_bin_count(sizes, capacity):
    """Compute the minimum bin count by dynamic programming over all subsets.

    Each state holds the number of bins used and the load of the last bin.
    """
    best = [(1, 0)]
    for subset in range(1, 2 ** len(sizes)):
        members = [i for i in range(len(sizes)) if subset >> i & 1]
        transitions = [(best[subset ^ 1 << i], sizes[i]) for i in members]
        best.append(
            min(
                (
                    (num_bins, load + size)
                    if load + size <= capacity
                    else (num_bins + 1, size)
                )
                for (num_bins, load), size in transitions
            )
        )
    return best[-1][0]


def expected_pieces(rows, capacity):
    for doc_id, text in rows:
        token_ids = [
            *tokenizers_of()[0].encode(text or "", add_special_tokens=False).ids,
            2,
        ]
        end_offsets = sorted(range(len(token_ids), 0, -capacity))
        for piece_index, (start, end) in enumerate(zip([0, *end_offsets], end_offsets)):
            yield doc_id, piece_index, start, end - start, np.array(
                token_ids[start:end], "<u4"
            ).tobytes()


def assert_packed(pieces, capacity):
    """Assert that each sequence is contiguous and within capacity; return the sequence count."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        sequences[piece["sequence_id"]].append(piece)
    for sequence in sequences.values():
        *offsets, total = accumulate((piece["length"] for piece in sequence), initial=0)
        assert offsets == [piece["offset"] for piece in sequence] and total <= capacity
    return len(sequences)


@settings(deadline=None, max_examples=300)
@given(sizes=st.lists(st.integers(1, 30) | st.integers(6, 14), min_size=1, max_size=11))
def test_bin_completion_finds_the_optimum(sizes):
    bins = pack_with_bin_completion(sizes, 30, max_steps=10**6)
    assert sorted(sum(bins, ())) == sorted(sizes) and max(map(sum, bins)) <= 30
    assert len(bins) == optimal_bin_count(sizes, 30)


def test_bin_completion_beats_best_fit_and_falls_back_at_step_limit():
    sizes = [51] * 60 + [27] * 60 + [26] * 60 + [23] * 120
    assert len(pack_with_bin_completion(sizes, 100, max_steps=10_000)) == 90
    assert (
        len(pack_with_bin_completion(sizes, 100, max_steps=5))
        == len(pack_best_fit_decreasing(sizes, 100))
        == 110
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1
    )
)
def test_batch_tokenizer_matches_reference_tokenizer(name, texts):
    reference_tokenizer, batch_tokenizer = tokenizers_of(name)
    ((token_ids, offsets),) = batch_tokenizer.encode(Texts.of(pa.array(texts)))
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        segment.tolist() for segment in np.split(token_ids, offsets[1:-1])
    ] == expected


def test_packing_preserves_all_tokens_with_little_padding(spark, any_limits):
    rows = [(seed, make_text(seed % 70, seed)) for seed in range(400)] + [
        (5, "the same")
    ] * 200
    rows += [
        *edge_case_rows(),
        (1000, " a" * 127),
        (1001, " a" * 128),
        (1002, " a" * 255),
    ]
    pack_settings = PackSettings(capacity=128, lot_documents=200)
    pieces = pack_documents(
        documents(spark, rows), default_tokenizer(), pack_settings
    ).collect()
    assert Counter((*piece[:4], bytes(piece.ids)) for piece in pieces) == Counter(
        expected_pieces(rows, 128)
    )
    assert (
        assert_packed(pieces, 128) <= 1.02 * sum(piece.length for piece in pieces) / 128
    )


def test_empty_input_produces_no_sequences(spark):
    assert pack_documents(documents(spark, []), default_tokenizer()).isEmpty()
