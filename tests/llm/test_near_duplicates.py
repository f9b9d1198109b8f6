"""Tests for near-duplicate grouping against exact pairwise Jaccard similarity."""

import random
import re
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, col, lit

from larkwood.llm import linking
from larkwood.llm.minhash import CHUNK_SYMBOLS, SYMBOL_BITS
from larkwood.llm.near_duplicates import (
    NearDuplicateSettings,
    chunk_blocking_keys,
    drop_near_duplicates,
    find_near_duplicate_groups,
    signature_distance,
)
from larkwood.sources.literals import create_dataframe
from larkwood.sources.scratch import materialize
from tests.comparing import assert_rows_equal
from tests.llm.made_up import (
    documents,
    replace_random_words,
    edge_case_rows,
    make_text,
    reference_components,
)
from tests.stopping import calls_to


def shingles(text, shingle_size):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else []
    return {tuple(words[start : start + shingle_size]) for start in starts}


def reference_duplicate_groups(rows, shingle_size):
    shingle_sets = {doc_id: shingles(text, shingle_size) for doc_id, text in rows}
    edges = [
        (left, right)
        for left, right in combinations(
            [doc_id for doc_id in shingle_sets if shingle_sets[doc_id]], 2
        )
        if 9 * len(shingle_sets[left] & shingle_sets[right])
        >= 4 * (len(shingle_sets[left]) + len(shingle_sets[right]))
    ]
    component_ids = reference_components(shingle_sets, edges)
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in shingle_sets
    ]


def make_corpus():
    """Build a corpus of variants on both sides of the similarity threshold.

    It also includes a long chain of edits, exact duplicates and shared boilerplate.
    """
    rng = random.Random(0)
    original = make_text(200, seed=1)
    chain = [make_text(150, seed=2)]
    for seed in range(30):
        chain.append(replace_random_words(chain[-1], 3, seed))
    texts = [
        replace_random_words(original, rng.randint(0, 16), seed) for seed in range(170)
    ] + chain
    texts += [
        f"{make_text(60, seed=3)} {make_text(rng.randint(3, 30), seed)}"
        for seed in range(10, 90)
    ]
    texts += [make_text(100, seed) for seed in range(100, 130)] * 2
    texts += [
        "a b c d e",
        "A  b\nc d e f",
        "É",
        "é",
        "word",
        "WORD",
        "",
        "",
        None,
        " ",
        "x " * 900,
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, start=-5))


def test_signatures_within_radius_share_a_blocking_key(spark):
    settings = NearDuplicateSettings()
    rng = np.random.default_rng(0)
    rows = []
    shifts = SYMBOL_BITS * np.arange(CHUNK_SYMBOLS)
    for closest_chunk in list(range(settings.chunks)) * 10:
        # Worst case: one chunk has a single mismatched symbol and all others have two.
        symbol_ranks = rng.random((settings.chunks, CHUNK_SYMBOLS)).argsort(axis=1)
        is_mismatch = (
            symbol_ranks < 2 - (np.arange(settings.chunks) == closest_chunk)[:, None]
        )
        symbols, xor_masks = rng.integers(1, 2**SYMBOL_BITS, (2, *is_mismatch.shape))
        signatures = symbols, symbols ^ xor_masks * is_mismatch
        rows.append(
            [(signature << shifts).sum(axis=1).tolist() for signature in signatures]
        )
    left, right = col("one"), col("other")
    result_df = create_dataframe(
        spark, rows, "one array<bigint>, other array<bigint>"
    ).select(
        signature_distance(left, right),
        arrays_overlap(chunk_blocking_keys(left), chunk_blocking_keys(right)),
    )
    assert_rows_equal(result_df.distinct(), [(settings.radius, True)])


def test_groups_match_brute_force_with_two_word_shingles(spark, any_limits):
    groups_df = find_near_duplicate_groups(
        documents(spark, make_corpus()), NearDuplicateSettings(shingle_words=2)
    )
    assert_rows_equal(groups_df, reference_duplicate_groups(make_corpus(), 2))


def test_keeps_one_document_per_group_with_five_word_shingles(spark):
    expected_ids = {
        doc_id
        for doc_id, *_, is_kept in reference_duplicate_groups(make_corpus(), 5)
        if is_kept
    }
    deduped_df = drop_near_duplicates(documents(spark, make_corpus())).select(
        "doc_id", "text", "digest"
    )
    assert_rows_equal(
        deduped_df, [(*row, "extra") for row in make_corpus() if row[0] in expected_ids]
    )


def test_large_duplicate_group_needs_few_comparisons(spark):
    rows = [
        (seed, replace_random_words(make_text(300, seed=1), 3, seed))
        for seed in range(600)
    ]
    with calls_to(linking, "_confirm") as calls:
        groups_df = find_near_duplicate_groups(
            documents(spark, rows), NearDuplicateSettings(shingle_words=2)
        )
    assert_rows_equal(groups_df.select("component_id").distinct(), [(0,)])
    assert sum(pairs_df.count() for pairs_df, *_ in calls) < 10 * len(rows)


def test_handles_null_and_duplicate_ids(spark):
    text = make_text(300, seed=1)
    null_id_text = make_text(300, seed=2)
    rows = [
        (None, text),
        (7, text),
        (7, text),
        (7, text + " more"),
        (None, null_id_text),
    ]
    groups_df = find_near_duplicate_groups(documents(spark, rows)).drop("n_shingles")
    assert_rows_equal(
        groups_df, [(None, 7, False), *[(7, 7, True)] * 3, (None, None, True)]
    )
    deduped_df = drop_near_duplicates(
        documents(spark, [*rows, (None, null_id_text), *edge_case_rows()])
    )
    assert_rows_equal(
        deduped_df.select("doc_id"),
        [(7,), (None,), *((row[0],) for row in set(edge_case_rows()))],
    )


def test_empty_input_has_no_groups_and_invalid_threshold_raises(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="percent"):
        NearDuplicateSettings(percent=50)


def test_sketch_is_fetched_once_regardless_of_bucket_count(spark):
    rows = [
        (seed, replace_random_words(make_text(200, seed=1), 2 + seed % 30, seed))
        for seed in range(90)
    ]
    original_fn = linking._pairs_across_groups
    max_rows_per_node = []

    def spy(sketches_df):
        max_rows_per_node.append(
            sketches_df.groupBy("node").count().agg(F.max("count")).first()[0]
        )
        return original_fn(sketches_df)

    with patch.object(linking, "_pairs_across_groups", spy):
        groups_df = find_near_duplicate_groups(
            documents(spark, rows), NearDuplicateSettings(shingle_words=2)
        )
    assert_rows_equal(groups_df, reference_duplicate_groups(rows, 2))
    assert max_rows_per_node == [1]


def test_cross_group_pairs_are_deduplicated_across_shared_buckets(spark):
    members = range(100)
    non_member_keys = {200: range(10), 201: [3], 202: [4], 203: [99]}
    bucket_rows = [(key, node) for key in range(10) for node in members] + [
        (99, 5),
        (99, 6),
    ]
    bucket_rows += [
        (key, node) for node, keys in non_member_keys.items() for key in keys
    ]
    unresolved_df = linking._find_unresolved_followers(
        create_dataframe(spark, bucket_rows, "key bigint, node bigint"),
        create_dataframe(
            spark, [(node, 0) for node in members], "node bigint, component bigint"
        ),
        materialize,
    )
    pairs_df = linking._pairs_across_groups(
        materialize(unresolved_df.withColumn("sketch", lit(0)))
    )
    expected = [(node, member) for node in (200, 201, 202) for member in members]
    expected += [(200, 201), (200, 202), (203, 5), (203, 6)]
    assert_rows_equal(pairs_df.select("node", "other"), expected)
