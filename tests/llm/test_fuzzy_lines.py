"""Tests for fuzzy line deduplication against a brute-force pairwise reference in Python."""

import random
import re
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrays_overlap, col, count, lit

from larkwood.limits import GROUP_ROWS
from larkwood.llm import linking
from larkwood.llm.fuzzy_lines import (
    drop_near_duplicate_lines,
    compute_line_fingerprints,
)
from larkwood.llm.simhash import simhash_blocking_keys, compute_simhashes
from larkwood.session import session_settings
from larkwood.sources.literals import create_dataframe
from tests.comparing import assert_rows_equal, to_sorted_rows
from tests.llm.made_up import (
    documents,
    replace_random_words,
    edge_case_rows,
    make_text,
    reference_components,
)
from tests.stopping import calls_to


def tokenize_line(line):
    return tuple(re.findall(r"[^\W_]+", line.lower()))


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for left_word in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[i] + (left_word != right_word),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def test_each_simhash_bit_is_a_majority_vote(spark):
    sizes_df = create_dataframe(
        spark, zip([1, 2, 6, 7, 8, 14, 15, 300, 70_000]), "size int"
    )
    input_df = sizes_df.selectExpr("size", "sequence(1, size) AS features")
    features_df = spark.range(1, 70_001)
    hashes = features_df.selectExpr(
        "xxhash64(int(id)) AS low", "xxhash64(low) AS high"
    ).toArrow()
    for size, *hash_words in to_sorted_rows(compute_simhashes(input_df, "features")):
        for hash_word, column in zip(hash_words, hashes.columns):
            bit_counts = (column.to_numpy()[:size, None] >> np.arange(64) & 1).sum(
                axis=0
            )
            assert [hash_word >> bit & 1 for bit in range(64)] == (
                2 * bit_counts < size
            ).tolist()


def test_tokens_are_maximal_runs_of_letters_marks_and_digits(spark):
    lines = ["abc1 caf\u00e9s  cafe\u0301 x_y \u4e2d\u6587z end", "ab", "ab ", " a b,c"]
    fingerprints_df = compute_line_fingerprints(documents(spark, enumerate(lines)))
    assert_rows_equal(
        fingerprints_df.select("doc_order", "words"), enumerate([7, 1, 1, 3])
    )


def test_fingerprints_within_hamming_distance_five_share_a_blocking_key(spark):
    rng = random.Random(0)
    masks = [sum(1 << bit for bit in rng.sample(range(128), 5)) for _ in range(3000)]
    hash_words = np.frombuffer(
        b"".join(mask.to_bytes(16) for mask in masks), np.int64
    ).reshape(-1, 2)
    flipped_df = create_dataframe(spark, hash_words.tolist(), "low bigint, high bigint")
    zero = lit(0).cast("long")
    shares_key = arrays_overlap(
        simhash_blocking_keys(col("low"), col("high")),
        simhash_blocking_keys(zero, zero),
    )
    assert flipped_df.filter(~shares_key).isEmpty()


def test_keeps_first_line_of_each_connected_component(spark, any_limits):
    rng = random.Random(0)
    original = make_text(40, seed=1)
    chain = [make_text(30, seed=2)]
    for seed in range(25):
        chain.append(replace_random_words(chain[-1], 1, seed))
    permuted_lines = [" ".join(rng.sample(original.split(), 40)) for _ in range(6)]
    lines = [
        replace_random_words(original, rng.randint(0, 9), seed) for seed in range(60)
    ]
    lines += [
        *chain,
        *permuted_lines,
        *(replace_random_words(line, 1, seed=3) for line in permuted_lines),
    ]
    lines += [make_text(20, seed) for seed in range(10, 60)]
    lines += ["Log in!", "log   IN", "", "---"] * 10
    rng.shuffle(lines)

    indices_with_tokens = [i for i, line in enumerate(lines) if tokenize_line(line)]
    edges = [
        (left, right)
        for left, right in combinations(indices_with_tokens, 2)
        for tokens in [(tokenize_line(lines[left]), tokenize_line(lines[right]))]
        if 5 * edit_distance(*tokens) <= max(map(len, tokens))
    ]
    component_ids = reference_components(range(len(lines)), edges)
    doc_starts = range(0, len(lines), 4)
    deduped_texts = {
        start: "\n".join(
            lines[i]
            for i in range(len(lines))[start : start + 4]
            if component_ids[i] == i
        )
        for start in doc_starts
    }
    texts = {start: "\n".join(lines[start : start + 4]) for start in doc_starts}
    deduped_df = drop_near_duplicate_lines(documents(spark, texts.items()))
    expected = [
        (i, deduped_texts[i], "extra")
        for i in deduped_texts
        if deduped_texts[i].strip() or deduped_texts[i] == texts[i]
    ]
    assert_rows_equal(deduped_df.select("doc_id", "text", "lines"), expected)


def test_removes_all_long_lines_differing_by_one_word(spark):
    lines = [make_text(120, seed) for seed in range(200)]
    variants = [replace_random_words(line, 1, seed) for seed, line in enumerate(lines)]
    docs_df = documents(spark, enumerate(lines + variants))
    retained_ids = to_sorted_rows(drop_near_duplicate_lines(docs_df).select("doc_id"))
    assert retained_ids == list(zip(range(200)))


@pytest.mark.parametrize("percent", [80, 60, 50])
def test_line_matching_depends_only_on_edit_distance(spark, percent):
    texts, expected = [], []
    for length, edit_type, extra_edits in product(
        [*range(2, 27), 50, 120], ("replace", "add", "cut"), (0, 1)
    ):
        # Each pair has unique synthetic words. Evenly spaced edits change the most n-grams, and
        # long edited words rank those n-grams first among the blocking keys.
        num_edits = length * (100 - percent) // 100 + extra_edits
        edit_positions = {
            (2 * edit + 1) * length // (2 * num_edits) for edit in range(num_edits)
        }
        line = [
            f"p{len(texts)}w{i}" + "long" * (i in edit_positions) for i in range(length)
        ]
        variant = [word + "er" * (i in edit_positions) for i, word in enumerate(line)]
        if edit_type != "replace":
            variant = [word for word in variant if word in line]
        is_duplicate = 100 * edit_distance(line, variant) <= (100 - percent) * length
        expected += [len(texts)] if is_duplicate else [len(texts), len(texts) + 1]
        texts += map(
            " ".join, (variant, line) if edit_type == "add" else (line, variant)
        )
    deduped_df = drop_near_duplicate_lines(documents(spark, enumerate(texts)), percent)
    assert_rows_equal(deduped_df.select("doc_id"), zip(expected))


def test_very_long_lines_are_compared_without_truncation(spark):
    long_line = make_text(200_000, seed=1)
    words = make_text(2000, seed=2).split()
    # The last two texts are rotations of the third; only the smaller rotation is a near-duplicate.
    texts = [long_line, replace_random_words(long_line, 500, seed=3), " ".join(words)]
    texts += [" ".join(words[start:] + words[:start]) for start in (150, 1000)]
    deduped_df = drop_near_duplicate_lines(documents(spark, enumerate(texts))).select(
        "doc_id"
    )
    assert_rows_equal(deduped_df, [(0,), (2,), (4,)])


def test_preserves_edge_case_rows_and_removes_duplicate_rows(spark):
    rows = [*edge_case_rows(), (None, "Same line.\nnew"), (5, "same line\n\nSAME LINE")]
    expected = {*edge_case_rows(), (None, "new"), (5, "same line\n")}
    deduped_df = drop_near_duplicate_lines(documents(spark, rows))
    assert deduped_df.columns == documents(spark, rows).columns
    assert_rows_equal(deduped_df.select("doc_id", "text"), expected)
    assert drop_near_duplicate_lines(documents(spark, [])).isEmpty()


def test_template_with_two_placeholders_needs_few_comparisons(spark):
    # Synthetic boilerplate. Each line is one edit from a third of the others, and two from most
    # of the rest.
    texts = [
        f"y{i % 3} n{i // 3} reserves absolutely everything hereunder"
        for i in range(1500)
    ]
    with calls_to(linking, "_confirm") as calls:
        deduped_df = drop_near_duplicate_lines(documents(spark, enumerate(texts)))
    assert_rows_equal(deduped_df.select("doc_id"), [(0,)])
    assert sum(pairs_df.count() for pairs_df, *_ in calls) < 40 * len(texts)


def test_avoids_all_pairs_comparison_when_variants_do_not_match_bucket_leader(spark):
    # The first line contains both originals, so it is their bucket leader but matches no variant.
    originals = [
        " ".join(f"{prefix}{i}" for i in range(60))
        for prefix in ("alphaword", "omegaword")
    ]
    texts = [" ".join([*originals, *(f"x{i}" for i in range(120))])]
    texts += [f"{original} v{i}" for original in originals for i in range(600)]
    with calls_to(linking, "_confirm") as calls:
        deduped_df = drop_near_duplicate_lines(documents(spark, enumerate(texts)))
    assert_rows_equal(deduped_df.select("doc_id"), [(0,), (1,), (601,)])
    assert sum(pairs_df.count() for pairs_df, *_ in calls) < 100 * len(texts)


def test_buckets_spanning_few_tasks_are_compared_in_one_pass(spark):
    lines = [f"{make_text(40, seed)} {suffix}" for seed in range(10) for suffix in "ab"]
    with session_settings(spark, {GROUP_ROWS.setting: 100}):
        with calls_to(linking.Buckets, "_across") as passes:
            deduped_df = drop_near_duplicate_lines(documents(spark, enumerate(lines)))
    assert_rows_equal(deduped_df.select("doc_id"), zip(range(0, 20, 2)))
    assert len(passes) == 1


class SingleBucketItems(linking.Similarity):
    """Similarity stub with one bucket. All pairs match except item 0 and the leader, item 99."""

    def keys(self, sketch):
        return array(lit(1).cast("long"))

    def is_close(self, left, right):
        return lit(True)

    def contents(self, items_df):
        return items_df.selectExpr("node", "node AS content")

    def is_similar(self, left, right):
        return F.abs(left - right) < 99


def test_unmatched_node_joins_component_without_comparing_all_members(spark):
    items_df = spark.range(100).selectExpr("id AS node", "0 AS sketch")
    with calls_to(linking, "_confirm") as calls:
        components_df = linking.find_similar_components(items_df, SingleBucketItems())
    assert_rows_equal(
        components_df.groupBy("component").count().select("count"), [(100,)]
    )
    assert (
        sum(pairs_df.filter("0 IN (node, other)").count() for pairs_df, *_ in calls)
        < 10
    )


def test_merge_components_runs_on_contracted_graph(spark):
    components_df = spark.range(90).selectExpr("id AS node", "id % 3 AS component")
    edges_df = create_dataframe(
        spark, [(3, 4), (6, 7), (9, 90), (91, 92)], "node bigint, other bigint"
    )
    with calls_to(linking, "connected_components") as calls:
        merged_df = linking._merge_components(components_df, edges_df)
    sizes_df = (
        merged_df.groupBy("component").agg(F.min("node"), count("*")).drop("component")
    )
    assert_rows_equal(sizes_df, [(0, 61), (2, 30), (91, 2)])
    assert [contracted_df.count() for (contracted_df,) in calls] == [3]


def test_small_buckets_are_pruned_to_close_pairs(spark):
    # Synthetic lines. The phrase has the longest words, so it is a blocking key for every line.
    phrase = " ".join(letter * 30 for letter in "abc")
    texts = [
        " ".join([phrase, *(f"l{line_id}w{i}" for i in range(20))])
        for line_id in range(60)
    ]
    with calls_to(linking.Buckets, "groups") as calls:
        deduped_df = drop_near_duplicate_lines(
            documents(spark, enumerate([*texts, f"{texts[0]} more"]))
        )
    assert_rows_equal(deduped_df.select("doc_id"), zip(range(60)))
    assert [buckets._sketches.count() for (buckets,) in calls] == [2]
