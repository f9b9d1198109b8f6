"""Test quality counts against a Python reference and learned rules on held-out synthetic data."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from larkwood.llm.decision_list import (
    Condition,
    DecisionList,
    Rule,
    learn_decision_list,
)
from larkwood.llm.quality import BASE_COUNTS, fit_quality_rules, apply_quality_rules
from larkwood.sources.literals import create_dataframe
from tests.comparing import assert_rows_equal, to_sorted_rows
from tests.llm.made_up import documents, edge_case_rows, make_text

WORD = re.compile(r"[^\x20\x09-\x0D]+")
CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", "### "),
    lambda text: text.replace("e", "3"),
]


def reference_counts(text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    num_symbols, num_duplicate_lines = sum(map(text.count, "#*$%&|<>")), len(
        lines
    ) - len(set(lines))
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        num_duplicate_lines,
        len(repeated_positions),
        failed,
    )


def make_sample_text(doc_id):
    """Generate seeded text, applying a different corruption to each of three IDs in every ten."""
    text = make_text(random.Random(doc_id).randint(60, 300), seed=doc_id)
    return CORRUPTIONS[doc_id % 10](text) if doc_id % 10 < 3 else text


def test_base_counts_match_python_reference(spark, any_limits):
    rng, alphabet = random.Random(0), [
        "a",
        "b",
        "é",
        "\U0001f600",
        "#",
        " ",
        *" \t\r\n\n ",
    ]
    texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(size))) for size in range(1, 300)
    ]
    rows = [
        *enumerate([*texts, "a b", "c a b", "c", "x x x x", "a b c " * 40]),
        *edge_case_rows(),
    ]
    result_df = apply_quality_rules(documents(spark, rows), DecisionList(()))
    expected = [(doc_id, *reference_counts(text or "")) for doc_id, text in rows]
    assert_rows_equal(result_df.select("doc_id", *BASE_COUNTS, "base_failed"), expected)
    assert result_df.filter("kept = base_failed OR doc <> 'extra'").isEmpty()


def test_rules_recover_known_conjunctions_despite_label_noise():
    rng = np.random.default_rng(0)
    train, holdout = (dict(zip("xyz", rng.random((3, 4000)))) for _ in range(2))

    def true_labels(features):
        return (features["x"] > 0.7) & (features["y"] < 0.4) | (features["x"] < 0.1)

    model = learn_decision_list(
        train, true_labels(train) ^ (rng.random(4000) < 0.04), seed=1
    )
    flagged = np.any([rule.holds(holdout) for rule in model.rules], axis=0)
    assert (flagged == true_labels(holdout)).mean() > 0.985
    assert len(model.rules) <= 6


def test_reports_first_matching_rule(spark):
    high_x = Condition("x", True, 5)
    low_y = Condition("y", False, 1)
    rules = DecisionList((Rule((high_x, low_y)), Rule((high_x,))))
    df = create_dataframe(spark, [(6, 1), (6, 2), (5, 0)], "x int, y int")
    actual_df = df.select("y", rules.first_match({name: col(name) for name in "xy"}))
    assert_rows_equal(actual_df, [(1, "x > 5 AND y <= 1"), (2, "x > 5"), (0, None)])


def test_learned_rules_separate_corrupted_from_clean_holdout_text(spark):
    labels = [(doc_id, int(doc_id % 10 >= 3)) for doc_id in range(300)] + [
        (9000, 0),
        (1, None),
    ]
    docs_df = documents(
        spark,
        [
            *((doc_id, make_sample_text(doc_id)) for doc_id in range(600)),
            *edge_case_rows(),
        ],
    )
    rules = fit_quality_rules(
        docs_df, create_dataframe(spark, labels, "doc_id bigint, quality int")
    )
    holdout_df = docs_df.filter("doc_id BETWEEN 300 AND 599")
    predictions_df = apply_quality_rules(holdout_df, rules).select("doc_id", "kept")
    assert (
        np.mean(
            [
                kept == (doc_id % 10 >= 3)
                for doc_id, kept in to_sorted_rows(predictions_df)
            ]
        )
        > 0.98
    )


@pytest.mark.parametrize("labels", [[], [(3, 1), (4, 1)], [(0, 0), (1, 0)]])
def test_learns_no_rules_when_a_class_is_missing(spark, labels):
    docs_df = documents(
        spark, [(doc_id, make_sample_text(doc_id)) for doc_id, _ in labels]
    )
    rules = fit_quality_rules(
        docs_df, create_dataframe(spark, labels, "doc_id bigint, quality int")
    )
    assert not rules.rules and apply_quality_rules(docs_df, rules).filter(
        "kept"
    ).count() == len(labels)
