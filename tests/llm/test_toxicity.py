"""Test toxicity scoring on held-out texts. All toxic words are synthetic."""

import random

import pytest
from pyspark.sql.functions import lit

from larkwood.llm.samples import get_binary_labels, sample_per_label
from larkwood.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity_model
from larkwood.sources.literals import create_dataframe
from tests.comparing import assert_rows_equal, to_sorted_rows
from tests.llm.made_up import (
    TOXIC_WORDS,
    documents,
    replace_random_words,
    edge_case_rows,
    make_text,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


def text_of(number: int) -> str:
    """Generate seeded text; in every fifth text, about 2% of words (at least three) are toxic."""
    text = make_text(random.Random(number).randint(20, 400), seed=number)
    return (
        text
        if number % 5
        else replace_random_words(
            text, max(3, text.count(" ") // 50), number, TOXIC_WORDS
        )
    )


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(
        spark,
        [*((doc_id, text_of(doc_id)) for doc_id in range(500)), *edge_case_rows()],
    )
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(500)]
    edge_cases = [
        (None, 1),
        (1, None),
        (2, 1),
        (3, 7),
        (9000, 1),
        (9002, 0),
        (9006, 0),
        (9010, 0),
    ]
    return fit_toxicity_model(
        docs_df,
        create_dataframe(spark, [*labels, *labels[:9], *edge_cases], LABELS_SCHEMA),
    )


def scores(spark, model, texts):
    docs_df = documents(spark, enumerate(texts))
    return [
        score for _, score in to_sorted_rows(docs_df.select("doc_id", model.score()))
    ]


def test_classifies_holdout_texts(spark, model):
    holdout_scores = scores(spark, model, map(text_of, range(1000, 1500)))
    assert sum(score >= TOXICITY_THRESHOLD for score in holdout_scores[::5]) >= 98
    assert (
        sum(
            score >= TOXICITY_THRESHOLD
            for i, score in enumerate(holdout_scores)
            if i % 5
        )
        <= 2
    )
    assert all(0 <= score <= 1 for score in holdout_scores)


def test_detects_toxic_suffix_in_long_text_despite_case_and_quotes(spark, model):
    long_text = make_text(150_000, seed=7)
    toxic_suffix = " “GROLB!” Snivet, muckwit... dratch"
    clean_score, toxic_score = scores(
        spark, model, [long_text, long_text + toxic_suffix]
    )
    assert clean_score < TOXICITY_THRESHOLD <= toxic_score


def test_scores_are_independent_of_row_order(spark, model):
    texts = [text_of(doc_id) for doc_id in range(2000, 2020)]
    assert scores(spark, model, texts) == scores(spark, model, texts[::-1])[::-1]


def test_drop_toxic_preserves_clean_edge_case_rows_and_all_columns(spark, model):
    clean_df = model.drop_toxic(
        documents(spark, [*edge_case_rows(), (None, text_of(5)), (1, text_of(10))])
    )
    assert_rows_equal(clean_df, to_sorted_rows(documents(spark, edge_case_rows())))
    assert model.drop_toxic(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(0, 1), (1, 1)]])
def test_predicts_non_toxic_when_a_class_is_missing(spark, labels):
    docs_df = documents(spark, enumerate(map(text_of, range(len(labels)))))
    model = fit_toxicity_model(docs_df, create_dataframe(spark, labels, LABELS_SCHEMA))
    (score,) = set(scores(spark, model, [None, text_of(0), text_of(1)]))
    assert 0 < score <= 0.5


def test_drops_conflicting_and_invalid_labels(spark):
    labels = [(1, 0), (1, 0), (2, 0), (2, 1), (3, None), (3, 1), (4, 2), (None, 1)]
    assert_rows_equal(
        get_binary_labels(create_dataframe(spark, labels, LABELS_SCHEMA), "toxic"),
        [(1, 0), (3, 1)],
    )


def test_stratified_sample_fills_but_never_exceeds_per_label_budget(spark, any_limits):
    df = spark.range(30_000).selectExpr(
        "int(id < 30) AS label", "least(id, 20000) AS key"
    )
    sample_df = sample_per_label(df, "key", lit(2), budget=2000, seed=1)
    (_, majority_count), (_, minority_count) = to_sorted_rows(
        sample_df.groupBy("label").count()
    )
    assert minority_count == 30 and 470 <= majority_count <= 500
