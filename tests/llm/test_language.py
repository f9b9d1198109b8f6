"""Tests for the string kernel against exact n-gram sets, and for predictions on held-out texts."""

import numpy as np
import pyarrow as pa
import pytest

from larkwood.llm.batches import Texts
from larkwood.llm.language import UNDETERMINED, Landmarks, fit_language_model
from tests.comparing import assert_rows_equal, to_sorted_rows
from tests.llm.made_up import (
    WORDS,
    documents,
    edge_case_rows,
    make_text,
    make_vocabulary,
)

SCHEMA = "doc_id bigint, text string, lang string"

# Synthetic languages, two of which share an alphabet.
LANGUAGES = {
    "aa": WORDS,
    "bb": make_vocabulary("etaoinshrdlucmé", seed=1),
    "cc": make_vocabulary("абвгдежзиклмно"),
    "dd": make_vocabulary("語言文字書読話聞\U00020000"),
}


def make_samples(seeds, length):
    return [
        (seed, make_text(length, seed, LANGUAGES[lang]), lang)
        for lang in LANGUAGES
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def model(spark):
    majority_rows = [(seed, make_text(150, seed), "aa") for seed in range(100, 500)]
    edge_cases = [*((*row, "aa") for row in edge_case_rows()), (1, "no label", None)]
    return fit_language_model(
        documents(
            spark, make_samples(range(40), 80) + majority_rows + edge_cases, SCHEMA
        ),
        48,
    )


def test_kernel_counts_shared_ngrams_up_to_four_characters():
    texts = [
        "",
        "a",
        "abab",
        "baba ba",
        "語言\U00020000é",
        *(make_text(30, seed) for seed in range(70)),
    ]
    ngram_sets = [
        {padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)}
        for padded in (f" {text} " for text in texts)
    ]
    expected = [
        [len(a & b) / (len(a) * len(b)) ** 0.5 for b in ngram_sets[:9]]
        for a in ngram_sets
    ]
    actual = Landmarks.of(Texts.of(pa.array(texts[:9]))).kernels(
        Texts.of(pa.array(texts))
    )
    assert np.median(np.abs(actual - expected)) < 1e-6
    assert actual == pytest.approx(np.array(expected), abs=0.02)


@pytest.mark.parametrize(("length", "floor"), [(8, 0.9), (100, 1.0), (20_000, 1.0)])
def test_predicts_language_of_held_out_texts_of_any_length(spark, model, length, floor):
    docs_df = documents(
        spark, make_samples(range(1000, 1002 if length > 100 else 1050), length), SCHEMA
    )
    predictions = to_sorted_rows(
        model.predict(docs_df).select("lang", "lang_pred", "score")
    )
    assert np.mean([lang == predicted for lang, predicted, _ in predictions]) >= floor
    assert all(0 <= score <= 1 for *_, score in predictions)


def test_texts_without_letters_are_undetermined_and_all_rows_are_preserved(
    spark, model
):
    rows = [*edge_case_rows(), (1, "12 34!")]
    expected = [
        (doc_id, not any(map(str.isalpha, text or "")), "extra")
        for doc_id, text in rows
    ]
    predictions_df = model.predict(documents(spark, rows))
    assert_rows_equal(
        predictions_df.select(
            "doc_id", predictions_df.lang_pred == UNDETERMINED, "doc"
        ),
        expected,
    )
    assert model.predict(documents(spark, [])).isEmpty()


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    predictions_df = fit_language_model(documents(spark, [], SCHEMA)).predict(
        documents(spark, [(1, "word")])
    )
    assert_rows_equal(
        predictions_df.select("lang_pred", "score"), [(UNDETERMINED, 0.0)]
    )
