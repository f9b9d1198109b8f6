"""Document quality filtering with fixed base rules and a learned decision list."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from larkwood.functions.chance import DEFAULT_SEED, random_bits
from larkwood.functions.numbers import ratio_or_zero
from larkwood.llm.arrays import run_start_mask, offsets_to_segment_ids
from larkwood.llm.batches import (
    CODE_POINT_STARTS,
    NOT_SPACE,
    Texts,
    byte_lookup_table,
    map_texts,
    to_struct_array,
)
from larkwood.llm.corpus import alias_columns, nest_documents, unnest_documents
from larkwood.llm.decision_list import DecisionList, learn_decision_list
from larkwood.llm.samples import get_binary_labels, join_label_texts

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_CHARACTER_COUNTS = {
    "word_chars": NOT_SPACE & CODE_POINT_STARTS,
    "n_symbols": byte_lookup_table(b"#*$%&|<>"),
    "n_capitals": byte_lookup_table(string.ascii_uppercase.encode()),
    "n_digits": byte_lookup_table(string.digits.encode()),
    "n_punctuation": byte_lookup_table(string.punctuation.encode()),
}
_WORD_COUNTS = (
    "n_words",
    "n_repeat_words",
    "n_distinct_words",
    "n_top_word",
    "n_short_words",
)
_LINE_COUNTS = ("n_lines", "n_dup_lines")

_NOT_NEWLINE = ~byte_lookup_table(b"\n")
_SHORT_WORD_BYTES = 3


def text_counts(text: Column) -> Column:
    """Return a struct of character, word and line counts for the full text, all 0 if it is null.

    Words are delimited by ASCII whitespace. `word_chars` counts their code points, and `n_symbols`
    counts the characters `#*$%&|<>`. `n_dup_lines` counts non-blank lines that duplicate an earlier
    line. `n_repeat_words` counts words in any trigram that occurs more than once.
    """
    names = [*_CHARACTER_COUNTS, *_WORD_COUNTS, *_LINE_COUNTS]

    def compute_counts(texts: Texts) -> pa.Array:
        char_counts = np.array(list(_CHARACTER_COUNTS.values())) @ texts.histograms().T
        values = [*char_counts, *_count_words(texts), *_count_lines(texts)]
        return to_struct_array(**dict(zip(names, values)))

    fields = ", ".join(f"{name}: bigint" for name in names)
    return map_texts(compute_counts, text, f"struct<{fields}>")


def quality_features(counts: Column) -> dict[str, Column]:
    """Build the feature columns for quality rules from a `text_counts` struct."""

    def ratio(numerator: str, denominator: str) -> Column:
        return ratio_or_zero(counts[numerator], counts[denominator])

    return {
        "words": counts["n_words"].cast("double"),
        "word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "punctuation_share": ratio("n_punctuation", "word_chars"),
        "repeated_line_share": ratio("n_dup_lines", "n_lines"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
        "distinct_word_share": ratio("n_distinct_words", "n_words"),
        "top_word_share": ratio("n_top_word", "n_words"),
        "short_word_share": ratio("n_short_words", "n_words"),
    }


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_documents: int = 20_000,
    seed: int = DEFAULT_SEED,
) -> DecisionList:
    """Learn rules that reject documents labelled 0, from a sample of at most `max_documents`.

    Null and conflicting labels are ignored, and duplicates count once. No rules are learned unless
    the sample contains both classes.
    """
    sample_key = random_bits("quality sample", ["doc_id"], seed)
    sampled_labels = (
        get_binary_labels(labels, label_col).orderBy(sample_key).limit(max_documents)
    )
    counts_df = join_label_texts(sampled_labels, docs).select(
        "label", text_counts(col("text")).alias("counts")
    )
    # Document ids may not be unique, so apply the limit again after the join.
    distinct_df = (
        counts_df.distinct().orderBy(xxhash64("label", "counts")).limit(max_documents)
    )
    features = quality_features(col("counts"))
    sample = distinct_df.select("label", *alias_columns(**features)).toArrow()
    feature_values = {name: sample[name].to_numpy() for name in features}
    return learn_decision_list(feature_values, sample["label"].to_numpy() == 0, seed)


def apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the `BASE_COUNTS` columns, `base_failed`, the first `broken_rule` if any, and `kept`.

    A text fails the base rules if it has fewer than `MIN_WORDS` words (including null and empty
    texts) or more than `MAX_REPEAT_PERCENT` of its words are in repeated trigrams. Each row is
    evaluated independently.
    """
    counts = col("counts")
    is_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )
    base_failed = (counts["n_words"] < MIN_WORDS) | is_repetitive
    broken_rule = rules.first_match(quality_features(counts))
    return unnest_documents(
        nest_documents(docs, counts=text_counts(col("text"))),
        **{name: counts[name] for name in BASE_COUNTS},
        base_failed=base_failed,
        kept=~base_failed & broken_rule.isNull(),
        broken_rule=broken_rule,
    )


def _count_words(texts: Texts) -> list[np.ndarray]:
    """Compute the `_WORD_COUNTS` for each text."""
    words, offsets = texts.words()
    text_ids = offsets_to_segment_ids(offsets)
    word_ids = _factorize(words.numbered() * len(texts) + text_ids)
    bigram_ids = _factorize(word_ids[:-1] * len(word_ids) + word_ids[1:])
    trigram_ids = _factorize(bigram_ids[:-1] * len(word_ids) + word_ids[2:])
    # Word ids are scoped to one text, so a trigram that spans two texts never repeats.
    repeat_starts = np.flatnonzero(np.bincount(trigram_ids)[trigram_ids] > 1)
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[repeat_starts[:, None] + np.arange(3)] = True

    top_word_counts = np.zeros(len(texts), np.int64)
    text_id_by_word = text_ids[run_start_mask(np.maximum.accumulate(word_ids))]
    np.maximum.at(top_word_counts, text_id_by_word, np.bincount(word_ids))
    repeated_counts, distinct_counts, short_counts = (
        np.bincount(ids, minlength=len(texts))
        for ids in (
            text_ids[is_repeated],
            text_id_by_word,
            text_ids[words.lengths <= _SHORT_WORD_BYTES],
        )
    )
    return [
        np.diff(offsets),
        repeated_counts,
        distinct_counts,
        top_word_counts,
        short_counts,
    ]


def _count_lines(texts: Texts) -> list[np.ndarray]:
    """Compute the `_LINE_COUNTS` for each text."""
    lines, offsets = texts.words(_NOT_NEWLINE)
    has_word = np.logical_or.reduceat(NOT_SPACE.take(lines.data), lines.bounds[:-1])
    text_ids = offsets_to_segment_ids(offsets)[has_word]
    line_ids = _factorize(lines.numbered()[has_word] * len(texts) + text_ids)
    is_first_occurrence = run_start_mask(np.maximum.accumulate(line_ids))
    return [
        np.bincount(ids, minlength=len(texts))
        for ids in (text_ids, text_ids[~is_first_occurrence])
    ]


def _factorize(values: np.ndarray) -> np.ndarray:
    """Encode values as zero-based integer ids, in order of first appearance."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)
