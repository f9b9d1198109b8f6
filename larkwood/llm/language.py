"""Language identification using a string kernel and kernel ridge regression.

The kernel counts the distinct character n-grams of lengths 1 to 4 that two texts share, normalised
by the geometric mean of their n-gram counts (Ionescu, Popescu and Cahill, 2014). Each text is
represented by its kernel values against a small set of landmark texts (the Nystroem method), and a
one-vs-rest ridge regression is fitted for each language.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lower, make_valid_utf8, when

from larkwood.functions.chance import DEFAULT_SEED, random_bits
from larkwood.functions.vectors import from_matrix
from larkwood.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    offsets_to_segment_ids,
)
from larkwood.llm.batches import CODE_POINT_STARTS, Texts, map_texts, to_struct_array
from larkwood.llm.corpus import nest_documents, unnest_documents
from larkwood.llm.samples import sample_texts
from larkwood.operators.relational.ranking import top_per_group
from larkwood.operators.vectors.sums import sum_vectors
from larkwood.sources.scratch import materialize

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_PREDICTION_SCHEMA = "struct<name: string, score: double>"

# A text's index within its batch and an n-gram hash are packed into one 32-bit sort key.
_BATCH_TEXTS = 2**6
_NGRAM_HASH_BITS = 22
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Spectra:
    """N-gram presence vectors for a batch of texts.

    `presence` has one L2-normalised row per text and one column per n-gram hash in `grams`.
    The dot product of two rows is the kernel value of their texts.
    """

    grams: np.ndarray
    presence: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "Spectra":
        """Compute the spectra of up to 64 valid UTF-8 texts, padded with a space at each end."""
        code_points = np.frombuffer(
            texts.data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        lengths = texts.histograms() @ CODE_POINT_STARTS
        code_points = np.insert(
            code_points, np.repeat(lengths_to_offsets(lengths), 2)[1:-1], ord(" ")
        )
        text_ids = offsets_to_segment_ids(lengths_to_offsets(lengths + 2)).astype(
            np.uint32
        )

        hashes = np.ones(len(code_points) + 1, np.uint32)
        keys = []
        for offset in range(_MAX_NGRAM_LENGTH):
            hashes = (hashes[:-1] ^ hashes[:-1] >> 15) * _HASH_MULTIPLIER + code_points[
                offset:
            ]
            key = (
                hashes * _HASH_MULTIPLIER >> 32 - _NGRAM_HASH_BITS
            ) * _BATCH_TEXTS + text_ids[offset:]
            keys.append(key[text_ids[offset:] == text_ids[: len(hashes)]])
        keys = np.sort(np.concatenate(keys))
        ngrams, rows = np.divmod(keys[run_start_mask(keys)], _BATCH_TEXTS)

        is_new_ngram = run_start_mask(ngrams)
        presence = np.zeros((np.count_nonzero(is_new_ngram), len(texts)), np.float32)
        presence[np.cumsum(is_new_ngram) - 1, rows] = (np.bincount(rows) ** -0.5)[rows]
        return cls(ngrams[is_new_ngram], presence.T)


@dataclass(frozen=True)
class Landmarks:
    """Landmark spectra as a sparse COO matrix of (n-gram hash, landmark index, value) entries."""

    grams: np.ndarray
    numbers: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "Landmarks":
        spectra = [Spectra.of(text) for text in texts.chunks(count=1)]
        ngrams = np.concatenate([spectrum.grams for spectrum in spectra])
        landmark_ids = offsets_to_segment_ids(
            lengths_to_offsets([len(spectrum.grams) for spectrum in spectra])
        )
        values = np.concatenate([spectrum.presence[0] for spectrum in spectra])
        order = np.argsort(ngrams)
        return cls(ngrams[order], landmark_ids[order].astype(np.int32), values[order])

    def kernels(self, texts: Texts) -> np.ndarray:
        """Compute the kernel matrix between `texts` and the landmarks."""
        blocks = []
        for spectra in map(Spectra.of, texts.chunks(count=_BATCH_TEXTS)):
            columns, is_shared = _search_sorted(self.grams, spectra.grams)
            dense = np.zeros((len(spectra.grams), self.numbers.max() + 1), np.float32)
            dense[columns[is_shared], self.numbers[is_shared]] = self.values[is_shared]
            blocks.append(spectra.presence @ dense)
        return np.concatenate(blocks, dtype=np.float64)

    def combined(self, coefficients: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct n-grams and a weighted sum of spectra per `coefficients` column."""
        starts = np.flatnonzero(run_start_mask(self.grams))
        sums = [
            np.add.reduceat(self.values * column[self.numbers], starts)
            for column in coefficients.T
        ]
        return self.grams[starts], np.column_stack(sums).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """One-vs-rest regressions, with the landmark spectra premultiplied by their coefficients.

    A text's spectrum times `weights` equals its landmark kernel values times the coefficients.
    """

    languages: list[str]
    grams: np.ndarray
    weights: np.ndarray

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add a document-level `lang_pred` and `score`, the top prediction clipped to [0, 1].

        Texts that are null or contain no letters get `UNDETERMINED` and 0, as do all texts if the
        training set was empty. Ties go to the first language in code point order.
        """

        def predict_batch(texts: Texts) -> pa.Array:
            spectra = Spectra.of(texts)
            rows, in_vocabulary = _search_sorted(spectra.grams, self.grams)
            scores = spectra.presence @ (self.weights[rows] * in_vocabulary[:, None])
            labels = pa.array(self.languages).take(scores.argmax(axis=1))
            return to_struct_array(
                name=labels, score=scores.max(axis=1).clip(0, 1).astype(np.float64)
            )

        prediction = map_texts(
            predict_batch, _normalise_text(), _PREDICTION_SCHEMA, _BATCH_TEXTS
        )
        nested = nest_documents(
            docs, best=prediction, has_letter=col("text").rlike(r"\p{L}")
        )
        return unnest_documents(
            nested,
            lang_pred=when(col("has_letter"), col("best.name")).otherwise(UNDETERMINED),
            score=when(col("has_letter"), col("best.score")).otherwise(0.0),
        )


def fit_language_model(
    docs: DataFrame,
    landmarks: int = 256,
    ridge: float = 1e-4,
    max_bytes: int = 16 * 2**20,
    seed: int = DEFAULT_SEED,
) -> LanguageModel:
    """Fit a model on the documents that have a `lang` and a non-empty `text`.

    Trains on a sample of distinct texts totalling at most `max_bytes`. The byte budget and the
    `landmarks` are split evenly across languages. `ridge` is the L2 penalty per example.
    """
    examples = docs.filter("text <> ''").select(col("lang").alias("label"), "text")
    sample = sample_texts(examples, max_bytes, seed).repartition("text")
    sample = materialize(sample.withColumn("text", _normalise_text()))
    label_counts = dict(sample.groupBy("label").count().collect())
    if not label_counts:
        return LanguageModel(
            [UNDETERMINED], np.zeros(1, np.uint32), np.zeros((1, 1), np.float32)
        )

    languages = sorted(label_counts)
    order = [random_bits("landmarks", ["text"], seed)]
    candidates = top_per_group(sample, "label", order, landmarks).orderBy(
        "rank", "label"
    )
    texts = Texts.of(candidates.limit(landmarks).toArrow()["text"])
    basis = Landmarks.of(texts)
    gram_matrix, rhs = np.hsplit(
        _compute_normal_equations(sample, basis, languages), [len(texts)]
    )
    penalty = ridge * sum(label_counts.values()) * basis.kernels(texts)
    coefficients = np.linalg.lstsq(gram_matrix + penalty, rhs, rcond=1e-10)[0]
    return LanguageModel(languages, *basis.combined(coefficients))


def _compute_normal_equations(
    sample: DataFrame, basis: Landmarks, languages: list[str]
) -> np.ndarray:
    """Return `[K'K | K'Y]` for the sample's kernel matrix `K` and one-hot labels `Y`."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kernels = basis.kernels(Texts.of(batch["text"]))
            label_ids = pc.index_in(batch["label"], pa.array(languages)).to_numpy()
            terms = (
                kernels.T
                @ np.c_[kernels, label_ids[:, None] == np.arange(len(languages))]
            )
            yield pa.record_batch(
                {"landmark": np.arange(len(terms)), "terms": from_matrix(terms)}
            )

    partial_sums = sample.mapInArrow(
        compute_partial_sums, "landmark bigint, terms array<double>"
    )
    rows = sorted(
        sum_vectors(partial_sums, "landmark", "terms")
        .select("landmark", "terms")
        .collect()
    )
    return np.array([row.terms for row in rows])


def _normalise_text() -> Column:
    return lower(make_valid_utf8("text"))


def _search_sorted(
    queries: np.ndarray, sorted_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's index in `sorted_values` and a mask of the queries that were found."""
    indices = np.searchsorted(sorted_values, queries).clip(max=len(sorted_values) - 1)
    return indices, sorted_values[indices] == queries
