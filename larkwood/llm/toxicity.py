"""Toxicity classification based on compression distance.

One Zstandard dictionary is trained on toxic text and one on non-toxic text. A document window
counts as evidence of toxicity when the toxic dictionary compresses it better by more than a
calibrated threshold.

Toxic documents consist mostly of neutral words, whose random matches would outweigh the few bytes
saved on an insult. Two steps remove that noise. First, each word is encoded as an eight-byte hash,
so matches cover whole words or phrases and are independent of word length. Second, words with
similar frequencies in both classes are removed from the dictionary training data.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, lower, regexp_replace

from larkwood.functions.chance import DEFAULT_SEED
from larkwood.llm.arrays import lengths_to_offsets, offsets_to_segment_ids, mix_bits
from larkwood.llm.batches import Texts, byte_lookup_table, map_texts
from larkwood.llm.samples import (
    get_binary_labels,
    sample_per_label,
    sample_texts,
    join_label_texts,
)
from larkwood.sources.scratch import materialize

TOXICITY_THRESHOLD = 0.7

_WINDOW_WORDS = 64
_DICTIONARY_BYTES = 2**15

# Set explicitly: a compression level derives these from dictionary size, biasing the comparison.
_MATCH_SEARCH_PARAMS = {
    "strategy": zstandard.STRATEGY_GREEDY,
    "min_match": 6,
    "search_log": 6,
    "hash_log": 17,
    "chain_log": 16,
    "window_log": 16,
}

# Zstandard finds no matches in the last bytes of its input, and stores a window uncompressed unless
# it shrinks by a few percent. Trailing zero padding works around both.
_PADDING_WORDS = 8

# A word is discriminative for a class if it is at least this many times as frequent there as in the
# other class, and its log-likelihood ratio against equal frequency meets the significance threshold.
_DISCRIMINATIVE_RATIO = 8

# Hyperparameter grid for cross-validation.
_SIGNIFICANCE_THRESHOLDS = (4.0, 7.0, 12.0)
_THRESHOLDS = range(6)

_FOLDS = 4
_NEWTON_STEPS = 50

_IS_WORD_BYTE = byte_lookup_table(
    bytes(byte for byte in range(256) if byte > 127 or chr(byte).isalnum())
)
# Latin-1, general and CJK punctuation.
_UNICODE_PUNCTUATION_PATTERN = r"[\x{80}-\x{bf}\x{2000}-\x{206f}\x{3000}-\x{303f}]"


@dataclass(frozen=True)
class _Transcript:
    """Tokenised texts, stored as a flat array of word codes with per-text offsets."""

    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "_Transcript":
        codes = [np.empty(0, np.uint64)]
        word_counts = [np.empty(0, np.int64)]
        for chunk in texts.chunks():
            words, offsets = chunk.words(_IS_WORD_BYTE)
            codes.append(words.hashed())
            word_counts.append(np.diff(offsets))
        return cls(
            np.concatenate(codes), lengths_to_offsets(np.concatenate(word_counts))
        )

    def select(self, mask: np.ndarray) -> "_Transcript":
        word_counts = np.diff(self.bounds)
        return _Transcript(
            self.codes[np.repeat(mask, word_counts)],
            lengths_to_offsets(word_counts[mask]),
        )

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return one padded row per window (at least one per text) and per-text row offsets."""
        word_counts = np.diff(self.bounds)
        offsets = lengths_to_offsets(np.maximum(-(-word_counts // _WINDOW_WORDS), 1))
        window_lengths = np.full(offsets[-1], _WINDOW_WORDS)
        window_lengths[offsets[1:] - 1] = (
            word_counts - (np.diff(offsets) - 1) * _WINDOW_WORDS
        )
        padded = np.zeros(
            (len(window_lengths), _WINDOW_WORDS + _PADDING_WORDS), np.uint64
        )
        padded[np.arange(padded.shape[1]) < window_lengths[:, None]] = self.codes
        return padded, offsets


@dataclass(frozen=True)
class CompressionDictionaries:
    """Raw contents of the toxic and non-toxic Zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes

    def savings(self, windows: np.ndarray) -> np.ndarray:
        """Return the bytes saved per window by the toxic dictionary over the non-toxic one."""
        return _compressed_sizes(windows, self.ordinary) - _compressed_sizes(
            windows, self.toxic
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Classifier with two dictionaries, a per-window savings threshold and logistic calibration.

    A text is scored on the contiguous run of windows that saves the most bytes beyond the
    threshold, so surrounding non-toxic text cannot dilute a toxic passage.
    """

    dictionaries: CompressionDictionaries
    threshold: int
    intercept: float
    slope: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is toxic. Null or empty texts have zero evidence."""

        def score_batch(texts: Texts) -> pa.Array:
            windows, offsets = _Transcript.of(texts).windows()
            evidence = _compute_evidence(
                self.dictionaries.savings(windows) - self.threshold, offsets
            )
            return pa.array(_sigmoid(self.intercept + self.slope * evidence))

        return map_texts(score_batch, _normalise_text(text), "double")

    def drop_toxic(
        self, docs: DataFrame, score_threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Keep rows whose `text` scores below `score_threshold`. Rows are scored independently."""
        return docs.filter(self.score() < score_threshold)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_documents: int = 16_000,
    max_bytes: int = 32 * 2**20,
    seed: int = DEFAULT_SEED,
) -> ToxicityModel:
    """Fit a model on the documents that `labels` marks as 1 (toxic) or 0 (non-toxic).

    The training sample is capped at `max_documents` and `max_bytes`, split evenly between classes.
    The class prior is estimated from all labels. Null texts, null labels and conflicting labels
    are ignored, and texts are deduplicated. The threshold and calibration are chosen on
    out-of-fold scores. If either class has no examples, the model returns a constant score of at
    most 0.5.
    """
    valid_labels = materialize(get_binary_labels(labels, label_col))
    toxic_count, total_count = valid_labels.agg(
        count_if(col("label") == 1), count("*")
    ).first()
    prior = (toxic_count + 1) / (total_count + 2)
    sampled_labels = sample_per_label(
        valid_labels, "doc_id", lit(1), max_documents, seed
    )
    examples = sample_texts(
        materialize(join_label_texts(sampled_labels, docs)), max_bytes, seed
    )
    return _fit(*_collect_training_texts(examples), prior)


def _collect_training_texts(sample: DataFrame) -> tuple[_Transcript, np.ndarray]:
    """Collect a bounded sample in deterministic order, as tokenised texts and a toxicity mask."""
    table = sample.select("label", _normalise_text("text").alias("text")).toArrow()
    table = table.sort_by([("text", "ascending"), ("label", "ascending")])
    return _Transcript.of(Texts.of(table["text"])), table["label"].to_numpy() == 1


def _normalise_text(text: Column | str) -> Column:
    return regexp_replace(lower(text), _UNICODE_PUNCTUATION_PATTERN, " ")


def _fit(texts: _Transcript, is_toxic: np.ndarray, prior: float) -> ToxicityModel:
    keep_mask = _deduplicate_by_minhash(texts, is_toxic)
    texts = texts.select(keep_mask)
    is_toxic = is_toxic[keep_mask]
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel(
            CompressionDictionaries(b"", b""),
            0,
            min(np.log(prior / (1 - prior)), 0.0),
            0.0,
        )

    trainer = _DictionaryTrainer(texts, is_toxic)
    windows, offsets = texts.windows()
    fold_ids = np.arange(len(is_toxic)) % _FOLDS
    trials = []
    for significance in _SIGNIFICANCE_THRESHOLDS:
        savings = np.empty(len(windows), np.int64)
        for fold in range(_FOLDS):
            held_out = fold_ids[offsets_to_segment_ids(offsets)] == fold
            savings[held_out] = trainer.train(fold_ids != fold, significance).savings(
                windows[held_out]
            )
        for threshold in _THRESHOLDS:
            calibration = _calibrate(
                _compute_evidence(savings - threshold, offsets), is_toxic, prior
            )
            trials.append((*calibration, significance, threshold))
    _, intercept, slope, significance, threshold = min(trials)
    dictionaries = trainer.train(np.ones_like(is_toxic), significance)
    return ToxicityModel(dictionaries, threshold, intercept, slope)


def _deduplicate_by_minhash(texts: _Transcript, is_toxic: np.ndarray) -> np.ndarray:
    """Return a mask that keeps the first text for each class and word-trigram MinHash.

    Near-duplicates usually share a MinHash. Without deduplication, every rare word in a toxic text
    with many variants would look toxic.
    """
    first_index_by_key = {}
    for index, codes in enumerate(np.split(texts.codes, texts.bounds[1:])[:-1]):
        trigram_hashes = mix_bits(
            mix_bits(mix_bits(codes[:-2]) + codes[1:-1]) + codes[2:]
        )
        signature = trigram_hashes.min() if len(trigram_hashes) else codes.tobytes()
        first_index_by_key.setdefault((is_toxic[index], signature), index)
    return np.isin(np.arange(len(is_toxic)), list(first_index_by_key.values()))


class _DictionaryTrainer:
    """Trains the toxic and non-toxic dictionaries on any subset of a labelled corpus."""

    def __init__(self, texts: _Transcript, is_toxic: np.ndarray):
        self._is_toxic = is_toxic
        encoded = pa.array(texts.codes).dictionary_encode()
        self._vocabulary = encoded.dictionary.to_numpy()
        # Vocabulary indices per text: the full sequence in `_words`, the distinct ones in `_uses`.
        self._words = _Transcript(encoded.indices.to_numpy(), texts.bounds)
        distinct = list(map(np.unique, np.split(self._words.codes, texts.bounds[1:-1])))
        self._uses = _Transcript(
            np.concatenate(distinct), lengths_to_offsets(list(map(len, distinct)))
        )

    def train(
        self, train_mask: np.ndarray, significance: float
    ) -> CompressionDictionaries:
        toxic_mask = train_mask & self._is_toxic
        ordinary_mask = train_mask & ~self._is_toxic
        toxic_freq, ordinary_freq = (
            np.bincount(self._uses.select(mask).codes, minlength=len(self._vocabulary))
            for mask in (toxic_mask, ordinary_mask)
        )
        return CompressionDictionaries(
            self._dictionary(
                toxic_mask,
                _find_discriminative_words(toxic_freq, ordinary_freq, significance),
            ),
            self._dictionary(
                ordinary_mask,
                _find_discriminative_words(ordinary_freq, toxic_freq, significance),
            ),
        )

    def _dictionary(self, texts: np.ndarray, is_discriminative: np.ndarray) -> bytes:
        word_ids = self._words.select(texts).codes
        codes = self._vocabulary[word_ids[is_discriminative[word_ids]]]
        if not len(codes):
            return b""
        # The training data must be larger than the dictionary, so repeat short inputs.
        codes = np.tile(codes, 2 * _DICTIONARY_BYTES // codes.nbytes + 1)
        samples = [
            chunk.tobytes()
            for chunk in np.array_split(codes, len(codes) // _WINDOW_WORDS)
        ]
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES,
            samples,
            k=2 * codes.itemsize,
            d=codes.itemsize,
            split_point=1.0,
        )
        return dictionary.as_bytes()


def _find_discriminative_words(
    class_freq: np.ndarray, other_freq: np.ndarray, significance: float
) -> np.ndarray:
    """Return a mask of a class's discriminative words, given both classes' document frequencies."""
    share = (class_freq.sum() + 1) / (class_freq.sum() + other_freq.sum() + 2)
    total_freq = np.maximum(class_freq + other_freq, 1)
    llr = class_freq * np.log(np.maximum(class_freq, 1) / (total_freq * share))
    llr += other_freq * np.log(np.maximum(other_freq, 1) / (total_freq * (1 - share)))
    return (llr >= significance) & (
        class_freq / share >= _DISCRIMINATIVE_RATIO * other_freq / (1 - share)
    )


def _compressed_sizes(windows: np.ndarray, dictionary_content: bytes) -> np.ndarray:
    # A raw-content dictionary has no entropy tables, so only its matches affect the size.
    padded = dictionary_content + bytes(_PADDING_WORDS * windows.itemsize)
    dictionary = zstandard.ZstdCompressionDict(
        padded, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    params = zstandard.ZstdCompressionParameters(**_MATCH_SEARCH_PARAMS)
    dictionary.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress
    return np.fromiter(map(len, map(compress, windows)), np.int64, len(windows))


def _compute_evidence(gains: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return log1p of the maximum subarray sum of each text's window gains, floored at zero."""
    # Shift each text's prefix sums below all earlier ones to reset the running minimum per text.
    prefix_sums = np.cumsum(gains) - offsets_to_segment_ids(offsets) * (
        2 * np.abs(gains).sum() + 1
    )
    max_ending_here = prefix_sums - np.minimum.accumulate(prefix_sums - gains)
    return np.log1p(np.maximum(np.maximum.reduceat(max_ending_here, offsets[:-1]), 0))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _calibrate(
    evidence: np.ndarray, is_toxic: np.ndarray, prior: float
) -> tuple[float, float, float]:
    """Fit Platt scaling with classes weighted by `prior` and return (loss, intercept, slope)."""
    toxic_count = is_toxic.sum()
    ordinary_count = (~is_toxic).sum()
    weights = np.where(is_toxic, prior / toxic_count, (1 - prior) / ordinary_count)
    targets = np.where(
        is_toxic, (toxic_count + 1) / (toxic_count + 2), 1 / (ordinary_count + 2)
    )
    design = np.column_stack([np.ones_like(evidence), evidence])
    coefficients = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probabilities = _sigmoid(design @ coefficients)
        hessian = design.T * (weights * probabilities * (1 - probabilities)) @ design
        coefficients += np.linalg.pinv(hessian) @ (
            design.T @ (weights * (targets - probabilities))
        )
    logits = design @ coefficients
    return (
        float(weights @ (np.logaddexp(0, logits) - targets * logits)),
        *coefficients.tolist(),
    )
