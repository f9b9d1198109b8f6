"""Split texts into segments of consecutive windows that share a minimiser (smallest n-gram hash)."""

import numpy as np

from larkwood.llm.arrays import run_start_mask, mix_bits
from larkwood.llm.batches import Texts

# Hash windows one block at a time so that memory use does not grow with the longest text.
_WINDOWS_PER_BLOCK = 2**15


def split_by_minimiser(
    texts: Texts, window_size: int, ngram_size: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's minimiser, start and stop in its text, and per-text segment offsets.

    Every window of `window_size` bytes belongs to exactly one segment, whose minimiser is the
    smallest n-gram hash in the window. A text is split the same way regardless of its batch.

    In periodic text, a minimiser can persist after its n-gram leaves the window because an
    identical n-gram has entered. Such a run is split at the first of these expiries in every
    `window_size` windows. This keeps segments short and ensures that every minimiser with a
    repeated window has at least two segments.
    """
    block_results = [(np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, bool))]
    for start in range(0, len(texts.data) - window_size + 1, _WINDOWS_PER_BLOCK):
        block_results.append(
            _find_segment_boundaries(texts, start, window_size, ngram_size)
        )
    boundaries, minimisers, is_run_start = map(np.concatenate, zip(*block_results))

    text_indices = np.searchsorted(texts.bounds, boundaries, "right") - 1
    starts = boundaries - texts.bounds[text_indices]
    text_lengths = texts.lengths[text_indices]
    keep_mask = (
        is_run_start | np.roll(is_run_start, 1) | run_start_mask(starts // window_size)
    ) & (starts + window_size <= text_lengths)
    text_indices = text_indices[keep_mask]
    starts = starts[keep_mask]
    text_lengths = text_lengths[keep_mask]
    stops = np.where(
        np.roll(run_start_mask(text_indices), -1),
        text_lengths,
        np.roll(starts, -1) + window_size - 1,
    )
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    return minimisers[keep_mask].view(np.int64), starts, stops, offsets


def _find_segment_boundaries(
    texts: Texts, start: int, window_size: int, ngram_size: int
) -> tuple[np.ndarray, ...]:
    """Return one block's candidate boundaries, their minimisers and a run-start mask.

    A window is a candidate if it starts a run or if a minimal n-gram has just left the window.
    """
    lookback = min(start, 1)
    ngram_hashes = _hash_ngrams(
        texts.data[start - lookback : start + _WINDOWS_PER_BLOCK + window_size - 1],
        ngram_size,
    )
    minimisers, span = ngram_hashes, 1
    while step := min(span, window_size - ngram_size + 1 - span):
        minimisers = np.minimum(minimisers[:-step], minimisers[step:])
        span = span + step

    is_run_start = run_start_mask(minimisers)[lookback:]
    text_starts = texts.bounds[
        (start <= texts.bounds) & (texts.bounds < start + len(is_run_start))
    ]
    is_run_start[text_starts - start] = True
    minimiser_expired = np.roll(minimisers == ngram_hashes[: len(minimisers)], 1)[
        lookback:
    ]
    boundaries = np.flatnonzero(is_run_start | minimiser_expired)
    return (
        start + boundaries,
        minimisers[lookback:][boundaries],
        is_run_start[boundaries],
    )


def _hash_ngrams(data: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the `ngram_size` bytes starting at each position, using prefix doubling."""
    span = 8 if ngram_size >= 8 else 1
    sliding_view = np.ndarray(len(data) - span + 1, f"<u{span}", data, strides=1)
    hashes = sliding_view.astype(np.uint64)
    while step := min(span, ngram_size - span):
        hashes = mix_bits(hashes[:-step]) + hashes[step:]
        span = span + step
    return mix_bits(hashes)
