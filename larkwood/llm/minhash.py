"""Word shingling and b-bit MinHash signatures (Li and König, 2010)."""

import numpy as np

from larkwood.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    offsets_to_segment_ids,
    expand_ranges,
    mix_bits,
)
from larkwood.llm.batches import Texts

SYMBOL_BITS = 10
CHUNK_SYMBOLS = 6
PARITY_WORDS = 8

_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the ASCII-lowercased `width`-word shingles. Fewer words form a single shingle."""
    words = text.lower().split()
    return set(zip(*(words[shift:] for shift in range(min(width, len(words))))))


def compute_shingle_hashes(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash per shingle in each text's `shingle_set`, and the per-text offsets."""
    words, word_offsets = Texts(_LOWER_CASE.take(texts.data), texts.bounds).words()
    word_hashes = words.hashed()
    word_counts = np.diff(word_offsets)
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    starts = expand_ranges(word_offsets[:-1], shingle_counts)
    ends = np.repeat(word_offsets[1:], shingle_counts)
    hashes = np.zeros(len(starts), np.uint64)
    for step in range(width):
        hashes = mix_bits(
            hashes
            + word_hashes.take(starts + step, mode="clip") * (starts + step < ends)
        )

    offsets = lengths_to_offsets(shingle_counts)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    distinct_indices = np.flatnonzero(run_start_mask(hashes) | run_start_mask(ends))
    return hashes[distinct_indices], np.searchsorted(distinct_indices, offsets)


def compute_minhash_signatures(
    hashes: np.ndarray, offsets: np.ndarray, num_chunks: int, seed: int
) -> np.ndarray:
    """Return each set's signature as `num_chunks` 64-bit integers.

    Each chunk packs `CHUNK_SYMBOLS` MinHash values, reduced to `SYMBOL_BITS` bits each.
    """
    is_nonempty = np.diff(offsets) > 0
    starts = offsets[:-1][is_nonempty]
    hashes32 = (hashes >> np.uint64(32)).astype(np.uint32)
    permutation_params = np.random.default_rng(seed).integers(
        2**32, size=(num_chunks * CHUNK_SYMBOLS, 2)
    )
    minima = np.empty((len(permutation_params), len(starts)), np.uint64)
    permuted = np.empty_like(hashes32)
    for minimum, (mask, multiplier) in zip(
        minima, permutation_params.astype(np.uint32)
    ):
        np.bitwise_xor(hashes32, mask, out=permuted)
        permuted *= multiplier | 1
        minimum[:] = np.minimum.reduceat(permuted, starts)

    symbols = (mix_bits(mix_bits(minima)) >> np.uint64(64 - SYMBOL_BITS)).astype(
        np.int64
    )
    symbols_by_chunk = symbols.T.reshape(len(starts), num_chunks, CHUNK_SYMBOLS)
    signatures = np.zeros((len(is_nonempty), num_chunks), np.int64)
    signatures[is_nonempty] = (
        symbols_by_chunk << SYMBOL_BITS * np.arange(CHUNK_SYMBOLS)
    ).sum(axis=2)
    return signatures


def compute_parity_bitmaps(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a parity bitmap for each set, built by toggling one bit per element.

    Shared elements cancel out, so the Hamming distance between two bitmaps is a lower bound on the
    size of the sets' symmetric difference (Sandes, Teodoro and Melo, 2017).
    """
    num_sets = len(offsets) - 1
    num_bits = 64 * PARITY_WORDS
    bit_indices = offsets_to_segment_ids(offsets) * num_bits + (
        hashes % np.uint64(num_bits)
    ).astype(np.int64)
    is_odd = np.bincount(bit_indices, minlength=num_sets * num_bits) % 2 == 1
    return np.packbits(is_odd).view(np.int64).reshape(num_sets, PARITY_WORDS)
