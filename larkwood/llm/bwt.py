"""Multi-string Burrows-Wheeler transforms (BWT): construction, merging and repeat detection.

A BWT has one row per suffix of every string, in sorted order, holding the symbol that precedes
the suffix. Symbol 0 is the string terminator and byte `b` is encoded as `b + 1`, so texts may
contain any byte. Merging follows Holt and McMillan (2014), with longest common prefix (LCP)
lengths derived from block boundaries as in Egidi and Manzini (2017).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from larkwood.llm.arrays import lengths_to_offsets, run_start_mask
from larkwood.llm.batches import Texts

END_SYMBOL = 0

_SYMBOL_BITS = 9
_SYMBOLS_PER_KEY = 7


def transform(strings: Texts) -> np.ndarray:
    """Compute the BWT of a set of strings. Row `i` is the empty suffix of string `i`."""
    symbols = np.insert(
        strings.data.astype(np.uint16) + 1, strings.bounds[1:], END_SYMBOL
    )
    return symbols[_build_suffix_array(symbols) - 1]


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Stable-sort suffixes by prefix doubling. Each suffix ends at its string's `END_SYMBOL`."""
    size = len(symbols)
    positions = np.arange(size)
    string_ends = np.flatnonzero(symbols == END_SYMBOL)
    suffix_ends = np.repeat(string_ends, np.diff(string_ends, prepend=-1))
    keys = np.zeros(size, np.int64)
    for offset in range(_SYMBOLS_PER_KEY):
        keys = (
            keys << _SYMBOL_BITS | symbols[np.minimum(positions + offset, suffix_ends)]
        )

    ranks = np.empty(size, np.int64)
    tied = positions
    rows = positions
    depth = _SYMBOLS_PER_KEY
    while len(tied):
        order = np.argsort(keys)
        tied = tied[order]
        is_run_start = run_start_mask(keys[order])
        ranks[tied] = np.maximum.accumulate(rows * is_run_start)
        still_tied = ~(is_run_start & np.append(is_run_start[1:], True)) & (
            tied + depth <= suffix_ends[tied]
        )
        tied, rows = tied[still_tied], rows[still_tied]
        keys = ranks[tied] * size + ranks[tied + depth]
        depth *= 2
    return np.sort(ranks * size + positions) % size


@dataclass(frozen=True)
class MergedBWT:
    """The merged row order of several BWTs.

    `interleave` lists the row indices in that order. `common` is the LCP array: the length of each
    suffix's common prefix with the previous suffix, capped at the merge depth.
    """

    interleave: np.ndarray
    common: np.ndarray


class ShardedBWT:
    """The BWTs of several shards of strings, with rows and strings indexed globally."""

    def __init__(self, shards: Sequence[np.ndarray]):
        self.symbols = np.concatenate(shards)
        # Last-to-first (LF) mapping: the row of the suffix that is one symbol longer.
        self.longer = np.empty(len(self.symbols), np.int64)
        empty_suffixes = []
        for start, symbols in zip(
            lengths_to_offsets([len(shard) for shard in shards]), shards
        ):
            rows = start + np.arange(len(symbols))
            self.longer[start + np.argsort(symbols, kind="stable")] = rows
            empty_suffixes.append(rows[: np.count_nonzero(symbols == END_SYMBOL)])
        self.empty_suffixes = np.concatenate(empty_suffixes)

    def merge(self, depth: int) -> MergedBWT:
        """Interleave the rows by their first `depth` symbols, without comparing any suffixes.

        A block contains the rows that share a prefix so far. Each pass stable-sorts rows by BWT
        symbol, which orders their LF-mapped suffixes by one more symbol. The pass that first
        separates two adjacent rows gives their LCP. Only a block that has just been split can
        split others, so each pass skips all other rows.
        """
        size = len(self.symbols)
        num_strings = len(self.empty_suffixes)
        lcp = np.full(size, depth, np.int32)
        lcp[: num_strings + 1] = 0
        # A block's ID is its start position in the interleave.
        block_ids = np.full(size, num_strings, np.int32)
        indices = np.arange(size)
        block_ids[self.empty_suffixes] = indices[:num_strings]
        rows, source_blocks = indices, self.symbols
        for prefix_len in range(depth):
            symbols = self.symbols.take(rows)
            order = np.argsort(symbols, kind="stable")[
                np.count_nonzero(symbols == END_SYMBOL) :
            ]
            if not len(order):
                break
            rows = self.longer.take(rows.take(order))
            old_block_ids = block_ids.take(rows)
            starts = np.flatnonzero(
                run_start_mask(old_block_ids)
                | run_start_mask(source_blocks.take(order))
            )

            parent_ids = old_block_ids.take(starts)
            sizes = np.diff(starts, append=len(rows))
            is_first_child = run_start_mask(parent_ids)
            child_ids = (
                parent_ids + starts - np.maximum.accumulate(starts * is_first_child)
            ).astype(np.int32)
            lcp[child_ids[~is_first_child]] = prefix_len
            was_split = ~(is_first_child & np.append(is_first_child[1:], True)) | (
                prefix_len == 0
            )
            rows = rows[np.repeat(was_split, sizes)]
            block_ids[rows] = source_blocks = np.repeat(
                child_ids[was_split], sizes[was_split]
            )
            if prefix_len == 0:
                rows = np.append(self.empty_suffixes, rows)
                source_blocks = block_ids.take(rows)
        return MergedBWT(np.sort(block_ids * np.int64(size) + indices) % size, lcp)

    def locate(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each row's string ID, suffix offset and suffix length, using the LF mapping."""
        string_ids, suffix_lengths = np.empty((2, len(self.symbols)), np.int64)
        string_lengths = np.zeros(len(self.empty_suffixes), np.int64)
        rows = self.empty_suffixes
        active_ids = np.arange(len(string_lengths))
        steps = 0
        while len(rows):
            string_ids[rows], suffix_lengths[rows], string_lengths[active_ids] = (
                active_ids,
                steps,
                steps,
            )
            is_active = self.symbols[rows] != END_SYMBOL
            rows = self.longer[rows[is_active]]
            active_ids = active_ids[is_active]
            steps = steps + 1
        return string_ids, string_lengths[string_ids] - suffix_lengths, suffix_lengths
