"""Tokenising large batches of text with a `tokenizers` vocabulary."""

import os
import string
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from larkwood.llm.arrays import lengths_to_offsets
from larkwood.llm.batches import Texts, byte_lookup_table

_SPACE = ord(" ")

# Bytes that start no white-space character in UTF-8: printable ASCII, and most lead bytes.
_VISIBLE_LEAD_BYTES = byte_lookup_table(
    bytes([*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)])
)

_PUNCTUATION = ".,;:!?#$%&*"
_IS_PUNCTUATION = byte_lookup_table(_PUNCTUATION.encode())
_IS_LETTER = byte_lookup_table(string.ascii_letters.encode())

_WORDS_PER_STRING = 256
_STRINGS_PER_CALL = 32


class BatchTokenizer:
    """Gives the ids that the tokenizer gives each whole text, without added special tokens.

    A byte-level tokenizer never joins a space and the visible character after it to what precedes
    them, nor a punctuation mark to a letter. Texts are cut at those places, and each distinct word
    of a batch is encoded only once, which is several times faster. Others get whole texts.
    """

    def __init__(self, definition: str):
        """`definition` is the content of a tokenizer's JSON file."""
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For one run of texts after another, all their ids and the bounds of each text's."""
        chunks = list(texts.chunks())
        if not chunks or not self._splits_at_words():
            yield from map(self._encode_whole, chunks)
            return
        words, first_words = zip(*map(_pretokenize, chunks))
        coded = pa.chunked_array(words).dictionary_encode().combine_chunks()
        known = self._encode_words(Texts.of(coded.dictionary))
        for start, firsts in zip(
            lengths_to_offsets(list(map(len, words))), first_words
        ):
            ids = known.take(coded.indices[start : start + firsts[-1]])
            yield ids.values.to_numpy(), ids.offsets.to_numpy()[firsts]

    def _splits_at_words(self) -> bool:
        splitter = self._tokenizer.pre_tokenizer
        added = self._tokenizer.get_added_tokens_decoder().values()
        return (
            self._tokenizer.normalizer is None
            and isinstance(splitter, pre_tokenizers.ByteLevel)
            and splitter.use_regex
            and not splitter.add_prefix_space
            and all(token.content.isascii() for token in added)
            and all(
                set(token.content).isdisjoint(f" {_PUNCTUATION}") for token in added
            )
            and not any(token.lstrip or token.rstrip for token in added)
        )

    def _encode_whole(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        ids = []
        for chunk in texts.chunks(count=_STRINGS_PER_CALL):
            strings = chunk.to_arrow().cast(pa.large_string()).to_pylist()
            encoded = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            ids += [np.array(encoding.ids, np.uint32) for encoding in encoded]
        return np.concatenate([np.empty(0, np.uint32), *ids]), lengths_to_offsets(
            list(map(len, ids))
        )

    def _encode_words(self, words: Texts) -> pa.LargeListArray:
        """Encode many words as one string, and part their ids again by the bytes they cover."""
        opens = ~_word_start_mask(words)[words.bounds]
        opens[::_WORDS_PER_STRING] = True
        ids, _ = self._encode_whole(Texts(words.data, words.bounds[opens]))
        first_ids = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), words.bounds
        )
        return pa.LargeListArray.from_arrays(first_ids, ids)

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """A byte-level vocabulary spells each byte of a token with one character."""
        vocabulary = self._tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        return sizes


def _pretokenize(texts: Texts) -> tuple[pa.Array, np.ndarray]:
    """Pieces that are tokenised independently, and the bounds of each text's pieces."""
    cuts = _word_start_mask(texts)
    cuts[texts.bounds] = True
    marks = np.flatnonzero(_IS_PUNCTUATION.take(texts.data[1:]))
    cuts[marks[_IS_LETTER[texts.data[marks]]] + 1] = True
    words = Texts(texts.data, np.flatnonzero(cuts))
    return words.to_arrow().cast(pa.binary()), np.searchsorted(
        words.bounds, texts.bounds
    )


def _word_start_mask(texts: Texts) -> np.ndarray:
    """For each position and the end: whether a space and a visible character of one text follow."""
    starts = np.zeros(len(texts.data) + 1, bool)
    spaces = np.flatnonzero(texts.data[:-1] == _SPACE)
    starts[spaces] = _VISIBLE_LEAD_BYTES[texts.data[1:][spaces]]
    starts[texts.bounds - 1] = False
    return starts
