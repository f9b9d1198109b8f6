"""Batches of texts as flat byte arrays, so that tasks work on many texts at a time."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from larkwood.llm.arrays import lengths_to_offsets

# A chunk and the arrays derived from it should stay in the processor's cache.
CHUNK_BYTES = 2**19
CHUNK_TEXTS = 2**12


def byte_lookup_table(members: bytes) -> np.ndarray:
    """A table that tells for each byte value whether it is one of `members`."""
    return np.isin(np.arange(256), list(members))


NOT_SPACE = ~byte_lookup_table(b" \t\n\v\f\r")
CODE_POINT_STARTS = ~byte_lookup_table(bytes(range(0x80, 0xC0)))


@dataclass(frozen=True)
class Texts:
    """Byte strings laid end to end: string `i` is `data[bounds[i] : bounds[i + 1]]`."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array | pa.ChunkedArray) -> "Texts":
        """The bytes of an Arrow column, with nulls as empty strings."""
        strings = strings.cast(pa.large_binary()).fill_null(b"")
        if isinstance(strings, pa.ChunkedArray):
            strings = strings.combine_chunks()
        _, offsets, data = strings.buffers()
        bounds = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
        return cls(
            np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def chunks(
        self, size: int = CHUNK_BYTES, count: int = CHUNK_TEXTS
    ) -> Iterator["Texts"]:
        """Runs of up to `count` whole strings and `size` bytes; a longer string comes alone."""
        first = 0
        while first < len(self):
            fitting = (
                np.searchsorted(self.bounds, self.bounds[first] + size, "right") - 1
            )
            end = min(max(fitting, first + 1), first + count)
            bounds = self.bounds[first : end + 1]
            yield Texts(self.data[bounds[0] : bounds[-1]], bounds - bounds[0])
            first = end

    def histograms(self) -> np.ndarray:
        """How often each string holds each byte value. Its product with a `byte_set` counts."""
        cells = np.repeat(np.arange(len(self)) * 256, self.lengths) + self.data
        return np.bincount(cells, minlength=len(self) * 256).reshape(-1, 256)

    def words(self, members: np.ndarray = NOT_SPACE) -> tuple["Texts", np.ndarray]:
        """The longest runs of bytes from a `byte_set`, and the bounds of each string's runs."""
        inside = members.take(self.data)
        joined = np.zeros(len(inside) + 1, bool)
        joined[1:-1] = inside[1:] & inside[:-1]
        joined[self.bounds] = False
        starts = np.flatnonzero(inside & ~joined[:-1])
        lasts = np.flatnonzero(inside & ~joined[1:])
        words = Texts(self.data[inside], lengths_to_offsets(lasts + 1 - starts))
        return words, np.searchsorted(starts, self.bounds)

    def numbered(self) -> np.ndarray:
        """A number for each string, the same exactly for equal strings of this batch."""
        return self.to_arrow().dictionary_encode().indices.to_numpy().astype(np.int64)

    def hashed(self) -> np.ndarray:
        """A 64-bit hash of each string."""
        coded = self.to_arrow().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )
        return hashes[coded.indices.to_numpy()]


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Equally long arrays as the fields of one struct column."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def map_texts(
    kernel: Callable[[Texts], pa.Array],
    text: Column,
    returns: str,
    count: int = CHUNK_TEXTS,
) -> Column:
    """The value that `kernel` gives each text, computed in chunks of up to `count` texts."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(chunk) for chunk in Texts.of(texts).chunks(count=count)]
        )

    apply.__name__ = kernel.__name__
    # Marked so that Spark does not run the kernel again to evaluate a filter on its result.
    return arrow_udf(apply, returns).asNondeterministic()(text)
