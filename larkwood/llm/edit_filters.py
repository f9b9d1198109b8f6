"""Blocking keys and sketches for word-level edit distance joins, with no false negatives."""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    bit_count,
    call_function,
    coalesce,
    floor,
    get,
    lit,
    octet_length,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

# At typical thresholds, a larger n would require using nearly every n-gram as a key.
_NGRAM_WORDS = 3
_LENGTH_BITS = 12

_PARITY_FIELDS = [f"parity_{index}" for index in range(4)]


def ngram_blocking_keys(words: Column, percent: int) -> Column:
    """Return blocking keys such that sequences at least `percent` similar always share a key.

    Each word yields one n-gram, and an edit changes at most `n` of them. Under a global ordering,
    only changed n-grams can precede the first one that two similar sequences share. It is therefore
    enough to index a prefix one longer than the maximum number changed (prefix filtering;
    Chaudhuri, Ganti and Kaushik, 2006). N-grams of long words sort first, as they rarely match by
    chance.
    """
    n = min(_NGRAM_WORDS, 99 // max(100 - percent, 1))
    offsets = [i - n // 2 for i in range(n)]

    def build_key(word: Column, position: Column) -> Column:
        ngram = [
            get(words, position + offset) if offset else word for offset in offsets
        ]
        length = reduce(add, (coalesce(octet_length(token), lit(0)) for token in ngram))
        rank = shiftleft(-length.cast("long"), 64 - _LENGTH_BITS)
        return rank.bitwiseOR(shiftrightunsigned(xxhash64(*ngram), _LENGTH_BITS))

    max_changed = floor(size(words).cast("long") * n * (100 - percent) / 100).cast(
        "int"
    )
    return array_distinct(
        F.slice(sort_array(transform(words, build_key)), 1, max_changed + 1)
    )


def parity_bits(words: Column) -> Column:
    """Hash each word to the bit position it flips in a `parity_sketch`."""
    return transform(
        words, lambda word: F.hash(word).bitwiseAND(64 * len(_PARITY_FIELDS) - 1)
    )


def parity_sketch(bits: Column) -> Column:
    """Build a bitmap (a struct of longs) of the `bits` that occur an odd number of times."""
    zero = lit(0).cast("long")
    one = lit(1).cast("long")

    def build_field(index: int) -> Column:
        def flip_bit(acc: Column, bit: Column) -> Column:
            flipped = acc.bitwiseXOR(
                call_function("shiftleft", one, bit.bitwiseAND(63))
            )
            return when(shiftright(bit, 6) == index, flipped).otherwise(acc)

        return aggregate(bits, zero, flip_bit)

    return struct(
        *(build_field(index).alias(name) for index, name in enumerate(_PARITY_FIELDS))
    )


def parity_distance(sketch: Column, other: Column) -> Column:
    """Return the Hamming distance: at most 2 per substitution and 1 per insertion or deletion."""
    bit_counts = (
        bit_count(sketch[name].bitwiseXOR(other[name])) for name in _PARITY_FIELDS
    )
    return reduce(add, bit_counts)
