"""SimHash fingerprints (Charikar, 2002) and their blocking keys, as Spark expressions."""

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    explode,
    expr,
    get,
    least,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    when,
    xxhash64,
)

# Each 64-bit sum packs the counters for four bit positions into separate 16-bit lanes (SWAR).
_LANE_BITS = 16
_LANE_ONES = 0x0001_0001_0001_0001
_LOWER_LANE_SIGNS = 0x0000_8000_8000_8000
_LANE_SIGNS = _LOWER_LANE_SIGNS - 2**63

# Updating an aggregate costs more than hashing, so batch several features into each row.
_FEATURES_PER_BATCH = 4

_BLOCK_BITS = 16
_BLOCKS = 64 // _BLOCK_BITS


def compute_simhashes(df: DataFrame, features_col: str) -> DataFrame:
    """Replace an array of distinct features with its SimHash, as 64-bit words `low` and `high`.

    A bit is set if it is unset in most of the feature hashes. Rows without features are dropped,
    and the remaining columns must uniquely identify each row.
    """
    key_cols = df.drop(features_col).columns
    start = col("start")
    num_features = array_size(features_col)
    batch_starts = when(
        num_features > 0, sequence(lit(0), num_features - 1, lit(_FEATURES_PER_BATCH))
    )
    batches = df.withColumn("start", explode(batch_starts))
    offsets = range(_FEATURES_PER_BATCH)
    batch_size = col("voters")

    def build_hash_columns(prefix: str, values: list[Column]) -> dict[str, Column]:
        hashes = (
            when(batch_size > offset, xxhash64(values[offset])).otherwise(0)
            for offset in offsets
        )
        return {
            f"{prefix}_{offset}": hash_col for offset, hash_col in enumerate(hashes)
        }

    low_hashes = build_hash_columns(
        "low", [get(features_col, start + offset) for offset in offsets]
    )
    high_hashes = build_hash_columns("high", list(map(col, low_hashes)))
    return (
        batches.withColumn(
            "voters", least(num_features - start, lit(_FEATURES_PER_BATCH))
        )
        .withColumns(low_hashes | {"turnout": batch_size * _LANE_ONES})
        .withColumns(high_hashes)
        .groupBy(*key_cols)
        .agg(
            _minority_bits(list(low_hashes)).alias("low"),
            _minority_bits(list(high_hashes)).alias("high"),
        )
    )


def _minority_bits(hash_cols: list[str]) -> Column:
    """Aggregate feature batches into a mask of the bits set in fewer than half of the hashes.

    Each hash adds +1 or -1 to a counter, so its magnitude grows only as about the square root of
    the feature count. A lane can therefore handle tens of millions of features without overflow.
    """
    sign_bits = []
    for bit in range(_LANE_BITS):
        set_counts_sql = " + ".join(
            f"(shiftrightunsigned({name}, {bit}) & {_LANE_ONES})" for name in hash_cols
        )
        counters = expr(f"sum(shiftleft({set_counts_sql}, 1) - turnout)")
        # The offset cancels the borrows that negative counters propagate into higher lanes.
        lanes = (counters + _LOWER_LANE_SIGNS).bitwiseXOR(_LOWER_LANE_SIGNS)
        sign_bits.append(
            shiftrightunsigned(lanes.bitwiseAND(_LANE_SIGNS), _LANE_BITS - 1 - bit)
        )
    return reduce(lambda acc, bits: acc.bitwiseOR(bits), sign_bits)


def simhash_blocking_keys(*words: Column) -> Column:
    """Return an array with one key per pair of the four 16-bit blocks in each fingerprint word.

    Up to two differing bits in a word leave at least two blocks unchanged. By the pigeonhole
    principle, two-word fingerprints within Hamming distance 5 always share a key. Unrelated
    fingerprints collide with a probability of about 1 in 4e8.
    """

    def extract_block(word: Column, index: int) -> Column:
        return shiftrightunsigned(word, index * _BLOCK_BITS).bitwiseAND(
            2**_BLOCK_BITS - 1
        )

    pairs = [
        shiftleft(extract_block(word, first), _BLOCK_BITS).bitwiseOR(
            extract_block(word, second)
        )
        for word in words
        for first, second in combinations(range(_BLOCKS), 2)
    ]
    return array(
        *(
            pair.bitwiseOR(table_id << 2 * _BLOCK_BITS)
            for table_id, pair in enumerate(pairs)
        )
    )
