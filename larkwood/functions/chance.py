"""Deterministic, hash-based random values.

Each value is a hash of a seed and the row's key. Unlike `rand` and `randomSplit`, it does not
depend on partitioning or row order, so reruns and retried tasks produce the same results.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, xxhash64

DEFAULT_SEED = 42

_RESOLUTION = 2**53

Key = Sequence[Column | str]


def random_bits(purpose: str, key: Key, seed: int = DEFAULT_SEED) -> Column:
    """Return 64 random bits per key. `purpose` salts the hash to keep separate uses independent."""
    return xxhash64(lit(f"{purpose}:{seed}"), *key)


def random_int_below(
    bound: Column | int, purpose: str, key: Key, seed: int = DEFAULT_SEED
) -> Column:
    """Return a uniformly distributed integer in [0, `bound`)."""
    return pmod(random_bits(purpose, key, seed), lit(bound))


def random_uniform(purpose: str, key: Key, seed: int = DEFAULT_SEED) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return random_int_below(_RESOLUTION, purpose, key, seed) / _RESOLUTION


def is_holdout(
    key: Key, fraction: float = 0.1, purpose: str = "test", seed: int = DEFAULT_SEED
) -> Column:
    """Flag approximately `fraction` of keys as holdout, sampling each independently."""
    return random_uniform(purpose, key, seed) < fraction


def random_fold(key: Key, num_folds: int, seed: int = DEFAULT_SEED) -> Column:
    """Return the key's 0-based cross-validation fold."""
    return random_int_below(num_folds, "fold", key, seed).cast("int")
