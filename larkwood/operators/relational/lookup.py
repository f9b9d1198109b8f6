"""Join large, skewed DataFrames to lookup tables with one or a few rows per key."""

import copy
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    FloatType,
    IntegralType,
    StringType,
    StructType,
)

from larkwood.functions.numbers import sum_or_zero
from larkwood.limits import BROADCAST_BYTES
from larkwood.sources.scratch import materialize, ensure_materialized

# Keys with at least this fraction of the rows are salted, so there are at most 1,000 hot keys.
_HOT_KEY_FRACTION = 0.001

# When hot keys cannot be detected, every key is salted and the table is replicated this many times.
_DEFAULT_SALT_BUCKETS = 32

_WORD_BYTES = 8


class Lookup:
    """A lookup table with no hot keys, materialized and sized once for reuse across joins.

    The table is broadcast if its size is within `BROADCAST_BYTES`. Otherwise both sides are
    shuffled, and hot keys are salted across all partitions.
    """

    def __init__(self, df: DataFrame):
        self.table = materialize(df)
        row_bytes = _variable_length_bytes(struct("*"), df.schema)
        self.count, self.size = self.table.agg(
            count("*"), sum_or_zero(row_bytes)
        ).first()
        self.is_small = self.size <= BROADCAST_BYTES.of(df.sparkSession)

    def renamed(self, **new_names: str) -> "Lookup":
        """Return a copy with columns renamed, specified as `old="new"`."""
        lookup = copy.copy(self)
        lookup.table = self.table.toDF(
            *(new_names.get(name, name) for name in self.table.columns)
        )
        return lookup

    def forget_rows(self) -> None:
        """Drop the table reference so its storage can be freed. Keep the statistics for `revised`."""
        del self.table

    def revised(self, df: DataFrame) -> "Lookup":
        """Return a lookup for `df` that reuses this table's statistics. `df` must be no larger."""
        lookup = copy.copy(self)
        lookup.table = materialize(df)
        return lookup

    def join(
        self, df: DataFrame, on: str | Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join `df` (the left side) to this table with an inner, left, semi or anti join.

        If the table is too large to broadcast, `df` is first scanned for hot keys. In that case,
        `df` is materialized to avoid computing it twice, unless it is a plain scan.
        """
        return _join_sequentially(
            df, [(self, [on] if isinstance(on, str) else list(on))], how
        )

    def join_unsorted(
        self, df: DataFrame, on: str | Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Like `join`, but for wide rows: `df` is read once and never sorted, so it cannot spill.

        Skew handling is left to adaptive query execution.
        """
        return df.join(
            self.table.hint("broadcast" if self.is_small else "shuffle_hash"), on, how
        )

    def join_stream(self, df: DataFrame, on: str, how: str, salt_by: str) -> DataFrame:
        """Like `join`, but for a streaming DataFrame, whose hot keys are not known in advance.

        If the table is too large to broadcast, every key is salted with a hash of `salt_by`.
        """
        if self.is_small:
            return self.join(df, on, how)
        salt = pmod(F.hash(salt_by), lit(_DEFAULT_SALT_BUCKETS))
        return _salted_join(df, salt, self.table, lit(_DEFAULT_SALT_BUCKETS), [on], how)


def join_each(df: DataFrame, how: str = "inner", /, **tables: Lookup) -> DataFrame:
    """Join several tables, passed as `join_key=lookup`, with a single scan for hot keys."""
    return _join_sequentially(
        df, [(lookup, [key]) for key, lookup in tables.items()], how
    )


def _join_sequentially(
    df: DataFrame, joins: list[tuple[Lookup, list[str]]], how: str
) -> DataFrame:
    shuffle_join_keys = [keys for lookup, keys in joins if not lookup.is_small]
    if shuffle_join_keys:
        df = ensure_materialized(df)
        hashes_df = df.select(
            *(_key_hash(df, keys).alias(keys[0]) for keys in shuffle_join_keys)
        )
        hot_hashes_per_join = iter(
            hashes_df.freqItems(hashes_df.columns, _HOT_KEY_FRACTION).first()
        )
    for lookup, keys in joins:
        if lookup.is_small:
            df = df.join(broadcast(lookup.table), keys, how)
        else:
            df = _skew_join(df, lookup.table, keys, next(hot_hashes_per_join), how)
    return df


def _variable_length_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's size in Spark's binary row format, excluding its fixed 8-byte slot."""
    if isinstance(kind, StructType):
        fixed_bytes = lit(_WORD_BYTES * (len(kind) + 1)).cast("long")
        variable_fields = (
            field for field in kind if not _is_fixed_width(field.dataType)
        )
        return sum(
            (
                _variable_length_bytes(value[field.name], field.dataType)
                for field in variable_fields
            ),
            fixed_bytes,
        )
    if isinstance(kind, StringType | BinaryType):
        payload_bytes = octet_length(value).cast("long")
    elif not isinstance(kind, ArrayType):
        raise TypeError(f"cannot measure values of type {kind}")
    elif _is_fixed_width(kind.elementType):
        element_bytes = 4 if kind.elementType == FloatType() else _WORD_BYTES
        payload_bytes = array_size(value).cast("long") * element_bytes
    else:
        sizes = transform(
            value,
            lambda item: _variable_length_bytes(item, kind.elementType) + _WORD_BYTES,
        )
        payload_bytes = aggregate(
            sizes, lit(0).cast("long"), lambda acc, size: acc + size
        )
    return coalesce(payload_bytes + 2 * _WORD_BYTES, lit(0))


def _is_fixed_width(kind: DataType) -> bool:
    return isinstance(kind, AtomicType) and not isinstance(
        kind, StringType | BinaryType
    )


def _key_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join key so that equal int and bigint values have the same hash."""
    is_integral = {
        key: isinstance(df.schema[key].dataType, IntegralType) for key in keys
    }
    return xxhash64(
        *(col(key).cast("long") if is_integral[key] else key for key in keys)
    )


def _skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    hot_hashes: list[int],
    how: str,
) -> DataFrame:
    """Run a shuffle join, salting keys whose hash is in `hot_hashes` across all partitions."""
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Salting by input partition distributes even identical rows and is stable across task retries.
    salt = when(_key_hash(df, keys).isin(hot_hashes), spark_partition_id() % num_salts)
    num_replicas = when(_key_hash(lookup_df, keys).isin(hot_hashes), num_salts)
    return _salted_join(
        df, salt.otherwise(0), lookup_df, num_replicas.otherwise(1), keys, how
    )


def _salted_join(
    df: DataFrame,
    salt: Column,
    lookup_df: DataFrame,
    num_salts: Column,
    keys: list[str],
    how: str,
) -> DataFrame:
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    ).hint("merge")
    return (
        df.withColumn("_salt", salt)
        .join(replicated_df, [*keys, "_salt"], how)
        .drop("_salt")
    )
