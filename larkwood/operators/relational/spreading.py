"""Repartition DataFrames based on row count."""

from pyspark.sql import DataFrame

from larkwood.limits import compute_task_count

_LEAST_ROWS_PER_TASK = 50_000
_MOST_ROWS_PER_TASK = 500_000


def estimate_partition_count(df: DataFrame) -> int:
    """Return a partition count that keeps rows per partition bounded. Triggers a count of `df`."""
    return compute_task_count(
        df.sparkSession, df.count(), _LEAST_ROWS_PER_TASK, _MOST_ROWS_PER_TASK
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` into partitions of bounded size. Triggers a count of `df`.

    Spark sizes partitions by compressed bytes, but narrow rows use many times that in a hash table
    or sort. A subsequent aggregation or window on the same keys needs no additional shuffle.
    """
    return df.repartition(estimate_partition_count(df), *keys)
