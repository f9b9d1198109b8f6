"""Apply user-defined Python functions to rows or groups using Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larkwood.functions.vectors import to_matrix

Chunk = Mapping[str, np.ndarray]
GroupFunction = Callable[[object, Iterator[Chunk]], Iterable[Chunk]]
VectorFunction = Callable[[np.ndarray], float | None]

_OUTPUT_BATCH_ROWS = 10_000


def map_vectors(
    df: DataFrame,
    columns: Sequence[str],
    func: VectorFunction,
    output_col: str = "value",
) -> DataFrame:
    """Add `output_col` by applying `func` to each row's `columns`, passed as an array of doubles.

    Nulls are passed as NaN. Rows for which `func` returns None are dropped.
    """

    @arrow_udf("double")
    def apply_func(vectors: pa.Array) -> pa.Array:
        return pa.array(map(func, to_matrix(vectors)), pa.float64())

    # Mark the UDF nondeterministic so Spark does not evaluate it again for the filter.
    vector_udf = apply_func.asNondeterministic()
    vector = F.array(*columns).cast("array<double>")
    return df.withColumn(output_col, vector_udf(vector)).where(
        col(output_col).isNotNull()
    )


def flat_map_groups(
    df: DataFrame,
    key: str,
    order: Sequence[Column | str],
    func: GroupFunction,
    schema: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Call `func(key_value, chunks)` once per group and return its output with the group key.

    A chunk maps column names to equal-length NumPy arrays. `func` receives all of the group's rows
    sorted by `order`, and yields any number of chunks matching `schema`. Groups are streamed from
    Spark's external sort in bounded chunks and are never fully loaded into memory.
    `num_partitions` defaults to the session's shuffle partition count.
    """
    output_schema = StructType([df.schema[key], *StructType.fromDDL(schema)])
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        keys, chunks = [], []
        for key_value, keyed_chunks in groupby(
            _iter_key_chunks(batches, key), itemgetter(0)
        ):
            for chunk in func(key_value, map(itemgetter(1), keyed_chunks)):
                num_rows = len(chunk[arrow_schema.names[1]])
                if num_rows:
                    keys += [key_value] * num_rows
                    chunks.append(chunk)
                if len(keys) >= _OUTPUT_BATCH_ROWS:
                    yield _to_batch(keys, chunks, arrow_schema)
                    keys, chunks = [], []
        if keys:
            yield _to_batch(keys, chunks, arrow_schema)

    partitioned_df = (
        df.repartition(key)
        if num_partitions is None
        else df.repartition(num_partitions, key)
    )
    return partitioned_df.sortWithinPartitions(key, *order).mapInArrow(
        process_partition, output_schema
    )


def _iter_key_chunks(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[tuple[object, Chunk]]:
    for batch in batches:
        value_cols = [name for name in batch.schema.names if name != key]
        arrays = {
            name: batch[name].to_numpy(zero_copy_only=False) for name in value_cols
        }
        key_runs = pc.run_end_encode(batch[key])
        run_ends = key_runs.run_ends.to_pylist()
        for key_value, start, end in zip(
            key_runs.values.to_pylist(), [0, *run_ends], run_ends
        ):
            yield key_value, {name: array[start:end] for name, array in arrays.items()}


def _to_batch(keys: list, chunks: list[Chunk], schema: pa.Schema) -> pa.RecordBatch:
    values = [
        np.concatenate([chunk[name] for chunk in chunks]) for name in schema.names[1:]
    ]
    return pa.record_batch([keys, *values], schema=schema)
