"""Sums of vectors and of their outer products."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, posexplode, sort_array, struct

from larkwood.functions.vectors import to_matrix


def sum_vectors(df: DataFrame, key: str, vector_col: str) -> DataFrame:
    """Sum a vector column element-wise per key, with partial aggregation before the shuffle."""
    elements = df.select(key, posexplode(vector_col).alias("index", "value"))
    sums = elements.groupBy(key, "index").agg(F.sum("value").alias("value"))
    sorted_elements = sort_array(collect_list(struct("index", "value")))
    return sums.groupBy(key).agg(sorted_elements["value"].alias(vector_col))


def gram_matrix(df: DataFrame, vector_col: Column | str, dim: int) -> np.ndarray:
    """Sum each vector's outer product with itself, collecting only the `dim` x `dim` result."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dim, dim))
        for batch in batches:
            matrix = to_matrix(batch.column(0))
            total += matrix.T @ matrix
        yield pa.record_batch({"index": np.arange(total.size), "value": total.ravel()})

    partial_sums = df.select(vector_col).mapInArrow(
        sum_partition, "index bigint, value double"
    )
    sums = partial_sums.groupBy("index").agg(F.sum("value").alias("value")).toArrow()
    gram = np.zeros(dim * dim)
    gram[sums["index"].to_numpy()] = sums["value"].to_numpy()
    return gram.reshape(dim, dim)
