"""Vector operations on array columns, and Arrow/NumPy conversions for use on executors."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    forall,
    lit,
    sqrt,
    transform,
    when,
    zip_with,
)


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two vectors in double precision, or null if either is null."""
    products = zip_with(left, right, lambda x, y: x.cast("double") * y)
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)


def l2_normalize(vector: Column | str) -> Column:
    """Scale a vector to unit L2 norm in double precision. Zero vectors are unchanged."""

    def normalize(squared_norm: Column) -> Column:
        return transform(
            vector,
            lambda x: when(squared_norm > 0, x / sqrt(squared_norm)).otherwise(0.0),
        )

    return aggregate(
        vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x, normalize
    )


def is_finite_vector(vector: Column | str, dim: int) -> Column:
    """Check whether the vector contains exactly `dim` elements, all finite and non-null."""
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return coalesce((array_size(vector) == dim) & is_finite, lit(False))


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length vectors to a float64 matrix, one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow column of vectors."""
    num_rows, dim = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * dim, matrix.ravel()
    )


def l2_normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm. All-zero rows are unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1.0)
