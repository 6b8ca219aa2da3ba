"""Helpers for reading embedding tables and converting groups of vectors to matrices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

# Spark orders NaN above infinity, so the second condition also rejects NaN.
_IS_USABLE = (
    "exists(vector, x -> x != 0) AND forall(vector, x -> abs(x) < double('Infinity'))"
)


def deduplicate_vectors(df: DataFrame, key_col: str, vector_col: str) -> DataFrame:
    """Return one ``id`` and ``vector`` per key, keeping the greatest valid vector or null if none.

    A vector is invalid if it is empty, all zeros, or has a null or non-finite element. Rows with a
    null key are dropped.
    """
    vectors_df = df.select(
        col(key_col).cast("bigint").alias("id"), col(vector_col).alias("vector")
    )
    max_valid_vector = expr(f"max(IF({_IS_USABLE}, vector, NULL)) AS vector")
    return vectors_df.filter("id IS NOT NULL").groupBy("id").agg(max_valid_vector)


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a float64 matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, rescaling first so that the squared values cannot overflow."""
    scaled = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
