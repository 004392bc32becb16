"""Helpers for embeddings stored as Spark columns or NumPy matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_embedding() -> Column:
    """Check that `embedding` is a non-null, non-zero vector with no null or non-finite components."""
    is_finite = F.forall("embedding", lambda component: F.abs(component) < float("inf"))
    return F.coalesce(
        is_finite & F.exists("embedding", lambda component: component != 0),
        F.lit(False),
    )


def as_matrix(embeddings: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert embeddings to the rows of a float64 matrix, zero-padding each to `dim` components."""
    matrix = np.zeros((len(embeddings), dim))
    lengths = pc.list_value_length(embeddings).to_numpy()
    matrix[np.arange(dim) < lengths[:, None]] = pc.list_flatten(embeddings).to_numpy()
    return matrix


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector so that squaring it cannot overflow, using a power of two to avoid rounding error."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=-1, keepdims=True))[1])


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Normalize each vector to unit L2 norm."""
    vectors = rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)
