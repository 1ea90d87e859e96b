"""Utilities for validating embedding columns and converting them to matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exists, forall, lit, size


def is_valid_vector(column: str) -> Column:
    """Check that the vector is non-null and non-zero, and that all its components are finite."""
    all_finite = forall(column, lambda x: F.abs(x.cast("double")) < float("inf"))
    return coalesce(all_finite & exists(column, lambda x: x != 0), lit(False))


def common_dimension(vectors: DataFrame) -> int:
    """Return the ``embedding`` dimension, or 1 for empty input. Raise if dimensions differ."""
    min_dim, max_dim = vectors.agg(
        F.min(size("embedding")), F.max(size("embedding"))
    ).first()
    if min_dim != max_dim:
        raise ValueError(
            f"vectors of {min_dim} and of {max_dim} components cannot be compared"
        )
    return max_dim or 1


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more valid vectors of equal dimension to the rows of a float64 matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, rescaling first to avoid overflow and underflow."""
    scaled = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
