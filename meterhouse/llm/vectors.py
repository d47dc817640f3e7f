"""Embedding vector utilities for Spark and NumPy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_vector(name: str) -> Column:
    """Check that a vector is valid for cosine similarity: non-null, non-empty, nonzero and finite in every component."""
    all_finite_sql = f"forall({name}, value -> abs(value) < double('infinity'))"
    return F.expr(
        f"coalesce({all_finite_sql} AND exists({name}, value -> value != 0), false)"
    )


def to_unit_vectors(vectors: pa.Array) -> np.ndarray:
    """Convert nonzero vectors of the same dimension to a float64 matrix with L2-normalised rows."""
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.float64)
    # Scaling by a power of two is exact, and prevents overflow and underflow when components are squared.
    return normalise_rows(
        np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    )


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving zero rows unchanged."""
    norms = np.sqrt((matrix * matrix).sum(axis=-1, keepdims=True))
    return matrix / np.where(norms > 0, norms, 1)


def top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's ``k`` highest scores, in descending order of score."""
    k = min(k, scores.shape[1])
    indices = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    return np.take_along_axis(
        indices,
        np.argsort(-np.take_along_axis(scores, indices, 1), axis=1, kind="stable"),
        1,
    )
