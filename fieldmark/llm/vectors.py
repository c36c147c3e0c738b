"""Embedding helpers for Spark columns and for Arrow arrays within tasks."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, forall, lit, transform, when

from fieldmark.llm.batches import lists_to_matrix


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-null with no null, NaN or infinite values. Never returns null."""
    # In Spark, NaN is larger than infinity.
    return coalesce(forall(vector, lambda x: F.abs(x) < float("inf")), lit(False))


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``, clamped to the long range.

    Returns null unless the whole vector is finite.
    """
    quantized = transform(vector, lambda x: floor(x.cast("double") * scale))
    return when(is_finite(vector), quantized)


def group_indices_by_length(vectors: pa.Array) -> list[np.ndarray]:
    """Return the indices of the vectors, grouped by vector length."""
    lengths = vectors.value_lengths().to_numpy()
    return [np.flatnonzero(lengths == length) for length in np.unique(lengths)]


def l2_normalize(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Normalize vectors to unit L2 norm, rescaling first to avoid overflow and underflow."""
    matrix = lists_to_matrix(vectors).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
