"""Vectorized conversions between equal-length Arrow lists and NumPy matrices."""

import numpy as np
import pyarrow as pa


def lists_to_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one row per list."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), width)


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    row_count, width = matrix.shape
    offsets = np.arange(row_count + 1, dtype=np.int32) * width
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_indicator_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Multi-hot encode lists of column indices as a boolean matrix with one row per list."""
    indicator = np.zeros((len(lists), width), bool)
    row_indices = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    indicator[row_indices, lists.flatten().to_numpy()] = True
    return indicator
