"""Convert between Arrow arrays of equal-length lists and NumPy matrices for vectorized batch operations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert a list array to a matrix with one row per list. The array must be non-empty and have no nulls."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def to_lists(matrix: np.ndarray, value_type: pa.DataType) -> pa.Array:
    """Convert a matrix to a list array with one list per row. Masked values become nulls."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), value_type))
