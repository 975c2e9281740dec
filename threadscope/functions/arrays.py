"""NumPy matrices as Arrow columns, for tasks that handle many vectors at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def list_column(matrix: np.ndarray) -> pa.ListArray:
    """One list per row of a matrix."""
    rows, width = matrix.shape
    return pa.ListArray.from_arrays(np.arange(rows + 1, dtype=np.int32) * width, matrix.ravel())


def matrix_of(column: pa.ListArray) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), len(column.flatten()) // max(len(column), 1))


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """Rows scaled to unit length; zero rows stay zero."""
    length = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(length == 0, 1, length)


def significant(x: np.ndarray, digits: int = 12) -> np.ndarray:
    """Numbers rounded to some significant digits."""
    scale = 10.0 ** (digits - 1 - np.floor(np.log10(np.where(x == 0, 1, np.abs(x)))))
    return np.round(x * scale) / scale
