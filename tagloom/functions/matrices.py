"""Conversions between Arrow vector columns and NumPy matrices, for vectorized computation within a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_MAX_CELLS_PER_SLICE = 1 << 19


def as_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert vectors to a matrix with one row per vector. All vectors must be non-null and of equal length."""
    values = as_array(vectors).flatten().to_numpy(zero_copy_only=False).astype(dtype)
    return values.reshape(len(vectors), len(vectors[0]) if len(vectors) else 0)


def as_list_array(values: pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), values
    )


def as_vectors(matrix: np.ndarray) -> pa.ListArray:
    return as_list_array(
        pa.array(matrix.ravel()), np.full(len(matrix), matrix.shape[1])
    )


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def segment_sum(
    matrix: np.ndarray, segment_ids: np.ndarray, num_segments: int
) -> np.ndarray:
    """Sum the rows of ``matrix`` by segment. ``segment_ids`` holds each row's segment and must be sorted ascending."""
    totals = np.zeros((num_segments, matrix.shape[1]), matrix.dtype)
    unique_ids, start_indices = np.unique(segment_ids, return_index=True)
    totals[unique_ids] = np.add.reduceat(matrix, start_indices)
    return totals


def iter_row_slices(num_rows: int, num_cols: int) -> Iterator[slice]:
    """Yield row slices sized so that each slice's score matrix of ``num_cols`` columns fits in a few megabytes."""
    step = max(16, _MAX_CELLS_PER_SLICE // max(num_cols, 512))
    return (slice(start, start + step) for start in range(0, num_rows, step))
