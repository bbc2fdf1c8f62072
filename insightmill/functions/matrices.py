"""Conversions between Arrow list columns and numpy matrices, for use inside tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty column of equally long lists as a matrix with one row per list."""
    return np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as a list column."""
    rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Every row scaled to length 1; zero rows stay zero."""
    lengths = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(lengths > 0, lengths, 1)


def sum_rows_by(groups: np.ndarray, matrix: np.ndarray, group_count: int) -> np.ndarray:
    """Row ``g`` of the result adds up the rows of ``matrix`` whose group is ``g``."""
    return np.column_stack(
        [np.bincount(groups, column, group_count) for column in matrix.T]
    )


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For every number in the ranges ``starts[i]:stops[i]``, in order: its ``i`` and the number itself."""
    owners = np.repeat(np.arange(len(starts)), stops - starts)
    return owners, np.arange(len(owners)) + (stops - np.cumsum(stops - starts))[owners]
