"""Ragged array utilities on flat NumPy arrays: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to offsets (a prefix sum with a leading 0)."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each (start, size) pair."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices where any column differs from its previous value, including the first index."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs in which all columns are constant."""
    return np.append(run_starts(*columns), len(columns[0]))


def reduce_rows(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, dtype: DTypeLike = None
) -> np.ndarray:
    """Reduce each row with ``ufunc``, returning 0 for empty rows."""
    result = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype or values.dtype)
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    result[nonempty_rows] = ufunc.reduceat(
        values, offsets[nonempty_rows], dtype=result.dtype
    )
    return result


def sum_rows(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of integers. For short rows this is much faster than ``reduce_rows``."""
    return np.diff(sizes_to_offsets(values)[offsets])


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort 64-bit keys, compared as unsigned.

    ``sort`` is several times faster than ``argsort``, so each key is sorted with its index packed into the low bits.
    """
    keys, index_bits = keys.view(np.uint64), len(keys).bit_length()
    dropped_bits = max(int(keys.max(initial=0)).bit_length() + index_bits - 64, 0)
    packed = keys >> dropped_bits
    packed <<= index_bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= (1 << index_bits) - 1
    order = packed.view(np.int64)
    return order[np.argsort(keys[order], kind="stable")] if dropped_bits else order


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each row as an Arrow binary value. Spark transfers these much faster than numeric arrays."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def from_binary(column: pa.Array, dtype: DTypeLike) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary or string column into values and offsets. Nulls become empty rows."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = column.buffers()
    byte_offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, column.offset * 8
    )
    values = np.frombuffer(data_buffer, np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
