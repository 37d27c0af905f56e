"""NumPy helpers for ragged arrays, stored as a flat array of values plus sequence offsets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike

# 2^64 divided by the golden ratio: an odd multiplier that mixes bits well.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: ArrayLike) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def enumerate_ragged(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's sequence index and its position within that sequence."""
    seq_ids = np.repeat(np.arange(len(lengths)), lengths)
    return seq_ids, np.arange(len(seq_ids)) - np.repeat(
        lengths_to_offsets(lengths)[:-1], lengths
    )


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap a ragged array as an Arrow binary column without copying the values."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary(column: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a binary column with no nulls. Inverse of `to_binary`."""
    column = column.cast(pa.large_binary())
    itemsize = np.dtype(dtype).itemsize
    _, byte_offsets, data = column.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64, len(column) + 1, 8 * column.offset
    )
    offsets = (byte_offsets - byte_offsets[0]) // itemsize
    return np.frombuffer(data or b"", dtype, offsets[-1], byte_offsets[0]), offsets
