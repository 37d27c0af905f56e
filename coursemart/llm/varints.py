"""Varint (unsigned LEB128) encoding: seven bits per byte, least significant group first."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from coursemart.llm.arrays import lengths_to_offsets, from_binary, to_binary


def pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode non-negative `values` as a binary column, with rows delimited by `bounds`."""
    sizes = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << bits
    offsets = lengths_to_offsets(sizes)
    packed = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values > 127
        packed[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        pending = np.flatnonzero(has_more)
        positions = positions[pending] + 1
        values = values[pending] >> 7
    return to_binary(packed, offsets[bounds])


def unpack(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode a column produced by `pack` into its values and bounds."""
    packed, offsets = from_binary(column, np.uint8)
    ends = np.flatnonzero(packed < 128)
    values = packed[ends].astype(np.int64)
    sizes = np.diff(ends, prepend=-1)
    for offset_from_end in range(1, sizes.max(initial=0)):
        pending = np.flatnonzero(sizes > offset_from_end)
        values[pending] = (
            values[pending] << 7 | packed[ends[pending] - offset_from_end] & 127
        )
    return values, np.searchsorted(ends, offsets)
