"""Bit-sliced Hamming distance, comparing one fingerprint with 64 others at a time.

Each block of 64 fingerprints is transposed into bit planes: word `b` holds bit `b` of every
fingerprint, one per lane. The distance counters use the same layout, so a single bitwise operation
updates all 64 lanes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from coursemart.llm.arrays import enumerate_ragged

BITS = LANES = 64

# Number of fingerprint-to-block comparisons held in memory at once.
_CHUNK_SIZE = 1 << 14
_ALL_LANES_MASK = ~np.uint64(0)
_LANE_PREFIX_MASKS = np.array(
    [(1 << lanes) - 1 for lanes in range(LANES + 1)], np.uint64
)


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack bits into 64-bit words. Inverse of `unpack_bits`."""
    return np.packbits(bits.ravel(), bitorder="little").view("<u8")


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Return bit planes, where element [b, k] holds bit `b` of each fingerprint in block `k`."""
    bits = unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES)))
    return pack_bits(bits.T).reshape(BITS, -1)


def _find_matching_lanes(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with the active lanes of its block; return (comparison, lane) matches."""
    # Bias the counters so they overflow exactly when a distance exceeds the radius.
    width = max(radius.bit_length(), 1)
    bias = (1 << width) - 1 - radius
    counters = [
        np.full(len(probes), _ALL_LANES_MASK * (bias >> level & 1))
        for level in range(width)
    ]
    comparison_idx = np.arange(len(probes))
    for bit in range(0, BITS, 2):
        diff0, diff1 = (
            planes[b, blocks] ^ (probes >> b & 1) * _ALL_LANES_MASK
            for b in (bit, bit + 1)
        )
        partial_sum = diff0 ^ diff1
        carry = diff0 & diff1 | partial_sum & counters[0]
        counters[0] ^= partial_sum
        for level in range(1, width):
            counters[level], carry = counters[level] ^ carry, counters[level] & carry
        lane_masks = lane_masks & ~carry
        if not lane_masks.all():
            active_idx = np.flatnonzero(lane_masks)
            state = comparison_idx, probes, blocks, lane_masks, *counters
            comparison_idx, probes, blocks, lane_masks, *counters = (
                values[active_idx] for values in state
            )
        if not len(comparison_idx):
            break
    match_idx, lanes = np.nonzero(unpack_bits(lane_masks))
    return comparison_idx[match_idx], lanes


def find_pairs_within_radius(
    fingerprints: np.ndarray, starts: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs (i, j) with `starts[i] <= j < ends[i]` and Hamming distance <= `radius`.

    A carry-save adder processes two planes at a time. A block is pruned as soon as all its lanes
    have overflowed, which takes about a quarter of the planes for unrelated fingerprints.
    """
    planes = to_bit_planes(fingerprints)
    block_counts = np.where(starts < ends, (ends - 1) // LANES - starts // LANES + 1, 0)
    split_points = np.flatnonzero(np.diff(np.cumsum(block_counts) // _CHUNK_SIZE)) + 1
    for chunk in np.split(np.arange(len(fingerprints)), split_points):
        chunk_positions, block_offsets = enumerate_ragged(block_counts[chunk])
        probe_idx = chunk[chunk_positions]
        blocks = starts[probe_idx] // LANES + block_offsets
        low, high = (
            np.clip(bounds[probe_idx] - blocks * LANES, 0, LANES)
            for bounds in (starts, ends)
        )
        lane_masks = _LANE_PREFIX_MASKS[high] & ~_LANE_PREFIX_MASKS[low]
        match_idx, lanes = _find_matching_lanes(
            planes, fingerprints[probe_idx], blocks, lane_masks, radius
        )
        yield probe_idx[match_idx], blocks[match_idx] * LANES + lanes
