"""Array-backed SentencePiece vocabulary with vectorized Viterbi search.

For a unigram model, the best path has the highest total piece score. For a BPE model, it is the
unique path on which applying BPE to any two adjacent pieces yields those same two pieces; this is
equivalent to applying BPE to the whole word. In both cases the ids match those that the model was
trained with.

Words of equal length are processed as a batch, one character per step. Very long words, such as
gene sequences or lines of dashes, are split into fixed-size chunks that are batched the same way.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import cache

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

from coursemart.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets

# Sentinel id for a missing piece. It selects the extra trailing element of arrays indexed by id.
NONE = -1

# SentencePiece scores an unknown character this far below its rarest piece.
UNKNOWN_PENALTY = 10.0

# Chunk size in characters. Longer words are searched in chunks.
STRETCH = 128

# Separator just past the Unicode range. No piece contains it, so no piece can span it.
NO_CHARACTER = 0x110000

_PAIR_BITS, _SIEVE_SHIFT = 11, 44

# State needed to resume a search: the best scores and backpointers of the most recent prefixes.
_State = tuple[tuple[float, ...], tuple[int, ...]]


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _hash_characters(characters: np.ndarray) -> np.ndarray:
    hashes = (characters.astype(np.uint64) + 1) * GOLDEN_RATIO_64
    return (hashes ^ hashes >> 31) * GOLDEN_RATIO_64


def _pair_slots(characters: np.ndarray) -> np.ndarray:
    low_bits = characters & (1 << _PAIR_BITS) - 1
    return low_bits[:-1] << _PAIR_BITS | low_bits[1:]


def _trace_bpe_merges(
    piece: str, scores: Mapping[str, float]
) -> list[tuple[str, str, float]]:
    """Trace BPE on `piece`, recording (first part, last part, merge score) before each merge."""
    parts, steps = list(piece), []
    while True:
        pair_scores = [
            scores.get(left + right, -math.inf) for left, right in zip(parts, parts[1:])
        ]
        best_score = max(pair_scores, default=-math.inf)
        steps.append((parts[0], parts[-1], best_score))
        if best_score == -math.inf:
            return steps
        merge_idx = pair_scores.index(best_score)
        parts[merge_idx : merge_idx + 2] = [parts[merge_idx] + parts[merge_idx + 1]]


class PieceTable:
    """Lookup tables for the normal pieces, {text: (id, score)}, of a vocabulary of `size` ids."""

    def __init__(
        self,
        pieces: Mapping[str, tuple[int, float]],
        size: int,
        unknown_id: int,
        is_bpe: bool,
    ):
        self.unknown = unknown_id
        self.merging = is_bpe
        self.longest = max(map(len, pieces))
        if is_bpe:
            pieces = self._trace_merges(pieces, size)
        ids, scores = map(np.array, zip(*pieces.values()))
        self.scores = np.full(size + 1, -np.inf)
        self.scores[ids] = scores
        self.scores[unknown_id] = scores.min() - UNKNOWN_PENALTY
        self.lengths = np.ones(size + 1, np.int64)
        self.lengths[ids] = lengths = np.array([len(piece) for piece in pieces])

        characters = to_code_points("".join(pieces))
        bounds = lengths_to_offsets(lengths)
        self.hashes = np.zeros(size + 1, np.uint64)
        for offset in range(self.longest):
            is_active = lengths > offset
            char_hashes = _hash_characters(characters[bounds[:-1][is_active] + offset])
            self.hashes[ids[is_active]] = (
                self.hashes[ids[is_active]] * GOLDEN_RATIO_64 + char_hashes
            )
        self.shifts = GOLDEN_RATIO_64 ** self.lengths.astype(np.uint64)
        self.sorted_ids = ids[np.argsort(self.hashes[ids])].astype(np.int32)
        self.sorted_keys = self.hashes[self.sorted_ids]
        self.sieve = np.zeros(1 << 64 - _SIEVE_SHIFT, bool)
        self.sieve[self.sorted_keys >> _SIEVE_SHIFT] = True
        self.verdicts = np.full(len(self.sieve), NONE, np.int64)
        self.joinable = np.zeros(1 << 2 * _PAIR_BITS, bool)
        self.joinable[np.delete(_pair_slots(characters), bounds[1:-1] - 1)] = True

    def _trace_merges(self, pieces: Mapping[str, tuple[int, float]], size: int) -> dict:
        """Store the `_trace_bpe_merges` steps of pieces reachable by BPE, and return those pieces."""
        shape = size + 1, self.longest
        self.first_parts, self.last_parts = (
            np.full(shape, NONE, np.int32) for _ in range(2)
        )
        self.merge_scores = np.full(shape, -np.inf, np.float32)
        scores = {piece: score for piece, (_, score) in pieces.items()}
        ids = {piece: piece_id for piece, (piece_id, _) in pieces.items()}
        reachable_pieces = {}
        for piece, piece_id in ids.items():
            first_parts, last_parts, merge_scores = zip(
                *_trace_bpe_merges(piece, scores)
            )
            if first_parts[-1] == piece:
                reachable_pieces[piece] = pieces[piece]
                self.first_parts[piece_id, : len(merge_scores)] = [
                    ids.get(part, NONE) for part in first_parts
                ]
                self.last_parts[piece_id, : len(merge_scores)] = [
                    ids.get(part, NONE) for part in last_parts
                ]
                self.merge_scores[piece_id, : len(merge_scores)] = merge_scores
        return reachable_pieces

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Look up piece ids by hash. A bitmap prefilter skips the binary search for most misses."""
        ids = np.full(hashes.size, NONE, np.int32)
        candidates = np.flatnonzero(self.sieve[(hashes >> _SIEVE_SHIFT).view(np.int64)])
        codes, unique_hashes = pd.factorize(hashes.ravel()[candidates])
        slots = np.searchsorted(self.sorted_keys[:-1], unique_hashes)
        matched_ids = np.where(
            self.sorted_keys[slots] == unique_hashes, self.sorted_ids[slots], NONE
        )
        ids[candidates] = matched_ids[codes]
        return ids.reshape(hashes.shape)

    def word_bounds(
        self, characters: np.ndarray, text_bounds: np.ndarray
    ) -> np.ndarray:
        """Return word boundaries, splitting between characters that are not adjacent in any piece."""
        is_boundary = np.ones(len(characters) + 1, bool)
        is_boundary[1:-1] = ~self.joinable[_pair_slots(characters)]
        is_boundary[text_bounds] = True
        return np.flatnonzero(is_boundary)

    def _stay_apart(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Evaluate `_replay_merges` for pairs of ids, caching the most recent results."""
        pairs = left_ids.astype(np.int64) << 32 | right_ids
        slots = (pairs.view(np.uint64) * GOLDEN_RATIO_64 >> _SIEVE_SHIFT).view(np.int64)
        entries = self.verdicts[slots]
        if len(misses := np.flatnonzero(entries >> 1 != pairs)):
            codes, unique_pairs = pd.factorize(pairs[misses])
            entries[misses] = (
                pairs[misses] << 1 | self._replay_merges(unique_pairs)[codes]
            )
            self.verdicts[slots[misses]] = entries[misses]
        return entries & 1 == 1

    def _replay_merges(self, pairs: np.ndarray) -> np.ndarray:
        """Check whether BPE completes both pieces before a cross-boundary merge scores highest."""
        left_idx = (pairs >> 32) * self.longest
        right_idx = (pairs & 0xFFFFFFFF) * self.longest
        is_separate = np.zeros(len(pairs), bool)
        active_pairs = np.arange(len(pairs))
        while len(active_pairs):
            last = self.last_parts.take(left_idx)
            first = self.first_parts.take(right_idx)
            merged_ids = self.find(
                self.hashes[last] * self.shifts[first] + self.hashes[first]
            )
            cross_scores = np.where(
                (last == NONE) | (first == NONE), -np.inf, self.scores[merged_ids]
            )
            left_scores = self.merge_scores.take(left_idx)
            right_scores = self.merge_scores.take(right_idx)
            boundary_intact = (cross_scores <= left_scores) | (
                cross_scores < right_scores
            )
            is_complete = np.maximum(left_scores, right_scores) == -np.inf
            is_separate[active_pairs[boundary_intact & is_complete]] = True
            is_active = boundary_intact & ~is_complete
            advance_left = left_scores >= right_scores
            active_pairs = active_pairs[is_active]
            left_idx = (left_idx + advance_left)[is_active]
            right_idx = (right_idx + ~advance_left)[is_active]
        return is_separate

    def _forward(
        self, characters: np.ndarray, state: _State | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the best score and last piece of each prefix of equal-length words (one per column).

        To resume a search, pass a `state` with these values for the shortest prefixes.
        """
        length, n_words = characters.shape
        word_indices = np.arange(n_words)
        best_scores = np.zeros((length + 1, n_words))
        backpointers = np.full((length + 1, n_words), self.unknown, np.int32)
        n_restored = len(state[0]) if state else 0
        if state:
            best_scores.T[:, :n_restored], backpointers.T[:, :n_restored] = state
        suffix_hashes = np.zeros((0, n_words), np.uint64)
        for end, char_hashes in enumerate(_hash_characters(characters), 1):
            suffix_hashes = np.vstack(
                [suffix_hashes * GOLDEN_RATIO_64 + char_hashes, char_hashes]
            )[-self.longest :]
            if end < n_restored:
                continue
            starts = slice(end - len(suffix_hashes), end)
            pieces = self.find(suffix_hashes)
            pieces[-1, pieces[-1] == NONE] = self.unknown
            path_scores = best_scores[starts] + self.scores[pieces]
            if self.merging:
                edges = np.flatnonzero(pieces != NONE)
                is_valid = self._stay_apart(
                    backpointers[starts].take(edges), pieces.take(edges)
                )
                path_scores.put(edges[~is_valid], -np.inf)
            best_idx = path_scores.argmax(axis=0)
            best_scores[end], backpointers[end] = (
                path_scores[best_idx, word_indices],
                pieces[best_idx, word_indices],
            )
        return best_scores, backpointers

    def _best_paths(self, characters: np.ndarray) -> np.ndarray:
        """Return the piece id ending at each character of equal-length words (one per column)."""
        length, n_words = characters.shape
        _, backpointers = self._forward(characters)
        piece_ids = np.full(characters.shape, NONE, np.int32)
        word_indices = np.arange(n_words)
        ends = np.full(n_words, length)
        while len(word_indices):
            piece_ids[ends - 1, word_indices] = pieces = backpointers[
                ends, word_indices
            ]
            ends = ends - self.lengths[pieces]
            word_indices = word_indices[ends > 0]
            ends = ends[ends > 0]
        return piece_ids

    def _state_after(self, best_scores: np.ndarray, backpointers: np.ndarray) -> _State:
        scores = best_scores[-self.longest :] - best_scores[-1]
        pieces = backpointers[-self.longest :]
        return tuple(scores.tolist()), tuple(pieces.tolist())

    def _forward_in_stretches(self, characters: np.ndarray) -> np.ndarray:
        """Return the backpointer at each character of one long word, processing it in chunks.

        All chunks run as one batch, each warming up on an overlap with the previous chunk. The
        warm-up almost always reaches the previous chunk's final state, which proves the result
        correct. Otherwise the chunk is recomputed from that state. This happens in periodic text,
        where the same few states and chunks recur, so recomputations are memoized.
        """
        overlap = 3 * self.longest
        padding = overlap, -len(characters) % STRETCH
        padded = np.pad(characters, padding, constant_values=NO_CHARACTER)
        chunks = sliding_window_view(padded, overlap + STRETCH)[::STRETCH]

        @cache
        def recompute_chunk(chunk: bytes, state: _State) -> list[np.ndarray]:
            chunk_chars = np.frombuffer(chunk, padded.dtype)[
                overlap + 1 - self.longest :
            ]
            return [
                column.ravel() for column in self._forward(chunk_chars[:, None], state)
            ]

        chunk_pointers, state = [], None
        all_scores, all_pointers = self._forward(np.ascontiguousarray(chunks.T))
        for chunk, best_scores, pointers in zip(chunks, all_scores.T, all_pointers.T):
            if state and state != self._state_after(
                best_scores[:-STRETCH], pointers[:-STRETCH]
            ):
                best_scores, pointers = recompute_chunk(chunk.tobytes(), state)
            chunk_pointers.append(pointers[-STRETCH:])
            state = self._state_after(best_scores, pointers)
        return np.concatenate(chunk_pointers)[: len(characters)]

    def _best_long_paths(
        self, characters: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Segment long words in a single search by concatenating them with separators."""
        joined = np.insert(characters, bounds[1:-1], NO_CHARACTER)
        backpointers = self._forward_in_stretches(joined)
        lengths = self.lengths[backpointers].tolist()
        on_path = np.zeros(len(joined), bool)
        position = len(joined) - 1
        while position >= 0:
            on_path[position] = True
            position -= lengths[position]
        return np.where(on_path, backpointers, NONE)[joined != NO_CHARACTER]

    def segment(self, characters: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Segment words, returning the id of the piece that ends at each character, or `NONE`."""
        piece_ids = np.empty(len(characters), np.int32)
        lengths = np.diff(bounds)
        is_long = lengths > STRETCH
        for length in np.unique(lengths[~is_long]):
            indexer = np.arange(length)[:, None] + bounds[:-1][lengths == length]
            piece_ids[indexer] = self._best_paths(characters[indexer])
        if is_long.any():
            indexer = np.repeat(is_long, lengths)
            piece_ids[indexer] = self._best_long_paths(
                characters[indexer], lengths_to_offsets(lengths[is_long])
            )
        return piece_ids
