"""Find all maximal-scoring segments in a sequence of scores."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from coursemart.llm.arrays import find_true_runs


class _Candidate(NamedTuple):
    start: int
    end: int
    before: float
    """Prefix sum before the segment's first score."""
    after: float
    lower: int
    """Index of the nearest earlier candidate with a lower starting prefix sum, or -1."""


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return (start, exclusive end, total) for each maximal segment, in order.

    Implements Ruzzo and Tompa (1999). A segment is maximal if it outscores all its proper
    subsegments and no enclosing segment has that property. Each run of positive scores either
    becomes a new candidate or merges with the candidates back to the last one with a lower starting
    prefix sum. The `lower` pointers skip previously scanned candidates, keeping the scan linear.
    """
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    starts, ends = find_true_runs(scores > 0)
    candidates: list[_Candidate] = []
    runs = (
        values.tolist()
        for values in (starts, ends, prefix_sums[starts], prefix_sums[ends])
    )
    for start, end, sum_before, sum_after in zip(*runs):
        prev_index = len(candidates) - 1
        while prev_index >= 0:
            candidate = candidates[prev_index]
            if candidate.before < sum_before:
                if candidate.after >= sum_after:
                    break
                start = candidate.start
                sum_before = candidate.before
                del candidates[prev_index:]
            prev_index = candidate.lower
        candidates.append(_Candidate(start, end, sum_before, sum_after, prev_index))
    return [
        (segment.start, segment.end, segment.after - segment.before)
        for segment in candidates
    ]
