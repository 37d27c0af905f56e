"""Tokenize batches of texts into hashed words."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_128_digest

from coursemart.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets, enumerate_ragged

# Words are delimited by ASCII whitespace, which `bytes.split` and Spark regexes treat identically.
WORD, WHITE_SPACE = r"\S+", r"\s+"


@dataclass(frozen=True)
class TokenizedTexts:
    """The hashed words of a batch of texts, stored in flat arrays."""

    halves: np.ndarray
    """The two 64-bit halves of each word's hash, with shape (2, n_words)."""
    bounds: np.ndarray
    """The start offset of each text, followed by the end offset of the last."""
    text: np.ndarray
    """The index of the text containing each word."""
    position: np.ndarray
    """Each word's position in its text."""
    remaining: np.ndarray
    """The number of words from each word (inclusive) to the end of its text."""

    @classmethod
    def of(cls, texts: Iterable[bytes]) -> TokenizedTexts:
        digests = [b"".join(map(xxh3_128_digest, text.split())) for text in texts]
        lengths = np.array([len(digest) // 16 for digest in digests], np.int64)
        halves = np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2).T.copy()
        text_idx, position = enumerate_ragged(lengths)
        return cls(
            halves,
            lengths_to_offsets(lengths),
            text_idx,
            position,
            lengths[text_idx] - position,
        )

    def window_hashes(
        self, starts: np.ndarray | slice, length: int, half: int = 0
    ) -> np.ndarray:
        """Compute a 64-bit hash of the window of `length` words at each start offset.

        The two halves give independent hashes. Pass consecutive starts as a slice with an explicit
        stop to avoid copying the word hashes.
        """
        hashes = np.zeros_like(self.halves[half, starts])
        for offset in range(length):
            hashes *= GOLDEN_RATIO_64
            hashes += self.halves[half, offset:][starts]
        return hashes
