"""A bitmap with constant-time rank queries."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_WORDS_PER_BLOCK = 1024


@dataclass(frozen=True)
class RankedBits:
    """A bitmap packed into 64-bit words, with a two-level rank directory.

    ``block_ranks`` counts the set bits before each block of 65,536 bits, and ``word_ranks`` counts
    the set bits before each word within its block.
    """

    words: np.ndarray
    block_ranks: np.ndarray
    word_ranks: np.ndarray

    @classmethod
    def of(cls, bits: np.ndarray) -> RankedBits:
        words = np.zeros(len(bits) // 64 + 1, "<u8")
        packed = np.packbits(bits, bitorder="little")
        words.view(np.uint8)[: len(packed)] = packed
        popcounts = np.bitwise_count(words)
        ranks = np.cumsum(popcounts, dtype="<i8") - popcounts
        block_ranks = ranks[::_WORDS_PER_BLOCK].copy()
        word_ranks = ranks - block_ranks[np.arange(len(words)) // _WORDS_PER_BLOCK]
        return cls(words, block_ranks, word_ranks.astype("<u2"))

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def between(self, start: int, end: int) -> np.ndarray:
        """Return the bits in ``[start, end)``."""
        packed = self.words.view(np.uint8)[start // 8 : end // 8 + 1]
        return np.unpackbits(packed, bitorder="little")[start % 8 :][
            : end - start
        ].view(np.bool_)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position. A position may equal the bitmap length."""
        word_idx = positions >> 6
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        base_ranks = (
            self.block_ranks[word_idx // _WORDS_PER_BLOCK] + self.word_ranks[word_idx]
        )
        return base_ranks + np.bitwise_count(self.words[word_idx] & mask)
