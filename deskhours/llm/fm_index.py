"""An FM-index over one shard of words, with vectorized multi-phrase search.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000).
"""

from __future__ import annotations

import numpy as np

from deskhours.llm.arrays import lengths_to_offsets, row_keys
from deskhours.llm.bitmaps import RankedBits


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. ``symbols`` must end with a unique 0 sentinel.

    Suffixes are first sorted by their leading three symbols. Each further iteration re-sorts the
    ties on a prefix twice as long, so long repeats need only a logarithmic number of iterations.
    """
    size, prefix_len = len(symbols), 3
    padded = np.append(symbols, np.zeros(prefix_len, symbols.dtype))
    keys = row_keys(padded[shift : shift + size] for shift in range(prefix_len))
    order = np.arange(size)
    ranks = np.empty(size, np.int64)
    pending = np.arange(size)
    while len(pending):
        key_order = np.argsort(keys)
        suffixes = order[pending][key_order]
        keys = keys[key_order]
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        order[pending] = suffixes
        ranks[suffixes] = np.maximum.accumulate(pending * is_group_start)
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        pending = pending[is_tied]
        suffixes = suffixes[is_tied]
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_len]
        prefix_len *= 2
    return order


class WaveletTree:
    """A wavelet tree for rank queries on a symbol sequence, with one bitmap per symbol bit.

    The nodes of a level share one bitmap, with all left children before all right ones, which
    suits large word-level alphabets (Claude and Navarro, "The Wavelet Matrix", 2012).
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels = []
        for bit in reversed(range((alphabet_size - 1).bit_length())):
            is_right = symbols & (1 << bit) != 0
            left_symbols = symbols.compress(~is_right)
            self._levels.append((bit, RankedBits.of(is_right), len(left_symbols)))
            symbols = np.concatenate([left_symbols, symbols.compress(is_right)])
        leaf_offsets = np.flatnonzero(np.diff(symbols, prepend=-1))
        self._leaf_starts = np.zeros(alphabet_size, np.int64)
        self._leaf_starts[symbols[leaf_offsets]] = leaf_offsets

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position. Symbols must be in the sequence."""
        for bit, bitmap, n_left in self._levels:
            ranks = bitmap.rank(positions)
            positions = np.where(symbols >> bit & 1, n_left + ranks, positions - ranks)
        return positions - self._leaf_starts[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros(len(positions), np.int64)
        for _, bitmap, n_left in self._levels:
            is_right = bitmap.at(positions)
            ranks = bitmap.rank(positions)
            symbols = symbols * 2 + is_right
            positions = np.where(is_right, n_left + ranks, positions - ranks)
        return symbols, positions - self._leaf_starts[symbols]


class FmIndex:
    """A phrase search index over positive symbols that does not store the original sequence.

    Each row represents a suffix, in sorted order. The suffix array is sampled at every
    ``sample_rate``-th sequence position; other positions are recovered by LF-mapping to a sample.
    """

    def __init__(self, symbols: np.ndarray, sample_rate: int = 8):
        symbols = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(symbols)
        frequencies = np.bincount(symbols)
        self._first_rows = lengths_to_offsets(frequencies)
        self._preceding = WaveletTree(symbols[suffixes - 1], len(frequencies))
        is_sampled = suffixes % sample_rate == 0
        self._sampled_rows = RankedBits.of(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching row and the match count for each phrase, by backward search.

        Phrase ``n`` is ``symbols[starts[n]:][:lengths[n]]``. Its symbols must occur in the index.
        """
        rows = np.tile([[0], [self._first_rows[-1]]], len(starts))
        active = np.arange(len(starts))
        for step in range(1, lengths.max(initial=0) + 1):
            active = active[
                (lengths[active] >= step) & (rows[0, active] < rows[1, active])
            ]
            symbol = symbols[starts[active] + lengths[active] - step]
            rows[:, active] = self._first_rows[symbol] + self._preceding.rank(
                symbol, rows[:, active]
            )
        return rows[0], rows[1] - rows[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the start position of each row's suffix in the original sequence."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._sampled_rows.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled_rows.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._preceding.symbol_and_rank(rows[~is_sampled])
            rows = self._first_rows[symbols] + ranks
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions
