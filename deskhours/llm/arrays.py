"""Vectorized NumPy helpers for batch processing."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def row_hashes(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Compute a well-mixed 64-bit hash for each row of unsigned integer columns."""
    hashes = np.zeros(1, np.uint64)
    for column in columns:
        hashes = hashes + column
        hashes *= _GOLDEN
    hashes = (hashes ^ (hashes >> 30)) * _MIX_1
    hashes = (hashes ^ (hashes >> 27)) * _MIX_2
    return hashes ^ (hashes >> 31)


def row_keys(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Encode each row of non-negative columns as a collision-free integer key."""
    keys, key_space = np.zeros(1, np.int64), 1
    for column in columns:
        radix = int(column.max(initial=0)) + 1
        if key_space * radix >= 2**63:
            keys, key_space = dense_ranks(keys), len(keys)
        keys = keys * radix + column
        key_space = key_space * radix
    return keys


def dense_ranks(values: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each value."""
    return np.unique(values, return_inverse=True)[1]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans into a sorted list of ``(start, end)`` pairs."""
    if not len(starts):
        return []
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = starts[1:] > ends[:-1]
    return list(
        zip(
            starts[np.append(True, gaps)].tolist(), ends[np.append(gaps, True)].tolist()
        )
    )
