"""Repeat detection using subtrees of a sparse, word-level suffix tree.

Only suffixes that start at an *anchor* are leaves. A window's anchor is the start of its minimizer,
the n-gram of ``get_anchor_length`` words with the lowest hash (Roberts et al., "Reducing storage
requirements for biological sequence comparison", 2004). Identical windows therefore have anchors at
the same offset, and their leaves share an ancestor at least as deep as the anchor length. Each leaf
also stores its left context, which is used to extend that node's repeat to the left.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from deskhours.llm.arrays import dense_ranks, row_hashes, row_keys
from deskhours.llm.words import Words


def get_anchor_length(window_words: int) -> int:
    """Return the anchor length in words, about half a window.

    This is long enough to be rare in prose, and short enough for windows to share anchors.
    """
    return max(window_words // 2 - 1, 1)


@dataclass(frozen=True)
class Anchors:
    """The anchors in a batch. Each anchor's windows cover the word range ``[start, end)``."""

    position: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text_number: np.ndarray
    fingerprint: np.ndarray

    @classmethod
    def of(cls, words: Words, window_words: int) -> Anchors:
        width = get_anchor_length(window_words)
        hashes = np.append(words.hashes(), np.zeros(width, np.uint64))
        ngram_hashes = row_hashes(
            hashes[offset : offset + len(words)] for offset in range(width)
        )
        # Pack the position into the low bits so that ties resolve to the leftmost n-gram.
        min_keys = ngram_hashes >> 32 << 32 | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        n_covered = 1
        n_candidates = window_words - width + 1
        while n_covered < n_candidates:
            step = min(n_covered, n_candidates - n_covered)
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            n_covered = n_covered + step
        starts = words.window_starts(window_words)
        minimizers = min_keys[starts].astype(np.uint32).astype(np.int64)
        is_first = np.diff(minimizers, prepend=-1) != 0
        is_last = np.diff(minimizers, append=-1) != 0
        position = minimizers[is_first]
        text_number = np.searchsorted(words.bounds, position, side="right") - 1
        end = starts[is_last] + window_words
        return cls(
            position,
            starts[is_first],
            end,
            text_number,
            ngram_hashes[position].view(np.int64),
        )


def _to_padded_matrix(
    words: Words, width: int, *, backwards: bool = False
) -> np.ndarray:
    """Return a zero-padded matrix of 1-based word codes, with one row per text."""
    matrix = np.zeros((len(words.counts), width), np.int32)
    word_idx = np.arange(len(words))
    row = words.text_numbers
    column = (
        words.bounds[row + 1] - 1 - word_idx
        if backwards
        else word_idx - words.bounds[row]
    )
    matrix[row, column] = words.codes + 1
    return matrix


class Subtree:
    """A depth-limited suffix tree, stored as a suffix array and longest common prefix (LCP) array.

    Adjacent leaves branch at the depth of their LCP, and an internal node is a maximal interval of
    leaves whose LCP is at least its depth (Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees
    with enhanced suffix arrays", 2004). Words are compared exactly, not by hash.
    """

    def __init__(self, suffixes: Words, max_depth: int):
        rows = _to_padded_matrix(suffixes, max_depth)
        self._leaves = np.argsort(rows.view(f"V{rows.itemsize * max_depth}").ravel())
        rows = rows[self._leaves]
        matches_previous = (rows[1:] == rows[:-1]) & (rows[1:] > 0)
        self._fork_depths = np.logical_and.accumulate(matches_previous, axis=1).sum(
            axis=1
        )

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return each suffix's highest ancestor at ``depth`` or deeper, or its own leaf if none."""
        node_ids = np.zeros(len(self._leaves), np.int64)
        node_ids[self._leaves[1:]] = np.cumsum(self._fork_depths < depth)
        return node_ids


def find_maximal_repeats(
    left_contexts: Words, suffixes: Words, occurrences: np.ndarray, window_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each leaf's left and right extent of repeats at least ``window_words`` words long.

    A leaf consists of its left context (the words before its anchor), its suffix and its number of
    ``occurrences``. Leaves under a node of depth ``d`` share ``d`` words; those that also share the
    preceding ``window_words - d`` words have a full window in common. Both extents are 0 for a leaf
    with no repeat.
    """
    tree = Subtree(suffixes, window_words)
    context_matrix = _to_padded_matrix(left_contexts, window_words, backwards=True)
    to_left, to_right, context_ids = np.zeros((3, len(occurrences)), np.int64)
    for n_left in range(left_contexts.counts.max() + 1):
        depth = window_words - n_left
        candidates = np.flatnonzero(
            (left_contexts.counts >= n_left) & (suffixes.counts >= depth)
        )
        window_ids = dense_ranks(
            row_keys([tree.nodes_at(depth)[candidates], context_ids[candidates]])
        )
        repeated = candidates[
            np.bincount(window_ids, occurrences[candidates])[window_ids] > 1
        ]
        to_left[repeated], to_right[repeated] = n_left, np.maximum(
            to_right[repeated], depth
        )
        context_ids = dense_ranks(row_keys([context_ids, context_matrix[:, n_left]]))
    return to_left, to_right
