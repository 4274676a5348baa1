"""Split a batch of texts into words without allocating a Python object per word."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from deskhours.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges


def _byte_class(pattern: bytes) -> bytes:
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


# Lookup tables of word bytes. All non-ASCII characters count as word characters.
NON_SPACE = _byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = _byte_class(rb"[0-9A-Za-z\x80-\xFF]")
ALPHABETIC = _byte_class(rb"[A-Za-z\x80-\xFF]")


class Words:
    """The words in a batch of UTF-8 texts, indexed consecutively across the batch.

    Text ``n`` contains the words from ``bounds[n]`` to ``bounds[n + 1]`` (exclusive). Word ``k`` is
    ``data[starts[k]:ends[k]]``, which equals ``vocabulary[codes[k]]``.
    """

    def __init__(self, texts: Sequence[bytes], word_bytes: bytes = NON_SPACE):
        self.data = b" ".join([b"", *texts, b""])
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        is_word_byte = np.frombuffer(self.data.translate(word_bytes), np.bool_)
        self._edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts, self.ends = self._edges[0::2], self._edges[1::2]
        self.bounds = np.searchsorted(self._edges, self.text_starts) // 2
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        gaps_and_words = slice_bytes(self.data, np.append(0, self._edges))
        return gaps_and_words.take(
            np.arange(1, len(gaps_and_words), 2)
        ).dictionary_encode()

    @property
    def vocabulary(self) -> pa.LargeBinaryArray:
        """The distinct words, in order of first occurrence."""
        return self._encoded.dictionary

    @property
    def codes(self) -> np.ndarray:
        """The vocabulary index of each word."""
        return self._encoded.indices.to_numpy()

    @cached_property
    def text_numbers(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return segment_ids(self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches."""
        distinct_words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64)[
            self.codes
        ]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of each window of ``width`` words within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def shingle_counts(self, width: int) -> np.ndarray:
        """Count the shingles of ``width`` words per text. A shorter non-empty text has one."""
        return np.maximum(self.counts - width + 1, np.minimum(self.counts, 1))

    def cut_out(
        self, text_index: int, text: bytes, spans: Sequence[tuple[int, int]]
    ) -> bytes:
        """Remove sorted word spans from the text at ``text_index``, keeping surrounding bytes."""
        first_word = self.bounds[text_index]
        first_byte = self.text_starts[text_index]
        parts, offset = [], 0
        for start, end in spans:
            parts.append(text[offset : self.starts[first_word + start] - first_byte])
            offset = self.ends[first_word + end - 1] - first_byte
        return b"".join([*parts, text[offset:]])


def slice_bytes(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Return zero-copy slices of ``data`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
