"""Token files encoded with directly addressable codes (DACs) for random access to token IDs.

See Brisaboa, Ladra and Navarro, "DACs: Bringing direct access to variable-length codes" (2013).

Token IDs are assigned codes by descending frequency, and each code is split into 8-bit chunks.
Level 0 stores the lowest chunk of every token, level 1 the next chunk of those that have one, and
so on. A continuation bitmap per level marks the tokens that have another chunk; the rank of a
token's bit is its index in the next level.

The file format is little-endian: the 8 bytes of ``MAGIC`` followed by these arrays, each prefixed
with its element count (int64) and padded to a multiple of 8 bytes:

- document IDs (int64), their null mask (bool), and document start offsets (int64, ending with the
  total token count);
- the token ID for each code (uint32);
- the chunks of each level (uint8) and, for all levels but the last, the continuation bitmap
  (uint64), its ranks per 65,536-bit block (int64) and its in-block ranks per 64-bit word (uint16).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, cycle

import numpy as np
import pyarrow as pa
from pyarrow import fs

from deskhours.llm.arrays import lengths_to_offsets
from deskhours.llm.bitmaps import RankedBits

MAGIC = b"TOKDAC01"
_CHUNK_BITS = 8
_HEADER_DTYPES = ("<i8", "?", "<i8", "<u4")
_LEVEL_DTYPES = ("u1", "<u8", "<i8", "<u2")


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _deserialize_arrays(buffer: pa.Buffer) -> Iterator[np.ndarray]:
    offset = len(MAGIC)
    dtypes = chain(_HEADER_DTYPES, cycle(_LEVEL_DTYPES))
    while offset < buffer.size:
        (count,) = np.frombuffer(buffer, "<i8", 1, offset)
        values = np.frombuffer(buffer, next(dtypes), count, offset + 8)
        offset += 8 + values.nbytes + -values.nbytes % 8
        yield values


@dataclass(frozen=True)
class TokenFile:
    """Concatenated tokenized documents; document ``n`` spans ``bounds[n]`` to ``bounds[n + 1]``."""

    doc_ids: pa.Int64Array
    bounds: np.ndarray
    ids_by_frequency: np.ndarray
    chunks: list[np.ndarray]
    continues: list[RankedBits]

    @classmethod
    def encode(
        cls, doc_ids: pa.Int64Array, lengths: np.ndarray, token_ids: np.ndarray
    ) -> TokenFile:
        """Encode concatenated ``token_ids``, given each document's token count in ``lengths``."""
        dict_encoded = pa.array(token_ids).dictionary_encode()
        indices = dict_encoded.indices.to_numpy()
        frequency_order = np.argsort(-np.bincount(indices), kind="stable")
        codes = np.argsort(frequency_order).astype(np.uint32)[indices]
        chunks, bitmaps = [codes.astype(np.uint8)], []
        while (has_next_chunk := codes >= 1 << _CHUNK_BITS).any():
            codes = codes.compress(has_next_chunk) >> _CHUNK_BITS
            bitmaps.append(RankedBits.of(has_next_chunk))
            chunks.append(codes.astype(np.uint8))
        ids_by_frequency = dict_encoded.dictionary.to_numpy()[frequency_order]
        return cls(
            doc_ids, lengths_to_offsets(lengths), ids_by_frequency, chunks, bitmaps
        )

    @classmethod
    def open(cls, uri: str) -> TokenFile:
        """Open a token file. Local files are memory-mapped, so only accessed pages are read."""
        filesystem, path = _resolve_filesystem(uri)
        is_local = isinstance(filesystem, fs.LocalFileSystem)
        with (
            pa.memory_map(path) if is_local else filesystem.open_input_file(path)
        ) as source:
            buffer = source.read_buffer()
        if buffer[: len(MAGIC)].to_pybytes() != MAGIC:
            raise ValueError(f"{uri} is not a token file")
        doc_ids, is_null, offsets, ids_by_frequency, *levels = _deserialize_arrays(
            buffer
        )
        stride = len(_LEVEL_DTYPES)
        bitmaps = [
            RankedBits(*levels[i : i + stride - 1])
            for i in range(1, len(levels), stride)
        ]
        doc_ids = pa.array(doc_ids, mask=is_null)
        return cls(doc_ids, offsets, ids_by_frequency, levels[::stride], bitmaps)

    def write(self, uri: str) -> None:
        is_null = self.doc_ids.is_null().to_numpy(zero_copy_only=False)
        arrays = [self.doc_ids.fill_null(0).to_numpy(), is_null, self.bounds]
        arrays += [self.ids_by_frequency, self.chunks[0]]
        for bitmap, chunks in zip(self.continues, self.chunks[1:]):
            arrays += [bitmap.words, bitmap.block_ranks, bitmap.word_ranks, chunks]
        filesystem, path = _resolve_filesystem(uri)
        with filesystem.open_output_stream(path) as sink:
            sink.write(MAGIC)
            for values, dtype in zip(
                arrays, chain(_HEADER_DTYPES, cycle(_LEVEL_DTYPES))
            ):
                payload = values.astype(dtype, copy=False).tobytes()
                sink.write(len(values).to_bytes(8, "little"))
                sink.write(payload)
                sink.write(bytes(-len(payload) % 8))

    def __len__(self) -> int:
        return len(self.chunks[0])

    def _shifted(self, level: int, indices: np.ndarray | slice) -> np.ndarray:
        return self.chunks[level][indices].astype(np.int64) << _CHUNK_BITS * level

    def at(self, positions: np.ndarray | list[int]) -> np.ndarray:
        """Decode only the token IDs at ``positions``, each with one rank query per level."""
        positions = np.asarray(positions, np.int64)
        if ((positions < 0) | (positions >= len(self))).any():
            raise IndexError(f"the file has {len(self)} tokens")
        codes = self._shifted(0, positions)
        pending = np.arange(len(positions))
        for level, bitmap in enumerate(self.continues, 1):
            has_next_chunk = bitmap.at(positions)
            positions = bitmap.rank(positions[has_next_chunk])
            pending = pending[has_next_chunk]
            codes[pending] |= self._shifted(level, positions)
        return self.ids_by_frequency[codes]

    def between(self, start: int, end: int) -> np.ndarray:
        """Decode the token IDs in ``[start, end)`` with two rank queries per level."""
        if not 0 <= start <= end <= len(self):
            raise IndexError(f"the file has {len(self)} tokens")
        codes = self._shifted(0, slice(start, end))
        pending = np.arange(end - start)
        for level, bitmap in enumerate(self.continues, 1):
            pending = pending.compress(bitmap.between(start, end))
            start, end = bitmap.rank(np.array([start, end]))
            codes[pending] |= self._shifted(level, slice(start, end))
        return self.ids_by_frequency[codes]
