"""Encode texts as token IDs using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from deskhours.llm.arrays import lengths_to_offsets
from deskhours.llm.words import slice_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")
_DEFAULT_VOCABULARY_FILE = "byte_bpe_50k.json"
_MEMO_BYTES, _MEMO_CHUNKS = 24 << 20, 256

# The pre-tokenizer never splits these Latin and Cyrillic words, so they can bypass it.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏЀ-џ]+")
# Byte-level vocabularies map non-printable bytes to code points starting at U+0100.
_NON_PRINTABLE_BYTES = (*range(0x21), *range(0x7F, 0xA1), 0xAD)
_BYTE_TO_UNICODE = dict(enumerate(range(256))) | dict(
    zip(_NON_PRINTABLE_BYTES, range(256, 512))
)

_OTHER, _LETTER, _DIGIT, _MARK, _SPACE = range(5)


def _classify_character(character: str) -> int:
    if character.isalpha():
        return _LETTER
    if character in " \n":
        return _SPACE
    if "!" <= character <= "~":
        return _DIGIT if character.isdigit() else _MARK
    return _OTHER


_ASCII_CLASSES = (
    bytes(_classify_character(chr(value)) for value in range(128))
    + bytes([_OTHER]) * 128
)


def default_vocabulary() -> str:
    """Return the path of the default byte-level BPE vocabulary in ``$TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"pass a vocabulary, or set TOKENIZER_DIR to where {_DEFAULT_VOCABULARY_FILE} is"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], _DEFAULT_VOCABULARY_FILE)


class ArrowCache:
    """Arrow-backed memoization cache for a bytes-to-bytes function, limited to about ``max_bytes``.

    When the cache is full, entries with no hits since the previous eviction are evicted.
    """

    def __init__(self, compute: Callable[[bytes], bytes], max_bytes: int):
        self._compute = compute
        self._max_bytes = max_bytes
        self._entries = pa.table(
            dict.fromkeys(["key", "result"], pa.array([], pa.large_binary()))
        )
        self._reused = np.zeros(0, np.bool_)

    def results(self, keys: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Return the result for each key, computing cache misses. Keys must be distinct."""
        key_indices = pc.index_in(self._entries["key"], keys).fill_null(-1).to_numpy()
        is_hit = key_indices >= 0
        miss_indices = np.delete(np.arange(len(keys)), key_indices[is_hit])
        new_keys = keys.take(miss_indices)
        computed = map(self._compute, new_keys.to_numpy(zero_copy_only=False))
        new_entries = pa.table(
            {"key": new_keys, "result": pa.array(computed, pa.large_binary())}
        )
        values = pa.concat_tables([self._entries.filter(is_hit), new_entries])[
            "result"
        ].combine_chunks()

        self._entries = pa.concat_tables([self._entries, new_entries])
        self._reused = np.append(
            self._reused | is_hit, np.zeros(len(new_entries), np.bool_)
        )
        if self._entries.nbytes > self._max_bytes:
            self._entries = self._entries.filter(self._reused)
            self._reused = np.zeros(len(self._entries), np.bool_)
            pa.default_memory_pool().release_unused()
        if self._entries["key"].num_chunks > _MEMO_CHUNKS:
            self._entries = self._entries.combine_chunks()
        return values.take(np.argsort(np.append(key_indices[is_hit], miss_indices)))


class Encoder:
    """Tokenizer wrapper that caches IDs per segment, with the same output as whole-text encoding.

    Byte-level BPE pre-tokenizes with a fixed regex and never merges across its splits. The regex
    always splits between a visible character and whitespace, between a letter and punctuation,
    and between a single newline and a letter. Texts are segmented at these boundaries, and the
    segment IDs are kept in a bounded cache. Segmentation is skipped for other tokenizer types and
    for texts that contain an added token.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self._splits_by_pattern = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and config["normalizer"] is None
            and not config["model"].get("dropout")
            and not any(
                _PLAIN_WORD.match(token["content"]) for token in config["added_tokens"]
            )
        )
        self._added_tokens = [
            token["content"].encode() for token in config["added_tokens"]
        ]
        self._memo = ArrowCache(self._encode_segment, _MEMO_BYTES)

    def encode(
        self, texts: Sequence[bytes], eos_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token IDs and per-text counts, appending ``eos_id`` to each text."""
        data = b"".join(texts)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        segment_offsets = self._cuts(texts, data, text_offsets)
        segments = slice_bytes(data, segment_offsets).dictionary_encode()
        encoded = self._memo.results(segments.dictionary)
        _, byte_offsets, id_bytes = encoded.take(segments.indices).buffers()
        id_offsets = np.frombuffer(byte_offsets, np.int64)[
            np.searchsorted(segment_offsets, text_offsets)
        ]
        id_offsets //= TOKEN_ID_DTYPE.itemsize
        ids = np.frombuffer(id_bytes, np.uint32, id_offsets[-1]).astype(
            TOKEN_ID_DTYPE, copy=False
        )
        return np.insert(ids, id_offsets[1:], eos_id), np.diff(id_offsets) + 1

    def _cuts(
        self, texts: Sequence[bytes], data: bytes, text_offsets: np.ndarray
    ) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, np.bool_)
        if self._splits_by_pattern:
            byte_values = np.frombuffer(data, np.uint8)
            char_classes = np.frombuffer(data.translate(_ASCII_CLASSES), np.uint8)
            before = char_classes[1:-1]
            after = char_classes[2:]
            # The two-byte characters from U+00C0 to U+07FF are never whitespace.
            is_visible = (byte_values[:-2] >= 0xC3) & (byte_values[:-2] <= 0xDF)
            is_visible |= (before != _OTHER) & (before != _SPACE)
            is_boundary[2:-1] = is_visible & (after == _SPACE) | (before == _LETTER) & (
                after == _MARK
            )
            is_boundary[1:-1] |= (
                is_boundary[:-2]
                & (byte_values[:-1] == ord("\n"))
                & (char_classes[1:] == _LETTER)
            )
            for i, text in enumerate(texts):
                if any(token in text for token in self._added_tokens):
                    is_boundary[text_offsets[i] : text_offsets[i + 1]] = False
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_segment(self, segment: bytes) -> bytes:
        text = segment.decode(errors="replace")
        if self._splits_by_pattern and _PLAIN_WORD.fullmatch(text):
            byte_level_text = segment.decode("latin-1").translate(_BYTE_TO_UNICODE)
            ids = [token.id for token in self._model.tokenize(byte_level_text)]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return array("I", ids).tobytes()


def make_encoder_factory(
    spark: SparkSession, vocabulary_path: str | None = None
) -> Callable[[], Encoder]:
    """Return an encoder factory for use in tasks. Only the driver needs the vocabulary file."""
    definition = Path(vocabulary_path or default_vocabulary()).read_text(
        encoding="utf-8"
    )
    broadcast_state = spark.sparkContext.broadcast({"definition": definition})

    def get_encoder() -> Encoder:
        # Workers reuse their copy of a broadcast value across tasks, so cache the encoder in it.
        worker_state = broadcast_state.value
        if "encoder" not in worker_state:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            worker_state["encoder"] = Encoder(worker_state["definition"])
        return worker_state["encoder"]

    return get_encoder
