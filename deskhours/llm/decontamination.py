"""Detect benchmark contamination in training documents using one FM-index per shard.

Documents are never shuffled. Each task indexes its partition one shard at a time, searches the
index for every benchmark window, and merges the matches into spans to remove.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskhours.llm.arrays import (
    merge_spans,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)
from deskhours.llm.documents import (
    annotate,
    alias_passthrough_columns,
    get_text_bytes,
    restore_passthrough_columns,
)
from deskhours.llm.fm_index import FmIndex
from deskhours.llm.words import ALPHANUMERIC, Words
from deskhours.workspace import materialize

_SEPARATOR, _FIRST_WORD = 1, 2
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_MATCHES_SCHEMA = (
    f"n_words long, spans {_SPANS_TYPE}, item_ids array<string>, cut_text binary"
)
_OUTPUT_COLUMNS = (
    "n_words",
    "n_hit",
    "spans",
    "item_ids",
    "contaminated",
    "clean_text",
)


@dataclass(frozen=True)
class _BenchmarkWindows:
    """Benchmark phrases to search for. Window ``n`` is ``codes[starts[n]:][:lengths[n]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    item_ids: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window_words: int) -> _BenchmarkWindows:
        words = Words([text.lower() for text in get_text_bytes(items)], ALPHANUMERIC)
        window_counts = words.shingle_counts(window_words)
        return cls(
            words.vocabulary,
            words.codes,
            concat_ranges(words.bounds[:-1], window_counts),
            np.repeat(np.minimum(words.counts, window_words), window_counts),
            np.repeat(np.array(items["item_id"].to_pylist(), object), window_counts),
        )


def _find_window_matches(
    words: Words, windows: _BenchmarkWindows
) -> Iterator[tuple[int, np.ndarray, set[str]]]:
    """Yield the document index, match spans and benchmark item IDs for each matching document."""
    index = FmIndex(np.insert(words.codes + _FIRST_WORD, words.bounds[1:], _SEPARATOR))
    code_mapping = (
        pc.index_in(windows.vocabulary, words.vocabulary).fill_null(-1).to_numpy()
    )
    codes = code_mapping[windows.codes]
    oov_cumsum = lengths_to_offsets(codes < 0)
    candidates = np.flatnonzero(
        oov_cumsum[windows.starts] == oov_cumsum[windows.starts + windows.lengths]
    )
    lengths = windows.lengths[candidates]
    first_rows, counts = index.search(
        codes + _FIRST_WORD, windows.starts[candidates], lengths
    )

    # Identical windows share a row range, so deduplicate across items and locate each only once.
    items_by_phrase: dict[tuple[int, int, int], set[str]] = {}
    for match_idx in np.flatnonzero(counts):
        phrase = (first_rows[match_idx], counts[match_idx], lengths[match_idx])
        items_by_phrase.setdefault(phrase, set()).add(
            windows.item_ids[candidates[match_idx]]
        )
    if not items_by_phrase:
        return
    item_id_sets = list(items_by_phrase.values())
    first_rows, counts, lengths = np.array(list(items_by_phrase)).T
    positions = index.locate(concat_ranges(first_rows, counts))
    sort_order = np.argsort(positions)
    positions = positions[sort_order]
    phrase_ids = segment_ids(counts)[sort_order]
    match_spans = np.stack([positions, positions + lengths[phrase_ids]], axis=1)

    doc_offsets = lengths_to_offsets(words.counts + 1)
    match_offsets = np.searchsorted(positions, doc_offsets)
    for doc_idx in np.flatnonzero(np.diff(match_offsets)):
        doc_slice = slice(match_offsets[doc_idx], match_offsets[doc_idx + 1])
        item_ids = set().union(
            *(item_id_sets[i] for i in np.unique(phrase_ids[doc_slice]))
        )
        yield doc_idx, match_spans[doc_slice] - doc_offsets[doc_idx], item_ids - {None}


def _search_shard(windows: Broadcast[dict], shard: pa.RecordBatch) -> dict:
    """Search a shard for one benchmark block and merge the results with its existing matches."""
    texts = get_text_bytes(shard)
    words = Words([text.lower() for text in texts], ALPHANUMERIC)
    spans = [
        [(span["start"], span["end"]) for span in row]
        for row in shard["spans"].to_pylist()
    ]
    item_ids = shard["item_ids"].to_pylist()
    for doc_idx, new_spans, new_ids in _find_window_matches(
        words, _BenchmarkWindows(**windows.value)
    ):
        spans[doc_idx] = merge_spans(*np.vstack([new_spans, *spans[doc_idx]]).T)
        item_ids[doc_idx] = sorted(new_ids.union(item_ids[doc_idx]))
    clean_texts = [
        words.cut_out(i, texts[i], row) if row else None for i, row in enumerate(spans)
    ]
    return {
        "n_words": words.counts,
        "spans": spans,
        "item_ids": item_ids,
        "cut_text": clean_texts,
    }


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 10,
    shard_bytes: int = 2 << 20,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Annotate each document with the word spans that match a benchmark window.

    ``benchmark`` has ``item_id`` and ``text`` columns. Words are runs of ASCII letters, digits and
    non-ASCII characters, compared with A-Z lowercased. A window is ``window_words`` consecutive
    words of an item, or the entire item if it is shorter. The output columns are:

    - ``n_words``, ``n_hit`` (matched word count) and ``contaminated`` (whether any word matched);
    - ``spans``: the matches as merged ``start, end`` word positions, end exclusive;
    - ``item_ids``: the distinct IDs of the matched items, as sorted strings;
    - ``clean_text``: the text with the matched spans removed.

    A null or empty text has no words and is left unchanged. Items without words match nothing,
    duplicate items count once, and items with a null ID are matched but omitted from ``item_ids``.

    The benchmark's size is computed so it can be broadcast in blocks of about ``block_bytes``, with
    one pass over the documents per block. Building a shard's index takes roughly 30 times
    ``shard_bytes`` of memory; larger shards are faster when the benchmark is large.
    """
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    items = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    total_bytes = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()[0]
    n_blocks = math.ceil((total_bytes or 1) / block_bytes)

    df = alias_passthrough_columns(docs).withColumns(
        {
            "spans": F.array().cast(_SPANS_TYPE),
            "item_ids": F.array().cast("array<string>"),
        }
    )
    for block in range(n_blocks):
        if block:
            df = materialize(df.drop("cut_text"), "searched")
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block
        ).toArrow()
        windows = docs.sparkSession.sparkContext.broadcast(
            vars(_BenchmarkWindows.of(block_items, window_words))
        )
        df = annotate(df, partial(_search_shard, windows), _MATCHES_SCHEMA, shard_bytes)

    n_hit = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    df = df.withColumns(
        {
            "n_hit": n_hit,
            "contaminated": F.size("spans") > 0,
            "clean_text": F.coalesce(F.col("cut_text").cast("string"), "text"),
        }
    )
    return restore_passthrough_columns(df, docs, _OUTPUT_COLUMNS)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop documents flagged by ``find_benchmark_passages`` and return the rest unchanged."""
    annotated = find_benchmark_passages(
        alias_passthrough_columns(docs), benchmark, **options
    )
    return restore_passthrough_columns(annotated.filter(~F.col("contaminated")), docs)
