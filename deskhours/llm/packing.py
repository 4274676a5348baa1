"""Pack documents into fixed-length training sequences using first-fit decreasing.

``split_into_pieces`` tokenizes documents, ``pack`` assigns the pieces to sequences, and
``assemble_sequences`` concatenates their token ids. Only documents longer than a sequence are
split.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deskhours.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges
from deskhours.llm.documents import map_batches, get_text_bytes
from deskhours.llm.tokenizer import TOKEN_ID_DTYPE, make_encoder_factory
from deskhours.llm.words import slice_bytes
from deskhours.operators.joins import join_null_safe
from deskhours.workspace import materialize

SEQUENCE_TOKENS = 2048
_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_GROUP_SHIFT = 32


class TournamentTree:
    """A binary tree over bins, where each node stores the maximum free capacity in its subtree."""

    def __init__(self, n_bins: int, capacity: int):
        self._capacity = capacity
        self._first_leaf = 1 << max(n_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._first_leaf)

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the first bin it fits; return the bin index and the item's offset."""
        remaining, node = self._room, 1
        if length > remaining[node]:
            raise ValueError(
                f"no sequence of {self._capacity} has room for {length} tokens"
            )
        while node < self._first_leaf:
            node = 2 * node + (remaining[2 * node] < length)
        placement = node - self._first_leaf, self._capacity - remaining[node]
        remaining[node] -= length
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return placement


def first_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin index and offset. Items of equal length are placed in input order."""
    tree = TournamentTree(len(lengths), capacity)
    placements = np.empty((2, len(lengths)), np.int64)
    for item in np.argsort(-lengths, kind="stable"):
        placements[:, item] = tree.place(int(lengths[item]))
    return placements[0], placements[1]


def split_into_pieces(
    docs: DataFrame,
    *,
    vocabulary: str | None = None,
    end_id: int = 1,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into full sequences and a remainder.

    A piece has ``doc_id``, ``start`` (its token offset in the document), ``length``, ``doc_tokens``
    and ``ids`` (little-endian unsigned 32-bit integers). A null or empty text produces one piece
    containing only the end id, and duplicate rows each produce their own pieces. Columns other
    than ``doc_id`` and ``text`` are ignored.
    """
    get_encoder = make_encoder_factory(docs.sparkSession, vocabulary)

    def split_batch(batch: pa.RecordBatch) -> dict:
        ids, doc_tokens = get_encoder().encode(get_text_bytes(batch), end_id)
        counts = -(-doc_tokens // capacity)
        doc = segment_ids(counts)
        start = concat_ranges(np.zeros_like(counts), counts) * capacity
        length = np.minimum(doc_tokens[doc] - start, capacity)
        return {
            "doc_id": batch["doc_id"].take(doc),
            "start": start,
            "length": length,
            "doc_tokens": doc_tokens[doc],
            "ids": slice_bytes(
                ids, lengths_to_offsets(length) * TOKEN_ID_DTYPE.itemsize
            ),
        }

    return map_batches(
        docs.select(F.col("doc_id").cast("long"), "text"), split_batch, _PIECES_SCHEMA
    )


def _assign_random_groups(pieces: DataFrame, group_tokens: int, seed: int) -> DataFrame:
    """Hash-partition documents by id into groups of bounded size, returning ``group, piece``."""
    rows = pieces.select(
        "doc_id",
        F.struct("*").alias("piece"),
        F.monotonically_increasing_id().alias("row"),
    )
    rows = materialize(rows, "pieces")
    n_groups = math.ceil(
        (rows.agg(F.sum("piece.length")).first()[0] or 1) / group_tokens
    )
    # An id shared by several documents would skew its group, so salt those rows with the row id.
    duplicate_ids = (
        rows.filter(F.col("piece.start") == 0)
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
    )
    rows = join_null_safe(
        rows, materialize(duplicate_ids, "shared-ids"), ["doc_id"], "left"
    )
    group_hash = F.xxhash64(
        F.lit(seed), "doc_id", F.when(F.col("count").isNotNull(), F.col("row"))
    )
    return rows.select(F.pmod(group_hash, F.lit(n_groups)).alias("group"), "piece")


def pack(
    pieces: DataFrame,
    *,
    capacity: int = SEQUENCE_TOKENS,
    group_tokens: int = 4 << 20,
    seed: int = 0,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have ``doc_id``, ``start`` and ``length``.

    Documents are randomly assigned to groups of about ``group_tokens`` tokens, and each group is
    packed independently. Every group reflects the corpus's length distribution, so this adds little
    padding compared with packing globally. A sequence's pieces are contiguous from offset 0;
    sequence ids are not consecutive. Other columns are carried through the shuffle, so drop ``ids``
    first if only the layout is needed.

    With unique ids the layout depends only on the seed, not on how the input is partitioned.
    Pieces with null or duplicate ids are all placed too. Empty input produces no rows.
    """

    def pack_group(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        table = pa.Table.from_struct_array(rows["piece"])
        table = table.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        bins, offset = first_fit_decreasing(table["length"].to_numpy(), capacity)
        sequence_id = (key[0].as_py() << _GROUP_SHIFT) + bins
        return table.append_column("sequence_id", [sequence_id]).append_column(
            "offset", [offset]
        )

    grouped = _assign_random_groups(
        pieces.drop("sequence_id", "offset"), group_tokens, seed
    )
    output_schema = StructType([*grouped.schema["piece"].dataType])
    output_schema.add("sequence_id", "long").add("offset", "long")
    return grouped.groupBy("group").applyInArrow(pack_group, output_schema)


def assemble_sequences(
    packed: DataFrame, *, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return ``sequence_id, n_tokens, doc_ids, offsets, ids`` for each sequence of packed pieces.

    ``ids`` is padded to ``capacity`` unless ``n_tokens`` is a power of two, which already batches
    well. ``offsets`` holds each piece's start position, for masking attention between documents.
    """
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
            "pieces"
        ),
    )
    token_ids = F.aggregate(
        "pieces", F.lit(b""), lambda ids, piece: F.concat(ids, piece.ids)
    )
    padded_len = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        capacity
    )
    padding = F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        F.rpad(
            token_ids, (padded_len * TOKEN_ID_DTYPE.itemsize).cast("int"), padding
        ).alias("ids"),
    )
