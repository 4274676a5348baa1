"""Exact substring deduplication across a corpus, using prefix-partitioned suffix trees.

1. Each suffix that starts at an anchor (see ``suffix_tree``) is a leaf. A leaf with a unique anchor
   cannot descend from a deep node, so it is filtered out before any text is shuffled.
2. Leaves are partitioned by their first word. A prefix with too many leaves to fit in memory is
   extended until its partitions fit, as in Mansour et al., "ERA: Efficient Serial and Parallel
   Suffix Tree Construction for Very Long Strings" (2011).
3. Each group's subtree is built in a single task, and its deep nodes identify the repeats.
4. The repeats are joined back to their documents and merged into maximal spans.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskhours.llm.arrays import merge_spans
from deskhours.llm.documents import (
    annotate,
    digest,
    map_batches,
    alias_passthrough_columns,
    get_text_bytes,
    restore_passthrough_columns,
)
from deskhours.llm.suffix_tree import Anchors, get_anchor_length, find_maximal_repeats
from deskhours.llm.words import Words
from deskhours.operators.joins import join_skewed
from deskhours.workspace import Materializer, materialize, scratch

_ANCHORS_SCHEMA = "text_hash long, anchor long, uses long"
_LEAVES_SCHEMA = "digest binary, positions array<long>, before binary, suffix binary"
_REPEATS_SCHEMA = "digest binary, positions array<long>, to_left long, to_right long"
_REMOVALS_SCHEMA = "n_words long, n_removed long, spans array<struct<start: long, end: long>>, cut_text binary"
_OUTPUT_COLUMNS = ("n_words", "n_removed", "spans", "clean_text")


def _count_anchors(window_words: int, batch: pa.RecordBatch) -> dict:
    anchors = Anchors.of(Words(get_text_bytes(batch)), window_words)
    table = pa.table({"text": anchors.text_number, "anchor": anchors.fingerprint})
    table = table.group_by(["text", "anchor"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    text_idx, anchor, counts = (
        table[name].to_numpy() for name in ("text", "anchor", "count_all")
    )
    return {
        "text_hash": batch["text_hash"].take(text_idx),
        "anchor": anchor,
        "uses": counts,
    }


def _extract_leaves(window_words: int, batch: pa.RecordBatch) -> dict:
    """Extract the leaves at ``shared`` anchors, with one row per distinct leaf in each text."""
    texts = get_text_bytes(batch)
    words = Words(texts)
    anchors = Anchors.of(words, window_words)
    is_shared = np.isin(anchors.fingerprint, batch["shared"].flatten().to_numpy())
    offsets = np.stack([anchors.start, anchors.position, anchors.end], axis=1)[
        is_shared
    ]
    text_indices = anchors.text_number[is_shared]
    offsets -= words.bounds[text_indices, None]

    tokens_by_text = [text.split() for text in texts]
    positions = defaultdict(list)
    for text_idx, (start, anchor, end) in zip(text_indices.tolist(), offsets.tolist()):
        tokens = tokens_by_text[text_idx]
        positions[
            text_idx, b" ".join(tokens[start:anchor]), b" ".join(tokens[anchor:end])
        ].append(anchor)
    return {
        "digest": batch["digest"].take(
            np.array([leaf[0] for leaf in positions], np.int64)
        ),
        "positions": list(positions.values()),
        "before": [left_context for _, left_context, _ in positions],
        "suffix": [suffix for _, _, suffix in positions],
    }


def _leaves(
    docs: DataFrame, window_words: int, materialize_temp: Materializer
) -> DataFrame:
    """Return each distinct text's leaves whose anchor recurs in the same text or another one."""
    texts = docs.select(F.xxhash64("text").alias("text_hash"), "text")
    anchors = materialize_temp(
        map_batches(texts, partial(_count_anchors, window_words), _ANCHORS_SCHEMA),
        "anchors",
    )
    is_repeated = (F.min("text_hash") != F.max("text_hash")) | (F.max("uses") > 1)
    repeated_anchors = (
        anchors.groupBy("anchor").agg(is_repeated.alias("recurs")).filter("recurs")
    )
    shared_anchors = (
        join_skewed(anchors, repeated_anchors, ["anchor"], "semi")
        .groupBy("text_hash")
        .agg(F.collect_set("anchor").alias("shared"))
    )
    candidates = join_skewed(
        texts, materialize_temp(shared_anchors, "shared"), ["text_hash"]
    )
    deduped = (
        candidates.withColumn("digest", digest())
        .drop("text_hash")
        .dropDuplicates(["digest"])
    )
    return map_batches(deduped, partial(_extract_leaves, window_words), _LEAVES_SCHEMA)


def with_prefix_key(
    leaves: DataFrame,
    max_length: int,
    group_leaves: int,
    materialize_temp: Materializer,
) -> DataFrame:
    """Add a ``prefix`` partition key and a ``crowded`` skew flag to each leaf.

    The key hashes the shortest prefix of ``suffix`` (1, 2, 4, ... words) shared by at most
    ``group_leaves`` leaves. ``crowded`` is set if it still exceeds that at ``max_length`` words.
    """
    leaves = leaves.withColumns({"prefix": F.lit(0), "crowded": F.lit(True)})
    length = 0
    while length < max_length:
        length = min(max(2 * length, 1), max_length)
        prefix_hash = F.xxhash64(
            F.substring_index(F.col("suffix").cast("string"), " ", length)
        )
        leaves = leaves.withColumn(
            "prefix", F.coalesce(F.when(F.col("crowded"), prefix_hash), "prefix")
        )
        counts = leaves.filter("crowded").groupBy("prefix").count()
        skewed_prefixes = materialize_temp(
            counts.filter(F.col("count") > group_leaves), "prefixes"
        )
        if skewed_prefixes.isEmpty():
            return leaves.withColumn("crowded", F.lit(False))
        leaves = join_skewed(leaves, skewed_prefixes, ["prefix"], "left")
        leaves = leaves.withColumn("crowded", F.col("count").isNotNull()).drop("count")
    return leaves


def _find_subtree_repeats(
    leaves: DataFrame, n_groups: int, window_words: int
) -> DataFrame:
    def find_group_repeats(group: pa.Table) -> pa.Table:
        left_contexts = Words(get_text_bytes(group, "before"))
        suffixes = Words(get_text_bytes(group, "suffix"))
        occurrences = pc.list_value_length(group["positions"]).to_numpy()
        to_left, to_right = find_maximal_repeats(
            left_contexts, suffixes, occurrences, window_words
        )
        repeats = group.select(["digest", "positions"])
        repeats = repeats.append_column("to_left", [to_left]).append_column(
            "to_right", [to_right]
        )
        return repeats.filter(to_right > 0)

    # Bucket small subtrees together so that each group is as large as memory allows.
    bucketed = leaves.withColumn("group", F.pmod("prefix", F.lit(n_groups))).drop(
        "prefix", "crowded"
    )
    return bucketed.groupBy("group").applyInArrow(find_group_repeats, _REPEATS_SCHEMA)


def _find_skewed_prefix_repeats(leaves: DataFrame, window_words: int) -> DataFrame:
    """Find repeats under skewed prefixes by counting occurrences of each full window as one node.

    Identical leaves are pre-aggregated, so a passage shared by many texts is exploded only once.
    """
    left_context = F.col("before").cast("string")
    suffix = F.col("suffix").cast("string")
    leaves = leaves.withColumn("leaf", digest(F.concat_ws("\n", left_context, suffix)))
    leaf_counts = leaves.groupBy(
        "leaf", left_context.alias("before"), suffix.alias("suffix")
    ).agg(F.sum(F.size("positions")).alias("uses"))
    leaf_counts = leaf_counts.select(
        "leaf",
        "uses",
        F.size(F.array_remove(F.split("before", " "), "")).alias("lead"),
        F.array_remove(F.split(F.concat_ws(" ", "before", "suffix"), " "), "").alias(
            "words"
        ),
    )
    offset = F.explode(F.sequence(F.lit(0), F.size("words") - window_words))
    window = F.array_join(F.slice("words", F.col("shift") + 1, window_words), " ")
    n_left = (F.col("lead") - F.col("shift")).cast("long")
    windows = leaf_counts.withColumn("shift", offset)
    windows = windows.select(
        "leaf", "uses", n_left.alias("left"), digest(window).alias("node")
    )
    nodes = (
        windows.groupBy("node")
        .agg(F.sum("uses").alias("size"))
        .filter(F.col("size") > 1)
    )
    extents = (
        join_skewed(windows, nodes, ["node"], "semi")
        .groupBy("leaf")
        .agg(
            F.max("left").alias("to_left"),
            (window_words - F.min("left")).alias("to_right"),
        )
    )
    return join_skewed(
        leaves.select("leaf", "digest", "positions"), extents, ["leaf"]
    ).drop("leaf")


def _span_around(anchor: Column) -> Column:
    return F.array(anchor - F.col("to_left"), anchor + F.col("to_right"))


def _find_repeats_per_text(
    docs: DataFrame, window_words: int, group_leaves: int
) -> DataFrame:
    """Return ``digest, copied, found`` for texts with exact duplicates or repeated spans."""
    with scratch(docs.sparkSession, "repeats") as materialize_temp:
        leaves = materialize_temp(
            _leaves(docs, window_words, materialize_temp), "leaves"
        )
        n_groups = max(math.ceil(leaves.count() / group_leaves), 1)
        leaves = with_prefix_key(
            leaves, get_anchor_length(window_words), group_leaves, materialize_temp
        )
        repeats = _find_subtree_repeats(
            leaves.filter(~F.col("crowded")), n_groups, window_words
        )
        repeats = repeats.unionByName(
            _find_skewed_prefix_repeats(leaves.filter("crowded"), window_words)
        )
        spans = F.flatten(
            F.collect_list(F.flatten(F.transform("positions", _span_around)))
        )
        text_spans = materialize_temp(
            repeats.groupBy("digest").agg(spans.alias("found")), "found"
        )
        duplicate_flags = docs.groupBy(digest().alias("digest")).agg(
            (F.count("*") > 1).alias("copied")
        )
        return materialize(
            text_spans.join(duplicate_flags.filter("copied"), "digest", "full"),
            "repeats",
        )


def _remove_repeated_spans(window_words: int, batch: pa.RecordBatch) -> dict:
    texts = get_text_bytes(batch)
    words, spans = Words(texts), []
    for n_words, is_duplicate, bounds in zip(
        words.counts, batch["copied"].to_pylist(), batch["found"]
    ):
        if is_duplicate and n_words >= window_words:
            spans.append([(0, n_words)])
        elif bounds.is_valid:
            spans.append(merge_spans(*bounds.values.to_numpy().reshape(-1, 2).T))
        else:
            spans.append([])
    n_removed = [sum(end - start for start, end in text_spans) for text_spans in spans]
    cleaned = [
        words.cut_out(i, texts[i], text_spans) if text_spans else None
        for i, text_spans in enumerate(spans)
    ]
    return {
        "n_words": words.counts,
        "n_removed": n_removed,
        "spans": spans,
        "cut_text": cleaned,
    }


def remove_repeats(
    docs: DataFrame, *, window_words: int = 35, group_leaves: int = 16_384
) -> DataFrame:
    """Remove every sequence of ``window_words`` words that occurs more than once in the corpus.

    Words are delimited by ASCII whitespace and compared exactly. Occurrences may be in the same
    document and may overlap. All of them are removed, including the first, so a duplicated text of
    at least ``window_words`` words loses every word. Adds ``n_words``, ``n_removed``, ``spans``
    (maximal ``start, end`` ranges of removed words, end exclusive) and ``clean_text``, which
    preserves the surrounding whitespace. A null or empty text has no words and is left unchanged.

    ``group_leaves`` is both the maximum number of leaves per prefix in a task and the average
    group size. Each leaf needs about 3 kB of task memory.
    """
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    df = alias_passthrough_columns(docs).withColumn("digest", digest())
    repeats = _find_repeats_per_text(docs, window_words, group_leaves)
    df = join_skewed(df, repeats, ["digest"], "left").drop("digest")
    df = annotate(df, partial(_remove_repeated_spans, window_words), _REMOVALS_SCHEMA)
    df = df.withColumn(
        "clean_text", F.coalesce(F.col("cut_text").cast("string"), "text")
    )
    return restore_passthrough_columns(df, docs, _OUTPUT_COLUMNS)
