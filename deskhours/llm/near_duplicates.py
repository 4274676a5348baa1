"""Group exact and near-duplicate documents.

1. Exact duplicates are collapsed into one node, with its LSH band keys and odd sketch.
2. Nodes that share a band key form a bucket. Each is compared only with the bucket's hub, which
   resolves two-node buckets and most of any large group in linear time.
3. If a bucket's non-hub nodes still span several components, the hub pass may have missed a link.
   Its endpoints must share one of their rarest shingles (prefix filtering), so only such nodes
   are compared, across components and in tiles of bounded size.

Pairs are prefiltered on their odd sketches, then verified on the full shingle sets.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskhours.llm.documents import (
    annotate,
    make_batch_builder,
    digest,
    map_batches,
    alias_passthrough_columns,
    get_text_bytes,
    restore_passthrough_columns,
)
from deskhours.llm.odd_sketch import Similarity
from deskhours.operators.graphs import connected_components
from deskhours.operators.joins import join_null_safe, join_skewed
from deskhours.workspace import Materializer, materialize, scratch

_SKETCHES = (
    "doc_id long, digest binary, n_shingles long, bands array<long>, sketch array<long>"
)
_LINKS = "one long, two long"
_RESULTS = ("n_shingles", "component_id", "kept")
# Per-node overhead added to the text size, so that many short texts cannot overload a tile.
_NODE_BYTES = 1024


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel().view(np.int64))


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return (
        lists.combine_chunks()
        .flatten()
        .to_numpy()
        .view(np.uint64)
        .reshape(len(lists), -1)
    )


def _build_nodes(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return one row per distinct text that has words, with the lowest id among its duplicates."""

    def sketch_batch(batch: pa.RecordBatch) -> dict:
        n_shingles, bands, sketches = similarity.sketch(get_text_bytes(batch))
        return {
            "doc_id": batch["doc_id"],
            "digest": batch["digest"],
            "n_shingles": n_shingles,
            "bands": _to_list_array(bands),
            "sketch": _to_list_array(sketches),
        }

    hashed_docs = docs.select(
        F.col("doc_id").cast("long"), digest().alias("digest"), "text"
    )
    sketch_aggs = [
        F.first(name).alias(name) for name in ("n_shingles", "bands", "sketch")
    ]
    return (
        map_batches(hashed_docs, sketch_batch, _SKETCHES)
        .filter(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), *sketch_aggs)
        .withColumn("node", F.monotonically_increasing_id())
    )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``bucket, node, company`` for buckets with more than one member.

    ``company`` is the total size of all such buckets that contain the node.
    """
    members = nodes.select("node", F.explode("bands").alias("bucket"))
    sizes = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    total_bucket_size = F.sum("size").over(Window.partitionBy("node")).alias("company")
    return join_skewed(members, sizes, ["bucket"]).select(
        "bucket", "node", total_bucket_size
    )


def _get_candidates(docs: DataFrame, nodes: DataFrame, members: DataFrame) -> DataFrame:
    """Return ``node, n_shingles, sketch, text`` for the nodes in shared buckets."""
    texts = docs.select(digest().alias("digest"), F.col("doc_id").cast("long"), "text")
    candidate_nodes = nodes.join(members.select("node").distinct(), "node")
    candidates = join_null_safe(texts, candidate_nodes, ["digest", "doc_id"])
    return candidates.select("node", "n_shingles", "sketch", "text").dropDuplicates(
        ["node"]
    )


def _spokes(members: DataFrame) -> DataFrame:
    """Return ``bucket, hub, node`` for every bucket member except the hub.

    The hub is the member with the largest total bucket size (``company``), as it is likely the
    closest to the original text that the others are variants of.
    """
    hubs = members.groupBy("bucket").agg(
        F.max(F.struct("company", "node")).node.alias("hub")
    )
    spokes = join_skewed(members, hubs, ["bucket"]).filter(
        F.col("node") != F.col("hub")
    )
    return spokes.select("bucket", "hub", "node")


def _links_to_hubs(
    spokes: DataFrame, candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    def join_pair_values(pairs: DataFrame, column: str) -> DataFrame:
        values = candidates.select("node", column)
        return join_skewed(
            pairs.join(values, "node"), values.toDF("hub", f"hub_{column}"), ["hub"]
        )

    def verify_pairs(pairs: pa.RecordBatch) -> dict:
        sets = similarity.shingle_sets(
            get_text_bytes(pairs) + get_text_bytes(pairs, "hub_text")
        )
        mask = [
            similarity.are_near(hub, [node])[0]
            for node, hub in zip(sets, sets[len(pairs) :])
        ]
        return {"one": pairs["node"].filter(mask), "two": pairs["hub"].filter(mask)}

    estimate = similarity.estimate_column(F.col("sketch"), F.col("hub_sketch"))
    pairs = join_pair_values(spokes.select("hub", "node").distinct(), "sketch")
    likely_pairs = pairs.filter(estimate >= similarity.lowest_estimate).select(
        "hub", "node"
    )
    return map_batches(join_pair_values(likely_pairs, "text"), verify_pairs, _LINKS)


def _unsettled(
    spokes: DataFrame, candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return candidates that share a bucket with another ``component``, adding ``shingles``."""

    def hash_shingles(batch: pa.RecordBatch) -> dict:
        sets = similarity.shingle_hashes(get_text_bytes(batch))
        return {"shingles": [hashes.view(np.int64) for hashes in sets]}

    mixed = spokes.groupBy("bucket").agg(
        (F.min("component") != F.max("component")).alias("mixed")
    )
    nodes = join_skewed(spokes, mixed.filter("mixed"), ["bucket"], "semi")
    nodes = candidates.join(nodes.select("node", "component").distinct(), "node")
    return annotate(nodes, hash_shingles, "shingles array<long>")


def _bucket_by_rarest_shingles(
    nodes: DataFrame, percent: int, keep: Materializer
) -> DataFrame:
    """Assign each node a ``bucket`` per shingle that could be the rarest it shares with a match.

    If the rarest shingle two nodes share is the n-th most frequent in one of them, their overlap
    is at most n (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). So
    a text that differs too much from a large group is compared only with texts that differ in the
    same place.
    """
    n_bytes = (F.octet_length("text") + _NODE_BYTES).alias("n_bytes")
    shingles = nodes.select(
        "node",
        "component",
        "n_shingles",
        n_bytes,
        F.explode("shingles").alias("bucket"),
    )
    shared_shingles = shingles.groupBy("bucket").count().filter(F.col("count") > 1)
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "bucket")
    max_overlap = F.col("most_common")
    size = F.col("n_shingles")
    rare = (
        join_skewed(shingles, shared_shingles, ["bucket"])
        .withColumn("most_common", F.row_number().over(frequency_window).cast("long"))
        .filter(100 * max_overlap >= percent * size)
    )
    rare = keep(rare, "rare-shingles")
    min_sizes = rare.groupBy("bucket").agg(F.min(size).alias("smallest"))
    min_union = size + F.col("smallest") - max_overlap
    return join_skewed(rare, min_sizes, ["bucket"]).filter(
        100 * max_overlap >= percent * min_union
    )


def _assign_tiles(members: DataFrame, block_bytes: int) -> DataFrame:
    """Hash-partition multi-component buckets into blocks and replicate each block to its tiles.

    A tile is a pair of blocks ``low, high``. A bucket's largest component gets its own blocks,
    paired only with those of the other components, since its members need not be compared with
    each other. Buckets with identical members are deduplicated.
    """
    component_stats = members.groupBy("bucket", "component").agg(
        F.sum("n_bytes").alias("n_bytes"), F.bit_xor(F.xxhash64("node")).alias("roll")
    )
    mixed_buckets = (
        component_stats.groupBy("bucket")
        .agg(
            F.bit_xor("roll").alias("roll"),
            F.max(F.struct("n_bytes", "component")).component.alias("largest"),
            F.ceil(F.max("n_bytes") / block_bytes).alias("main_blocks"),
            F.ceil((F.sum("n_bytes") - F.max("n_bytes")) / block_bytes).alias(
                "stray_blocks"
            ),
        )
        .filter(F.col("stray_blocks") > 0)
        .groupBy("roll", "largest", "main_blocks", "stray_blocks")
        .agg(F.min("bucket").alias("bucket"))
    )
    is_minor = F.col("component") != F.col("largest")
    hashed = F.xxhash64("node")
    n_minor = F.col("stray_blocks")
    n_main = F.col("main_blocks")
    block = F.when(is_minor, F.pmod(hashed, n_minor)).otherwise(
        n_minor + F.pmod(hashed, n_main)
    )
    partners = F.sequence(
        F.lit(0), F.when(is_minor, n_minor + n_main).otherwise(n_minor) - 1
    )
    assignments = join_skewed(members, mixed_buckets, ["bucket"]).select(
        "bucket",
        "node",
        "component",
        block.alias("block"),
        F.explode(partners).alias("partner"),
    )
    low = F.least("block", "partner")
    high = F.greatest("block", "partner")
    return assignments.withColumns({"low": low, "high": high}).drop("partner")


def _link_tile(similarity: Similarity, tile: pa.Table) -> dict:
    """Return a spanning forest of the components connected by a tile's near-duplicate pairs."""
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    sketches = _to_matrix(tile["sketch"])
    blocks = tile["block"].to_numpy()
    components = tile["component"].to_numpy().copy()
    high_rows, sets, links = (
        np.flatnonzero(blocks == high),
        None,
        {"one": [], "two": []},
    )
    for row in np.flatnonzero(blocks == low):
        candidates = high_rows[high_rows > row] if low == high else high_rows
        candidates = candidates[components[candidates] != components[row]]
        estimates = similarity.estimate(sketches[row], sketches[candidates])
        candidates = candidates[estimates >= similarity.lowest_estimate]
        if not len(candidates):
            continue
        sets = sets or similarity.shingle_sets(get_text_bytes(tile))
        matches = candidates[
            similarity.are_near(sets[row], [sets[other] for other in candidates])
        ]
        for matched_component in np.unique(components[matches]):
            links["one"].append(components[row])
            links["two"].append(matched_component)
            components[components == matched_component] = components[row]
    return links


def _find_cross_component_links(
    tiles: DataFrame, candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    find_links = partial(_link_tile, similarity)
    build_batch = make_batch_builder(_LINKS)
    return (
        tiles.join(candidates.select("node", "sketch", "text"), "node")
        .groupBy("bucket", "low", "high")
        .applyInArrow(
            lambda tile: pa.Table.from_batches([build_batch(find_links(tile))]), _LINKS
        )
    )


def _merge_components(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace each ``component`` with its root, if it was merged into a lower-numbered one."""
    roots = roots.withColumnRenamed("node", "component")
    with_roots = join_skewed(rows, roots, ["component"], "left")
    return with_roots.withColumn("component", F.coalesce("root", "component")).drop(
        "root"
    )


def _find_components(
    docs: DataFrame,
    nodes: DataFrame,
    similarity: Similarity,
    block_bytes: int,
    keep: Materializer,
) -> DataFrame:
    """Label each node with its connected ``component`` in the near-duplicate graph."""
    members = keep(_find_shared_buckets(nodes), "members")
    candidates = keep(_get_candidates(docs, nodes, members), "suspects")
    spokes = keep(_spokes(members), "spokes")
    hub_roots = connected_components(
        _links_to_hubs(spokes, candidates, similarity), keep
    )

    spokes = keep(
        _merge_components(spokes.withColumn("component", F.col("node")), hub_roots),
        "labelled",
    )
    unresolved = keep(_unsettled(spokes, candidates, similarity), "unsettled")
    members = keep(
        _bucket_by_rarest_shingles(unresolved, similarity.percent, keep), "regrouped"
    )
    links = _find_cross_component_links(
        _assign_tiles(members, block_bytes), unresolved, similarity
    )
    tile_roots = connected_components(links, keep)
    singletons = nodes.select(
        "digest", "doc_id", "n_shingles", F.col("node").alias("component")
    )
    return _merge_components(_merge_components(singletons, hub_roots), tile_roots)


def _build_duplicate_groups(
    docs: DataFrame, similarity: Similarity, block_bytes: int
) -> DataFrame:
    """Return ``digest, n_shingles, first`` for each distinct text that has words.

    ``first`` identifies the canonical row of the text's duplicate group.
    """
    with scratch(docs.sparkSession, "near-duplicates") as keep:
        nodes = keep(_build_nodes(docs, similarity), "nodes")
        texts = keep(
            _find_components(docs, nodes, similarity, block_bytes, keep), "components"
        )
        sort_key = F.struct(
            F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest"
        )
        canonical = texts.groupBy("component").agg(F.min(sort_key).alias("first"))
        groups = join_skewed(texts, canonical, ["component"]).select(
            "digest", "n_shingles", "first"
        )
        return materialize(groups, "near-duplicate-groups")


def find_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    block_bytes: int = 1 << 20,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the lowest id in the duplicate group) and ``kept``.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A text shorter than one
    shingle counts as a single shingle. A text that is null or has no words has no shingles and
    matches nothing, not even its exact duplicates. Every link is verified on the full shingle sets.

    ``kept`` is true for every row whose ``doc_id`` equals its ``component_id``. A null id counts
    as the lowest only if the group has no other id.

    A task holds two blocks of about ``block_bytes`` of text at a time. The work in a bucket is its
    size times the number of members outside its largest group, and is spread over all tasks.
    """
    rows = alias_passthrough_columns(docs).withColumn("digest", digest())
    rows = join_skewed(
        rows, _build_duplicate_groups(docs, similarity, block_bytes), ["digest"], "left"
    )
    doc_id = F.col("doc_id").cast("long")
    component_id = F.when(F.col("first").isNull(), doc_id).otherwise(
        F.col("first.doc_id")
    )
    rows = rows.withColumns(
        {
            "n_shingles": F.coalesce("n_shingles", F.lit(0)),
            "component_id": component_id,
            "kept": doc_id.eqNullSafe(component_id),
        }
    )
    return restore_passthrough_columns(rows, docs, _RESULTS)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    block_bytes: int = 1 << 20,
) -> DataFrame:
    """Return the row with the lowest id in each ``find_near_duplicates`` group, unchanged.

    Ties are broken by the lowest text digest, then by the lowest hash of the other columns.
    Documents without words belong to no group and are deduplicated on id and text.
    """

    def build_key(doc_id: Column, text_digest: Column) -> Column:
        return F.concat_ws(" ", doc_id.cast("long"), F.hex(text_digest)).alias("key")

    groups = _build_duplicate_groups(docs, similarity, block_bytes).filter(
        F.col("digest") == F.col("first.digest")
    )
    canonical = groups.select(
        build_key(F.col("first.doc_id"), F.col("digest")), "n_shingles"
    )
    rows = alias_passthrough_columns(docs)
    tie_break = F.xxhash64(F.to_json(F.struct(*rows.drop("text").columns)))
    # Partial aggregation drops duplicates before the shuffle, and the join reuses the partitioning.
    distinct = rows.groupBy(build_key(F.col("doc_id"), digest())).agg(
        F.min_by(F.struct(*rows.columns), tie_break).alias("row")
    )
    has_words = F.coalesce("row.text", F.lit("")).rlike(r"\S")
    retained = distinct.join(canonical, "key", "left").filter(
        ~has_words | (F.col("n_shingles") > 0)
    )
    return restore_passthrough_columns(retained.select("row.*"), docs)
