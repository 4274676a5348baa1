"""Tests for near-duplicate detection: sketch accuracy, and grouping against an all-pairs baseline."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from deskhours.llm import near_duplicates
from deskhours.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from deskhours.llm.odd_sketch import Similarity
from deskhours.workspace import materialize
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    docs_from_texts,
    make_document,
    replace_random_words,
    numbered_words,
    generate_text,
    docs_from_rows,
)
from tests.support import make_df, collect_sorted


def sketched_pairs(similarity, shared, n_pairs=200):
    """Return band keys and sketches for pairs of a 100-word text and its first ``shared`` words."""
    starts = range(0, 100 * n_pairs, 100)
    sides = [
        [numbered_words(start, start + size) for start in starts]
        for size in (100, shared)
    ]
    return [similarity.sketch([text.encode() for text in side])[1:] for side in sides]


@pytest.mark.parametrize(("shared", "error"), [(100, 0), (95, 0.02), (80, 0.04)])
def test_odd_sketches_are_unbiased_and_most_precise_for_similar_texts(shared, error):
    similarity = Similarity(shingle_words=1)
    (left_bands, left_sketches), (right_bands, right_sketches) = sketched_pairs(
        similarity, shared
    )

    estimates = similarity.estimate(left_sketches, right_sketches)

    assert estimates.mean() == pytest.approx(shared / 100, abs=0.01)
    assert estimates.std() <= error
    assert (estimates >= similarity.lowest_estimate).all()
    assert (left_bands == right_bands).any(axis=1).all()


def test_numpy_and_sql_estimates_match_and_reject_dissimilar_texts(spark):
    similarity = Similarity(shingle_words=1)
    (_, left_sketches), (_, right_sketches) = sketched_pairs(similarity, shared=35)
    pairs = zip(
        left_sketches.view(np.int64).tolist(), right_sketches.view(np.int64).tolist()
    )
    estimate_col = similarity.estimate_column(F.col("one"), F.col("two"))

    sql_rows = (
        make_df(spark, pairs, "one array<long>, two array<long>")
        .select(estimate_col)
        .collect()
    )

    assert [row[0] for row in sql_rows] == pytest.approx(
        similarity.estimate(left_sketches, right_sketches)
    )
    assert max(sql_rows)[0] < similarity.lowest_estimate


@pytest.mark.parametrize(("width", "block_bytes"), [(4, 1 << 20), (5, 12_000)])
def test_groups_match_brute_force(spark, width, block_bytes):
    """Cover chains and near-threshold edits, which produce edges that involve no bucket hub."""
    texts = [
        replace_random_words(generate_text(1, 120), seed % 7, seed)
        for seed in range(90)
    ]
    texts += [numbered_words(1000 + 9 * step, 1100 + 9 * step) for step in range(25)][
        ::-1
    ]
    texts += [numbered_words(0, width - 1 + n_shingles) for n_shingles in (100, 80, 63)]
    texts += [
        generate_text(2, 60) + " " + generate_text(seed, 25) for seed in range(10, 30)
    ]
    texts += [
        generate_text(3, 30_000),
        replace_random_words(generate_text(3, 30_000), 300, 0).upper(),
        *EDGE_CASE_TEXTS * 2,
    ]

    result_df = find_near_duplicates(
        docs_from_texts(spark, texts), Similarity(width), block_bytes=block_bytes
    )

    rows = collect_sorted_by_id(result_df)
    expected = brute_force.near_duplicate_groups(texts, width)
    assert [(row.n_shingles, row.component_id) for row in rows] == expected
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)
    assert [row.component_id for row in rows[115:118]] == [115, 115, 117]


def test_large_component_is_compared_only_with_other_components_in_bucket(spark):
    members = [(7, node, 100, 0 if node < 5000 else node) for node in range(5003)]
    spokes_df = make_df(
        spark, members, "bucket long, node long, n_bytes long, component long"
    )

    tile_counts_df = (
        near_duplicates._assign_tiles(spokes_df, block_bytes=10_000)
        .groupBy("low", "high")
        .count()
    )

    tile_sizes = [tile["count"] for tile in tile_counts_df.collect()]
    assert sum(tile_sizes) == 5000 + 3 * 51
    assert max(tile_sizes) < 200


def test_groups_are_complete_when_hub_pass_finds_no_edges(spark, monkeypatch):
    monkeypatch.setattr(
        near_duplicates,
        "_links_to_hubs",
        lambda *_: make_df(spark, [], "one long, two long"),
    )
    monkeypatch.setattr(near_duplicates, "_spokes", lambda members: members)
    texts = [
        replace_random_words(generate_text(1, 100 + seed % 30), seed % 5, seed)
        for seed in range(80)
    ]
    texts += [numbered_words(0, size) for size in (104, 84, 68, 55)]
    texts += [numbered_words(1000 + 10 * step, 1094 + 10 * step) for step in range(5)]

    actual = collect_sorted_by_id(
        find_near_duplicates(docs_from_texts(spark, texts), block_bytes=20_000)
    )

    expected = brute_force.near_duplicate_groups(texts, 5)
    assert [(row.n_shingles, row.component_id) for row in actual] == expected
    assert [row.component_id for row in actual[80:]] == [80, 80, 80, 83, *[84] * 5]


def test_rarest_shingle_bucketing_prunes_nodes_with_many_unique_edits(spark):
    def make_shingles(node, n_edits):
        return [
            *range(n_edits, 100),
            *range(1000 * (node + 1), 1000 * (node + 1) + n_edits),
        ]

    rows = [(node, 0, 100, "", make_shingles(node, 3)) for node in range(200)]
    rows += [(node, node, 100, "", make_shingles(node, 12)) for node in range(200, 400)]
    schema = (
        "node long, component long, n_shingles long, text string, shingles array<long>"
    )

    members_df = near_duplicates._bucket_by_rarest_shingles(
        make_df(spark, rows, schema), 80, materialize
    )

    assert collect_sorted(members_df.select("component").distinct()) == [(0,)]


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    text, other_text, null_id_text = (generate_text(seed, 200) for seed in range(3))
    rows = [
        make_document(None, text),
        *[make_document(5, text + " th")] * 2,
        make_document(9, text),
    ]
    rows += [
        make_document(5, other_text),
        *[make_document(None, null_id_text)] * 2,
        make_document(1, ""),
        make_document(2, ""),
    ]
    docs = docs_from_rows(spark, rows)

    result_df = find_near_duplicates(docs).select("doc_id", "component_id", "kept")

    assert collect_sorted(result_df) == [
        *[(None, None, True)] * 2,
        (None, 5, False),
        (1, 1, True),
        (2, 2, True),
        *[(5, 5, True)] * 3,
        (9, 5, False),
    ]
    assert collect_sorted(drop_near_duplicates(docs)) == collect_sorted(
        docs.filter(docs.text != text).distinct()
    )


@pytest.mark.parametrize(
    "setting", [{"percent": 0}, {"sketch_bits": 100}, {"samples": 2}]
)
def test_rejects_invalid_settings(setting):
    with pytest.raises(ValueError):
        Similarity(**setting)
