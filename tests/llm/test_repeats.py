"""Tests for repeated passage removal, against a brute-force sliding-window count."""

import random

import pytest
from pyspark.sql import functions as F

from deskhours.llm.repeats import with_prefix_key, remove_repeats
from deskhours.llm.suffix_tree import Subtree
from deskhours.llm.words import Words
from deskhours.workspace import materialize
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    docs_from_texts,
    replace_random_words,
    numbered_words,
    generate_text,
)
from tests.support import make_df


def make_corpus(width):
    """Build texts with repeats of about ``width`` words, within and across texts, in varying contexts."""
    rng = random.Random(width)
    texts = [
        f"{generate_text(n, n)} {numbered_words(0, width + 4)}\n{generate_text(-n, n)}"
        for n in range(40)
    ]
    for size in (width - 1, width, width + 1):
        passage = numbered_words(100 * size, 101 * size)
        texts += [f"a{size} {passage} b", f"c{size}\t{passage.replace(' ', '  ')} d"]
    texts += [
        f"{numbered_words(9000, 9000 + width)} mid {numbered_words(9000, 9000 + width)}"
    ]
    texts += [
        replace_random_words(generate_text(50, 400), 5, seed) for seed in range(6)
    ]
    texts += [" ".join(rng.choices("ab", [12, 1], k=120)) for _ in range(20)]
    texts += (
        [generate_text(60, width)] * 2
        + [generate_text(61, width - 1)] * 2
        + [generate_text(60, width).upper()]
    )
    return [
        *texts,
        f"{generate_text(70, 40_000)} {generate_text(50, 400)}",
        "so " * width,
        *EDGE_CASE_TEXTS,
    ]


@pytest.mark.parametrize(
    ("width", "group_leaves"), [(35, 16_384), (35, 8), (6, 8), (1, 8)]
)
def test_retained_words_match_brute_force(spark, width, group_leaves):
    texts = make_corpus(width)

    result_df = remove_repeats(
        docs_from_texts(spark, texts), window_words=width, group_leaves=group_leaves
    )

    for row, expected_words in zip(
        collect_sorted_by_id(result_df),
        brute_force.unrepeated_words(texts, width),
        strict=True,
    ):
        assert brute_force.split_words(row.clean_text) == expected_words
        assert (
            row.n_words
            == len(brute_force.split_words(row.text))
            == len(expected_words) + row.n_removed
        )


def test_removes_repeat_as_one_maximal_span_and_preserves_surrounding_text(spark):
    passage = numbered_words(0, 200)
    docs = docs_from_texts(
        spark, [f"Él  said\n{passage}\tso.", passage, "own  text", None]
    )

    actual = [
        (row.spans, row.clean_text)
        for row in collect_sorted_by_id(remove_repeats(docs))
    ]

    assert actual[:2] == [([(2, 202)], "Él  said\n\tso."), ([(0, 200)], "")]
    assert actual[2:] == [([], "own  text"), ([], None)]


def test_suffixes_with_common_prefix_share_tree_node():
    tree = Subtree(Words([b"a b c", b"b", b"a b", b"a b c", b"a c"]), max_depth=3)

    def shares_node_with_first(depth):
        return list(tree.nodes_at(depth) == tree.nodes_at(depth)[0])

    assert shares_node_with_first(1) == [True, False, True, True, True]
    assert shares_node_with_first(2) == [True, False, True, True, False]
    assert shares_node_with_first(3) == [True, False, False, True, False]


def test_prefix_keys_extend_only_until_groups_fit_size_limit(spark):
    suffixes = [f"rare {n} x x" for n in range(10)] + [
        f"the {n % 4} {n} x" for n in range(40)
    ]
    suffixes += [f"the same old words {n}" for n in range(11)]
    leaves_df = make_df(
        spark, [(suffix.encode(),) for suffix in suffixes], "suffix binary"
    )

    group_counts_df = (
        with_prefix_key(leaves_df, 4, 10, materialize)
        .groupBy("prefix", "crowded")
        .agg(F.count("*"))
    )

    assert sorted(group[1:] for group in group_counts_df.collect()) == [
        (False, 10)
    ] * 5 + [(True, 11)]
