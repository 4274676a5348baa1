"""Benchmark decontamination tests: FM-index results against brute force, and matched spans."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deskhours.llm.arrays import lengths_to_offsets, concat_ranges
from deskhours.llm.decontamination import drop_contaminated, find_benchmark_passages
from deskhours.llm.fm_index import FmIndex, suffix_array
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    docs_from_texts,
    numbered_words,
    generate_text,
)
from tests.support import make_df

ITEM_SCHEMA = "item_id long, text string"
SYMBOLS = st.lists(st.sampled_from([1, 2, 2, 3, 70_000]), min_size=1, max_size=200)


@settings(deadline=None, database=None)
@given(SYMBOLS)
def test_fm_index_finds_exact_phrase_occurrences(symbols):
    terminated = [*symbols, 0]
    phrases = [
        symbols[start : start + size]
        for start in range(len(symbols))
        for size in (1, 4)
    ]
    phrases = phrases[:20] + [phrase[::-1] for phrase in phrases[-20:]]
    lengths = np.array([len(phrase) for phrase in phrases])
    index = FmIndex(np.array(symbols))

    rows, counts = index.search(
        np.concatenate(phrases), lengths_to_offsets(lengths)[:-1], lengths
    )
    positions_by_phrase = np.split(
        index.locate(concat_ranges(rows, counts)), lengths_to_offsets(counts)[1:-1]
    )

    assert list(suffix_array(np.array(terminated))) == sorted(
        range(len(terminated)), key=lambda n: terminated[n:]
    )
    for phrase, positions in zip(phrases, positions_by_phrase):
        assert sorted(positions) == [
            n for n in range(len(terminated)) if terminated[n:][: len(phrase)] == phrase
        ]


@pytest.mark.parametrize("limits", [{}, {"shard_bytes": 300, "block_bytes": 200}])
def test_hits_match_brute_force_for_any_shard_and_block_size(spark, limits):
    items = [
        (2, numbered_words(0, 30)),
        (10, numbered_words(20, 40)),
        (2, numbered_words(0, 30)),
    ]
    items += [
        (3, "Again, again!"),
        (4, "é ß"),
        (None, "to and"),
        (5, None),
        (6, " ?! "),
    ]
    texts = [
        f"{generate_text(1, 40)} {numbered_words(5, 35).upper().replace(' ', ', ')}. {generate_text(2, 40)}",
        numbered_words(0, 9),
        numbered_words(9, 18),
        f"{numbered_words(0, 10)} gap {numbered_words(0, 10)} {numbered_words(30, 40)}",
        f"{generate_text(3, 50_000)} {numbered_words(12, 22)}",
        "É ß",
        *EDGE_CASE_TEXTS * 2,
    ]

    result_df = find_benchmark_passages(
        docs_from_texts(spark, texts), make_df(spark, items, ITEM_SCHEMA), **limits
    )

    expected = brute_force.benchmark_hits(texts, items)
    for row, (n_words, hit_positions, item_ids) in zip(
        collect_sorted_by_id(result_df), expected, strict=True
    ):
        assert (row.n_words, row.n_hit, row.item_ids) == (
            n_words,
            len(hit_positions),
            item_ids,
        )
        assert {n for span in row.spans for n in range(*span)} == hit_positions
        assert row.contaminated == bool(hit_positions)
        words = brute_force.split_words(row.text, brute_force.ALPHANUMERIC, lower=True)
        clean_words = brute_force.split_words(
            row.clean_text, brute_force.ALPHANUMERIC, lower=True
        )
        assert clean_words == [
            word for n, word in enumerate(words) if n not in hit_positions
        ]


def test_merges_adjacent_hits_and_preserves_remaining_text(spark):
    docs_df = docs_from_texts(
        spark, ["Él said: ONE two, three-four!\nThe end.", "one three", None]
    )
    benchmark_df = make_df(spark, [(1, "one two"), (2, "three four")], ITEM_SCHEMA)

    row = collect_sorted_by_id(find_benchmark_passages(docs_df, benchmark_df))[0]

    assert (row.spans, row.clean_text) == ([(2, 6)], "Él said: !\nThe end.")
    assert (
        collect_sorted_by_id(drop_contaminated(docs_df, benchmark_df))
        == collect_sorted_by_id(docs_df)[1:]
    )
    assert collect_sorted_by_id(
        drop_contaminated(docs_df, make_df(spark, [], ITEM_SCHEMA))
    ) == collect_sorted_by_id(docs_df)
