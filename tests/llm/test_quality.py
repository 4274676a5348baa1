"""Tests for quality rules: exact metrics and junk filtering. All junk texts are synthetic."""

import numpy as np
import pytest

from deskhours.llm import quality
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    docs_from_texts,
    make_document,
    numbered_words,
    generate_text,
    docs_from_rows,
)


def test_metrics_match_brute_force(spark):
    texts = [numbered_words(0, 49), numbered_words(0, 50), generate_text(1, 40_000)]
    texts += [f"{numbered_words(0, size)} {numbered_words(0, 25)}" for size in (74, 75)]
    texts += [
        "a <b> #\n \na <b> #\n \na <b> #\r\n\n|&%$*",
        "a b c",
        "a b c",
        *EDGE_CASE_TEXTS,
    ]

    actual = collect_sorted_by_id(
        quality.assess_quality(docs_from_texts(spark, texts), references={})
    )

    for row, text in zip(actual, texts, strict=True):
        assert brute_force.base_quality_metrics(text).items() <= row.asDict().items()
        assert row.kept != row.base_failed
    assert [row.base_failed for row in actual[:5]] == [True, False, False, True, False]


def test_jensen_shannon_distances_of_known_histograms():
    counts = np.array([[5, 5, 0], [0, 0, 3], [1, 0, 0]])

    distances = quality.jensen_shannon_distance(counts, np.array([0.5, 0.5, 0]))

    assert distances == pytest.approx(
        [0, 1, (1.5 - 0.75 * np.log2(3)) ** 0.5], abs=1e-7
    )


def test_rejects_junk_and_keeps_prose_regardless_of_language_label(spark):
    text = generate_text(0, 300)
    prose = [
        (generate_text(n, 50 + 10 * n, lang), lang)
        for lang in ("en", "fr")
        for n in range(30)
    ]
    prose += [(text, "fr"), (text, None), (generate_text(0, 300, "ru"), "ru")]
    junk = [text.upper(), text.replace(" ", "### "), text.replace(" ", " |")]
    junk += [" ".join(word for word in generate_text(1, 3000).split() if len(word) > 6)]
    junk += [" ".join(map(str, range(1000, 1300)))]
    labelled_texts = [*prose, *((text, "en") for text in junk)]
    docs = docs_from_rows(
        spark, [make_document(n, *fields) for n, fields in enumerate(labelled_texts)]
    )

    actual = collect_sorted_by_id(quality.assess_quality(docs))

    assert [row.kept for row in actual] == [True] * len(prose) + [False] * len(junk)
    assert not any(row.base_failed for row in actual)
    assert [row.reference_lang for row in actual[59:62]] == ["fr", "en", "en"]


def test_junk_does_not_match_profile_with_few_common_words(spark):
    def make_profile(words, total_share):
        word_shares = np.array(
            [*[total_share / len(words)] * len(words), 0, 1 - total_share]
        )
        return quality.ReferenceProfile(
            np.array([0.85, 0, 0, 0, 0.15, 0, 0, 0]), [*words, b""], word_shares
        )

    references = {
        "en": make_profile([b"th", b"er"], 0.2),
        "xx": make_profile([b"zz"], 0.1),
    }
    rare_words = [word for word in generate_text(1, 3000).split() if len(word) > 4]
    texts = [generate_text(0, 300), " ".join(rare_words), " - ".join(rare_words[:40])]

    actual = collect_sorted_by_id(
        quality.assess_quality(docs_from_texts(spark, texts), references=references)
    )

    assert [row.kept for row in actual] == [True, False, False]
    assert not any(row.base_failed for row in actual)


def test_reference_profiles_use_full_corpus_regardless_of_partitioning(spark):
    texts = [generate_text(n, 200) for n in range(12)]
    docs = docs_from_texts(spark, [*texts, "spam " * 5000])

    profile, other_profile = (
        quality.fit_reference_profiles(docs.repartition(n))["en"] for n in (1, 3)
    )

    assert (
        profile.words == other_profile.words
        and profile.words[0] == b"th"
        and b"spam" not in profile.words
    )
    assert (
        profile.word_shares[0]
        == other_profile.word_shares[0]
        == " ".join(texts).split().count("th") / 2400
    )
    assert list(profile.class_shares) == list(other_profile.class_shares)
