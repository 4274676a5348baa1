"""Tests for language identification: unseen texts, mixed languages, and label leakage."""

import zlib

import numpy as np
import pytest

from deskhours.llm import language, queries
from deskhours.llm.language import identify_languages, train_language_model
from tests.llm.corpus import (
    VOCABULARIES,
    collect_sorted_by_id,
    docs_from_texts,
    make_document,
    generate_text,
    docs_from_rows,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        make_document(n, generate_text(n, 200, lang), lang)
        for lang in VOCABULARIES
        for n in range(10)
    ]
    rows += [
        make_document(None, generate_text(0, 200), None),
        make_document(1, None, "xx"),
        make_document(2, "42", "yy"),
    ]
    return train_language_model(docs_from_rows(spark, rows))


def test_training_ignores_documents_without_labels_or_words(model):
    assert model.languages == ["en", "fr", "ru"]


def test_identifies_unseen_texts_regardless_of_length_and_case(spark, model):
    cases = [(lang, size) for lang in VOCABULARIES for size in (1, 3, 10, 100, 50_000)]
    texts = [generate_text(100 + size, size, lang).upper() for lang, size in cases]

    actual = collect_sorted_by_id(
        identify_languages(docs_from_texts(spark, texts), model)
    )

    assert [(row.lang_pred, row.score) for row in actual] == [
        (lang, 1.0) for lang, _ in cases
    ]


def test_estimates_language_mixture_and_ignores_single_foreign_word(spark, model):
    def make_mixed_text(**word_counts):
        return " ".join(
            generate_text(99, size, lang) for lang, size in word_counts.items()
        )

    texts = [
        make_mixed_text(en=60, fr=140),
        make_mixed_text(ru=100, en=60, fr=40),
        make_mixed_text(en=199, ru=1),
    ]

    actual = collect_sorted_by_id(
        identify_languages(docs_from_texts(spark, texts), model)
    )

    assert [dict(row.mixture) for row in actual] == [
        pytest.approx({"fr": 0.7, "en": 0.3}, abs=0.02),
        pytest.approx({"ru": 0.5, "en": 0.3, "fr": 0.2}, abs=0.02),
        {"en": 1.0},
    ]
    assert [(row.lang_pred, row.score) for row in actual] == [
        row.mixture[0] for row in actual
    ]


def test_mixture_weights_match_grid_search():
    likelihoods = np.random.default_rng(0).random((300, 2)) ** [4, 3]
    grid = np.linspace(0, 1, 1001)
    grid_log_likelihoods = np.log(likelihoods @ [grid, 1 - grid]).sum(axis=0)

    weights, log_likelihood = language.fit_mixture_weights(likelihoods)

    assert weights[0] == pytest.approx(grid[grid_log_likelihoods.argmax()], abs=0.002)
    assert log_likelihood == pytest.approx(grid_log_likelihoods.max(), abs=1e-3)


def test_texts_without_letters_are_undetermined(spark, model):
    actual = identify_languages(
        docs_from_texts(spark, [None, "", " ", "12 + 3", "🦊 …"]), model
    ).collect()

    assert [(row.lang_pred, row.score, row.mixture) for row in actual] == [
        ("und", 0.0, [])
    ] * 5


@pytest.mark.parametrize(("labels", "expected"), [(["b", "a"], "a"), ([None], "und")])
def test_prediction_is_deterministic_for_ties_and_missing_labels(
    spark, labels, expected
):
    docs = docs_from_rows(
        spark, [make_document(0, "same words", lang) for lang in labels]
    )

    assert (
        identify_languages(docs, train_language_model(docs)).first().lang_pred
        == expected
    )


def test_rejects_model_exceeding_size_limit(spark):
    with pytest.raises(ValueError, match="too many languages"):
        train_language_model(
            docs_from_texts(spark, ["text"]), buckets=language.MAX_MODEL_BYTES
        )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out = [zlib.crc32(str(n).encode()) % 4 == 2 for n in range(20)]
    langs = ["ru" if is_held_out else "en" for is_held_out in held_out]
    rows = [
        make_document(n, generate_text(n, 50, lang), lang)
        for n, lang in enumerate(langs)
    ]
    docs_from_rows(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    actual = collect_sorted_by_id(queries.document_languages(spark, str(tmp_path)))

    assert [(row.held_out, row.lang_pred) for row in actual] == [
        (is_held_out, "en") for is_held_out in held_out
    ]
