"""Tests for the corpus pipeline, using synthetic documents that target each stage."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from deskhours.workspace import materialize
from tests.llm import brute_force
from tests.llm.corpus import (
    make_document,
    replace_random_words,
    generate_text,
    docs_from_rows,
)
from tests.support import make_df

BENCHMARK_ITEM = generate_text(500, 30)
FOOTER = generate_text(501, 60)
CLEAN_TEXTS = {n: generate_text(n, 3000 if n == 0 else 150) for n in range(12)}


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = make_df(
        spark, [(1, BENCHMARK_ITEM), (None, None)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, folder):
    rows = [
        make_document(n, f"{text}\n{FOOTER}" if n > 5 else text)
        for n, text in CLEAN_TEXTS.items()
    ]
    rows += [
        *[
            make_document(20, generate_text(20, 150).replace(" ", "### ")),
            make_document(21, "short"),
            (None,) * 5,
        ],
        make_document(30, FOOTER),
        *[
            make_document(40, replace_random_words(CLEAN_TEXTS[7], 1, 0), None, None),
            make_document(41, CLEAN_TEXTS[2]),
            rows[3],
        ],
        make_document(50, f"{generate_text(50, 100)} {BENCHMARK_ITEM}"),
    ]
    extra_columns = {
        name: F.lit("mine") for name in ("kept", "clean_text", "contaminated", "digest")
    }
    docs = docs_from_rows(spark, rows).withColumns(extra_columns)
    *cleaning_stages, _ = corpus_pipeline.STAGES

    dropped_ids = {}
    for name, stage in cleaning_stages:
        cleaned_df = materialize(stage(spark, docs, folder), name)
        assert cleaned_df.dtypes == docs.dtypes
        dropped_ids[name] = {row.doc_id for row in docs.collect()} - {
            row.doc_id for row in cleaned_df.collect()
        }
        docs = cleaned_df

    assert dropped_ids == {
        "quality_rules": {20, 21, None},
        "line_dedup": {30},
        "near_dedup": {40, 41},
        "decontamination": {50},
    }
    assert sorted(docs.collect()) == [
        (*make_document(*fields), *["mine"] * 4) for fields in CLEAN_TEXTS.items()
    ]


def test_strips_only_footer_from_heavily_duplicated_text(spark, folder):
    texts = [CLEAN_TEXTS[n] for n in range(1, 6)] + [CLEAN_TEXTS[6]] * 20
    rows = [make_document(n, f"{text}\n{FOOTER}") for n, text in enumerate(texts)]

    stripped_df = corpus_pipeline.strip_boilerplate(
        spark, docs_from_rows(spark, rows), folder
    )

    assert sorted(stripped_df.collect()) == [
        make_document(*fields) for fields in enumerate(texts)
    ]


@pytest.mark.parametrize(
    "texts", [list(CLEAN_TEXTS.values()), []], ids=["clean", "empty"]
)
def test_run_packs_all_tokens_of_retained_documents(spark, folder, texts):
    rows = [make_document(*fields) for fields in enumerate(texts)]
    docs_from_rows(spark, rows).write.parquet(f"{folder}/documents.parquet")

    pieces = corpus_pipeline.run(spark, folder).orderBy("doc_id", "start").collect()

    expected = b"".join(map(np.ndarray.tobytes, brute_force.token_ids(texts, 1)))
    assert b"".join(piece.ids for piece in pieces) == expected
    assert all(piece.offset + piece.length <= 2048 for piece in pieces)


def test_resumes_from_failed_stage_unless_input_changed(
    spark, folder, tmp_path_factory, monkeypatch
):
    input_path = f"{folder}/documents.parquet"
    output_dir = str(tmp_path_factory.mktemp("output"))
    docs = docs_from_rows(spark, [make_document(n, "text") for n in range(4)])
    docs.write.parquet(input_path)
    calls = []

    def first_stage(spark, docs, sf_dir):
        calls.append("first")
        return docs.filter("doc_id > 0")

    def second_stage(spark, docs, sf_dir):
        calls.append("second")
        should_fail = F.lit(calls.count("second") == 1) & (F.col("doc_id") == 3)
        return docs.filter(
            F.when(should_fail, F.raise_error("stopped")).otherwise(F.col("doc_id") > 1)
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run_pipeline(spark, folder, output_dir)

    stage_paths = corpus_pipeline.run_pipeline(spark, folder, output_dir)

    assert calls == ["first", "second", "second"]
    assert sorted(
        row.doc_id for row in spark.read.parquet(stage_paths["second"]).collect()
    ) == [2, 3]
    docs.write.mode("append").parquet(input_path)
    with pytest.raises(FileExistsError):
        corpus_pipeline.run_pipeline(spark, folder, output_dir)
