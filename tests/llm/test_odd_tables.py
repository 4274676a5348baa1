"""Tests for every operator on empty tables, all-null rows, duplicate rows, and extra columns."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from deskhours.llm import (
    boilerplate,
    decontamination,
    language,
    near_duplicates,
    packing,
    personal_data,
    quality,
    repeats,
    token_store,
    url_rules,
)
from deskhours.workspace import new_folder_path
from tests.llm.corpus import make_document, generate_text, docs_from_rows
from tests.support import make_df

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = [
    *(
        "digest",
        "site",
        "page",
        "lines",
        "dropped",
        "found",
        "copied",
        "first",
        "row",
        "winner",
    ),
    *("count", "cut_text", "origin", "group", "own_0", "own_5", "odd. `name"),
    *("kept", "Spans", "n_words", "score", "host", "clean_text", "start", "ids"),
]


def stored_and_read(docs):
    path = new_folder_path(docs.sparkSession, "tokens")
    token_store.write_token_store(docs, path)
    return token_store.read_token_store(docs.sparkSession, path)


def judged(docs):
    rules_df = make_df(
        docs.sparkSession, [("org", "/", "block", 0)], url_rules.RULE_SCHEMA
    )
    return url_rules.apply_url_rules(docs, rules_df)


def searched(docs):
    benchmark_df = make_df(
        docs.sparkSession, [(1, generate_text(1, 20))], "item_id long, text string"
    )
    return decontamination.find_benchmark_passages(docs, benchmark_df)


ANNOTATION_OPERATORS = {
    "near duplicates": (near_duplicates.find_near_duplicates, "n_shingles", 76),
    "languages": (
        lambda docs: language.identify_languages(
            docs, language.train_language_model(docs)
        ),
        "score",
        1.0,
    ),
    "urls": (judged, "host", "a.org"),
    "benchmark": (searched, "n_hit", 20),
    "quality": (quality.assess_quality, "kept", True),
    "personal data": (personal_data.find_personal_data, "spans", []),
    "boilerplate": (boilerplate.find_boilerplate, "clean_text", generate_text(1, 80)),
    "repeats": (repeats.remove_repeats, "n_removed", 80),
}
ENCODING_OPERATORS = {
    "token store": (stored_and_read, "doc_id", 1),
    "packing": (lambda docs: packing.pack(packing.split_into_pieces(docs)), "start", 0),
}
OPERATORS = ANNOTATION_OPERATORS | ENCODING_OPERATORS


def with_urls(docs):
    return docs.withColumn("url", F.when(F.col("doc_id") == 1, "http://a.org/"))


@pytest.mark.parametrize("name", OPERATORS)
@pytest.mark.parametrize("rows", [[], [(None,) * 5] * 2], ids=["empty", "null"])
def test_preserves_row_count_for_empty_and_all_null_input(spark, name, rows):
    operator, output_col, _ = OPERATORS[name]

    result_df = operator(with_urls(docs_from_rows(spark, rows)))

    assert output_col in result_df.columns
    assert len(result_df.collect()) == len(rows)


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_duplicate_rows_and_handles_column_name_collisions(spark, name):
    operator, output_col, expected = OPERATORS[name]
    docs = with_urls(
        docs_from_rows(spark, [make_document(1, generate_text(1, 80))] * 2)
    )

    actual = operator(
        docs.select(
            "*", *(F.lit("mine").alias(column) for column in CONFLICTING_COLUMNS)
        )
    ).collect()

    assert [row[output_col] for row in actual] == [expected] * 2
    if name in ANNOTATION_OPERATORS:
        assert [actual[0][column] for column in CONFLICTING_COLUMNS[:17]] == [
            "mine"
        ] * 17
        assert len({column.lower() for column in actual[0].asDict()}) == len(actual[0])


@pytest.mark.parametrize("name", ["urls", "personal data", "boilerplate"])
def test_native_operator_plans_have_no_python_udfs_or_cross_joins(
    spark, name, capsys, monkeypatch
):
    intermediate_dfs = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: intermediate_dfs.append(writer._df)
        or original_write(writer, path),
    )

    result_df = OPERATORS[name][0](
        with_urls(docs_from_rows(spark, [make_document(1, "text")]))
    )

    for df in [*intermediate_dfs, result_df]:
        df.explain()
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", capsys.readouterr().out
    )
