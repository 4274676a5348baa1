"""Tests for queries on the standard tables, against brute-force results and held-out labels."""

import hashlib
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from deskhours.llm import queries
from tests.llm import brute_force
from tests.llm.corpus import collect_sorted_by_id


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def docs(folder):
    return pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id").to_pydict()


def read_rows(folder, table, *columns):
    column_values = (
        pq.read_table(f"{folder}/{table}.parquet").select(columns).to_pydict()
    )
    return list(zip(*column_values.values()))


def sha256(parts, separator=","):
    return hashlib.sha256(separator.join(parts).encode()).hexdigest()


def test_near_duplicate_groups(spark, folder, docs):
    doc_ids = docs["doc_id"]
    groups = brute_force.near_duplicate_groups(docs["text"], 4)

    assert collect_sorted_by_id(queries.near_duplicate_groups(spark, folder)) == [
        (doc_id, n_shingles, doc_ids[root], doc_id == doc_ids[root])
        for doc_id, (n_shingles, root) in zip(doc_ids, groups)
    ]


def test_language_accuracy_on_held_out_documents(spark, folder, docs):
    labelled_rows = zip(
        collect_sorted_by_id(queries.document_languages(spark, folder)),
        docs["lang"],
        strict=True,
    )

    is_correct = [row.lang_pred == lang for row, lang in labelled_rows if row.held_out]
    assert len(is_correct) > 200 and sum(is_correct) / len(is_correct) >= 0.98


def test_url_verdicts(spark, folder):
    urls = dict(read_rows(folder, "pages", "page_id", "url"))

    actual = queries.url_verdicts(spark, folder).collect()

    assert sorted(row.page_id for row in actual) == sorted(urls)
    for row in actual:
        host, path, rule, verdict = brute_force.match_url_rule(
            urls[row.page_id], queries.SITE_RULES
        )
        blocked_words = {*brute_force.split_words(host, "[a-z0-9]+")} & {
            *queries.BLOCKED_HOST_WORDS
        }
        assert row[1:5] == (
            host,
            path,
            rule,
            verdict or ("block" if blocked_words else "allow"),
        )


def test_benchmark_overlap(spark, folder, docs):
    hits = brute_force.benchmark_hits(
        docs["text"], read_rows(folder, "benchmark", "item_id", "text")
    )

    assert [
        row[1:]
        for row in collect_sorted_by_id(queries.benchmark_overlap(spark, folder))
    ] == [
        (n_words, len(matches), len(items), sha256(items), bool(matches))
        for n_words, matches, items in hits
    ]


def test_quality_verdicts_match_labels(spark, folder, docs):
    labels = dict(read_rows(folder, "labels", "doc_id", "quality"))

    actual = collect_sorted_by_id(queries.quality_verdicts(spark, folder))

    expected = [
        tuple(brute_force.base_quality_metrics(text).values()) for text in docs["text"]
    ]
    assert [row[1:7] for row in actual] == expected
    eval_rows = [row for row in actual if row.doc_id in labels and not row.base_failed]
    assert (
        sum(row.kept == labels[row.doc_id] for row in eval_rows)
        >= 0.99 * len(eval_rows)
        > 100
    )


def test_stored_token_ids(spark, folder, docs):
    expected, start = [], 0
    for doc_id, ids in zip(docs["doc_id"], brute_force.token_ids(docs["text"], 0)):
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)

    assert collect_sorted_by_id(queries.stored_token_ids(spark, folder)) == expected


def test_personal_data_spans(spark, folder, docs):
    actual = collect_sorted_by_id(queries.personal_data_spans(spark, folder))

    for row, spans in zip(
        actual, map(brute_force.basic_spans, docs["text"]), strict=True
    ):
        type_counts, formatted_spans = Counter(span[0] for span in spans), [
            "%s:%d:%d" % span for span in spans
        ]
        assert row[1:6] == (
            *(type_counts[pii_type] for pii_type in brute_force.BASIC_PII_TYPES),
            sha256(formatted_spans),
        )
        assert {*formatted_spans} <= {*row.spans.split(",")}


def test_packed_pieces(spark, folder, docs):
    tokens_by_doc = dict(zip(docs["doc_id"], brute_force.token_ids(docs["text"], 1)))

    pieces = queries.packed_pieces(spark, folder).collect()

    doc_offsets = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(token_ids[piece.start :][: piece.length])
        doc_offsets[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset == sequence_lengths[piece.sequence_id] <= 2048 - piece.length
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert sequence_lengths.total() / (2048 * len(sequence_lengths)) > 0.99


def test_texts_without_boilerplate(spark, folder, docs):
    actual = [
        row.text
        for row in collect_sorted_by_id(
            queries.texts_without_boilerplate(spark, folder)
        )
    ]

    assert (
        actual
        == brute_force.remove_boilerplate(docs["text"], docs["source"])
        != docs["text"]
    )


def test_repeated_passages(spark, folder, docs):
    word_counts = [len(brute_force.split_words(text)) for text in docs["text"]]
    retained_words = brute_force.unrepeated_words(docs["text"], 35)

    assert [
        row[1:]
        for row in collect_sorted_by_id(queries.repeated_passages(spark, folder))
    ] == [
        (n_words, n_words - len(words), sha256(words, " "))
        for n_words, words in zip(word_counts, retained_words)
    ]
