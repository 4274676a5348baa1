"""Tests for encoder parity with the ``tokenizers`` library and token store round trips."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from deskhours.llm.addressable_codes import TokenFile
from deskhours.llm.token_store import read_manifest, read_token_store, write_token_store
from deskhours.llm.tokenizer import Encoder, ArrowCache, default_vocabulary
from deskhours.sources import folders
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    docs_from_texts,
    make_document,
    generate_text,
    docs_from_rows,
)
from tests.support import SimulatedCrash, inject_crash

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u2003\u3000'.!7aZéíà×\u0301ßя中🦊",
    "'s",
    "'ll",
    "the",
]
FRAGMENTS += ["<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1
)


@pytest.fixture(scope="module")
def encoder():
    return Encoder(Path(default_vocabulary()).read_text(encoding="utf-8"))


@settings(deadline=None, database=None, max_examples=400)
@given(TEXTS)
def test_segmented_encoding_matches_whole_text_encoding(encoder, texts):
    ids, lengths = encoder.encode([text.encode() for text in texts], 0)

    expected = brute_force.token_ids(texts, 0)
    assert list(lengths) == [len(token_ids) for token_ids in expected]
    assert list(ids) == list(np.concatenate(expected))


def test_encoder_matches_library_for_all_one_and_two_byte_characters(encoder):
    texts = [f"a{character} {character}b\n" for character in map(chr, range(0x800))]

    ids, _ = encoder.encode([text.encode() for text in texts], 0)

    assert list(ids) == list(np.concatenate(brute_force.token_ids(texts, 0)))


def test_cache_eviction_retains_reused_keys():
    cache_misses = []
    cache = ArrowCache(
        lambda key: cache_misses.append(key) or key.upper(), max_bytes=200
    )

    for i in range(300):
        keys = [b"rare %d" % (i % 100), b"common"]
        results = cache.results(pa.array(keys, pa.large_binary()))
        assert results.to_pylist() == [key.upper() for key in keys]

    assert (cache_misses.count(b"common"), cache_misses.count(b"rare 0")) == (1, 3)


def test_other_tokenizer_types_fall_back_to_whole_text_encoding():
    path = Path(default_vocabulary()).with_name("word_bpe_49k.json")
    text = "It's  two\nWords."

    ids, _ = Encoder(path.read_text(encoding="utf-8")).encode([text.encode()], 7)

    expected = Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False)
    assert list(ids) == [*expected.ids, 7]


@pytest.mark.parametrize(
    ("distinct", "levels"), [(1, 1), (256, 1), (257, 2), (70_000, 3)]
)
def test_token_file_supports_random_access(tmp_path, distinct, levels):
    rng = np.random.default_rng(0)
    uri = (tmp_path / "a b.dac").as_uri()
    ids = rng.permutation(2**32 - 1 - np.arange(3 * 65_536) % distinct).astype("<u4")
    TokenFile.encode(pa.array([None, -4]), np.array([5, len(ids) - 5]), ids).write(uri)

    token_file = TokenFile.open(uri)

    positions = np.append(rng.integers(len(ids), size=2000), [0, len(ids) - 1])
    assert (len(token_file.chunks), token_file.doc_ids.to_pylist()) == (
        levels,
        [None, -4],
    )
    assert (token_file.at(positions) == ids[positions]).all()
    for start, end in [(0, len(ids)), (65_533, 65_601), (9, 9), (len(ids), len(ids))]:
        assert np.array_equal(token_file.between(start, end), ids[start:end])
    with pytest.raises(IndexError):
        token_file.at([len(ids)])


def test_store_round_trips_all_documents_in_doc_id_order(spark, tmp_path):
    session = spark.newSession()
    path = f"{tmp_path}/my tokens"
    session.conf.set("spark.sql.shuffle.partitions", 3)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, 40 * n, "fr") for n in range(30)),
        generate_text(0, 60_000),
    ]
    rows = [
        make_document(None, "first"),
        *(make_document(n - 5, text) for n, text in enumerate(texts)),
    ]
    rows += [make_document(2**40, "repeated")] * 3

    write_token_store(docs_from_rows(session, rows[::-1]), path, file_tokens=2000)

    actual = read_token_store(session, path).orderBy("start").collect()
    expected = brute_force.token_ids([row[1] for row in rows], 0)
    starts = np.cumsum([0, *map(len, expected)])
    assert actual == [
        (row[0], start, len(ids), ids.tobytes())
        for row, start, ids in zip(rows, starts, expected)
    ]
    manifest = read_manifest(session, path).collect()
    token_stream = np.concatenate(expected)
    assert len(manifest) > 3
    for entry in manifest:
        assert (
            TokenFile.open(Path(path, entry.file).as_uri()).at([0])
            == token_stream[entry.start]
        )
    assert sum(Path(path, entry.file).stat().st_size for entry in manifest) < 1.5 * len(
        token_stream
    )


def test_ignores_files_from_failed_write_and_does_not_overwrite_committed_store(
    spark, tmp_path, monkeypatch
):
    inject_crash(monkeypatch, folders, "move", 1)
    with pytest.raises(SimulatedCrash):
        write_token_store(docs_from_texts(spark, ["lost", "work"]), str(tmp_path))

    write_token_store(docs_from_texts(spark, ["kept"]), str(tmp_path))

    assert read_token_store(spark, str(tmp_path)).count() == 1
    with pytest.raises(FileExistsError):
        write_token_store(docs_from_texts(spark, []), str(tmp_path))
