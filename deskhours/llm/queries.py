"""Queries that run each operator on a data directory and return compact, comparable results.

The directory contains ``documents`` (``doc_id, text, lang, source, n_chars``), ``pages``
(``page_id, url``) and ``benchmark`` (``item_id, text``), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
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
from deskhours.llm.odd_sketch import Similarity
from deskhours.sources.tables import table_path
from deskhours.workspace import new_folder_path

# Explicit allow and block rules for sites and their sections, as (host, path, verdict).
SITE_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
# Hostname keywords that indicate gambling, adult, drug, advertising and spam sites.
BLOCKED_HOST_WORDS = (
    *("casino", "poker", "bets", "betting"),
    *("adult", "porn", "xxx", "escort"),
    *("pills", "viagra"),
    *("ads", "adserver", "spam"),
)
_SITE_PRIORITY, _WORD_PRIORITY = 1, 0
_BASIC_PII_TYPES = ("email", "ip", "card", "phone")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% similarity over four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    groups = near_duplicates.find_near_duplicates(
        docs, Similarity(shingle_words=4, percent=80)
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages, excluding a 25% ``held_out`` split from training."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_table(spark, data_dir, "documents")
    model = language.train_language_model(docs.filter(~held_out))
    unlabelled = docs.select("doc_id", held_out.alias("held_out"), "text")
    return language.identify_languages(unlabelled, model).drop("text")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict from its site ``rule``, falling back to a keyword ``pattern``."""
    rules = [(*rule, _SITE_PRIORITY) for rule in SITE_RULES]
    rules += [
        (f"*^{word}^*", "", "block", _WORD_PRIORITY) for word in BLOCKED_HOST_WORDS
    ]
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    rules_df = spark.range(1).select(
        F.inline(rule_array.cast(f"array<struct<{url_rules.RULE_SCHEMA}>>"))
    )
    is_site_rule = F.col("priority") == _SITE_PRIORITY
    return url_rules.apply_url_rules(
        read_table(spark, data_dir, "pages"), rules_df
    ).select(
        "page_id",
        "host",
        "path",
        F.when(is_site_rule, F.col("rule")).alias("rule"),
        "verdict",
        F.when(~is_site_rule, F.col("rule")).alias("pattern"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's benchmark contamination: overlapping words and matched items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    matches = decontamination.find_benchmark_passages(
        docs, read_table(spark, data_dir, "benchmark")
    )
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and ``kept`` flag."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return quality.assess_quality(docs).drop("text", "lang")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a new token store and read back offsets, lengths and checksums."""
    path = new_folder_path(spark, "tokens")
    token_store.write_token_store(read_table(spark, data_dir, "documents"), path)
    stored_docs = token_store.read_token_store(spark, path)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's personal data, with counts and a digest of the four basic kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in _BASIC_PII_TYPES
        ),
        F.sha2(format_spans(filter_spans(*_BASIC_PII_TYPES)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return their positions and checksums."""
    pieces = packing.split_into_pieces(read_table(spark, data_dir, "documents"))
    checksum = F.crc32("ids").alias("ids_crc32")
    return packing.pack(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in more than 2% of the documents from the same source."""
    cleaned = boilerplate.find_boilerplate(
        read_table(spark, data_dir, "documents"), site="source"
    )
    text = F.col("clean_text").alias("text")
    return cleaned.select("doc_id", "source", "n_lines", "n_removed", text)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word windows and return word counts and a digest of each cleaned text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    whitespace_pattern = r"[\x20\x09-\x0D]{2,}+|[\x09-\x0D]"
    normalised_text = F.trim(
        F.regexp_replace(F.coalesce("clean_text", F.lit("")), whitespace_pattern, " ")
    )
    return repeats.remove_repeats(docs).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )
