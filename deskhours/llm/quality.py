"""Document quality filtering based on distance from per-language reference profiles.

Each text is summarised by two histograms: one over character classes, and one over words, with bins
for each of a language's most common words, punctuation-only tokens, and all other words. Both are
compared with the language's reference profile using the Jensen-Shannon distance. The profiles are
fitted on the corpus itself.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskhours.llm.arrays import dense_ranks, lengths_to_offsets, row_keys
from deskhours.llm.documents import (
    annotate,
    map_batches,
    alias_passthrough_columns,
    get_text_bytes,
    restore_passthrough_columns,
)
from deskhours.llm.words import Words
from deskhours.workspace import scratch

MAX_REFERENCES = 10_000
_UNDETERMINED_LANG = "und"
_SYMBOLS, _WHITE_SPACE = b"#*$%&|<>", b" \t\n\v\f\r"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_REPEAT_WINDOW = 3
# Placeholder that all punctuation-only tokens are normalised to.
_PUNCTUATION = b""
_SHARE_STEPS = 1000

CHARACTER_CLASSES = (
    "lower",
    "upper",
    "uncased",
    "digit",
    "space",
    "stop",
    "symbol",
    "other",
)
# Clause and sentence terminators. All other punctuation is classified as "symbol".
_STOP_PUNCTUATION = ".,;:、。，"
# Looked up by Unicode general category, falling back to the category's first letter.
_CLASS_BY_UNICODE_CATEGORY = {
    "Ll": "lower",
    "Lu": "upper",
    "L": "uncased",
    "M": "uncased",
    "N": "digit",
    "P": "symbol",
    "S": "symbol",
}

_HISTOGRAMS_SCHEMA = "lang string, word binary, class long, share long, count long"
_VERDICTS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, "
    "reference_lang string, class_distance double, word_distance double"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a document.

    A document fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of them are in repeated trigrams. Otherwise the distance thresholds
    apply. Sampling noise inflates the distances of short texts, so each threshold is relaxed by
    the expected divergence for a sample of that length.

    The proportion of common words varies by language, so ``max_word_distance`` is a fraction of
    the distance of a text that contains no common words.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.25
    max_word_distance: float = 0.7
    common_words: int = 24
    min_reference_docs: int = 5


@dataclass(frozen=True)
class ReferenceProfile:
    """A language's expected distributions. The last ``word_shares`` bin covers all other words."""

    class_shares: np.ndarray
    words: list[bytes]
    word_shares: np.ndarray

    def foreign_distance(self) -> float:
        """Return the word distance of a text that contains none of the common words."""
        return float(
            jensen_shannon_distance(np.eye(len(self.word_shares))[-1], self.word_shares)
        )


def jensen_shannon_distance(counts: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Return the distance (0 to 1) between each row of counts and the expected distribution."""

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    observed = counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)
    divergence = (
        entropy((observed + expected) / 2) - (entropy(observed) + entropy(expected)) / 2
    )
    return np.sqrt(np.clip(divergence, 0, 1))


def _is_within_threshold(
    distances: np.ndarray, threshold: float, n_bins: int, n_words: np.ndarray
) -> np.ndarray:
    # A sample of size n over k bins has an expected divergence of (k - 1) / (8 n ln 2) bits.
    sampling_bias = (n_bins - 1) / (8 * np.log(2) * np.maximum(n_words, 1))
    return distances**2 <= threshold**2 + sampling_bias


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        name = "space"
    elif character in _STOP_PUNCTUATION:
        name = "stop"
    else:
        name = _CLASS_BY_UNICODE_CATEGORY.get(
            category
        ) or _CLASS_BY_UNICODE_CATEGORY.get(category[0], "other")
    return CHARACTER_CLASSES.index(name)


def _count_character_classes(texts: Sequence[bytes]) -> np.ndarray:
    strings = [text.decode(errors="replace") for text in texts]
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4").astype(
        np.int64
    )
    lookup = np.bincount(code_points)
    unique_code_points = np.flatnonzero(lookup)
    lookup[unique_code_points] = [
        _classify_character(chr(code)) for code in unique_code_points
    ]
    classes_by_text = np.split(
        lookup[code_points],
        lengths_to_offsets([len(string) for string in strings])[1:-1],
    )
    return np.array(
        [np.bincount(ids, minlength=len(CHARACTER_CLASSES)) for ids in classes_by_text]
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that are covered by a trigram repeated within that text."""
    starts = words.window_starts(_REPEAT_WINDOW)
    columns = [words.codes[starts + offset] for offset in range(_REPEAT_WINDOW)]
    window_ids = dense_ranks(row_keys([words.text_numbers[starts], *columns]))
    starts = starts[np.bincount(window_ids)[window_ids] > 1]
    is_repeated = np.zeros(len(words), np.bool_)
    for offset in range(_REPEAT_WINDOW):
        is_repeated[starts + offset] = True
    return np.bincount(words.text_numbers[is_repeated], minlength=len(words.counts))


def _fails_base_rules(
    words: Words, repeat_counts: np.ndarray, rules: QualityRules
) -> np.ndarray:
    too_repetitive = 100 * repeat_counts > rules.max_repeat_percent * words.counts
    return (words.counts < rules.min_words) | too_repetitive


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _normalise_vocabulary(words: Words) -> pa.LargeBinaryArray:
    """Return the vocabulary with punctuation-only tokens replaced by ``_PUNCTUATION``."""
    is_word = pc.match_substring_regex(words.vocabulary, r"[0-9A-Za-z\x80-\xFF]")
    return pc.if_else(
        is_word, words.vocabulary, pa.scalar(_PUNCTUATION, pa.large_binary())
    )


def _build_histograms(batch: pa.RecordBatch, rules: QualityRules) -> dict:
    """Build per-language word counts and document counts for each character class share."""
    texts = get_text_bytes(batch)
    langs = batch["lang"].dictionary_encode()
    words = Words(texts)
    lang_ids = langs.indices.to_numpy().astype(np.int64)
    is_valid = ~_fails_base_rules(words, _count_repeated_words(words), rules) & (
        words.counts > 0
    )

    vocab_size = max(len(words.vocabulary), 1)
    keys = (lang_ids[words.text_numbers] * vocab_size + words.codes)[
        is_valid[words.text_numbers]
    ]
    keys, word_counts = np.unique(keys, return_counts=True)
    word_hist = {
        "lang": langs.dictionary.take(keys // vocab_size),
        "word": _normalise_vocabulary(words).take(keys % vocab_size),
        "count": word_counts,
    }
    class_counts = _count_character_classes(texts)[is_valid]
    shares = np.rint(
        _SHARE_STEPS * class_counts / class_counts.sum(axis=1, keepdims=True)
    )
    class_hist = {
        "lang": langs.dictionary.take(
            np.repeat(lang_ids[is_valid], len(CHARACTER_CLASSES))
        ),
        "class": np.tile(np.arange(len(CHARACTER_CLASSES)), len(class_counts)),
        "share": shares.ravel().astype(np.int64),
        "count": np.ones(shares.size, np.int64),
    }
    combined = pa.concat_tables(
        [pa.table(word_hist), pa.table(class_hist)], promote_options="default"
    )
    return {name: combined[name].combine_chunks() for name in combined.column_names}


def _compute_median_class_shares(
    histograms: DataFrame, rules: QualityRules
) -> DataFrame:
    median = F.percentile("share", 0.5, F.col("count"))
    medians = (
        histograms.filter(F.col("class").isNotNull())
        .groupBy("lang", "class")
        .agg(median.alias("share"), F.sum("count").alias("docs"))
        .filter(F.col("docs") >= rules.min_reference_docs)
    )
    sorted_by_class = F.sort_array(F.collect_list(F.struct("class", "share")))
    return medians.groupBy("lang").agg(sorted_by_class.share.alias("class_shares"))


def _find_common_words(histograms: DataFrame, rules: QualityRules) -> DataFrame:
    word_counts = histograms.filter(F.col("word").isNotNull())
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    top_words = (
        word_counts.withColumn("rank", rank)
        .filter(F.col("rank") <= rules.common_words)
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "word", "count"))).alias(
                "common"
            )
        )
    )
    return top_words.join(
        word_counts.groupBy("lang").agg(F.sum("count").alias("total")), "lang"
    )


def fit_reference_profiles(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> dict[str, ReferenceProfile]:
    """Fit a reference profile for each ``lang`` on the documents that pass the base rules.

    Character class shares are medians across documents, so they are robust to a minority of
    low-quality documents. A null ``lang`` is treated as ``und``. Languages with fewer than
    ``min_reference_docs`` documents are skipped. Raises ``ValueError`` if more than
    ``MAX_REFERENCES`` languages remain.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(_UNDETERMINED_LANG))
    texts = docs.select(lang.alias("lang"), "text")
    histograms = map_batches(
        texts, lambda batch: _build_histograms(batch, rules), _HISTOGRAMS_SCHEMA
    )
    histograms = histograms.groupBy("lang", "word", "class", "share").agg(
        F.sum("count").alias("count")
    )
    with scratch(docs.sparkSession, "quality") as materialize_temp:
        histograms = materialize_temp(histograms, "tallies")
        profiles = _compute_median_class_shares(histograms, rules).join(
            _find_common_words(histograms, rules), "lang"
        )
        profile_rows = profiles.orderBy("lang").take(MAX_REFERENCES + 1)
    if len(profile_rows) > MAX_REFERENCES:
        raise ValueError(
            f"lang has over {MAX_REFERENCES} values; it should name languages"
        )
    references = {}
    for row in profile_rows:
        class_shares = np.array(row.class_shares)
        counts = {bytes(entry.word): entry["count"] for entry in row.common}
        counts.setdefault(_PUNCTUATION, 0)
        word_shares = (
            np.array([*counts.values(), row.total - sum(counts.values())]) / row.total
        )
        references[row.lang] = ReferenceProfile(
            class_shares / max(class_shares.sum(), 1), list(counts), word_shares
        )
    return references


def _count_common_words(
    words: Words, vocab: pa.Array, common_words: list[bytes]
) -> np.ndarray:
    """Count each common word per text, with a final column for all other words."""
    n_bins = len(common_words) + 1
    bins = pc.index_in(vocab, pa.array(common_words, pa.large_binary()))
    keys = (
        words.text_numbers * n_bins
        + bins.fill_null(len(common_words)).to_numpy()[words.codes]
    )
    return np.bincount(keys, minlength=len(words.counts) * n_bins).reshape(-1, n_bins)


def _compare_to_references(
    texts: list[bytes],
    words: Words,
    references: Mapping[str, ReferenceProfile],
    rules: QualityRules,
) -> tuple[np.ndarray, dict]:
    """Compare each text with its nearest reference profile by normalised word distance.

    Returns a mask of the texts within both thresholds, plus the language and distance columns.
    """
    class_counts = _count_character_classes(texts)
    vocab = _normalise_vocabulary(words)
    within_thresholds = np.ones(len(texts), np.bool_)
    nearest_lang = np.full(len(texts), None)
    class_distance, word_distance, min_ratio = np.full((3, len(texts)), np.inf)
    for lang, reference in references.items():
        common_counts = _count_common_words(words, vocab, reference.words)
        baseline = reference.foreign_distance()
        lang_word_dist = jensen_shannon_distance(common_counts, reference.word_shares)
        lang_class_dist = jensen_shannon_distance(class_counts, reference.class_shares)
        passes = _is_within_threshold(
            lang_word_dist,
            rules.max_word_distance * baseline,
            common_counts.shape[1],
            words.counts,
        )
        passes &= _is_within_threshold(
            lang_class_dist,
            rules.max_class_distance,
            class_counts.shape[1],
            words.counts,
        )
        is_nearer = (lang_word_dist / baseline < min_ratio) & (words.counts > 0)
        min_ratio[is_nearer] = lang_word_dist[is_nearer] / baseline
        within_thresholds[is_nearer], nearest_lang[is_nearer] = passes[is_nearer], lang
        class_distance[is_nearer], word_distance[is_nearer] = (
            lang_class_dist[is_nearer],
            lang_word_dist[is_nearer],
        )
    is_unmatched = np.isinf(word_distance)
    return within_thresholds, {
        "reference_lang": nearest_lang,
        "class_distance": pa.array(class_distance, mask=is_unmatched),
        "word_distance": pa.array(word_distance, mask=is_unmatched),
    }


def assess_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: Mapping[str, ReferenceProfile] | None = None,
) -> DataFrame:
    """Add quality metrics and a ``kept`` flag for each ``text``.

    Words are delimited by ASCII whitespace. The added columns are:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (count of ``#*$%&|<>``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words in trigrams that occur more than once;
    - ``base_failed`` and ``kept``, according to ``rules``;
    - ``reference_lang``, ``class_distance`` and ``word_distance``, for the nearest profile by word
      distance, which tolerates a wrong or missing ``lang``. Ties go to the first profile.

    ``references`` are fitted on ``docs`` if not provided. If a document's ``lang`` is set but has
    no profile, only the base rules apply. A null or empty text has zero counts and null distances,
    and fails the base rules. Duplicate rows get the same result.
    """
    if references is None:
        references = fit_reference_profiles(docs, rules)

    def assess_batch(batch: pa.RecordBatch) -> dict:
        texts = get_text_bytes(batch)
        langs = batch["lang"].cast(pa.string()).to_pylist()
        words = Words(texts)
        repeat_counts = _count_repeated_words(words)
        base_failed = _fails_base_rules(words, repeat_counts, rules)
        within_thresholds, distances = _compare_to_references(
            texts, words, references, rules
        )
        lacks_profile = np.array(
            [lang is not None and lang not in references for lang in langs]
        )
        ignored_bytes = _WHITE_SPACE + _CONTINUATION_BYTES
        return distances | {
            "n_words": words.counts,
            "word_chars": [len(text.translate(None, ignored_bytes)) for text in texts],
            "n_symbols": [
                len(text) - len(text.translate(None, _SYMBOLS)) for text in texts
            ],
            "n_dup_lines": [_count_duplicate_lines(text) for text in texts],
            "n_repeat_words": repeat_counts,
            "base_failed": base_failed,
            "kept": ~base_failed & (within_thresholds | lacks_profile),
        }

    return annotate(docs, assess_batch, _VERDICTS_SCHEMA)


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``assess_quality``, with their columns unchanged."""
    return restore_passthrough_columns(
        assess_quality(alias_passthrough_columns(docs), rules).filter("kept"), docs
    )
