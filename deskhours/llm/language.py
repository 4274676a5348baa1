"""Language identification with support for multilingual documents.

A document is modelled as a mixture: each word is drawn from one language, with a likelihood
computed from its n-grams. Expectation-maximisation (EM) estimates the mixture weights, and the
language set is selected by maximum likelihood with a per-language penalty. See Lui, Lau and
Baldwin, "Automatic Detection and Language Identification of Multilingual Documents" (2014).
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskhours.llm.arrays import lengths_to_offsets, segment_ids, row_hashes
from deskhours.llm.documents import (
    annotate,
    make_batch_builder,
    split_batches,
    get_text_bytes,
)
from deskhours.llm.words import ALPHABETIC, Words

UNDETERMINED_LANG = "und"
MAX_MODEL_BYTES = 128 << 20
_NGRAM_BYTES = (1, 2, 3, 4)
_SMOOTHING = 0.01
# Limit how much a single word can penalise a language, since it may be a name or a loanword.
_MIN_LIKELIHOOD = 1e-4
_TOLERANCE = 1e-4
_COUNTS_SCHEMA = "lang string, bucket long, count long"
_PREDICTIONS_SCHEMA = (
    "lang_pred string, score double, mixture array<struct<lang: string, share: double>>"
)


def _tokenize_words(texts: Sequence[bytes]) -> Words:
    return Words(
        [text.decode(errors="replace").lower().encode() for text in texts], ALPHABETIC
    )


def _hash_ngrams(
    vocabulary: pa.Array, buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word indices and hash buckets for the byte n-grams of space-padded words, by size."""
    words = vocabulary.to_numpy(zero_copy_only=False)
    lengths = np.fromiter(map(len, words), np.int64) + 2
    data = np.frombuffer(b" " + b"  ".join(words) + b" " * max(_NGRAM_BYTES), np.uint8)
    word_ids = segment_ids(lengths)
    remaining_bytes = lengths_to_offsets(lengths)[1:][word_ids] - np.arange(
        len(word_ids)
    )
    for size in _NGRAM_BYTES:
        hashes = row_hashes(
            data[shift : shift + len(word_ids)] for shift in range(size)
        )
        in_word = remaining_bytes >= size
        yield word_ids[in_word], (
            (hashes[in_word] >> 32) * np.uint64(buckets) >> 32
        ).astype(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log probabilities of hashed n-grams."""

    languages: list[str]
    log_probabilities: np.ndarray

    def word_likelihoods(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's likelihood per language, relative to its most likely language."""
        scores = np.zeros((len(self.languages), len(vocabulary)))
        for word_ids, bucket_ids in _hash_ngrams(
            vocabulary, self.log_probabilities.shape[1]
        ):
            for lang_scores, log_probs in zip(scores, self.log_probabilities):
                lang_scores += np.bincount(
                    word_ids, log_probs[bucket_ids], len(vocabulary)
                )
        # N-grams of different sizes carry redundant evidence, so average their log likelihoods.
        likelihoods = np.exp((scores - scores.max(axis=0)) / len(_NGRAM_BYTES))
        return np.ascontiguousarray(np.maximum(likelihoods, _MIN_LIKELIHOOD).T)


def train_language_model(docs: DataFrame, *, buckets: int = 1 << 17) -> LanguageModel:
    """Train a model from the n-gram counts of every ``text`` with a non-null ``lang``.

    The model takes 4 bytes per language and bucket, regardless of corpus size. ``ValueError`` is
    raised if it would exceed ``MAX_MODEL_BYTES``. Languages with no words are omitted.
    """
    labelled = docs.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), "text"
    )
    if labelled.select("lang").distinct().count() * buckets * 4 > MAX_MODEL_BYTES:
        raise ValueError("too many languages for this number of buckets; lower buckets")
    build_batch = make_batch_builder(_COUNTS_SCHEMA)

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_lang = defaultdict(lambda: np.zeros(buckets))
        for batch in split_batches(batches):
            texts_by_lang = defaultdict(list)
            for lang, text in zip(batch["lang"].to_pylist(), get_text_bytes(batch)):
                texts_by_lang[lang].append(text)
            for lang, texts in texts_by_lang.items():
                words = _tokenize_words(texts)
                word_counts = np.bincount(words.codes)
                for word_ids, bucket_ids in _hash_ngrams(words.vocabulary, buckets):
                    counts_by_lang[lang] += np.bincount(
                        bucket_ids, word_counts[word_ids], buckets
                    )
        for lang, counts in counts_by_lang.items():
            nonzero = np.flatnonzero(counts)
            yield build_batch(
                {
                    "lang": [lang] * len(nonzero),
                    "bucket": nonzero,
                    "count": counts[nonzero],
                }
            )

    counts = labelled.mapInArrow(count_ngrams, _COUNTS_SCHEMA).groupBy("lang", "bucket")
    counts = counts.agg(F.sum("count").alias("count"))
    profiles = counts.groupBy("lang").agg(
        F.collect_list(F.struct("bucket", "count")).alias("seen")
    )
    profiles = (
        profiles.select("lang", "seen.bucket", "seen.count").toArrow().sort_by("lang")
    )
    probs = np.zeros((len(profiles), buckets), np.float32)
    for lang_probs, bucket_ids, bucket_counts in zip(
        probs, profiles["bucket"], profiles["count"]
    ):
        bucket_counts = bucket_counts.values.to_numpy()
        lang_probs[bucket_ids.values.to_numpy()] = bucket_counts / bucket_counts.sum()
    smoothed = (1 - _SMOOTHING) * probs + _SMOOTHING / buckets
    return LanguageModel(profiles["lang"].to_pylist(), np.log(smoothed))


def fit_mixture_weights(likelihoods: np.ndarray) -> tuple[np.ndarray, float]:
    """Run EM on a word-by-language matrix and return the mixture weights and log likelihood."""
    n_words, n_languages = likelihoods.shape
    weights = np.full(n_languages, 1 / n_languages)
    delta = math.inf
    while n_languages > 1 and delta > _TOLERANCE:
        new_weights = weights * (1 / (likelihoods @ weights) @ likelihoods) / n_words
        weights, delta = new_weights, np.abs(new_weights - weights).max()
    return weights, np.log(likelihoods @ weights).sum()


def select_languages(
    likelihoods: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the language indices and weights with the best penalised likelihood.

    Results are sorted by descending weight. The candidates are the best single language and the
    top-k languages of the full mixture for k >= 2. The full mixture's likelihood is an upper bound
    for any subset, which allows the search to stop early.
    """
    cost = penalty * math.log(len(likelihoods) + 1)
    lang_scores = np.log(likelihoods).sum(axis=0)
    selected = lang_scores.argmax(keepdims=True)
    weights = np.ones(1)
    best_score = lang_scores.max() - cost
    full_weights, upper_bound = fit_mixture_weights(likelihoods)
    ranked = np.argsort(-full_weights, kind="stable")
    for k in range(2, len(ranked) + 1):
        if upper_bound - k * cost <= best_score:
            break
        top_k_weights, log_likelihood = fit_mixture_weights(likelihoods[:, ranked[:k]])
        if log_likelihood - k * cost > best_score:
            selected = ranked[:k]
            weights = top_k_weights
            best_score = log_likelihood - k * cost
    sort_order = np.argsort(-weights, kind="stable")
    return selected[sort_order], weights[sort_order]


def _predict_mixtures(
    model: LanguageModel, texts: list[bytes], penalty: float
) -> list[list[tuple]]:
    mixtures: list[list[tuple]] = [[] for _ in texts]
    if model.languages:
        words = _tokenize_words(texts)
        likelihoods = model.word_likelihoods(words.vocabulary)
        for mixture, text, codes in zip(
            mixtures, texts, np.split(words.codes, words.bounds[1:-1])
        ):
            if any(map(str.isalpha, text.decode(errors="replace"))):
                selected, weights = select_languages(
                    likelihoods.take(codes, axis=0), penalty
                )
                mixture += [
                    (model.languages[i], min(w, 1)) for i, w in zip(selected, weights)
                ]
    return mixtures


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, penalty: float = 4.0
) -> DataFrame:
    """Add ``mixture``, the languages of ``text`` and their share of its words, largest first.

    ``lang_pred`` is the top language and ``score`` is its share. An additional language is accepted
    only if it improves the log likelihood by ``penalty`` times the log of the word count. Ties are
    broken alphabetically. If the text is null or has no letters, or the model has no languages,
    the result is ``und``, 0 and an empty mixture.

    Predictions use only the text, and each row is scored independently.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def predict(batch: pa.RecordBatch) -> dict:
        mixtures = _predict_mixtures(
            LanguageModel(**broadcast_model.value), get_text_bytes(batch), penalty
        )
        lang_pred, score = zip(
            *(mix[0] if mix else (UNDETERMINED_LANG, 0.0) for mix in mixtures)
        )
        return {"lang_pred": lang_pred, "score": score, "mixture": mixtures}

    return annotate(docs, predict, _PREDICTIONS_SCHEMA)
