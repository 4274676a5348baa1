"""Brute-force reference implementations of the operators, in plain Python over lists of texts."""

import re
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import numpy as np
from tokenizers import Tokenizer

from deskhours.llm.tokenizer import default_vocabulary

NON_SPACE = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_LOWER_CASE = str.maketrans(ascii_uppercase, ascii_lowercase)


def split_words(text, pattern=NON_SPACE, lower=False):
    text = text or ""
    return re.findall(pattern, text.translate(_LOWER_CASE) if lower else text)


def ngrams(words, ngram_size):
    return list(zip(*(words[offset:] for offset in range(ngram_size))))


def shingle_set(words, ngram_size):
    return set(ngrams(words, min(ngram_size, len(words))))


def covered_positions(starts, ngram_size):
    return {start + offset for start in starts for offset in range(ngram_size)}


def near_duplicate_groups(texts, ngram_size, min_jaccard_percent=80):
    """Return each text's shingle count and the lowest text index in its connected component."""
    shingle_sets = [
        shingle_set(split_words(text, lower=True), ngram_size) for text in texts
    ]
    group_ids = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        min_size, max_size = sorted([len(shingle_sets[i]), len(shingle_sets[j])])
        if (
            group_ids[i] != group_ids[j]
            and min_size
            and 100 * min_size >= min_jaccard_percent * max_size
        ):
            overlap = len(shingle_sets[i] & shingle_sets[j])
            if 100 * overlap >= min_jaccard_percent * (min_size + max_size - overlap):
                min_id, max_id = sorted([group_ids[i], group_ids[j]])
                group_ids = [
                    min_id if group_id == max_id else group_id for group_id in group_ids
                ]
    return [
        (len(shingles), group_id) for shingles, group_id in zip(shingle_sets, group_ids)
    ]


def benchmark_hits(texts, items, ngram_size=10):
    """Return each text's word count, matched word positions and matched benchmark item IDs."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in shingle_set(
            split_words(text, ALPHANUMERIC, lower=True), ngram_size
        ):
            item_ids_by_ngram[ngram].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    results = []
    for text in texts:
        words, hit_positions, matched_ids = (
            split_words(text, ALPHANUMERIC, lower=True),
            set(),
            set(),
        )
        for length in lengths:
            for start, ngram in enumerate(ngrams(words, length)):
                if ngram in item_ids_by_ngram:
                    hit_positions |= covered_positions([start], length)
                    matched_ids |= item_ids_by_ngram[ngram]
        results.append(
            (
                len(words),
                hit_positions,
                sorted(str(matched_id) for matched_id in matched_ids - {None}),
            )
        )
    return results


def base_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = ngrams(words, 3)
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        covered_positions(
            [n for n, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1], 3
        )
    )
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 50 or 100 * n_repeat_words > 50 * len(words),
    }


def unrepeated_words(texts, ngram_size):
    """Return each text's words that are not covered by an n-gram repeated in the corpus."""
    words_by_doc = [split_words(text) for text in texts]
    ngrams_by_doc = [ngrams(words, ngram_size) for words in words_by_doc]
    ngram_counts = Counter(
        ngram for doc_ngrams in ngrams_by_doc for ngram in doc_ngrams
    )
    results = []
    for words, doc_ngrams in zip(words_by_doc, ngrams_by_doc):
        duplicate_positions = covered_positions(
            [n for n, ngram in enumerate(doc_ngrams) if ngram_counts[ngram] > 1],
            ngram_size,
        )
        results.append(
            [word for n, word in enumerate(words) if n not in duplicate_positions]
        )
    return results


def remove_boilerplate(texts, sites, max_ratio=0.02, min_pages=5):
    def get_line_keys(text):
        return [line.strip(" \t\r") for line in (text or "").split("\n")]

    pages_per_site = Counter(sites)
    pages_per_line = Counter(
        (site, key)
        for site, text in zip(sites, texts)
        for key in set(get_line_keys(text))
    )

    def should_keep_line(site, key):
        count = pages_per_line[site, key]
        return not key or count < min_pages or count / pages_per_site[site] <= max_ratio

    def clean_text(site, text):
        keyed_lines = zip(text.split("\n"), get_line_keys(text))
        return "\n".join(
            line for line, key in keyed_lines if should_keep_line(site, key)
        )

    return [text and clean_text(site, text) for site, text in zip(sites, texts)]


@cache
def _tokenizer():
    return Tokenizer.from_file(default_vocabulary())


def token_ids(texts, eos_id):
    encodings = _tokenizer().encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, eos_id], "<u4") for encoding in encodings]


def _passes_luhn(digits):
    digit_sums = (
        sum(divmod(int(digit) * (1 + n % 2), 10))
        for n, digit in enumerate(digits[::-1])
    )
    return sum(digit_sums) % 10 == 0


def _extract_digits(candidate):
    return re.sub("[^0-9]", "", candidate)


BASIC_PII_TYPES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda candidate: max(map(int, candidate.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda candidate: 12 <= len(_extract_digits(candidate)) <= 19
        and _passes_luhn(_extract_digits(candidate)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda candidate: 9 <= len(_extract_digits(candidate)) <= 15,
    ),
}


def basic_spans(text):
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in BASIC_PII_TYPES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def match_url_rule(url, rules):
    """Return a URL's host and path, and the longest matching ``(host, path, verdict)`` rule."""
    parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].translate(_LOWER_CASE), parts[2]) if parts else ("", "")
    matching_rules = [
        (rule_host + rule_path, verdict)
        for rule_host, rule_path, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, None)),
    )
