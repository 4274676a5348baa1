"""Small test corpora. All texts and languages are synthetic."""

import random
from itertools import product

from tests.support import make_df

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = {
    "en": ["th", "er", "ing", "an", "wh", "ly"],
    "fr": ["eau", "é", "oi", "que", "ç", "ment"],
    "ru": ["ов", "ст", "я", "ни", "ще", "да"],
}
VOCABULARIES = {
    lang: [
        "".join(parts)
        for size in (1, 2, 3, 4)
        for parts in product(syllables, repeat=size)
    ]
    for lang, syllables in _SYLLABLES.items()
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "One",
    "two\u00a0joined  words\n",
    "🦊 É é \x00 \x1c ß",
    "again " * 300,
    "to and fro " * 40,
    "x" * 100_000,
]


def generate_text(seed, n_words, lang="en"):
    """Generate text with Zipf-distributed word frequencies, as in natural language."""
    vocabulary = VOCABULARIES[lang]
    weights = [1 / rank for rank in range(1, len(vocabulary) + 1)]
    return " ".join(random.Random(seed).choices(vocabulary, weights, k=n_words))


def numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


def replace_random_words(text, n_edits, seed):
    """Replace randomly chosen words in ``text`` with common ones."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(["th", "er", "ing"])
    return " ".join(words)


def make_document(doc_id, text, lang="en", source="site"):
    return doc_id, text, lang, source, None if text is None else len(text)


def docs_from_rows(spark, rows):
    return make_df(spark, rows, SCHEMA).coalesce(2)


def docs_from_texts(spark, texts):
    """Create a documents DataFrame, using each text's list index as its ``doc_id``."""
    return docs_from_rows(
        spark, [make_document(*indexed_text) for indexed_text in enumerate(texts)]
    )


def collect_sorted_by_id(df):
    return sorted(df.collect(), key=lambda row: row.doc_id)
