"""Small document tables for the tests; all texts are made up."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "en": ["the", "ing", "ton", "sh", "wha", "er", "ly", "and"],
    "fr": ["eau", "eux", "ré", "que", "oi", "çon", "le", "è"],
    "de": ["sch", "ung", "keit", "ö", "ein", "tz", "ver", "ß"],
}


def prose(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


def documents(spark, texts, langs=None):
    rows = [(i, t, langs[i] if langs else "en", "web", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


#: Null, empty, blank, one word, letters beyond the basic plane, one very long word, a very long text.
ODD = [None, "", " \n\t", "One", "\U0001d49c\U0001f600 x", "a" * 70_000, "word " * 30_000]
