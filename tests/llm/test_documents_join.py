"""Similar documents against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicstat.llm import jaccard_join, shingles
from tests.llm.helpers import ODD, documents, prose


def word_shingles(text, size):
    folded = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", folded)
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def components(rows, size, percent):
    sets, label = [word_shingles(t, size) for _, t in rows], list(range(len(rows)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                old, new = label[i], label[j]
                label = [new if k == old else k for k in label]
    ids = {k: min((r[0] for r, g in zip(rows, label, strict=True) if g == k and r[0] is not None), default=None) for k in label}
    return sorted((str(r[0]), len(s), str(ids[k])) for r, s, k in zip(rows, sets, label, strict=True))


def corpus():
    rng = random.Random(5)
    base, texts = prose(rng, "en", 90).split(), list(ODD)
    for edits in [0, 0, 1, 1, 2, 2, 3, 4, 6, 9, 14, 20]:  # near copies of one text, from equal to rather different
        copy = list(base)
        for _ in range(edits):
            copy[rng.randrange(len(copy))] = prose(rng, "fr", 1)
        texts.append(" ".join(copy).upper() if edits == 1 else " ".join(copy))
    shared = prose(rng, "de", 30)
    return texts + [f"{shared} {prose(rng, 'en', 5 + 4 * k)}" for k in range(12)] + [prose(rng, "en", 40) for _ in range(10)]


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80), (2, 50)])
def test_components_equal_those_of_all_pairs(spark, size, percent):
    found = jaccard_join.near_duplicates(documents(spark, corpus()), size, percent).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in found) == components(
        list(enumerate(corpus())), size, percent
    )


def test_one_document_of_each_component_stays(spark):
    frame = documents(spark, ["a b c d e f", "x y", "A B C d e f", "", None]).withColumnRenamed("n_chars", "node").withColumn("kept", F.lit(0)).withColumn("_kept", F.lit(0))
    kept = jaccard_join.one_per_component(frame.union(frame))
    assert kept.columns == frame.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 3, 3, 4, 4]
    assert jaccard_join.one_per_component(frame.limit(0)).count() == 0


def test_different_texts_with_one_id_all_stay(spark):
    texts = ["a b c d e f", "u v w x y z", "A B C d e f", "one two three four five six"]
    frame = documents(spark, texts).withColumn("doc_id", F.col("doc_id") % 2)
    numbered_anew = frame.withColumn("doc_id", F.lit(0).cast("long"))
    for rows in (frame, numbered_anew, frame.withColumn("doc_id", F.lit(None).cast("long"))):
        kept = jaccard_join.one_per_component(rows).collect()
        assert sorted(r.text.lower() for r in kept) == sorted({t.lower() for t in texts})


def test_long_texts_are_hashed_in_blocks_like_short_ones(monkeypatch):
    texts = [prose(random.Random(k), "fr", 300) for k in range(3)] + [None, "", "b" * 500]
    whole = shingles.shingle_sets(texts, 3)
    monkeypatch.setattr(shingles, "BLOCK", 64)
    assert all(np.array_equal(a, b) for a, b in zip(whole, shingles.shingle_sets(texts, 3), strict=True))


def test_signatures_differ_in_no_more_bits_than_the_sets_in_shingles():
    rng = np.random.default_rng(3)
    for shared, own in [(0, 1), (50, 7), (400, 90), (3000, 2000)]:
        both, x, y = (rng.integers(0, 1 << 63, n, dtype=np.uint64) for n in (shared, own, own // 2))
        a, b = (jaccard_join._signature(np.concatenate([both, s])) for s in (x, y))
        differ = sum(int(d).bit_count() for d in (a ^ b).view(np.uint64))
        assert 0 < differ <= len(x) + len(y)
