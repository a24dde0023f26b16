"""Classifiers by their accuracy on held-out documents, and on odd texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicstat.llm import compression, labelled, language_codes, quality_kernel, toxicity
from tests.llm.helpers import ODD, SYLLABLES, documents, prose


@pytest.fixture(scope="module")
def tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return {n: spark.read.parquet(f"{folder}/{n}.parquet") for n in ("documents", "labels")}


def test_languages_of_held_out_texts(spark):
    rng, langs = random.Random(1), [list(SYLLABLES)[i % 3] for i in range(240)]
    frame = documents(spark, [prose(rng, x, rng.randint(5, 60)) for x in langs], langs)
    found = language_codes.identify_documents(frame, language_codes.fit(frame)).where("held_out").collect()
    assert len(found) > 40
    assert np.mean([r.lang_pred == langs[r.doc_id] for r in found]) > 0.97


def test_language_of_odd_texts_and_without_labels(spark):
    frame = documents(spark, ODD)
    known = language_codes.fit(documents(spark, [prose(random.Random(k), "de", 20) for k in range(9)], ["de"] * 9))
    found = {r.doc_id: r for r in language_codes.identify_documents(frame, known).collect()}
    assert [found[i].lang_pred for i in range(5)] == ["und", "und", "und", "de", "de"]
    assert all(0 <= r.score <= 1 for r in found.values())
    assert {r.lang_pred for r in language_codes.identify_documents(frame, language_codes.fit(frame.limit(0))).collect()} == {"und"}
    assert language_codes.keep_identified(frame, known).count() == len(ODD) - 3


def test_rare_language_is_learned(spark):
    langs = ["de", "fr"] * 400 + ["en"] * 12
    rng = random.Random(3)
    frame = documents(spark, [prose(rng, x, 30) for x in langs], langs)
    assert set(labelled.bounded(frame, "doc_id", 20, by="lang").toPandas()["lang"]) == {"de", "fr", "en"}
    found = language_codes.identify_documents(frame, language_codes.fit(frame, most=20)).collect()
    assert np.mean([r.lang_pred == langs[r.doc_id] for r in found]) > 0.97


def test_sample_of_a_huge_corpus_is_not_empty(spark):
    picked = spark.range(1_000_000).where(labelled.chosen(F.col("id"), F.lit(50_000_000_000), 2_000_000)).count()
    assert 20 <= picked <= 65  # 40 of a million, as 2 million of 50 billion


def test_codewords_are_apart_for_many_languages():
    code = language_codes.codewords(20)
    apart = (code.shape[1] - code @ code.T) / 2
    assert apart[~np.eye(20, dtype=bool)].min() >= 10


@pytest.mark.parametrize(("operator", "label", "least"), [(quality_kernel, "quality", 0.93), (toxicity, "toxic", 0.88)])
def test_scores_of_held_out_documents(tables, operator, label, least):
    model = operator.fit(tables["documents"], tables["labels"])
    scored = operator.score_documents(tables["documents"], model)
    rows = scored.where("held_out").join(tables["labels"], "doc_id").collect()
    assert len(rows) > 50
    assert np.mean([r.predicted == r[label] for r in rows]) >= least


@pytest.mark.parametrize("operator", [quality_kernel, toxicity])
def test_scores_without_labels_and_of_odd_texts(spark, operator):
    frame = documents(spark, ODD)
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rows = operator.score_documents(frame, operator.fit(frame, none)).collect()
    assert len(rows) == len(ODD)
    assert all(0 <= r.score <= 1 for r in rows)


def test_repeated_words_against_a_count_of_all_runs():
    rng = random.Random(2)
    for n in [0, 1, 3, 4, 30, 200]:
        words = [rng.choice([b"a", b"b", b"c", b"d"]) for _ in range(n)]
        runs = [tuple(words[i : i + 3]) for i in range(n - 2)]
        hit = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(3)}
        assert compression.repeated_words(words) == len(hit)


def test_compression_rules(spark):
    rng = random.Random(4)
    noise = " ".join("".join(map(chr, rng.choices(range(33, 127), k=40))) for _ in range(60))
    rhyme = " ".join(f"{w} {w}x {w}y" for w in ["one"] * 40)
    rows = {r.doc_id: r for r in compression.judge_documents(documents(spark, [prose(rng, "en", 200), noise, rhyme, "a\n b\na\n\n#", *ODD])).collect()}
    assert [rows[i].kept for i in range(3)] == [True, False, False]
    assert (rows[1].base_failed, rows[2].base_failed) == (False, True)
    assert (rows[3].n_words, rows[3].word_chars, rows[3].n_symbols, rows[3].n_dup_lines) == (4, 4, 1, 1)
    assert not any(rows[i].kept for i in range(4, 4 + len(ODD)))
