"""Dropping repeated lines, against a plain version of the rule."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from civicstat.llm import line_dedup
from tests.llm.helpers import ODD, documents, prose


def plain_key(line):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))


def plain(rows, least=10):
    first = {}
    for number, text in rows:
        for line in (text or "").split("\n"):
            first[plain_key(line)] = min(number, first.get(plain_key(line), number))
    found = []
    for number, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(plain_key(x)) < least or first[plain_key(x)] == number]
        found.append((number, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(found)


def corpus():
    rng = random.Random(4)
    pool = [prose(rng, lang, 6) for lang in ("en", "fr", "de") for _ in range(12)] + ["", " ", "short", "Ⅸ ÉCOLE supérieure", "Ⅸ École supérieure"]
    change = [str, str.upper, str.lower, lambda s: f"\t{s} \r", lambda s: f" {s}"]
    texts = ["\n".join(rng.choice(change)(rng.choice(pool)) for _ in range(rng.randint(1, 9))) for _ in range(60)]
    return [*texts, texts[0], texts[3] + "\n", "\n\n", *ODD, ("w" * 12 + "\n") * 3000, pool[0]]


@pytest.mark.parametrize("frequent", [1000, 3])
def test_only_the_first_document_keeps_a_line(spark, monkeypatch, frequent):
    monkeypatch.setattr(line_dedup, "FREQUENT", frequent)
    rows = list(enumerate(corpus()))
    frame = documents(spark, corpus()).withColumn("first", F.lit(1)).withColumn("h1", F.lit("x"))
    assert sorted(map(tuple, line_dedup.without_repeated_lines(frame).collect())) == plain(rows)


def test_repeated_rows_null_ids_and_no_rows(spark):
    texts = ["a line of text\nanother line", "A LINE of text\nbut this is new", "a line of text"]
    frame = documents(spark, texts)
    twice = line_dedup.without_repeated_lines(frame.union(frame)).collect()
    assert sorted(r.text for r in twice) == sorted(2 * ["a line of text\nanother line", "but this is new", ""])
    one_id = line_dedup.without_repeated_lines(frame.withColumn("doc_id", F.lit(5))).collect()
    no_id = line_dedup.without_repeated_lines(frame.withColumn("doc_id", F.lit(None).cast("long"))).collect()
    assert sorted(r.text for r in one_id) == sorted(r.text for r in no_id) == sorted(texts)
    assert line_dedup.without_repeated_lines(frame.limit(0)).count() == 0


def test_quick_folding_changes_nothing_but_ascii_capitals(spark):
    points = spark.range(0x110000).where("id not between 55296 and 57343").select(F.expr("decode(unhex(lpad(hex(id), 8, '0')), 'UTF-32')").alias("c"))
    wrong = points.select("c", line_dedup.bare(F.col("c")).alias("bare"), line_dedup.line_key(F.col("c")).alias("key"))
    assert wrong.where((F.col("key") != F.col("bare")) & ~F.col("bare").rlike("^[A-Z]$")).collect() == []
