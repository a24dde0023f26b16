"""The pipeline keeps clean documents and the columns of its input."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.helpers import ODD, documents, prose


def test_stages_drop_what_they_should(spark, tmp_path):
    rng = random.Random(6)
    clean = [prose(rng, "en", 120) for _ in range(30)]
    item = prose(rng, "en", 20)
    texts = clean + [clean[0].upper(), f"{clean[1]} x", f"{prose(rng, 'en', 70)} {item}", *ODD]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, str(tmp_path)).collect(), docs.schema)
    assert sorted(r.doc_id for r in docs.collect()) == list(range(30))
    sampled = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in sampled.collect()} <= set(range(30))
    assert sampled.columns == [*docs.columns, "sampling_rate"]
