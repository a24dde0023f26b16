"""Clean a corpus: from raw documents to a deduplicated, balanced mixture.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents it keeps.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from civicstat.llm import compression, decontamination, jaccard_join, language_codes, queries
from civicstat.scratch import shared_folder


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach."""
    return language_codes.keep_identified(docs, language_codes.fit(docs))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are long, varied and compressible enough."""
    return compression.keep_good(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return jaccard_join.one_per_component(docs)


def no_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    return decontamination.without_benchmark(docs, queries.table(spark, sf_dir, "benchmark"))


def balanced(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample with even weights of source, language and topic."""
    return queries.mixture(docs)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", one_of_each),
    ("benchmark", no_benchmark),
    ("mixture", balanced),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each written before the next one reads it."""
    docs = queries.table(spark, sf_dir, "documents")
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
