"""Each operation of this package over the whole tables of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstat.llm import (
    centroids, compression, decontamination, jaccard_join, language_codes, licences, line_dedup, mixing, quality_kernel,
    toxicity, url_rules,
)

#: Hosts and paths whose pages are kept out or let in.
URL_RULES = [
    ("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"),
]


#: Shares of the tokens in a mixture; other languages share the rest.
LANGUAGE_SHARES = {"en": 0.5, "fr": 0.2, "de": 0.2}


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document."""
    documents = table(spark, tables_dir, "documents")
    return language_codes.identify_documents(documents, language_codes.fit(documents))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that share 85 % of their four-word shingles, as components."""
    found = jaccard_join.near_duplicates(table(spark, tables_dir, "documents"), size=4, percent=85)
    return found.select("doc_id", "n_shingles", "component_id")


def compression_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents the quality rules keep, and why."""
    return compression.judge_documents(table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of good quality."""
    documents = table(spark, tables_dir, "documents")
    return quality_kernel.score_documents(documents, quality_kernel.fit(documents, table(spark, tables_dir, "labels")))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages the URL rules allow."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(table(spark, tables_dir, "pages"), rules)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic."""
    documents = table(spark, tables_dir, "documents")
    return toxicity.score_documents(documents, toxicity.fit(documents, table(spark, tables_dir, "labels")))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items; the items as a digest."""
    found = decontamination.contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated",
    )


def topic(text: Column) -> Column:
    """A rough topic from what a text contains."""
    return (
        F.when(F.contains(text, F.lit("icense")), "legal").when(F.contains(text, F.lit(" | ")), "tables")
        .when(F.contains(text, F.lit("@")), "contacts").otherwise("prose")
    )


def mixture(documents: DataFrame) -> DataFrame:
    """Half of the documents, sampled to the wanted language shares and towards even sources and topics.

    Four bytes of text count as a token.
    """
    by = {"source": F.col("source"), "lang": F.col("lang"), "topic": topic(F.col("text"))}
    tokens = F.coalesce(F.octet_length("text"), F.lit(0)) / 4
    return mixing.sample_mixture(documents, by, tokens, {"lang": LANGUAGE_SHARES})


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sampled documents and the rate at which each was kept."""
    return mixture(table(spark, tables_dir, "documents")).select(
        "doc_id", "source", "lang", topic(F.col("text")).alias("topic"), "n_chars", "sampling_rate"
    )


def licence_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document names."""
    found = licences.scan_licences(table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id", "n_words", F.size("starts").cast("long").alias("n_base"),
        F.array_min("starts").cast("long").alias("first_word"), F.array_max("starts").cast("long").alias("last_word"),
        F.array_join("counted_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score",
    )


def line_dedup_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document keeps when repeated lines go, as a digest of the remaining text."""
    found = line_dedup.without_repeated_lines(table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def centroid_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding, starting from eight that a hash of their ids picks."""
    order = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    return centroids.cluster_vectors(table(spark, tables_dir, "embeddings"), order)
