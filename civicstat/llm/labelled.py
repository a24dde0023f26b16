"""Bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents on which no model is trained."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def bounded(rows: DataFrame, key: str, most: int, by: str | None = None) -> DataFrame:
    """About ``most`` of the rows, or all if there are fewer, chosen by a hash of ``key``.

    With ``by``, about ``most`` rows for each of that column's values, of which
    there should be few, as one number for each is sent to every task.
    """
    if by is None:
        return rows.where(chosen(F.col(key), F.lit(max(1, rows.count())), most))
    counts = rows.groupBy(by).agg(F.count(F.lit(1)).alias("_rows"))
    return rows.join(F.broadcast(counts), by).where(chosen(F.col(key), F.col("_rows"), most)).drop("_rows")


def chosen(key: Column, rows: Column, most: int) -> Column:
    """True for about ``most`` keys out of ``rows``, however many these are."""
    return F.xxhash64(F.lit("sample"), key).bitwiseAND((1 << 62) - 1) < (1 << 62) * F.least(F.lit(1.0), F.lit(most) / rows)


def training_texts(documents: DataFrame, labels: DataFrame, label: str, most: int, tasks: int = 8) -> DataFrame:
    """Texts and labels (0 or 1) of at most about ``most`` documents, in ``tasks`` partitions.

    Held-out documents, null ids and null labels are left out.  A document with
    several labels counts as 1 if any of them is 1.  The sampled labels hold two
    numbers a row and are bounded by ``most``, so they are broadcast.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    sample = bounded(known, "doc_id", most).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    return (
        documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "text", "label")
        .repartition(tasks, "doc_id")
    )
