"""Approximate aggregates that stay cheap at any scale.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``), whose
  sketch is merged partially in every task.
* Quantiles use Spark's mergeable quantile summaries (``percentile_approx``).
* Heavy hitters use a Misra-Gries summary per partition: each task keeps at
  most ``k`` counters, the summaries are summed by a shuffle of at most
  ``k`` rows per task, and the count of every address is underestimated by
  at most ``N / (k + 1)`` in total.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicstat.operators.analytics import complaint_year, with_days


def approx_distinct_addresses_by_year(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct addresses per complaint year (relative std. error ``rsd``)."""
    rows = clean.select(complaint_year().alias("year"), "address").where(
        F.col("year").isNotNull() & (F.col("address") != "")
    )
    return rows.groupBy("year").agg(F.approx_count_distinct("address", rsd).cast("double").alias("approx_distinct"))


def approx_resolution_days_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of resolution days per type, with the exact count.

    The rank error of each quantile is at most ``n / accuracy``.
    """
    rows = with_days(clean).where(F.col("days").isNotNull())
    q = F.percentile_approx("days", [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy("complaint_type").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select(
        "complaint_type",
        "n",
        F.get("q", 0).cast("int").alias("p50"),
        F.get("q", 1).cast("int").alias("p90"),
        F.get("q", 2).cast("int").alias("p99"),
    )


def _misra_gries(k: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: pd.Series | None = None
        total = 0
        for batch in batches:
            vc = batch["address"].value_counts()
            total += int(len(batch))
            counts = vc if counts is None else counts.add(vc, fill_value=0)
            if len(counts) > k:  # trimmed after each batch, so memory holds one batch and k counters
                counts = counts.sort_values(ascending=False)
                counts = counts.iloc[:k] - counts.iloc[k]
                counts = counts[counts > 0]
        if counts is None or counts.empty:
            yield pd.DataFrame({"address": [None], "est": [total], "is_total": [True]})
            return
        out = pd.DataFrame({"address": counts.index.astype(object), "est": counts.values.astype("int64"), "is_total": False})
        out = pd.concat([out, pd.DataFrame({"address": [None], "est": [total], "is_total": [True]})], ignore_index=True)
        yield out

    return summarise


def heavy_hitter_addresses(clean: DataFrame, share: float = 0.01, k: int = 1999) -> DataFrame:
    """Addresses with at least ``share`` of all records, found in one pass.

    Each partition summarises its addresses into at most ``k`` Misra-Gries
    counters (and its record count); summaries are summed per address.  An
    estimate is never above the true count and at most ``N / (k + 1)``
    below it, so reporting estimates of at least ``share * N - N / (k + 1)``
    keeps every true heavy hitter and drops every address under
    ``share * N - 2 N / (k + 1)``.
    """
    rows = clean.select("address").where(F.col("address") != "")
    summaries = rows.mapInPandas(_misra_gries(k), "address string, est long, is_total boolean")
    merged = summaries.groupBy("address", "is_total").agg(F.sum("est").alias("est"))
    total = merged.where(F.col("is_total")).agg(F.sum("est")).scalar()
    threshold = total * F.lit(share) - total / F.lit(k + 1)
    return merged.where(~F.col("is_total") & (F.col("est") >= threshold)).select(
        "address", F.col("est").cast("bigint").alias("approx_count")
    )
