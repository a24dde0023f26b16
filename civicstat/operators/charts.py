"""Chart-ready datasets read from the metrics store.

Each chart scans one kind of store row by key prefix, reads the stored
count text with the strict integer rule (optional sign, ASCII digits, within
32 bits) and returns the table the chart draws.  When two store rows map to
the same chart point, the one with the greatest row key in binary order
wins, mirroring a reader that puts rows into a map in key order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicstat.functions.text import strict_int
from civicstat.operators.metrics import scan_metrics


def type_bar_chart_data(metrics: DataFrame, top_n: int | None = None) -> DataFrame:
    """Every complaint type with its count; a bad count is shown as 0.

    Ordered by count descending, then type.  Nothing is limited unless
    ``top_n`` asks for the first rows only.
    """
    rows = scan_metrics(metrics, "type").select(
        F.col("label").alias("complaint_type"),
        F.coalesce(strict_int("value"), F.lit(0)).alias("n"),
        "row_key",
    )
    per_type = rows.groupBy("complaint_type").agg(F.max_by("n", "row_key").cast("bigint").alias("complaint_count"))
    ordered = per_type.orderBy(F.desc("complaint_count"), F.asc("complaint_type"))
    return ordered if top_n is None else ordered.limit(top_n)


def yearly_line_chart_data(metrics: DataFrame) -> DataFrame:
    """Complaints per calendar year, years ascending.

    The year comes from the row key; a key that is not an integer (such as
    ``Unknown``) or a bad count skips the row.
    """
    rows = scan_metrics(metrics, "year").select(
        strict_int(F.get(F.split("row_key", "#", 2), 1)).cast("int").alias("year"),
        strict_int("value").alias("n"),
        "row_key",
    )
    rows = rows.where(F.col("year").isNotNull() & F.col("n").isNotNull())
    per_year = rows.groupBy("year").agg(F.max_by("n", "row_key").cast("bigint").alias("complaint_count"))
    return per_year.orderBy("year")


def status_pie_chart_data(metrics: DataFrame) -> DataFrame:
    """Status counts (bad counts as 0) with each slice's share of the total.

    The total is a scalar subquery over the per-status rows, so no window
    has to bring the rows into a single partition.
    """
    rows = scan_metrics(metrics, "status").select(
        F.col("label").alias("status"),
        F.coalesce(strict_int("value"), F.lit(0)).alias("n"),
        "row_key",
    )
    per_status = rows.groupBy("status").agg(F.max_by("n", "row_key").cast("bigint").alias("complaint_count"))
    total = per_status.agg(F.sum("complaint_count")).scalar()
    return per_status.select(
        "status",
        "complaint_count",
        F.try_divide(F.col("complaint_count").cast("double"), total.cast("double")).alias("share"),
    )


def trend_area_chart_data(metrics: DataFrame) -> DataFrame:
    """Counts per (type, year) from the trend rows, with the stacked height.

    The label is split at its first ``#``: the year before it, the type
    (which may contain ``#`` or be empty) after it.  A label without ``#``, a
    bad year or a bad count skips the row; missing cells are not filled.
    ``stack_top`` is the running total within a year over types in binary
    order, the height of that type's band in a stacked area chart.
    """
    parts = F.split("label", "#", 2)
    rows = scan_metrics(metrics, "trend").select(
        F.get(parts, 1).alias("complaint_type"),
        strict_int(F.get(parts, 0)).cast("int").alias("year"),
        strict_int("value").alias("n"),
        "row_key",
        F.size(parts).alias("_parts"),
    )
    rows = rows.where((F.col("_parts") == 2) & F.col("year").isNotNull() & F.col("n").isNotNull())
    cells = rows.groupBy("complaint_type", "year").agg(
        F.max_by("n", "row_key").cast("bigint").alias("complaint_count")
    )
    stack = Window.partitionBy("year").orderBy("complaint_type").rowsBetween(Window.unboundedPreceding, 0)
    return cells.select(
        "complaint_type", "year", "complaint_count", F.sum("complaint_count").over(stack).alias("stack_top")
    ).orderBy("complaint_type", "year")


def all_charts(metrics: DataFrame) -> dict[str, DataFrame]:
    """The drawn values of all four charts by name, each with ``series``, ``category`` and ``complaint_count``."""

    def drawn(data: DataFrame, series, category: str) -> DataFrame:
        return data.select(series.alias("series"), F.col(category).cast("string").alias("category"), "complaint_count")

    return {
        "TopComplaintTypes": drawn(type_bar_chart_data(metrics), F.lit("Complaints"), "complaint_type"),
        "ComplaintsPerYear": drawn(yearly_line_chart_data(metrics), F.lit("Complaints"), "year"),
        "ResolvedVsUnresolved": drawn(status_pie_chart_data(metrics), F.lit(""), "status"),
        "ComplaintTrends": drawn(trend_area_chart_data(metrics), F.col("complaint_type"), "year"),
    }
