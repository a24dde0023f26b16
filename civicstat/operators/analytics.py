"""Analytics over clean complaint records.

Input is the frame of :func:`civicstat.sources.clean.clean_records`: trimmed
text fields and dates normalised to ``MM/dd/yyyy`` or ``''``.  Every record
counts, repeated ones included.  All aggregates are plain ``groupBy``
aggregations that combine partially inside each task; windows only run over
already-aggregated rows (per type or per year), never over raw records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicstat.operators.reports import ranked
from civicstat.sources.clean import clean_days


def complaint_year() -> Column:
    """Integer year of a non-empty clean complaint date, else NULL."""
    return F.when(F.col("complaint_date") != "", F.substring("complaint_date", 7, 4).cast("int"))


def with_days(clean: DataFrame) -> DataFrame:
    return clean.withColumn("days", clean_days())


def mean_resolution_days_by_type(clean: DataFrame) -> DataFrame:
    rows = with_days(clean).where(F.col("days").isNotNull())
    return rows.groupBy("complaint_type").agg(
        F.count(F.lit(1)).alias("n"), F.avg("days").cast("double").alias("avg_days")
    )


def mean_resolution_days_by_year(clean: DataFrame) -> DataFrame:
    rows = with_days(clean).where(F.col("days").isNotNull())
    return rows.groupBy(complaint_year().alias("year")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("days").cast("double").alias("avg_days")
    )


def inspector_resolution_stats(clean: DataFrame) -> DataFrame:
    rows = with_days(clean).where(F.col("inspector") != "")
    out = rows.groupBy("inspector").agg(
        F.count(F.lit(1)).alias("complaints"),
        F.count(F.when(F.col("resolution") != "", F.lit(1))).alias("resolved"),
        F.avg("days").cast("double").alias("avg_days"),
    )
    return out.select(
        "inspector", "complaints", "resolved", (F.col("complaints") - F.col("resolved")).alias("unresolved"), "avg_days"
    )


def monthly_complaint_counts(clean: DataFrame) -> DataFrame:
    rows = clean.where(F.col("complaint_date") != "")
    month = F.concat(F.substring("complaint_date", 7, 4), F.lit("-"), F.substring("complaint_date", 1, 2))
    return rows.groupBy(month.alias("month")).agg(F.count(F.lit(1)).alias("complaint_count"))


def top_addresses(clean: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` addresses with the most records, ranked 1..n (ties by address)."""
    counted = clean.where(F.col("address") != "").groupBy("address").agg(F.count(F.lit(1)).alias("complaint_count"))
    top = counted.orderBy(F.desc("complaint_count"), F.asc("address")).limit(n)
    return ranked(top, "address")


def address_type_counts(clean: DataFrame) -> DataFrame:
    return clean.groupBy("address", "complaint_type").agg(F.count(F.lit(1)).alias("complaint_count"))


def inspector_type_counts(clean: DataFrame) -> DataFrame:
    rows = clean.where(F.col("inspector") != "")
    return rows.groupBy("inspector", "complaint_type").agg(F.count(F.lit(1)).alias("complaint_count"))


def _type_year_counts(clean: DataFrame) -> DataFrame:
    rows = clean.select("complaint_type", complaint_year().alias("year")).where(F.col("year").isNotNull())
    return rows.groupBy("complaint_type", "year").agg(F.count(F.lit(1)).alias("complaint_count"))


def type_share_by_year(clean: DataFrame) -> DataFrame:
    counts = _type_year_counts(clean)
    year_total = F.sum("complaint_count").over(Window.partitionBy("year"))
    return counts.select(
        "year", "complaint_type", "complaint_count", (F.col("complaint_count") / year_total).cast("double").alias("share")
    )


def type_year_over_year_change(clean: DataFrame) -> DataFrame:
    """Count per (type, year), the count of the calendar year before, and the change.

    The previous year is found with a one-year range frame, so a gap year
    gives 0 rather than the count of an older year.
    """
    counts = _type_year_counts(clean)
    prev_year = Window.partitionBy("complaint_type").orderBy("year").rangeBetween(-1, -1)
    prev = F.coalesce(F.sum("complaint_count").over(prev_year), F.lit(0)).cast("bigint")
    out = counts.select("complaint_type", "year", "complaint_count", prev.alias("prev_count"))
    return out.withColumn("change", F.col("complaint_count") - F.col("prev_count"))


def cumulative_type_counts(clean: DataFrame) -> DataFrame:
    counts = _type_year_counts(clean)
    upto = Window.partitionBy("complaint_type").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    return counts.select(
        "complaint_type", "year", "complaint_count", F.sum("complaint_count").over(upto).alias("cumulative_count")
    )


def resolution_days_median_by_type(clean: DataFrame) -> DataFrame:
    """Exact median, minimum and maximum of resolution days per type.

    Records are first counted per (type, days); the median is then the
    frequency-weighted exact percentile over those distinct values, so the
    memory per type is bounded by its number of distinct day values, not
    by its number of records.
    """
    rows = with_days(clean).where(F.col("days").isNotNull())
    per_value = rows.groupBy("complaint_type", "days").agg(F.count(F.lit(1)).alias("freq"))
    return per_value.groupBy("complaint_type").agg(
        F.sum("freq").cast("bigint").alias("n"),
        F.percentile(F.col("days"), F.lit(0.5), F.col("freq")).cast("double").alias("median_days"),
        F.min("days").cast("int").alias("min_days"),
        F.max("days").cast("int").alias("max_days"),
    )


def resolution_rate_by_type(clean: DataFrame) -> DataFrame:
    out = clean.groupBy("complaint_type").agg(
        F.count(F.lit(1)).alias("complaints"),
        F.count(F.when(F.col("resolution") != "", F.lit(1))).alias("resolved"),
    )
    return out.withColumn("resolved_share", (F.col("resolved") / F.col("complaints")).cast("double"))


CUBE_LEVELS = {0: "year_type_status", 1: "year_type", 3: "year", 7: "total"}


def year_type_status_cube(clean: DataFrame) -> DataFrame:
    """Counts at four grouping levels in one aggregation (a rollup).

    Levels: (year, type, status), (year, type), (year) and the grand total;
    the ungrouped columns are NULL and ``level`` names the level.
    """
    keyed = clean.select(
        F.when(F.col("complaint_date") != "", F.substring("complaint_date", 7, 4)).otherwise(F.lit("Unknown")).alias("year"),
        "complaint_type",
        F.when(F.col("resolution") != "", F.lit("Resolved")).otherwise(F.lit("Unresolved")).alias("status"),
    )
    rolled = keyed.rollup("year", "complaint_type", "status").agg(
        F.count(F.lit(1)).alias("complaint_count"), F.grouping_id().alias("_gid")
    )
    level = None
    for gid, name in CUBE_LEVELS.items():
        level = F.when(F.col("_gid") == gid, F.lit(name)) if level is None else level.when(F.col("_gid") == gid, F.lit(name))
    return rolled.select(level.alias("level"), "year", "complaint_type", "status", "complaint_count")


def simple_upper(text: Column) -> Column:
    """Upper case letter by letter; letters whose capital form is longer stay as they are."""
    each = F.transform(F.split(text, ""), lambda c: F.when(F.length(F.upper(c)) == F.length(c), F.upper(c)).otherwise(c))
    return F.when(F.length(F.upper(text)) == F.length(text), F.upper(text)).otherwise(F.array_join(each, ""))


def address_key(address: Column) -> Column:
    """Address folded for matching: upper case, whitespace runs as one space, trimmed."""
    folded = F.regexp_replace(simple_upper(address), r"(?U)\s+", " ")
    return F.regexp_replace(folded, r"^ | \z", "")


def address_normalized_counts(clean: DataFrame) -> DataFrame:
    """Records per folded address, with the number of raw spellings folded together."""
    keyed = clean.select(address_key(F.col("address")).alias("address_key"), "address").where(F.col("address_key") != "")
    per_spelling = keyed.groupBy("address_key", "address").agg(F.count(F.lit(1)).alias("n"))
    return per_spelling.groupBy("address_key").agg(
        F.sum("n").cast("bigint").alias("complaint_count"), F.count(F.lit(1)).alias("spellings")
    )


def inspector_monthly_workload(clean: DataFrame) -> DataFrame:
    """Records per inspector and calendar month of the complaint date.

    Records without an inspector or a complaint date are left out.
    """
    rows = clean.where((F.col("inspector") != "") & (F.col("complaint_date") != ""))
    month = F.concat(F.substring("complaint_date", 7, 4), F.lit("-"), F.substring("complaint_date", 1, 2))
    return rows.groupBy("inspector", month.alias("month")).agg(F.count(F.lit(1)).alias("complaint_count"))
