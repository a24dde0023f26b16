"""The seven complaint reports, each under the ``drop`` or ``bucket`` policy.

Every report is one scan of the export lines, a projection of one or two
keys and a ``count`` (or ``avg``) aggregate.  Spark plans the aggregate as a
partial aggregation inside the scan stage followed by one shuffle of the
partial results, so a hot key such as the ``Unknown`` bucket or the busiest
address is combined before it ever leaves its task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicstat.functions.text import blank, jtrim, lenient_date
from civicstat.operators.prepare import (
    BUCKET,
    DROP,
    UNKNOWN,
    bucket_undated,
    check_policy,
    drop_headers,
    drop_short_rows,
    f,
    split_lines,
    status_text,
    undated,
    year_text,
)
from civicstat.sources.complaint_frame import (
    ADDRESS,
    COMPLAINT_DATE,
    INSPECTOR,
    RESOLUTION,
    RESOLVED_DATE,
    TYPE,
)


def count_by(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Number of rows per key, as ``complaint_count`` (bigint)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("complaint_count"))


def count_known(df: DataFrame, key: str, *more: str) -> DataFrame:
    """Rows per key, leaving out rows whose ``key`` is NULL.

    The NULL rows are dropped after the aggregation (their group counts 0
    non-NULL keys) rather than by a filter before it: Catalyst would push
    such a filter below the projection and derive the key twice per row.
    """
    counted = df.groupBy(key, *more).agg(F.count(key).alias("complaint_count"))
    return counted.where(F.col("complaint_count") > 0)


def mean_by(df: DataFrame, value: Column | str, *keys: Column | str, name: str = "avg_days") -> DataFrame:
    """Mean of ``value`` per key as a double, 0.0 for a key with no value."""
    v = F.col(value) if isinstance(value, str) else value
    return df.groupBy(*keys).agg(F.coalesce(F.avg(v), F.lit(0.0)).alias(name))


def _prepared(lines: DataFrame, policy: str, pos: int) -> DataFrame:
    split = split_lines(lines)
    if check_policy(policy) == DROP:
        return drop_headers(drop_short_rows(split, pos), DROP, pos)
    return drop_headers(split, BUCKET)


def complaints_per_year(lines: DataFrame, policy: str = BUCKET) -> DataFrame:
    """Complaints per year text (the third '/'-piece of the complaint date).

    ``drop`` discards rows without a usable date; ``bucket`` counts them as
    ``Unknown`` so the counts add up to the lines read.
    """
    rows = _prepared(lines, policy, COMPLAINT_DATE).select(year_text(policy).alias("year"))
    if policy == DROP:
        return count_known(rows, "year")
    return count_by(rows, "year")


def complaints_by_type(lines: DataFrame, policy: str = BUCKET) -> DataFrame:
    """Complaints per type.

    ``drop`` trims the type and needs no date; ``bucket`` keeps the type as
    written and counts undated lines as ``Unknown``.
    """
    rows = _prepared(lines, policy, TYPE)
    key = jtrim(f(TYPE)) if policy == DROP else bucket_undated(f(TYPE))
    return count_by(rows.select(key.alias("complaint_type")), "complaint_type")


def complaints_by_address(lines: DataFrame) -> DataFrame:
    """Complaints per trimmed address text (``drop`` policy only).

    Address is the one high-cardinality key; the partial aggregate absorbs
    the busiest address before the shuffle.
    """
    rows = _prepared(lines, DROP, ADDRESS)
    return count_by(rows.select(jtrim(f(ADDRESS)).alias("address")), "address")


def resolution_status(lines: DataFrame, policy: str = BUCKET) -> DataFrame:
    """Resolved versus unresolved complaints.

    ``drop`` keeps rows wide enough to hold the resolution field, so an
    unresolved row with nothing after it is not counted at all; ``bucket``
    adds ``Unknown`` for undated lines.
    """
    rows = _prepared(lines, policy, RESOLUTION)
    key = status_text() if policy == DROP else bucket_undated(status_text())
    return count_by(rows.select(key.alias("status")), "status")


def resolution_days_column() -> Column:
    """Calendar days from the complaint date to the resolved date of a split line."""
    return F.datediff(lenient_date(f(RESOLVED_DATE)), lenient_date(f(COMPLAINT_DATE)))


def avg_resolution_days(lines: DataFrame, policy: str = BUCKET) -> DataFrame:
    """Mean days from complaint to resolution over rows where both dates parse.

    ``drop`` returns no row when nothing contributes; ``bucket`` ignores
    undated lines and returns 0.0 when nothing contributes.  Either way the
    result is one global aggregate, computed partially in every task.
    """
    split = split_lines(lines)
    if check_policy(policy) == DROP:
        # Rows that do not contribute get NULL days, which avg skips; a
        # filter instead would be pushed below the projection and read the
        # fields twice.
        rows = drop_headers(drop_short_rows(split, RESOLVED_DATE), DROP, COMPLAINT_DATE)
        days = rows.select(F.when(~blank(f(RESOLVED_DATE)), resolution_days_column()).alias("days"))
        return days.agg(F.avg("days").alias("avg_days")).where(F.col("avg_days").isNotNull())
    rows = drop_headers(split, BUCKET)
    contributes = ~undated() & f(RESOLVED_DATE).isNotNull()
    days = rows.select(F.when(contributes, resolution_days_column()).alias("days"))
    return days.agg(F.coalesce(F.avg("days"), F.lit(0.0)).alias("avg_days"))


def inspector_workload(lines: DataFrame) -> DataFrame:
    """Complaints per ``'Inspector ' + id`` (``drop`` policy; empty ids skipped)."""
    rows = _prepared(lines, DROP, INSPECTOR).where(f(INSPECTOR) != F.lit(""))
    key = F.concat(F.lit("Inspector "), f(INSPECTOR))
    return count_by(rows.select(key.alias("inspector")), "inspector")


def type_trends(lines: DataFrame, policy: str = BUCKET) -> DataFrame:
    """Complaints per year text and untrimmed type, keyed ``year#type``.

    Under ``bucket`` an undated line has the bare key ``Unknown`` with NULL
    year and type, and a dated line with a malformed date gets
    ``Unknown#<type>``; keys are unique.
    """
    rows = _prepared(lines, policy, COMPLAINT_DATE)
    if policy == DROP:
        keyed = rows.select(year_text(DROP).alias("year"), f(TYPE).alias("complaint_type"))
        counted = count_known(keyed, "year", "complaint_type")
        return counted.select(
            "year",
            "complaint_type",
            F.concat_ws("#", "year", "complaint_type").alias("trend_key"),
            "complaint_count",
        )
    year, key = year_text(BUCKET), F.col("trend_key")
    keyed = rows.select(
        F.when(undated(), F.lit(UNKNOWN)).otherwise(F.concat_ws("#", year, f(TYPE))).alias("trend_key"),
        F.when(~undated(), F.length(year)).alias("year_length"),
    )
    # A '#' in a year can give two pairs one key; they are one row, cut after the shorter year.
    counted = keyed.groupBy("trend_key").agg(F.count(F.lit(1)).alias("complaint_count"), F.min("year_length").alias("cut"))
    return counted.select(
        "trend_key", F.substr(key, F.lit(1), F.col("cut")).alias("year"), F.substr(key, F.col("cut") + 2).alias("complaint_type"),
        "complaint_count",
    )


def yearly_status_breakdown(lines: DataFrame) -> DataFrame:
    """Complaints per (year, status) under the ``bucket`` rules used for the store."""
    rows = drop_headers(split_lines(lines), BUCKET)
    keyed = rows.select(year_text(BUCKET).alias("year"), bucket_undated(status_text()).alias("status"))
    return count_by(keyed, "year", "status")


def policy_reconciliation_by_year(lines: DataFrame) -> DataFrame:
    """Per-year counts under both policies side by side, with the difference.

    Both reports come from one scan: each line carries its ``drop`` year (NULL
    when the row would be discarded) and its ``bucket`` year (NULL for a
    header line), and a single aggregation counts both, so the two policies
    are compared on exactly the same input.
    """
    split = split_lines(lines)
    drop_ok = (F.col("_w") > COMPLAINT_DATE) & (f(COMPLAINT_DATE) != F.lit("COMPLAINT DATE"))
    bucket_ok = ~F.col("line").startswith("COMPLAINT ID")
    keyed = split.select(
        F.when(drop_ok, year_text(DROP)).alias("drop_year"),
        F.when(bucket_ok, year_text(BUCKET)).alias("bucket_year"),
    )
    # One row per line and per policy that counts it, then a single count.
    tagged = keyed.select(
        F.explode(
            F.array(
                F.struct(F.col("drop_year").alias("year"), F.lit(1).alias("d"), F.lit(0).alias("b")),
                F.struct(F.col("bucket_year").alias("year"), F.lit(0).alias("d"), F.lit(1).alias("b")),
            )
        ).alias("t")
    ).where(F.col("t.year").isNotNull())
    counted = tagged.groupBy(F.col("t.year").alias("year")).agg(
        F.sum("t.d").cast("bigint").alias("drop_count"),
        F.sum("t.b").cast("bigint").alias("bucket_count"),
    )
    return counted.select(
        "year", "drop_count", "bucket_count", (F.col("bucket_count") - F.col("drop_count")).alias("difference")
    )


def top_complaint_types(lines: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent trimmed types (``drop`` rules), ranked 1..n.

    Ties are broken by type in binary order.  Spark plans the ordered limit
    as a per-task top-n followed by a merge of n rows per task.
    """
    counted = complaints_by_type(lines, DROP)
    top = counted.orderBy(F.desc("complaint_count"), F.asc("complaint_type")).limit(n)
    return ranked(top, "complaint_type")


def ranked(top: DataFrame, key: str) -> DataFrame:
    """Number the rows of an already limited top-n result 1..n."""
    from pyspark.sql import Window

    w = Window.orderBy(F.desc("complaint_count"), F.asc(key))
    return top.select(F.row_number().over(w).alias("rank"), key, "complaint_count")
