"""Complaint versions across export files, and ingest audits.

Complaints are exported again when they change, and some lines are exported
twice verbatim.  These operators merge the exports into one keyed table,
find repeats and conflicts, measure late arrivals and audit each file.  A
complaint id or a line text may be repeated very often; every grouping here
is either a partial-aggregate-friendly ``max_by``/``min_by``/``count`` or a
two-level aggregation (first by the key and its variant, then by the key),
so a hot key never gathers its raw rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicstat.functions.text import jtrim, utc_date
from civicstat.sources.complaint_frame import HEADER_PREFIX

VERSION_FIELDS = ("complaint_type", "address", "inspector", "complaint_date", "resolution", "resolved_date")


def latest_complaint_versions(clean: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """One row per complaint id: its most recently exported version.

    The latest version has the greatest ``exported_at``, then the greater
    export file name, then the greater line id; ``versions`` counts every
    record of the id.  Applying export files one by one in export order and
    replacing the rows of the ids each contains gives the same table.
    ``more`` names further columns of the version to return.
    """
    rows = clean.where(F.col("complaint_id") != "")
    latest = rows.groupBy("complaint_id").agg(
        F.max_by(
            F.struct("line_id", "exported_at", *VERSION_FIELDS, *more),
            F.struct("exported_at", "export_file", "line_id"),
        ).alias("v"),
        F.count(F.lit(1)).alias("versions"),
    )
    return latest.select("complaint_id", "v.*", "versions")


#: Columns of the complaint table that merges keep up to date.
TABLE_SCHEMA = (
    "complaint_id string, line_id bigint, exported_at timestamp, complaint_type string, address string, "
    "inspector string, complaint_date string, resolution string, resolved_date string, export_file string, "
    "versions bigint, file_records map<string,bigint>"
)


def merge_versions(current: DataFrame, incoming_clean: DataFrame) -> DataFrame:
    """Upsert the cleaned records of whole export files into a latest-version table.

    Both the result and ``current`` have the columns of ``TABLE_SCHEMA``.
    ``file_records`` counts the records of each export file, so merging a file
    again replaces its count and leaves ``versions``, their sum, as it was.
    """
    fields = ["line_id", "exported_at", *VERSION_FIELDS, "export_file"]
    order = lambda side: F.struct(f"{side}.exported_at", f"{side}.export_file", f"{side}.line_id")
    new = (
        incoming_clean.where(F.col("complaint_id") != "").groupBy("complaint_id", "export_file").agg(
            F.max_by(F.struct(*fields), F.struct("exported_at", "line_id")).alias("v"), F.count(F.lit(1)).alias("n")
        )
        .groupBy("complaint_id").agg(
            F.max_by("v", F.struct("v.exported_at", "v.export_file", "v.line_id")).alias("new"),
            F.map_from_entries(F.collect_list(F.struct("export_file", "n"))).alias("new_records"),
        )
    )
    old = current.select("complaint_id", F.struct(*fields).alias("old"), F.col("file_records").alias("old_records"))
    none = F.create_map().cast("map<string,bigint>")
    fresh = F.coalesce("new_records", none)
    kept = F.map_filter(F.coalesce("old_records", none), lambda file, _: ~F.map_contains_key(fresh, file))
    newest = F.when(F.col("old").isNull() | (F.col("new").isNotNull() & (order("new") >= order("old"))), F.col("new")).otherwise(F.col("old"))
    merged = old.join(new, "complaint_id", "full").select("complaint_id", newest.alias("v"), F.map_concat(kept, fresh).alias("file_records"))
    total = F.aggregate(F.map_values("file_records"), F.lit(0).cast("bigint"), lambda a, b: a + b)
    return merged.select("complaint_id", *[f"v.{c}" for c in fields], total.alias("versions"), "file_records")


def open_complaint_backlog(latest: DataFrame) -> DataFrame:
    """Open complaints per type in the latest versions, with the oldest complaint date."""
    open_rows = latest.where(F.col("resolution") == "")
    oldest = F.min(F.when(F.col("complaint_date") != "", F.to_date("complaint_date", "MM/dd/yyyy")))
    return open_rows.groupBy("complaint_type").agg(
        F.count(F.lit(1)).alias("open_count"), oldest.alias("oldest_open_date")
    )


def _is_header_line(line) -> F.Column:
    return jtrim(F.regexp_replace(line, "^\ufeff", "")).startswith(HEADER_PREFIX)


def exact_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Record lines occurring more than once verbatim, with their spread over files."""
    records = lines.where((jtrim("line") != "") & ~F.regexp_replace("line", "^\ufeff", "").startswith(HEADER_PREFIX))
    per_file = records.groupBy("line", "export_file").agg(
        F.count(F.lit(1)).alias("n"), F.min("line_id").alias("first_line_id")
    )
    per_line = per_file.groupBy("line").agg(
        F.sum("n").cast("bigint").alias("occurrences"),
        F.count(F.lit(1)).alias("files"),
        F.min("first_line_id").alias("first_line_id"),
    )
    return per_line.where(F.col("occurrences") >= 2)


def conflicting_complaint_versions(clean: DataFrame) -> DataFrame:
    """Complaint ids exported with at least two different contents."""
    rows = clean.where(F.col("complaint_id") != "")
    per_version = rows.groupBy("complaint_id", *VERSION_FIELDS).agg(F.count(F.lit(1)).alias("n"))
    per_id = per_version.groupBy("complaint_id").agg(
        F.sum("n").cast("bigint").alias("records"),
        F.count(F.lit(1)).alias("distinct_versions"),
        F.max((F.col("resolution") == "").cast("int")).alias("_open"),
        F.max((F.col("resolution") != "").cast("int")).alias("_closed"),
    )
    return per_id.where(F.col("distinct_versions") >= 2).select(
        "complaint_id", "records", "distinct_versions", ((F.col("_open") == 1) & (F.col("_closed") == 1)).alias("status_changed")
    )


def export_file_summary(lines: DataFrame) -> DataFrame:
    """Line counts by kind per export file, to spot broken files before reports run."""
    per_file = lines.groupBy("export_file").agg(
        F.max("exported_at").alias("exported_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(_is_header_line(F.col("line")), F.lit(1))).alias("header_lines"),
        F.count(F.when(F.col("line").startswith("\ufeff"), F.lit(1))).alias("bom_lines"),
        F.count(F.when(jtrim("line") == "", F.lit(1))).alias("blank_lines"),
        F.count(F.when(F.col("line").endswith("\r"), F.lit(1))).alias("crlf_lines"),
        F.max("line_no").alias("max_line_no"),
    )
    return per_file.select(
        "export_file",
        "exported_at",
        "lines",
        "header_lines",
        "bom_lines",
        "blank_lines",
        "crlf_lines",
        (F.col("lines") - F.col("header_lines") - F.col("blank_lines")).alias("record_lines"),
        "max_line_no",
    )


def files_with_header_problems(summary: DataFrame) -> DataFrame:
    """Export files whose header count is not exactly one."""
    return summary.where(F.col("header_lines") != 1)


def complaint_arrival_lag(clean: DataFrame) -> DataFrame:
    """Days from each complaint's date to the UTC day it first appeared in an export."""
    rows = clean.where(F.col("complaint_id") != "")
    first = rows.groupBy("complaint_id").agg(
        F.min_by(F.struct("exported_at", "complaint_date"), F.struct("exported_at", "line_id")).alias("f")
    )
    start = F.when(F.col("f.complaint_date") != "", F.to_date("f.complaint_date", "MM/dd/yyyy"))
    return first.select(
        "complaint_id",
        F.col("f.exported_at").alias("first_exported_at"),
        F.col("f.complaint_date").alias("complaint_date"),
        F.datediff(utc_date("f.exported_at"), start).alias("lag_days"),
    )


AGE_BANDS = ((30, "0-30"), (90, "31-90"), (365, "91-365"))


def open_complaint_aging(latest: DataFrame, as_of: F.Column | None = None) -> DataFrame:
    """Open latest versions per type and age band at a reference date.

    The reference date defaults to the UTC day of the latest export seen,
    computed as a scalar subquery.  Bands: ``0-30``, ``31-90``, ``91-365``,
    ``over 365`` days, and ``undated`` when the complaint date is empty.
    """
    ref = as_of if as_of is not None else latest.agg(F.max(utc_date("exported_at"))).scalar()
    open_rows = latest.where(F.col("resolution") == "")
    start = F.when(F.col("complaint_date") != "", F.to_date("complaint_date", "MM/dd/yyyy"))
    age = F.datediff(ref, start)
    band = F.when(age.isNull(), F.lit("undated"))
    for limit, name in AGE_BANDS:
        band = band.when(age <= limit, F.lit(name))
    band = band.otherwise(F.lit("over 365"))
    return open_rows.groupBy("complaint_type", band.alias("age_band")).agg(F.count(F.lit(1)).alias("open_count"))
