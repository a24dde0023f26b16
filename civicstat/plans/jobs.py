"""Whole jobs: read the raw tables, compute, and write the results.

Each job takes its input and output locations as arguments.  Outputs are
always written to new locations (report folders fail if they exist; store
snapshots get a new version), so a failed run never damages an earlier
result and can simply be run again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstat.operators import charts, history, metrics, refresh, reports, versions
from civicstat.operators.prepare import BUCKET, DROP
from civicstat.scratch import stored
from civicstat.sinks.snapshots import read_current, update_by_key, write_snapshot
from civicstat.sinks.text import read_tuple_text, write_tsv, write_tuples
from civicstat.sources import clean as C
from civicstat.sources.text_folders import read_exports, read_report_texts


def _lines(spark: SparkSession, lines: str | DataFrame) -> DataFrame:
    """The line table at a path, or one that is already read (see ``text_folders.read_exports``)."""
    return spark.read.parquet(lines) if isinstance(lines, str) else lines


# --- report jobs (drop policy: sorted key<TAB>count) ----------------------

def complaints_per_year_drop_job(spark: SparkSession, lines_path: str | DataFrame, out: str) -> DataFrame:
    report = reports.complaints_per_year(_lines(spark, lines_path), DROP)
    write_tsv(report, "year", "complaint_count", out)
    return report


def complaint_types_drop_job(spark: SparkSession, lines_path: str | DataFrame, out: str) -> DataFrame:
    report = reports.complaints_by_type(_lines(spark, lines_path), DROP)
    write_tsv(report, "complaint_type", "complaint_count", out)
    return report


def complaints_by_address_drop_job(spark: SparkSession, lines_path: str | DataFrame, out: str) -> DataFrame:
    report = reports.complaints_by_address(_lines(spark, lines_path))
    write_tsv(report, "address", "complaint_count", out)
    return report


def resolution_status_drop_job(spark: SparkSession, lines_path: str | DataFrame, out: str) -> DataFrame:
    report = reports.resolution_status(_lines(spark, lines_path), DROP)
    write_tsv(report, "status", "complaint_count", out)
    return report


def inspector_workload_drop_job(spark: SparkSession, lines_path: str | DataFrame, out: str) -> DataFrame:
    report = reports.inspector_workload(_lines(spark, lines_path))
    write_tsv(report, "inspector", "complaint_count", out)
    return report


def type_trends_drop_job(spark: SparkSession, lines_path: str | DataFrame, out: str) -> DataFrame:
    report = reports.type_trends(_lines(spark, lines_path), DROP)
    write_tsv(report, "trend_key", "complaint_count", out)
    return report


def avg_resolution_days_drop_job(spark: SparkSession, lines_path: str | DataFrame, out: str) -> DataFrame:
    """Write one line ``AverageDays<TAB>mean`` (nothing when no row contributes)."""
    report = reports.avg_resolution_days(_lines(spark, lines_path), DROP)
    keyed = report.select(F.lit("AverageDays").alias("key"), F.col("avg_days").cast("string").alias("v"))
    write_tsv(keyed, "key", "v", out)
    return report


# --- report jobs (bucket policy: (key,count) lines for the loaders) -------

def complaints_per_year_bucket_job(spark: SparkSession, lines_path: str | DataFrame, out: str) -> DataFrame:
    report = reports.complaints_per_year(_lines(spark, lines_path), BUCKET)
    write_tuples(report, "year", "complaint_count", out)
    return report


def complaint_types_bucket_job(spark: SparkSession, lines_path: str | DataFrame, out: str) -> DataFrame:
    report = reports.complaints_by_type(_lines(spark, lines_path), BUCKET)
    write_tuples(report, "complaint_type", "complaint_count", out)
    return report


def resolution_status_bucket_job(spark: SparkSession, lines_path: str | DataFrame, out: str) -> DataFrame:
    report = reports.resolution_status(_lines(spark, lines_path), BUCKET)
    write_tuples(report, "status", "complaint_count", out)
    return report


def type_trends_bucket_job(spark: SparkSession, lines_path: str | DataFrame, out: str) -> DataFrame:
    report = reports.type_trends(_lines(spark, lines_path), BUCKET)
    write_tuples(report, "trend_key", "complaint_count", out)
    return report


def avg_resolution_days_bucket_job(spark: SparkSession, lines_path: str | DataFrame) -> float:
    """Return the mean to the caller (0.0 when no line contributes)."""
    return reports.avg_resolution_days(_lines(spark, lines_path), BUCKET).first()["avg_days"]


# --- text exports and cleaning ----------------------------------------------

def ingest_export_folder_job(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write the lines of a folder of CSV export files as a new line table."""
    read_exports(spark, folder).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def clean_reports_job(spark: SparkSession, lines_path: str | DataFrame, clean_out: str, reports_out: str) -> None:
    """Clean once, then write the seven reports of the clean records, each to a folder of its own."""
    for name, report in history.clean_reports(clean_export_job(spark, lines_path, clean_out)).items():
        value = "avg_days" if name == "resolution_days" else "complaint_count"
        write_tsv(report, "report_key", value, f"{reports_out.rstrip('/')}/{name}")


def complaint_history_job(spark: SparkSession, new_lines: DataFrame, table_root: str, first_load: bool = False) -> str:
    """Add newer export files to the stored history of all complaints; new snapshot."""
    earlier = None if first_load else read_current(spark, table_root)
    return write_snapshot(history.complaint_history(C.clean_records(new_lines), earlier), table_root)


def _without_malformed(lines: DataFrame, quarantine_out: str) -> DataFrame:
    """Write the malformed records to their own table and return the others; the lines are parsed once."""
    parsed = stored(C.parsed_records(lines), "parsed-records")
    C.quarantine_parsed(parsed).write.mode("errorifexists").parquet(quarantine_out)
    return C.well_formed(parsed)


def clean_export_job(
    spark: SparkSession, lines_path: str | DataFrame, out: str, quarantine_out: str | None = None
) -> DataFrame:
    """Write the clean records as a new Parquet table; with ``quarantine_out``, malformed ones go there instead."""
    lines = _lines(spark, lines_path)
    parsed = _without_malformed(lines, quarantine_out) if quarantine_out else C.parsed_records(lines)
    C.clean_fields(parsed).select(*C.CLEAN_COLUMNS).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def quarantine_job(spark: SparkSession, lines_path: str | DataFrame, quarantine_out: str, rest_out: str) -> DataFrame:
    """Write malformed records to their own table and the rest, unchanged, to another.

    The rest keeps its record text and parsed fields; ``clean_fields`` turns
    it into clean records.
    """
    _without_malformed(_lines(spark, lines_path), quarantine_out).write.mode("errorifexists").parquet(rest_out)
    return spark.read.parquet(rest_out)


# --- metrics store ---------------------------------------------------------

def _current_store(spark: SparkSession, store_root: str) -> DataFrame:
    return read_current(spark, store_root).select(*metrics.STORE_COLUMNS)


def publish_store(store: DataFrame, store_root: str) -> str:
    """Write a store as a new snapshot; return its path.

    Rows are sorted by row key within each file, so the Parquet min/max
    statistics let a key-prefix scan skip row groups.  The snapshot is not
    partitioned by kind: an empty store must still leave a file behind to
    mark its version.
    """
    return write_snapshot(metrics.sorted_store(store), store_root)


def reset_metrics(spark: SparkSession, store_root: str) -> str:
    """Start the store afresh: publish an empty snapshot as the current one.

    Earlier snapshots are left in place, so a reset can be undone by
    reading an older version.
    """
    return publish_store(metrics.empty_store(spark), store_root)


def _upsert(incoming: DataFrame, store_root: str) -> str:
    """Upsert store rows with a load order; only buckets that hold one of their keys are written anew."""
    return update_by_key(incoming, store_root, "row_key", lambda store, new: metrics.upsert_metrics(store, new, order="_order"))


def load_tuples_job(spark: SparkSession, tuples: DataFrame, store_root: str, kind: str) -> str:
    """Upsert the tuple lines of one kind into the current store; new snapshot."""
    return _upsert(metrics.tuple_store_rows(tuples, kind), store_root)


def load_report_folder_job(spark: SparkSession, folder: str, store_root: str) -> str:
    """Load a folder of report text, all four kinds, into the current store; new snapshot."""
    return _upsert(metrics.all_store_rows(read_report_texts(spark, folder)), store_root)


def refresh_metrics_job(spark: SparkSession, lines_path: str | DataFrame, store_root: str, run_time: Column | None = None) -> str:
    """Compute the four reports from one scan and upsert them; new snapshot."""
    store = _current_store(spark, store_root)
    return publish_store(refresh.refresh_metrics(_lines(spark, lines_path), store, run_time), store_root)


def refresh_metrics_from_clean_job(
    spark: SparkSession, lines_path: str | DataFrame, store_root: str, run_time: Column | None = None
) -> str:
    store = _current_store(spark, store_root)
    clean = C.clean_records(_lines(spark, lines_path))
    return publish_store(refresh.refresh_metrics_from_clean(clean, store, run_time), store_root)


def chart_data_job(spark: SparkSession, store_root: str, out: str) -> None:
    """Write the values of the four charts of the current store, each as a table of its own under ``out``."""
    for name, data in charts.all_charts(_current_store(spark, store_root)).items():
        data.write.mode("errorifexists").parquet(f"{out.rstrip('/')}/{name}")


def charts_from_exports_job(spark: SparkSession, folder: str, out: str) -> None:
    """From a folder of CSV export files to the data of all charts, by way of a new store at ``<out>/store``."""
    store_root = f"{out.rstrip('/')}/store"
    reset_metrics(spark, store_root)
    refresh_metrics_from_clean_job(spark, read_exports(spark, folder), store_root)
    chart_data_job(spark, store_root, f"{out.rstrip('/')}/charts")


REPORT_JOBS = {
    "year": complaints_per_year_bucket_job,
    "type": complaint_types_bucket_job,
    "status": resolution_status_bucket_job,
    "trend": type_trends_bucket_job,
}


def refresh_metrics_via_text_job(spark: SparkSession, lines_path: str | DataFrame, text_root: str, store_root: str) -> str:
    """The text route: four tuple-text folders, then the four loaders, one snapshot."""
    store = _current_store(spark, store_root)
    loaded = []
    for kind, job in REPORT_JOBS.items():
        folder = f"{text_root.rstrip('/')}/{kind}"
        job(spark, lines_path, folder)
        loaded.append(metrics.tuple_store_rows(read_tuple_text(spark, folder, kind), kind))
    incoming = loaded[0]
    for more in loaded[1:]:
        incoming = incoming.unionByName(more)
    return publish_store(metrics.upsert_metrics(store, incoming, order="_order"), store_root)


# --- complaint table -------------------------------------------------------

def merge_export_job(spark: SparkSession, new_lines: DataFrame, table_root: str, first_load: bool = False) -> str:
    """Clean newly arrived export files and upsert them into the latest-version table.

    A file is merged whole; merging it again changes nothing.
    ``first_load`` starts the table from nothing instead of its current snapshot.
    """
    start = spark.createDataFrame([], versions.TABLE_SCHEMA) if first_load else None
    return update_by_key(C.clean_records(new_lines), table_root, "complaint_id", versions.merge_versions, start=start)


def export_file_audit_job(spark: SparkSession, lines_path: str | DataFrame, out: str) -> DataFrame:
    """Write the per-file summary and return the files whose header count is not 1."""
    summary = versions.export_file_summary(_lines(spark, lines_path))
    summary.write.mode("errorifexists").parquet(out)
    return versions.files_with_header_problems(spark.read.parquet(out))
