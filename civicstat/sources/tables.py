"""Readers for the three raw tables of the complaint service.

Every table is a Parquet dataset named ``<name>.parquet`` inside a tables
folder.  Readers only declare the scan; column pruning and filter pushdown
are left to Catalyst, so a report that needs one column reads one column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

COMPLAINT_LINES = "complaint_lines"
REPORT_TUPLES = "report_tuples"
METRICS_SNAPSHOT = "metrics_snapshot"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def complaint_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Physical lines of the CSV exports: line_id, export_file, exported_at, line_no, line."""
    return read_table(spark, tables_dir, COMPLAINT_LINES)


def report_tuples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text lines written by earlier report runs, tagged with the loader kind."""
    return read_table(spark, tables_dir, REPORT_TUPLES)


def metrics_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current keyed metrics store, one row per row key."""
    return read_table(spark, tables_dir, METRICS_SNAPSHOT)
