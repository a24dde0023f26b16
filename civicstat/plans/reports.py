"""Report queries over a tables folder.

Each function takes a ``SparkSession`` and the folder holding the raw
tables, and returns the report as a lazy DataFrame.  The job entry points
that also write the report files are in :mod:`civicstat.plans.jobs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstat.operators import reports as R
from civicstat.operators.prepare import BUCKET, DROP, split_lines
from civicstat.sources.complaint_frame import parse_complaint_lines
from civicstat.sources.tables import complaint_lines


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return complaint_lines(spark, tables_dir).select("line_id", "line")


def parse_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positional complaint frame, one row per physical line."""
    return parse_complaint_lines(_lines(spark, tables_dir))


def complaints_per_year_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.complaints_per_year(_lines(spark, tables_dir), DROP)


def complaints_per_year_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.complaints_per_year(_lines(spark, tables_dir), BUCKET)


def complaint_types_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.complaints_by_type(_lines(spark, tables_dir), DROP)


def complaint_types_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.complaints_by_type(_lines(spark, tables_dir), BUCKET)


def complaints_by_address_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.complaints_by_address(_lines(spark, tables_dir))


def resolution_status_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.resolution_status(_lines(spark, tables_dir), DROP)


def resolution_status_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.resolution_status(_lines(spark, tables_dir), BUCKET)


def avg_resolution_days_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.avg_resolution_days(_lines(spark, tables_dir), DROP)


def avg_resolution_days_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.avg_resolution_days(_lines(spark, tables_dir), BUCKET)


def inspector_workload_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.inspector_workload(_lines(spark, tables_dir))


def type_trends_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.type_trends(_lines(spark, tables_dir), DROP)


def type_trends_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.type_trends(_lines(spark, tables_dir), BUCKET)


def yearly_status_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.yearly_status_breakdown(_lines(spark, tables_dir))


def policy_reconciliation_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.policy_reconciliation_by_year(_lines(spark, tables_dir))


def top_complaint_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_complaint_types(_lines(spark, tables_dir), 10)


def complaint_resolution_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per physical line, whole days from complaint date to resolved date."""
    split = split_lines(_lines(spark, tables_dir))
    return split.select(
        "line_id",
        F.when(F.col("line") != "", F.get(F.col("_f"), 0)).alias("complaint_id"),
        R.resolution_days_column().cast("int").alias("resolution_days"),
    )
