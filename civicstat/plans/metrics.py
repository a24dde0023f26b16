"""Metrics-store queries over a tables folder: loaders, refreshes, scans,
audits and chart datasets.  Each returns the resulting DataFrame; writing a
new snapshot is done by :mod:`civicstat.plans.jobs`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstat.operators import charts, metrics, refresh
from civicstat.scratch import stored
from civicstat.sources.clean import clean_records
from civicstat.sources.tables import complaint_lines, metrics_snapshot, report_tuples


def _store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics_snapshot(spark, tables_dir).select(*metrics.STORE_COLUMNS)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return complaint_lines(spark, tables_dir).select("line_id", "line")


def import_report_tuples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.import_report_tuples(report_tuples(spark, tables_dir))


def load_tuples(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    """The whole store after loading every tuple line of one kind."""
    incoming = metrics.tuple_store_rows(report_tuples(spark, tables_dir), kind)
    return metrics.upsert_metrics(_store(spark, tables_dir), incoming, order="_order")


def load_year_tuples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_tuples(spark, tables_dir, "year")


def load_type_tuples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_tuples(spark, tables_dir, "type")


def load_status_tuples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_tuples(spark, tables_dir, "status")


def load_trend_tuples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_tuples(spark, tables_dir, "trend")


def refresh_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh.refresh_metrics(_lines(spark, tables_dir), _store(spark, tables_dir))


def refresh_metrics_from_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = clean_records(complaint_lines(spark, tables_dir))
    return refresh.refresh_metrics_from_clean(clean, _store(spark, tables_dir))


def refresh_metrics_via_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh.refresh_metrics_via_text(_lines(spark, tables_dir), _store(spark, tables_dir))


def metrics_drift_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh.metrics_drift_check(_lines(spark, tables_dir), _store(spark, tables_dir))


def scan_metrics_prefix(spark: SparkSession, tables_dir: str, kind: str = "trend") -> DataFrame:
    return metrics.scan_metrics(_store(spark, tables_dir), kind)


def metrics_value_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.metrics_value_audit(_store(spark, tables_dir))


def type_bar_chart_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.type_bar_chart_data(_store(spark, tables_dir))


def yearly_line_chart_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.yearly_line_chart_data(_store(spark, tables_dir))


def status_pie_chart_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.status_pie_chart_data(_store(spark, tables_dir))


def trend_area_chart_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.trend_area_chart_data(_store(spark, tables_dir))


def charts_from_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The values of all four charts, from a new store that is filled from the clean export."""
    clean = clean_records(complaint_lines(spark, tables_dir))
    store = stored(refresh.refresh_metrics_from_clean(clean, metrics.empty_store(spark)), "new-store")
    drawn = [data.select(F.lit(name).alias("chart"), "*") for name, data in charts.all_charts(store).items()]
    return reduce(DataFrame.unionByName, drawn)
