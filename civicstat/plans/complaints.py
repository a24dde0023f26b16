"""Queries over clean complaint records, each reading a tables folder.

Every query starts from the CSV-aware cleaning step
(:func:`civicstat.sources.clean.clean_records`) and adds its own
aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicstat.operators import analytics as A
from civicstat.operators import addresses, approx, graph, history, modeling, nearest, versions
from civicstat.scratch import stored
from civicstat.sources import clean as C
from civicstat.sources.tables import complaint_lines


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.clean_records(complaint_lines(spark, tables_dir))


def _latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.latest_complaint_versions(_clean(spark, tables_dir))


def clean_complaint_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.clean_complaint_export(complaint_lines(spark, tables_dir))


def quarantine_malformed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.quarantine_malformed_records(complaint_lines(spark, tables_dir))


def mean_resolution_days_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.mean_resolution_days_by_type(_clean(spark, tables_dir))


def mean_resolution_days_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.mean_resolution_days_by_year(_clean(spark, tables_dir))


def inspector_resolution_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.inspector_resolution_stats(_clean(spark, tables_dir))


def monthly_complaint_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.monthly_complaint_counts(_clean(spark, tables_dir))


def top_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.top_addresses(_clean(spark, tables_dir), 20)


def address_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.address_type_counts(_clean(spark, tables_dir))


def inspector_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.inspector_type_counts(_clean(spark, tables_dir))


def type_share_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.type_share_by_year(_clean(spark, tables_dir))


def type_year_over_year_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.type_year_over_year_change(_clean(spark, tables_dir))


def cumulative_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.cumulative_type_counts(_clean(spark, tables_dir))


def resolution_days_median_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.resolution_days_median_by_type(_clean(spark, tables_dir))


def resolution_rate_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.resolution_rate_by_type(_clean(spark, tables_dir))


def year_type_status_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.year_type_status_cube(_clean(spark, tables_dir))


def address_normalized_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.address_normalized_counts(_clean(spark, tables_dir))


def latest_complaint_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.latest_complaint_versions(_clean(spark, tables_dir))


def open_complaint_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.open_complaint_backlog(versions.latest_complaint_versions(_clean(spark, tables_dir)))


def conflicting_complaint_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.conflicting_complaint_versions(_clean(spark, tables_dir))


def complaint_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.complaint_arrival_lag(_clean(spark, tables_dir))


def exact_duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.exact_duplicate_lines(complaint_lines(spark, tables_dir))


def export_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.export_file_summary(complaint_lines(spark, tables_dir))


def approx_distinct_addresses_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_addresses_by_year(_clean(spark, tables_dir))


def approx_resolution_days_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_resolution_days_quantiles(_clean(spark, tables_dir))


def heavy_hitter_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.heavy_hitter_addresses(_clean(spark, tables_dir))


def address_variant_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.address_variant_groups(_clean(spark, tables_dir))


def resolution_days_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted days to resolution for open complaints, from a model trained on resolved ones."""
    return modeling.resolution_days_model(versions.latest_complaint_versions(_clean(spark, tables_dir)))


def complaint_volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next year's complaint count per type from its yearly trend."""
    return modeling.complaint_volume_forecast(_clean(spark, tables_dir))


def inspector_monthly_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per inspector and month, for staffing trends."""
    return A.inspector_monthly_workload(_clean(spark, tables_dir))


def open_complaint_aging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open complaints per type and age band at the latest export date."""
    return versions.open_complaint_aging(versions.latest_complaint_versions(_clean(spark, tables_dir)))


def complaint_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every complaint with the period in which it was valid."""
    return history.complaint_history(_clean(spark, tables_dir))


def _latest_with_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    position = {"latitude": 14, "longitude": 15}
    clean = C.clean_records(complaint_lines(spark, tables_dir), more=position)
    return versions.latest_complaint_versions(clean, tuple(position))


def complaint_hotspot_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complaints per map cell, and how far each neighbourhood stands out."""
    return history.complaint_hotspot_cells(_latest_with_position(spark, tables_dir))


def nearest_resolved_complaints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every open complaint, the three nearest resolved ones of its type."""
    return nearest.nearest_resolved_complaints(_latest_with_position(spark, tables_dir))


def monthly_open_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complaints opened, closed and still open per type and month."""
    return history.monthly_open_backlog(_latest(spark, tables_dir))


def repeat_address_complaints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses that draw complaints of the same type again within 30 days."""
    return history.repeat_address_complaints(_latest(spark, tables_dir))


def resolution_time_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of complaints still open after each number of days, per type."""
    return history.resolution_time_curve(_latest(spark, tables_dir), complaint_lines(spark, tables_dir))


def run_reports_on_clean_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven reports on clean records, which are cleaned and stored once."""
    clean = stored(C.clean_complaint_export(complaint_lines(spark, tables_dir)), "clean-complaints")
    return history.all_clean_reports(clean)


def misspelt_address_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses that differ only by a slip of the keyboard."""
    return addresses.misspelt_address_pairs(_latest(spark, tables_dir))


def already_open_at_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every complaint, how many others were still open at its address."""
    return addresses.already_open_at_address(_latest(spark, tables_dir))
