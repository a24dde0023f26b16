"""Per-step helpers agree with the reports built from them."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from civicstat.operators.charts import type_bar_chart_data
from civicstat.operators.prepare import BUCKET, DROP, drop_headers, split_lines, with_resolution_days, with_status, with_year
from civicstat.plans import metrics as M
from civicstat.plans import reports as R
from civicstat.sources.tables import complaint_lines, metrics_snapshot
from tests.conftest import data_dir


def test_with_year_and_status_match_reports(spark):
    d = data_dir("odd")
    rows = drop_headers(split_lines(complaint_lines(spark, d)), BUCKET)
    years = Counter(r.year for r in with_year(rows, BUCKET).select("year").collect())
    assert years == {r.year: r.complaint_count for r in R.complaints_per_year_bucket(spark, d).collect()}
    statuses = Counter(r.status for r in with_status(rows).select("status").collect())
    assert sum(statuses.values()) == rows.count()
    drop_years = with_year(split_lines(complaint_lines(spark, d)), DROP)
    assert drop_years.where(F.col("year").isNotNull()).count() >= R.complaints_per_year_drop(spark, d).agg(
        F.sum("complaint_count")
    ).first()[0]


def test_with_resolution_days_matches_per_line_query(spark):
    d = data_dir("sf0.001")
    days = with_resolution_days(split_lines(complaint_lines(spark, d))).select("line_id", "days")
    want = {r.line_id: r.resolution_days for r in R.complaint_resolution_days(spark, d).collect()}
    assert {r.line_id: r.days for r in days.collect()} == want


def test_type_chart_top_n_is_a_prefix(spark):
    d = data_dir("sf0.001")
    store = metrics_snapshot(spark, d)
    full = [tuple(r) for r in M.type_bar_chart_data(spark, d).collect()]
    assert [tuple(r) for r in type_bar_chart_data(store, top_n=5).collect()] == full[:5]
