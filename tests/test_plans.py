"""Physical plans: pushdown, pruning, one shuffle per report, no Python in the hot path."""

from __future__ import annotations

import pytest

from civicstat.plans import complaints as C
from civicstat.plans import metrics as M
from civicstat.plans import reports as R
from tests.conftest import data_dir

REPORTS = [
    R.complaints_per_year_drop, R.complaints_per_year_bucket, R.complaint_types_drop, R.complaint_types_bucket,
    R.complaints_by_address_drop, R.resolution_status_drop, R.resolution_status_bucket, R.inspector_workload_drop,
    R.type_trends_drop, R.type_trends_bucket, R.yearly_status_breakdown,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", REPORTS, ids=lambda q: q.__name__)
def test_report_reads_one_column_shuffles_once_and_stays_in_jvm(spark, query):
    df = query(spark, data_dir("sf0.001"))
    text = plan_text(df)
    assert "EvalPython" not in text
    assert text.count("Exchange hashpartitioning") == 1
    assert "ReadSchema: struct<line:string>" in text
    partial_and_final = text.count("HashAggregate")
    assert partial_and_final >= 2


def test_prefix_scan_is_pushed_to_parquet(spark):
    df = M.scan_metrics_prefix(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(row_key,trend#)" in text
    assert "EqualTo(kind,trend)" in text


def test_store_counts_read_the_lines_once(spark):
    df = M.refresh_metrics(spark, data_dir("sf0.001"))
    text = plan_text(df)
    assert text.count("complaint_lines.parquet") == 1


def test_clean_pipeline_has_no_python(spark):
    df = C.mean_resolution_days_by_type(spark, data_dir("sf0.001"))
    assert "EvalPython" not in plan_text(df)
