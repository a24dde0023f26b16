"""Refreshing the metrics store: agreement with the separate reports, idempotence."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from civicstat.operators import refresh
from civicstat.operators.metrics import STORE_COLUMNS
from civicstat.plans import metrics as M
from civicstat.plans import reports as R
from civicstat.sources.tables import complaint_lines, metrics_snapshot
from tests.brute_clean import clean
from tests.conftest import data_dir, rows_of



def run_time():
    return F.lit("2030-01-01 00:00:00").cast("timestamp")


def _expected_computed(spark, tables):
    rows = {}
    for kind, report, key in [
        ("year", R.complaints_per_year_bucket, "year"),
        ("type", R.complaint_types_bucket, "complaint_type"),
        ("status", R.resolution_status_bucket, "status"),
        ("trend", R.type_trends_bucket, "trend_key"),
    ]:
        for r in report(spark, tables).collect():
            rows[f"{kind}#{r[key]}"] = str(r["complaint_count"])
    return rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_refresh_equals_separate_reports(spark, scale):
    tables = data_dir(scale)
    lines = complaint_lines(spark, tables).select("line_id", "line")
    store = metrics_snapshot(spark, tables).select(*STORE_COLUMNS)
    result = {r.row_key: r for r in refresh.refresh_metrics(lines, store, run_time()).collect()}
    computed = _expected_computed(spark, tables)
    for key, value in computed.items():
        assert result[key].value == value
        assert str(result[key].written_at).startswith("2030-01-01")
    old = {r.row_key: r for r in store.collect()}
    for key, row in old.items():
        if key not in computed:
            assert result[key] == row
    assert set(result) == set(old) | set(computed)


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_refresh_is_idempotent(spark, scale):
    tables = data_dir(scale)
    lines = complaint_lines(spark, tables).select("line_id", "line")
    store = metrics_snapshot(spark, tables).select(*STORE_COLUMNS)
    once = refresh.refresh_metrics(lines, store, run_time())
    twice = refresh.refresh_metrics(lines, once, run_time())
    assert rows_of(once) == rows_of(twice)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_via_text_keys_are_stripped_and_trimmed(spark, scale):
    tables = data_dir(scale)
    result = {r.row_key: r for r in M.refresh_metrics_via_text(spark, tables).collect()}
    computed = _expected_computed(spark, tables)
    # Every computed key arrives with parentheses removed and the key trimmed.
    for key, value in computed.items():
        kind, k = key.split("#", 1)
        stripped = k.replace("(", "").replace(")", "").strip("".join(chr(c) for c in range(33)))
        target = result[f"{kind}#{stripped}"]
        if stripped == k:
            collisions = [kk for kk in computed if kk.split("#", 1)[0] == kind and
                          kk.split("#", 1)[1].replace("(", "").replace(")", "").strip("".join(chr(c) for c in range(33))) == stripped]
            assert target.value in {computed[c] for c in collisions}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_refresh_from_clean_counts(spark, scale):
    tables = data_dir(scale)
    recs = clean(os.path.join(tables, "complaint_lines.parquet"))
    want = Counter()
    for r in recs:
        dated = r["complaint_date"] != ""
        year = r["complaint_date"][6:10] if dated else "Unknown"
        want["year#" + year] += 1
        want["type#" + (r["complaint_type"] if dated else "Unknown")] += 1
        status = "Unknown" if not dated else ("Unresolved" if r["resolution"] == "" else "Resolved")
        want["status#" + status] += 1
        want["trend#" + (year + "#" + r["complaint_type"] if dated else "Unknown")] += 1
    result = {r.row_key: r.value for r in M.refresh_metrics_from_clean(spark, tables).collect()}
    for key, n in want.items():
        assert result[key] == str(n)
