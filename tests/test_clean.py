"""The CSV-aware cleaning step against a plain-Python statement of its rules."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from civicstat.sources.clean import (
    CLEAN_COLUMNS,
    assemble_records,
    clean_complaint_export,
    quarantine_malformed_records,
)
from civicstat.sources.tables import complaint_lines
from tests.brute_clean import clean
from tests.conftest import data_dir, rows_of


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("chunk", [65536, 7])
def test_clean_matches_brute_force(spark, scale, chunk):
    tables = data_dir(scale)
    got = rows_of(clean_complaint_export(complaint_lines(spark, tables), chunk=chunk))
    expected = sorted(
        (tuple(r[c] for c in CLEAN_COLUMNS) for r in clean(os.path.join(tables, "complaint_lines.parquet"))),
        key=repr,
    )
    assert got == expected


def test_lines_in_any_order_and_files_over_many_tasks(spark):
    lines = complaint_lines(spark, data_dir("sf0.001"))
    expected = rows_of(clean_complaint_export(lines))
    for given in (lines.repartition(5), lines.repartitionByRange(40, "line_id"), lines.orderBy(F.desc("line_id"))):
        assert rows_of(clean_complaint_export(given)) == expected


def test_only_lines_of_multi_line_records_are_moved(spark):
    lines = complaint_lines(spark, data_dir("sf0.01"))
    plan = assemble_records(lines)._jdf.queryExecution().executedPlan().toString()
    assert "complaint_lines" not in plan  # the export was read once, when its blocks were stored
    single, multi = plan.split("ObjectHashAggregate", 1)
    assert "hashpartitioning" not in single.split("BroadcastExchange")[0]  # other records pass straight on
    assert "Filter (NOT (inside" in multi


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_quarantine_matches_brute_force(spark, scale):
    tables = data_dir(scale)
    got = rows_of(quarantine_malformed_records(complaint_lines(spark, tables), chunk=5))
    expected = []
    for r in clean(os.path.join(tables, "complaint_lines.parquet")):
        if r["_unclosed"]:
            reason = "unclosed_quote"
        elif r["_field_count"] < 14:
            reason = "short_row"
        elif r["_field_count"] > 16:
            reason = "too_many_fields"
        else:
            continue
        expected.append((r["line_id"], r["_export_file"], reason, r["_field_count"], r["_record"]))
    assert got == sorted(expected, key=repr)


def test_comma_that_ends_an_unclosed_quote_starts_no_field(spark):
    texts = {"a.csv": '1,Noise,"left open,', "b.csv": '1,Noise,', "c.csv": '1,"a,b",c'}  # made up for the test
    rows = [(i, name, None, 1, text) for i, (name, text) in enumerate(texts.items())]
    lines = spark.createDataFrame(rows, "line_id long, export_file string, exported_at timestamp, line_no long, line string")
    found = {r.export_file: (r.reason, r.field_count) for r in quarantine_malformed_records(lines).collect()}
    assert found == {"a.csv": ("unclosed_quote", 3), "b.csv": ("short_row", 3), "c.csv": ("short_row", 3)}
