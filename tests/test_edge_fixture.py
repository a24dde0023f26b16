"""Hand-checked edge cases for the report policies and the cleaning step.

The lines below are made up for the test: two headers, twelve records with
padding, short rows, odd dates, a quoted comma, parentheses and a blank
line.  Expected counts were worked out by hand from the rules.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from civicstat.operators import reports
from civicstat.operators.analytics import mean_resolution_days_by_type
from civicstat.operators.prepare import BUCKET, DROP
from civicstat.operators.reports import type_trends
from civicstat.sources.clean import clean_complaint_export, clean_records

HEADER = "COMPLAINT ID,COMPLAINT TYPE,ADDRESS,C3,C4,C5,C6,C7,INSPECTOR,COMPLAINT DATE,C10,C11,RESOLUTION,RESOLVED DATE,C14"
LINES = [
    HEADER,
    "1,Noise,1 MAIN ST,,,,,,7,01/10/2020,,,Closed,01/15/2020,x",
    "2,Noise,1 MAIN ST,,,,,,7,03/01/2020,,,,,x",
    "3,Dust,2 OAK AVE,,,,,,8,06/01/2021,,,,,",
    "4, Dust , 2 OAK AVE ,,,,,, ,06/10/2021,,,Closed,06/08/2021,x",
    "5,Odor,3 ELM RD,,,,,,,,,,Closed,02/01/2021,x",
    "6,Odor",
    "7,Odor,3 ELM RD,,,,,,9,2021-07-04,,,Closed,07/05/2021,x",
    "8,Noise,4 PINE CT,,,,,,9,02/30/2021,,,Closed,03/05/2021,x",
    "9,Noise,4 PINE CT,,,,,,9,05/01/2021 10:30,,,Closed,05/02/2021 08:00,x",
    '10,"Spill, Oil",5 LAKE DR,,,,,,7,08/01/2021,,,Closed,08/03/2021,x',
    "11,Waste (Bulk),,,,,,,8,09/01/2021,,, ,09/11/2021,x",
    "12,,6 HILL ST,,,,,,8,1/2/2020/9,,,Closed,01/04/2020,x",
    "",
    HEADER,
]

EXPECTED = {
    ("year", DROP): {"2020": 3, "2021": 4, "2021 10:30": 1},
    ("year", BUCKET): {"2020": 2, "2021": 4, "2021 10:30": 1, "Unknown": 6},
    ("type", DROP): {"Noise": 4, "Dust": 2, "Odor": 3, '"Spill': 1, "Waste (Bulk)": 1, "": 1},
    ("type", BUCKET): {"Noise": 4, "Dust": 1, " Dust ": 1, "Odor": 1, '"Spill': 1, "Waste (Bulk)": 1, "": 1, "Unknown": 3},
    ("address", DROP): {"1 MAIN ST": 2, "2 OAK AVE": 2, "3 ELM RD": 2, "4 PINE CT": 2, 'Oil"': 1, "": 1, "6 HILL ST": 1},
    ("status", DROP): {"Resolved": 7, "Unresolved": 3},
    ("status", BUCKET): {"Resolved": 6, "Unresolved": 4, "Unknown": 3},
    ("inspector", DROP): {"Inspector 7": 2, "Inspector 8": 3, "Inspector 9": 3, "Inspector  ": 1},
    ("trend", DROP): {"2020#Noise": 2, "2020#": 1, "2021#Dust": 1, "2021# Dust ": 1, "2021#Noise": 1,
                      "2021 10:30#Noise": 1, "2021#Waste (Bulk)": 1},
    ("trend", BUCKET): {"2020#Noise": 2, "2021#Dust": 1, "2021# Dust ": 1, "2021#Noise": 1, "2021 10:30#Noise": 1,
                        "2021#Waste (Bulk)": 1, "Unknown#Odor": 1, 'Unknown#"Spill': 1, "Unknown#": 1, "Unknown": 3},
}


@pytest.fixture(scope="module")
def lines(spark):
    t = dt.datetime(2022, 1, 1)
    rows = [(i + 1, "edge.csv", t, i + 1, line) for i, line in enumerate(LINES)]
    return spark.createDataFrame(rows, "line_id long, export_file string, exported_at timestamp, line_no long, line string")


def _report(lines, kind, policy):
    if kind == "year":
        return reports.complaints_per_year(lines, policy), "year"
    if kind == "type":
        return reports.complaints_by_type(lines, policy), "complaint_type"
    if kind == "address":
        return reports.complaints_by_address(lines), "address"
    if kind == "status":
        return reports.resolution_status(lines, policy), "status"
    if kind == "inspector":
        return reports.inspector_workload(lines), "inspector"
    return reports.type_trends(lines, policy), "trend_key"


@pytest.mark.parametrize("kind,policy", sorted(EXPECTED))
def test_report_counts(lines, kind, policy):
    df, key = _report(lines, kind, policy)
    assert {r[key]: r.complaint_count for r in df.collect()} == EXPECTED[(kind, policy)]


@pytest.mark.parametrize("policy", [DROP, BUCKET])
def test_mean_days(lines, policy):
    (row,) = reports.avg_resolution_days(lines, policy).collect()
    assert row.avg_days == pytest.approx(19 / 6)


def test_mean_days_edge_values(spark):
    schema = "line_id long, line string"
    empty = spark.createDataFrame([], schema)
    assert reports.avg_resolution_days(empty, DROP).count() == 0
    assert reports.avg_resolution_days(empty, BUCKET).first().avg_days == 0.0
    unparsable = spark.createDataFrame([(1, "1,A,X,,,,,,7,N/A,,,Closed,TBD,x")], schema)
    assert reports.avg_resolution_days(unparsable, DROP).count() == 0
    assert reports.avg_resolution_days(unparsable, BUCKET).first().avg_days == 0.0


def test_bucket_counts_add_up_to_lines_read(lines):
    non_header = sum(1 for line in LINES if not line.startswith("COMPLAINT ID"))
    for kind in ("year", "type", "status", "trend"):
        df, _ = _report(lines, kind, BUCKET)
        assert df.agg(F.sum("complaint_count")).first()[0] == non_header


def test_cleaning(lines):
    cleaned = clean_complaint_export(lines, chunk=4)
    rows = {r.complaint_id: r for r in cleaned.collect()}
    assert len(rows) == 12
    assert rows["10"].complaint_type == "Spill, Oil"
    assert rows["4"].complaint_type == "Dust" and rows["4"].inspector == ""
    assert rows["8"].complaint_date == "" and rows["7"].complaint_date == "" and rows["12"].complaint_date == ""
    assert rows["9"].complaint_date == "05/01/2021" and rows["9"].resolved_date == "05/02/2021"
    per_type = mean_resolution_days_by_type(clean_records(lines, chunk=4))
    total = per_type.agg(F.sum(F.col("avg_days") * F.col("n")), F.sum("n")).first()
    assert (total[0], total[1]) == (16.0, 5)


def test_trend_keys_are_unique(spark):
    texts = ["1,b,,,,,,,,1/1/2021#a", "2,a#b,,,,,,,,1/1/2021", "3,b,,,,,,,,1/1/2020#c", "4"]  # made up for the test
    lines = spark.createDataFrame([(t,) for t in texts], "line string")
    found = sorted(map(tuple, type_trends(lines, "bucket").select("trend_key", "year", "complaint_type", "complaint_count").collect()))
    assert found == [("2020#c#b", "2020#c", "b", 1), ("2021#a#b", "2021", "a#b", 2), ("Unknown", None, None, 1)]
