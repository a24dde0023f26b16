"""The command line runs the jobs against the session in use."""

from __future__ import annotations

import os

from civicstat.__main__ import main
from civicstat.plans.metrics import charts_from_exports
from civicstat.sinks.snapshots import committed_versions, read_current
from civicstat.sources.clean import clean_complaint_export
from civicstat.sources.tables import complaint_lines
from tests.conftest import data_dir


def test_cli_jobs(spark, tmp_out, capsys):
    tables = data_dir("sf0.001")
    lines = os.path.join(tables, "complaint_lines.parquet")
    main(["report", "complaints_per_year_drop", "--lines", lines, "--out", os.path.join(tmp_out, "years")])
    assert os.path.exists(os.path.join(tmp_out, "years", "_SUCCESS"))
    store = os.path.join(tmp_out, "store")
    main(["seed", "--metrics", os.path.join(tables, "metrics_snapshot.parquet"), "--store", store])
    main(["refresh", "--lines", lines, "--store", store])
    main(["load", "--tuples", os.path.join(tables, "report_tuples.parquet"), "--kind", "trend", "--store", store])
    assert len(committed_versions(spark, store)) == 3
    assert read_current(spark, store).count() > 0
    main(["charts", "--store", store, "--out", os.path.join(tmp_out, "charts")])
    assert len(os.listdir(os.path.join(tmp_out, "charts"))) == 4
    main(["mean", "--lines", lines])
    main(["audit", "--lines", lines, "--out", os.path.join(tmp_out, "audit")])
    printed = capsys.readouterr().out.strip().splitlines()
    mean_line = [x for x in printed if "header lines" not in x and "version=" not in x][-1]
    assert float(mean_line) > 0


def test_charts_from_a_folder_of_exports(spark, tmp_out):
    os.makedirs(os.path.join(tmp_out, "exports"))
    with open(os.path.join(tmp_out, "exports", "june.csv"), "w") as export:  # made up for the test
        export.write("COMPLAINT ID,COMPLAINT TYPE,ADDRESS\n1,Noise,A,,,,,,,1/2/2020,,,done,1/3/2020\n2,Noise,A,,,,,,,,,,,\n")
    main(["charts", "--text", os.path.join(tmp_out, "exports"), "--out", os.path.join(tmp_out, "new")])
    read = lambda name: sorted(map(tuple, spark.read.parquet(os.path.join(tmp_out, "new", "charts", name)).collect()))
    assert read("ComplaintsPerYear") == [("Complaints", "2020", 1)]
    assert read("ComplaintTrends") == [("Noise", "2020", 1)]
    assert read("ResolvedVsUnresolved") == [("", "Resolved", 1), ("", "Unknown", 1)]


def test_chart_query_adds_up_to_the_clean_records(spark):
    tables = data_dir("sf0.001")
    drawn = charts_from_exports(spark, tables).groupBy("chart").sum("complaint_count").collect()
    clean = clean_complaint_export(complaint_lines(spark, tables))
    records, dated = clean.count(), clean.where("complaint_date <> ''").count()
    assert dict(map(tuple, drawn)) == {
        "TopComplaintTypes": records, "ResolvedVsUnresolved": records, "ComplaintsPerYear": dated, "ComplaintTrends": dated,
    }
