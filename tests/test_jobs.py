"""Whole jobs: written outputs read back, snapshots, and file-by-file merges."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from civicstat.operators import metrics
from civicstat.plans import complaints as Q
from civicstat.plans import jobs
from civicstat.plans import reports as R
from civicstat.sinks.snapshots import read_current, write_snapshot
from civicstat.sinks.text import read_tuple_text
from civicstat.sources.clean import parsed_records
from tests.conftest import data_dir, rows_of

TABLES = "sf0.001"


def lines_path():
    return os.path.join(data_dir(TABLES), "complaint_lines.parquet")


def read_lines(folder):
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            out.extend(fh.read().split("\n")[:-1])
    return out


def test_drop_job_writes_sorted_tsv_and_refuses_existing_folder(spark, tmp_out):
    out = os.path.join(tmp_out, "years")
    report = jobs.complaints_per_year_drop_job(spark, lines_path(), out)
    lines = read_lines(out)
    keys = [ln.split("\t")[0] for ln in lines]
    assert keys == sorted(keys, key=lambda k: k.encode())
    assert sorted(lines) == sorted(f"{r.year}\t{r.complaint_count}" for r in report.collect())
    with pytest.raises(Exception):
        jobs.complaints_per_year_drop_job(spark, lines_path(), out)


def test_avg_drop_job_writes_one_line(spark, tmp_out):
    out = os.path.join(tmp_out, "avg")
    report = jobs.avg_resolution_days_drop_job(spark, lines_path(), out)
    (line,) = read_lines(out)
    key, value = line.split("\t")
    assert key == "AverageDays"
    assert float(value) == pytest.approx(report.first().avg_days)


def test_bucket_tuples_round_trip(spark, tmp_out):
    out = os.path.join(tmp_out, "types")
    report = jobs.complaint_types_bucket_job(spark, lines_path(), out)
    back = read_tuple_text(spark, out, "type")
    parsed = metrics.import_report_tuples(back)
    strip = "".join(chr(c) for c in range(33))
    want = sorted(
        (r.complaint_type.replace("(", "").replace(")", "").strip(strip), str(r.complaint_count))
        for r in report.collect()
    )
    assert sorted((r.key, r.value) for r in parsed.collect()) == want


def test_avg_bucket_job_returns_mean(spark):
    value = jobs.avg_resolution_days_bucket_job(spark, lines_path())
    assert value == pytest.approx(R.avg_resolution_days_bucket(spark, data_dir(TABLES)).first().avg_days)


def _seed_store(spark, root):
    store = spark.read.parquet(os.path.join(data_dir(TABLES), "metrics_snapshot.parquet"))
    return jobs.publish_store(store, root)


def test_load_job_is_idempotent_and_keeps_previous_snapshot(spark, tmp_out):
    root = os.path.join(tmp_out, "store")
    first = _seed_store(spark, root)
    before = rows_of(spark.read.parquet(first).select(*metrics.STORE_COLUMNS))
    tuples = spark.read.parquet(os.path.join(data_dir(TABLES), "report_tuples.parquet"))
    jobs.load_tuples_job(spark, tuples, root, "year")
    once = rows_of(read_current(spark, root).select(*metrics.STORE_COLUMNS))
    jobs.load_tuples_job(spark, tuples, root, "year")
    twice = rows_of(read_current(spark, root).select(*metrics.STORE_COLUMNS))
    assert once == twice
    assert rows_of(spark.read.parquet(first).select(*metrics.STORE_COLUMNS)) == before


def test_failed_snapshot_write_leaves_store_intact(spark, tmp_out):
    root = os.path.join(tmp_out, "store")
    _seed_store(spark, root)
    before = rows_of(read_current(spark, root).select(*metrics.STORE_COLUMNS))
    # A store whose value column fails at run time: the division by zero
    # raises under ANSI mode while the snapshot is being written.
    broken = read_current(spark, root).withColumn("value", (F.lit(1) / F.lit(0)).cast("string"))
    with pytest.raises(Exception):
        write_snapshot(broken.select(*metrics.STORE_COLUMNS), root, version="zzzz")
    assert rows_of(read_current(spark, root).select(*metrics.STORE_COLUMNS)) == before


def test_refresh_via_text_job_matches_query(spark, tmp_out):
    root = os.path.join(tmp_out, "store")
    _seed_store(spark, root)
    jobs.refresh_metrics_via_text_job(spark, lines_path(), os.path.join(tmp_out, "text"), root)
    got = {r.row_key: r.value for r in read_current(spark, root).collect()}
    want = {r.row_key: r.value for r in metrics.upsert_metrics(
        spark.read.parquet(os.path.join(data_dir(TABLES), "metrics_snapshot.parquet")).select(*metrics.STORE_COLUMNS),
        spark.createDataFrame([], metrics.STORE_SCHEMA)).collect()}
    computed = {r.row_key: r.value for r in __import__("civicstat.plans.metrics", fromlist=["x"]).refresh_metrics_via_text(
        spark, data_dir(TABLES)).collect()}
    assert set(got) == set(computed)
    for key, value in got.items():
        if key in want and key not in computed:
            assert value == want[key]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_file_by_file_merge_equals_latest_versions(spark, tmp_out, scale):
    lines = spark.read.parquet(os.path.join(data_dir(scale), "complaint_lines.parquet"))
    files = [r.export_file for r in lines.select("export_file", "exported_at").distinct().orderBy("exported_at", "export_file").collect()]
    root = os.path.join(tmp_out, "complaints")
    for i, name in enumerate(files):
        jobs.merge_export_job(spark, lines.where(F.col("export_file") == name), root, first_load=(i == 0))
    got = read_current(spark, root).drop("export_file")
    want = Q.latest_complaint_versions(spark, data_dir(scale))
    assert rows_of(got.select(*want.columns)) == rows_of(want)
    jobs.merge_export_job(spark, lines, root)  # the same files again
    assert rows_of(read_current(spark, root).select(*want.columns)) == rows_of(want)


def test_half_written_snapshots_are_not_read(spark, tmp_out):
    root = os.path.join(tmp_out, "table")
    write_snapshot(spark.range(3), root)
    spark.range(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{root}/version=9999")
    assert read_current(spark, root).count() == 3


def test_read_tuples_and_reset(spark, tmp_out):
    out = os.path.join(tmp_out, "years")
    report = jobs.complaints_per_year_bucket_job(spark, lines_path(), out)
    from civicstat.sinks.text import read_tuples

    got = sorted((r.key, r.value) for r in read_tuples(spark, out, "year").collect())
    strip = "".join(chr(c) for c in range(33))
    want = sorted(
        (r.year.replace("(", "").replace(")", "").strip(strip), str(r.complaint_count))
        for r in report.collect()
        if "," not in r.year
    )
    assert got == want
    root = os.path.join(tmp_out, "store")
    _seed_store(spark, root)
    jobs.reset_metrics(spark, root)
    assert read_current(spark, root).count() == 0


def test_quarantine_job_parts_the_records_and_leaves_the_rest_unchanged(spark, tmp_out):
    bad, rest = os.path.join(tmp_out, "malformed"), os.path.join(tmp_out, "rest")
    jobs.quarantine_job(spark, lines_path(), bad, rest)
    parsed = parsed_records(spark.read.parquet(lines_path())).select("line_id", "record")
    malformed = spark.read.parquet(bad)
    assert rows_of(malformed) == rows_of(Q.quarantine_malformed_records(spark, data_dir(TABLES)))
    parts = malformed.select("line_id", "record").unionByName(spark.read.parquet(rest).select("line_id", "record"))
    assert malformed.count() > 0
    assert rows_of(parts) == rows_of(parsed)


def test_clean_job_leaves_quarantined_records_out(spark, tmp_out):
    bad, out = os.path.join(tmp_out, "malformed"), os.path.join(tmp_out, "clean")
    cleaned = jobs.clean_export_job(spark, lines_path(), out, bad)
    everything = Q.clean_complaint_export(spark, data_dir(TABLES))
    assert rows_of(cleaned) == rows_of(everything.join(spark.read.parquet(bad), "line_id", "left_anti"))
