"""Command line for the whole jobs.

Examples::

    python -m civicstat report complaints_per_year_drop --lines /data/complaint_lines.parquet --out /out/years
    python -m civicstat report complaint_types_bucket --text /data/exports --out /out/types
    python -m civicstat ingest --text /data/exports --out /data/complaint_lines.parquet
    python -m civicstat mean --lines /data/complaint_lines.parquet
    python -m civicstat refresh --lines /data/complaint_lines.parquet --store /stores/metrics
    python -m civicstat load --tuples /data/report_tuples.parquet --kind year --store /stores/metrics
    python -m civicstat load --text /data/report_texts --store /stores/metrics
    python -m civicstat clean --lines /data/complaint_lines.parquet --out /out/clean --quarantine /out/bad
    python -m civicstat audit --lines /data/complaint_lines.parquet --out /out/files

Every job writes to a new location; store jobs publish a new snapshot.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from civicstat.plans import jobs
from civicstat.sources.text_folders import read_exports

REPORTS = {
    "complaints_per_year_drop": jobs.complaints_per_year_drop_job,
    "complaint_types_drop": jobs.complaint_types_drop_job,
    "complaints_by_address_drop": jobs.complaints_by_address_drop_job,
    "resolution_status_drop": jobs.resolution_status_drop_job,
    "inspector_workload_drop": jobs.inspector_workload_drop_job,
    "type_trends_drop": jobs.type_trends_drop_job,
    "avg_resolution_days_drop": jobs.avg_resolution_days_drop_job,
    "complaints_per_year_bucket": jobs.complaints_per_year_bucket_job,
    "complaint_types_bucket": jobs.complaint_types_bucket_job,
    "resolution_status_bucket": jobs.resolution_status_bucket_job,
    "type_trends_bucket": jobs.type_trends_bucket_job,
}


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m civicstat", description=__doc__.split("\n")[0])
    sub = p.add_subparsers(dest="command", required=True)

    r = sub.add_parser("report", help="write one report to a new folder")
    r.add_argument("name", choices=sorted(REPORTS))
    source = r.add_mutually_exclusive_group(required=True)
    source.add_argument("--lines", help="complaint_lines Parquet table")
    source.add_argument("--text", help="folder of CSV export files")
    r.add_argument("--out", required=True, help="new output folder")

    i = sub.add_parser("ingest", help="write the lines of CSV export files as a Parquet table")
    i.add_argument("--text", required=True, help="folder of CSV export files")
    i.add_argument("--out", required=True)

    m = sub.add_parser("mean", help="print the mean resolution days ('Unknown' policy)")
    m.add_argument("--lines", required=True)

    f = sub.add_parser("refresh", help="upsert the four reports into the metrics store")
    f.add_argument("--lines", required=True)
    f.add_argument("--store", required=True, help="metrics store root")
    f.add_argument("--from-clean", action="store_true", help="count clean records instead of raw lines")
    f.add_argument("--via-text", help="folder for the tuple text of the text route")

    ld = sub.add_parser("load", help="load report tuple lines into the store")
    tuples = ld.add_mutually_exclusive_group(required=True)
    tuples.add_argument("--tuples", help="report_tuples Parquet table, of which one kind is loaded")
    tuples.add_argument("--text", help="folder of report texts in folders kind=year, kind=type ...; all are loaded")
    ld.add_argument("--kind", choices=["year", "type", "status", "trend"])
    ld.add_argument("--store", required=True)

    s = sub.add_parser("seed", help="publish a metrics table as the store's first snapshot")
    s.add_argument("--metrics", required=True, help="metrics_snapshot Parquet table")
    s.add_argument("--store", required=True)

    c = sub.add_parser("clean", help="write clean records (and quarantine malformed ones)")
    c.add_argument("--lines", required=True)
    c.add_argument("--out", required=True)
    c.add_argument("--quarantine", help="also write malformed records here and leave them out")

    g = sub.add_parser("charts", help="write the data of the four charts")
    origin = g.add_mutually_exclusive_group(required=True)
    origin.add_argument("--store", help="metrics store root")
    origin.add_argument("--text", help="folder of CSV export files, counted into a new store first")
    g.add_argument("--out", required=True)

    a = sub.add_parser("audit", help="per-file line summary; prints files with a header count other than 1")
    a.add_argument("--lines", required=True)
    a.add_argument("--out", required=True)
    return p


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    if args.command == "load" and bool(args.tuples) != bool(args.kind):
        parser().error("load needs --tuples with --kind, or --text")
    spark = SparkSession.builder.appName(f"civicstat-{args.command}").getOrCreate()
    if args.command == "report":
        REPORTS[args.name](spark, args.lines or read_exports(spark, args.text), args.out)
    elif args.command == "ingest":
        jobs.ingest_export_folder_job(spark, args.text, args.out)
    elif args.command == "mean":
        print(jobs.avg_resolution_days_bucket_job(spark, args.lines))
    elif args.command == "refresh":
        if args.via_text:
            print(jobs.refresh_metrics_via_text_job(spark, args.lines, args.via_text, args.store))
        elif args.from_clean:
            print(jobs.refresh_metrics_from_clean_job(spark, args.lines, args.store))
        else:
            print(jobs.refresh_metrics_job(spark, args.lines, args.store))
    elif args.command == "load" and args.text:
        print(jobs.load_report_folder_job(spark, args.text, args.store))
    elif args.command == "load":
        print(jobs.load_tuples_job(spark, spark.read.parquet(args.tuples), args.store, args.kind))
    elif args.command == "seed":
        print(jobs.publish_store(spark.read.parquet(args.metrics), args.store))
    elif args.command == "clean":
        jobs.clean_export_job(spark, args.lines, args.out, args.quarantine)
    elif args.command == "charts" and args.text:
        jobs.charts_from_exports_job(spark, args.text, args.out)
    elif args.command == "charts":
        jobs.chart_data_job(spark, args.store, args.out)
    elif args.command == "audit":
        for row in jobs.export_file_audit_job(spark, args.lines, args.out).collect():
            print(f"{row.export_file}\t{row.header_lines} header lines")


if __name__ == "__main__":
    main()
