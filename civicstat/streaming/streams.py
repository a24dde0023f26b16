"""Structured Streaming versions of the store and complaint-table jobs.

Export files land in a folder as they are produced (one Parquet file per
export, columns of ``complaint_lines``).  Each stream reads that folder
with ``maxFilesPerTrigger`` so files are taken in arrival order, keeps its
progress in a checkpoint folder, and survives restarts:

* Aggregations keep their running totals in Spark's state store, and every
  batch puts the totals it changed in place of the published ones.
* Complaints are merged with a count for each export file.
* Tables are published as snapshots, each attempt in a folder of its own.

A batch that runs again after a stop therefore gives the same table, whether
or not its first attempt was published, and a new checkpoint over an existing
table reads the landing folder again without counting anything twice.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from civicstat.functions.text import lenient_date
from civicstat.operators import metrics, refresh, versions
from civicstat.operators.prepare import (
    BUCKET,
    UNKNOWN,
    bucket_undated,
    drop_headers,
    f,
    split_lines,
    status_text,
    undated,
    year_text,
)
from civicstat.sinks.snapshots import latest_version, snapshot_path, update_by_key, write_snapshot
from civicstat.sources import clean as C
from civicstat.sources.complaint_frame import COMPLAINT_DATE, TYPE

LINES_SCHEMA = "line_id bigint, export_file string, exported_at timestamp, line_no bigint, line string"


def read_export_stream(
    spark: SparkSession, landing: str, files_per_batch: int | None = None, bytes_per_batch: int = 256 << 20
) -> DataFrame:
    """Export lines as a stream, files taken in arrival order.

    A batch takes the files that have arrived, up to ``bytes_per_batch`` and one at
    least, so many small files that wait together are not a batch each.
    ``files_per_batch`` limits their number instead.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", bytes_per_batch)
    return spark.readStream.schema(LINES_SCHEMA).option(*limit).parquet(landing)


def _put_totals(batch: DataFrame, root: str, keys: list[str], total: str) -> None:
    """Publish the table under ``root`` with the totals of ``batch`` in place of its own."""
    version = latest_version(batch.sparkSession, root)
    if version is not None:
        # With the schema given, no job has to look for it.
        current = batch.sparkSession.read.schema(batch.schema).parquet(snapshot_path(root, version))
        both = current.withColumn("_new", F.lit(0)).unionByName(batch.withColumn("_new", F.lit(1)))
        batch = both.groupBy(*keys).agg(F.max_by(total, "_new").alias(total))
    write_snapshot(batch, root)


def _run(query_df: DataFrame, checkpoint: str, mode: str, handler, once: bool) -> StreamingQuery:
    writer = query_df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _run_totals(totals: DataFrame, checkpoint: str, mode: str, handler, once: bool) -> StreamingQuery:
    """Run a stream of totals with one partition for each core, if the session has more.

    Every batch writes the state of every partition, also of those without a new
    total, and what crosses the network is one row for each key and task.  A stream
    keeps the number of partitions it was first started with.
    """
    spark, name = totals.sparkSession, "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, min(int(before), spark.sparkContext.defaultParallelism))
    try:
        return _run(totals, checkpoint, mode, handler, once)
    finally:
        spark.conf.set(name, before)


# --- complaints per year, 'Unknown' policy --------------------------------

def yearly_keys(lines: DataFrame) -> DataFrame:
    """The bucket-policy year of every non-header line."""
    return drop_headers(split_lines(lines), BUCKET).select(year_text(BUCKET).alias("year"))


def start_yearly_counts(lines: DataFrame, checkpoint: str, out_root: str, once: bool = True) -> StreamingQuery:
    """Keep complaints-per-year counts current; each batch publishes the full table."""
    counts = yearly_keys(lines).groupBy("year").agg(F.count(F.lit(1)).alias("complaint_count"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_snapshot(batch, out_root)

    return _run_totals(counts, checkpoint, "complete", publish, once)


# --- metrics store ---------------------------------------------------------

def _store_keys(lines: DataFrame) -> DataFrame:
    """One ``(kind, key)`` row per non-header line and kind, under the bucket rules."""
    rows = drop_headers(split_lines(lines), BUCKET)
    year = year_text(BUCKET)
    keys = F.array(
        F.struct(F.lit("year").alias("kind"), year.alias("key")),
        F.struct(F.lit("type").alias("kind"), bucket_undated(f(TYPE)).alias("key")),
        F.struct(F.lit("status").alias("kind"), bucket_undated(status_text()).alias("key")),
        F.struct(
            F.lit("trend").alias("kind"),
            F.when(undated(), F.lit(UNKNOWN)).otherwise(F.concat(year, F.lit("#"), f(TYPE))).alias("key"),
        ),
    )
    return rows.select(F.explode(keys).alias("k")).select("k.kind", "k.key")


def seed_store(store: DataFrame, store_root: str) -> str:
    """Publish the store that a stream is to keep current."""
    return write_snapshot(metrics.sorted_store(store), store_root)


def start_metrics_refresh(lines: DataFrame, checkpoint: str, store_root: str, once: bool = True) -> StreamingQuery:
    """Upsert year, type, status and trend totals into the store after every batch.

    Only the keys whose totals changed in a batch are upserted; totals are
    kept in the state store, so they are counts over all lines so far.
    """
    totals = _store_keys(lines).groupBy("kind", "key").agg(F.count(F.lit(1)).alias("complaint_count"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        update_by_key(refresh.shape_counts(batch, F.current_timestamp()), store_root, "row_key", metrics.upsert_metrics)

    return _run_totals(totals, checkpoint, "update", upsert, once)


# --- latest complaint versions --------------------------------------------

def start_complaint_merge(
    lines: DataFrame, checkpoint: str, table_root: str, quarantine_root: str, once: bool = True
) -> StreamingQuery:
    """Clean each arriving batch of export files and upsert it into the complaint table.

    Malformed records of each batch are also written to the quarantine
    table.  The table root must hold a base snapshot (see
    :func:`seed_complaint_table`).
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        # The batch's records feed two writes; parse them once.
        parsed = C.parsed_records(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # A retried batch may write its quarantine rows twice; they are
            # identical, and read_quarantine removes the repeats.
            C.quarantine_parsed(parsed).write.mode("errorifexists").parquet(
                f"{quarantine_root.rstrip('/')}/batch={batch_id:012d}-{uuid.uuid4().hex[:8]}"
            )
            update_by_key(C.clean_fields(parsed), table_root, "complaint_id", versions.merge_versions)
        finally:
            parsed.unpersist()

    return _run(lines, checkpoint, "append", merge, once)


def read_quarantine(spark: SparkSession, quarantine_root: str) -> DataFrame:
    """All quarantined records written by the complaint-merge stream."""
    return spark.read.parquet(quarantine_root).drop("batch").distinct()


def seed_complaint_table(spark: SparkSession, table_root: str) -> str:
    """An empty base snapshot for a streamed complaint table."""
    return write_snapshot(spark.createDataFrame([], versions.TABLE_SCHEMA), table_root)


# --- windowed counts by export day -----------------------------------------

def start_type_counts_by_export_day(lines: DataFrame, checkpoint: str, out_root: str, once: bool = True) -> StreamingQuery:
    """Records per UTC export day and type (undated lines as ``Unknown``).

    Files may arrive in any order and however late, so no day is ever closed;
    the state holds one number for each day and type.
    """
    rows = drop_headers(split_lines(lines), BUCKET).select("exported_at", bucket_undated(f(TYPE)).alias("complaint_type"))
    counts = (
        rows.groupBy(F.window("exported_at", "1 day"), "complaint_type")
        .agg(F.count(F.lit(1)).alias("complaint_count"))
        .select(F.col("window.start").alias("window_start"), "complaint_type", "complaint_count")
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        _put_totals(batch, out_root, ["window_start", "complaint_type"], "complaint_count")

    return _run_totals(counts, checkpoint, "update", upsert, once)


# --- daily counts by complaint date with a lateness watermark -------------

def start_daily_complaints(
    lines: DataFrame, checkpoint: str, out_root: str, lateness: str = "30 days", once: bool = True
) -> StreamingQuery:
    """Complaints per complaint day, current after every batch.

    The event time is the leniently parsed complaint date, as midnight UTC.  A
    record whose day is older than the latest one seen minus ``lateness`` is
    dropped as late.  A complaint dated after the day of its export is mistyped;
    it is left out, or it would make all later records late.
    """
    # Exploding the one field keeps the filter on its day from splitting the line again for every part of the date.
    rows = drop_headers(split_lines(lines), BUCKET).select("exported_at", F.explode(F.array(f(COMPLAINT_DATE))).alias("date"))
    day = F.unix_date(lenient_date("date"))
    dated = rows.select("exported_at", day.alias("day")).where(F.col("day") * 86_400 <= F.unix_seconds("exported_at"))
    daily = (
        dated.select(F.timestamp_seconds(F.col("day") * 86_400).alias("complaint_ts"))
        .withWatermark("complaint_ts", lateness)
        .groupBy("complaint_ts")
        .agg(F.count(F.lit(1)).alias("complaint_count"))
        .select(F.date_from_unix_date((F.unix_seconds("complaint_ts") / 86_400).cast("int")).alias("complaint_day"), "complaint_count")
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        _put_totals(batch, out_root, ["complaint_day"], "complaint_count")

    return _run_totals(daily, checkpoint, "update", upsert, once)
