"""Versioned snapshots of a keyed table (the metrics store, the complaint table).

Each run writes a complete new snapshot under ``<root>/version=<id>``;
nothing is overwritten, so a failed or stopped run leaves every earlier
snapshot intact.  A snapshot counts once Spark has put its ``_SUCCESS`` file
there, which comes after all others; half-written ones are never read.  Every
attempt has a version id of its own, from batch jobs and streams alike, and
the current snapshot is the complete one with the greatest id.

:func:`update_by_key` writes only what changes: rows lie in buckets by a hash of
their key, and the snapshot is a list of the folders in which each bucket's
current rows are.  Buckets without new rows keep their folder.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civicstat.scratch import stored

#: Columns of a snapshot that lists buckets; one without rows has a single entry with a null bucket.
BUCKET_LIST = "bucket int, buckets int, folder string, table_schema string"


def new_version() -> str:
    """A version id that sorts after every earlier one and is unique per attempt."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def snapshot_path(root: str, version: str) -> str:
    return f"{root.rstrip('/')}/version={version}"


def write_snapshot(df: DataFrame, root: str, version: str | None = None, partition_by: str | None = None) -> str:
    """Write ``df`` as a new snapshot and return its path."""
    path = snapshot_path(root, version or new_version())
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return path


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Ids of the complete versions under ``root``, oldest first."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/version=*/_SUCCESS")
    found = done.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(done) or []
    return sorted(f.getPath().getParent().getName().removeprefix("version=") for f in found)


def latest_version(spark: SparkSession, root: str) -> str | None:
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def _bucket_list(spark: SparkSession, root: str) -> list:
    """The entries of the current snapshot if it lists buckets; their number is fixed when a table is first updated."""
    version = latest_version(spark, root)
    found = spark.read.parquet(snapshot_path(root, version)) if version else None
    return found.collect() if found and found.columns == StructType.fromDDL(BUCKET_LIST).names else []


def _read_buckets(spark: SparkSession, root: str, entries: list, schema: str) -> DataFrame:
    schema = StructType.fromDDL(schema)
    folders = [f"{root.rstrip('/')}/{e.folder}/bucket={e.bucket}" for e in entries]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot with the greatest committed version, without the version column."""
    if entries := _bucket_list(spark, root):
        return _read_buckets(spark, root, [e for e in entries if e.bucket is not None], entries[0].table_schema)
    return spark.read.parquet(snapshot_path(root, latest_version(spark, root)))


def update_by_key(
    incoming: DataFrame, root: str, key: str, merge: Callable[[DataFrame, DataFrame], DataFrame],
    buckets: int = 64, start: DataFrame | None = None,
) -> str:
    """Merge ``incoming`` into the current table and return the new snapshot's path.

    ``merge(current, incoming)`` gets the current rows of those buckets only that
    hold a key of ``incoming``, and returns their new rows.  A table without
    buckets is split into them by its first update; choose ``buckets`` so that one
    of them is a small part of a usual load.  ``start`` takes the place of the
    current table.  Until the new list is complete, the table stays as it was.
    """
    spark = incoming.sparkSession
    incoming = stored(incoming, "incoming")
    entries = _bucket_list(spark, root) if start is None else []
    count = entries[0].buckets if entries else buckets
    bucket = F.pmod(F.xxhash64(key), F.lit(count)).cast("int")
    if entries:
        touched = {r[0] for r in incoming.select(bucket).distinct().collect()}
        current = _read_buckets(spark, root, [e for e in entries if e.bucket in touched], entries[0].table_schema)
    else:
        touched, current = set(range(count)), read_current(spark, root) if start is None else start

    merged = merge(current, incoming).withColumn("bucket", bucket)
    version = new_version()
    folder = f"load={version}"
    merged.hint("rebalance", "bucket").sortWithinPartitions("bucket", key).write.partitionBy("bucket").parquet(f"{root.rstrip('/')}/{folder}")

    schema = merged.drop("bucket").schema.toDDL()
    written = spark.read.schema(merged.select("bucket").schema).parquet(f"{root.rstrip('/')}/{folder}").distinct()
    listed = [(e.bucket, count, e.folder, schema) for e in entries if e.bucket is not None and e.bucket not in touched]
    listed += [(r.bucket, count, folder, schema) for r in written.collect()]
    return write_snapshot(spark.createDataFrame(listed or [(None, count, None, schema)], BUCKET_LIST).coalesce(1), root, version)
