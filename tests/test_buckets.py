"""Tables that are updated bucket by bucket."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from civicstat.sinks.snapshots import read_current, update_by_key, write_snapshot


def newest(current, incoming):
    both = current.withColumn("new", F.lit(0)).unionByName(incoming.withColumn("new", F.lit(1)))
    return both.groupBy("name").agg(F.max_by("value", "new").alias("value"))


def files(root):
    return {os.path.join(d, f) for d, _, names in os.walk(root) for f in names if "load=" in d and f.endswith(".parquet")}


def table(spark, rows):
    return spark.createDataFrame(rows, "name string, value int")


def test_only_buckets_with_new_keys_are_written(spark, tmp_out):
    write_snapshot(table(spark, [(f"k{i}", 0) for i in range(500)]), tmp_out)
    update_by_key(table(spark, [("k1", 1), ("new", 1)]), tmp_out, "name", newest, buckets=16)
    first = files(tmp_out)
    update_by_key(table(spark, [("k2", 2)]), tmp_out, "name", newest)
    written = files(tmp_out) - first
    assert len(first) >= 16 and len(written) == 1
    expected = {f"k{i}": 0 for i in range(500)} | {"k1": 1, "new": 1, "k2": 2}
    assert {r.name: r.value for r in read_current(spark, tmp_out).collect()} == expected
    update_by_key(table(spark, []), tmp_out, "name", newest)
    assert {r.name: r.value for r in read_current(spark, tmp_out).collect()} == expected


def test_stopped_load_leaves_the_table(spark, tmp_out):
    write_snapshot(table(spark, [("a", 0), ("b", 0)]), tmp_out)
    update_by_key(table(spark, [("a", 1)]), tmp_out, "name", newest, buckets=4)

    def broken(current, incoming):
        return newest(current, incoming).withColumn("value", F.when(F.col("name") == "a", F.raise_error("stopped").cast("int")).otherwise(F.col("value")))

    with pytest.raises(Exception, match="stopped"):
        update_by_key(table(spark, [("a", 2), ("b", 2)]), tmp_out, "name", broken).count()
    assert sorted(map(tuple, read_current(spark, tmp_out).collect())) == [("a", 1), ("b", 0)]


def test_empty_table_and_removed_rows(spark, tmp_out):
    update_by_key(table(spark, []), tmp_out, "name", newest, start=table(spark, []))
    assert read_current(spark, tmp_out).columns == ["name", "value"]
    update_by_key(table(spark, [("a", 1)]), tmp_out, "name", newest)
    assert read_current(spark, tmp_out).count() == 1
    update_by_key(table(spark, [("a", 1)]), tmp_out, "name", lambda current, incoming: current.limit(0))
    assert read_current(spark, tmp_out).count() == 0
