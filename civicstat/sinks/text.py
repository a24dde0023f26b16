"""Text outputs of the report jobs and their re-import.

Reports are written either as sorted ``key<TAB>value`` lines or as unordered
``(key,count)`` lines that the store loaders read back.  Writes never
replace an existing folder: Spark's default save mode fails if the target
exists, so a rerun must pick a new location.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_tsv(report: DataFrame, key: str, value: str | Column, path: str) -> None:
    """Write ``key<TAB>value`` lines in key order to a new folder.

    The global order comes from a range-partitioned sort, so every part file
    holds one key range and the files concatenate in order.
    """
    v = F.col(value) if isinstance(value, str) else value
    lines = report.orderBy(key).select(F.concat_ws("\t", F.col(key), v.cast("string")).alias("value"))
    lines.write.mode("errorifexists").text(path)


def write_tuples(report: DataFrame, key: str, count: str, path: str) -> None:
    """Write unordered ``(key,count)`` lines to a new folder."""
    report.select(F.format_string("(%s,%d)", F.col(key), F.col(count)).alias("value")).write.mode(
        "errorifexists"
    ).text(path)


def read_tuple_text(spark: SparkSession, path: str, kind: str, loaded_at: Column | None = None) -> DataFrame:
    """Read ``(key,count)`` text written by :func:`write_tuples` as tuple rows.

    Returns the columns the store loaders expect: ``tuple_id, kind,
    source_file, loaded_at, line_no, line``.  Within one load, lines are
    ordered by file and by position in the file.
    """
    ts = loaded_at if loaded_at is not None else F.current_timestamp()
    raw = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("source_file"),
        F.monotonically_increasing_id().alias("line_no"),
    )
    return raw.select(
        F.col("line_no").alias("tuple_id"),
        F.lit(kind).alias("kind"),
        "source_file",
        ts.cast("timestamp").alias("loaded_at"),
        "line_no",
        "line",
    )


def read_tuples(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Import ``(key,count)`` text by the rule of the ``kind`` loader.

    Returns ``key, value, seq`` for every line that parses; ``seq`` orders
    the lines by file and position, for a last-write-wins load.
    """
    from civicstat.operators.metrics import parse_tuple_line

    raw = read_tuple_text(spark, path, kind)
    parsed = raw.select(
        parse_tuple_line(F.col("line"), kind).alias("kv"), F.struct("source_file", "line_no").alias("seq")
    )
    return parsed.where(F.col("kv").isNotNull()).select("kv.key", "kv.value", "seq")
