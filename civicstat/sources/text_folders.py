"""Folders of plain text files as the line tables that all jobs start from.

Files are read in blocks, so a large file is shared by many tasks; a line's
position is its place in the block plus the lines of the blocks before it.
Folder names such as ``export_file=june.csv/exported_at=2024-06-30T08:00:00Z``
give the columns of the same names; each such folder holds one file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicstat.scratch import stored


def numbered_lines(spark: SparkSession, folder: str, named: dict[str, str]) -> DataFrame:
    """Every line below ``folder``: line_id, line_no from 1, line, file_name, modified, and folder columns.

    ``named`` gives the types of the folder columns, which are there only if the
    folders have them.  Only a newline ends a line, and nothing is trimmed.  The
    reader drops a byte-order mark at the start of a file; it is put back where
    the lines are that much shorter than the file (not in compressed files).
    """
    found = spark.read.text(folder, lineSep="\n").columns
    keys = [c for c in named if c in found]
    schema = ", ".join(["value string", *[f"{c} {named[c]}" for c in keys]])
    rows = stored(
        spark.read.schema(schema).text(folder, lineSep="\n").select(
            F.col("value").alias("line"), *keys, F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_size").alias("size"),
            F.col("_metadata.file_modification_time").alias("modified"),
            F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place"),
        ),
        "text-lines",
    )
    blocks = rows.groupBy("path", "block").agg(
        F.count(F.lit(1)).alias("lines"), F.min("place").alias("first"), F.max("size").alias("size"),
        F.sum(F.octet_length("line") + 1).alias("bytes"),
    )
    # One row per file, so this order over all files stays small.
    before_file = Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    files = blocks.groupBy("path").agg(F.sum("lines").alias("lines"), (F.max("size") - F.sum("bytes") >= 2).alias("marked")).select(
        "path", "marked", F.coalesce(F.sum("lines").over(before_file), F.lit(0)).alias("in_files")
    )
    before_block = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.withColumn("in_blocks", F.coalesce(F.sum("lines").over(before_block), F.lit(0))).join(files, "path").select(
        "path", "block", "marked", "in_files", (F.col("in_blocks") - F.col("first") + 1).alias("shift")
    )
    line_no = F.col("place") + F.col("shift")
    return rows.join(starts, ["path", "block"]).select(
        (F.col("in_files") + line_no).alias("line_id"), line_no.alias("line_no"),
        F.when(F.col("marked") & (line_no == 1), F.concat(F.lit("\ufeff"), "line")).otherwise(F.col("line")).alias("line"),
        "file_name", "modified", *keys,
    )


def read_exports(spark: SparkSession, folder: str) -> DataFrame:
    """CSV export files as the table of their physical lines.

    Without folder columns, an export is named after its file and dated by the
    file's last change.
    """
    lines = numbered_lines(spark, folder, {"export_file": "string", "exported_at": "timestamp"})
    name = "export_file" if "export_file" in lines.columns else "file_name"
    time = "exported_at" if "exported_at" in lines.columns else "modified"
    return lines.select("line_id", F.col(name).alias("export_file"), F.col(time).alias("exported_at"), "line_no", "line")


def read_report_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Text written by report runs as tuple lines; folders ``kind=year`` and so on name the kind."""
    lines = numbered_lines(spark, folder, {"kind": "string", "source_file": "string", "loaded_at": "timestamp"})
    if "kind" not in lines.columns:
        raise ValueError(f"{folder} has no folders named kind=year, kind=type, kind=status or kind=trend")
    name = "source_file" if "source_file" in lines.columns else "file_name"
    time = "loaded_at" if "loaded_at" in lines.columns else "modified"
    return lines.select(
        F.col("line_id").alias("tuple_id"), "kind", F.col(name).alias("source_file"), F.col(time).alias("loaded_at"), "line_no", "line"
    )
