"""Intermediate tables in the folder that the session shares with its executors.

A table written there cuts the lineage of a long job: when an executor is
lost, its tasks read the table again instead of computing it anew.  The folder
is the session's ``spark.checkpoint.dir``; local sessions without one (a laptop,
a test) get a temporary folder, which on a cluster the executors would not share.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; a temporary one is set where none is."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="civicstat-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to a new table in the shared folder and read it back."""
    spark = frame.sparkSession
    path = f"{shared_folder(spark)}/tables/{name}-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
