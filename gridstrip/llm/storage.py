"""Intermediate tables in the shared folder of the cluster."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from gridstrip.session import scratch_path

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new path under ``spark.checkpoint.dir`` that no other run uses."""
    return scratch_path(spark, f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str, batch_rows: int | None = None) -> DataFrame:
    """Write ``df`` once to the shared folder and go on from the written copy.

    Later branches read the copy, so an executor that is lost takes nothing
    with it, and the planner knows the real size when it picks joins.  Where
    rows are wide, ``batch_rows`` bounds how many go to a Python worker at once.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    usual = spark.conf.get(BATCH_ROWS)
    try:
        if batch_rows is not None:
            spark.conf.set(BATCH_ROWS, str(min(batch_rows, int(usual))))
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(BATCH_ROWS, usual)
    return spark.read.schema(df.schema).parquet(path)


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system for a Hadoop path, and the path in it."""
    if path.startswith("/"):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
