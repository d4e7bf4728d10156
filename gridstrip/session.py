"""Spark session settings the jobs are written for.

Adaptive execution re-plans joins at run time: a side whose materialised size
is under ``autoBroadcastJoinThreshold`` is broadcast, larger sides stay
sort-merge joins, and skewed partitions are split.  That is the size check
behind every join whose small side is not bounded by construction.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    # Plan-time size estimates do not see through explode and joins, so
    # broadcast decisions are left to the run-time sizes adaptive execution measures.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "gridstrip") -> SparkSession:
    """A local session with the job settings, for tests and single-node runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in JOB_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, ``spark.checkpoint.dir``.

    When the session names none (a local test), a fresh folder is made under
    the system temporary directory and recorded in the session, so that later
    calls in the same session reuse it.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    path = tempfile.mkdtemp(prefix="gridstrip-ckpt-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def _ensure_context_dir(spark: SparkSession) -> None:
    """Point the context's checkpoint directory at the session's setting."""
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))


def read_if_there(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when there is none; any other failure is raised."""
    try:
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), *parts)


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Used where one intermediate result feeds many branches of a plan (the
    cell table of a landing batch, the per-request pricing context): each
    branch then reads the written copy instead of re-deriving it, the plan
    stays small, and a lost executor does not force recomputation from the
    raw input.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    _ensure_context_dir(spark)
    return df.checkpoint(eager=True)


def small_side(df: DataFrame, most_rows: int = 200_000) -> DataFrame:
    """``df``, written once and sent to all tasks in the next join if it has no more than ``most_rows`` rows.

    For narrow tables that are small as a rule (versions, catalogs, admins) but
    have no bound.  Beyond ``most_rows`` the join is left to the planner.
    """
    written = materialize(df)
    return F.broadcast(written) if written.count() <= most_rows else written
