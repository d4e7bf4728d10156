"""Runs that write: landing into family stores, and digests queued once per day."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from gridstrip.plans import runs
from gridstrip.sources.tables import Store

DIGESTS = "user_name string, position int, location string, market string, shift decimal(21,10), pct decimal(10,2), direction string"


def test_rows_of_a_batch_without_its_log_stay_hidden(spark, sf001):
    folder = tempfile.mkdtemp(prefix="landing-test-")
    stored = Store(spark, sf001).charge_curves
    # As a run leaves it that stops before its verdicts are written.
    stored.limit(5).selectExpr("*", "cast(7 as bigint) as file_id", "1 as col").write.parquet(os.path.join(folder, "charge_curves"))
    assert Store(spark, sf001, folder).charge_curves.count() == stored.count()


def test_digests_are_queued_once_per_day(spark):
    outbox = os.path.join(tempfile.mkdtemp(prefix="outbox-test-"), "outbox")
    # Made-up recipients and alerts.
    digests = spark.createDataFrame(
        [("ann@example.test", 1, "PJM, WEST HUB (5x16)", "PJM", 2, 3.5, "increase"),
         ("ann@example.test", 2, "PJM, EAST HUB (5x16)", "PJM", -2, 3.1, "decrease"),
         ("bob@example.test", 1, "PJM, WEST HUB (5x16)", "PJM", 2, 3.5, "increase")],
        "user_name string, position int, location string, market string, shift int, pct double, direction string",
    ).select("user_name", "position", "location", "market", F.col("shift").cast("decimal(21,10)").alias("shift"),
             F.col("pct").cast("decimal(10,2)").alias("pct"), "direction")
    first = runs.send_digests(digests, dt.date(2026, 6, 30), outbox)
    assert first.count() == 2
    second = runs.send_digests(digests, dt.date(2026, 6, 30), outbox)
    assert second.count() == 0
    body = spark.read.parquet(outbox).where(F.col("user_name") == "ann@example.test").first().body
    assert body.splitlines()[0].startswith("1. PJM, WEST HUB (5x16): increase")


def test_two_batches_stay_side_by_side(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="landing-test-"), "log")
    for files in ([1, 2], [3], [1, 2]):
        batch = spark.createDataFrame([(i, "energy") for i in files], "file_id long, family string")
        keyed = batch.withColumn("batch", F.lit(runs.batch_key(batch)))
        runs._overwrite_partitions(keyed, out, ["family", "batch"])
    assert sorted(r.file_id for r in spark.read.parquet(out).collect()) == [1, 2, 3]
