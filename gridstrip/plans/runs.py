"""Batch runs that write their results: landing, user downloads, pricing sheets, digests.

Writers only add files under the output folder they are given.  Outputs are
partitioned by what identifies them (family, market, version; user; request),
and written with dynamic partition overwrite, so re-running a batch replaces
its own partitions instead of appending a second copy.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridstrip.functions.columns import operating_day
from gridstrip.operators import alerts, ingest
from gridstrip.operators.pricing import REQUEST_KEYS
from gridstrip.operators.versions import ACCEPTED
from gridstrip.session import materialize, read_if_there
from gridstrip.sources.exports import export_records, sheet_lines, write_sheets
from gridstrip.sources.tables import Store

VERSION_KEY = "yyyyMMddHHmmss"


def _overwrite_partitions(df: DataFrame, path: str, by: list[str], fmt: str = "parquet") -> None:
    # Rows of a partition come together first, or every task would add a file to each.
    (
        df.hint("rebalance", *(F.col(c) for c in by))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", fmt == "csv")
        .partitionBy(*by)
        .format(fmt)
        .save(path)
    )


def _with_version_keys(rows: DataFrame) -> DataFrame:
    return rows.withColumn("operating_day", operating_day("curvestart")).withColumn(
        "version", F.date_format("curvestart", VERSION_KEY)
    )


def batch_key(arrivals: DataFrame) -> str:
    """Names a batch by its files, so that a second run replaces its own output and no other's."""
    n, first, mix = arrivals.agg(F.count("*"), F.min("file_id"), F.bit_xor(F.xxhash64("file_id"))).first()
    return f"{first or 0}-{n}-{(mix or 0) & (1 << 64) - 1:016x}"


def store_accepted(parsed: dict[str, DataFrame], verdicts: DataFrame, series_keys: DataFrame, batch: Column, out: str) -> None:
    """Write the rows of accepted files to their family stores under ``out``, and new series to ``series_keys``.

    A version is accepted once, so its partition belongs to one batch.
    """
    stores, new_series = ingest.accepted_rows(parsed, verdicts, series_keys)
    _overwrite_partitions(new_series.withColumn("batch", batch), os.path.join(out, "series_keys"), ["batch"])
    for name, rows in stores.items():
        # Several families may share a store, a market and a version's time.
        families = ["family"] if "family" in rows.columns else []
        _overwrite_partitions(_with_version_keys(rows), os.path.join(out, name), [*families, "market", "operating_day", "version"])


def run_landing(store: Store, families: list[str] | None = None, arrivals: DataFrame | None = None) -> None:
    """Land what has arrived: accepted rows to their family stores, rejected files to quarantine,
    accepted versions announced, and last the verdicts to the arrival log, from when on readers see the batch.

    ``store.landed`` names the folder to write to.  Files are judged against
    everything stored, landed rows included; files in the log are never judged
    again, so a second run adds nothing, and one after a failure writes over
    what the failed one left.  ``families`` names the families of the batch,
    where known; ``arrivals`` limits the batch to some rows of the upload log.
    """
    out, log = store.landed, store.arrival_log()
    arrivals = materialize((store.file_arrivals if arrivals is None else arrivals).join(log, "file_id", "left_anti"))
    if arrivals.isEmpty():
        return
    versions = ingest.store_versions(
        store.energy_curves, store.charge_curves, store.tariff_curves, store.matrix_offers, store.hourly_curves, store.factor_curves
    )
    checked, parsed = ingest.parse_batch(arrivals, store.sheet_lines, families)
    verdicts = materialize(ingest.landing_verdicts(arrivals, checked, versions))
    batch = F.lit(batch_key(arrivals))
    store_accepted(parsed, verdicts, store.series_keys, batch, out)
    _overwrite_partitions(
        verdicts.where(F.col("verdict") == "rejected").withColumn("family_key", F.coalesce("family", F.lit("unknown"))).withColumn("batch", batch),
        os.path.join(out, "quarantine"),
        ["family_key", "batch"],
    )
    accepted = verdicts.where(F.col("verdict").isin(ACCEPTED))
    _overwrite_partitions(
        _with_version_keys(accepted).select("family", "market", "curvestart", "operating_day", "version", batch.alias("batch")),
        os.path.join(out, "announced"),
        ["family", "batch"],
    )
    judged = verdicts.join(arrivals.select("file_id", "user_name", "arrived_at"), "file_id")
    _overwrite_partitions(judged.withColumn("batch", batch), os.path.join(out, "arrival_log"), ["batch"])


def stored_versions(store: Store) -> DataFrame:
    """The inventory of a store: one row per version, with its rows, the sum of their data and the file it landed with."""
    tables = [
        store.energy_curves.select(F.lit("energy").alias("family"), "market", "curvestart", "data"),
        store.tariff_curves.select(F.lit("ptc").alias("family"), "market", "curvestart", "data"),
        store.matrix_offers.select(F.lit("matrix").alias("family"), "market", "curvestart", "data"),
        *(t.select("family", "market", "curvestart", "data") for t in (store.charge_curves, store.hourly_curves, store.factor_curves)),
    ]
    key = ["family", "market", "curvestart"]
    sums = [t.groupBy(*key).agg(F.count("*").alias("rows"), F.sum("data").cast("decimal(30,10)").alias("total")) for t in tables]
    # Line losses hold for all markets, which rows spell ``all`` and file names ALL.
    market = F.when(F.col("family") == "lineloss", "all").otherwise(F.col("market")).alias("market")
    files = store.arrival_log().where(F.col("verdict").isin(ACCEPTED)).select("family", market, "curvestart", "file_id")
    newest = F.max("curvestart").over(Window.partitionBy("family", "market", operating_day("curvestart")))
    return (
        reduce(DataFrame.unionByName, sums)
        .join(files, key, "left")
        .select(*key, "file_id", "rows", "total", (F.col("curvestart") == newest).alias("is_current"))
    )


def write_user_downloads(rows: DataFrame, out: str) -> None:
    """One record folder per user and market (JSON lines with display names)."""
    recs = export_records(rows.withColumnRenamed("user_name", "user"))
    _overwrite_partitions(recs, out, ["user", "ISO"], fmt="json")


def write_user_sheets(rows: DataFrame, out: str, by: list[str]) -> DataFrame:
    """One CSV sheet per user and ``by`` (market, or family and market); returns the rows written."""
    rows = materialize(rows)
    _overwrite_partitions(rows, out, ["user_name", *by], fmt="csv")
    return rows


def write_price_sheets(prices: DataFrame, out: str) -> DataFrame:
    """One CSV sheet per priced request, hourly or summary; returns the rows written."""
    prices = materialize(prices)
    _overwrite_partitions(prices, out, REQUEST_KEYS, fmt="csv")
    return prices


def write_log(rows: DataFrame, out: str, only: Column | None = None) -> DataFrame:
    """Append rows, or those for which ``only`` holds, to the log in ``out``; returns all rows."""
    rows = materialize(rows)
    (rows if only is None else rows.where(only)).write.mode("append").parquet(out)
    return rows


def set_aside(checked: DataFrame, lines: DataFrame, out: str) -> DataFrame:
    """Write the lines of rejected files to quarantine, with their reason; returns all verdicts."""
    checked = materialize(checked)
    rejected = checked.where("not good").select("file_id", "file_name", "reason")
    _overwrite_partitions(lines.join(rejected, "file_id"), out, ["file_id"])
    return checked


def write_family_sheets(rows: DataFrame, keys: list[str], out: str, footer: str | None = None) -> None:
    """Wide CSV sheets, one per family and market."""
    write_sheets(sheet_lines(rows, keys, footer=footer), out)


def send_digests(digests: DataFrame, day: dt.date | str, outbox: str) -> DataFrame:
    """Queue one message per recipient and day, skipping recipients already queued that day."""
    messages = alerts.digest_messages(digests, day)
    existing = read_if_there(digests.sparkSession, outbox)
    new = alerts.queue_digests(messages, existing)
    # Written once before the append, so the result does not re-read the outbox it changes.
    new = materialize(new.withColumn("status", F.lit("queued")).withColumn("retries", F.lit(0)))
    new.write.mode("append").parquet(outbox)
    return new
