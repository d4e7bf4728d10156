"""Reading the stored tables of a curve store folder.

A store is a folder holding one Parquet dataset per table.  Reads go through
``spark.read.parquet`` so that column pruning and filter pushdown reach the
scan; nothing is cached or collected here.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gridstrip.session import read_if_there

# Stored tables and what they hold.
TABLES = {
    "file_arrivals": "upload log: one row per landed file",
    "sheet_lines": "raw text lines of landed sheets",
    "energy_curves": "energy versions, $/MWh per block",
    "charge_curves": "non-energy and REC versions",
    "tariff_curves": "utility prices to compare, $/kWh",
    "matrix_offers": "retail offer sheets, $/MWh",
    "series_keys": "catalog of hourly and line-loss series",
    "hourly_curves": "load profiles and shaping factors per hour",
    "factor_curves": "VLR uplift percents and line-loss factors",
    "user_accounts": "users, roles and status",
    "user_grants": "entitlements per user and series",
    "grant_changes": "requested changes to entitlements",
    "price_requests": "raw rows of uploaded pricing requests",
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The stored table ``name`` of the store at ``root``."""
    return spark.read.parquet(table_path(root, name))


#: Where landed rows come from: their file, and their column or line in it.
ORIGIN = "file_id bigint, col int, line int"
#: Stored tables that landing adds rows to.
LANDED = ["energy_curves", "charge_curves", "tariff_curves", "matrix_offers", "hourly_curves", "factor_curves"]
ARRIVAL_LOG = (
    "file_id bigint, file_name string, family string, market string, curvestart timestamp_ntz, verdict string, "
    "reason string, user_name string, arrived_at timestamp_ntz, batch string"
)


class Store:
    """Lazy accessor for the tables of one store folder.

    ``landed`` names a folder that landing runs write to.  Tables then hold its
    rows as well, but only those of batches whose verdicts are in the arrival
    log.  That log is written last, so a batch shows as a whole or not at all.
    """

    def __init__(self, spark: SparkSession, root: str, landed: str | None = None):
        self.spark = spark
        self.root = root
        self.landed = landed

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        stored = read_table(self.spark, self.root, name)
        if self.landed is None or name not in [*LANDED, "series_keys"]:
            return stored
        return stored.unionByName(self.landed_rows(name).select(*stored.columns))

    def arrival_log(self) -> DataFrame:
        """Verdicts of all files that landed in whole batches."""
        return self._landed_table("arrival_log", ARRIVAL_LOG)

    def landed_rows(self, name: str) -> DataFrame:
        """What landing added to a table, with the file of each row; new series with their batch."""
        stored = read_table(self.spark, self.root, name).schema
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in stored)
        if name == "series_keys":
            whole = self.arrival_log().select("batch").distinct()
            return self._landed_table(name, f"{columns}, batch string").join(whole, "batch", "left_semi").select(*stored.names, "batch")
        accepted = self.arrival_log().where("verdict in ('insert', 'supersede')").select("file_id")
        rows = self._landed_table(name, f"{columns}, {ORIGIN}").join(accepted, "file_id", "left_semi")
        return rows.select("file_id", "col", "line", *stored.names)

    def _landed_table(self, name: str, schema: str) -> DataFrame:
        found = read_if_there(self.spark, os.path.join(self.landed, name), schema)
        return self.spark.createDataFrame([], schema) if found is None else found
