"""Ready-made jobs over a store folder.

Each job takes a session and the folder holding the stored tables, reads what
it needs and returns one lazy DataFrame.  Parameters that the application
takes from a request (markets, strips, day ranges, as-of dates) are the
keyword defaults below; call the operators directly for other values.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstrip.functions.labels import MARKETS
from gridstrip.operators import (
    alerts,
    catalog,
    charges,
    charts,
    energy,
    entitlements,
    headroom,
    ingest,
    movements,
    pricing,
    reshape,
    uploads,
    versions,
)
from gridstrip.plans import downloads, runs, views
from gridstrip.plans import exports as family_exports
from gridstrip.sources import exports, sheets
from gridstrip.session import materialize, scratch_path
from gridstrip.sources.tables import Store, table_path
from gridstrip.streaming import jobs as streams

# Default "today" of the dashboard jobs: the last operating day of the store.
AS_OF = "2026-06-30"


def _run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for what one run writes."""
    return scratch_path(spark, name, uuid.uuid4().hex)


def around_the_clock_job(spark: SparkSession, root: str) -> DataFrame:
    """Derived 7x24 price of every energy version, month and series."""
    return energy.around_the_clock(Store(spark, root).energy_curves)


def select_curves_job(
    spark: SparkSession,
    root: str,
    markets=tuple(MARKETS),
    strips=("5x16", "7x8"),
    month_from="2026-08-01",
    month_to="2027-07-01",
    day_from="2026-06-01",
    day_to="2026-06-30",
    mode="cobonly",
    history=False,
) -> DataFrame:
    """The main curve read with the download page's filters."""
    return energy.select_curves(
        Store(spark, root).energy_curves, markets, strips, month_from, month_to, day_from, day_to, mode, history
    )


def extract_curves_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored and derived 7x24 rows of every current energy version."""
    return energy.extract_curves(Store(spark, root).energy_curves)


def version_history_job(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return versions.version_history(s.energy_curves, s.charge_curves, s.tariff_curves, s.matrix_offers)


def version_timeline_job(spark: SparkSession, root: str) -> DataFrame:
    return versions.version_timeline(Store(spark, root).energy_curves)


def _all_versions(s: Store) -> DataFrame:
    return versions.all_family_versions(
        s.energy_curves, s.charge_curves, s.tariff_curves, s.matrix_offers, s.hourly_curves, s.factor_curves
    )


def operating_days_job(spark: SparkSession, root: str) -> DataFrame:
    return versions.operating_days(_all_versions(Store(spark, root)))


def resolve_query_dates_job(spark: SparkSession, root: str, offset_days: int = 1) -> DataFrame:
    return versions.resolve_query_dates(_all_versions(Store(spark, root)), offset_days)


def cob_availability_job(
    spark: SparkSession, root: str, day_from: str = "2026-06-01", day_to: str = "2026-06-30"
) -> DataFrame:
    return versions.cob_availability(Store(spark, root).energy_curves, day_from, day_to)


def file_manifest_job(spark: SparkSession, root: str) -> DataFrame:
    return uploads.file_manifest(Store(spark, root).file_arrivals)


def intraday_revisions_job(spark: SparkSession, root: str) -> DataFrame:
    """What later versions of an operating day changed, for energy, charges and tariffs."""
    s = Store(spark, root)
    return versions.intraday_revisions(entitlements.stored_rows(s.energy_curves, s.charge_curves, s.tariff_curves))


def curve_volatility_job(spark: SparkSession, root: str) -> DataFrame:
    return movements.curve_volatility(Store(spark, root).energy_curves)


def curve_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    return movements.curve_gaps(Store(spark, root).energy_curves)


def upload_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return uploads.upload_audit(Store(spark, root).file_arrivals)


def recent_uploads_job(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return uploads.recent_uploads(Store(spark, root).file_arrivals, k)


def attach_capacity_scaler_job(spark: SparkSession, root: str) -> DataFrame:
    return charges.attach_capacity_scaler(Store(spark, root).charge_curves)


def convert_units_job(spark: SparkSession, root: str) -> DataFrame:
    return charges.convert_units(Store(spark, root).charge_curves)


def normalize_nonenergy_job(spark: SparkSession, root: str) -> DataFrame:
    return charges.normalize_nonenergy(Store(spark, root).charge_curves)


def relabel_units_job(spark: SparkSession, root: str) -> DataFrame:
    return charges.relabel_units(Store(spark, root).charge_curves)


def compute_headroom_job(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return headroom.compute_headroom(s.matrix_offers, s.tariff_curves)


def latest_headroom_job(spark: SparkSession, root: str) -> DataFrame:
    return headroom.latest_headroom(compute_headroom_job(spark, root))


def headroom_report_job(spark: SparkSession, root: str) -> DataFrame:
    return headroom.headroom_report(compute_headroom_job(spark, root))


def headroom_by_state_job(spark: SparkSession, root: str) -> DataFrame:
    return headroom.headroom_by_state(latest_headroom_job(spark, root))


def state_spread_job(spark: SparkSession, root: str) -> DataFrame:
    return headroom.state_spread(headroom_by_state_job(spark, root))


def top_headroom_job(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return headroom.top_headroom(latest_headroom_job(spark, root), k)


def price_moves_job(spark: SparkSession, root: str) -> DataFrame:
    return alerts.price_moves(Store(spark, root).energy_curves)


def price_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    return alerts.price_alerts(price_moves_job(spark, root))


def top_movers_job(spark: SparkSession, root: str, today: str = AS_OF) -> DataFrame:
    s = Store(spark, root)
    return alerts.top_movers(price_alerts_job(spark, root), s.user_accounts, s.user_grants, today)


def send_alert_digests_job(spark: SparkSession, root: str, today: str = AS_OF) -> DataFrame:
    s = Store(spark, root)
    digests = materialize(alerts.alert_digests(price_alerts_job(spark, root), s.user_accounts, s.user_grants, today))
    runs.send_digests(digests, today, _run_folder(spark, "outbox"))
    return digests


def series_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return catalog.series_catalog(s.energy_curves, s.charge_curves, s.tariff_curves, s.matrix_offers, s.series_keys)


def dimension_values_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog.dimension_values(Store(spark, root).energy_curves)


def attach_series_job(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return catalog.attach_series(s.hourly_curves, s.factor_curves, s.series_keys)


def apply_entitlements_job(spark: SparkSession, root: str, as_of: str = "2026-06-01") -> DataFrame:
    s = Store(spark, root)
    rows = entitlements.stored_rows(s.energy_curves, s.charge_curves, s.tariff_curves, s.matrix_offers)
    return entitlements.apply_entitlements(rows, s.user_accounts, s.user_grants, as_of)


def apply_grant_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """The entitlements after all requested changes."""
    s = Store(spark, root)
    return entitlements.apply_grant_changes(s.user_grants, s.grant_changes)


def entitlement_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    cat = entitlements.stored_rows(energy=s.energy_curves, charges=s.charge_curves)
    return entitlements.entitlement_gaps(cat, s.user_grants)


def _valid_requests(s: Store) -> DataFrame:
    return pricing.valid_requests(pricing.prepare_requests(s.price_requests))


def prepare_requests_job(spark: SparkSession, root: str) -> DataFrame:
    checked = pricing.prepare_requests(Store(spark, root).price_requests)
    return runs.write_log(checked, _run_folder(spark, "rejected-requests"), only=~F.col("valid"))


def versions_as_of_job(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return versions.versions_as_of(_valid_requests(s), s.energy_curves, s.charge_curves, s.hourly_curves, s.factor_curves)


def typical_load_job(spark: SparkSession, root: str) -> DataFrame:
    return pricing.typical_load(Store(spark, root).hourly_curves)


def project_load_job(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return pricing.project_load(_valid_requests(s), s.hourly_curves, s.series_keys)


def shape_energy_job(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return pricing.shape_energy(_valid_requests(s), s.energy_curves, s.hourly_curves, s.factor_curves, s.series_keys)


def shape_nonenergy_job(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    req = _valid_requests(s)
    load = pricing.project_load(req, s.hourly_curves, s.series_keys)
    return pricing.shape_nonenergy(load, req, s.charge_curves)


def shape_rec_job(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    req = _valid_requests(s)
    load = pricing.project_load(req, s.hourly_curves, s.series_keys)
    return pricing.shape_rec(load, req, s.charge_curves)


def _hourly_prices(s: Store) -> DataFrame:
    return pricing.price_contracts_hourly(
        _valid_requests(s), s.energy_curves, s.charge_curves, s.hourly_curves, s.factor_curves, s.series_keys
    )


def price_contracts_hourly_job(spark: SparkSession, root: str) -> DataFrame:
    return runs.write_price_sheets(_hourly_prices(Store(spark, root)).drop(*pricing.ADDERS), _run_folder(spark, "hourly-quotes"))


def contract_price_job(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return runs.write_price_sheets(pricing.contract_price(_hourly_prices(s), _valid_requests(s)), _run_folder(spark, "quotes"))


def refresh_quotes_job(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return pricing.refresh_quotes(_valid_requests(s), s.energy_curves, s.charge_curves, s.hourly_curves, s.factor_curves, s.series_keys)


def cost_breakdown_job(spark: SparkSession, root: str) -> DataFrame:
    return pricing.cost_breakdown(_hourly_prices(Store(spark, root)))


def curve_series_job(spark: SparkSession, root: str) -> DataFrame:
    return charts.curve_series(Store(spark, root).energy_curves)


def strip_prices_job(spark: SparkSession, root: str) -> DataFrame:
    return charts.strip_prices(curve_series_job(spark, root))


def common_months_job(spark: SparkSession, root: str) -> DataFrame:
    return charts.common_months(charts.comparison_curves(Store(spark, root).energy_curves))


def compare_curves_job(spark: SparkSession, root: str) -> DataFrame:
    return charts.compare_curves(charts.comparison_curves(Store(spark, root).energy_curves))


def period_over_period_job(spark: SparkSession, root: str) -> DataFrame:
    return charts.period_over_period(charts.comparison_curves(Store(spark, root).energy_curves))


def download_energy_job(spark: SparkSession, root: str, as_of: str = "2026-06-01") -> DataFrame:
    s = Store(spark, root)
    rows = downloads.download_energy(s.energy_curves, s.user_accounts, s.user_grants, as_of)
    return runs.write_user_sheets(rows, _run_folder(spark, "energy-sheets"), ["market"])


def download_nonenergy_job(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    s = Store(spark, root)
    rows = downloads.download_nonenergy(s.charge_curves, s.user_accounts, s.user_grants, as_of)
    return runs.write_user_sheets(rows, _run_folder(spark, "nonenergy-sheets"), ["market"])


def download_hourly_job(spark: SparkSession, root: str, as_of: str = "2026-06-01") -> DataFrame:
    """Hourly and factor rows of the latest versions per user, written as one sheet per user, family and market."""
    s = Store(spark, root)
    rows = downloads.download_hourly(s.hourly_curves, s.factor_curves, s.series_keys, s.user_accounts, s.user_grants, as_of)
    return runs.write_user_sheets(rows, _run_folder(spark, "hourly-sheets"), ["family", "market"])


def admit_versions_job(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    verdicts = versions.admit_versions(uploads.file_manifest(s.file_arrivals), s.file_arrivals)
    return runs.write_log(verdicts, _run_folder(spark, "arrival-log"))


def scan_sheets_job(spark: SparkSession, root: str) -> DataFrame:
    return sheets.scan_sheets(Store(spark, root).sheet_lines)


def _landed(spark: SparkSession, root: str, table: str, *families: str, places: tuple[str, ...] = ("col",)) -> DataFrame:
    """Land the files of some families in a fresh folder and return the rows that a table got, with their places in the sheet."""
    s = Store(spark, root, _run_folder(spark, "landing"))
    named = uploads.file_manifest(s.file_arrivals).where(F.col("valid") & F.col("family").isin(*families))
    runs.run_landing(s, list(families), s.file_arrivals.join(named.select("file_id"), "file_id", "left_semi"))
    rows = s.landed_rows(table)
    if table == "hourly_curves":
        # VLR percents land beside the line losses.
        rows = rows.unionByName(s.landed_rows("factor_curves"), allowMissingColumns=True)
    return rows.select("file_id", *places, *(c for c in rows.columns if c not in ("file_id", "col", "line")))


def ingest_energy_sheets_job(spark: SparkSession, root: str) -> DataFrame:
    return _landed(spark, root, "energy_curves", "energy")


def ingest_nonenergy_sheets_job(spark: SparkSession, root: str) -> DataFrame:
    return _landed(spark, root, "charge_curves", "nonenergy")


def ingest_rec_sheets_job(spark: SparkSession, root: str) -> DataFrame:
    return _landed(spark, root, "charge_curves", "rec")


def ingest_ptc_sheets_job(spark: SparkSession, root: str) -> DataFrame:
    return _landed(spark, root, "tariff_curves", "ptc")


def ingest_matrix_sheets_job(spark: SparkSession, root: str) -> DataFrame:
    return _landed(spark, root, "matrix_offers", "matrix", places=("col", "line"))


def ingest_hourly_sheets_job(spark: SparkSession, root: str) -> DataFrame:
    return _landed(spark, root, "hourly_curves", *ingest.HOURLY_FAMILIES).select(*ingest.HOURLY_COLUMNS)


def ingest_line_losses_job(spark: SparkSession, root: str) -> DataFrame:
    return _landed(spark, root, "factor_curves", "lineloss", places=("line",))


def land_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Land all that has arrived, of every family, and list what is stored afterwards."""
    s = Store(spark, root, _run_folder(spark, "landing"))
    runs.run_landing(s)
    return runs.stored_versions(s)


def quarantine_files_job(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return runs.set_aside(ingest.quarantine_files(s.file_arrivals, s.sheet_lines), s.sheet_lines, _run_folder(spark, "quarantine"))


def profile_sheets_job(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    files = uploads.file_manifest(s.file_arrivals).where(
        F.col("valid") & F.col("family").isin("energy", "nonenergy", "rec", "ptc", "matrix")
    ).join(s.sheet_lines.select("file_id").distinct(), "file_id", "left_semi")
    cells = sheets.sheet_cells(s.sheet_lines.join(files.select("file_id"), "file_id", "left_semi"))
    return sheets.profile_sheets(cells, files)


def pivot_curves_job(spark: SparkSession, root: str) -> DataFrame:
    """Wide sheet rows of every family: stored monthly curves and hourly facts."""
    s = Store(spark, root)
    keys = ["family", "market", "curvestart", "month"]
    charges = reshape.pivot_curves(s.charge_curves, keys)
    tariffs = reshape.pivot_curves(s.tariff_curves.withColumn("family", F.lit("ptc")), keys, family_exports.TARIFF_LABELS)
    month_rows = reshape.pivot_energy(s.energy_curves).unionByName(charges.unionByName(tariffs), allowMissingColumns=True)
    facts = s.hourly_curves.select("family", "market", "curvestart", "series_id", "delivery_date", F.lit(None).cast("int").alias("month_of_year"), "he", "data").unionByName(
        s.factor_curves.select(
            "family", "market", "curvestart", "series_id", F.lit(None).cast("date").alias("delivery_date"), "month_of_year", "he", "data"
        )
    )
    hour_rows = reshape.pivot_hourly(facts, s.series_keys)
    return month_rows.unionByName(hour_rows, allowMissingColumns=True)


def pivot_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    return reshape.pivot_matrix(Store(spark, root).matrix_offers)


def export_records_job(spark: SparkSession, root: str) -> DataFrame:
    """Current rows of every family, written as JSON records and read back."""
    rows, out = family_exports.curve_rows(Store(spark, root)), _run_folder(spark, "records")
    exports.write_records(rows, out)
    return spark.read.schema(exports.export_records(rows).schema).json(out)


def export_sheets_job(spark: SparkSession, root: str) -> DataFrame:
    """Lines of one wide CSV per family and market for the current versions, which are also written."""
    lines = family_exports.curve_sheets(Store(spark, root), footer="Prices in $/MWh unless labelled otherwise.")
    exports.write_sheets(lines, _run_folder(spark, "sheets"))
    return lines


def download_curves_job(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    s = Store(spark, root)
    return views.download_curves(
        s.energy_curves, s.charge_curves, s.tariff_curves, s.matrix_offers, _all_versions(s), s.user_accounts, s.user_grants, as_of
    )


def price_request_batch_job(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return views.price_request_batch(s.price_requests, s.energy_curves, s.charge_curves, s.hourly_curves, s.factor_curves, s.series_keys)


def headroom_heatmap_job(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return views.headroom_heatmap(s.matrix_offers, s.tariff_curves)


def curve_comparison_view_job(spark: SparkSession, root: str) -> DataFrame:
    return views.curve_comparison_view(Store(spark, root).energy_curves)


def home_dashboard_job(spark: SparkSession, root: str, today: str = AS_OF) -> DataFrame:
    s = Store(spark, root)
    return views.home_dashboard(s.energy_curves, s.matrix_offers, s.tariff_curves, s.user_accounts, s.user_grants, today)


def _stream_run(spark: SparkSession, name: str) -> tuple[str, str]:
    run = _run_folder(spark, name)
    return f"{run}/out", f"{run}/checkpoint"


def headroom_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the headroom stream over the store's offer table and return its log of versions done."""
    s = Store(spark, root)
    out, ckpt = _stream_run(spark, "headroom-stream")
    streams.run_headroom_stream(spark, table_path(root, "matrix_offers"), s.tariff_curves, out, ckpt)
    return streams.read_headroom_log(spark, out)


def ingest_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Run landing as a stream over the store's upload log and return the arrival log."""
    s = Store(spark, root)
    out, ckpt = _stream_run(spark, "ingest-stream")
    stored = ingest.store_versions(
        s.energy_curves, s.charge_curves, s.tariff_curves, s.matrix_offers, s.hourly_curves, s.factor_curves
    )
    streams.run_ingest_stream(spark, table_path(root, "file_arrivals"), s.sheet_lines, stored, s.series_keys, out, ckpt)
    return streams.read_arrival_log(spark, out)
