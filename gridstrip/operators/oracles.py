"""Reference SQL (DuckDB dialect) stating what some queries return, for testing.

Each statement reads the stored tables under their own names and lives in a
``.sql`` file beside the operator it describes.
"""

from __future__ import annotations

import os

HERE = os.path.dirname(__file__)

# Query name -> SQL file computing the same result.
ORACLE_FILES = {
    "around_the_clock": "around_the_clock.sql",
    "version_history": "version_history.sql",
    "operating_days": "operating_days.sql",
    "cob_availability": "cob_availability.sql",
    "version_timeline": "version_timeline.sql",
    "resolve_query_dates": "resolve_query_dates.sql",
    "recent_uploads": "recent_uploads.sql",
    "typical_load": "typical_load.sql",
    "compute_headroom": "compute_headroom.sql",
    "price_moves": "price_moves.sql",
    "select_curves": "select_curves.sql",
    "attach_series": "attach_series.sql",
    "series_catalog": "series_catalog.sql",
    "convert_units": "convert_units.sql",
    "latest_headroom": "latest_headroom.sql",
    "price_alerts": "price_alerts.sql",
    "normalize_nonenergy": "normalize_nonenergy.sql",
    "headroom_by_state": "headroom_by_state.sql",
    "prepare_requests": "prepare_requests.sql",
    "apply_entitlements": "apply_entitlements.sql",
    "top_movers": "top_movers.sql",
    "send_alert_digests": "send_alert_digests.sql",
    "upload_audit": "upload_audit.sql",
    "extract_curves": "extract_curves.sql",
    "state_spread": "state_spread.sql",
    "intraday_revisions": "intraday_revisions.sql",
    "curve_volatility": "curve_volatility.sql",
    "curve_gaps": "curve_gaps.sql",
    "download_hourly": "download_hourly.sql",
}

# Statements built on another one: placeholder -> the statement it stands for.
INCLUDES = {
    "__HEADROOM_BY_STATE__": "headroom_by_state.sql",
    "__AROUND_THE_CLOCK__": "around_the_clock.sql",
    "__PRICE_ALERTS__": "price_alerts.sql",
    "__LATEST_HEADROOM__": "latest_headroom.sql",
    "__COMPUTE_HEADROOM__": "compute_headroom.sql",
    "__PRICE_MOVES__": "price_moves.sql",
}


def _read(file: str) -> str:
    with open(os.path.join(HERE, file)) as f:
        return f.read()


def oracle_sql(name: str) -> str:
    sql = _read(ORACLE_FILES[name])
    for mark, file in INCLUDES.items():
        if mark in sql:
            body = "\n".join(line for line in _read(file).splitlines() if not line.startswith("--"))
            sql = sql.replace(mark, body)
    return sql
