"""Price-move alerts at watched nodes, top movers and alert digests.

Each energy version is compared, month by month, with the last version of the
latest earlier operating day of its market.  Moves of at least $2 (either way)
become alerts; a version with none still reports its single largest percent
move.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridstrip.functions.columns import operating_day, strip_key
from gridstrip.functions.labels import D9

# Load zones watched for 5x16 price moves, per market (none in MISO).
WATCHED_ZONES = {
    "ERCOT": ["NORTH ZONE"],
    "NYISO": ["ZONE A", "ZONE G", "ZONE J"],
    "PJM": ["AD HUB", "WEST HUB", "EAST HUB", "NI HUB"],
    "ISONE": ["MASS HUB"],
}

ALERT_THRESHOLD = 2

WATCHED_STRIP = "5x16"


def is_watched(market: Column, zone: Column) -> Column:
    cond = F.lit(False)
    for m, zones in WATCHED_ZONES.items():
        cond = cond | ((market == m) & zone.isin(zones))
    return cond


def base_versions(energy: DataFrame) -> DataFrame:
    """Per energy version: the last version of the latest earlier operating day.

    Works on the per-day version list: one row per market and day.
    """
    days = energy.groupBy("market", operating_day("curvestart").alias("day")).agg(
        F.max("curvestart").alias("day_last")
    )
    w = Window.partitionBy("market").orderBy("day")
    days = days.select("market", "day", F.lag("day_last").over(w).alias("base_version"))
    versions = energy.select("market", "curvestart", operating_day("curvestart").alias("day")).distinct()
    return versions.join(days, on=["market", "day"], how="inner").where(F.col("base_version").isNotNull()).select(
        "market", "curvestart", "base_version"
    )


def watched_points(energy: DataFrame) -> DataFrame:
    """Smallest 5x16 value per version, month and series at watched zones."""
    rows = energy.where(
        (strip_key("strip") == WATCHED_STRIP)
        & is_watched(F.col("market"), F.col("load_zone"))
        & F.col("data").isNotNull()
    )
    return rows.groupBy("market", "curvestart", "month", *D9).agg(F.min("data").alias("data"))


def location_label() -> Column:
    return F.concat(F.col("control_area"), F.lit(", "), F.col("load_zone"), F.lit(" ("), F.col("strip"), F.lit(")"))


def price_moves(energy: DataFrame, bases: DataFrame | None = None) -> DataFrame:
    """New minus old 5x16 price per version, month and watched series.

    ``bases`` (market, curvestart, base_version, ...) overrides the default
    base of each version; extra columns of it are carried to the output.
    """
    points = watched_points(energy)
    if bases is None:
        bases = base_versions(energy)
    carry = [c for c in bases.columns if c not in ("market", "curvestart", "base_version")]
    new = points.join(bases, on=["market", "curvestart"], how="inner").alias("n")
    old = points.alias("o")
    cond = (
        (F.col("n.market") == F.col("o.market"))
        & (F.col("n.base_version") == F.col("o.curvestart"))
        & (F.col("n.month") == F.col("o.month"))
    )
    for c in D9:
        cond = cond & (F.col(f"n.{c}") == F.col(f"o.{c}"))
    j = new.join(old, cond, "inner")
    return j.select(
        F.col("n.market").alias("market"),
        F.col("n.curvestart").alias("curvestart"),
        F.col("n.base_version").alias("base_version"),
        *[F.col(f"n.{c}").alias(c) for c in carry],
        F.col("n.month").alias("month"),
        *[F.col(f"n.{c}").alias(c) for c in D9],
        F.concat(
            F.col("n.control_area"), F.lit(", "), F.col("n.load_zone"), F.lit(" ("), F.col("n.strip"), F.lit(")")
        ).alias("location"),
        F.col("n.data").alias("new"),
        F.col("o.data").alias("old"),
        (F.col("n.data") - F.col("o.data")).cast("decimal(21,10)").alias("shift"),
    )


def move_percent(shift: Column, new: Column, old: Column) -> Column:
    base = F.greatest(new, old)
    return F.round(F.try_divide(F.abs(shift) * 100, base), 2).cast("decimal(10,2)")


def price_alerts(
    moves: DataFrame,
    threshold: float = ALERT_THRESHOLD,
    version_keys=("market", "curvestart"),
    carry=(),
) -> DataFrame:
    """Moves of at least ``threshold`` dollars, else each version's largest percent move.

    Windows run per version over its watched moves only (a few hundred rows).
    ``carry`` names extra per-version columns passed through.
    """
    keys = list(version_keys)
    big = F.abs(F.col("shift")) >= threshold
    m = moves.withColumn("pct", move_percent(F.col("shift"), F.col("new"), F.col("old"))).withColumn(
        "_big", big
    )
    wv = Window.partitionBy(*keys)
    wr = wv.orderBy(F.col("pct").desc_nulls_last(), F.col("location").asc(), F.col("month").asc())
    m = m.withColumn("_any_big", F.max("_big").over(wv)).withColumn("_rn", F.row_number().over(wr))
    kept = m.where(F.col("_big") | (~F.col("_any_big") & (F.col("_rn") == 1)))
    return kept.select(
        *keys,
        *carry,
        "month",
        "location",
        "load_zone",
        "shift",
        "pct",
        F.when(F.col("shift") >= 0, F.lit("increase")).otherwise(F.lit("decrease")).alias("direction"),
        (F.abs(F.col("shift")) < threshold).alias("within_bounds"),
    )


def todays_prompt_alerts(alerts: DataFrame, today: dt.date | str) -> DataFrame:
    """Alerts of versions dated ``today`` for the prompt month, one per location.

    Per location the largest percent wins, ties going to the latest version.
    """
    day = F.lit(str(today)).cast("date")
    prompt = F.add_months(F.trunc(day, "month"), 1)
    rows = alerts.where((operating_day("curvestart") == day) & (F.col("month") == prompt))
    w = Window.partitionBy("location").orderBy(F.col("pct").desc_nulls_last(), F.col("curvestart").desc())
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def _top_k_per_user(visible: DataFrame, k: int, rank_name: str) -> DataFrame:
    w = Window.partitionBy("user_name").orderBy(F.col("pct").desc_nulls_last(), F.col("location").asc())
    return visible.withColumn(rank_name, F.row_number().over(w).cast("int")).where(F.col(rank_name) <= k)


def _global_top(alerts: DataFrame, k: int) -> DataFrame:
    """The ``k`` alerts every unrestricted user sees: a top-k of bounded size."""
    return alerts.orderBy(F.col("pct").desc_nulls_last(), F.col("location").asc()).limit(k)


def _audience_rows(users: DataFrame, top: DataFrame, audience: str) -> DataFrame:
    """(user, alert) for users who see every alert.

    Their list is the same top-k for all of them, so the top-k is tagged with
    the audience and joined on it: an equi-join whose alert side holds at
    most k rows and is broadcast.
    """
    tagged = F.broadcast(top.withColumn("_audience", F.lit(audience)))
    return users.withColumn("_audience", F.lit(audience)).join(tagged, "_audience").drop("_audience")


def _granted_alerts(alerts: DataFrame, grants: DataFrame, users: DataFrame) -> DataFrame:
    """(user, alert) pairs where a 5x16 energy grant names the alert's market and zone."""
    g = (
        grants.where((F.col("family") == "energy") & (F.col("strip") == WATCHED_STRIP))
        .select("user_name", "market", "load_zone")
        .distinct()
        .join(users.select("user_name"), on="user_name", how="left_semi")
    )
    return g.join(alerts, on=["market", "load_zone"], how="inner")


def top_movers(
    alerts: DataFrame, accounts: DataFrame, grants: DataFrame, today: dt.date | str, k: int = 9
) -> DataFrame:
    """Per user, today's prompt-month alerts visible under their grants, top ``k`` by percent.

    Admins see every alert, so their list is the global top-k, computed once
    and joined to them (at most ``k`` rows on that side).  Other enabled users
    see alerts through an equi-join of their grants on market and zone.
    """
    today_alerts = todays_prompt_alerts(alerts, today)
    admins = accounts.where(F.col("role") == "admin").select("user_name")
    regular = accounts.where((F.col("role") != "admin") & F.col("enabled")).select("user_name")
    admin_rows = _audience_rows(admins, _global_top(today_alerts, k), "admin")
    user_rows = _granted_alerts(today_alerts, grants, regular)
    cols = ["user_name", "location", "market", "curvestart", "shift", "pct", "direction"]
    visible = admin_rows.select(*cols).unionByName(user_rows.select(*cols))
    ranked = _top_k_per_user(visible, k, "rank")
    return ranked.select("user_name", "rank", "location", "market", "curvestart", "shift", "pct", "direction")


def alert_digests(
    alerts: DataFrame, accounts: DataFrame, grants: DataFrame, today: dt.date | str, k: int = 9
) -> DataFrame:
    """Per enabled recipient, up to ``k`` of today's out-of-bounds prompt-month alerts.

    Read-only users only get alerts matching a 5x16 energy grant on market and
    zone; other enabled users get all of them.
    """
    waiting = alerts.where(~F.col("within_bounds"))
    if "status" in alerts.columns:
        waiting = waiting.where((F.col("status") == "waiting") & (F.col("retries") < 5))
    today_alerts = todays_prompt_alerts(waiting, today)
    enabled = accounts.where(F.col("enabled"))
    full = enabled.where(F.col("role") != "readonly").select("user_name")
    readonly = enabled.where(F.col("role") == "readonly").select("user_name")
    full_rows = _audience_rows(full, _global_top(today_alerts, k), "all")
    ro_rows = _granted_alerts(today_alerts, grants, readonly)
    cols = ["user_name", "location", "market", "shift", "pct", "direction"]
    visible = full_rows.select(*cols).unionByName(ro_rows.select(*cols))
    ranked = _top_k_per_user(visible, k, "position")
    return ranked.select("user_name", "position", "location", "market", "shift", "pct", "direction")


def digest_messages(digests: DataFrame, day: dt.date | str) -> DataFrame:
    """One outbox message per recipient and day, listing its alerts in order."""
    line = F.format_string(
        "%d. %s: %s %s (%s%%)",
        F.col("position"),
        F.col("location"),
        F.col("direction"),
        F.col("shift").cast("decimal(20,2)").cast("string"),
        F.col("pct").cast("string"),
    )
    return digests.groupBy("user_name").agg(
        F.lit(str(day)).cast("date").alias("day"),
        F.array_join(
            F.transform(F.sort_array(F.collect_list(F.struct("position", line.alias("line")))), lambda s: s["line"]),
            "\n",
        ).alias("body"),
        F.count(F.lit(1)).cast("int").alias("alerts"),
    )


def queue_digests(messages: DataFrame, outbox: DataFrame | None) -> DataFrame:
    """Messages for recipients not yet in the outbox for that day (append these)."""
    if outbox is None:
        return messages
    return messages.join(outbox.select("user_name", "day"), on=["user_name", "day"], how="left_anti")
