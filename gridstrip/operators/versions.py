"""Versions: type-2 history, timelines, operating days, defaults and as-of lookups.

A version is one publication of a family and market, identified by its
``curvestart``; its date is the operating day.  A later version of the same
operating day supersedes the whole earlier snapshot; versions of different
days never end one another.

All of these work on the *version list* — one row per (family, market,
curvestart) — which partial aggregation makes from the fact tables before any
shuffle, so the windows here run over a few rows per operating day rather than
over curve rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridstrip.functions.columns import open_end, operating_day
from gridstrip.functions.labels import D9
from gridstrip.session import small_side

# Families priced for a contract, in pricing order.
PRICING_FAMILIES = ["energy", "nonenergy", "rec", "loadprofile", "shaping", "vlr", "lineloss"]


def family_versions(
    energy: DataFrame | None = None,
    charges: DataFrame | None = None,
    tariffs: DataFrame | None = None,
    offers: DataFrame | None = None,
    hourly: DataFrame | None = None,
    factors: DataFrame | None = None,
) -> DataFrame:
    """Distinct versions of every family given: family, market, curvestart, cob, rows.

    ``cob`` is true when any energy row of the version is COB, null for other
    families; ``rows`` counts stored rows, repeats included.
    """
    parts = []

    def add(df, family, with_cob=False):
        fam = F.lit(family) if isinstance(family, str) else family
        agg = [F.count(F.lit(1)).alias("rows")]
        agg.append(F.bool_or("cob").alias("cob") if with_cob else F.lit(None).cast("boolean").alias("cob"))
        parts.append(
            df.groupBy(fam.alias("family"), "market", "curvestart").agg(*agg)
        )

    if energy is not None:
        add(energy, "energy", with_cob=True)
    if charges is not None:
        add(charges, F.col("family"))
    if tariffs is not None:
        add(tariffs, "ptc")
    if offers is not None:
        add(offers, "matrix")
    if hourly is not None:
        add(hourly, F.col("family"))
    if factors is not None:
        add(factors, F.col("family"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def version_history(
    energy: DataFrame, charges: DataFrame, tariffs: DataFrame, offers: DataFrame
) -> DataFrame:
    """Type-2 validity of monthly-family versions.

    curveend is the next version of the same family, market and operating day,
    or the open end for the last one, which alone is current.
    """
    v = family_versions(energy=energy, charges=charges, tariffs=tariffs, offers=offers)
    v = v.withColumn("operating_day", operating_day("curvestart"))
    w = Window.partitionBy("family", "market", "operating_day").orderBy("curvestart")
    nxt = F.lead("curvestart").over(w)
    return v.select(
        "family",
        "market",
        "curvestart",
        "operating_day",
        "cob",
        F.coalesce(nxt, open_end()).alias("curveend"),
        nxt.isNull().alias("is_current"),
        F.col("rows").cast("bigint").alias("rows"),
    )


def version_timeline(energy: DataFrame) -> DataFrame:
    """Every energy version, current and superseded, newest first."""
    v = energy.groupBy("market", "curvestart").agg(F.bool_or("cob").alias("cob"))
    v = v.withColumn("operating_day", operating_day("curvestart"))
    w = Window.partitionBy("market", "operating_day").orderBy("curvestart")
    return v.select(
        "market",
        "operating_day",
        "curvestart",
        "cob",
        F.lead("curvestart").over(w).isNotNull().alias("history"),
    ).orderBy(F.col("operating_day").desc(), F.col("curvestart").desc())


def family_days(versions: DataFrame) -> DataFrame:
    """Latest version per family, market and operating day."""
    return versions.groupBy("family", "market", operating_day("curvestart").alias("operating_day")).agg(
        F.max("curvestart").alias("latest_version")
    )


def all_family_versions(
    energy: DataFrame,
    charges: DataFrame,
    tariffs: DataFrame,
    offers: DataFrame,
    hourly: DataFrame,
    factors: DataFrame,
) -> DataFrame:
    """(family, market, curvestart) of every stored family, without counts."""
    parts = [
        energy.select(F.lit("energy").alias("family"), "market", "curvestart"),
        charges.select("family", "market", "curvestart"),
        tariffs.select(F.lit("ptc").alias("family"), "market", "curvestart"),
        offers.select(F.lit("matrix").alias("family"), "market", "curvestart"),
        hourly.select("family", "market", "curvestart"),
        factors.select("family", "market", "curvestart"),
    ]
    out = None
    for p in parts:
        p = p.distinct()
        out = p if out is None else out.unionByName(p)
    return out


def operating_days(versions: DataFrame) -> DataFrame:
    """Distinct publication days per family and market, newest first.

    ``days_back`` is 0 for the newest day, 1 for the next older day present.
    """
    d = family_days(versions)
    w = Window.partitionBy("family", "market").orderBy(F.col("operating_day").desc())
    return d.select(
        "family",
        "market",
        "operating_day",
        "latest_version",
        (F.row_number().over(w) - 1).cast("int").alias("days_back"),
    ).orderBy("family", "market", F.col("operating_day").desc())


def cob_availability(energy: DataFrame, day_from: str, day_to: str) -> DataFrame:
    """Per market: whether the day range has a current COB and a current intraday version."""
    day = operating_day("curvestart")
    scoped = energy.where(day.between(F.lit(day_from).cast("date"), F.lit(day_to).cast("date")))
    versions = scoped.groupBy("market", "curvestart").agg(F.bool_or("cob").alias("cob"))
    per_day = versions.groupBy("market", operating_day("curvestart").alias("operating_day")).agg(
        F.max_by("cob", "curvestart").alias("cob")
    )
    return per_day.groupBy("market").agg(
        F.bool_or("cob").alias("has_cob"),
        F.bool_or(~F.col("cob")).alias("has_intraday"),
        F.count(F.lit(1)).cast("int").alias("days"),
    )


def intraday_revisions(rows: DataFrame) -> DataFrame:
    """What each version changed against the version of the same operating day that it replaced.

    ``rows`` has family, market, curvestart, month, the nine labels and data.
    Every version takes part twice, as the new side of its own comparison and
    as the base of the next one, so a single aggregation over versions and
    values finds all differences.  Of a value that a version repeats, the
    smallest data counts; null differs from every number.
    """
    value = ["month", *D9]
    version = ["family", "market", "curvestart"]
    by_day = Window.partitionBy("family", "market", operating_day("curvestart")).orderBy("curvestart")
    listed = rows.select(*version).distinct().withColumns({"before": F.lag("curvestart").over(by_day), "after": F.lead("curvestart").over(by_day)})
    replaced = small_side(listed.where("before is not null or after is not null"))
    sides = F.filter(
        F.array(
            F.struct(F.when(F.col("before").isNotNull(), F.col("curvestart")).alias("version"), F.col("before").alias("base"), F.lit(True).alias("is_new")),
            F.struct(F.col("after").alias("version"), F.col("curvestart").alias("base"), F.lit(False).alias("is_new")),
        ),
        lambda side: side["version"].isNotNull(),
    )
    paired = rows.join(replaced, version).select("family", "market", *value, "data", F.explode(sides).alias("side"))
    compared = paired.groupBy("family", "market", F.col("side.version").alias("curvestart"), F.col("side.base").alias("base_version"), *value).agg(
        F.min(F.when(F.col("side.is_new"), F.col("data"))).alias("new"),
        F.min(F.when(~F.col("side.is_new"), F.col("data"))).alias("old"),
        F.bool_or("side.is_new").alias("_in_new"),
        F.bool_or(~F.col("side.is_new")).alias("_in_base"),
    )
    change = F.when(~F.col("_in_base"), "added").when(~F.col("_in_new"), "removed").when(~F.col("new").eqNullSafe(F.col("old")), "changed")
    return compared.withColumn("change", change).where("change is not null").select(*version, "base_version", "change", *value, "old", "new")


def roll_back_weekend(day) -> F.Column:
    """Saturday and Sunday move back to the preceding Friday."""
    wd = F.weekday(day)
    return F.when(wd == 5, F.date_sub(day, 1)).when(wd == 6, F.date_sub(day, 2)).otherwise(day)


def resolve_query_dates(
    versions: DataFrame, offset_days: int = 1, horizon_months: int = 61
) -> DataFrame:
    """Default query dates per family and market when no operating day is given.

    operating_day is the latest day with data; first_day is ``offset_days``
    earlier, rolled back from weekends; the delivery range starts the month
    after the operating day and holds ``horizon_months`` months.
    """
    latest = versions.groupBy("family", "market").agg(F.max(operating_day("curvestart")).alias("operating_day"))
    start = F.add_months(F.trunc("operating_day", "month"), 1)
    return latest.select(
        "family",
        "market",
        "operating_day",
        roll_back_weekend(F.date_sub("operating_day", offset_days)).alias("first_day"),
        start.alias("start_month"),
        F.add_months(start, horizon_months - 1).alias("end_month"),
    )


def latest_by_day(versions: DataFrame, asked: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys``, ``day`` and ``version``, the greatest curvestart dated on or before each asked day; null without one.

    Publications and distinct asked days are put in one order per ``keys``, and
    the last version is carried forward, so no day meets all earlier versions.
    """
    published = versions.select(*keys, operating_day("curvestart").alias("day"), "curvestart", F.lit(False).alias("_asked"))
    days = asked.select(*keys, "day").distinct().select("*", F.lit(None).cast("timestamp_ntz").alias("curvestart"), F.lit(True).alias("_asked"))
    so_far = Window.partitionBy(*keys).orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    carried = published.unionByName(days).withColumn("version", F.max("curvestart").over(so_far))
    return carried.where("_asked").select(*keys, "day", "version")


def versions_as_of(
    requests: DataFrame,
    energy: DataFrame,
    charges: DataFrame,
    hourly: DataFrame,
    factors: DataFrame,
    request_keys: Sequence[str] = ("request_file", "row_no"),
) -> DataFrame:
    """The version of each pricing family in force on each request's curve date.

    Energy needs a version published on the curve date itself; the other
    families take the latest version on or before it, and line losses are
    looked up over all markets.
    """
    # Line losses are one version for all markets: both sides key them on one value.
    market = F.when(F.col("family") == "lineloss", F.lit("*")).otherwise(F.col("market")).alias("_market")
    listed = family_versions(energy=energy, charges=charges, hourly=hourly, factors=factors).select("family", market, "curvestart")
    families = F.explode(F.array(*[F.lit(f) for f in PRICING_FAMILIES])).alias("family")
    asked = requests.select(*request_keys, F.col("curve_date").alias("day"), "market", families).select(*request_keys, "day", "family", market)
    keys = ["family", "_market"]
    in_force = (F.col("family") != "energy") | (operating_day("version") == F.col("day"))
    return asked.join(latest_by_day(listed, asked, keys), [*keys, "day"], "left").select(
        *request_keys, "family", F.when(in_force, F.col("version")).alias("version")
    )


def admission_verdicts(files: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Admission verdict of every file, replaying arrivals in order per family, market and day.

    ``files`` holds file_id, family, market, curvestart, cob and arrived_at;
    ``stored`` (family, market, curvestart, cob) is the state before the
    first arrival.  Tests, in order: ``duplicate`` (stamp equals the current
    version), ``cob_locked`` (energy, a COB version accepted that day),
    ``stale`` (current is newer), ``insert`` (first of the day), else
    ``supersede``.

    Without recursion: before the day is COB-locked the current version is
    the running maximum of earlier stamps, so a file is accepted exactly when
    it beats that maximum.  The first accepted energy COB file locks the day;
    after it only its own stamp is a duplicate and everything else is locked.
    Windows run per (family, market, day) over files, not curve rows.
    """
    part = ["family", "market", "operating_day"]
    f = files.withColumn("operating_day", operating_day("curvestart"))
    energy_cob = F.coalesce(F.col("cob") & (F.col("family") == "energy"), F.lit(False))
    if stored is not None:
        init = stored.withColumn("operating_day", operating_day("curvestart")).groupBy(*part).agg(
            F.max("curvestart").alias("_init_max"),
            F.bool_or(F.coalesce(F.col("cob") & (F.col("family") == "energy"), F.lit(False))).alias("_init_lock"),
        )
        f = f.join(init, part, "left")
    else:
        f = f.withColumn("_init_max", F.lit(None).cast("timestamp_ntz")).withColumn("_init_lock", F.lit(False))
    f = f.withColumn("_init_lock", F.coalesce(F.col("_init_lock"), F.lit(False)))
    w = Window.partitionBy(*part).orderBy("arrived_at", "file_id")
    wp = Window.partitionBy(*part)
    prev = F.greatest(
        F.max("curvestart").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.col("_init_max")
    )
    f = f.withColumn("_pos", F.row_number().over(w)).withColumn("_prev", prev)
    cand = F.col("_prev").isNull() | (F.col("curvestart") > F.col("_prev"))
    f = f.withColumn("_lock", F.min(F.when(cand & energy_cob, F.struct(F.col("_pos").alias("p"), F.col("curvestart").alias("s")))).over(wp))
    locked = F.col("_init_lock") | F.coalesce(F.col("_lock.p") < F.col("_pos"), F.lit(False))
    lock_stamp = F.when(F.col("_init_lock"), F.col("_init_max")).otherwise(F.col("_lock.s"))
    verdict = (
        F.when(locked & (F.col("curvestart") == lock_stamp), F.lit("duplicate"))
        .when(locked, F.lit("cob_locked"))
        .when(F.col("curvestart") == F.col("_prev"), F.lit("duplicate"))
        .when(F.col("curvestart") < F.col("_prev"), F.lit("stale"))
        .when(F.col("_prev").isNull(), F.lit("insert"))
        .otherwise(F.lit("supersede"))
    )
    return f.withColumn("verdict", verdict).drop("_init_max", "_init_lock", "_pos", "_prev", "_lock")


ACCEPTED = ["insert", "supersede"]


def admit_versions(manifest: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Verdict of every logged file, replaying the whole log from an empty state.

    ``manifest`` is the file manifest of ``arrivals``; unparsable names are
    ``rejected``.  The COB flag only counts for energy.
    """
    m = manifest.join(arrivals.select("file_id", "arrived_at"), "file_id")
    good = m.where(F.col("valid")).withColumn("cob", F.col("cob") & (F.col("family") == "energy"))
    judged = admission_verdicts(good.select("file_id", "family", "market", "curvestart", "cob", "arrived_at"))
    bad = m.where(~F.col("valid")).select(
        "file_id",
        F.lit(None).cast("string").alias("family"),
        F.lit(None).cast("string").alias("market"),
        F.lit(None).cast("date").alias("operating_day"),
        F.lit(None).cast("timestamp_ntz").alias("curvestart"),
        F.lit(False).alias("cob"),
        F.lit("rejected").alias("verdict"),
    )
    return judged.select("file_id", "family", "market", "operating_day", "curvestart", "cob", "verdict").unionByName(bad)
