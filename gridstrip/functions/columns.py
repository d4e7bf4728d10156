"""Small column expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridstrip.functions.labels import OPEN_END

# Decimal type of stored curve values.
CURVE_DECIMAL = "decimal(20,10)"


def c(name: Column | str) -> Column:
    return F.col(name) if isinstance(name, str) else name


def strip_key(strip: Column | str = "strip") -> Column:
    """A strip compared trimmed and lower-cased (``7X24 `` is ``7x24``)."""
    return F.lower(F.trim(c(strip)))


def operating_day(ts: Column | str = "curvestart") -> Column:
    """The operating day of a version: the date of its publication time."""
    return F.to_date(c(ts))


def open_end() -> Column:
    return F.lit(OPEN_END).cast("timestamp_ntz")


def round_div_cents(numerator: Column, hours: Column, out_type: str = "decimal(20,2)") -> Column:
    """``round(numerator / hours, 2)`` half up, exactly, for decimal numerators.

    The numerator is widened to 10 decimal places and the divisor is an
    integer hour count, so the quotient is held at 16 places before rounding;
    no quotient of that form lies within 1e-16 of a half cent without being on
    it, so rounding the held quotient equals rounding the exact one.
    """
    q = numerator.cast("decimal(30,10)") / hours.cast("decimal(6,0)")
    return F.round(q, 2).cast(out_type)


def null_safe_join_cond(left, right, cols: list[str]) -> Column:
    """Equality on every column, with null equal to null."""
    cond = None
    for name in cols:
        e = left[name].eqNullSafe(right[name])
        cond = e if cond is None else cond & e
    return cond


def strict_join_cond(left, right, cols: list[str]) -> Column:
    """Equality on every column; null equals nothing."""
    cond = None
    for name in cols:
        e = left[name] == right[name]
        cond = e if cond is None else cond & e
    return cond


def parse_mdy(text: Column | str) -> Column:
    """A trimmed ``M/d/yyyy`` date (one- or two-digit month and day), else null."""
    t = F.trim(c(text))
    ok = t.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$")
    return F.when(ok, F.try_to_timestamp(t, F.lit("M/d/yyyy")).cast("date"))


def spread(df, *keys):
    """Hash-partition ``df`` into the session's shuffle partition count.

    Used before a row fan-out (one request becoming thousands of hours): an
    explicit count keeps adaptive execution from coalescing the small input
    back into one task, so the expansion runs on every core.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *keys)
