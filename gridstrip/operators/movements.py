"""How current energy curves behave over operating days: their volatility and their gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridstrip.functions.columns import operating_day, strip_key
from gridstrip.functions.labels import SERIES_NO_STRIP
from gridstrip.operators.energy import around_the_clock, current_versions
from gridstrip.session import small_side

BLOCKS = ["5x16", "2x16", "7x8"]
HORIZON_MONTHS = 61


def curve_volatility(energy: DataFrame) -> DataFrame:
    """Daily volatility of the round-the-clock price of each series and delivery month.

    It is the sample deviation of the logarithms of one operating day's price
    over the day before's, whatever the days between.  Prices that lack a block
    or are not above zero are left out; of a version's COB and intraday price
    the smaller counts.
    """
    current = small_side(current_versions(energy).select("market", "curvestart"))
    prices = around_the_clock(energy.join(current, ["market", "curvestart"], "left_semi")).where((F.col("blocks") >= len(BLOCKS)) & (F.col("data") > 0))
    series = ["market", *SERIES_NO_STRIP, "month"]
    daily = prices.groupBy(*series, "curvestart").agg(F.min("data").cast("double").alias("price"))
    before = F.lag("price").over(Window.partitionBy(*series).orderBy("curvestart"))
    return (
        daily.withColumn("move", F.log(F.col("price") / before))
        .groupBy(*series)
        .agg(F.count("*").cast("int").alias("days"), F.stddev_samp("move").alias("volatility"))
    )


def curve_gaps(energy: DataFrame) -> DataFrame:
    """Runs of delivery months for which a current version has no price of a block.

    A version should price each of its series, and each series of the operating
    day before, in all three blocks for 61 months from the month after its day.
    ``dropped`` marks series that only the day before had.  Labels are compared
    without surrounding blanks.
    """
    by_day = Window.partitionBy("market").orderBy("curvestart")
    current = small_side(current_versions(energy).select("market", "curvestart", F.lead("curvestart").over(by_day).alias("after")))
    start = F.add_months(F.trunc(operating_day("curvestart"), "month"), 1)
    month = F.trunc("month", "month")
    offset = ((F.year(month) - F.year(start)) * 12 + F.month(month) - F.month(start)).cast("int")
    labels = [F.trim(c).alias(c) for c in SERIES_NO_STRIP]
    priced = lambda block: F.collect_set(F.when((strip_key("strip") == block) & F.col("data").isNotNull(), offset)).alias(block)
    series = ["market", "curvestart", *SERIES_NO_STRIP]
    own = energy.join(current, ["market", "curvestart"]).groupBy("market", "curvestart", "after", *labels).agg(*map(priced, BLOCKS))

    # Every series is looked for in the next version as well.
    carried = own.where("after is not null").select("market", F.col("after").alias("curvestart"), *SERIES_NO_STRIP, *(F.array().cast("array<int>").alias(b) for b in BLOCKS), F.lit(True).alias("dropped"))
    expected = own.select(*series, *BLOCKS, F.lit(False).alias("dropped")).unionByName(carried)
    whole = expected.groupBy(*series).agg(*(F.flatten(F.collect_list(b)).alias(b) for b in BLOCKS), F.bool_and("dropped").alias("dropped"))

    months = F.sequence(F.lit(0), F.lit(HORIZON_MONTHS - 1))
    missing = F.explode(F.array(*(F.struct(F.lit(b).alias("block"), F.array_except(months, F.col(b)).alias("months")) for b in BLOCKS)))
    gaps = whole.select(*series, "dropped", missing.alias("gap")).select(*series, "dropped", F.col("gap.block").alias("block"), F.posexplode("gap.months").alias("pos", "at"))
    # Within a run, a month and its position in the list of missing ones rise together.
    runs = gaps.groupBy(*series, "dropped", "block", (F.col("at") - F.col("pos")).alias("run")).agg(F.min("at").alias("first"), F.count("*").cast("int").alias("months"))
    return runs.select(
        *series, "block", F.add_months(start, F.col("first")).alias("first_month"),
        F.add_months(start, F.col("first") + F.col("months") - 1).alias("last_month"), "months", "dropped",
    )
