"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstrip.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for all ids in links (a, b).

    Labels spread along links and then jump to the label of their label, which
    halves long chains, until none changes.
    """
    edges = stored(links.select(F.col("a").alias("u"), F.col("b").alias("v")).union(links.select("b", "a")).distinct(), "links")
    labels = stored(edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("label")).withColumnRenamed("u", "id"), "labels")
    while True:
        near = edges.join(labels, F.col("v") == F.col("id")).groupBy("u").agg(F.min("label").alias("near"))
        spread = labels.join(near, F.col("id") == F.col("u")).select("id", F.col("label").alias("old"), F.least("label", "near").alias("to"))
        jump = labels.select(F.col("id").alias("to"), F.col("label").alias("far"))
        after = stored(spread.join(jump, "to").select("id", "old", F.least("to", "far").alias("label")), "labels")
        labels = after.select("id", "label")
        if after.filter("label < old").isEmpty():
            return labels.withColumnRenamed("label", "component")
