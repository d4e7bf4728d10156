"""Forward-curve analytics for US electricity markets, written as Spark jobs.

The package turns landed price sheets into versioned curve tables, derives
round-the-clock prices, prices retail contracts hour by hour, compares offers
with utility tariffs, raises price-move alerts and filters everything by
subscription.  Every operator is a function from DataFrames to a DataFrame so
that jobs compose with ``DataFrame.transform`` into one lazy plan.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
