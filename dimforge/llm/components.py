"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm.texts import saved


def _with_least(links: DataFrame) -> DataFrame:
    """Links ``u, v`` with ``least``, the smallest of u and all its v."""
    least = links.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
    return links.join(least, "u")


def connected(links: DataFrame, left: str, right: str) -> DataFrame:
    """``key, component`` of every linked key; a component is named after its
    smallest key.

    Alternates two steps until nothing changes: every key points its larger
    neighbours, then its smaller ones, at the smallest key it knows.  The
    number of rounds grows with the logarithm of a component's size, and each
    round is written to the shared folder.
    """
    one = links.select(F.col(left).alias("u"), F.col(right).alias("v")).where("u != v")
    edges = saved(one.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _with_least(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        small = _with_least(large)
        edges = saved(small.select(F.col("v").alias("u"), F.col("least").alias("v"))
                      .unionByName(small.select("u", F.col("least").alias("v")))
                      .where("u != v").distinct(), "links")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    stars = edges.select(F.col("u").alias("key"), F.col("v").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("key"), "component").distinct())
