"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.storage import stored


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Tie each node's larger (or smaller) neighbours to the smallest node around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    near = both.join(low, "a")
    if large:
        out = near.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        out = near.filter("b < a").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(low.toDF("a", "b"))
    return out.filter("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, component``: for every node of ``a, b`` links but the smallest of each component, that smallest node.

    Alternates large-star and small-star steps until nothing changes, which
    takes a logarithmic number of rounds; each is stored, so no round repeats
    the ones before.
    """
    links = stored(links.filter("a <> b").select("a", "b").distinct(), "links")
    state = None
    while True:
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
        links = stored(_star(_star(links, True), False), "links")
