"""Groups of linked rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every node of ``links`` (columns a, b).

    Each turn points every node at the smallest node among its neighbours and
    itself: first the larger neighbours of a node, then the smaller ones.
    Both steps keep the components, and they end when every node points
    straight at the smallest of its component, after about log(n) turns.
    Only one number a turn comes back to the driver.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                        .where("high <> low").distinct())
    before = None
    while True:
        both = edges.select("high", "low").union(edges.select(F.col("low"), F.col("high"))).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("_least"))
        # Larger neighbours point at the smallest of the node and its neighbours.
        edges = (edges.select(F.col("low").alias("node"), F.col("high").alias("other")).join(least, "node")
                 .select(F.col("other").alias("high"), F.least("node", "_least").alias("low")).distinct())
        # Smaller neighbours, and the node, point at the smallest of them.
        least = edges.groupBy("high").agg(F.min("low").alias("_least"))
        edges = (edges.join(least, "high")
                 .select(F.explode(F.array(F.struct("high", F.col("_least").alias("low")),
                                           F.struct(F.col("low").alias("high"), F.col("_least").alias("low")))).alias("e"))
                 .select("e.*").where("high <> low").distinct())
        edges = materialize(edges)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
        before = now
