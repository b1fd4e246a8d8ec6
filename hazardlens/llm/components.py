"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlens.llm.files import stored


def _downward(edges: DataFrame) -> DataFrame:
    return (edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``edges`` (a, b), as (node, component).

    Each round hangs every root below its smallest neighbour, follows the
    pointers up to the new roots and replaces the ends of all edges by their
    roots, until no edge is left.  The smallest node of a component is never
    hung below another, so it is the last root.  Minima are taken before rows
    move, so a node may have any number of links.  A table without edges has
    no nodes.
    """
    left = stored(_downward(edges), "links")
    found = None
    while not left.isEmpty():
        up = left.groupBy("a").agg(F.min("b").alias("up"))
        up = stored(up if found is None else found.unionByName(up), "pointers")
        while True:
            above = up.select(F.col("a").alias("up"), F.col("up").alias("top"))
            next_up = stored(up.join(above, "up", "left").select(
                "a", F.coalesce("top", "up").alias("up"), F.col("top").isNotNull().alias("moved")), "pointers")
            up = next_up.drop("moved")
            if next_up.filter("moved").isEmpty():
                break
        found = up
        for end in ("a", "b"):
            root = found.select(F.col("a").alias(end), F.col("up").alias("root"))
            left = left.join(root, end, "left").withColumn(end, F.coalesce("root", end)).drop("root")
        left = stored(_downward(left), "links")
    if found is None:
        return left.toDF("node", "component")
    return found.toDF("node", "component").unionByName(
        found.select(F.col("up").alias("node"), F.col("up").alias("component")).distinct())
