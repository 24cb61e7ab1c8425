"""Connected components of an undirected graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphlinks.runtime import materialize


def connected_components(edges: DataFrame, left: str = "source_node", right: str = "destination_node") -> DataFrame:
    """``(node, component)`` for every node of an edge, named by its smallest node.

    Alternates two steps until every node points at the smallest one: every node points
    its larger neighbors at its smallest neighbor, then its smaller ones.  Each round
    shuffles edges only, and the distance to the smallest node shrinks by a
    constant factor, so long chains need few rounds.  A hub's edges meet its
    smallest neighbor in a join, whose skewed partitions Spark splits.  Edges that
    already name components, such as an earlier result, take no round.
    """
    u, v = F.col(left), F.col(right)
    current = materialize(
        edges.where((u != v)).select(F.greatest(u, v).alias("high"), F.least(u, v).alias("low")).distinct()
    )
    while not _settled(current):
        both = current.unionByName(current.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("least"))
        larger = both.where("low > high").join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
        smaller = larger.groupBy("high").agg(F.min("low").alias("least"))
        joined = larger.join(smaller, "high")
        current = materialize(
            joined.select(F.col("low").alias("high"), F.col("least").alias("low"))
            .unionByName(joined.select("high", F.col("least").alias("low")))
            .where("high != low")
            .distinct()
        )
    alone = edges.where(u == v).select(u.alias("node"), u.alias("component"))
    roots = current.select(F.col("low").alias("node"), F.col("low").alias("component"))
    found = current.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots).unionByName(alone)
    return found.groupBy("node").agg(F.min("component").alias("component"))


def _settled(edges: DataFrame) -> bool:
    """Whether every node has either one smaller neighbor or only larger ones."""
    ends = edges.select(F.col("high").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("low").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.where("up > 1 or (up = 1 and down = 1)").isEmpty()
