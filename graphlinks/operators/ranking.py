"""Rankings: global top-k pairs by one measure and per-node top-k.

Global rankings are an ``orderBy(...).limit(k)``, which Spark plans as a
``TakeOrderedAndProject``: each task keeps its own top k and only those reach
the final merge, so no full sort of the pair table happens.  Ties are broken
by the pair ids so that the output is deterministic.

Per-node rankings filter ``row_number() <= k`` over a window partitioned by
node.  Spark inserts a partial ``WindowGroupLimit`` before the shuffle, so each
map task forwards at most ``k`` rows per node: a hub with millions of
candidates sends ``k`` rows per task instead of its whole candidate list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphlinks.functions.expressions import DST, SRC


def top_links(scored: DataFrame, measure: str, k: int = 100, missing_only: bool = False) -> DataFrame:
    """The ``k`` pairs with the highest ``measure``, descending."""
    if missing_only:
        scored = scored.where(F.col("label") == 0)
    return scored.select(SRC, DST, measure).orderBy(
        F.desc(measure), F.asc(SRC), F.asc(DST)
    ).limit(k)


def per_node_top_k(
    pairs: DataFrame,
    score: str,
    k: int = 10,
    node: str = "node",
    other: str = "candidate",
    both_ends: bool = True,
) -> DataFrame:
    """For each node, its ``k`` best partners by ``score``.

    With ``both_ends`` each pair ranks under both of its nodes; otherwise only
    under ``source_node``.
    """
    both = pairs.select(F.col(SRC).alias(node), F.col(DST).alias(other), score)
    if both_ends:
        both = both.unionByName(pairs.select(F.col(DST).alias(node), F.col(SRC).alias(other), score))
    order = Window.partitionBy(node).orderBy(F.desc(score), F.asc(other))
    return (
        both.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select(node, other, score)
    )
