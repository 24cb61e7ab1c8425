"""Graph construction and statistics.

The graph is held as an edge table; there is no vertex table, so a node exists
only through the edges that name it.  ``simple_graph`` is the entry point of
every other operator: it drops null endpoints and self-loops and keeps each
unordered pair once as ``(smaller id, larger id)``.  All later operators take
that canonical edge table (called ``edges`` below).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphlinks.functions.expressions import DST, SRC, high, low, valid_pair


def simple_graph(raw_edges: DataFrame, src: str = SRC, dst: str = DST) -> DataFrame:
    """Reduce a raw edge list to a simple undirected graph.

    Rows with a null endpoint or equal endpoints are dropped; exact and
    reversed repeats collapse to one ``(source_node < destination_node)`` row.
    The ``distinct`` is a hash aggregate with a map-side partial step, so
    repeats are removed before the shuffle.
    """
    return (
        raw_edges.where(valid_pair(src, dst))
        .select(low(src, dst).alias(SRC), high(src, dst).alias(DST))
        .distinct()
    )


def symmetric_edges(edges: DataFrame) -> DataFrame:
    """Each edge of the simple graph in both directions (no shuffle)."""
    return edges.select(SRC, DST).unionByName(
        edges.select(F.col(DST).alias(SRC), F.col(SRC).alias(DST))
    )


def edge_endpoints(edges: DataFrame) -> DataFrame:
    """One row per edge end: ``node``."""
    return edges.select(F.explode(F.array(SRC, DST)).alias("node"))


def node_degrees(edges: DataFrame) -> DataFrame:
    """``node, degree``: the number of distinct neighbors of every node.

    Counting edge ends is a partial-then-final aggregate, so a hub with a
    third of all edges is pre-counted on every map task instead of landing in
    one reducer as raw rows.
    """
    return edge_endpoints(edges).groupBy("node").agg(F.count(F.lit(1)).alias("degree"))


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """``node, neighbors``: each node's distinct neighbors in ascending order."""
    return (
        symmetric_edges(edges)
        .groupBy(F.col(SRC).alias("node"))
        .agg(F.sort_array(F.collect_list(DST)).alias("neighbors"))
    )


def edge_count(edges: DataFrame) -> DataFrame:
    """``edge_rows``: rows of the symmetric edge table (2 x edges)."""
    return edges.agg((F.count(F.lit(1)) * 2).cast("long").alias("edge_rows"))


def node_count(edges: DataFrame) -> DataFrame:
    """``node_count``: exact number of distinct endpoints."""
    return node_degrees(edges).agg(F.count(F.lit(1)).cast("long").alias("node_count"))


def degree_histogram(edges: DataFrame) -> DataFrame:
    """``degree, nodes``: how many nodes have each degree."""
    return node_degrees(edges).groupBy("degree").agg(F.count(F.lit(1)).alias("nodes"))


def top_degree_nodes(edges: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` nodes of highest degree (ties by node id); a bounded top-k."""
    return node_degrees(edges).orderBy(F.desc("degree"), F.asc("node")).limit(k)


def edge_validation_report(raw_edges: DataFrame, src: str = SRC, dst: str = DST) -> DataFrame:
    """One row counting what is wrong in a raw edge list.

    ``total_rows = null_rows + self_loop_rows + repeat_rows + edges``.
    Two aggregation levels (ordered pair, then unordered pair) feed one final
    global aggregate; no join is needed.
    """
    s, d = F.col(src), F.col(dst)
    kind = (
        F.when(s.isNull() | d.isNull(), F.lit("null"))
        .when(s == d, F.lit("self"))
        .otherwise(F.lit("ok"))
    )
    ordered = raw_edges.groupBy(kind.alias("kind"), s.alias("s"), d.alias("d")).agg(
        F.count(F.lit(1)).alias("n")
    )
    ok = F.col("kind") == "ok"
    unordered = ordered.groupBy(
        "kind",
        F.when(ok, low("s", "d")).alias("lo"),
        F.when(ok, high("s", "d")).alias("hi"),
    ).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("variants"))
    ok_rows = F.coalesce(F.sum(F.when(ok, F.col("n"))), F.lit(0))
    edges = F.count(F.when(ok, F.lit(1)))
    variants = F.coalesce(F.sum(F.when(ok, F.col("variants"))), F.lit(0))
    return unordered.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce(F.sum(F.when(F.col("kind") == "null", F.col("n"))), F.lit(0)).cast("long").alias("null_rows"),
        F.coalesce(F.sum(F.when(F.col("kind") == "self", F.col("n"))), F.lit(0)).cast("long").alias("self_loop_rows"),
        (ok_rows - edges).cast("long").alias("repeat_rows"),
        (ok_rows - variants).cast("long").alias("exact_repeat_rows"),
        edges.cast("long").alias("edges"),
    )


def triangles(edges: DataFrame, degrees: DataFrame | None = None) -> DataFrame:
    """``source_node, via_node, destination_node`` and their ``source_degree, via_degree,
    destination_degree``: every triple of pairwise adjacent nodes, once.

    Each edge is oriented from its endpoint of lower ``(degree, id)`` rank to
    the higher one, and only wedges at a triangle's lowest-ranked corner are
    formed.  A node's out-degree is then at most about sqrt(2 x edges), so
    hubs -- which rank highest -- contribute few wedges; each wedge is closed
    with a semi join against the edge table.
    """
    from graphlinks.operators.paths import edges_with_degrees, pair_neighbors

    ranked = edges_with_degrees(edges, degrees)
    forward = (F.col("du") < F.col("dv")) | ((F.col("du") == F.col("dv")) & (F.col(SRC) < F.col(DST)))
    oriented = ranked.select(
        F.when(forward, F.col(SRC)).otherwise(F.col(DST)).alias("via_node"),
        F.when(forward, F.col(DST)).otherwise(F.col(SRC)).alias("end_node"),
        F.least("du", "dv").alias("via_degree"),
        F.greatest("du", "dv").alias("end_degree"),
    )
    wedges = pair_neighbors(oriented)
    return wedges.join(edges.select(SRC, DST), [SRC, DST], "left_semi").select(
        SRC, "via_node", DST, "source_degree", "via_degree", "destination_degree"
    )


def triangle_count(edges: DataFrame, degrees: DataFrame | None = None) -> DataFrame:
    """``triangles``: the number of unordered triples of pairwise adjacent nodes."""
    return triangles(edges, degrees).agg(F.count(F.lit(1)).cast("long").alias("triangles"))


def triangle_sides(edges: DataFrame, degrees: DataFrame | None = None) -> DataFrame:
    """``source_node, destination_node, du, dv, via_degree``: each edge and the degrees of its ends
    once per shared neighbor, with that neighbor's degree, found without walking every two-hop path."""
    corners = [(SRC, "source_degree"), (DST, "destination_degree"), ("via_node", "via_degree")]

    def side(a: tuple[str, str], b: tuple[str, str], via: tuple[str, str]) -> Column:
        in_order = F.col(a[0]) < F.col(b[0])
        return F.struct(
            low(a[0], b[0]).alias(SRC),
            high(a[0], b[0]).alias(DST),
            F.when(in_order, F.col(a[1])).otherwise(F.col(b[1])).alias("du"),
            F.when(in_order, F.col(b[1])).otherwise(F.col(a[1])).alias("dv"),
            F.col(via[1]).alias("via_degree"),
        )

    s, d, v = corners
    return triangles(edges, degrees).select(F.inline(F.array(side(s, d, v), side(s, v, d), side(d, v, s))))


def clustering_coefficients(edges: DataFrame, degrees: DataFrame) -> DataFrame:
    """``node, degree, triangles, clustering_coefficient`` for every node.

    The coefficient is the share of a node's neighbor pairs that are adjacent, and 0
    for a node with one neighbor.
    """
    corners = triangles(edges, degrees).select(F.explode(F.array(SRC, "via_node", DST)).alias("node"))
    counted = degrees.join(corners.groupBy("node").agg(F.count("*").alias("triangles")), "node", "left")
    d, closed = F.col("degree"), F.coalesce("triangles", F.lit(0).cast("long"))
    share = F.when(d > 1, closed / (d * (d - 1) / 2)).otherwise(0.0)
    return counted.select("node", "degree", closed.alias("triangles"), share.alias("clustering_coefficient"))


def candidate_pairs_by_hub(degrees: DataFrame) -> DataFrame:
    """``node, degree, candidate_pairs, path_share``: the neighbor pairs each node connects."""
    pairs = F.expr("degree * (degree - 1) div 2")
    hubs = degrees.where("degree > 1").select("node", "degree", pairs.alias("candidate_pairs"))
    total = hubs.agg(F.sum(F.col("candidate_pairs").cast("double"))).first()[0]
    return hubs.withColumn("path_share", F.col("candidate_pairs") / F.lit(total).cast("double"))
