"""Pair scores: common neighbors, Jaccard, preferential attachment,
Adamic-Adar, resource allocation, neighborhood distance (cosine) and the
source-node degree.

Two plans compute the same numbers:

* ``score_candidates`` scores every candidate pair (every pair of distinct
  nodes sharing a neighbor).  It aggregates the two-hop paths by pair: one
  hash aggregate yields the candidate set, the common-neighbor count, and the
  Adamic-Adar and resource-allocation sums.  Neighbor lists are shuffled, not
  paths: all paths of a pair are formed in one partition and summed there.
  The endpoint degrees ride along the lists, and edges meet their pair in the
  same aggregate, so no join on the (very large) pair table is needed afterwards.
* ``score_pairs`` scores only the pairs asked for.  For each pair it expands
  the neighbors of the lower-degree endpoint and keeps those adjacent to the
  other endpoint, so the cost follows ``min(d(u), d(v))`` per pair, not the
  number of paths in the graph.  Pairs without a shared neighbor are kept
  with zero scores.

Adamic-Adar terms (1/log10 d(w), base-10 logarithm) and resource-allocation
terms (1/d(w)) are rounded to 12 decimal places and summed exactly as
fixed-point longs, so a score never depends on the order of its terms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphlinks.functions.expressions import (
    DST,
    SRC,
    adamic_weight_units,
    high,
    low,
    resource_weight_units,
    units_to_double,
)
from graphlinks.operators.graph import node_degrees, symmetric_edges
from graphlinks.operators.paths import DEFAULT_PATHS_PER_CELL, degree_lookup, fan_out_partitions, gathered_paths
from graphlinks.runtime import materialize

CN = "common_neighbors_count"
JC = "jaccard_coefficient"
PA = "pref_attach_score"
AA = "adamic_score"
RA = "resource_allocation_index"
ND = "neighborhood_distance_score"
DU = "source_node_degree"

MEASURES = [CN, JC, PA, AA, RA, ND]
FEATURES = [CN, JC, PA, AA, RA, ND, DU]


def _score_columns(cn: Column, du: Column, dv: Column, aa: Column, ra_units: Column) -> list[Column]:
    cn_d = cn.cast("double")
    union = (du + dv - cn).cast("double")
    product = du.cast("long") * dv.cast("long")
    return [
        cn.cast("long").alias(CN),
        F.when(union > 0, cn_d / union).otherwise(F.lit(0.0)).alias(JC),
        product.alias(PA),
        units_to_double(F.coalesce(aa, F.lit(0))).alias(AA),
        units_to_double(F.coalesce(ra_units, F.lit(0))).alias(RA),
        F.when(product > 0, cn_d / F.sqrt(product.cast("double"))).otherwise(F.lit(0.0)).alias(ND),
        du.cast("long").alias(DU),
    ]


def score_candidates(
    edges: DataFrame,
    degrees: DataFrame | None = None,
    paths_per_cell: int = DEFAULT_PATHS_PER_CELL,
) -> DataFrame:
    """Every candidate pair with its seven features and ``label``.

    ``label`` is 1 when the pair is itself an edge, else 0 (a missing link).
    Columns: source_node, destination_node, the seven features, label.
    """
    degrees = node_degrees(edges) if degrees is None else degrees
    grouped = (
        gathered_paths(edges, degrees, paths_per_cell)
        .groupBy("part", "end_node", "other_node", "end_degree", "other_degree")
        .agg(
            F.count("via_degree").alias("cn"),
            F.sum("aa").alias("aa"),
            F.sum("ra").alias("ra"),
            F.max(F.col("via_degree").isNull().cast("int")).alias("label"),
        )
        .where(F.col("cn") > 0)
    )
    in_order = F.col("end_node") < F.col("other_node")
    canonical = grouped.select(
        low("end_node", "other_node").alias(SRC),
        high("end_node", "other_node").alias(DST),
        F.when(in_order, F.col("end_degree")).otherwise(F.col("other_degree")).alias("du"),
        F.when(in_order, F.col("other_degree")).otherwise(F.col("end_degree")).alias("dv"),
        "cn", "aa", "ra", "label",
    )
    return canonical.select(
        SRC,
        DST,
        *_score_columns(F.col("cn"), F.col("du"), F.col("dv"), F.col("aa"), F.col("ra")),
        F.col("label"),
    )


def shared_sums() -> list[Column]:
    """Aggregates over a pair's shared neighbors (``via_degree``), with the pair's own degrees
    ``du`` and ``dv``, from which all measures follow."""
    return [
        F.count("via_degree").alias("cn"),
        F.sum(adamic_weight_units("via_degree")).alias("aa"),
        F.sum(resource_weight_units("via_degree")).alias("ra"),
        F.max("du").alias("du"),
        F.max("dv").alias("dv"),
    ]


def scored_sums(pairs: DataFrame, keep: list[str]) -> DataFrame:
    """The seven features of pairs that hold their ``shared_sums``; ``keep`` lists more columns to carry through."""
    return pairs.select(SRC, DST, *_score_columns(F.col("cn"), F.col("du"), F.col("dv"), F.col("aa"), F.col("ra")), *keep)


def attach_degrees(pairs: DataFrame, degrees: DataFrame) -> DataFrame:
    """Add ``du`` and ``dv``; pairs with an endpoint outside the graph drop out."""
    return pairs.join(degree_lookup(degrees, SRC, "du"), SRC).join(
        degree_lookup(degrees, DST, "dv"), DST
    )


def deal_pivots(pairs_with_degrees: DataFrame, rows_per_cell: int = DEFAULT_PATHS_PER_CELL) -> tuple[DataFrame, DataFrame]:
    """Which endpoint of each pair to expand, and over how many join cells.

    Returns ``(source_node, destination_node, pivot, other, cell)``, where ``pivot`` is the
    endpoint of lower degree, and ``(pivot, cells)``.  An endpoint named in so many
    pairs that it would yield more than ``rows_per_cell`` rows has its pairs dealt over
    several cells; each cell needs a copy of its neighbors.
    """
    u, v, du, dv = F.col(SRC), F.col(DST), F.col("du"), F.col("dv")
    small_first = (du < dv) | ((du == dv) & (u < v))
    pivots = pairs_with_degrees.select(
        SRC,
        DST,
        F.when(small_first, u).otherwise(v).alias("pivot"),
        F.when(small_first, v).otherwise(u).alias("other"),
        F.least(du, dv).alias("fan_out"),
    )
    cells = F.least(F.count("*"), F.ceil(F.count("*") * F.max("fan_out") / F.lit(float(rows_per_cell)))).cast("int")
    named = pivots.groupBy("pivot").agg(cells.alias("cells"))
    split = named.where("cells > 1")
    cell = F.coalesce(F.pmod(F.xxhash64("other"), F.col("cells")).cast("int"), F.lit(0))
    return pivots.join(split, "pivot", "left").select(SRC, DST, "pivot", "other", cell.alias("cell")), named


def neighbors_of_pivots(
    pairs_with_degrees: DataFrame, edges: DataFrame, rows_per_cell: int = DEFAULT_PATHS_PER_CELL
) -> DataFrame:
    """``pivot, other, via_node``: each pair with the neighbors of ``pivot``, its endpoint of
    lower degree; ``other`` is the opposite endpoint.

    A hub paired with many small authors never has its own neighbor list expanded, and
    only neighbors of expanded endpoints move.
    """
    dealt, named = deal_pivots(pairs_with_degrees, rows_per_cell)
    around = (
        symmetric_edges(edges).select(F.col(SRC).alias("pivot"), F.col(DST).alias("via_node"))
        .join(named, "pivot")
        .select("pivot", "via_node", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)).alias("cell"))
    )
    n = fan_out_partitions(pairs_with_degrees)
    keys = ["pivot", "cell"]
    expanded = dealt.select("pivot", "other", "cell").repartition(n, *keys).join(around.repartition(n, *keys), keys)
    return expanded.select("pivot", "other", "via_node")


def shared_neighbor_rows(
    pairs_with_degrees: DataFrame, edges: DataFrame, degrees: DataFrame, rows_per_cell: int = DEFAULT_PATHS_PER_CELL
) -> DataFrame:
    """``source_node, destination_node, via_node, via_degree`` per shared neighbor.

    ``pairs_with_degrees`` holds distinct pairs with ``du`` and ``dv``.  The
    neighbors of the endpoint of lower degree are expanded (the cheaper side),
    then kept only if they are adjacent to the other endpoint.  The edges that show
    this also bring the neighbor's degree, so the expanded rows hold ids only.
    """
    expanded = neighbors_of_pivots(pairs_with_degrees, edges, rows_per_cell)
    adjacent = (
        symmetric_edges(edges).select(F.col(SRC).alias("via_node"), F.col(DST).alias("other"))
        .join(degree_lookup(degrees, "via_node", "via_degree"), "via_node")
    )
    shared = expanded.join(adjacent, ["via_node", "other"])
    return shared.select(low("pivot", "other").alias(SRC), high("pivot", "other").alias(DST), "via_node", "via_degree")


def score_pairs(
    pairs: DataFrame,
    edges: DataFrame,
    degrees: DataFrame | None = None,
    keep: list[str] | None = None,
    with_degrees: bool = False,
) -> DataFrame:
    """Score given pairs (``source_node < destination_node``, distinct).

    Pairs naming a node outside the graph are dropped; pairs without a shared
    neighbor are kept with CN = JC = AA = RA = ND = 0.  ``keep`` lists extra
    columns of ``pairs`` to carry through (one value per pair);
    ``with_degrees`` adds both endpoint degrees as ``du`` and ``dv``.
    """
    keep = keep or []
    degrees = node_degrees(edges) if degrees is None else degrees
    known = materialize(attach_degrees(pairs.select(SRC, DST, *keep), degrees))
    shared = shared_neighbor_rows(known.select(SRC, DST, "du", "dv"), edges, degrees)
    terms = shared.select(
        SRC,
        DST,
        F.lit(1).alias("shared"),
        adamic_weight_units("via_degree").alias("aa_term"),
        resource_weight_units("via_degree").alias("ra_term"),
        F.lit(None).cast("long").alias("du"),
        F.lit(None).cast("long").alias("dv"),
        *[F.lit(None).alias(c) for c in keep],
    )
    base = known.select(
        SRC,
        DST,
        F.lit(0).alias("shared"),
        F.lit(0).cast("long").alias("aa_term"),
        F.lit(0).cast("long").alias("ra_term"),
        F.col("du").cast("long").alias("du"),
        F.col("dv").cast("long").alias("dv"),
        *keep,
    )
    terms = terms.select(*[terms[c].cast(base.schema[c].dataType).alias(c) for c in base.columns])
    grouped = (
        base.unionByName(terms)
        .groupBy(SRC, DST)
        .agg(
            F.sum("shared").alias("cn"),
            F.sum("aa_term").alias("aa"),
            F.sum("ra_term").alias("ra"),
            F.max("du").alias("du"),
            F.max("dv").alias("dv"),
            *[F.max(c).alias(c) for c in keep],
        )
        .where(F.col("du").isNotNull())
    )
    return grouped.select(
        SRC,
        DST,
        *keep,
        *_score_columns(F.col("cn"), F.col("du"), F.col("dv"), F.col("aa"), F.col("ra")),
        *([F.col("du").cast("long").alias("du"), F.col("dv").cast("long").alias("dv")] if with_degrees else []),
    )
