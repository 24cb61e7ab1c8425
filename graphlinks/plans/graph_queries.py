"""Named queries over the co-authorship edge table.

Each function takes ``(spark, base_dir)``, reads ``coauthor_edges`` from
``base_dir`` and returns a DataFrame.  Together they expose every stage of the
link-prediction job on its own: the simple graph and its statistics, two-hop
candidates, labels, the seven pair features, and the rankings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphlinks.functions.expressions import DST, SRC
from graphlinks.operators import graph, labels, ranking, sketches
from graphlinks.operators.components import connected_components as components_of
from graphlinks.operators.paths import path_rows
from graphlinks.operators.recommend import recommendations_for
from graphlinks.operators.scores import AA, CN, DU, FEATURES, JC, ND, PA, RA, score_candidates
from graphlinks.runtime import materialize, scratch_path
from graphlinks.sources.sinks import read_ranking, write_ranking
from graphlinks.sources.tables import coauthor_edges

DEFAULT_SEED = 42


def edges_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """The simple graph, materialized: later plans scan it several times
    (both sides of the path join, degrees, edge marks), and deduplicating the
    raw edge list once is cheaper than once per scan."""
    return materialize(graph.simple_graph(coauthor_edges(spark, base_dir)))


def graph_of(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """``(edges, degrees)``, both materialized."""
    edges = edges_of(spark, base_dir)
    return edges, materialize(graph.node_degrees(edges))


def candidates_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return score_candidates(*graph_of(spark, base_dir))


# Graph construction and statistics


def simple_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    """Canonical simple graph: no nulls, no loops, each pair once as (low, high)."""
    return edges_of(spark, base_dir)


def symmetric_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every edge of the simple graph in both directions."""
    return graph.symmetric_edges(edges_of(spark, base_dir))


def adjacency_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each author's sorted list of distinct co-authors."""
    return graph.adjacency_lists(edges_of(spark, base_dir))


def node_degrees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each author's number of distinct co-authors."""
    return graph.node_degrees(edges_of(spark, base_dir))


def degree_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many authors have each degree."""
    return graph.degree_histogram(edges_of(spark, base_dir))


def top_degree_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 authors of highest degree."""
    return graph.top_degree_nodes(edges_of(spark, base_dir), 100)


def edge_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the symmetric edge table (twice the undirected edges)."""
    return graph.edge_count(edges_of(spark, base_dir))


def node_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact number of authors of the graph."""
    return graph.node_count(edges_of(spark, base_dir))


def edge_validation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null, self-loop and repeated rows of the raw edge list, against clean edges."""
    return graph.edge_validation_report(coauthor_edges(spark, base_dir))


def two_hop_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every path u - w - v with u < v."""
    edges, degrees = graph_of(spark, base_dir)
    return path_rows(edges, degrees).select(SRC, "via_node", DST)


def triangle_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of co-author triangles."""
    return graph.triangle_count(*graph_of(spark, base_dir))


def clustering_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every author, the share of co-author pairs who are co-authors themselves."""
    return graph.clustering_coefficients(*graph_of(spark, base_dir))


def candidate_pairs_by_hub(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candidate pairs that each author connects as the middle of two-step paths."""
    return graph.candidate_pairs_by_hub(graph_of(spark, base_dir)[1])


def connected_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of authors that any chain of collaborations joins, with its size.

    No link can be predicted between two groups.
    """
    found = materialize(components_of(edges_of(spark, base_dir)))
    sizes = found.groupBy("component").agg(F.count("*").alias("component_size"))
    return found.join(sizes, "component").select("node", "component", "component_size")


def candidate_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row sizing: nodes, edges, max degree, paths, positives, missing links.

    Path counts come from degrees alone (sum of d(d-1)/2); positives and
    missing links need the candidate aggregate.  The two one-row aggregates
    are combined by a union and a final sum, without a join.
    """
    edges, degrees = graph_of(spark, base_dir)
    d = F.col("degree")
    zero = F.lit(0).cast("long")
    from_degrees = degrees.agg(
        F.count(F.lit(1)).cast("long").alias("nodes"),
        F.expr("sum(degree) div 2").alias("edges"),
        F.max(d).cast("long").alias("max_degree"),
        F.expr("sum(degree * (degree - 1) div 2)").alias("two_hop_paths"),
        zero.alias("positives"),
        zero.alias("missing_links"),
    )
    label = F.col("label")
    from_candidates = score_candidates(edges, degrees).agg(
        zero.alias("nodes"),
        zero.alias("edges"),
        zero.alias("max_degree"),
        zero.alias("two_hop_paths"),
        F.count(F.when(label == 1, F.lit(1))).cast("long").alias("positives"),
        F.count(F.when(label == 0, F.lit(1))).cast("long").alias("missing_links"),
    )
    both = from_degrees.unionByName(from_candidates)
    return both.agg(
        F.sum("nodes").cast("long").alias("nodes"),
        F.sum("edges").cast("long").alias("edges"),
        F.coalesce(F.max("max_degree"), F.lit(0)).cast("long").alias("max_degree"),
        F.sum("two_hop_paths").cast("long").alias("two_hop_paths"),
        F.sum("positives").cast("long").alias("positives"),
        F.sum("missing_links").cast("long").alias("missing_links"),
    )


# Candidates and labels


def missing_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs at distance exactly two."""
    return labels.missing_links(candidates_of(spark, base_dir))


def positive_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Edges closing a triangle, labeled 1."""
    return labels.positive_links(*graph_of(spark, base_dir))


def balanced_negatives(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """min(P, M) missing links chosen by seeded hash, labeled 0."""
    return labels.balanced_negatives(*graph_of(spark, base_dir), seed)


def labeled_links(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Positives plus balanced negatives."""
    return labels.labeled_links(*graph_of(spark, base_dir), seed)


def labeled_feature_table(
    spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED, graph: tuple[DataFrame, DataFrame] | None = None
) -> DataFrame:
    """Labeled pairs with features; only the labeled pairs are scored.

    ``graph`` is the result of ``graph_of``, if the caller has it already.
    """
    edges, degrees = graph or graph_of(spark, base_dir)
    return labels.with_features(labels.labeled_sums(edges, degrees, seed))


def link_features(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every labeled pair with its seven features and label (the model input)."""
    return labeled_feature_table(spark, base_dir, seed)


# Scores of every candidate pair


def score_all_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every candidate pair with all seven features and whether it is an edge."""
    return candidates_of(spark, base_dir)


def _one_measure(spark: SparkSession, base_dir: str, measure: str) -> DataFrame:
    return candidates_of(spark, base_dir).select(SRC, DST, measure)


def common_neighbors_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shared co-authors of every candidate pair."""
    return _one_measure(spark, base_dir, CN)


def jaccard_coefficient(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shared over all co-authors of either endpoint."""
    return _one_measure(spark, base_dir, JC)


def pref_attach_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product of the two degrees."""
    return _one_measure(spark, base_dir, PA)


def adamic_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of 1/log10 d(w) over shared co-authors w."""
    return _one_measure(spark, base_dir, AA)


def resource_allocation_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of 1/d(w) over shared co-authors, each term rounded to 12 places."""
    return _one_measure(spark, base_dir, RA)


def neighborhood_distance_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cosine similarity of the neighborhoods: CN / sqrt(d(u) d(v))."""
    return _one_measure(spark, base_dir, ND)


def source_node_degree(spark: SparkSession, base_dir: str) -> DataFrame:
    """Degree of the lower-id endpoint."""
    return _one_measure(spark, base_dir, DU)


def features_by_label_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of each feature for edges (label 1) and missing links (label 0)."""
    return candidates_of(spark, base_dir).groupBy("label").agg(
        F.count(F.lit(1)).cast("long").alias("pairs"),
        *[F.avg(F.col(c).cast("double")).alias(f"avg_{c}") for c in FEATURES],
    )


# Rankings


def _published_ranking(spark: SparkSession, base_dir: str, measure: str, key: str) -> DataFrame:
    """Top 100 labeled pairs by one measure, written as one CSV and read back."""
    top = ranking.top_links(labeled_feature_table(spark, base_dir), measure, 100)
    path = scratch_path(spark, f"rankings/{key}")
    write_ranking(top, path)
    kind = "long" if measure in (CN, PA) else "double"
    return read_ranking(spark, path, measure, kind).orderBy(F.desc(measure), SRC, DST)


def top_links_cn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labeled pairs with the highest common-neighbor count."""
    return _published_ranking(spark, base_dir, CN, "CN")


def top_links_jc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labeled pairs with the highest Jaccard coefficient."""
    return _published_ranking(spark, base_dir, JC, "JC")


def top_links_pa(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labeled pairs with the highest preferential-attachment score."""
    return _published_ranking(spark, base_dir, PA, "PA")


def top_links_aa(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labeled pairs with the highest Adamic-Adar score."""
    return _published_ranking(spark, base_dir, AA, "AA")


def top_links_ra(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labeled pairs with the highest resource-allocation index."""
    return _published_ranking(spark, base_dir, RA, "RA")


def top_links_nd(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labeled pairs with the highest neighborhood-distance score."""
    return _published_ranking(spark, base_dir, ND, "ND")


def top_missing_links_aa(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best not-yet collaborations by Adamic-Adar."""
    return ranking.top_links(candidates_of(spark, base_dir), AA, 100, missing_only=True)


def top_missing_links_ra(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best not-yet collaborations by resource allocation."""
    return ranking.top_links(candidates_of(spark, base_dir), RA, 100, missing_only=True)


def top_missing_links_cn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best not-yet collaborations by common-neighbor count."""
    return ranking.top_links(candidates_of(spark, base_dir), CN, 100, missing_only=True)


def top_missing_links_jc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best not-yet collaborations by Jaccard coefficient."""
    return ranking.top_links(candidates_of(spark, base_dir), JC, 100, missing_only=True)


def top_missing_links_pa(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best not-yet collaborations by preferential attachment."""
    return ranking.top_links(candidates_of(spark, base_dir), PA, 100, missing_only=True)


def top_missing_links_nd(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best not-yet collaborations by neighborhood distance (cosine)."""
    return ranking.top_links(candidates_of(spark, base_dir), ND, 100, missing_only=True)


def per_author_recommendations(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """For every author, the k best authors two steps away by Adamic-Adar."""
    edges, degrees = graph_of(spark, base_dir)
    return recommendations_for(degrees.select("node"), edges, degrees, k)


# Sketches


def approx_node_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of authors (HLL sketch, relative error well under 5%)."""
    return sketches.approx_node_count(coauthor_edges(spark, base_dir))


def approx_degree_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate degree quantiles 0.5, 0.9, 0.99 and 0.999."""
    return sketches.approx_degree_quantiles(edges_of(spark, base_dir))


def approx_candidate_pair_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of candidate pairs, without generating any path."""
    return sketches.approx_candidate_pair_count(edges_of(spark, base_dir))


def approx_jaccard_similar_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs with strongly overlapping co-author sets, found by MinHash LSH."""
    edges, degrees = graph_of(spark, base_dir)
    return sketches.approx_jaccard_similar_pairs(edges, degrees=degrees)
