"""Operator tests on small graphs built here, checked against plain Python."""

from __future__ import annotations

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from graphlinks.functions.expressions import DST, SRC
from graphlinks.operators import graph, labels, ranking
from graphlinks.operators.paths import two_hop_paths
from graphlinks.operators.scores import attach_degrees, score_candidates, score_pairs, shared_neighbor_rows
from graphlinks.plans import graph_queries
from graphlinks.runtime import materialize

TINY = [(1, 2), (1, 3), (2, 3), (2, 4), (3, 4), (4, 5), (5, 6), (5, 7), (8, 9)]
SCHEMA = "source_node long, destination_node long"

# Expected scores of every candidate pair of TINY:
# (u, v): (label, CN, JC, PA, AA, RA, ND, d(u))
TINY_SCORES = {
    (1, 2): (1, 1, 0.25, 6, 2.095903, 0.333333, 0.408248, 2),
    (1, 3): (1, 1, 0.25, 6, 2.095903, 0.333333, 0.408248, 2),
    (1, 4): (0, 2, 0.666667, 6, 4.191807, 0.666667, 0.816497, 2),
    (2, 3): (1, 2, 0.5, 9, 5.417831, 0.833333, 0.666667, 3),
    (2, 4): (1, 1, 0.2, 9, 2.095903, 0.333333, 0.333333, 3),
    (2, 5): (0, 1, 0.2, 9, 2.095903, 0.333333, 0.333333, 3),
    (3, 4): (1, 1, 0.2, 9, 2.095903, 0.333333, 0.333333, 3),
    (3, 5): (0, 1, 0.2, 9, 2.095903, 0.333333, 0.333333, 3),
    (4, 6): (0, 1, 0.333333, 3, 2.095903, 0.333333, 0.577350, 3),
    (4, 7): (0, 1, 0.333333, 3, 2.095903, 0.333333, 0.577350, 3),
    (6, 7): (0, 1, 1.0, 1, 2.095903, 0.333333, 1.0, 1),
}


def edges_df(spark, pairs):
    return spark.createDataFrame(pairs, SCHEMA)


def brute_force(pairs):
    """Plain-Python scores of every candidate pair of a raw edge list."""
    nbrs = {}
    for u, v in pairs:
        if u is None or v is None or u == v:
            continue
        nbrs.setdefault(u, set()).add(v)
        nbrs.setdefault(v, set()).add(u)
    out = {}
    for u, v in itertools.combinations(sorted(nbrs), 2):
        shared = nbrs[u] & nbrs[v]
        if not shared:
            continue
        du, dv = len(nbrs[u]), len(nbrs[v])
        aa = sum(1 / math.log10(len(nbrs[w])) for w in shared)
        ra = sum(round(1 / len(nbrs[w]), 12) for w in shared)
        cn = len(shared)
        out[(u, v)] = (int(v in nbrs[u]), cn, cn / len(nbrs[u] | nbrs[v]), du * dv, aa, ra, cn / math.sqrt(du * dv), du)
    return out


def collect_scores(df):
    cols = ["label", "common_neighbors_count", "jaccard_coefficient", "pref_attach_score", "adamic_score",
            "resource_allocation_index", "neighborhood_distance_score", "source_node_degree"]
    return {(r[SRC], r[DST]): tuple(r[c] for c in cols) for r in df.collect()}


def assert_scores(actual, expected, tol=1e-6):
    assert set(actual) == set(expected)
    for key, exp in expected.items():
        for a, e in zip(actual[key], exp):
            assert a == pytest.approx(e, abs=tol), (key, actual[key], exp)


def test_tiny_graph_counts(spark):
    e = graph.simple_graph(edges_df(spark, TINY))
    assert graph.edge_count(e).first()["edge_rows"] == 18
    assert graph.node_count(e).first()["node_count"] == 9
    degrees = {r["node"]: r["degree"] for r in graph.node_degrees(e).collect()}
    assert degrees == {1: 2, 2: 3, 3: 3, 4: 3, 5: 3, 6: 1, 7: 1, 8: 1, 9: 1}
    assert two_hop_paths(e).count() == 13
    assert graph.triangle_count(e).first()["triangles"] == 2
    adjacency = {r["node"]: r["neighbors"] for r in graph.adjacency_lists(e).collect()}
    assert adjacency[4] == [2, 3, 5]


def test_tiny_graph_scores(spark):
    e = graph.simple_graph(edges_df(spark, TINY))
    assert_scores(collect_scores(score_candidates(e)), TINY_SCORES)


def test_dirty_edges_reduce_to_simple_graph(spark):
    # Made-up dirty rows: repeats, a reversed repeat, a loop and a null endpoint.
    raw = edges_df(spark, [(1, 2), (1, 2), (2, 1), (3, 3), (None, 4), (3, 2)])
    e = graph.simple_graph(raw)
    assert sorted(map(tuple, e.collect())) == [(1, 2), (2, 3)]
    assert graph.symmetric_edges(e).count() == 4
    report = graph.edge_validation_report(raw).first().asDict()
    assert report == {"total_rows": 6, "null_rows": 1, "self_loop_rows": 1, "repeat_rows": 2,
                      "exact_repeat_rows": 1, "edges": 2}


def test_star_has_missing_links_and_no_positives(spark):
    e = graph.simple_graph(edges_df(spark, [(0, 1), (0, 2), (0, 3)]))
    c = materialize(score_candidates(e))
    rows = c.collect()
    assert len(rows) == 3 and all(r["label"] == 0 for r in rows)
    assert all(r["jaccard_coefficient"] == 1.0 and r["neighborhood_distance_score"] == 1.0 for r in rows)
    assert labels.labeled_links(e, graph.node_degrees(e)).count() == 0


def test_complete_graph_has_no_negatives(spark):
    e = graph.simple_graph(edges_df(spark, list(itertools.combinations(range(4), 2))))
    assert labels.positive_links(e).count() == 6
    assert labels.balanced_negatives(e, graph.node_degrees(e)).count() == 0


def test_empty_graph(spark):
    e = graph.simple_graph(edges_df(spark, []))
    assert graph.edge_count(e).first()["edge_rows"] == 0
    assert graph.node_count(e).first()["node_count"] == 0
    assert score_candidates(e).count() == 0


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_graphs_match_brute_force(spark, seed):
    rng = random.Random(seed)
    nodes = list(range(1, 40))
    pairs = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(120)]
    pairs += [(None, 3), (5, 5), pairs[0], pairs[1][::-1]]
    e = graph.simple_graph(edges_df(spark, pairs))
    expected = brute_force(pairs)
    assert_scores(collect_scores(score_candidates(e)), expected)
    # A hub grid of one path per cell gives the same scores.
    assert_scores(collect_scores(score_candidates(e, paths_per_cell=1)), expected)
    # Laws: sum of CN = sum of d(d-1)/2; CN over positives = 3 x triangles.
    degrees = [r["degree"] for r in graph.node_degrees(e).collect()]
    assert sum(v[1] for v in expected.values()) == sum(d * (d - 1) // 2 for d in degrees)
    triangles = graph.triangle_count(e).first()["triangles"]
    assert sum(v[1] for v in expected.values() if v[0] == 1) == 3 * triangles


def test_paths_are_unique_and_salting_invariant(spark):
    rng = random.Random(5)
    hub = [(0, i) for i in range(1, 60)] + [(rng.randint(1, 59), rng.randint(1, 59)) for _ in range(40)]
    e = graph.simple_graph(edges_df(spark, hub))
    plain = sorted(map(tuple, two_hop_paths(e).collect()))
    salted = sorted(map(tuple, two_hop_paths(e, paths_per_cell=3).collect()))
    assert plain == salted
    assert len(plain) == len(set(plain))


def test_given_pairs_plan_agrees_with_all_candidates(spark):
    rng = random.Random(11)
    pairs = [(rng.randint(1, 30), rng.randint(1, 30)) for _ in range(90)]
    e = graph.simple_graph(edges_df(spark, pairs))
    everything = collect_scores(score_candidates(e))
    asked = spark.createDataFrame(list(everything), SCHEMA)
    given = score_pairs(asked, e).withColumn("label", F.lit(0))
    got = collect_scores(given)
    for key in everything:
        assert got[key][1:] == pytest.approx(everything[key][1:], abs=1e-9)


def test_given_pairs_keep_pairs_without_shared_neighbor(spark):
    e = graph.simple_graph(edges_df(spark, TINY))
    asked = spark.createDataFrame([(1, 8), (1, 99), (6, 7)], SCHEMA)
    rows = {(r[SRC], r[DST]): r for r in score_pairs(asked, e).collect()}
    assert set(rows) == {(1, 8), (6, 7)}
    r = rows[(1, 8)]
    assert (r["common_neighbors_count"], r["pref_attach_score"], r["adamic_score"]) == (0, 2, 0.0)
    assert r["jaccard_coefficient"] == 0.0 and r["neighborhood_distance_score"] == 0.0


def test_resource_allocation_fixed_point(spark):
    # Three degree-3 shared neighbors: each 1/3 term rounds to 0.333333333333.
    e = graph.simple_graph(edges_df(spark, [(1, 10), (1, 11), (1, 12), (2, 10), (2, 11), (2, 12),
                                            (10, 90), (11, 91), (12, 92)]))
    row = score_candidates(e).where((F.col(SRC) == 1) & (F.col(DST) == 2)).first()
    assert row["resource_allocation_index"] == 0.999999999999
    assert row["common_neighbors_count"] == 3


def test_negatives_equal_ordered_limit_and_ignore_partitioning(spark):
    rng = random.Random(3)
    pairs = [(rng.randint(1, 80), rng.randint(1, 80)) for _ in range(300)]
    e = graph.simple_graph(edges_df(spark, pairs))
    c = materialize(score_candidates(e))
    degrees = materialize(graph.node_degrees(e))
    p, m = c.where("label = 1").count(), c.where("label = 0").count()
    k = min(p, m)
    chosen = sorted(map(tuple, labels.balanced_negatives(e, degrees, 42).select(SRC, DST).collect()))
    brute = (c.where("label = 0").orderBy(labels.negative_hash(42), SRC, DST).limit(k)
             .select(SRC, DST).collect())
    assert chosen == sorted(map(tuple, brute))
    # Small exact-order limit forces the histogram refinement path.
    refined = labels.smallest_by_hash(c.where("label = 0"), k, labels.negative_hash(42), exact_limit=1)
    assert sorted(map(tuple, refined.select(SRC, DST).collect())) == chosen
    shuffled = materialize(e.repartition(7, "destination_node"))
    again = sorted(map(tuple, labels.balanced_negatives(shuffled, degrees, 42).select(SRC, DST).collect()))
    assert again == chosen
    other = sorted(map(tuple, labels.balanced_negatives(e, degrees, 43).select(SRC, DST).collect()))
    assert len(other) == k
    labeled = labels.labeled_links(e, degrees, 42)
    assert labeled.count() == p + k
    assert labeled.select(SRC, DST).distinct().count() == p + k


def test_ties_break_by_pair(spark):
    e = graph.simple_graph(edges_df(spark, TINY))
    top = ranking.top_links(score_candidates(e), "common_neighbors_count", 3)
    assert [(r[SRC], r[DST]) for r in top.collect()] == [(1, 4), (2, 3), (1, 2)]


def test_per_node_top_k(spark):
    e = graph.simple_graph(edges_df(spark, TINY))
    missing = score_candidates(e).where("label = 0")
    rec = ranking.per_node_top_k(missing, "adamic_score", 1)
    got = {r["node"]: r["candidate"] for r in rec.collect()}
    assert got[1] == 4 and got[4] == 1 and got[6] == 4


def test_scoring_plan_has_no_python_udf_or_cartesian_product(spark):
    e = graph.simple_graph(edges_df(spark, TINY))
    plan = score_candidates(e)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_ranking_uses_take_ordered(spark):
    e = graph.simple_graph(edges_df(spark, TINY))
    plan = ranking.top_links(score_candidates(e), "adamic_score", 100)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_two_hop_pairs_orientations(spark):
    from graphlinks.operators.paths import two_hop_pairs

    e = graph.simple_graph(edges_df(spark, TINY))
    assert two_hop_pairs(e).count() == 13
    both = two_hop_pairs(e, canonical=False)
    assert both.count() == 26
    assert both.where("source_node > destination_node").count() == 13


def test_command_line_job(spark, tmp_out):
    import os

    from graphlinks.__main__ import main

    folder = os.path.join(tmp_out, "landed")
    os.makedirs(folder)
    rng = random.Random(9)
    with open(os.path.join(folder, "part-0.tsv"), "w") as handle:
        handle.write("source_node\tdestination_node\n")
        for _ in range(600):
            handle.write(f"{rng.randint(1, 120)}\t{rng.randint(1, 120)}\n")
    outs = [os.path.join(tmp_out, name) for name in ("CN", "JC", "PA", "AA", "RA", "ND", "Logging", "Predictions")]
    main([folder, *outs])
    for path in outs:
        assert os.path.isdir(path) and os.path.exists(os.path.join(path, "_SUCCESS"))


def test_busy_author_split_over_cells_shares_the_same_neighbors(spark, small_dir):
    edges = graph_queries.simple_graph(spark, small_dir)
    degrees = graph.node_degrees(edges)
    busy = degrees.where("degree between 5 and 20").orderBy("node").first()["node"]
    pairs = degrees.where(F.col("node") != busy).select(
        F.least("node", F.lit(busy)).alias("source_node"), F.greatest("node", F.lit(busy)).alias("destination_node")
    )
    known = attach_degrees(pairs, degrees)
    whole = sorted(shared_neighbor_rows(known, edges, degrees).collect())
    assert whole and sorted(shared_neighbor_rows(known, edges, degrees, rows_per_cell=40).collect()) == whole
