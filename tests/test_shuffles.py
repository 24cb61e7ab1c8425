"""How much the operators move between tasks, as Spark counts it."""

import time

import pytest

from graphlinks.functions.expressions import DST, SRC
from graphlinks.operators.graph import node_degrees, simple_graph
from graphlinks.operators.labels import labeled_sums, with_features
from graphlinks.operators.paths import edges_with_degrees, path_rows
from graphlinks.operators.scores import attach_degrees, score_candidates, shared_neighbor_rows
from graphlinks.operators.sketches import minhash_signatures
from graphlinks.plans.graph_queries import per_author_recommendations
from graphlinks.runtime import SHUFFLE_CLEANUP, materialize, scratch_path


@pytest.fixture()
def shuffled(spark):
    """Runs a frame and adds up one metric of its shuffles; no join is broadcast."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def total(node, metric):
        kind, children = node.getClass().getSimpleName(), node.children()
        if kind == "AdaptiveSparkPlanExec":
            return total(node.executedPlan(), metric)
        if kind.endswith("QueryStageExec"):
            return total(node.plan(), metric)
        own = node.metrics().apply(metric).value() if kind == "ShuffleExchangeExec" else 0
        return own + sum(total(children.apply(i), metric) for i in range(children.size()))

    def run(df, metric):
        df.collect()
        return total(df._jdf.queryExecution().executedPlan(), metric)

    yield run
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def graph_from(spark, pairs):
    return simple_graph(spark.createDataFrame(pairs, f"{SRC} long, {DST} long"))


def test_candidates_shuffle_neighbor_lists_instead_of_paths(spark, shuffled):
    edges = graph_from(spark, [(0, i) for i in range(1, 301)])
    moved = shuffled(score_candidates(edges, node_degrees(edges)), "shuffleRecordsWritten")
    assert 0 < moved < 300 * 299 / 2 / 5


def test_neighbors_are_shuffled_once_for_both_ends_of_a_path(spark, shuffled):
    edges = materialize(graph_from(spark, [(i, (i + 1) % 1000) for i in range(1000)]))
    degrees = materialize(node_degrees(edges))
    moved = shuffled(score_candidates(edges, degrees), "shuffleRecordsWritten")
    assert 0 < moved < 12_000


def test_both_ends_of_a_path_read_one_shuffle(spark, shuffled):
    edges = graph_from(spark, [(i, (i + 1) % 1000) for i in range(1000)])
    ranked = materialize(edges_with_degrees(edges))
    assert shuffled(path_rows(ranked), "shuffleRecordsWritten") == 2000


def test_more_paths_are_dealt_over_more_parts(spark):
    from graphlinks.operators.paths import path_parts

    degrees = node_degrees(graph_from(spark, [(0, i) for i in range(1, 301)]))
    assert path_parts(degrees, 1000) == 45
    assert path_parts(degrees) == path_parts(degrees.limit(0)) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_signatures_are_made_after_the_shuffle(spark, shuffled):
    edges = graph_from(spark, [(i, (i + 1) % 1000) for i in range(1000)])
    assert 0 < shuffled(minhash_signatures(edges, 128), "dataSize") < 1000 * 128 * 8 / 4


def test_labeled_pairs_are_scored_without_another_walk(spark, shuffled):
    edges = graph_from(spark, [(i, j) for i in range(60) for j in range(i)] + [(59, 60)])
    degrees = node_degrees(edges)
    features = with_features(labeled_sums(edges, degrees))
    assert shuffled(features, "shuffleRecordsWritten") == 0
    every = {tuple(r) for r in score_candidates(edges, degrees).select(features.columns).collect()}
    rows = {tuple(r) for r in features.collect()}
    assert len(rows) == 1770 + 59 and rows == every


def test_stored_tables_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def files():
        found = disk.getAllFiles()
        return {name for i in range(found.size()) if (name := found.apply(i).getName()).startswith("shuffle_")}

    before, setting = files(), spark.conf.get(SHUFFLE_CLEANUP)
    counts = materialize(spark.range(100_000).selectExpr("id % 1000 as k").groupBy("k").count())
    ends = time.time() + 20
    while files() - before and time.time() < ends:
        time.sleep(0.1)
    assert not files() - before
    assert counts.count() == 1000 and spark.conf.get(SHUFFLE_CLEANUP) == setting


def test_a_stored_table_can_take_the_place_of_another(spark):
    path = scratch_path(spark, "turns")
    assert materialize(spark.range(5), path).count() == 5
    assert sorted(r[0] for r in materialize(spark.range(7, 9), path).collect()) == [7, 8]


def test_only_the_best_partners_of_an_author_are_shuffled(spark, shuffled, tmp_out):
    spark.createDataFrame([(0, i) for i in range(1, 301)], f"{SRC} long, {DST} long").write.parquet(f"{tmp_out}/coauthor_edges.parquet")
    found = per_author_recommendations(spark, tmp_out, k=10)
    assert 0 < shuffled(found, "shuffleRecordsWritten") < 6_000
    assert found.count() == 300 * 10


def test_expanded_neighbors_of_requested_pairs_hold_ids_only(spark, shuffled):
    edges = materialize(graph_from(spark, [(i, j) for i in range(60) for j in range(i)]))
    degrees = materialize(node_degrees(edges))
    shared = shared_neighbor_rows(materialize(attach_degrees(edges, degrees)), edges, degrees)
    assert 0 < shuffled(shared, "dataSize") < 1770 * 59 * 40
    assert shared.count() == 1770 * 58
