"""Named queries on the smallest tables, checked by their laws where no plain
SQL states the result (seeded sampling, the split, the model, whole jobs)."""

from __future__ import annotations

import glob
import math

import pytest

from graphlinks.functions.expressions import DST, SRC
from graphlinks.operators.scores import FEATURES
from graphlinks.plans import graph_queries as gq
from graphlinks.plans import job_queries as jq
from graphlinks.plans.job import JobOutputs, link_prediction_job
from graphlinks.sources.sinks import read_run_report
from graphlinks.sources.tables import coauthor_edges


@pytest.fixture(scope="module")
def summary(spark, small_dir):
    return gq.candidate_summary(spark, small_dir).first().asDict()


def pairs(df):
    return {(r[SRC], r[DST]) for r in df.select(SRC, DST).collect()}


def test_labeled_links_laws(spark, small_dir, summary):
    labeled = gq.labeled_links(spark, small_dir).collect()
    p, m = summary["positives"], summary["missing_links"]
    assert len(labeled) == p + min(p, m)
    assert len({(r[SRC], r[DST]) for r in labeled}) == len(labeled)
    assert all(r[SRC] < r[DST] for r in labeled)
    negatives = {(r[SRC], r[DST]) for r in labeled if r["label"] == 0}
    assert negatives <= pairs(gq.missing_links(spark, small_dir))
    assert negatives == pairs(gq.balanced_negatives(spark, small_dir))
    assert {(r[SRC], r[DST]) for r in labeled if r["label"] == 1} == pairs(gq.positive_links(spark, small_dir))


def test_link_features_equal_candidate_scores(spark, small_dir):
    features = {(r[SRC], r[DST]): r for r in gq.link_features(spark, small_dir).collect()}
    scores = gq.score_all_candidates(spark, small_dir)
    for r in scores.collect():
        if (r[SRC], r[DST]) in features:
            f = features[(r[SRC], r[DST])]
            assert all(f[c] == pytest.approx(r[c]) for c in FEATURES + ["label"])


@pytest.mark.parametrize(
    "name,measure",
    [("top_links_cn", "common_neighbors_count"), ("top_links_jc", "jaccard_coefficient"),
     ("top_links_pa", "pref_attach_score"), ("top_links_aa", "adamic_score"),
     ("top_links_ra", "resource_allocation_index"), ("top_links_nd", "neighborhood_distance_score")],
)
def test_published_rankings(spark, small_dir, name, measure):
    top = getattr(gq, name)(spark, small_dir).collect()
    features = {(r[SRC], r[DST]): r for r in gq.link_features(spark, small_dir).collect()}
    assert len(top) == min(100, len(features))
    values = [r[measure] for r in top]
    assert values == sorted(values, reverse=True)
    for r in top:
        assert r[measure] == pytest.approx(features[(r[SRC], r[DST])][measure])
    cut = values[-1]
    listed = {(r[SRC], r[DST]) for r in top}
    assert all(key in listed for key, f in features.items() if f["label"] == 1 and f[measure] > cut + 1e-12)


def gq_score_given(spark, base_dir):
    from graphlinks.plans import feed_queries

    return feed_queries.score_given_pairs(spark, base_dir).collect()


def test_job_writes_everything_and_reruns(spark, small_dir, summary, tmp_out):
    outputs = JobOutputs.under(tmp_out)
    raw = coauthor_edges(spark, small_dir)
    link_prediction_job(raw, outputs, stop_after="rankings")
    first = link_prediction_job(raw, outputs).first()
    second = link_prediction_job(raw, outputs).first()
    assert first.asDict() == second.asDict()
    assert first["edge_rows"] == 2 * summary["edges"] and first["node_count"] == summary["nodes"]
    assert first["labeled_pairs"] == first["train_rows"] + first["test_rows"]
    assert first["accuracy"] >= 0.70
    for key in ("cn", "jc", "pa", "aa", "ra", "nd", "predictions"):
        assert len(glob.glob(f"{getattr(outputs, key)}/part-*.csv")) == 1
    report = [r["text"] for r in read_run_report(spark, outputs.report).orderBy("statement_no").collect()]
    assert report[0] == f"Total number of edges in the DBLP dataset {first['edge_rows']}"
    assert len(report) == 6


def test_job_from_files(spark, small_dir):
    row = jq.link_prediction_from_files(spark, small_dir).first()
    assert row["labeled_pairs"] == row["train_rows"] + row["test_rows"]
