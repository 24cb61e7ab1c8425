"""Feed operators, streaming jobs and sketches on rows built here."""

from __future__ import annotations

import datetime as dt
import math
import random


from graphlinks.functions.expressions import DST, SRC
from graphlinks.operators import graph, sketches
from graphlinks.operators.scores import score_candidates
from graphlinks.sources.tables import EVENT_SCHEMA
from graphlinks.streaming import feed

T0 = dt.datetime(2024, 1, 1)


def event(eid, u, v, op, minutes, ingest_delay_minutes=1, key="conf/x/Ab24-1"):
    t = T0 + dt.timedelta(minutes=minutes)
    return (eid, u, v, key, op, t, t + dt.timedelta(minutes=ingest_delay_minutes))


# Made-up feed: a redelivery, odd op spellings, a late older change, invalid rows.
FEED = [
    event(1, 1, 2, "add", 0),
    event(1, 1, 2, "add", 0, ingest_delay_minutes=90),
    event(2, 3, 2, " ADD", 5),
    event(3, 2, 3, "remove", 10),
    event(4, 4, 5, "Remove\t", 20),
    event(5, 2, 3, "add", 8, ingest_delay_minutes=3000),
    event(6, 6, 6, "add", 30),
    event(7, None, 7, "add", 31),
    event(8, 8, 9, "rename", 32),
    event(9, 10, 11, "add", 40),
]
BASE = [(4, 5), (1, 9)]


def feed_df(spark):
    return spark.createDataFrame(FEED, EVENT_SCHEMA)


def land(spark, tmp_out, rows, name):
    path = f"{tmp_out}/{name}"
    spark.createDataFrame(rows, EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(path)
    return path


def test_streaming_upsert_and_degrees_match_batch(spark, tmp_out):
    folder = f"{tmp_out}/landing"
    land(spark, tmp_out, FEED[:5], "landing")
    land(spark, tmp_out, FEED[5:], "landing")
    base = spark.createDataFrame(BASE, "source_node long, destination_node long")
    stream = feed.read_feed_stream(spark, folder, max_files_per_trigger=1)
    merged = feed.upsert_edges(stream, base, feed.StreamPaths.under(f"{tmp_out}/upsert"))
    assert sorted(map(tuple, merged.collect())) == [(1, 2), (1, 9), (10, 11)]
    degrees = feed.maintain_degrees(feed.read_feed_stream(spark, folder, max_files_per_trigger=1), base, f"{tmp_out}/deg")
    assert {r["node"]: r["degree"] for r in degrees.collect()} == {1: 2, 2: 1, 9: 1, 10: 1, 11: 1}
    pairs = feed.ingest_pair_activity(feed.read_feed_stream(spark, folder, max_files_per_trigger=1),
                                      feed.StreamPaths.under(f"{tmp_out}/ingest"))
    got = {(r[SRC], r[DST]): (r["first_event_time"], r["event_count"]) for r in pairs.collect()}
    assert got == {(1, 2): (T0, 1), (2, 3): (T0 + dt.timedelta(minutes=5), 2), (10, 11): (T0 + dt.timedelta(minutes=40), 1)}


def random_graph(spark, seed, n=300, m=1200):
    rng = random.Random(seed)
    rows = [(rng.randint(1, n), rng.randint(1, n)) for _ in range(m)]
    rows += [(0, i) for i in range(1, 80)]
    return graph.simple_graph(spark.createDataFrame(rows, "source_node long, destination_node long"))


def test_approx_counts_within_five_percent(spark):
    e = random_graph(spark, 1)
    exact_nodes = graph.node_count(e).first()[0]
    estimate = sketches.approx_node_count(e).first()[0]
    assert abs(estimate - exact_nodes) <= 0.05 * exact_nodes
    exact_pairs = score_candidates(e).count()
    estimate_pairs = sketches.approx_candidate_pair_count(e).first()[0]
    assert abs(estimate_pairs - exact_pairs) <= 0.05 * exact_pairs


def test_degree_quantiles_within_rank_error(spark):
    e = random_graph(spark, 2)
    degrees = sorted(r[0] for r in graph.node_degrees(e).select("degree").collect())
    n = len(degrees)
    for row in sketches.approx_degree_quantiles(e).collect():
        q, d = row["quantile"], row["degree"]
        lo = sum(1 for x in degrees if x < d)
        hi = sum(1 for x in degrees if x <= d)
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_similar_pairs_find_high_jaccard_pairs(spark):
    e = random_graph(spark, 3, n=120, m=500)
    exact = score_candidates(e).select(SRC, DST, "jaccard_coefficient").collect()
    strong = {(r[0], r[1]) for r in exact if r[2] >= 0.6}
    found = {(r[0], r[1]): r[2] for r in sketches.approx_jaccard_similar_pairs(e).collect()}
    truth = {(r[0], r[1]): r[2] for r in exact}
    assert len(strong - set(found)) <= max(1, math.ceil(0.05 * len(strong)))
    for pair, estimate in found.items():
        assert truth[pair] >= 0.4 and abs(estimate - truth[pair]) <= 0.1


def test_streams_over_an_empty_feed(spark, tmp_out):
    folder = f"{tmp_out}/empty"
    spark.createDataFrame([], EVENT_SCHEMA).write.parquet(folder)
    base = spark.createDataFrame(BASE, "source_node long, destination_node long")
    assert feed.ingest_pair_activity(feed.read_feed_stream(spark, folder), feed.StreamPaths.under(f"{tmp_out}/a")).count() == 0
    merged = feed.upsert_edges(feed.read_feed_stream(spark, folder), base, feed.StreamPaths.under(f"{tmp_out}/b"))
    assert sorted(map(tuple, merged.collect())) == sorted(BASE)
    degrees = feed.maintain_degrees(feed.read_feed_stream(spark, folder), base, f"{tmp_out}/c")
    assert {r["node"]: r["degree"] for r in degrees.collect()} == {1: 1, 4: 1, 5: 1, 9: 1}
