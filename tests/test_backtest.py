"""Components and the backtest of measures against brute force."""

from __future__ import annotations

import random

import pytest
from graphlinks.operators.components import connected_components
from graphlinks.plans import feed_queries, graph_queries

EDGES = "source_node long, destination_node long"


def test_components_match_a_walk(spark, small_dir):
    rows = graph_queries.connected_components(spark, small_dir).collect()
    near: dict[int, set[int]] = {}
    for a, b in graph_queries.simple_graph(spark, small_dir).collect():
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    expected, seen = set(), set()
    for node in sorted(near):
        if node in seen:
            continue
        group, todo = {node}, [node]
        while todo:
            new = near[todo.pop()] - group
            group |= new
            todo.extend(new)
        seen |= group
        expected |= {(n, node, len(group)) for n in group}
    assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected


def test_backtest_of_the_feed(spark, small_dir):
    rows = feed_queries.measure_backtest(spark, small_dir).collect()
    assert len(rows) == 6 and len({(r["missing_links"], r["future_links"]) for r in rows}) == 1


def test_components_of_chains_cycles_and_lonely_nodes(spark):
    nodes = list(range(40))
    random.Random(5).shuffle(nodes)
    chain = list(zip(nodes[:25], nodes[1:26], strict=True))
    cycle = list(zip(nodes[26:34], nodes[27:34] + nodes[26:27], strict=True))
    edges = chain + cycle + cycle[:3] + [(nodes[34], nodes[34]), (nodes[0], nodes[0]), (None, nodes[35]), (nodes[36], None)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b")
    expected = {n: min(part) for part in (nodes[:26], nodes[26:34], nodes[34:35]) for n in part}
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected.items())
    again = connected_components(found, "node", "component")
    assert sorted(tuple(r) for r in again.collect()) == sorted(expected.items())
    assert connected_components(found.limit(0), "node", "component").count() == 0
