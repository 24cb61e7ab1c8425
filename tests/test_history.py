"""Proximity, the request backtest, the forecast and the choice of missing links against brute force."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from graphlinks.functions.expressions import DST, SRC
from graphlinks.operators import labels
from graphlinks.operators.graph import node_degrees, simple_graph
from graphlinks.operators.scores import score_candidates

EDGES = "source_node long, destination_node long"
EVENTS = "event_id long, source_node long, destination_node long, op string, event_time timestamp"
START = datetime(2024, 1, 1)


def exact_proximity(edges, root, restart):
    ids = sorted({x for e in edges for x in e})
    place = {x: i for i, x in enumerate(ids)}
    walk = np.zeros((len(ids), len(ids)))
    for a, b in edges:
        walk[place[a], place[b]] = walk[place[b], place[a]] = 1
    walk /= walk.sum(0)
    back = np.zeros(len(ids))
    back[place[root]] = restart
    solved = np.linalg.solve(np.eye(len(ids)) - (1 - restart) * walk, back)
    return {x: solved[i] for x, i in place.items() if solved[i] > 1e-14}


def replayed(requests, edges, changes):
    """Every request answered by a replay of all changes up to its time."""
    rows = {}
    for request_id, a, b, at in requests:
        if a is None or b is None or a == b:
            continue
        near: dict[int, set[int]] = {}
        state = {tuple(sorted(e)): True for e in edges}
        for event_time, _, adds, pair in sorted((t, i, op == "add", (u, v)) for i, u, v, op, t in changes):
            if event_time <= at:
                state[pair] = adds
        for (u, v), linked in state.items():
            if linked:
                near.setdefault(u, set()).add(v)
                near.setdefault(v, set()).add(u)
        pair = tuple(sorted((a, b)))
        later = [t for _, u, v, op, t in changes if op == "add" and (u, v) == pair and t > at]
        rows[request_id] = (b in near.get(a, ()), len(near.get(a, set()) & near.get(b, set())), min(later, default=None))
    return rows


@pytest.mark.parametrize("first_share", [0.01, 1, 1000])
def test_chosen_missing_links_do_not_depend_on_the_first_cut(spark, first_share):
    rng = random.Random(3)
    edges = simple_graph(spark.createDataFrame([(rng.randint(1, 80), rng.randint(1, 80)) for _ in range(300)], EDGES))
    missing = score_candidates(edges).where("label = 0").orderBy(labels.negative_hash(42), SRC, DST).select(SRC, DST).collect()
    taken = spark.createDataFrame(missing[:5], EDGES)
    chosen = labels.chosen_missing_links(edges, node_degrees(edges), 50, taken=taken, first_share=first_share)
    assert sorted(chosen.collect()) == sorted(missing[5:55])
    everything = labels.chosen_missing_links(edges, node_degrees(edges), len(missing) + 9, first_share=first_share)
    assert everything.count() == len(missing)
