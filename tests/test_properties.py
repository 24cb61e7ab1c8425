"""Property tests: score laws on small random graphs."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from graphlinks.operators import graph
from graphlinks.operators.scores import score_candidates

EDGE = st.tuples(st.integers(0, 25), st.integers(0, 25))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(EDGE, min_size=1, max_size=80))
def test_score_laws(spark, pairs):
    e = graph.simple_graph(spark.createDataFrame(pairs, "source_node long, destination_node long"))
    degrees = {r["node"]: r["degree"] for r in graph.node_degrees(e).collect()}
    rows = score_candidates(e).collect()
    total_cn = 0
    for r in rows:
        u, v = r["source_node"], r["destination_node"]
        cn, jc, nd = r["common_neighbors_count"], r["jaccard_coefficient"], r["neighborhood_distance_score"]
        assert u < v
        assert 1 <= cn <= min(degrees[u], degrees[v])
        assert 0 < jc <= nd + 1e-12 and nd <= 1 + 1e-12
        assert r["pref_attach_score"] == degrees[u] * degrees[v]
        assert r["source_node_degree"] == degrees[u]
        assert r["adamic_score"] >= cn / math.log10(max(degrees.values())) - 1e-9
        total_cn += cn
    assert total_cn == sum(d * (d - 1) // 2 for d in degrees.values())
