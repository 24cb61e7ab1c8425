"""The stored edge table: merges rewrite only what they change."""

from __future__ import annotations
from graphlinks.plans.feed_queries import edge_upsert_from_events
from graphlinks.sources.edge_table import edge_table, stored_edges


def pairs(spark, table):
    return sorted(map(tuple, stored_edges(spark, table).collect()))


def test_the_upsert_query_merges_into_its_table(spark, small_dir, tmp_out):
    path = f"{tmp_out}/edges"
    once = sorted(map(tuple, edge_upsert_from_events(spark, small_dir, path).collect()))
    files = edge_table(path).folders(spark)
    again = sorted(map(tuple, edge_upsert_from_events(spark, small_dir, path).collect()))
    assert once == again and edge_table(path).folders(spark) == files
