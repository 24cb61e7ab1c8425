"""Every query with a plain-SQL statement agrees with DuckDB on the small tables
and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from graphlinks.plans import feed_queries as fq
from graphlinks.plans import feed_sql as fs
from graphlinks.plans import graph_queries as gq
from graphlinks.plans import graph_sql as gs
from graphlinks.plans import job_queries as jq
from graphlinks.streaming import queries as sq
from tests.oracle import assert_same_rows

CASES = {
    "simple_graph": (gq.simple_graph, gs.SIMPLE_GRAPH_SQL),
    "symmetric_edges": (gq.symmetric_edges, gs.SYMMETRIC_EDGES_SQL),
    "adjacency_lists": (gq.adjacency_lists, gs.ADJACENCY_LISTS_SQL),
    "node_degrees": (gq.node_degrees, gs.NODE_DEGREES_SQL),
    "degree_histogram": (gq.degree_histogram, gs.DEGREE_HISTOGRAM_SQL),
    "top_degree_nodes": (gq.top_degree_nodes, gs.TOP_DEGREE_NODES_SQL),
    "edge_count": (gq.edge_count, gs.EDGE_COUNT_SQL),
    "node_count": (gq.node_count, gs.NODE_COUNT_SQL),
    "edge_validation_report": (gq.edge_validation_report, gs.EDGE_VALIDATION_REPORT_SQL),
    "two_hop_paths": (gq.two_hop_paths, gs.TWO_HOP_PATHS_SQL),
    "triangle_count": (gq.triangle_count, gs.TRIANGLE_COUNT_SQL),
    "clustering_coefficients": (gq.clustering_coefficients, gs.CLUSTERING_COEFFICIENTS_SQL),
    "candidate_pairs_by_hub": (gq.candidate_pairs_by_hub, gs.CANDIDATE_PAIRS_BY_HUB_SQL),
    "candidate_summary": (gq.candidate_summary, gs.CANDIDATE_SUMMARY_SQL),
    "missing_links": (gq.missing_links, gs.MISSING_LINKS_SQL),
    "positive_links": (gq.positive_links, gs.POSITIVE_LINKS_SQL),
    "score_all_candidates": (gq.score_all_candidates, gs.SCORE_ALL_CANDIDATES_SQL),
    "common_neighbors_count": (gq.common_neighbors_count, gs.COMMON_NEIGHBORS_COUNT_SQL),
    "jaccard_coefficient": (gq.jaccard_coefficient, gs.JACCARD_COEFFICIENT_SQL),
    "pref_attach_score": (gq.pref_attach_score, gs.PREF_ATTACH_SCORE_SQL),
    "adamic_score": (gq.adamic_score, gs.ADAMIC_SCORE_SQL),
    "resource_allocation_index": (gq.resource_allocation_index, gs.RESOURCE_ALLOCATION_INDEX_SQL),
    "neighborhood_distance_score": (gq.neighborhood_distance_score, gs.NEIGHBORHOOD_DISTANCE_SCORE_SQL),
    "source_node_degree": (gq.source_node_degree, gs.SOURCE_NODE_DEGREE_SQL),
    "features_by_label_summary": (gq.features_by_label_summary, gs.FEATURES_BY_LABEL_SUMMARY_SQL),
    "top_missing_links_aa": (gq.top_missing_links_aa, gs.TOP_MISSING_LINKS_AA_SQL),
    "top_missing_links_ra": (gq.top_missing_links_ra, gs.TOP_MISSING_LINKS_RA_SQL),
    "top_missing_links_cn": (gq.top_missing_links_cn, gs.TOP_MISSING_LINKS_CN_SQL),
    "top_missing_links_jc": (gq.top_missing_links_jc, gs.TOP_MISSING_LINKS_JC_SQL),
    "top_missing_links_pa": (gq.top_missing_links_pa, gs.TOP_MISSING_LINKS_PA_SQL),
    "top_missing_links_nd": (gq.top_missing_links_nd, gs.TOP_MISSING_LINKS_ND_SQL),
    "per_author_recommendations": (gq.per_author_recommendations, gs.PER_AUTHOR_RECOMMENDATIONS_SQL),
    "write_ranking": (jq.write_ranking, gs.TOP_MISSING_LINKS_AA_SQL),
    "request_validation": (fq.request_validation, fs.REQUEST_VALIDATION_SQL),
    "pair_neighborhoods": (fq.pair_neighborhoods, fs.PAIR_NEIGHBORHOODS_SQL),
    "common_neighbor_rows": (fq.common_neighbor_rows, fs.COMMON_NEIGHBOR_ROWS_SQL),
    "score_given_pairs": (fq.score_given_pairs, fs.SCORE_GIVEN_PAIRS_SQL),
    "distant_pair_scores": (fq.distant_pair_scores, fs.DISTANT_PAIR_SCORES_SQL),
    "requested_author_recommendations": (fq.requested_author_recommendations, gs.REQUESTED_AUTHOR_RECOMMENDATIONS_SQL),
    "event_dedup": (fq.event_dedup, fs.EVENT_DEDUP_SQL),
    "edge_upsert_from_events": (fq.edge_upsert_from_events, fs.EDGE_UPSERT_FROM_EVENTS_SQL),
    "edge_history": (fq.edge_history, fs.EDGE_HISTORY_SQL),
    "late_event_quarantine": (fq.late_event_quarantine, fs.LATE_EVENT_QUARANTINE_SQL),
    "read_edge_list": (jq.read_edge_list, fs.READ_EDGE_LIST_SQL),
    "edge_line_quarantine": (jq.edge_line_quarantine, fs.EDGE_LINE_QUARANTINE_SQL),
    "edge_file_ingest": (jq.edge_file_ingest, fs.EDGE_FILE_INGEST_SQL),
    "streaming_edge_ingest": (sq.streaming_edge_ingest, fs.STREAMING_EDGE_INGEST_SQL),
    "streaming_daily_new_links": (sq.streaming_daily_new_links, fs.STREAMING_DAILY_NEW_LINKS_SQL),
    "streaming_edge_upsert": (sq.streaming_edge_upsert, fs.STREAMING_EDGE_UPSERT_SQL),
    "streaming_degree_updates": (sq.streaming_degree_updates, fs.STREAMING_DEGREE_UPDATES_SQL),
    "streaming_request_scoring": (sq.streaming_request_scoring, fs.STREAMING_REQUEST_SCORING_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_tables_match_sql(spark, small_dir, name):
    query, sql = CASES[name]
    assert_same_rows(query(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_rows_match_sql(spark, odd_dir, name):
    query, sql = CASES[name]
    assert_same_rows(query(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("name", sorted(n for n in CASES if n.startswith("streaming_")))
def test_streams_read_tables_of_part_files(spark, small_dir, tmp_out, name):
    for table in ("coauthor_edges", "collab_events", "pair_requests"):
        spark.read.parquet(f"{small_dir}/{table}.parquet").repartition(3).write.parquet(f"{tmp_out}/{table}.parquet")
    query, sql = CASES[name]
    assert_same_rows(query(spark, tmp_out), small_dir, sql)
