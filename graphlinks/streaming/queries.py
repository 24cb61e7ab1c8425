"""Named streaming queries: each takes ``(spark, base_dir)``, streams a table
of ``base_dir`` to completion and returns the resulting table.

Every call uses a fresh progress and result folder under the session's
checkpoint folder, so it computes its result from the whole input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphlinks.plans.graph_queries import edges_of, graph_of
from graphlinks.runtime import scratch_path
from graphlinks.sources.tables import EVENT_SCHEMA, REQUEST_SCHEMA
from graphlinks.streaming import feed

FEED_FILE = "collab_events.parquet"
REQUEST_FILE = "pair_requests.parquet"


def streaming_edge_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Collaboration pairs from the feed stream: first time and event count."""
    stream = feed.read_table_stream(spark, base_dir, FEED_FILE, EVENT_SCHEMA)
    paths = feed.StreamPaths.under(scratch_path(spark, "streaming_edge_ingest"))
    return feed.ingest_pair_activity(stream, paths)


def streaming_daily_new_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily add events and distinct collaborating pairs, by event day."""
    stream = feed.read_table_stream(spark, base_dir, FEED_FILE, EVENT_SCHEMA)
    paths = feed.StreamPaths.under(scratch_path(spark, "streaming_daily_new_links"))
    return feed.daily_new_links(stream, paths)


def streaming_edge_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The edge table after streaming every feed change into it."""
    stream = feed.read_table_stream(spark, base_dir, FEED_FILE, EVENT_SCHEMA)
    paths = feed.StreamPaths.under(scratch_path(spark, "streaming_edge_upsert"))
    return feed.upsert_edges(stream, edges_of(spark, base_dir), paths)


def streaming_degree_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every author's degree, maintained per micro-batch from the feed."""
    stream = feed.read_table_stream(spark, base_dir, FEED_FILE, EVENT_SCHEMA)
    return feed.maintain_degrees(stream, edges_of(spark, base_dir), scratch_path(spark, "streaming_degree_updates"))


def streaming_request_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of every scorable request, computed as requests stream in."""
    edges, degrees = graph_of(spark, base_dir)
    stream = feed.read_table_stream(spark, base_dir, REQUEST_FILE, REQUEST_SCHEMA)
    paths = feed.StreamPaths.under(scratch_path(spark, "streaming_request_scoring"))
    return feed.score_request_stream(stream, edges, degrees, paths)
