"""Named queries over the collaboration feed and the scoring requests.

Each function takes ``(spark, base_dir)`` and reads ``collab_events``,
``pair_requests`` and, where the graph is needed, ``coauthor_edges``.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphlinks.functions.expressions import DST, SRC
from graphlinks.operators import backtest, distant
from graphlinks.operators import events as ev
from graphlinks.operators import proximity as prox
from graphlinks.operators import request_history
from graphlinks.operators import requests as rq
from graphlinks.operators.graph import node_degrees
from graphlinks.operators.recommend import recommendations_for
from graphlinks.operators.scores import CN, score_candidates, score_pairs
from graphlinks.plans.forecast import Period, forecast_job
from graphlinks.plans.graph_queries import DEFAULT_SEED, edges_of, graph_of
from graphlinks.runtime import materialize, scratch_path
from graphlinks.sources.edge_table import edge_state, edge_table, merge_into_stored_edges, stored_edges
from graphlinks.sources.tables import collab_events, pair_requests


def _day(year: int, month: int) -> datetime:
    return datetime(year, month, 1, tzinfo=timezone.utc)


def event_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per feed event id, at its first arrival."""
    return ev.event_dedup(collab_events(spark, base_dir))


def edge_upsert_from_events(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """The stored edge table after merging the latest feed change of every pair.

    Give the ``table_path`` of an earlier call to merge into that table: only the parts
    that the feed changes are rewritten, and the same feed again rewrites none.  Without
    a path, or where no table is yet, one is started from the edge list.
    """
    table = edge_table(table_path or scratch_path(spark, "edge_table"))
    if not table.versions(spark):
        table.start(edge_state(edges_of(spark, base_dir)))
    merge_into_stored_edges(table, ev.valid_changes(collab_events(spark, base_dir)))
    return stored_edges(spark, table)


def edge_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every period during which two authors were linked, to rebuild the graph of any moment."""
    return ev.edge_history(edges_of(spark, base_dir), ev.valid_changes(collab_events(spark, base_dir)))


def measure_backtest(spark: SparkSession, base_dir: str, cutoff: datetime = datetime(2024, 7, 1, tzinfo=timezone.utc)) -> DataFrame:
    """How well each measure, on the graph before ``cutoff``, ranks the pairs that collaborate later."""
    changes = ev.valid_changes(collab_events(spark, base_dir))
    known = ev.latest_change_per_pair(changes.where(F.col("event_time") < F.lit(cutoff)))
    edges = materialize(ev.merge_edge_changes(edges_of(spark, base_dir), known))
    later = changes.where((F.col("event_time") >= F.lit(cutoff)) & (F.col("op") == "add")).select(SRC, DST).distinct()
    degrees = materialize(node_degrees(edges))
    unlinked = materialize(later.join(edges, [SRC, DST], "left_anti"))
    formed = score_pairs(unlinked, edges, degrees).where(F.col(CN) > 0)
    return backtest.measure_backtest(score_candidates(edges, degrees), formed)


def request_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the graph knew at each scoring request, and when the two authors collaborated afterwards."""
    changes = materialize(ev.valid_changes(collab_events(spark, base_dir)))
    return request_history.request_backtest(pair_requests(spark, base_dir), edges_of(spark, base_dir), changes)


def author_proximity(spark: SparkSession, base_dir: str, root: int | None = None, restart: float = 0.15) -> DataFrame:
    """Closeness of all authors to ``root``, by default the author with the most scoring requests."""
    edges, degrees = graph_of(spark, base_dir)
    if root is None:
        root = prox.most_requested(pair_requests(spark, base_dir), degrees)
    return prox.proximity(edges, degrees, root, restart)


def future_link_forecast(
    spark: SparkSession, base_dir: str, training: Period = (_day(2024, 1), _day(2024, 7)), testing: Period = (_day(2024, 7), _day(2025, 1)), seed: int = DEFAULT_SEED
) -> DataFrame:
    """Learn from one period which authors collaborate next, and test the forecast on a later one.

    The model and the test predictions are kept in a new folder under the checkpoint folder.
    """
    changes = materialize(ev.valid_changes(collab_events(spark, base_dir)))
    folder = scratch_path(spark, "future_link_forecast")
    return forecast_job(edges_of(spark, base_dir), changes, training, testing, f"{folder}/model", f"{folder}/predictions", seed)


def late_event_quarantine(spark: SparkSession, base_dir: str, lateness_seconds: int = 24 * 3600) -> DataFrame:
    """Feed rows that arrived more than a day after they happened, with delay.

    Late rows are written to a quarantine table; on-time rows go on to the
    ingest table.
    """
    late, on_time = ev.late_events(collab_events(spark, base_dir), lateness_seconds)
    root = scratch_path(spark, "late_event_quarantine")
    late.write.mode("overwrite").parquet(f"{root}/late")
    on_time.write.mode("overwrite").parquet(f"{root}/on_time")
    return spark.read.schema(late.schema).parquet(f"{root}/late")


def request_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status of every scoring request: ok or its first defect."""
    edges, degrees = graph_of(spark, base_dir)
    status = rq.request_status(pair_requests(spark, base_dir), edges, degrees)
    return status.select("request_id", "status")


def pair_neighborhoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scorable requests with both endpoints' co-author lists."""
    return rq.pair_neighborhoods(pair_requests(spark, base_dir), edges_of(spark, base_dir))


def common_neighbor_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every shared co-author of every scorable request, with its degree."""
    return rq.common_neighbor_rows(pair_requests(spark, base_dir), *graph_of(spark, base_dir))


def score_given_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct requested pairs with request counts and the seven features."""
    return rq.score_requested_pairs(pair_requests(spark, base_dir), *graph_of(spark, base_dir))


def distant_pair_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requested pairs without a shared co-author, scored by the chains of three collaborations between them."""
    return distant.distant_pair_scores(pair_requests(spark, base_dir), *graph_of(spark, base_dir))


def requested_author_recommendations(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """For every author who is the source of a scoring request, the k best
    not-yet co-authors two steps away by Adamic-Adar.

    Only the requested authors' two-step neighborhoods are walked, so the
    cost follows the requests rather than every path of the graph.
    """
    edges, degrees = graph_of(spark, base_dir)
    authors = pair_requests(spark, base_dir).select(F.col("source_node").alias("node")).where(
        F.col("node").isNotNull()
    )
    return recommendations_for(authors, edges, degrees, k)
