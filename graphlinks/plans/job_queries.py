"""Named queries that read landed files, write outputs, or run whole jobs.

Each function takes ``(spark, base_dir)``.  Outputs go under the session's
checkpoint folder (shared storage on a cluster), in fixed per-query folders
that every run replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphlinks.operators.ranking import top_links
from graphlinks.operators.scores import AA
from graphlinks.plans import job
from graphlinks.plans.graph_queries import DEFAULT_SEED, candidates_of, graph_of
from graphlinks.plans.model_queries import split_table, test_predictions
from graphlinks.runtime import scratch_path
from graphlinks.sources import edge_files, sinks
from graphlinks.sources.tables import coauthor_edges, edge_lines


def read_edge_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed edge lines read leniently: tab-separated, first line of each file
    skipped as a header, unparsable or missing fields null."""
    return edge_files.parse_edge_lines(edge_lines(spark, base_dir))


def edge_line_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invalid data lines of the landed files with their reason, written as a table."""
    classified = edge_files.classify_edge_lines(edge_lines(spark, base_dir))
    path = scratch_path(spark, "edge_line_quarantine")
    quarantine = edge_files.quarantined_lines(classified)
    quarantine.write.mode("overwrite").parquet(path)
    return spark.read.schema(quarantine.schema).parquet(path)


def edge_file_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate landed lines, quarantine bad ones, write the clean edge table."""
    root = scratch_path(spark, "edge_file_ingest")
    return edge_files.ingest_edge_lines(
        edge_lines(spark, base_dir), f"{root}/edges", f"{root}/quarantine"
    )


def write_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 100 missing links by Adamic-Adar, written as one CSV and read back."""
    top = top_links(candidates_of(spark, base_dir), AA, 100, missing_only=True)
    path = scratch_path(spark, "write_ranking")
    sinks.write_ranking(top, path)
    return sinks.read_ranking(spark, path, AA)


def write_run_report(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The six-statement run report, written as one text file and read back."""
    graph = graph_of(spark, base_dir)
    counts = job.run_counts(graph[1], split_table(spark, base_dir, seed, graph))
    path = scratch_path(spark, "write_run_report")
    sinks.write_run_report(spark.createDataFrame([counts]), path)
    return sinks.read_run_report(spark, path)


def write_predictions(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Up to 10,000 test predictions with their pairs, as one CSV, read back."""
    path = scratch_path(spark, "write_predictions")
    sinks.write_predictions(test_predictions(spark, base_dir, seed), path)
    return sinks.read_predictions(spark, path)


def _outputs(spark: SparkSession, name: str) -> job.JobOutputs:
    return job.JobOutputs.under(scratch_path(spark, name))


def link_prediction_job(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The whole batch job on the edge table; one summary row."""
    return job.link_prediction_job(coauthor_edges(spark, base_dir), _outputs(spark, "link_prediction_job"), seed).drop("test_error")


def link_prediction_from_files(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The whole batch job on the landed edge files, read leniently."""
    raw = edge_files.parse_edge_lines(edge_lines(spark, base_dir))
    return job.link_prediction_job(raw, _outputs(spark, "link_prediction_from_files"), seed).drop("test_error")


def link_prediction_restart(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Stop the job after its rankings, then rerun it into the same folders.

    The rerun replaces every output of the stopped attempt, so the result is
    that of one clean run.
    """
    outputs = _outputs(spark, "link_prediction_restart")
    raw = coauthor_edges(spark, base_dir)
    job.link_prediction_job(raw, outputs, seed, stop_after="rankings")
    return job.link_prediction_job(raw, outputs, seed).drop("test_error")


def measure_rankings_job(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Write the six rankings of the labeled pairs; return their features."""
    return job.measure_rankings_job(coauthor_edges(spark, base_dir), _outputs(spark, "measure_rankings_job"), seed)
