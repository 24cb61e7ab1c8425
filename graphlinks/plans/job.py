"""The whole link-prediction batch job.

From an edge list it builds the simple graph, labels and scores a balanced set
of pairs (positives: edges closing a triangle; negatives: an equal number of
missing links chosen by seeded hash), writes a top-100 ranking
for each of the six measures, splits the labeled pairs 80/20 by seeded hash,
trains a one-tree random forest on the train side, writes up to 10,000 test
predictions and a six-statement run report, and returns a one-row summary.

Intermediate tables that feed several actions (the simple graph, degrees, the
labeled and split features) are written once as Parquet under the checkpoint
folder, so a lost executor recomputes from those tables, not from the raw input.  Every output is
written in ``overwrite`` mode, so rerunning after a stop replaces whatever the
stopped attempt left.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphlinks.functions.expressions import DST, SRC
from graphlinks.operators.graph import node_degrees, simple_graph
from graphlinks.operators.labels import labeled_sums, with_features
from graphlinks.operators.paths import DEFAULT_PATHS_PER_CELL
from graphlinks.operators.ranking import top_links
from graphlinks.operators.scores import AA, CN, JC, ND, PA, RA
from graphlinks.plans.model import (
    evaluate_predictions,
    predict_links,
    train_link_classifier,
    train_test_split,
)
from graphlinks.runtime import materialize
from graphlinks.sources.sinks import write_predictions, write_ranking, write_run_report

RANKING_KEYS = {"cn": CN, "jc": JC, "pa": PA, "aa": AA, "ra": RA, "nd": ND}
STAGES = ("rankings", "report", "model", "predictions")

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("edge_rows", T.LongType()),
        T.StructField("node_count", T.LongType()),
        T.StructField("labeled_pairs", T.LongType()),
        T.StructField("train_rows", T.LongType()),
        T.StructField("test_rows", T.LongType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("test_error", T.DoubleType()),
    ]
)


@dataclass(frozen=True)
class JobOutputs:
    """The eight output locations of the job."""

    cn: str
    jc: str
    pa: str
    aa: str
    ra: str
    nd: str
    report: str
    predictions: str

    @classmethod
    def under(cls, folder: str) -> "JobOutputs":
        folder = folder.rstrip("/")
        return cls(*[f"{folder}/{name}" for name in ("CN", "JC", "PA", "AA", "RA", "ND", "Logging", "Predictions")])

    def ranking(self, key: str) -> str:
        return getattr(self, key)


def labeled_features(
    raw_edges: DataFrame,
    seed: int = 42,
    train_fraction: float = 0.8,
    paths_per_cell: int = DEFAULT_PATHS_PER_CELL,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(edges, degrees, labeled)``, each materialized.

    ``labeled`` holds every labeled pair with its seven features, its label
    and its ``side`` of the seeded train/test split.  Other candidates are
    neither stored nor scored.
    """
    edges = materialize(simple_graph(raw_edges))
    degrees = materialize(node_degrees(edges))
    features = with_features(labeled_sums(edges, degrees, seed, paths_per_cell))
    labeled = materialize(train_test_split(features, seed, train_fraction))
    return edges, degrees, labeled


def write_measure_rankings(labeled: DataFrame, outputs: JobOutputs, k: int = 100, mode: str = "overwrite") -> None:
    """Write the six top-``k`` rankings, one CSV file with a header each."""
    for key, measure in RANKING_KEYS.items():
        write_ranking(top_links(labeled, measure, k), outputs.ranking(key), mode)


def measure_rankings_job(
    raw_edges: DataFrame,
    outputs: JobOutputs,
    seed: int = 42,
    k: int = 100,
    mode: str = "overwrite",
) -> DataFrame:
    """Score the labeled pairs, write the six rankings, return the features."""
    _, _, labeled = labeled_features(raw_edges, seed)
    write_measure_rankings(labeled, outputs, k, mode)
    return labeled.drop("side")


def run_counts(degrees: DataFrame, split: DataFrame) -> dict:
    """Counts of the run report (two one-row aggregate actions)."""
    graph = degrees.agg(
        F.count(F.lit(1)).alias("nodes"), F.coalesce(F.sum("degree"), F.lit(0)).alias("ends")
    ).first()
    edge_rows, node_count = graph["ends"], graph["nodes"]
    sides = split.agg(
        F.count(F.lit(1)).alias("labeled_pairs"),
        F.count(F.when(F.col("side") == "train", F.lit(1))).alias("train_rows"),
        F.count(F.when(F.col("side") == "test", F.lit(1))).alias("test_rows"),
    ).first()
    return {
        "edge_rows": int(edge_rows),
        "node_count": int(node_count),
        "labeled_pairs": int(sides["labeled_pairs"]),
        "train_rows": int(sides["train_rows"]),
        "test_rows": int(sides["test_rows"]),
    }


def link_prediction_job(
    raw_edges: DataFrame,
    outputs: JobOutputs,
    seed: int = 42,
    train_fraction: float = 0.8,
    mode: str = "overwrite",
    stop_after: str | None = None,
    paths_per_cell: int = DEFAULT_PATHS_PER_CELL,
) -> DataFrame:
    """Run the whole job; return ``edge_rows, node_count, labeled_pairs,
    train_rows, test_rows, accuracy, test_error`` as one row.

    ``stop_after`` (one of ``STAGES``) ends the run early after that stage's
    outputs are written, for partial reruns; the summary then has a null
    accuracy when the model was not reached.
    """
    if stop_after is not None and stop_after not in STAGES:
        raise ValueError(f"stop_after must be one of {STAGES}")
    spark = raw_edges.sparkSession
    _, degrees, split = labeled_features(raw_edges, seed, train_fraction, paths_per_cell)

    def summary(counts: dict, accuracy: float | None) -> DataFrame:
        row = (counts["edge_rows"], counts["node_count"], counts["labeled_pairs"],
               counts["train_rows"], counts["test_rows"], accuracy, None if accuracy is None else 1 - accuracy)
        return spark.createDataFrame([row], SUMMARY_SCHEMA)

    write_measure_rankings(split, outputs, mode=mode)
    counts = run_counts(degrees, split)
    if stop_after == "rankings":
        return summary(counts, None)
    write_run_report(spark.createDataFrame([counts]), outputs.report, train_fraction, mode)
    if stop_after == "report":
        return summary(counts, None)
    model = train_link_classifier(split.where(F.col("side") == "train"), seed=seed)
    if stop_after == "model":
        return summary(counts, None)
    predictions = predict_links(model, split.where(F.col("side") == "test"), keep=[SRC, DST, "label"])
    write_predictions(predictions, outputs.predictions, mode=mode)
    accuracy = evaluate_predictions(predictions).first()["accuracy"]
    return summary(counts, float(accuracy) if accuracy is not None else None)
