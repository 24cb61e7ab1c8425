"""Forecast new collaborations: learn from one period, test on a later one.

For each period the graph is taken as it was at the period's start.  Pairs that were
two steps apart then are candidates; those that collaborated within the period are the
positive class.  No feature knows anything from the period itself, so the accuracy
measures a forecast, not the reconstruction of known edges.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphlinks.functions.expressions import DST, SRC
from graphlinks.operators.events import latest_change_per_pair, merge_edge_changes
from graphlinks.operators.graph import node_degrees
from graphlinks.operators.labels import chosen_missing_links
from graphlinks.operators.scores import CN, FEATURES, score_pairs
from graphlinks.plans.model import evaluate_predictions, predict_links, train_link_classifier
from graphlinks.runtime import materialize

Period = tuple[datetime, datetime]

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("train_pairs", T.LongType()),
        T.StructField("test_pairs", T.LongType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("test_error", T.DoubleType()),
    ]
)


def graph_before(edges: DataFrame, changes: DataFrame, moment: datetime) -> DataFrame:
    """The edges after all changes before ``moment``."""
    return merge_edge_changes(edges, latest_change_per_pair(changes.where(F.col("event_time") < F.lit(moment))))


def forecast_pairs(edges: DataFrame, changes: DataFrame, period: Period, seed: int = 42) -> DataFrame:
    """Candidates of a period with their features at its start and their ``label``.

    Label 1 has every pair at distance two that an ``add`` joined within the period (its
    end excluded); label 0 has equally many others, chosen by seeded hash, or all if
    there are fewer.
    """
    start, end = period
    known = materialize(graph_before(edges, changes, start))
    degrees = materialize(node_degrees(known))
    within = (F.col("event_time") >= F.lit(start)) & (F.col("event_time") < F.lit(end)) & (F.col("op") == "add")
    joined = changes.where(within).select(SRC, DST).distinct()
    new = joined.join(known, [SRC, DST], "left_anti")
    formed = materialize(score_pairs(new, known, degrees).where(F.col(CN) > 0).withColumn("label", F.lit(1)))
    others = chosen_missing_links(known, degrees, formed.count(), seed, taken=formed)
    rows = formed.unionByName(score_pairs(others, known, degrees).withColumn("label", F.lit(0)))
    return materialize(rows.select(SRC, DST, *FEATURES, "label"))


def forecast_job(
    edges: DataFrame, changes: DataFrame, training: Period, testing: Period, model_path: str, predictions_path: str, seed: int = 42
) -> DataFrame:
    """``train_pairs, test_pairs, accuracy, test_error`` of a forecast, as one row.

    The fitted model is kept in the new folder ``model_path``.  The predictions for the
    testing period are written to ``predictions_path`` as ``source_node,
    destination_node, prediction, label``.  Without both classes in the training period
    no model can be fitted; accuracy and error are then null and nothing is written.
    """
    spark = edges.sparkSession
    train = forecast_pairs(edges, changes, training, seed)
    test = forecast_pairs(edges, changes, testing, seed)
    train_pairs, test_pairs = train.count(), test.count()
    if train.select("label").distinct().count() < 2:
        return spark.createDataFrame([(train_pairs, test_pairs, None, None)], SUMMARY_SCHEMA)
    train_link_classifier(train, seed=seed).save(model_path)
    predictions = predict_links(PipelineModel.load(model_path), test, keep=[SRC, DST, "label"])
    predictions.select(SRC, DST, "prediction", "label").write.mode("overwrite").parquet(predictions_path)
    result = evaluate_predictions(spark.read.parquet(predictions_path)).first()
    return spark.createDataFrame([(train_pairs, test_pairs, result["accuracy"], result["test_error"])], SUMMARY_SCHEMA)
