"""Model stage: hashing, normalization, split, forest and evaluation."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from graphlinks.functions.expressions import DST, SRC
from graphlinks.operators.scores import FEATURES
from graphlinks.plans import model as m


def feature_rows(spark, n=400, seed=0):
    """Made-up feature rows: label 1 pairs share most of their small
    neighborhoods, label 0 pairs share one neighbor of large neighborhoods,
    so the classes stay apart after row-wise normalization."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        label = i % 2
        if label:
            cn = rng.randint(5, 9)
            du, dv = cn + rng.randint(0, 1), cn + rng.randint(0, 1)
        else:
            cn = 1
            du, dv = rng.randint(10, 20), rng.randint(10, 20)
        rows.append((i, i + n, cn, cn / (du + dv - cn), du * dv, cn * 1.5, cn * 0.2, cn / (du * dv) ** 0.5, du, label))
    cols = [SRC, DST, *FEATURES, "label"]
    return spark.createDataFrame(rows, cols).withColumn("label", F.col("label").cast("int"))


def test_each_feature_has_its_own_slot(spark):
    df = feature_rows(spark, 20)
    hashed = m.hash_features(df)
    for row in hashed.select(vector_to_array("features").alias("a"), *FEATURES).collect():
        nonzero = sorted(x for x in row["a"] if x != 0.0)
        assert nonzero == pytest.approx(sorted(float(row[c]) for c in FEATURES if row[c] != 0))


def test_colliding_width_is_rejected(spark):
    with pytest.raises(ValueError):
        m.check_feature_slots(spark, 2)


def test_rows_are_scaled_to_unit_length(spark):
    normalized = m.normalize_features(m.hash_features(feature_rows(spark, 30)))
    for row in normalized.select(vector_to_array("norm_features").alias("a")).collect():
        assert sum(x * x for x in row["a"]) == pytest.approx(1.0)


def test_split_is_seeded_and_near_80_20(spark):
    df = spark.range(20000).select(F.col("id").alias(SRC), (F.col("id") + 7).alias(DST), F.lit(1).alias("label"))
    a = m.train_test_split(df, 42)
    b = m.train_test_split(df.repartition(5), 42)
    share = a.where("side = 'train'").count() / 20000
    assert abs(share - 0.8) < 0.01
    assert sorted(a.where("side='train'").select(SRC).collect()) == sorted(b.where("side='train'").select(SRC).collect())


def test_forest_learns_separable_links_and_metrics_agree(spark):
    df = m.train_test_split(feature_rows(spark, 600), 42)
    model = m.train_link_classifier(df.where("side = 'train'"))
    forest = m.fitted_forest(model)
    assert len(forest.trees) == 1 and forest.trees[0].depth <= 5
    predictions = m.predict_links(model, df.where("side = 'test'"), keep=[SRC, DST, "label"])
    accuracy = m.evaluate_predictions(predictions).first()
    assert accuracy["accuracy"] >= 0.9
    assert accuracy["test_error"] == pytest.approx(1 - accuracy["accuracy"])
    evaluator = MulticlassClassificationEvaluator(labelCol="label_d", predictionCol="prediction", metricName="accuracy")
    assert evaluator.evaluate(predictions.drop("probability").withColumn("label_d", F.col("label").cast("double"))) == pytest.approx(
        accuracy["accuracy"]
    )
    bad = predictions.where((F.col("prediction") == 1.0) != (F.col("probability") > 0.5)).count()
    assert bad == 0
    confusion = {(r["label"], r["prediction"]): r["pairs"] for r in m.confusion_counts(predictions).collect()}
    assert len(confusion) == 4 and sum(confusion.values()) == accuracy["test_rows"]


def test_single_label_training_is_rejected(spark):
    df = feature_rows(spark, 40).where("label = 1")
    with pytest.raises(ValueError):
        m.train_link_classifier(df)
