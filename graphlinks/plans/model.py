"""Supervised link prediction with MLlib.

The seven features of each labeled pair are hashed into a sparse vector
(``FeatureHasher``), scaled per row to unit L2 norm (``Normalizer``), and fed
to a one-tree random forest of depth 5.  The split into train and test sides
is a filter on a seeded hash of the pair, so it is reproducible and does not
depend on partitioning, unlike ``randomSplit``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphlinks.functions.expressions import DST, SRC, seeded_hash
from graphlinks.operators.scores import FEATURES

FEATURE_WIDTH = 64
SPLIT_BUCKETS = 10_000


def feature_hasher(width: int = FEATURE_WIDTH) -> FeatureHasher:
    return FeatureHasher(inputCols=FEATURES, outputCol="features", numFeatures=width)


def check_feature_slots(spark, width: int = FEATURE_WIDTH) -> None:
    """Reject a vector width at which two feature names hash to one slot."""
    probe = spark.range(1).select(*[F.lit(float(i + 1)).alias(c) for i, c in enumerate(FEATURES)])
    vector = feature_hasher(width).transform(probe).select("features").first()[0]
    if len([x for x in vector.values if x != 0.0]) != len(FEATURES) or vector.values.sum() != sum(
        range(1, len(FEATURES) + 1)
    ):
        raise ValueError(f"feature width {width} makes two feature slots collide")


def hash_features(features: DataFrame, width: int = FEATURE_WIDTH) -> DataFrame:
    """Add ``features``: the seven numeric features, each in its own slot."""
    check_feature_slots(features.sparkSession, width)
    return feature_hasher(width).transform(features)


def normalizer(p: float = 2.0) -> Normalizer:
    return Normalizer(inputCol="features", outputCol="norm_features", p=p)


def normalize_features(df: DataFrame, p: float = 2.0) -> DataFrame:
    """Add ``norm_features``: ``features`` scaled per row to unit p-norm."""
    return normalizer(p).transform(df)


def split_side(seed: int = 42, train_fraction: float = 0.8) -> F.Column:
    cut = int(round(train_fraction * SPLIT_BUCKETS))
    bucket = F.pmod(seeded_hash(seed, "split", SRC, DST), F.lit(SPLIT_BUCKETS))
    return F.when(bucket < cut, F.lit("train")).otherwise(F.lit("test"))


def train_test_split(labeled: DataFrame, seed: int = 42, train_fraction: float = 0.8) -> DataFrame:
    """Add ``side`` ('train' or 'test'), decided by a seeded hash of the pair."""
    return labeled.withColumn("side", split_side(seed, train_fraction))


def link_classifier(
    width: int = FEATURE_WIDTH, num_trees: int = 1, max_depth: int = 5, seed: int = 42
) -> Pipeline:
    forest = RandomForestClassifier(
        featuresCol="norm_features",
        labelCol="label",
        numTrees=num_trees,
        maxDepth=max_depth,
        seed=seed,
        featureSubsetStrategy="all",
    )
    return Pipeline(stages=[feature_hasher(width), normalizer(), forest])


def train_link_classifier(
    train: DataFrame,
    num_trees: int = 1,
    max_depth: int = 5,
    seed: int = 42,
    width: int = FEATURE_WIDTH,
) -> PipelineModel:
    """Fit the link classifier on the train side (features plus ``label``).

    A train side holding a single label is rejected: a classifier fitted on it
    would predict that label for every pair.

    Tree binning samples rows per partition, so the rows are first
    hash-partitioned and sorted by pair: with the same seed and input the
    fitted tree is then the same on every run, whatever the upstream layout.
    """
    spark = train.sparkSession
    check_feature_slots(spark, width)
    labels = [r[0] for r in train.select("label").distinct().limit(3).collect()]
    if sorted(labels) != [0, 1]:
        raise ValueError(f"training data needs both labels 0 and 1, found {sorted(labels)}")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    *steps, forest = link_classifier(width, num_trees, max_depth, seed).getStages()
    training = (
        train.select(SRC, DST, *FEATURES, "label")
        .repartition(partitions, SRC, DST)
        .sortWithinPartitions(SRC, DST)
        .withColumn("label", F.col("label").cast("double"))
    )
    for step in steps:
        training = step.transform(training)
    # The forest scans its input several times (metadata, split candidates,
    # one pass per level); keep the finished vectors for those scans.
    training = training.select("norm_features", "label").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return PipelineModel([*steps, forest.fit(training)])
    finally:
        training.unpersist()


def fitted_forest(model: PipelineModel):
    return model.stages[-1]


def predict_links(model: PipelineModel, pairs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add ``prediction`` (0.0/1.0) and ``probability`` of a link."""
    keep = keep if keep is not None else [c for c in pairs.columns if c not in FEATURES]
    scored = model.transform(pairs)
    return scored.select(
        *keep,
        F.col("prediction").cast("double").alias("prediction"),
        vector_to_array("probability")[1].alias("probability"),
    )


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """``test_rows, accuracy, test_error`` over all given predictions."""
    hit = (F.col("prediction") == F.col("label").cast("double")).cast("double")
    return predictions.agg(
        F.count(F.lit(1)).cast("long").alias("test_rows"), F.avg(hit).alias("accuracy")
    ).select("test_rows", "accuracy", (F.lit(1.0) - F.col("accuracy")).alias("test_error"))


def confusion_counts(predictions: DataFrame) -> DataFrame:
    """``label, prediction, pairs`` for all four combinations, zeros included."""
    lab, pred = F.col("label"), F.col("prediction")
    counts = predictions.agg(
        *[
            F.count(F.when((lab == l) & (pred == float(p)), F.lit(1))).alias(f"n{l}{p}")
            for l in (0, 1)
            for p in (0, 1)
        ]
    )
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(l).cast("int").alias("label"),
                        F.lit(float(p)).alias("prediction"),
                        F.col(f"n{l}{p}").cast("long").alias("pairs"),
                    )
                    for l in (0, 1)
                    for p in (0, 1)
                ]
            )
        )
    )
