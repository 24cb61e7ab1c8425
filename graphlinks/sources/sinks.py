"""Writers for the job's outputs, and readers that load them back.

Every writer takes a ``mode`` (default ``overwrite``), so a rerun replaces an
earlier or interrupted output instead of failing or appending.  Spark's file
commit protocol stages files under ``_temporary`` and publishes them only when
the write job commits, so a stopped write leaves no visible part file.

Single-file outputs (``coalesce(1)``) are used only for bounded results: a
top-100 ranking, at most 10,000 predictions, the six-line run report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphlinks.functions.expressions import DST, SRC


def write_single_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.coalesce(1).write.mode(mode).option("header", True).csv(path)


def write_ranking(ranking: DataFrame, path: str, mode: str = "overwrite") -> None:
    """One CSV file with a header: ``source_node,destination_node,<measure>``."""
    write_single_csv(ranking, path, mode)


def read_ranking(spark: SparkSession, path: str, measure: str, measure_type: str = "double") -> DataFrame:
    schema = T.StructType(
        [
            T.StructField(SRC, T.LongType()),
            T.StructField(DST, T.LongType()),
            T.StructField(measure, T.LongType() if measure_type == "long" else T.DoubleType()),
        ]
    )
    return spark.read.schema(schema).option("header", True).csv(path)


PREDICTION_SCHEMA = T.StructType(
    [
        T.StructField(SRC, T.LongType()),
        T.StructField(DST, T.LongType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("label", T.IntegerType()),
    ]
)


def write_predictions(predictions: DataFrame, path: str, limit: int = 10_000, mode: str = "overwrite") -> None:
    """Up to ``limit`` predictions with their pairs, as one CSV file.

    The rows kept are the first ``limit`` pairs in id order (a bounded top-k),
    so the file is reproducible.
    """
    rows = predictions.select(SRC, DST, "prediction", "label").orderBy(SRC, DST).limit(limit)
    write_single_csv(rows, path, mode)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PREDICTION_SCHEMA).option("header", True).csv(path)


REPORT_STATEMENTS = [
    # The run report's six statements, in order, worded exactly as the report
    # format expects; %d is replaced by a count and %s by a percentage.
    "Total number of edges in the DBLP dataset %d",
    "Total number of people/nodes are %d",
    "Total number of links(Hidden and Missing) are %d",
    "train_split is %s and test_split is %s",
    "Training dataset length %d",
    "Testing dataset length %d",
]


def report_text(counts: DataFrame, train_fraction: float = 0.8) -> DataFrame:
    """One-row ``value`` column holding the report, from a one-row count table.

    ``counts`` has ``edge_rows, node_count, labeled_pairs, train_rows,
    test_rows``.  The text is formatted by Spark, not on the driver.
    """
    train_pct = f"{train_fraction * 100:.1f}"
    test_pct = f"{(1 - train_fraction) * 100:.1f}"
    s = REPORT_STATEMENTS
    return counts.select(
        F.concat_ws(
            "\n\n",
            F.format_string(s[0], F.col("edge_rows")),
            F.format_string(s[1], F.col("node_count")),
            F.format_string(s[2], F.col("labeled_pairs")),
            F.format_string(s[3], F.lit(train_pct), F.lit(test_pct)),
            F.format_string(s[4], F.col("train_rows")),
            F.format_string(s[5], F.col("test_rows")),
        ).alias("value")
    )


def write_run_report(counts: DataFrame, path: str, train_fraction: float = 0.8, mode: str = "overwrite") -> None:
    """Write the six-statement report as one text file."""
    report_text(counts, train_fraction).coalesce(1).write.mode(mode).text(path)


def read_run_report(spark: SparkSession, path: str) -> DataFrame:
    """``statement_no, text`` of a written report."""
    whole = spark.read.text(path, wholetext=True)
    return whole.select(
        F.posexplode(F.split(F.regexp_replace("value", r"\n+$", ""), r"\n\n")).alias("pos", "text")
    ).select((F.col("pos") + 1).cast("int").alias("statement_no"), "text")
