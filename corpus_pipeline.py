"""Prepare a training corpus: from raw documents to a weighted mix.

Each stage takes all documents that the one before it kept.  Its result is
written under the checkpoint folder and read again, so a lost executor costs at
most one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphlinks.llm.decontaminate import drop_contaminated
from graphlinks.llm.exact_dedup import drop_exact_duplicates
from graphlinks.llm.language_id import fit_languages, identified
from graphlinks.llm.mixing import mixed_documents
from graphlinks.llm.near_dedup import drop_near_duplicates
from graphlinks.runtime import materialize


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written in one of the corpus's languages."""
    return docs.where(~identified(docs["text"], fit_languages(docs))["rejected"])


def one_of_equal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of equal documents."""
    return drop_exact_duplicates(docs)


def one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def weighted_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Copy documents so that the sources reach their target weights."""
    return mixed_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("exact_dedup", one_of_equal),
    ("near_dedup", one_of_similar),
    ("decontaminate", without_benchmarks),
    ("mix", weighted_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents`` of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
