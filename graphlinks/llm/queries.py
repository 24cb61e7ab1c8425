"""Corpus operators applied to the tables of a folder.

Each function takes ``(spark, base_dir)``, reads whole tables and returns a
DataFrame with one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphlinks.llm.decontaminate import contaminated
from graphlinks.llm.exact_dedup import exact_duplicates
from graphlinks.llm.html_text import extracted
from graphlinks.llm.language_id import fit_languages, identified
from graphlinks.llm.mixing import mix_to_targets
from graphlinks.llm.near_dedup import near_duplicates
from graphlinks.llm.packing import packed, token_pieces
from graphlinks.llm.sentence_dedup import without_repeated_passages
from graphlinks.llm.substring_dedup import without_repeated_strings
from graphlinks.llm.token_alignment import token_alignments
from graphlinks.llm.token_counts import with_token_counts
from graphlinks.llm.url_rules import judge_urls

URL_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]
#: Tokens that fit one training context.
CONTEXT_TOKENS = 2048


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def exact_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which of several equal documents stays, for every document."""
    return exact_duplicates(_table(spark, base_dir, "documents"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether to crawl or keep each page, judged by its url alone.

    Pages labelled toxic or of low quality teach the mined rules.
    """
    labels = _table(spark, base_dir, "labels").select(
        F.col("doc_id").alias("page_id"), ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("bad")
    )
    return judge_urls(_table(spark, base_dir, "pages"), labels, URL_RULES)


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the training mix takes from each document."""
    return mix_to_targets(_table(spark, base_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed one training context."""
    docs = _table(spark, base_dir, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    )
    counted = with_token_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), F.col("text"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones.

    A quarter of the documents, chosen by a checksum of their ids, is held out
    so that its labels can measure the accuracy.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = _table(spark, base_dir, "documents")
    found = docs.select("doc_id", held_out.alias("held_out"), identified(F.col("text"), fit_languages(docs.where(~held_out))).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, base_dir, "pages").select("page_id", "url", extracted(F.col("html")).alias("text"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def near_duplicate_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate class of every document, and which one stays."""
    return near_duplicates(_table(spark, base_dir, "documents"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every benchmark item that a document contains, also slightly edited."""
    return contaminated(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def repeated_strings_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the long strings of earlier ones."""
    return without_repeated_strings(_table(spark, base_dir, "documents")).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def repeated_passages_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the sentences of passages that occurred before."""
    return without_repeated_passages(_table(spark, base_dir, "documents"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where the tokens of every document lie when all are packed into training sequences.

    A checksum stands for the ids of each piece.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(_table(spark, base_dir, "documents"), tokenizer, CONTEXT_TOKENS)
    return packed(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), CONTEXT_TOKENS)


def tokenizer_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document.

    A checksum stands for the groups of tokens between common ends.
    """
    first, second = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = token_alignments(_table(spark, base_dir, "documents"), first, second)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))
