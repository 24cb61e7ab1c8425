"""Exact de-duplication with two passes over a Bloom filter.

Most documents of a large corpus are unique, so shuffling all of them to find
the few repeats wastes the network.  The first pass counts how many documents
hit each position of a one-hash Bloom filter and keeps the positions hit more
than once, packed into bitmaps.  In the second pass a document whose position
is clear is certainly unique and passes straight through; only the rest are
grouped by their full SHA-256.  A false positive costs a little shuffling and
never changes the result.

The packed filter has the same 8 MiB at every corpus size, which is why it may
be broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphlinks.llm.bit_filter import packed, position, probed
from graphlinks.runtime import materialize


def normalized(text: Column) -> Column:
    """Text with every run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def text_digest(text: Column) -> Column:
    """SHA-256 (32 bytes) of the normalized text."""
    return F.unhex(F.sha2(F.encode(normalized(text), "UTF-8"), 256))


def repeated_positions(digests: DataFrame) -> DataFrame:
    """First pass: the filter positions that more than one document hits."""
    return packed(digests.groupBy(position(F.col("digest")).alias("position")).count().where("count > 1"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every document, which equal one stays.

    Returns ``(doc_id, keep_id, group_size, kept, text_sha256)``, one row per
    input row.  Texts are equal when they agree after white-space
    normalization; the smallest id of a group stays.  Null texts count as
    empty and so equal each other.  Rows that repeat an id with equal text are
    kept or dropped together; a null id is kept only where its whole group has
    null ids.  An empty table gives an empty result.
    """
    digests = materialize(docs.select(F.col(id_col).alias("doc_id"), text_digest(F.col(text_col)).alias("digest")))
    return _decisions(digests, repeated_positions(digests))


def _decisions(digests: DataFrame, bits: DataFrame) -> DataFrame:
    marked = probed(digests, bits, F.col("digest"))
    unique = marked.where(~F.col("maybe")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "digest"
    )
    suspects = marked.where("maybe").select("doc_id", "digest")
    groups = suspects.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    grouped = suspects.join(groups, "digest").select("doc_id", "keep_id", "group_size", "digest")
    return unique.unionByName(grouped).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns.

    Texts move only for rows that the filter suspects; all others pass
    through without a shuffle.
    """
    digests = materialize(docs.select(F.col(id_col).alias("doc_id"), text_digest(F.col(text_col)).alias("digest")))
    bits = repeated_positions(digests)
    dropped = _decisions(digests, bits).where(~F.col("kept")).select(F.col("doc_id").alias("gone"), F.unhex("text_sha256").alias("gone_digest")).distinct()
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), text_digest(docs[text_col]).alias("digest"))
    marked = probed(rows, bits, F.col("digest"))
    suspects = marked.where("maybe")
    same = (F.col("digest") == F.col("gone_digest")) & F.col(f"row.{id_col}").eqNullSafe(F.col("gone"))
    stay = suspects.join(dropped, same, "left_anti")
    return marked.where(~F.col("maybe")).select("row.*").unionByName(stay.select("row.*"))
