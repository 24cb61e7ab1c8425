"""Landed tab-separated edge files.

Edge files arrive as ``source_node<TAB>destination_node`` text, usually with a
header line and sometimes with ``#`` comment lines.  Two readings are offered:

* The lenient reading (``read_edge_list`` for files on storage,
  ``parse_edge_lines`` for a table of already-landed lines): tab separator,
  the first line of each file skipped as a header, no comment character, a
  fixed two-column ``bigint`` schema; unparsable or missing fields become
  null, so ``#`` lines give all-null rows.
* The validating reading (``classify_edge_lines``): comment, blank and header
  lines are skipped, every other line is either valid or quarantined with the
  first rule it breaks, and valid lines give a clean canonical edge table.

A table of lines has ``file_name, line_no, line``; ``(file_name, line_no)``
identifies a line and ``line_no`` is 1-based.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphlinks.functions.expressions import DST, SRC
from graphlinks.operators.graph import simple_graph
from graphlinks.sources.tables import EDGE_SCHEMA

SIGNED_INTEGER = r"\A-?[0-9]+\z"
UNSIGNED_INTEGER = r"\A[0-9]+\z"


def read_edge_list(
    spark: SparkSession,
    path: str | list[str],
    sep: str = "\t",
    header: bool = True,
    comment: str | None = None,
) -> DataFrame:
    """Read delimited edge files with the fixed two-column schema.

    Fields are read as in :func:`parse_edge_lines`.  ``header=True`` skips the first line
    of each file; ``comment`` (off by default) skips lines starting with it.
    """
    reader = spark.read.schema(f"{SRC} string, {DST} string").option("sep", sep).option("header", header)
    reader = reader.option("mode", "PERMISSIVE").option("quote", "").option("lineSep", "\n").option("enforceSchema", True)
    if comment:
        reader = reader.option("comment", comment)
    return reader.csv(path).select(*[_field_value(F.col(c)).cast("long").alias(c) for c in (SRC, DST)])


def _field_value(field: Column) -> Column:
    """A field as a 64-bit integer: optional minus sign and ASCII digits only,
    surrounding spaces, tabs and carriage returns ignored; otherwise null."""
    stripped = F.regexp_replace(field, r"^[ \t\r]+|[ \t\r]+$", "")
    return F.when(stripped.rlike(SIGNED_INTEGER), stripped.try_cast("bigint"))


def parse_edge_lines(lines: DataFrame) -> DataFrame:
    """The lenient reading of landed lines: ``source_node, destination_node``.

    The first line of every file is skipped as a header (even when it holds an
    edge), empty lines give no row, every other line gives one row.  Fields
    beyond two are ignored; repeats, reversed pairs and self-loops are kept.
    """
    fields = F.split(F.col("line"), "\t", -1)
    data = lines.where((F.col("line_no") != 1) & (F.col("line") != ""))
    return data.select(
        _field_value(F.get(fields, 0)).cast("long").alias(SRC),
        _field_value(F.get(fields, 1)).cast("long").alias(DST),
    )


def classify_edge_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``kind`` and, for data lines, the parsed pair.

    ``kind`` is ``comment``, ``blank``, ``header``, ``valid`` or one of the
    quarantine reasons ``field_count``, ``not_integer``, ``self_loop`` (the
    first that applies).  The header is the first non-comment, non-blank line
    of a file when that line is not valid.  Finding it needs one small
    aggregate per file, joined back on ``file_name``.
    """
    line = F.col("line")
    blank = line.rlike(r"^\s*$")
    comment = F.regexp_replace(line, r"^\s+", "").startswith("#")
    body = F.regexp_replace(line, r"[ \t\r]+$", "")
    fields = F.split(body, "\t", -1)
    first, second = F.get(fields, 0), F.get(fields, 1)

    def number(field: Column) -> Column:
        return F.when(field.rlike(UNSIGNED_INTEGER), field.try_cast("bigint"))

    parsed = lines.select(
        "file_name",
        "line_no",
        "line",
        F.when(blank, F.lit("blank")).when(comment, F.lit("comment")).alias("skip"),
        (F.size(fields) == 2).alias("two_fields"),
        number(first).alias("a"),
        number(second).alias("b"),
    )
    rule = (
        F.when(F.col("skip").isNotNull(), F.col("skip"))
        .when(~F.col("two_fields"), F.lit("field_count"))
        .when(F.col("a").isNull() | F.col("b").isNull(), F.lit("not_integer"))
        .when(F.col("a") == F.col("b"), F.lit("self_loop"))
        .otherwise(F.lit("valid"))
    )
    ruled = parsed.select("file_name", "line_no", "line", "a", "b", rule.alias("rule"))
    first_data = (
        ruled.where(~F.col("rule").isin("blank", "comment"))
        .groupBy("file_name")
        .agg(F.min("line_no").alias("first_line"))
    )
    kind = F.when(
        (F.col("line_no") == F.col("first_line")) & (F.col("rule") != "valid"), F.lit("header")
    ).otherwise(F.col("rule"))
    return ruled.join(first_data, "file_name", "left").select(
        "file_name",
        "line_no",
        "line",
        kind.alias("kind"),
        F.col("a").alias(SRC),
        F.col("b").alias(DST),
    )


QUARANTINE_REASONS = ("field_count", "not_integer", "self_loop")


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """``file_name, line_no, line, reason`` for every invalid data line."""
    return classified.where(F.col("kind").isin(*QUARANTINE_REASONS)).select(
        "file_name", "line_no", "line", F.col("kind").alias("reason")
    )


def clean_edges(classified: DataFrame) -> DataFrame:
    """Distinct canonical pairs of the valid lines."""
    return simple_graph(classified.where(F.col("kind") == "valid").select(SRC, DST))


def ingest_edge_lines(
    lines: DataFrame, clean_path: str, quarantine_path: str, mode: str = "overwrite"
) -> DataFrame:
    """Validate landed lines; write the quarantine and the clean edge table.

    Returns the clean edge table as read back from ``clean_path``.
    """
    spark = lines.sparkSession
    classified = classify_edge_lines(lines)
    quarantined_lines(classified).write.mode(mode).parquet(quarantine_path)
    clean_edges(classified).write.mode(mode).parquet(clean_path)
    return spark.read.schema(EDGE_SCHEMA).parquet(clean_path)
