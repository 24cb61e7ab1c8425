"""Readers for the Parquet tables a link-prediction deployment receives.

``base_dir`` is a folder holding one ``<name>.parquet`` per table.  Columns are
selected explicitly so that the scan reads only what the jobs use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

EDGE_SCHEMA = T.StructType(
    [
        T.StructField("source_node", T.LongType(), True),
        T.StructField("destination_node", T.LongType(), True),
    ]
)

EDGE_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType(), True),
        T.StructField("source_node", T.LongType(), True),
        T.StructField("destination_node", T.LongType(), True),
        T.StructField("paper_key", T.StringType(), True),
        T.StructField("op", T.StringType(), True),
        T.StructField("event_time", T.TimestampType(), True),
        T.StructField("ingest_time", T.TimestampType(), True),
    ]
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("source_node", T.LongType(), True),
        T.StructField("destination_node", T.LongType(), True),
        T.StructField("requested_at", T.TimestampType(), True),
    ]
)

SCHEMAS = {
    "coauthor_edges": EDGE_SCHEMA,
    "edge_lines": EDGE_LINE_SCHEMA,
    "collab_events": EVENT_SCHEMA,
    "pair_requests": REQUEST_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table, projecting the columns of its declared schema."""
    df = spark.read.parquet(table_path(base_dir, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def coauthor_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "coauthor_edges")


def edge_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "edge_lines")


def collab_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "collab_events")


def pair_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "pair_requests")
