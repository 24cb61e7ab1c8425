"""Streaming jobs over the collaboration feed and the scoring requests.

All jobs read a file stream with a declared schema and write each micro-batch
through ``foreachBatch``.  Results that only grow go to ``<table>/batch_id=<n>``;
tables that change are stored in parts, of which a micro-batch rewrites those that
it touches.  Writing a batch overwrites exactly its own folder, so
a micro-batch replayed after a failure writes the same rows again instead of
applying them twice.

Invalid rows are dropped first and hide no valid one.  Aggregating jobs keep every
event id in their state, as the feed has no lateness cutoff; on a cluster this
state belongs in the RocksDB state store provider.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from graphlinks.functions.expressions import DST, SRC, high, low, normalized_op, valid_pair
from graphlinks.operators.events import valid_changes
from graphlinks.operators.graph import node_degrees
from graphlinks.operators.requests import score_each_request
from graphlinks.sources.edge_table import edge_state, edge_table, merge_into_stored_edges, stored_edges
from graphlinks.sources.stored_table import StoredTable, names_in
from graphlinks.sources.tables import EVENT_SCHEMA, REQUEST_SCHEMA


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its progress and its result table."""

    checkpoint: str
    table: str

    @classmethod
    def under(cls, folder: str) -> "StreamPaths":
        folder = folder.rstrip("/")
        return cls(f"{folder}/checkpoint", f"{folder}/table")


def read_stream(
    spark: SparkSession,
    folder: str,
    schema,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A Parquet file stream over ``folder`` with a declared schema."""
    reader = spark.readStream.schema(schema).format("parquet")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(folder)


def read_feed_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    return read_stream(spark, folder, EVENT_SCHEMA, file_glob, max_files_per_trigger)


def read_request_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    return read_stream(spark, folder, REQUEST_SCHEMA, file_glob, max_files_per_trigger)


def batch_writer(table: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` sink: write the batch's rows to its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    return write


def run_until_caught_up(
    stream: DataFrame,
    paths: StreamPaths,
    sink: Callable[[DataFrame, int], None] | None = None,
    output_mode: str = "update",
    name: str | None = None,
) -> StreamingQuery:
    """Process everything available now in micro-batches, then stop."""
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(sink or batch_writer(paths.table))
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    return query


def read_table_stream(spark: SparkSession, base_dir: str, name: str, schema) -> DataFrame:
    """A stream over the table ``base_dir/name``, one file or a folder of part files."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{base_dir}/{name}")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(path).isDirectory():
        return read_stream(spark, f"{base_dir}/{name}", schema)
    # A file stream watches folders, so a single file is picked from its folder.
    return read_stream(spark, base_dir, schema, file_glob=name)


def read_batches(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """All batch folders of a table, with ``batch_id``; empty if none was written."""
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.IntegerType())])
    if not names_in(spark, table):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(table)


# Collaboration pairs: first time and event count


def pair_activity(events: DataFrame) -> DataFrame:
    """Streaming aggregate: every pair and event id of kept ``add`` rows, with
    the earliest event time.  An id counts once for each pair that it names."""
    kept = events.where(valid_pair(SRC, DST) & (normalized_op("op") == "add"))
    return kept.groupBy(low(SRC, DST).alias(SRC), high(SRC, DST).alias(DST), "event_id").agg(
        F.min("event_time").alias("event_time")
    )


ACTIVITY_SCHEMA = T.StructType(
    [T.StructField(SRC, T.LongType()), T.StructField(DST, T.LongType()), T.StructField("event_id", T.LongType()), T.StructField("event_time", T.TimestampType())]
)


def activity_table(spark: SparkSession, table: str) -> DataFrame:
    """``source_node, destination_node, first_event_time, event_count`` of a
    table written by the pair-activity stream."""
    return read_batches(spark, table, ACTIVITY_SCHEMA).groupBy(SRC, DST, "event_id").agg(
        F.min("event_time").alias("event_time")
    ).groupBy(SRC, DST).agg(
        F.min("event_time").alias("first_event_time"), F.count(F.lit(1)).alias("event_count")
    )


def ingest_pair_activity(events_stream: DataFrame, paths: StreamPaths) -> DataFrame:
    """Run the pair-activity stream until caught up; return the pair table."""
    run_until_caught_up(pair_activity(events_stream), paths)
    return activity_table(events_stream.sparkSession, paths.table)


# Daily activity


def daily_pair_events(events: DataFrame) -> DataFrame:
    """Streaming ``day, source_node, destination_node, event_id`` of kept
    ``add`` rows, each combination once; days are UTC."""
    kept = events.where(valid_pair(SRC, DST) & (normalized_op("op") == "add"))
    # UTC calendar day, whatever the session time zone.
    day = F.date_from_unix_date(F.floor(F.unix_micros("event_time") / F.lit(86_400_000_000)).cast("int")).alias("day")
    rows = kept.select(day, low(SRC, DST).alias(SRC), high(SRC, DST).alias(DST), "event_id")
    return rows.dropDuplicates(["day", SRC, DST, "event_id"])


def daily_new_links(events_stream: DataFrame, paths: StreamPaths) -> DataFrame:
    """``day, add_events, distinct_pairs`` after consuming the stream."""
    daily = daily_pair_events(events_stream)
    run_until_caught_up(daily, paths, output_mode="append")
    rows = read_batches(events_stream.sparkSession, paths.table, daily.schema)
    return rows.groupBy("day").agg(
        F.countDistinct("event_id").alias("add_events"), F.countDistinct(SRC, DST).alias("distinct_pairs")
    )


# Edge upserts and degree maintenance


DEGREE_SCHEMA = T.StructType([T.StructField("node", T.LongType()), T.StructField("degree", T.LongType())])


def degree_table(path: str) -> StoredTable:
    """Stored ``node, degree``; nodes that lost all edges stay with degree 0."""
    return StoredTable(path, DEGREE_SCHEMA, ("node",))


def edge_merger(edges: StoredTable, degrees: StoredTable | None = None) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` sink: merge a batch's changes into the stored edges.

    Batch ``n`` reads what the batches before it left and writes version ``n``, so a
    batch replayed after a failure gives the same result.  With ``degrees``, the degree
    table is kept in step from the edges that appeared or went.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        merge_into_stored_edges(edges, batch, batch_id)
        if degrees:
            flipped = edges.read_version(spark, batch_id).where(F.col("latest.adds") != F.col("was_edge"))
            change = F.when(F.col("latest.adds"), 1).otherwise(-1).cast("long").alias("degree")
            deltas = flipped.select(F.explode(F.array(SRC, DST)).alias("node"), change)
            touched = degrees.touched(deltas)
            if touched:
                known = degrees.read(spark, before=batch_id, only=touched)
                degrees.write(known.unionByName(deltas).groupBy("node").agg(F.sum("degree").alias("degree")), batch_id)

    return merge


def upsert_edges(events_stream: DataFrame, base_edges: DataFrame, paths: StreamPaths) -> DataFrame:
    """Stream the feed into the stored edge table, merged per micro-batch; return the edges."""
    edges = edge_table(paths.table)
    edges.start(edge_state(base_edges))
    run_until_caught_up(valid_changes(events_stream), paths, edge_merger(edges), output_mode="append")
    return stored_edges(events_stream.sparkSession, edges)


def maintain_degrees(events_stream: DataFrame, base_edges: DataFrame, folder: str) -> DataFrame:
    """Keep node degrees current while the feed streams in.

    Returns ``node, degree`` for every node with at least one edge after all
    available events.
    """
    folder = folder.rstrip("/")
    paths = StreamPaths.under(folder)
    edges, degrees = edge_table(paths.table), degree_table(f"{folder}/degrees")
    edges.start(edge_state(base_edges))
    degrees.start(node_degrees(base_edges).select("node", "degree"))
    run_until_caught_up(valid_changes(events_stream), paths, edge_merger(edges, degrees), output_mode="append")
    return degrees.read(events_stream.sparkSession).where("degree > 0")


# Request scoring against a static graph


def score_request_stream(
    requests_stream: DataFrame, edges: DataFrame, degrees: DataFrame, paths: StreamPaths
) -> DataFrame:
    """Score each arriving request against the static graph.

    ``edges`` and ``degrees`` are the graph, loaded once (materialized by the
    caller) and reused by every micro-batch.  Returns the scored requests.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        scored = score_each_request(batch, edges, degrees)
        scored.write.mode("overwrite").parquet(f"{paths.table}/batch_id={batch_id}")

    run_until_caught_up(requests_stream, paths, write, output_mode="append")
    spark = requests_stream.sparkSession
    no_requests = spark.createDataFrame([], requests_stream.schema)
    scored = read_batches(spark, paths.table, score_each_request(no_requests, edges, degrees).schema)
    # A request appears in one batch only; keep the newest copy regardless.
    newest = Window.partitionBy("request_id").orderBy(F.desc("batch_id"))
    return scored.withColumn("copy", F.row_number().over(newest)).where(F.col("copy") == 1).drop(
        "copy", "batch_id"
    )
