"""The stored edge table and the merge of feed changes into it.

Each row keeps the latest change of its pair, also for removed edges, so that a late
older change never wins over one that was merged before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphlinks.functions.expressions import DST, SRC
from graphlinks.operators.events import latest_change_per_pair, latest_type
from graphlinks.runtime import materialize
from graphlinks.sources.stored_table import StoredTable

EDGE_STATE = T.StructType(
    [
        T.StructField(SRC, T.LongType()),
        T.StructField(DST, T.LongType()),
        T.StructField("latest", latest_type()),
        T.StructField("was_edge", T.BooleanType()),
    ]
)


def edge_table(path: str, buckets: int = 64) -> StoredTable:
    return StoredTable(path, EDGE_STATE, (SRC, DST), buckets)


def edge_state(edges: DataFrame) -> DataFrame:
    """Edges that no change has touched yet, in the form of the stored table."""
    untouched = F.struct(F.lit(None).cast("timestamp"), F.lit(None).cast("long"), F.lit(True)).cast(latest_type())
    return edges.select(SRC, DST, untouched.alias("latest"), F.lit(True).alias("was_edge"))


def merge_into_stored_edges(table: StoredTable, changes: DataFrame, version: int | None = None) -> set[int]:
    """Merge valid changes into the table and return the buckets that were rewritten.

    Only buckets with news are written: a change that the table knows, or that an
    already merged later one overrides, touches nothing.  ``version`` names the merge
    (by default the next number); merging again under the same name starts from the
    table as it was before.
    """
    spark = changes.sparkSession
    if version is None:
        version = max(table.begun(spark), default=-1) + 1
    latest = materialize(latest_change_per_pair(changes))
    known = table.read(spark, version, table.touched(latest)).select(SRC, DST, "latest")
    news = latest.join(known.withColumnRenamed("latest", "known"), [SRC, DST], "left").where("known is null or latest > known")
    touched = table.touched(news)
    if touched:
        before = table.read(spark, version, touched).select(SRC, DST, "latest", F.col("latest.adds").alias("edge"))
        new = latest.where(table.bucket().isin(*touched)).select(SRC, DST, "latest", F.lit(None).cast("boolean").alias("edge"))
        merged = before.unionByName(new).groupBy(SRC, DST).agg(
            F.max("latest").alias("latest"), F.coalesce(F.max("edge"), F.lit(False)).alias("was_edge")
        )
        table.write(merged, version)
    return touched


def stored_edges(spark: SparkSession, table: StoredTable) -> DataFrame:
    """The pairs that are edges now."""
    return table.read(spark).where("latest.adds").select(SRC, DST)
