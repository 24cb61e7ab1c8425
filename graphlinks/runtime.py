"""Session-level helpers: where durable intermediate data goes.

Large intermediate tables (the simple graph, degrees, the scored candidate
pairs, the labeled features) are written once as Parquet under the checkpoint
folder and read back, which cuts their lineage: a lost executor does not force
the whole two-hop join to be recomputed, and repeated scans read columns.  The
checkpoint folder comes from the session (``spark.checkpoint.dir``, which on a
cluster names shared storage).  Only when a session has none -- a single-machine
session, as in tests -- is a fresh local folder created and registered.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, registering a local one if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="graphlinks-checkpoint-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the checkpoint root for one run's outputs."""
    return f"{checkpoint_root(spark)}/graphlinks/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def _without_leftovers(spark: SparkSession) -> Iterator[None]:
    """Queries that run inside leave no shuffle files once they end.

    Spark otherwise keeps them until the driver collects its garbage, so the steps of a
    long job pile up on the disks.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Compute ``df`` once, write it as Parquet under the checkpoint folder,
    and return a DataFrame reading it back.

    This cuts the lineage like a reliable checkpoint, but the stored table is
    columnar: later scans read only the columns they use and push filters
    into the scan, which a checkpointed RDD of rows cannot do.  It is packed with
    zstd, which takes a quarter less disk for texts and no more time.  The shuffle files
    of ``df`` are removed as soon as the table is written.

    ``path`` is a name from ``scratch_path``; a table that the same run stored there is
    replaced, so ``df`` must not read it.
    """
    spark = df.sparkSession
    path = path or scratch_path(spark, "table")
    with _without_leftovers(spark):
        df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that plain file APIs can read the path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.normpath(path)
