"""Stored tables that changes are merged into, a part at a time.

Rows are dealt to a fixed number of buckets by a hash of their key.  A merge writes
``<path>/version=<n>/bucket=<b>`` for the buckets that it touches and leaves all other
files as they are; the table consists of every bucket's newest version.  A version
counts once it is complete, so a merge that fails midway changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The version that holds a table's first rows, before any merge.
FIRST = -1


def names_in(spark: SparkSession, path: str) -> list[str]:
    """The names in a folder on any storage; none if it does not exist."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [entry.getPath().getName() for entry in fs.listStatus(folder)] if fs.exists(folder) else []


@dataclass(frozen=True)
class StoredTable:
    """A table in ``buckets`` parts by a hash of ``keys``.

    Choose ``buckets`` once per table: one task writes a bucket, and a change of a single
    row rewrites its whole bucket.
    """

    path: str
    schema: T.StructType
    keys: tuple[str, ...]
    buckets: int = 64

    def bucket(self) -> Column:
        """The bucket of a row that has the key columns."""
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def touched(self, rows: DataFrame) -> set[int]:
        """The buckets in which the keys of ``rows`` lie: at most ``buckets`` numbers."""
        return {r["bucket"] for r in rows.select(self.bucket().alias("bucket")).distinct().collect()}

    def begun(self, spark: SparkSession) -> list[int]:
        """All versions, newest first, also those that a failed merge left unfinished."""
        return sorted((int(n.removeprefix("version=")) for n in names_in(spark, self.path) if n.startswith("version=")), reverse=True)

    def versions(self, spark: SparkSession) -> list[int]:
        """Complete versions, newest first."""
        return [n for n in self.begun(spark) if "_SUCCESS" in names_in(spark, f"{self.path}/version={n}")]

    def folders(self, spark: SparkSession, before: int | None = None) -> dict[int, str]:
        """The folder of every bucket's newest version, older than ``before`` if given."""
        newest: dict[int, str] = {}
        for version in self.versions(spark):
            if len(newest) == self.buckets:
                break
            if before is None or version < before:
                for name in names_in(spark, f"{self.path}/version={version}"):
                    if name.startswith("bucket="):
                        newest.setdefault(int(name.removeprefix("bucket=")), f"{self.path}/version={version}/{name}")
        return newest

    def read(self, spark: SparkSession, before: int | None = None, only: set[int] | None = None) -> DataFrame:
        """The rows of the table, or of the buckets in ``only``; other buckets are not opened."""
        paths = [path for b, path in sorted(self.folders(spark, before).items()) if only is None or b in only]
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)

    def read_version(self, spark: SparkSession, version: int) -> DataFrame:
        """What one merge wrote; empty if it touched nothing."""
        if version not in self.versions(spark):
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(f"{self.path}/version={version}").select(*self.schema.names)

    def write(self, rows: DataFrame, version: int) -> None:
        """Store ``rows``, whole buckets of the table, as ``version``."""
        dealt = rows.select(*self.schema.names, self.bucket().alias("bucket"))
        dealt.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/version={version}")

    def start(self, rows: DataFrame) -> None:
        """Store the first rows, unless the table exists."""
        if not self.versions(rows.sparkSession):
            self.write(rows, FIRST)
