"""A filter of fixed size that says which rows may have a partner.

Keys are hashed to the positions of a bitmap, which is small enough to broadcast
at every corpus size.  A key of the set is always recognized; others pass by
chance, more of them as the set grows, so users check again behind the filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 8 MiB when packed.
FILTER_BITS = 1 << 26
#: Bits in one value of Spark's bitmap aggregate.
BITMAP_BITS = 32768


def position(*key: Column) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(FILTER_BITS))


def packed(positions: DataFrame) -> DataFrame:
    """``(bucket, bits)`` from a column ``position``."""
    return positions.groupBy(F.floor(F.col("position") / BITMAP_BITS).alias("bucket")).agg(
        F.bitmap_construct_agg(F.pmod("position", F.lit(BITMAP_BITS))).alias("bits")
    )


def probed(rows: DataFrame, bits: DataFrame, *key: Column, name: str = "maybe") -> DataFrame:
    """``rows`` with a boolean that is true wherever the key's position is set."""
    at = position(*key)
    offset = F.pmod(at, F.lit(BITMAP_BITS)).cast("int")
    byte = F.conv(F.hex(F.substring("bits", F.floor(offset / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (
        rows.withColumn("bucket", F.floor(at / BITMAP_BITS))
        .join(F.broadcast(bits), "bucket", "left")
        .withColumn(name, F.coalesce(F.getbit(byte, offset % 8) == 1, F.lit(False)))
        .drop("bucket", "bits")
    )
