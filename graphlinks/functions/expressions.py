"""Column expressions used across the library.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; no Python UDF is involved anywhere in scoring.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SRC = "source_node"
DST = "destination_node"

# Fixed-point scale of the Adamic-Adar and resource-allocation terms: each
# term is rounded to 12 decimal places (for resource allocation exactly as a
# decimal(…,12) sum would give) and summed as an exact long.
RA_SCALE = 10**12


def col(name: str | Column) -> Column:
    return F.col(name) if isinstance(name, str) else name


def valid_pair(u: str | Column, v: str | Column) -> Column:
    """True when both endpoints are present and differ."""
    u, v = col(u), col(v)
    return u.isNotNull() & v.isNotNull() & (u != v)


def low(u: str | Column, v: str | Column) -> Column:
    return F.least(col(u), col(v))


def high(u: str | Column, v: str | Column) -> Column:
    return F.greatest(col(u), col(v))


def adamic_weight_units(degree: str | Column) -> Column:
    """round(10^12 / log10(d)) as a long: the Adamic-Adar term of a shared
    neighbor in fixed point.

    Summing fixed-point longs makes the score exact and independent of the
    order in which a pair's terms arrive, so equal sums stay equal (and ties
    break by id) on every run.  The term is within 5e-13 of 1 / log10(d).
    A shared neighbor has degree >= 2; degree 1 (log10 = 0) gives null rather
    than a division by zero.
    """
    d = col(degree)
    return F.when(d > 1, F.round(F.lit(float(RA_SCALE)) / F.log10(d.cast("double"))).cast("long"))


def resource_weight_units(degree: str) -> Column:
    """round(10^12 / d) as an exact long: the 1/d term rounded to 12 places.

    (2 * 10^12 + d) div (2 * d) is floor(10^12 / d + 1/2), i.e. round half up,
    computed in integer arithmetic so that sums are exact and do not depend on
    the order in which rows arrive.
    """
    d = f"CAST(`{degree}` AS BIGINT)"
    return F.expr(f"CASE WHEN {d} > 0 THEN ({2 * RA_SCALE} + {d}) DIV (2 * {d}) END")


def units_to_double(units: str | Column) -> Column:
    return col(units).cast("double") / F.lit(float(RA_SCALE))


def normalized_op(op: str | Column) -> Column:
    """Feed operation trimmed of white space and lower-cased."""
    return F.lower(F.regexp_replace(col(op), r"^\s+|\s+$", ""))


def seeded_hash(seed: int, salt: str, *cols: str | Column) -> Column:
    """A 64-bit hash of the columns under a seed and a purpose-specific salt.

    Used for reproducible sampling and splitting: the value depends only on
    the row's content, never on partitioning or row order.
    """
    return F.xxhash64(F.lit(salt), F.lit(int(seed)), *[col(c) for c in cols])
