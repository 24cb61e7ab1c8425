"""Candidate labeling: positives, missing links, balanced negatives.

Positives are edges whose endpoints share a neighbor (edges closing a triangle);
missing links are pairs at distance exactly two.  The labeled set has all positives
and as many missing links: those with the smallest seeded hash, so the choice depends
on the seed and the pair ids alone.

Missing links outnumber positives by far in large graphs, and each is found once per
shared neighbor.  ``chosen_missing_sums`` therefore drops paths by their pair's hash
as soon as they are formed.  Only pairs below a cut are shuffled, compared with the
edges and stored.  The cut comes from the number of paths, which the degrees tell, and
widens if too few pairs remain.

Of the pairs below the cut exactly ``k`` are wanted.  Taking them with
``orderBy().limit(k)`` would funnel them through one task, so the last hash is found
from histograms: rows are bucketed by the top 16 bits of the hash, bucket counts (at
most 65,536 rows) locate the bucket holding the k-th row, every row in a lower bucket
is kept, and the boundary bucket is refined by the next 16 bits until it is small
enough to order directly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphlinks.functions.expressions import DST, SRC, seeded_hash
from graphlinks.operators.graph import triangle_sides
from graphlinks.operators.paths import DEFAULT_PATHS_PER_CELL, edges_with_degrees, path_rows
from graphlinks.operators.scores import FEATURES, scored_sums, shared_sums
from graphlinks.runtime import materialize

HASH_BITS = 16
EXACT_ORDER_LIMIT = 100_000
#: Paths let through for each missing link that is wanted.
FIRST_SHARE = 2


def missing_links(candidates: DataFrame) -> DataFrame:
    """Candidate pairs that are not edges: pairs at distance exactly two."""
    return candidates.where(F.col("label") == 0).select(SRC, DST)


def positive_links(edges: DataFrame, degrees: DataFrame | None = None) -> DataFrame:
    """Edges whose endpoints share a neighbor, with ``label = 1``."""
    return triangle_sides(edges, degrees).select(SRC, DST).distinct().select(SRC, DST, F.lit(1).alias("label"))


def negative_hash(seed: int) -> Column:
    return seeded_hash(seed, "negative", SRC, DST)


def smallest_by_hash(df: DataFrame, k: int, hash_col: Column, exact_limit: int = EXACT_ORDER_LIMIT) -> DataFrame:
    """The ``k`` rows of ``df`` with the smallest ``(hash, source, destination)``.

    ``df`` is scanned once per refinement level, so it should be a
    materialized table.  Histograms are bounded by 2^16 rows per level; at
    most four levels are needed for a 64-bit hash.
    """
    if k <= 0:
        return df.limit(0)
    taken, window = F.lit(False), F.lit(True)
    remaining, shift = k, 64 - HASH_BITS
    while True:
        level = F.shiftright(hash_col, shift)
        counts = df.where(window).groupBy(level.alias("bucket")).agg(F.count("*").alias("n"))
        histogram = sorted((r["bucket"], r["n"]) for r in counts.collect())
        if remaining >= sum(n for _, n in histogram):
            return df.where(taken | window)
        for boundary, n in histogram:
            if n >= remaining:
                break
            remaining -= n
        taken = taken | (window & (level < F.lit(boundary)))
        window = window & (level == F.lit(boundary))
        if n <= exact_limit or shift == 0:
            break
        shift = max(0, shift - HASH_BITS)
    edge = df.where(window).orderBy(hash_col, F.col(SRC), F.col(DST)).limit(remaining)
    return df.where(taken).unionByName(edge)


def chosen_missing_sums(
    edges: DataFrame,
    degrees: DataFrame,
    k: int,
    seed: int = 42,
    taken: DataFrame | None = None,
    paths_per_cell: int = DEFAULT_PATHS_PER_CELL,
    first_share: float = FIRST_SHARE,
) -> DataFrame:
    """The ``k`` missing links with the smallest seeded hash, or all if there are fewer.

    Each comes with the ``shared_sums`` of its paths, since all paths of a pair have its hash.
    Pairs of ``taken`` are left out.  ``first_share`` sets how many paths the first cut
    lets through for each wanted pair; it changes the cost, never the result.
    """
    paths = degrees.agg(F.sum(F.expr("degree * (degree - 1) div 2"))).first()[0] or 0
    known = edges.select(SRC, DST)
    if taken is not None:
        known = known.unionByName(taken.select(SRC, DST))
    share = min(1.0, first_share * k / paths) if paths else 1.0
    while True:
        pairs = path_rows(edges, degrees, paths_per_cell).select(
            SRC, DST, F.col("source_degree").alias("du"), F.col("destination_degree").alias("dv"), "via_degree"
        )
        if share < 1:
            pairs = pairs.where(negative_hash(seed) < F.lit(int(share * 2**64) - 2**63))
        found = materialize(pairs.groupBy(SRC, DST).agg(*shared_sums()).join(known, [SRC, DST], "left_anti"))
        n = found.count()
        if n >= k or share >= 1:
            return smallest_by_hash(found, k, negative_hash(seed))
        # Pairs are spread evenly over the hash, so their number tells the share needed.
        share = min(1.0, max(2 * share, 1.2 * share * k / n if n else 1.0))


def chosen_missing_links(
    edges: DataFrame,
    degrees: DataFrame,
    k: int,
    seed: int = 42,
    taken: DataFrame | None = None,
    paths_per_cell: int = DEFAULT_PATHS_PER_CELL,
    first_share: float = FIRST_SHARE,
) -> DataFrame:
    """The ``k`` missing links with the smallest seeded hash, or all if there are fewer."""
    return chosen_missing_sums(edges, degrees, k, seed, taken, paths_per_cell, first_share).select(SRC, DST)


def labeled_sums(
    edges: DataFrame, degrees: DataFrame, seed: int = 42, paths_per_cell: int = DEFAULT_PATHS_PER_CELL
) -> DataFrame:
    """All positives plus the balanced negatives with their ``label`` and ``shared_sums``.

    Rows = P + min(P, M); every pair appears once, with one label.  The triangles and
    paths that find a pair also tell its shared neighbors and its degrees.
    """
    ranked = materialize(edges_with_degrees(edges, degrees))
    positives = materialize(triangle_sides(ranked).groupBy(SRC, DST).agg(*shared_sums()))
    negatives = chosen_missing_sums(ranked, degrees, positives.count(), seed, paths_per_cell=paths_per_cell)
    return positives.withColumn("label", F.lit(1)).unionByName(negatives.withColumn("label", F.lit(0)))


def labeled_links(
    edges: DataFrame, degrees: DataFrame, seed: int = 42, paths_per_cell: int = DEFAULT_PATHS_PER_CELL
) -> DataFrame:
    """All positives plus the balanced negatives: the pairs the job scores."""
    return labeled_sums(edges, degrees, seed, paths_per_cell).select(SRC, DST, "label")


def balanced_negatives(edges: DataFrame, degrees: DataFrame, seed: int = 42) -> DataFrame:
    """``min(P, M)`` missing links chosen by seeded hash, with ``label = 0``."""
    chosen = chosen_missing_links(edges, degrees, positive_links(edges, degrees).count(), seed)
    return chosen.select(SRC, DST, F.lit(0).alias("label"))


def with_features(labeled: DataFrame) -> DataFrame:
    """The pairs of ``labeled_sums`` with their seven features."""
    return scored_sums(labeled, ["label"]).select(SRC, DST, *FEATURES, "label")
