"""Approximate graph statistics from mergeable sketches.

These answer sizing questions without the quadratic work of candidate
generation:

* node count: an HLL sketch over edge ends (duplicates cannot inflate it);
* degree quantiles: ``percentile_approx`` over exact degrees;
* candidate-pair count: for each node, the union of its neighbors' HLL
  sketches estimates how many nodes lie within two steps; summing those
  estimates counts each candidate pair twice.  Each neighbor sketch travels
  once per edge, so the cost follows the edge count (times a bounded sketch
  size), not the number of two-hop paths;
* similar pairs: MinHash signatures with banded locality-sensitive hashing
  propose pairs whose neighbor sets likely overlap strongly; each proposal is
  then scored exactly with the given-pairs plan and kept when its Jaccard
  coefficient reaches the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphlinks.functions.expressions import DST, SRC
from graphlinks.operators.graph import edge_endpoints, node_degrees, symmetric_edges
from graphlinks.operators.paths import fan_out_partitions
from graphlinks.operators.scores import JC, score_pairs

HLL_LG_K = 14
# Per-node neighbor sketches travel once per edge, so they use a smaller
# sketch (4 KB at most instead of 16 KB); at sf0.1 the summed estimate is
# within 0.7% of the exact count.
PAIR_HLL_LG_K = 12
DEGREE_QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_node_count(edges: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """``node_count_estimate`` from an HLL sketch of edge ends.

    ``edges`` may be raw (only rows with two distinct endpoints count), since
    repeated ids leave the sketch unchanged.
    """
    s, d = F.col(SRC), F.col(DST)
    valid = edges.where(s.isNotNull() & d.isNotNull() & (s != d))
    sketch = edge_endpoints(valid).agg(F.hll_sketch_agg("node", lg_k).alias("sketch"))
    return sketch.select(F.hll_sketch_estimate("sketch").cast("double").alias("node_count_estimate"))


def approx_degree_quantiles(
    edges: DataFrame, quantiles: tuple[float, ...] = DEGREE_QUANTILES, accuracy: int = 10_000
) -> DataFrame:
    """``quantile, degree`` for each requested quantile (rank error 1/accuracy)."""
    qs = [float(q) for q in quantiles]
    values = node_degrees(edges).agg(
        F.percentile_approx("degree", qs, accuracy).alias("degrees")
    )
    return values.select(
        F.inline(
            F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"), F.col("degrees").alias("degree"))
        )
    ).select(F.col("quantile").cast("double"), F.col("degree").cast("long"))


def approx_candidate_pair_count(edges: DataFrame, lg_k: int = PAIR_HLL_LG_K) -> DataFrame:
    """``candidate_pairs_estimate``: unordered pairs sharing a neighbor."""
    sym = symmetric_edges(edges)
    neighbor_sketch = sym.groupBy(F.col(SRC).alias("via_node")).agg(
        F.hll_sketch_agg(DST, lg_k).alias("sketch")
    )
    reach = (
        sym.select(F.col(SRC).alias("via_node"), F.col(DST).alias("node"))
        .join(neighbor_sketch, "via_node")
        .groupBy("node")
        .agg(F.hll_union_agg("sketch").alias("reach"))
    )
    # The union holds the node itself (it neighbors each of its neighbors).
    partners = F.greatest(F.hll_sketch_estimate("reach") - F.lit(1), F.lit(0))
    return reach.agg((F.sum(partners) / F.lit(2.0)).cast("double").alias("candidate_pairs_estimate"))


def minhash_signatures(edges: DataFrame, num_hashes: int, seed: int = 7) -> DataFrame:
    """``node, h0 .. h{n-1}``: the MinHash signature of every neighbor set.

    Edge ends are shuffled before they are hashed: a partial signature of every node
    in every task would take a hundred times their room.
    """
    sym = symmetric_edges(edges).repartition(fan_out_partitions(edges), SRC)
    return sym.groupBy(F.col(SRC).alias("node")).agg(
        *[F.min(F.xxhash64(F.lit(seed), F.lit(i), F.col(DST))).alias(f"h{i}") for i in range(num_hashes)]
    )


def lsh_candidate_pairs(signatures: DataFrame, bands: int, rows: int) -> DataFrame:
    """Distinct pairs (u < v) whose signatures agree on all rows of some band."""
    band_keys = F.array(
        *[
            F.struct(
                F.lit(b).alias("band"),
                F.xxhash64(*[F.col(f"h{b * rows + r}") for r in range(rows)]).alias("key"),
            )
            for b in range(bands)
        ]
    )
    keyed = signatures.select("node", F.inline(band_keys))
    left = keyed.select(F.col("node").alias(SRC), "band", "key")
    right = keyed.select(F.col("node").alias(DST), "band", "key")
    return left.join(right, ["band", "key"]).where(F.col(SRC) < F.col(DST)).select(SRC, DST).distinct()


def approx_jaccard_similar_pairs(
    edges: DataFrame,
    threshold: float = 0.5,
    bands: int = 32,
    rows: int = 4,
    degrees: DataFrame | None = None,
) -> DataFrame:
    """Pairs whose neighbor sets have Jaccard coefficient >= ``threshold``.

    With 32 bands of 4 rows a pair at Jaccard 0.6 becomes a candidate with
    probability 1 - (1 - 0.6^4)^32 > 0.98.  Candidates are verified exactly,
    so every listed pair meets the threshold and ``jaccard_estimate`` is the
    exact coefficient.
    """
    degrees = node_degrees(edges) if degrees is None else degrees
    candidates = lsh_candidate_pairs(minhash_signatures(edges, bands * rows), bands, rows)
    scored = score_pairs(candidates, edges, degrees)
    return scored.where(F.col(JC) >= F.lit(threshold)).select(
        SRC, DST, F.col(JC).alias("jaccard_estimate")
    )
