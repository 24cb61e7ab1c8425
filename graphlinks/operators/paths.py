"""Two-hop path generation with hub-aware salting.

A path ``u - w - v`` comes from joining the neighbor relation with itself on
the middle node ``w``.  A middle node of degree ``d`` yields ``d(d-1)/2``
paths, so one hub can produce billions of rows in the single task that owns
its join key.  Sizing by input bytes (as adaptive skew handling does) cannot
see this: the hub's input is small, its output is quadratic.

Here every middle node's neighbors are dealt over ``s`` buckets by hash, with ``s``
chosen from the node's degree so that no join cell produces more than about
``paths_per_cell`` paths.  There is a cell for every two buckets and one for
every single bucket; a neighbor goes to the ``s`` cells of its bucket.  Two neighbors
thus meet in the cell of their two buckets, and each path is produced once.
Replication costs ``s d`` rows per hub, a small fraction of its ``d^2 / 2`` paths;
ordinary nodes get ``s = 1`` and are joined exactly as an unsalted equi-join would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphlinks.functions.expressions import DST, SRC, adamic_weight_units, resource_weight_units
from graphlinks.operators.graph import node_degrees, symmetric_edges

DEFAULT_PATHS_PER_CELL = 1 << 21
#: Paths whose pairs one task adds up in memory.
PATHS_PER_PART = 1 << 22


def fan_out_partitions(df: DataFrame) -> int:
    """Partitions for an operator whose output is much larger than its input.

    Adaptive execution sizes shuffle partitions by their input bytes, which
    would put a small edge table -- and the billions of paths it expands to --
    into a handful of tasks.  Explicit repartitioning to the session's
    configured shuffle width is kept as is by adaptive execution.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def degree_lookup(degrees: DataFrame, key: str, degree: str) -> DataFrame:
    return degrees.select(F.col("node").alias(key), F.col("degree").alias(degree))


def edges_with_degrees(edges: DataFrame, degrees: DataFrame | None = None) -> DataFrame:
    """The edges with the degrees ``du, dv`` of both ends; as they are if they have them.

    Degrees are attached with equi-joins on the node id.  The degree table has
    one row per node; adaptive execution broadcasts it when its measured size
    is under the broadcast threshold and otherwise keeps a shuffle join (with
    skew splitting for hubs), so nothing is broadcast without a size check.
    """
    if "du" in edges.columns:
        return edges
    degrees = node_degrees(edges) if degrees is None else degrees
    return edges.select(SRC, DST).join(degree_lookup(degrees, SRC, "du"), SRC).join(degree_lookup(degrees, DST, "dv"), DST)


def neighbor_rows(edges: DataFrame, degrees: DataFrame | None = None) -> DataFrame:
    """``via_node, end_node, via_degree, end_degree``: the neighbor relation."""
    ends = [
        F.struct(F.col(via).alias("via_node"), F.col(end).alias("end_node"), F.col(d).alias("via_degree"), F.col(e).alias("end_degree"))
        for via, end, d, e in ((SRC, DST, "du", "dv"), (DST, SRC, "dv", "du"))
    ]
    return edges_with_degrees(edges, degrees).select(F.inline(F.array(*ends)))


def grid_side(degree: str, paths_per_cell: int) -> F.Column:
    """Cells per grid side: ceil(sqrt(paths / paths_per_cell)), in [1, degree]."""
    d = F.col(degree).cast("double")
    s = F.ceil(F.sqrt(d * (d - F.lit(1.0)) / F.lit(2.0 * paths_per_cell)))
    return F.greatest(F.lit(1), F.least(s, F.col(degree))).cast("int")


def pair_neighbors(rows: DataFrame, paths_per_cell: int = DEFAULT_PATHS_PER_CELL) -> DataFrame:
    """Pair up the neighbors of every middle node on a hub-aware grid.

    ``rows`` holds ``via_node, end_node, via_degree, end_degree`` where ``via_degree`` is at
    least the number of rows of that ``via_node`` (it sizes the grid).  Returns ``via_node,
    via_degree`` once per ``source_node < destination_node``, with ``source_degree`` and
    ``destination_degree``.
    """
    # A middle node with one neighbor forms no path; its rows need not move.
    sides = grid_side("via_degree", paths_per_cell)
    bucket = F.pmod(F.xxhash64("end_node"), sides).cast("int")
    keys = ["via_node", "via_degree", "cell_a", "cell_b"]
    # Both sides of the join read the same rows, hash-partitioned on the join keys, so
    # they are shuffled once.
    sent = (
        rows.where(F.col("via_degree") > 1)
        .select("via_node", "via_degree", "end_node", "end_degree", bucket.alias("own"), F.explode(F.sequence(F.lit(0), sides - 1)).alias("other"))
        .select("via_node", "via_degree", F.least("own", "other").alias("cell_a"), F.greatest("own", "other").alias("cell_b"), "end_node", "end_degree")
        .repartition(fan_out_partitions(rows), *keys)
    )
    left = sent.select(*keys, F.col("end_node").alias(SRC), F.col("end_degree").alias("source_degree"), bucket.alias("left_bucket"))
    right = sent.select(*keys, F.col("end_node").alias(DST), F.col("end_degree").alias("destination_degree"), bucket.alias("right_bucket"))
    # Two neighbors of one bucket share all cells of that bucket; they count in its own.
    once = (F.col("cell_a") == F.col("cell_b")) | (F.col("left_bucket") != F.col("right_bucket"))
    return (
        left.join(right, keys)
        .where((F.col(SRC) < F.col(DST)) & once)
        .select("via_node", "via_degree", SRC, DST, "source_degree", "destination_degree")
    )


def path_rows(edges: DataFrame, degrees: DataFrame | None = None, paths_per_cell: int = DEFAULT_PATHS_PER_CELL) -> DataFrame:
    """One row per path ``u - w - v`` with ``u < v``: ``source_node`` (u), ``via_node`` (w),
    ``destination_node`` (v) and their ``source_degree, via_degree, destination_degree``."""
    return pair_neighbors(neighbor_rows(edges, degrees), paths_per_cell)


def two_hop_paths(
    edges: DataFrame, paths_per_cell: int = DEFAULT_PATHS_PER_CELL, degrees: DataFrame | None = None
) -> DataFrame:
    """``source_node, via_node, destination_node`` for every path with u < v."""
    return path_rows(edges, degrees, paths_per_cell).select(SRC, "via_node", DST)


def two_hop_pairs(
    edges: DataFrame, canonical: bool = True, paths_per_cell: int = DEFAULT_PATHS_PER_CELL, degrees: DataFrame | None = None
) -> DataFrame:
    """``source_node, destination_node`` once per two-hop path.

    With ``canonical`` each path gives one row with the smaller id first;
    otherwise it gives both orientations.  Pairs repeat once per shared
    neighbor, and a pair may itself be an edge.
    """
    pairs = two_hop_paths(edges, paths_per_cell, degrees).select(SRC, DST)
    if canonical:
        return pairs
    return pairs.unionByName(pairs.select(F.col(DST).alias(SRC), F.col(SRC).alias(DST)))


def path_parts(degrees: DataFrame, paths_per_part: int = PATHS_PER_PART) -> int:
    """Parts over which all two-hop paths are dealt, so that the pairs of one fit into a task's memory."""
    paths = degrees.agg(F.sum(F.expr("degree * (degree - 1) div 2"))).first()[0] or 0
    return max(fan_out_partitions(degrees), -(-paths // paths_per_part))


def part_of(node: str, parts: int) -> F.Column:
    return F.pmod(F.xxhash64(node), F.lit(parts)).cast("int")


def gathered_paths(edges: DataFrame, degrees: DataFrame, paths_per_cell: int = DEFAULT_PATHS_PER_CELL) -> DataFrame:
    """``part, via_degree, aa, ra, end_node, end_degree, other_node, other_degree``: one row per
    two-hop path, with all paths of a pair in the same partition and ``part``.

    A pair belongs to its endpoint of lower ``(degree, id)`` rank, the ``end_node``; so a
    hub is charged only with pairs of even busier nodes.  Paths are formed after the
    shuffle: a middle node sends its neighbor list once to every part that holds some of
    its neighbors, however many these are.  ``aa`` and ``ra`` are the middle node's terms,
    computed once per list.  Edges between nodes of degree 2 or more are rows with a null
    ``via_degree``.
    """
    n = path_parts(degrees)
    around = symmetric_edges(edges).select(F.col(SRC).alias("via_node"), F.col(DST).alias("end_node"))
    # A node's own row meets its neighbor list too, which gives its edges.
    own = degrees.select(F.col("node").alias("via_node"), F.col("node").alias("end_node"), F.col("degree").alias("end_degree"))
    rows = (
        around.join(degree_lookup(degrees, "end_node", "end_degree"), "end_node")
        .select("via_node", "end_node", "end_degree")
        .unionByName(own)
        .repartition(n, "via_node")
        .join(degree_lookup(degrees, "via_node", "via_degree"), "via_node")
        .where("via_degree > 1")
    )
    neighbor = F.struct(F.col("end_degree").cast("int").alias("degree"), F.col("end_node").alias("node"))
    itself = F.col("end_node") == F.col("via_node")
    ends = rows.groupBy("via_node", F.when(~itself, F.col("via_degree")).alias("via_degree"), part_of("end_node", n).alias("part")).agg(
        F.collect_list(neighbor).alias("ends"), F.min(neighbor).alias("lowest")
    )
    # Long neighbor lists are cut, so that no row grows with its hub.  The own row is left out
    # inside the aggregate: a filter before it would shuffle the neighbor rows a second time.
    cell = F.pmod(F.xxhash64("end_node"), grid_side("via_degree", paths_per_cell)).alias("cell")
    others = rows.groupBy("via_node", cell).agg(F.sort_array(F.collect_list(F.when(~itself, neighbor))).alias("others")).drop("cell")
    above = F.filter("others", lambda other: other > F.col("lowest"))
    listed = F.concat("ends", "others")
    sent = (
        ends.join(others, "via_node")
        .select("part", "via_degree", "ends", above.alias("others"))
        .where(F.size("others") > 0)
        .select("part", "via_degree", F.size("ends").alias("n_ends"), listed["node"].alias("nodes"), listed["degree"].alias("node_degrees"))
    )
    n_ends = F.col("n_ends")
    there = sent.repartitionById(n, "part").select(
        "part",
        "via_degree",
        adamic_weight_units("via_degree").alias("aa"),
        resource_weight_units("via_degree").alias("ra"),
        *[F.slice(c, F.lit(1), n_ends).alias(f"ends_{c}") for c in ("nodes", "node_degrees")],
        *[F.slice(c, n_ends + 1, F.size(c) - n_ends).alias(f"others_{c}") for c in ("nodes", "node_degrees")],
    )
    of_end = there.select("*", F.posexplode("ends_nodes").alias("i", "end_node")).withColumn("end_degree", F.col("ends_node_degrees")[F.col("i")])
    return (
        of_end.select("*", F.posexplode("others_nodes").alias("j", "other_node"))
        .withColumn("other_degree", F.col("others_node_degrees")[F.col("j")])
        .where("other_degree > end_degree or (other_degree = end_degree and other_node > end_node)")
        .select("part", "via_degree", "aa", "ra", "end_node", "end_degree", "other_node", "other_degree")
    )
