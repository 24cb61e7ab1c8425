"""Plain SQL statements of the graph and scoring queries.

Each constant states, in straightforward SQL over a ``coauthor_edges`` view,
what the query of the same name returns.  They are written for an embedded
SQL engine (DuckDB dialect) and serve as independent checks of the Spark
plans: the SQL enumerates every two-hop path and joins naively, which is
exactly what the Spark plans avoid doing at scale.
"""

from __future__ import annotations


def with_ctes(*parts: str) -> str:
    return "WITH " + ",\n".join(parts) + "\n"


GRAPH = """g AS (
  SELECT DISTINCT least(source_node, destination_node) AS u,
         greatest(source_node, destination_node) AS v
  FROM coauthor_edges
  WHERE source_node IS NOT NULL AND destination_node IS NOT NULL
    AND source_node <> destination_node
)"""

SYMMETRIC = """s AS (
  SELECT u AS a, v AS b FROM g UNION ALL SELECT v AS a, u AS b FROM g
)"""

DEGREES = """deg AS (
  SELECT a AS node, count(*) AS degree FROM s GROUP BY a
)"""

PATHS = """paths AS (
  SELECT s1.b AS u, s1.a AS w, s2.b AS v
  FROM s s1 JOIN s s2 ON s1.a = s2.a AND s1.b < s2.b
)"""

SCORED = """cand AS (
  SELECT p.u, p.v, count(*) AS cn,
         sum(CAST(round(1e12 / log10(dw.degree)) AS BIGINT)) AS aa_units,
         sum((2000000000000 + dw.degree) // (2 * dw.degree)) AS ra_units
  FROM paths p JOIN deg dw ON dw.node = p.w
  GROUP BY p.u, p.v
),
scored AS (
  SELECT c.u AS source_node, c.v AS destination_node,
         CAST(c.cn AS BIGINT) AS common_neighbors_count,
         CAST(c.cn AS DOUBLE) / CAST(du.degree + dv.degree - c.cn AS DOUBLE) AS jaccard_coefficient,
         CAST(du.degree * dv.degree AS BIGINT) AS pref_attach_score,
         CAST(c.aa_units AS DOUBLE) / 1e12 AS adamic_score,
         CAST(c.ra_units AS DOUBLE) / 1e12 AS resource_allocation_index,
         CAST(c.cn AS DOUBLE) / sqrt(CAST(du.degree * dv.degree AS DOUBLE)) AS neighborhood_distance_score,
         CAST(du.degree AS BIGINT) AS source_node_degree,
         CAST(CASE WHEN g.u IS NULL THEN 0 ELSE 1 END AS INTEGER) AS label
  FROM cand c
  JOIN deg du ON du.node = c.u
  JOIN deg dv ON dv.node = c.v
  LEFT JOIN g ON g.u = c.u AND g.v = c.v
)"""

GRAPH_CTES = with_ctes(GRAPH, SYMMETRIC, DEGREES)
SCORED_CTES = with_ctes(GRAPH, SYMMETRIC, DEGREES, PATHS, SCORED)

SIMPLE_GRAPH_SQL = GRAPH_CTES + "SELECT u AS source_node, v AS destination_node FROM g"

SYMMETRIC_EDGES_SQL = GRAPH_CTES + "SELECT a AS source_node, b AS destination_node FROM s"

ADJACENCY_LISTS_SQL = GRAPH_CTES + "SELECT a AS node, list(b ORDER BY b) AS neighbors FROM s GROUP BY a"

NODE_DEGREES_SQL = GRAPH_CTES + "SELECT node, CAST(degree AS BIGINT) AS degree FROM deg"

DEGREE_HISTOGRAM_SQL = GRAPH_CTES + (
    "SELECT CAST(degree AS BIGINT) AS degree, CAST(count(*) AS BIGINT) AS nodes FROM deg GROUP BY degree"
)

TOP_DEGREE_NODES_SQL = GRAPH_CTES + (
    "SELECT node, CAST(degree AS BIGINT) AS degree FROM deg ORDER BY degree DESC, node LIMIT 100"
)

EDGE_COUNT_SQL = GRAPH_CTES + "SELECT CAST(2 * count(*) AS BIGINT) AS edge_rows FROM g"

NODE_COUNT_SQL = GRAPH_CTES + "SELECT CAST(count(*) AS BIGINT) AS node_count FROM deg"

EDGE_VALIDATION_REPORT_SQL = """
WITH r AS (
  SELECT source_node AS a, destination_node AS b,
         CASE WHEN source_node IS NULL OR destination_node IS NULL THEN 'null'
              WHEN source_node = destination_node THEN 'self' ELSE 'ok' END AS kind
  FROM coauthor_edges
),
ok AS (SELECT a, b FROM r WHERE kind = 'ok')
SELECT
  CAST((SELECT count(*) FROM r) AS BIGINT) AS total_rows,
  CAST((SELECT count(*) FROM r WHERE kind = 'null') AS BIGINT) AS null_rows,
  CAST((SELECT count(*) FROM r WHERE kind = 'self') AS BIGINT) AS self_loop_rows,
  CAST((SELECT count(*) FROM ok)
       - (SELECT count(*) FROM (SELECT DISTINCT least(a, b), greatest(a, b) FROM ok)) AS BIGINT) AS repeat_rows,
  CAST((SELECT count(*) FROM ok)
       - (SELECT count(*) FROM (SELECT DISTINCT a, b FROM ok)) AS BIGINT) AS exact_repeat_rows,
  CAST((SELECT count(*) FROM (SELECT DISTINCT least(a, b), greatest(a, b) FROM ok)) AS BIGINT) AS edges
"""

TWO_HOP_PATHS_SQL = with_ctes(GRAPH, SYMMETRIC, PATHS) + (
    "SELECT u AS source_node, w AS via_node, v AS destination_node FROM paths"
)

TRIANGLE_COUNT_SQL = with_ctes(GRAPH) + """
SELECT CAST(count(*) AS BIGINT) AS triangles
FROM g e1 JOIN g e2 ON e1.v = e2.u JOIN g e3 ON e3.u = e1.u AND e3.v = e2.v
"""

CLUSTERING_COEFFICIENTS_SQL = with_ctes(GRAPH, SYMMETRIC, DEGREES) + """,
closed AS (
  SELECT s1.a AS node, count(*) AS triangles
  FROM s s1 JOIN s s2 ON s2.a = s1.a AND s1.b < s2.b JOIN g ON g.u = s1.b AND g.v = s2.b
  GROUP BY s1.a
)
SELECT node, degree, coalesce(triangles, 0) AS triangles,
       CASE WHEN degree > 1 THEN coalesce(triangles, 0) / (degree * (degree - 1) / 2) ELSE 0.0 END AS clustering_coefficient
FROM deg LEFT JOIN closed USING (node)
"""

CANDIDATE_PAIRS_BY_HUB_SQL = with_ctes(GRAPH, SYMMETRIC, DEGREES) + """
SELECT node, degree, degree * (degree - 1) // 2 AS candidate_pairs,
       degree * (degree - 1) / sum(degree * (degree - 1)) OVER () AS path_share
FROM deg WHERE degree > 1
"""

CANDIDATE_SUMMARY_SQL = SCORED_CTES + """
SELECT
  CAST((SELECT count(*) FROM deg) AS BIGINT) AS nodes,
  CAST((SELECT count(*) FROM g) AS BIGINT) AS edges,
  CAST((SELECT coalesce(max(degree), 0) FROM deg) AS BIGINT) AS max_degree,
  CAST((SELECT coalesce(sum(degree * (degree - 1) / 2), 0) FROM deg) AS BIGINT) AS two_hop_paths,
  CAST((SELECT count(*) FROM scored WHERE label = 1) AS BIGINT) AS positives,
  CAST((SELECT count(*) FROM scored WHERE label = 0) AS BIGINT) AS missing_links
"""

MISSING_LINKS_SQL = SCORED_CTES + "SELECT source_node, destination_node FROM scored WHERE label = 0"

POSITIVE_LINKS_SQL = SCORED_CTES + (
    "SELECT source_node, destination_node, CAST(1 AS INTEGER) AS label FROM scored WHERE label = 1"
)

SCORE_ALL_CANDIDATES_SQL = SCORED_CTES + "SELECT * FROM scored"


def measure_sql(measure: str) -> str:
    return SCORED_CTES + f"SELECT source_node, destination_node, {measure} FROM scored"


COMMON_NEIGHBORS_COUNT_SQL = measure_sql("common_neighbors_count")
JACCARD_COEFFICIENT_SQL = measure_sql("jaccard_coefficient")
PREF_ATTACH_SCORE_SQL = measure_sql("pref_attach_score")
ADAMIC_SCORE_SQL = measure_sql("adamic_score")
RESOURCE_ALLOCATION_INDEX_SQL = measure_sql("resource_allocation_index")
NEIGHBORHOOD_DISTANCE_SCORE_SQL = measure_sql("neighborhood_distance_score")
SOURCE_NODE_DEGREE_SQL = measure_sql("source_node_degree")

FEATURES_BY_LABEL_SUMMARY_SQL = SCORED_CTES + """
SELECT label, CAST(count(*) AS BIGINT) AS pairs,
       avg(CAST(common_neighbors_count AS DOUBLE)) AS avg_common_neighbors_count,
       avg(jaccard_coefficient) AS avg_jaccard_coefficient,
       avg(CAST(pref_attach_score AS DOUBLE)) AS avg_pref_attach_score,
       avg(adamic_score) AS avg_adamic_score,
       avg(resource_allocation_index) AS avg_resource_allocation_index,
       avg(neighborhood_distance_score) AS avg_neighborhood_distance_score,
       avg(CAST(source_node_degree AS DOUBLE)) AS avg_source_node_degree
FROM scored GROUP BY label
"""


def top_missing_sql(measure: str) -> str:
    return SCORED_CTES + (
        f"SELECT source_node, destination_node, {measure} FROM scored WHERE label = 0 "
        f"ORDER BY {measure} DESC, source_node, destination_node LIMIT 100"
    )


TOP_MISSING_LINKS_AA_SQL = top_missing_sql("adamic_score")
TOP_MISSING_LINKS_RA_SQL = top_missing_sql("resource_allocation_index")
TOP_MISSING_LINKS_CN_SQL = top_missing_sql("common_neighbors_count")
TOP_MISSING_LINKS_JC_SQL = top_missing_sql("jaccard_coefficient")
TOP_MISSING_LINKS_PA_SQL = top_missing_sql("pref_attach_score")
TOP_MISSING_LINKS_ND_SQL = top_missing_sql("neighborhood_distance_score")

BOTH_ENDS = """both_ends AS (
  SELECT source_node AS node, destination_node AS candidate, adamic_score FROM scored WHERE label = 0
  UNION ALL
  SELECT destination_node AS node, source_node AS candidate, adamic_score FROM scored WHERE label = 0
)"""

PER_AUTHOR_RECOMMENDATIONS_SQL = with_ctes(GRAPH, SYMMETRIC, DEGREES, PATHS, SCORED, BOTH_ENDS) + """
SELECT node, candidate, adamic_score FROM (
  SELECT *, row_number() OVER (PARTITION BY node ORDER BY adamic_score DESC, candidate) AS rn
  FROM both_ends
) WHERE rn <= 10
"""

REQUESTED_AUTHOR_RECOMMENDATIONS_SQL = with_ctes(GRAPH, SYMMETRIC, DEGREES, PATHS, SCORED, BOTH_ENDS) + """
SELECT node, candidate, adamic_score FROM (
  SELECT *, row_number() OVER (PARTITION BY node ORDER BY adamic_score DESC, candidate) AS rn
  FROM both_ends
  WHERE node IN (SELECT source_node FROM pair_requests WHERE source_node IS NOT NULL)
) WHERE rn <= 10
"""
