"""Plain SQL statements of the feed, request and landed-file queries.

DuckDB dialect, over views named after the tables (``coauthor_edges``,
``collab_events``, ``pair_requests``, ``edge_lines``).  Each states what the
query of the same name returns and serves as an independent check.
"""

from __future__ import annotations

from graphlinks.plans.graph_sql import DEGREES, GRAPH, SYMMETRIC, with_ctes

REQUEST_VALIDATION_SQL = with_ctes(GRAPH, SYMMETRIC, DEGREES) + """
SELECT r.request_id,
       CASE WHEN r.source_node IS NULL OR r.destination_node IS NULL THEN 'null_endpoint'
            WHEN r.source_node = r.destination_node THEN 'self_pair'
            WHEN ds.node IS NULL OR dd.node IS NULL THEN 'unknown_node'
            ELSE 'ok' END AS status
FROM pair_requests r
LEFT JOIN deg ds ON ds.node = r.source_node
LEFT JOIN deg dd ON dd.node = r.destination_node
"""

SCORABLE = """ok AS (
  SELECT r.request_id, r.source_node, r.destination_node
  FROM pair_requests r
  JOIN deg ds ON ds.node = r.source_node
  JOIN deg dd ON dd.node = r.destination_node
  WHERE r.source_node <> r.destination_node
)"""

ADJACENCY = """adj AS (
  SELECT a AS node, list(b ORDER BY b) AS neighbors FROM s GROUP BY a
)"""

PAIR_NEIGHBORHOODS_SQL = with_ctes(GRAPH, SYMMETRIC, DEGREES, SCORABLE, ADJACENCY) + """
SELECT ok.request_id, ok.source_node, ok.destination_node,
       a1.neighbors AS src_neighbors, a2.neighbors AS dest_neighbors
FROM ok JOIN adj a1 ON a1.node = ok.source_node JOIN adj a2 ON a2.node = ok.destination_node
"""

COMMON_NEIGHBOR_ROWS_SQL = with_ctes(GRAPH, SYMMETRIC, DEGREES, SCORABLE) + """
SELECT ok.request_id, s1.b AS via_node, CAST(dw.degree AS BIGINT) AS via_degree
FROM ok
JOIN s s1 ON s1.a = ok.source_node
JOIN s s2 ON s2.a = ok.destination_node AND s2.b = s1.b
JOIN deg dw ON dw.node = s1.b
"""

REQUESTED_PAIRS = """pairs AS (
  SELECT least(source_node, destination_node) AS u, greatest(source_node, destination_node) AS v,
         count(*) AS requests
  FROM ok GROUP BY 1, 2
)"""

SHARED_TERMS = """shared AS (
  SELECT p.u, p.v, count(*) AS cn, sum(CAST(round(1e12 / log10(dw.degree)) AS BIGINT)) AS aa_units,
         sum((2000000000000 + dw.degree) // (2 * dw.degree)) AS ra_units
  FROM pairs p
  JOIN s s1 ON s1.a = p.u
  JOIN s s2 ON s2.a = p.v AND s2.b = s1.b
  JOIN deg dw ON dw.node = s1.b
  GROUP BY p.u, p.v
)"""

SCORE_GIVEN_PAIRS_SQL = with_ctes(GRAPH, SYMMETRIC, DEGREES, SCORABLE, REQUESTED_PAIRS, SHARED_TERMS) + """
SELECT p.u AS source_node, p.v AS destination_node, CAST(p.requests AS BIGINT) AS requests,
       CAST(coalesce(sh.cn, 0) AS BIGINT) AS common_neighbors_count,
       CAST(coalesce(sh.cn, 0) AS DOUBLE) / CAST(du.degree + dv.degree - coalesce(sh.cn, 0) AS DOUBLE) AS jaccard_coefficient,
       CAST(du.degree * dv.degree AS BIGINT) AS pref_attach_score,
       CAST(coalesce(sh.aa_units, 0) AS DOUBLE) / 1e12 AS adamic_score,
       CAST(coalesce(sh.ra_units, 0) AS DOUBLE) / 1e12 AS resource_allocation_index,
       CAST(coalesce(sh.cn, 0) AS DOUBLE) / sqrt(CAST(du.degree * dv.degree AS DOUBLE)) AS neighborhood_distance_score,
       CAST(du.degree AS BIGINT) AS source_node_degree
FROM pairs p
JOIN deg du ON du.node = p.u
JOIN deg dv ON dv.node = p.v
LEFT JOIN shared sh ON sh.u = p.u AND sh.v = p.v
"""

DISTANT_PAIRS = """distant AS (
  SELECT * FROM pairs p
  WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.a = p.u AND s.b = p.v)
    AND NOT EXISTS (SELECT 1 FROM s s1 JOIN s s2 ON s2.a = s1.b WHERE s1.a = p.u AND s2.b = p.v)
)"""

DISTANT_PAIR_SCORES_SQL = with_ctes(GRAPH, SYMMETRIC, DEGREES, SCORABLE, REQUESTED_PAIRS, DISTANT_PAIRS) + """
SELECT p.u AS source_node, p.v AS destination_node, CAST(p.requests AS BIGINT) AS requests,
       count(dx.degree) AS three_step_paths,
       coalesce(sum(1 / sqrt(CAST(dw.degree * dx.degree AS DOUBLE))), 0) AS path_score
FROM distant p
LEFT JOIN (s s1 JOIN s s2 ON s2.a = s1.b JOIN s s3 ON s3.a = s2.b JOIN deg dw ON dw.node = s1.b JOIN deg dx ON dx.node = s2.b)
  ON s1.a = p.u AND s3.b = p.v
GROUP BY p.u, p.v, p.requests
"""

FIRST_ARRIVALS = """firsts AS (
  SELECT event_id, source_node, destination_node, paper_key, op, event_time, ingest_time FROM (
    SELECT *, row_number() OVER (
      PARTITION BY event_id
      ORDER BY ingest_time NULLS FIRST, source_node NULLS FIRST, destination_node NULLS FIRST,
               paper_key NULLS FIRST, op NULLS FIRST, event_time NULLS FIRST) AS rn
    FROM collab_events
  ) WHERE rn = 1
)"""

EVENT_DEDUP_SQL = with_ctes(FIRST_ARRIVALS) + "SELECT * FROM firsts"

VALID_CHANGES = """changes AS (
  SELECT event_id, least(source_node, destination_node) AS u, greatest(source_node, destination_node) AS v,
         lower(regexp_replace(op, '^\\s+|\\s+$', '', 'g')) AS op, event_time
  FROM collab_events
  WHERE source_node IS NOT NULL AND destination_node IS NOT NULL AND source_node <> destination_node
    AND lower(regexp_replace(op, '^\\s+|\\s+$', '', 'g')) IN ('add', 'remove')
),
latest AS (
  SELECT u, v, op FROM (
    SELECT *, row_number() OVER (PARTITION BY u, v ORDER BY event_time DESC, event_id DESC, op) AS rn
    FROM changes
  ) WHERE rn = 1
)"""

MERGED_EDGES = """merged AS (
  SELECT g.u, g.v FROM g LEFT JOIN latest l ON l.u = g.u AND l.v = g.v WHERE l.u IS NULL
  UNION
  SELECT u, v FROM latest WHERE op = 'add'
)"""

EDGE_UPSERT_FROM_EVENTS_SQL = with_ctes(GRAPH, VALID_CHANGES, MERGED_EDGES) + (
    "SELECT u AS source_node, v AS destination_node FROM merged"
)

EDGE_HISTORY_SQL = with_ctes(GRAPH, VALID_CHANGES) + """,
states AS (
  SELECT u, v, event_time, op = 'add' AS linked FROM changes
  QUALIFY row_number() OVER (PARTITION BY u, v, event_time ORDER BY event_id DESC, op) = 1
  UNION ALL SELECT u, v, NULL, true FROM g
),
turns AS (
  SELECT * FROM states
  QUALIFY linked <> lag(linked, 1, false) OVER (PARTITION BY u, v ORDER BY event_time NULLS FIRST)
),
periods AS (
  SELECT *, lead(event_time) OVER (PARTITION BY u, v ORDER BY event_time NULLS FIRST) AS valid_to FROM turns
)
SELECT u AS source_node, v AS destination_node,
       row_number() OVER (PARTITION BY u, v ORDER BY event_time NULLS FIRST) AS period, event_time AS valid_from, valid_to
FROM periods WHERE linked
"""

LATE_EVENT_QUARANTINE_SQL = """
SELECT event_id, source_node, destination_node, op, event_time, ingest_time,
       CAST((epoch_us(ingest_time) - epoch_us(event_time)) // 1000000 AS BIGINT) AS delay_seconds
FROM collab_events
WHERE epoch_us(ingest_time) - epoch_us(event_time) > 86400000000
"""

READ_EDGE_LIST_SQL = """
WITH f AS (
  SELECT string_split(line, chr(9)) AS parts FROM edge_lines WHERE line_no <> 1 AND line <> ''
),
t AS (
  SELECT regexp_replace(parts[1], '^[ \\t\\r]+|[ \\t\\r]+$', '', 'g') AS x,
         CASE WHEN len(parts) >= 2 THEN regexp_replace(parts[2], '^[ \\t\\r]+|[ \\t\\r]+$', '', 'g') END AS y
  FROM f
)
SELECT CASE WHEN regexp_full_match(x, '-?[0-9]+') THEN TRY_CAST(x AS BIGINT) END AS source_node,
       CASE WHEN regexp_full_match(y, '-?[0-9]+') THEN TRY_CAST(y AS BIGINT) END AS destination_node
FROM t
"""

CLASSIFIED_LINES = """parsed AS (
  SELECT file_name, line_no, line,
         CASE WHEN regexp_full_match(line, '\\s*') THEN 'blank'
              WHEN starts_with(regexp_replace(line, '^\\s+', ''), '#') THEN 'comment' END AS skip,
         string_split(regexp_replace(line, '[ \\t\\r]+$', ''), chr(9)) AS parts
  FROM edge_lines
),
ruled AS (
  SELECT file_name, line_no, line,
         CASE WHEN len(parts) = 2 AND regexp_full_match(parts[1], '[0-9]+') THEN TRY_CAST(parts[1] AS BIGINT) END AS a,
         CASE WHEN len(parts) = 2 AND regexp_full_match(parts[2], '[0-9]+') THEN TRY_CAST(parts[2] AS BIGINT) END AS b,
         CASE WHEN skip IS NOT NULL THEN skip
              WHEN len(parts) <> 2 THEN 'field_count'
              WHEN NOT regexp_full_match(parts[1], '[0-9]+') OR NOT regexp_full_match(parts[2], '[0-9]+')
                   OR TRY_CAST(parts[1] AS BIGINT) IS NULL OR TRY_CAST(parts[2] AS BIGINT) IS NULL THEN 'not_integer'
              WHEN TRY_CAST(parts[1] AS BIGINT) = TRY_CAST(parts[2] AS BIGINT) THEN 'self_loop'
              ELSE 'valid' END AS rule
  FROM parsed
),
firsts AS (
  SELECT file_name, min(line_no) AS first_line FROM ruled WHERE rule NOT IN ('blank', 'comment') GROUP BY file_name
),
classified AS (
  SELECT r.file_name, r.line_no, r.line, r.a, r.b,
         CASE WHEN r.line_no = f.first_line AND r.rule <> 'valid' THEN 'header' ELSE r.rule END AS kind
  FROM ruled r LEFT JOIN firsts f ON f.file_name = r.file_name
)"""

EDGE_LINE_QUARANTINE_SQL = with_ctes(CLASSIFIED_LINES) + """
SELECT file_name, line_no, line, kind AS reason FROM classified
WHERE kind IN ('field_count', 'not_integer', 'self_loop')
"""

EDGE_FILE_INGEST_SQL = with_ctes(CLASSIFIED_LINES) + """
SELECT DISTINCT least(a, b) AS source_node, greatest(a, b) AS destination_node
FROM classified WHERE kind = 'valid'
"""

KEPT_ADDS = """kept AS (
  SELECT DISTINCT event_id, least(source_node, destination_node) AS u,
         greatest(source_node, destination_node) AS v, event_time
  FROM collab_events
  WHERE source_node IS NOT NULL AND destination_node IS NOT NULL AND source_node <> destination_node
    AND lower(regexp_replace(op, '^\\s+|\\s+$', '', 'g')) = 'add'
)"""

STREAMING_EDGE_INGEST_SQL = with_ctes(KEPT_ADDS) + """
SELECT u AS source_node, v AS destination_node, min(event_time) AS first_event_time,
       CAST(count(DISTINCT event_id) AS BIGINT) AS event_count
FROM kept GROUP BY u, v
"""

STREAMING_DAILY_NEW_LINKS_SQL = with_ctes(KEPT_ADDS) + """
SELECT DATE '1970-01-01' + CAST(epoch_us(event_time) // 86400000000 AS INTEGER) AS day,
       CAST(count(DISTINCT event_id) AS BIGINT) AS add_events,
       CAST(count(DISTINCT (u, v)) AS BIGINT) AS distinct_pairs
FROM kept GROUP BY 1
"""

STREAMING_EDGE_UPSERT_SQL = EDGE_UPSERT_FROM_EVENTS_SQL

STREAMING_DEGREE_UPDATES_SQL = with_ctes(GRAPH, VALID_CHANGES, MERGED_EDGES) + """
SELECT node, CAST(count(*) AS BIGINT) AS degree FROM (
  SELECT u AS node FROM merged UNION ALL SELECT v AS node FROM merged
) GROUP BY node
"""

REQUEST_SHARED_TERMS = """shared AS (
  SELECT ok.request_id, count(*) AS cn, sum(CAST(round(1e12 / log10(dw.degree)) AS BIGINT)) AS aa_units,
         sum((2000000000000 + dw.degree) // (2 * dw.degree)) AS ra_units
  FROM ok
  JOIN s s1 ON s1.a = ok.source_node
  JOIN s s2 ON s2.a = ok.destination_node AND s2.b = s1.b
  JOIN deg dw ON dw.node = s1.b
  GROUP BY ok.request_id
)"""

STREAMING_REQUEST_SCORING_SQL = with_ctes(GRAPH, SYMMETRIC, DEGREES, SCORABLE, REQUEST_SHARED_TERMS) + """
SELECT ok.request_id, ok.source_node, ok.destination_node,
       CAST(coalesce(sh.cn, 0) AS BIGINT) AS common_neighbors_count,
       CAST(coalesce(sh.cn, 0) AS DOUBLE) / CAST(du.degree + dv.degree - coalesce(sh.cn, 0) AS DOUBLE) AS jaccard_coefficient,
       CAST(du.degree * dv.degree AS BIGINT) AS pref_attach_score,
       CAST(coalesce(sh.aa_units, 0) AS DOUBLE) / 1e12 AS adamic_score,
       CAST(coalesce(sh.ra_units, 0) AS DOUBLE) / 1e12 AS resource_allocation_index,
       CAST(coalesce(sh.cn, 0) AS DOUBLE) / sqrt(CAST(du.degree * dv.degree AS DOUBLE)) AS neighborhood_distance_score,
       CAST(du.degree AS BIGINT) AS source_node_degree
FROM ok
JOIN deg du ON du.node = ok.source_node
JOIN deg dv ON dv.node = ok.destination_node
LEFT JOIN shared sh ON sh.request_id = ok.request_id
"""
