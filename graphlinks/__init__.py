"""graphlinks: link prediction for large undirected graphs on Spark.

Given an edge table (for example co-authorship: one row per pair of authors who
share a paper), the library reduces it to a simple graph, generates two-hop
candidate pairs, scores them with six neighborhood measures, ranks them, builds
a balanced labeled set, and trains and evaluates a random-forest link
classifier.  Every step is a DataFrame-to-DataFrame function built from Spark
SQL and MLlib operators, so the work is partitioned and shuffled by Spark.

Package layout:

* ``sources``   -- reading landed edge files and tables; writing rankings,
  reports and predictions.
* ``functions`` -- column expressions shared by the operators.
* ``operators`` -- graph construction, candidate generation, scoring,
  labeling, ranking, validation, feed merging and sketches.
* ``plans``     -- the model pipeline and the whole batch jobs, plus one
  function per named query taking ``(spark, base_dir)``.
* ``streaming`` -- Structured Streaming jobs over the collaboration feed and
  scoring requests.
"""

from graphlinks.operators.graph import (
    adjacency_lists,
    node_degrees,
    simple_graph,
    symmetric_edges,
)
from graphlinks.operators.scores import score_candidates, score_pairs

__all__ = [
    "adjacency_lists",
    "node_degrees",
    "score_candidates",
    "score_pairs",
    "simple_graph",
    "symmetric_edges",
]
