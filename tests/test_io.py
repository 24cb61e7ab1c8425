"""Landed edge files, the validating reader, and the job's writers."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from graphlinks.functions.expressions import DST, SRC
from graphlinks.sources import edge_files, sinks

# Made-up landed lines covering every dirty case the reader must handle.
LINES = [
    ("a.tsv", 1, "# Undirected collaboration graph"),
    ("a.tsv", 2, "# FromNodeId\tToNodeId"),
    ("a.tsv", 3, "1\t2"),
    ("a.tsv", 4, "x\t4"),
    ("a.tsv", 5, "5"),
    ("a.tsv", 6, "7\t8\t9"),
    ("a.tsv", 7, "3\t3"),
    ("a.tsv", 8, ""),
    ("a.tsv", 9, "10\t11\r"),
    ("a.tsv", 10, "12 13"),
    ("a.tsv", 11, "-4\t6"),
    ("a.tsv", 12, "99999999999999999999\t1"),
    ("a.tsv", 13, "１\t2"),
    ("a.tsv", 14, "2\t1  "),
    ("b.tsv", 1, "20\t21"),
    ("b.tsv", 2, "21\t22"),
    ("c.tsv", 1, "source_node\tdestination_node"),
    ("c.tsv", 2, "  # note"),
    ("c.tsv", 3, "30\t31"),
]


def lines_df(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no long, line string")


def test_lenient_reading(spark):
    rows = [tuple(r) for r in edge_files.parse_edge_lines(lines_df(spark)).collect()]
    assert (None, None) in rows  # the second '#' line of a.tsv
    assert (1, 2) in rows and (None, 4) in rows and (5, None) in rows and (7, 8) in rows
    assert (3, 3) in rows and (10, 11) in rows and (-4, 6) in rows and (None, 1) in rows
    assert (21, 22) in rows and (20, 21) not in rows  # first line of b.tsv is skipped
    assert len(rows) == len([l for l in LINES if l[1] != 1 and l[2] != ""])


def test_validating_reading(spark):
    classified = edge_files.classify_edge_lines(lines_df(spark))
    kinds = {(r["file_name"], r["line_no"]): r["kind"] for r in classified.collect()}
    assert kinds[("a.tsv", 1)] == "comment" and kinds[("a.tsv", 2)] == "comment"
    assert kinds[("a.tsv", 3)] == "valid"  # first data line, valid, so not a header
    assert kinds[("a.tsv", 4)] == "not_integer" and kinds[("a.tsv", 5)] == "field_count"
    assert kinds[("a.tsv", 6)] == "field_count" and kinds[("a.tsv", 7)] == "self_loop"
    assert kinds[("a.tsv", 8)] == "blank" and kinds[("a.tsv", 9)] == "valid"
    assert kinds[("a.tsv", 10)] == "field_count" and kinds[("a.tsv", 11)] == "not_integer"
    assert kinds[("a.tsv", 12)] == "not_integer" and kinds[("a.tsv", 13)] == "not_integer"
    assert kinds[("a.tsv", 14)] == "valid"
    assert kinds[("b.tsv", 1)] == "valid" and kinds[("c.tsv", 1)] == "header" and kinds[("c.tsv", 2)] == "comment"
    clean = sorted(map(tuple, edge_files.clean_edges(classified).collect()))
    assert clean == [(1, 2), (10, 11), (20, 21), (21, 22), (30, 31)]


def test_ingest_writes_and_replaces(spark, tmp_out):
    clean = edge_files.ingest_edge_lines(lines_df(spark), f"{tmp_out}/edges", f"{tmp_out}/quarantine")
    assert clean.count() == 5
    again = edge_files.ingest_edge_lines(lines_df(spark).where("file_name = 'b.tsv'"), f"{tmp_out}/edges", f"{tmp_out}/quarantine")
    assert again.count() == 2
    assert spark.read.parquet(f"{tmp_out}/quarantine").count() == 0


def test_read_edge_list_from_files(spark, tmp_out):
    path = os.path.join(tmp_out, "edges.tsv")
    with open(path, "w") as handle:
        handle.write("# comment\n1\t2\nx\t4\n5\n")
    rows = sorted(map(tuple, edge_files.read_edge_list(spark, path, header=False, comment="#").collect()), key=str)
    assert rows == sorted([(1, 2), (None, 4), (5, None)], key=str)
    skipped = edge_files.read_edge_list(spark, path).collect()
    assert len(skipped) == 3  # header skips '# comment'


def test_ranking_round_trip_and_overwrite(spark, tmp_out):
    path = f"{tmp_out}/ranking"
    first = spark.createDataFrame([(1, 2, 3.321928094887362), (3, 4, 0.5)], f"{SRC} long, {DST} long, adamic_score double")
    sinks.write_ranking(first, path)
    second = first.where("source_node = 3")
    sinks.write_ranking(second, path)
    files = glob.glob(f"{path}/part-*.csv")
    assert len(files) == 1
    with open(files[0]) as handle:
        assert handle.readline().strip() == "source_node,destination_node,adamic_score"
    back = sinks.read_ranking(spark, path, "adamic_score").collect()
    assert [tuple(r) for r in back] == [(3, 4, 0.5)]
    sinks.write_ranking(first, path)
    assert sorted(tuple(r) for r in sinks.read_ranking(spark, path, "adamic_score").collect()) == sorted(
        tuple(r) for r in first.collect()
    )


def test_run_report_text(spark, tmp_out):
    counts = spark.createDataFrame(
        [{"edge_rows": 4242, "node_count": 1234, "labeled_pairs": 1000, "train_rows": 801, "test_rows": 199}]
    )
    sinks.write_run_report(counts, f"{tmp_out}/report")
    statements = [r["text"] for r in sinks.read_run_report(spark, f"{tmp_out}/report").orderBy("statement_no").collect()]
    assert statements == [
        "Total number of edges in the DBLP dataset 4242",
        "Total number of people/nodes are 1234",
        "Total number of links(Hidden and Missing) are 1000",
        "train_split is 80.0 and test_split is 20.0",
        "Training dataset length 801",
        "Testing dataset length 199",
    ]
    assert len(glob.glob(f"{tmp_out}/report/part-*")) == 1


def test_predictions_are_capped_and_keep_pairs(spark, tmp_out):
    preds = spark.range(25).select(
        F.col("id").alias(SRC),
        (F.col("id") + 100).alias(DST),
        (F.col("id") % 2).cast("double").alias("prediction"),
        (F.col("id") % 3 == 0).cast("int").alias("label"),
    )
    sinks.write_predictions(preds, f"{tmp_out}/pred", limit=10)
    back = sinks.read_predictions(spark, f"{tmp_out}/pred").collect()
    assert len(back) == 10 and back[0][SRC] == 0
