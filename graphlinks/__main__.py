"""Command-line entry point for the whole link-prediction job.

    spark-submit --py-files graphlinks.zip -m graphlinks \\
        EDGES CN JC PA AA RA ND REPORT PREDICTIONS [--format tsv|parquet] [--seed 42]

``EDGES`` is a folder or file of tab-separated edge files (first line of each
file a header, as landed) or, with ``--format parquet``, a Parquet edge table
with ``source_node`` and ``destination_node``.  The eight locations receive
the six top-100 rankings, the run report and up to 10,000 test predictions;
each is replaced if it exists.  The one-row summary is printed.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from graphlinks.plans.job import JobOutputs, link_prediction_job
from graphlinks.sources.edge_files import read_edge_list
from graphlinks.sources.tables import EDGE_SCHEMA


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="graphlinks", description=__doc__.split("\n\n")[0])
    parser.add_argument("edges")
    for name in ("cn", "jc", "pa", "aa", "ra", "nd", "report", "predictions"):
        parser.add_argument(name)
    parser.add_argument("--format", choices=("tsv", "parquet"), default="tsv")
    parser.add_argument("--seed", type=int, default=42)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("graphlinks").getOrCreate()
    if args.format == "tsv":
        edges = read_edge_list(spark, args.edges)
    else:
        edges = spark.read.schema(EDGE_SCHEMA).parquet(args.edges)
    outputs = JobOutputs(args.cn, args.jc, args.pa, args.aa, args.ra, args.nd, args.report, args.predictions)
    link_prediction_job(edges, outputs, seed=args.seed).show(truncate=False)


if __name__ == "__main__":
    main()
