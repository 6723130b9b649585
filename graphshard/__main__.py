"""Command line: ``python -m graphshard <job> --input ... --output ... --shards P --buckets-per-shard S``.

Jobs:

``follow``
    ``--input`` is a folder of headerless ``src,dst,name,cnt`` text files.
``transfers``
    ``--input`` is a transfers Parquet table and ``--schemas`` the property
    schema table holding ``transfer_v1``.
``graph``
    ``--input`` is a folder of tables (accounts, devices, transfers, logins,
    prop_schemas); all four sources go into one mixed export.

The export is written to ``<output>/records`` and rejected rows, with their
reason, to ``<output>/rejects``; earlier output there is replaced.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import SparkSession

from graphshard.layout import Layout
from graphshard.plans.export import export_source
from graphshard.plans.exports import run_graph_export
from graphshard.plans.sources import follow_edges, transfer_edges
from graphshard.sources.edge_list import read_lines
from graphshard.sources.tables import load_prop_schema


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="graphshard", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=["follow", "transfers", "graph"])
    parser.add_argument("--input", required=True)
    parser.add_argument("--output", required=True)
    parser.add_argument("--shards", type=int, default=100)
    parser.add_argument("--buckets-per-shard", type=int, default=1)
    parser.add_argument("--schemas", help="property schema table (transfers job)")
    parser.add_argument("--schema-name", default="transfer_v1")
    args = parser.parse_args(argv)

    layout = Layout(args.shards, args.buckets_per_shard)
    spark = SparkSession.builder.appName(f"graphshard-{args.job}").getOrCreate()
    if args.job == "graph":
        run_graph_export(spark, args.input, layout, out_dir=args.output)
        return 0
    if args.job == "follow":
        source = follow_edges(read_lines(spark, args.input))
    else:
        if not args.schemas:
            parser.error("--schemas is required for the transfers job")
        schema = load_prop_schema(spark.read.parquet(args.schemas), args.schema_name)
        source = transfer_edges(spark.read.parquet(args.input), schema)
    export_source(source, layout, os.path.join(args.output, "records"), os.path.join(args.output, "rejects"))
    return 0


if __name__ == "__main__":
    sys.exit(main())
