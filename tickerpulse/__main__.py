"""Run a named query from the command line.

    python -m tickerpulse QUERY ROOT [--output PATH] [--show N] [--ticker T] [--limit N] [--sort-method S]
                                     [--time-range R] [--as-of TIME] [--warehouse PATH]

``ROOT`` is a folder holding the landed tables as ``<table>.parquet``. With ``--output``
the result is written there as Parquet (the folder must not exist); otherwise the first
``--show`` rows are printed. The other options go to the queries that take them: an on-demand
run searches for ``--ticker``, and runs with the same ``--warehouse`` add to one history. The Spark session comes from the environment
(``spark-submit`` settings or a local session); set ``spark.checkpoint.dir`` to a
shared folder when running on a cluster.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tickerpulse.plans import catalog


def available() -> list[str]:
    """Names of the queries in :mod:`tickerpulse.plans.catalog`."""
    return sorted(n[2:] for n in dir(catalog) if n.startswith("q_") and callable(getattr(catalog, n)))


OPTIONS = {"ticker": str, "limit": int, "sort_method": str, "time_range": str, "as_of": str, "warehouse": str}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tickerpulse", description="Run a named tickerpulse query.")
    parser.add_argument("query", help="one of: " + ", ".join(available()))
    parser.add_argument("root", help="folder holding the landed tables as <table>.parquet")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing (default 20)")
    for name, kind in OPTIONS.items():
        parser.add_argument(f"--{name.replace('_', '-')}", type=kind, help="for queries that take it")
    args = parser.parse_args(argv)
    if args.query not in available():
        parser.error(f"unknown query {args.query!r}")
    query = getattr(catalog, f"q_{args.query}")
    options = {name: value for name in OPTIONS if (value := getattr(args, name)) is not None}
    unknown = sorted(options.keys() - inspect.signature(query).parameters.keys())
    if unknown:
        parser.error(f"{args.query} doesn't take {', '.join(unknown)}")
    spark = SparkSession.builder.appName(f"tickerpulse-{args.query}").getOrCreate()
    df = query(spark, args.root, **options)
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
