"""Command line: run engine jobs over a folder of input tables.

    python -m walletscope list
    python -m walletscope run opportunity_ranking --tables /data/wallet/tables
    python -m walletscope run wallet_model_snapshot --tables /data/wallet/tables --out /data/out/model --format csv

Without ``--master`` the session comes from the environment (spark-submit);
``--master local[8]`` starts a local one.
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="walletscope", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder with one <table>.parquet per input table")
    run.add_argument("--out", help="write the result here instead of printing it")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--master", help="Spark master for a local run, e.g. local[8]")
    run.add_argument("--warehouse", help="folder for the tables jobs publish (default: inside spark.checkpoint.dir)")
    run.add_argument("--show", type=int, default=50, help="rows to print when --out is not given")
    args = parser.parse_args(argv)

    from .plans import JOBS

    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:30s} {doc[0] if doc else ''}")
        return 0

    if args.job not in JOBS:
        print(f"unknown job {args.job!r}; see 'python -m walletscope list'", file=sys.stderr)
        return 2
    from pyspark.sql import SparkSession

    from .session import ENGINE_CONF
    from .sources import write_table

    builder = SparkSession.builder.appName(f"walletscope-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    for k, v in ENGINE_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    if args.warehouse:
        spark.conf.set("spark.walletscope.warehouse", args.warehouse)
    result = JOBS[args.job](spark, args.tables)
    if args.out:
        write_table(result, args.out, fmt=args.format)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
