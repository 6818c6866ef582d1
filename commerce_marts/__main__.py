"""Command line: list the jobs, or run one over a folder of raw tables and store its result.

    python -m commerce_marts list
    python -m commerce_marts run order_value_usd /lake/raw /lake/reports/order_value_usd
    python -m commerce_marts run quality_report /lake/raw /lake/reports/quality --format csv
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="commerce_marts")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="print the job names")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job")
    run.add_argument("tables", help="folder holding one <name>.parquet per raw table")
    run.add_argument("out", help="where to write the result")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    args = parser.parse_args(argv)

    from commerce_marts.jobs import JOBS
    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    from commerce_marts.session import with_cluster_settings
    spark = with_cluster_settings(SparkSession.builder.appName(f"commerce_marts {args.job}")).getOrCreate()
    result = JOBS[args.job](spark, args.tables)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer = writer.option("header", "true").option("escape", '"')
    writer.format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
