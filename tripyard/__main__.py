"""Command line: ``python -m tripyard refresh FEEDS WAREHOUSE`` builds all tables;
``python -m tripyard run JOB FEEDS OUTPUT`` writes one job's result as Parquet.

Spark settings come from ``spark-submit``/``spark-defaults.conf``; set
``spark.checkpoint.dir`` to a folder the whole cluster can reach.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tripyard import jobs
from tripyard.plans.warehouse import refresh_warehouse
from tripyard.sources.feeds import Feeds


def job_names() -> list[str]:
    return sorted(
        n for n, f in inspect.getmembers(jobs, inspect.isfunction)
        if f.__module__ == jobs.__name__ and not n.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tripyard")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="build the eleven warehouse tables")
    refresh.add_argument("feeds", help="landing folder with one <feed>.parquet per feed")
    refresh.add_argument("warehouse", help="warehouse folder (tables are versioned inside it)")
    refresh.add_argument("--tz", default="UTC", help="time zone for dates (default UTC)")
    refresh.add_argument("--format", default="parquet", choices=["parquet", "json"],
                         help="parquet: <feed>.parquet files; json: one folder of JSON files per feed")
    refresh.add_argument("--keep-broken-lines", action="store_true",
                         help="set broken lines of JSON Lines files aside in the table broken_lines instead of failing")
    run = sub.add_parser("run", help="run one job and write its result as Parquet")
    run.add_argument("job", choices=job_names())
    run.add_argument("feeds")
    run.add_argument("output", help="output folder; must not exist yet")
    run.add_argument("--warehouse", help="read clean, dimension and fact tables published here")
    run.add_argument("--tz", default="UTC", help="time zone for dates, hours and months (default UTC)")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tripyard-{args.command}").getOrCreate()
    if args.command == "refresh":
        feeds = Feeds(spark, args.feeds, fmt=args.format, keep_broken_lines=args.keep_broken_lines)
        refresh_warehouse(spark, feeds, args.warehouse, args.tz).show(truncate=False)
    else:
        result = getattr(jobs, args.job)(spark, args.feeds, warehouse_root=args.warehouse, tz=args.tz)
        result.write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
