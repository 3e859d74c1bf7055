"""Command line: build the warehouse or run one job and print its result.

    python -m salesmart refresh DATA_DIR [--warehouse DIR] [--checkpoints DIR]
    python -m salesmart refresh-files FOLDER [...]
    python -m salesmart incremental DATA_DIR [...]
    python -m salesmart dashboard [--build BUILD] [...]
    python -m salesmart report DATA_DIR [--from DAY] [--to DAY] [--region R]... [--category C]... [...]
    python -m salesmart run JOB DATA_DIR [--rows N] [...]

FOLDER holds raw CSV exports. DATA_DIR holds order_lines.parquet (and line_updates.parquet, filter_requests.parquet,
csv_text.parquet for the jobs that read them). JOB is a function name of
``salesmart.jobs`` without its ``_job`` suffix, such as ``mart_monthly_sales``.
On a cluster, submit this module with spark-submit and pass --cluster; the session
then comes from the submission and ``spark.checkpoint.dir`` must name a shared folder.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from salesmart import jobs
from salesmart.session import WAREHOUSE_CONF, local_session


def _session(args) -> SparkSession:
    """The submitted cluster session with --cluster, else a local one."""
    if args.cluster:
        spark = SparkSession.builder.getOrCreate()
    else:
        spark = local_session(checkpoint_dir=args.checkpoints)
    if args.warehouse:
        spark.conf.set(WAREHOUSE_CONF, args.warehouse)
    if args.checkpoints and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(args.checkpoints)
    return spark


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m salesmart", description=__doc__.split("\n")[0])
    parser.add_argument("--warehouse", help="root folder of stored builds")
    parser.add_argument("--checkpoints", help="checkpoint folder (shared by the cluster)")
    parser.add_argument("--cluster", action="store_true", help="use the session spark-submit configured")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("refresh", "incremental"):
        p = sub.add_parser(name)
        p.add_argument("data_dir")
    files = sub.add_parser("refresh-files", help="build the warehouse from raw CSV exports")
    files.add_argument("folder")
    dashboard = sub.add_parser("dashboard", help="what the dashboard opens with, from a stored build")
    dashboard.add_argument("--build", help="the last published one if not given")
    dashboard.add_argument("--rows", type=int, default=200, help="rows to print")
    report = sub.add_parser("report", help="the dashboard's panels for a filter; what is not given does not restrict")
    report.add_argument("data_dir")
    report.add_argument("--from", dest="start_date", help="first order date (YYYY-MM-DD)")
    report.add_argument("--to", dest="end_date", help="last order date (YYYY-MM-DD)")
    report.add_argument("--region", action="append", help="may be repeated")
    report.add_argument("--category", action="append", help="may be repeated")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--rows", type=int, default=50, help="rows to print")
    args = parser.parse_args(argv)

    spark = _session(args)
    if args.command == "refresh":
        result = jobs.refresh_warehouse_job(spark, args.data_dir)
    elif args.command == "refresh-files":
        result = jobs.refresh_warehouse_from_files_job(spark, args.folder)
    elif args.command == "dashboard":
        result = jobs.open_dashboard_job(spark, args.build)
    elif args.command == "incremental":
        result = jobs.incremental_refresh_job(spark, args.data_dir)
    elif args.command == "report":
        result = jobs.dashboard_report_job(
            spark, args.data_dir, args.start_date, args.end_date, args.region, args.category
        )
    else:
        job = getattr(jobs, f"{args.job}_job", None)
        if job is None:
            parser.error(f"unknown job {args.job!r}")
        result = job(spark, args.data_dir)
    result.show(getattr(args, "rows", 50), truncate=False)
    if args.command in ("refresh", "refresh-files", "incremental"):
        complete = {row["complete"] for row in result.select("complete").distinct().collect()}
        return 0 if complete == {True} else 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
