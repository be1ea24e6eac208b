"""Command line for scheduled runs (for example through ``spark-submit``).

    python -m wayfarer refresh --root RAW --warehouse OUT [--date 2024-05-01]
    python -m wayfarer run plans.reports.bookings_by_destination --root RAW --out PATH [--csv]

``refresh`` runs the daily refresh into a warehouse folder and prints the
row count of each table. ``run`` evaluates one job of ``wayfarer.plans`` or
``wayfarer.streaming`` (given as ``module.function``), writes its result as
Parquet (or CSV with ``--csv``), replacing what is at ``--out``, and prints
the row count read back.
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib
import sys

from pyspark.sql import SparkSession

from wayfarer.plans.refresh import run_daily_refresh
from wayfarer.sources.files import sink_csv, sink_parquet

ALLOWED_PACKAGES = ("plans.", "streaming.")


def _job(path: str):
    if not path.startswith(ALLOWED_PACKAGES):
        raise SystemExit(f"jobs live in wayfarer.plans or wayfarer.streaming, not {path!r}")
    module_name, _, func_name = path.rpartition(".")
    module = importlib.import_module(f"wayfarer.{module_name}")
    func = getattr(module, func_name, None)
    if func is None or func_name.startswith("_"):
        raise SystemExit(f"no job named {path!r}")
    return func


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m wayfarer")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="run the daily refresh")
    refresh.add_argument("--root", required=True, help="folder holding the raw tables")
    refresh.add_argument("--warehouse", required=True, help="folder for the curated tables")
    refresh.add_argument("--date", help="run date, yyyy-MM-dd (default: today, UTC)")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job", help="module.function under wayfarer, e.g. plans.reports.bookings_by_destination")
    run.add_argument("--root", required=True, help="folder holding the raw tables")
    run.add_argument("--out", required=True, help="where to write the result")
    run.add_argument("--csv", action="store_true", help="write UTF-8 CSV instead of Parquet")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"wayfarer-{args.command}").getOrCreate()
    if args.command == "refresh":
        run_date = dt.date.fromisoformat(args.date) if args.date else None
        for table, count in run_daily_refresh(spark, args.root, args.warehouse, run_date).items():
            print(f"{table}\t{count}")
        return 0
    result = _job(args.job)(spark, args.root)
    if args.csv:
        sink_csv(result, args.out)
        written = spark.read.option("header", "true").csv(args.out)
    else:
        sink_parquet(result, args.out)
        written = spark.read.parquet(args.out)
    print(f"{args.job}\t{written.count()}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
