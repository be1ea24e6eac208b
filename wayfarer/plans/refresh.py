"""The daily refresh: two independent chains of curated tables, run at the same time.

* bookings: clean reservations, then segment clients;
* reviews: clean reviews, then score sentiment.

A downstream step reads the table its upstream step wrote, and every step
replaces its whole table, so a run stopped at any point and started again
leaves the same tables as one uninterrupted run. The load time stamped on
the curated rows is the start of the run day (UTC), so a rerun on the same
day writes identical rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wayfarer.plans.bookings import run_clean_reservations
from wayfarer.plans.reviews import run_clean_reviews, run_reviews_sentiment
from wayfarer.plans.segments import run_client_segments
from wayfarer.plans.steps import run_together
from wayfarer.sources.files import new_work_path

TABLES = ["reservations", "client_segments", "reviews", "reviews_sentiment"]


def run_daily_refresh(
    spark: SparkSession, root: str, warehouse: str, run_date: dt.date | None = None
) -> dict[str, int]:
    """Run both chains into ``warehouse``; return the row count of each
    written table, read back from storage."""
    run_date = run_date or dt.datetime.now(dt.timezone.utc).date()
    at = dt.datetime(run_date.year, run_date.month, run_date.day)
    paths = {name: f"{warehouse.rstrip('/')}/{name}" for name in TABLES}

    def bookings() -> None:
        run_clean_reservations(spark, root, paths["reservations"], at)
        run_client_segments(spark, paths["reservations"], paths["client_segments"])

    def reviews() -> None:
        run_clean_reviews(spark, root, paths["reviews"], at)
        run_reviews_sentiment(spark, paths["reviews"], paths["reviews_sentiment"])

    run_together(spark, "the daily refresh failed in part", bookings, reviews)

    return {name: spark.read.parquet(path).count() for name, path in paths.items()}


def daily_refresh(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Run the refresh into ``warehouse`` (a fresh folder under the shared
    checkpoint folder by default); one row per written table with its count."""
    warehouse = warehouse or new_work_path(spark, "daily_refresh")
    counts = run_daily_refresh(spark, root, warehouse)
    return spark.createDataFrame([(name, counts[name]) for name in TABLES], "table_name string, row_count bigint")
