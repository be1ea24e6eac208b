"""Rebuilding all curated tables and products from delivered CSV exports.

The exports are read once each, to write the curated tables. Every product is then built from these written
tables alone, so bookings are cleaned once and not again for each product. Each table replaces the one
before it: a run stopped at any point and started again leaves the same tables as one that wasn't.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.operators import stays as stay_ops
from wayfarer.plans.bookings import run_clean_reservations
from wayfarer.plans.enrichment import run_reservations_weather
from wayfarer.plans.forecast import demand_forecast
from wayfarer.plans.reviews import run_clean_reviews, run_reviews_sentiment
from wayfarer.plans.segments import run_client_segments
from wayfarer.plans.weather import run_clean_weather
from wayfarer.sources.files import scan_delimited, sink_parquet

#: The written tables in order, each with the column whose sum is its control total.
CONTROL_COLUMNS = {
    "reservations": "total_price",
    "reviews": "review_length",
    "weather": "temp_max",
    "stays": "nuitees",
    "reservations_weather": "temp_max",
    "client_segments": "nb_reservations",
    "reviews_sentiment": "review_length",
    "demand_forecast": "yhat",
}


def write_curated(spark: SparkSession, exports: str, warehouse: str, at: dt.datetime | str | None = None) -> None:
    """Write reservations, reviews, weather and stays into ``warehouse`` from the exports in ``exports``:
    reservations_raw.csv, reviews_raw.csv and weather_raw.csv, separated by commas, and stays_raw.csv, by
    semicolons, with its years as column names (2012 or y2012)."""
    run_clean_reservations(spark, exports, f"{warehouse}/reservations", at)
    run_clean_reviews(spark, exports, f"{warehouse}/reviews", at)
    run_clean_weather(spark, exports, f"{warehouse}/weather")
    stays = scan_delimited(spark, f"{exports}/stays_raw.csv", multiline=True)
    sink_parquet(stay_ops.stays_long(stay_ops.normalize_stays(stays)), f"{warehouse}/stays")


def write_products(spark: SparkSession, warehouse: str) -> None:
    """Write the enriched bookings, client segments, review sentiment and demand forecast from the curated
    tables in ``warehouse``, next to them."""
    run_reservations_weather(spark, warehouse, f"{warehouse}/reservations_weather")
    run_client_segments(spark, f"{warehouse}/reservations", f"{warehouse}/client_segments")
    run_reviews_sentiment(spark, f"{warehouse}/reviews", f"{warehouse}/reviews_sentiment")
    sink_parquet(demand_forecast(spark, warehouse), f"{warehouse}/demand_forecast")


def control_totals(spark: SparkSession, warehouse: str) -> DataFrame:
    """Row count and control total (NULL where no value is left) of each written table."""
    found = None
    for name, column in CONTROL_COLUMNS.items():
        total = F.sum(F.col(column).cast("double")).alias("control_total")
        one = spark.read.parquet(f"{warehouse}/{name}").agg(F.count("*").alias("row_count"), total)
        one = one.select(F.lit(name).alias("table_name"), "row_count", "control_total")
        found = one if found is None else found.unionByName(one)
    return found


def rebuild_tables(spark: SparkSession, exports: str, warehouse: str, at: dt.datetime | str | None = None) -> DataFrame:
    """Write all eight tables into ``warehouse`` from the exports; one row with control figures for each."""
    exports, warehouse = exports.rstrip("/"), warehouse.rstrip("/")
    write_curated(spark, exports, warehouse, at)
    write_products(spark, warehouse)
    return control_totals(spark, warehouse)
