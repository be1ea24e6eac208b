"""Declared schemas and time-zone independence."""

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.conftest import data_root
from wayfarer.plans import bookings, reports
from wayfarer.plans import stays as stays_plans
from wayfarer.sources.files import sink_csv
from wayfarer.sources.tables import read_table


def test_declared_schema_rejects_a_changed_type(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = spark.read.parquet(os.path.join(data_root("sf0.001"), "reservations_raw.parquet"))
    src.withColumn("total_price", F.col("total_price").cast("string")).write.parquet(
        os.path.join(root, "reservations_raw.parquet")
    )
    with pytest.raises(Exception):
        read_table(spark, root, "reservations_raw").collect()


def test_declared_schema_reads_only_declared_columns(spark):
    df = read_table(spark, data_root("sf0.001"), "reviews_raw")
    assert df.columns == ["Review", "Rating"]


def test_utc_days_do_not_follow_the_session_time_zone(spark):
    root = data_root("sf0.001")
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for tz in ("UTC", "Pacific/Kiritimati", "America/Adak"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            rows = bookings.late_reservations(spark, root).select("reservation_id", "lag_days").collect()
            results.append(sorted((r.reservation_id, r.lag_days) for r in rows))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]


def test_jobs_read_csv_exports(spark):
    source, root = data_root("sf0.001"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sink_csv(read_table(spark, source, "reservations_raw"), f"{root}/reservations_raw.csv")
    want = reports.bookings_by_destination(spark, source).collect()
    assert want and reports.bookings_by_destination(spark, root).collect() == want
    spark.createDataFrame([("7", "Alba", "[6, 7]")], "destination_id string, name string, peak_months string").write.csv(
        f"{root}/destinations.csv", header=True, escape='"'
    )
    place = read_table(spark, root, "destinations").first()
    assert (place.destination_id, place.name, place.region, place.peak_months) == (7, "Alba", None, [6, 7])
    with pytest.raises(AnalysisException):
        read_table(spark, root, "weather_raw")


def test_listed_places_with_a_hyphen_keep_their_whole_name(spark):
    source, root = data_root("sf0.001"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    read_table(spark, source, "reservations_raw").write.parquet(f"{root}/reservations_raw.parquet")
    places = read_table(spark, source, "destinations").limit(0)
    names = spark.createDataFrame([(1, "Port-Louis"), (2, "Alba")], "destination_id long, name string")
    places.unionByName(names, allowMissingColumns=True).write.parquet(f"{root}/destinations.parquet")
    stays = read_table(spark, source, "stays_raw")
    year = next(c for c in stays.columns if c[-4:].isdigit())
    rows = spark.createDataFrame([("Port-Louis", "10"), ("Alba-Nord", "20"), ("Elsewhere", "30")], f"{stays.columns[0]} string, {year} string")
    stays.limit(0).unionByName(rows, allowMissingColumns=True).write.parquet(f"{root}/stays_raw.parquet")
    got = {r.province: r.name for r in stays_plans.stays_vs_bookings(spark, root).select("province", F.col("name").alias("name")).collect()}
    assert got == {"Port-Louis": "Port-Louis", "Alba-Nord": "Alba", "Elsewhere": None}
