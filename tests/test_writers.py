"""Each writer stores what its query returns and reports from the stored table."""

import glob
import os
import tempfile

from tests.conftest import data_root
from wayfarer.plans import bookings, enrichment, forecast, stays, weather

ROOT = "sf0.001"


def _out(name):
    return os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), name)


def test_reservations_weather_writer_reports_match_rate(spark):
    root = data_root(ROOT)
    path = _out("enriched")
    report = enrichment.run_reservations_weather(spark, root, path)
    rate = enrichment.join_match_rate(spark, root).first()
    assert (report["matched"], report["total"], report["pct"]) == (rate.matched, rate.total, rate.pct)
    assert spark.read.parquet(path).count() == rate.total
    assert report["avg_temp_by_destination"].count() == enrichment.avg_temp_by_destination(spark, root).count()


def test_weather_stays_and_quarantine_writers(spark):
    root = data_root(ROOT)
    assert weather.run_clean_weather(spark, root, _out("weather")) == weather.clean_weather(spark, root).count()
    assert stays.run_stays_by_year(spark, root, _out("stays")) == stays.stays_by_year(spark, root).count()
    rows_path, quarantine_path = _out("rows"), _out("quarantine")
    weather.run_flatten_weather_responses(spark, root, rows_path, quarantine_path)
    assert spark.read.parquet(rows_path).count() == weather.flatten_weather_responses(spark, root).count()
    assert spark.read.parquet(quarantine_path).count() == weather.quarantine_weather_payloads(spark, root).count()
    q_path = _out("rejected")
    bookings.write_quarantine(spark, root, q_path)
    assert spark.read.parquet(q_path).count() == bookings.quarantine_reservations(spark, root).count()


def test_additive_forecast_written_as_one_csv(spark):
    path = _out("additive")
    n = forecast.run_demand_forecast(spark, data_root(ROOT), path, additive_model=True)
    assert n == forecast.future_months(spark, data_root(ROOT)).count()
    assert len(glob.glob(os.path.join(path, "part-*.csv"))) == 1


def test_command_line_runs_a_job_and_the_refresh(spark, capsys):
    from wayfarer.__main__ import main

    out = _out("cli")
    assert main(["run", "plans.reports.bookings_by_destination", "--root", data_root(ROOT), "--out", out]) == 0
    assert spark.read.parquet(out).count() == bookings.clean_reservations(spark, data_root(ROOT)).select("destination").distinct().count()
    warehouse = _out("warehouse")
    assert main(["refresh", "--root", data_root(ROOT), "--warehouse", warehouse, "--date", "2024-05-01"]) == 0
    printed = capsys.readouterr().out
    assert "reservations\t" in printed and "reviews_sentiment\t" in printed


def test_partitioned_curated_table_reads_back_whole(spark):
    path = _out("partitioned")
    at = "2024-01-01 00:00:00"
    bookings.run_clean_reservations(spark, data_root(ROOT), path, at, ["travel_date"])
    assert any(name.startswith("travel_date=") for name in os.listdir(path))
    expected = bookings.clean_reservations(spark, data_root(ROOT), at)
    back = spark.read.parquet(path).select(*expected.columns)
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0
