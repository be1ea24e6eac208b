"""Closed months, weather without gaps, and forecasts to choose from, on a few rows made up by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from wayfarer.operators import forecast as ops
from wayfarer.operators import weather
from wayfarer.plans import forecast, history
from wayfarer.sources.files import new_work_path

RAW = (
    "reservation_id string, client_id string, destination string, booking_date string, travel_date string, duration_nights int, "
    "n_travelers int, price_per_night double, total_price double, nationality string, client_age int, received_at timestamp"
)


def received(rid, at, total, travel="2024-01-30", place="A"):
    return (rid, "C", place, "2024-01-01", travel, 1, 1, 10.0, total, "FR", 30, dt.datetime.fromisoformat(at))


def test_closed_months_change_by_late_and_revised_bookings(spark):
    rows = [
        received("same", "2024-01-02", 10.0),
        received("revised", "2024-01-02", 20.0),
        received("revised", "2024-02-01", 25.0),  # the very moment the month closes is too late
        received("moved", "2024-01-02", 40.0),
        received("moved", "2024-02-10", 40.0, travel="2024-03-05"),
        received("late", "2024-02-02", 80.0),
        received("late", "2024-02-03", 90.0),
        received("late", "2024-02-04", -1.0),  # invalid
        received("gone", "2024-01-02", 5.0, place="B"),
        received("gone", "2024-02-02", 5.0, travel="n/a", place="B"),
    ]
    found = history.restatements(history.booking_versions(spark.createDataFrame(rows, RAW)))
    got = {(r.destination, r.ds.isoformat()): tuple(r)[2:] for r in found.collect()}
    assert got == {("A", "2024-01-01"): (70.0, 125.0, 90.0, 1), ("A", "2024-03-01"): (40.0, 40.0, 0.0, 0), ("B", "2024-01-01"): (5.0, 0.0, 0.0, 0)}


def test_weather_gaps_lie_on_the_line_between_known_days(spark):
    day, nan = "2024-01-{:02}".format, float("nan")
    schema = "destination string, date string, temp_max double, temp_min double, precipitation double"

    def table(rows):
        return spark.createDataFrame(rows, schema).withColumn("date", F.col("date").cast("date"))

    delivered = table([("A", day(1), 10.0, nan, None), ("A", day(5), 30.0, 4.0, nan), ("A", None, 99.0, 99.0, 99.0)])
    captured = table([("A", day(1), 77.0, None, None), ("A", day(2), 11.0, None, None), ("A", day(6), None, None, None)])
    got = [tuple(r)[2:] for r in weather.complete_days(delivered, captured).orderBy("date").collect()]
    want = [(10.0, 4.0, None, 1), (11.0, 4.0, None, 1), (11 + 19 / 3, 4.0, None, 2), (11 + 38 / 3, 4.0, None, 2), (30.0, 4.0, None, 0), (30.0, 4.0, None, 2)]
    assert [r[1:] for r in got] == [w[1:] for w in want] and [r[0] for r in got] == pytest.approx([w[0] for w in want])
    assert weather.complete_days(delivered.limit(0), captured.limit(0)).collect() == []


def test_pickup_adds_what_earlier_years_still_gained(spark):
    rows = [("2024-03-01", "2023-12-01"), ("2024-03-05", "2023-12-31"), ("2024-03-05", "2024-01-01"), ("2023-03-09", "2023-01-01"), ("2023-03-09", "2022-12-31"),
            ("2022-03-09", "2022-04-01"), ("2022-03-10", "2022-01-01"), (None, "2023-01-01"), ("2024-02-01", None)]
    clean = spark.createDataFrame([("A", *r) for r in rows], "destination string, travel_date string, booking_date string")
    clean = clean.withColumns({c: F.col(c).cast("date") for c in ("travel_date", "booking_date")})
    got = {r.ds.isoformat(): (r.on_hand, r.pickup, r.yhat) for r in ops.pickup(clean, "2024-01-01", horizon=3, years=2).collect()}
    assert got == {"2024-01-01": (0, 0, 0), "2024-02-01": (0, 0, 0), "2024-03-01": (2, 1.5, 3.5)}


def test_each_series_takes_the_model_that_erred_less(spark):
    root = data_root("sf0.001")
    path = new_work_path(spark, "best-forecast")
    forecast.run_best_demand_forecast(spark, root, path)
    best = spark.read.csv(path, header=True, inferSchema=True).collect()
    own = {
        "seasonal": {(r.destination, r.ds): r.yhat for r in forecast.demand_forecast(spark, root).collect()},
        "additive": {(r.destination, r.ds): r.yhat for r in forecast.demand_forecast_additive(spark, root).collect()},
    }
    errors = {r.destination: r.mae for r in forecast.forecast_backtest(spark, root).groupBy("destination").agg(F.avg(F.abs("error")).alias("mae")).collect()}
    assert len(best) == len(own["seasonal"]) and {r.model for r in best} == {"seasonal", "additive"}
    for r in best:
        assert r.yhat == pytest.approx(own[r.model][r.destination, r.ds])
        assert r.mae_seasonal == (pytest.approx(errors[r.destination]) if r.destination in errors else None)
        assert r.model == ("additive" if r.mae_additive is not None and r.mae_additive < r.mae_seasonal else "seasonal")
