"""Batch merges give the same table whatever the split, order or replays."""

import datetime as dt
import glob
import json
import os
import tempfile

from tests.conftest import data_root
from wayfarer.plans import bookings, forecast
from wayfarer.plans.weather import apply_capture_batch, read_captured, read_quarantine
from wayfarer.sources.schemas import WEATHER_RESPONSES
from wayfarer.sources.tables import read_table


def _capture(rid, fetched_day, days, tmax):
    payload = {"daily": {"time": days, "temperature_2m_max": [tmax] * len(days),
                         "temperature_2m_min": [None] * len(days), "precipitation_sum": [0.0] * len(days)}}
    return (rid, "A", dt.datetime(2024, 1, fetched_day), json.dumps(payload))


def test_weather_merge_is_order_and_replay_independent(spark):
    # Made-up captures for the test; the last one is deliberately truncated JSON.
    caps = [
        _capture(1, 5, ["2024-01-01", "2024-01-02"], 10.0),
        _capture(2, 9, ["2024-01-02", "2024-01-03"], 20.0),
        _capture(3, 7, ["2024-01-03"], 30.0),
        (4, "A", dt.datetime(2024, 1, 8), '{"daily": {"time": ["2024-01-01"]'),
    ]
    results = []
    for order in ([0, 1, 2, 3], [3, 2, 1, 0, 1]):
        work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        table, quarantine = os.path.join(work, "w"), os.path.join(work, "q")
        for i in order:
            apply_capture_batch(table, quarantine, spark.createDataFrame([caps[i]], WEATHER_RESPONSES))
        rows = sorted((str(r.date), r.temp_max, r.response_id) for r in read_captured(spark, table).collect())
        quarantined = [(r.response_id, r.reason) for r in read_quarantine(spark, quarantine).collect()]
        results.append((rows, quarantined))
    assert results[0] == results[1]
    assert results[0][0] == [("2024-01-01", 10.0, 1), ("2024-01-02", 20.0, 2), ("2024-01-03", 20.0, 2)]
    assert results[0][1] == [(4, "invalid_json")]


def test_reservation_merge_matches_single_pass(spark):
    raw = read_table(spark, data_root("sf0.001"), "reservations_raw")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = os.path.join(work, "r")
    halves = raw.randomSplit([0.5, 0.5], seed=3)
    for part in [halves[1], halves[0], halves[1]]:
        bookings.apply_batch(table, part)
    single = bookings.curated_view(bookings.ops.latest_valid_versions(raw))
    new = os.path.join(work, "compacted")
    bookings.compact_merged(spark, table, new)
    assert spark.read.parquet(new).count() == single.count() < spark.read.parquet(table).count()
    bookings.apply_batch(new, halves[0])
    for path in (table, new):
        merged = bookings.read_merged(spark, path)
        assert merged.exceptAll(single).count() == 0 and single.exceptAll(merged).count() == 0
    assert bookings.read_merged(spark, os.path.join(work, "none")) is None


def test_forecast_written_as_one_csv_file(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "fc")
    n = forecast.run_demand_forecast(spark, data_root("sf0.001"), out)
    parts = glob.glob(os.path.join(out, "part-*.csv"))
    assert len(parts) == 1 and n > 0
    with open(parts[0], encoding="utf-8") as fh:
        assert fh.readline().strip() == "ds,yhat,yhat_lower,yhat_upper,destination"


def test_forecast_of_no_series_is_empty_with_schema(spark):
    from wayfarer.operators import forecast as fops

    monthly = spark.createDataFrame([("A", dt.date(2024, 1, 1), 3)], "destination string, ds date, y bigint")
    empty = fops.forecast_seasonal_trend(fops.eligible_series(monthly), 6)
    assert empty.count() == 0
    assert empty.columns == ["ds", "yhat", "yhat_lower", "yhat_upper", "destination"]
