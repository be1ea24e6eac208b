"""Stays parsing, weather captures, sentiment, forecasting and k-means on
small hand-built inputs."""

import datetime as dt
import json

import numpy as np
from pyspark.sql import functions as F

from wayfarer.operators import forecast, segments, stays, weather
from wayfarer.operators.additive import fit_predict_series
from wayfarer.operators.sentiment import Lexicon, score_reviews
from wayfarer.sources.schemas import WEATHER_RESPONSES


def test_grouped_int_parsing(spark):
    from wayfarer.functions.text import parse_grouped_int

    cells = ["1 234 567", "1 234 567", "1 234 567", "12.0", "n.d.", "12,5", "", "12.5",
             "1.234.567", None, "482075.0"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r.v for r in df.select(parse_grouped_int("c").alias("v")).collect()]
    assert got == [1234567, 1234567, 1234567, 12, None, None, None, None, None, None, 482075]


def test_normalize_drops_blank_rows_and_unpivot_keeps_nulls(spark):
    rows = [("A", "1 000", "n.d."), ("B ", "2", "3"), (None, "5", "6"), (None, None, None), ("", " ", ""),
            ("A", "1 000", "n.d.")]
    raw = spark.createDataFrame(rows, "provinces string, y2019 string, y2020 string")
    norm = stays.normalize_stays(raw)
    assert sorted(norm.collect()) == sorted([("A", 1000, None), ("B ", 2, 3), ("A", 1000, None)])
    assert stays.unparsed_rows(norm).count() == 2
    long = stays.stays_long(norm).collect()
    assert len(long) == 6 and sum(1 for r in long if r.nuitees is None) == 2
    assert {r.year for r in long} == {"2019", "2020"}


def _capture(rid, payload, dest="A"):
    return (rid, dest, dt.datetime(2024, 1, 1), payload)


def test_weather_captures_flatten_and_quarantine(spark):
    # Made-up captures for the test, including a deliberately truncated payload.
    ok = {"daily": {"time": ["2024-01-01", "2024-01-02"], "temperature_2m_max": [20.0, None],
                    "temperature_2m_min": [10.0, 11.0], "precipitation_sum": [0.0, 1.5]}}
    empty = {"daily": {"time": [], "temperature_2m_max": [], "temperature_2m_min": [], "precipitation_sum": []}}
    ragged = {"daily": {"time": ["2024-01-01"], "temperature_2m_max": [], "temperature_2m_min": [1.0],
                        "precipitation_sum": [0.0]}}
    missing = {"daily": {"time": ["2024-01-01"], "temperature_2m_max": [1.0], "temperature_2m_min": [1.0]}}
    rows = [
        _capture(1, json.dumps(ok)), _capture(2, json.dumps(empty)), _capture(3, json.dumps(ragged)),
        _capture(4, None), _capture(5, json.dumps(ok)[:40]), _capture(6, json.dumps(missing)),
        _capture(7, '{"latitude": 1}'),
    ]
    daily, quarantined = weather.flatten_weather_responses(spark.createDataFrame(rows, WEATHER_RESPONSES))
    got = sorted((r.response_id, str(r.date), r.temp_max) for r in daily.collect())
    assert got == [(1, "2024-01-01", 20.0), (1, "2024-01-02", None)]
    reasons = {r.response_id: r.reason for r in quarantined.collect()}
    assert reasons == {3: "ragged_arrays", 4: "null_payload", 5: "invalid_json", 6: "missing_daily",
                       7: "missing_daily"}


def test_newest_capture_wins_per_day(spark):
    def cap(rid, fetched, tmax):
        payload = {"daily": {"time": ["2024-01-01"], "temperature_2m_max": [tmax],
                             "temperature_2m_min": [None], "precipitation_sum": [None]}}
        return (rid, "A", fetched, json.dumps(payload))

    rows = [cap(1, dt.datetime(2024, 1, 5), 10.0), cap(2, dt.datetime(2024, 1, 3), 30.0),
            cap(3, dt.datetime(2024, 1, 5), None)]
    daily, _ = weather.flatten_weather_responses(spark.createDataFrame(rows, WEATHER_RESPONSES))
    best = weather.newest_per_day(daily).collect()
    assert [(r.response_id, r.temp_max) for r in best] == [(3, None)]


def test_sentiment_rules(spark):
    lexicon = Lexicon({"good": 0.6, "bad": -0.5}, {"very": 1.5}, ("not",))
    texts = ["good", "very good", "not good", None, "nothing here", "not very good", "Good and bad"]
    df = spark.createDataFrame([(t,) for t in texts], "review_text string")
    got = {r.review_text: (r.polarity, r.sentiment) for r in score_reviews(df, lexicon).collect()}
    assert got["good"] == (0.6, "positive")
    assert got["very good"] == (0.9, "positive")
    assert got["not good"] == (-0.3, "negative")
    assert got[None] == (0.0, "neutral") and got["nothing here"] == (0.0, "neutral")
    assert got["not very good"] == (-0.45, "negative")
    assert abs(got["Good and bad"][0] - 0.05) < 1e-12 and got["Good and bad"][1] == "neutral"


def test_sentiment_band_is_exclusive(spark):
    from wayfarer.operators.sentiment import sentiment_label

    df = spark.createDataFrame([(0.11,), (0.1,), (-0.1,), (-0.11,)], "p double")
    assert [r.s for r in df.select(sentiment_label("p").alias("s")).collect()] == [
        "positive", "neutral", "neutral", "negative"]


def test_monthly_gaps_and_eligibility(spark):
    rows = [("A", dt.date(2024, 1, 10)), ("A", dt.date(2024, 6, 2)), ("B", dt.date(2024, 1, 1)),
            ("B", dt.date(2024, 5, 1)), ("B", None)]
    clean = spark.createDataFrame(rows, "destination string, travel_date date")
    monthly = forecast.monthly_demand(clean)
    a = [r.y for r in monthly.filter("destination = 'A'").orderBy("ds").collect()]
    assert a == [1, 0, 0, 0, 0, 1]
    eligible = {r.destination for r in forecast.eligible_series(monthly).collect()}
    assert eligible == {"A"}
    fut = forecast.future_months(monthly, 6).filter("destination = 'A'").orderBy("h").collect()
    assert fut[0].ds == dt.date(2024, 7, 1) and fut[-1].ds == dt.date(2024, 12, 1)


def _line_plus_season(spark, months=36):
    effect = [3, -1, 4, 1, -5, 9, 2, -6, 5, 3, -5, 8]
    start = dt.date(2020, 1, 1)
    rows = []
    for t in range(months):
        y, m = divmod(start.month - 1 + t, 12)
        rows.append(("A", dt.date(start.year + y, m + 1, 1), 100 + 2 * t + effect[m]))
    return spark.createDataFrame(rows, "destination string, ds date, y bigint"), effect


def test_seasonal_trend_continues_exact_line(spark):
    monthly, effect = _line_plus_season(spark)
    out = forecast.forecast_seasonal_trend(monthly, 6).orderBy("ds").collect()
    for h, r in enumerate(out, start=1):
        t = 35 + h
        expected = 100 + 2 * t + effect[(t) % 12]
        assert abs(r.yhat - expected) < 1e-9
        assert abs(r.yhat_upper - r.yhat_lower) < 1e-6


def test_seasonal_trend_matches_least_squares(spark):
    rng = np.random.default_rng(7)
    rows = [("A", dt.date(2020 + (t // 12), t % 12 + 1, 1), int(50 + t + rng.integers(0, 20))) for t in range(30)]
    monthly = spark.createDataFrame(rows, "destination string, ds date, y bigint")
    out = forecast.forecast_seasonal_trend(monthly, 6).orderBy("ds").collect()
    t = np.arange(30)
    X = np.column_stack([t] + [(t % 12 == m).astype(float) for m in range(12)])
    beta, *_ = np.linalg.lstsq(X, np.array([r[2] for r in rows], dtype=float), rcond=None)
    tf = np.arange(30, 36)
    Xf = np.column_stack([tf] + [(tf % 12 == m).astype(float) for m in range(12)])
    assert np.allclose([r.yhat for r in out], Xf @ beta, atol=1e-8)


def test_additive_model_continues_line_with_month_effect(spark):
    monthly, effect = _line_plus_season(spark)
    pdf = monthly.toPandas()
    from wayfarer.operators.forecast import z_value

    out = fit_predict_series(pdf["ds"], pdf["y"], 6, z_value(0.8))
    for h, (_, r) in enumerate(out.iterrows(), start=1):
        t = 35 + h
        expected = 100 + 2 * t + effect[t % 12]
        assert abs(r.yhat - expected) / expected < 0.01
        assert r.yhat_lower <= r.yhat <= r.yhat_upper


def test_standardize_values(spark):
    df = spark.createDataFrame([("a", 1.0, 5.0), ("b", 2.0, 5.0), ("c", 3.0, 5.0)], "client_id string, x double, k double")
    out = {r.client_id: (r.z_x, r.z_k) for r in segments.standardize_features(df, ["x", "k"]).collect()}
    assert out == {"a": (-1.0, 0.0), "b": (0.0, 0.0), "c": (1.0, 0.0)}


def test_kmeans_recovers_planted_groups_at_any_partitioning(spark):
    rng = np.random.default_rng(3)
    centres = [(0, 0), (10, 0), (0, 10), (10, 10)]
    rows = []
    for g, (cx, cy) in enumerate(centres):
        for i in range(40):
            rows.append((f"c{g}_{i:02d}", float(cx + rng.normal(0, 0.5)), float(cy + rng.normal(0, 0.5))))
    results = []
    for parts in (1, 5):
        z = spark.createDataFrame(rows, "client_id string, a double, b double").repartition(parts).persist()
        fitted = segments.fit_kmeans(z, 4, 42, ["a", "b"])
        assigned = {r.client_id: r.segment for r in segments.assign(z, fitted, ["a", "b"]).collect()}
        groups = {}
        for cid, seg in assigned.items():
            groups.setdefault(cid.split("_")[0], set()).add(seg)
        assert all(len(s) == 1 for s in groups.values()) and len({next(iter(s)) for s in groups.values()}) == 4
        results.append(sorted(map(tuple, np.round(fitted, 9))))
    assert results[0] == results[1]


def test_kmeans_result_is_a_fixed_point(spark):
    rng = np.random.default_rng(11)
    rows = [(f"c{i}", float(x), float(y)) for i, (x, y) in enumerate(rng.normal(size=(300, 2)))]
    z = spark.createDataFrame(rows, "client_id string, a double, b double").persist()
    fitted = segments.fit_kmeans(z, 4, 42, ["a", "b"])
    assigned = segments.assign(z, fitted, ["a", "b"]).join(z, "client_id")
    means = {r.segment: (r.ma, r.mb) for r in assigned.groupBy("segment").agg(
        F.avg("a").alias("ma"), F.avg("b").alias("mb")).collect()}
    assert len(means) == 4
    for j, (ma, mb) in means.items():
        assert abs(ma - fitted[j][0]) < 1e-9 and abs(mb - fitted[j][1]) < 1e-9


def test_additive_backtest_is_near_exact_on_line_plus_season(spark):
    from wayfarer.operators.additive import backtest_additive

    monthly, _ = _line_plus_season(spark, months=48)
    rows = backtest_additive(monthly, 6).collect()
    assert len(rows) == 6
    assert all(r.abs_pct_error is not None and r.abs_pct_error < 0.01 for r in rows)


def test_cutoff_drops_the_partial_last_month(spark):
    rows = [("A", dt.date(2024, 1, 10)), ("A", dt.date(2024, 7, 1)), ("A", dt.date(2024, 8, 1))]
    clean = spark.createDataFrame(rows, "destination string, travel_date date")
    full = forecast.monthly_demand(clean).agg(F.max("ds")).first()[0]
    cut = forecast.monthly_demand(clean, cutoff=dt.date(2024, 8, 1)).agg(F.max("ds")).first()[0]
    assert (full, cut) == (dt.date(2024, 8, 1), dt.date(2024, 7, 1))


def test_kmeans_refuses_fewer_distinct_points_than_k(spark):
    import pytest

    z = spark.createDataFrame([("a", 1.0), ("b", 1.0), ("c", 2.0)], "client_id string, x double")
    with pytest.raises(ValueError):
        segments.fit_kmeans(z, 3, 42, ["x"])


def test_kmeans_is_left_to_keep_its_own_vectors(spark, monkeypatch):
    kept, fit = [], segments.KMeans.fit
    monkeypatch.setattr(segments.KMeans, "fit", lambda self, points: kept.append(points.storageLevel.useMemory) or fit(self, points))
    z = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 9.0)], "client_id string, x double").persist()
    assert sorted(c[0] for c in segments.fit_kmeans(z, 2, 42, ["x"])) == [1.5, 9.0]
    assert kept == [False]
