"""Inputs that nearly follow the rules. All values are made up for the tests."""

import datetime as dt
import json

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from wayfarer.functions.dates import parse_iso_date
from wayfarer.functions.text import fold_name
from wayfarer.operators import stays, weather
from wayfarer.operators.additive import fit_predict_series
from wayfarer.operators.sentiment import Lexicon, polarity


def test_day_with_line_end_is_no_date(spark):
    df = spark.createDataFrame([("2024-01-05",), ("2024-01-05\n",)], "d string")
    assert [r[0] for r in df.select(parse_iso_date("d")).collect()] == [dt.date(2024, 1, 5), None]


def test_accents_as_combining_marks_fold_away(spark):
    df = spark.createDataFrame([("A\u00eft Vensar",), ("Ai\u0308t Vensar",)], "n string")
    assert {r[0] for r in df.select(fold_name("n")).collect()} == {"ait vensar"}


def test_small_lexicon_weights_count(spark):
    df = spark.createDataFrame([("fine",), ("odd fine",)], "t string")
    lexicon = Lexicon({"fine": 0.1049, "odd": 0.004})
    got = [r[0] for r in df.select(polarity("t", lexicon)).collect()]
    assert got == pytest.approx([0.1049, 0.05445])


def _captures(spark, payloads):
    rows = [(i, "Here", dt.datetime(2024, 1, 2), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "response_id long, destination string, fetched_at timestamp, payload string")


def test_captures_with_more_than_one_object_are_set_aside(spark):
    daily = {"time": ["2024-01-01"], "temperature_2m_max": [20.5], "temperature_2m_min": [9], "precipitation_sum": ["n/a"]}
    good = json.dumps({"daily": daily})
    rows, aside = weather.flatten_weather_responses(_captures(spark, [good, good + good, good + " garbage }", good + "," + good, good + " "]))
    assert {(r.response_id, r.reason) for r in aside.collect()} == {(1, "invalid_json"), (2, "invalid_json"), (3, "invalid_json")}
    assert {(r.response_id, r.temp_max, r.temp_min, r.precipitation) for r in rows.collect()} == {(0, 20.5, 9.0, None), (4, 20.5, 9.0, None)}


def test_year_columns_with_and_without_letter(spark):
    df = spark.createDataFrame([("Here", "1 234", "5")], "provinces string, `2012` string, y2013 string")
    long = stays.stays_long(stays.normalize_stays(df))
    assert {tuple(r) for r in long.collect()} == {("Here", "2012", 1234), ("Here", "2013", 5)}
    with pytest.raises(ValueError):
        stays.normalize_stays(df.select("provinces"))


@pytest.mark.parametrize("months", [13, 18, 23, 36])
def test_line_plus_month_effect_continues(months):
    effect = np.array([0, 5, 9, 20, 30, 45, 80, 90, 40, 20, 10, 2])
    at = np.arange(months + 6)
    series = 500 + 4 * at + effect[at % 12]
    days = pd.Series(pd.date_range("2022-01-01", periods=months, freq="MS"))
    got = fit_predict_series(days, pd.Series(series[:months]), 6, 1.28)["yhat"]
    assert np.allclose(got, series[months:], rtol=0.01)
