"""Properties of the cleaning, join and series operators on generated rows."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wayfarer.operators import bookings, forecast, weather
from wayfarer.sources.schemas import RESERVATIONS_RAW, WEATHER_RAW

AT = dt.datetime(2024, 1, 1)
T0 = dt.datetime(2024, 1, 1)

ids = st.sampled_from([f"R{i}" for i in range(6)])
dests = st.sampled_from(["A", "a", "B", " A", None])
dates = st.sampled_from(["2024-01-05", "2024-02-10", "2024-02-29", "2024-02-30", "n/a", None])
ints = st.sampled_from([1, 2, 3, 0, -1, None])
prices = st.sampled_from([100.0, 250.5, 0.0, -3.0, float("nan"), None])

booking_rows = st.lists(
    st.tuples(ids, st.just("C1"), dests, dates, dates, ints, ints, prices, prices,
              st.sampled_from(["FR", "fr", None]), st.sampled_from([30, None]),
              st.integers(0, 5).map(lambda h: T0 + dt.timedelta(hours=h))),
    min_size=0, max_size=25,
)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _rows(df):
    return sorted((tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in df.collect()), key=repr)


@SETTINGS
@given(rows=booking_rows, parts=st.integers(1, 4))
def test_cleaning_ignores_partitioning_and_is_idempotent(spark, rows, parts):
    raw = spark.createDataFrame(rows, RESERVATIONS_RAW)
    once = bookings.clean_reservations(raw, AT)
    assert _rows(once) == _rows(bookings.clean_reservations(raw.repartition(parts), AT))
    ids_once = [r.reservation_id for r in once.collect()]
    assert len(ids_once) == len(set(ids_once))
    # Cleaning the landed form of clean rows again changes nothing.
    relanded = once.select(
        *[F.date_format(c, "yyyy-MM-dd").alias(c) if c in ("booking_date", "travel_date") else F.col(c)
          for c in bookings.RAW_COLUMNS]
    )
    again = bookings.clean_reservations(relanded, AT)
    assert _rows(again) == _rows(once)


@SETTINGS
@given(rows=booking_rows)
def test_weather_join_keeps_every_booking_and_series_sum_to_dated(spark, rows):
    clean = bookings.clean_reservations(spark.createDataFrame(rows, RESERVATIONS_RAW), AT)
    w = spark.createDataFrame(
        [("2024-01-05", 20.0, 10.0, 0.0, "A"), ("2024-01-05", 19.0, 9.0, 1.0, "A"), ("2024-02-10", 15.0, 5.0, None, "B")],
        WEATHER_RAW,
    )
    enriched = weather.enrich_with_weather(clean, weather.clean_weather(w))
    assert enriched.count() == clean.count()
    assert enriched.select("reservation_id").distinct().count() == clean.count()
    monthly = forecast.monthly_demand(clean)
    dated = clean.filter(F.col("travel_date").isNotNull()).count()
    assert (monthly.agg(F.sum("y")).first()[0] or 0) == dated
