"""Edge cases of the cleaning rules on small hand-built rows."""

import datetime as dt

from wayfarer.operators import bookings, reviews, weather
from wayfarer.sources.schemas import RESERVATIONS_RAW, REVIEWS_RAW, WEATHER_RAW

AT = dt.datetime(2024, 1, 1)
T0 = dt.datetime(2024, 1, 1, 12, 0)


def booking(rid, dest="Tazroumt", booked="2024-02-28", travel="2024-03-01", nights=2, party=2,
            price=100.0, total=250.0, nat="FR", age=30, received=T0, client="CLI1"):
    return (rid, client, dest, booked, travel, nights, party, price, total, nat, age, received)


def test_dates_lead_time_and_validity(spark):
    rows = [
        booking("R1"),
        booking("R2", booked="2024-03-04"),  # booked three days after travel
        booking("R3", booked="n/a"),
        booking("R4", booked="2024-02-30"),
        booking("R5", booked="28/02/2024"),
        booking("R6", dest=None),
        booking("R7", total=0.0),
        booking("R8", total=-3.0),
        booking("R9", total=None),
        booking("R10", total=float("nan")),
        booking("R11", nights=0),
        booking("R12", party=None),
    ]
    out = {r.reservation_id: r for r in bookings.clean_reservations(
        spark.createDataFrame(rows, RESERVATIONS_RAW), AT).collect()}
    assert set(out) == {"R1", "R2", "R3", "R4", "R5"}
    assert out["R1"].lead_time_days == 2
    assert out["R2"].lead_time_days == -3
    for rid in ("R3", "R4", "R5"):
        assert out[rid].booking_date is None and out[rid].lead_time_days is None
    assert out["R1"].ingested_at == AT


def test_duplicate_ids_keep_first_valid_copy(spark):
    rows = [booking("R1", total=t) for t in (-5.0, 120.0, 100.0)]
    out = bookings.clean_reservations(spark.createDataFrame(rows, RESERVATIONS_RAW), AT).collect()
    assert [r.total_price for r in out] == [100.0]


def test_quarantine_reasons_in_rule_order(spark):
    rows = [booking("A", dest=None, total=0.0), booking("B", total=float("nan")), booking("C", nights=-1),
            booking("D", party=0), booking("E")]
    out = {r.reservation_id: r.reason for r in bookings.quarantine_reservations(
        spark.createDataFrame(rows, RESERVATIONS_RAW)).collect()}
    assert out == {"A": "missing_destination", "B": "bad_total_price", "C": "bad_duration", "D": "bad_travelers"}


def test_latest_version_merge_is_batch_independent(spark):
    t1, t2 = T0, T0 + dt.timedelta(days=3)
    rows = [booking("R1", total=100.0, received=t1), booking("R1", total=150.0, received=t2),
            booking("R1", total=-1.0, received=t2 + dt.timedelta(days=1))]
    df = spark.createDataFrame(rows, RESERVATIONS_RAW)
    whole = bookings.latest_valid_versions(df).collect()
    first = bookings.latest_valid_versions(df.filter(df.received_at <= t1))
    merged = bookings.latest_valid_versions(first.unionByName(df.filter(df.received_at > t1))).collect()
    assert [r.total_price for r in whole] == [150.0] == [r.total_price for r in merged]


def test_reviews_trim_length_rating_and_case(spark):
    rows = [
        ("  0123456789  ", 4.0),  # 10 characters after trimming
        ("01234567890", 4.0),  # 11 characters
        ("Nice stay here", 0.0), ("Nice stay here", 6.0), ("Nice stay here", None),
        ("Great riad ok", 1.0), ("Great riad ok", 5.0),
        ("  Same text again", 3.0), ("Same text again  ", 2.0),
        ("Case Matters Here", 4.5), ("case matters here", 4.0),
        ("\tTabbed text here", 3.0),
        ("NaN rated text", float("nan")),
    ]
    out = {r.review_text: r for r in reviews.clean_reviews(spark.createDataFrame(rows, REVIEWS_RAW), AT).collect()}
    assert "0123456789" not in out and "01234567890" in out
    assert out["Great riad ok"].rating == 1.0
    assert out["Same text again"].rating == 2.0
    assert out["Case Matters Here"].rating == 4.5 and "case matters here" in out
    assert "\tTabbed text here" in out
    assert "Nice stay here" not in out and "NaN rated text" not in out
    assert out["01234567890"].review_length == 11


def test_weather_keeps_null_min_and_drops_null_max(spark):
    rows = [
        ("2024-01-01", None, 1.0, 0.0, "A"),
        ("2024-01-02", 20.0, None, None, "A"),
        ("2024-01-03", 21.0, 5.0, 0.0, "A"), ("2024-01-03", 19.0, 6.0, 1.0, "A"),
        ("2023-13-01", 18.0, 2.0, 0.0, "A"), ("bad", 17.0, 2.0, 0.0, "A"),
        ("2024-01-03", 25.0, 5.0, 0.0, "a"),
        ("2024-01-04", 25.0, 5.0, 0.0, None),
    ]
    out = weather.clean_weather(spark.createDataFrame(rows, WEATHER_RAW)).collect()
    by_key = {(str(r.date), r.destination): r for r in out}
    assert ("2024-01-01", "A") not in by_key
    assert by_key[("2024-01-02", "A")].temp_min is None
    assert by_key[("2024-01-03", "A")].temp_max == 19.0
    assert by_key[("None", "A")].temp_max == 17.0
    assert ("2024-01-03", "a") in by_key
    assert len(out) == 4


def test_weather_join_exact_keys_and_match_rate(spark):
    from pyspark.sql import functions as F

    rows = [booking("R1", dest="Fes"), booking("R2", dest="Fès"), booking("R3", dest="Fès", travel=None)]
    clean = bookings.clean_reservations(spark.createDataFrame(rows, RESERVATIONS_RAW), AT)
    w = spark.createDataFrame([("2024-03-01", 20.0, 10.0, 0.0, "Fès")], WEATHER_RAW)
    enriched = weather.enrich_with_weather(clean, weather.clean_weather(w))
    got = {r.reservation_id: r.temp_max for r in enriched.collect()}
    assert got == {"R1": None, "R2": 20.0, "R3": None}
    rate = weather.match_rate(enriched).first()
    assert (rate.matched, rate.total, rate.pct) == (1, 3, 33.3)
    empty = weather.match_rate(enriched.filter(F.lit(False))).first()
    assert (empty.matched, empty.total, empty.pct) == (0, 0, None)
