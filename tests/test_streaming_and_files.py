"""Streams survive stops and replays; CSV round trips keep text intact; the
generator's draws follow their distributions at any partitioning."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from wayfarer.functions import draws
from wayfarer.operators import bookings
from wayfarer.plans import generator
from wayfarer.plans.reviews import export_reviews_csv, read_reviews_csv
from wayfarer.sources.schemas import RESERVATIONS_RAW
from wayfarer.streaming import reservations as stream
from wayfarer.streaming.sinks import read_batches

T0 = dt.datetime(2024, 1, 1, 8, 0)


def _row(rid, total, minutes, dest="A", travel="2024-03-01"):
    return (rid, "CLI1", dest, "2024-02-01", travel, 2, 2, 100.0, total, "FR", 30,
            T0 + dt.timedelta(minutes=minutes))


def test_clean_stream_restarts_without_loss_or_repeats(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, target, checkpoint, monthly = (os.path.join(work, x) for x in ("landing", "t", "cp", "m"))
    first = [_row("R1", 100.0, 0), _row("R2", -1.0, 1), _row("R3", 50.0, 2), _row("R1", 90.0, 3)]
    second = [_row("R1", 80.0, 10), _row("R2", 70.0, 11), _row("R4", 60.0, 12, travel=None)]
    spark.createDataFrame(first, RESERVATIONS_RAW).coalesce(1).write.parquet(os.path.join(landing, "part1"))
    stream.start_clean_reservations(spark, landing + "/*", target, checkpoint, monthly).awaitTermination()
    spark.createDataFrame(second, RESERVATIONS_RAW).coalesce(1).write.parquet(os.path.join(landing, "part2"))
    # A restart from the same checkpoint picks up only the new file.
    stream.start_clean_reservations(spark, landing + "/*", target, checkpoint, monthly).awaitTermination()
    got = {r.reservation_id: r.total_price for r in stream.curated_table(spark, target).collect()}
    assert got == {"R1": 100.0, "R2": 70.0, "R3": 50.0, "R4": 60.0}
    months = stream.monthly_table(spark, monthly).collect()
    assert [(r.destination, r.ds, r.y) for r in months] == [("A", dt.date(2024, 3, 1), 3)]


def test_a_batch_stopped_after_its_write_is_not_repeated(spark, monkeypatch):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, target, checkpoint = (os.path.join(work, x) for x in ("landing", "t", "cp"))
    store = stream.store_batch

    def stopped(*args):
        store(*args)
        raise RuntimeError("stopped before the batch was marked as done")

    def land(name, rows):
        spark.createDataFrame(rows, RESERVATIONS_RAW).coalesce(1).write.parquet(os.path.join(landing, name))

    land("part1", [_row("R1", 100.0, 5), _row("R2", 20.0, 1)])
    monkeypatch.setattr(stream, "store_batch", stopped)
    with pytest.raises(StreamingQueryException):
        stream.start_clean_reservations(spark, landing + "/*", target, checkpoint).awaitTermination()
    monkeypatch.setattr(stream, "store_batch", store)
    stream.start_clean_reservations(spark, landing + "/*", target, checkpoint).awaitTermination()
    land("part2", [_row("R1", 5.0, 0), _row("R3", 6.0, 9)])  # R1 was received earlier, but lands after it was emitted
    stream.start_clean_reservations(spark, landing + "/*", target, checkpoint).awaitTermination()
    rows = read_batches(spark, target).collect()
    assert sorted((r.reservation_id, r.total_price) for r in rows) == [("R1", 100.0), ("R2", 20.0), ("R3", 6.0)]


def test_stream_matches_batch_cleaning(spark):
    rows = [_row(f"R{i % 7}", float(10 + i), i) for i in range(30)] + [_row("R9", 0.0, 40)]
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(work, "landing")
    df = spark.createDataFrame(rows, RESERVATIONS_RAW)
    # Rows land in arrival order: three files, one after the other.
    for i, (lo, hi) in enumerate([(0, 10), (10, 20), (20, 60)]):
        part = df.filter((F.minute("received_at") >= lo) & (F.minute("received_at") < hi))
        part.coalesce(1).write.parquet(os.path.join(landing, f"part{i}"))
    query = stream.start_clean_reservations(
        spark, landing + "/*", os.path.join(work, "t"), os.path.join(work, "cp"), max_files_per_trigger=1
    )
    query.awaitTermination()
    streamed = {r.reservation_id: r.total_price for r in stream.curated_table(spark, os.path.join(work, "t")).collect()}
    expected = {r.reservation_id: r.total_price for r in bookings.earliest_valid_versions(df).collect()}
    assert streamed == expected


def test_reviews_csv_round_trip_keeps_text(spark):
    # Made-up review texts with the characters a CSV writer must protect.
    texts = ['Comma, and "quotes"', "Inner\nnewline kept", "\ttab and trailing spaces  ",
             "  leading spaces", "no break space", "Accents éàü and emoji 🏨", '""', " "]
    df = spark.createDataFrame([(t, 4.0, len(t)) for t in texts], "review_text string, rating double, review_length int")
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "csv")
    export_reviews_csv(df, path)
    back = read_reviews_csv(spark, path).collect()
    assert sorted(r.review_text for r in back) == sorted(texts)


def test_generator_distributions_and_partition_independence(spark):
    dest = spark.createDataFrame(
        [("Peak", 400.0, 3, [6, 7, 8]), ("Calm", 200.0, 1, [1])],
        "name string, base_price double, popularity_weight int, peak_months array<int>",
    )
    n = 20000
    out = generator.generate_reservations(dest, n, seed=7)
    stats = out.agg(
        F.avg((F.col("destination") == "Peak").cast("double")).alias("peak_dest"),
        F.min("duration_nights").alias("min_n"), F.max("duration_nights").alias("max_n"),
        F.min("client_age").alias("min_age"), F.max("client_age").alias("max_age"),
        F.min(F.datediff(F.to_date("travel_date"), F.to_date("booking_date"))).alias("min_lead"),
        F.max(F.datediff(F.to_date("travel_date"), F.to_date("booking_date"))).alias("max_lead"),
        F.countDistinct("reservation_id").alias("ids"),
        F.avg("duration_nights").alias("mean_n"),
        F.avg((F.col("n_travelers") == 2).cast("double")).alias("pairs"),
    ).first()
    assert abs(stats.peak_dest - 0.75) < 0.02
    assert 1 <= stats.min_n and stats.max_n <= 14 and abs(stats.mean_n - 4.5) < 0.15
    assert stats.min_age >= 18 and stats.max_age <= 75
    assert stats.min_lead >= 1 and stats.max_lead <= 180 and stats.ids == n
    assert abs(stats.pairs - 0.40) < 0.02
    peak = out.filter("destination = 'Peak'").select(F.month(F.to_date("travel_date")).isin(6, 7, 8).alias("p"))
    share = peak.agg(F.avg(F.col("p").cast("double"))).first()[0]
    # June to August hold 430 of the 1674 days from 2022-01-01 to 2026-08-01.
    # A peak day is always accepted, another with probability 1/3, for up to
    # five tries, the fifth kept regardless.
    p = 430 / 1674
    r = 2 * (1 - p) / 3
    expected = p * (1 - r**5) / (1 - r)
    assert abs(share - expected) < 0.015
    again = generator.generate_reservations(dest.repartition(3), n, seed=7).repartition(7)
    assert again.exceptAll(out).count() == 0


def test_weighted_ranges_cover_every_draw_once(spark):
    rows = [(f"P{i}", (i * 7919) % 100) for i in range(3000)] + [("huge", 50_000), ("none", None), ("less", -3)]
    ranges = draws.weighted_ranges(spark.createDataFrame(rows, "name string, w int"), "name", "w", 500).collect()
    spans = sorted({(r.low, r.high, r.name) for r in ranges})
    assert spans[0][0] == 0 and spans[-1][1] == 1 and all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
    weights = {name: w for name, w in rows if w and w > 0}
    total = sum(weights.values())
    assert {name for _, _, name in spans} == set(weights)
    assert all(abs(high - low - weights[name] / total) < 1e-12 for low, high, name in spans)
    for r in ranges:
        assert r.low * 500 < r.slot + 1 and r.high * 500 >= r.slot
    assert len(ranges) <= len(weights) + 500


def test_review_stream_equals_batch_scoring(spark):
    from tests.conftest import data_root
    from wayfarer.plans.reviews import reviews_sentiment
    from wayfarer.streaming.reviews import stream_reviews_sentiment

    root = data_root("sf0.01")
    streamed = stream_reviews_sentiment(spark, root)
    batch = reviews_sentiment(spark, root).drop("ingested_at").select(*streamed.columns)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def _land(spark, rows, folder):
    spark.createDataFrame(rows, RESERVATIONS_RAW).coalesce(1).write.parquet(folder)


def test_watermark_drops_rows_later_than_the_bound(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, target, cp = (os.path.join(work, x) for x in ("landing", "t", "cp"))
    def at(h, m=0):
        return dt.datetime(2024, 1, 1, h, m)

    first = [_row("R1", 10.0, 0)[:11] + (at(10, 5),), _row("R2", 10.0, 0)[:11] + (at(12, 40),)]
    _land(spark, first, os.path.join(landing, "p1"))
    stream.start_bookings_watermarked(spark, landing + "/*", target, cp).awaitTermination()
    # The watermark is now 12:40 - 2h = 10:40: a row at 07:00 is too late, one at 11:30 is not.
    second = [_row("R3", 10.0, 0)[:11] + (at(7, 0),), _row("R4", 10.0, 0)[:11] + (at(11, 30),),
              _row("R5", 10.0, 0)[:11] + (at(16, 0),)]
    _land(spark, second, os.path.join(landing, "p2"))
    stream.start_bookings_watermarked(spark, landing + "/*", target, cp).awaitTermination()
    got = {(r.window_start.hour, r.n_rows) for r in read_batches(spark, target).collect()}
    assert (10, 1) in got and (11, 1) in got
    assert all(h != 7 for h, _ in got)


def test_daily_arrivals_survive_restart_without_double_counting(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, target, cp = (os.path.join(work, x) for x in ("landing", "t", "cp"))
    _land(spark, [_row("R1", 10.0, 0), _row("R2", -1.0, 60 * 30)], os.path.join(landing, "p1"))
    stream.start_daily_arrivals(spark, landing + "/*", target, cp).awaitTermination()
    # A late row for the first day, and a repeated row, land after the restart.
    _land(spark, [_row("R3", 10.0, 5), _row("R1", 10.0, 0)], os.path.join(landing, "p2"))
    stream.start_daily_arrivals(spark, landing + "/*", target, cp).awaitTermination()
    got = sorted((r.window_start, r.n_rows, r.n_valid) for r in stream.latest_complete_result(spark, target).collect())
    assert got == [(dt.datetime(2024, 1, 1), 3, 3), (dt.datetime(2024, 1, 2), 1, 0)]
