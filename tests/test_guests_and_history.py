"""Versions, occupancy, returns, advice and learned opinions on a few rows made up by hand."""

import datetime as dt

from wayfarer.operators import bookings as ops
from wayfarer.plans import bookings, enrichment, guests, history, lexicon, reviews
from wayfarer.sources.files import new_work_path

RAW = (
    "reservation_id string, client_id string, destination string, booking_date string, travel_date string, duration_nights int, "
    "n_travelers int, price_per_night double, total_price double, nationality string, client_age int, received_at timestamp"
)


def booking(rid, client="C", place="A", travel="2024-01-30", nights=2, guests=1, price=10.0, total=20.0, at=1):
    return (rid, client, place, "2024-01-01", travel, nights, guests, price, total, "FR", 30, dt.datetime(2024, 1, 1) + dt.timedelta(hours=at))


def test_values_that_return_start_new_versions(spark):
    nan = float("nan")
    rows = [
        booking("R", total=20.0, at=1),
        booking("R", total=20.0, at=2),  # no change
        booking("R", total=-1.0, at=3),  # invalid: neither makes nor ends a version
        booking("R", total=30.0, at=40),
        booking("R", total=50.0, at=40),  # received at once with the row above
        booking("R", total=20.0, at=80),
        booking("R", total=20.0, at=200),
        booking("N", price=nan, at=1),
        booking("N", price=nan, at=30),
        booking("N", price=None, at=60),
        booking("N", price=None, at=61),
    ]
    made = history.booking_versions(spark.createDataFrame(rows[::-1], RAW))
    start = dt.datetime(2024, 1, 1)
    got = {(r.reservation_id, r.version): (r.total_price, *[t and (t - start).total_seconds() / 3600 for t in (r.valid_from, r.valid_to)]) for r in made.collect()}
    assert got == {("R", 1): (20.0, 1, 40), ("R", 2): (30.0, 40, 80), ("R", 3): (20.0, 80, None), ("N", 1): (20.0, 1, 60), ("N", 2): (20.0, 60, None)}
    assert {r.version for r in history.as_of(made, "2024-01-02 16:00:00").where("reservation_id = 'R'").collect()} == {2}


def test_last_versions_are_the_latest_bookings(spark):
    rows = [booking(f"R{i % 7}", total=float(10 + i % 3), guests=1 + i % 2, at=i * 5 % 11) for i in range(40)]
    raw = spark.createDataFrame(rows, RAW)
    details = ["reservation_id", *history.DETAILS]
    last = history.booking_versions(raw).where("valid_to is null").select(*details)
    latest = bookings.curated_view(ops.latest_valid_versions(raw)).select(*details)
    assert sorted(map(str, last.collect())) == sorted(map(str, latest.collect()))


def clean(spark, rows):
    return ops.clean_reservations(spark.createDataFrame(rows, RAW))


def test_nights_run_over_the_month_end_and_gaps_have_no_row(spark):
    rows = [booking("1", nights=3, guests=2), booking("2", travel="2024-01-31", nights=1, guests=4), booking("3", travel="2024-02-05", nights=1), booking("4", travel="n/a")]
    got = [(r.night.isoformat(), r.bookings, r.guests) for r in guests.occupancy(clean(spark, rows)).orderBy("night").collect()]
    assert got == [("2024-01-30", 1, 2), ("2024-01-31", 2, 6), ("2024-02-01", 1, 2), ("2024-02-05", 1, 1)]


def test_returns_count_months_between_stays(spark):
    days = ["2024-01-31", "2024-02-01", "2024-02-01", "2024-12-01"]
    rows = [booking(str(i), travel=day) for i, day in enumerate(days)] + [booking("x", client="D"), booking("y", place="B")]
    got = {(r.destination, r.months): (r.n_returns, round(r.share, 6)) for r in guests.return_intervals(clean(spark, rows)).collect()}
    assert got == {("A", m): (1, 0.333333) for m in (0, 1, 10)}


def test_advice_follows_clients_with_the_same_places(spark):
    known = {"c1": "AB", "c2": "ABC", "c3": "A", "c4": "D", "c5": "ABCD"}
    rows = [booking(c + p + str(i), client=c, place=p) for c, places in known.items() for p in places for i in range(3 if c == "c3" else 1)]
    rows += [booking("u", client="c9", place="unlisted")]
    places = spark.createDataFrame([(4, "A"), (3, "B"), (2, "C"), (1, "D")], "destination_id long, name string")
    got = {}
    for r in guests.recommend(clean(spark, rows), places).orderBy("client_id", "rank").collect():
        got.setdefault(r.client_id, []).append((r.name, r.score))
    want = {}
    for c, own in known.items():
        holders = {p: {x for x, of in known.items() if p in of} for p in "ABCD"}
        scores = {b: sum(len(holders[a] & holders[b]) / (len(holders[a]) * len(holders[b])) ** 0.5 for a in own) for b in set("ABCD") - set(own)}
        best = sorted(((-round(s, 6), "DCBA".index(b), b) for b, s in scores.items()))[:3]
        want[c] = [(b, -s) for s, _, b in best if s < 0]
    assert got == {c: advice for c, advice in want.items() if advice}


def test_learned_lexicon_scores_reviews(spark):
    rows = [(f"the room was lovely number {'x' * i}", 5.0) for i in range(30)] + [(f"Awful, AWFUL room number {'y' * i}", 1.0) for i in range(30)]
    rated = spark.createDataFrame(rows, "review_text string, rating double")
    words = lexicon.learn_lexicon(rated)
    found = {r.word: r for r in words.collect()}
    assert found["awful"].n_reviews == 30 and found["awful"].weight == -1 and found["lovely"].weight == 1
    assert found["room"].weight == found["number"].weight == 0
    table = lexicon.write_lexicon(words, new_work_path(spark, "lexicon"))
    scored = {r.rating: r.sentiment for r in reviews._scored(rated, table).collect()}
    assert scored == {5.0: "positive", 1.0: "negative"}
    same = lexicon.learn_lexicon(rated.limit(1)).collect()
    assert all(r.z_score == 0 and r.weight == 0 for r in same)


def test_a_season_alone_explains_nothing(spark):
    def months(extra):
        rows = []
        for year in (2022, 2023, 2024):
            for m in (1, 7):
                warm = float((year * 7 + m) % 5)
                rows.append(("A", dt.date(year, m, 1), int(10 + 2 * warm + extra * (m == 1)), 10.0 * m + warm, 3.0))
        rows += [("B", dt.date(2022, 1, 1), 5, 1.0, 1.0), ("C", dt.date(2022, 1, 1), 5, None, 1.0)]
        return spark.createDataFrame(rows, "destination string, ds date, y long, avg_temp_max double, total_precipitation double")

    for extra in (0, 500):
        got = {r.destination: r for r in enrichment.weather_correlation(months(extra)).collect()}
        assert set(got) == {"A", "B"}
        assert abs(got["A"].temp_correlation - 1) < 1e-9 and got["A"].rain_correlation is None
        assert got["B"].n_months == 1 and got["B"].temp_correlation is None
