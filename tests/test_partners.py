"""Groups published to partners, on a few rows made up by hand."""

import datetime as dt

from tests.conftest import data_root
from wayfarer.plans import bookings, partners
from wayfarer.sources.files import new_work_path

SCHEMA = "destination string, travel_date date, nationality string, client_age int, client_id string, duration_nights int, n_travelers int"


def test_small_groups_are_put_together_until_they_hold_enough_clients(spark):
    def stay(client, nationality, age, day=1, place="A"):
        return (place, day and dt.date(2024, 1, day), nationality, age, client, 2, 3)

    rows = [stay("a", "FR", 31), stay("b", "FR", 39), stay("b", "FR", 30, day=9)]  # level 1
    rows += [stay("a", "FR", 40), stay("c", "FR", 999)]  # level 2
    rows += [stay("d", None, 40), stay("e", "ES", 40)]  # level 3
    rows += [stay("f", "FR", 30, place="B")] * 5 + [stay("g", "FR", 31, day=None)]  # one client, and an undated stay
    found = partners.publishable(partners.client_groups(spark.createDataFrame(rows, SCHEMA)), least=2)
    got = sorted(tuple(r) for r in found.collect())
    month = dt.date(2024, 1, 1)
    assert got == [(1, "A", month, "FR", 30, 2, 3, 18), (2, "A", month, "FR", None, 2, 2, 12), (3, "A", month, None, None, 2, 2, 12)]


def test_export_reports_what_stays_unpublished(spark):
    root, path = data_root("sf0.001"), new_work_path(spark, "partners")
    left = partners.run_anonymous_bookings_export(spark, root, path)
    shown = spark.read.csv(path, header=True, inferSchema=True)
    assert shown.where("n_clients < 10").count() == 0
    assert left + shown.agg({"n_bookings": "sum"}).first()[0] == bookings.clean_reservations(spark, root).where("travel_date is not null").count()
