"""Repaired bookings, on a few rows made up by hand."""

import datetime as dt

from tests.conftest import data_root
from wayfarer.plans import bookings, repairs
from wayfarer.sources.files import new_work_path

RAW = (
    "reservation_id string, client_id string, destination string, booking_date string, travel_date string, duration_nights int, "
    "n_travelers int, price_per_night double, total_price double, nationality string, client_age int, received_at timestamp"
)


def row(rid, place="Aït Vensar", booked="2024-01-01", travel="2024-02-01", nights=2, guests=2, price=10.0, total=23.0):
    return (rid, "C", place, booked, travel, nights, guests, price, total, "FR", 30, dt.datetime(2024, 1, 2))


def test_each_kind_of_repair_and_its_flag(spark):
    rows = [
        row("fine"),
        row("place", place=" ait VENSAR\t"),
        row("two names", place="ORAN"),
        row("date", travel="29/02/2024"),
        row("no date", travel="30/02/2024"),
        row("total", total=None, price=0.35, nights=1, guests=1 + 2),
        row("half cent", total=float("nan"), price=0.1, nights=1, guests=2),
        row("lost", total=-1.0, price=float("inf")),
        row("huge", total=None, nights=2**31 - 1, guests=2**31 - 1),
        # Equal after repair, and each needed another one: no flag holds for all of them.
        row("both", place="ait vensar"),
        row("both", booked="01/01/2024"),
    ]
    names = spark.createDataFrame([("Aït Vensar",), ("Oran",), ("Orán",)], "name string")
    found = {r.reservation_id: r for r in repairs.repaired_bookings(spark.createDataFrame(rows, RAW), names).collect()}
    flags = {k: tuple(r[f] for f in repairs.FLAGS) for k, r in found.items()}
    no = (False, False, False)
    assert flags == {
        "fine": no, "place": (True, False, False), "two names": no, "date": (False, True, False), "no date": no,
        "total": (False, False, True), "half cent": (False, False, True), "both": no,
    }
    assert found["place"].destination == "Aït Vensar" and found["two names"].destination == "ORAN"
    assert found["date"].travel_date == dt.date(2024, 2, 29) and found["no date"].travel_date is None
    assert found["total"].total_price == 0.46 and found["half cent"].total_price == 0.12  # 0.455 and 0.115


def test_written_repairs_hold_all_clean_bookings(spark):
    root, path = data_root("sf0.001"), new_work_path(spark, "repaired")
    report = repairs.run_repair_reservations(spark, root, path)
    clean = bookings.clean_reservations(spark, root)
    assert clean.join(spark.read.parquet(path), "reservation_id", "left_anti").count() == 0
    assert report["recovered"] == report["row_count"] - clean.count() > 0
