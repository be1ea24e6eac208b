"""A rebuild from small exports, with rows made up for the test."""

import os
import tempfile

from wayfarer.plans import guests, rebuild

STAYS = 'provinces;2012;y2013\n"Aït Vensar";4 558;n.d.\nOrmel;"1 000";12\n;5;6\n'
WEATHER = "date,temp_max,temp_min,precipitation,destination\n2024-01-05,20.5,10,0,Ormel\n2024-01-05,20.5,10,0,Ormel\n"
REVIEWS = 'Review,Rating\n" A ""good"" room,\nwith a view",5\nshort,4\n'
COLUMNS = "reservation_id,client_id,destination,booking_date,travel_date,duration_nights,n_travelers,price_per_night,total_price,nationality,client_age,received_at"


def folder():
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [f"R{i},C{i % 9},Ormel,2024-01-01,2024-0{1 + i % 8}-05,2,1,10.5,{10 + i},FR,30,2024-01-01T10:00:00.123456Z" for i in range(40)]
    texts = {"stays_raw": STAYS, "weather_raw": WEATHER, "reviews_raw": REVIEWS, "reservations_raw": "\n".join([COLUMNS, *rows, "X,C,,,,,,,,,,"]) + "\n"}
    for name, text in texts.items():
        with open(os.path.join(path, f"{name}.csv"), "w", encoding="utf-8") as out:
            out.write(text)
    return path


def test_rebuild_writes_all_tables_and_reports_read_them(spark):
    exports, warehouse = folder(), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = {r.table_name: (r.row_count, r.control_total) for r in rebuild.rebuild_tables(spark, exports, warehouse).collect()}
    assert first["reservations"] == (40, sum(range(10, 50)))
    assert first["stays"] == (4, 4558 + 1000 + 12)
    assert first["weather"] == (1, 20.5)
    assert first["reviews"] == first["reviews_sentiment"] == (1, len('A "good" room,\nwith a view'))
    assert first["reservations_weather"] == (40, 5 * 20.5)
    assert first["client_segments"] == (9, 40)
    assert first["demand_forecast"][0] == 6
    again = rebuild.rebuild_tables(spark, exports, warehouse).collect()
    assert {r.table_name: (r.row_count, r.control_total) for r in again} == first
    # The warehouse holds no raw tables: a report on it reads the curated one.
    assert guests.nightly_occupancy(spark, warehouse).selectExpr("sum(bookings)").first()[0] == 80
