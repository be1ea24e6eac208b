"""Exact round trips through the file and JSON layouts."""

import os
import tempfile

from pyspark.sql import functions as F

from tests.conftest import data_root
from wayfarer.operators import weather
from wayfarer.plans.stays import run_normalize_stays
from wayfarer.sources.files import CSV_READ_OPTIONS
from wayfarer.sources.tables import read_table


def test_semicolon_stays_export_to_numeric_csv(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    export = os.path.join(work, "export.csv")
    # A small made-up export: spaces of three kinds group the digits.
    lines = [
        "provinces;y2019;y2020",
        "Tazroumt-Nord;1 234 567;2 000",
        "Aït Vensar-Est;n.d.;12 500",
        ";;",
        "Kasbat Ourzen ;482075.0;12,5",
    ]
    with open(export, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    out = os.path.join(work, "out")
    unparsed = run_normalize_stays(spark, export, out)
    assert sorted(r.provinces for r in unparsed.collect()) == ["Aït Vensar-Est", "Kasbat Ourzen "]
    back = spark.read.options(**CSV_READ_OPTIONS).schema(
        "provinces string, y2019 bigint, y2020 bigint").csv(out).collect()
    assert sorted(tuple(r) for r in back) == sorted(
        [("Tazroumt-Nord", 1234567, 2000), ("Aït Vensar-Est", None, 12500), ("Kasbat Ourzen ", 482075, None)]
    )


def test_clean_weather_survives_json_captures(spark):
    clean = weather.clean_weather(read_table(spark, data_root("sf0.001"), "weather_raw")).filter(
        F.col("date").isNotNull()
    )
    ordered = F.sort_array(F.collect_list(F.struct("date", "temp_max", "temp_min", "precipitation")))
    per_dest = clean.groupBy("destination").agg(ordered.alias("days"))
    payload = F.to_json(
        F.struct(
            F.struct(
                F.transform("days", lambda d: F.date_format(d["date"], "yyyy-MM-dd")).alias("time"),
                F.transform("days", lambda d: d["temp_max"]).alias("temperature_2m_max"),
                F.transform("days", lambda d: d["temp_min"]).alias("temperature_2m_min"),
                F.transform("days", lambda d: d["precipitation"]).alias("precipitation_sum"),
            ).alias("daily")
        )
    )
    captures = per_dest.select(
        F.monotonically_increasing_id().alias("response_id"),
        "destination",
        F.current_timestamp().alias("fetched_at"),
        payload.alias("payload"),
    )
    daily, quarantined = weather.flatten_weather_responses(captures)
    assert quarantined.count() == 0
    back = daily.select(*weather.WEATHER_COLUMNS)
    assert back.exceptAll(clean).count() == 0 and clean.exceptAll(back).count() == 0


def test_csv_columns_typed_by_name_with_extras_kept(spark):
    from wayfarer.sources.files import cast_declared, scan_csv
    from wayfarer.sources.schemas import WEATHER_RAW

    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(work, "weather.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("destination,date,station,temp_max,temp_min,precipitation\n")
        fh.write("Aït Vensar,2024-01-01,S1,21.5,9.0,0.0\n")
        fh.write("Tazroumt,2024-01-02,S2,n/a,8.5,\n")
    typed = cast_declared(scan_csv(spark, path), WEATHER_RAW)
    assert typed.columns == ["destination", "date", "station", "temp_max", "temp_min", "precipitation"]
    rows = {r.destination: r for r in typed.collect()}
    assert rows["Aït Vensar"].temp_max == 21.5 and rows["Aït Vensar"].station == "S1"
    assert rows["Tazroumt"].temp_max is None and rows["Tazroumt"].precipitation is None
    inferred = scan_csv(spark, path, infer_schema=True)
    assert dict(inferred.dtypes)["temp_min"] == "double"
