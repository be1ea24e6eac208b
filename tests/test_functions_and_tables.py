"""Column functions and generic table operators on small hand-built rows."""

import datetime as dt

from pyspark.sql import functions as F

from wayfarer.functions.dates import parse_iso_date, utc_day, utc_day_start
from wayfarer.functions.numeric import clip_to_int
from wayfarer.functions.synthetic import days_before, format_id, seasonal_weight, stay_price
from wayfarer.functions.text import fold_name
from wayfarer.operators import tables
from wayfarer.operators.segments import assemble_features


def test_id_date_and_price_rules(spark):
    df = spark.createDataFrame([(1, dt.date(2024, 7, 10))], "n long, d date")
    nightly, total = stay_price(F.lit(400.0), seasonal_weight("d", [6, 7, 8]), F.lit(1.0), F.lit(5), F.lit(3))
    r = df.select(
        format_id("RES", "n", 6).alias("rid"),
        format_id("CLI", F.lit(1234567), 5).alias("wide"),
        days_before("d", 3).alias("before"),
        seasonal_weight("d", [6, 7, 8]).alias("w_peak"),
        seasonal_weight("d", [1]).alias("w_off"),
        nightly.alias("nightly"),
        total.alias("total"),
    ).first()
    assert (r.rid, r.wide, r.before) == ("RES000001", "CLI1234567", "2024-07-07")
    assert (r.w_peak, r.w_off) == (3.0, 1.0)
    assert (r.nightly, r.total) == (600.0, 3900.0)


def test_clip_parse_and_utc_day(spark):
    df = spark.createDataFrame(
        [(-3.7, "2024-02-29", dt.datetime(2024, 1, 1, 23, 30)), (None, "2023-02-29", None), (99.9, "2024-1-05", None)],
        "x double, s string, ts timestamp",
    )
    rows = df.select(clip_to_int("x", 1, 14).alias("c"), parse_iso_date("s").alias("d"),
                     utc_day("ts").alias("u"), utc_day_start("ts").alias("us")).collect()
    assert [r.c for r in rows] == [1, None, 14]
    assert [r.d for r in rows] == [dt.date(2024, 2, 29), None, None]


def test_utc_day_ignores_session_time_zone(spark):
    ts = spark.createDataFrame([("2024-01-01T23:30:00Z",)], "s string").select(F.to_timestamp("s").alias("ts"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        day = ts.select(utc_day("ts").alias("d")).first().d
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert day == dt.date(2024, 1, 1)


def test_fold_name(spark):
    df = spark.createDataFrame([("  Aït Vensar\t",), ("KHÉVIRA LAC",), ("Ouled",)], "n string")
    assert [r.f for r in df.select(fold_name("n").alias("f")).collect()] == ["ait vensar", "khevira lac", "ouled"]


def test_generic_table_operators(spark):
    df = spark.createDataFrame(
        [("a", 1.0, "long enough text", 3.0), ("b", 0.0, "short", 6.0), (None, None, None, None),
         ("a", 2.0, "another long one", 4.5), ("c", float("nan"), "yet another text", float("nan"))],
        "k string, v double, t string, r double",
    )
    assert tables.drop_blank_rows(df).count() == 4
    assert tables.filter_not_null(df, ["k", "v"]).count() == 4
    assert [r.k for r in tables.filter_positive(df, ["v"]).collect()] == ["a", "a"]
    assert sorted(r.r for r in tables.filter_range(df, "r", 1, 5).collect()) == [3.0, 4.5]
    assert tables.filter_text_length(df, "t", 10).count() == 3
    assert tables.unparsed_rows(df, ["v"]).count() == 1
    assert tables.project_rename(df, {"t": "text", "k": "key"}).columns == ["text", "key"]
    assert tables.dedup_by_key(df.filter("k is not null"), ["k"]).orderBy("k").collect()[0].v == 1.0
    assert tables.distinct_values(df, "k").count() == 4
    assert tables.union_all([df.select("k"), df.select("k", "v")]).count() == 10
    assert tables.row_count(df).first().row_count == 5
    assert [r.k for r in tables.sort_rows(df.filter("k is not null"), F.desc("v"), "k").collect()][0] == "c"
    top = tables.preview(df.filter("t is not null"), 2, ["t"], {"t": 4}).collect()
    assert [r.t for r in top] == ["anot", "long"]
    stamped = tables.stamp_ingested(df, dt.datetime(2024, 1, 1)).first()
    assert stamped.ingested_at == dt.datetime(2024, 1, 1)


def test_assemble_features(spark):
    df = spark.createDataFrame([(1.0, 2.0), (None, 1.0)], "a double, b double")
    rows = assemble_features(df, ["a", "b"]).collect()
    assert len(rows) == 1 and list(rows[0].features) == [1.0, 2.0]
