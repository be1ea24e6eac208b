"""Bookings recovered by repairing what cleaning would drop or file under a misspelt place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.functions.dates import parse_iso_date
from wayfarer.functions.numeric import is_positive
from wayfarer.functions.text import fold_name
from wayfarer.operators import bookings as ops
from wayfarer.operators.dedup import first_per_key
from wayfarer.plans.bookings import clean_reservations, raw_reservations
from wayfarer.sources.files import sink_parquet
from wayfarer.sources.tables import read_table

FLAGS = ["destination_repaired", "dates_repaired", "total_repaired"]


def iso_from_day_first(date: Column) -> Column:
    """``dd/MM/yyyy`` as ISO text when it is a real calendar day, else NULL."""
    iso = F.regexp_replace(date, r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$2-$1")
    return F.when(date.contains("/") & parse_iso_date(iso).isNotNull(), iso)


def usual_total() -> Column:
    """Nightly price for all nights, and 15% more for each further traveller, in exact cents; NULL if one is unusable."""
    usable = is_positive("price_per_night") & is_positive("duration_nights") & is_positive("n_travelers")
    hundredths = F.col("n_travelers").cast("bigint") * 15 + 85
    units = F.try_multiply(F.col("duration_nights").cast("bigint"), hundredths).try_cast("decimal(12,0)")
    cents = F.col("price_per_night").try_cast("decimal(18,6)") * units * F.lit("0.01").cast("decimal(2,2)")
    return F.when(usable, F.round(cents, 2).cast("double"))


def repair_rows(raw: DataFrame, names: DataFrame) -> DataFrame:
    """Raw booking rows with repaired values, and a flag for each kind of repair.

    A destination becomes the only one of ``names`` (column name) that equals it but for outer space, case and
    accents. Day-first dates become ISO dates. A missing or non-positive total is worked out from the nightly
    price. Everything else, and what can't be repaired, stays as it is.
    """
    folded = names.groupBy(fold_name("name").alias("_key")).agg(F.count("*").alias("_matches"), F.min("name").alias("_name"))
    joined = raw.select(*ops.RAW_COLUMNS, fold_name("destination").alias("_key")).join(folded.where("_matches = 1"), "_key", "left")
    total = F.when(~is_positive("total_price"), usual_total())
    booked, travels = (iso_from_day_first(F.col(c)) for c in ("booking_date", "travel_date"))
    repaired = {
        "destination_repaired": F.coalesce(F.col("_name") != F.col("destination"), F.lit(False)),
        "dates_repaired": booked.isNotNull() | travels.isNotNull(),
        "total_repaired": total.isNotNull(),
        "destination": F.coalesce("_name", "destination"),
        "booking_date": F.coalesce(booked, "booking_date"),
        "travel_date": F.coalesce(travels, "travel_date"),
        "total_price": F.coalesce(total, "total_price"),
    }
    return joined.withColumns(repaired).select(*ops.RAW_COLUMNS, *FLAGS)


def repaired_bookings(raw: DataFrame, names: DataFrame) -> DataFrame:
    """The curated bookings after repair, one per id, and whether the kept row needed each kind of repair.

    Of rows that are equal after repair, one that needed none is enough to clear a flag.
    """
    valid = repair_rows(raw, names).where(ops.is_valid_booking())
    alike = valid.groupBy(*ops.RAW_COLUMNS).agg(*[F.bool_and(f).alias(f) for f in FLAGS])
    unique = first_per_key(alike, ["reservation_id"], [c for c in ops.RAW_COLUMNS if c != "reservation_id"])
    return ops.type_dates(unique).select(*ops.RAW_COLUMNS, "lead_time_days", *FLAGS)


def repair_reservations(spark: SparkSession, root: str) -> DataFrame:
    """All landed bookings, repaired and cleaned."""
    return repaired_bookings(raw_reservations(spark, root), read_table(spark, root, "destinations").select("name"))


def run_repair_reservations(spark: SparkSession, root: str, out_path: str) -> dict:
    """Write the repaired bookings (replacing them); report how many there are and how many cleaning alone lacks."""
    sink_parquet(repair_reservations(spark, root), out_path)
    written = spark.read.parquet(out_path)
    recovered = written.join(clean_reservations(spark, root).select("reservation_id"), "reservation_id", "left_anti")
    return {"row_count": written.count(), "recovered": recovered.count()}


# -- reference SQL (DuckDB) used by the tests ---------------------------------

REPAIR_RESERVATIONS_SQL = r"""
WITH folded AS (
  SELECT strip_accents(lower(regexp_replace(name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))) AS k, min(name) AS name
  FROM destinations GROUP BY k HAVING count(*) = 1
), parts AS (
  SELECT r.*, f.name,
    strftime(try_strptime(CASE WHEN regexp_matches(booking_date, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') THEN booking_date END, '%d/%m/%Y'), '%Y-%m-%d') AS b,
    strftime(try_strptime(CASE WHEN regexp_matches(travel_date, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') THEN travel_date END, '%d/%m/%Y'), '%Y-%m-%d') AS t,
    CASE WHEN (total_price IS NULL OR isnan(total_price) OR total_price <= 0)
          AND price_per_night > 0 AND isfinite(price_per_night) AND duration_nights > 0 AND n_travelers > 0
         THEN round(CAST(price_per_night AS DECIMAL(18, 6)) * duration_nights * (85 + 15 * n_travelers) * 0.01, 2)::DOUBLE END AS total
  FROM reservations_raw r LEFT JOIN folded f
    ON strip_accents(lower(regexp_replace(r.destination, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))) = f.k
), repaired AS (
  SELECT reservation_id, client_id, coalesce(name, destination) AS destination, coalesce(b, booking_date) AS booking_date,
    coalesce(t, travel_date) AS travel_date, duration_nights, n_travelers, price_per_night, coalesce(total, total_price) AS total_price,
    nationality, client_age, received_at, coalesce(name <> destination, false) AS r1, b IS NOT NULL OR t IS NOT NULL AS r2, total IS NOT NULL AS r3
  FROM parts
), alike AS (
  SELECT * EXCLUDE (r1, r2, r3), bool_and(r1) AS r1, bool_and(r2) AS r2, bool_and(r3) AS r3 FROM repaired
  WHERE destination IS NOT NULL AND total_price > 0 AND NOT isnan(total_price) AND duration_nights > 0 AND n_travelers > 0
  GROUP BY ALL
), first_rows AS (
  SELECT * FROM alike
  QUALIFY row_number() OVER (
    PARTITION BY reservation_id
    ORDER BY client_id NULLS LAST, destination NULLS LAST, booking_date NULLS LAST, travel_date NULLS LAST,
             duration_nights NULLS LAST, n_travelers NULLS LAST, price_per_night NULLS LAST, total_price NULLS LAST,
             nationality NULLS LAST, client_age NULLS LAST, received_at NULLS LAST) = 1
), typed AS (
  SELECT * REPLACE (
    CASE WHEN regexp_matches(booking_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(booking_date AS DATE) END AS booking_date,
    CASE WHEN regexp_matches(travel_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(travel_date AS DATE) END AS travel_date)
  FROM first_rows
)
SELECT * EXCLUDE (r1, r2, r3), CAST(date_diff('day', booking_date, travel_date) AS INTEGER) AS lead_time_days, r1, r2, r3 FROM typed
"""
