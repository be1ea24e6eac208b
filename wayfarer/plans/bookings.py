"""Booking landing jobs: cleaning, quarantine, duplicates, late rows, merge."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.functions.dates import parse_iso_date, utc_day
from wayfarer.operators import bookings as ops
from wayfarer.sources import appended
from wayfarer.sources.files import new_work_path, sink_parquet
from wayfarer.sources.tables import read_curated, read_table


def raw_reservations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "reservations_raw")


def clean_reservations(spark: SparkSession, root: str, at: dt.datetime | str | None = None) -> DataFrame:
    """Curated reservations: typed dates, valid measures, one row per booking
    id, with lead time and load time."""
    return ops.clean_reservations(raw_reservations(spark, root), at)


def curated_reservations(spark: SparkSession, root: str) -> DataFrame:
    """The curated reservations table stored under ``root``, or, where there is
    none, the one cleaned from the landed rows. Reports start here, so that a
    folder with a written table is never cleaned again."""
    stored = read_curated(spark, root, "reservations")
    return clean_reservations(spark, root) if stored is None else stored


def bookings_per_destination(clean: DataFrame) -> DataFrame:
    """Clean bookings per destination, largest first, ties by name."""
    return clean.groupBy("destination").count().orderBy(F.desc("count"), F.asc("destination"))


def run_clean_reservations(
    spark: SparkSession, root: str, out_path: str, at=None, partition_by: list[str] | None = None
) -> dict:
    """Write the curated reservations table (replacing it) and report its row
    count and bookings per destination, both read from the written table.

    ``partition_by`` (for example ``["travel_date"]``) lets later
    date-filtered reads skip whole folders. Avoid free-text columns: an
    empty string in a folder name reads back as NULL.
    """
    sink_parquet(clean_reservations(spark, root, at), out_path, partition_by)
    written = spark.read.parquet(out_path)
    return {"row_count": written.count(), "by_destination": bookings_per_destination(written)}


def quarantine_reservations(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows that cleaning rejects, with the first rule each breaks."""
    return ops.quarantine_reservations(raw_reservations(spark, root))


def write_quarantine(spark: SparkSession, root: str, out_path: str) -> None:
    sink_parquet(quarantine_reservations(spark, root), out_path)


def reservation_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Booking ids landed more than once: rows, distinct versions, and the
    first and last landing times.

    Versions are counted in two aggregation steps (per id and full row, then
    per id), both combined map-side, so an id re-sent very often does not
    gather its rows in one task. NULL equals NULL and NaN equals NaN when
    grouping.
    """
    raw = raw_reservations(spark, root).select(*ops.RAW_COLUMNS)
    per_version = raw.groupBy(*ops.RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_version.groupBy("reservation_id")
        .agg(
            F.sum("_n").alias("n_rows"),
            F.count(F.lit(1)).alias("n_versions"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .filter(F.col("n_rows") > 1)
        .select(
            "reservation_id",
            F.col("n_rows").cast("bigint"),
            "n_versions",
            "first_received_at",
            "last_received_at",
        )
    )


def late_reservations(spark: SparkSession, root: str, late_days: int = 30) -> DataFrame:
    """Landed rows whose UTC landing day is more than ``late_days`` after the
    booking date; rows without a parseable booking date are skipped."""
    raw = raw_reservations(spark, root)
    booking = parse_iso_date("booking_date")
    lag = F.datediff(utc_day("received_at"), booking)
    return raw.select(
        "reservation_id",
        booking.alias("booking_date"),
        "received_at",
        lag.alias("lag_days"),
    ).filter(F.col("lag_days") > late_days)


# -- merging batches into the curated table ---------------------------------

MERGED_COLUMNS = [*ops.RAW_COLUMNS, "lead_time_days"]


def curated_view(stored: DataFrame) -> DataFrame:
    """Typed dates and lead time of the stored merge table."""
    return ops.type_dates(stored).select(*MERGED_COLUMNS)


def apply_batch(table_path: str, batch: DataFrame) -> None:
    """Add a batch of landed rows to the merged table at ``table_path``.

    Only each id's latest valid row of the batch is stored, in landed form
    (dates as text), so that readers compare exactly what a single pass
    would. Invalid rows never enter and never displace a valid version. A
    batch applied again changes nothing that readers see.
    """
    appended.append_batch(ops.latest_valid_versions(batch), table_path)


def read_merged(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The curated view of each id's latest valid version, or None where no
    batch was applied."""
    stored = appended.read_merged(spark, table_path, ops.latest_valid_versions)
    return None if stored is None else curated_view(stored)


def compact_merged(spark: SparkSession, table_path: str, new_path: str) -> None:
    """Write the merged table with one row per id to ``new_path``, where the
    next batches are to go."""
    appended.compact(spark, table_path, new_path, ops.latest_valid_versions)


def upsert_reservations(spark: SparkSession, root: str, n_batches: int = 3) -> DataFrame:
    """Merge the landed bookings into a curated table batch by batch.

    The landed rows are split into ``n_batches`` ranges of ``received_at``
    (cut at approximate quantiles), merged in order, and the last batch is
    applied a second time, as after a restart; the final table is returned.
    """
    raw = raw_reservations(spark, root)
    micros = F.unix_micros("received_at")
    probs = [i / n_batches for i in range(1, n_batches)]
    cuts = raw.agg(F.percentile_approx(micros, probs, 1000).alias("c")).first()["c"] or []
    bounds = [None, *cuts, None]
    table_path = new_work_path(spark, "reservations_merged")
    batches = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (micros > F.lit(lo))
        if hi is not None:
            cond = cond & (micros <= F.lit(hi))
        batches.append(raw.filter(cond))
    for batch in [*batches, batches[-1]]:
        apply_batch(table_path, batch)
    return read_merged(spark, table_path)


# -- reference SQL (DuckDB) used by the tests ---------------------------------

# Clean bookings: the valid rows, first per id by the other columns, typed.
CLEAN_RESERVATIONS_CTE = """
valid_rows AS (
  SELECT * FROM reservations_raw
  WHERE destination IS NOT NULL
    AND total_price > 0 AND NOT isnan(total_price)
    AND duration_nights > 0 AND n_travelers > 0
),
first_rows AS (
  SELECT * FROM valid_rows
  QUALIFY row_number() OVER (
    PARTITION BY reservation_id
    ORDER BY client_id NULLS LAST, destination NULLS LAST, booking_date NULLS LAST,
             travel_date NULLS LAST, duration_nights NULLS LAST, n_travelers NULLS LAST,
             price_per_night NULLS LAST, total_price NULLS LAST, nationality NULLS LAST,
             client_age NULLS LAST, received_at NULLS LAST) = 1
),
typed AS (
  SELECT reservation_id, client_id, destination,
    CASE WHEN regexp_matches(booking_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
         THEN TRY_CAST(booking_date AS DATE) END AS booking_date,
    CASE WHEN regexp_matches(travel_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
         THEN TRY_CAST(travel_date AS DATE) END AS travel_date,
    duration_nights, n_travelers, price_per_night, total_price, nationality, client_age, received_at
  FROM first_rows
),
clean AS (
  SELECT *, CAST(date_diff('day', booking_date, travel_date) AS INTEGER) AS lead_time_days FROM typed
)
"""

QUARANTINE_RESERVATIONS_SQL = """
SELECT *, CASE
    WHEN destination IS NULL THEN 'missing_destination'
    WHEN total_price IS NULL OR isnan(total_price) OR total_price <= 0 THEN 'bad_total_price'
    WHEN duration_nights IS NULL OR duration_nights <= 0 THEN 'bad_duration'
    ELSE 'bad_travelers' END AS reason
FROM reservations_raw
WHERE NOT coalesce(destination IS NOT NULL AND total_price > 0 AND NOT isnan(total_price)
                   AND duration_nights > 0 AND n_travelers > 0, false)
"""

RESERVATION_DUPLICATES_SQL = """
WITH versions AS (
  SELECT reservation_id, received_at, count(*) AS n
  FROM reservations_raw
  GROUP BY reservation_id, client_id, destination, booking_date, travel_date, duration_nights,
           n_travelers, price_per_night, total_price, nationality, client_age, received_at
)
SELECT reservation_id, sum(n)::BIGINT AS n_rows, count(*) AS n_versions,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM versions GROUP BY reservation_id HAVING sum(n) > 1
"""

LATE_RESERVATIONS_SQL = """
WITH parsed AS (
  SELECT reservation_id, received_at,
    CASE WHEN regexp_matches(booking_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
         THEN TRY_CAST(booking_date AS DATE) END AS booking_date
  FROM reservations_raw
)
SELECT reservation_id, booking_date, received_at,
       CAST(date_diff('day', booking_date, CAST(timezone('UTC', received_at) AS DATE)) AS INTEGER) AS lag_days
FROM parsed
WHERE booking_date IS NOT NULL
  AND date_diff('day', booking_date, CAST(timezone('UTC', received_at) AS DATE)) > 30
"""

# The merged table after all batches: the latest valid version of each id.
LATEST_VALID_RESERVATIONS_SQL = """
WITH valid_rows AS (
  SELECT * FROM reservations_raw
  WHERE destination IS NOT NULL AND total_price > 0 AND NOT isnan(total_price)
    AND duration_nights > 0 AND n_travelers > 0
),
latest AS (
  SELECT * FROM valid_rows
  QUALIFY row_number() OVER (
    PARTITION BY reservation_id
    ORDER BY received_at DESC, client_id NULLS LAST, destination NULLS LAST, booking_date NULLS LAST,
             travel_date NULLS LAST, duration_nights NULLS LAST, n_travelers NULLS LAST,
             price_per_night NULLS LAST, total_price NULLS LAST, nationality NULLS LAST,
             client_age NULLS LAST) = 1
),
typed AS (
  SELECT reservation_id, client_id, destination,
    CASE WHEN regexp_matches(booking_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
         THEN TRY_CAST(booking_date AS DATE) END AS booking_date,
    CASE WHEN regexp_matches(travel_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
         THEN TRY_CAST(travel_date AS DATE) END AS travel_date,
    duration_nights, n_travelers, price_per_night, total_price, nationality, client_age, received_at
  FROM latest
)
SELECT *, CAST(date_diff('day', booking_date, travel_date) AS INTEGER) AS lead_time_days FROM typed
"""
