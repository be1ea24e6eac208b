"""The versions of each booking over time, and what they changed in closed months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer.functions.dates import month_start, utc_day
from wayfarer.operators import bookings as ops
from wayfarer.operators.dedup import first_per_key
from wayfarer.plans.bookings import raw_reservations

DETAILS = [c for c in ops.RAW_COLUMNS if c not in ("reservation_id", "received_at")]


def _changes(rows: DataFrame, *within: str) -> DataFrame:
    """Rows that differ from the one before them in any detail, and first rows. Equal are NULL and NULL,
    and NaN and NaN."""
    before = F.lag(F.struct(*DETAILS)).over(Window.partitionBy(*within).orderBy("received_at"))
    return rows.withColumn("_before", before).where(~F.col("_before").eqNullSafe(F.struct(*DETAILS))).drop("_before")


def booking_versions(raw: DataFrame) -> DataFrame:
    """One row per version of a booking, with the time span in which it held.

    Valid rows of a booking follow each other by ``received_at``; of several received at once, the first by
    the other columns in table order counts. Neighbours with equal details are one version, and details that
    return after a change start a new one. ``valid_to`` is the start of the next version, NULL for the last.

    Unchanged rows are first dropped within each day, so a booking sent again without end doesn't gather in
    one task.
    """
    at_once = first_per_key(ops.valid_bookings(raw), ["reservation_id", "received_at"], DETAILS)
    typed = ops.type_dates(at_once).withColumn("_day", utc_day("received_at"))
    changes = _changes(_changes(typed, "reservation_id", "_day"), "reservation_id")
    in_time = Window.partitionBy("reservation_id").orderBy("received_at")
    return changes.select(
        "reservation_id",
        F.row_number().over(in_time).alias("version"),
        *DETAILS,
        F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(in_time).alias("valid_to"),
    )


def as_of(versions: DataFrame, moment) -> DataFrame:
    """The versions that held at ``moment`` (a timestamp, or text that converts to one)."""
    moment = F.lit(moment).cast("timestamp")
    return versions.where((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))


def reservation_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every landed booking."""
    return booking_versions(raw_reservations(spark, root))


def restatements(versions: DataFrame) -> DataFrame:
    """Revenue per destination and travel month, as known when the month closed and as known now.

    A month closes at 00:00 UTC on the next month's first day. ``late_revenue`` and ``n_late`` are the part
    of the final figure from bookings first received after that; revisions, which may also move a booking to
    another month or destination, make up the rest of the difference. Undated bookings belong to no month.
    """
    ds = month_start("travel_date")
    closed = F.add_months(ds, 1)
    known = utc_day("valid_from") < closed
    final = F.col("valid_to").isNull()
    first = F.min("valid_from").over(Window.partitionBy("reservation_id"))
    states = versions.withColumn("_first", first).select(
        "destination",
        ds.alias("ds"),
        "total_price",
        (known & (final | (utc_day("valid_to") >= closed))).alias("reported"),
        final.alias("final"),
        (final & (utc_day("_first") >= closed)).alias("late"),
    )

    def revenue(part: str) -> Column:
        return F.sum(F.when(F.col(part), F.col("total_price")).otherwise(0.0)).alias(f"{part}_revenue")

    return (
        states.where(F.col("ds").isNotNull() & (F.col("reported") | F.col("final")))
        .groupBy("destination", "ds")
        .agg(revenue("reported"), revenue("final"), revenue("late"), F.count_if("late").alias("n_late"))
    )


def revenue_restatements(spark: SparkSession, root: str) -> DataFrame:
    """How late and revised bookings changed each closed month's revenue."""
    return restatements(booking_versions(raw_reservations(spark, root)))


# -- reference SQL (DuckDB) used by the tests ---------------------------------

RESERVATION_HISTORY_SQL = """
WITH at_once AS (
  SELECT * FROM reservations_raw
  WHERE destination IS NOT NULL AND total_price > 0 AND NOT isnan(total_price)
    AND duration_nights > 0 AND n_travelers > 0
  QUALIFY row_number() OVER (
    PARTITION BY reservation_id, received_at
    ORDER BY client_id NULLS LAST, destination NULLS LAST, booking_date NULLS LAST,
             travel_date NULLS LAST, duration_nights NULLS LAST, n_travelers NULLS LAST,
             price_per_night NULLS LAST, total_price NULLS LAST, nationality NULLS LAST,
             client_age NULLS LAST) = 1
), typed AS (
  SELECT reservation_id, client_id, destination,
    CASE WHEN regexp_matches(booking_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
         THEN TRY_CAST(booking_date AS DATE) END AS booking_date,
    CASE WHEN regexp_matches(travel_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
         THEN TRY_CAST(travel_date AS DATE) END AS travel_date,
    duration_nights, n_travelers, price_per_night, total_price, nationality, client_age, received_at
  FROM at_once
), details AS (
  SELECT *, row(client_id, destination, booking_date, travel_date, duration_nights, n_travelers,
                price_per_night, total_price, nationality, client_age) AS d
  FROM typed
), changes AS (
  SELECT * FROM details
  WINDOW w AS (PARTITION BY reservation_id ORDER BY received_at)
  QUALIFY row_number() OVER w = 1 OR d IS DISTINCT FROM lag(d) OVER w
)
SELECT reservation_id, row_number() OVER w AS version, client_id, destination, booking_date, travel_date,
       duration_nights, n_travelers, price_per_night, total_price, nationality, client_age,
       received_at AS valid_from, lead(received_at) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY reservation_id ORDER BY received_at)
"""

REVENUE_RESTATEMENTS_SQL = """
WITH typed AS (
  SELECT *, CASE WHEN regexp_matches(travel_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                 THEN date_trunc('month', TRY_CAST(travel_date AS DATE))::DATE END AS ds
  FROM reservations_raw
  WHERE destination IS NOT NULL AND total_price > 0 AND NOT isnan(total_price)
    AND duration_nights > 0 AND n_travelers > 0
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY reservation_id
    ORDER BY received_at DESC, client_id NULLS LAST, destination NULLS LAST, booking_date NULLS LAST,
             travel_date NULLS LAST, duration_nights NULLS LAST, n_travelers NULLS LAST,
             price_per_night NULLS LAST, total_price NULLS LAST, nationality NULLS LAST,
             client_age NULLS LAST) AS place
  FROM typed
), months AS (
  SELECT DISTINCT reservation_id, ds, (ds + INTERVAL 1 MONTH)::TIMESTAMP AS closed FROM typed WHERE ds IS NOT NULL
), at_close AS (
  SELECT m.ds AS month, r.* FROM months m JOIN ranked r
    ON r.reservation_id = m.reservation_id AND r.received_at::TIMESTAMP < m.closed
  QUALIFY row_number() OVER (PARTITION BY m.reservation_id, m.ds ORDER BY r.place) = 1
), firsts AS (
  SELECT reservation_id, min(received_at)::TIMESTAMP AS first_at FROM typed GROUP BY ALL
), states AS (
  SELECT destination, ds, total_price AS reported, 0 AS final, 0 AS late, 0 AS n FROM at_close WHERE ds = month
  UNION ALL
  SELECT destination, ds, 0, total_price,
         CASE WHEN first_at >= ds + INTERVAL 1 MONTH THEN total_price ELSE 0 END,
         CASE WHEN first_at >= ds + INTERVAL 1 MONTH THEN 1 ELSE 0 END
  FROM ranked JOIN firsts USING (reservation_id) WHERE place = 1 AND ds IS NOT NULL
)
SELECT destination, ds, sum(reported), sum(final), sum(late), sum(n)::BIGINT FROM states GROUP BY ALL
"""
