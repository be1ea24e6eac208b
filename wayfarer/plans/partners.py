"""Booking figures for partners, in groups of enough clients that nobody can be told from them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.functions.dates import month_start
from wayfarer.plans.bookings import CLEAN_RESERVATIONS_CTE, curated_reservations
from wayfarer.sources.files import ensure_checkpoint_folder, sink_csv

#: A group is published if it has at least so many clients.
LEAST_CLIENTS = 10
ATTRIBUTES = ["destination", "ds", "nationality", "age_band"]
#: How many of the attributes each level groups by.
LEVELS = {1: 4, 2: 3, 3: 2}


def client_groups(clean: DataFrame) -> DataFrame:
    """Bookings and guest nights per client and full set of attributes; undated bookings are left out."""
    age = F.col("client_age")
    band = F.when(age.between(18, 75), (F.floor(age / 10) * 10).cast("int"))
    nights = F.col("duration_nights").cast("bigint") * F.col("n_travelers")
    dated = clean.where(F.col("travel_date").isNotNull()).withColumns({"ds": month_start("travel_date"), "age_band": band})
    return dated.groupBy(*ATTRIBUTES, "client_id").agg(F.count("*").alias("n_bookings"), F.sum(nights).alias("guest_nights"))


def publishable(groups: DataFrame, least: int = LEAST_CLIENTS) -> DataFrame:
    """The finest groups of at least ``least`` clients: ``groups`` that are too small are put together with one
    attribute less, level by level, and what is too small at the last level is left out.

    A booking counts in at most one group. NULL is a value like any other; attributes that a level doesn't
    use are NULL.
    """
    left, out = groups, []
    for level, used in LEVELS.items():
        by, unused = ATTRIBUTES[:used], ATTRIBUTES[used:]
        left = left.groupBy(*by, "client_id").agg(F.sum("n_bookings").alias("n_bookings"), F.sum("guest_nights").alias("guest_nights"))
        sums = left.groupBy(*by).agg(F.count("*").alias("n_clients"), F.sum("n_bookings").alias("n_bookings"), F.sum("guest_nights").alias("guest_nights"))
        empty = {a: F.lit(None).cast(groups.schema[a].dataType) for a in unused}
        out.append(sums.where(F.col("n_clients") >= least).withColumns({"level": F.lit(level), **empty}))
        small = sums.where(F.col("n_clients") < least).select(*[F.col(a).alias(f"_{a}") for a in by])
        left = left.join(small, reduce(lambda a, b: a & b, [F.col(a).eqNullSafe(F.col(f"_{a}")) for a in by]), "left_semi")
    return reduce(DataFrame.unionByName, out).select("level", *ATTRIBUTES, "n_clients", "n_bookings", "guest_nights")


def anonymous_bookings_export(spark: SparkSession, root: str, least: int = LEAST_CLIENTS) -> DataFrame:
    """What partners may see of all clean bookings."""
    ensure_checkpoint_folder(spark)
    # Every level reads the counts per client; the bookings are cleaned once.
    return publishable(client_groups(curated_reservations(spark, root)).checkpoint(), least)


def run_anonymous_bookings_export(spark: SparkSession, root: str, out_path: str, least: int = LEAST_CLIENTS) -> int:
    """Write the published groups as CSV with a header; return how many dated bookings stay unpublished."""
    ensure_checkpoint_folder(spark)
    groups = client_groups(curated_reservations(spark, root)).checkpoint()
    published = publishable(groups, least).checkpoint()
    sink_csv(published, out_path)
    total, shown = (df.agg(F.coalesce(F.sum("n_bookings"), F.lit(0))).first()[0] for df in (groups, published))
    return total - shown


# -- reference SQL (DuckDB) used by the tests ---------------------------------

ANONYMOUS_BOOKINGS_SQL = "WITH " + CLEAN_RESERVATIONS_CTE + """
, dated AS (
  SELECT destination, date_trunc('month', travel_date)::DATE AS ds, nationality, client_id,
         CASE WHEN client_age BETWEEN 18 AND 75 THEN client_age // 10 * 10 END AS age_band,
         duration_nights::BIGINT * n_travelers AS nights, reservation_id
  FROM clean WHERE travel_date IS NOT NULL
), l1 AS (
  SELECT destination, ds, nationality, age_band, count(DISTINCT client_id) AS c, count(*) AS n, sum(nights) AS g
  FROM dated GROUP BY ALL HAVING c >= 10
), rest1 AS (
  SELECT * FROM dated d WHERE NOT EXISTS (SELECT 1 FROM l1 WHERE l1.destination = d.destination AND l1.ds = d.ds
    AND l1.nationality IS NOT DISTINCT FROM d.nationality AND l1.age_band IS NOT DISTINCT FROM d.age_band)
), l2 AS (
  SELECT destination, ds, nationality, count(DISTINCT client_id) AS c, count(*) AS n, sum(nights) AS g
  FROM rest1 GROUP BY ALL HAVING c >= 10
), rest2 AS (
  SELECT * FROM rest1 d WHERE NOT EXISTS (SELECT 1 FROM l2 WHERE l2.destination = d.destination AND l2.ds = d.ds
    AND l2.nationality IS NOT DISTINCT FROM d.nationality)
), l3 AS (
  SELECT destination, ds, count(DISTINCT client_id) AS c, count(*) AS n, sum(nights) AS g
  FROM rest2 GROUP BY ALL HAVING c >= 10
)
SELECT 1 AS level, destination, ds, nationality, age_band::INTEGER AS age_band, c, n, g::BIGINT FROM l1
UNION ALL SELECT 2, destination, ds, nationality, NULL, c, n, g::BIGINT FROM l2
UNION ALL SELECT 3, destination, ds, NULL, NULL, c, n, g::BIGINT FROM l3
"""
