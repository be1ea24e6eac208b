"""Bookings enriched with weather, and the reports built on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer.operators import weather as wops
from wayfarer.operators.forecast import monthly_demand as build_monthly_demand
from wayfarer.plans.bookings import CLEAN_RESERVATIONS_CTE, curated_reservations
from wayfarer.plans.forecast import MONTHLY_DEMAND_CTE
from wayfarer.plans.weather import CLEAN_WEATHER_CTE, curated_weather, monthly_weather
from wayfarer.sources.files import sink_parquet


def reservations_weather(spark: SparkSession, root: str) -> DataFrame:
    """Every clean booking with the weather of its destination on its arrival
    day (NULL when there is none)."""
    return wops.enrich_with_weather(curated_reservations(spark, root), curated_weather(spark, root))


def run_reservations_weather(spark: SparkSession, root: str, out_path: str) -> dict:
    """Write the enriched table (replacing it), then report the match rate and
    the mean arrival-day temperature per destination from the written table."""
    sink_parquet(reservations_weather(spark, root), out_path)
    written = spark.read.parquet(out_path)
    rate = wops.match_rate(written).first()
    return {
        "matched": rate["matched"],
        "total": rate["total"],
        "pct": rate["pct"],
        "avg_temp_by_destination": avg_temp(written),
    }


def _arrivals_weather(spark: SparkSession, root: str) -> DataFrame:
    return wops.enrich_with_weather(wops.arrivals(curated_reservations(spark, root)), curated_weather(spark, root))


def join_match_rate(spark: SparkSession, root: str) -> DataFrame:
    """Matched and total clean bookings and the match percentage."""
    return wops.match_rate(_arrivals_weather(spark, root), n=F.col("n"))


def avg_temp(enriched: DataFrame, n: Column | None = None) -> DataFrame:
    """Mean maximum temperature per destination, where a row stands for ``n``
    bookings (by default for one)."""
    n = F.lit(1) if n is None else n
    known = wops.total_where(F.col("temp_max").isNotNull(), n)
    mean = F.try_divide(F.sum(F.col("temp_max") * n), known)
    return enriched.groupBy("destination").agg(mean.alias("temp_moyenne")).orderBy("destination")


def avg_temp_by_destination(spark: SparkSession, root: str) -> DataFrame:
    """Mean arrival-day maximum temperature per destination, over bookings."""
    return avg_temp(_arrivals_weather(spark, root), n=F.col("n"))


def rainy_day_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Share of weather-matched bookings per destination arriving on a rainy
    day."""
    matched = F.col("temp_max").isNotNull()
    out = _arrivals_weather(spark, root).groupBy("destination").agg(
        wops.total_where(matched, F.col("n")).alias("n_matched"),
        wops.total_where(matched & wops.is_rainy(F.col("precipitation")), F.col("n")).alias("n_rainy"),
    )
    return out.withColumn("rainy_share", F.try_divide(F.col("n_rainy").cast("double"), F.col("n_matched")))


def stay_weather_summary(spark: SparkSession, root: str) -> DataFrame:
    """Weather over every night of each clean booking's stay.

    Bookings are first reduced to their distinct (destination, arrival,
    nights) stays, a set bounded by places x days x stay lengths. Only those
    stays are expanded to nights and joined with weather; the per-stay
    summary then joins back to the bookings on the stay key.
    """
    clean = curated_reservations(spark, root).select("reservation_id", "destination", "travel_date", "duration_nights")
    weather = curated_weather(spark, root).filter(F.col("date").isNotNull()).select(
        F.col("destination").alias("_wd"), F.col("date").alias("_day"), "temp_max", "precipitation"
    )
    stays = clean.filter(F.col("travel_date").isNotNull()).select("destination", "travel_date", "duration_nights").distinct()
    nights = stays.withColumn(
        "_day", F.explode(F.sequence(F.col("travel_date"), F.date_add("travel_date", F.col("duration_nights") - 1)))
    )
    matched = nights.join(
        weather, (nights["destination"] == weather["_wd"]) & (nights["_day"] == weather["_day"]), "inner"
    )
    per_stay = matched.groupBy("destination", "travel_date", "duration_nights").agg(
        F.count(F.lit(1)).cast("int").alias("matched_days"),
        F.avg("temp_max").alias("avg_temp_max"),
        F.sum("precipitation").alias("total_precipitation"),
    )
    out = clean.join(per_stay, ["destination", "travel_date", "duration_nights"], "left")
    return out.select(
        "reservation_id",
        "destination",
        "travel_date",
        "duration_nights",
        F.coalesce("matched_days", F.lit(0)).alias("matched_days"),
        "avg_temp_max",
        "total_precipitation",
    )


def demand_with_weather(spark: SparkSession, root: str) -> DataFrame:
    """Monthly demand (gap-filled) beside the destination's weather that month."""
    demand = build_monthly_demand(curated_reservations(spark, root))
    weather = monthly_weather(curated_weather(spark, root)).select(
        "destination", "ds", "avg_temp_max", "total_precipitation", "rainy_days"
    )
    return demand.join(weather, ["destination", "ds"], "left").select(
        "destination", "ds", "y", "avg_temp_max", "total_precipitation", "rainy_days"
    )


#: Anomalies below this share of the largest value are rounding.
ROUNDING = 1e-9


def weather_correlation(months: DataFrame) -> DataFrame:
    """How far bookings and weather leave their usual level together, per destination.

    ``months`` has destination, ds, y, avg_temp_max and total_precipitation; months without one of the two
    weather measures are ignored. Each value is taken as its distance from the mean of that destination's
    same calendar months, so the season alone explains nothing. A correlation is NULL where one side never
    leaves that mean.
    """
    measures = ["y", "avg_temp_max", "total_precipitation"]
    known = months.where("avg_temp_max is not null and total_precipitation is not null")
    alike = Window.partitionBy("destination", F.month("ds"))
    away = known.select("destination", *measures, *[(F.col(c) - F.avg(c).over(alike)).alias(f"_{c}") for c in measures])

    def moves(c: str) -> Column:
        return F.max(F.abs(f"_{c}")) > F.greatest(F.max(F.abs(c)), F.lit(1.0)) * ROUNDING

    def correlation(c: str) -> Column:
        both = F.stddev_pop("_y") * F.stddev_pop(f"_{c}")
        return F.when(moves("y") & moves(c), F.try_divide(F.covar_pop("_y", f"_{c}"), both))

    return away.groupBy("destination").agg(
        F.count("*").alias("n_months"),
        correlation("avg_temp_max").alias("temp_correlation"),
        correlation("total_precipitation").alias("rain_correlation"),
    )


def weather_demand_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Whether unusually warm or rainy months bring more or fewer bookings, per destination."""
    return weather_correlation(demand_with_weather(spark, root))


# -- reference SQL (DuckDB) used by the tests ---------------------------------

_ENRICHED = (
    "WITH "
    + CLEAN_RESERVATIONS_CTE
    + ", "
    + CLEAN_WEATHER_CTE
    + """
, enriched AS (
  SELECT c.*, w.temp_max, w.temp_min, w.precipitation
  FROM clean c LEFT JOIN clean_weather w ON c.destination = w.destination AND c.travel_date = w.date
)
"""
)

JOIN_MATCH_RATE_SQL = _ENRICHED + """
SELECT count(temp_max) AS matched, count(*) AS total,
       CASE WHEN count(*) > 0 THEN round(100.0 * count(temp_max) / count(*), 1) END AS pct
FROM enriched
"""

AVG_TEMP_BY_DESTINATION_SQL = _ENRICHED + """
SELECT destination, avg(temp_max) AS temp_moyenne FROM enriched GROUP BY destination ORDER BY destination
"""

RAINY_DAY_BOOKINGS_SQL = _ENRICHED + """
SELECT destination, count(temp_max) AS n_matched,
       count(*) FILTER (WHERE temp_max IS NOT NULL AND precipitation > 0) AS n_rainy,
       CASE WHEN count(temp_max) > 0
            THEN (count(*) FILTER (WHERE temp_max IS NOT NULL AND precipitation > 0)) / count(temp_max) END
         AS rainy_share
FROM enriched GROUP BY destination
"""

STAY_WEATHER_SUMMARY_SQL = (
    "WITH "
    + CLEAN_RESERVATIONS_CTE
    + ", "
    + CLEAN_WEATHER_CTE
    + """
, nights AS (
  SELECT c.reservation_id, unnest(generate_series(c.travel_date, c.travel_date + c.duration_nights - 1,
                                                  INTERVAL 1 DAY))::DATE AS day, c.destination
  FROM clean c WHERE c.travel_date IS NOT NULL
), matched AS (
  SELECT n.reservation_id, count(*) AS matched_days, avg(w.temp_max) AS avg_temp_max,
         sum(w.precipitation) AS total_precipitation
  FROM nights n JOIN clean_weather w ON w.destination = n.destination AND w.date = n.day
  GROUP BY n.reservation_id
)
SELECT c.reservation_id, c.destination, c.travel_date, c.duration_nights,
       CAST(coalesce(m.matched_days, 0) AS INTEGER) AS matched_days, m.avg_temp_max, m.total_precipitation
FROM clean c LEFT JOIN matched m USING (reservation_id)
"""
)

DEMAND_WITH_WEATHER_SQL = (
    "WITH "
    + CLEAN_RESERVATIONS_CTE
    + MONTHLY_DEMAND_CTE
    + ", "
    + CLEAN_WEATHER_CTE
    + """
, mw AS (
  SELECT destination, date_trunc('month', date)::DATE AS ds, avg(temp_max) AS avg_temp_max,
         sum(precipitation) AS total_precipitation, count(*) FILTER (WHERE precipitation > 0) AS rainy_days
  FROM clean_weather WHERE date IS NOT NULL GROUP BY ALL
)
SELECT m.destination, m.ds, m.y, w.avg_temp_max, w.total_precipitation, w.rainy_days
FROM monthly m LEFT JOIN mw w ON w.destination = m.destination AND w.ds = m.ds
"""
)

WEATHER_DEMAND_CORRELATION_SQL = (
    "WITH months AS ("
    + DEMAND_WITH_WEATHER_SQL
    + """
), away AS (
  SELECT destination, y - avg(y) OVER m AS y, avg_temp_max - avg(avg_temp_max) OVER m AS t,
         total_precipitation - avg(total_precipitation) OVER m AS r
  FROM months WHERE avg_temp_max IS NOT NULL AND total_precipitation IS NOT NULL
  WINDOW m AS (PARTITION BY destination, month(ds))
)
SELECT destination, count(*) AS n_months,
       CASE WHEN max(abs(y)) > 1e-7 AND max(abs(t)) > 1e-7 THEN corr(y, t) END AS temp_correlation,
       CASE WHEN max(abs(y)) > 1e-7 AND max(abs(r)) > 1e-7 THEN corr(y, r) END AS rain_correlation
FROM away GROUP BY destination
"""
)
