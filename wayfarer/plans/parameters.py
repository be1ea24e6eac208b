"""Parameters of the bookings generator, learned from real bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.functions.numeric import is_positive
from wayfarer.plans.bookings import CLEAN_RESERVATIONS_CTE, curated_reservations
from wayfarer.sources.files import ensure_checkpoint_folder, sink_parquet
from wayfarer.sources.tables import read_table

#: What the generator multiplies base prices by, in peak months and in others.
PEAK_PRICE, OTHER_PRICE = 1.5, 0.5


def learn_parameters(clean: DataFrame, destinations: DataFrame) -> DataFrame:
    """Popularity, base price and peak months of each listed destination (destination_id, name) with dated bookings.

    The popularity is a percentage of all such bookings. A month is a peak month if its bookings per day lie above
    the middle between the place's busiest and quietest calendar month. Only days between the first and the last
    booked one count, and months without any take no part. Prices that aren't positive are ignored.
    """
    ensure_checkpoint_folder(clean.sparkSession)
    price = F.when(is_positive("price_per_night"), F.col("price_per_night"))
    listed = destinations.select("destination_id", "name")
    counted = clean.where(F.col("travel_date").isNotNull()).join(listed, F.col("destination") == F.col("name"))
    months = counted.groupBy("destination_id", "name", F.month("travel_date").alias("month")).agg(
        F.count("*").alias("n"), F.sum(price).alias("paid"), F.count(price).alias("priced"), F.min("travel_date").alias("first"), F.max("travel_date").alias("last")
    ).checkpoint()
    total, first, last = months.agg(F.sum("n"), F.min("first"), F.max("last")).first()
    every_day = clean.sparkSession.range((last - first).days + 1 if total else 0).select(F.month(F.date_add(F.lit(first), F.col("id").cast("int"))).alias("month"))
    days = [F.struct(F.lit(r["month"]).alias("month"), F.lit(r["count"]).alias("days")) for r in every_day.groupBy("month").count().collect()]
    if not days:
        days = [F.struct(F.lit(1).alias("month"), F.lit(1).alias("days"))]  # no bookings, so no place either

    every = months.select("destination_id", "name").distinct().select("destination_id", "name", F.inline(F.array(*days)))
    rates = every.join(months, ["destination_id", "name", "month"], "left").withColumn("rate", F.coalesce("n", F.lit(0)) / F.col("days"))
    middle = rates.groupBy("destination_id").agg(((F.max("rate") + F.min("rate")) / 2).alias("middle"))
    peak = F.col("rate") > F.col("middle") * (1 + 1e-12)  # equal values may differ in their last digits
    marked = rates.join(middle, "destination_id").withColumn("peak", peak)
    base = F.col("paid") / F.when(F.col("peak"), PEAK_PRICE).otherwise(OTHER_PRICE)
    return marked.groupBy("destination_id", "name").agg(
        (F.sum("n") * 100.0 / F.lit(total)).alias("popularity_weight"),
        F.try_divide(F.sum(base), F.sum("priced")).alias("base_price"),
        F.sort_array(F.collect_list(F.when(F.col("peak"), F.col("month")))).alias("peak_months"),
    )


def fit_generator_parameters(spark: SparkSession, root: str) -> DataFrame:
    """Generator parameters that resemble the landed bookings."""
    return learn_parameters(curated_reservations(spark, root), read_table(spark, root, "destinations"))


def run_fit_generator_parameters(spark: SparkSession, root: str, out_path: str) -> None:
    """Write the parameters as a destinations table, from which bookings can be generated."""
    sink_parquet(fit_generator_parameters(spark, root), out_path)


# -- reference SQL (DuckDB) used by the tests ---------------------------------

GENERATOR_PARAMETERS_SQL = "WITH " + CLEAN_RESERVATIONS_CTE + """
, counted AS (
  SELECT d.destination_id, d.name, c.travel_date, c.price_per_night AS p, month(c.travel_date) AS m
  FROM clean c JOIN destinations d ON c.destination = d.name WHERE c.travel_date IS NOT NULL
), days AS (
  SELECT month(day) AS m, count(*) AS n FROM
    (SELECT unnest(generate_series(min(travel_date), max(travel_date), INTERVAL 1 DAY)) AS day FROM counted) GROUP BY m
), rates AS (
  SELECT p.destination_id, d.m, (SELECT count(*) FROM counted c WHERE c.destination_id = p.destination_id AND c.m = d.m) / d.n AS rate
  FROM (SELECT DISTINCT destination_id FROM counted) p, days d
), peaks AS (
  SELECT destination_id, m, rate - (max(rate) OVER w + min(rate) OVER w) / 2 > 1e-9 AS peak
  FROM rates WINDOW w AS (PARTITION BY destination_id)
)
SELECT c.destination_id, c.name, count(*) * 100.0 / (SELECT count(*) FROM counted) AS popularity_weight,
       avg(p / CASE WHEN k.peak THEN 1.5 ELSE 0.5 END) FILTER (p > 0 AND NOT isnan(p)) AS base_price,
       (SELECT coalesce(list(m ORDER BY m), []) FROM peaks q WHERE q.destination_id = c.destination_id AND peak) AS peak_months
FROM counted c JOIN peaks k ON k.destination_id = c.destination_id AND k.m = c.m
GROUP BY c.destination_id, c.name
"""
