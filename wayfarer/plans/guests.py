"""Where guests stay, when they return, and where they may want to go next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer.functions.dates import month_start, months_between_starts
from wayfarer.plans.bookings import CLEAN_RESERVATIONS_CTE, curated_reservations
from wayfarer.sources.files import ensure_checkpoint_folder
from wayfarer.sources.tables import read_table

RECOMMENDED = 3


def occupancy(clean: DataFrame) -> DataFrame:
    """Bookings and guests per destination and night with at least one booking.

    Stays are counted per place, arrival and length, so what follows is bounded by places and days, not by
    bookings. Each adds its guests on arrival and takes them away on departure; the running sum holds from
    one such day to the next.
    """
    counted = [F.count("*").alias("bookings"), F.sum(F.col("n_travelers").cast("long")).alias("guests")]
    stays = clean.where("travel_date is not null").groupBy("destination", "travel_date", "duration_nights").agg(*counted)
    comes = F.struct(F.col("travel_date").alias("night"), "bookings", "guests")
    leaves = F.struct(F.expr("date_add(travel_date, duration_nights)").alias("night"), (-F.col("bookings")).alias("bookings"), (-F.col("guests")).alias("guests"))
    moves = stays.select("destination", F.inline(F.array(comes, leaves)))
    per_day = moves.groupBy("destination", "night").agg(F.sum("bookings").alias("bookings"), F.sum("guests").alias("guests"))
    in_time = Window.partitionBy("destination").orderBy("night")
    held = per_day.select(
        "destination",
        "night",
        F.sum("bookings").over(in_time).alias("bookings"),
        F.sum("guests").over(in_time).alias("guests"),
        F.lead("night").over(in_time).alias("until"),
    )
    nights = F.explode(F.sequence("night", F.date_sub("until", 1)))
    return held.where("bookings > 0").select("destination", nights.alias("night"), "bookings", "guests")


def nightly_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """Bookings and guests staying at each destination every night."""
    return occupancy(curated_reservations(spark, root))


def return_intervals(clean: DataFrame) -> DataFrame:
    """How many months pass between a client's consecutive stays at a destination, with shares.

    Stays are counted per client, place and month first: n stays in a month are n - 1 returns after 0
    months, and one more after the gap to the month before. A client with any number of bookings thus has
    few rows.
    """
    monthly = clean.where("travel_date is not null").groupBy("client_id", "destination", month_start("travel_date").alias("month"))
    stays = monthly.agg(F.count("*").alias("n"))
    last = F.lag("month").over(Window.partitionBy("client_id", "destination").orderBy("month"))
    gap = F.struct(months_between_starts("month", last).alias("months"), F.lit(1).cast("long").alias("n"))
    same = F.struct(F.lit(0).alias("months"), (F.col("n") - 1).alias("n"))
    returns = stays.withColumn("gaps", F.array(gap, same)).select("destination", F.inline("gaps")).where("months is not null and n > 0")
    counted = returns.groupBy("destination", "months").agg(F.sum("n").alias("n_returns"))
    whole = F.sum("n_returns").over(Window.partitionBy("destination"))
    return counted.withColumn("share", F.col("n_returns") / whole)


def destination_return_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Months between a client's consecutive stays, per destination."""
    return return_intervals(curated_reservations(spark, root))


def recommend(clean: DataFrame, destinations: DataFrame, top: int = RECOMMENDED) -> DataFrame:
    """Up to ``top`` destinations for each client that it hasn't booked yet.

    A place scores by how many clients know both it and a place the client knows, over the root of how many
    know each. Clients who know the same places get the same advice, so both the counts and the scores are
    worked out once for each set of places that occurs, and a client with many bookings weighs as much as
    any other.
    """
    ensure_checkpoint_folder(clean.sparkSession)
    places = destinations.select("destination_id", "name")
    known = clean.select("client_id", F.col("destination").alias("name")).distinct().join(places, "name")
    clients = known.groupBy("client_id").agg(F.sort_array(F.collect_set("destination_id")).alias("known")).checkpoint()
    sets = clients.groupBy("known").agg(F.count("*").alias("n")).checkpoint()

    both = sets.select("n", "known", F.explode("known").alias("a")).select("n", "a", F.explode("known").alias("b"))
    shared = both.groupBy("a", "b").agg(F.sum("n").alias("n_both")).checkpoint()
    alone = shared.where("a = b")
    near = shared.where("a != b").join(alone.select("a", F.col("n_both").alias("n_a")), "a").join(alone.select("b", F.col("n_both").alias("n_b")), "b")
    near = near.select("a", "b", (F.col("n_both") / F.sqrt(F.col("n_a").cast("double") * F.col("n_b"))).alias("near"))

    met = sets.select("known", F.explode("known").alias("a")).join(near, "a").where(~F.array_contains("known", F.col("b")))
    scored = met.groupBy("known", F.col("b").alias("destination_id")).agg(F.round(F.sum("near"), 6).alias("score")).where("score > 0")
    best = Window.partitionBy("known").orderBy(F.desc("score"), "destination_id")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return clients.join(ranked.join(places, "destination_id"), "known").select("client_id", "rank", "destination_id", "name", "score")


def recommend_destinations(spark: SparkSession, root: str) -> DataFrame:
    """Up to three destinations for each client, by where clients with the same destinations also travel."""
    return recommend(curated_reservations(spark, root), read_table(spark, root, "destinations"))


# -- reference SQL (DuckDB) used by the tests ---------------------------------

NIGHTLY_OCCUPANCY_SQL = "WITH " + CLEAN_RESERVATIONS_CTE + """
SELECT destination, (travel_date + i)::DATE AS night, count(*) AS bookings, sum(n_travelers)::BIGINT AS guests
FROM (SELECT *, unnest(range(duration_nights))::INTEGER AS i FROM clean WHERE travel_date IS NOT NULL)
GROUP BY ALL
"""

RETURN_INTERVALS_SQL = "WITH " + CLEAN_RESERVATIONS_CTE + """
, returns AS (
  SELECT destination, date_diff('month', lag(travel_date) OVER w, travel_date) AS months
  FROM clean WHERE travel_date IS NOT NULL
  WINDOW w AS (PARTITION BY client_id, destination ORDER BY travel_date)
)
SELECT destination, months::INTEGER AS months, count(*) AS n_returns,
       count(*) / sum(count(*)) OVER (PARTITION BY destination) AS share
FROM returns WHERE months IS NOT NULL GROUP BY destination, months
"""

RECOMMEND_DESTINATIONS_SQL = "WITH " + CLEAN_RESERVATIONS_CTE + """
, known AS (
  SELECT DISTINCT client_id, destination_id FROM clean JOIN destinations ON destination = name
), n AS (SELECT destination_id, count(*) AS n FROM known GROUP BY ALL
), both_known AS (
  SELECT a.destination_id AS a, b.destination_id AS b, count(*) AS n
  FROM known a JOIN known b USING (client_id) GROUP BY ALL
), scored AS (
  SELECT k.client_id, x.b AS destination_id, round(sum(x.n / sqrt(na.n * nb.n)), 6) AS score
  FROM known k JOIN both_known x ON x.a = k.destination_id
  JOIN n na ON na.destination_id = x.a JOIN n nb ON nb.destination_id = x.b
  WHERE NOT EXISTS (FROM known o WHERE o.client_id = k.client_id AND o.destination_id = x.b)
  GROUP BY ALL
)
SELECT client_id, row_number() OVER (PARTITION BY client_id ORDER BY score DESC, destination_id) AS rank,
       destination_id, name, score
FROM scored JOIN destinations USING (destination_id) WHERE score > 0 QUALIFY rank <= 3
"""
