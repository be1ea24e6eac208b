"""Synthetic bookings generated from destination parameters.

Rows come from ``spark.range(n)``; every random draw is a hash of the row id,
seed and a stream name (:mod:`wayfarer.functions.draws`), so the table is the
same at any parallelism and can be generated at any size.

Per booking:

* destination: drawn by ``popularity_weight``;
* travel date: uniform over [start, end]; a peak-month day is always
  accepted, another day with probability 1/3, for up to five tries (the
  fifth is kept even if rejected);
* booking date: travel date minus an exponential lead (mean 30 days),
  clipped to 1-180 and truncated;
* nights: Normal(5, 2) clipped to 1-14; party size 1-6 with weights
  15, 40, 15, 20, 5, 5;
* nightly price: base price x (1.5 in peak months, else 0.5) x Normal(1, 0.15),
  rounded to cents; total = rounded nightly price x nights x (1 + 0.15 x
  (travellers - 1)), rounded to cents;
* client: one of n // 3 accounts, uniformly; nationality and age are drawn
  per booking;
* received_at: within three days after the booking date (UTC).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.functions import draws
from wayfarer.functions.numeric import clip_to_int
from wayfarer.functions.synthetic import days_before, format_id, seasonal_date, seasonal_weight, stay_price
from wayfarer.sources.tables import read_table

# Party sizes 1 to 6 and their weights.
PARTY_SIZE_WEIGHTS = [15, 40, 15, 20, 5, 5]
# Traveller nationalities (country codes) and their weights.
NATIONALITY_WEIGHTS = [
    ("MA", 0.30), ("FR", 0.25), ("ES", 0.12), ("GB", 0.10),
    ("DE", 0.08), ("US", 0.07), ("BE", 0.05), ("OTHER", 0.03),
]
DATE_TRIES = 5


def generate_reservations(
    destinations: DataFrame,
    n: int,
    seed: int = 42,
    start: dt.date = dt.date(2022, 1, 1),
    end: dt.date = dt.date(2026, 8, 1),
    sort: bool = False,
) -> DataFrame:
    """A bookings table of ``n`` rows in the landed layout.

    ``destinations`` needs name (unique), base_price, popularity_weight and
    peak_months. Each row draws its destination from the lookup's ranges of
    cumulative weight by a join, so the lookup may have any size.
    """
    lookup = destinations.select("name", "base_price", "popularity_weight", F.coalesce("peak_months", F.array().cast("array<int>")).alias("peak_months"))
    n_slots = lookup.where("popularity_weight > 0").count()
    if n_slots == 0:
        raise ValueError("no destination has a positive popularity_weight")
    places = draws.weighted_ranges(lookup, "name", "popularity_weight", n_slots)

    rid = F.col("id")
    drawn = destinations.sparkSession.range(1, n + 1).withColumn("_u", draws.uniform(rid, seed, "destination"))
    here = (F.floor(F.col("_u") * n_slots) == places["slot"]) & (F.col("_u") >= places["low"]) & (F.col("_u") < places["high"])
    df = drawn.join(places, here).withColumn("_travel", seasonal_date(rid, seed, start, end, F.col("peak_months"), DATE_TRIES))

    lead = clip_to_int(draws.exponential(rid, seed, "lead", 30.0), 1, 180)
    nights = clip_to_int(draws.normal(rid, seed, "nights", 5.0, 2.0), 1, 14)
    party = (draws.weighted_index(draws.uniform(rid, seed, "party"), PARTY_SIZE_WEIGHTS) + 1).cast("int")
    nightly, total = stay_price(
        "base_price",
        seasonal_weight("_travel", F.col("peak_months")),
        draws.normal(rid, seed, "price", 1.0, 0.15),
        "duration_nights",
        "n_travelers",
    )
    nat_codes = F.array(*[F.lit(c) for c, _ in NATIONALITY_WEIGHTS])
    nat = F.element_at(
        nat_codes, draws.weighted_index(draws.uniform(rid, seed, "nationality"), [w for _, w in NATIONALITY_WEIGHTS]) + 1
    )
    clients = max(n // 3, 1)
    client = draws.uniform_int(rid, seed, "client", 1, clients)
    age = clip_to_int(draws.normal(rid, seed, "age", 38.0, 12.0), 18, 75)

    df = df.withColumns({"_lead": lead, "duration_nights": nights, "n_travelers": party})
    booking = F.date_sub("_travel", F.col("_lead"))
    received = F.timestamp_seconds(
        F.unix_date(booking).cast("long") * F.lit(86400)
        + F.floor(draws.uniform(rid, seed, "received") * F.lit(3 * 86400)).cast("long")
    )
    out = df.select(
        format_id("RES", rid, 12).alias("reservation_id"),
        format_id("CLI", client, 10).alias("client_id"),
        F.col("name").alias("destination"),
        days_before("_travel", F.col("_lead")).alias("booking_date"),
        F.date_format("_travel", "yyyy-MM-dd").alias("travel_date"),
        "duration_nights",
        "n_travelers",
        nightly.alias("price_per_night"),
        total.alias("total_price"),
        nat.alias("nationality"),
        age.alias("client_age"),
        received.alias("received_at"),
    )
    return out.orderBy("booking_date", "reservation_id") if sort else out


def generate_like_landed(spark: SparkSession, root: str, seed: int = 42, n: int | None = None) -> DataFrame:
    """A synthetic bookings table of ``n`` rows from the destination lookup,
    by default as large as the landed bookings table."""
    if n is None:
        n = read_table(spark, root, "reservations_raw").count()
    return generate_reservations(read_table(spark, root, "destinations"), n, seed)
