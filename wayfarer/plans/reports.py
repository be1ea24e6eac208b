"""Reports over clean bookings and the destination lookup.

Every report aggregates first (Spark combines map-side before the shuffle),
so a hot destination or the bulk tour-operator client never gathers its raw
rows in one task. Joins with the destination lookup happen after
aggregation, on tables whose size is bounded by destinations x months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer.functions.dates import month_start
from wayfarer.functions.numeric import is_number, safe_ratio
from wayfarer.functions.text import fold_name
from wayfarer.plans.bookings import (
    CLEAN_RESERVATIONS_CTE,
    bookings_per_destination,
    curated_reservations,
    raw_reservations,
)
from wayfarer.sources.schemas import RAW_TABLES
from wayfarer.sources.tables import read_table

BOOKING_CURVE_DAYS = [0, 7, 14, 30, 60, 90, 120, 180]


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return curated_reservations(spark, root)


def bookings_by_destination(spark: SparkSession, root: str) -> DataFrame:
    """Clean bookings per exact destination value, largest first."""
    return bookings_per_destination(_clean(spark, root))


def distinct_destinations(spark: SparkSession, root: str) -> DataFrame:
    """Distinct destination values among clean bookings, compared exactly."""
    return _clean(spark, root).select("destination").distinct()


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of every raw input table (Parquet footers answer a plain
    count without reading the data)."""
    counts = [
        spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet").agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")
        )
        for name in RAW_TABLES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def lead_time_by_destination(spark: SparkSession, root: str) -> DataFrame:
    """How far ahead clean bookings are made, per destination."""
    lead = F.col("lead_time_days")
    return _clean(spark, root).groupBy("destination").agg(
        F.count(lead).alias("n_dated"),
        F.avg(lead).alias("avg_lead_time"),
        F.min(lead).alias("min_lead_time"),
        F.max(lead).alias("max_lead_time"),
        F.count_if(lead < 0).alias("n_negative"),
    )


def _mix(clean: DataFrame, by: str) -> DataFrame:
    counts = clean.groupBy("destination", by).agg(F.count(F.lit(1)).alias("count"))
    # The window runs over the aggregated pairs: a handful of rows per destination.
    total = F.sum("count").over(Window.partitionBy("destination"))
    return counts.withColumn("share", F.col("count") / total)


def nationality_mix(spark: SparkSession, root: str) -> DataFrame:
    """Clean bookings per destination and nationality (exact text), with the
    share of the destination's bookings."""
    return _mix(_clean(spark, root), "nationality")


def party_size_mix(spark: SparkSession, root: str) -> DataFrame:
    """Clean bookings per destination and party size, with shares."""
    return _mix(_clean(spark, root), "n_travelers")


def top_clients_by_spend(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` clients with the highest total spend on clean bookings.

    Spend is summed as decimals, so the total (rounded half up to cents) does
    not depend on summation order. The top-k runs per partition before one
    small merge of at most ``k`` rows per partition.
    """
    per_client = _clean(spark, root).groupBy("client_id").agg(
        F.round(F.sum(F.col("total_price").cast("decimal(38,10)")), 2).cast("double").alias("total_spend"),
        F.count(F.lit(1)).alias("nb_reservations"),
    )
    top = per_client.orderBy(F.desc("total_spend"), F.asc("client_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("total_spend"), F.asc("client_id")))
    return top.select(rank.cast("int").alias("rank"), "client_id", "total_spend", "nb_reservations")


def client_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Per client over clean bookings: first and last travel month, months
    between them (inclusive), bookings, total spend (as decimals, rounded to
    cents) and spend per booking. Bookings without a travel date count in
    bookings and spend but not in the month span. Spend per booking is the
    rounded total divided by the bookings, unrounded."""
    clean = _clean(spark, root)
    month = month_start("travel_date")
    out = clean.groupBy("client_id").agg(
        F.min(month).alias("first_month"),
        F.max(month).alias("last_month"),
        F.count(F.lit(1)).alias("nb_reservations"),
        F.round(F.sum(F.col("total_price").cast("decimal(38,10)")), 2).cast("double").alias("total_spend"),
    )
    span = (F.months_between("last_month", "first_month").cast("int") + 1).alias("active_months")
    return out.select(
        "client_id", "first_month", "last_month", span, "nb_reservations", "total_spend",
        (F.col("total_spend") / F.col("nb_reservations")).alias("spend_per_booking"),
    )


def repeat_clients(spark: SparkSession, root: str) -> DataFrame:
    """Distinct clients per destination and those with two or more bookings
    there."""
    per_pair = _clean(spark, root).groupBy("destination", "client_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_pair.groupBy("destination").agg(
        F.count(F.lit(1)).alias("n_clients"),
        F.count_if(F.col("_n") >= 2).alias("n_repeat"),
    ).withColumn("repeat_share", F.col("n_repeat") / F.col("n_clients"))


def client_attribute_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Clients whose clean bookings disagree on nationality or age."""
    return (
        _clean(spark, root)
        .groupBy("client_id")
        .agg(
            F.count(F.lit(1)).alias("nb_reservations"),
            F.countDistinct("nationality").alias("n_nationalities"),
            F.countDistinct("client_age").alias("n_ages"),
        )
        .filter((F.col("n_nationalities") > 1) | (F.col("n_ages") > 1))
    )


def _monthly_by_destination(clean: DataFrame) -> DataFrame:
    """Dated clean bookings aggregated to (destination, travel month)."""
    price_ok = is_number("price_per_night")
    return (
        clean.filter(F.col("travel_date").isNotNull())
        .groupBy("destination", F.month("travel_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(price_ok).alias("n_priced"),
            F.sum(F.when(price_ok, F.col("price_per_night"))).alias("price_sum"),
        )
    )


def peak_season_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of each listed destination's dated clean bookings travelling in
    its peak months (exact name match)."""
    monthly = _monthly_by_destination(_clean(spark, root))
    dest = read_table(spark, root, "destinations").select("destination_id", "name", "peak_months")
    joined = dest.join(monthly, dest["name"] == monthly["destination"], "left")
    in_peak = F.array_contains("peak_months", F.col("month"))
    out = joined.groupBy("destination_id", "name").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_bookings"),
        F.coalesce(F.sum(F.when(in_peak, F.col("n"))), F.lit(0)).cast("bigint").alias("n_peak"),
    )
    return out.withColumn("peak_share", safe_ratio("n_peak", "n_bookings"))


def seasonal_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Mean nightly price in peak and off-peak months per listed destination."""
    monthly = _monthly_by_destination(_clean(spark, root))
    dest = read_table(spark, root, "destinations").select("destination_id", "name", "peak_months")
    joined = dest.join(monthly, dest["name"] == monthly["destination"], "left")
    in_peak = F.array_contains("peak_months", F.col("month"))
    out = joined.groupBy("destination_id", "name").agg(
        F.sum(F.when(in_peak, F.col("price_sum"))).alias("_ps"),
        F.sum(F.when(in_peak, F.col("n_priced"))).alias("_pn"),
        F.sum(F.when(~in_peak, F.col("price_sum"))).alias("_os"),
        F.sum(F.when(~in_peak, F.col("n_priced"))).alias("_on"),
    )
    peak = F.when(F.col("_pn") > 0, F.col("_ps") / F.col("_pn"))
    off = F.when(F.col("_on") > 0, F.col("_os") / F.col("_on"))
    return out.select(
        "destination_id",
        "name",
        peak.alias("avg_peak_price"),
        off.alias("avg_offpeak_price"),
        F.try_divide(peak, F.when(off != 0, off)).alias("peak_ratio"),
    )


def booking_curve(spark: SparkSession, root: str, days: list[int] | None = None) -> DataFrame:
    """Share of dated clean bookings made at least ``days_before`` days ahead,
    per destination, all thresholds counted in one pass."""
    days = days or BOOKING_CURVE_DAYS
    lead = F.col("lead_time_days")
    counts = _clean(spark, root).filter(lead.isNotNull()).groupBy("destination").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(lead >= d).alias(f"_a{i}") for i, d in enumerate(days)],
    )
    points = F.array(
        *[F.struct(F.lit(d).alias("days_before"), F.col(f"_a{i}").alias("n_ahead")) for i, d in enumerate(days)]
    )
    return counts.select("destination", "_n", F.inline(points)).select(
        "destination",
        F.col("days_before").cast("int"),
        "n_ahead",
        (F.col("n_ahead") / F.col("_n")).alias("share_ahead"),
    )


def booking_pace_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Clean bookings made per destination and booking month, and how many
    of them travel in a later month."""
    clean = _clean(spark, root).filter(F.col("booking_date").isNotNull())
    bm = month_start("booking_date")
    return clean.groupBy("destination", bm.alias("booking_month")).agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(month_start("travel_date") > bm).alias("travel_after"),
    )


def monthly_revenue_by_destination(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, bookings and travellers per destination and travel month."""
    clean = _clean(spark, root).filter(F.col("travel_date").isNotNull())
    return clean.groupBy("destination", month_start("travel_date").alias("ds")).agg(
        F.sum("total_price").alias("revenue"),
        F.count(F.lit(1)).alias("bookings"),
        F.sum("n_travelers").cast("bigint").alias("travellers"),
    )


def price_rule_violations(spark: SparkSession, root: str, tolerance: float = 0.011) -> DataFrame:
    """Clean bookings whose total breaks nightly price x nights x (1 + 15%
    per extra traveller), beyond cent rounding."""
    clean = _clean(spark, root).filter(is_number("price_per_night"))
    expected = F.col("price_per_night") * F.col("duration_nights") * (
        F.lit(1.0) + F.lit(0.15) * (F.col("n_travelers") - 1)
    )
    return (
        clean.select(
            "reservation_id", "price_per_night", "duration_nights", "n_travelers", "total_price",
            expected.alias("expected_total"),
        )
        .filter(F.abs(F.col("total_price") - F.col("expected_total")) > tolerance)
        .withColumn("ratio", safe_ratio("total_price", F.when(F.col("expected_total") != 0, F.col("expected_total"))))
    )


def approx_distinct_clients_by_destination(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct clients per destination (HyperLogLog++), a fixed
    small sketch per destination whatever the data size."""
    return _clean(spark, root).groupBy("destination").agg(
        F.approx_count_distinct("client_id", rsd).alias("approx_clients")
    )


def _approx_quantiles(df: DataFrame, value: str, out_type: str, names: tuple[str, str]) -> DataFrame:
    q = F.percentile_approx(value, [0.5, 0.9], 10000)
    return df.groupBy("destination").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "destination",
        "n",
        F.col("_q")[0].cast(out_type).alias(names[0]),
        F.col("_q")[1].cast(out_type).alias(names[1]),
    )


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and 90th-percentile nightly price per destination, from a
    bounded-size quantile sketch (rank error at most 1/10000 of n)."""
    clean = _clean(spark, root).filter(is_number("price_per_night"))
    return _approx_quantiles(clean, "price_per_night", "double", ("p50_price", "p90_price"))


def approx_lead_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and 90th-percentile lead time per destination (sketch-based)."""
    clean = _clean(spark, root).filter(F.col("lead_time_days").isNotNull())
    return _approx_quantiles(clean, "lead_time_days", "int", ("p50_lead", "p90_lead"))


def unknown_destinations(spark: SparkSession, root: str) -> DataFrame:
    """Raw destination values that match no listed name exactly, with the
    listed name they equal after folding (outer space, case, accents), or
    NULL when none or several match.

    Raw rows are counted per value first, so the joins see one row per
    distinct value.
    """
    raw = raw_reservations(spark, root).filter(F.col("destination").isNotNull())
    values = raw.groupBy("destination").agg(F.count(F.lit(1)).alias("n_rows"))
    names = read_table(spark, root, "destinations").select("name")
    unknown = values.join(names, values["destination"] == names["name"], "left_anti")
    folded_names = names.groupBy(fold_name("name").alias("_key")).agg(
        F.count(F.lit(1)).alias("_matches"), F.min("name").alias("_name")
    )
    keyed = unknown.withColumn("_key", fold_name("destination"))
    joined = keyed.join(folded_names, "_key", "left")
    return joined.select(
        "destination",
        "n_rows",
        F.when(F.col("_matches") == 1, F.col("_name")).alias("suggested_name"),
    )


# -- reference SQL (DuckDB) used by the tests ---------------------------------

_WITH_CLEAN = "WITH " + CLEAN_RESERVATIONS_CTE

BOOKINGS_BY_DESTINATION_SQL = _WITH_CLEAN + """
SELECT destination, count(*) AS count FROM clean GROUP BY destination ORDER BY count DESC, destination
"""

DISTINCT_DESTINATIONS_SQL = _WITH_CLEAN + "SELECT DISTINCT destination FROM clean"

TABLE_ROW_COUNTS_SQL = """
SELECT 'destinations' AS table_name, count(*) AS row_count FROM destinations
UNION ALL SELECT 'reservations_raw', count(*) FROM reservations_raw
UNION ALL SELECT 'reviews_raw', count(*) FROM reviews_raw
UNION ALL SELECT 'weather_raw', count(*) FROM weather_raw
UNION ALL SELECT 'weather_responses', count(*) FROM weather_responses
UNION ALL SELECT 'stays_raw', count(*) FROM stays_raw
"""

LEAD_TIME_BY_DESTINATION_SQL = _WITH_CLEAN + """
SELECT destination, count(lead_time_days) AS n_dated, avg(lead_time_days) AS avg_lead_time,
       min(lead_time_days) AS min_lead_time, max(lead_time_days) AS max_lead_time,
       count(*) FILTER (WHERE lead_time_days < 0) AS n_negative
FROM clean GROUP BY destination
"""

NATIONALITY_MIX_SQL = _WITH_CLEAN + """
SELECT destination, nationality, count(*) AS count,
       count(*) / sum(count(*)) OVER (PARTITION BY destination) AS share
FROM clean GROUP BY destination, nationality
"""

PARTY_SIZE_MIX_SQL = _WITH_CLEAN + """
SELECT destination, n_travelers, count(*) AS count,
       count(*) / sum(count(*)) OVER (PARTITION BY destination) AS share
FROM clean GROUP BY destination, n_travelers
"""

TOP_CLIENTS_BY_SPEND_SQL = _WITH_CLEAN + """
, spend AS (
  SELECT client_id, CAST(round(sum(CAST(total_price AS DECIMAL(38, 10))), 2) AS DOUBLE) AS total_spend,
         count(*) AS nb_reservations
  FROM clean GROUP BY client_id
)
SELECT CAST(row_number() OVER (ORDER BY total_spend DESC, client_id) AS INTEGER) AS rank,
       client_id, total_spend, nb_reservations
FROM spend QUALIFY rank <= 100
"""

CLIENT_LIFETIME_VALUE_SQL = _WITH_CLEAN + """
, per_client AS (
  SELECT client_id, min(date_trunc('month', travel_date))::DATE AS first_month,
         max(date_trunc('month', travel_date))::DATE AS last_month, count(*) AS nb_reservations,
         CAST(round(sum(CAST(total_price AS DECIMAL(38, 10))), 2) AS DOUBLE) AS total_spend
  FROM clean GROUP BY client_id
)
SELECT client_id, first_month, last_month,
       CAST(date_diff('month', first_month, last_month) + 1 AS INTEGER) AS active_months,
       nb_reservations, total_spend, total_spend / nb_reservations AS spend_per_booking
FROM per_client
"""

REPEAT_CLIENTS_SQL = _WITH_CLEAN + """
, pairs AS (SELECT destination, client_id, count(*) AS n FROM clean GROUP BY destination, client_id)
SELECT destination, count(*) AS n_clients, count(*) FILTER (WHERE n >= 2) AS n_repeat,
       (count(*) FILTER (WHERE n >= 2)) / count(*) AS repeat_share
FROM pairs GROUP BY destination
"""

CLIENT_ATTRIBUTE_CONFLICTS_SQL = _WITH_CLEAN + """
SELECT client_id, count(*) AS nb_reservations, count(DISTINCT nationality) AS n_nationalities,
       count(DISTINCT client_age) AS n_ages
FROM clean GROUP BY client_id
HAVING count(DISTINCT nationality) > 1 OR count(DISTINCT client_age) > 1
"""

PEAK_SEASON_SHARE_SQL = _WITH_CLEAN + """
SELECT d.destination_id, d.name,
       count(c.reservation_id) AS n_bookings,
       count(c.reservation_id) FILTER (WHERE list_contains(d.peak_months, month(c.travel_date))) AS n_peak,
       CASE WHEN count(c.reservation_id) > 0 THEN
         (count(c.reservation_id) FILTER (WHERE list_contains(d.peak_months, month(c.travel_date))))
         / count(c.reservation_id) END AS peak_share
FROM destinations d LEFT JOIN clean c ON c.destination = d.name AND c.travel_date IS NOT NULL
GROUP BY d.destination_id, d.name
"""

SEASONAL_PRICE_INDEX_SQL = _WITH_CLEAN + """
, priced AS (
  SELECT d.destination_id, d.name, c.price_per_night AS p,
         list_contains(d.peak_months, month(c.travel_date)) AS peak
  FROM destinations d LEFT JOIN clean c
    ON c.destination = d.name AND c.travel_date IS NOT NULL
   AND c.price_per_night IS NOT NULL AND NOT isnan(c.price_per_night)
), means AS (
  SELECT destination_id, name, avg(p) FILTER (WHERE peak) AS avg_peak_price,
         avg(p) FILTER (WHERE NOT peak) AS avg_offpeak_price
  FROM priced GROUP BY destination_id, name
)
SELECT *, CASE WHEN avg_offpeak_price <> 0 THEN avg_peak_price / avg_offpeak_price END AS peak_ratio FROM means
"""

BOOKING_CURVE_SQL = _WITH_CLEAN + """
, dated AS (SELECT destination, lead_time_days FROM clean WHERE lead_time_days IS NOT NULL),
thresholds AS (SELECT unnest([0, 7, 14, 30, 60, 90, 120, 180]) AS days_before)
SELECT destination, CAST(days_before AS INTEGER) AS days_before,
       count(*) FILTER (WHERE lead_time_days >= days_before) AS n_ahead,
       (count(*) FILTER (WHERE lead_time_days >= days_before)) / count(*) AS share_ahead
FROM dated, thresholds GROUP BY destination, days_before
"""

BOOKING_PACE_BY_MONTH_SQL = _WITH_CLEAN + """
SELECT destination, date_trunc('month', booking_date)::DATE AS booking_month, count(*) AS bookings,
       count(*) FILTER (WHERE date_trunc('month', travel_date) > date_trunc('month', booking_date)) AS travel_after
FROM clean WHERE booking_date IS NOT NULL GROUP BY ALL
"""

MONTHLY_REVENUE_BY_DESTINATION_SQL = _WITH_CLEAN + """
SELECT destination, date_trunc('month', travel_date)::DATE AS ds, sum(total_price) AS revenue,
       count(*) AS bookings, sum(n_travelers)::BIGINT AS travellers
FROM clean WHERE travel_date IS NOT NULL GROUP BY ALL
"""

PRICE_RULE_VIOLATIONS_SQL = _WITH_CLEAN + """
, priced AS (
  SELECT reservation_id, price_per_night, duration_nights, n_travelers, total_price,
         price_per_night * duration_nights * (1.0 + 0.15 * (n_travelers - 1)) AS expected_total
  FROM clean WHERE price_per_night IS NOT NULL AND NOT isnan(price_per_night)
)
SELECT *, CASE WHEN expected_total <> 0 THEN total_price / expected_total END AS ratio
FROM priced WHERE abs(total_price - expected_total) > 0.011
"""

UNKNOWN_DESTINATIONS_SQL = """
WITH vals AS (
  SELECT destination, count(*) AS n_rows FROM reservations_raw
  WHERE destination IS NOT NULL GROUP BY destination
), unknown AS (
  SELECT * FROM vals WHERE destination NOT IN (SELECT name FROM destinations)
), folded AS (
  SELECT strip_accents(lower(regexp_replace(name, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g'))) AS k,
         count(*) AS m, min(name) AS name
  FROM destinations GROUP BY k
)
SELECT u.destination, u.n_rows, CASE WHEN f.m = 1 THEN f.name END AS suggested_name
FROM unknown u LEFT JOIN folded f
  ON strip_accents(lower(regexp_replace(u.destination, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g'))) = f.k
"""
