"""Weather jobs: delivered rows, API captures, and weather reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer.functions.dates import month_start
from wayfarer.operators import weather as ops
from wayfarer.sources import appended
from wayfarer.sources.files import ensure_checkpoint_folder, sink_parquet
from wayfarer.sources.tables import read_curated, read_table


def clean_weather(spark: SparkSession, root: str) -> DataFrame:
    """One delivered observation per destination and day."""
    return ops.clean_weather(read_table(spark, root, "weather_raw"))


def curated_weather(spark: SparkSession, root: str) -> DataFrame:
    """The curated weather table stored under ``root``, or else the delivered
    rows, cleaned."""
    stored = read_curated(spark, root, "weather")
    return clean_weather(spark, root) if stored is None else stored


def run_clean_weather(spark: SparkSession, root: str, out_path: str) -> int:
    """Write the curated weather table (replacing it); return its row count."""
    sink_parquet(clean_weather(spark, root), out_path)
    return spark.read.parquet(out_path).count()


def _responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "weather_responses")


def flatten_weather_responses(spark: SparkSession, root: str) -> DataFrame:
    """Daily rows of every readable weather capture."""
    daily, _ = ops.flatten_weather_responses(_responses(spark, root))
    return daily


def quarantine_weather_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Captures that cannot be flattened, each with its first reason."""
    _, quarantined = ops.flatten_weather_responses(_responses(spark, root))
    return quarantined


def run_flatten_weather_responses(spark: SparkSession, root: str, rows_path: str, quarantine_path: str) -> None:
    """Parse the captures once, write the quarantine, then the daily rows.

    The parsed captures are checkpointed to the shared folder so the JSON is
    parsed once for both outputs.
    """
    ensure_checkpoint_folder(spark)
    parsed = ops.parse_payloads(_responses(spark, root)).checkpoint()
    sink_parquet(ops.payload_quarantine(parsed), quarantine_path)
    sink_parquet(ops.flatten_parsed(parsed), rows_path)


def upsert_weather_responses(spark: SparkSession, root: str) -> DataFrame:
    """The newest value of each destination day across overlapping captures."""
    return ops.newest_per_day(flatten_weather_responses(spark, root))


def apply_capture_batch(table_path: str, quarantine_path: str, captures: DataFrame) -> None:
    """Add a batch of captures to the weather table at ``table_path``, and its
    unreadable ones to the quarantine.

    Only the batch's newest value per destination and day is stored. Captures
    may come in any order, and a batch applied again changes nothing that
    readers see.
    """
    parsed = ops.parse_payloads(captures).persist()
    appended.append_batch(ops.payload_quarantine(parsed), quarantine_path)
    appended.append_batch(ops.newest_per_day(ops.flatten_parsed(parsed)), table_path)
    parsed.unpersist()


def read_captured(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The newest value per destination and day over all batches, or None."""
    return appended.read_merged(spark, table_path, ops.newest_per_day)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame | None:
    """Each unreadable capture once, or None where no batch was applied."""
    return appended.read_merged(spark, quarantine_path, lambda rows: rows.dropDuplicates(["response_id"]))


def combined_weather(spark: SparkSession, root: str) -> DataFrame:
    """Delivered rows and flattened captures appended, then cleaned as one
    delivered table."""
    delivered = read_table(spark, root, "weather_raw").select(*ops.WEATHER_COLUMNS)
    captured = ops.weather_rows_as_text(flatten_weather_responses(spark, root))
    return ops.clean_weather(delivered.unionByName(captured))


def complete_daily_weather(spark: SparkSession, root: str) -> DataFrame:
    """Daily weather of every listed destination without gaps, from deliveries, captures and estimates."""
    listed = read_table(spark, root, "destinations").select(F.col("name").alias("destination"))
    delivered, captured = (rows.join(listed, "destination", "left_semi") for rows in (clean_weather(spark, root), upsert_weather_responses(spark, root)))
    return ops.complete_days(delivered, captured)


def run_complete_daily_weather(spark: SparkSession, root: str, out_path: str) -> int:
    """Write the complete weather table (replacing it); return its row count."""
    sink_parquet(complete_daily_weather(spark, root), out_path)
    return spark.read.parquet(out_path).count()


def weather_coverage_by_destination(spark: SparkSession, root: str) -> DataFrame:
    """Per destination and year: days between the destination's first and
    last weather day, and how many of them have a clean observation from
    delivered rows, from captures, and from both combined.

    Each source is reduced to distinct (destination, day) pairs before they
    are joined, so the work after the first aggregation is bounded by
    destinations x days.
    """
    delivered = clean_weather(spark, root).filter(F.col("date").isNotNull()).select(
        "destination", "date", F.lit(True).alias("_d")
    )
    captured = (
        upsert_weather_responses(spark, root)
        .filter(F.col("temp_max").isNotNull())
        .select("destination", "date", F.lit(True).alias("_c"))
        .distinct()
    )
    days = delivered.join(captured, ["destination", "date"], "full")
    spans = days.groupBy("destination").agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    years = spans.select(
        "destination", "_first", "_last",
        F.explode(F.sequence(F.year("_first"), F.year("_last"))).alias("year"),
    )
    expected = years.select(
        "destination",
        F.col("year").cast("int").alias("year"),
        (
            F.datediff(
                F.least(F.col("_last"), F.make_date("year", F.lit(12), F.lit(31))),
                F.greatest(F.col("_first"), F.make_date("year", F.lit(1), F.lit(1))),
            )
            + 1
        ).alias("expected_days"),
    )
    covered = days.groupBy("destination", F.year("date").cast("int").alias("year")).agg(
        F.count_if(F.col("_d")).alias("delivered_days"),
        F.count_if(F.col("_c")).alias("captured_days"),
        F.count(F.lit(1)).alias("covered_days"),
    )
    out = expected.join(covered, ["destination", "year"], "left").na.fill(
        0, ["delivered_days", "captured_days", "covered_days"]
    )
    return out.select(
        "destination", "year", F.col("expected_days").cast("int"), "delivered_days", "captured_days",
        "covered_days", (F.col("covered_days") / F.col("expected_days")).alias("coverage"),
    )


def monthly_weather_by_destination(spark: SparkSession, root: str) -> DataFrame:
    """Clean weather per destination and calendar month."""
    return monthly_weather(curated_weather(spark, root))


def monthly_weather(clean: DataFrame) -> DataFrame:
    dated = clean.filter(F.col("date").isNotNull())
    return dated.groupBy("destination", month_start("date").alias("ds")).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg("temp_max").alias("avg_temp_max"),
        F.avg("temp_min").alias("avg_temp_min"),
        F.sum("precipitation").alias("total_precipitation"),
        F.count_if(ops.is_rainy(F.col("precipitation"))).alias("rainy_days"),
    )


def weather_date_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of missing days inside each destination's clean weather history.

    Clean weather holds at most one row per destination and day, so each
    window partition is bounded by the length of the calendar, not by data
    volume.
    """
    days = curated_weather(spark, root).filter(F.col("date").isNotNull()).select("destination", "date")
    nxt = F.lead("date").over(Window.partitionBy("destination").orderBy("date"))
    with_next = days.withColumn("_next", nxt)
    gaps = with_next.filter(F.datediff("_next", "date") > 1)
    return gaps.select(
        "destination",
        F.date_add("date", 1).alias("gap_start"),
        F.date_sub("_next", 1).alias("gap_end"),
        (F.datediff("_next", "date") - 1).cast("int").alias("gap_days"),
    )


def weather_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Hottest and wettest day per destination and year (ties to the
    earliest day)."""
    dated = curated_weather(spark, root).filter(F.col("date").isNotNull())
    hottest = F.min(F.struct((-F.col("temp_max")).alias("k"), F.col("date").alias("d"), F.col("temp_max").alias("v")))
    wet = F.col("precipitation")
    wettest = F.min(
        F.when(wet.isNotNull() & ~F.isnan(wet), F.struct((-wet).alias("k"), F.col("date").alias("d"), wet.alias("v")))
    )
    out = dated.groupBy("destination", F.year("date").alias("year")).agg(hottest.alias("_h"), wettest.alias("_w"))
    return out.select(
        "destination",
        F.col("year").cast("int"),
        F.col("_h.d").alias("hottest_date"),
        F.col("_h.v").alias("max_temp"),
        F.col("_w.d").alias("wettest_date"),
        F.col("_w.v").alias("max_precipitation"),
    )


# -- reference SQL (DuckDB) used by the tests ---------------------------------

CLEAN_WEATHER_CTE = """
clean_weather AS (
  SELECT date, temp_max, temp_min, precipitation, destination FROM (
    SELECT CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                THEN TRY_CAST(date AS DATE) END AS date,
           temp_max, temp_min, precipitation, destination
    FROM weather_raw WHERE destination IS NOT NULL AND temp_max IS NOT NULL
  )
  QUALIFY row_number() OVER (PARTITION BY date, destination
      ORDER BY temp_max NULLS LAST, temp_min NULLS LAST, precipitation NULLS LAST) = 1
)
"""

CLEAN_WEATHER_SQL = "WITH " + CLEAN_WEATHER_CTE + "SELECT * FROM clean_weather"

MONTHLY_WEATHER_SQL = "WITH " + CLEAN_WEATHER_CTE + """
SELECT destination, date_trunc('month', date)::DATE AS ds, count(*) AS n_days,
       avg(temp_max) AS avg_temp_max, avg(temp_min) AS avg_temp_min,
       sum(precipitation) AS total_precipitation,
       count(*) FILTER (WHERE precipitation > 0) AS rainy_days
FROM clean_weather WHERE date IS NOT NULL GROUP BY ALL
"""

WEATHER_DATE_GAPS_SQL = "WITH " + CLEAN_WEATHER_CTE + """
, nxt AS (
  SELECT destination, date, lead(date) OVER (PARTITION BY destination ORDER BY date) AS next_date
  FROM clean_weather WHERE date IS NOT NULL
)
SELECT destination, date + 1 AS gap_start, next_date - 1 AS gap_end,
       CAST(date_diff('day', date, next_date) - 1 AS INTEGER) AS gap_days
FROM nxt WHERE date_diff('day', date, next_date) > 1
"""

WEATHER_EXTREMES_SQL = "WITH " + CLEAN_WEATHER_CTE + """
, dated AS (SELECT *, CAST(year(date) AS INTEGER) AS yr FROM clean_weather WHERE date IS NOT NULL),
hot AS (
  SELECT destination, yr, date AS hottest_date, temp_max AS max_temp FROM dated
  QUALIFY row_number() OVER (PARTITION BY destination, yr ORDER BY temp_max DESC, date) = 1
),
wet AS (
  SELECT destination, yr, date AS wettest_date, precipitation AS max_precipitation FROM dated
  WHERE precipitation IS NOT NULL AND NOT isnan(precipitation)
  QUALIFY row_number() OVER (PARTITION BY destination, yr ORDER BY precipitation DESC, date) = 1
)
SELECT h.destination, h.yr AS year, hottest_date, max_temp, wettest_date, max_precipitation
FROM hot h LEFT JOIN wet w ON h.destination = w.destination AND h.yr = w.yr
"""


# Captures: the first failing check of each, then the daily rows of the
# readable ones (the four arrays unnested side by side).
PARSED_CAPTURES_CTE = """
parsed AS (
  SELECT response_id, destination, fetched_at, payload, CASE
    WHEN payload IS NULL THEN 'null_payload'
    WHEN NOT coalesce(json_valid(payload), false) OR json_type(payload) <> 'OBJECT' THEN 'invalid_json'
    WHEN coalesce(json_type(payload, '$.daily.time'), '') <> 'ARRAY'
      OR coalesce(json_type(payload, '$.daily.temperature_2m_max'), '') <> 'ARRAY'
      OR coalesce(json_type(payload, '$.daily.temperature_2m_min'), '') <> 'ARRAY'
      OR coalesce(json_type(payload, '$.daily.precipitation_sum'), '') <> 'ARRAY' THEN 'missing_daily'
    WHEN json_array_length(payload, '$.daily.time') <> json_array_length(payload, '$.daily.temperature_2m_max')
      OR json_array_length(payload, '$.daily.time') <> json_array_length(payload, '$.daily.temperature_2m_min')
      OR json_array_length(payload, '$.daily.time') <> json_array_length(payload, '$.daily.precipitation_sum')
      THEN 'ragged_arrays'
    END AS reason
  FROM weather_responses
),
typed_captures AS (
  SELECT response_id, fetched_at, destination,
    json_transform(payload, '{"daily": {"time": ["VARCHAR"], "temperature_2m_max": ["DOUBLE"],
      "temperature_2m_min": ["DOUBLE"], "precipitation_sum": ["DOUBLE"]}}') AS j
  FROM parsed WHERE reason IS NULL
),
flat AS (
  SELECT response_id, fetched_at, destination,
    unnest(j.daily.time) AS t, unnest(j.daily.temperature_2m_max) AS temp_max,
    unnest(j.daily.temperature_2m_min) AS temp_min, unnest(j.daily.precipitation_sum) AS precipitation
  FROM typed_captures
),
flattened AS (
  SELECT response_id, fetched_at, destination,
    CASE WHEN regexp_matches(t, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(t AS DATE) END AS date,
    temp_max, temp_min, precipitation
  FROM flat
)
"""

FLATTEN_WEATHER_RESPONSES_SQL = "WITH " + PARSED_CAPTURES_CTE + "SELECT * FROM flattened"

QUARANTINE_WEATHER_PAYLOADS_SQL = (
    "WITH " + PARSED_CAPTURES_CTE + "SELECT response_id, destination, fetched_at, reason FROM parsed "
    "WHERE reason IS NOT NULL"
)

UPSERT_WEATHER_RESPONSES_SQL = "WITH " + PARSED_CAPTURES_CTE + """
SELECT destination, date, temp_max, temp_min, precipitation, fetched_at, response_id FROM flattened
WHERE destination IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY destination, date ORDER BY fetched_at DESC, response_id DESC) = 1
"""

COMBINED_WEATHER_SQL = (
    "WITH "
    + PARSED_CAPTURES_CTE
    + """, combined_raw AS (
  SELECT date, temp_max, temp_min, precipitation, destination FROM weather_raw
  UNION ALL
  SELECT strftime(date, '%Y-%m-%d'), temp_max, temp_min, precipitation, destination FROM flattened
), """
    + CLEAN_WEATHER_CTE.replace("FROM weather_raw", "FROM combined_raw")
    + "SELECT * FROM clean_weather"
)

WEATHER_COVERAGE_SQL = (
    "WITH "
    + PARSED_CAPTURES_CTE
    + ", "
    + CLEAN_WEATHER_CTE
    + """
, delivered AS (SELECT DISTINCT destination, date FROM clean_weather WHERE date IS NOT NULL),
captured AS (
  SELECT destination, date FROM (
    SELECT destination, date, temp_max FROM flattened WHERE destination IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY destination, date ORDER BY fetched_at DESC, response_id DESC) = 1
  ) WHERE temp_max IS NOT NULL
),
days AS (
  SELECT coalesce(d.destination, c.destination) AS destination, coalesce(d.date, c.date) AS date,
         d.date IS NOT NULL AS in_delivered, c.date IS NOT NULL AS in_captured
  FROM delivered d FULL JOIN captured c ON d.destination = c.destination AND d.date = c.date
),
spans AS (SELECT destination, min(date) AS first_day, max(date) AS last_day FROM days GROUP BY destination),
years AS (
  SELECT destination, first_day, last_day, unnest(range(year(first_day), year(last_day) + 1)) AS yr FROM spans
),
expected AS (
  SELECT destination, CAST(yr AS INTEGER) AS year,
         CAST(date_diff('day', greatest(first_day, make_date(yr, 1, 1)), least(last_day, make_date(yr, 12, 31))) + 1
              AS INTEGER) AS expected_days
  FROM years
),
covered AS (
  SELECT destination, CAST(year(date) AS INTEGER) AS year, count(*) FILTER (WHERE in_delivered) AS delivered_days,
         count(*) FILTER (WHERE in_captured) AS captured_days, count(*) AS covered_days
  FROM days GROUP BY ALL
)
SELECT e.destination, e.year, e.expected_days, coalesce(c.delivered_days, 0) AS delivered_days,
       coalesce(c.captured_days, 0) AS captured_days, coalesce(c.covered_days, 0) AS covered_days,
       coalesce(c.covered_days, 0) / e.expected_days AS coverage
FROM expected e LEFT JOIN covered c USING (destination, year)
"""
)

COMPLETE_DAILY_WEATHER_SQL = (
    "WITH "
    + PARSED_CAPTURES_CTE
    + ", "
    + CLEAN_WEATHER_CTE
    + """, captured AS (
  SELECT * FROM flattened WHERE destination IS NOT NULL AND date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY destination, date ORDER BY fetched_at DESC, response_id DESC) = 1
), long AS (
  SELECT destination, date, measure, 1 AS source, value FROM clean_weather
  UNPIVOT INCLUDE NULLS (value FOR measure IN (temp_max, temp_min, precipitation)) WHERE date IS NOT NULL
  UNION ALL
  SELECT destination, date, measure, 2, value FROM (SELECT destination, date, temp_max, temp_min, precipitation FROM captured)
  UNPIVOT INCLUDE NULLS (value FOR measure IN (temp_max, temp_min, precipitation))
), listed AS (
  SELECT * FROM long WHERE destination IN (SELECT name FROM destinations)
), known AS (
  SELECT destination, measure, date, arg_min(value, source) AS value FROM listed
  WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY ALL
), days AS (
  SELECT destination, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM listed GROUP BY destination
), wanted AS (
  SELECT * FROM days, (SELECT unnest(['temp_max', 'temp_min', 'precipitation']) AS measure)
), near AS (
  SELECT w.*, b.date AS d0, b.value AS v0, a.date AS d1, a.value AS v1
  FROM wanted w
  ASOF LEFT JOIN known b ON b.destination = w.destination AND b.measure = w.measure AND w.date >= b.date
  ASOF LEFT JOIN known a ON a.destination = w.destination AND a.measure = w.measure AND w.date <= a.date
), filled AS (
  SELECT *, CASE WHEN d0 = date THEN v0 WHEN d0 IS NULL THEN v1 WHEN d1 IS NULL THEN v0
                 ELSE v0 + (v1 - v0) * (date - d0) / (d1 - d0) END AS value,
         d0 IS DISTINCT FROM date AND coalesce(d0, d1) IS NOT NULL AS estimated
  FROM near
)
SELECT destination, date, max(value) FILTER (measure = 'temp_max'), max(value) FILTER (measure = 'temp_min'),
       max(value) FILTER (measure = 'precipitation'), count_if(estimated)::INTEGER
FROM filled GROUP BY ALL
"""
)
