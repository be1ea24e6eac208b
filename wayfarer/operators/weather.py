"""Daily weather: cleaning delivered rows, flattening API captures, and
attaching arrival-day weather to bookings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.functions.dates import parse_iso_date
from wayfarer.operators.dedup import first_per_key, latest_first
from wayfarer.sources.schemas import WEATHER_PAYLOAD

WEATHER_COLUMNS = ["date", "temp_max", "temp_min", "precipitation", "destination"]
MEASURES = ["temp_max", "temp_min", "precipitation"]

# The four arrays of a capture's ``daily`` member, in payload order, and the
# row columns they become.
DAILY_ARRAYS = [
    ("time", "date"),
    ("temperature_2m_max", "temp_max"),
    ("temperature_2m_min", "temp_min"),
    ("precipitation_sum", "precipitation"),
]

# Reasons a capture cannot be flattened, in checking order.
PAYLOAD_REASONS = ["null_payload", "invalid_json", "missing_daily", "ragged_arrays"]


def clean_weather(raw: DataFrame) -> DataFrame:
    """One observation per (date, destination).

    ``date`` becomes a date when it is an exact ISO day, else NULL (a NULL
    date is one key value). Rows without a destination or ``temp_max`` are
    dropped; rows with NULL date, ``temp_min`` or precipitation stay. The kept
    row is the first by temp_max, temp_min, precipitation ascending, NULLs
    last. Destination text is compared exactly as stored.
    """
    typed = raw.select(
        parse_iso_date("date").alias("date"),
        "temp_max",
        "temp_min",
        "precipitation",
        "destination",
    ).filter(F.col("destination").isNotNull() & F.col("temp_max").isNotNull())
    return first_per_key(typed, ["date", "destination"], MEASURES)


def parse_payloads(responses: DataFrame) -> DataFrame:
    """Captures with their parsed payload (``doc``) and ``reason``, NULL when
    the capture can be flattened.

    The payload is parsed once against a declared schema; a member that is
    absent or not an array parses as NULL.
    """
    doc = F.from_json("payload", WEATHER_PAYLOAD)
    parsed = responses.withColumn("_doc", doc)
    arrays = [F.col(f"_doc.daily.{name}") for name, _ in DAILY_ARRAYS]
    sizes = [F.size(a) for a in arrays]
    any_missing = arrays[0].isNull()
    for a in arrays[1:]:
        any_missing = any_missing | a.isNull()
    ragged = (sizes[0] != sizes[1]) | (sizes[0] != sizes[2]) | (sizes[0] != sizes[3])
    # A complete object lists its keys, and makes an array of one when put in
    # brackets; anything after it makes that array longer or unreadable.
    alone = F.json_array_length(F.concat(F.lit("["), F.col("payload"), F.lit("]"))) == 1
    complete_object = F.json_object_keys("payload").isNotNull() & F.coalesce(alone, F.lit(False))
    reason = (
        F.when(F.col("payload").isNull(), F.lit("null_payload"))
        .when(~complete_object, F.lit("invalid_json"))
        .when(F.col("_doc.daily").isNull() | any_missing, F.lit("missing_daily"))
        .when(ragged, F.lit("ragged_arrays"))
    )
    return parsed.withColumn("reason", reason)


def payload_quarantine(parsed: DataFrame) -> DataFrame:
    """Captures that cannot be flattened: response_id, destination,
    fetched_at, reason."""
    return parsed.filter(F.col("reason").isNotNull()).select("response_id", "destination", "fetched_at", "reason")


def flatten_parsed(parsed: DataFrame) -> DataFrame:
    """One row per array position of each readable capture.

    ``destination`` comes from the capture row, not the payload, and days
    are local to the destination, so they are never shifted.
    """
    readable = parsed.filter(F.col("reason").isNull())
    zipped = F.arrays_zip(*[F.col(f"_doc.daily.{name}").alias(col) for name, col in DAILY_ARRAYS])
    exploded = readable.select("response_id", "fetched_at", "destination", F.inline(zipped))
    return exploded.select(
        "response_id",
        "fetched_at",
        "destination",
        parse_iso_date("date").alias("date"),
        *[F.col(m).try_cast("double").alias(m) for m in MEASURES],
    )


def flatten_weather_responses(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(daily rows, quarantined captures) of weather API captures."""
    parsed = parse_payloads(responses)
    return flatten_parsed(parsed), payload_quarantine(parsed)


def newest_per_day(daily: DataFrame) -> DataFrame:
    """One row per (destination, date) from the capture with the latest
    ``fetched_at``, ties to the larger ``response_id``.

    The measures come whole from that capture, even when NULL. Rows without
    destination or date are dropped. The choice is associative, so batches
    can be merged in any order and re-applied safely.
    """
    rows = daily.filter(F.col("destination").isNotNull() & F.col("date").isNotNull()).select(
        "destination", "date", *MEASURES, "fetched_at", "response_id"
    )
    return first_per_key(rows, ["destination", "date"], [latest_first("fetched_at"), -F.col("response_id")])


def complete_days(delivered: DataFrame, captured: DataFrame) -> DataFrame:
    """Every day from each destination's first to its last in either table, without missing values.

    Each measure is the delivered value, or else the captured one, or else an estimate on the straight line
    between the nearest known days around it (outside them, the nearest known value). NULL and NaN are
    missing; ``n_estimated`` counts the estimates. A measure never observed at a destination stays NULL.
    Both tables hold one row per destination and day; undated rows are ignored.
    """

    def known(rows: DataFrame, suffix: str) -> DataFrame:
        values = [F.when(~F.isnan(m), F.col(m)).alias(m + suffix) for m in MEASURES]
        return rows.where("date is not null").select("destination", "date", *values)

    both = known(delivered, "_d").join(known(captured, "_c"), ["destination", "date"], "full")
    both = both.select("destination", "date", *[F.coalesce(m + "_d", m + "_c").alias(m) for m in MEASURES])
    spans = both.groupBy("destination").agg(F.sequence(F.min("date"), F.max("date")).alias("days"))
    every = spans.select("destination", F.explode("days").alias("date")).join(both, ["destination", "date"], "left")

    in_time = Window.partitionBy("destination").orderBy("date")
    until, after = in_time.rowsBetween(Window.unboundedPreceding, 0), in_time.rowsBetween(0, Window.unboundedFollowing)
    points = {m: F.when(F.col(m).isNotNull(), F.struct("date", F.col(m).alias("value"))) for m in MEASURES}
    around = {f"_{m}_before": F.last(p, ignorenulls=True).over(until) for m, p in points.items()}
    around |= {f"_{m}_after": F.first(p, ignorenulls=True).over(after) for m, p in points.items()}

    def filled(m: str) -> Column:
        before, later = F.col(f"_{m}_before"), F.col(f"_{m}_after")
        share = F.datediff("date", before["date"]) / F.datediff(later["date"], before["date"])
        line = before["value"] + (later["value"] - before["value"]) * share
        between = before.isNotNull() & later.isNotNull()
        return F.when(F.col(m).isNotNull(), F.col(m)).when(between, line).otherwise(F.coalesce(before["value"], later["value"])).alias(m)

    estimated = [(F.col(m).isNull() & F.coalesce(f"_{m}_before", f"_{m}_after").isNotNull()).cast("int") for m in MEASURES]
    return every.withColumns(around).select("destination", "date", *[filled(m) for m in MEASURES], sum(estimated, F.lit(0)).alias("n_estimated"))


def weather_rows_as_text(daily: DataFrame) -> DataFrame:
    """Flattened capture rows in the delivered row layout (date as ISO text)."""
    return daily.select(
        F.date_format("date", "yyyy-MM-dd").alias("date"),
        "temp_max",
        "temp_min",
        "precipitation",
        "destination",
    )


def arrivals(bookings: DataFrame) -> DataFrame:
    """How many bookings (``n``) arrive at each destination on each day. Reports
    on arrival-day weather join this table, which is bounded by places x days,
    instead of every booking."""
    return bookings.groupBy("destination", "travel_date").agg(F.count(F.lit(1)).alias("n"))


def enrich_with_weather(bookings: DataFrame, weather: DataFrame) -> DataFrame:
    """Left-join arrival-day weather onto bookings or :func:`arrivals`.

    Keys are the exact destination text and ``travel_date = date``. Clean
    weather is unique on that key, so every row gives exactly one row. Rows
    without a travel date stay and have no weather.
    """
    w = weather.select(
        F.col("destination").alias("_w_destination"),
        F.col("date").alias("_w_date"),
        *MEASURES,
    ).filter(F.col("_w_date").isNotNull())
    cond = (bookings["destination"] == w["_w_destination"]) & (bookings["travel_date"] == w["_w_date"])
    return bookings.join(w, cond, "left").select(*bookings.columns, *MEASURES)


def total_where(condition: Column, n: Column) -> Column:
    """Sum of ``n`` over the rows that meet a condition; 0 when none does."""
    return F.coalesce(F.sum(F.when(condition, n)), F.lit(0)).cast("bigint")


def match_rate(enriched: DataFrame, marker: str = "temp_max", n: Column | None = None) -> DataFrame:
    """One row: matched (marker not NULL), total, and the match percentage
    rounded half up to one decimal (NULL when there are no rows). A row stands
    for ``n`` bookings, by default for one."""
    n = F.lit(1) if n is None else n
    return enriched.agg(
        total_where(F.col(marker).isNotNull(), n).alias("matched"),
        total_where(F.lit(True), n).alias("total"),
    ).select(
        "matched",
        "total",
        F.round(F.try_divide(F.col("matched") * F.lit(100.0), F.col("total")), 1).alias("pct"),
    )


def is_rainy(precipitation: Column) -> Column:
    """A rainy day has precipitation above zero; NULL is not rainy."""
    return F.coalesce(precipitation > 0, F.lit(False))
