"""Streaming booking jobs over landed rows.

* :func:`start_clean_reservations` cleans rows as they land and appends each
  booking id once to a curated table (and, optionally, monthly demand
  increments).
* :func:`start_daily_arrivals` counts landed rows per UTC arrival day.
* :func:`start_bookings_watermarked` counts bookings per destination and
  arrival hour, closing windows after a lateness bound.

All keep their progress in a checkpoint folder and can be stopped and
restarted without losing or repeating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, IntegerType, StructField, StructType

from wayfarer.functions.dates import month_start
from wayfarer.operators import bookings as ops
from wayfarer.operators.dedup import first_per_key
from wayfarer.sources.files import new_work_path
from wayfarer.sources.schemas import RESERVATIONS_RAW
from wayfarer.sources.tables import stream_path
from wayfarer.streaming.sinks import batch_folder, read_batches, write_batch

CURATED_COLUMNS = [*ops.RAW_COLUMNS, "lead_time_days"]


def landed_rows(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed booking rows as a stream, read with the declared schema."""
    reader = spark.readStream.schema(RESERVATIONS_RAW)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def first_versions(rows: DataFrame) -> DataFrame:
    """Each booking id once, in the micro-batch in which its first valid row
    lands: the one with the earliest ``received_at``, ties by the other columns.

    Spark's state store holds the row chosen per id. Rows that land in later
    batches order behind it, whatever their ``received_at``, so it never
    changes; a batch sees only the ids that it touches. For very many ids, set
    the RocksDB state store, which needs no memory for them.
    """
    landed = ops.valid_bookings(rows).withColumn("_batch", F.current_timestamp())
    others = [c for c in ops.RAW_COLUMNS if c not in ("reservation_id", "received_at")]
    first = first_per_key(landed, ["reservation_id"], ["_batch", "received_at", *others])
    fresh = first.where(F.col("_batch") == F.current_timestamp())
    return ops.type_dates(fresh).select(*CURATED_COLUMNS)


def store_batch(spark: SparkSession, fresh: DataFrame, batch_id: int, target: str, monthly_target: str | None) -> None:
    """Append one micro-batch's new bookings and, if asked, their count per
    destination and travel month."""
    write_batch(fresh, target, batch_id)
    if monthly_target is not None:
        written = spark.read.parquet(batch_folder(target, batch_id))
        increments = (
            written.filter(F.col("travel_date").isNotNull())
            .groupBy("destination", month_start("travel_date").alias("ds"))
            .agg(F.count(F.lit(1)).alias("y"))
        )
        write_batch(increments, monthly_target, batch_id)


def start_clean_reservations(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    monthly_target: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the cleaning stream from ``source`` into ``target``."""
    rows = landed_rows(spark, source, max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        store_batch(spark, batch, batch_id, target, monthly_target)

    writer = first_versions(rows).writeStream.outputMode("update").foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def curated_table(spark: SparkSession, target: str) -> DataFrame:
    """The appended curated table: one row per booking id."""
    df = read_batches(spark, target)
    if df is None:
        return spark.createDataFrame([], _curated_schema())
    return df.select(*CURATED_COLUMNS)


def monthly_table(spark: SparkSession, monthly_target: str) -> DataFrame:
    """Counted bookings per destination and travel month so far."""
    df = read_batches(spark, monthly_target)
    if df is None:
        return spark.createDataFrame([], "destination string, ds date, y bigint")
    return df.groupBy("destination", "ds").agg(F.sum("y").cast("bigint").alias("y"))


def _curated_schema():
    fields = []
    for f in RESERVATIONS_RAW.fields:
        dtype = DateType() if f.name in ("booking_date", "travel_date") else f.dataType
        fields.append(StructField(f.name, dtype, True))
    fields.append(StructField("lead_time_days", IntegerType(), True))
    return StructType(fields)


def _run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_clean_reservations(spark: SparkSession, root: str) -> DataFrame:
    """Run the cleaning stream over all landed rows; return the curated table."""
    work = new_work_path(spark, "stream_clean_reservations")
    _run_to_end(start_clean_reservations(spark, stream_path(root, "reservations_raw"), f"{work}/table", f"{work}/checkpoint"))
    return curated_table(spark, f"{work}/table")


def stream_monthly_demand(spark: SparkSession, root: str) -> DataFrame:
    """Run the cleaning stream with monthly increments; return the monthly
    table (no gap filling)."""
    work = new_work_path(spark, "stream_monthly_demand")
    query = start_clean_reservations(
        spark, stream_path(root, "reservations_raw"), f"{work}/table", f"{work}/checkpoint", f"{work}/monthly"
    )
    _run_to_end(query)
    return monthly_table(spark, f"{work}/monthly")


# -- arrivals per day --------------------------------------------------------


def start_daily_arrivals(
    spark: SparkSession, source: str, target: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Rows landed per UTC day and how many pass validation.

    No watermark: a late row still updates its day. The state holds one row
    per day, and each micro-batch writes the complete, current counts.
    """
    rows = landed_rows(spark, source)
    counts = rows.groupBy(F.window("received_at", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(ops.is_valid_booking()).alias("n_valid"),
    )
    out = counts.select(F.col("w.start").alias("window_start"), "n_rows", "n_valid")

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, target, batch_id)

    writer = out.writeStream.outputMode("complete").foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_complete_result(spark: SparkSession, target: str) -> DataFrame | None:
    """The rows of the newest batch folder of a complete-mode sink."""
    df = spark.read.parquet(target)
    last = df.agg(F.max("batch_id")).first()[0]
    return df.filter(F.col("batch_id") == last).drop("batch_id")


def stream_daily_arrivals(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_path(spark, "stream_daily_arrivals")
    _run_to_end(start_daily_arrivals(spark, stream_path(root, "reservations_raw"), f"{work}/table", f"{work}/checkpoint"))
    return latest_complete_result(spark, f"{work}/table")


# -- watermarked hourly counts ----------------------------------------------


def start_bookings_watermarked(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    lateness: str = "2 hours",
    window: str = "1 hour",
    available_now: bool = True,
) -> StreamingQuery:
    """Bookings per destination and arrival-hour window, emitted once the
    watermark (latest arrival minus ``lateness``) passes the window end.
    Rows arriving behind the watermark are dropped by Spark."""
    rows = landed_rows(spark, source).withWatermark("received_at", lateness)
    counts = rows.groupBy(F.window("received_at", window).alias("w"), "destination").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    out = counts.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "destination", "n_rows"
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, target, batch_id)

    writer = out.writeStream.outputMode("append").foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_bookings_watermarked(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_path(spark, "stream_bookings_watermarked")
    _run_to_end(
        start_bookings_watermarked(spark, stream_path(root, "reservations_raw"), f"{work}/table", f"{work}/checkpoint")
    )
    df = read_batches(spark, f"{work}/table")
    if df is None:
        return spark.createDataFrame(
            [], "window_start timestamp, window_end timestamp, destination string, n_rows bigint"
        )
    return df


# -- reference SQL (DuckDB) used by the tests ---------------------------------

# The streamed table after all rows landed in arrival order: the earliest
# valid version of each id.
EARLIEST_VALID_RESERVATIONS_CTE = """
earliest AS (
  SELECT * FROM reservations_raw
  WHERE destination IS NOT NULL AND total_price > 0 AND NOT isnan(total_price)
    AND duration_nights > 0 AND n_travelers > 0
  QUALIFY row_number() OVER (
    PARTITION BY reservation_id
    ORDER BY received_at, client_id NULLS LAST, destination NULLS LAST, booking_date NULLS LAST,
             travel_date NULLS LAST, duration_nights NULLS LAST, n_travelers NULLS LAST,
             price_per_night NULLS LAST, total_price NULLS LAST, nationality NULLS LAST,
             client_age NULLS LAST) = 1
),
streamed AS (
  SELECT reservation_id, client_id, destination,
    CASE WHEN regexp_matches(booking_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
         THEN TRY_CAST(booking_date AS DATE) END AS booking_date,
    CASE WHEN regexp_matches(travel_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
         THEN TRY_CAST(travel_date AS DATE) END AS travel_date,
    duration_nights, n_travelers, price_per_night, total_price, nationality, client_age, received_at
  FROM earliest
)
"""

STREAM_CLEAN_RESERVATIONS_SQL = "WITH " + EARLIEST_VALID_RESERVATIONS_CTE + """
SELECT *, CAST(date_diff('day', booking_date, travel_date) AS INTEGER) AS lead_time_days FROM streamed
"""

STREAM_MONTHLY_DEMAND_SQL = "WITH " + EARLIEST_VALID_RESERVATIONS_CTE + """
SELECT destination, date_trunc('month', travel_date)::DATE AS ds, count(*) AS y
FROM streamed WHERE travel_date IS NOT NULL GROUP BY ALL
"""

STREAM_DAILY_ARRIVALS_SQL = """
SELECT CAST(date_trunc('day', timezone('UTC', received_at)) AS TIMESTAMP) AS window_start, count(*) AS n_rows,
       count(*) FILTER (WHERE destination IS NOT NULL AND total_price > 0 AND NOT isnan(total_price)
                        AND duration_nights > 0 AND n_travelers > 0) AS n_valid
FROM reservations_raw GROUP BY 1
"""
