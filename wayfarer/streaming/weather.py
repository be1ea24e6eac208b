"""Streaming weather captures: flatten as they land, keep the newest value
per destination day, and quarantine unreadable captures.

Each micro-batch parses its captures once, writes the quarantined ones and
the batch's newest row per destination day. The weather table is the newest
row per destination day over all batches; choosing the newest is
associative, so a capture that arrives after a newer one never replaces it,
and a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wayfarer.operators import weather as ops
from wayfarer.sources.files import new_work_path
from wayfarer.sources.schemas import WEATHER_RESPONSES
from wayfarer.sources.tables import stream_path
from wayfarer.streaming.sinks import read_batches, write_batch

LATEST_SCHEMA = (
    "destination string, date date, temp_max double, temp_min double, precipitation double, "
    "fetched_at timestamp, response_id bigint"
)


def start_weather(
    spark: SparkSession, source: str, target: str, quarantine: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    rows = spark.readStream.schema(WEATHER_RESPONSES).parquet(source)

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = ops.parse_payloads(batch).persist()
        write_batch(ops.payload_quarantine(parsed), quarantine, batch_id)
        write_batch(ops.newest_per_day(ops.flatten_parsed(parsed)), target, batch_id)
        parsed.unpersist()

    writer = rows.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_table(spark: SparkSession, target: str) -> DataFrame:
    merged = read_batches(spark, target)
    if merged is None:
        return spark.createDataFrame([], LATEST_SCHEMA)
    return ops.newest_per_day(merged)


def stream_weather_latest(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_path(spark, "stream_weather_latest")
    query = start_weather(
        spark, stream_path(root, "weather_responses"), f"{work}/table", f"{work}/quarantine", f"{work}/checkpoint"
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return latest_table(spark, f"{work}/table")
