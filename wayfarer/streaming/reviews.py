"""Streaming review scoring: one scored row per distinct cleaned text.

Each micro-batch is trimmed and validated like the batch cleaning job and
reduced to the smallest rating per text; the batch results are kept per
batch and merged by ``min`` (associative, so restarts and replays do not
change the outcome). Polarity depends only on the text, so it is computed
when the merged table is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wayfarer.functions.text import text_length
from wayfarer.operators import reviews as ops
from wayfarer.operators.sentiment import DEFAULT_LEXICON, Lexicon, score_reviews
from wayfarer.sources.files import new_work_path
from wayfarer.sources.schemas import REVIEWS_RAW
from wayfarer.sources.tables import stream_path
from wayfarer.streaming.sinks import read_batches, write_batch


def start_reviews(spark: SparkSession, source: str, target: str, checkpoint: str, available_now: bool = True):
    rows = spark.readStream.schema(REVIEWS_RAW).parquet(source)

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(ops.distinct_reviews(ops.valid_reviews(batch)), target, batch_id)

    writer = rows.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def scored_table(spark: SparkSession, target: str, lexicon: Lexicon = DEFAULT_LEXICON) -> DataFrame:
    """One scored row per text: review_text, rating, review_length,
    polarity, sentiment."""
    merged = read_batches(spark, target)
    if merged is None:
        merged = spark.createDataFrame([], "review_text string, rating double")
    reviews = merged.groupBy("review_text").agg(F.min("rating").alias("rating"))
    reviews = reviews.withColumn("review_length", text_length("review_text"))
    return score_reviews(reviews, lexicon)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_reviews_sentiment(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_path(spark, "stream_reviews_sentiment")
    _run(start_reviews(spark, stream_path(root, "reviews_raw"), f"{work}/table", f"{work}/checkpoint"))
    return scored_table(spark, f"{work}/table")
