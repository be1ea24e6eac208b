"""Cleaning raw guest reviews into the curated reviews table.

``review_text`` is the review with outer U+0020 spaces removed (tabs,
newlines and no-break spaces are kept). A review is kept when its text has
more than 10 code points and its rating is a number from 1 to 5 (4.5 passes,
NaN fails). Validation runs before deduplication; then one row per exact
text (case-sensitive), holding the smallest rating of that text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.numeric import is_number
from wayfarer.functions.text import text_length, trim_spaces
from wayfarer.operators.bookings import load_time

MIN_TEXT_LENGTH = 11
RATING_RANGE = (1.0, 5.0)


def is_valid_review(text: Column, rating: Column) -> Column:
    lo, hi = RATING_RANGE
    return (
        text.isNotNull()
        & (text_length(text) >= MIN_TEXT_LENGTH)
        & is_number(rating)
        & rating.between(lo, hi)
    )


def valid_reviews(raw: DataFrame) -> DataFrame:
    """Trimmed, validated reviews as ``(review_text, rating)``, duplicates kept."""
    typed = raw.select(
        trim_spaces("Review").alias("review_text"),
        F.col("Rating").cast("double").alias("rating"),
    )
    return typed.filter(is_valid_review(F.col("review_text"), F.col("rating")))


def distinct_reviews(valid: DataFrame) -> DataFrame:
    """One row per text with its smallest rating. ``min`` combines map-side,
    so a text repeated very often is not gathered in one task."""
    return valid.groupBy("review_text").agg(F.min("rating").alias("rating"))


def clean_reviews(raw: DataFrame, at: dt.datetime | str | None = None) -> DataFrame:
    """The curated reviews table: review_text, rating, review_length, ingested_at."""
    return distinct_reviews(valid_reviews(raw)).select(
        "review_text",
        "rating",
        text_length("review_text").alias("review_length"),
        load_time(at).alias("ingested_at"),
    )
