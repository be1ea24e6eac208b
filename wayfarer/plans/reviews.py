"""Review jobs: cleaning, inspection, previews, duplicates, sentiment, export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from wayfarer.functions.numeric import is_number
from wayfarer.functions.text import trim_spaces
from wayfarer.operators import reviews as ops
from wayfarer.operators.sentiment import DEFAULT_LEXICON, Lexicon, score_reviews, score_reviews_with_table
from wayfarer.sources.files import inspect_table, new_work_path, scan_csv, sink_csv, sink_parquet
from wayfarer.sources.tables import read_curated, read_table

CSV_COLUMNS = ["review_text", "rating", "review_length"]


def raw_reviews(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "reviews_raw")


def clean_reviews(spark: SparkSession, root: str, at: dt.datetime | str | None = None) -> DataFrame:
    """Trimmed, long enough, validly rated reviews, one row per exact text."""
    return ops.clean_reviews(raw_reviews(spark, root), at)


def curated_reviews(spark: SparkSession, root: str) -> DataFrame:
    """The curated reviews table stored under ``root``, or else the raw
    reviews, cleaned."""
    stored = read_curated(spark, root, "reviews")
    return clean_reviews(spark, root) if stored is None else stored


def run_clean_reviews(spark: SparkSession, root: str, out_path: str, at=None) -> int:
    """Write the curated reviews table (replacing it); return its row count."""
    sink_parquet(clean_reviews(spark, root, at), out_path)
    return spark.read.parquet(out_path).count()


def inspect_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Columns, types and row count of the raw reviews (as stored)."""
    return inspect_table(spark.read.parquet(f"{root.rstrip('/')}/reviews_raw.parquet"))


def preview_reviews(spark: SparkSession, root: str, n: int = 10, width: int = 80) -> DataFrame:
    """The first ``n`` clean reviews in code-point order of their text, cut
    to ``width`` code points."""
    top = curated_reviews(spark, root).orderBy("review_text").limit(n)
    position = F.row_number().over(Window.orderBy("review_text"))
    return top.select(
        position.cast("int").alias("position"),
        F.substring("review_text", 1, width).alias("preview"),
        "rating",
        "review_length",
    )


def review_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Trimmed review texts occurring in more than one raw row, with how many
    distinct ratings they carry."""
    raw = raw_reviews(spark, root).filter(F.col("Review").isNotNull())
    rated = raw.select(trim_spaces("Review").alias("review_text"), F.col("Rating").alias("r"))
    number = F.when(is_number("r"), F.col("r"))
    return (
        rated.groupBy("review_text")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("r").alias("n_ratings"),
            F.min(number).alias("min_rating"),
            F.max(number).alias("max_rating"),
        )
        .filter(F.col("n_rows") > 1)
    )


def review_length_by_rating(spark: SparkSession, root: str) -> DataFrame:
    """Clean reviews and their length per rating."""
    return (
        curated_reviews(spark, root)
        .groupBy("rating")
        .agg(
            F.count(F.lit(1)).alias("n_reviews"),
            F.avg("review_length").alias("avg_length"),
            F.max("review_length").alias("max_length"),
        )
        .orderBy("rating")
    )


def reviews_sentiment(
    spark: SparkSession, root: str, lexicon: Lexicon | DataFrame = DEFAULT_LEXICON, at=None
) -> DataFrame:
    """Clean reviews with lexicon polarity and a sentiment label. ``lexicon`` is
    a :class:`Lexicon` or, for a learned or very large one, a table of word,
    kind and value."""
    return _scored(clean_reviews(spark, root, at), lexicon)


def _scored(reviews: DataFrame, lexicon: Lexicon | DataFrame) -> DataFrame:
    return score_reviews(reviews, lexicon) if isinstance(lexicon, Lexicon) else score_reviews_with_table(reviews, lexicon)


def sentiment_counts(scored: DataFrame) -> DataFrame:
    return scored.groupBy("sentiment").agg(F.count(F.lit(1)).alias("count"))


def polarity_per_rating(scored: DataFrame) -> DataFrame:
    return scored.groupBy("rating").agg(F.avg("polarity").alias("avg_polarity")).orderBy("rating")


def sentiment_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Clean reviews per sentiment label."""
    return sentiment_counts(reviews_sentiment(spark, root))


def polarity_by_rating(spark: SparkSession, root: str) -> DataFrame:
    """Mean polarity per star rating."""
    return polarity_per_rating(reviews_sentiment(spark, root))


def run_reviews_sentiment(spark: SparkSession, reviews_path: str, out_path: str, lexicon=DEFAULT_LEXICON) -> dict:
    """Score the curated reviews table, write the result (replacing it), and
    report reviews per label and mean polarity per rating from it."""
    sink_parquet(_scored(spark.read.parquet(reviews_path), lexicon), out_path)
    written = spark.read.parquet(out_path)
    return {"by_sentiment": sentiment_counts(written), "by_rating": polarity_per_rating(written)}


def export_reviews_csv(clean: DataFrame, path: str) -> None:
    """Write curated reviews as UTF-8 CSV with a header; texts holding
    separators, quotes or newlines are quoted."""
    sink_csv(clean.select(*CSV_COLUMNS), path)


def read_reviews_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an export written by :func:`export_reviews_csv`."""
    schema = StructType(
        [
            StructField("review_text", StringType(), True),
            StructField("rating", DoubleType(), True),
            StructField("review_length", IntegerType(), True),
        ]
    )
    return scan_csv(spark, path, schema=schema, multiline=True)


def reviews_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Export the curated reviews to CSV in the shared folder and return the
    files read back."""
    path = new_work_path(spark, "reviews_csv")
    export_reviews_csv(curated_reviews(spark, root), path)
    return read_reviews_csv(spark, path)


# -- reference SQL (DuckDB) used by the tests ---------------------------------

CLEAN_REVIEWS_CTE = """
clean_reviews AS (
  SELECT review_text, min(rating) AS rating, CAST(length(review_text) AS INTEGER) AS review_length
  FROM (SELECT trim(Review, ' ') AS review_text, CAST(Rating AS DOUBLE) AS rating FROM reviews_raw)
  WHERE review_text IS NOT NULL AND length(review_text) > 10
    AND rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 5
  GROUP BY review_text
)
"""

REVIEW_LENGTH_BY_RATING_SQL = "WITH " + CLEAN_REVIEWS_CTE + """
SELECT rating, count(*) AS n_reviews, avg(review_length) AS avg_length, max(review_length) AS max_length
FROM clean_reviews GROUP BY rating ORDER BY rating
"""

PREVIEW_REVIEWS_SQL = "WITH " + CLEAN_REVIEWS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY review_text) AS INTEGER) AS position,
       substr(review_text, 1, 80) AS preview, rating, review_length
FROM clean_reviews ORDER BY review_text LIMIT 10
"""

REVIEW_DUPLICATES_SQL = """
SELECT trim(Review, ' ') AS review_text, count(*) AS n_rows, count(DISTINCT Rating) AS n_ratings,
       min(Rating) FILTER (WHERE NOT isnan(Rating)) AS min_rating,
       max(Rating) FILTER (WHERE NOT isnan(Rating)) AS max_rating
FROM reviews_raw WHERE Review IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""

REVIEWS_CSV_EXPORT_SQL = "WITH " + CLEAN_REVIEWS_CTE + "SELECT review_text, rating, review_length FROM clean_reviews"

INSPECT_REVIEWS_SQL = """
SELECT 1 AS position, 'Review' AS column_name, 'string' AS data_type, (SELECT count(*) FROM reviews_raw) AS row_count
UNION ALL
SELECT 2, 'Rating', 'double', (SELECT count(*) FROM reviews_raw)
"""
