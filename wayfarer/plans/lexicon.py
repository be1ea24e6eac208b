"""An opinion lexicon learned from the guests' own ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.plans.reviews import curated_reviews
from wayfarer.sources.files import ensure_checkpoint_folder, sink_parquet

WORD = r"[\p{L}\p{M}]+"
#: Standard errors by which a word's mean rating must differ from that of all reviews.
SIGNIFICANT = 3.0


def learn_lexicon(reviews: DataFrame, significant: float = SIGNIFICANT) -> DataFrame:
    """Every word of ``reviews`` (review_text, rating) with its mean rating and opinion weight.

    A word is a run of letters and combining marks, in lower case, and counts once per review. Its weight is
    0 unless its mean rating lies ``significant`` standard errors or more from that of all reviews; else it
    is that distance over the largest one, within [-1, 1].
    """
    ensure_checkpoint_folder(reviews.sparkSession)
    rated = reviews.select(F.regexp_extract_all("review_text", F.lit(WORD), F.lit(0)).alias("words"), "rating").checkpoint()
    n, mean, spread = rated.agg(F.count("*"), F.avg("rating"), F.stddev_samp("rating")).first()
    words = rated.select(F.explode(F.array_distinct(F.transform("words", F.lower))).alias("word"), "rating")
    counted = words.groupBy("word").agg(F.count("*").alias("n_reviews"), F.avg("rating").alias("avg_rating"))
    away = F.col("avg_rating") - F.lit(mean)
    score = away * F.sqrt("n_reviews") / F.lit(spread) if n > 1 and spread else F.lit(0.0)
    found = counted.withColumn("z_score", score).checkpoint()
    telling = F.abs("z_score") >= significant
    most = found.where(telling).agg(F.max(F.abs(away))).first()[0]
    return found.withColumn("weight", F.when(telling, away / F.lit(most)).otherwise(0.0))


def write_lexicon(words: DataFrame, path: str) -> DataFrame:
    """Write the words that carry an opinion (replacing what is there) as a lexicon table that review scoring
    accepts, and return it as written."""
    sink_parquet(words.where("weight != 0").select("word", F.lit("word").alias("kind"), F.col("weight").alias("value")), path)
    return words.sparkSession.read.parquet(path)


def learn_opinion_lexicon(spark: SparkSession, root: str) -> DataFrame:
    """Every word of the clean reviews with the opinion weight that ratings give it."""
    return learn_lexicon(curated_reviews(spark, root))


# -- reference SQL (DuckDB) used by the tests ---------------------------------

LEARN_OPINION_LEXICON_SQL = r"""
WITH clean AS (
  SELECT trim(Review, ' ') AS review_text, min(Rating) AS rating FROM reviews_raw
  WHERE length(trim(Review, ' ')) >= 11 AND Rating BETWEEN 1 AND 5 GROUP BY 1
), total AS (SELECT avg(rating) AS m, stddev_samp(rating) AS s FROM clean
), words AS (
  SELECT unnest(list_distinct(list_transform(regexp_extract_all(review_text, '[\p{L}\p{M}]+'), lambda x: lower(x)))) AS word,
         rating FROM clean
), counted AS (
  SELECT word, count(*) AS n_reviews, avg(rating) AS avg_rating FROM words GROUP BY word
), scored AS (
  SELECT *, CASE WHEN s > 0 THEN (avg_rating - m) * sqrt(n_reviews) / s ELSE 0 END AS z_score
  FROM counted, total
)
SELECT word, n_reviews, avg_rating, z_score,
       CASE WHEN abs(z_score) >= 3
            THEN (avg_rating - m) / max(CASE WHEN abs(z_score) >= 3 THEN abs(avg_rating - m) END) OVER () ELSE 0 END AS weight
FROM scored
"""
