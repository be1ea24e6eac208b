"""Client segmentation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer.operators import segments as ops
from wayfarer.plans.bookings import CLEAN_RESERVATIONS_CTE, curated_reservations
from wayfarer.sources.files import ensure_checkpoint_folder, new_work_path, sink_parquet

# Segment centres used by ``assign_segments`` when none are given: the
# average client, and clients one standard deviation away in spend, in
# booking count, and in lead time.
DEFAULT_CENTRES = [
    [0.0, 0.0, 0.0, 0.0, 0.0],
    [0.0, 1.0, 0.0, 0.0, 0.0],
    [1.0, 0.0, 0.0, 0.0, 0.0],
    [0.0, 0.0, 0.0, 1.0, 0.0],
]

# The booking columns that profiles average.
MEASURES = ["total_price", "duration_nights", "lead_time_days", "n_travelers"]

SEGMENT_COLUMNS = [
    "client_id", "nb_reservations", "avg_spend", "avg_duration", "avg_lead_time", "avg_travelers", "segment",
]


def client_profile(spark: SparkSession, root: str) -> DataFrame:
    """Five booking measures per client."""
    return ops.client_profile(curated_reservations(spark, root))


def standardize_client_features(spark: SparkSession, root: str) -> DataFrame:
    """Standardised profile measures of clients with all five measures."""
    return ops.standardize_features(_materialized_profiles(spark, root))


def _materialized(profiles: DataFrame) -> DataFrame:
    """Profiles written to the shared checkpoint folder (lineage cut) and
    cached, since the fit reads them once per iteration."""
    ensure_checkpoint_folder(profiles.sparkSession)
    return profiles.checkpoint().persist()


def _materialized_profiles(spark: SparkSession, root: str) -> DataFrame:
    return _materialized(client_profile(spark, root))


def segment_clients(profiles: DataFrame, k: int = 4, seed: int = 42) -> tuple[DataFrame, list[list[float]]]:
    """(profiles with ``segment``, centres in segment order).

    Clients without a mean lead time are left out of the fit and get a NULL
    segment. Segments are numbered by ascending mean spend of members.
    """
    stats = ops.feature_stats(profiles)
    zcols = ops.standardized(ops.FEATURES, stats)
    z = profiles.filter(ops.complete()).select("client_id", *zcols)
    centres = ops.order_by_spend(ops.fit_kmeans(z, k, seed))
    best = ops.nearest(zcols, centres)
    segment = F.when(ops.complete(), best["s"].cast("int"))
    return profiles.withColumn("segment", segment).select(*SEGMENT_COLUMNS), centres


def client_segments(spark: SparkSession, root: str, k: int = 4, seed: int = 42) -> DataFrame:
    """Client profiles with a k-means behaviour segment."""
    segmented, _ = segment_clients(_materialized_profiles(spark, root), k, seed)
    return segmented


def sizes(segmented: DataFrame) -> DataFrame:
    return segmented.groupBy("segment").agg(F.count(F.lit(1)).alias("count")).orderBy(F.asc_nulls_first("segment"))


def profiles_per_segment(segmented: DataFrame) -> DataFrame:
    return (
        segmented.filter(F.col("segment").isNotNull())
        .groupBy("segment")
        .agg(
            F.avg("nb_reservations").alias("avg_nb_reservations"),
            *[F.avg(f).alias(f) for f in ops.FEATURES[1:]],
        )
        .orderBy("segment")
    )


def run_client_segments(spark: SparkSession, reservations_path: str, out_path: str, k=4, seed=42) -> dict:
    """Segment clients of a curated reservations table, write the segments
    (replacing them), and report sizes and mean profiles from the written
    table."""
    profiles = _materialized(ops.client_profile(spark.read.parquet(reservations_path)))
    segmented, centres = segment_clients(profiles, k, seed)
    sink_parquet(segmented, out_path)
    profiles.unpersist()
    written = spark.read.parquet(out_path)
    return {"centres": centres, "sizes": sizes(written), "profiles": profiles_per_segment(written)}


def segment_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Clients per segment, NULL segment first."""
    return sizes(client_segments(spark, root))


def segment_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Unweighted mean profile of each segment's clients."""
    return profiles_per_segment(client_segments(spark, root))


def segment_destination_mix(spark: SparkSession, root: str) -> DataFrame:
    """Clean bookings per segment and destination, with the segment's share.

    Bookings are counted per (client, destination) before joining the
    segments, so the bulk client's bookings are a few rows at the join. They
    are cleaned once: profiles and counts read the same written rows.
    """
    path = new_work_path(spark, "segment-bookings")
    sink_parquet(curated_reservations(spark, root).select("client_id", "destination", *MEASURES), path)
    clean = spark.read.parquet(path)
    per_pair = clean.groupBy("client_id", "destination").agg(F.count(F.lit(1)).alias("_n"))
    segmented, _ = segment_clients(_materialized(ops.client_profile(clean)))
    joined = per_pair.join(segmented.select("client_id", "segment"), "client_id", "left")
    counts = joined.groupBy("segment", "destination").agg(F.sum("_n").alias("count"))
    total = F.sum("count").over(Window.partitionBy("segment"))
    return counts.select(
        F.col("segment").cast("int"), "destination", F.col("count").cast("bigint"), (F.col("count") / total).alias("share")
    )


def assign_segments(spark: SparkSession, root: str, centres: list[list[float]] | None = None) -> DataFrame:
    """Each standardised client with the nearest of the given centres."""
    return ops.assign(standardize_client_features(spark, root), centres or DEFAULT_CENTRES)


def segment_cost_by_k(spark: SparkSession, root: str, ks=(2, 3, 4, 5, 6, 7, 8), seed: int = 42) -> DataFrame:
    """Within-segment cost (sum of squared standardised distances) of a
    k-means fixed point for each k, to help choose the number of segments."""
    profiles = _materialized_profiles(spark, root)
    z = ops.standardize_features(profiles).persist()
    rows = []
    for k in ks:
        centres = ops.fit_kmeans(z, k, seed)
        counts = ops.assign(z, centres).groupBy("segment").count().collect()
        rows.append((k, float(ops.within_cost(z, centres)), min(r["count"] for r in counts), sum(r["count"] for r in counts)))
    return spark.createDataFrame(rows, "k int, cost double, smallest_segment long, n_clients long")


# -- reference SQL (DuckDB) used by the tests ---------------------------------

CLIENT_PROFILE_SQL = "WITH " + CLEAN_RESERVATIONS_CTE + """
SELECT client_id, count(*) AS nb_reservations, avg(total_price) AS avg_spend,
       avg(duration_nights) AS avg_duration, avg(lead_time_days) AS avg_lead_time,
       avg(n_travelers) AS avg_travelers
FROM clean GROUP BY client_id
"""

STANDARDIZED_CTE = """
, profiles AS (
  SELECT client_id, count(*) AS nb_reservations, avg(total_price) AS avg_spend,
         avg(duration_nights) AS avg_duration, avg(lead_time_days) AS avg_lead_time,
         avg(n_travelers) AS avg_travelers
  FROM clean GROUP BY client_id
), complete_profiles AS (
  SELECT * FROM profiles WHERE avg_lead_time IS NOT NULL AND avg_spend IS NOT NULL
    AND avg_duration IS NOT NULL AND avg_travelers IS NOT NULL
), stats AS (
  SELECT avg(nb_reservations) m1, stddev_samp(nb_reservations) s1, avg(avg_spend) m2, stddev_samp(avg_spend) s2,
         avg(avg_duration) m3, stddev_samp(avg_duration) s3, avg(avg_lead_time) m4, stddev_samp(avg_lead_time) s4,
         avg(avg_travelers) m5, stddev_samp(avg_travelers) s5
  FROM complete_profiles
), z AS (
  SELECT client_id,
    CASE WHEN coalesce(s1, 0) = 0 THEN 0.0 ELSE (nb_reservations - m1) / s1 END AS z_nb_reservations,
    CASE WHEN coalesce(s2, 0) = 0 THEN 0.0 ELSE (avg_spend - m2) / s2 END AS z_avg_spend,
    CASE WHEN coalesce(s3, 0) = 0 THEN 0.0 ELSE (avg_duration - m3) / s3 END AS z_avg_duration,
    CASE WHEN coalesce(s4, 0) = 0 THEN 0.0 ELSE (avg_lead_time - m4) / s4 END AS z_avg_lead_time,
    CASE WHEN coalesce(s5, 0) = 0 THEN 0.0 ELSE (avg_travelers - m5) / s5 END AS z_avg_travelers
  FROM complete_profiles, stats
)
"""

STANDARDIZE_CLIENT_FEATURES_SQL = "WITH " + CLEAN_RESERVATIONS_CTE + STANDARDIZED_CTE + "SELECT * FROM z"


def _distance_sql(centre: list[float]) -> str:
    cols = ["z_nb_reservations", "z_avg_spend", "z_avg_duration", "z_avg_lead_time", "z_avg_travelers"]
    return " + ".join(f"(({c}) - ({v!r})) * (({c}) - ({v!r}))" for c, v in zip(cols, centre))


ASSIGN_SEGMENTS_SQL = (
    "WITH "
    + CLEAN_RESERVATIONS_CTE
    + STANDARDIZED_CTE
    + ", d AS (SELECT client_id, "
    + ", ".join(f"{_distance_sql(c)} AS d{j}" for j, c in enumerate(DEFAULT_CENTRES))
    + " FROM z) SELECT client_id, CAST(CASE WHEN d0 <= d1 AND d0 <= d2 AND d0 <= d3 THEN 0 "
    "WHEN d1 <= d2 AND d1 <= d3 THEN 1 WHEN d2 <= d3 THEN 2 ELSE 3 END AS INTEGER) AS segment, "
    "least(d0, d1, d2, d3) AS distance FROM d"
)
