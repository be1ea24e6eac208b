"""Client profiles, standardisation and k-means segmentation.

Profiles are one row per client. K-means runs Lloyd's algorithm with Spark
aggregations: each iteration assigns every client to the nearest centre
with a native expression and sums the members of every segment in one
global aggregate (combined map-side, no shuffle); only k x 5 sums and k
counts travel to the driver. Iterations continue until the members' means
equal the centres, that is until no client changes segment, so the result is
a fixed point: each client is nearest to its own segment's mean.

Starting centres come from Spark ML's k-means over all clients.
"""

from __future__ import annotations

import logging
import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ["nb_reservations", "avg_spend", "avg_duration", "avg_lead_time", "avg_travelers"]
Z_FEATURES = [f"z_{f}" for f in FEATURES]
# Partitions of the fit: fixed, so that sums are added in the same groups every time.
FIT_PARTITIONS = 32

log = logging.getLogger(__name__)


def client_profile(clean: DataFrame) -> DataFrame:
    """Per client: bookings, mean spend, nights, lead time (non-NULL only)
    and party size. Partial aggregation keeps a bulk account with millions
    of bookings from gathering its rows in one task."""
    return clean.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("nb_reservations"),
        F.avg("total_price").alias("avg_spend"),
        F.avg("duration_nights").alias("avg_duration"),
        F.avg("lead_time_days").alias("avg_lead_time"),
        F.avg("n_travelers").alias("avg_travelers"),
    )


def assemble_features(df: DataFrame, cols=FEATURES, out: str = "features") -> DataFrame:
    """Pack feature columns into one Spark ML vector column, for callers that
    feed ``pyspark.ml`` estimators; rows with a NULL feature are skipped."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="skip").transform(df)


def complete(features=FEATURES) -> Column:
    out = F.lit(True)
    for f in features:
        out = out & F.col(f).isNotNull()
    return out


def feature_stats(profiles: DataFrame, features=FEATURES) -> list[tuple[float, float]]:
    """(mean, sample standard deviation) of each feature over clients with
    all features present; one small aggregate row is collected."""
    rows = profiles.filter(complete(features))
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"m_{f}"), F.stddev_samp(f).alias(f"s_{f}")]
    r = rows.agg(*aggs).first()
    return [(r[f"m_{f}"], r[f"s_{f}"]) for f in features]


def standardized(features, stats) -> list[Column]:
    """z = (x - mean) / sd per feature; 0 when sd is 0 or undefined."""
    cols = []
    for f, (mean, sd) in zip(features, stats):
        if sd is None or sd == 0 or math.isnan(sd) or mean is None:
            cols.append(F.lit(0.0).alias(f"z_{f}"))
        else:
            cols.append(((F.col(f) - F.lit(mean)) / F.lit(sd)).alias(f"z_{f}"))
    return cols


def standardize_features(profiles: DataFrame, features=FEATURES) -> DataFrame:
    """client_id and the standardised features of clients with all features."""
    stats = feature_stats(profiles, features)
    return profiles.filter(complete(features)).select("client_id", *standardized(features, stats))


def _sq_distance(point: list[Column], centre: list[float]) -> Column:
    total = None
    for p, c in zip(point, centre):
        d = (p - F.lit(float(c))) * (p - F.lit(float(c)))
        total = d if total is None else total + d
    return total


def nearest(point: list[Column], centres: list[list[float]]) -> Column:
    """Struct (d, s): squared distance to and index of the nearest centre,
    ties to the lowest index."""
    options = [
        F.struct(_sq_distance(point, c).alias("d"), F.lit(j).alias("s")) for j, c in enumerate(centres)
    ]
    return F.array_min(F.array(*options))


def assign(z: DataFrame, centres: list[list[float]], cols=Z_FEATURES) -> DataFrame:
    """client_id, segment (nearest centre) and distance (squared)."""
    best = nearest([F.col(c) for c in cols], centres)
    return z.select("client_id", best["s"].cast("int").alias("segment"), best["d"].alias("distance"))


def _lloyd_step(z: DataFrame, centres: list[list[float]], cols) -> dict[int, list[float]]:
    """Assign every client to its nearest centre; return the members' mean
    of each non-empty segment.

    One global aggregate with k x features sums: partial sums are combined
    map-side and no shuffle by segment is needed.
    """
    k = len(centres)
    point = [F.col(c) for c in cols]
    seg = F.col("_s")
    aggs = [F.count_if(seg == j).alias(f"n{j}") for j in range(k)]
    for j in range(k):
        aggs += [F.sum(F.when(seg == j, F.col(c))).alias(f"s{j}_{i}") for i, c in enumerate(cols)]
    row = z.select(nearest(point, centres)["s"].alias("_s"), *point).agg(*aggs).first()
    means = {}
    for j in range(k):
        n = row[f"n{j}"]
        if n:
            means[j] = [row[f"s{j}_{i}"] / n for i in range(len(cols))]
    return means


def _farthest_point(z: DataFrame, centres: list[list[float]], cols) -> list[float]:
    point = [F.col(c) for c in cols]
    d = nearest(point, centres)["d"]
    return list(z.agg(F.max_by(F.struct(*point), d).alias("p")).first()["p"])


def _first_fit(z: DataFrame, k: int, seed: int, cols) -> list[list[float]]:
    """Centres that Spark ML's k-means finds over all clients. Rows are dealt and sorted by client, so
    the outcome doesn't depend on how ``z`` was partitioned."""
    dealt = z.repartition(FIT_PARTITIONS, "client_id").sortWithinPartitions("client_id", *cols)
    # Not persisted here: KMeans then keeps the decoded vectors itself, and its steps needn't decode them anew.
    fitted = KMeans(k=k, seed=seed, maxIter=200, tol=1e-9).fit(assemble_features(dealt, cols).select("features"))
    return sorted(c.tolist() for c in fitted.clusterCenters())


def _same_centres(a: list[list[float]], b: list[list[float]]) -> bool:
    return all(abs(x - y) <= 1e-12 * (1.0 + abs(x)) for ca, cb in zip(a, b) for x, y in zip(ca, cb))


def fit_kmeans(
    z: DataFrame,
    k: int = 4,
    seed: int = 42,
    cols=Z_FEATURES,
    max_steps: int = 1000,
) -> list[list[float]]:
    """Centres of a k-means fixed point of ``z`` (persist ``z`` first).

    Spark ML's k-means runs over all clients first. Further steps then move
    every centre to the mean of its members until the means equal the
    centres (to 1e-12 relative), which happens exactly when no client changes
    segment. An emptied segment restarts at the point farthest from its
    centre. A fit that is not done after ``max_steps`` raises an error.
    """
    if z.select(*cols).distinct().limit(k).count() < k:
        raise ValueError(f"k-means needs at least k={k} distinct clients")
    centres = _first_fit(z, k, seed, cols)
    while len(centres) < k:
        centres.append(_farthest_point(z, centres, cols))
    for step in range(max_steps):
        means = _lloyd_step(z, centres, cols)
        if len(means) == k and _same_centres(centres, [means[j] for j in range(k)]):
            # Every centre is the mean of the clients nearest to it: the
            # assignment no longer moves, so this is a fixed point.
            log.info("k-means with k=%d reached a fixed point after %d steps", k, step + 1)
            return [means[j] for j in range(k)]
        new = [means.get(j) for j in range(k)]
        for j in range(k):
            if new[j] is None:
                new[j] = _farthest_point(z, [c for c in new if c is not None], cols)
        centres = new
    raise RuntimeError(f"k-means with k={k} still moved after {max_steps} steps")


def order_by_spend(centres: list[list[float]], spend_index: int = 1) -> list[list[float]]:
    """Centres renumbered by ascending mean (standardised) spend; the mean
    spend of members is an increasing function of it."""
    order = sorted(range(len(centres)), key=lambda j: (centres[j][spend_index], j))
    return [centres[j] for j in order]


def within_cost(z: DataFrame, centres: list[list[float]], cols=Z_FEATURES) -> float:
    """Sum of squared distances of clients to their nearest centre."""
    d = nearest([F.col(c) for c in cols], centres)["d"]
    return z.agg(F.sum(d).alias("c")).first()["c"] or 0.0
