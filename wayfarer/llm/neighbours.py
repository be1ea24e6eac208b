"""Approximate nearest neighbours by largest inner product, with multi-index hashing.

Vectors get binary codes from a learned rotation. Codes are cut into bytes and filed by each of them.
Two codes within a radius agree in one byte up to an equal share of it, so looking up all byte values
that close returns every code within the radius; those are compared on their original numbers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer.llm.text import keep
from wayfarer.sources.tables import read_table

NEIGHBOURS = 20
QUERY_EVERY = 20
#: Vectors on which rotation and radius are fitted; the index itself holds every vector.
SAMPLE = 4096
#: Share of the sample's true neighbours that the radius has to reach.
REACH = 0.97
SHARD_VECTORS = 8192
BLOCK_QUERIES = 16384

POPCOUNT = np.array([bin(v).count("1") for v in range(256)], dtype=np.uint8)


@dataclass(frozen=True)
class Codes:
    """Rotation into binary codes, and the radius within which neighbours lie.

    Vectors are scaled by the longest norm and get one more number that makes them unit length, which
    turns the largest inner product into the smallest angle. A query gets 0 there.
    """

    norm: float
    centre: np.ndarray
    rotation: np.ndarray
    radius: int

    def encode(self, vectors: np.ndarray, queries: bool) -> np.ndarray:
        return np.packbits((lifted(vectors, self.norm, queries) - self.centre) @ self.rotation > 0, axis=1)


def lifted(vectors: np.ndarray, norm: float, queries: bool) -> np.ndarray:
    if queries:
        return np.hstack([vectors / np.linalg.norm(vectors, axis=1, keepdims=True), np.zeros((len(vectors), 1))])
    scaled = vectors / norm
    return np.hstack([scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1, keepdims=True)))])


def fit_codes(sample: np.ndarray, norm: float, k: int = NEIGHBOURS, rounds: int = 30) -> Codes:
    """Learn the rotation that moves vectors closest to the corners of a cube, then the radius."""
    data = lifted(sample, norm, queries=False)
    centre = data.mean(axis=0)
    bits = 8 * max(1, min(data.shape[1], 128) // 8)
    _, axes = np.linalg.eigh(np.cov((data - centre).T) if len(data) > 1 else np.eye(data.shape[1]))
    if axes.shape[1] < bits:  # short vectors: fill a byte with repeated axes
        axes = np.hstack([axes] * -(-bits // axes.shape[1]))
    axes = axes[:, ::-1][:, :bits]
    turned = (data - centre) @ axes
    spin = np.linalg.qr(np.random.default_rng(0).normal(size=(bits, bits)))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(turned @ spin > 0, 1.0, -1.0).T @ turned)
        spin = (left @ right).T
    codes = Codes(norm, centre, axes @ spin, bits)
    asked = sample[:512]
    scores = asked @ sample.T
    scores[np.arange(len(asked)), np.arange(len(asked))] = -np.inf
    near = np.argsort(-scores, axis=1)[:, : min(k, max(1, len(sample) - 1))]
    stored = codes.encode(sample, False)
    apart = POPCOUNT[codes.encode(asked, True)[:, None] ^ stored[near]].sum(axis=2)
    return Codes(norm, centre, axes @ spin, int(np.quantile(apart, REACH)))


class ByteIndex:
    """Codes filed by each of their bytes."""

    def __init__(self, codes: np.ndarray, radius: int):
        self.codes, self.radius = codes, radius
        self.share = radius // codes.shape[1]
        self.order = np.argsort(codes, axis=0, kind="stable")
        self.found: dict[tuple[int, int], np.ndarray] = {}

    def _bucket(self, at: int, value: int) -> np.ndarray:
        """Rows whose byte ``at`` is close enough to ``value``."""
        if (at, value) not in self.found:
            order = self.order[:, at]
            starts = np.searchsorted(self.codes[order, at], np.arange(257))
            values = np.flatnonzero(POPCOUNT[np.arange(256) ^ value] <= self.share)
            self.found[at, value] = np.concatenate([order[starts[v] : starts[v + 1]] for v in values])
        return self.found[at, value]

    def within(self, code: np.ndarray) -> np.ndarray:
        """All rows whose code lies within the radius of ``code``."""
        hit = np.zeros(len(self.codes), dtype=bool)
        for at, value in enumerate(code):
            hit[self._bucket(at, int(value))] = True
        rows = np.flatnonzero(hit)
        return rows[POPCOUNT[self.codes[rows] ^ code].sum(axis=1) <= self.radius]


def usable(vector: Column) -> Column:
    """Neither null nor zero, and without null or non-finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` rows with the largest inner product for every row that ``is_query`` marks.

    ``vectors`` has vec_id and embedding, all of one length. Returns query_id, rank, vec_id and score;
    a row isn't its own neighbour, but another row with the same id or vector is. Rows with a null id
    or an unusable vector take no part. Equal vectors are searched and filed once, with the ``k + 1``
    smallest of their ids, which are all that a ranking can use. The radius is fitted on a sample, so a
    few neighbours can be missed; a query for which the index returns fewer than ``k`` in a shard is
    compared with the whole shard.
    """
    rows = keep(vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select("vec_id", "embedding", is_query.alias("asks")), "vectors")
    norm = rows.agg(F.max(F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))))).first()[0]
    if norm is None:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").collect()
    codes = fit_codes(np.array([r[0] for r in sample], dtype=np.float64), norm * (1 + 1e-9), k)

    order = Window.partitionBy("embedding").orderBy("vec_id")
    few = rows.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= k + 1)
    filed = keep(few.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "distinct-vectors")
    asked = keep(rows.where("asks").groupBy("embedding").agg(F.min("vec_id").alias("query")), "queries")
    shards = max(1, -(-filed.count() // SHARD_VECTORS))
    blocks = max(1, -(-asked.count() // BLOCK_QUERIES))

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        mark = F.pmod(F.xxhash64("embedding"), F.lit(n_own)).cast("int")
        return df.withColumn(own, mark).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))))

    def search(index: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(index) and len(queries):
            stored, asks = (np.array(x["embedding"].tolist(), dtype=np.float64) for x in (index, queries))
            table, ids = ByteIndex(codes.encode(stored, False), codes.radius), index["ids"].to_numpy()
            for query, vector, code in zip(queries["embedding"], asks, codes.encode(asks, True)):
                near = table.within(code)
                if len(near) <= k:
                    near = np.arange(len(stored))
                scores = stored[near] @ vector
                if len(near) > k + 1:
                    best = scores >= np.partition(scores, -k - 1)[-k - 1]
                    near, scores = near[best], scores[best]
                found += [(query, int(i), float(s), bool((stored[n] == vector).all())) for n, s in zip(near, scores) for i in ids[n]]
        return pd.DataFrame(found, columns=["embedding", "vec_id", "score", "same"])

    index = dealt(filed, "shard", shards, "block", blocks).groupBy("shard", "block")
    queries = dealt(asked, "block", blocks, "shard", shards).groupBy("shard", "block")
    hits = index.cogroup(queries).applyInPandas(search, "embedding array<float>, vec_id long, score double, same boolean")
    best = Window.partitionBy("embedding").orderBy(F.desc("score"), "vec_id")
    top = hits.withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= k + 1)
    ranked = top.groupBy("embedding").agg(F.sort_array(F.collect_list(F.struct("nth", "vec_id", "score", "same"))).alias("hits"))

    own = F.array_position(F.transform("hits", lambda h: h["same"] & (h["vec_id"] == F.col("query_id"))), True)
    others = F.slice(F.filter("hits", lambda h, i: i + 1 != F.col("own")), 1, k)
    each = rows.where("asks").select(F.col("vec_id").alias("query_id"), "embedding").join(ranked, "embedding")
    listed = each.withColumn("own", own).select("query_id", F.posexplode(others).alias("rank", "hit"))
    return listed.select("query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", "hit.score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest rows for every embedding whose id is divisible by 20."""
    return nearest(read_table(spark, root, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0)
