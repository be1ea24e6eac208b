"""Deterministic pseudo-random draws derived from a row id.

A draw depends only on ``(seed, stream, id)``, never on partitioning or task
order, so generated tables are reproducible at any parallelism.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_TWO_53 = float(2**53)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def uniform(row_id, seed: int, stream: str) -> Column:
    """A uniform double in (0, 1) for this row, seed and stream name."""
    h = F.xxhash64(F.lit(seed), F.lit(stream), _col(row_id))
    return (F.pmod(h, F.lit(2**53)).cast("double") + F.lit(0.5)) / F.lit(_TWO_53)


def exponential(row_id, seed: int, stream: str, mean: float) -> Column:
    """Exponential draw with the given mean (inverse transform)."""
    return -F.lit(mean) * F.log(uniform(row_id, seed, stream))


def normal(row_id, seed: int, stream: str, mu: float, sigma: float) -> Column:
    """Normal draw by the Box-Muller transform of two uniform draws."""
    u1 = uniform(row_id, seed, stream + ":a")
    u2 = uniform(row_id, seed, stream + ":b")
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
    return F.lit(mu) + F.lit(sigma) * z


def uniform_int(row_id, seed: int, stream: str, lo: int, hi: int) -> Column:
    """Uniform integer in [lo, hi]."""
    u = uniform(row_id, seed, stream)
    return (F.lit(lo) + F.floor(u * F.lit(hi - lo + 1))).cast("long")


MAX_CASE_BRANCHES = 64


def weighted_index(u: Column, weights) -> Column:
    """Index (from 0) drawn with the given weights from a uniform draw ``u``.

    ``weights`` is a list of numbers. Cumulative bounds are computed once
    here; up to ``MAX_CASE_BRANCHES`` weights become a ``CASE`` chain (code
    generated), more become a literal array whose bounds at or below the
    target are counted.
    """
    cumulative, total = [], 0.0
    for w in weights:
        total += float(w)
        cumulative.append(total)
    target = u * F.lit(total)
    if len(cumulative) <= MAX_CASE_BRANCHES:
        out = F.lit(len(cumulative) - 1)
        for i in reversed(range(len(cumulative) - 1)):
            out = F.when(target < F.lit(cumulative[i]), F.lit(i)).otherwise(out)
        return out
    bounds = F.array(*[F.lit(c) for c in cumulative[:-1]])
    return F.size(F.filter(bounds, lambda b: b <= target))


LOOKUP_BLOCKS = 256


def weighted_ranges(rows: DataFrame, key: str, weight: str, n_slots: int) -> DataFrame:
    """``rows`` with the part of [0, 1) that a draw by weight gives each: low, high, and slot, which of
    ``n_slots`` equal parts to look in.

    A uniform draw u picks the row with ``slot == floor(u * n_slots)`` and ``low <= u < high``. A row comes
    once for each slot it reaches into, so with as many slots as rows there are at most twice as many. Running
    sums are taken within blocks of rows and then over the few blocks, so any lookup fits. ``key`` must be
    unique; rows whose weight is NULL or not positive are never drawn.
    """
    drawn = rows.where(F.col(weight) > 0).withColumns(
        {"_w": F.col(weight).cast("decimal(20,6)"), "_block": F.pmod(F.xxhash64(key), F.lit(LOOKUP_BLOCKS))}
    )
    blocks = drawn.groupBy("_block").agg(F.sum("_w").alias("_sum"))
    upto = F.sum("_sum").over(Window.orderBy("_block"))
    blocks = blocks.select("_block", (upto - F.col("_sum")).alias("_before"), F.sum("_sum").over(Window.partitionBy()).alias("_total"))
    end = F.col("_before") + F.sum("_w").over(Window.partitionBy("_block").orderBy(key))
    ends = drawn.join(blocks, "_block").withColumn("_end", end)
    total = F.col("_total").cast("double")
    placed = ends.withColumns({"low": (F.col("_end") - F.col("_w")).cast("double") / total, "high": F.col("_end").cast("double") / total})
    last = F.least(F.floor(F.col("high") * n_slots), F.lit(n_slots - 1))
    return placed.withColumn("slot", F.explode(F.sequence(F.floor(F.col("low") * n_slots), last))).select(*rows.columns, "low", "high", "slot")
