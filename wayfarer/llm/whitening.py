"""Whitening of embeddings from an exact characteristic polynomial.

Vectors are rounded to whole numbers, so Spark sums their scatter matrix exactly. The matrix's
characteristic polynomial is found modulo many primes, each by Hessenberg reduction in a task of its own,
and put together by Chinese remaindering. All its roots are real, so counting sign changes brackets each
one as closely as wanted. Inverse iteration near a root gives its component. Only the matrix, whose size
depends on the vectors' length alone, is held by the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.text import keep
from wayfarer.sources.tables import read_table

COMPONENTS = 8
#: An entry c counts as the whole number floor(1024 * c).
SCALE = 1024
#: Entries that would be larger count as this.
LARGEST = 2.0**62
#: Roots are bracketed to this many bits of their own size.
ROOT_BITS = 96
#: Bits after the binary point in inverse iteration.
SOLVE_BITS = 384
LIMB_BITS = 32


def usable(vector: Column, length: int | None = None) -> Column:
    """Not null, of the given length, and without null or non-finite entries."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    right = F.size(vector) > 0 if length is None else F.size(vector) == length
    return F.coalesce(vector.isNotNull() & right & finite, F.lit(False))


def _whole(vectors: pa.Array, length: int) -> np.ndarray:
    """The vectors of a batch as rows of whole numbers."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)
    return np.clip(np.floor(SCALE * flat), -LARGEST, LARGEST).astype(np.int64)


def _exactly(made: Callable, a: np.ndarray, b: np.ndarray, terms: int) -> np.ndarray:
    """``made(a, b)``, sums of ``terms`` products, in doubles where these are exact, else in Python's integers."""
    if terms * int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) < 2**53:
        return made(a.astype(np.float64), b.astype(np.float64)).astype(np.int64)
    return made(a.astype(object), b.astype(object))


def scatter(vectors: DataFrame, length: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Row count n, sums S per dimension, and n * sum(x x') - S S' (n squared times the covariance), all exact.

    Each task returns one matrix of sums, cut into limbs that Spark can add without overflow.
    """

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((length + 1, length + 1), dtype=object)
        for batch in batches:
            rows = np.pad(_whole(batch.column(0), length), ((0, 0), (1, 0)), constant_values=1)
            total += _exactly(lambda a, b: a.T @ b, rows, rows, len(rows))
        limbs = []
        for i, j in zip(*np.triu_indices(length + 1)):
            value, limb = int(total[i, j]), 0
            while abs(value) >> LIMB_BITS:
                limbs.append((i, j, limb, value & (1 << LIMB_BITS) - 1))
                value, limb = value >> LIMB_BITS, limb + 1
            limbs.append((i, j, limb, value))
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*limbs)], ["i", "j", "limb", "value"])

    parts = vectors.mapInArrow(summed, "i long, j long, limb long, value long")
    total = np.zeros((length + 1, length + 1), dtype=object)
    for i, j, limb, value in parts.groupBy("i", "j", "limb").agg(F.sum("value")).collect():
        total[i, j] += value << LIMB_BITS * limb
        if i != j:
            total[j, i] = total[i, j]
    n, sums = total[0, 0], total[0, 1:]
    return n, sums, n * total[1:, 1:] - np.outer(sums, sums)


def _primes() -> Iterator[int]:
    """Primes below 2**31, largest first; two residues' product fits a long."""
    sieve = np.ones(46341, dtype=bool)
    for i in range(2, 216):
        sieve[i * i :: i] = False
    small = np.flatnonzero(sieve)[2:]
    return (c for c in range(2**31 - 1, 2**30, -2) if (c % small).all())


def characteristic_residues(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(x I - matrix) modulo ``p``, constant term first."""
    h, size = (matrix % p).astype(np.int64), len(matrix)
    for k in range(size - 2):  # similarity steps that clear column k below its subdiagonal
        found = np.flatnonzero(h[k + 1 :, k])
        if not len(found):
            continue
        pivot = k + 1 + found[0]
        h[[k + 1, pivot]] = h[[pivot, k + 1]]
        h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factors = h[k + 2 :, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2 :] = (h[k + 2 :] - factors[:, None] * h[k + 1] % p) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2 :] * factors % p).sum(axis=1)) % p
    polys = np.zeros((size + 1, size + 1), dtype=np.int64)  # row k: of the leading k x k block
    polys[0, 0] = 1
    for k in range(size):
        weights, below = np.zeros(k + 1, dtype=np.int64), 1
        for i in range(k, -1, -1):
            weights[i] = int(h[i, k]) * below % p
            below = below * int(h[i, i - 1]) % p if i else 0
        polys[k + 1, 1:] = polys[k, :-1]
        polys[k + 1] = (polys[k + 1] - (weights[:, None] * polys[: k + 1] % p).sum(axis=0)) % p
    return polys[size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Coefficients of det(x I - matrix), leading one first, of a positive semidefinite matrix of integers.

    The coefficients' signs alternate and their sizes add up to the product of (1 + root), which is at most
    (1 + trace / size) ** size. That bounds the primes needed.
    """
    size, trace = len(matrix), int(np.trace(matrix))
    bits = size * (trace // size + 2).bit_length() + 1
    primes = list(islice(_primes(), bits // 30 + 1))

    def reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in batch.column(0).to_pylist():
                residues = characteristic_residues(matrix, primes[at]).tolist()
                yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([residues], pa.list_(pa.int64()))], ["at", "residues"])

    tasks = min(len(primes), 4 * spark.sparkContext.defaultParallelism)
    rows = spark.range(0, len(primes), 1, tasks).mapInArrow(reduced, "at long, residues array<long>").collect()
    modulus = int(np.prod(np.array(primes, dtype=object)))
    values = [0] * (size + 1)
    for at, residues in rows:
        rest = modulus // primes[at]
        unit = rest * pow(rest, -1, primes[at])
        # The coefficient of x**k is never negative once its sign (-1)**(size - k) is taken off.
        values = [v + (r if (size - k) % 2 == 0 else -r) * unit for k, (v, r) in enumerate(zip(values, residues))]
    return [(-1) ** k * (v % modulus) for k, v in enumerate(reversed(values))]


def _roots_above(poly: list[int], at: int, shift: int) -> int:
    """How many roots of ``poly``, which are all real, exceed at / 2**shift.

    By Descartes' rule a polynomial with only real roots has as many positive ones as its coefficients
    have sign changes; here those of the polynomial moved by ``at``.
    """
    moved = [c << shift * k for k, c in enumerate(poly)]
    for end in range(len(moved), 1, -1):
        moved[:end] = accumulate(moved[:end], lambda above, c: above * at + c)
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(poly: list[int], count: int) -> list[Fraction]:
    """The ``count`` largest positive roots, falling, repeated ones as often as they occur."""
    zeros = next(k for k, c in enumerate(reversed(poly)) if c)
    poly = poly[: len(poly) - zeros]
    top, roots = -poly[1] + 1 if len(poly) > 1 else 0, []
    for nth in range(1, min(count, len(poly) - 1) + 1):
        low, high, shift = 0, top, 0
        while (high - low) << ROOT_BITS > high:
            if high - low == 1:
                low, high, shift = 2 * low, 2 * high, shift + 1
            middle = (low + high) // 2
            low, high = (middle, high) if _roots_above(poly, middle, shift) >= nth else (low, middle)
        roots.append(Fraction(low + high, 2 ** (shift + 1)))
    return roots


def null_vectors(matrix: np.ndarray, root: Fraction, count: int) -> np.ndarray:
    """``count`` orthonormal eigenvectors (as columns) of the integer matrix for its eigenvalue ``root``.

    One step of inverse iteration in fixed-point numbers: ``root`` is so close that the step magnifies its
    eigenvectors by far more than all others.
    """
    size, trace = len(matrix), int(np.trace(matrix))
    left = (matrix << SOLVE_BITS) // trace
    left[np.diag_indices(size)] -= int(root * 2**SOLVE_BITS / trace)
    start = np.random.default_rng(0).integers(-(2**30), 2**30, (size, count)).astype(object) << SOLVE_BITS - 30
    rows = np.hstack([left, start])
    for k in range(size):
        pivot = k + int(np.argmax(np.abs(rows[k:, k])))
        rows[[k, pivot]] = rows[[pivot, k]]
        rows[k, k] = rows[k, k] or 1
        factors = (rows[k + 1 :, k] << SOLVE_BITS) // rows[k, k]
        rows[k + 1 :, k:] -= factors[:, None] * rows[k, k:] >> SOLVE_BITS
    found = rows[:, size:]
    for k in range(size - 1, -1, -1):
        found[k] = ((found[k] << SOLVE_BITS) - (rows[k, k + 1 : size, None] * found[k + 1 :]).sum(axis=0)) // rows[k, k]
    scaled = (found << 64) // np.abs(found).max(axis=0)
    return np.linalg.qr(scaled.astype(np.float64))[0]


def components(matrix: np.ndarray, roots: list[Fraction]) -> np.ndarray:
    """Orthonormal eigenvectors (as columns), one for each of the falling ``roots``."""
    columns, at = [], 0
    while at < len(roots):
        same = [r for r in roots[at:] if (roots[at] - r) * 2 ** (ROOT_BITS - 8) <= roots[at]]
        columns.append(null_vectors(matrix, roots[at], len(same)))
        at += len(same)
    return np.hstack(columns)


def whiten(df: DataFrame, vector_col: str = "embedding", count: int = COMPONENTS) -> DataFrame:
    """Every usable row's whitened coordinates on the ``count`` strongest components.

    Returns ``row`` (the other columns as a struct), deviation (sum over dimensions of (n x - S) squared,
    exact; null if too large for a long), whitened, n (rows fitted on, which are all usable ones), explained
    (the components' shares of the variance) and identity_error (how far the covariance of whitened is from the
    identity, at most). Null vectors and those with null or non-finite entries are left out; so are vectors
    shorter than the longest one. Repeated rows count and return as often as they occur. Components without
    any variance are left out: equal vectors return empty arrays and a null identity_error. Eigenvectors
    of equal eigenvalues are any orthonormal ones, the same for all rows.
    """
    spark, vector = df.sparkSession, F.col(vector_col)
    others = [F.col(c) for c in df.columns if c != vector_col]
    length = df.where(usable(vector)).agg(F.max(F.size(vector))).first()[0] or 1
    given = df.where(usable(vector, length)).select(F.struct(*others).alias("row"), vector.alias("vector"))
    n, sums, matrix = scatter(given.select("vector"), length)
    trace = int(np.trace(matrix))
    roots = largest_roots(characteristic_polynomial(spark, matrix), count) if trace else []
    explained = [float(r / trace) for r in roots]
    # The covariance is matrix / n**2.
    axes = components(matrix, roots) / np.sqrt([float(r / n**2) for r in roots]) if roots else np.zeros((length, 0))
    square = int((sums * sums).sum())

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _whole(batch.column(1), length)
            own = _exactly(lambda a, b: (a * b).sum(axis=1), x, x, length)
            cross = _exactly(lambda a, b: a @ b, x, sums, length)
            far = [n * n * int(a) - 2 * n * int(b) + square for a, b in zip(own, cross)]
            centred = (n * x.astype(object) - sums if n * (np.abs(x).max(initial=0) + 1) > 2**52 else n * x - sums.astype(np.int64)) / n
            white = pa.array((centred.astype(np.float64) @ axes).tolist(), pa.list_(pa.float64()))
            fit = pa.array([v if v < 2**63 else None for v in far], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), fit, white], ["row", "deviation", "whitened"])

    kind = given.schema["row"].dataType.simpleString()
    white = keep(given.mapInArrow(projected, f"row {kind}, deviation long, whitened array<double>"), "whitened")
    pairs = [(i, j) for i in range(len(roots)) for j in range(i, len(roots))]
    off = [F.abs(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) - float(i == j)) for i, j in pairs]
    error = white.agg(F.array_max(F.array(*off))).first()[0] if off else None
    same = {"n": F.lit(n).cast("long"), "explained": F.lit(explained).cast("array<double>"), "identity_error": F.lit(error).cast("double")}
    return white.withColumns(same)


def embedding_components(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's whitened coordinate on each of the eight strongest components, one row for each."""
    white = whiten(read_table(spark, root, "embeddings").select("vec_id", "embedding"))
    each = white.select("row.vec_id", "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "of"))
    return each.select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "of.whitened", "of.explained", "identity_error")
