"""A quality classifier without hand labels.

Overlapping rules of thumb vote on every text: good, bad or no opinion. Expectation-maximisation finds
how far each rule can be trusted from how the rules agree, which gives every text a probability of
being good. A linear scorer on hashed word shapes learns these probabilities and scores all texts.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.sources.tables import read_table

#: The scorer is fitted on so many texts at most, drawn by hash. Votes and their weights cover all texts.
TRAINING_DOCUMENTS = 4000
DIMENSIONS = 2048

_SHAPES = bytes(ord("x") if chr(b).islower() or b > 127 else ord("X") if chr(b).isupper() else ord("9") if chr(b).isdigit() else b for b in range(256))
_RUN = re.compile(rb"(x|X|9)\1+")
_MARKS = b"#*$%&|<>=~^_@+\\{}"


def word_shapes(text: bytes) -> tuple[list[bytes], list[bytes]]:
    """The words of a text, and each one's shape: letters and digits in runs become one sign."""
    words = text.split()  # bytes split at ASCII white space only
    return words, _RUN.sub(rb"\1", text.translate(_SHAPES)).split()


def votes(text: bytes) -> str:
    """One sign per rule: ``+`` good, ``-`` bad, ``0`` no opinion. Short texts get few opinions."""
    words, shapes = word_shapes(text)
    n = len(words)
    if n < 5:
        return ("0" if n else "-") + "0" * 7
    kinds, forms = Counter(words), Counter(shapes)
    top = kinds.most_common(1)[0][1] / n
    marks = sum(map(text.count, (bytes([m]) for m in _MARKS))) / n
    loud = sum(c for s, c in forms.items() if len(s) > 1 and b"X" in s and b"x" not in s) / n
    same = sum(a == b for a, b in zip(words, words[1:])) / n
    plain = sum(c for s, c in forms.items() if s.rstrip(b".,;:!?\"')") in (b"x", b"Xx", b"X")) / n
    ends = (text.count(b".") + text.count(b"!") + text.count(b"?")) / n
    size = len(text) / n

    def vote(value: float, good: float, bad: float) -> str:
        """Good below ``good``, bad above ``bad``, silent between."""
        return "+" if value <= good else "-" if value >= bad else "0"

    return "".join([
        "0" if n < 20 else "+",
        vote(marks, 0.05, 0.2),
        vote(loud, 0.1, 0.3),
        vote(same, 0.02, 0.1),
        vote(1 - plain, 0.1, 0.4),
        vote(top, 0.15, 0.3) if n >= 20 else "0",
        vote(abs(ends - 0.1), 0.1, 0.4),
        vote(abs(size - 7), 3.5, 8),
    ])


def trust(patterns: dict[str, int], rounds: int = 100) -> dict[str, float]:
    """Probability of being good for every pattern of votes, by expectation-maximisation.

    Rules count as independent given the truth. To start with, a complaint is rare against good texts
    and common against bad ones, which each rule sees only in part.
    """
    signs = np.array([[{"+": 0, "-": 1, "0": 2}[c] for c in p] for p in patterns])
    counts = np.array(list(patterns.values()), dtype=float)
    rules = np.arange(signs.shape[1])
    chance = np.tile(np.array([[0.69, 0.01, 0.3], [0.4, 0.3, 0.3]])[:, None], (1, len(rules), 1))
    prior = np.array([0.9, 0.1])
    for _ in range(rounds):
        log = np.log(prior)[:, None] + np.log(chance[:, rules, signs]).sum(axis=2)
        good = 1 / (1 + np.exp(np.clip(log[1] - log[0], -50, 50)))
        held = np.stack([good, 1 - good]) * counts
        prior = (held.sum(axis=1) + 1) / (counts.sum() + 2)
        for sign in range(3):
            chance[:, :, sign] = held @ (signs == sign) + 0.1
        chance /= chance.sum(axis=2, keepdims=True)
    return dict(zip(patterns, good.tolist()))


def features(text: bytes) -> dict[int, float]:
    """Hashed shares of word shapes, and of words that repeat the one before."""
    words, shapes = word_shapes(text)
    found: dict[int, float] = {0: 1.0}
    seen = Counter(shapes)
    seen[b"same"] = sum(a == b for a, b in zip(words, words[1:]))
    seen[b"again"] = len(words) - len(set(words))
    for shape, count in seen.items():
        at = 1 + zlib.crc32(shape) % (DIMENSIONS - 1)
        found[at] = found.get(at, 0.0) + count / max(1, len(words))
    return found


def fit_scorer(rows: list[dict[int, float]], target: np.ndarray, rounds: int = 500) -> np.ndarray:
    """Logistic regression on soft labels."""
    x = np.zeros((len(rows), DIMENSIONS), dtype=np.float32)
    for i, row in enumerate(rows):
        x[i, list(row)] = list(row.values())
    w = np.zeros(DIMENSIONS, dtype=np.float32)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-(x @ w)))
        w -= 4.0 * (x.T @ (p - target).astype(np.float32) / max(1, len(rows)) + 1e-5 * w)
    return w


def _mapped(docs: DataFrame, name: str, kind: pa.DataType, ddl: str, of) -> DataFrame:
    """``doc_id`` and a value computed from each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([of(t.as_py() or b"") for t in batch.column(1)], kind)], ["doc_id", name])

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(run, f"doc_id long, {name} {ddl}")


def score_quality(docs: DataFrame, documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """doc_id, score (0 to 1, higher is better) and kept (score of a half or more) for each text of
    ``docs`` (doc_id, text). A null text counts as empty and is bad. An empty table gives no rows."""
    patterns = {r["votes"]: r["count"] for r in _mapped(docs, "votes", pa.string(), "string", votes).groupBy("votes").count().collect()}
    good = trust(patterns) if patterns else {}
    # The draw sorts marks of the rows only; texts are fetched for those drawn.
    marked = docs.withColumn("mark", F.xxhash64("doc_id", "text"))
    drawn = F.broadcast(marked.select("mark").distinct().orderBy("mark").limit(documents))
    sample = marked.join(drawn, "mark").dropDuplicates(["mark"])
    both = pa.struct([("votes", pa.string()), ("found", pa.map_(pa.int32(), pa.float64()))])

    def seen(text: bytes) -> dict:
        return {"votes": votes(text), "found": list(features(text).items())}

    rows = [r["both"] for r in _mapped(sample, "both", both, "struct<votes:string,found:map<int,double>>", seen).collect()]
    weights = fit_scorer([r["found"] for r in rows], np.array([good[r["votes"]] for r in rows]))

    def score(text: bytes) -> float:
        return float(1 / (1 + np.exp(-sum(weights[at] * value for at, value in features(text).items()))))

    return _mapped(docs, "score", pa.float64(), "double", score).withColumn("kept", F.col("score") >= 0.5)


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document."""
    return score_quality(read_table(spark, root, "documents").select("doc_id", "text"))
