"""Toxicity by a subsequence string kernel, so that gaps and inserted characters don't hide an insult.

Two stretches of text are alike as far as they share subsequences of four symbols, each counted less the
further it is spread out. Spaces are symbols too, so subsequences run across words: an insult cut into
pieces, a short one between its spaces and a phrase of ordinary words all leave their marks. A support
vector machine is trained on windows of labelled texts, each described by its kernel values with a bounded
set of landmark windows (Nyström's method). The kernel is a product of sparse counts, so the trained sum
over landmarks folds into one table with a weight per subsequence, and a text of any length is scored in one
pass, by its most toxic windows.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.text import keep
from wayfarer.sources.tables import read_table

LETTERS = 4
SPREAD = 7
DECAY = 0.6
#: Subsequences are told apart by hashes of so many bits.
BITS = 18
SIZE = 1 << BITS
#: A window holds the subsequences that begin at so many symbols in a row.
STARTS = 8
WINDOW = STARTS + SPREAD - 1
#: Bound of what the model is fitted on; the labelled rows are drawn by hash.
TRAINING_DOCUMENTS = 8000
#: Runs of six symbols are told apart by a hash below ``RUNS``; at least and at most so many are suspicious.
RUNS = 1 << 20
LEAST_RUNS, MOST_RUNS = 50, 20000
#: A text is judged by its so many most toxic windows.
WORST = 3
#: At most so many windows of either label serve as landmarks.
LANDMARKS = 600
#: Symbols that are scored at once, so that they stay in the processor's cache.
BLOCK = 1 << 13

_ODDS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F)
_DECAYS = [DECAY ** (last + 1 - LETTERS) for *_, last in combinations(range(1, SPREAD), LETTERS - 1)]
#: Length of a window's counts, the same for all windows but for repeated subsequences.
_NORM = float(np.sqrt(STARTS * np.square(_DECAYS).sum()))


def _symbol_codes() -> np.ndarray:
    """By code point: letters stand for themselves, as do letters of any script; digits and marks for the
    letters they look like; 0 is white space and -1 the rest."""
    codes = np.arange(1 << 16)
    codes[:192] = -1
    codes[ord("a") : ord("z") + 1] = range(ord("a"), ord("z") + 1)
    for mark, letter in zip("013457@$!", "oieastasi"):
        codes[ord(mark)] = ord(letter)
    codes[0x2000:0x2070] = codes[0x3001:0x3004] = codes[0xFE00:0xFE10] = codes[0xFEFF] = -1
    codes[[*b" \t\n\v\f\r", 0xA0, *range(0x2000, 0x200B), 0x3000]] = 0
    return codes


CODES = _symbol_codes()


def symbols(text: bytes) -> np.ndarray:
    """The text's letters, with one space between words and a window's width of them around the text.

    Marks between letters leave a word as it was, and letters that stand alone in a row make one word.
    """
    points = np.frombuffer(text.decode("utf-8", "replace").lower().encode("utf-32-le"), dtype=np.uint32)
    codes = np.take(CODES, points, mode="clip")
    if len(points) and points.max() >= len(CODES):
        codes = np.where(points < len(CODES), codes, points)
    codes = np.concatenate([[0], codes[codes >= 0], [0]])
    space = codes == 0
    again = space[1:] & space[:-1]
    if again.any():
        codes = codes[np.append(True, ~again)]
        space = codes == 0
    alone = np.zeros(len(codes) + 2, dtype=bool)
    alone[2:-2] = ~space[1:-1] & space[:-2] & space[2:]
    joined = space & alone[:-2] & alone[2:]
    around = np.zeros(WINDOW - 1, dtype=np.int64)
    return np.concatenate([around, codes[~joined] if joined.any() else codes, around])


def subsequences(codes: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """Number and weight of the subsequences that begin at each symbol but the last ``SPREAD`` - 1, per gap.

    The last axis of ``codes`` holds the symbols. A number is a hash, as scripts have many letters.
    """
    n = codes.shape[-1] - SPREAD + 1
    first, second, third, fourth = ((codes * odd & 0xFFFFFFFF) >> 32 - BITS for odd in _ODDS)
    for a in range(1, SPREAD - 2):
        two = first[..., :n] ^ second[..., a : a + n]
        for b in range(a + 1, SPREAD - 1):
            three = two ^ third[..., b : b + n]
            for c in range(b + 1, SPREAD):
                yield three ^ fourth[..., c : c + n], DECAY ** (c + 1 - LETTERS)


@dataclass(frozen=True)
class Model:
    """``weights`` per subsequence and ``bias`` of the machine; ``slopes`` of a text's worst margins and
    ``level`` make a probability."""

    weights: np.ndarray
    bias: float
    slopes: tuple[float, ...] = (1.0,) + (0.0,) * (WORST - 1)
    level: float = 0.0

    def windows(self, codes: np.ndarray) -> np.ndarray:
        """The margin of the window at each symbol."""
        n = len(codes) - SPREAD + 1
        total = np.zeros(n + 1, dtype=np.float32)
        for at in range(0, n, BLOCK):
            part = total[at + 1 : min(at + BLOCK, n) + 1]
            for number, weight in subsequences(codes[at : at + len(part) + SPREAD - 1]):
                part += self.weights[number] * np.float32(weight)
        total = np.cumsum(total, dtype=np.float64)
        return (total[STARTS:] - total[:-STARTS]) / _NORM + self.bias

    def margins(self, texts: list[bytes]) -> list[list[float]]:
        """Each text's ``WORST`` largest margins, largest first; a short text repeats its last one."""
        out, waiting, size = [], [], 0
        for i, text in enumerate(texts):
            waiting.append(symbols(text))
            size += len(waiting[-1])
            if size > 200_000 or i == len(texts) - 1:
                every, start = self.windows(np.concatenate(waiting)), 0
                for codes in waiting:
                    found = [margin for margin, _ in peaks(every[start : start + len(codes) - WINDOW + 1])]
                    out.append(found + found[-1:] * (WORST - len(found)))
                    start += len(codes)
                waiting, size = [], 0
        return out


def peaks(scores: np.ndarray) -> list[tuple[float, int]]:
    """Score and place of the ``WORST`` highest windows that have no symbol in common. Uses up ``scores``."""
    found = []
    for _ in range(WORST):
        at = int(scores.argmax())
        if scores[at] == -np.inf:
            break
        found.append((float(scores[at]), at))
        scores[max(0, at - WINDOW + 1) : at + WINDOW] = -np.inf
    return found


def disguised(windows: np.ndarray, seed: int = 0) -> np.ndarray:
    """The same windows with a space or a letter put in, so that the machine learns to look past one."""
    rng = np.random.default_rng(seed)
    place = rng.integers(WINDOW // 4, WINDOW * 3 // 4, len(windows))[:, None]
    extra = np.where(rng.random(len(windows)) < 0.5, 0, rng.integers(1, 27, len(windows)))[:, None]
    at = np.arange(WINDOW)[None, :]
    moved = np.take_along_axis(windows, np.where(at > place, at - 1, at), axis=1)
    return np.where(at == place, extra, moved)


def kernel(windows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Kernel value of each window with each of the others."""
    columns = [number for number, _ in subsequences(windows)]
    values = np.empty((len(windows), len(others)))
    for i, other in enumerate(others):
        counts = np.zeros(SIZE)
        for number, weight in subsequences(other):
            np.add.at(counts, number, weight)
        values[:, i] = sum(counts[c].sum(axis=1) * d for c, d in zip(columns, _DECAYS))
    return values / _NORM**2


def landmark_windows(toxic: np.ndarray, others: np.ndarray, most: int = LANDMARKS) -> np.ndarray:
    """At most ``most`` windows of either label, drawn at random; the same ones for the same windows."""
    rng = np.random.default_rng(2)
    return np.concatenate([rows[np.sort(rng.permutation(len(rows))[:most])] for rows in (toxic, others)])


def whitener(values: np.ndarray) -> np.ndarray:
    """Turns kernel values with the landmarks into Nyström's features, from the landmarks' own ``values``."""
    sizes, axes = np.linalg.eigh((values + values.T) / 2)
    real = sizes > 1e-6 * max(sizes.max(initial=0.0), 1e-12)  # equal landmarks add no direction
    return axes[:, real] / np.sqrt(sizes[real])


def fit_windows(toxic: np.ndarray, others: np.ndarray, rounds: int = 40, decay: float = 1e-3) -> Model:
    """Train the machine on toxic windows against others, one window a row.

    Its plane lies in the space of Nyström's features. The kernel values of all windows with all landmarks
    are never held: a sum over them is a sum over the table of subsequences.
    """
    marks = landmark_windows(toxic, others)
    white = whitener(kernel(marks, marks))
    held = [number for number, _ in subsequences(marks)]

    def table(plane: np.ndarray) -> np.ndarray:
        each = np.repeat(white @ plane, STARTS)
        return sum(np.bincount(c.ravel(), each, SIZE) * d for c, d in zip(held, _DECAYS)) / _NORM

    toxic, others = np.concatenate([toxic, disguised(toxic), disguised(toxic, 1)]), np.concatenate([others, disguised(others)])
    rows = np.concatenate([toxic, others])
    labels = np.repeat([1.0, -1.0], [len(toxic), len(others)])
    cost = np.where(labels > 0, 0.5 / max(1, len(toxic)), 0.5 / max(1, len(others)))
    columns = [number.astype(np.int32) for number, _ in subsequences(rows)]
    w, b = np.zeros(white.shape[1]), 0.0
    ahead, ahead_b = w, b
    for step in range(1, rounds + 1):  # squared hinge loss, by accelerated gradient steps
        weights = table(ahead)
        margin = sum(weights[c].sum(axis=1) * d for c, d in zip(columns, _DECAYS)) / _NORM + ahead_b
        short = np.maximum(0, 1 - labels * margin) * labels * cost
        pull = sum(np.bincount(c.ravel(), np.repeat(short, STARTS), SIZE) * d for c, d in zip(columns, _DECAYS)) / _NORM
        pull = white.T @ sum(pull[c].sum(axis=1) * d for c, d in zip(held, _DECAYS)) / _NORM
        last, last_b = w, b
        w, b = ahead + 0.5 * (2 * pull - decay * ahead), ahead_b + short.sum()
        ahead, ahead_b = w + (w - last) * (step - 1) / (step + 2), b + (b - last_b) * (step - 1) / (step + 2)
    return Model(table(w).astype(np.float32), float(b))


def text_margins(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """Add ``margins``, those of the most toxic windows, to ``docs`` without its text."""
    others = [c for c in docs.columns if c != text_col]
    given = docs.select(*others, F.col(text_col).cast("binary").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.bias))  # one size, whatever the input

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Model(*shared.value)
        for batch in batches:
            margins = known.margins([text.as_py() or b"" for text in batch.column(len(others))])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(margins, pa.list_(pa.float64()))], [*others, "margins"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in given.schema if f.name != "text")
    return given.mapInArrow(scored, f"{kinds}, margins array<double>")


def with_family(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, toxic) with family, the smallest hash of the text's sentences, which copies share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            family = [min(map(xxhash.xxh64_intdigest, re.split(rb"[.!?\n]", t.as_py().lower()))) - (1 << 63) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(family, pa.int64())], ["doc_id", "text", "toxic", "family"])

    given = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"), F.col("toxic").cast("int").alias("toxic"))
    return given.mapInArrow(run, f"doc_id {given.schema['doc_id'].dataType.simpleString()}, text binary, toxic int, family long")


def runs(codes: np.ndarray) -> np.ndarray:
    """Number of the run of six symbols at each symbol but the last ``SPREAD`` + 1."""
    number, _ = next(subsequences(codes))
    return (number[:-2] * _ODDS[0] ^ number[2:] * _ODDS[1]) >> 12 & RUNS - 1


def suspicious_runs(docs: DataFrame, share: float) -> np.ndarray:
    """Weights of runs that stand in toxic texts more than chance allows, counted in either half of ``docs``.

    A toxic text doesn't say where it is toxic; this tells where to look first.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 2, RUNS), dtype=np.int32)
        for batch in batches:
            for text, toxic, half in zip(*(c.to_pylist() for c in batch.columns)):
                counts[half, toxic, np.unique(runs(symbols(text)))] += 1
        half, number = np.nonzero(counts.any(axis=1))
        columns = half, number, counts[half, 1, number].astype(np.int64), counts[half, 0, number].astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["half", "number", "bad", "good"])

    parts = docs.select("text", "toxic", "half").mapInArrow(run, "half long, number long, bad long, good long")
    counted = parts.groupBy("half", "number").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    bad, good, total = F.col("bad"), F.col("good"), F.col("bad") + F.col("good")
    # Log-likelihood of the run's own share of toxic texts against that of all texts.
    surprise = bad * F.log(bad / total / share) + F.when(good > 0, good * F.log(good / total / (1 - share))).otherwise(0.0)
    odds = F.log((bad + 0.5) / (good + 0.5) * (1 - share) / share)
    likely = counted.where(bad > total * share).select("half", "number", surprise.alias("surprise"), odds.alias("odds"))
    weights = np.zeros((2, RUNS), dtype=np.float32)
    for half in (0, 1):
        ranked = likely.where(F.col("half") == half).orderBy(F.desc("surprise"), "number").limit(MOST_RUNS).collect()
        for i, row in enumerate(ranked):
            if row["surprise"] > np.log(RUNS) or i < LEAST_RUNS:
                weights[half, row["number"]] = row["odds"]
    return weights


def suspects(docs: DataFrame, scores: Callable[[np.ndarray, int], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Windows to train on, by ``scores`` of a text's windows: those of toxic texts above zero, and of
    other texts the highest ones and as many from anywhere."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, labels = [], []
            for text, toxic, half in zip(*(c.to_pylist() for c in batch.columns)):
                codes = symbols(text)
                places = [at for score, at in peaks(scores(codes, half)) if score > 0 or not toxic]
                if not toxic:
                    places += np.random.default_rng(len(codes)).integers(0, len(codes) - WINDOW + 1, WORST).tolist()
                found += [codes[at : at + WINDOW].tobytes() for at in places]
                labels += [toxic] * len(places)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array(labels, pa.int32())], ["window", "toxic"])

    rows = docs.select("text", "toxic", "half").mapInArrow(run, "window binary, toxic int").distinct().orderBy("window").collect()
    return tuple(np.frombuffer(b"".join(r["window"] for r in rows if r["toxic"] == t), dtype=np.int64).reshape(-1, WINDOW) for t in (1, 0))


def train_toxicity(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS) -> Model:
    """Fit a model to ``labelled`` (doc_id, text, toxic), on at most ``documents`` rows drawn by hash.

    Of texts that share their sentence of smallest hash one is used, which keeps copies from voting
    often. A fifth of the texts isn't trained on and turns margins into probabilities.
    """
    known = labelled.where("toxic is not null")
    # Ids are drawn without their texts, some of which are very long.
    ids = known.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)
    drawn = keep(with_family(known.join(F.broadcast(ids), "doc_id", "left_semi")), "toxicity-sample")
    share = drawn.agg(F.avg("toxic")).first()[0] or 0.0
    if not 0 < share < 1:
        return Model(np.zeros(SIZE, dtype=np.float32), -1.0 if share == 0 else 1.0)
    firsts = drawn.groupBy("family", "toxic").agg(F.min("doc_id").alias("doc_id")).select("doc_id")
    single = drawn.join(F.broadcast(firsts), "doc_id", "left_semi")
    single = single.withColumn("half", F.pmod("family", F.lit(2)).cast("int"))
    apart = F.pmod("family", F.lit(5)) == 0
    fitted = single.where(~apart)
    weights = labelled.sparkSession.sparkContext.broadcast(suspicious_runs(fitted, share))

    def by_runs(codes: np.ndarray, half: int) -> np.ndarray:
        # What only one half says about its own texts may be chance, so the other half judges them.
        total = np.cumsum(np.append(0.0, weights.value[1 - half][runs(codes)]))
        return total[WINDOW - SPREAD - 1 :] - total[: SPREAD + 1 - WINDOW]

    toxic, others = suspects(fitted, by_runs)
    first = fit_windows(toxic, others)
    table = labelled.sparkSession.sparkContext.broadcast((first.weights, first.bias))
    _, nearest = suspects(fitted.where("toxic = 0"), lambda codes, half: Model(*table.value).windows(codes))
    model = fit_windows(toxic, np.unique(np.concatenate([others, nearest]), axis=0))
    seen = text_margins(single.select("text", "toxic", apart.alias("apart")), model).collect()
    if len({r["toxic"] for r in seen if r["apart"]}) == 2:
        seen = [r for r in seen if r["apart"]]
    return calibrated(model, np.array([r["margins"] for r in seen]), np.array([r["toxic"] for r in seen], dtype=float))


def calibrated(model: Model, margins: np.ndarray, labels: np.ndarray) -> Model:
    """Logistic regression of the labels on the margins, by Newton's method."""
    x = np.hstack([margins, np.ones((len(margins), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(len(w)), x.T @ (p - labels) + 0.05 * w)
    return Model(model.weights, model.bias, tuple(w[:-1].tolist()), float(w[-1]))


def probability(margins: Column, model: Model) -> Column:
    total = sum((margins[i] * slope for i, slope in enumerate(model.slopes)), F.lit(model.level))
    return 1 / (1 + F.exp(-total))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from labelled ones outside the held-out fifth."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, root, "labels").select("doc_id", "toxic").where(~held_out).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    model = train_toxicity(docs.join(labels, "doc_id"))
    score = probability(F.col("margins"), model)
    return text_margins(docs, model).select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
