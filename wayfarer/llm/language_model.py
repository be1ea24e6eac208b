"""Scoring texts with a Katz backoff bigram model.

Counts are discounted by Good and Turing's estimate. What a history's discounts free goes to the words
never seen after it, in proportion to their own probability, so that the probabilities after every
history sum to one exactly. Counts, probabilities and backoff weights are tables, which scoring joins
with the words of each text; nothing of the model passes through the driver but counts of counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.text import keep
from wayfarer.sources.tables import read_table

#: Counts above this are trusted as they are.
TRUSTED = 5
#: Word pairs are counted and looked up in so many parts, by the hash of their first word.
PARTS = 8
#: Stand for a text's begin and end; no word holds white space.
BEGIN, END = b"\r", b"\n"


def _count_pairs(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """For each text and each pair of words in it: the text's place, both words' hashes and the count."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts.cast(pa.string()), "")))
    words, own = pc.list_flatten(split), pc.list_parent_indices(split)
    real = pc.not_equal(words, "")  # white space at either end leaves an empty word
    coded, own = words.filter(real).dictionary_encode(), own.filter(real).to_numpy()
    hashes = np.array([_hashed(w) for w in coded.dictionary.cast(pa.binary()).to_pylist()], dtype=np.int64)
    text = np.repeat(np.arange(len(texts)), np.bincount(own, minlength=len(texts)) + 1)
    after = np.full(len(text), _hashed(END), dtype=np.int64)
    after[np.arange(len(own)) + own] = hashes[coded.indices.to_numpy()]
    before = np.where(np.diff(text, prepend=-1) > 0, _hashed(BEGIN), np.roll(after, 1))
    pair = (before * 0x2545F4914F6CDD1D ^ after) * 0x1B873593CC9E2D51 + text * 0x165667B19E3779F9
    _, first, n = np.unique(pair, return_index=True, return_counts=True)
    order = np.argsort(first)
    first = first[order]
    return text[first], before[first], after[first], n[order]


def _hashed(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word) - (1 << 63)


def word_pairs(docs: DataFrame) -> DataFrame:
    """How often each word follows another, per text: mark, learn, before, word, n and the pair's part.

    ``docs`` has mark, learn and text (as binary). A-Z are lower-cased. Words are hashed to 64 bits.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                mark, learn, texts = batch.slice(at, 500).columns
                place, before, after, n = _count_pairs(texts)
                columns = [mark.take(pa.array(place)), learn.take(pa.array(place)), pa.array(before), pa.array(after), pa.array(n, pa.int32())]
                yield pa.RecordBatch.from_arrays(columns, ["mark", "learn", "before", "word", "n"])

    found = docs.select("mark", "learn", "text").mapInArrow(run, "mark long, learn boolean, before long, word long, n int")
    return found.withColumn("part", F.pmod(F.xxhash64("before"), F.lit(PARTS)).cast("int"))


def discounts(counts: DataFrame) -> list[float]:
    """Katz's factors for counts of 1 to ``TRUSTED``, from how many entries have each ``count``.

    Where the counts of counts are too few to give falling estimates, half a count is taken off.
    """
    found = {r["count"]: r["n"] for r in counts.where(F.col("count") <= TRUSTED + 1).groupBy("count").agg(F.count("*").alias("n")).collect()}
    n = [found.get(r, 0) for r in range(TRUSTED + 2)]
    common = (TRUSTED + 1) * n[TRUSTED + 1] / n[1] if n[1] else 1.0
    factors = [((r + 1) * n[r + 1] / (r * n[r]) - common) / (1 - common) if n[r] and common < 1 else 0.0 for r in range(1, TRUSTED + 1)]
    usable = all(0 < f < 1 for f in factors)
    return factors if usable else [1 - 0.5 / r for r in range(1, TRUSTED + 1)]


def discounted(count: Column, factors: list[float]) -> Column:
    factor = F.element_at(F.array(*[F.lit(f) for f in factors]), F.least(count, F.lit(len(factors))).cast("int"))
    return F.when(count <= len(factors), count * factor).otherwise(count.cast("double"))


@dataclass(frozen=True)
class KatzModel:
    """``words``: word, count, p. ``pairs``: before, word, count, part, with ``factors`` to discount the
    counts. ``histories``: before, total, weight. ``tokens`` and ``distinct`` count the training tokens;
    ``unknown`` is the probability of all words never seen."""

    words: DataFrame
    pairs: DataFrame
    factors: list[float]
    histories: DataFrame
    tokens: int
    distinct: int
    unknown: float

    def after(self) -> Column:
        """A seen pair's probability, from its count and its history's total."""
        return discounted(F.col("count"), self.factors) / F.col("total")


def by_part(build: Callable[[int], DataFrame], name: str) -> DataFrame:
    """Build and keep a table one part after the other, so that shuffles need disk for one part only."""
    return reduce(DataFrame.unionByName, [keep(build(part), name) for part in range(PARTS)])


def learn(pairs: DataFrame) -> KatzModel:
    """Build the tables from the rows of :func:`word_pairs` marked ``learn``."""

    def counted(part: int) -> DataFrame:
        own = pairs.where(F.col("learn") & (F.col("part") == part))
        return own.groupBy("before", "word").agg(F.sum("n").alias("count")).withColumn("part", F.lit(part)).sortWithinPartitions("before")

    counts = by_part(counted, "pair-counts")
    words = keep(counts.groupBy("word").agg(F.sum("count").alias("count")), "word-counts")
    tokens, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    once = discounted(F.col("count"), discounts(words))
    words = words.withColumn("p", once / max(tokens, 1))
    unknown = 1 - (words.agg(F.sum("p")).first()[0] or 0.0)
    if tokens and unknown <= 0:  # every count is trusted: one more token makes room for unknown words
        words, unknown = words.withColumn("p", F.col("count") / (tokens + 1)), 1 / (tokens + 1)

    factors = discounts(counts)
    alone = words.select("word", F.col("p").alias("alone"))

    def weighted(part: int) -> DataFrame:
        own = counts.where(F.col("part") == part).join(alone, "word")
        sums = own.groupBy("before").agg(F.sum("count").alias("all"), F.sum(discounted(F.col("count"), factors)).alias("kept_all"), F.sum("alone").alias("seen"))
        # A history whose counts are all trusted frees nothing; it counts one token more.
        total = F.when(F.col("all") - F.col("kept_all") > 1e-9, F.col("all")).otherwise(F.col("all") + 1)
        return sums.select("before", total.alias("total"), ((total - F.col("kept_all")) / total / (1 - F.col("seen"))).alias("weight"))

    return KatzModel(words, counts, factors, by_part(weighted, "backoff-weights"), tokens, distinct, unknown)


def score(pairs: DataFrame, model: KatzModel) -> DataFrame:
    """Per text: mark, n_tokens, n_known, base_score (add-one word model) and score, both as log10 of
    the text's probability. A pair never seen backs off to its word alone, a word never seen to the
    share of all unknown words.

    Rows of ``pairs`` marked ``learn`` must be those that the model has learned from. The model has seen
    all their pairs, so only the others are searched for pairs that need to back off.
    """
    words = model.words.select("word", F.col("count").alias("known"), F.col("p").alias("alone"))
    base = F.log10((F.coalesce("known", F.lit(0)) + 1) / F.lit(float(model.tokens + model.distinct + 1)))
    backed_off = F.coalesce("weight", F.lit(1.0)) * F.coalesce("alone", F.lit(model.unknown))

    def scored(part: int) -> DataFrame:
        own = pairs.where(F.col("part") == part)
        # Each pair of the model gets its scores once, before it meets the texts that hold it.
        met = model.pairs.where(F.col("part") == part).join(model.histories, "before").join(words, "word")
        met = met.select("before", "word", F.lit(True).alias("is_known"), base.alias("base"), F.log10(model.after()).alias("katz"))
        seen = own.select("mark", "before", "word", "n").join(met, ["before", "word"])
        new = own.where(~F.col("learn")).select("mark", "before", "word", "n").join(model.pairs.where(F.col("part") == part).select("before", "word"), ["before", "word"], "left_anti")
        new = new.join(words, "word", "left").join(model.histories, "before", "left")
        new = new.select("before", "word", "mark", "n", F.col("known").isNotNull().alias("is_known"), base.alias("base"), F.log10(backed_off).alias("katz"))
        return seen.unionByName(new).groupBy("mark").agg(
            F.sum("n").alias("n_tokens"),
            F.sum(F.when(F.col("is_known"), F.col("n")).otherwise(0)).alias("n_known"),
            F.sum(F.col("n") * F.col("base")).alias("base_score"),
            F.sum(F.col("n") * F.col("katz")).alias("score"),
        )

    return by_part(scored, "score-sums").groupBy("mark").agg(*[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")])


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document under a model learned from six sevenths of them.

    Null texts are empty and hold only their end. Repeated rows are scored each and count each.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    marked = docs.select("doc_id", held_out.alias("held_out"), F.xxhash64("doc_id", "text").alias("mark"), F.col("text").cast("binary").alias("text"))
    pairs = keep(word_pairs(marked.withColumn("learn", ~F.col("held_out"))), "word-pairs", by="part")
    model = learn(pairs)
    # Equal rows have equal marks, and their sums are shared out again.
    copies = marked.groupBy("mark", "doc_id", "held_out").agg(F.count("*").alias("copies"))
    each = copies.join(score(pairs, model), "mark").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    shared = {c: F.col(c) / F.col("copies") for c in ("base_score", "score")} | {c: (F.col(c) / F.col("copies")).cast("long") for c in ("n_tokens", "n_known")}
    return each.withColumns(shared).select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
