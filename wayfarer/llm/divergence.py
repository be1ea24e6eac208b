"""How far the word use of a corpus's sources differs, from run-length encoded columns of counts.

A language's vocabulary is ordered so that terms with equal counts in all sources lie side by side. Each
source's column of counts then has few runs. Two sources are compared over the pieces between both columns'
run boundaries: one value for each piece, times its length, instead of one for each term.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer.llm.text import keep
from wayfarer.sources.tables import read_table

#: A term's share of all occurrences is held in parts of this, and never below one part.
PARTS = 10**9
#: Terms in fewer of a language's texts than this are ignored.
MIN_TEXTS = 3
TOP_TERMS = 200
#: A task passes its counts on when it holds so many.
HELD_COUNTS = 500_000
#: A-Z lower-cased, other ASCII letters and everything beyond ASCII kept, the rest turned into spaces.
LETTERS = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))


def count_terms(docs: DataFrame) -> DataFrame:
    """Occurrences of each term and texts holding it, by lang and source. A term is a run of letters,
    where everything beyond ASCII counts as a letter. Null texts have none."""

    def rows(groups: dict) -> pa.RecordBatch:
        flat = [(lang, source, t, n, texts[t]) for (lang, source), (counts, texts) in groups.items() for t, n in counts.items()]
        kinds = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
        columns = list(zip(*flat)) or [()] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["lang", "source", "term", "n", "texts"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = defaultdict(lambda: (Counter(), Counter()))
        for batch in batches:
            for lang, source, text in zip(*(batch.column(i) for i in range(3))):
                terms = (text.as_py() or b"").translate(LETTERS).split()
                counts, texts = groups[lang.as_py(), source.as_py()]
                counts.update(terms)
                texts.update(set(terms))
            if sum(len(counts) for counts, _ in groups.values()) > HELD_COUNTS:
                yield rows(groups)
                groups.clear()
        yield rows(groups)

    given = docs.select("lang", "source", F.col("text").cast("binary"))
    found = given.mapInArrow(counted, "lang string, source string, term binary, n long, texts long")
    return found.groupBy("lang", "source", F.col("term").cast("string").alias("term")).agg(F.sum("n").alias("n"), F.sum("texts").alias("texts"))


def vocabulary(counts: DataFrame, min_texts: int = MIN_TEXTS) -> DataFrame:
    """Each language's terms found in ``min_texts`` texts or more, with their count in all (n) and in each
    source that has them (counts, by source)."""
    by_source = F.sort_array(F.collect_list(F.struct("source", "n"))).alias("counts")
    terms = counts.groupBy("lang", "term").agg(F.sum("texts").alias("texts"), F.sum("n").alias("n"), by_source)
    return terms.where(F.col("texts") >= min_texts).select("lang", "term", "n", "counts")


def _share(n: Column, total: Column, terms: Column) -> Column:
    """A term's share in parts, from its count, the group's total and the number of terms."""
    exact = (F.lit(PARTS).cast("decimal(10,0)") * (n + 1).cast("decimal(19,0)")).alias("a")
    return 1 + F.call_function("div", exact, (total + terms).cast("decimal(19,0)"))


def _runs(counts: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal counts starts, and its terms' share; ``total`` includes the number of terms."""
    starts = np.flatnonzero(np.append(True, counts[1:] != counts[:-1]))
    return starts, np.array([1 + PARTS * (int(n) + 1) // total for n in counts[starts]], dtype=np.int64)


def compare_sources(terms: DataFrame, sizes: dict[str, tuple[int, dict[str, int]]]) -> DataFrame:
    """The sum over a language's terms of (p - q)**2 / q, each rounded down, for each two of its sources.

    ``sizes`` gives each language's number of terms and its sources' totals. Returns lang, source (with
    shares p), item (the other source, with shares q) and value. Terms with the same count everywhere are
    counted first and stay one row, however many they are. Each batch of the ordered vocabulary is encoded
    and compared by itself, and Spark adds up the values.
    """
    alike = terms.groupBy("lang", "counts").agg(F.count("*").alias("length")).orderBy("lang", "counts")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = Counter()
        for batch in batches:
            for lang, block in groupby(batch.to_pylist(), key=lambda row: row["lang"]):
                block, (n_terms, totals) = list(block), sizes[lang]
                ends = np.cumsum([0] + [row["length"] for row in block])
                columns = {source: ([], []) for source in totals}
                for at, row in enumerate(block):
                    for held in row["counts"]:
                        columns[held["source"]][0].append(at)
                        columns[held["source"]][1].append(held["n"])
                runs = {}
                for source, (places, counts) in columns.items():
                    column = np.zeros(len(block), dtype=np.int64)
                    column[places] = counts
                    runs[source] = _runs(column, totals[source] + n_terms)
                for (a, (a_starts, a_shares)), (b, (b_starts, b_shares)) in combinations(runs.items(), 2):
                    cuts = np.union1d(a_starts, b_starts)
                    lengths = np.diff(ends[np.append(cuts, len(block))])
                    p = a_shares[np.searchsorted(a_starts, cuts, "right") - 1]
                    q = b_shares[np.searchsorted(b_starts, cuts, "right") - 1]
                    values[lang, a, b] += int(((p - q) ** 2 // q * lengths).sum())
                    values[lang, b, a] += int(((p - q) ** 2 // p * lengths).sum())
        columns = list(zip(*((*pair, value) for pair, value in values.items()))) or [()] * 4
        kinds = [pa.string()] * 3 + [pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["lang", "source", "item", "value"])

    found = alike.mapInArrow(compared, "lang string, source string, item string, value long")
    return found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, min_texts: int = MIN_TEXTS, top: int = TOP_TERMS) -> DataFrame:
    """Which sources of each language differ most, and by which terms.

    ``docs`` has text, lang and source; nulls there read as empty strings. Returns lang, source, part, item,
    value and rank. Part "pair" ranks all other sources of the language by how far this one is from them;
    part "term" ranks the ``top`` terms that this source uses more than its language does. Ties go to the
    smaller item. Repeated rows count each time. A language without terms has pairs of value 0. One row per
    source and language is held by the driver: their pairs are rows of the result.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    terms = keep(vocabulary(count_terms(docs), min_texts), "vocabulary")
    each = terms.select("lang", "term", F.col("n").alias("lang_n"), F.inline("counts"))
    totals = each.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
    sizes = {lang: (n, {}) for lang, n in terms.groupBy("lang").count().collect()}
    for lang, source, total in groups.collect():
        sizes.setdefault(lang, (0, {}))[1][source] = total or 0
    rows = [(lang, source, n, total, sum(own.values())) for lang, (n, own) in sizes.items() for source, total in own.items()]
    known = docs.sparkSession.createDataFrame(rows, "lang string, source string, n_terms long, total long, lang_total long")

    others = known.select("lang", F.col("source").alias("item"))
    pairs = known.select("lang", "source").join(others, "lang").where("source != item")
    pairs = pairs.join(compare_sources(terms, sizes), ["lang", "source", "item"], "left")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    shares = each.join(known, ["lang", "source"]).select(
        "lang",
        "source",
        F.col("term").alias("item"),
        _share(F.col("n"), F.col("total"), F.col("n_terms")).alias("p"),
        _share(F.col("lang_n"), F.col("lang_total"), F.col("n_terms")).alias("q"),
    )
    value = F.call_function("div", (F.col("p") - F.col("q")) * (F.col("p") - F.col("q")), F.col("q"))
    marked = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), "item", value.alias("value"))
    ranked = marked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(ranked)


def document_sources(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of all documents differ, by language."""
    return audit_sources(read_table(spark, root, "documents"))
