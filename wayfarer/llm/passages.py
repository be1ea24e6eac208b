"""Repeated passages: remove every byte that lies in a string of 200 bytes found anywhere else.

Equal strings have to meet in one suffix array, whichever documents they are in. So each string of 200
bytes is filed under an anchor, the piece of it with the smallest hash, which depends on the string
alone. The strings of one anchor that follow each other in a text make a region. Anchors met only once
are settled, and so are those whose regions are all alike. What is left are regions that partly agree:
the suffixes of a shard of them are sorted by their first 200 bytes, and a string is repeated if
another suffix has its rank. An anchor with too many different regions for a shard, such as a piece of
a line that many documents share, is first split by what stands before and after it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.suffixes import suffix_ranks
from wayfarer.llm.text import keep
from wayfarer.sources.tables import read_table

LENGTH = 200
ANCHOR = 40
#: Text is scanned in stretches of this many bytes, so memory doesn't follow the longest text.
STRETCH = 1 << 20
SHARD_BYTES = 1 << 20
#: Groups with more different regions than this don't fit a shard and are split.
MOST_REGIONS = 1000

_FACTOR = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_FACTOR), -1, 1 << 64))
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_PLACE = np.uint64((1 << 21) - 1)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    ones = np.full(n + 1, _FACTOR), np.full(n + 1, _INVERSE)
    for p in ones:
        p[0] = 1
    return np.cumprod(ones[0]), np.cumprod(ones[1])


_UP, _DOWN = _powers(STRETCH + LENGTH)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _window_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` values in a row, by running minima within blocks from both ends."""
    n = len(values)
    padded = np.append(values, np.full(-n % width, np.uint64(0xFFFFFFFFFFFFFFFF))).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def regions(text: bytes) -> np.ndarray:
    """Rows (anchor, content, start, n, place): ``n`` strings from ``start`` on have the same anchor, which
    lies ``place`` bytes after ``start``; ``content`` is a hash of all their bytes. Each start of a full
    string is in one row."""
    found = []
    for at in range(0, len(text) - LENGTH + 1, STRETCH):
        part = np.frombuffer(text, np.uint8, min(len(text) - at, STRETCH + LENGTH - 1), at)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[part] * _UP[: len(part)])])
        grams = _mixed((sums[ANCHOR:] - sums[:-ANCHOR]) * _DOWN[: len(part) - ANCHOR + 1])
        places = np.arange(len(grams), dtype=np.uint64)
        first = (_window_min(grams & ~_PLACE | places, LENGTH - ANCHOR + 1) & _PLACE).astype(np.int64)
        start = np.flatnonzero(np.diff(first, prepend=-1))
        n = np.diff(np.append(start, len(first)))
        place = first[start] - start
        whole = (sums[start + n + LENGTH - 1] - sums[start]) * _DOWN[start]
        content = _mixed(whole + _mixed((n * 1024 + place).astype(np.uint64)))
        found.append(np.stack([grams[first[start]].view(np.int64), content.view(np.int64), start + at, n, place]))
    return np.hstack(found) if found else np.zeros((5, 0), dtype=np.int64)


def _region_rows(docs: DataFrame) -> DataFrame:
    """One row per region of each text: mark, anchor, content, start, n and place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows = [regions(t.as_py() or b"") for t in part.column(1)]
                marks = np.repeat(part.column(0).to_numpy(), [r.shape[1] for r in rows])
                anchor, content, start, n, place = np.hstack(rows)
                columns = [pa.array(marks), pa.array(anchor), pa.array(content), pa.array(start), pa.array(n, pa.int32()), pa.array(place, pa.int32())]
                yield pa.RecordBatch.from_arrays(columns, ["mark", "anchor", "content", "start", "n", "place"])

    return docs.mapInArrow(run, "mark long, anchor long, content long, start long, n int, place int")


def repeated_in_shard(shard: pd.DataFrame) -> pd.DataFrame:
    """Starts, counted within each region, of the strings that a shard's sorted suffixes hold twice. ``skip``
    starts of the region come before the shard's bytes of it. Starts in a row are one hit: the first of them
    in the upper 32 bits, their number in the lower ones."""
    pieces = [np.append(np.frombuffer(b, np.uint8).astype(np.int64) + 2, 1) for b in shard["bytes"]]
    text = np.append(np.concatenate(pieces), 0)
    ranks = suffix_ranks(text, LENGTH)
    repeated = np.bincount(ranks)[ranks] > 1
    begins = np.cumsum([0] + [len(p) for p in pieces[:-1]])
    hits = []
    for begin, piece, skip in zip(begins, pieces, shard["skip"]):
        hit = np.flatnonzero(repeated[begin : begin + len(piece) - LENGTH])
        new = np.flatnonzero(np.diff(hit, prepend=-2) > 1)
        hits.append((hit[new] + skip) << 32 | np.diff(np.append(new, len(hit))))
    return pd.DataFrame({"anchor": shard["anchor"], "content": shard["content"], "hits": hits})


def _halves(slices: DataFrame) -> DataFrame:
    """Split regions in two: strings with many bytes before their anchor, and strings with few.

    In a group, the anchor lies from ``low`` to ``high`` bytes after the start of each string. Half that
    range leaves more bytes that all strings of a region have in common, and equal strings agree in them.
    So these bytes make smaller groups, in which equal strings still meet. With ``low`` equal to
    ``high``, they are whole strings.
    """
    middle = ((F.col("low") + F.col("high")) / 2).cast("int")

    def half(low: Column, high: Column) -> Column:
        place = F.least("place", high)
        skipped = F.col("place") - place
        n = place - F.greatest(F.col("place") - F.col("n") + 1, low) + 1
        common = F.substr("bytes", F.col("place") - low + 1, LENGTH - high + low)
        own = F.substr("bytes", skipped + 1, n + LENGTH - 1)
        group = F.xxhash64("group", low, high, common)
        return F.struct(group.alias("group"), low.alias("low"), high.alias("high"), (F.col("skip") + skipped).alias("skip"), n.alias("n"), place.alias("place"), own.alias("bytes"))

    both = F.array(half(F.col("low"), middle), half(middle + 1, F.col("high")))
    return slices.select("anchor", "content", F.inline(both)).where("n > 0")


def _repeated_in_groups(slices: DataFrame) -> DataFrame:
    """Find the repeated strings of different regions: anchor, content and hits, as :func:`repeated_in_shard` does.

    ``slices`` has group, low, high, skip, n, place and bytes for each region, and ``different`` and
    ``alike`` for its group: how many regions it has, and whether they are all the same.
    """
    found = []
    while True:
        every = F.shiftleft(F.col("skip").cast("long"), 32).bitwiseOR(F.col("n").cast("long"))
        found.append(slices.where("alike").select("anchor", "content", F.array(every).alias("hits")))
        fit = slices.where(~F.col("alike") & (F.col("different") <= MOST_REGIONS))
        total = fit.agg(F.sum(F.col("n") + LENGTH)).first()[0] or 0
        shard = F.pmod(F.xxhash64("group"), F.lit(1 + total // SHARD_BYTES))
        shards = fit.select("anchor", "content", "skip", "bytes", shard.alias("shard")).groupBy("shard")
        found.append(shards.applyInPandas(repeated_in_shard, "anchor long, content long, hits array<long>"))
        crowded = slices.where(~F.col("alike") & (F.col("different") > MOST_REGIONS))
        if crowded.isEmpty():
            break
        split = keep(_halves(crowded), "region-halves")
        same = F.xxhash64("place", "bytes")
        groups = split.groupBy("group").agg(F.count("*").alias("different"), (F.min(same) == F.max(same)).alias("alike"))
        slices = keep(split.join(groups.where("different > 1"), "group"), "region-groups")
    hits = reduce(DataFrame.unionByName, found).where(F.size("hits") > 0)
    return hits.groupBy("anchor", "content").agg(F.flatten(F.collect_list("hits")).alias("hits"))


def _join_starts(starts: np.ndarray, n: np.ndarray) -> list[tuple[int, int]]:
    """Merge the bytes of strings, given as ``n`` starts in a row from each of ``starts``, into spans."""
    order = np.argsort(starts, kind="stable")
    low, high = starts[order], (starts + n + LENGTH - 1)[order]
    if not len(low):
        return []
    reach = np.maximum.accumulate(high)
    new = np.flatnonzero(np.append(True, low[1:] > reach[:-1]))
    return list(zip(low[new].tolist(), reach[np.append(new[1:] - 1, len(low) - 1)].tolist()))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Spans of repeated bytes for every text in ``docs`` (mark, text as binary).

    Returns mark and spans, an array of (low, high) with ``high`` excluded, for texts that have any.
    Rows with equal marks must be equal; each counts as a text of its own.
    """
    found = keep(_region_rows(docs), "regions")
    met = found.groupBy("anchor").agg(F.count("*").alias("times"), F.min("content").alias("low"), F.max("content").alias("high"))
    # Written first, so that Spark can split the join of an anchor that a large share of all texts has.
    twice = keep(met.where("times > 1").select(F.col("anchor").alias("of"), (F.col("low") != F.col("high")).alias("partly")), "shared-anchors")
    again = keep(found.join(twice, F.col("anchor") == F.col("of")).drop("of"), "repeated-regions")
    partly = again.where("partly")
    counts = partly.groupBy("anchor", "content").agg(F.count("*").alias("times"), F.min(F.struct("mark", "start", "n", "place")).alias("one"))
    counts = keep(counts, "different-regions")
    # One copy of each different region brings its bytes.
    wanted = counts.select("one.mark", F.struct("anchor", "content", "one.start", "one.n", "one.place").alias("r")).groupBy("mark").agg(F.collect_list("r").alias("regions"))
    asked = docs.dropDuplicates(["mark"]).join(wanted, "mark").select("text", F.explode("regions").alias("r"))
    own = F.substr("text", (F.col("r.start") + 1).cast("int"), (F.col("r.n") + LENGTH - 1).cast("int"))
    texts = asked.select("r.anchor", "r.content", "r.n", "r.place", own.alias("bytes"))
    crowd = counts.groupBy("anchor").agg(F.count("*").alias("different"))
    whole = {"group": F.col("anchor"), "low": F.lit(0), "high": F.lit(LENGTH - ANCHOR), "skip": F.lit(0), "alike": F.lit(False)}
    hits = _repeated_in_groups(keep(texts.join(crowd, "anchor").withColumns(whole), "region-bytes"))
    hits = hits.select(F.col("anchor").alias("a"), F.col("content").alias("c"), "hits")

    several = counts.where("times > 1").select(F.col("anchor").alias("a"), F.col("content").alias("c"), F.lit(None).cast("array<long>").alias("hits"))
    settled = hits.join(several.select("a", "c"), ["a", "c"], "left_anti").unionByName(several)
    part = partly.join(settled, (F.col("anchor") == F.col("a")) & (F.col("content") == F.col("c"))).select("mark", "start", "n", "hits")
    all_known = again.where("not partly").select("mark", "start", "n", F.lit(None).cast("array<long>").alias("hits")).unionByName(part)
    gathered = all_known.distinct().groupBy("mark").agg(F.collect_list(F.struct("start", "n", "hits")).alias("found"))

    @F.udf("array<struct<low:long,high:long>>", useArrow=True)
    def spans(found):
        runs = [(r["start"] + (hit >> 32), hit & 0xFFFFFFFF) for r in found for hit in ([r["n"]] if r["hits"] is None else r["hits"])]
        return _join_starts(*np.array(runs, dtype=np.int64).T)

    return gathered.select("mark", spans("found").alias("spans"))


def cut_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``text`` without its spans."""
    ends = [0, *(high for _, high in spans)]
    return b"".join(text[a:b] for a, b in zip(ends, [*(low for low, _ in spans), len(text)]))


def with_spans(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``row`` (the input row), its ``text`` as bytes and ``spans`` (null if nothing is repeated)."""
    marked = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    marked = marked.withColumn("mark", F.xxhash64("row"))
    found = repeated_spans(marked.select("mark", "text"))
    return marked.join(found, "mark", "left").select("row", "text", "spans")


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without repeated passages: n_bytes, n_removed, n_spans and
    kept_sha256. A null text is empty; texts under 200 bytes lose nothing."""
    found = with_spans(read_table(spark, root, "documents").select("doc_id", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(*(c.to_pylist() for c in batch.columns)):
                cut = [(s["low"], s["high"]) for s in spans or []]
                rows.append((doc_id, len(text), sum(b - a for a, b in cut), len(cut), hashlib.sha256(cut_spans(text, cut)).hexdigest()))
            columns = list(zip(*rows)) if rows else [[]] * 5
            kinds = [pa.int64()] * 4 + [pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return found.select("row.doc_id", "text", "spans").mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def without_passages(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the repeated passages cut from its texts. A character that a cut splits goes too;
    a null text becomes empty. Every row stays."""

    @F.udf("string", useArrow=True)
    def rest(text, spans):
        return cut_spans(text, [(s["low"], s["high"]) for s in spans or []]).decode("utf-8", "ignore")

    found = with_spans(docs, text_col)
    return found.select(F.col("row").withField(f"`{text_col}`", rest("text", "spans")).alias("row")).select("row.*")
