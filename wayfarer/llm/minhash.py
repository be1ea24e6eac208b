"""Near-duplicates by shared shingles, found by MinHash with odd sketches.

Each distinct set of shingles gets many MinHash samples. Some are cut into bands: sets that agree in a whole
band are candidates. All samples are folded into a parity bitmap, the odd sketch; the bits in which two of
them differ tell closely how similar two sets are, so few candidates are left for the exact check.

A band's members are first compared with the one that shares the most bands with others. Whatever that joins
into one component needs no further links, so only members of different components are then compared with
each other. A group of copies thus never yields all its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.components import connected_components
from wayfarer.llm.text import keep
from wayfarer.sources.tables import read_table

SHINGLE_WORDS = 5
#: Sets link from this many hundredths of their union on.
SIMILARITY = 85
#: A pair right at 85% shares none of these bands once in four million times.
BANDS = 32
BAND_SAMPLES = 6
SAMPLES = 1024
SKETCH_BITS = 1024
#: Pairs are dropped if their sketches differ by this many standard deviations more than those at the limit.
SPREADS = 4
#: Hashes taken at a time, to bound the memory of very long texts.
BLOCK = 2048
#: A task remembers the hashes of so many words.
HELD_WORDS = 1_000_000

_random = np.random.default_rng(85)
_FACTORS = _random.integers(0, 2**32, SAMPLES, dtype=np.uint32) | np.uint32(1)
_PLACES = _random.integers(0, 2**64, SAMPLES, dtype=np.uint64) | np.uint64(1)
_TURNS = _random.integers(0, 2**64, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


class _WordHashes(dict):
    """Hashes of words, remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > HELD_WORDS:
            self.clear()
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


def shingles(text: bytes | None, known: _WordHashes | None = None) -> np.ndarray:
    """The sorted distinct hashes of a text's shingles, each made from its words' hashes. A-Z are
    lower-cased; a text with fewer words than a shingle has one of all its words, and a text without words
    none."""
    words = (text or b"").lower().split()
    known = _WordHashes() if known is None else known
    hashes = np.fromiter(map(known.__getitem__, words), dtype=np.uint64, count=len(words))
    width = min(len(words), SHINGLE_WORDS)
    runs = sum((hashes[i : len(words) - width + 1 + i] * _TURNS[i] for i in range(width)), np.zeros(0 if not width else 1, dtype=np.uint64))
    return np.unique((runs ^ runs >> np.uint64(31)) * _MIX)


def _signature(hashes: np.ndarray) -> tuple[list[int], list[int]]:
    """Keys of a set's bands, and its odd sketch as longs."""
    least = np.full(SAMPLES, 2**32 - 1, dtype=np.uint32)
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), BLOCK):
        np.minimum(least, (short[at : at + BLOCK, None] * _FACTORS).min(axis=0), out=least)
    mixed = (least.astype(np.uint64) + np.uint64(1)) * _PLACES
    mixed = (mixed ^ mixed >> np.uint64(29)) * _MIX
    bands = np.bitwise_xor.reduce(mixed[: BANDS * BAND_SAMPLES].reshape(BANDS, -1), axis=1)
    odd = np.bincount((mixed >> np.uint64(32)) % np.uint64(SKETCH_BITS), minlength=SKETCH_BITS) & 1
    return bands.view(np.int64).tolist(), np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


def most_bits(similarity: int = SIMILARITY) -> int:
    """How many bits the sketches of two sets may differ in that are similar enough to link."""
    share = similarity / 100
    changed = 2 * SAMPLES * (1 - share)
    spread = 2 * math.sqrt(SAMPLES * share * (1 - share))
    return math.ceil(SKETCH_BITS / 2 * (1 - math.exp(-2 * (changed + SPREADS * spread) / SKETCH_BITS)))


def _signed(docs: DataFrame, text_col: str) -> DataFrame:
    """``row`` (without the text), text_key, set_key (equal for equal sets, null for none), n_shingles, bands and sketch."""
    others = [c for c in docs.columns if c != text_col]
    text = F.col(text_col).cast("binary")
    given = docs.select(F.struct(*others).alias("row"), F.xxhash64(text).alias("text_key"), text.alias("text"))

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordHashes()
        for batch in batches:
            made = []
            for text in batch.column(2):
                found = shingles(text.as_py(), known)
                made.append((xxhash.xxh3_128_digest(found.tobytes()), len(found), *_signature(found)) if len(found) else (None, 0, None, None))
            longs = pa.list_(pa.int64())
            columns = [pa.array(c, kind) for c, kind in zip(zip(*made), (pa.binary(), pa.int64(), longs, longs))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], ["row", "text_key", "set_key", "n_shingles", "bands", "sketch"])

    kind = given.schema["row"].dataType.simpleString()
    return given.mapInArrow(signed, f"row {kind}, text_key long, set_key binary, n_shingles long, bands array<long>, sketch array<long>")


def _far(a: str, b: str) -> Column:
    """In how many bits two sketches differ."""
    return sum((F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(SKETCH_BITS // 64)), F.lit(0))


def _links(pairs: DataFrame, sets: DataFrame, texts: DataFrame, similarity: int) -> DataFrame:
    """The pairs (a, b) of nodes whose full sets are similar enough. Only their texts are fetched."""
    pairs = keep(pairs, "pairs")
    nodes = keep(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(sets.select("node", "text_key"), "node"), "pair-nodes")
    held = keep(texts.join(nodes, "text_key").groupBy("node").agg(F.first("text").alias("text")), "pair-texts")
    near = pairs.join(held.toDF("b", "b_text"), "b").join(held.toDF("a", "a_text"), "a")

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, last, a_set = _WordHashes(), None, None
        for batch in batches:
            kept = []
            for a, a_text, b_text in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                if a != last:
                    last, a_set = a, shingles(a_text.as_py(), known)
                b_set = shingles(b_text.as_py(), known)
                shared = len(np.intersect1d(a_set, b_set, assume_unique=True))
                kept.append(100 * shared >= similarity * (len(a_set) + len(b_set) - shared))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(3)], ["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return keep(near.select("a", "a_text", "b_text", "b").mapInArrow(similar, "a long, b long"), "links")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: int = SIMILARITY) -> DataFrame:
    """Every row's group of near-duplicates.

    Returns ``row`` (without its text), n_shingles (its distinct shingles), component_id (the smallest id
    reachable over links, its own included) and component (a number that tells groups apart even where ids
    are missing or repeated; null for texts without words). Texts link if they share ``similarity`` hundredths
    of all their shingles or more. Null texts and those without words link with nothing. Equal sets are one
    node, whatever their number. A null id counts only where a group has no other.
    """
    text = F.col(text_col).cast("binary")
    texts = docs.select(F.xxhash64(text).alias("text_key"), text.alias("text"))
    signed = keep(_signed(docs, text_col), "signed-texts")
    # Equal sets have equal bands and sketches, and any of their texts gives the set.
    same = [F.min("text_key").alias("text_key"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")]
    grouped = signed.where("set_key is not null").groupBy("set_key").agg(F.min(F.col("row")[id_col]).alias("least_id"), *same)
    # The numbers are written with the rows, so they stay the same whenever the table is read.
    sets = keep(grouped.select(F.monotonically_increasing_id().alias("node"), "*"), "distinct-sets")
    sketches, limit = sets.select("node", "sketch"), most_bits(similarity)

    members = sets.select("node", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = keep(members.join(shared, "band"), "shared-bands")
    # The member with the most company in all its bands is the likeliest to link with the others.
    company = members.groupBy("node").agg(F.sum("n").alias("company"))
    chosen = members.join(company, "node").groupBy("band").agg(F.max(F.struct("company", "node")).alias("first"))
    members = members.join(chosen.select("band", "first.node").toDF("band", "first"), "band")
    stars = members.where("node != first").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct()
    close = stars.join(sketches.toDF("b", "b_sketch"), "b").join(sketches.toDF("a", "a_sketch"), "a").where(_far("a_sketch", "b_sketch") <= limit)
    links = _links(close.select("a", "b"), sets, texts, similarity)

    joined = connected_components(links)
    placed = keep(members.join(joined, "node", "left").select("band", "node", F.coalesce("component", "node").alias("component")), "placed-members")
    mixed = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    apart = keep(placed.join(mixed.select("band"), "band").join(sketches, "node"), "members-apart")
    sides = [apart.select("band", *[F.col(c).alias(f"{side}_{c}") for c in ("node", "component", "sketch")]) for side in "ab"]
    other = (F.col("a_node") < F.col("b_node")) & (F.col("a_component") != F.col("b_component"))
    rest = sides[0].join(sides[1], (sides[0].band == sides[1].band) & other & (_far("a_sketch", "b_sketch") <= limit))
    more = _links(rest.select(F.col("a_node").alias("a"), F.col("b_node").alias("b")).distinct(), sets, texts, similarity)

    linked = connected_components(links.unionByName(more))
    named = sets.join(linked, "node", "left").select("set_key", "least_id", F.coalesce("component", "node").alias("component"))
    least = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    found = signed.select("row", "n_shingles", "set_key").join(named.join(least, "component").drop("least_id"), "set_key", "left")
    own = F.when(F.col("set_key").isNull(), F.col("row")[id_col]).otherwise(F.col("component_id"))
    return found.select("row", "n_shingles", own.alias("component_id"), "component")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document, and whether it is the one kept of its group."""
    found = near_duplicates(read_table(spark, root, "documents").select("doc_id", "text"))
    kept = F.col("row.doc_id").eqNullSafe(F.col("component_id"))
    return found.select("row.doc_id", "n_shingles", "component_id", kept.alias("kept"))
