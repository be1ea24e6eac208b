"""SimHash near-duplicates, found by multi-index hashing.

A text's fingerprint holds the majority bits of its shingles' hashes. Fingerprints are cut into
segments; two that differ in few bits must nearly agree in one segment. Each fingerprint is filed under
its exact segments, looked up under every value close to its own, and the full distance is checked on
what the tables return.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.components import connected_components
from wayfarer.llm.text import keep
from wayfarer.sources.tables import read_table

SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 3
SEGMENTS = 2


def fingerprint(text: bytes | None, width: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint of a text; 0 if it has no words.

    A-Z are lower-cased. Every shingle of ``width`` words counts as often as it occurs; a text with
    fewer words is one shingle.
    """
    words = (text or b"").lower().split()  # bytes split at ASCII white space only
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)))) if len(words) >= width else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[at : at + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, text_col: str = "text", width: int = SHINGLE_WORDS) -> DataFrame:
    """``row`` (the input row without its text, as a struct) and its fingerprint as a signed long."""
    others = [c for c in docs.columns if c != text_col]
    given = docs.select(F.struct(*others).alias("row"), F.col(text_col).cast("binary").alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = pa.array([fingerprint(t.as_py(), width) for t in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), marks], ["row", "fingerprint"])

    kind = given.schema["row"].dataType.simpleString()
    return given.mapInArrow(hashed, f"row {kind}, fingerprint long")


def _near(value: Column, bits: int, radius: int) -> Column:
    """All values within ``radius`` bits of ``value``."""
    masks = [sum(1 << b for b in flips) for r in range(radius + 1) for flips in combinations(range(bits), r)]
    return F.transform(F.array(*[F.lit(m).cast("long") for m in masks]), lambda m: value.bitwiseXOR(m))


def near_pairs(marks: DataFrame, max_bits: int = MAX_BITS, segments: int = SEGMENTS) -> DataFrame:
    """Pairs (a, b) of the distinct values in ``marks.fingerprint`` that differ in ``max_bits`` or fewer.

    Of ``segments`` parts of a fingerprint, one differs in at most ``max_bits // segments`` bits.
    """
    edges = [64 * s // segments for s in range(segments + 1)]

    def part(s: int) -> Column:
        return F.shiftrightunsigned("fingerprint", edges[s]).bitwiseAND(F.lit((1 << (edges[s + 1] - edges[s])) - 1).cast("long"))

    def labelled(s: int, values: Column) -> Column:
        return F.transform(values, lambda x: F.struct(F.lit(s).alias("s"), x.alias("v")))

    def keyed(values: list[Column]) -> Column:
        return F.explode(F.flatten(F.array(*[labelled(s, v) for s, v in enumerate(values)])))

    table = marks.select(F.col("fingerprint").alias("a"), keyed([F.array(part(s)) for s in range(segments)]).alias("key"))
    asked = marks.select(
        F.col("fingerprint").alias("b"),
        keyed([_near(part(s), edges[s + 1] - edges[s], max_bits // segments) for s in range(segments)]).alias("key"),
    )
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    # Spark sizes both sides by the fingerprints alone and would broadcast the many lookup values.
    return table.join(asked.hint("merge"), (table.key == asked.key) & (F.col("a") < F.col("b")) & close).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_bits: int = MAX_BITS) -> DataFrame:
    """Every row's fingerprint and group.

    Returns ``row`` (without its text), fingerprint, component_id and component. component_id is the
    smallest id reachable over links of ``max_bits`` or fewer differing bits, the row's own included;
    component is a fingerprint of the group, which tells groups apart even where ids are missing or
    repeated. Equal fingerprints are one node, whatever their number. Null texts and texts without words have fingerprint 0 and link like
    any other. A null id counts only where a group has no other.
    """
    marked = keep(fingerprints(docs, text_col), "fingerprints")
    nodes = keep(marked.groupBy("fingerprint").agg(F.min(F.col("row")[id_col]).alias("least_id")), "fingerprint-nodes")
    linked = connected_components(near_pairs(nodes.select("fingerprint"), max_bits))
    grouped = nodes.join(linked, F.col("fingerprint") == F.col("node"), "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = grouped.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = grouped.join(least, "component").select(F.col("fingerprint").alias("of"), "component_id", "component")
    return marked.join(named, F.col("fingerprint") == F.col("of")).select("row", "fingerprint", "component_id", "component")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
