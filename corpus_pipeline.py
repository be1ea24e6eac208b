"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder of the raw tables) and returns the documents it keeps, with all
their columns; the last one returns packed pieces. A stage's result is written before the next reads it,
so a lost executor costs no more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm import mixing, packing, passages, quality, simhash
from wayfarer.llm.text import WORD, keep
from wayfarer.sources.tables import read_table


def _replace_text(row: Column, text: Column, columns: list[str]) -> Column:
    """A document with another text, and its length where the document states it."""
    changed = row.withField("text", text)
    return changed.withField("n_chars", F.char_length(text).cast("long")) if "n_chars" in columns else changed


def drop_poor(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail the quality rules, and the failed lines of the others."""
    judged = quality.judge_quality(docs).where("kept")
    return judged.select(_replace_text(F.col("row"), F.col("cleaned"), docs.columns).alias("row")).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id."""
    marked = docs.select(F.struct("*").alias("row")).withColumn("mark", F.xxhash64("row"))
    found = simhash.near_duplicates(marked.select("row.doc_id", "mark", "row.text"))
    first = F.min(F.struct(F.col("row.doc_id").isNull().alias("unnamed"), "row.doc_id", "row.mark"))
    best = found.groupBy("component").agg(first.alias("best")).select("best.mark")
    return marked.join(best, "mark", "left_semi").dropDuplicates(["mark"]).select("row.*")


def drop_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that occur more than once from all texts."""
    cut = passages.without_passages(docs).select(F.struct("*").alias("row"))
    return cut.select(_replace_text(F.col("row"), F.col("row.text"), docs.columns).alias("row")).select("row.*")


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each source's share of the mix. A document that the mix takes twice comes as two rows; one
    that it takes in part holds the blocks taken."""
    marked = docs.select(F.struct("*").alias("row")).withColumn("mark", F.xxhash64("row"))
    count = F.coalesce(F.regexp_count("row.text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = keep(marked.select(F.col("mark").alias("doc_id"), "row.source", count.alias("size")), "mix-sizes")
    targets = mixing.source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    mixed = mixing.mix_sources(keep(mixing.lay_out(sized), "mix-places"), targets)
    runs = mixed.groupBy("source", "part", "place", "pass", F.col("doc_id").alias("mark")).agg(F.sort_array(F.collect_list(F.struct("from_word", "n_words"))).alias("runs"))
    words = F.regexp_extract_all("row.text", F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    met = runs.select("mark", "runs").join(marked.dropDuplicates(["mark"]), "mark").withColumn("words", words)
    taken = F.transform("runs", lambda r: F.array_join(F.slice("words", (r["from_word"] + 1).cast("int"), r["n_words"].cast("int")), ""))
    return met.select(_replace_text(F.col("row"), F.array_join(taken, ""), docs.columns).alias("row")).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack all documents into training sequences."""
    pieces = packing.token_pieces(docs.select("doc_id", "text"), packing.read_vocabulary())
    return packing.pack_pieces(keep(pieces, "pieces"))


STAGES = [
    ("quality rules", drop_poor),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", drop_passages),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
