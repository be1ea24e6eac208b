"""Mixing sources to target weights.

Each source's documents are packed, in a fixed order, into blocks of equally many words. The mix is a
row of slots; every slot names a source and takes one of its blocks. Slots are dealt to output shards by
a pseudorandom permutation, so the source counts of a shard are a multinomial draw, conditioned on each
source reaching its target over the whole mix. A second permutation per source and pass maps slots to
blocks, so no block comes a second time before all others came once.

Everything is a native expression; the same input gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer.llm.text import WORD, keep
from wayfarer.sources.tables import read_table

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
#: Size of the mix, and the most of one source in it, both in sizes of the input.
SHARE, MOST = 1.5, 2
BLOCK_WORDS = 256
SHARD_SLOTS = 4096
#: Ranges into which a source is cut for running sums, so that no source is summed in one task.
RANGES = 4096
PERMUTATION_ROUNDS = 24


def permuted(index: Column, size: Column, *seed: Column) -> Column:
    """A pseudorandom permutation of 0..size-1, applied to ``index``.

    Each round pairs every index with its mirror image around a keyed point and swaps the pair or not
    by a keyed coin, which is a permutation for any size.
    """

    def mirror(x: Column, r: Column) -> Column:
        return F.pmod(F.pmod(F.xxhash64(*seed, r), size) - x, size)

    def step(x: Column, r: Column) -> Column:
        coin = F.xxhash64(*seed, r, F.greatest(x, mirror(x, r)))
        return F.when(coin % 2 == 0, x).otherwise(mirror(x, r))

    rounds = F.array(*[F.lit(r) for r in range(PERMUTATION_ROUNDS)])
    return F.aggregate(rounds, index, step)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """Words that the mix takes from each source.

    ``sizes`` has one row per source: source, source_size. Sources share ``share`` times all words by
    weight; a source stops at ``most`` times its own size and the others share the excess by weight.
    """
    everything = Window.partitionBy()
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int")))
    weighed = weighed.withColumn("most", F.lit(float(most)) * F.col("source_size"))
    # Sources reach their limit in the order of limit to weight; the level is the words per unit of weight.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("most")
    from_here = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (share * F.sum("source_size").over(everything) - before) / from_here
    levelled = weighed.withColumn("level", F.when(level * F.col("weight") <= F.col("most"), F.struct(F.row_number().over(order), level.alias("words"))))
    words_per_weight = F.coalesce(F.min("level").over(everything)["words"], F.lit(0.0))
    return levelled.select("source", "source_size", F.least("most", words_per_weight * F.col("weight")).alias("target"))


def lay_out(sized: DataFrame) -> DataFrame:
    """Place every document in its source's row of words: adds ``part``, ``place`` (together unique in
    the source) and ``start``, the words before it. ``sized`` has source, doc_id and size."""
    parted = sized.withColumn("part", F.pmod(F.xxhash64("doc_id", "size"), F.lit(RANGES)))
    sums = parted.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    before = F.sum("part_size").over(Window.partitionBy("source").orderBy("part")) - F.col("part_size")
    offsets = sums.select(F.col("source").alias("of"), F.col("part").alias("of_part"), before.alias("before"))
    order = Window.partitionBy("source", "part").orderBy("doc_id", "size")
    placed = parted.withColumns(
        {"place": F.row_number().over(order), "within": F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))}
    )
    joined = placed.join(offsets, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part")))
    return joined.select(*sized.columns, "part", "place", (F.col("before") + F.col("within") - F.col("size")).alias("start"))


def mix_sources(placed: DataFrame, targets: DataFrame, block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS) -> DataFrame:
    """The mix as passages of documents.

    ``placed`` comes from :func:`lay_out`, ``targets`` from :func:`source_targets`. Returns one row per
    document and slot: shard, position (of the slot in its shard), source, part, place, doc_id,
    from_word (in the document), n_words and pass (0 for the first time a block comes). Each source
    gives its target, rounded to whole words; its last slot is cut to fit.
    """
    words = F.round("target").cast("long")
    slots = (F.col("whole") * F.col("blocks") + F.ceil(F.col("rest") / block_words)).cast("long")
    quotas = (
        targets.where("source_size > 0")
        .withColumns({"blocks": F.ceil(F.col("source_size") / block_words).cast("long"), "whole": F.floor(words / F.col("source_size")).cast("long")})
        .withColumn("rest", words - F.col("whole") * F.col("source_size"))
        .withColumn("slots", slots)
    )
    order = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    quotas = quotas.withColumns({"first": F.sum("slots").over(order) - F.col("slots"), "all_slots": F.sum("slots").over(Window.partitionBy())})
    # A source's slots are listed in chunks first, so that no source is listed by one task.
    chunk = 1024
    chunks = quotas.where("slots > 0").withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("slots") - 1) / chunk))))
    # With a count of its own, the list is not folded into one task.
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    listed = chunks.repartition(tasks, "source", "chunk").withColumn(
        "slot", F.explode(F.sequence(F.col("chunk") * chunk, F.least(F.col("slots"), (F.col("chunk") + 1) * chunk) - 1))
    )
    turn, index = F.floor(F.col("slot") / F.col("blocks")), F.col("slot") % F.col("blocks")
    # The last block may be short and stays last; the full ones before it are permuted.
    full = F.floor(F.col("source_size") / block_words)
    block = F.when(index < full, permuted(index, F.greatest(full, F.lit(1)), F.col("source"), turn)).otherwise(index)
    place = permuted(F.col("first") + F.col("slot"), F.col("all_slots"), F.lit("place"))
    taken = listed.select(
        F.col("source").alias("of"),
        block.alias("of_block"),
        turn.alias("pass"),
        F.when(turn < F.col("whole"), F.lit(block_words)).otherwise(F.least(F.lit(block_words), F.col("rest") - index * block_words)).alias("take"),
        F.floor(place / shard_slots).alias("shard"),
        (place % shard_slots).alias("position"),
    )
    end = F.col("start") + F.col("size")
    pieces = placed.where("size > 0").withColumn(
        "block", F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words)))
    )
    # The slots grow with the mix, so they are never broadcast.
    met = pieces.join(taken.hint("merge"), F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("of_block")))
    low = F.greatest("start", F.col("block") * block_words)
    high = F.least(end, F.col("block") * block_words + F.col("take"))
    return met.where(high > low).select(
        "shard", "position", "source", "part", "place", "doc_id", (low - F.col("start")).alias("from_word"), (high - low).alias("n_words"), "pass"
    )


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document the mix takes.

    A null text has size 0 and gives nothing; a null source is a source of its own and comes last.
    Repeated rows count as documents of their own. Returns doc_id, size, source_size, target and taken.
    """
    docs = read_table(spark, root, "documents")
    sized = keep(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "mix-sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    placed = keep(lay_out(sized), "mix-places")
    mixed = mix_sources(placed, targets)
    key = ["source", "part", "place", "doc_id"]
    both = mixed.select(*key, F.lit(0).cast("long").alias("size"), F.col("n_words").alias("taken")).unionByName(
        placed.select(*key, "size", F.lit(0).cast("long").alias("taken"))
    )
    summed = both.groupBy(*key).agg(F.sum("size").alias("size"), F.sum("taken").alias("taken"))
    of = targets.select(F.col("source").alias("of"), "source_size", "target")
    return summed.join(of, F.col("source").eqNullSafe(F.col("of"))).select("doc_id", "size", "source_size", "target", "taken")
