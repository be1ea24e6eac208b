"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.text import keep


def _smallest(edges: DataFrame) -> DataFrame:
    """Each node ``a`` with its smallest neighbour, combined before the shuffle."""
    return edges.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Nodes of ``edges`` (columns a and b, of one orderable type) with the smallest node they reach.

    Returns node and component for every node that has an edge to another one. Alternates two steps
    until nothing changes: link all larger neighbours of a node to its smallest one, then link a node
    and its smaller neighbours to the smallest. The rounds grow with the logarithm of the graph's size;
    each is written to the shared folder.
    """
    now = keep(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.where("b > a").join(_smallest(both), F.col("a") == F.col("of"))
        larger = large.select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        joined = larger.join(_smallest(larger), F.col("a") == F.col("of"))
        links = joined.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        small = links.unionByName(_smallest(larger).select(F.col("of").alias("a"), F.col("least").alias("b")))
        now = keep(small.distinct(), "edges")
