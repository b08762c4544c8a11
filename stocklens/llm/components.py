"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklens.llm.corpus import stored


def _least(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.least(F.first("node"), F.min("to")).alias("least"))


def components(links: DataFrame) -> DataFrame:
    """(node, root) of every node in ``links`` (a, b), which are long columns;
    ``root`` is the least node that can be reached.

    Each round hangs a node's larger neighbours, then its smaller ones, onto
    the least of them, until every component is a star. A node with very many
    neighbours costs no more than its links: only minima are grouped.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select("node", F.col("to").alias("root")).unionByName(edges.select(F.col("to").alias("node"), F.col("to").alias("root")).distinct())
        before = state
        both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        large = both.join(_least(both), "node").where("to > node").select(F.col("to").alias("node"), F.col("least").alias("to")).distinct()
        least = _least(large)
        small = large.join(least, "node").where("to <> least").select(F.col("to").alias("node"), F.col("least").alias("to"))
        edges = stored(small.unionByName(least.select("node", F.col("least").alias("to"))).distinct(), "links")
