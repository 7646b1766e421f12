"""Connected components of a graph held in Spark tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from wikipulse.llm.storage import discard, stored


def _digest(edges: DataFrame) -> tuple:
    """Number of edges and a combination of their hashes, to tell whether a pass changed any."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))).first())


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: ``node``, ``component``.

    ``links`` has the columns ``a`` and ``b``. Each pass hangs every node's neighbours on
    its smallest neighbour, first the larger ones and then the smaller ones. This keeps
    components intact and ends, after a number of passes in the order of the logarithm of
    their size, in stars around their smallest node. Minima are combined before the
    shuffle, so a hub doesn't gather its neighbours in one task. Every pass is a stored table.
    """
    larger, smaller = F.greatest("a", "b"), F.least("a", "b")
    edges = stored(links.select(larger.alias("u"), smaller.alias("v")).where("u != v").distinct(), "links")
    before = _digest(edges)
    while True:
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        hung = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        low = hung.groupBy("u").agg(F.min("v").alias("low"))
        joined = hung.join(low, "u")
        after = stored(joined.select(F.col("v").alias("u"), F.col("low").alias("v")).where("u != v")
                       .union(joined.select("u", F.col("low").alias("v"))).distinct(), "links")
        now = _digest(after)
        discard(edges)
        if now == before:
            tops = after.select("v").distinct()
            return after.union(tops.select("v", "v")).toDF("node", "component")
        edges, before = after, now
