"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetlens.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for every node of ``links``.

    ``links`` has columns ``a`` and ``b``; direction and repeats do not matter. Alternating large
    and small stars hang every node on ever smaller neighbours. The links shrink to one per node
    within a number of rounds that grows with the logarithm of the longest chain, and no round
    gathers a node's links in one place: minima are aggregated before the shuffle.
    """
    nodes = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, state = stored(nodes.filter("a > b").distinct(), "links"), None
    while True:
        now = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if now == state or not now[0]:
            break
        state = now
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = stored(large.distinct(), "large-stars")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        small = small.filter("a > b").unionAll(least.select("a", F.col("m").alias("b")))
        edges = stored(small.distinct(), "links")
    hung = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    single = nodes.filter("a = b").select(F.col("a").alias("node"), F.col("b").alias("component"))
    return hung.unionAll(roots).unionAll(single.distinct().join(edges.select(
        F.explode(F.array("a", "b")).alias("node")), "node", "left_anti"))
