"""Merkle manifest of a table: one digest for all rows, and a short proof for each.

The rows of a group are the leaves of a tree, in order of their key. Runs of ``fanout`` nodes become
one node, the digest of theirs, until one is left; the groups' last nodes are the leaves of one more
tree, whose last node is the root. A node is labelled with the interval of leaf ranks that it covers.
So a node's parent is the one a level up whose interval contains its own, found by a join on the
interval's bucket at that level, and its siblings are the rest of that interval.

A row's path lists, from the leaf to the root, the digests that stand to the left and right of its
ancestors. Folding a digest along the path gives the root only if it is that of the row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from budgetlens.llm.storage import stored

_PART_BITS = 33
_PATH = "array<struct<left:string,right:string>>"


def digest(*texts: Column) -> Column:
    """SHA-256 of the texts end to end, as lower-case hex."""
    return F.sha2(F.encode(F.concat(*texts), "UTF-8"), 256)


def row_digest(*values: Column | str) -> Column:
    """Digest of a row: each value as its UTF-8 length, a colon and its text, or ``-`` if null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def ranked(leaves: DataFrame, name: str) -> DataFrame:
    """``leaves`` (``tree``, ``key``, ``digest`` and others) with ``first``, the rank in its tree from
    0, and ``total``, the leaves of the tree. Equal keys come in order of the digest."""
    parts = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = stored(leaves.repartitionByRange(parts, "tree", "key", F.substring("digest", 1, 8))
                   .sortWithinPartitions("tree", "key", "digest")
                   .withColumn("place", F.monotonically_increasing_id()), name)
    part = F.shiftright("place", _PART_BITS)
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    begins = (dealt.groupBy("tree", part.alias("part")).agg(F.min("place").alias("begin"), F.count("*").alias("n"))
              .select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("begin")).alias("shift"),
                      F.sum("n").over(tree).alias("total")))
    return (dealt.withColumn("part", part).join(begins, ["tree", "part"])
            .withColumn("first", F.col("place") + F.col("shift")).drop("part", "place", "shift"))


def tree_levels(leaves: DataFrame, fanout: int, name: str) -> list[DataFrame]:
    """The inner nodes from the lowest level up: ``tree``, ``total``, ``first`` and ``end`` (the ranks
    covered, ``end`` exclusive), ``digest`` and ``children``."""
    most = leaves.agg(F.max("total")).first()[0] or 0
    nodes, size, out = leaves.withColumn("end", F.col("first") + 1), 1, []
    while size < most:
        covered = F.struct("first", "end", "digest")
        nodes = (nodes.filter(F.col("total") > size)
                 .groupBy("tree", "total", F.expr(f"first div {size * fanout}").alias("run"))
                 .agg(F.sort_array(F.collect_list(covered)).alias("children"))
                 .select("tree", "total", F.get("children", F.lit(0))["first"].alias("first"),
                         F.element_at("children", -1)["end"].alias("end"),
                         digest(F.array_join("children.digest", "")).alias("digest"), "children"))
        size *= fanout
        nodes = stored(nodes, f"{name}-{len(out) + 1}")
        out.append(nodes)
    return out


def _with_parents(nodes: DataFrame, parents: DataFrame, size: int) -> DataFrame:
    """``nodes`` below ``parents``, which cover up to ``size`` ranks and have their own ``path``."""
    above = parents.select("tree", F.expr(f"first div {size}").alias("bucket"), F.col("first").alias("from"),
                           F.col("end").alias("to"), F.col("children").alias("run"), "path", "subroot", "root")
    inside = (F.col("first") >= F.col("from")) & (F.col("end") <= F.col("to"))
    left = F.filter("run", lambda c: c["end"] <= F.col("first"))
    right = F.filter("run", lambda c: c["first"] >= F.col("end"))
    step = F.struct(*[F.array_join(F.transform(side, lambda c: c["digest"]), "").alias(name)
                      for name, side in (("left", left), ("right", right))])
    return (nodes.withColumn("bucket", F.expr(f"first div {size}")).join(above, ["tree", "bucket"]).filter(inside)
            .withColumn("path", F.concat(F.array(step), "path")).drop("bucket", "from", "to", "run"))


def with_paths(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """``leaves`` with ``path``, ``subroot`` and ``root``; ``tops`` holds these for the last node of
    each ``tree``."""
    nodes, above = [leaves.withColumn("end", F.col("first") + 1), *levels], None
    for level in reversed(range(len(nodes))):
        placed = nodes[level].filter("first = 0 and end = total").join(tops, "tree")
        if above is not None:
            placed = placed.unionByName(_with_parents(nodes[level], above, fanout ** (level + 1)))
        above = placed
    return above


def manifest(rows: DataFrame, group: str, key: str, leaf: Column, fanout: int = 8) -> DataFrame:
    """Each row of ``rows`` as the struct ``row``, with its ``digest`` (that of ``leaf``), its ``path``,
    the ``subroot`` of its group and the ``root`` of all.

    Groups are ordered by value. A null group or key comes first, rows that repeat a key stand side by
    side in order of their digests, and equal rows are leaves of their own. An empty table has no root.
    """
    leaves = rows.select(F.struct(F.col(group).alias("group")).alias("tree"), F.col(key).alias("key"),
                         leaf.alias("digest"), F.struct("*").alias("row"))
    leaves = stored(ranked(stored(leaves, "leaves"), "sorted-leaves"), "ranked-leaves")
    levels = tree_levels(leaves, fanout, "nodes")
    last = [nodes.filter("first = 0 and end = total").select("tree", "digest")
            for nodes in (leaves.withColumn("end", F.col("first") + 1), *levels)]
    groups = reduce(DataFrame.unionAll, last).select(
        F.struct(F.lit(0).alias("all")).alias("tree"), F.col("tree").alias("key"), "digest")
    groups = stored(ranked(groups, "sorted-groups"), "ranked-groups")
    above = tree_levels(groups, fanout, "group-nodes")
    top = (above[-1] if above else groups).select(
        "tree", F.array().cast(_PATH).alias("path"), F.lit(None).cast("string").alias("subroot"),
        F.col("digest").alias("root"))
    tops = stored(with_paths(groups, above, top, fanout).select(
        F.col("key").alias("tree"), "path", F.col("digest").alias("subroot"), "root"), "group-paths")
    return with_paths(leaves, levels, tops, fanout).select("row", "digest", "path", "subroot", "root")


def folded(leaf: Column, path: Column | str) -> Column:
    """The root that ``leaf`` leads to along ``path``."""
    return F.aggregate(path, leaf, lambda below, step: digest(step["left"], below, step["right"]))


def proof(path: Column | str) -> Column:
    """All siblings on ``path``, from the leaf to the root, as one text of digests."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), "")
