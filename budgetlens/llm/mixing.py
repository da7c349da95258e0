"""Mixes documents of many sources to target weights, with budgets handed down a tree.

The levels of the tree are columns, for example domain, language and source. A node's budget goes
to its children by weight. No child gets more than its documents hold in ``max_epochs`` passes;
what it leaves goes to its siblings first, and only what none of them can take had already gone
to the siblings of their parent. Each leaf then repeats its documents for as many whole epochs as
its budget holds, and takes the first documents of one more epoch, in an order drawn from the seed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from budgetlens.llm.storage import stored

_BUCKET_BITS = 52
_SMALL_ROWS = 100_000


def small(leaves: DataFrame) -> DataFrame:
    """``leaves``, sent whole to every executor if a count proves them few, so that a source with a
    large share of all rows is not gathered in one place; otherwise Spark splits such a source."""
    return F.broadcast(leaves) if leaves.count() <= _SMALL_ROWS else leaves


def _handed_down(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Adds ``budget`` to ``nodes`` (``weight``, ``room``, ``above``: the parent's budget).

    Children are filled up in the order in which a rising common level of budget per weight
    reaches their room; those behind the last full one share the rest by weight.
    """
    order = Window.partitionBy(*parent).orderBy(F.col("room") / F.col("weight"), "name")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.greatest(F.col("above") - F.coalesce(F.sum("room").over(before), F.lit(0.0)), F.lit(0.0))
    level = left / F.sum("weight").over(after)
    whole = Window.partitionBy(*parent)
    reached = F.when(F.col("level") * F.col("weight") < F.col("room"), F.col("level"))
    return (nodes.withColumn("level", level).withColumn("level", F.coalesce(F.max(reached).over(whole), F.lit(float("inf"))))
            .withColumn("budget", F.least("room", F.col("level") * F.col("weight"))).drop("level"))


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[tuple, float], budget: float,
                 max_epochs: int) -> DataFrame:
    """``levels`` and ``budget`` for each row of ``leaves`` (``levels`` and ``tokens``).

    ``weights`` maps a node, as the tuple of its names from the top, to its weight among its
    siblings; a node that is not listed has weight 1.
    """
    spark = leaves.sparkSession
    above, parent = None, []
    for depth in range(1, len(levels) + 1):
        path = levels[:depth]
        nodes = leaves.groupBy(*path).agg((F.sum("tokens") * float(max_epochs)).alias("room"))
        listed = [(*k, float(w)) for k, w in weights.items() if len(k) == depth]
        names = [f"k{i}" for i in range(depth)]
        table = spark.createDataFrame(listed, ", ".join(f"{n} string" for n in names) + ", weight double")
        same = [F.col(a).cast("string").eqNullSafe(F.col(b)) for a, b in zip(path, names)]
        nodes = nodes.join(table, same, "left").drop(*names).fillna(1.0, ["weight"]).withColumn("name", F.col(path[-1]))
        if above is None:
            nodes = nodes.withColumn("above", F.lit(float(budget)))
        else:
            top = above.select(*[F.col(c).alias(f"p_{c}") for c in parent], F.col("budget").alias("above"))
            nodes = nodes.join(top, [F.col(c).eqNullSafe(F.col(f"p_{c}")) for c in parent]).drop(*[f"p_{c}" for c in parent])
        above, parent = _handed_down(nodes, parent).select(*path, "budget"), path
    return above


def mix(docs: DataFrame, levels: list[str], weights: dict[tuple, float], tokens: Column,
        budget: float | None = None, max_epochs: int = 1, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` chosen for the mixture, with ``epoch`` (from 0), once for each epoch.

    ``tokens`` is the length of a row; ``budget`` counts in the same unit and is, if not given, what
    all rows hold. A leaf's last document is the last that fits its budget whole. Rows that repeat
    a doc_id are taken or left together; rows without one are drawn by their text. A null level is a node of its own. Weights must be positive.
    """
    if any(w <= 0 for w in weights.values()):
        raise ValueError("weights must be positive")
    leaf = F.struct(*levels)
    key = F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("text:"), F.xxhash64("text").cast("string")))
    sizes = stored(docs.select(leaf.alias("leaf"), key.alias("key"),
                               F.coalesce(tokens.cast("double"), F.lit(0.0)).alias("tokens")), "document-sizes")
    leaves = stored(sizes.groupBy("leaf").agg(F.sum("tokens").alias("tokens")).select("leaf.*", "tokens"), "leaves")
    if budget is None:
        budget = leaves.agg(F.sum("tokens")).first()[0] or 0.0
    given = leaf_budgets(leaves, levels, weights, budget, max_epochs).select(leaf.alias("leaf"), "budget")
    given = (given.join(leaves.select(leaf.alias("leaf"), "tokens"), "leaf").withColumnRenamed("tokens", "held")
             .withColumn("whole", F.when(F.col("held") > 0, F.floor(F.col("budget") / F.col("held") + 1e-9)).otherwise(max_epochs))
             .withColumn("rest", F.greatest(F.col("budget") - F.col("whole") * F.col("held"), F.lit(0.0)))
             .select("leaf", "whole", "rest"))
    given = small(stored(given, "leaf-budgets"))

    def place(epoch: Column) -> Column:
        return F.xxhash64(F.lit(seed), epoch, "key")

    drawn = (sizes.join(given, "leaf").withColumn("place", place(F.col("whole")))
             .withColumn("bucket", F.shiftright("place", _BUCKET_BITS)))
    before = Window.partitionBy("leaf").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (drawn.groupBy("leaf", "bucket", "rest").agg(F.sum("tokens").alias("tokens"))
               .withColumn("before", F.coalesce(F.sum("tokens").over(before), F.lit(0.0)))
               .filter((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("tokens") > F.col("rest")))
               .groupBy("leaf").agg(F.min(F.struct("bucket", "before")).alias("edge")).select("leaf", "edge.*"))
    running = Window.partitionBy("leaf").orderBy(F.col("place")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    over = (drawn.join(buckets, ["leaf", "bucket"])
            .withColumn("held", F.col("before") + F.sum("tokens").over(running)).filter("held > rest")
            .groupBy("leaf").agg(F.min("place").alias("cut")))
    given = small(stored(given.join(over, "leaf", "left"), "leaf-cuts"))

    placed = docs.select(F.struct("*").alias("row"), leaf.alias("leaf"), key.alias("key")).join(given, "leaf")
    first = F.col("cut").isNull() | (place(F.col("whole")) < F.col("cut"))
    partly = (F.col("whole") < max_epochs) & (F.col("rest") > 0) & first
    copies = (F.col("whole") + partly.cast("int")).cast("int")
    epochs = F.when(copies > 0, F.sequence(F.lit(0), copies - 1)).otherwise(F.array().cast("array<int>"))
    return placed.select("row", F.explode(epochs).alias("epoch")).select("row.*", "epoch")
