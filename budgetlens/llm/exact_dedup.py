"""Exact duplicates, by sorting the contents.

Sampled splitters deal the normalised texts out in ranges, each range is sorted, and equal texts
then stand side by side, where Spark's window compares each with its neighbour in full. Splitters
hold only the head of a text and a hash of the rest, as Spark draws them in its driver. A text
with many copies would fill one range, so its rows get a salt that deals them over several; the
results of the salted parts, one row each, are merged afterwards. Only built-in functions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from budgetlens.llm.storage import stored

_HEAD_CHARS = 32
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, LOWER))


def exact_duplicates(docs: DataFrame, keep: str = "smallest", copies_per_part: int = 500) -> DataFrame:
    """Groups the rows of ``docs`` whose texts are equal once A-Z is in lower case.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the ``keep`` -- ``"smallest"`` or
    ``"largest"`` -- doc_id of the group), ``group_size``, ``kept`` and ``text_sha256`` of the
    normalised text. A null text is empty. Of rows that repeat the id that stays, one is kept.
    A null id stays only in a group without other ids. Other columns are ignored. A text with
    more than ``copies_per_part`` copies is sorted in several parts.
    """
    pick, order = {"smallest": (F.min, F.asc_nulls_last), "largest": (F.max, F.desc_nulls_last)}[keep]
    texts = docs.select("doc_id", lower_ascii(F.coalesce("text", F.lit(""))).alias("norm"))

    sizes = (texts.groupBy(F.xxhash64("norm").alias("hash")).agg(F.count("*").alias("copies"))
             .filter(F.col("copies") > copies_per_part))
    hot = stored(sizes.select("hash", F.ceil(F.col("copies") / copies_per_part).alias("parts")),
                 "frequent-texts")
    salted = (texts.withColumn("hash", F.xxhash64("norm")).join(hot, "hash", "left")
              .withColumn("head", F.substring("norm", 1, _HEAD_CHARS))
              .withColumn("salt", F.coalesce(F.pmod(F.xxhash64("doc_id"), "parts"), F.lit(0))))

    place = ["head", "hash", "salt"]
    run = Window.partitionBy(*place, "norm")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = (salted.repartitionByRange(parts, *place)
            .withColumn("place", F.row_number().over(run.orderBy(order("doc_id"))))
            .withColumn("part_keep", pick("doc_id").over(run))
            .withColumn("part_size", F.count("*").over(run))
            .select("doc_id", "place", "part_keep", "part_size", "salt",
                    F.col("parts").isNotNull().alias("hot"),
                    F.sha2(F.col("norm").cast("binary"), 256).alias("text_sha256")))
    rows = stored(rows, "sorted-texts")

    firsts = rows.filter("hot and place = 1")
    best, known = (F.min_by, F.isnull) if keep == "smallest" else (F.max_by, F.isnotnull)
    whole = firsts.groupBy("text_sha256").agg(
        pick("part_keep").alias("whole_keep"), F.sum("part_size").alias("whole_size"),
        best("salt", F.struct(known("part_keep").alias("known"), "part_keep", "salt")).alias("whole_salt"))
    merged = (rows.filter("hot").join(whole, "text_sha256")
              .select("doc_id", F.col("whole_keep").alias("keep_id"),
                      F.col("whole_size").alias("group_size"),
                      ((F.col("place") == 1) & (F.col("salt") == F.col("whole_salt"))).alias("kept"),
                      "text_sha256"))
    single = rows.filter("not hot").select(
        "doc_id", F.col("part_keep").alias("keep_id"), F.col("part_size").alias("group_size"),
        (F.col("place") == 1).alias("kept"), "text_sha256")
    return single.unionAll(merged)
