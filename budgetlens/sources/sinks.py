"""Report outputs: the JSON document and the flat tables by year, as versions of a folder.

See :mod:`budgetlens.sources.versions`: a rerun replaces all at once, and a stopped run leaves what
was there before.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from budgetlens.sources.versions import Versions


def write_json_document(lines: DataFrame, root: str) -> str:
    """Writes the ordered ``value`` lines of one JSON document as one UTF-8 file; returns its folder.

    ``lines`` has one partition (see :func:`budgetlens.operators.nesting.document_lines`).  Spark's
    JSON generator writes non-ASCII text as is, so accents stay readable.
    """
    folder = Versions(lines.sparkSession, root).new()
    lines.write.option("compression", "none").option("encoding", "UTF-8").text(folder)
    return folder


def report_versions(spark: SparkSession, root: str) -> Versions:
    """Versions of the flat report tables. The last table of each, ``sections``, lists for every
    section and year its row count and the version that holds its rows."""
    return Versions(spark, root, last="sections")


def write_report_tables(tables: dict[str, DataFrame], years: list[int], root: str,
                        others: dict[str, DataFrame]) -> DataFrame:
    """Replaces all rows of ``years`` in the flat tables under ``root``, also where a section has
    none any more; other years stay as they are.

    ``others`` are tables that are stored along with them. Returns ``section``, ``year`` and ``rows``.
    """
    spark = next(iter(tables.values())).sparkSession
    versions = report_versions(spark, root)
    before, folder = versions.latest(), versions.new()
    for name, table in others.items():
        table.write.parquet(f"{folder}/{name}")
    counts = []
    for name, table in tables.items():
        table.write.partitionBy("year").parquet(f"{folder}/{name}")
        counts.append(spark.read.schema(table.schema).parquet(f"{folder}/{name}").groupBy("year").agg(
            F.count("*").alias("rows")).select(F.lit(name).alias("section"), F.col("year").cast("int").alias("year"), "rows"))
    listed = reduce(DataFrame.unionAll, counts).withColumn("version", F.lit(folder.rsplit("/", 1)[1]))
    if before is not None:
        listed = listed.unionByName(spark.read.parquet(f"{before}/sections").filter(~F.col("year").isin(years)))
    listed.coalesce(1).write.parquet(f"{folder}/sections")
    return spark.read.parquet(f"{folder}/sections").filter(F.col("year").isin(years)).select("section", "year", "rows")


def read_report_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current rows of the flat table ``name`` under ``root``, all years together."""
    latest = report_versions(spark, root).latest()
    if latest is None:
        raise FileNotFoundError(f"no finished report tables under {root}")
    held: dict[str, list[int]] = {latest.rsplit("/", 1)[1]: []}
    for row in spark.read.parquet(f"{latest}/sections").filter(F.col("section") == name).collect():
        held.setdefault(row["version"], []).append(row["year"])
    schema = spark.read.parquet(f"{root.rstrip('/')}/{max(held, key=lambda v: len(held[v]))}/{name}").schema
    return reduce(DataFrame.unionByName, [
        spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{version}/{name}").filter(F.col("year").isin(years))
        for version, years in held.items()])
