"""Loading delivered workbooks once: a log of loaded files, their rows, and a quarantine.

Each load is a version under its folder (see :mod:`budgetlens.sources.versions`) with three tables:
``rows``, ``quarantine`` and, written last, ``files``, the log of what the load has decoded. Files in
the log are filtered out before any is decoded, so a second run over the same deliveries does nothing,
and a stopped load leaves no rows behind. A file that is delivered again under its old path, with a
new time, is loaded again; its rows then replace the earlier ones, unless it cannot be read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from budgetlens.operators.prepare import sized_broadcast
from budgetlens.plans.workspace import checkpoint_dir
from budgetlens.sources import workbooks
from budgetlens.sources.versions import Versions

TYPED = {"ledger": workbooks.typed_ledger_rows, "branches": workbooks.typed_branch_rows}
_FILES = "path string, modified_at timestamp, loaded boolean"


def _loads(spark: SparkSession, root: str, role: str) -> Versions:
    return Versions(spark, f"{root.rstrip('/')}/{role}", last="files")


def _tables(spark: SparkSession, root: str, role: str, name: str) -> DataFrame | None:
    """Table ``name`` of all finished loads of ``role`` together."""
    folders = _loads(spark, root, role).finished()
    return spark.read.parquet(*[f"{f}/{name}" for f in folders]) if folders else None


def load_log(spark: SparkSession, root: str, role: str) -> DataFrame:
    """``path``, ``modified_at`` and ``loaded`` (false: quarantined) of every file decoded so far."""
    log = _tables(spark, root, role, "files")
    return spark.createDataFrame([], _FILES) if log is None else log


def new_files(landed: DataFrame, root: str, role: str, broadcast_max_rows: int = 2_000_000) -> DataFrame:
    """The files chosen for ``role`` in their folders that no finished load has decoded."""
    files = workbooks.chosen_files(landed, workbooks.select_workbooks(landed), role)
    known = load_log(landed.sparkSession, root, role).select("path", "modified_at")
    return files.join(sized_broadcast(known, broadcast_max_rows), ["path", "modified_at"], "left_anti")


def load_workbooks(landed: DataFrame, root: str, role: str) -> int:
    """Loads the new workbooks of ``role`` (``ledger`` or ``branches``); returns how many it decoded.

    Unreadable workbooks, and those that lack a header, go to the quarantine with their reason.
    """
    spark = landed.sparkSession
    files = new_files(landed, root, role)
    listed = files.select("path", "modified_at")
    if listed.isEmpty():
        return 0
    checkpoint_dir(spark)
    decoded = workbooks.decode_workbooks(files, workbooks.ROLES[role][2]).checkpoint()
    listed = listed.checkpoint()
    folder = _loads(spark, root, role).new()
    times = listed.select(F.col("path").alias("src_file"), F.col("modified_at").alias("loaded_at"))
    TYPED[role](decoded).join(times, "src_file").write.parquet(f"{folder}/rows")
    bad = workbooks.quarantine({role: decoded})
    bad.write.parquet(f"{folder}/quarantine")
    log = listed.join(bad.select("path", F.lit(False).alias("read")), "path", "left")
    log.select("path", "modified_at", F.coalesce("read", F.lit(True)).alias("loaded")).write.parquet(f"{folder}/files")
    return listed.count()


def no_rows(spark: SparkSession, role: str) -> DataFrame:
    """An empty table with the columns of :func:`loaded_rows`."""
    typed = TYPED[role](spark.createDataFrame([], workbooks.DECODED_SCHEMA))
    return typed.withColumn("loaded_at", F.lit(None).cast("timestamp"))


def loaded_rows(spark: SparkSession, root: str, role: str) -> DataFrame | None:
    """Typed rows of all loaded workbooks with ``loaded_at``; None before the first load.

    Of a workbook that was delivered several times, only the latest readable delivery counts.
    """
    rows = _tables(spark, root, role, "rows")
    if rows is None:
        return None
    latest = (load_log(spark, root, role).filter("loaded").groupBy(F.col("path").alias("src_file"))
              .agg(F.max("modified_at").alias("loaded_at")))
    return rows.join(latest, ["src_file", "loaded_at"], "left_semi").select(*rows.columns)


def quarantined(spark: SparkSession, root: str) -> DataFrame:
    """``path``, ``role`` and ``reason`` of every workbook that could not be loaded."""
    found = [_tables(spark, root, role, "quarantine") for role in workbooks.ROLES]
    found = [f for f in found if f is not None]
    empty = spark.createDataFrame([], "path string, role string, reason string")
    return reduce(DataFrame.unionByName, found, empty).distinct()
