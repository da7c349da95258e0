"""End-to-end refresh after new workbooks land: ingest, append, upsert, recompute.

Under its root folder a refresh keeps the workbooks' rows, their log and their quarantine (see
:mod:`budgetlens.plans.loads`) and ``directory``, the upserted branch directory. The effective ledger is
the base ledger plus the loaded rows. Copies of a (src_file, src_row) count once in every report, so
running a refresh again, also after a stop, gives the same figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetlens.config import DEFAULT_CONFIG, ReportConfig
from budgetlens.operators.prepare import distinct_postings, sized_broadcast
from budgetlens.plans import export, loads
from budgetlens.plans.report import ReportPlan
from budgetlens.sources import workbooks
from budgetlens.sources.tables import DIRECTORY_SCHEMA, LEDGER_SCHEMA, conform
from budgetlens.sources.versions import replace_table


def ingest(landed: DataFrame, root: str, role: str, broadcast_max_rows: int = 2_000_000) -> DataFrame:
    """Loads what is new among the ``landed`` workbooks of ``role``; returns the rows of all of them."""
    spark = landed.sparkSession
    loads.load_workbooks(landed, root, role)
    rows = loads.loaded_rows(spark, root, role)
    if rows is None:
        rows = loads.no_rows(spark, role)
    chosen = (workbooks.select_workbooks(landed).filter((F.col("role") == role) & F.col("chosen_path").isNotNull())
              .select(F.col("chosen_path").alias("src_file")))
    return rows.join(sized_broadcast(chosen, broadcast_max_rows), "src_file", "left_semi")


def upsert_directory(directory: DataFrame, landed: DataFrame, root: str) -> DataFrame:
    """The current record of each branch after the landed branch workbooks, stored for later runs."""
    return replace_table(workbooks.upsert_directory(directory, ingest(landed, root, "branches")),
                         f"{root.rstrip('/')}/directory")


def append_and_refresh(ledger: DataFrame, directory: DataFrame, landed: DataFrame, root: str,
                       cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Ingest landed workbooks, append and upsert, validate, and return the yearly key figures.

    Workbooks that cannot be loaded are listed in the quarantine and do not stop the refresh.
    """
    full_ledger = ledger.unionByName(ingest(landed, root, "ledger").select(LEDGER_SCHEMA.names))
    upserted = workbooks.upserted_directory_table(upsert_directory(directory, landed, root))
    plan = ReportPlan(full_ledger, conform(upserted, DIRECTORY_SCHEMA), cfg)
    export.validate(plan)
    return plan.year_kpis()


def reload_workbooks(ledger: DataFrame, files: DataFrame, rows: DataFrame, root: str,
                     broadcast_max_rows: int = 2_000_000) -> DataFrame:
    """The ledger after workbooks were delivered again, stored as the current version under ``root``.

    ``files`` lists the ``src_file`` of each, ``rows`` holds what they contain now. These replace all
    earlier rows of those workbooks at once; a workbook without rows leaves none.
    """
    kept = ledger.join(sized_broadcast(files.select("src_file").distinct(), broadcast_max_rows), "src_file", "left_anti")
    return replace_table(distinct_postings(kept.unionByName(rows)).select(ledger.columns), root)
