"""The report batch jobs: validate, then write the JSON document or the flat tables.

Every job validates all exported years first (one small row per year reaches
the driver) and writes nothing when any year fails.  The in-scope cells --
the one ledger pass every section reads -- are checkpointed to the session's
checkpoint folder, so the seven sections, the key figures and the writes
read the reduced cells instead of rescanning the ledger, and a lost executor
does not send the job back to the raw postings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetlens.config import DEFAULT_CONFIG, ReportConfig
from budgetlens.operators import nesting
from budgetlens.plans.report import ReportPlan
from budgetlens.plans.workspace import checkpoint_dir
from budgetlens.sources.sinks import report_versions, write_json_document, write_report_tables


class ExportError(RuntimeError):
    """The export was refused: no year to export, or a year failed validation."""


def validate(plan: ReportPlan) -> list:
    """Raise :class:`ExportError` unless there is a year and every year is valid."""
    rows = plan.validation().orderBy("year").collect()
    if not rows:
        raise ExportError("no year to export: the ledger has no posting with a year")
    bad = [r for r in rows if not r["is_valid"]]
    if bad:
        detail = ", ".join(f"{r['year']} (revenue rows {r['revenue_rows']}, "
                           f"realised months outside 1-12: {r['bad_months']})" for r in bad)
        raise ExportError(f"year(s) cannot be reported: {detail}")
    return rows


def flat_sections(plan: ReportPlan) -> dict[str, DataFrame]:
    """The seven sections and the key figures as flat tables, by table name."""
    return {
        "branch_summary": plan.branch_summary(),
        "monthly_summary": plan.monthly_summary(),
        "branch_month_summary": plan.branch_month_summary(),
        "region_summary": plan.region_summary(),
        "auditor_summary": plan.auditor_summary(),
        "expense_group_summary": plan.expense_group_summary(),
        "branch_expense_groups": plan.branch_expense_groups(),
        "year_kpis": plan.year_kpis(),
    }


def document_sections(plan: ReportPlan) -> dict[str, DataFrame]:
    """The sections keyed by document name."""
    return {
        "filiais": plan.branch_summary(),
        "meses": plan.monthly_summary(),
        "filiais_mes": plan.branch_month_summary(),
        "regionais": plan.region_summary(),
        "auditores": plan.auditor_summary(),
        "grupos": plan.expense_group_summary(),
        "grupos_filial": plan.branch_expense_groups(),
    }


def prepared_plan(plan: ReportPlan) -> tuple[ReportPlan, list[int]]:
    """Checkpoint the in-scope cells, then validate from them; return the exported years.

    The checkpoint is internal (the session's checkpoint folder), so nothing
    is written to the output before validation passes, and validation reads
    the reduced cells instead of de-duplicating the ledger a second time.
    """
    checkpoint_dir(plan.ledger.sparkSession)
    plan = plan.persist(checkpoint=True)
    years = [r["year"] for r in validate(plan)]
    return plan, years


def year_reports(plan: ReportPlan) -> DataFrame:
    """One nested report row per exported year (no validation, no write)."""
    sections = document_sections(plan)
    sections["filiais"] = nesting.ranked(sections["filiais"], "revenue_actual", "branch_id", plan.by)
    sections["grupos"] = nesting.ranked(sections["grupos"], "expense_actual", "account_group", plan.by)
    return nesting.year_reports(plan.years, plan.year_kpis(), sections, plan.by)


def export_document(plan: ReportPlan, root: str) -> DataFrame:
    """Write the multi-year JSON document as the current version under ``root``; return per-year
    section counts.

    With ``plan.cfg.year`` set, only that year is exported and it becomes the
    active year.  Raises :class:`ExportError` (writing nothing) when a year
    fails validation.  The document may be of any size.
    """
    plan, years = prepared_plan(plan)
    kpis = plan.year_kpis()
    pieces = nesting.document_pieces(plan.years, kpis, document_sections(plan)).checkpoint(eager=True)
    write_json_document(nesting.document_lines(pieces, years), root)
    return (nesting.section_counts(pieces).join(kpis.select("year", "period"), "year")
            .select(F.col("year").cast("int").alias("year"),
                    (F.col("year") == F.lit(max(years))).alias("is_active"), "period",
                    "branch_rows", "month_rows", "branch_month_rows", "region_rows",
                    "auditor_rows", "group_rows", "branch_group_rows"))


def export_tables(plan: ReportPlan, root: str) -> DataFrame:
    """Write the sections and key figures as year-partitioned tables under ``root``.

    The exported years are replaced as a whole and all at once, sections that became empty included.
    Returns (section, year, rows) of the exported years.
    """
    plan, years = prepared_plan(plan)
    return write_report_tables(flat_sections(plan), years, root, {"directory": directory_fingerprint(plan.directory)})


def directory_fingerprint(directory: DataFrame) -> DataFrame:
    """One row: an order-independent hash of every directory row, and the row count.

    The hash skips nulls, so which columns are null is hashed as well.
    """
    h = F.xxhash64(*[F.col(c) for c in directory.columns],
                   *[F.col(c).isNull() for c in directory.columns])
    return directory.agg(F.sum(h.cast("decimal(38,0)")).cast("string").alias("fingerprint"),
                         F.count(F.lit(1)).alias("rows"))


def refresh_tables(ledger: DataFrame, directory: DataFrame, root: str, years: list[int],
                   cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rebuild the flat report tables under ``root`` for ``years`` only.

    If the directory differs from the one the tables were last built with (its fingerprint is
    stored beside them), or there are none yet, every ledger year is built.  A year's sections
    depend only on that year's postings and the directory, so the ledger is filtered to the
    refreshed years before planning.  Returns (section, year, rows) of the refreshed years; after a
    first build, of ``years``.
    """
    spark = ledger.sparkSession
    before = report_versions(spark, root).latest()
    wanted = years
    if before is None or spark.read.parquet(f"{before}/directory").first() != directory_fingerprint(directory).first():
        years = [r["year"] for r in ledger.select("year").filter(F.col("year").isNotNull())
                 .distinct().collect()]
    if not years:
        return spark.createDataFrame([], "section string, year int, rows bigint")
    subset = ledger.filter(F.col("year").isin(years))
    counts = export_tables(ReportPlan(subset, directory, cfg), root)
    return counts.filter(F.col("year").isin(wanted)) if before is None else counts
