"""Named jobs: each takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` is a folder holding the ``ledger_postings``,
``branch_directory`` and ``landed_workbooks`` tables.  All jobs use the
default report parameters (:data:`budgetlens.config.DEFAULT_CONFIG`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from budgetlens.config import DEFAULT_CONFIG, ReportConfig
from budgetlens.operators import (
    analytics, base, budgeting, history, kpis, models, prepare, quality, reviews, sampling, summaries,
)
from budgetlens.plans import export, refresh
from budgetlens.plans.report import ReportPlan
from budgetlens.plans.workspace import checkpoint_dir, job_folder
from budgetlens.sources import read_directory, read_landed, read_ledger


def plan(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> ReportPlan:
    return ReportPlan(read_ledger(spark, base_dir), read_directory(spark, base_dir), cfg)


# ---- preparation ------------------------------------------------------------
def latest_branch_record(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare.latest_branch_record(read_directory(spark, base_dir))


def enriched_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare.enriched_postings(read_ledger(spark, base_dir), read_directory(spark, base_dir))


def account_group_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare.account_group_classes(read_ledger(spark, base_dir))


def excluded_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare.excluded_postings(read_ledger(spark, base_dir), read_directory(spark, base_dir))


def scoped_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare.scoped_postings(read_ledger(spark, base_dir), read_directory(spark, base_dir))


def ledger_years(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare.ledger_years(read_ledger(spark, base_dir))


def active_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare.active_year(prepare.ledger_years(read_ledger(spark, base_dir)))


def realized_months(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan(spark, base_dir).realized


def period_label(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan(spark, base_dir).period_label()


def comparable_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    p = plan(spark, base_dir)
    scoped = prepare.scoped_postings(p.ledger, p.directory, p.cfg)
    return base.comparable_from(scoped, p.realized)


# ---- report sections --------------------------------------------------------
def branch_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan(spark, base_dir).branch_summary()


def monthly_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan(spark, base_dir).monthly_summary()


def branch_month_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan(spark, base_dir).branch_month_summary()


def region_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan(spark, base_dir).region_summary()


def auditor_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan(spark, base_dir).auditor_summary()


def manager_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan(spark, base_dir).dimension_summary("manager")


def supervisor_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan(spark, base_dir).dimension_summary("supervisor")


def state_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan(spark, base_dir).dimension_summary("state")


def expense_group_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan(spark, base_dir).expense_group_summary()


def branch_expense_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan(spark, base_dir).branch_expense_groups()


def year_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan(spark, base_dir).year_totals()


def year_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan(spark, base_dir).year_kpis()


def export_year_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    run = plan(spark, base_dir)
    if run.years.isEmpty():
        raise ValueError("the ledger has no year to export")
    return run.validation()


def branch_revenue_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.branch_revenue_ranking(plan(spark, base_dir).branch_summary())


def expense_group_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.expense_group_ranking(plan(spark, base_dir).expense_group_summary())


def classification_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    ledger = prepare.distinct_postings(read_ledger(spark, base_dir))
    return kpis.classification_audit(ledger)


# ---- further views ----------------------------------------------------------
def region_month_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.region_month_summary(plan(spark, base_dir).cells)


def ytd_cumulative_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.ytd_cumulative_by_month(plan(spark, base_dir).cells)


def branch_rank_in_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.branch_rank_in_region(plan(spark, base_dir).branch_summary())


def top_expense_groups_per_branch(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.top_expense_groups_per_branch(plan(spark, base_dir).branch_expense_groups())


def branch_like_for_like_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    p = plan(spark, base_dir)
    return analytics.branch_like_for_like_growth(
        summaries.branch_summary(p.comparable, exact=True), p.cells, p.realized)


def region_year_over_year(spark: SparkSession, base_dir: str) -> DataFrame:
    p = plan(spark, base_dir)
    return analytics.region_year_over_year(p.cells, p.realized)


def year_end_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    p = plan(spark, base_dir)
    return analytics.year_end_projection(p.cells, p.realized)


def expense_pct_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    p = plan(spark, base_dir)
    return analytics.expense_pct_distribution(summaries.branch_summary(p.comparable, exact=True))


def expense_group_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.expense_group_monthly(plan(spark, base_dir).cells)


def monthly_revenue_change(spark: SparkSession, base_dir: str) -> DataFrame:
    p = plan(spark, base_dir)
    return analytics.monthly_revenue_change(summaries.monthly_summary(p.cells, p.cfg, exact=True))


def branch_activity_span(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.branch_activity_span(plan(spark, base_dir).cells)


def quarterly_branch_variance(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.quarterly_branch_variance(plan(spark, base_dir).cells)


def branch_month_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.branch_month_kpis(plan(spark, base_dir).cells)


def auditor_portfolio(spark: SparkSession, base_dir: str) -> DataFrame:
    p = plan(spark, base_dir)
    return analytics.auditor_portfolio(summaries.branch_summary(p.comparable, exact=True))


def unmapped_branches(spark: SparkSession, base_dir: str) -> DataFrame:
    postings = prepare.distinct_postings(read_ledger(spark, base_dir))
    dim = prepare.latest_branch_record(read_directory(spark, base_dir))
    return quality.unmapped_branches(postings, dim)


def duplicate_branch_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.duplicate_branch_records(read_directory(spark, base_dir))


def fallback_code_branches(spark: SparkSession, base_dir: str) -> DataFrame:
    postings = prepare.distinct_postings(read_ledger(spark, base_dir))
    dim = prepare.latest_branch_record(read_directory(spark, base_dir))
    return quality.fallback_code_branches(postings, dim)


def ledger_quality_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.ledger_quality_profile(read_ledger(spark, base_dir))


def invalid_month_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    ledger = read_ledger(spark, base_dir)
    m = ledger["month"]
    bad = ledger.filter(m.isNotNull() & ~m.between(1, 12))
    return quality.invalid_month_postings(
        prepare.enriched_postings(bad, read_directory(spark, base_dir)))


def repeated_value_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.repeated_value_postings(prepare.distinct_postings(read_ledger(spark, base_dir)))


def unrealized_months(spark: SparkSession, base_dir: str) -> DataFrame:
    p = plan(spark, base_dir)
    return quality.unrealized_months(p.cells, p.realized)


def unbudgeted_expenses(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.unbudgeted_expenses(scoped_postings(spark, base_dir))


def late_arrivals_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.late_arrivals_by_month(prepare.distinct_postings(read_ledger(spark, base_dir)))


def excluded_share_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.excluded_share_by_year(enriched_postings(spark, base_dir))


# Cut-off of the incremental run used by the registered refresh-planning query.
REFRESH_CUTOFF = "2026-06-01 00:00:00"


def years_to_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    postings = prepare.distinct_postings(read_ledger(spark, base_dir))
    return quality.years_to_refresh(postings, REFRESH_CUTOFF)


# ---- report document and exports ---------------------------------------------
# Year exported by the registered single-year job.
SINGLE_EXPORT_YEAR = 2025


def year_report(spark: SparkSession, base_dir: str) -> DataFrame:
    checkpoint_dir(spark)
    return export.year_reports(plan(spark, base_dir).persist(checkpoint=True))


def budget_report_export(spark: SparkSession, base_dir: str) -> DataFrame:
    return export.export_document(plan(spark, base_dir),
                                  job_folder(spark, "budget_report_export", base_dir))


def single_year_report_export(spark: SparkSession, base_dir: str) -> DataFrame:
    cfg = DEFAULT_CONFIG.with_year(SINGLE_EXPORT_YEAR)
    return export.export_document(plan(spark, base_dir, cfg),
                                  job_folder(spark, "single_year_report_export", base_dir))


def report_tables_export(spark: SparkSession, base_dir: str) -> DataFrame:
    return export.export_tables(plan(spark, base_dir), job_folder(spark, "report_tables_export", base_dir))


def workbook_ledger_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loads the ledger workbooks that no earlier run has loaded; returns the rows of all of them."""
    return refresh.ingest(read_landed(spark, base_dir), job_folder(spark, "workbook_ledger_ingest", base_dir),
                          "ledger").drop("loaded_at")


def workbook_branch_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """As :func:`workbook_ledger_ingest`, for the branch workbooks."""
    return refresh.ingest(read_landed(spark, base_dir), job_folder(spark, "workbook_branch_ingest", base_dir),
                          "branches").drop("loaded_at")


def branch_directory_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    return refresh.upsert_directory(read_directory(spark, base_dir), read_landed(spark, base_dir),
                                    job_folder(spark, "branch_directory_upsert", base_dir))


def ledger_append_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    return refresh.append_and_refresh(read_ledger(spark, base_dir), read_directory(spark, base_dir),
                                      read_landed(spark, base_dir), job_folder(spark, "ledger_append_refresh", base_dir))


# ---- reviews before and after a report -------------------------------------------
def report_history_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    checkpoint_dir(spark)
    return history.report_history(read_ledger(spark, base_dir), read_directory(spark, base_dir))


def split_label_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return reviews.label_variants(plan(spark, base_dir).cells)


def section_total_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    checkpoint_dir(spark)
    p = plan(spark, base_dir).persist(checkpoint=True)
    return reviews.section_gaps(p.years, p.cells, p.realized)


def next_year_budget_draft(spark: SparkSession, base_dir: str) -> DataFrame:
    checkpoint_dir(spark)
    return budgeting.budget_draft(scoped_postings(spark, base_dir), plan(spark, base_dir).realized)


# ---- approximate views and sampling ---------------------------------------------
def approx_branches_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return sampling.approx_branches_per_month(plan(spark, base_dir).cells)


def approx_expense_pct_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return sampling.approx_expense_pct_quantiles(plan(spark, base_dir).branch_summary())


def approx_frequent_expense_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return sampling.frequent_expense_groups(plan(spark, base_dir).comparable)


def audit_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    checkpoint_dir(spark)
    rows = scoped_postings(spark, base_dir).filter(~F.col("is_revenue")).select(
        "src_file", "src_row", "auditor", "branch_id", "year", "month", "account_group", "actual")
    return sampling.audit_sample(rows)


def incremental_report_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refreshes the years with postings since the cut-off; the first run builds all years."""
    years = [r["year"] for r in years_to_refresh(spark, base_dir).collect()]
    return export.refresh_tables(read_ledger(spark, base_dir), read_directory(spark, base_dir),
                                 job_folder(spark, "incremental_report_refresh", base_dir), years)


# ---- forecasts, risk, anomalies and clusters --------------------------------------
def revenue_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    p = plan(spark, base_dir)
    return models.revenue_forecast(p.cells, p.realized)


def budget_overrun_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    p = plan(spark, base_dir)
    return models.budget_overrun_risk(p.cells, p.realized)


def expense_anomaly_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    checkpoint_dir(spark)
    return models.expense_anomaly_scores(scoped_postings(spark, base_dir))


def branch_expense_mix_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    checkpoint_dir(spark)
    return models.branch_expense_mix_clusters(plan(spark, base_dir).cells)
