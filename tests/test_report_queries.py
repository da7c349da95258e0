"""Each report query agrees with its reference SQL over the test tables."""

from __future__ import annotations

import pytest

from budgetlens.plans import queries as Q
from budgetlens.plans import report_sql as S
from table_checks import assert_same_rows, data_dir

CASES = [
    ("latest_branch_record", Q.latest_branch_record, S.LATEST_BRANCH_RECORD_SQL),
    ("enriched_postings", Q.enriched_postings, S.ENRICHED_POSTINGS_SQL),
    ("account_group_classes", Q.account_group_classes, S.ACCOUNT_GROUP_CLASSES_SQL),
    ("excluded_postings", Q.excluded_postings, S.EXCLUDED_POSTINGS_SQL),
    ("scoped_postings", Q.scoped_postings, S.SCOPED_POSTINGS_SQL),
    ("ledger_years", Q.ledger_years, S.LEDGER_YEARS_SQL),
    ("active_year", Q.active_year, S.ACTIVE_YEAR_SQL),
    ("realized_months", Q.realized_months, S.REALIZED_MONTHS_SQL),
    ("period_label", Q.period_label, S.PERIOD_LABEL_SQL),
    ("comparable_postings", Q.comparable_postings, S.COMPARABLE_POSTINGS_SQL),
    ("branch_summary", Q.branch_summary, S.BRANCH_SUMMARY_SQL),
    ("monthly_summary", Q.monthly_summary, S.MONTHLY_SUMMARY_SQL),
    ("branch_month_summary", Q.branch_month_summary, S.BRANCH_MONTH_SUMMARY_SQL),
    ("region_summary", Q.region_summary, S.REGION_SUMMARY_SQL),
    ("auditor_summary", Q.auditor_summary, S.AUDITOR_SUMMARY_SQL),
    ("manager_summary", Q.manager_summary, S.MANAGER_SUMMARY_SQL),
    ("supervisor_summary", Q.supervisor_summary, S.SUPERVISOR_SUMMARY_SQL),
    ("state_summary", Q.state_summary, S.STATE_SUMMARY_SQL),
    ("expense_group_summary", Q.expense_group_summary, S.EXPENSE_GROUP_SUMMARY_SQL),
    ("branch_expense_groups", Q.branch_expense_groups, S.BRANCH_EXPENSE_GROUPS_SQL),
    ("year_totals", Q.year_totals, S.YEAR_TOTALS_SQL),
    ("year_kpis", Q.year_kpis, S.YEAR_KPIS_SQL),
    ("export_year_validation", Q.export_year_validation, S.EXPORT_YEAR_VALIDATION_SQL),
    ("branch_revenue_ranking", Q.branch_revenue_ranking, S.BRANCH_REVENUE_RANKING_SQL),
    ("expense_group_ranking", Q.expense_group_ranking, S.EXPENSE_GROUP_RANKING_SQL),
    ("classification_audit", Q.classification_audit, S.CLASSIFICATION_AUDIT_SQL),
]


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, sf, name, query, sql):
    d = data_dir(sf)
    assert_same_rows(query(spark, d), sql, d)
