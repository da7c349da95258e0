"""Hand-derived results on a small ledger built to exercise every report rule.

The ledger and the directory are made up for this test.  Each row targets
one rule: the last directory row wins with its blanks, fallback codes,
exclusion by code and by region, unmapped branches, revenue matched after
normalising, null groups as expense, gap months, a month that nets
negative but is realised, revenue- and expense-only branches, all-null
sums, null months and years, a budget-only year and a rounding tie.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from budgetlens.config import ReportConfig
from budgetlens.operators import kpis
from budgetlens.plans.report import ReportPlan
from budgetlens.sources.tables import DIRECTORY_SCHEMA, LEDGER_SCHEMA

CFG = ReportConfig(revenue_groups=("01-SALES",), excluded_codes=("F2", "CLOSED"),
                   excluded_regions=("N/D", "Head Office"))

DIRECTORY = [
    (1, 1, "OLD", "Old", "SOUTH", "AU9", "M9", "SU9", "XX"),
    (2, 1, "B1", "One", "NORTH", "AU1", None, "SU1", "AA"),
    (3, 2, None, "Two", "NORTH", "AU1", "M2", "SU1", "AA"),
    (4, 3, None, "Three", "SOUTH", "AU2", "M3", "SU2", "BB"),
    (5, 4, "B4", "Four", "WEST", "AU1", "M4", "SU2", "CC"),
    (6, 5, " closed ", "Five", "NORTH", "AU1", "M5", "SU1", "AA"),
    (7, 6, "B6", "Six", "Head Office", "AU1", "M6", "SU1", "AA"),
]

LEDGER = [
    (1, 2025, 1, "01-SALES", 1000, 800),
    (1, 2025, 1, "02-PAYROLL", 300, 250),
    (1, 2025, 2, "01-SALES", 0, 900),
    (1, 2025, 2, "02-PAYROLL", 70, 60),
    (1, 2025, 3, " 01-sales ", 100, 200),
    (1, 2025, 3, "01-SALES", -300, None),
    (1, 2025, 3, "02-payroll", 23, 0),
    (1, 2025, 3, None, 10, 10),
    (3, 2025, 4, "01-SALES", 400, 0),
    (4, 2025, 1, "03-FREIGHT", 50, 40),
    (4, 2025, 5, "04-RENT", None, 30),
    (1, 2025, None, "02-PAYROLL", 5, 7),
    (2, 2025, 6, "01-SALES", 2000, 2000),
    (5, 2025, 6, "01-SALES", 5000, 5000),
    (6, 2025, 6, "01-SALES", 6000, 6000),
    (9, 2025, 6, "01-SALES", 9000, 9000),
    (1, None, 1, "01-SALES", 11, 11),
    (1, 2026, 1, "01-SALES", 0, 1200),
    (1, 2026, 1, "02-PAYROLL", 20, 400),
]


def _money(v):
    return None if v is None else Decimal(v).quantize(Decimal("0.0001"))


@pytest.fixture(scope="module")
def plan(spark):
    loaded = dt.datetime(2026, 2, 1)
    rows = [("golden.xlsx", i + 2, b, y, m, g, _money(a), _money(p), loaded)
            for i, (b, y, m, g, a, p) in enumerate(LEDGER)]
    # The first workbook row is loaded twice; copies must count once.
    rows.append(rows[0])
    ledger = spark.createDataFrame(rows, LEDGER_SCHEMA)
    directory = spark.createDataFrame(DIRECTORY, DIRECTORY_SCHEMA)
    return ReportPlan(ledger, directory, CFG)


def _rows(df, order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_year_kpis(plan):
    assert _rows(plan.year_kpis(), ["year"]) == [
        (2025, "Jan-Abr 2025", 2, 1200.0, 1000.0, 383.0, 300.0, 1900.0, 397.0, 31.92, 30.0,
         817.0, 20.0, 27.67),
        (2026, "2026", 0, 0.0, 0.0, 0.0, 0.0, 1200.0, 400.0, 0.0, 0.0, 0.0, 0.0, 0.0),
    ]


def test_branch_summary(plan):
    assert _rows(plan.branch_summary(), ["year", "branch_id"]) == [
        (2025, 1, "B1", "One", "NORTH", "AU1", "N/D", "SU1", "AA", 800.0, 1000.0, 333.0, 260.0,
         41.62, -20.0, 28.08),
        (2025, 3, "F3", "Three", "SOUTH", "AU2", "M3", "SU2", "BB", 400.0, 0.0, 0.0, 0.0,
         0.0, 0.0, 0.0),
    ]


def test_monthly_summary(plan):
    assert _rows(plan.monthly_summary(), ["year", "month"]) == [
        (2025, 1, 1000.0, 800.0, 350.0, 290.0, "Jan", 35.0),
        (2025, 2, 0.0, 900.0, 70.0, 60.0, "Fev", 0.0),
        (2025, 3, -200.0, 200.0, 33.0, 10.0, "Mar", -16.5),
        (2026, 1, 0.0, 1200.0, 20.0, 400.0, "Jan", 0.0),
    ]


def test_branch_month_summary(plan):
    assert _rows(plan.branch_month_summary(), ["year", "branch_id", "month"]) == [
        (2025, 1, 1, 1000.0, 800.0, 300.0, 250.0),
        (2025, 1, 2, 0.0, 900.0, 70.0, 60.0),
        (2025, 1, 3, -200.0, 200.0, 33.0, 10.0),
        (2025, 3, 4, 400.0, 0.0, 0.0, 0.0),
        (2025, 4, 1, 0.0, 0.0, 50.0, 40.0),
        (2025, 4, 5, 0.0, 0.0, 0.0, 30.0),
        (2026, 1, 1, 0.0, 1200.0, 20.0, 400.0),
    ]


def test_region_and_auditor_summaries(plan):
    assert _rows(plan.region_summary(), ["year", "region"]) == [
        (2025, "NORTH", 800.0, 1000.0, 333.0, 260.0, 41.62)]
    assert _rows(plan.auditor_summary(), ["year", "auditor"]) == [
        (2025, "AU1", 800.0, 1000.0, 383.0, 300.0, 47.88)]


def test_expense_groups(plan):
    groups = kpis.expense_group_ranking(plan.expense_group_summary())
    assert [(r.account_group, r.position) for r in groups.orderBy("position").collect()] == [
        ("02-PAYROLL", 1), ("03-FREIGHT", 2), ("02-payroll", 3)]
    assert _rows(plan.expense_group_summary(), ["expense_actual"]) == [
        (2025, "02-payroll", 23.0, 0.0, 0.0),
        (2025, "03-FREIGHT", 50.0, 40.0, 25.0),
        (2025, "02-PAYROLL", 300.0, 250.0, 20.0),
    ]
    assert _rows(plan.branch_expense_groups(), ["branch_id", "account_group"]) == [
        (2025, 1, "02-PAYROLL", 300.0, 250.0),
        (2025, 1, "02-payroll", 23.0, 0.0),
        (2025, 4, "03-FREIGHT", 50.0, 40.0),
    ]


def test_classification_audit(plan):
    from budgetlens.operators.prepare import distinct_postings
    audit = kpis.classification_audit(distinct_postings(plan.ledger), CFG)
    assert _rows(audit.drop("position"), ["account_group"]) == sorted([
        ("01-SALES", "RECEITA", 10, 23111.0),
        ("02-PAYROLL", "DESPESA", 4, 395.0),
        (" 01-sales ", "RECEITA", 1, 100.0),
        ("03-FREIGHT", "DESPESA", 1, 50.0),
        ("02-payroll", "DESPESA", 1, 23.0),
        ("04-RENT", "DESPESA", 0, 0.0),
    ])


def test_realized_months_and_validation(plan):
    assert _rows(plan.realized, ["year", "month"]) == [(2025, 1), (2025, 3), (2025, 4)]
    assert [r.is_valid for r in plan.validation().orderBy("year").collect()] == [True, True]
