"""Reviews, the history of the key figures and the budget draft, against SQL, by hand and by their laws."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from budgetlens.operators import budgeting, reviews
from budgetlens.plans import queries as Q
from budgetlens.plans import reviews_sql as W
from budgetlens.plans.report import ReportPlan
from budgetlens.sources.tables import DIRECTORY_SCHEMA, LEDGER_SCHEMA
from table_checks import assert_same_rows, data_dir

CASES = [
    ("report_history", Q.report_history_backfill, W.REPORT_HISTORY_SQL),
    ("label_variants", Q.split_label_variants, W.LABEL_VARIANTS_SQL),
    ("section_gaps", Q.section_total_gaps, W.SECTION_GAPS_SQL),
]


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf, name, query, sql):
    assert_same_rows(query(spark, data_dir(sf)), sql, data_dir(sf))


def ledger_of(spark, rows):
    """Postings (branch, year, month, group, actual, budget), made up for the test."""
    day = dt.datetime(2026, 1, 1)
    return spark.createDataFrame(
        [("f", k, b, y, m, g, None if a is None else Decimal(a), None if p is None else Decimal(p), day)
         for k, (b, y, m, g, a, p) in enumerate(rows)], LEDGER_SCHEMA)


def directory_of(spark, rows):
    return spark.createDataFrame([(k, b, code, "s", region, auditor, "m", "u", "x")
                                  for k, (b, code, region, auditor) in enumerate(rows)], DIRECTORY_SCHEMA)


def test_last_run_of_the_history_is_the_report(spark):
    d = data_dir("sf0.01")
    history = Q.report_history_backfill(spark, d)
    last = history.filter(F.col("run_period") == history.agg(F.max("run_period")).first()[0]).drop("run_period")
    assert sorted(map(tuple, last.collect())) == sorted(map(tuple, Q.year_kpis(spark, d).collect()))


def test_sections_and_gaps_make_up_their_base(spark):
    d = data_dir("odd")
    plan = ReportPlan(Q.read_ledger(spark, d), Q.read_directory(spark, d)).persist()
    gaps = {(r.year, r.section): r for r in reviews.section_gaps(plan.years, plan.cells, plan.realized).collect()}
    total = {r.year: r for r in plan.year_totals().collect()}
    for section, rows in (("branch_summary", plan.branch_summary()), ("region_summary", plan.region_summary())):
        for r in rows.groupBy("year").agg(F.sum("revenue_actual").alias("a"), F.sum("expense_actual").alias("b")).collect():
            gap = gaps[r.year, section]
            assert r.a + gap.revenue_actual == pytest.approx(total[r.year].revenue_actual)
            assert r.b + gap.expense_actual == pytest.approx(total[r.year].expense_actual)
    plan.unpersist()


def test_only_branches_that_change_are_listed(spark):
    sales = "01-VENDAS DE MERCADORIAS"
    ledger = ledger_of(spark, [(1, 2025, 1, sales, 10, 0), (1, None, 1, sales, 99, 0), (2, 2025, 1, "x", 5, 0),
                               (3, 2025, 1, sales, 7, 0), (4, 2025, 1, sales, None, 0), (5, 2024, 1, sales, 3, 0)])
    before = directory_of(spark, [(1, "A", "NORTE", "Ana"), (2, "B", "SUL", "Bia"), (3, "C", None, "Caio"), (4, "D", "SUL", "Davi")])
    after = directory_of(spark, [(1, "A", "Norte", "Ana"), (2, "B", "SUL", "Bia"), (3, "C", "N/D", "Caio"),
                                 (4, "f18", "SUL", "Davi"), (5, "E", "SUL", None)]).drop("src_row")
    got = sorted(map(tuple, reviews.directory_impact(ledger, before, after).collect()))
    assert got == [(1, "NORTE", "Norte", "Ana", "Ana", False, False, 10.0),
                   (4, "SUL", "SUL", "Davi", "Davi", False, True, 0.0),
                   (5, "N/D", "SUL", "N/D", "N/D", True, False, 3.0)]


def draft_of(spark, rows):
    ledger = ledger_of(spark, rows)
    directory = directory_of(spark, [(b, f"B{b}", "SUL", "Ana") for b in range(1, 6)])
    scoped = Q.prepare.scoped_postings(ledger, directory)
    return {(r.branch_id, r.account_group, r.month): r for r in budgeting.budget_draft(
        scoped, ReportPlan(ledger, directory).realized).collect()}


def test_budget_draft_keeps_its_laws(spark):
    sales = "01-VENDAS DE MERCADORIAS"
    months = [(2024, m) for m in range(1, 13)] + [(2025, m) for m in range(1, 9)]
    rows = [(1, y, m, sales, 100 + 40 * (m == 5), 7) for y, m in months]
    rows += [(2, y, m, "02-Aluguel ", 30, 1) for y, m in months] + [(2, y, m, "02-ALUGUEL", 20, 1) for y, m in months]
    rows += [(3, y, m, "reversed", -9, 0) for y, m in months] + [(4, 2025, 8, "new", 12, 0), (4, 2024, 3, "gone", 12, 0)]
    rows += [(5, 2025, 2, "nothing", 0, 50), (2, 2026, 4, "02-aluguel", None, 55), (3, 2025, 1, None, 5, 5)]
    got = draft_of(spark, rows)
    assert {k[:2] for k in got} == {(1, sales), (2, "02-ALUGUEL"), (3, "REVERSED"), (4, "NEW")} and len(got) == 48
    assert all(r.year == 2026 and r.drafted_budget is not None for r in got.values())
    # The same total in every realised month stays; a month that stands out every year does so in the draft.
    assert {got[2, "02-ALUGUEL", m].drafted_budget for m in range(1, 13)} == {50.0}
    assert {got[3, "REVERSED", m].drafted_budget for m in range(1, 13)} == {-9.0}
    assert got[1, sales, 5].drafted_budget > got[1, sales, 6].drafted_budget + 20
    assert [got[2, "02-ALUGUEL", m].submitted_budget for m in (4, 5)] == [55.0, 0.0]
    tenfold = draft_of(spark, [(b, y, m, g, a and 10 * a, 3) for b, y, m, g, a, _ in rows])
    assert all(abs(tenfold[k].drafted_budget - 10 * r.drafted_budget) <= 0.06 for k, r in got.items())
    assert draft_of(spark, [(1, 2025, 1, sales, 0, 5)]) == {}
