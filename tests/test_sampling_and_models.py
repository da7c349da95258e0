"""Approximate views within their error bounds, the exact-count sample, and model sanity."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from budgetlens.operators import models, sampling
from budgetlens.plans import queries as Q
from table_checks import data_dir


@pytest.fixture(scope="module")
def d():
    return data_dir("sf0.01")


def test_audit_sample_has_exact_counts_and_distinct_rows(spark, d):
    sample = Q.audit_sample(spark, d)
    expense = Q.scoped_postings(spark, d).filter(~F.col("is_revenue"))
    want = {r.auditor: max(1, math.ceil(0.01 * r["count"]))
            for r in expense.groupBy("auditor").count().collect()}
    got = {r.auditor: r["count"] for r in sample.groupBy("auditor").count().collect()}
    assert got == want
    assert sample.select("src_file", "src_row").distinct().count() == sum(want.values())
    assert sample.join(expense, ["src_file", "src_row"], "left_anti").count() == 0


def test_audit_sample_is_uniform_over_a_made_up_group(spark):
    rows = spark.range(20_000).select(F.lit("A").alias("auditor"),
                                      F.col("id").cast("string").alias("src_file"),
                                      F.lit(1).cast("bigint").alias("src_row"), "id")
    picked = sampling.audit_sample(rows, rate=0.05)
    assert picked.count() == 1000
    # Uniform draw: about half of the picks come from each half of the ids.
    low = picked.filter(F.col("id") < 10_000).count()
    assert 400 < low < 600


def test_audit_sample_is_ranked_without_the_postings(spark):
    """The postings themselves are not read again once the few that may be drawn are known."""
    rows = spark.range(3_000).select(F.when(F.col("id") < 5, "few").otherwise("many").alias("auditor"), "id")
    picked = sampling.audit_sample(rows, keys=("id",))
    assert "Range" not in picked._jdf.queryExecution().toString()
    assert {r.auditor: r["count"] for r in picked.groupBy("auditor").count().collect()} == {"few": 1, "many": 30}


def test_approx_branches_within_bound(spark, d):
    est = {(r.year, r.month): r.branches_estimate
           for r in Q.approx_branches_per_month(spark, d).collect()}
    cells = Q.plan(spark, d).cells.filter(F.col("month").between(1, 12))
    exact = {(r.year, r.month): r.n for r in cells.groupBy("year", "month")
             .agg(F.count_distinct("branch_id").alias("n")).collect()}
    assert set(est) == set(exact)
    within = sum(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    assert within >= 0.95 * len(exact)


def test_quantiles_are_observed_values_at_the_right_rank(spark, d):
    branches = Q.branch_summary(spark, d)
    for r in Q.approx_expense_pct_quantiles(spark, d).collect():
        vals = sorted(x.expense_pct for x in branches.filter(F.col("year") == r.year).collect())
        n = len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert v in vals
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(k - q * n) <= max(1.0, 0.01 * n) + 1 for k in ranks)


def test_frequent_groups_respect_thresholds(spark, d):
    got = {(r.year, r.account_group): r.share_estimate
           for r in Q.approx_frequent_expense_groups(spark, d).collect()}
    comp = Q.comparable_postings(spark, d).filter(~F.col("is_revenue")
                                                   & F.col("account_group").isNotNull())
    counts = comp.groupBy("year", "account_group").count().collect()
    totals = {}
    for r in counts:
        totals[r.year] = totals.get(r.year, 0) + r["count"]
    for r in counts:
        share = r["count"] / totals[r.year]
        key = (r.year, r.account_group)
        if share > 0.05:
            assert key in got and abs(got[key] - share) <= 0.005
        if share < 0.04:
            assert key not in got


def test_normal_cdf_matches_math_erf(spark):
    xs = [-4.0, -1.5, -0.3, 0.0, 0.7, 2.2, 5.0]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(models.normal_cdf(F.col("x"))).collect()]
    for x, g in zip(xs, got):
        assert abs(g - 0.5 * (1 + math.erf(x / math.sqrt(2)))) < 1e-6


def test_forecast_equals_actuals_in_a_closed_year(spark, d):
    f = Q.revenue_forecast(spark, d).filter(F.col("year") == 2025).collect()
    # Every month of 2025 is realised, so nothing remains to forecast.
    assert f and all(r.realized_months <= 12 and r.remaining_budget == 0 for r in f)
    assert all(abs(r.forecast_revenue - r.revenue_actual_to_date) < 0.01 for r in f)
    risk = Q.budget_overrun_risk(spark, d).filter(F.col("year") == 2025).collect()
    assert all(r.overrun_probability == (1.0 if r.variance_to_date > 0 else 0.0) for r in risk)


def test_anomaly_scores_flag_by_threshold(spark, d):
    s = Q.expense_anomaly_scores(spark, d)
    bad = s.filter(F.col("is_anomaly") != F.coalesce(F.abs("score") > 3.5, F.lit(False)))
    assert bad.count() == 0
    assert s.select("src_file", "src_row").distinct().count() == s.count()


def test_every_expense_posting_gets_a_row(spark, d):
    expense = Q.scoped_postings(spark, d).filter(~F.col("is_revenue"))
    assert Q.expense_anomaly_scores(spark, d).count() == expense.count()


def test_amounts_without_month_or_group_are_scored(spark):
    # Made-up postings: ordinary amounts, one outlier, and two rows without spend.
    amounts = [90.0, 95.0, 100.0, 105.0, 110.0, 1_000_000.0, 0.0, None]
    rows = [("f", 10 * g + i, 1, 2025, month, group, x, False)
            for g, (month, group) in enumerate([(None, "Rent"), (3, None), (None, None)])
            for i, x in enumerate(amounts)]
    postings = spark.createDataFrame(
        rows, "src_file string, src_row bigint, branch_id bigint, year int, month int, "
              "account_group string, actual double, is_revenue boolean")
    got = {r.src_row: r for r in models.expense_anomaly_scores(postings).collect()}
    assert set(got) == {r[1] for r in rows}
    assert {k for k, r in got.items() if r.is_anomaly} == {5, 15, 25}
    assert {k for k, r in got.items() if r.score is None} == {6, 7, 16, 17, 26, 27}
    assert {r.peer_postings for r in got.values()} == {6}


def test_only_large_peer_groups_are_sketched(spark):
    """Sorted and sketched groups score alike; made-up amounts of two branches, one of them large."""
    postings = spark.range(400).select(
        F.lit("f").alias("src_file"), F.col("id").alias("src_row"), F.when(F.col("id") % 10 == 0, 1).alias("branch_id"),
        F.lit(2025).alias("year"), F.lit(1).alias("month"), F.lit("Rent").alias("account_group"),
        (F.col("id") * 37 % 101).cast("double").alias("actual"), F.lit(False).alias("is_revenue"))
    results = {n: models.expense_anomaly_scores(postings, ranked_max_rows=n) for n in (0, 100, 10_000)}
    assert "percentile_approx" not in results[10_000]._jdf.queryExecution().toString()
    rows = [sorted(map(tuple, r.collect()), key=lambda r: r[1]) for r in results.values()]
    assert len(rows[0]) == 400 and rows[0] == rows[1] == rows[2]


def test_clusters_cover_each_branch_once_per_year(spark, d):
    c = Q.branch_expense_mix_clusters(spark, d)
    assert c.groupBy("year", "branch_id").count().filter("count > 1").count() == 0
    assert c.filter((F.col("cluster") < 0) | (F.col("cluster") > 3)).count() == 0


def test_clusters_keep_branches_without_positive_expense(spark, d):
    expense = Q.plan(spark, d).cells.filter(~F.col("is_revenue"))
    c = Q.branch_expense_mix_clusters(spark, d)
    assert c.count() == expense.select("year", "branch_id").distinct().count()
    # Made-up cells: two kinds of mix, a reversal above the expense, and a branch without amounts.
    rows = [(2025, b, g, x, False) for b, amounts in enumerate(
        [(90.0, 10.0), (91.0, 9.0), (5.0, 95.0), (10.0, -50.0), (None, None)])
        for g, x in zip(["Rent `A`", None], amounts)]
    cells = spark.createDataFrame(rows, "year int, branch_id bigint, account_group string, "
                                        "actual double, is_revenue boolean")
    got = {r.branch_id: r for r in models.branch_expense_mix_clusters(cells, k=3).collect()}
    assert got[0].cluster == got[1].cluster != got[2].cluster
    assert [got[b].cluster for b in (3, 4)] == [2, 2] and got[3].top_group_share is None
    assert got[2].top_group is None and got[2].top_group_share == 0.95


def test_overrun_risk_has_every_branch_with_expense(spark):
    # Made-up cells: branch 2 has only a month to come, and 2026 has no realised month.
    cells = spark.createDataFrame(
        [(2025, 1, 1, 110.0, 100.0, False), (2025, 2, 2, None, 50.0, False), (2026, 1, None, 5.0, 1.0, False)],
        "year int, branch_id bigint, month int, actual double, budget double, is_revenue boolean")
    realized = spark.createDataFrame([(2025, 1)], "year int, month int")
    got = {(r.year, r.branch_id): (r.months_posted, r.overrun_probability)
           for r in models.budget_overrun_risk(cells, realized).collect()}
    assert got == {(2025, 1): (1, 1.0), (2025, 2): (0, None), (2026, 1): (0, None)}
