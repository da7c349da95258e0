"""Further views over the report: seasonality, running totals, rankings,
growth, projections and distributions.

They reuse the in-scope cells and the section tables, so each adds at most
one small aggregation or a window over already-reduced rows.  Windows are
partitioned by year (twelve months) or by branch, never over the postings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from budgetlens.functions import money, safe_pct, variance_pct
from budgetlens.operators.base import comparable_from, flag_realized
from budgetlens.operators.summaries import _m4, four_sums


def _valid_month(df: DataFrame) -> DataFrame:
    return df.filter(F.col("month").between(1, 12))


def region_month_summary(scoped: DataFrame) -> DataFrame:
    """Full-year M4 and expense ratio per year, raw region text and month."""
    s = four_sums(scoped.filter(F.col("month").isNotNull()), ["year", "region", "month"])
    return s.select("year", "region", "month", *_m4(s), safe_pct("_ea", "_ra").alias("expense_pct"))


def ytd_cumulative_by_month(scoped: DataFrame) -> DataFrame:
    """Year-to-date running revenue and expense, actual and budget, per month 1..12."""
    s = four_sums(_valid_month(scoped), ["year", "month"])
    w = Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    cols = {"_ra": "ytd_revenue_actual", "_rb": "ytd_revenue_budget",
            "_ea": "ytd_expense_actual", "_eb": "ytd_expense_budget"}
    return s.select("year", "month", *[
        money(F.sum(F.coalesce(F.col(c), F.lit(0))).over(w)).alias(name)
        for c, name in cols.items()])


def branch_rank_in_region(branches: DataFrame) -> DataFrame:
    """Branches ranked inside their (year, region) by expense ratio, lowest first."""
    part = Window.partitionBy("year", "region")
    w = part.orderBy(F.asc("expense_pct"), F.asc("branch_id"))
    return branches.select(
        "year", "region", "branch_id", "expense_pct",
        F.row_number().over(w).cast("int").alias("position"),
        F.count(F.lit(1)).over(part).cast("bigint").alias("branches"))


def top_expense_groups_per_branch(branch_groups: DataFrame, k: int = 3) -> DataFrame:
    """Each branch's ``k`` largest comparable expense groups of the year."""
    w = Window.partitionBy("year", "branch_id").orderBy(F.desc("expense_actual"),
                                                        F.asc("account_group"))
    ranked = branch_groups.withColumn("position", F.row_number().over(w).cast("int"))
    return (ranked.filter(F.col("position") <= k)
            .select("year", "branch_id", "account_group", "position", "expense_actual",
                    "expense_budget"))


def branch_like_for_like_growth(branches_exact: DataFrame, scoped: DataFrame,
                                realized: DataFrame) -> DataFrame:
    """Comparable revenue against the same month numbers of the previous year.

    ``branches_exact`` is :func:`branch_summary` with ``exact=True``.  The
    prior year's revenue rows are shifted one year forward and kept when
    their month is realised in the current year.
    """
    prior_rows = (scoped.filter(F.col("is_revenue"))
                  .select((F.col("year") + 1).alias("year"), "month", "branch_id", "actual"))
    months = F.broadcast(realized.select("year", "month"))
    prior = (prior_rows.join(months, ["year", "month"], "left_semi")
             .groupBy("year", "branch_id").agg(F.sum("actual").alias("_pa")))
    j = branches_exact.select("year", "branch_id", "revenue_actual", "_ra").join(
        prior, ["year", "branch_id"], "left")
    pa = F.coalesce(F.col("_pa"), F.lit(0))
    return j.select("year", "branch_id", "revenue_actual",
                    money("_pa").alias("prior_revenue_actual"),
                    safe_pct(F.coalesce(F.col("_ra"), F.lit(0)) - pa, pa).alias("growth_pct"))


def region_year_over_year(scoped: DataFrame, realized: DataFrame) -> DataFrame:
    """Comparable revenue per region against the same month numbers of the previous year.

    Every revenue row counts once in its own year and once as prior revenue of
    the next, so one aggregation gives both sums.  A region without a revenue
    row in the year's realised months has no row for that year.
    """
    shifts = F.explode(F.array(F.lit(0), F.lit(1))).alias("_shift")
    rows = (scoped.filter(F.col("is_revenue")).select("year", "month", "region", "actual", shifts)
            .withColumn("year", F.col("year") + F.col("_shift")))
    own = F.col("_shift") == 0
    s = (comparable_from(rows, realized).groupBy("year", "region")
         .agg(F.count_if(own).alias("_rows"),
              F.coalesce(F.sum(F.when(own, F.col("actual"))), F.lit(0)).alias("_ra"),
              F.coalesce(F.sum(F.when(~own, F.col("actual"))), F.lit(0)).alias("_pa"))
         .filter(F.col("_rows") > 0))
    return s.select("year", "region", money("_ra").alias("revenue_actual"),
                    money("_pa").alias("prior_revenue_actual"),
                    safe_pct(F.col("_ra") - F.col("_pa"), F.col("_pa")).alias("growth_pct"))


def year_end_projection(scoped: DataFrame, realized: DataFrame) -> DataFrame:
    """Per year and branch: actuals of realised months plus budgets of the others."""
    f = flag_realized(_valid_month(scoped), realized)
    rev, real = F.col("is_revenue"), F.col("realized")
    zero = F.lit(0)

    def proj(kind):
        return (F.coalesce(F.sum(F.when(kind & real, F.col("actual"))), zero)
                + F.coalesce(F.sum(F.when(kind & ~real, F.col("budget"))), zero))

    s = f.groupBy("year", "branch_id").agg(proj(rev).alias("_rp"), proj(~rev).alias("_ep"))
    return s.select("year", "branch_id", money("_rp").alias("revenue_projection"),
                    money("_ep").alias("expense_projection"),
                    money(F.col("_rp") - F.col("_ep")).alias("result_projection"))


def expense_pct_distribution(branches_exact: DataFrame) -> DataFrame:
    """Branches per ten-point expense-ratio band and year, with their revenue."""
    band = (F.floor(F.col("expense_pct") / F.lit(10.0)) * 10).cast("int")
    return (branches_exact.withColumn("band", band).groupBy("year", "band")
            .agg(F.count(F.lit(1)).cast("bigint").alias("branches"),
                 money(F.sum("_ra")).alias("revenue_actual")))


def expense_group_monthly(scoped: DataFrame) -> DataFrame:
    """Full-year expense against budget per year, raw account group and month."""
    exp = scoped.filter(~F.col("is_revenue") & F.col("month").isNotNull()
                        & F.col("account_group").isNotNull())
    s = exp.groupBy("year", "account_group", "month").agg(
        F.sum("actual").alias("_ea"), F.sum("budget").alias("_eb"))
    return s.select("year", "account_group", "month", money("_ea").alias("expense_actual"),
                    money("_eb").alias("expense_budget"),
                    variance_pct("_ea", "_eb").alias("expense_variance_pct"))


def monthly_revenue_change(months_exact: DataFrame) -> DataFrame:
    """Month-over-month change of revenue over the monthly summary rows."""
    w = Window.partitionBy("year").orderBy("month")
    prev_exact = F.lag("_ra").over(w)
    s = months_exact.select("year", "month", "revenue_actual", "_ra",
                            F.lag("month").over(w).alias("previous_month"),
                            F.lag("revenue_actual").over(w).alias("previous_revenue_actual"),
                            prev_exact.alias("_pra"))
    change = F.when(F.col("previous_month").isNull(), F.lit(None).cast("double")).otherwise(
        safe_pct(F.coalesce(F.col("_ra"), F.lit(0)) - F.coalesce(F.col("_pra"), F.lit(0)),
                 F.col("_pra")))
    return s.select("year", "month", "revenue_actual", "previous_month",
                    "previous_revenue_actual", change.alias("change_pct"))


def branch_activity_span(scoped: DataFrame) -> DataFrame:
    """Per branch: first and last active period (yyyymm), active and revenue months."""
    positive = F.col("has_positive") if "has_positive" in scoped.columns else (F.col("actual") > 0)
    per = (_valid_month(scoped)
           .select("branch_id", (F.col("year") * 100 + F.col("month")).alias("period"),
                   (F.col("is_revenue") & positive).alias("rev_pos"))
           .groupBy("branch_id", "period").agg(F.bool_or("rev_pos").alias("rev_pos")))
    return per.groupBy("branch_id").agg(
        F.min("period").cast("int").alias("first_period"),
        F.max("period").cast("int").alias("last_period"),
        F.count(F.lit(1)).cast("bigint").alias("active_months"),
        F.count(F.when(F.col("rev_pos"), 1)).cast("bigint").alias("revenue_months"))


def auditor_portfolio(branches_exact: DataFrame) -> DataFrame:
    """Per year and auditor: branches, their revenue and the highest-cost branch."""
    order_key = F.struct(F.col("expense_pct"), (-F.col("branch_id")).alias("nb"))
    worst = F.max_by(F.struct("branch_id", "expense_pct"), order_key)
    s = branches_exact.groupBy("year", "auditor").agg(
        F.count(F.lit(1)).cast("bigint").alias("branches"),
        F.sum("_ra").alias("_ra"), worst.alias("w"))
    return s.select("year", "auditor", "branches", money("_ra").alias("revenue_actual"),
                    F.col("w.branch_id").alias("worst_branch_id"),
                    F.col("w.expense_pct").alias("worst_expense_pct"))


def quarterly_branch_variance(scoped: DataFrame) -> DataFrame:
    """Full-year revenue and expense against budget per year, branch and quarter.

    Quarter reviews compare each branch with its plan over three months at a
    time; months outside 1..12 are left out.  Variances as in the branch summary.
    """
    quarter = F.floor((F.col("month") - 1) / 3).cast("int") + 1
    rows = _valid_month(scoped).withColumn("quarter", quarter)
    s = four_sums(rows, ["year", "branch_id", "quarter"])
    return s.select("year", "branch_id", "quarter", *_m4(s),
                    variance_pct("_ra", "_rb").alias("revenue_variance_pct"),
                    variance_pct("_ea", "_eb").alias("expense_variance_pct"))


def branch_month_kpis(scoped: DataFrame) -> DataFrame:
    """Full-year M4, expense ratio and both budget variances per year, branch and month.

    The monthly drill-down of a branch: one row per month 1..12 with any
    posting.  Grouping on (year, branch_id, month) keeps it one partial
    hash aggregation and one shuffle, like the other monthly views.
    """
    s = four_sums(_valid_month(scoped), ["year", "branch_id", "month"])
    return s.select("year", "branch_id", "month", *_m4(s),
                    safe_pct("_ea", "_ra").alias("expense_pct"),
                    variance_pct("_ra", "_rb").alias("revenue_variance_pct"),
                    variance_pct("_ea", "_eb").alias("expense_variance_pct"))
