"""Period label, yearly totals, key figures, report order and validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from budgetlens.config import DEFAULT_CONFIG, ReportConfig
from budgetlens.functions import money, month_name, round2, safe_pct, variance_pct
from budgetlens.operators.base import by_calendar, flag_realized

TOTALS = ("revenue_actual", "revenue_budget", "expense_actual", "expense_budget",
          "revenue_budget_year", "expense_budget_year")


def span_label(names: Sequence[str]) -> Column:
    """'<first>-<last> <year>' from ``first_month``, ``last_month`` and ``year``, or the bare year.

    Gaps are not shown.  A realised month outside 1..12 leaves the label null.
    """
    year = F.col("year").cast("string")
    label = F.concat(month_name("first_month", names), F.lit("-"), month_name("last_month", names),
                     F.lit(" "), year)
    return F.when(F.col("first_month").isNull(), year).otherwise(label)


def period_label(years: DataFrame, realized: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG,
                 by: Sequence[str] = ()) -> DataFrame:
    """The comparable period of each exported year, as :func:`span_label` writes it."""
    span = realized.groupBy(*by, "year").agg(F.min("month").alias("first_month"),
                                         F.max("month").alias("last_month"))
    y = years.join(by_calendar(span, by), [*by, "year"], "left")
    return y.select(*by, "year", "first_month", "last_month", span_label(cfg.month_names).alias("period"))


def year_totals(years: DataFrame, scoped: DataFrame, realized: DataFrame,
                by: Sequence[str] = ()) -> DataFrame:
    """Six unrounded totals per exported year, taken from the postings (or cells).

    Comparable revenue/expense actual and budget, and the full-year budgets,
    plus ``branch_count``: branches with a comparable revenue row.  Two
    aggregation levels (per branch, then per year) give the count without a
    distinct aggregate and without a second pass over the rows.
    """
    flagged = flag_realized(scoped, realized, by)
    rev, real = F.col("is_revenue"), F.col("realized")
    per_branch = flagged.groupBy(*by, "year", "branch_id").agg(
        F.sum(F.when(rev & real, F.col("actual"))).alias("revenue_actual"),
        F.sum(F.when(rev & real, F.col("budget"))).alias("revenue_budget"),
        F.sum(F.when(~rev & real, F.col("actual"))).alias("expense_actual"),
        F.sum(F.when(~rev & real, F.col("budget"))).alias("expense_budget"),
        F.sum(F.when(rev, F.col("budget"))).alias("revenue_budget_year"),
        F.sum(F.when(~rev, F.col("budget"))).alias("expense_budget_year"),
        F.bool_or(rev & real).alias("_comparable_revenue"),
    )
    t = per_branch.groupBy(*by, "year").agg(
        *[F.sum(c).alias(c) for c in TOTALS],
        F.count(F.when(F.col("_comparable_revenue") & F.col("branch_id").isNotNull(), 1))
        .alias("branch_count"))
    # Exact decimal sums are kept in ``_exact_*`` for ratios; doubles are the output.
    joined = years.join(t, [*by, "year"], "left")
    return joined.select(*by, "year", *[money(c).alias(c) for c in TOTALS],
                         F.coalesce(F.col("branch_count"), F.lit(0)).cast("bigint")
                         .alias("branch_count"),
                         *[F.coalesce(F.col(c), F.lit(0)).alias(f"_exact_{c}") for c in TOTALS])


def year_kpis(totals: DataFrame, periods: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The fourteen-field key-figure record per exported year, from :func:`year_totals`."""
    t = totals.join(periods.select(*by, "year", "period"), [*by, "year"], "left")
    return key_figures(t, *by, "year")


def key_figures(t: DataFrame, *keys: str) -> DataFrame:
    """``keys`` and the key figures of each row of totals, which also has its ``period``.

    Ratios and the net result use the unrounded totals; the six totals and the
    net result are rounded to 2 places (ties to even).
    """
    e = {c: F.col(f"_exact_{c}") for c in TOTALS}
    return t.select(
        *keys, "period", "branch_count",
        *[round2(c).alias(c) for c in TOTALS],
        safe_pct(e["expense_actual"], e["revenue_actual"]).alias("expense_pct"),
        safe_pct(e["expense_budget"], e["revenue_budget"]).alias("expense_budget_pct"),
        round2(e["revenue_actual"] - e["expense_actual"]).alias("net_result"),
        variance_pct(e["revenue_actual"], e["revenue_budget"]).alias("revenue_variance_pct"),
        variance_pct(e["expense_actual"], e["expense_budget"]).alias("expense_variance_pct"),
    )


def export_year_validation(years: DataFrame, scoped: DataFrame, realized: DataFrame,
                           by: Sequence[str] = ()) -> DataFrame:
    """Per exported year: revenue row count, realised months outside 1..12, validity.

    ``scoped`` may be postings or cells (cells carry a ``postings`` count).
    """
    n = F.col("postings") if "postings" in scoped.columns else F.lit(1)
    rev = scoped.groupBy(*by, "year").agg(
        F.sum(F.when(F.col("is_revenue"), n).otherwise(0)).alias("revenue_rows"))
    bad = (realized.filter(~F.col("month").between(1, 12)).groupBy(*by, "year")
           .agg(F.count(F.lit(1)).alias("bad_months")))
    keys = [*by, "year"]
    v = years.join(rev, keys, "left").join(by_calendar(bad, by), keys, "left")
    rows = F.coalesce(F.col("revenue_rows"), F.lit(0)).cast("bigint")
    bads = F.coalesce(F.col("bad_months"), F.lit(0)).cast("bigint")
    return v.select(*keys, rows.alias("revenue_rows"), bads.alias("bad_months"),
                    ((rows > 0) & (bads == 0)).alias("is_valid"))


def branch_revenue_ranking(branches: DataFrame) -> DataFrame:
    """Report order of branches: position by comparable revenue, highest first."""
    w = Window.partitionBy("year").orderBy(F.desc("revenue_actual"), F.asc("branch_id"))
    return branches.select("year", "branch_id", "revenue_actual",
                           F.row_number().over(w).cast("int").alias("position"))


def expense_group_ranking(groups: DataFrame) -> DataFrame:
    """Report order of expense groups: position by comparable expense, highest first."""
    w = Window.partitionBy("year").orderBy(F.desc("expense_actual"), F.asc("account_group"))
    return groups.select("year", "account_group", "expense_actual",
                         F.row_number().over(w).cast("int").alias("position"))


def classification_audit(enriched: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per raw account group over all distinct postings: label, count and sum of actuals."""
    from budgetlens.operators.prepare import revenue_flag
    g = (enriched.filter(F.col("account_group").isNotNull())
         .groupBy("account_group")
         .agg(F.count("actual").alias("postings"), F.sum("actual").alias("_sum")))
    label = F.when(revenue_flag("account_group", cfg), F.lit("RECEITA")).otherwise(F.lit("DESPESA"))
    # The audit has one row per distinct group (a small, bounded table), so a
    # global order is cheap.
    w = Window.orderBy(F.desc(money("_sum")), F.asc("account_group"))
    return g.select("account_group", label.alias("classification"),
                    F.col("postings").cast("bigint").alias("postings"),
                    money("_sum").alias("actual"),
                    F.row_number().over(w).cast("int").alias("position"))
