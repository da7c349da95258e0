"""The seven report sections and the per-dimension summaries.

All of them aggregate the in-scope cells (see :mod:`budgetlens.operators.base`).
Revenue and expense come from one ``groupBy`` with conditional sums plus two
flags -- ``has_rev`` and ``has_exp``, whether rows of each kind exist -- so
the "revenue left-join expense" (branches), "inner" (months, regions,
auditors) and "outer" (branch x month) alignments are filters, not joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetlens.config import DEFAULT_CONFIG, ReportConfig
from budgetlens.functions import money, month_name, safe_pct, variance_pct

M4 = ("revenue_actual", "revenue_budget", "expense_actual", "expense_budget")
BRANCH_ATTRS = ("branch_code", "store", "region", "auditor", "manager", "supervisor", "state")


def four_sums(rows: DataFrame, keys: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """Exact revenue/expense actual and budget sums per key, plus kind flags.

    ``carry`` columns depend functionally on the keys, so adding them to the
    grouping key does not change the groups; it keeps the aggregation a hash
    aggregation (carrying strings with ``any_value`` would force a sort-based one).
    """
    rev = F.col("is_revenue")
    return rows.groupBy(*keys, *carry).agg(
        F.sum(F.when(rev, F.col("actual"))).alias("_ra"),
        F.sum(F.when(rev, F.col("budget"))).alias("_rb"),
        F.sum(F.when(~rev, F.col("actual"))).alias("_ea"),
        F.sum(F.when(~rev, F.col("budget"))).alias("_eb"),
        F.bool_or(rev).alias("has_rev"),
        F.bool_or(~rev).alias("has_exp"),
    )


def _m4(df: DataFrame) -> list:
    return [money("_ra").alias("revenue_actual"), money("_rb").alias("revenue_budget"),
            money("_ea").alias("expense_actual"), money("_eb").alias("expense_budget")]


def branch_summary(comparable: DataFrame, exact: bool = False, by: Sequence[str] = ()) -> DataFrame:
    """Per year and branch with a comparable revenue row: M4, ratio, variances.

    ``exact`` keeps the exact decimal sums as ``_ra, _rb, _ea, _eb`` for
    operators that derive further ratios.
    """
    s = four_sums(comparable, [*by, "year", "branch_id"], BRANCH_ATTRS).filter("has_rev")
    extra = ["_ra", "_rb", "_ea", "_eb"] if exact else []
    return s.select(
        *by, "year", "branch_id", *BRANCH_ATTRS, *_m4(s),
        safe_pct("_ea", "_ra").alias("expense_pct"),
        variance_pct("_ra", "_rb").alias("revenue_variance_pct"),
        variance_pct("_ea", "_eb").alias("expense_variance_pct"), *extra)


def monthly_summary(scoped: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG,
                    exact: bool = False, by: Sequence[str] = ()) -> DataFrame:
    """Full-year M4 per month having both revenue and expense rows."""
    s = (four_sums(scoped.filter(F.col("month").isNotNull()), [*by, "year", "month"])
         .filter("has_rev AND has_exp"))
    extra = ["_ra"] if exact else []
    return s.select(*by, "year", "month", *_m4(s),
                    month_name("month", cfg.month_names).alias("month_name"),
                    safe_pct("_ea", "_ra").alias("expense_pct"), *extra)


def branch_month_summary(scoped: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Full-year M4 per branch and month with any posting."""
    s = four_sums(scoped.filter(F.col("month").isNotNull()), [*by, "year", "branch_id", "month"])
    return s.select(*by, "year", "branch_id", "month", *_m4(s))


def dimension_summary(comparable: DataFrame, dim: str, by: Sequence[str] = ()) -> DataFrame:
    """Comparable M4 and expense ratio per year and raw attribute text.

    Keeps only values with both comparable revenue and expense rows; used for
    region, auditor, manager, supervisor and state.
    """
    s = four_sums(comparable, [*by, "year", dim]).filter("has_rev AND has_exp")
    return s.select(*by, "year", dim, *_m4(s), safe_pct("_ea", "_ra").alias("expense_pct"))


def region_summary(comparable: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return dimension_summary(comparable, "region", by)


def auditor_summary(comparable: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return dimension_summary(comparable, "auditor", by)


def _expense_sums(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    exp = rows.filter(~F.col("is_revenue") & F.col("account_group").isNotNull())
    return exp.groupBy(*keys).agg(F.sum("actual").alias("_ea"), F.sum("budget").alias("_eb"))


def expense_group_summary(comparable: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Comparable expense against budget per raw account group, with variance."""
    s = _expense_sums(comparable, [*by, "year", "account_group"])
    return s.select(*by, "year", "account_group", money("_ea").alias("expense_actual"),
                    money("_eb").alias("expense_budget"),
                    variance_pct("_ea", "_eb").alias("expense_variance_pct"))


def branch_expense_groups(comparable: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Comparable expense against budget per branch and raw account group."""
    s = _expense_sums(comparable, [*by, "year", "branch_id", "account_group"])
    return s.select(*by, "year", "branch_id", "account_group", money("_ea").alias("expense_actual"),
                    money("_eb").alias("expense_budget"))
