"""Data-quality views over the ledger and the branch directory.

They explain what the report leaves out or adds up: unmapped and duplicated
branches, fallback codes, defect counts, invalid months, repeated values,
unrealised months, unbudgeted spend, late postings and excluded volume.
Every view aggregates in one pass; lookups against the directory join the
per-branch aggregate, never the postings.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetlens.config import DEFAULT_CONFIG, ReportConfig
from budgetlens.functions import money, normalize_key
from budgetlens.operators.prepare import distinct_postings, exclusion_flags, revenue_flag, sized_broadcast
from budgetlens.sources.tables import BRANCH_ATTRS


def _branch_volume(postings: DataFrame) -> DataFrame:
    return (postings.filter(F.col("branch_id").isNotNull()).groupBy("branch_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("postings"),
                 F.sum("actual").alias("_actual"),
                 F.min("year").alias("first_year"), F.max("year").alias("last_year")))


def unmapped_branches(postings: DataFrame, dim: DataFrame) -> DataFrame:
    """Branch ids with postings but no current directory record, with their volume."""
    vol = _branch_volume(postings)
    return (vol.join(dim.select("branch_id"), "branch_id", "left_anti")
            .select("branch_id", "postings", money("_actual").alias("actual"),
                    "first_year", "last_year"))


def duplicate_branch_records(directory: DataFrame) -> DataFrame:
    """Branch ids listed more than once, with the winner and what it overrode."""
    rows = directory.filter(F.col("branch_id").isNotNull())
    win = (rows.groupBy("branch_id")
           .agg(F.count(F.lit(1)).cast("bigint").alias("directory_rows"),
                F.max_by(F.struct("src_row", *BRANCH_ATTRS), F.col("src_row")).alias("w"))
           .filter(F.col("directory_rows") >= 2))
    earlier = rows.join(win, "branch_id").filter(F.col("src_row") != F.col("w.src_row"))
    blank = reduce(lambda a, b: a | b, [F.col(f"w.{a}").isNull() & F.col(a).isNotNull()
                                        for a in BRANCH_ATTRS])
    diff = reduce(lambda a, b: a | b, [~F.col(a).eqNullSafe(F.col(f"w.{a}"))
                                       for a in BRANCH_ATTRS])
    flags = earlier.groupBy("branch_id").agg(F.bool_or(blank).alias("blanks_won"),
                                             F.bool_or(diff).alias("changed"))
    return (win.join(flags, "branch_id")
            .select("branch_id", "directory_rows", F.col("w.src_row").alias("winning_src_row"),
                    "blanks_won", "changed"))


def fallback_code_branches(postings: DataFrame, dim: DataFrame,
                           cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Branches whose report code is the fallback 'F' + id, and whether it is excluded."""
    vol = _branch_volume(postings)
    right = sized_broadcast(dim.select("branch_id", F.col("branch_code").alias("_code"),
                                       F.lit(True).alias("_mapped")), cfg.broadcast_max_rows)
    j = vol.join(right, "branch_id", "left").filter(F.col("_code").isNull())
    code = F.concat(F.lit(cfg.code_prefix), F.col("branch_id").cast("string"))
    return j.select("branch_id", code.alias("branch_code"),
                    F.coalesce(F.col("_mapped"), F.lit(False)).alias("mapped"),
                    F.coalesce(normalize_key(code).isin(cfg.code_keys), F.lit(False))
                    .alias("excluded_by_code"), "postings")


def ledger_quality_profile(ledger: DataFrame) -> DataFrame:
    """Per ledger year (null year included): stored rows, postings and defect counts.

    Stored rows are counted as they are, everything else on the distinct postings.
    """
    loaded = ledger.groupBy(F.col("year").alias("_year")).agg(F.count(F.lit(1)).alias("loaded_rows"))

    def n(cond):
        return F.count(F.when(cond, 1)).cast("bigint")

    m = F.col("month")
    defects = distinct_postings(ledger).groupBy("year").agg(
        F.count(F.lit(1)).cast("bigint").alias("postings"),
        n(F.col("branch_id").isNull()).alias("null_branch"),
        n(m.isNull()).alias("null_month"),
        n(m.isNotNull() & ~m.between(1, 12)).alias("bad_month"),
        n(F.col("account_group").isNull()).alias("null_group"),
        n(F.col("actual").isNull()).alias("null_actual"),
        n(F.col("budget").isNull()).alias("null_budget"),
        n(F.col("actual") < 0).alias("negative_actual"),
        n(F.col("actual") == 0).alias("zero_actual"))
    counts = defects.drop("year", "postings").columns
    return defects.join(F.broadcast(loaded), F.col("year").eqNullSafe(F.col("_year"))).select(
        "year", "loaded_rows", "postings", (F.col("loaded_rows") - F.col("postings")).alias("reloaded_rows"), *counts)


def invalid_month_postings(enriched: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct postings whose month is outside 1..12, marking export blockers."""
    m = F.col("month")
    f = exclusion_flags(enriched.filter(m.isNotNull() & ~m.between(1, 12)), cfg)
    scope = F.col("year").isNotNull() & ~F.col("by_code") & ~F.col("by_region")
    rev = revenue_flag("account_group", cfg)
    return f.select("src_file", "src_row", "branch_id", "year", "month", "account_group",
                    "actual", rev.alias("is_revenue"), scope.alias("in_scope"),
                    (scope & rev & F.coalesce(F.col("actual") > 0, F.lit(False)))
                    .alias("blocks_export"))


def repeated_value_postings(postings: DataFrame, broadcast_max_rows: int = 2_000_000) -> DataFrame:
    """Groups of distinct postings with identical values (possible double entries).

    A count per hash of the values comes first, so that only postings whose hash
    occurs again are shuffled with their text and grouped by the values themselves.
    """
    keys = ["branch_id", "year", "month", "account_group", "actual", "budget"]
    hashed = postings.withColumn("_values", F.xxhash64(*keys))
    again = hashed.groupBy("_values").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("_values")
    return (hashed.join(sized_broadcast(again, broadcast_max_rows), "_values", "left_semi").groupBy(*keys)
            .agg(F.count(F.lit(1)).cast("bigint").alias("copies"),
                 F.count_distinct("src_file").cast("bigint").alias("files"))
            .filter(F.col("copies") >= 2))


def unrealized_months(scoped: DataFrame, realized: DataFrame) -> DataFrame:
    """Months 1..12 with scoped rows but no realised revenue yet, with their budgets."""
    rows = scoped.filter(F.col("month").between(1, 12)).join(
        F.broadcast(realized.select("year", "month")), ["year", "month"], "left_anti")
    rev = F.col("is_revenue")
    s = rows.groupBy("year", "month").agg(
        F.sum(F.when(rev, F.col("budget"))).alias("_rb"),
        F.sum(F.when(~rev, F.col("budget"))).alias("_eb"),
        F.sum(F.when(rev, F.col("actual"))).alias("_ra"))
    return s.select("year", "month", money("_rb").alias("revenue_budget"),
                    money("_eb").alias("expense_budget"), money("_ra").alias("revenue_actual"))


def unbudgeted_expenses(scoped_rows: DataFrame) -> DataFrame:
    """Expense spent on postings without budget, per year and raw account group."""
    b, a = F.col("budget"), F.col("actual")
    rows = scoped_rows.filter(~F.col("is_revenue") & F.col("account_group").isNotNull()
                              & (b.isNull() | (b == 0)) & a.isNotNull() & (a != 0))
    return (rows.groupBy("year", "account_group")
            .agg(F.count(F.lit(1)).cast("bigint").alias("postings"),
                 money(F.sum("actual")).alias("actual")))


def late_arrivals_by_month(postings: DataFrame) -> DataFrame:
    """Per ledger month: postings, those loaded after the following month closed, their actual."""
    rows = postings.filter(F.col("year").isNotNull() & F.col("month").between(1, 12))
    close = F.add_months(F.make_date("year", "month", F.lit(1)), 2).cast("timestamp")
    late = F.col("loaded_at") >= close
    return rows.groupBy("year", "month").agg(
        F.count(F.lit(1)).cast("bigint").alias("postings"),
        F.count(F.when(late, 1)).cast("bigint").alias("late_postings"),
        money(F.sum(F.when(late, F.col("actual")))).alias("late_actual"),
        F.max("loaded_at").alias("last_loaded_at"))


def excluded_share_by_year(enriched: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per year: postings and revenue/expense the exclusion lists remove, and total revenue."""
    f = exclusion_flags(enriched.filter(F.col("year").isNotNull()), cfg)
    ex = F.col("by_code") | F.col("by_region")
    rev = revenue_flag("account_group", cfg)
    return f.groupBy("year").agg(
        F.count(F.when(ex, 1)).cast("bigint").alias("excluded_postings"),
        money(F.sum(F.when(ex & rev, F.col("actual")))).alias("excluded_revenue_actual"),
        money(F.sum(F.when(ex & ~rev, F.col("actual")))).alias("excluded_expense_actual"),
        money(F.sum(F.when(rev, F.col("actual")))).alias("total_revenue_actual"))


def years_to_refresh(postings: DataFrame, cutoff) -> DataFrame:
    """Years that received postings loaded at or after ``cutoff``, with their oldest month."""
    rows = postings.filter(F.col("year").isNotNull()
                           & (F.col("loaded_at") >= F.lit(cutoff).cast("timestamp")))
    return rows.groupBy("year").agg(F.count(F.lit(1)).cast("bigint").alias("new_postings"),
                                    F.min("month").alias("oldest_month"))
