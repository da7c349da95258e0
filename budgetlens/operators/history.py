"""The key figures as each past month end would have shown them.

A posting counts from the run of the month it was loaded in. A month counts as realised from the run
that first saw a positive revenue posting in it. So every amount enters the comparable figures at one
run, the later of the two, and stays: the postings are read once, summed by the run at which they
enter, and running sums over the few runs of each year give all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from budgetlens.config import DEFAULT_CONFIG, ReportConfig
from budgetlens.functions import money
from budgetlens.operators.base import CELL_KEYS
from budgetlens.operators.kpis import TOTALS, key_figures, span_label
from budgetlens.operators.prepare import (
    attach_lookup, branch_lookup, distinct_postings, in_scope, latest_branch_record, revenue_flag,
)


def _run(time: str = "loaded_at"):
    """Number of the calendar month of ``time``, counted from year 0."""
    return F.year(time) * 12 + F.month(time) - 1


def dated_cells(ledger: DataFrame, directory: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """In-scope cells as in :func:`budgetlens.operators.base.scoped_cells`, apart for each ``run``."""
    rows = ledger.filter(F.col("year").isNotNull()).select(
        "src_file", "src_row", *CELL_KEYS, "actual", "budget", _run().alias("run"))
    cells = distinct_postings(rows).groupBy("run", *CELL_KEYS).agg(
        F.sum("actual").alias("actual"), F.sum("budget").alias("budget"),
        F.coalesce(F.bool_or(F.col("actual") > 0), F.lit(False)).alias("has_positive"))
    lookup = branch_lookup(latest_branch_record(directory), cfg)
    return in_scope(attach_lookup(cells, lookup, cfg), cfg).withColumn("is_revenue", revenue_flag("account_group", cfg))


def report_history(ledger: DataFrame, directory: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per past month end (``run_period``, as year * 100 + month) and year seen by then, with
    the key figures of the postings loaded until then and the current directory."""
    cells = dated_cells(ledger, directory, cfg).select(
        "run", "year", "branch_id", "month", "is_revenue", "has_positive", "actual", "budget").checkpoint()
    rev = F.col("is_revenue")
    since = (cells.filter(rev & F.col("has_positive") & F.col("month").isNotNull())
             .groupBy("year", "month").agg(F.min("run").alias("since")))
    # One row per calendar month of the ledger, however many postings there are.
    cells = cells.join(F.broadcast(since), ["year", "month"], "left")
    enters = F.when(F.col("since").isNotNull(), F.greatest("run", "since"))

    comparable = cells.filter(enters.isNotNull()).withColumn("run", enters)
    amounts = comparable.groupBy("year", "run").agg(
        F.sum(F.when(rev, F.col("actual"))).alias("revenue_actual"),
        F.sum(F.when(rev, F.col("budget"))).alias("revenue_budget"),
        F.sum(F.when(~rev, F.col("actual"))).alias("expense_actual"),
        F.sum(F.when(~rev, F.col("budget"))).alias("expense_budget"))
    budgets = cells.groupBy("year", "run").agg(
        F.sum(F.when(rev, F.col("budget"))).alias("revenue_budget_year"),
        F.sum(F.when(~rev, F.col("budget"))).alias("expense_budget_year"))
    branches = (comparable.filter(rev & F.col("branch_id").isNotNull()).groupBy("year", "branch_id")
                .agg(F.min("run").alias("run")).groupBy("year", "run").agg(F.count("*").alias("branch_count")))
    months = since.groupBy("year", F.col("since").alias("run")).agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"))

    last = ledger.agg(F.max(_run()).alias("last"))
    years = (ledger.filter(F.col("year").isNotNull()).groupBy("year").agg(F.min(_run()).alias("begin"))
             .join(F.broadcast(last)).select("year", F.explode(F.sequence("begin", "last")).alias("run")))
    if cfg.year is not None:
        years = years.filter(F.col("year") == F.lit(int(cfg.year)))
    for part in (amounts, budgets, branches, months):
        years = years.join(part, ["year", "run"], "left")

    so_far = Window.partitionBy("year").orderBy("run")
    sums = {c: F.coalesce(F.sum(c).over(so_far), F.lit(0)) for c in (*TOTALS, "branch_count")}
    runs = years.select(
        "year", "run", *[money(sums[c]).alias(c) for c in TOTALS], *[sums[c].alias(f"_exact_{c}") for c in TOTALS],
        sums["branch_count"].cast("bigint").alias("branch_count"),
        F.min("first_month").over(so_far).alias("first_month"), F.max("last_month").over(so_far).alias("last_month"))
    runs = runs.select("*", (F.expr("run div 12") * 100 + F.col("run") % 12 + 1).cast("int").alias("run_period"),
                       span_label(cfg.month_names).alias("period"))
    return key_figures(runs, "run_period", "year")
