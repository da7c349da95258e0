"""The report's base aggregate: one ledger pass shared by every summary.

Summaries never need single postings, only sums per
(year, branch, month, raw account group).  So the distinct postings are
reduced to those cells first (partial aggregation runs map-side, which also
absorbs a hot branch), and the branch directory is joined to the cells, not
to the postings.  Each cell keeps ``has_positive`` -- whether any posting in
it has a positive actual -- because a month is realised by one positive
revenue posting even when the month nets negative.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetlens.config import DEFAULT_CONFIG, ReportConfig
from budgetlens.operators.prepare import (
    attach_lookup, branch_lookup, distinct_postings, in_scope, latest_branch_record,
    revenue_flag,
)

CELL_KEYS = ("year", "branch_id", "month", "account_group")


def by_calendar(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``df``, broadcast if its rows are bounded by the calendar, not multiplied by ``by``."""
    return df if by else F.broadcast(df)


def ledger_cells(ledger: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG,
                 by: Sequence[str] = ()) -> DataFrame:
    """Distinct postings with a year, summed per (year, branch, month, group).

    ``by``, here and in every other operator, names columns that tell independent
    ledgers apart, such as deliveries that are reported side by side.
    """
    rows = ledger.filter(F.col("year").isNotNull())
    if cfg.year is not None:
        rows = rows.filter(F.col("year") == F.lit(int(cfg.year)))
    rows = distinct_postings(rows.select(*by, "src_file", "src_row", *CELL_KEYS, "actual", "budget"))
    return rows.groupBy(*by, *CELL_KEYS).agg(
        F.sum("actual").alias("actual"),
        F.sum("budget").alias("budget"),
        F.coalesce(F.bool_or(F.col("actual") > 0), F.lit(False)).alias("has_positive"),
        F.count(F.lit(1)).alias("postings"),
    )


def scoped_cells(ledger: DataFrame, directory: DataFrame,
                 cfg: ReportConfig = DEFAULT_CONFIG, lookup: DataFrame | None = None,
                 by: Sequence[str] = ()) -> DataFrame:
    """In-scope cells with branch attributes and ``is_revenue``.

    ``lookup`` is a prepared :func:`branch_lookup`; built from ``directory`` if absent.
    """
    if lookup is None:
        lookup = branch_lookup(latest_branch_record(directory, by), cfg, by)
    cells = attach_lookup(ledger_cells(ledger, cfg, by), lookup, cfg, by)
    return in_scope(cells, cfg).withColumn("is_revenue", revenue_flag("account_group", cfg))


def realized_months(ledger: DataFrame, lookup: DataFrame,
                    cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Realised (year, month) pairs straight from the ledger, without de-duplication.

    Whether a month has a positive revenue posting in scope does not depend
    on how many copies of the posting were loaded, so this path skips the
    de-duplicating shuffle: it reads four columns with ``actual > 0`` pushed
    into the scan, reduces map-side to distinct (year, month, branch) and
    applies the exclusion lists to that small set.
    """
    rows = ledger.filter(F.col("year").isNotNull() & F.col("month").isNotNull()
                         & (F.col("actual") > 0))
    if cfg.year is not None:
        rows = rows.filter(F.col("year") == F.lit(int(cfg.year)))
    branches = (rows.filter(revenue_flag("account_group", cfg))
                .select("year", "month", "branch_id").distinct())
    return in_scope(attach_lookup(branches, lookup, cfg), cfg).select("year", "month").distinct()


def realized_from(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Realised (year, month) pairs of scoped rows or cells.

    Works on postings (``actual > 0``) and on cells (``has_positive``).
    """
    positive = F.col("has_positive") if "has_positive" in rows.columns else (F.col("actual") > 0)
    return (rows.filter(F.col("is_revenue") & positive & F.col("month").isNotNull())
            .select(*by, "year", "month").distinct())


def flag_realized(rows: DataFrame, realized: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``realized``: the row's (year, month) is a realised month.

    ``realized`` holds at most one row per calendar month of the ledger's
    span -- its size does not grow with the volume of postings -- so it is
    broadcast.
    """
    months = by_calendar(realized.select(*by, "year", "month", F.lit(True).alias("realized")), by)
    return (rows.join(months, [*by, "year", "month"], "left")
            .select(*rows.columns, F.coalesce(F.col("realized"), F.lit(False)).alias("realized")))


def comparable_from(rows: DataFrame, realized: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows (postings or cells) whose (year, month) is realised."""
    months = by_calendar(realized.select(*by, "year", "month"), by)
    return rows.join(months, [*by, "year", "month"], "left_semi").select(*rows.columns)
