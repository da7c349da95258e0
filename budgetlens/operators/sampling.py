"""Approximate aggregates and the audit sample.

The approximations use Spark's mergeable sketches (HyperLogLog++ for distinct
counts, the Greenwald-Khanna summary for quantiles), so they aggregate
map-side and never gather a group in one task.

The audit sample draws exactly ``max(1, ceil(rate * k))`` postings per
auditor uniformly without replacement, without sorting any auditor's
postings in one task: every posting gets a uniform key ``u`` from a seeded hash of its id; the
wanted count's quantile ``p = m / k`` is bracketed by a band
``[lo, hi)`` a few standard deviations wide; postings below ``lo`` are all
taken, and only the band's few rows are ranked to take the rest.  Should a
band miss (vanishingly unlikely), it is widened and the draw repeated.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from budgetlens.operators.prepare import sized_broadcast


def approx_branches_per_month(scoped: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct branches per (year, month 1..12) with postings in scope."""
    rows = scoped.filter(F.col("month").between(1, 12))
    return rows.groupBy("year", "month").agg(
        F.approx_count_distinct("branch_id", rsd).cast("double").alias("branches_estimate"))


def approx_expense_pct_quantiles(branches: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of branch expense ratios per year."""
    q = F.percentile_approx("expense_pct", [0.5, 0.9], accuracy)
    return (branches.groupBy("year").agg(q.alias("q"))
            .select("year", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def frequent_expense_groups(comparable: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Raw expense groups carrying at least ``min_share`` of a year's comparable expense postings.

    Works on postings or on cells (whose ``postings`` column counts them).
    The per-(year, group) counts are exact: after map-side partial
    aggregation they form a table of years x groups, far smaller than any
    sketch would need to be for the same guarantee.
    """
    n = F.col("postings") if "postings" in comparable.columns else F.lit(1)
    rows = comparable.filter(~F.col("is_revenue") & F.col("account_group").isNotNull())
    counts = rows.groupBy("year", "account_group").agg(F.sum(n).alias("c"))
    per_year = counts.groupBy("year").agg(F.sum("c").alias("n"))
    share = F.col("c") / F.col("n")
    return (counts.join(per_year, "year")
            .select("year", "account_group", share.cast("double").alias("share_estimate"))
            .filter(F.col("share_estimate") >= F.lit(min_share)))


def _band(k, m, width: float):
    p = m / k
    d = F.lit(width) * F.sqrt(p * (1 - p) / k) + F.lit(2.0) / k
    return F.greatest(F.lit(0.0), p - d), F.least(F.lit(1.0), p + d)


def uniform_key(seed: int, *cols: str) -> F.Column:
    """A uniform number in [0, 1) derived from a seeded hash of ``cols``.

    Unlike ``rand()``, it does not depend on row order or partitioning, so
    every recomputation of a plan (and every retried task) sees the same keys.
    """
    bits = F.xxhash64(F.lit(seed), *cols).bitwiseAND(F.lit((1 << 53) - 1))
    return bits.cast("double") / F.lit(float(1 << 53))


def audit_sample(expense_rows: DataFrame, group: str = "auditor", rate: float = 0.01,
                 seed: int | None = None, keys: tuple[str, ...] = ("src_file", "src_row"),
                 width: float = 6.0, broadcast_max_rows: int = 2_000_000) -> DataFrame:
    """Exactly ``max(1, ceil(rate * k))`` uniformly drawn rows per value of ``group``.

    ``expense_rows`` must hold one row per posting, identified by ``keys``;
    ``seed`` repeats a draw, and without one every call draws anew, so nobody can
    tell beforehand which postings will be checked.
    """
    seed = secrets.randbits(62) if seed is None else seed
    keyed = expense_rows.withColumn("_u", uniform_key(seed, *keys))
    # The postings are read twice: to count each group, and to pick the few that may be drawn.
    sizes = keyed.groupBy(group).agg(F.count(F.lit(1)).cast("double").alias("_k")).checkpoint()
    wanted = F.greatest(F.lit(1.0), F.ceil(F.col("_k") * rate))
    below = F.col("_u") < F.col("_lo")
    while True:
        lo, hi = _band(F.col("_k"), wanted, width)
        bounds = sized_broadcast(sizes.select(group, wanted.alias("_m"), lo.alias("_lo"), hi.alias("_hi")),
                                 broadcast_max_rows)
        near = keyed.join(bounds, group).filter(below | (F.col("_u") < F.col("_hi"))).checkpoint()
        found = near.groupBy(group).agg(F.count(F.when(below, 1)).alias("_below"), F.count(F.lit(1)).alias("_near"))
        check = bounds.join(found, group, "left").select(
            group, "_m", F.coalesce("_below", F.lit(0)).alias("_below"), F.coalesce("_near", F.lit(0)).alias("_near"))
        misses = check.filter(F.col(group).isNotNull() & (
            (F.col("_below") > F.col("_m")) | (F.col("_near") < F.col("_m"))))
        if misses.isEmpty():
            break
        width *= 2
    need = sized_broadcast(check.select(group, (F.col("_m") - F.col("_below")).alias("_need")),
                           broadcast_max_rows)
    w = Window.partitionBy(group).orderBy("_u")
    band_rows = (near.filter(~below).join(need, group)
                 .withColumn("_r", F.row_number().over(w))
                 .filter(F.col("_r") <= F.col("_need")))
    cols = expense_rows.columns
    return near.filter(below).select(*cols).unionByName(band_rows.select(*cols))
