"""Forward-looking and statistical views: forecast, overrun risk, anomalies, clusters.

All of them start from the in-scope cells or postings and use Spark
aggregations (sums, sketch-based medians) or MLlib; nothing is collected but
the list of years and of account groups, both bounded by the calendar and the
chart of accounts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from budgetlens.functions import money, normalize_key, round2
from budgetlens.operators.base import flag_realized
from budgetlens.operators.prepare import sized_broadcast

# Scale that makes the median absolute deviation a standard-deviation estimate.
MAD_SCALE = 1.4826
# The same for the mean absolute deviation, used where most peers are equal.
MEAN_DEVIATION_SCALE = 1.2533
# Robust z-score above which a posting is flagged for review.
ANOMALY_THRESHOLD = 3.5
# Postings equal in all of these are compared with each other.
PEER_KEYS = ("branch_id", "account_group", "month")


def _months(cells: DataFrame, realized: DataFrame) -> DataFrame:
    return flag_realized(cells.filter(F.col("month").between(1, 12)), realized)


def revenue_forecast(cells: DataFrame, realized: DataFrame) -> DataFrame:
    """Full-year revenue outlook per year and branch.

    Realised months contribute their actuals; each remaining month its budget
    scaled by the branch's run rate (actual over budget in the realised
    months), or the plain budget when there is no budget to compare with. A
    branch without any budget is expected to go on as in its posted months.
    """
    rev = _months(cells, realized).filter("is_revenue")
    real = F.col("realized")
    s = rev.groupBy("year", "branch_id").agg(
        F.coalesce(F.sum(F.when(real, F.col("actual"))), F.lit(0)).alias("_a"),
        F.coalesce(F.sum(F.when(real, F.col("budget"))), F.lit(0)).alias("_b"),
        F.coalesce(F.sum(F.when(~real, F.col("budget"))), F.lit(0)).alias("_rest"),
        F.coalesce(F.sum("budget"), F.lit(0)).alias("_year"),
        F.count_distinct(F.when(real, F.col("month"))).alias("realized_months"))
    a, b, rest = (F.col(c).cast("double") for c in ("_a", "_b", "_rest"))
    rate = F.when(b != 0, a / b)
    posted = F.col("realized_months")
    forecast = (F.when((F.col("_year") == 0) & (posted > 0), a * 12 / posted)
                .otherwise(a + rest * F.coalesce(rate, F.lit(1.0))))
    return s.select(
        "year", "branch_id", F.col("realized_months").cast("int").alias("realized_months"),
        money("_a").alias("revenue_actual_to_date"), money("_b").alias("revenue_budget_to_date"),
        money("_rest").alias("remaining_budget"), rate.alias("run_rate"),
        round2(forecast).alias("forecast_revenue"), money("_year").alias("revenue_budget_year"),
        round2(F.when(F.col("_year") != 0, (forecast / F.col("_year").cast("double") - 1) * 100))
        .alias("forecast_vs_budget_pct"))


def normal_cdf(x: F.Column) -> F.Column:
    """Standard normal CDF from the Abramowitz-Stegun erf approximation (error < 1.5e-7)."""
    z = F.abs(x) / F.lit(2 ** 0.5)
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(0.3275911) * z)
    # Coefficients of the erf approximation 7.1.26.
    a1, a2, a3, a4, a5 = 0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429
    poly = t * (F.lit(a1) + t * (F.lit(a2) + t * (F.lit(a3) + t * (F.lit(a4) + t * F.lit(a5)))))
    erf = F.lit(1.0) - poly * F.exp(-z * z)
    return F.when(x >= 0, (F.lit(1.0) + erf) / 2).otherwise((F.lit(1.0) - erf) / 2)


def budget_overrun_risk(cells: DataFrame, realized: DataFrame) -> DataFrame:
    """Probability that a branch's full-year expense exceeds its budget.

    Monthly expense variances (actual minus budget) of the realised months
    give a mean and spread; the months still to come are modelled as
    independent draws, so the full-year variance is normal with mean
    ``so_far + r * mean`` and deviation ``sd * sqrt(r)``.  A branch with no
    expense in a realised month has 0 months posted and a null probability.
    """
    done = realized.filter(F.col("month").between(1, 12))
    exp = flag_realized(cells.filter(~F.col("is_revenue")), done)
    monthly = exp.groupBy("year", "branch_id", "month").agg(
        F.sum(F.when(
            F.col("realized"), F.coalesce("actual", F.lit(0)) - F.coalesce("budget", F.lit(0)))).alias("_v"))
    year_months = done.groupBy("year").agg(F.count(F.lit(1)).alias("_done"))
    # Months that are not realised have a null variance, which the aggregates skip.
    s = (monthly.groupBy("year", "branch_id").agg(
        F.sum("_v").cast("double").alias("variance_to_date"),
        F.avg(F.col("_v").cast("double")).alias("_mu"),
        F.stddev_samp(F.col("_v").cast("double")).alias("_sd"),
        F.count("_v").alias("months_posted"))
        .join(F.broadcast(year_months), "year", "left"))
    r = (F.lit(12) - F.coalesce("_done", F.lit(0))).cast("double")
    mean = F.col("variance_to_date") + r * F.col("_mu")
    sd = F.coalesce(F.col("_sd"), F.lit(0.0)) * F.sqrt(r)
    prob = F.when(F.col("months_posted") > 0, F.when(sd > 0, normal_cdf(mean / sd))
                  .otherwise(F.when(mean > 0, 1.0).otherwise(0.0)))
    return s.select("year", "branch_id", F.col("months_posted").cast("int").alias("months_posted"),
                    round2("variance_to_date").alias("variance_to_date"),
                    round2(mean).alias("expected_year_variance"),
                    F.round(prob, 4).alias("overrun_probability"))


def _with_peers(rows: DataFrame, stats: DataFrame, broadcast_max_rows: int, how: str = "inner") -> DataFrame:
    """``rows`` with the ``stats`` of their peer group; a null key matches a null key."""
    side = stats.withColumnsRenamed({k: f"_{k}" for k in PEER_KEYS})
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in PEER_KEYS]
    return (rows.join(sized_broadcast(side, broadcast_max_rows), same, how)
            .drop(*[f"_{k}" for k in PEER_KEYS]))


def _ranked_peers(rows: DataFrame) -> DataFrame:
    """``rows`` with the exact statistics of their peers, which one task sorts."""
    peers = Window.partitionBy(*PEER_KEYS)
    middle = F.ceil(F.col("peer_postings") / 2)

    def median(df: DataFrame, value: str, name: str) -> DataFrame:
        placed = df.withColumn("_place", F.row_number().over(peers.orderBy(F.col(value).asc_nulls_last())))
        return placed.withColumn(name, F.max(F.when(F.col("_place") == middle, F.col(value))).over(peers))

    centred = median(rows.withColumn("peer_postings", F.count("_x").over(peers)), "_x", "peer_median")
    away = centred.withColumn("_away", F.abs(F.col("_x") - F.col("peer_median")))
    return median(away, "_away", "peer_mad").withColumn("_mean_deviation", F.avg("_away").over(peers))


def _sketched_peers(rows: DataFrame, broadcast_max_rows: int) -> DataFrame:
    """``rows`` with the statistics of their peers from mergeable sketches, which many tasks share."""
    centre = rows.groupBy(*PEER_KEYS).agg(F.percentile_approx("_x", 0.5, 10_000).alias("peer_median"),
                                          F.count("_x").alias("peer_postings"))
    away = _with_peers(rows, centre, broadcast_max_rows).withColumn("_away", F.abs(F.col("_x") - F.col("peer_median")))
    spread = away.groupBy(*PEER_KEYS).agg(F.percentile_approx("_away", 0.5, 10_000).alias("peer_mad"),
                                          F.avg("_away").alias("_mean_deviation"))
    return _with_peers(away, spread, broadcast_max_rows)


def expense_anomaly_scores(postings: DataFrame, broadcast_max_rows: int = 2_000_000,
                           ranked_max_rows: int = 10_000) -> DataFrame:
    """Robust z-score of each expense posting against its peers.

    Peers share the branch, the raw account group and the month of the year
    (across years); postings without a group, month or branch are peers of
    each other.  The centre is the median and the scale the median absolute
    deviation.  Peers are sorted together, which is exact; groups of more than
    ``ranked_max_rows`` postings use mergeable quantile sketches instead, so a
    hot branch never lands whole in one task.  Every expense posting gets a row.
    A null or zero amount (budget-only plan rows) carries no spend: its score is
    null and it does not count as a peer.  Where most peers are equal, the mean
    absolute deviation is the scale; if all are, the score is null.
    """
    rows = postings.filter(~F.col("is_revenue")).select(
        "src_file", "src_row", "branch_id", "year", "month", "account_group", "actual",
        F.when(F.col("actual") != 0, F.col("actual").cast("double")).alias("_x"))
    large = (rows.groupBy(*PEER_KEYS).agg(F.count(F.lit(1)).alias("_rows"))
             .filter(F.col("_rows") > ranked_max_rows).drop("_rows").checkpoint())
    if large.isEmpty():
        scored = _ranked_peers(rows)
    else:
        hot = _with_peers(rows, large, broadcast_max_rows, "left_semi").checkpoint()
        sketched = _sketched_peers(hot, broadcast_max_rows)
        ranked = _ranked_peers(_with_peers(rows, large, broadcast_max_rows, "left_anti"))
        scored = ranked.select(*sketched.columns).unionAll(sketched)
    scale = (F.when(F.col("peer_mad") > 0, F.col("peer_mad") * MAD_SCALE)
             .otherwise(F.col("_mean_deviation") * MEAN_DEVIATION_SCALE))
    score = F.when(scale > 0, (F.col("_x") - F.col("peer_median")) / scale)
    return scored.select(
        "src_file", "src_row", "branch_id", "year", "month", "account_group", "actual",
        F.col("peer_postings").cast("bigint").alias("peer_postings"), "peer_median", "peer_mad",
        F.round(score, 4).alias("score"),
        F.coalesce(F.abs(score) > F.lit(ANOMALY_THRESHOLD), F.lit(False)).alias("is_anomaly"))


def expense_mix(cells: DataFrame) -> DataFrame:
    """Share of each normalised expense group in a branch's actual expense of the year.

    Expense without a group is a group of its own (null).  The shares of a
    branch whose expense is not positive in total are null.
    """
    g = cells.filter(~F.col("is_revenue")).groupBy(
        "year", "branch_id", normalize_key("account_group").alias("group")).agg(
        F.coalesce(F.sum("actual").cast("double"), F.lit(0.0)).alias("_a"))
    tot = Window.partitionBy("year", "branch_id")
    return g.withColumn("_t", F.sum("_a").over(tot)).select(
        "year", "branch_id", "group", F.when(F.col("_t") > 0, F.col("_a") / F.col("_t")).alias("share"))


def branch_expense_mix_clusters(cells: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Per year, at most ``k`` clusters of branches by their expense-group shares.

    Each branch is a vector of shares over the year's expense groups, and
    k-means clusters them.  Branches whose expense is not positive in total
    have no shares; they form the year's last cluster, with a null group and
    share.  Returns the cluster, its size, and the branch's largest group and
    share.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    if k < 2:
        raise ValueError("k must be at least 2")
    # The mix is small (branches x groups x years) and read once per year:
    # checkpointing it cuts the lineage back to the ledger for every fit.
    mix = expense_mix(cells).checkpoint(eager=True)
    top = F.max_by(F.struct("group", "share"), F.col("share"))
    outs = []
    for year in [r["year"] for r in mix.select("year").distinct().orderBy("year").collect()]:
        m = mix.filter(F.col("year") == year)
        shared, bare = m.filter("share is not null"), m.filter("share is null")
        groups = [r["group"] for r in shared.select("group").distinct().orderBy("group").collect()]
        shares = [F.sum(F.when(F.col("group").eqNullSafe(F.lit(g)), F.col("share")).otherwise(0.0))
                  .alias(f"g{i}") for i, g in enumerate(groups)]
        wide = shared.groupBy("branch_id").agg(top.alias("t"), *shares)
        n, rest = wide.count(), bare.select("branch_id").distinct()
        fitted = min(n, k if rest.isEmpty() else k - 1)
        if fitted >= 2:
            features = VectorAssembler(inputCols=[f"g{i}" for i in range(len(groups))],
                                       outputCol="features").transform(wide)
            model = KMeans(k=fitted, seed=seed, featuresCol="features",
                           predictionCol="cluster").fit(features)
            pred = model.transform(features).select("branch_id", "cluster", "t.group", "t.share")
        else:
            pred = wide.select("branch_id", F.lit(0).alias("cluster"), "t.group", "t.share")
        last = rest.select("branch_id", F.lit(fitted).alias("cluster"),
                           F.lit(None).cast("string").alias("group"),
                           F.lit(None).cast("double").alias("share"))
        outs.append(pred.unionByName(last).select(F.lit(year).cast("int").alias("year"), "*"))
    if not outs:
        return cells.sparkSession.createDataFrame(
            [], "year int, branch_id bigint, cluster int, cluster_size bigint, "
                "top_group string, top_group_share double")
    size = Window.partitionBy("year", "cluster")
    return reduce(DataFrame.unionByName, outs).select(
        "year", "branch_id", F.col("cluster").cast("int").alias("cluster"),
        F.count(F.lit(1)).over(size).cast("bigint").alias("cluster_size"),
        F.col("group").alias("top_group"), F.round("share", 4).alias("top_group_share"))
