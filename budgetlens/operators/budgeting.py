"""A draft of next year's budget from past actuals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from budgetlens.functions import money, normalize_key, round2

PAIR = ("branch_id", "account_group")


def budget_draft(scoped: DataFrame, realized: DataFrame) -> DataFrame:
    """Per branch, account group and month, the amount to expect next year beside the one submitted.

    The year drafted follows the latest with a realised month. Pairs of branch and normalised group
    with an amount in that latest year get twelve months. The level is the mean of the last twelve
    realised months; each month moves it by how far the same month lay from its year's mean, on
    average, with less weight the fewer years tell. Months without a posting count as 0 from the
    pair's first year on. The draft keeps the sign of its level, and budgets do not enter it.
    """
    months = sorted(map(tuple, realized.filter(F.col("month").between(1, 12)).select("year", "month").collect()))
    if not months:
        return scoped.sparkSession.createDataFrame([], (
            "branch_id bigint, account_group string, year int, month int, drafted_budget double, submitted_budget double"))
    latest = months[-1][0]
    rows = (scoped.filter(F.col("month").between(1, 12) & F.col("account_group").isNotNull())
            .withColumn("account_group", normalize_key("account_group")))
    cells = rows.groupBy(*PAIR, "year", "month").agg(
        F.sum("actual").alias("actual"), F.sum("budget").alias("budget"),
        F.coalesce(F.bool_or(F.col("actual") != 0), F.lit(False)).alias("spent")).checkpoint()

    # The realised months are those of a calendar, a few for each year of the ledger.
    calendar = F.array(*[F.struct(F.lit(y).alias("year"), F.lit(m).alias("month"), F.lit(k >= len(months) - 12).alias("recent"))
                         for k, (y, m) in enumerate(months)])
    done = F.array(*[F.lit(m) for y, m in months if y == latest])
    in_latest = F.col("spent") & (F.col("year") == latest) & F.array_contains(done, F.col("month"))
    pairs = (cells.groupBy(*PAIR).agg(F.min(F.when(F.col("spent"), F.col("year"))).alias("begin"), F.bool_or(in_latest).alias("due"))
             .filter("due"))
    past = (pairs.select(*PAIR, "begin", F.explode(calendar).alias("at")).filter(F.col("at.year") >= F.col("begin"))
            .select(*PAIR, "at.*").join(cells.select(*PAIR, "year", "month", "actual"), [*PAIR, "year", "month"], "left")
            .withColumn("actual", money("actual")))
    pair = Window.partitionBy(*PAIR)
    seasonal = (past.withColumn("level", F.avg(F.when(F.col("recent"), F.col("actual"))).over(pair))
                .withColumn("moved", F.col("actual") - F.avg("actual").over(Window.partitionBy(*PAIR, "year")))
                .groupBy(*PAIR, "level", "month").agg((F.sum("moved") / (F.count("*") + 1)).alias("moved")))
    drafted = (seasonal.groupBy(*PAIR, "level").agg(F.map_from_entries(F.collect_list(F.struct("month", "moved"))).alias("moves"))
               .select(*PAIR, "level", "moves", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
               .withColumn("draft", F.col("level") + F.coalesce(F.try_element_at("moves", F.col("month")), F.lit(0.0))))
    kept = F.when(F.col("level") >= 0, F.greatest("draft", F.lit(0.0))).otherwise(F.least("draft", F.lit(0.0)))
    plans = cells.filter(F.col("year") == latest + 1).select(*PAIR, "month", "budget")
    return drafted.join(plans, [*PAIR, "month"], "left").select(
        *PAIR, F.lit(latest + 1).alias("year"), "month", round2(kept).alias("drafted_budget"),
        money("budget").alias("submitted_budget"))
