"""Reviews before and after a report: what a new directory changes, split labels, section gaps."""

from __future__ import annotations

import unicodedata
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from budgetlens.config import DEFAULT_CONFIG, ReportConfig
from budgetlens.functions import money, normalize_key
from budgetlens.operators.base import comparable_from
from budgetlens.operators.prepare import (
    attach_branch, distinct_postings, exclusion_flags, latest_branch_record, revenue_flag,
)

COMPARED = ("region", "auditor", "excluded")


def directory_impact(ledger: DataFrame, directory: DataFrame, upserted: DataFrame,
                     cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Branches with postings whose region, auditor or exclusion differs under the ``upserted``
    directory (one row per branch), with their revenue of all years.

    Text is compared as it is, after the report's defaults; nothing is written.
    """
    revenue = F.when(F.col("year").isNotNull() & revenue_flag("account_group", cfg), F.col("actual"))
    postings = ledger.filter(F.col("branch_id").isNotNull()).select(
        "src_file", "src_row", "branch_id", "year", "account_group", "actual")
    rows = distinct_postings(postings).groupBy("branch_id").agg(money(F.sum(revenue)).alias("revenue_actual"))
    for when, dim in (("before", latest_branch_record(directory)), ("after", upserted)):
        known = exclusion_flags(attach_branch(rows, dim, cfg), cfg)
        known = known.withColumn("excluded", F.col("by_code") | F.col("by_region"))
        rows = known.select(*rows.columns, *[F.col(c).alias(f"{c}_{when}") for c in COMPARED])
    same = [F.col(f"{c}_before").eqNullSafe(F.col(f"{c}_after")) for c in COMPARED]
    return rows.filter(~reduce(lambda a, b: a & b, same)).select(
        "branch_id", *[f"{c}_{when}" for c in COMPARED for when in ("before", "after")], "revenue_actual")


@F.arrow_udf(StringType())
def composed(text: pa.Array) -> pa.Array:
    """Text in Unicode's composed form, so that an accent is part of its letter (NFC)."""
    return pa.array([None if t is None else unicodedata.normalize("NFC", t) for t in text.to_pylist()], "string")


def label_variants(cells: DataFrame) -> DataFrame:
    """Spellings of one expense group, region or auditor that differ only in accents' composition,
    white space or case: ``attribute``, ``label``, ``main_label`` (the most frequent) and ``postings``.

    Only the different labels are composed, normalised and compared, never the postings.
    """
    wanted = {"account_group": ~F.col("is_revenue") & F.col("account_group").isNotNull(),
              "region": F.lit(True), "auditor": F.lit(True)}
    named = F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("label"), keep.alias("keep"))
                                for a, keep in wanted.items()])).alias("x")
    labels = (cells.select(named, "postings").filter("x.keep").groupBy("x.attribute", "x.label")
              .agg(F.sum("postings").cast("bigint").alias("postings")))
    key = F.regexp_replace(normalize_key(composed("label")), r"(?U)[\s\x{1C}-\x{1F}]+", " ")
    spellings = Window.partitionBy("attribute", "key")
    return (labels.withColumn("key", key)
            .withColumn("main_label", F.first("label").over(spellings.orderBy(F.desc("postings"), "label")))
            .withColumn("spellings", F.count("*").over(spellings)).filter("spellings > 1")
            .select("attribute", "label", "main_label", "postings"))


def section_gaps(years: DataFrame, cells: DataFrame, realized: DataFrame) -> DataFrame:
    """What each report section leaves out of its period, per year: postings, revenue and expense.

    A section drops keys without revenue or expense rows, or without a value. The same sums per key
    that make the section, for the keys that it drops, are its gap.
    """
    comparable = comparable_from(cells, realized)
    expense = comparable.filter(~F.col("is_revenue"))
    both, revenue = F.col("has_rev") & F.col("has_exp"), F.col("has_rev")
    month, group = F.col("month").isNotNull(), F.col("account_group").isNotNull()
    sections = {
        "branch_summary": (comparable, ["branch_id"], revenue),
        "monthly_summary": (cells, ["month"], month & both),
        "branch_month_summary": (cells, ["branch_id", "month"], month),
        "region_summary": (comparable, ["region"], both),
        "auditor_summary": (comparable, ["auditor"], both),
        "expense_group_summary": (expense, ["account_group"], group),
        "branch_expense_groups": (expense, ["branch_id", "account_group"], group),
    }
    rev = F.col("is_revenue")

    def gap(name: str) -> DataFrame:
        rows, keys, kept = sections[name]
        return (rows.groupBy("year", *keys).agg(
            F.sum("postings").alias("postings"), F.sum(F.when(rev, F.col("actual"))).alias("revenue_actual"),
            F.sum(F.when(~rev, F.col("actual"))).alias("expense_actual"),
            F.bool_or(rev).alias("has_rev"), F.bool_or(~rev).alias("has_exp"))
            .filter(~kept).select("year", F.lit(name).alias("section"), "postings", "revenue_actual", "expense_actual"))

    gaps = reduce(DataFrame.unionAll, map(gap, sections)).groupBy("year", "section").agg(
        *[F.sum(c).alias(c) for c in ("postings", "revenue_actual", "expense_actual")])
    every = years.select("year", F.explode(F.array(*map(F.lit, sections))).alias("section"))
    return every.join(gaps, ["year", "section"], "left").select(
        "year", "section", F.coalesce("postings", F.lit(0)).cast("bigint").alias("postings"),
        money("revenue_actual").alias("revenue_actual"), money("expense_actual").alias("expense_actual"))
