"""Cases with known answers: damaged workbooks, late deliveries, and the models' special cases."""

from __future__ import annotations

import datetime
import io
import random
import zipfile

from pyspark.sql import functions as F

from budgetlens.operators import models, sampling
from budgetlens.plans import export
from budgetlens.sources.tables import LEDGER_SCHEMA
from budgetlens.streaming import ledger_stream

CELLS = "year int, branch_id long, month int, is_revenue boolean, actual decimal(18,4), budget decimal(18,4)"


def cells(spark, rows):
    from decimal import Decimal
    return spark.createDataFrame([(*r[:4], *[None if v is None else Decimal(v) for v in r[4:]]) for r in rows], CELLS)


def realized(spark, months):
    return spark.createDataFrame([(2025, m) for m in months], "year int, month int")


def test_a_workbook_delivered_years_late_is_kept(spark, tmp_path):
    def deliver(name, when):
        row = (name, 2, 1, when.year, 1, "g", None, None, when)
        names = [f.name for f in LEDGER_SCHEMA]
        by_name = dict(zip(["src_file", "src_row", "branch_id", "year", "month", "account_group", "actual", "budget",
                            "loaded_at"], row))
        spark.createDataFrame([tuple(by_name[n] for n in names)], LEDGER_SCHEMA).write.mode("append").parquet(
            str(tmp_path / "in"))

    for step, (name, year) in enumerate([("new", 2026), ("old", 2023), ("new", 2026)]):
        deliver(name, datetime.datetime(year, 1, 5))
        stream = ledger_stream.distinct_posting_stream(ledger_stream.read_ledger_stream(spark, str(tmp_path / "in")))
        ledger_stream.start_ingest(stream, str(tmp_path / "out"), str(tmp_path / "state")).awaitTermination()
    assert sorted(r.src_file for r in spark.read.parquet(str(tmp_path / "out")).collect()) == ["new", "old"]


def test_forecast_of_a_branch_without_budget(spark):
    rows = cells(spark, [(2025, 1, m, True, 100, None) for m in (1, 2, 3)])
    assert models.revenue_forecast(rows, realized(spark, (1, 2, 3))).first().forecast_revenue == 1200


def test_a_missing_actual_keeps_its_budget(spark):
    rows = cells(spark, [(2025, 1, 1, False, 110, 100), (2025, 1, 2, False, None, 500)])
    risk = models.budget_overrun_risk(rows, realized(spark, (1, 2))).first()
    assert risk.variance_to_date == -490 and risk.overrun_probability < 0.5


def test_an_outlier_among_equal_peers_is_flagged(spark):
    rows = spark.range(10).select(
        F.lit("f").alias("src_file"), F.col("id").alias("src_row"), F.lit(1).alias("branch_id"), F.lit(2025).alias("year"),
        F.lit(1).alias("month"), F.lit("g").alias("account_group"), F.lit(False).alias("is_revenue"),
        F.when(F.col("id") == 3, 1_000_000).otherwise(100).cast("decimal(18,4)").alias("actual"))
    flagged = models.expense_anomaly_scores(rows).filter("is_anomaly").collect()
    assert [r.src_row for r in flagged] == [3]


def test_directory_fingerprint_sees_a_value_moved_to_another_column(spark):
    def of(*row):
        return export.directory_fingerprint(spark.createDataFrame([row], "a string, b string")).first()
    assert of("x", None) != of(None, "x") and of("x", None) == of("x", None)


def test_audit_sample_is_repeatable_only_with_a_seed(spark):
    rows = spark.range(2000).select(F.lit("f").alias("src_file"), F.col("id").alias("src_row"), F.lit("a").alias("auditor"))

    def drawn(seed=None):
        return {r.src_row for r in sampling.audit_sample(rows, seed=seed).collect()}
    assert drawn(3) == drawn(3) and drawn() != drawn()
