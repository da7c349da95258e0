"""Streaming jobs keep their state on disk and leave the session's settings as they were."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from budgetlens.operators.prepare import branch_lookup, latest_branch_record
from budgetlens.sources.tables import DIRECTORY_SCHEMA, LEDGER_SCHEMA
from budgetlens.streaming import ledger_stream as LS


def test_keys_of_loaded_postings_are_kept_on_disk(spark, tmp_path):
    row = ("a.xlsx", 2, 1, 2025, 1, "10-ENERGIA", None, None, dt.datetime(2025, 1, 5))  # made up for the test
    spark.createDataFrame([row, row], LEDGER_SCHEMA).write.parquet(str(tmp_path / "in"))
    before = spark.conf.get(LS.STATE_STORE, None)
    stream = LS.distinct_posting_stream(LS.read_ledger_stream(spark, str(tmp_path / "in")))
    LS.start_ingest(stream, str(tmp_path / "out"), str(tmp_path / "state")).awaitTermination()
    assert spark.read.parquet(str(tmp_path / "out")).count() == 1
    assert "RocksDBStateStoreProvider" in (tmp_path / "state" / "offsets" / "0").read_text()
    assert spark.conf.get(LS.STATE_STORE, None) == before


def test_live_totals_count_a_posting_once(spark, tmp_path):
    """Row 2 comes twice in the first file and again in the second, beside a new row of its block; made up."""
    def rows(*numbers):
        return [("a.xlsx", n, 1, 2025, 1, "10-ENERGIA", Decimal(n), None, dt.datetime(2025, 1, 5)) for n in numbers]

    def run():
        stream = LS.read_ledger_stream(spark, str(tmp_path / "in"))
        LS.start_changelog(stream, totals, F.sum, ["month"], *[str(tmp_path / f) for f in ("out", "seen", "state")]
                           ).awaitTermination()
        changes = spark.read.parquet(str(tmp_path / "out"))
        return [tuple(r) for r in LS.current_rows(changes, ["month"]).collect()], changes.count()

    def totals(postings):
        return postings.groupBy("month").agg(F.sum("actual").alias("actual"), F.count("*").alias("postings"))

    results = []
    for numbers in [(2, 2, 3), (2, 4), (3, 4)]:
        spark.createDataFrame(rows(*numbers), LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        results.append(run())
    assert results == [([(1, Decimal(5), 2)], 1), ([(1, Decimal(9), 3)], 2), ([(1, Decimal(9), 3)], 2)]


def test_a_realised_month_is_announced_once(spark, tmp_path):
    """A second sale of the month, loaded later, changes nothing; made up for the test."""
    lookup = branch_lookup(latest_branch_record(spark.createDataFrame(
        [(1, 1, "F1", "Loja", "SUL", None, None, None, None)], DIRECTORY_SCHEMA)))
    folders = [str(tmp_path / f) for f in ("out", "seen", "state")]
    for day in (5, 6):
        row = (f"{day}.xlsx", 2, 1, 2025, 1, "01-VENDAS DE MERCADORIAS", Decimal(9), None, dt.datetime(2025, 2, day))
        spark.createDataFrame([row], LEDGER_SCHEMA).write.mode("append").parquet(str(tmp_path / "in"))
        LS.start_changelog(LS.read_ledger_stream(spark, str(tmp_path / "in")), lambda p: LS.first_realized(p, lookup),
                           F.min, ["year", "month"], *folders).awaitTermination()
    assert [r["first"]["src_file"] for r in spark.read.parquet(folders[0]).collect()] == ["5.xlsx"]


def test_only_sales_are_looked_up_for_realised_months(spark):
    """Of a cost, a reversed sale, a sale without a month and a sale, the last can realise one; made up."""
    rows = [("a.xlsx", n, 1, 2025, month, group, Decimal(amount), None, dt.datetime(2025, 2, 5)) for n, month, group, amount in
            [(2, 1, "10-ENERGIA", 9), (3, 1, "01-VENDAS DE MERCADORIAS", -9), (4, None, "01-VENDAS DE MERCADORIAS", 9),
             (5, 1, "01-Vendas de Mercadorias ", 9)]]
    assert [r["src_row"] for r in LS.sales(spark.createDataFrame(rows, LEDGER_SCHEMA)).collect()] == [5]
