"""Copies of a posting count once, and only sheet blocks that hold copies are shuffled."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from budgetlens.operators import quality
from budgetlens.operators.prepare import distinct_postings
from budgetlens.sources.tables import LEDGER_SCHEMA

AT = dt.datetime(2025, 1, 5)


def _rows(file: str, numbers) -> list[tuple]:
    return [(file, n, n % 5 or None, 2025, 1, "10-ENERGIA", Decimal(n % 7), None, AT) for n in numbers]


@pytest.fixture()
def reloaded(spark):
    """Sheet a twice in part, sheet b once; made up for the test."""
    rows = _rows("a.xlsx", range(2, 300)) + _rows("b.xlsx", range(2, 300)) + _rows("a.xlsx", range(60, 70))
    return spark.createDataFrame(rows, LEDGER_SCHEMA).repartition(5)


@pytest.mark.parametrize("broadcast_max_rows", [0, 2_000_000])
def test_every_sheet_row_stays_once(reloaded, broadcast_max_rows):
    got = distinct_postings(reloaded, broadcast_max_rows)
    expected = _rows("a.xlsx", range(2, 300)) + _rows("b.xlsx", range(2, 300))
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == sorted(expected, key=lambda r: r[:2])


def test_a_ledger_without_copies_is_not_shuffled(spark):
    ledger = spark.createDataFrame(_rows("a.xlsx", range(2, 300)), LEDGER_SCHEMA)
    assert "Exchange" not in distinct_postings(ledger)._jdf.queryExecution().toString()


def test_quality_profile_counts_copies(reloaded):
    row = quality.ledger_quality_profile(reloaded).first()
    assert (row["loaded_rows"], row["postings"], row["reloaded_rows"]) == (606, 596, 10)


def test_quality_profile_shuffles_no_postings(spark):
    ledger = spark.createDataFrame(_rows("a.xlsx", range(2, 300)), LEDGER_SCHEMA)
    plan = quality.ledger_quality_profile(ledger)._jdf.queryExecution().toString()
    assert "hashpartitioning(year" in plan and "hashpartitioning(src_file" not in plan


def test_only_values_that_occur_again_are_grouped(spark):
    """Rows 2 and 37 have equal values; row 2 comes in two sheets."""
    ledger = spark.createDataFrame(_rows("a.xlsx", range(2, 38)) + _rows("b.xlsx", [2]), LEDGER_SCHEMA)
    groups = quality.repeated_value_postings(ledger)
    assert [(r["branch_id"], r["copies"], r["files"]) for r in groups.collect()] == [(2, 3, 2)]
    assert "LeftSemi" in groups._jdf.queryExecution().toString()
