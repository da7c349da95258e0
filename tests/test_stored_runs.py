"""What reruns, stopped runs and repeated deliveries leave behind."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest

from budgetlens.plans import export
from budgetlens.sources import sinks
from budgetlens.sources.tables import LANDED_SCHEMA
from test_ingest_and_export import make_workbook
from test_reviews import directory_of, ledger_of

SALES = "01-VENDAS DE MERCADORIAS"


def new_root():
    return tempfile.mkdtemp(prefix="stored-runs-")


def sheet(headers, *rows):
    """A workbook with text cells; its content is made up for the test."""
    lines = ["".join(f'<c t="inlineStr"><is><t>{"" if v is None else v}</t></is></c>' for v in row) for row in (headers, *rows)]
    return make_workbook("".join(f'<row r="{k}">{line}</row>' for k, line in enumerate(lines, 1)), ["a", "bcd"])


def landed_of(spark, files, day=1):
    time = dt.datetime(2026, 12, day)
    return spark.createDataFrame([(p, p.rsplit("/", 1)[1], time, len(c), c) for p, c in files.items()], LANDED_SCHEMA)


def test_a_section_that_became_empty_keeps_no_rows(spark):
    root, directory = new_root(), directory_of(spark, [(1, "A", "SUL", "Ana")])
    rows = [(1, 2024, 1, SALES, 10, 9), (1, 2024, 1, "rent", 4, 4), (1, 2025, 1, SALES, 20, 9), (1, 2025, 1, "rent", 5, 4)]
    export.refresh_tables(ledger_of(spark, rows), directory, root, [2025])
    groups = sinks.read_report_table(spark, root, "expense_group_summary")
    assert {r.year: r.expense_actual for r in groups.collect()} == {2024: 4.0, 2025: 5.0}
    counts = export.refresh_tables(ledger_of(spark, rows[:3]), directory, root, [2025])
    assert {r.year for r in counts.collect()} == {2025}
    assert [r.year for r in sinks.read_report_table(spark, root, "expense_group_summary").collect()] == [2024]
    assert sorted(r.year for r in sinks.read_report_table(spark, root, "branch_summary").collect()) == [2024, 2025]
    moved = directory_of(spark, [(1, "A", "NORTE", "Ana")])
    assert {r.year for r in export.refresh_tables(ledger_of(spark, rows), moved, root, []).collect()} == {2024, 2025}
    invalid = ledger_of(spark, [(1, 2025, 1, "rent", 5, 4)])
    with pytest.raises(export.ExportError):
        export.refresh_tables(invalid, moved, root, [2025])
    assert sinks.read_report_table(spark, root, "year_kpis").count() == 2
