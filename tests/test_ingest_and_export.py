"""Workbook decoding on generated XLSX files, and the JSON document round trip."""

from __future__ import annotations

import datetime as dt
import io
import json
import os
import tempfile
import zipfile

import pytest
from budgetlens.plans import export
from budgetlens.plans.report import ReportPlan
from budgetlens.sources.tables import LANDED_SCHEMA
from table_checks import data_dir

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
PKG = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'


def make_workbook(rows_xml: str, shared: list[str], sheet_part: str = "worksheets/sheet7.xml"):
    """An XLSX package whose first sheet is stored under an unusual part name.

    The workbook content is made up for the test.
    """
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {MAIN} {REL}><sheets>'
                   '<sheet name="Dados" sheetId="1" r:id="rId9"/>'
                   '<sheet name="Resumo" sheetId="2" r:id="rId2"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships {PKG}>'
                   f'<Relationship Id="rId2" Target="worksheets/sheet1.xml"/>'
                   f'<Relationship Id="rId9" Target="{sheet_part}"/></Relationships>')
        sst = "".join(f"<si><t>{s}</t></si>" for s in shared[:-1])
        # The last shared string is rich text split over two runs.
        sst += f"<si><r><t>{shared[-1][:3]}</t></r><r><t>{shared[-1][3:]}</t></r>" \
               "<rPh><t>x</t></rPh></si>"
        z.writestr("xl/sharedStrings.xml", f"<sst {MAIN}>{sst}</sst>")
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {MAIN}><sheetData><row r="1">'
                   '<c r="A1" t="inlineStr"><is><t>RESUMO</t></is></c></row></sheetData></worksheet>')
        z.writestr(f"xl/{sheet_part}", f"<worksheet {MAIN}><sheetData>{rows_xml}</sheetData></worksheet>")
    return buf.getvalue()


def _inline(ref, text):
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


LEDGER_SHEET = (
    # Header in a different column order, with an extra column.
    '<row r="1">' + "".join(_inline(f"{c}1", h) for c, h in zip(
        "ABCDEFG", ["GRUPO_CONTA", "ID_FILIAL", "OBSERVACAO", "ANO", "MES", "VLR_REALIZADO",
                    "VLR_PREVISAO"])) + "</row>"
    # Shared rich-text group, id written as 15.0, formula with cached value.
    '<row r="2"><c r="A2" t="s"><v>1</v></c><c r="B2"><v>15.0</v></c><c r="D2"><v>2025</v></c>'
    '<c r="E2"><v>3</v></c><c r="F2"><f>1+1</f><v>1234.5678</v></c>'
    '<c r="G2" t="inlineStr"><is><t>NULL</t></is></c></row>'
    # A fully empty stored row is skipped.
    '<row r="3"><c r="A3" t="inlineStr"><is><t></t></is></c></row>'
    # Error cell, 'N/D' text kept, skipped cells (no B and C).
    '<row r="5"><c r="A5" t="s"><v>0</v></c><c r="D5"><v>2025</v></c><c r="E5" t="e"><v>#N/A</v></c>'
    '<c r="F5"><v>-10</v></c><c r="G5" t="inlineStr"><is><t>N/D</t></is></c></row>'
)


def _landed(spark, files):
    now = dt.datetime(2026, 12, 1)
    return spark.createDataFrame(
        [(p, p.rsplit("/", 1)[1], now, len(c), c) for p, c in files], LANDED_SCHEMA)


def test_export_refuses_an_invalid_year(spark):
    from budgetlens.config import DEFAULT_CONFIG
    from budgetlens.sources import read_directory, read_ledger
    d = data_dir("sf0.001")
    plan = ReportPlan(read_ledger(spark, d), read_directory(spark, d), DEFAULT_CONFIG.with_year(1999))
    out = os.path.join(tempfile.mkdtemp(prefix="report-"), "doc")
    with pytest.raises(export.ExportError):
        export.export_document(plan, out)
    assert not os.path.exists(out)
