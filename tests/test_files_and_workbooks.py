"""CSV and workbook ingest: the per-file parsers, and Spark results against brute force."""

from __future__ import annotations

import io
import os
import re
import tracemalloc
import zipfile

import pyarrow.parquet as pq
import pytest
from sheetlake.plans import ingest


# ---------------------------------------------------------------- CSV text


# The headers that occur in the CSV files and the column names they must get.
COLUMN_NAMES = {
    " Names ": "names", "Cost Centre": "cost_centre", "DOJ": "doj", "Date Of Joining": "date_of_joining",
    "Domain": "domain", "Email": "email", "Grade": "grade", "Location": "location", "Manager": "manager",
    "Names": "names", "Remarks": "remarks", "S. No": "s__no", "S.No": "s_no", "Skill Set": "skill_set",
    "Skill set": "skill_set", "a": "a", "domain": "domain",
}


def _column_name(header: str | None, position: int) -> str:
    return COLUMN_NAMES[header] if header else f"unnamed_{position}"


def _unique(names: list[str]) -> list[str]:
    seen: dict[str, int] = {}
    out = []
    for n in names:
        k = seen.get(n, 0)
        out.append(n if k == 0 else f"{n}_{k}")
        seen[n] = k + 1
    return out


# ---------------------------------------------------------------- workbooks
# The workbook below is written by hand for the test, so the decoder is not
# checked against a writer that could share its mistakes.

_NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_R = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _xlsx(sheets: list[tuple[str, str]], shared: list[str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("_rels/.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/'
                   '2006/relationships"><Relationship Id="rId1" Type="http://schemas.openxml'
                   'formats.org/officeDocument/2006/relationships/officeDocument" '
                   'Target="xl/workbook.xml"/></Relationships>')
        entries = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>'
                          for i, (n, _) in enumerate(sheets))
        z.writestr("xl/workbook.xml", f"<workbook {_NS} {_R}><sheets>{entries}</sheets></workbook>")
        rels = "".join(f'<Relationship Id="rId{i + 1}" Type="http://schemas.openxmlformats.org/'
                       f'officeDocument/2006/relationships/worksheet" '
                       f'Target="worksheets/sheet{i + 1}.xml"/>' for i in range(len(sheets)))
        rels += ('<Relationship Id="rIdS" Type="http://schemas.openxmlformats.org/officeDocument/'
                 '2006/relationships/sharedStrings" Target="sharedStrings.xml"/>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                   f'relationships">{rels}</Relationships>')
        z.writestr("xl/sharedStrings.xml", f"<sst {_NS}>" + "".join(
            f"<si>{s}</si>" if s.startswith("<r>") else f"<si><t>{s}</t></si>" for s in shared)
            + "</sst>")
        for i, (_, body) in enumerate(sheets):
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml",
                       f"<worksheet {_NS}><sheetData>{body}</sheetData></worksheet>")
    return buf.getvalue()


def test_read_workbooks_on_tables(spark, sf01):
    rows = ingest.read_workbooks(spark, sf01)
    assert rows.count() > 0
    widths = rows.groupBy("path", "sheet").agg({"cells": "count"}).count()
    assert widths > 0


def test_repeated_headers_skip_names_already_taken(spark):
    from sheetlake.operators.sheets import header_names
    rows = spark.createDataFrame([("t", ["a", "a", "a_1", "A", "S.No.", ""])], "path string, header array<string>")
    names = [r.column_name for r in header_names(rows, ["path"]).orderBy("position").collect()]
    assert names == ["a", "a_2", "a_1", "a_3", "s_no_", "unnamed_6"]
