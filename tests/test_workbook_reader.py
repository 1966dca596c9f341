"""The workbook reader on a small hand-built workbook with every cell kind."""

from __future__ import annotations

import os
import zipfile
from collections import Counter

from pyspark.sql.types import LongType, StringType, StructField, StructType

from crosswalk.sources.workbook import decode_workbook, read_workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"

SHEET = f"""<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="{MAIN}"><sheetData>
<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="inlineStr"><is><t>Depth</t></is></c>
<c r="D1" t="s"><v>2</v></c></row>
<row r="2"><c r="A2" t="s"><v>3</v></c><c r="B2" t="inlineStr"><is><t xml:space="preserve"> - Block&#13;</t></is></c>
<c r="C2"><v>2.0</v></c><c r="D2" t="b"><v>1</v></c></row>
<row r="3"><c r="A3" t="str"><f>UPPER("ba41")</f><v>BA41</v></c><c r="C3"><v>3</v></c><c r="D3" t="e"><v>#N/A</v></c></row>
<row r="4"><c r="B4" t="s"><v>4</v></c><c r="D4" t="inlineStr"><is><t>_x0009_tab</t></is></c></row>
<row r="5"></row>
</sheetData></worksheet>"""

SHARED = f"""<?xml version="1.0" encoding="UTF-8"?><sst xmlns="{MAIN}">
<si><t>Code</t></si><si><t>Title</t></si><si><t>Leaf</t></si>
<si><r><t>8B</t></r><r><t xml:space="preserve">20</t></r></si><si><t>Stroke, unspecified</t></si></sst>"""


def build_workbook(path: str) -> None:
    """A made-up two-sheet workbook; the export sheet is listed first."""
    other = f'<?xml version="1.0"?><worksheet xmlns="{MAIN}"><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>x</t></is></c></row></sheetData></worksheet>'
    parts = {
        "xl/workbook.xml": f'<?xml version="1.0"?><workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
        '<sheet name="Export" sheetId="1" r:id="rId7"/><sheet name="Other" sheetId="2" r:id="rId1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<?xml version="1.0"?><Relationships xmlns="{PKG}">'
        '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/>'
        '<Relationship Id="rId7" Type="worksheet" Target="/xl/worksheets/data.xml"/></Relationships>',
        "xl/sharedStrings.xml": SHARED,
        "xl/worksheets/data.xml": SHEET,
        "xl/worksheets/sheet1.xml": other,
    }
    with zipfile.ZipFile(path, "w") as archive:
        for name, body in parts.items():
            archive.writestr(name, body)


def test_decode_reads_the_first_listed_sheet(scratch):
    path = os.path.join(scratch, "book.xlsx")
    build_workbook(path)
    with open(path, "rb") as f:
        rows = list(decode_workbook(f.read()))
    assert rows == [
        ["Code", "Title", "Depth", "Leaf"],
        ["8B20", " - Block\r", "2.0", "TRUE"],
        ["BA41", None, "3", None],
        [None, "Stroke, unspecified", None, "\ttab"],
        [],
    ]


def test_read_workbooks_matches_columns_by_header_and_casts(spark, scratch):
    for name in ("a.xlsx", "b.xlsx"):
        build_workbook(os.path.join(scratch, name))
    schema = StructType(
        [StructField("Title", StringType()), StructField("Depth", LongType()), StructField("Missing", StringType()),
         StructField("Code", StringType())]
    )
    got = Counter(tuple(r) for r in read_workbooks(spark, scratch, schema).collect())
    want = [(" - Block\r", 2, None, "8B20"), (None, 3, None, "BA41"), ("Stroke, unspecified", None, None, None)]
    assert got == Counter(want * 2)
