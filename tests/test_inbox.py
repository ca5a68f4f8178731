"""Uploads made up for the test, decoded from their bytes."""

import io
import zipfile
from datetime import datetime

from sheetfold.plans.inbox import import_uploads
from sheetfold.sources.inbox import decode_uploads

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
SHEET = f"""<worksheet {MAIN}><sheetData>
<row r="2"><c r="B2" t="inlineStr"><is><t>a</t><rPh sb="0" eb="1"><t>aid</t></rPh></is></c><c><v>5E-2</v></c></row>
<row><c s="1"><v>45352</v></c><c><v>0.10000000000000001</v></c><c t="s"><v>0</v></c></row>
<row r="9"><c r="A9"/></row></sheetData></worksheet>"""


def zipped(members: dict) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return out.getvalue()


def workbook() -> bytes:
    """Sheet "second" is shown first and is empty; "first" has dates,
    numbers and cells without a position."""
    return zipped(
        {
            "xl/workbook.xml": f'<workbook {MAIN} xmlns:r="{REL}"><sheets><sheet name="second" r:id="b"/>'
            '<sheet name="first" r:id="a"/></sheets></workbook>',
            "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
            'relationships"><Relationship Id="a" Target="worksheets/s1.xml"/>'
            '<Relationship Id="b" Target="/xl/worksheets/s2.xml"/></Relationships>',
            "xl/styles.xml": f'<styleSheet {MAIN}><numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/></numFmts>'
            '<cellXfs><xf numFmtId="0"/><xf numFmtId="164"/></cellXfs></styleSheet>',
            "xl/sharedStrings.xml": f"<sst {MAIN}><si><r><t>x</t></r><r><t> y</t></r></si></sst>",
            "xl/worksheets/s1.xml": SHEET,
            "xl/worksheets/s2.xml": f"<worksheet {MAIN}><sheetData/></worksheet>",
        }
    )


def uploads(spark):
    csv = '﻿h,"a\n,b"\n\nN/A, ,\n,,\n'.encode()
    members = {"d/a.csv": csv, "b.XLSX": workbook(), "../c.csv": csv, "__MACOSX/a.csv": csv, "in.zip": b"", "old.xls": b"x"}
    rows = [
        (1, datetime(2025, 1, 1), "京东/2024-01.csv", csv),
        (2, datetime(2025, 1, 2), "box.zip", zipped(members)),
        (3, datetime(2025, 1, 3), "box.zip", zipped({"d/a.csv": "h\n1\n".encode()})),
        (4, datetime(2025, 1, 4), "box.zip", b"cut short"),
        (5, datetime(2025, 1, 5), "京东/2024-01.csv", "h\n价".encode("gbk")),
        (6, datetime(2025, 1, 6), "notes.txt", b"x"),
        (7, datetime(2025, 1, 7), "none.csv", None),
    ]
    return spark.createDataFrame(rows, "upload_id long, uploaded_at timestamp, name string, content binary")


def test_every_data_file_is_decoded(spark):
    got = {}
    for r in decode_uploads(uploads(spark)).orderBy("upload_id", "member", "sheet_idx", "row_idx").collect():
        row = "error" if r.load_error else (r.sheet, r.row_idx, r.cells)
        got.setdefault((r.upload_id, r.member), []).append(row)
    lines = [("CSV", 0, ["h", "a\n,b"]), ("CSV", 1, ["N/A", " "])]
    assert got == {
        (1, None): lines,
        (2, "b.XLSX"): [
            ("second", None, None),
            ("first", 0, []),
            ("first", 1, [None, "a", "0.05"]),
            ("first", 2, ["2024-03-01 00:00:00", "0.1", "x y"]),
        ],
        (2, "d/a.csv"): lines,
        (2, "old.xls"): ["error"],
        (3, "d/a.csv"): [("CSV", 0, ["h"]), ("CSV", 1, ["1"])],
        (4, None): ["error"],
        (5, None): ["error"],
        (7, None): ["error"],
    }


def test_latest_version_of_each_file_is_listed(spark, tmp_path):
    import_uploads(spark, uploads(spark), str(tmp_path / "out"))
    files = spark.read.parquet(str(tmp_path / "out/export_files.parquet"))
    rows = spark.read.parquet(str(tmp_path / "out/sheet_rows.parquet"))
    got = {r.file_key: (r.parent_dir, r.extension, r.n) for r in files.join(
        rows.groupBy("file_id").count().withColumnRenamed("count", "n"), "file_id").collect()}
    assert got == {"box.zip/b.XLSX": ("box", ".XLSX", 4), "box.zip/d/a.csv": ("d", ".csv", 2)}
    incidents = spark.read.parquet(str(tmp_path / "out/incidents.parquet"))
    assert sorted(r.upload_id for r in incidents.collect()) == [2, 4, 5, 7]
