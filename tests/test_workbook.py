"""Workbook reading and body measurements, with workbooks written by the test itself."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

from scorelake.plans import measurements as MS
from scorelake.sources.workbook import workbook_scan

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def _col(n: int) -> str:
    s = ""
    while n:
        n, r = divmod(n - 1, 26)
        s = chr(65 + r) + s
    return s


def make_xlsx(rows: list[list[object]], shared: bool = False) -> bytes:
    """A minimal workbook: ``None`` cells are absent, strings inline or shared, numbers numeric."""
    strings: list[str] = []
    out = []
    for r, row in enumerate(rows, start=1):
        cells = []
        for c, v in enumerate(row, start=1):
            ref = f"{_col(c)}{r}"
            if v is None:
                continue
            if isinstance(v, str):
                v = v.replace("&", "&amp;").replace("<", "&lt;")
                if shared:
                    strings.append(v)
                    cells.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
                else:
                    cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>')
            else:
                cells.append(f'<c r="{ref}"><v>{v}</v></c>')
        out.append(f'<row r="{r}">{"".join(cells)}</row>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {NS} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                   '<sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {NS}><sheetData>{''.join(out)}</sheetData></worksheet>")
        if shared:
            sst = "".join(f"<si><t>{s}</t></si>" for s in strings)
            z.writestr("xl/sharedStrings.xml", f"<sst {NS}>{sst}</sst>")
    return buf.getvalue()


HEAD = ["Name", "Vorname", "Team", "Position", "Birthday", "Date", "Height", "Weight", "Jump", "Comment"]
UNITS = [None, None, None, None, None, None, "cm", "kg", "cm", None]
# made-up players for the test
GOAL = ["Example", "Ann", "Club, U15", "Goal", "2015-04-03", "2030-09-09", 181.5, 0, None, "ok"]
DEF = ["Sample", "Bo", "Club, U16", "Defence", "2014-01-02", "2030-09-09", 175, 70, 40, None]


def test_round_trip_cells(spark):
    rows = [["a", None, 1.5], [None, "Jörn & Ölund", 0]]
    wb = spark.createDataFrame([(1, make_xlsx(rows)), (2, make_xlsx(rows, shared=True))], "file_id long, content binary")
    got = sorted(tuple(r) for r in workbook_scan(wb).collect())
    want = []
    for f in (1, 2):
        want += [(f, 1, 1, "a", None), (f, 1, 3, None, 1.5), (f, 2, 2, "Jörn & Ölund", None), (f, 2, 3, None, 0.0)]
    assert got == sorted(want)


def test_body_measurements_example(spark):
    content = make_xlsx([HEAD, UNITS, GOAL, DEF])
    wb = spark.createDataFrame([(1, content), (2, content)], "file_id long, content binary")  # a copied workbook
    keepers = [tuple(r) for r in MS.body_measurements(wb).collect()]
    assert keepers == [("Example", "Ann", "Club, U15", "Goal", dt.date(2015, 4, 3), "2030-09-09", "Height", 181.5)]
    everyone = {(r.name, r.variable, r.value) for r in MS.body_measurements_all_positions(wb).collect()}
    assert everyone == {("Example", "Height", 181.5), ("Sample", "Height", 175.0), ("Sample", "Weight", 70.0), ("Sample", "Jump", 40.0)}


def test_measure_column_fill_and_duplicates(spark):
    a, b = make_xlsx([HEAD, UNITS, GOAL, DEF]), make_xlsx([HEAD, UNITS, DEF])
    wb = spark.createDataFrame([(1, a), (2, b), (3, a)], "file_id long, content binary")
    fill = {(r.file_id, r.label): (r.filled, r.empty) for r in MS.measure_column_fill(wb).collect()}
    assert fill[(1, "Comment")] == (1, False) and fill[(2, "Comment")] == (0, True) and fill[(1, "Jump")] == (1, False)
    drive = spark.createDataFrame([(1, 9, "m.xlsx", 1)], "file_id long, folder_id long, file_name string, version int")
    dups = sorted(tuple(r) for r in MS.duplicate_workbook_files(wb, drive).collect())
    assert dups == [(1, 1, 2, 9, "m.xlsx", 1), (3, 1, 2, None, None, None)]
