"""XLSX workbooks stored as binary rows: one output row per present cell of the first sheet.

Workbooks are opened on executors inside ``mapInArrow`` with ``zipfile`` and an incremental
XML parser; each workbook is handled by one task and only cell rows leave Python. Shared and
inline strings become ``text``; numeric cells become ``number``.
"""

from __future__ import annotations

import io
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NS_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_NS_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_NS_PKG = "http://schemas.openxmlformats.org/package/2006/relationships"
_REF = re.compile(r"^([A-Z]+)(\d+)$")

CELL_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("row_num", T.IntegerType()),
        T.StructField("col_num", T.IntegerType()),
        T.StructField("text", T.StringType()),
        T.StructField("number", T.DoubleType()),
    ]
)
_ARROW = pa.schema(
    [("file_id", pa.int64()), ("row_num", pa.int32()), ("col_num", pa.int32()), ("text", pa.string()), ("number", pa.float64()), ("error", pa.string())]
)


def column_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _text_of(elem: ET.Element) -> str:
    """Concatenated ``<t>`` texts of a string item (plain or rich text runs)."""
    return "".join(t.text or "" for t in elem.iter(f"{{{_NS_MAIN}}}t"))


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    sheets = wb.find(f"{{{_NS_MAIN}}}sheets")
    first = sheets[0] if sheets is not None and len(sheets) else None
    rid = first.get(f"{{{_NS_REL}}}id") if first is not None else None
    try:
        rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    except KeyError:
        rels = None
    if rid and rels is not None:
        for rel in rels.iter(f"{{{_NS_PKG}}}Relationship"):
            if rel.get("Id") == rid:
                target = rel.get("Target", "")
                return target.lstrip("/") if target.startswith("/") else "xl/" + target
    names = sorted(n for n in zf.namelist() if n.startswith("xl/worksheets/sheet"))
    return names[0]


def read_cells(content: bytes) -> Iterator[tuple[int, int, str | None, float | None]]:
    """``(row_num, col_num, text, number)`` for each present cell of the first sheet."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    shared: list[str] = []
    if "xl/sharedStrings.xml" in zf.namelist():
        sst = ET.fromstring(zf.read("xl/sharedStrings.xml"))
        shared = [_text_of(si) for si in sst.iter(f"{{{_NS_MAIN}}}si")]
    sheet = _first_sheet_path(zf)
    row_tag, cell_tag = f"{{{_NS_MAIN}}}row", f"{{{_NS_MAIN}}}c"
    v_tag, is_tag = f"{{{_NS_MAIN}}}v", f"{{{_NS_MAIN}}}is"
    row_num = 0
    with zf.open(sheet) as fh:
        for _event, elem in ET.iterparse(fh, events=("end",)):
            if elem.tag != row_tag:
                continue
            row_num = int(elem.get("r") or row_num + 1)
            col_num = 0
            for c in elem.iter(cell_tag):
                ref = _REF.match(c.get("r") or "")
                col_num = column_number(ref.group(1)) if ref else col_num + 1
                kind = c.get("t", "n")
                if kind == "inlineStr":
                    is_el = c.find(is_tag)
                    if is_el is not None:
                        yield row_num, col_num, _text_of(is_el), None
                    continue
                v = c.find(v_tag)
                if v is None or v.text is None:
                    continue
                if kind == "s":
                    idx = int(v.text)
                    yield row_num, col_num, shared[idx] if idx < len(shared) else None, None
                elif kind in ("str", "e"):
                    yield row_num, col_num, v.text, None
                else:
                    try:
                        yield row_num, col_num, None, float(v.text)
                    except ValueError:
                        yield row_num, col_num, v.text, None
            elem.clear()


def _cells_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = {n: [] for n in _ARROW.names}
        for fid, content in zip(batch.column("file_id").to_pylist(), batch.column("content").to_pylist()):
            error = None
            try:
                cells = list(read_cells(content or b""))
            except (zipfile.BadZipFile, zlib.error, ET.ParseError, LookupError, ValueError, RuntimeError, EOFError) as e:
                error, cells = f"{type(e).__name__}: {e}", [(None, None, None, None)]
            for r, c, text, num in cells:
                out["error"].append(error)
                out["file_id"].append(fid)
                out["row_num"].append(r)
                out["col_num"].append(c)
                out["text"].append(text)
                out["number"].append(num)
        yield pa.RecordBatch.from_pydict(out, schema=_ARROW)


def workbook_scan(workbooks: DataFrame) -> DataFrame:
    """Present cells of the first sheet of every readable ``(file_id, content)`` workbook."""
    return checked_scan(workbooks).filter("error is null").drop("error")


def checked_scan(workbooks: DataFrame) -> DataFrame:
    """The cells of :func:`workbook_scan`, and one row with an ``error`` for each workbook that can't be read."""
    schema = T.StructType([*CELL_SCHEMA.fields, T.StructField("error", T.StringType())])
    return workbooks.select(F.col("file_id").cast("long"), "content").mapInArrow(_cells_batches, schema)


def excel_scan(workbooks: DataFrame, header_row: int = 1) -> DataFrame:
    """Workbook rows as ``(file_id, row_num, labels, cells)`` with the first row as labels.

    ``cells`` holds each cell's value as text (numbers in Spark's double-to-string form), with
    NULL for absent cells, so files with different columns share one schema.
    """
    cells = workbook_scan(workbooks).withColumn(
        "value", F.coalesce(F.col("text"), F.col("number").cast("string"))
    )
    labels = cells.filter(F.col("row_num") == header_row).groupBy("file_id").agg(
        F.sort_array(F.collect_list(F.struct("col_num", "value"))).alias("__h")
    )
    return cells.filter(F.col("row_num") > header_row).join(labels, "file_id").groupBy("file_id", "row_num").agg(
        F.first("__h").alias("__h"), F.collect_list(F.struct("col_num", "value")).alias("__c")
    ).select(
        "file_id",
        "row_num",
        F.transform("__h", lambda h: h["value"]).alias("labels"),
        F.transform("__h", lambda h: F.try_element_at(F.map_from_entries("__c"), h["col_num"])).alias("cells"),
    )
