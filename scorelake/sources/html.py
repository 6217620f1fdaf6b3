"""HTML table extraction over a collection of fetched pages.

Every visible ``<table>`` of every page becomes rows ``(page_id, table_idx, n_tables, row_idx,
header, cells)``. Parsing runs on executors inside ``mapInArrow`` with
a regular-expression tag scanner, so one page is parsed by one task and pages never pass through the driver.

Rules (the usual ``read_html`` conventions):

* tables inside comments, inside elements styled ``display:none``, or without any text are
  skipped; ``table_idx`` counts the remaining ones in document order;
* header rows are the ``<thead>`` rows, else the leading rows made only of ``<th>`` cells;
* body rows follow, then footer rows, numbered together by ``row_idx`` from 0;
* ``colspan``/``rowspan`` repeat a cell's text (and link) into every covered position, and
  short rows are padded with ``''``;
* cell text has entities decoded, ``<br>`` and line breaks turned into spaces, white-space
  runs collapsed, and is trimmed; a cell's link is the ``href`` of its first ``<a>``.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WS = re.compile(r"\s+")
_HIDDEN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

CELL = T.StructType([T.StructField("text", T.StringType()), T.StructField("href", T.StringType())])

LINK_SCAN_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("table_idx", T.IntegerType()),
        T.StructField("n_tables", T.IntegerType()),
        T.StructField("row_idx", T.IntegerType()),
        T.StructField("header", T.ArrayType(T.ArrayType(T.StringType()))),
        T.StructField("cells", T.ArrayType(CELL)),
    ]
)

OUTLINE = T.StructField("outline", T.ArrayType(T.StructType([
    T.StructField("table_idx", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("first_text", T.StringType()),
])))

_ARROW_SCHEMA = pa.schema(
    [
        ("page_id", pa.int64()),
        ("table_idx", pa.int32()),
        ("n_tables", pa.int32()),
        ("row_idx", pa.int32()),
        ("header", pa.list_(pa.list_(pa.string()))),
        ("cells", pa.list_(pa.struct([("text", pa.string()), ("href", pa.string())]))),
    ]
)


def clean_text(text: str) -> str:
    return _WS.sub(" ", text).strip()


class _SimpleRow(list):
    """A row as ``(text, href)`` pairs, none of which spans further rows or columns."""

    __slots__ = ("heads",)


def _simple_rows(html: str) -> list[_SimpleRow]:
    """The rows of a text that ``_SIMPLE_ROWS`` matched."""
    rows, plain = [], "&" not in html
    for tag, link, href, text in _ROW_OR_CELL.findall(html):
        if tag == "tr":
            row = _SimpleRow()
            row.heads = True
            rows.append(row)
            continue
        if tag == "td":
            row.heads = False
        if not plain:
            text, href = unescape(text), unescape(href)
        row.append((" ".join(text.split()), href if link else None))
    return rows


class _Table:
    __slots__ = ("order", "rows", "row", "cell", "section", "source")

    def __init__(self, order: int, source: str | None = None):
        self.order = order
        self.source = source  # the html of a simple table whose rows were not read yet
        self.rows: list[tuple[str | None, list[dict] | str]] = []  # a text holds several simple rows
        self.row: list[dict] | None = None
        self.cell: dict | None = None
        self.section: str | None = None

    def end_cell(self) -> None:
        if self.cell is not None:
            if self.row is None:
                self.row = []
            self.row.append(self.cell)
            self.cell = None

    def end_row(self) -> None:
        self.end_cell()
        if self.row is not None:
            self.rows.append((self.section, self.row))
            self.row = None

    def read(self) -> None:
        """Read the rows of a table that was skipped over."""
        if self.source is not None:
            self.rows, self.source = _collect(self.source)[0].rows, None

    def has_text(self) -> bool:
        if self.source is not None and _SHOWN.search(self.source):
            return True
        self.read()
        for _section, row in self.rows:
            if isinstance(row, str):
                if _SHOWN.search(row) or any(text for r in _simple_rows(row) for text, _href in r):
                    return True
            elif any(part and not part.isspace() for cell in row for part in cell["parts"]):
                return True
        return False

    def filled_rows(self) -> list[tuple[str | None, list[dict] | _SimpleRow]]:
        """The rows that have cells, with their sections."""
        self.read()
        out = []
        for section, row in self.rows:
            if isinstance(row, str):
                out += [(section, r) for r in _simple_rows(row)]
            elif row:
                out.append((section, row))
        return out


_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(/?)([A-Za-z][A-Za-z0-9:-]*)((?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^>])*+)>"
    r"|<[!?][^>]*>",
    re.S,
)
# Most rows are simple: every cell closed and holding plain text or one link, with nothing that spans or hides.
# Runs of such rows are skipped over in one match and read cell by cell only if their table is wanted.
_NAMED = r'(?:\s++(?!href|style|colspan|rowspan)[a-z][a-z0-9-]*+="[^"<>]*+")*+'
_LINK = rf'<a{_NAMED}\s++href="[^"<>]*+"{_NAMED}>[^<]*+</a>'
_SIMPLE_CELLS = "|".join(rf"<{t}{_NAMED}>(?:[^<]*+</{t}>|{_LINK}</{t}>)" for t in ("td", "th"))
_SIMPLE_ROWS = re.compile(rf"(?:<tr{_NAMED}>\s*+(?:(?:{_SIMPLE_CELLS})\s*+)++</tr>\s*+)++")
_ROW_OR_CELL = re.compile(rf'<(t[rdh]){_NAMED}>(?:(<a){_NAMED}\s++href="([^"]*+)"{_NAMED}>)?+([^<]*+)')
# A whole table is skipped over in one match if it holds nothing but rows of such cells, which may span here: it
# closes all that it opens, and nothing in it hides.
_SHOWN_ATTRS = r'(?:\s++(?!style)[a-z][a-z0-9-]*+="[^"<>]*+")*+'
_CLOSED_CELLS = "|".join(rf"<{t}{_SHOWN_ATTRS}>(?:[^<]++|<a{_SHOWN_ATTRS}>[^<]*+</a>)*+</{t}>\s*+" for t in ("td", "th"))
_CLOSED_ROWS = rf"(?:<tr{_SHOWN_ATTRS}>\s*+(?:{_CLOSED_CELLS})*+</tr>\s*+)"
_SECTIONS = "|".join(rf"<{t}>\s*+{_CLOSED_ROWS}*+</{t}>\s*+" for t in ("thead", "tbody", "tfoot"))
_SIMPLE_TABLE = re.compile(rf"<table{_SHOWN_ATTRS}>\s*+(?:{_SECTIONS}|{_CLOSED_ROWS})*+</table>")
#: A letter that is surely shown; entities may stand for spaces.
_SHOWN = re.compile(r">\s*+[^<&\s]")
_ATTR = re.compile(r"([A-Za-z_:][-A-Za-z0-9_:.]*)\s*(?:=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'=<>`]+))?")
_RAW_TEXT = frozenset(("script", "style", "textarea", "title"))
#: Tags whose attributes matter beyond ``style``.
_ATTR_TAGS = frozenset(("td", "th", "a"))
_NO_ATTRS: dict[str, str] = {}
#: The columns and rows that one cell covers at most, as in browsers.
MOST_COLUMNS, MOST_ROWS = 1000, 65534


def _attrs(text: str) -> dict[str, str]:
    out: dict[str, str] = {}
    for m in _ATTR.finditer(text):
        name = m.group(1).lower()
        if name in out:
            continue
        v = m.group(2)
        if v is None:
            out[name] = ""
        else:
            if v[:1] in ("'", '"'):
                v = v[1:-1]
            out[name] = unescape(v) if "&" in v else v
    return out


def _collect(html: str, skip: bool = False) -> list[_Table]:
    """Visible tables of a page, in document order of their start tags.

    With ``skip``, the rows of simple tables are left unread until they are asked for.

    A single regular-expression pass over tags (comments and raw-text elements skipped);
    open elements are tracked on a stack so that ``display:none`` containers hide every
    table inside them, and implied end tags (``td``, ``tr``) are closed like a browser would.
    """
    stack: list[tuple[str, bool]] = []
    open_count: dict[str, int] = {}
    hidden = 0
    open_tables: list[tuple[_Table, bool]] = []
    done: list[_Table] = []
    counter = 0
    pos = 0
    n = len(html)
    last = html.rfind(">") + 1  # no tag can end behind it

    def data(text: str) -> None:
        if open_tables:
            cell = open_tables[-1][0].cell
            if cell is not None and text:
                cell["parts"].append(unescape(text) if "&" in text else text)

    search = _TOKEN.search
    while pos < n:
        m = search(html, pos, last) if pos < last else None
        if m is None:
            data(html[pos:].partition("<!--")[0])
            break
        start = m.start()
        if start > pos and open_tables and open_tables[-1][0].cell is not None:
            data(html[pos:start])
        pos = m.end()
        slash, tag, raw = m.groups()
        if tag is None:  # comment, doctype or processing instruction
            if m[0].startswith("<!--") and not m[0][4:].endswith("-->"):
                break  # never closed
            continue
        if tag == "tr" and not slash and open_tables:
            simple = _SIMPLE_ROWS.match(html, start)
            if simple:
                tbl = open_tables[-1][0]
                tbl.end_row()
                tbl.rows.append((tbl.section, simple[0]))
                pos = simple.end()
                continue
        if skip and tag == "table" and not slash:
            simple = _SIMPLE_TABLE.match(html, start)
            if simple:
                if hidden == 0:
                    done.append(_Table(counter, simple[0]))
                counter += 1
                pos = simple.end()
                continue
        tag = tag.lower()
        if slash != "/":
            if tag == "br":
                data(" ")
                continue
            if tag in _RAW_TEXT:
                end = re.compile(r"</" + tag + r"\s*>", re.I).search(html, pos)
                inner = html[pos:end.start()] if end else html[pos:]
                if tag in ("textarea", "title"):
                    data(inner)
                pos = end.end() if end else n
                continue
            if tag in _VOID:
                continue
            if raw and (tag in _ATTR_TAGS or "style" in raw or "STYLE" in raw):
                attrs = _attrs(raw)
            else:
                attrs = _NO_ATTRS
            self_closing = bool(raw) and raw.rstrip().endswith("/")
            style = attrs.get("style")
            is_hidden = bool(style) and bool(_HIDDEN.search(style))
            if not self_closing:
                stack.append((tag, is_hidden))
                open_count[tag] = open_count.get(tag, 0) + 1
                if is_hidden:
                    hidden += 1
            visible = hidden == 0 and not (self_closing and is_hidden)
            if tag == "table":
                tbl = _Table(counter)
                counter += 1
                open_tables.append((tbl, visible))
                if self_closing:
                    open_tables.pop()
                continue
            if not open_tables:
                continue
            tbl = open_tables[-1][0]
            if tag == "td" or tag == "th":
                tbl.end_cell()
                if tbl.row is None:
                    tbl.row = []
                tbl.cell = {
                    "th": tag == "th",
                    "parts": [],
                    "href": None,
                    "colspan": _span(attrs.get("colspan"), MOST_COLUMNS),
                    "rowspan": _span(attrs.get("rowspan"), MOST_ROWS),
                }
            elif tag == "tr":
                tbl.end_row()
                tbl.row = []
            elif tag == "a":
                if tbl.cell is not None and tbl.cell["href"] is None and "href" in attrs:
                    tbl.cell["href"] = attrs["href"]
            elif tag in ("thead", "tbody", "tfoot"):
                tbl.end_row()
                tbl.section = tag
            continue
        # end tag: pop to the matching open element, closing what it implies
        if tag in _VOID or not open_count.get(tag):
            continue
        while stack:
            t, was_hidden = stack.pop()
            open_count[t] -= 1
            if was_hidden:
                hidden -= 1
            if t == "table" and open_tables:
                tbl, visible = open_tables.pop()
                tbl.end_row()
                if visible:
                    done.append(tbl)
            elif open_tables:
                cur = open_tables[-1][0]
                if t in ("td", "th"):
                    cur.end_cell()
                elif t == "tr":
                    cur.end_row()
                elif t in ("thead", "tbody", "tfoot"):
                    cur.end_row()
                    cur.section = None
            if t == tag:
                break
    while open_tables:
        tbl, visible = open_tables.pop()
        tbl.end_row()
        if visible:
            done.append(tbl)
    return sorted(done, key=lambda t: t.order)


def _span(value: str | None, most: int) -> int:
    if value is None:
        return 1
    try:
        n = int(str(value).strip())
    except (TypeError, ValueError):
        return 1
    return min(n, most) if n > 0 else 1


def _expand(rows: list[list[dict] | _SimpleRow]) -> list[list[tuple[str, str | None]]]:
    """Apply colspan and rowspan within one table section."""
    out: list[list[tuple[str, str | None]]] = []
    carry: dict[int, tuple[int, tuple[str, str | None]]] = {}  # column -> (rows left, value)
    for row in rows:
        if isinstance(row, _SimpleRow):
            if not carry:
                out.append(row)
                continue
            row = [{"parts": [text], "href": href, "colspan": 1, "rowspan": 1} for text, href in row]
        grid: list[tuple[str, str | None]] = []
        col = 0
        cells = iter(row)
        pending = next(cells, None)
        while pending is not None or any(c >= col for c in carry):
            if col in carry:
                left, value = carry[col]
                grid.append(value)
                if left <= 1:
                    del carry[col]
                else:
                    carry[col] = (left - 1, value)
                col += 1
                continue
            if pending is None:
                col += 1
                grid.append(("", None))
                continue
            value = (clean_text("".join(pending["parts"])), pending["href"])
            for _ in range(pending["colspan"]):
                grid.append(value)
                if pending["rowspan"] > 1:
                    carry[col] = (pending["rowspan"] - 1, value)
                col += 1
            pending = next(cells, None)
        # trim padding added only for finished rowspans beyond the last real cell
        out.append(grid)
    return out


def _only_heads(row: list[dict] | _SimpleRow) -> bool:
    return row.heads if isinstance(row, _SimpleRow) else all(c["th"] for c in row)


def parse_tables(
    html: str | None, keep: Callable[[int, int], bool] | None = None
) -> list[tuple[list[list[str]], list[list[tuple[str, str | None]]]]]:
    """Parse one page into its visible, non-empty tables: ``[(header_rows, body_rows), ...]``.

    With ``keep(table_idx, n_tables)``, tables that are not kept come back as ``None`` (their
    positions still count), which saves building their cells.
    """
    if not html:
        return []
    tables = [t for t in _collect(html, skip=keep is not None) if t.has_text()]
    n = len(tables)
    result = []
    for idx, tbl in enumerate(tables):
        if keep is not None and not keep(idx, n):
            result.append(None)
            continue
        rows = tbl.filled_rows()
        head = [r for sec, r in rows if sec == "thead"]
        if head:
            rest = [(sec, r) for sec, r in rows if sec != "thead"]
        else:
            i = 0
            while i < len(rows) and _only_heads(rows[i][1]):
                head.append(rows[i][1])
                i += 1
            rest = rows[i:]
        body = [r for sec, r in rest if sec != "tfoot"]
        foot = [r for sec, r in rest if sec == "tfoot"]
        head_g = _expand(head)
        body_g = _expand(body) + _expand(foot)
        width = max([len(r) for r in head_g + body_g] or [0])
        pad = ("", None)
        head_g = [[*r, *[pad] * (width - len(r))] for r in head_g]
        body_g = [r if len(r) == width else [*r, *[pad] * (width - len(r))] for r in body_g]
        result.append(([[t for t, _h in r] for r in head_g], body_g))
    return result


#: Table rows gathered before they are handed on; a page's last table may exceed it.
ROWS_AT_ONCE = 4096


def _extract_batches(
    batches: Iterator[pa.RecordBatch],
    keep: Callable[[int, int], bool] | None,
    carry: list[str],
    out_schema: pa.Schema,
    bare_tables: bool,
    outlines: bool = False,
) -> Iterator[pa.RecordBatch]:
    def packed(batch: pa.RecordBatch, tables: list[tuple], rows: list) -> pa.RecordBatch:
        """Rows of some tables ``(source row, page_id, table_idx, n_tables, header, outline, number of rows)``."""
        sources, ids, positions, totals, headers, shapes, sizes = zip(*tables, strict=True) if tables else [()] * 7
        table = pa.array(np.repeat(np.arange(len(tables)), np.array(sizes, dtype=np.int64)))
        columns = zip((ids, positions, totals, headers), ("page_id", "table_idx", "n_tables", "header"), strict=True)
        page_id, table_idx, n_tables, header = (pa.array(c, _ARROW_SCHEMA.field(name).type).take(table) for c, name in columns)
        row_idx = pa.array([i for n in sizes for i in range(n)], pa.int32())
        cells = [cell for row in rows if row for cell in row]
        pairs = [pa.array([cell[i] for cell in cells], pa.string()) for i in (0, 1)]
        ends = np.cumsum([0, *(len(row or ()) for row in rows)])
        bare = pa.array([row is None for row in rows], pa.bool_())
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(pairs, ["text", "href"]), mask=bare)
        carried = batch.select(carry).take(pa.array(sources, pa.int64()).take(table)).columns if carry else []
        if outlines:
            carried = [*carried, pa.array(shapes, out_schema.field("outline").type).take(table)]
        return pa.RecordBatch.from_arrays([page_id, table_idx, n_tables, row_idx, header, lists, *carried], schema=out_schema)

    for batch in batches:
        found, rows = [], []
        for i, (pid, html) in enumerate(zip(batch.column("page_id"), batch.column("html"), strict=True)):
            tables = parse_tables(html.as_py(), keep)
            outline = [_outline(t_idx, *table) for t_idx, table in enumerate(tables) if table] if outlines else None
            for t_idx, table in enumerate(tables):
                if table is None:
                    continue
                header, body = table
                body = body or [None] * bare_tables
                found.append((i, pid.as_py(), t_idx, len(tables), header, outline, len(body)))
                rows += body
                if len(rows) >= ROWS_AT_ONCE:
                    yield packed(batch, found, rows)
                    found, rows = [], []
        yield packed(batch, found, rows)


def _outline(table_idx: int, header: list[list[str]], body: list[list[tuple[str, str | None]]]) -> dict:
    first = body[0] if body else []
    return {"table_idx": table_idx, "width": len((body or header or [[]])[0]), "first_text": first[0][0] if first else None}


def successful_pages(pages: DataFrame) -> DataFrame:
    """Fetches that returned a page: status 200 and non-empty html."""
    return pages.filter(
        (F.col("http_status") == 200) & F.col("html").isNotNull() & (F.col("html") != "")
    )


def html_link_scan(
    pages: DataFrame,
    keep: Callable[[int, int], bool] | None = None,
    carry: list[str] | None = None,
    bare_tables: bool = False,
    outlines: bool = False,
    spread: bool = True,
) -> DataFrame:
    """Rows of every visible table of ``pages(page_id, html)`` with ``cells`` as ``(text, href)``.

    ``keep(table_idx, n_tables)`` optionally limits the emitted tables (positions still count
    all visible tables), so callers that need a few tables per page do not ship the rest.
    With ``bare_tables``, a table that has only a header gives one row without ``cells``.
    ``carry`` names page columns repeated onto every output row (e.g. ``fetched_at``).
    With ``outlines``, every row also has its page's ``outline``: position, width and first body text of each emitted table.
    Filter ``pages`` before calling: no predicate passes through the Python step.

    Parsing takes far longer than reading, and one block of a compressed file can hold thousands of pages,
    so pages are first spread over all tasks. Without ``spread``, they are parsed where they are.
    """
    carry = list(carry or [])
    src = pages.select(F.col("page_id").cast("long"), F.col("html"), *[F.col(c) for c in carry])
    src = src.repartition("page_id") if spread else src
    schema = T.StructType(LINK_SCAN_SCHEMA.fields + [src.schema[c] for c in carry] + ([OUTLINE] if outlines else []))
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow_schema = to_arrow_schema(schema)
    return src.mapInArrow(lambda it: _extract_batches(it, keep, carry, arrow_schema, bare_tables, outlines), schema)


def html_table_scan(
    pages: DataFrame, keep: Callable[[int, int], bool] | None = None, carry: list[str] | None = None
) -> DataFrame:
    """Same rows as :func:`html_link_scan` with ``cells`` as plain texts."""
    return html_link_scan(pages, keep, carry).withColumn("cells", F.transform("cells", lambda c: c["text"]))
