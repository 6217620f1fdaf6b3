"""Date formats, retyped columns, percentiles and renamed columns against plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from scorelake import jobs
from scorelake.sinks import column_types

FORMATS = {
    "dd.MM.yyyy": "%d.%m.%Y", "MM.dd.yyyy": "%m.%d.%Y", "dd/MM/yyyy": "%d/%m/%Y", "MM/dd/yyyy": "%m/%d/%Y",
    "yyyy-MM-dd": "%Y-%m-%d", "MMM d, yyyy": "%b %d, %Y",
}
TIMES = {"": "", " HH:mm": " %H:%M", " HH:mm:ss": " %H:%M:%S"}


def parsed(value, form):
    """The time that a text means in a format of strptime, if all its numbers have their full width."""
    shape = "".join({"%d": r"\d\d" if "%b" not in form else r"\d\d?", "%Y": r"\d{4}", "%b": "[A-Za-z]{3}"}.get(p, r"\d\d" if p[0] == "%" else re.escape(p)) for p in re.findall("%.|.", form))
    try:
        return datetime.strptime(value, form) if re.fullmatch(shape, value, re.ASCII) else None
    except ValueError:
        return None


def current_lines(spark, folder, wanted):
    """Names of current files and their lines in order, each split at the separator."""
    best = {}
    for r in spark.read.parquet(f"{folder}/drive_files.parquet").collect():
        key = (r["version"], r["modified_at"], r["file_id"])
        best[r["folder_id"], r["file_name"]] = max(best.get((r["folder_id"], r["file_name"]), key), key)
    names = {key[2]: name for (_, name), key in best.items() if wanted(name)}
    lines = defaultdict(dict)
    for r in jobs.csv_sniff_scan(spark, folder).filter(f"file_id in ({','.join(map(str, names))})").collect():
        lines[r["file_id"]][r["line_no"]] = r["cells"]
    return names, {f: [own[n] for n in sorted(own)] for f, own in lines.items()}


@pytest.mark.parametrize("table", ["odd", "sf0.01"])
def test_export_date_formats(spark, data_root, table):
    folder, want = f"{data_root}/{table}", {}
    names, lines = current_lines(spark, folder, lambda n: n.endswith(".csv"))
    for file_id, rows in lines.items():
        at = 3 if names[file_id] == "training_skills_export.csv" else 0
        for i in range(max(map(len, rows))):
            values = [r[i].strip(" ") for r in rows[at + 1 :] if i < len(r) and r[i].strip(" ")]
            dates = {d + t: [x for v in values if (x := parsed(v, FORMATS[d] + TIMES[t]))] for d in FORMATS for t in TIMES}
            most = max(map(len, dates.values()))
            if most:
                best = sorted(f for f, own in dates.items() if len(own) == most)
                own = dates[best[0]] if len(best) == 1 else None
                label = rows[at][i].strip(" ") or None if i < len(rows[at]) else None
                want[file_id, i] = (label, len(values), most, best, best[0] if own else None, min(own).date() if own else None, max(own).date() if own else None)
    got = {(r["file_id"], r["position"]): tuple(r)[2:] for r in jobs.export_date_formats(spark, folder).collect()}
    assert got == want and len(want) > 2


@pytest.mark.parametrize("table", ["odd", "sf0.01"])
def test_training_starts_become_timestamps(spark, data_root, table):
    folder, want = f"{data_root}/{table}", defaultdict(list)
    for file_id, rows in current_lines(spark, folder, lambda n: n == "training_skills_export.csv")[1].items():
        for cells in rows[4:]:
            if len(cells) > 8 and all(c.strip(" ") for c in cells[:3]):
                want[file_id, cells[2]] += [float(c) for c in cells[8:] if re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", c.strip(" "), re.ASCII)]
    want = {k: (parsed(k[1].strip(" "), "%b %d, %Y %H:%M:%S"), len(v), sum(v)) for k, v in want.items() if v}
    got = {(r["file_id"], r["start_text"]): (r["start"], r["rows"], r["minutes"]) for r in jobs.training_table_retype(spark, folder).collect()}
    assert got == want


def test_retyped_column_keeps_its_text(spark, scratch):
    rows = spark.createDataFrame([(1, "5"), (2, "x"), (3, None), (4, "x")], "id long, v string")
    column_types.recreate_table(rows, scratch)
    for _ in range(2):  # converting again changes nothing
        column_types.retype_column(spark, scratch, "v", "try_cast(v AS int)", "int")
        assert [(r["v"], r["as_stored"]["v"]) for r in column_types.read_table_as_typed(spark, scratch).orderBy("id").collect()] == [(5, "5"), (None, "x"), (None, None), (None, "x")]
    assert [tuple(r) for r in column_types.unconverted(spark, scratch, "v").collect()] == [("x", 2)]


def test_measurement_percentiles(spark, data_root):
    rows = jobs.measurement_percentiles(spark, f"{data_root}/sf0.01").collect()
    groups = defaultdict(list)
    for r in rows:
        before = (r["date"].month, r["date"].day) < (r["birthday"].month, r["birthday"].day)
        assert r["age"] == r["date"].year - r["birthday"].year - before
        groups[r["variable"], r["age"]].append(r["value"])
    for r in rows:
        own = groups[r["variable"], r["age"]]
        assert r["peers"] == len(own)
        assert r["percentile"] == pytest.approx(100 * (sum(v < r["value"] for v in own) + own.count(r["value"]) / 2) / len(own))
    known = [r for r in jobs.body_measurements_all_positions(spark, f"{data_root}/sf0.01").collect() if r["birthday"] and r["date"] and parsed(r["date"], "%Y-%m-%d")]
    assert len(rows) == sum(parsed(r["date"], "%Y-%m-%d").date() >= r["birthday"] for r in known) > 0


@pytest.mark.parametrize("table", ["odd", "sf0.01"])
def test_goalie_column_renames(spark, data_root, table):
    folder = f"{data_root}/{table}"
    fetched = {r["page_id"]: (r["url"], r["fetched_at"], r["page_id"]) for r in spark.read.parquet(f"{folder}/site_pages.parquet").select("page_id", "url", "fetched_at").collect()}
    pages = defaultdict(list)
    for r in jobs.goalie_snapshot(spark, folder).orderBy("page_id", "row_idx").collect():
        pages[r["page_id"]].append((r["labels"], r["cells"]))
    order, want = sorted(pages, key=fetched.get), {}
    number = lambda c: float(c) if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", c, re.ASCII) else None
    for old, new in zip(order, order[1:]):
        if fetched[old][0] != fetched[new][0]:
            continue
        labels = [{x.lower(): (i, x) for i, x in reversed(list(enumerate(pages[p][0][0])))} for p in (old, new)]
        cells = []
        for page, own in zip((old, new), labels):
            names = Counter(c[own["player"][0]] for _, c in pages[page])
            cells.append({c[own["player"][0]]: c for _, c in pages[page] if names[c[own["player"][0]]] == 1})
        both = [p for p in cells[0].keys() & cells[1].keys() if p.strip() and p not in ("Player", "League Average")]
        counts = {}
        for a in labels[0].keys() - labels[1].keys():
            for b in labels[1].keys() - labels[0].keys():
                pairs = [(cells[0][p][labels[0][a][0]], cells[1][p][labels[1][b][0]]) for p in both]
                same = lambda x, y: x == y or None not in (number(x), number(y)) and abs(number(x) - number(y)) * 10 <= max(number(x), number(y))
                counts[labels[0][a][1], labels[1][b][1]] = sum(bool(x.strip() and y.strip()) and same(x, y) for x, y in pairs)
        for (a, b), n in counts.items():
            rivals = [m for (c, d), m in counts.items() if (c == a) != (d == b)]
            if n:
                want[new, a, b] = (old, len(both), n, all(n > m for m in rivals))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.goalie_column_renames(spark, folder).collect()}
    assert got == want and {k[1:] for k, v in want.items() if v[3]} >= {("Tm", "Team"), ("SA", "Shots")}
