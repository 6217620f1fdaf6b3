"""Records with line breaks against a plain reader, with files cut into many splits."""

from __future__ import annotations

import os
import random

import pytest

from scorelake.sources.delimited import csv_scan
from scorelake.sources.records import csv_records, multiline_csv_scan


def plain_records(text):
    """Records of a file's text, in plain Python: (first line, lines, text)."""
    out, start, quotes = [], 0, 0
    lines = text.removesuffix("\n").split("\n") if text else []
    for i, line in enumerate(lines):
        quotes += line.count('"')
        if quotes % 2 == 0 or i == len(lines) - 1:
            out.append((start + 1, i + 1 - start, "\n".join(lines[start : i + 1])))
            start = i + 1
    return out


@pytest.mark.parametrize("split", ["64m", "97b"])
def test_records_equal_plain_reading(spark, scratch, split):
    draw, texts = random.Random(8), {"empty": "", "blank": "\n\n", "one": "a;b", "open": 'x;"y\nz\n\n', "last": 'a\r\n"b\n"\n'}
    for i in range(12):
        texts[f"made{i}"] = "".join(draw.choice(["a", "é", ";", "\n", '"', '""', "long text", "\r\n", '"x\n\ny"']) for _ in range(draw.choice([3, 40, 400])))
    for name, text in texts.items():
        with open(os.path.join(scratch, f"{name}.csv"), "w", encoding="utf-8", newline="") as out:
            out.write(text)
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        spark.conf.set("spark.sql.files.openCostInBytes", "1b")
        rows = csv_records(spark, scratch).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    found = {name: [] for name in texts}
    for row in sorted(rows, key=lambda r: r["record_no"]):
        found[os.path.basename(row["file"]).removesuffix(".csv")].append(row)
    for name, text in texts.items():
        assert [r["record_no"] for r in found[name]] == list(range(1, len(found[name]) + 1))
        assert [(r["first_line"], r["lines"], r["text"]) for r in found[name]] == plain_records(text), name


def test_cells_keep_their_line_breaks(spark, scratch):
    # made up for the test: an export with a note over three lines
    with open(f"{scratch}/notes.csv", "w", encoding="utf-8", newline="") as out:
        out.write('﻿Player;Note\nAnn;"one\ntwo ""x""; y\n"\nBob;\n')
    rows = multiline_csv_scan(spark, scratch).orderBy("record_no").collect()
    assert [(r["first_line"], r["lines"], r["cells"]) for r in rows] == [(1, 1, ["Player", "Note"]), (2, 3, ["Ann", 'one\ntwo "x"; y\n']), (5, 1, ["Bob", ""])]


def test_leading_lines_are_skipped_once_in_files_of_many_splits(spark, scratch):
    """Made-up exports whose first lines look like data; the small splits end within them."""
    want = []
    for name, n in (("a", 400), ("b", 3)):
        rows = [(f"{name}{i}", f"x;{i}" if i % 7 == 0 else str(i)) for i in range(n)]
        want += rows
        body = "".join(f'{k};"{v}"\n' if ";" in v else f"{k};{v}\n" for k, v in rows)
        with open(f"{scratch}/{name}.csv", "w") as f:
            f.write("exported;2031\n\nkey;value\nkey;value\n" + body + "\n")
    open(f"{scratch}/c.csv", "w").write("only\ntwo lines\n")
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for size in ("16", "1000", "128m"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            spark.conf.set("spark.sql.files.openCostInBytes", "0")
            got = csv_scan(spark, scratch, ";", skip_lines=3)
            assert got.columns == ["key", "value"]
            assert sorted(map(tuple, got.collect())) == sorted(want)
            assert csv_scan(spark, scratch, ";", header=False, skip_lines=3).count() == len(want) + 2
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
