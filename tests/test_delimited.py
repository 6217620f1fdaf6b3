"""Delimited exports: separator detection, quote-aware splitting and the youth datasets built on them."""

from __future__ import annotations

import datetime as dt

from scorelake.plans import youth as Y
from scorelake.sources.delimited import csv_sniff_scan, line_ordinals

LINES = "file_id long, line_no long, line string"
FILES = "file_id long, folder_id long, file_name string, version int, modified_at timestamp_ntz, size_bytes long, mime_type string"
T0 = dt.datetime(2031, 1, 1)


def files_df(spark, rows):
    return spark.createDataFrame([(f, d, n, v, T0 + dt.timedelta(days=v), None, "text/csv") for f, d, n, v in rows], FILES)


def test_sniff_separators_quotes_and_bom(spark):
    lines = spark.createDataFrame(
        [
            (1, 1, "\ufeffa;b;c"), (1, 2, 'x;"y;z";'), (1, 2, 'x;"y;z";'),  # a repeated copy of line 2
            (2, 1, "a,b"), (2, 3, '"say ""hi""",2'),
            (3, 1, "a\tb\tc"), (3, 2, "1\t\t3"),
            (4, 1, '"a;b;c",d'),
        ],
        LINES,
    )
    got = {(r.file_id, r.line_no): (r.delimiter, r.cells) for r in csv_sniff_scan(lines).collect()}
    assert got == {
        (1, 1): (";", ["a", "b", "c"]),
        (1, 2): (";", ["x", "y;z", ""]),
        (2, 1): (",", ["a", "b"]),
        (2, 3): (",", ['say "hi"', "2"]),
        (3, 1): ("\t", ["a", "b", "c"]),
        (3, 2): ("\t", ["1", "", "3"]),
        (4, 1): (",", ["a;b;c", "d"]),
    }


# made-up skills export for the test (two keepers, one session each)
SKILLS = [
    "export;;;;;;;;;;;",
    ";;;;;;;Parent Category Id;DEF;Verhalten;Verhalten;OFF",
    ";;;;;;;Category Name;Cross;Catch;Punch;Pass",
    "Player;Team;Training Start Datetime;Training Team Name;Training Text;Training Unit Short Text;"
    "Training Unit Description;Training Unit Intensity Text;;;;",
    "Ann Example;Club, U15;Oct 7, 2030 18:30:00;U15;Session;Drill A;;high;10;4;6;",
    "Bo Sample;Club, U16;Oct 8, 2030 17:00:00;U16;Session;Drill B;;low;5;;;20",
]


def skills_tables(spark, gap: int = 1):
    lines = spark.createDataFrame([(10, 1 + i * gap, t) for i, t in enumerate(SKILLS)], LINES)
    return files_df(spark, [(10, 5, "training_skills_export.csv", 1)]), lines


def test_training_skills_example(spark):
    files, lines = skills_tables(spark, gap=3)  # gaps in line numbers must not matter
    got = sorted(
        (r["index"], r.Keeper, r.Kategorie, r.Spielsituation, r.Verhalten, r.Dauer, r.Datum, r.Zeit)
        for r in Y.training_skills(files, lines).collect()
    )
    assert got == [
        (0, "Ann Example", "DEF", "Cross", "Catch", 10, dt.date(2030, 10, 7), "18:30:00"),
        (0, "Ann Example", "DEF", "Cross", "Punch", 10, dt.date(2030, 10, 7), "18:30:00"),
        (1, "Bo Sample", "DEF", "Cross", None, 5, dt.date(2030, 10, 8), "17:00:00"),
        (7, "Bo Sample", "OFF", "Pass", "Spielaufbau", 20, dt.date(2030, 10, 8), "17:00:00"),
    ]


def test_training_behaviours_example(spark):
    files, lines = skills_tables(spark)
    got = sorted((r.Keeper, r.Kategorie, r.Verhalten, r.Dauer, r.Team) for r in Y.training_behaviours(files, lines).collect())
    assert got == [
        ("Ann Example", "DEF", "Catch", 4, "Club, U15"),
        ("Ann Example", "DEF", "Punch", 6, "Club, U15"),
        ("Bo Sample", "OFF", None, 20, "Club, U16"),
    ]


def test_readers_use_the_highest_version(spark):
    files = files_df(spark, [(1, 5, "goalkeepers.csv", 1), (2, 5, "goalkeepers.csv", 2)])
    # made-up roster rows for the test
    lines = spark.createDataFrame(
        [
            (1, 1, "Vorname;Name;Geburtsdatum"), (1, 2, "Old;Row;01.01.2010"),
            (2, 1, "\ufeffVorname;Name;Geburtsdatum;Team"), (2, 2, "Ann;Example;03.04.2010;Club, U15"), (2, 3, ";Solo;05.06.2011;Club"),
        ],
        LINES,
    )
    got = sorted((r["Player Name"] or "", r.Initialen, r.Geburtsdatum, r.Team) for r in Y.keeper_dimension(files, lines).collect())
    assert got == [("", None, dt.date(2011, 6, 5), "Club"), ("Ann Example", "AE", dt.date(2010, 4, 3), "Club, U15")]


def test_attendance_parsing_and_validation(spark, scratch):
    files = files_df(spark, [(3, 7, "attendance_export.csv", 1)])
    # made-up attendance lines for the test, including bad ones
    lines = spark.createDataFrame(
        [
            (3, 1, "Person,Position,Team,Training Text,Training Team,Training Start Datetime,Abscence Reason,"),
            (3, 2, 'Ann Example,Torhüter,"Club, Youth, U15",Training,U15,10/07/2030 18:30,,1'),
            (3, 3, "Bo Sample,Spieler,Club,Training,U16,10/08/2030 17:00,Sick,0"),
            (3, 4, ",Spieler,Club,Training,U16,10/08/2030 17:00,,"),
            (3, 5, "Cy,Spieler,Club,Training,U16,2030-10-08,,1"),
            (3, 6, "Di,Spieler,Club,Training,U16,10/08/2030 17:00,,yes"),
            (3, 7, "Ed,Spieler,Club"),
        ],
        LINES,
    )
    att = {r.Keeper: r for r in Y.attendance(files, lines).collect()}
    assert att["Ann Example"].Stufe == "U15" and att["Ann Example"].Anwesend == 1 and att["Ann Example"].Abwesenheitsgrund is None
    assert att["Ann Example"].Datum == dt.date(2030, 10, 7) and att["Ann Example"].Zeit == "18:30:00"
    assert att["Bo Sample"].Stufe == "Club" and att["Bo Sample"].Abwesenheitsgrund == "Sick"
    assert att[None].Anwesend is None
    val = {r.line_no: (r.status, r.reason) for r in Y.attendance_validation(files, lines).collect()}
    stored = Y.load_validated_attendance(files, lines, scratch)
    assert {r.line_no: (r.status, r.reason) for r in stored.collect()} == val
    from scorelake.sinks.loads import read_current
    assert read_current(spark, f"{scratch}/attendance").count() == 2
    assert sorted(r.reason for r in read_current(spark, f"{scratch}/quarantine").collect()) == ["bad_datetime", "bad_flag", "cell_count", "missing_person"]
    assert val == {
        2: ("ok", None), 3: ("ok", None), 4: ("quarantined", "missing_person"), 5: ("quarantined", "bad_datetime"),
        6: ("quarantined", "bad_flag"), 7: ("quarantined", "cell_count"),
    }


def test_line_ordinals_match_row_number(spark):
    rows = [(f, n * 3 + (f % 2), "x") for f in range(3) for n in range(500 if f == 0 else 7)]  # one file holds most lines
    df = spark.createDataFrame(rows, LINES).repartition(5)
    got = {(r.file_id, r.line_no): r.line_pos for r in line_ordinals(df).collect()}
    want = {}
    for f in range(3):
        nos = sorted(n for g, n, _ in rows if g == f)
        want.update({(f, n): i for i, n in enumerate(nos)})
    assert got == want


def test_training_skills_match_brute_force_on_many_partitions(spark, data_root):
    import csv
    import os

    from scorelake.sources.tables import read_table

    root = os.path.join(data_root, "sf0.1")
    files, lines = read_table(spark, root, "drive_files"), read_table(spark, root, "export_lines")
    got = Y.training_skills(files, lines.repartition(7))
    current = {r.file_id for r in Y.current_files(files, [Y.SKILLS_FILE]).collect()}
    by_file: dict[int, dict[int, str]] = {}
    for r in lines.filter(lines.file_id.isin(list(current))).collect():
        by_file.setdefault(r.file_id, {})[r.line_no] = r.line
    want = 0
    cells = set()
    for fid, numbered in by_file.items():
        text = [numbered[k] for k in sorted(numbered)]
        delim = max(["\t", ",", ";"], key=lambda d: (text[0].count(d), {";": 2, ",": 1, "\t": 0}[d]))
        rows = [next(csv.reader([t], delimiter=delim)) for t in text]
        cats, items, data = rows[1], rows[2], rows[4:]
        long = []
        for pos, r in enumerate(data):
            for j in range(8, max(len(cats), len(items), len(r))):
                v = r[j] if j < len(r) else ""
                if v != "":
                    long.append((r[0], r[2], r[5], cats[j] if j < len(cats) else None, (j - 8) * len(data) + pos))
        behaviours: dict[tuple, int] = {}
        for p, s, d, c, _i in long:
            if c == "Verhalten":
                behaviours[(p, s, d)] = behaviours.get((p, s, d), 0) + 1
        for p, s, d, c, i in long:
            if c == "DEF":
                want += max(1, behaviours.get((p, s, d), 0))
                cells.add((fid, i))
            elif c == "OFF":
                want += 1
                cells.add((fid, i))
    assert got.count() == want
    assert {(r.file_id, r["index"]) for r in got.select("file_id", "index").distinct().collect()} == cells
