"""Reports against rows worked out by hand. All pages, exports and players are made up for the tests."""

from __future__ import annotations

import datetime

from scorelake.plans import football as FB
from scorelake.plans import football_reports as FR
from scorelake.plans import youth as Y

PAGES = "page_id long, url string, fetched_at timestamp, http_status int, html string"
KEEPERS = "match_id string, team_id string, competition string, player string, min int, psxg double, goals int, table_idx int, row_idx int"
COMPETITIONS = "competition_id long, history_url string"


def at(day: int) -> datetime.datetime:
    return datetime.datetime(2031, 5, day, 12)


def table(*rows: str) -> str:
    return "<table><thead><tr><th>Season</th><th>Name</th></tr></thead><tbody>" + "".join(f"<tr>{r}</tr>" for r in rows) + "</tbody></table>"


def test_latest_season(spark):
    def season(years: str, name: str = "Upper  <b>Tarn</b>\n League") -> str:
        return f'<td><a href="/en/comps/7/{years}/{years}-Tarn-Stats"> {years} </a></td><td>{name}</td>'

    url = f"{FB.ORIGIN}/en/comps/7/history/Tarn"
    pages = [
        (1, url, at(1), 200, table(season("2029-2030"))),
        (2, url, at(3), 200, table(season("2028-2029"))),
        (3, url, at(3), 200, table(season("2030-2031"), season("2029-2030")) + table(season("1999-2000"))),  # a tie: the larger id
        (4, url, at(4), 200, ""),
        (5, url, at(5), 503, table(season("2031-2032"))),
        (6, f"{FB.ORIGIN}/en/comps/8/history/Fell", at(5), 404, table(season("2031-2032"))),
    ]
    comps = spark.createDataFrame([(70, url), (80, f"{FB.ORIGIN}/en/comps/8/history/Fell")], COMPETITIONS)
    base = f"{FB.ORIGIN}/en/comps/7/2030-2031/"
    assert [tuple(r) for r in FB.latest_season(comps, spark.createDataFrame(pages, PAGES)).collect()] == [
        (70, "Upper Tarn League", "2030-2031", f"{base}2030-2031-Tarn-Stats", f"{base}schedule/", at(3))
    ]


def test_team_names_at_any_schedule_address(spark):
    def game(home: str, away: str) -> str:
        return f'<table><thead><tr><th>Home</th><th>Score</th><th>Away</th></tr></thead><tbody><tr><td><a href="/en/squads/aa11/x">{home}</a></td><td></td><td><a href="/en/squads/bb22/y">{away}</a></td></tr></tbody></table>'

    pages = [
        (1, f"{FB.ORIGIN}/en/comps/7/schedule/", at(1), 200, game("Tarn", "Fell")),
        (2, f"{FB.ORIGIN}/de/cups/schedule/", at(2), 200, game("Tarn ct", "Fell")),
        (3, f"{FB.ORIGIN}/en/comps/7/schedule/", at(3), 500, game("Tarn", "Fell Town")),
        (4, f"{FB.ORIGIN}/en/comps/7/history/", at(3), 200, game("Tarn", "Fell City")),
    ]
    got = FR.team_name_variants(spark.createDataFrame([], COMPETITIONS), spark.createDataFrame(pages, PAGES))
    assert [tuple(r) for r in got.select("team_id", "names", "n_names").collect()] == [("aa11", ["Tarn", "Tarn ct"], 2)]


def test_keeper_reports(spark):
    keepers = spark.createDataFrame(
        [
            ("m1", "t1", "Tarn", "Cy", 10, 0.5, 1, 9, 2),  # out of page order
            ("m1", "t1", "Tarn", "Ann", 60, 1.5, 1, 9, 0),
            ("m1", "t1", "Tarn", "Bo", 20, None, None, 9, 1),
            ("m1", "t2", "Tarn", "Di", 90, 0.25, 0, 16, 0),
            ("m2", "t1", "Tarn", "Ann", 30, 1.0, 0, 16, 0),
            ("m2", "t2", "Tarn", "Ed", None, 0.5, 2, 9, 0),
        ],
        KEEPERS,
    )
    assert [tuple(r) for r in FR.keeper_substitutions(keepers).collect()] == [("m1", "t1", 3, "Ann", ["Bo", "Cy"], 60)]
    got = FR.keeper_goals_prevented(keepers).select("player", "appearances", "minutes", "psxg_faced", "goals_against", "goals_prevented", "per90")
    assert sorted(tuple(r) for r in got.collect()) == [
        ("Ann", 2, 90, 2.5, 1, 1.5, 1.5),
        ("Bo", 1, 20, None, 0, None, None),
        ("Cy", 1, 10, 0.5, 1, -0.5, -4.5),
        ("Di", 1, 90, 0.25, 0, 0.25, 0.25),
        ("Ed", 1, 0, 0.5, 2, -1.5, None),
    ]


def test_goals_reconcile(spark):
    scores = spark.createDataFrame([("m1", "t1", 2), ("m1", "t2", 0), ("m2", "t1", 1), ("m2", "t3", None), ("m3", "t1", 4)], "match_id string, team_id string, score int")
    shots = spark.createDataFrame([("m1", "t1", "Goal"), ("m1", "t1", "Goal"), ("m1", "t2", "Saved"), ("m2", "t3", "Goal"), ("m3", "t1", "Goal")], "match_id string, team_id string, outcome string")
    keepers = spark.createDataFrame([("m1",), ("m1",), ("m2",)], "match_id string")
    got = FR.goals_reconcile(scores, keepers, shots).select("match_id", "team_id", "score", "shot_goals", "agrees")
    assert sorted(tuple(r) for r in got.collect()) == [
        ("m1", "t1", 2, 2, True), ("m1", "t2", 0, 0, True), ("m2", "t1", 1, 0, False), ("m2", "t3", None, 1, False)
    ]


def test_training_calendar(spark, sf001):
    from scorelake.sources.tables import read_table

    files, lines = read_table(spark, sf001, "drive_files"), read_table(spark, sf001, "export_lines")
    days = [r["Datum"] for r in Y.training_skills(files, lines).select("Datum").distinct().collect() if r["Datum"]]
    got = Y.training_calendar(files, lines).collect()
    first, last = min(days), max(days)
    want = [first + datetime.timedelta(n) for n in range((last - first).days + 1)]
    assert [tuple(r) for r in got] == [
        (d, d.year, d.month, d.strftime("%B"), d.day, d.strftime("%A"), d.timetuple().tm_yday, d.strftime("%Y-%m")) for d in want
    ]
    assert Y.training_calendar(files, lines.limit(0)).count() == 0
