"""Loads into stored tables, missing inputs, and reports on gaps, against hand-written or recomputed rows."""

from __future__ import annotations

import datetime
import math
import os

from pyspark.sql import functions as F
from test_workbook import GOAL, HEAD, UNITS, make_xlsx

from scorelake import jobs
from scorelake.plans import football as FB
from scorelake.plans import hockey as HK
from scorelake.plans import league_loads as LL
from scorelake.plans import measurements as MS
from scorelake.sinks import loads as L
from scorelake.sources.tables import read_table


def test_corrected_cup_scores_replace_stored_ones(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.001")
    comps = read_table(spark, root, "competitions").withColumn("load_mode", F.lit("replace")).withColumn("detail_cap", F.lit(1))
    pages = read_table(spark, root, "site_pages")
    first = {r["table"]: r["total"] for r in LL.league_load(spark, comps, pages, scratch).collect()}
    corrected = pages.withColumn("html", F.when(F.col("url").contains("/schedule/"), F.regexp_replace("html", r"\d+–\d+", "9–8")).otherwise(F.col("html")))
    second = {r["table"]: r["total"] for r in LL.league_load(spark, comps, corrected, scratch).collect()}
    assert first["scores"] > 0 and [second[t] for t in ("fixtures", "scores")] == [first[t] for t in ("fixtures", "scores")]
    scores = L.read_current(spark, f"{scratch}/scores").select("venue", "score", "score_opp").distinct().collect()
    assert {tuple(r) for r in scores} == {("home", 9, 8), ("away", 8, 9)}


def test_added_keys_and_replaced_slices(spark, scratch):
    rows = lambda *r: spark.createDataFrame(list(r), "k string, s string, v int")
    slices = spark.createDataFrame([("cup",)], "s string")
    got = L.append_and_replace(rows(("a", "league", 1), (None, "league", 1)), rows(("b", "cup", 1), ("c", "cup", 1)), scratch, ["k"], slices)
    assert got == {"incoming": 3, "written": 3, "total": 3}
    got = L.append_and_replace(rows(("a", "league", 2), ("d", "league", 2)), rows(("b", "cup", 2)), scratch, ["k"], slices)
    assert got == {"incoming": 3, "written": 2, "total": 3}
    assert {tuple(r) for r in L.read_current(spark, scratch).collect()} == {("a", "league", 1), ("d", "league", 2), ("b", "cup", 2)}


def test_unreadable_workbooks_and_numeric_labels(spark, scratch):
    head = [*HEAD[:6], 30, *HEAD[7:]]
    files = [(1, make_xlsx([head, UNITS, GOAL])), (2, b"made up for this test: no workbook"), (3, None)]
    got = MS.load_body_measurements(spark.createDataFrame(files, "file_id long, content binary"), scratch)
    assert [(r["variable"], r["value"]) for r in got.collect()] == [("30.0", 181.5)]
    assert {r["file_id"] for r in L.read_current(spark, f"{scratch}/unreadable").collect()} == {2, 3}


def test_goalie_history_without_goalie_pages(spark, data_root, scratch):
    pages = read_table(spark, os.path.join(data_root, "sf0.001"), "site_pages").filter(~F.col("url").contains(HK.HOST))
    pages.write.parquet(f"{scratch}/site_pages.parquet")
    history = jobs.goalie_history(spark, scratch)
    assert history.count() == 0 and history.columns == HK.HISTORY_COLUMNS


def test_goalie_team_splits(spark):
    day = datetime.date(2031, 1, 5)

    def row(player, team, games, minutes=60.0, wins=1):
        return (player, 30, team, games, games, wins, 0, 0, 2, 20 * games, 18 * games, 0, minutes, day)

    # made-up goalies
    rows = [
        row("Ok", "2TM", 5, 100.004, 2), row("Ok", "B", 2, 40.0), row("Ok", "A", 3, 60.0),
        row("Off", "2TM", 6, 120.0, 2), row("Off", "A", 2), row("Off", "B", 3),
        row("Short", "3TM", 4, 120.0, 2), row("Short", "A", 2), row("Short", "B", 2),
        row("Twice", "2TM", 4), row("Twice", "A", 2), row("Twice", "A", 3),
        row("Alone", "A", 2),
    ]
    types = dict.fromkeys(HK.HISTORY_COLUMNS, "int") | {"player": "string", "team": "string", "minutes_played": "double", "created_date": "date"}
    history = spark.createDataFrame(rows, ", ".join(f"{n} {t}" for n, t in types.items()))
    # two teams with two goals against each: the totals above say two
    history = history.withColumn("goals_against", F.when(F.col("team").endswith("TM"), 4).otherwise(F.col("goals_against")))
    got = {r["player"]: tuple(r)[2:] for r in HK.goalie_team_splits(history).collect()}
    assert got == {
        "Ok": (["A", "B"], 0, 0, 0, [], "ok"),
        "Off": (["A", "B"], -1, -20, -18, ["games_played", "games_started", "saves", "shots"], "mismatch"),
        "Short": (["A", "B"], 0, 0, 0, [], "incomplete"),
        "Twice": (["A"], None, None, None, [], "ambiguous"),
    }


def test_match_page_fetch_gaps(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    comps, pages = read_table(spark, root, "backfill_competitions"), read_table(spark, root, "backfill_pages")
    caps = {r["competition_id"]: r["detail_cap"] for r in comps.collect()}
    fetches: dict[str, list[bool]] = {}
    for r in pages.filter(F.col("url").contains("/en/matches/")).select("url", "http_status", F.length("html").alias("n")).collect():
        fetches.setdefault(r["url"].split("/en/matches/")[1].split("/")[0], []).append(r["http_status"] == 200 and bool(r["n"]))
    first = {}
    for r in FB.fixtures_all_fetches(comps, pages).select("competition_id", "match_id", "inserted_timestamp").collect():
        key = (r["competition_id"], r["match_id"])
        first[key] = min(first.get(key, r["inserted_timestamp"]), r["inserted_timestamp"])
    days: dict[tuple, list[str]] = {}
    for r in FB.fixtures(comps, pages).collect():
        if not any(fetches.get(r["match_id"], [])):
            days.setdefault((r["competition_id"], first[r["competition_id"], r["match_id"]].date()), []).append(r["match_id"])
    want, done = set(), dict.fromkeys(caps, 0)
    for (comp, day), ids in sorted(days.items()):
        done[comp] += len(ids)
        cap = caps[comp]
        run = 1 if cap is None else None if cap < 1 else math.ceil(done[comp] / cap)
        tried = [fetches[i] for i in ids if i in fetches]
        want.add((comp, day, len(ids), len(ids) - len(tried), sum(map(len, tried)), tuple(sorted(ids)), run))
    got = {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in FB.match_page_fetch_gaps(comps, pages).collect()}
    assert want and got == want


def test_page_reads_are_limited_by_url(spark, data_root):
    pages = read_table(spark, os.path.join(data_root, "sf0.001"), "site_pages")
    chosen = spark.createDataFrame([(1,)], "page_id long")
    for part in (FB.COMPETITION_PREFIX, FB.MATCH_PREFIX):
        plan = FB.with_html(pages, chosen, part)._jdf.queryExecution().executedPlan().toString()
        assert f"StringContains(url,{part})" in plan
