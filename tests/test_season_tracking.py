"""Stored scores, corrections, title chances and training conflicts, against replays and hand-written rows."""

from __future__ import annotations

import datetime
import itertools
import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from scorelake.plans import football as FB
from scorelake.plans import football_reports as FR
from scorelake.plans import league_loads as LL
from scorelake.plans import youth as Y
from scorelake.sources.tables import read_table


@pytest.fixture(scope="module")
def crawl(spark, sf001):
    """Competitions with their pages, all played fixtures of every run, and the runs in time order."""
    comps, pages = (read_table(spark, sf001, f"backfill_{t}") for t in ("competitions", "pages"))
    shown = [r.asDict() for r in FB.fixtures_all_fetches(comps, pages).drop("extra", "extra_labels").collect()]
    runs = sorted((r["fetched_at"], r["page_id"], r["competition_id"]) for r in FB.schedule_fetches(comps, pages).collect())
    rows = {run: sorted((r for r in shown if (r["page_id"], r["competition_id"]) == run[1:] and r["match_id"]), key=lambda r: r["fixture_idx"]) for run in runs}
    return comps, pages, rows


@pytest.mark.parametrize("swap", [False, True])
def test_stored_scores_match_a_run_by_run_replay(spark, crawl, scratch, swap):
    comps, pages, runs = crawl
    if swap:
        comps = comps.withColumn("load_mode", F.when(F.col("load_mode") == "append", "replace").otherwise("append"))
    modes = {r["competition_id"]: r["load_mode"] for r in comps.collect()}
    stored = []
    for (_, _, comp), rows in runs.items():
        if modes[comp] == "replace":
            stored = [r for r in stored if r["competition_id"] != comp] + rows
        else:
            known = {r["match_id"] for r in stored}
            stored += [r for r in rows if r["match_id"] not in known]
    want = sorted((r["match_id"], v, r["inserted_timestamp"], r[f"{v}_id"]) for r in stored for v in ("home", "away"))
    for _ in range(2):  # loading again into the same table changes nothing
        got = LL.league_scores_load(spark, comps, pages, scratch).collect()
        assert want and sorted((r["match_id"], r["venue"], r["inserted_timestamp"], r["team_id"]) for r in got) == want


def test_corrections_of_stored_fixtures(spark, crawl):
    comps, pages, _ = crawl
    comps = comps.withColumn("load_mode", F.lit("append"))
    last = FB.latest_per(FB.schedule_fetches(comps, pages), ["competition_id"]).select("page_id", F.lit(True).alias("last"))
    # made up for the test: every latest schedule shows a 9-8
    corrected = pages.join(last, "page_id", "left").withColumn("html", F.when(F.col("last"), F.regexp_replace("html", r"\d+–\d+", "9–8")).otherwise(F.col("html"))).drop("last")
    _, _, runs = crawl
    first, latest = {}, {}
    for (_, _, comp), rows in runs.items():
        latest[comp] = {r["match_id"] for r in rows}
        for r in rows:
            first.setdefault(r["match_id"], r)
    got = {r["match_id"]: r for r in LL.stored_fixture_corrections(comps, corrected).collect()}
    newest = {r["page_id"] for r in last.collect()}
    assert set(got) >= {m for m, r in first.items() if r["match_id"] not in latest[r["competition_id"]]}
    for match, row in got.items():
        assert row["stored_score"] == first[match]["score"] and first[match]["page_id"] not in newest
        if match in latest[row["competition_id"]]:
            assert row["status"] == "changed" and "score" in row["changed"] and "9–8" in row["latest_score"]
        else:
            assert (row["status"], row["changed"], row["latest_score"]) == ("withdrawn", [], None)


def test_title_chances_match_all_outcomes():
    teams = pd.DataFrame({"competition": "1", "team_id": ["a", "b", "c"], "points": [4, 3, 3], "goal_diff": [1, 0, 0], "goals_for": [3, 2, 2]})
    matches = pd.DataFrame({"home_id": ["b", "c"], "away_id": ["c", "a"], "home_mean": [1.4, 0.8], "away_mean": [0.9, 1.1]})
    chance = dict.fromkeys("abc", 0.0)
    means = [1.4, 0.9, 0.8, 1.1]
    for goals in itertools.product(range(9), repeat=4):
        p = math.prod(math.exp(-m) * m**g / math.factorial(g) for m, g in zip(means, goals, strict=True))
        table = {t: [p0, d, g] for t, p0, d, g in teams.drop(columns="competition").itertuples(index=False)}
        for (h, a), (x, y) in zip([("b", "c"), ("c", "a")], [goals[:2], goals[2:]], strict=True):
            for team, own, other in ((h, x, y), (a, y, x)):
                gain = [3 if own > other else int(own == other), own - other, own]
                table[team] = [s + t for s, t in zip(table[team], gain, strict=True)]
        for team in table:
            chance[team] += p * (table[team] == max(table.values()))
    got = FR._title_chances(teams, matches)
    assert all(abs(r.title_chance - chance[r.team_id]) < 0.02 for r in got.itertuples())
    assert FR._title_chances(teams, matches[:0])["title_chance"].tolist() == [1, 0, 0]


def test_outlook_adds_up(spark, crawl):
    comps, pages, _ = crawl
    rows = FR.season_outlook(comps, pages).collect()
    assert len({(r["competition_id"], r["team_id"]) for r in rows}) == len(rows) > 0
    for r in rows:
        assert r["points"] <= r["expected_points"] <= r["points"] + 3 * r["remaining"]
    for comp in {r["competition_id"] for r in rows}:
        assert sum(r["title_chance"] for r in rows if r["competition_id"] == comp) > 0.98


def test_youth_load_counts_stored_rows(spark, scratch):
    when = datetime.datetime(2031, 1, 1)
    files = spark.createDataFrame([(1, 7, "goalkeepers.csv", 1, when, 1), (2, 7, "goalkeepers.csv", 2, when, 1), (3, 8, "goalkeepers.csv", 1, when, 1)],
                                  "file_id long, folder_id long, file_name string, version int, modified_at timestamp, size_bytes long")
    lines = spark.createDataFrame([(1, 1, "Vorname;Name"), (1, 2, "Old;Row"), (2, 1, "Vorname;Name"), (2, 2, "Ann;Lee"), (2, 3, ""), (2, 4, "Ann;Lee")], "file_id long, line_no int, line string")
    for _ in range(2):
        got = Y.youth_training_load(files, lines, scratch).collect()
        assert {tuple(r) for r in got} == {("goalies", 2, 2), ("goalies", 3, 0)}


def test_second_league_load_adds_only_match_details(spark, data_root, scratch):
    comps, pages = (read_table(spark, os.path.join(data_root, "sf0.001"), f"backfill_{t}") for t in ("competitions", "pages"))
    rows = LL.league_load_rerun(spark, comps.withColumn("detail_cap", F.lit(2)), pages, scratch).collect()
    assert len(rows) == comps.count() and any(r["taken"] for r in rows)
    for r in rows:
        assert r["new_fixtures"] == r["new_teams"] == r["new_scores"] == 0
        assert r["taken"] == min(2, r["backlog_before"]) and 0 <= r["backlog_before"] - r["backlog_after"] <= r["taken"]
