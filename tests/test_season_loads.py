"""Season loads against a plain replay of one run after another."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from scorelake.plans import football as FB
from scorelake.plans import season_loads as SL
from scorelake.sinks import loads as L
from scorelake.sources.tables import read_table


def replay(runs, shown, yields):
    """What every run stores and leaves open, with plain tables that each run changes.

    ``runs`` has (competition, page, mode, cap) in order, ``shown`` the match ids of each run's page in order,
    ``yields`` the numbers of keeper rows and shots that a match's page has.
    """
    fixtures, keepers, shots, out = defaultdict(list), {}, {}, {}
    for competition, page, mode, cap in runs:
        matches = shown[competition, page]
        if mode == "replace":
            fixtures[competition] = list(matches)
        else:
            known = {m for held in fixtures.values() for m in held}
            fixtures[competition] += [m for m in matches if m not in known]
        backlog = [m for m in matches if m not in keepers or m not in shots]
        taken = backlog if cap is None else backlog[: max(cap, 0)]
        new = [0, 0]
        for match in dict.fromkeys(taken):
            for i, table in enumerate((keepers, shots)):
                count = yields.get(match, (0, 0))[i]
                if match not in table and count:
                    table[match] = count
                    new[i] += count
        after = [m for m in matches if m not in keepers or m not in shots]
        out[competition, page] = (len(matches), len(fixtures[competition]), len(backlog), len(taken), len(after), *new)
    return out, fixtures


def seen(report):
    return {
        (r.competition_id, r.page_id): (r.incoming, r.stored_fixtures, r.backlog_before, r.taken, r.backlog_after, r.new_keeper_rows, r.new_shot_rows)
        for r in report
    }


def test_decisions_equal_a_replay(spark):
    """Competitions that list each other's matches, repeated matches, caps of none and zero, pages without matches."""
    draw = random.Random(5)
    modes = {1: ("append", 2), 2: ("replace", 1), 3: ("append", None), 4: ("append", 0), 5: ("replace", None)}
    pages = [(draw.choice(list(modes)), page) for page in range(1, 61)]
    shown = {(c, p): [f"m{draw.randrange(12) if c < 4 else 100 * c + draw.randrange(6)}" for _ in range(draw.randrange(7))] for c, p in pages}
    yields = {m: (draw.randrange(3), draw.randrange(3)) for held in shown.values() for m in held if draw.random() < 0.9}
    want, _ = replay([(c, p, *modes[c]) for c, p in pages], shown, yields)

    runs = spark.createDataFrame(
        [(c, p, p, *modes[c]) for c, p in pages], "competition_id long, page_id long, fetched_at long, load_mode string, detail_cap int"
    ).withColumn("fetched_at", F.timestamp_seconds("fetched_at"))
    fx = spark.createDataFrame(
        [(c, p, i, m) for (c, p), held in shown.items() for i, m in enumerate(held)], "competition_id long, page_id long, fixture_idx long, match_id string"
    )
    found = spark.createDataFrame(
        [(m, False, False, *n) for m, n in yields.items()], "match_id string, has_keepers boolean, has_shots boolean, keeper_rows long, shot_rows long"
    )
    held = fx.select("competition_id", "match_id").limit(0)
    decided = SL.decide_runs(runs, fx, found, held)
    teams = runs.select("competition_id", "page_id").limit(0)
    assert seen(SL._report(runs, decided, teams, held).collect()) == want


def test_season_load_continues_where_it_stopped(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.001")
    comps, pages = read_table(spark, root, "backfill_competitions"), read_table(spark, root, "backfill_pages")
    whole = SL.season_load(spark, comps, pages, f"{scratch}/whole").collect()

    fx = FB.fixtures_all_fetches(comps, pages).filter("match_id is not null").orderBy("page_id", "fixture_idx").collect()
    keepers, shots = (Counter(r.match_id for r in t.collect()) for t in FB.match_details(comps, pages, FB.fixtures_all_fetches(comps, pages)))
    shown, teams = defaultdict(list), defaultdict(set)
    for r in fx:
        shown[r.competition_id, r.page_id].append(r.match_id)
        teams[r.competition_id, r.page_id] |= {r.home_id, r.away_id} - {None}
    runs = FB.schedule_fetches(comps, pages).join(comps, "competition_id").orderBy("fetched_at", "page_id").collect()
    want, fixtures = replay(
        [(r.competition_id, r.page_id, r.load_mode, r.detail_cap) for r in runs], shown, {m: (keepers[m], shots[m]) for m in {*keepers, *shots}}
    )
    assert seen(whole) == want and len(whole) == len(runs)
    brought, new_teams = set(), {}
    for r in runs:
        own = teams[r.competition_id, r.page_id]
        new_teams[r.competition_id, r.page_id] = len(own - brought)
        brought |= own
    assert {(r.competition_id, r.page_id): r.new_teams for r in whole} == new_teams

    target = f"{scratch}/parts"
    assert SL.season_load(spark, comps, pages, target, at_most=3).count() == 3
    # a load that stopped before its report: its rows do not count, and its runs are taken again
    spark.read.parquet(f"{target}/fixtures").drop(L.LOAD).write.parquet(f"{target}/fixtures/{L.LOAD}=2")
    parts = SL.season_load(spark, comps, pages, target).collect()
    assert sorted(parts) == sorted(whole)
    assert sorted(SL.season_load(spark, comps, pages, target).collect()) == sorted(whole)
    for at in (f"{scratch}/whole", target):
        stored = Counter((r.competition_id, r.match_id) for r in SL.stored_table(spark, at, "fixtures").collect())
        assert stored == Counter((c, m) for c, held in fixtures.items() for m in held)
        assert SL.stored_table(spark, at, "scores").count() == 2 * stored.total()
        assert {r.team_id for r in SL.stored_table(spark, at, "teams").collect()} == brought
        assert SL.stored_table(spark, at, "gk_stats").count() == sum(r.new_keeper_rows for r in whole)
        assert SL.stored_table(spark, at, "shots").count() == sum(r.new_shot_rows for r in whole)
