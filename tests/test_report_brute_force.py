"""Reports recomputed by plain pandas over their collected inputs (sample tables at sf0.01)."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from scorelake.plans import football as FB
from scorelake.plans import football_reports as FR
from scorelake.plans import hockey as HK
from scorelake.plans import youth as Y
from scorelake.sources.tables import read_table


def same(got: pd.DataFrame, want: pd.DataFrame, keys: list[str]) -> None:
    cols = [c for c in want.columns]
    g = got[cols].sort_values(keys).reset_index(drop=True)
    w = want[cols].sort_values(keys).reset_index(drop=True)
    assert len(g) == len(w)
    for c in cols:
        for a, b in zip(g[c], w[c]):
            if isinstance(b, float) or isinstance(a, float):
                na, nb = a is None or (isinstance(a, float) and math.isnan(a)), b is None or (isinstance(b, float) and math.isnan(b))
                assert na == nb and (na or abs(a - b) < 1e-9), (c, a, b)
            else:
                assert (a is None and b is None) or a == b or (pd.isna(a) and pd.isna(b)), (c, a, b)


@pytest.fixture(scope="module")
def fb(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    comps, pages = read_table(spark, root, "competitions"), read_table(spark, root, "site_pages")
    fx = FB.fixtures_internal(comps, pages)
    keepers, shots = FB.match_details(comps, pages, fx)
    return {"fx": fx, "scores": FB.scores_from_fixtures(fx), "keepers": keepers, "shots": shots, "pages": pages}


def test_shot_reports(fb):
    sh = fb["shots"].toPandas()
    goal, pen = sh.outcome == "Goal", sh.notes == "Penalty"
    want = sh.assign(g=goal, p=pen, pg=goal & pen).groupby(["competition", "team_id", "player"], dropna=False).agg(
        shots=("g", "size"), goals=("g", "sum"), xg_total=("xg", lambda s: s.sum() if s.notna().any() else None),
        penalties=("p", "sum"), penalty_goals=("pg", "sum")).reset_index()
    same(FR.player_shot_totals(fb["shots"]).toPandas(), want, ["competition", "team_id", "player"])
    a = sh[sh.assist_player1.notna()].assign(g=lambda d: d.outcome == "Goal")
    want = a.groupby(["competition", "team_id", "assist_player1", "player"]).agg(shots=("g", "size"), goals=("g", "sum")).reset_index()
    same(FR.assist_pairs(fb["shots"]).toPandas(), want, ["competition", "team_id", "assist_player1", "player"])
    band = sh.distance.map(lambda d: "unknown" if pd.isna(d) else "00-05" if d <= 5 else "06-11" if d <= 11 else "12-17" if d <= 17 else "18-24" if d <= 24 else "25+")
    b = sh.assign(band=band, g=goal, p=pen)
    want = b.groupby(["bodypart", "band"]).agg(shots=("g", "size"), goals=("g", "sum"), penalties=("p", "sum"),
                                                 xg_sum=("xg", lambda s: s.sum() if s.notna().any() else None)).reset_index()
    want["conversion"] = want.goals / want.shots
    same(FR.shot_conversion_by_distance(fb["shots"]).toPandas(), want, ["bodypart", "band"])


def test_keeper_reports(fb):
    k = fb["keepers"].toPandas()
    g = k.groupby(["competition", "team_id", "player"])
    want = pd.DataFrame({
        "appearances": g.size(), "shots_faced": g.shots.sum().astype("int64"), "goals_against": g.goals.sum().astype("int64"),
        "saves": g.saves.sum().astype("int64"),
    }).reset_index()
    want["save_pct"] = [100.0 * s / f if f > 0 else None for s, f in zip(want.saves, want.shots_faced)]
    same(FR.keeper_season_totals(fb["keepers"]).toPandas(), want, ["competition", "team_id", "player"])


def test_team_and_competition_summaries(fb):
    s = fb["scores"].toPandas()
    g = s.groupby(["competition", "team_id"])
    want = pd.DataFrame({"matches": g.size(), "goals_for": g.score.sum(), "goals_against": g.score_opp.sum()}).reset_index()
    same(FR.team_xg_summary(fb["scores"]).toPandas(), want, ["competition", "team_id"])
    f = FR._goals(fb["fx"]).toPandas()
    want = f.groupby("competition_id").agg(matches=("hg", "size"), home_goals=("hg", "sum"), away_goals=("ag", "sum")).reset_index()
    want["home_wins"] = f.assign(w=f.hg > f.ag).groupby("competition_id").w.sum().values
    same(FR.competition_summary(fb["fx"]).toPandas(), want, ["competition_id"])


def test_goalie_reports(spark, fb):
    hist_df = HK.goalie_history(fb["pages"])
    h = hist_df.toPandas()
    got = HK.goalie_daily_deltas(hist_df).toPandas()
    rows = []
    for (p, t), g in h.groupby(["player", "team"]):
        if g.created_date.duplicated().any():
            continue
        g = g.sort_values("created_date")
        prev = g.shift(1)
        for cur, pr in zip(g.itertuples(), prev.itertuples()):
            if pd.isna(pr.created_date):
                continue
            rows.append((p, t, cur.created_date, cur.saves - pr.saves))
    assert sorted((r.player, r.team, r.created_date, r.saves_delta) for r in got.itertuples()) == sorted(rows)
    last = h[h.created_date == h.created_date.max()]
    q = last[(last.games_played >= 10) & (last.shots > 0) & ~last.team.fillna("").str.endswith("TM")].copy()
    q["save_pct"] = q.saves / q.shots
    q = q.sort_values(["save_pct", "saves", "player", "team"], ascending=[False, False, True, True]).head(10)
    got = HK.goalie_save_leaders(hist_df).toPandas()
    assert list(got.player) == list(q.player) and list(got["rank"]) == list(range(1, len(q) + 1))


def test_fixture_derived_reports(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    comps, pages = read_table(spark, root, "competitions"), read_table(spark, root, "site_pages")
    fx_df = FB.fixtures_internal(comps, pages)
    f = fx_df.toPandas()
    pat = r"^\s*\((\d+)\)\s*(\d+)\s*–\s*(\d+)\s*\((\d+)\)\s*$"
    m = f.score.str.extract(pat)
    so = f[m[0].notna()].assign(p=m[0].astype(float), q=m[3].astype(float))
    got = FR.penalty_shootouts(fx_df).toPandas()
    want_winner = [h if p > q else a if q > p else None for h, a, p, q in zip(so.home_id, so.away_id, so.p, so.q)]
    assert sorted(zip(got.match_id, got.winner_id.fillna(""))) == sorted(zip(so.match_id, [w or "" for w in want_winner]))
    assert len(got) > 0
    counts = FR.fixture_column_counts(fx_df).toPandas()
    for c in ["xg", "notes", "round", "match_id"]:
        for cid, g in f.groupby("competition_id"):
            n = int((g[c].notna() & (g[c].astype(str) != "")).sum())
            assert counts[(counts.competition_id == cid) & (counts.column_name == c)].non_blank.iloc[0] == n
    teams = FB.teams_from_fixtures(fx_df, comps).toPandas()
    cand = pd.concat([
        f[["home_id", "home", "competition_id", "fixture_idx"]].set_axis(["team_id", "name", "c", "o"], axis=1).assign(side=0),
        f[["away_id", "away", "competition_id", "fixture_idx"]].set_axis(["team_id", "name", "c", "o"], axis=1).assign(side=1),
    ]).sort_values(["side", "c", "o"]).drop_duplicates("team_id")
    strip = dict(zip(comps.toPandas().competition_id, comps.toPandas().strip_country))
    want = {t: (n.rsplit(" ", 1)[0] if strip.get(c) and " " in n else n) for t, n, c in zip(cand.team_id, cand.name, cand.c)}
    assert dict(zip(teams.team_id, teams.team_name)) == want


def test_measurement_reports(spark, data_root):
    from scorelake.plans import measurements as MS

    root = os.path.join(data_root, "sf0.1")
    wb = read_table(spark, root, "workbook_files")
    m = MS.body_measurements_all_positions(wb).toPandas()
    m["d"] = pd.to_datetime(m.date, format="%Y-%m-%d", errors="coerce")
    ok = m[m.d.notna()]
    daily = ok.groupby(["name", "vorname", "birthday", "variable", "d"], dropna=False).value.mean().reset_index()
    got = MS.measurement_growth(wb).toPandas()
    for key, g in list(daily.groupby(["name", "vorname", "birthday", "variable"], dropna=False))[:200]:
        g = g.sort_values("d")
        row = got[(got.name == key[0]) & (got.vorname == key[1]) & (got.variable == key[3])]
        row = row[row.birthday.isna()] if pd.isna(key[2]) else row[row.birthday == key[2]]
        assert len(row) == 1
        assert abs(row.change.iloc[0] - (g.value.iloc[-1] - g.value.iloc[0])) < 1e-9 and row.dates.iloc[0] == len(g)
    med = MS.measurement_median_approx(wb).toPandas()
    m["level"] = m.team.map(lambda t: t.rsplit(", ", 1)[-1] if isinstance(t, str) else None)
    for r in med.itertuples():
        vals = np.sort(m[(m.level == r.level) & (m.variable == r.variable)].value.to_numpy()) if r.level is not None else None
        if vals is None:
            continue
        ranks = np.nonzero(vals == r.median)[0]
        assert len(vals) == r.n and len(ranks) and min(abs(ranks - 0.5 * len(vals))) <= max(1, 0.01 * len(vals))


def test_schedule_audits(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    comps, pages = read_table(spark, root, "competitions"), read_table(spark, root, "site_pages")
    runs = FB.fixtures_all_fetches(comps, pages)
    r = runs.select("competition_id", "page_id", "inserted_timestamp", "match_id").toPandas()
    want, fetches = set(), FB.schedule_fetches(comps, pages)
    for cid, f in fetches.select("competition_id", "page_id", "fetched_at").toPandas().groupby("competition_id"):
        g, order = r[r.competition_id == cid], f.sort_values(["fetched_at", "page_id"]).page_id.tolist()
        prev: set = set()
        for pid in order:
            cur = set(g[g.page_id == pid].match_id)
            want |= {(pid, m) for m in cur - prev}
            prev = cur
    got = FR.schedule_changes(runs, fetches).toPandas()
    assert set(zip(got.page_id, got.match_id)) == want
    variants = FR.team_name_variants(comps, pages).toPandas()
    assert len(variants) > 0 and all(list(n) == sorted(n) and len(n) == k >= 2 for n, k in zip(variants.names, variants.n_names))
