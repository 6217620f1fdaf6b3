"""Football datasets on the sample tables: laws, brute-force checks and agreement between jobs."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from scorelake.plans import football as FB
from scorelake.plans import football_reports as FR
from scorelake.sources.tables import read_table


@pytest.fixture(scope="module")
def ds(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    comps, pages = read_table(spark, root, "competitions"), read_table(spark, root, "site_pages")
    fx = FB.fixtures_internal(comps, pages).persist()
    keepers, shots = FB.match_details(comps, pages, fx)
    out = {
        "comps": comps, "pages": pages, "fx": fx,
        "scores": FB.scores_from_fixtures(fx).persist(),
        "keepers": keepers.persist(), "shots": shots.persist(),
    }
    yield out
    for v in out.values():
        v.unpersist()


def test_two_score_rows_per_fixture_and_goal_law(ds):
    s = ds["scores"].toPandas()
    assert len(s) == 2 * ds["fx"].count()
    by = s.groupby("match_id")
    assert (by.size() == 2).all()
    for _mid, g in by:
        h, a = g[g.venue == "home"].iloc[0], g[g.venue == "away"].iloc[0]
        assert h.score == a.score_opp and a.score == h.score_opp and h["index"] == a["index"]


def test_fixture_ids_are_unique_and_linked(ds):
    f = ds["fx"].select("match_id", "url", "home_id", "away_id").toPandas()
    assert f.match_id.is_unique and f.match_id.notna().all()
    assert all(u.startswith(FB.ORIGIN + FB.MATCH_PREFIX + m) for u, m in zip(f.url, f.match_id))


def test_standings_match_brute_force(ds):
    s = ds["scores"].toPandas()
    got = {(r.competition, r.team_id): (r.points, r.goal_diff, r["rank"]) for r in FR.league_standings(ds["scores"]).collect()}
    table = {}
    for (c, t), g in s.groupby(["competition", "team_id"]):
        pts = int(((g.score > g.score_opp) * 3 + (g.score == g.score_opp)).sum())
        table[(c, t)] = (pts, int((g.score - g.score_opp).sum()), int(g.score.sum()))
    for (c, t), (pts, gd, gf) in table.items():
        better = sum(1 for (c2, _), v in table.items() if c2 == c and v > (pts, gd, gf))
        assert got[(c, t)] == (pts, gd, better + 1)


def test_form_law_and_rolling_points(ds):
    f = FR.team_form_rolling(ds["scores"]).toPandas()
    assert (f.form_matches == f.match_no.clip(upper=5)).all()
    for _k, g in f.sort_values("match_no").groupby(["competition", "team_id"]):
        assert list(g.form_points) == list(g.points.rolling(5, min_periods=1).sum().astype(int))


def test_expected_points_law(ds):
    g = FR._goals(ds["fx"]).withColumn("hx", F.col("xg").try_cast("double")).withColumn("ax", F.col("xg_away").try_cast("double"))
    g = g.filter(F.col("hx").isNotNull() & F.col("ax").isNotNull())
    home, draw, away = FR._outcome_probs(F.col("hx"), F.col("ax"))
    rows = g.select("hx", "ax", home.alias("w"), draw.alias("d"), away.alias("l")).limit(50).collect()
    for r in rows:
        k = np.arange(0, 60)
        ph = np.exp(-r.hx) * r.hx ** k / np.array([math.factorial(int(i)) for i in k])
        pa = np.exp(-r.ax) * r.ax ** k / np.array([math.factorial(int(i)) for i in k])
        joint = np.outer(ph, pa)
        assert abs(np.tril(joint, -1).sum() - r.w) < 1e-9 and abs(np.trace(joint) - r.d) < 1e-9
        assert abs((3 * r.w + r.d) + (3 * r.l + r.d) - (2 + (1 - r.d))) < 1e-9


def test_head_to_head_brute_force(ds):
    f = FR._goals(ds["fx"]).select("competition", "home_id", "away_id", "hg", "ag").toPandas()
    got = {(r.competition, r.team_a, r.team_b): (r.meetings, r.a_wins, r.b_wins, r.draws, r.a_goals, r.b_goals)
           for r in FR.head_to_head(ds["fx"]).collect()}
    want = {}
    for r in f.itertuples():
        a, b = sorted([r.home_id, r.away_id])
        ga, gb = (r.hg, r.ag) if a == r.home_id else (r.ag, r.hg)
        m = want.setdefault((r.competition, a, b), [0, 0, 0, 0, 0, 0])
        m[0] += 1
        m[1] += ga > gb
        m[2] += gb > ga
        m[3] += ga == gb
        m[4] += ga
        m[5] += gb
    assert got == {k: tuple(int(x) for x in v) for k, v in want.items()}


def test_elo_replay(ds):
    f = FR._goals(ds["fx"]).select("competition", "date", "time", "match_id", "home_id", "away_id", "hg", "ag").toPandas()
    got = {(r.competition, r.team_id): r.rating for r in FR.team_elo_ratings(ds["fx"]).collect()}
    for comp, g in f.groupby("competition"):
        rating = {}
        for r in g.sort_values(["date", "time", "match_id"]).itertuples():
            rh, ra = rating.get(r.home_id, 1500.0), rating.get(r.away_id, 1500.0)
            e = 1 / (1 + 10 ** ((ra - rh) / 400))
            s = 1.0 if r.hg > r.ag else 0.5 if r.hg == r.ag else 0.0
            rating[r.home_id], rating[r.away_id] = rh + 20 * (s - e), ra - 20 * (s - e)
        for t, v in rating.items():
            assert abs(got[(comp, t)] - v) < 1e-9


def test_poisson_fit_solves_score_equations(ds):
    p = FR.team_poisson_strengths(ds["scores"]).toPandas()
    s = ds["scores"].select("competition", "team_id", "opponent", "venue", "score").toPandas()
    for comp, g in p.groupby("competition"):
        fitted = g.dropna(subset=["attack"])
        assert abs(fitted.attack.sum()) < 1e-6 and abs(fitted.defence.sum()) < 1e-6
        att, dfn = dict(zip(fitted.team_id, fitted.attack)), dict(zip(fitted.team_id, fitted.defence))
        rows = s[(s.competition == comp) & s.team_id.isin(att) & s.opponent.isin(att)]
        mu = np.exp(g.mu.iloc[0] + g.home.iloc[0] * (rows.venue == "home") + rows.team_id.map(att) - rows.opponent.map(dfn))
        assert abs(mu.sum() - rows.score.sum()) < 1e-4
        assert abs(mu[rows.venue == "home"].sum() - rows.score[rows.venue == "home"].sum()) < 1e-4


def test_shots_face_the_other_sides_first_keeper(ds):
    first = ds["keepers"].groupBy("match_id", "team_id").agg(F.min_by("player", F.struct("table_idx", "row_idx")).alias("gk"))
    sh = ds["shots"].join(ds["fx"].select("match_id", "home_id", "away_id"), "match_id")
    opp = F.when(F.col("team_id") == F.col("home_id"), F.col("away_id")).otherwise(F.col("home_id"))
    j = sh.withColumn("opp", opp).join(first.withColumnRenamed("team_id", "opp"), ["match_id", "opp"])
    assert j.filter(F.col("gk") != F.col("goalkeeper")).count() == 0
    assert ds["shots"].filter(F.col("player") == "").count() == 0


def test_cumulative_xg_never_decreases(ds):
    c = FR.cumulative_match_xg(ds["shots"]).toPandas()
    for _k, g in c.sort_values("minute").groupby(["match_id", "team_id"]):
        assert g.cum_shots.is_monotonic_increasing and g.cum_xg.is_monotonic_increasing and g.cum_goals.is_monotonic_increasing


def test_sketches_within_bounds(ds):
    exact = ds["shots"].groupBy("competition").agg(F.countDistinct("team_id", "player").alias("n")).collect()
    est = {r.competition: r.shooters for r in FR.distinct_shooters_approx(ds["shots"]).collect()}
    for r in exact:
        assert abs(est[r.competition] - r.n) <= 0.05 * r.n
    xs = ds["shots"].filter(F.col("xg").isNotNull()).select("outcome", "xg").toPandas()
    for r in FR.shot_xg_quantiles(ds["shots"]).collect():
        vals = np.sort(xs[xs.outcome == r.outcome].xg.to_numpy())
        n = len(vals)
        assert r.n == n
        for q, v in ((0.1, r.q10), (0.5, r.q50), (0.9, r.q90)):
            ranks = np.nonzero(vals == v)[0]
            assert len(ranks) and min(abs(ranks - q * n)) <= max(1, 0.01 * n)


def test_goal_model_beats_base_rate(ds):
    pred = FR.goal_probability_model(ds["shots"]).toPandas()
    sh = ds["shots"].select("match_id", "team_id", "minute", "player", "outcome").toPandas()
    test = sh[sh.match_id.str[0].isin(list("0123"))]
    train = sh[~sh.match_id.str[0].isin(list("0123"))]
    assert len(pred) == len(test)
    rate = (train.outcome == "Goal").mean()
    y = (test.outcome == "Goal").to_numpy()
    base = -np.mean(y * np.log(rate) + (1 - y) * np.log(1 - rate))
    p = pred.merge(test.assign(k=range(len(test))), on=["match_id", "team_id", "minute", "player"]).drop_duplicates("k")
    assert len(p) == len(test)
    p_goal = p.p_goal.clip(1e-12, 1 - 1e-12).to_numpy()
    yy = (p.outcome == "Goal").to_numpy()
    model = -np.mean(yy * np.log(p_goal) + (1 - yy) * np.log(1 - p_goal))
    assert model <= 0.95 * base


def test_results_do_not_depend_on_partitioning(spark, ds):
    pages = ds["pages"].repartition(3, "url")
    a = sorted(tuple(r) for r in FR.league_standings(FB.scores_from_fixtures(FB.fixtures_internal(ds["comps"], pages))).collect())
    b = sorted(tuple(r) for r in FR.league_standings(ds["scores"]).collect())
    assert a == b


def test_backlog_respects_cap(spark, ds):
    comps = ds["comps"].withColumn("detail_cap", F.lit(3))
    b = FB.match_detail_backlog(comps, ds["pages"]).toPandas()
    assert (b.groupby("competition_id").size() <= 3).all()
    assert all(sorted(g.position) == list(range(len(g))) for _c, g in b.groupby("competition_id"))
