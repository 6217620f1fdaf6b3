"""Reports over the football datasets: tables, form, expected goals, keepers, shots and fetch audits.

Every function takes the datasets it needs (fixtures, team scores, shots, keeper rows or the
raw page table) and returns one DataFrame. Groups are per competition, team, player or
match, all bounded by one schedule or match page, so windows over them stay small; global
questions use aggregates with partial combination.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorelake.functions import fields as FX
from scorelake.operators.relational import join_checked, ordinals_within
from scorelake.plans import football as FB
from scorelake.session import work_root

GOAL = "Goal"
PENALTY_NOTE = "Penalty"


#: Independent SQL statement of :func:`page_fetch_audit` over the ``site_pages`` table.
PAGE_FETCH_AUDIT_SQL = """
WITH p AS (
  SELECT page_id, url, fetched_at,
         coalesce(http_status = 200 AND html IS NOT NULL AND length(html) > 0, false) AS ok,
         CASE WHEN url LIKE '%/history/%' THEN 'history'
              WHEN url LIKE '%/schedule/%' THEN 'schedule'
              WHEN url LIKE '%/en/matches/%' THEN 'match'
              WHEN url LIKE '%://stats.example-hockey.test/%' THEN 'goalie'
              ELSE 'other' END AS kind
  FROM site_pages
),
first_ok AS (SELECT url, min(fetched_at) AS first_ok FROM p WHERE ok GROUP BY url)
SELECT kind, CAST(fetched_at AS DATE) AS fetch_date,
       count(*) AS fetches,
       count(*) FILTER (WHERE NOT ok) AS failed,
       count(DISTINCT url) AS urls,
       count(*) FILTER (WHERE ok AND fetched_at > first_ok) AS refetches
FROM p LEFT JOIN first_ok USING (url)
GROUP BY 1, 2
"""

#: Independent SQL statement of :func:`unchanged_refetches` over the ``site_pages`` table.
UNCHANGED_REFETCHES_SQL = """
WITH ok AS (
  SELECT page_id, url, fetched_at, html FROM site_pages
  WHERE http_status = 200 AND html IS NOT NULL AND length(html) > 0
),
seq AS (
  SELECT page_id, url, html,
         lag(page_id) OVER w AS previous_page_id,
         lag(html) OVER w AS previous_html
  FROM ok
  WINDOW w AS (PARTITION BY url ORDER BY fetched_at, page_id)
)
SELECT page_id, url, previous_page_id FROM seq
WHERE previous_page_id IS NOT NULL AND html = previous_html
"""


def _goals(fx: DataFrame) -> DataFrame:
    return fx.withColumn("hg", FX.parse_score("score", 1)).withColumn("ag", FX.parse_score("score", 2))


def _points(gf: Column, ga: Column) -> Column:
    return F.when(gf > ga, 3).when(gf == ga, 1).otherwise(0)


# ----------------------------------------------------------------------------------------
# results and tables
# ----------------------------------------------------------------------------------------
def penalty_shootouts(fx: DataFrame) -> DataFrame:
    """Matches decided by a shoot-out, with the shoot-out score and its winner."""
    p, q = FX.shootout_counts("score", 1), FX.shootout_counts("score", 2)
    out = _goals(fx).withColumn("p", p).withColumn("q", q).filter(F.col("p").isNotNull() & F.col("q").isNotNull())
    winner = F.when(F.col("p") > F.col("q"), F.col("home_id")).when(F.col("q") > F.col("p"), F.col("away_id"))
    return out.select(
        "match_id", "competition_id", "home_id", "away_id",
        F.col("hg").alias("goals_home"), F.col("ag").alias("goals_away"),
        F.col("p").alias("shootout_home"), F.col("q").alias("shootout_away"), winner.alias("winner_id"),
    )


def league_standings(scores: DataFrame) -> DataFrame:
    """Points table per competition; shoot-out matches count as draws; ties share a rank."""
    s, o = F.col("score"), F.col("score_opp")
    t = scores.groupBy("competition", "team_id").agg(
        F.count(F.lit(1)).alias("played"),
        F.count(F.when(s > o, 1)).alias("won"),
        F.count(F.when(s == o, 1)).alias("drawn"),
        F.count(F.when(s < o, 1)).alias("lost"),
        F.coalesce(F.sum(s), F.lit(0)).cast("long").alias("goals_for"),
        F.coalesce(F.sum(o), F.lit(0)).cast("long").alias("goals_against"),
    ).withColumn("goal_diff", F.col("goals_for") - F.col("goals_against")).withColumn(
        "points", (3 * F.col("won") + F.col("drawn")).cast("long")
    )
    w = Window.partitionBy("competition").orderBy(F.desc("points"), F.desc("goal_diff"), F.desc("goals_for"))
    return t.withColumn("rank", F.rank().over(w).cast("int")).select(
        "competition", "team_id", "played", "won", "drawn", "lost", "goals_for", "goals_against", "goal_diff", "points", "rank"
    )


def team_form_rolling(scores: DataFrame, window: int = 5) -> DataFrame:
    """Points and goal difference over each team's last ``window`` matches, at every match."""
    order = Window.partitionBy("competition", "team_id").orderBy("date", "time", "match_id")
    frame = order.rowsBetween(-(window - 1), 0)
    pts = _points(F.col("score"), F.col("score_opp"))
    base = scores.withColumn("points", pts.cast("int")).withColumn("gd", (F.col("score") - F.col("score_opp")).cast("int"))
    return base.select(
        "competition", "team_id", "match_id", "date",
        F.row_number().over(order).cast("int").alias("match_no"),
        "points",
        F.count(F.lit(1)).over(frame).cast("int").alias("form_matches"),
        F.sum("points").over(frame).cast("int").alias("form_points"),
        F.sum("gd").over(frame).cast("int").alias("form_goal_diff"),
    )


def competition_summary(fx: DataFrame) -> DataFrame:
    """Results by venue, goals, shoot-outs and expected goals per competition."""
    g = _goals(fx).withColumn("hx", FX.to_double("xg")).withColumn("ax", FX.to_double("xg_away"))
    both = F.col("hx").isNotNull() & F.col("ax").isNotNull()
    out = g.groupBy("competition_id").agg(
        F.first("competition", ignorenulls=True).alias("competition"),
        F.count(F.lit(1)).alias("matches"),
        F.count(F.when(F.col("hg") > F.col("ag"), 1)).alias("home_wins"),
        F.count(F.when(F.col("hg") == F.col("ag"), 1)).alias("draws"),
        F.count(F.when(F.col("hg") < F.col("ag"), 1)).alias("away_wins"),
        F.count(F.when(F.col("notes").contains("penalty"), 1)).alias("shootouts"),
        F.coalesce(F.sum("hg"), F.lit(0)).cast("long").alias("home_goals"),
        F.coalesce(F.sum("ag"), F.lit(0)).cast("long").alias("away_goals"),
        F.count(F.when(both, 1)).alias("xg_matches"),
        F.avg(F.when(both, F.col("hx"))).alias("mean_home_xg"),
        F.avg(F.when(both, F.col("ax"))).alias("mean_away_xg"),
    )
    return out.select(
        "competition_id", "competition", "matches", "home_wins", "draws", "away_wins", "shootouts",
        "home_goals", "away_goals",
        ((F.col("home_goals") + F.col("away_goals")) / F.col("matches")).alias("goals_per_match"),
        (F.col("home_wins") / F.col("matches")).alias("home_win_share"),
        "xg_matches", "mean_home_xg", "mean_away_xg",
    )


def head_to_head(fx: DataFrame) -> DataFrame:
    """Every pair of teams that met, per competition: meetings, wins, draws and goals."""
    g = _goals(fx).filter(F.col("home_id").isNotNull() & F.col("away_id").isNotNull())
    a_home = F.col("home_id") <= F.col("away_id")
    ga = F.when(a_home, F.col("hg")).otherwise(F.col("ag"))
    gb = F.when(a_home, F.col("ag")).otherwise(F.col("hg"))
    g = g.select(
        "competition",
        F.least("home_id", "away_id").alias("team_a"),
        F.greatest("home_id", "away_id").alias("team_b"),
        ga.alias("ga"), gb.alias("gb"),
    )
    return g.groupBy("competition", "team_a", "team_b").agg(
        F.count(F.lit(1)).alias("meetings"),
        F.count(F.when(F.col("ga") > F.col("gb"), 1)).alias("a_wins"),
        F.count(F.when(F.col("gb") > F.col("ga"), 1)).alias("b_wins"),
        F.count(F.when(F.col("ga") == F.col("gb"), 1)).alias("draws"),
        F.coalesce(F.sum("ga"), F.lit(0)).cast("long").alias("a_goals"),
        F.coalesce(F.sum("gb"), F.lit(0)).cast("long").alias("b_goals"),
    )


def team_xg_summary(scores: DataFrame) -> DataFrame:
    return scores.groupBy("competition", "team_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.coalesce(F.sum("score"), F.lit(0)).cast("long").alias("goals_for"),
        F.coalesce(F.sum("score_opp"), F.lit(0)).cast("long").alias("goals_against"),
        F.sum("xg").alias("xg_for"),
        F.sum("xg_opp").alias("xg_against"),
        F.count(F.when(F.col("xg").isNotNull() & F.col("xg_opp").isNotNull(), 1)).alias("xg_matches"),
    )


# ----------------------------------------------------------------------------------------
# expected points from Poisson goal counts
# ----------------------------------------------------------------------------------------
def _poisson_pmf(lam: Column, kmax: Column) -> Column:
    """``[P(X = 0), ..., P(X = kmax)]`` for ``X ~ Poisson(lam)``, built by the recurrence p_k = p_{k-1} * lam / k."""
    ks = F.sequence(F.lit(1), kmax)
    start = F.array(F.exp(-lam))
    return F.aggregate(
        ks, start, lambda acc, k: F.concat(acc, F.array(F.element_at(acc, -1) * lam / k))
    )


def _outcome_probs(lh: Column, la: Column) -> tuple[Column, Column, Column]:
    """P(home > away), P(equal), P(home < away) for independent Poisson counts."""
    kmax = (F.lit(30) + F.ceil(F.greatest(lh, la) * 4)).cast("int")
    ph, pa = _poisson_pmf(lh, kmax), _poisson_pmf(la, kmax)
    draw = F.aggregate(F.zip_with(ph, pa, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)
    # cumulative away probabilities below each home count
    cum_a = F.aggregate(
        pa, F.array().cast("array<double>"),
        lambda acc, x: F.concat(acc, F.array(F.coalesce(F.try_element_at(acc, F.lit(-1)), F.lit(0.0)) + x)),
    )
    below = F.concat(F.array(F.lit(0.0)), F.slice(cum_a, 1, F.size(cum_a) - 1))
    home = F.aggregate(F.zip_with(ph, below, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)
    return home, draw, F.greatest(F.lit(0.0), F.lit(1.0) - home - draw)


def xg_expected_points(fx: DataFrame) -> DataFrame:
    """Actual points next to the average points the matches' expected goals would give."""
    g = _goals(fx).withColumn("hx", FX.to_double("xg")).withColumn("ax", FX.to_double("xg_away")).filter(
        F.col("hx").isNotNull() & F.col("ax").isNotNull()
    )
    home, draw, away = _outcome_probs(F.col("hx"), F.col("ax"))
    g = g.withColumn("pw", home).withColumn("pd", draw).withColumn("pl", away)
    sides = g.select(
        F.inline(F.array(
            F.struct(F.col("competition").alias("competition"), F.col("home_id").alias("team_id"),
                     (3 * F.col("pw") + F.col("pd")).alias("xp"), _points(F.col("hg"), F.col("ag")).alias("pts")),
            F.struct(F.col("competition").alias("competition"), F.col("away_id").alias("team_id"),
                     (3 * F.col("pl") + F.col("pd")).alias("xp"), _points(F.col("ag"), F.col("hg")).alias("pts")),
        ))
    )
    out = sides.groupBy("competition", "team_id").agg(
        F.count(F.lit(1)).alias("matches"), F.sum("xp").alias("xpoints"), F.sum("pts").cast("long").alias("points")
    )
    return out.withColumn("diff", F.col("points") - F.col("xpoints"))


# ----------------------------------------------------------------------------------------
# keepers
# ----------------------------------------------------------------------------------------
def keeper_substitutions(keepers: DataFrame) -> DataFrame:
    """Match sides with more than one keeper: starter, replacements in page order, starter minutes."""
    rows = F.array_sort(F.collect_list(F.struct("table_idx", "row_idx", "player", "min")))
    g = keepers.groupBy("match_id", "team_id").agg(rows.alias("r")).filter(F.size("r") >= 2)
    return g.select(
        "match_id", "team_id", F.size("r").cast("int").alias("keepers"),
        F.get("r", 0)["player"].alias("starter"),
        F.transform(F.slice("r", 2, F.size("r")), lambda x: x["player"]).alias("others"),
        F.get("r", 0)["min"].alias("starter_minutes"),
    )


def keeper_season_totals(keepers: DataFrame) -> DataFrame:
    k = keepers.groupBy("competition", "team_id", "player").agg(
        F.count(F.lit(1)).alias("appearances"),
        F.sum("min").cast("long").alias("minutes"),
        F.coalesce(F.sum("shots"), F.lit(0)).cast("long").alias("shots_faced"),
        F.coalesce(F.sum("goals"), F.lit(0)).cast("long").alias("goals_against"),
        F.coalesce(F.sum("saves"), F.lit(0)).cast("long").alias("saves"),
    )
    return k.withColumn(
        "save_pct", F.when(F.col("shots_faced") > 0, 100.0 * F.col("saves") / F.col("shots_faced"))
    )


def keeper_goals_prevented(keepers: DataFrame) -> DataFrame:
    k = keepers.groupBy("competition", "team_id", "player").agg(
        F.count(F.lit(1)).alias("appearances"),
        F.coalesce(F.sum("min"), F.lit(0)).cast("long").alias("minutes"),
        F.sum("psxg").alias("psxg_faced"),
        F.coalesce(F.sum("goals"), F.lit(0)).cast("long").alias("goals_against"),
    ).withColumn("goals_prevented", F.col("psxg_faced") - F.col("goals_against"))
    return k.withColumn(
        "per90", F.when(F.col("minutes") > 0, F.col("goals_prevented") * 90.0 / F.col("minutes"))
    )


# ----------------------------------------------------------------------------------------
# shots
# ----------------------------------------------------------------------------------------
def assist_pairs(sh: DataFrame) -> DataFrame:
    return sh.filter(F.col("assist_player1").isNotNull()).groupBy("competition", "team_id", "assist_player1", "player").agg(
        F.count(F.lit(1)).alias("shots"), F.count(F.when(F.col("outcome") == GOAL, 1)).alias("goals")
    )


def player_shot_totals(sh: DataFrame) -> DataFrame:
    pen = F.col("notes") == PENALTY_NOTE
    return sh.groupBy("competition", "team_id", "player").agg(
        F.count(F.lit(1)).alias("shots"),
        F.count(F.when(F.col("outcome") == GOAL, 1)).alias("goals"),
        F.sum("xg").alias("xg_total"),
        F.count(F.when(pen, 1)).alias("penalties"),
        F.count(F.when(pen & (F.col("outcome") == GOAL), 1)).alias("penalty_goals"),
    )


def distance_band(d: Column) -> Column:
    return (
        F.when(d.isNull(), "unknown").when(d <= 5, "00-05").when(d <= 11, "06-11").when(d <= 17, "12-17")
        .when(d <= 24, "18-24").otherwise("25+")
    )


def shot_conversion_by_distance(sh: DataFrame) -> DataFrame:
    g = sh.withColumn("band", distance_band(F.col("distance"))).groupBy("bodypart", "band").agg(
        F.count(F.lit(1)).alias("shots"),
        F.count(F.when(F.col("outcome") == GOAL, 1)).alias("goals"),
        F.count(F.when(F.col("notes") == PENALTY_NOTE, 1)).alias("penalties"),
        F.sum("xg").alias("xg_sum"),
    )
    return g.withColumn("conversion", F.col("goals") / F.col("shots")).withColumn(
        "goals_minus_xg", F.col("goals") - F.col("xg_sum")
    )


def cumulative_match_xg(sh: DataFrame) -> DataFrame:
    per_min = sh.filter(F.col("minute").isNotNull()).groupBy("match_id", "team_id", "minute").agg(
        F.count(F.lit(1)).alias("shots"),
        F.sum(F.coalesce(F.col("xg"), F.lit(0.0))).alias("xg"),
        F.count(F.when(F.col("outcome") == GOAL, 1)).alias("goals"),
    )
    w = Window.partitionBy("match_id", "team_id").orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    return per_min.select(
        "match_id", "team_id", "minute", "shots", "xg",
        F.sum("shots").over(w).cast("long").alias("cum_shots"),
        F.sum("xg").over(w).alias("cum_xg"),
        F.sum("goals").over(w).cast("long").alias("cum_goals"),
    )


def goals_reconcile(scores: DataFrame, keepers: DataFrame, sh: DataFrame) -> DataFrame:
    """Schedule goals against goals in the shot list, for matches whose page was read."""
    read = keepers.select("match_id").distinct()
    s = scores.join(read, "match_id", "left_semi").select("match_id", "team_id", "score")
    g = sh.filter(F.col("outcome") == GOAL).groupBy("match_id", "team_id").agg(F.count(F.lit(1)).alias("shot_goals"))
    out = s.join(g, ["match_id", "team_id"], "left").withColumn("shot_goals", F.coalesce("shot_goals", F.lit(0)).cast("long"))
    return out.withColumn("agrees", F.coalesce(F.col("score") == F.col("shot_goals"), F.lit(False)))


def distinct_shooters_approx(sh: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct (team, player) shooters per competition."""
    key = F.concat_ws("\u0001", F.coalesce("team_id", F.lit("")), F.coalesce("player", F.lit("")))
    return sh.groupBy("competition").agg(
        F.approx_count_distinct(key, rsd).cast("long").alias("shooters"), F.count(F.lit(1)).alias("shots")
    )


def shot_xg_quantiles(sh: DataFrame, accuracy: int = 10_000) -> DataFrame:
    q = F.percentile_approx("xg", [0.1, 0.5, 0.9], accuracy)
    g = sh.filter(F.col("xg").isNotNull()).groupBy("outcome").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return g.select("outcome", "n", F.get("q", 0).alias("q10"), F.get("q", 1).alias("q50"), F.get("q", 2).alias("q90"))


# ----------------------------------------------------------------------------------------
# schedule audits
# ----------------------------------------------------------------------------------------
def team_name_variants(competitions: DataFrame, site_pages: DataFrame) -> DataFrame:
    """Team ids shown under more than one name in any successful schedule fetch."""
    fetches = FB.ok_fetches(site_pages, "/schedule/").withColumn("competition_id", F.lit(None).cast("long"))
    rows = FB.schedule_rows(fetches, site_pages, played_only=False, url_part="/schedule/")
    labels, cells = F.col("labels"), F.col("cells")
    sides = rows.select(F.explode(F.array(FB.cell_at_label(labels, cells, "Home"), FB.cell_at_label(labels, cells, "Away"))).alias("c"))
    named = sides.select(FX.id_from_href(F.col("c.href"), FB.SQUAD_PREFIX).alias("team_id"), F.col("c.text").alias("name")).filter(
        F.col("team_id").isNotNull()
    )
    g = named.groupBy("team_id").agg(F.array_sort(F.collect_set("name")).alias("names"))
    return g.withColumn("n_names", F.size("names").cast("int")).filter(F.col("n_names") >= 2)


def schedule_changes(fx_all: DataFrame, fetches: DataFrame) -> DataFrame:
    """Per schedule fetch, the matches played now but not in the competition's previous fetch.

    ``fetches`` are all successful schedule fetches: one that shows no played match counts as well.
    """
    runs = fetches.select("competition_id", "page_id", "fetched_at").distinct()
    runs = ordinals_within(runs, ["competition_id"], ["fetched_at", "page_id"], "run_no")
    played = fx_all.select("competition_id", "page_id", "match_id", "score", F.col("inserted_timestamp").alias("fetched_at")).join(
        runs.select("page_id", "run_no"), "page_id"
    )
    prev = played.select("competition_id", (F.col("run_no") + 1).alias("run_no"), "match_id").distinct()
    new = played.join(prev, ["competition_id", "run_no", "match_id"], "left_anti")
    return new.select("competition_id", "page_id", "fetched_at", "match_id", "score")


def fixture_column_counts(fx: DataFrame) -> DataFrame:
    """Non-blank values per competition and fixtures column (aggregated wide, then unpivoted)."""
    cols = [c for c in FB.FIXTURE_COLUMNS if c != "competition_id"]
    aggs = [F.count(F.when(F.col(c).isNotNull() & (F.col(c).cast("string") != ""), 1)).alias(c) for c in cols]
    wide = fx.groupBy("competition_id").agg(F.count(F.lit(1)).alias("rows"), *aggs)
    long = wide.unpivot(["competition_id", "rows"], cols, "column_name", "non_blank")
    return long.select("competition_id", "column_name", F.col("non_blank").cast("long"), "rows")


def page_kind(url: Column) -> Column:
    return (
        F.when(url.contains("/history/"), "history").when(url.contains("/schedule/"), "schedule")
        .when(url.contains("/en/matches/"), "match").when(url.contains("://stats.example-hockey.test/"), "goalie")
        .otherwise("other")
    )


def page_fetch_audit(site_pages: DataFrame) -> DataFrame:
    """Fetches, failures, distinct pages and repeated successful fetches per page kind and day."""
    ok = (F.col("http_status") == 200) & F.col("html").isNotNull() & (F.length("html") > 0)
    narrow = site_pages.select("page_id", "url", "fetched_at", ok.alias("ok"))
    first_ok = narrow.filter("ok").groupBy("url").agg(F.min("fetched_at").alias("first_ok"))
    n = narrow.join(first_ok, "url", "left").withColumn("kind", page_kind(F.col("url"))).withColumn(
        "fetch_date", F.to_date("fetched_at")
    )
    return n.groupBy("kind", "fetch_date").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count(F.when(~F.col("ok"), 1)).alias("failed"),
        F.countDistinct("url").alias("urls"),
        F.count(F.when(F.col("ok") & (F.col("fetched_at") > F.col("first_ok")), 1)).alias("refetches"),
    )


def unchanged_refetches(site_pages: DataFrame) -> DataFrame:
    """Successful fetches byte-identical to the previous successful fetch of the same url.

    Fetches are numbered per url without a per-url task, paired with their predecessor by an
    equi-join on ``(url, number)``, compared by digest, and confirmed on the full text.
    """
    ok = FB.ok_fetches(site_pages)
    digests = site_pages.select("page_id", F.sha2("html", 256).alias("digest"))
    numbered = ordinals_within(ok.join(digests, "page_id"), ["url"], ["fetched_at", "page_id"], "n")
    prev = numbered.select("url", (F.col("n") + 1).alias("n"), F.col("page_id").alias("previous_page_id"), F.col("digest").alias("prev_digest"))
    cand = numbered.join(prev, ["url", "n"]).filter(F.col("digest") == F.col("prev_digest"))
    html = site_pages.select("page_id", "html")
    prev_html = site_pages.select(F.col("page_id").alias("previous_page_id"), F.col("html").alias("prev_html"))
    cand = cand.select("page_id", "url", "previous_page_id")
    new_side = join_checked(html, cand, "page_id", "inner")
    old_side = join_checked(prev_html, cand.select("previous_page_id"), "previous_page_id", "left_semi")
    confirmed = new_side.hint("merge").join(old_side, "previous_page_id").filter(F.col("html") == F.col("prev_html"))
    return confirmed.select("page_id", "url", "previous_page_id")


# ----------------------------------------------------------------------------------------
# ratings and models
# ----------------------------------------------------------------------------------------
ELO_START = 1500.0
ELO_K = 20.0


def _elo_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values(["date", "time", "match_id"], kind="mergesort", na_position="first")
    ratings: dict[str, float] = {}
    played: dict[str, int] = {}
    for h, a, hg, ag in zip(pdf["home_id"], pdf["away_id"], pdf["hg"], pdf["ag"]):
        rh, ra = ratings.get(h, ELO_START), ratings.get(a, ELO_START)
        e = 1.0 / (1.0 + 10.0 ** ((ra - rh) / 400.0))
        s = 1.0 if hg > ag else (0.5 if hg == ag else 0.0)
        ratings[h] = rh + ELO_K * (s - e)
        ratings[a] = ra - ELO_K * (s - e)
        played[h] = played.get(h, 0) + 1
        played[a] = played.get(a, 0) + 1
    comp = pdf["competition"].iloc[0] if len(pdf) else None
    return pd.DataFrame(
        {"competition": [comp] * len(ratings), "team_id": list(ratings), "rating": list(ratings.values()),
         "matches": [played[t] for t in ratings]}
    )


def team_elo_ratings(fx: DataFrame) -> DataFrame:
    """Elo ratings per competition from a replay of played matches in kick-off order.

    The replay is sequential per competition, so each competition's fixtures (one schedule
    page) are replayed in one pandas group; only the narrow columns are shipped.
    """
    g = _goals(fx).filter(F.col("home_id").isNotNull() & F.col("away_id").isNotNull() & F.col("hg").isNotNull()).select(
        "competition", "date", "time", "match_id", "home_id", "away_id", "hg", "ag"
    )
    return g.groupBy("competition").applyInPandas(
        _elo_group, "competition string, team_id string, rating double, matches long"
    )


def _fit_poisson(rows: pd.DataFrame) -> tuple[dict, dict, float, float] | None:
    teams = sorted(set(rows["team_id"]) | set(rows["opponent"]))
    n = len(teams)
    if n < 2 or len(rows) == 0:
        return None
    idx = {t: i for i, t in enumerate(teams)}
    m = len(rows)
    # parameters: mu, home, attack[0..n-2], defence[0..n-2]; the last of each is minus the sum
    p = 2 + 2 * (n - 1)
    x = np.zeros((m, p))
    x[:, 0] = 1.0
    x[:, 1] = (rows["venue"].to_numpy() == "home").astype(float)
    for r, (t, o) in enumerate(zip(rows["team_id"], rows["opponent"])):
        ti, oi = idx[t], idx[o]
        if ti < n - 1:
            x[r, 2 + ti] += 1.0
        else:
            x[r, 2:2 + n - 1] -= 1.0
        if oi < n - 1:
            x[r, 2 + n - 1 + oi] -= 1.0
        else:
            x[r, 2 + n - 1:] += 1.0
    y = rows["score"].to_numpy(dtype=float)
    beta = np.zeros(p)
    beta[0] = np.log(max(y.mean(), 1e-6))

    def loglik(b):
        eta = x @ b
        return float(np.sum(y * eta - np.exp(eta)))

    ll = loglik(beta)
    for _ in range(200):
        mu = np.exp(x @ beta)
        grad = x.T @ (y - mu)
        hess = x.T @ (x * mu[:, None])
        try:
            step = np.linalg.solve(hess, grad)
        except np.linalg.LinAlgError:
            step = np.linalg.lstsq(hess, grad, rcond=None)[0]
        t = 1.0
        while t > 1e-8:
            cand = beta + t * step
            new_ll = loglik(cand)
            if new_ll >= ll - 1e-12:
                break
            t /= 2
        beta, old = cand, ll
        ll = new_ll
        if np.max(np.abs(t * step)) < 1e-10 or abs(ll - old) < 1e-12:
            break
    att = np.append(beta[2:2 + n - 1], -beta[2:2 + n - 1].sum())
    dfn = np.append(beta[2 + n - 1:], -beta[2 + n - 1:].sum())
    return {t: att[i] for t, i in idx.items()}, {t: dfn[i] for t, i in idx.items()}, float(beta[0]), float(beta[1])


def _poisson_group(pdf: pd.DataFrame) -> pd.DataFrame:
    comp = pdf["competition"].iloc[0]
    all_teams = sorted(set(pdf["team_id"]) | set(pdf["opponent"]))
    rows = pdf
    excluded: set[str] = set()
    while True:
        scored = rows.groupby("team_id")["score"].sum()
        conceded = rows.groupby("opponent")["score"].sum()
        bad = {t for t, v in scored.items() if v == 0} | {t for t, v in conceded.items() if v == 0}
        if not bad:
            break
        excluded |= bad
        rows = rows[~rows["team_id"].isin(excluded) & ~rows["opponent"].isin(excluded)]
        if rows.empty:
            break
    fit = _fit_poisson(rows) if not rows.empty else None
    att, dfn, mu, home = fit if fit else ({}, {}, None, None)
    return pd.DataFrame(
        {"competition": [comp] * len(all_teams), "team_id": all_teams,
         "attack": [att.get(t) for t in all_teams], "defence": [dfn.get(t) for t in all_teams],
         "mu": [mu] * len(all_teams), "home": [home] * len(all_teams)}
    )


def team_poisson_strengths(scores: DataFrame) -> DataFrame:
    """Maximum-likelihood attack and defence strengths per team with a Poisson goals model.

    Fitted by Newton iterations per competition (one schedule page of rows per group);
    teams whose goals for or against are all zero are fitted out and get NULL strengths.
    """
    s = scores.filter(F.col("team_id").isNotNull() & F.col("opponent").isNotNull() & F.col("score").isNotNull()).select(
        "competition", "team_id", "opponent", "venue", "score"
    )
    return s.groupBy("competition").applyInPandas(
        _poisson_group, "competition string, team_id string, attack double, defence double, mu double, home double"
    )


#: Simulated seasons per competition: the standard error of a title chance is at most 0.0036.
SEASONS = 20_000
SEASONS_AT_ONCE = 1_000


def _title_chances(teams: pd.DataFrame, matches: pd.DataFrame) -> pd.DataFrame:
    """Share of simulated seasons that each team of one competition finishes first, ties included."""
    ids = teams["team_id"].to_numpy()
    home, away = (matches[side].to_numpy()[:, None] == ids for side in ("home_id", "away_id"))
    draws, firsts = np.random.default_rng(0), np.zeros(len(ids))
    for _ in range(SEASONS // SEASONS_AT_ONCE):
        hg, ag = (draws.poisson(matches[mean].to_numpy(dtype=float), (SEASONS_AT_ONCE, len(matches))) for mean in ("home_mean", "away_mean"))
        level = hg == ag
        points = (3 * (hg > ag) + level) @ home.astype(float) + (3 * (ag > hg) + level) @ away.astype(float)
        diff = (hg - ag) @ home.astype(float) + (ag - hg) @ away.astype(float)
        goals = hg @ home.astype(float) + ag @ away.astype(float)
        first = np.ones((SEASONS_AT_ONCE, len(ids)), dtype=bool)
        for gained, column in ((points, "points"), (diff, "goal_diff"), (goals, "goals_for")):
            final = np.where(first, gained + teams[column].to_numpy(dtype=float), -np.inf)
            first &= final == final.max(axis=1, keepdims=True)
        firsts += first.sum(axis=0)
    return pd.DataFrame({"competition": teams["competition"], "team_id": ids, "title_chance": firsts / SEASONS})


def season_outlook(competitions: DataFrame, site_pages: DataFrame) -> DataFrame:
    """Expected final points of every team, and its chance to finish first, from the unplayed matches.

    Goals of an unplayed match are independent Poisson counts with means from the fitted team strengths; a
    missing estimate counts as 0. Title chances come from simulated seasons, one competition (the matches of
    one schedule page) per group.
    """
    latest = FB.latest_per(FB.schedule_fetches(competitions, site_pages), ["competition_id"])
    seasons, rows = FB.seasons_and_schedules(competitions, site_pages, latest, played_only=False)
    scores = FB.scores_from_fixtures(FB.fixtures_from_rows(FB.played(rows), seasons)).filter(F.col("team_id").isNotNull())
    # names of competitions can repeat or be missing: tables and strengths are kept apart by id
    scores = scores.withColumn("competition", F.col("competition_id").cast("string"))

    def cell(label: str) -> Column:
        return FB.cell_at_label(F.col("labels"), F.col("cells"), label)

    unplayed = rows.filter(~FX.has_played_score(cell("Score")["text"])).select(
        F.col("competition_id").cast("string").alias("competition"),
        *[FX.id_from_href(cell(side)["href"], FB.SQUAD_PREFIX).alias(f"{side.lower()}_id") for side in ("Home", "Away")],
    ).dropna()
    work_root(site_pages.sparkSession)
    strengths = team_poisson_strengths(scores).checkpoint()
    level = strengths.groupBy("competition").agg(F.max("mu").alias("mu"), F.max("home").alias("home"))
    matches = unplayed.join(level, "competition", "left")
    for side in ("home", "away"):
        team = strengths.select("competition", F.col("team_id").alias(f"{side}_id"), F.col("attack").alias(f"{side}_attack"), F.col("defence").alias(f"{side}_defence"))
        matches = matches.join(team, ["competition", f"{side}_id"], "left")
    matches = matches.fillna(0.0).select(
        "competition", "home_id", "away_id",
        F.exp(F.col("mu") + F.col("home") + F.col("home_attack") - F.col("away_defence")).alias("home_mean"),
        F.exp(F.col("mu") + F.col("away_attack") - F.col("home_defence")).alias("away_mean"),
    ).checkpoint()

    win, draw, loss = _outcome_probs(F.col("home_mean"), F.col("away_mean"))
    sides = F.array(F.struct(F.col("home_id").alias("team_id"), (3 * win + draw).alias("gain")), F.struct(F.col("away_id").alias("team_id"), (3 * loss + draw).alias("gain")))
    ahead = matches.select("competition", F.inline(sides)).groupBy("competition", "team_id").agg(
        F.count(F.lit(1)).alias("remaining"), F.sum("gain").alias("gain")
    )
    table = league_standings(scores).select("competition", "team_id", "points", "goal_diff", "goals_for")
    teams = table.join(ahead, ["competition", "team_id"], "full").fillna(0).checkpoint()
    chances = teams.groupBy("competition").cogroup(matches.groupBy("competition")).applyInPandas(
        _title_chances, "competition string, team_id string, title_chance double"
    )
    return teams.join(chances, ["competition", "team_id"]).select(
        F.col("competition").cast("long").alias("competition_id"), "team_id", "points", "remaining",
        (F.col("points") + F.col("gain")).alias("expected_points"), "title_chance",
    )


TEST_MATCH_PREFIXES = ("0", "1", "2", "3")


def _category(c: Column) -> Column:
    """Category text for one-hot encoding; blank and NULL become one explicit level."""
    return F.when(F.coalesce(c, F.lit("")) == "", F.lit("(blank)")).otherwise(c)


def goal_probability_model(sh: DataFrame, test_prefixes: tuple[str, ...] = TEST_MATCH_PREFIXES) -> DataFrame:
    """Logistic regression for P(goal) from distance, body part, notes, minute and penalty flag.

    Learned with Spark ML on shots of matches outside the held-out id prefixes; returns the
    held-out shots with their predicted probability.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    test = F.substring("match_id", 1, 1).isin(list(test_prefixes))
    data = sh.select(
        "match_id", "team_id", "minute", "player",
        F.col("distance").cast("double").alias("f_distance"),
        F.col("minute").cast("double").alias("f_minute"),
        _category(F.col("bodypart")).alias("f_bodypart"),
        _category(F.col("notes")).alias("f_notes"),
        (F.col("notes") == PENALTY_NOTE).cast("double").alias("f_penalty"),
        (F.col("outcome") == GOAL).cast("double").alias("label"),
        test.alias("is_test"),
    ).withColumn("f_penalty", F.coalesce("f_penalty", F.lit(0.0))).withColumn("label", F.coalesce("label", F.lit(0.0)))
    # the fit passes over the data many times: materialise it once in the shared checkpoint folder
    work_root(sh.sparkSession)
    data = data.checkpoint()
    train = data.filter(~F.col("is_test"))
    stages = [
        Imputer(inputCols=["f_distance", "f_minute"], outputCols=["i_distance", "i_minute"], strategy="median"),
        StringIndexer(inputCols=["f_bodypart", "f_notes"], outputCols=["x_bodypart", "x_notes"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["x_bodypart", "x_notes"], outputCols=["o_bodypart", "o_notes"], handleInvalid="keep"),
        VectorAssembler(inputCols=["i_distance", "i_minute", "f_penalty", "o_bodypart", "o_notes"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.0, maxIter=100),
    ]
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(data.filter(F.col("is_test")))
    return scored.select(
        "match_id", "team_id", "minute", "player", F.get(vector_to_array("probability"), 1).alias("p_goal")
    )
