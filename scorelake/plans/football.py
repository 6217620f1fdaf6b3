"""Football datasets from fetched pages of a statistics site.

Inputs are two tables: ``competitions`` (one row per followed competition: its season-history
URL, archive file name, load mode, country-code flag and per-run match-page cap) and
``site_pages`` (one row per page fetch, with status and raw html).

The plan for every dataset is the same: choose the fetches to parse from narrow columns
(url, fetched_at, status), semi-join the html of only those pages, parse tables on executors,
then finish with built-in expressions. Work that grows with the data (pages, rows) is never
collected; per-page ordering comes from the parser's ``row_idx``.
"""

from __future__ import annotations

import math
import weakref

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorelake.functions import fields as FX
from scorelake.operators.relational import BROADCAST_MAX_ROWS, dedupe_keep_first
from scorelake.operators.reshape import mirror_rows
from scorelake.session import work_root
from scorelake.sources.html import html_link_scan, successful_pages

#: Site origin prefixed to relative links.
ORIGIN = "https://stats.example-football.test"
MATCH_PREFIX = "/en/matches/"
#: Part of the url of a competition's history and schedule pages.
COMPETITION_PREFIX = "/en/comps/"
SQUAD_PREFIX = "/en/squads/"
#: Default round where a schedule has no Round column.
DEFAULT_ROUND = "Regular Season"
#: Keeper tables of a match page, counted from 0 over visible tables (home, away).
HOME_KEEPER_TABLE = 9
AWAY_KEEPER_TABLE = 16
SHOT_TABLE_WIDTH = 13

KEEPER_COLUMNS = [
    ("player", "string"),
    ("age", "string"),
    ("min", "int"),
    ("shots", "int"),
    ("goals", "int"),
    ("saves", "int"),
    ("save_perc", "double"),
    ("psxg", "double"),
    ("launch_completion", "int"),
    ("launch_attempts", "int"),
    ("launch_comp_percentage", "double"),
    ("pass_attempt", "int"),
    ("throws", "int"),
    ("launch_percentage", "double"),
    ("pass_average_length", "double"),
    ("goalkicks", "int"),
    ("goalkicks_launched_percentage", "double"),
    ("goalkicks_average_length", "double"),
    ("crosses", "int"),
    ("crosses_stopped", "int"),
    ("crosses_stopped_percentage", "double"),
    ("actions_outside_penaltyarea", "int"),
    ("actions_average_distance", "double"),
]

SHOT_COLUMNS = [
    "minute", "player", "squad", "xg", "psxg", "outcome", "distance", "bodypart", "notes",
    "assist_player1", "assist1", "assist_player2", "assist2",
]

FIXTURE_COLUMNS = [
    "competition_id", "round", "wk", "day", "date", "time", "home", "xg", "score", "xg_away", "away",
    "notes", "url", "match_id", "home_id", "away_id", "competition", "season", "inserted_timestamp",
]

#: Page labels that become named fixture columns; every other label is passed through.
KNOWN_LABELS = {
    "Round": "round", "Wk": "wk", "Day": "day", "Date": "date", "Time": "time", "Home": "home",
    "xG": "xg", "Score": "score", "xG.1": "xg_away", "Away": "away", "Match Report": "match_report",
    "Notes": "notes",
}


# ----------------------------------------------------------------------------------------
# page selection
# ----------------------------------------------------------------------------------------
_FETCH_INDEX: "weakref.WeakKeyDictionary[DataFrame, DataFrame]" = weakref.WeakKeyDictionary()
#: About how many pages one task parses, as long as this makes no more tasks than ``MOST_TASKS``.
PAGES_PER_TASK = 256
#: Pages dealt out to more tasks would be sorted in memory on their way.
MOST_TASKS = 200


def ok_fetches(site_pages: DataFrame, url_part: str | None = None) -> DataFrame:
    """Narrow list of successful fetches: ``(page_id, url, fetched_at)``, of urls that contain ``url_part``.

    Deciding "non-empty html" reads the html column, so the list is built once per page table and checkpointed.
    """
    if site_pages not in _FETCH_INDEX:
        work_root(site_pages.sparkSession)
        _FETCH_INDEX[site_pages] = successful_pages(site_pages).select("page_id", "url", "fetched_at").checkpoint()
    return _pages_at(_FETCH_INDEX[site_pages], url_part)


def _pages_at(site_pages: DataFrame, url_part: str | None) -> DataFrame:
    return site_pages.filter(F.col("url").contains(url_part)) if url_part else site_pages


def latest_per(fetches: DataFrame, key: list[str]) -> DataFrame:
    """The latest fetch per key (greatest fetched_at, then page_id), as an aggregate."""
    best = F.max_by(F.struct("page_id", "fetched_at"), F.struct("fetched_at", "page_id")).alias("b")
    return fetches.groupBy(*key).agg(best).select(*key, "b.page_id", "b.fetched_at")


def with_html(site_pages: DataFrame, chosen: DataFrame, url_part: str) -> DataFrame:
    """Attach the html of the chosen page ids, whose urls contain ``url_part`` (the only wide read).

    The chosen ids are broadcast after a count shows they are few; the html side is never
    broadcast, whatever its compressed file size suggests, nor sorted. The pages come dealt out by id,
    ready to be parsed: to all tasks, and about ``PAGES_PER_TASK`` to each.
    """
    spark = site_pages.sparkSession
    work_root(spark)
    chosen = chosen.checkpoint()
    n = chosen.count()
    tasks = max(1, min(MOST_TASKS, math.ceil(n / PAGES_PER_TASK)), min(spark.sparkContext.defaultParallelism, n // 8))
    html = _pages_at(site_pages, url_part).select("page_id", "html")
    if n <= BROADCAST_MAX_ROWS:
        return html.join(F.broadcast(chosen), "page_id").repartition(tasks, "page_id")
    return html.repartition(tasks, "page_id").join(chosen.repartition(tasks, "page_id").hint("shuffle_hash"), "page_id")


def comp_number(url: Column) -> Column:
    return F.regexp_extract(url, r"/en/comps/(\d+)/", 1)


# ----------------------------------------------------------------------------------------
# season context
# ----------------------------------------------------------------------------------------
def _history_choice(competitions: DataFrame, site_pages: DataFrame) -> DataFrame:
    """Latest successful season-history fetch per competition: ``(competition_id, page_id, fetched_at)``."""
    comps = competitions.select("competition_id", F.col("history_url").alias("url"))
    return latest_per(ok_fetches(site_pages, COMPETITION_PREFIX).join(comps, "url"), ["competition_id"])


def _seasons_from_rows(rows: DataFrame) -> DataFrame:
    first = rows.filter((F.col("table_idx") == 0) & (F.col("row_idx") == 0))
    season_url = FX.build_url(F.get("cells", 0)["href"], ORIGIN)
    return first.select(
        "competition_id",
        F.get("cells", 1)["text"].alias("competition"),
        F.get("cells", 0)["text"].alias("season"),
        season_url.alias("season_url"),
        FX.schedule_url(season_url).alias("schedule_url"),
        "fetched_at",
    )


def latest_season(competitions: DataFrame, site_pages: DataFrame) -> DataFrame:
    """Newest season, its link and the displayed competition name, per competition.

    Read from the first body row of table 0 of the latest successful season-history fetch.
    """
    chosen = _history_choice(competitions, site_pages)
    rows = html_link_scan(with_html(site_pages, chosen, COMPETITION_PREFIX), keep=lambda i, n: i == 0,
                          carry=["competition_id", "fetched_at"], spread=False)
    return _seasons_from_rows(rows)


def seasons_and_schedules(
    competitions: DataFrame, site_pages: DataFrame, schedules: DataFrame, played_only: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Season context and labelled schedule rows from one read and parse of their pages.

    History and schedule pages are both read at table 0, so they share one html scan; the
    parsed rows are checkpointed because both outputs read them.
    """
    hist = _history_choice(competitions, site_pages).withColumn("kind", F.lit("history"))
    sched = schedules.select("page_id", "competition_id", "fetched_at").withColumn("kind", F.lit("schedule"))
    rows = html_link_scan(
        with_html(site_pages, hist.unionByName(sched), COMPETITION_PREFIX), keep=lambda i, n: i == 0,
        carry=["competition_id", "fetched_at", "kind"],
        spread=False,
    ).filter(F.col("table_idx") == 0)
    work_root(site_pages.sparkSession)
    rows = rows.checkpoint()
    seasons = _seasons_from_rows(rows.filter(F.col("kind") == "history"))
    labelled = rows.filter(F.col("kind") == "schedule").withColumn("labels", mangle_labels(F.try_element_at("header", F.lit(-1))))
    labelled = labelled.select("page_id", "competition_id", "fetched_at", "row_idx", "labels", "cells")
    return seasons, (played(labelled) if played_only else labelled)


# ----------------------------------------------------------------------------------------
# schedules and fixtures
# ----------------------------------------------------------------------------------------
def schedule_fetches(competitions: DataFrame, site_pages: DataFrame) -> DataFrame:
    """Every successful schedule fetch of a followed competition, with its competition_id."""
    comps = competitions.select("competition_id", comp_number(F.col("history_url")).alias("comp_no"))
    sched = ok_fetches(site_pages, COMPETITION_PREFIX).withColumn(
        "comp_no",
        F.regexp_extract("url", "^" + FX._regex_quote(ORIGIN) + r"/en/comps/(\d+)/schedule/", 1),
    ).filter(F.col("comp_no") != "")
    return sched.join(comps, "comp_no").drop("comp_no")


def mangle_labels(labels: Column) -> Column:
    """Repeated labels get ``.1``, ``.2``; an empty label becomes ``Unnamed: <position>``."""

    def one(x: Column, i: Column) -> Column:
        before = F.size(F.filter(F.slice(labels, 1, i), lambda y: y == x))
        return (
            F.when(x == "", F.concat(F.lit("Unnamed: "), i.cast("string")))
            .when(before > 0, F.concat(x, F.lit("."), before.cast("string")))
            .otherwise(x)
        )

    return F.transform(labels, one)


def cell_at_label(labels: Column, cells: Column, label: str) -> Column:
    """The cell under a (mangled) label, NULL when the table has no such column."""
    pos = F.array_position(labels, label).cast("int")
    return F.when(pos > 0, F.try_element_at(cells, pos))


def schedule_rows(
    schedules: DataFrame, site_pages: DataFrame, played_only: bool = True, url_part: str = COMPETITION_PREFIX
) -> DataFrame:
    """Body rows of table 0 of the given schedule fetches, with labelled cells.

    ``schedules`` has ``(page_id, competition_id, fetched_at)``. The output keeps
    ``page_id, competition_id, fetched_at, row_idx, labels, cells``. Without ``played_only``, a table
    that has only a header gives one row without cells. All their urls contain ``url_part``.
    """
    rows = html_link_scan(
        with_html(site_pages, schedules.select("page_id", "competition_id", "fetched_at"), url_part),
        keep=lambda i, n: i == 0,
        carry=["competition_id", "fetched_at"],
        bare_tables=not played_only,
        spread=False,
    ).filter(F.col("table_idx") == 0)
    rows = rows.withColumn("labels", mangle_labels(F.try_element_at("header", F.lit(-1))))
    rows = rows.select("page_id", "competition_id", "fetched_at", "row_idx", "labels", "cells")
    return played(rows) if played_only else rows


def played(rows: DataFrame) -> DataFrame:
    """Schedule rows whose Score cell holds a ``digits–digits`` score."""
    return rows.filter(FX.has_played_score(cell_at_label(F.col("labels"), F.col("cells"), "Score")["text"]))


def fixtures_from_rows(rows: DataFrame, seasons: DataFrame, keep_cells: bool = False) -> DataFrame:
    """Fixture columns from labelled played schedule rows, stamped with the season context.

    Keeps internal ordering columns ``page_id`` and ``fixture_idx`` (0-based position among the
    page's played rows) and ``extra``: the other page columns as ``label -> text``.
    """
    labels, cells = F.col("labels"), F.col("cells")

    def text(label: str) -> Column:
        return cell_at_label(labels, cells, label)["text"]

    def href(label: str) -> Column:
        return cell_at_label(labels, cells, label)["href"]

    known = F.array(*[F.lit(k) for k in KNOWN_LABELS])
    extra_pos = F.filter(F.sequence(F.lit(1), F.size(labels)), lambda i: ~F.array_contains(known, F.element_at(labels, i)))
    extra = F.map_from_arrays(
        F.transform(extra_pos, lambda i: F.lower(F.regexp_replace(F.element_at(labels, i), " ", "_"))),
        F.transform(extra_pos, lambda i: F.element_at(cells, i)["text"]),
    )
    w = Window.partitionBy("page_id").orderBy("row_idx")
    out = rows.select(
        "page_id",
        "row_idx",
        "competition_id",
        F.coalesce(text("Round"), F.lit(DEFAULT_ROUND)).alias("round"),
        F.array_contains(labels, "Round").alias("has_round"),
        text("Wk").alias("wk"),
        text("Day").alias("day"),
        text("Date").alias("date"),
        text("Time").alias("time"),
        text("Home").alias("home"),
        text("xG").alias("xg"),
        text("Score").alias("score"),
        text("xG.1").alias("xg_away"),
        text("Away").alias("away"),
        text("Notes").alias("notes"),
        FX.build_url(href("Match Report"), ORIGIN).alias("url"),
        FX.id_from_href(href("Match Report"), MATCH_PREFIX).alias("match_id"),
        FX.id_from_href(href("Home"), SQUAD_PREFIX).alias("home_id"),
        FX.id_from_href(href("Away"), SQUAD_PREFIX).alias("away_id"),
        F.col("fetched_at").alias("inserted_timestamp"),
        extra.alias("extra"),
        F.when(F.size(extra_pos) > 0, F.transform(extra_pos, lambda i: F.element_at(labels, i))).otherwise(
            F.array().cast("array<string>")
        ).alias("extra_labels"),
        *(["labels", "cells"] if keep_cells else []),
    ).withColumn("fixture_idx", (F.row_number().over(w) - 1).cast("long"))
    ctx = seasons.select("competition_id", "competition", "season")
    return out.join(ctx, "competition_id", "left")


def fixtures_all_fetches(competitions: DataFrame, site_pages: DataFrame, seasons: DataFrame | None = None) -> DataFrame:
    """Played fixtures of every successful schedule fetch (one run per fetch)."""
    fetches = schedule_fetches(competitions, site_pages)
    if seasons is None:
        seasons, rows = seasons_and_schedules(competitions, site_pages, fetches)
    else:
        rows = schedule_rows(fetches, site_pages)
    return fixtures_from_rows(rows, seasons)


def fixtures_internal(competitions: DataFrame, site_pages: DataFrame, seasons: DataFrame | None = None) -> DataFrame:
    """Played fixtures of each competition's latest schedule fetch, with ordering columns."""
    latest = latest_per(schedule_fetches(competitions, site_pages), ["competition_id"])
    if seasons is None:
        seasons, rows = seasons_and_schedules(competitions, site_pages, latest)
    else:
        rows = schedule_rows(latest, site_pages)
    return fixtures_from_rows(rows, seasons)


def fixtures(competitions: DataFrame, site_pages: DataFrame) -> DataFrame:
    """The stored fixtures rows: played matches of each competition's latest schedule."""
    return fixtures_internal(competitions, site_pages).select(*FIXTURE_COLUMNS)


# ----------------------------------------------------------------------------------------
# teams and scores
# ----------------------------------------------------------------------------------------
def teams_from_fixtures(fx: DataFrame, competitions: DataFrame) -> DataFrame:
    """One row per team id: home appearances first, then fixture order; country codes stripped."""
    home = fx.select(
        F.col("home_id").alias("team_id"), F.col("home").alias("team_name"), "inserted_timestamp",
        "competition_id", "fixture_idx", F.lit(0).alias("side"),
    )
    away = fx.select(
        F.col("away_id").alias("team_id"), F.col("away").alias("team_name"), "inserted_timestamp",
        "competition_id", "fixture_idx", F.lit(1).alias("side"),
    )
    cand = home.unionByName(away).filter(F.col("team_id").isNotNull())
    kept = dedupe_keep_first(cand, ["team_id"], ["side", "competition_id", "fixture_idx"])
    flags = competitions.select("competition_id", "strip_country")
    return kept.join(flags, "competition_id", "left").select(
        "team_id",
        FX.strip_last_token("team_name", F.coalesce(F.col("strip_country"), F.lit(False))).alias("team_name"),
        "inserted_timestamp",
        "competition_id",
    )


def teams(competitions: DataFrame, site_pages: DataFrame) -> DataFrame:
    return teams_from_fixtures(fixtures_internal(competitions, site_pages), competitions)


SCORE_COLUMNS = [
    "index", "url", "match_id", "competition", "season", "round", "wk", "day", "date", "time",
    "team_id", "opponent", "score", "score_opp", "xg", "xg_opp", "notes", "inserted_timestamp", "venue",
]


def scores_from_fixtures(fx: DataFrame) -> DataFrame:
    """Two rows per played fixture (home and away) with goals and expected goals for and against."""
    base = fx.filter(F.col("score").isNotNull()).select(
        F.col("fixture_idx").alias("index"), "url", "match_id", "competition", "season", "round", "wk", "day",
        FX.parse_date("date", ["yyyy-MM-dd"]).alias("date"), "time",
        FX.parse_score("score", 1).alias("_hg"), FX.parse_score("score", 2).alias("_ag"),
        FX.to_double("xg").alias("_hx"), FX.to_double("xg_away").alias("_ax"),
        "home_id", "away_id",
        FX.relabel_on_keyword("notes", "penalty", "Penalty Shootout").alias("notes"),
        "inserted_timestamp", "competition_id", "page_id",
    )
    sides = [
        ("home", {"team_id": F.col("home_id"), "opponent": F.col("away_id"), "score": F.col("_hg"),
                  "score_opp": F.col("_ag"), "xg": F.col("_hx"), "xg_opp": F.col("_ax")}),
        ("away", {"team_id": F.col("away_id"), "opponent": F.col("home_id"), "score": F.col("_ag"),
                  "score_opp": F.col("_hg"), "xg": F.col("_ax"), "xg_opp": F.col("_hx")}),
    ]
    return mirror_rows(base, sides).drop("_hg", "_ag", "_hx", "_ax", "home_id", "away_id")


def team_scores(competitions: DataFrame, site_pages: DataFrame) -> DataFrame:
    return scores_from_fixtures(fixtures_internal(competitions, site_pages)).select(*SCORE_COLUMNS)


# ----------------------------------------------------------------------------------------
# match pages: keeper tables and shots
# ----------------------------------------------------------------------------------------
def match_context(fx: DataFrame) -> DataFrame:
    """One context row per match id (the first fixture row that names it)."""
    ctx = fx.select("match_id", "home_id", "away_id", "competition", "season", "competition_id", "fixture_idx")
    return dedupe_keep_first(ctx, ["match_id"], ["competition_id", "fixture_idx"])


def match_fetches(site_pages: DataFrame) -> DataFrame:
    """Successful match-report fetches with their match id."""
    return ok_fetches(site_pages, MATCH_PREFIX).withColumn(
        "match_id", FX.id_from_href("url", MATCH_PREFIX)
    ).filter(F.col("match_id").isNotNull())


def _keep_match_tables(i: int, n: int) -> bool:
    return i in (HOME_KEEPER_TABLE, AWAY_KEEPER_TABLE) or n - 3 <= i < n - 1


def match_tables(site_pages: DataFrame, chosen: DataFrame) -> DataFrame:
    """Keeper and shot-candidate tables of the chosen match pages, with per-page facts.

    ``chosen`` has ``(page_id, match_id, home_id, away_id, competition, season)``. Adds the
    widths of the third- and second-last tables and the first-listed keeper of each side.
    """
    carry = ["match_id", "home_id", "away_id", "competition", "season"]
    rows = html_link_scan(
        with_html(site_pages, chosen.select("page_id", *carry), MATCH_PREFIX),
        keep=_keep_match_tables, carry=carry, bare_tables=True, outlines=True, spread=False,
    )

    def of_table(position: Column, fact: str) -> Column:
        return F.get(F.filter("outline", lambda t: t["table_idx"] == position), F.lit(0))[fact]

    return rows.filter(F.col("cells").isNotNull()).select(
        *[c for c in rows.columns if c not in ("header", "outline")],
        of_table(F.lit(HOME_KEEPER_TABLE), "first_text").alias("home_keeper"),
        of_table(F.lit(AWAY_KEEPER_TABLE), "first_text").alias("away_keeper"),
        of_table(F.col("n_tables") - 3, "width").alias("w3"),
        of_table(F.col("n_tables") - 2, "width").alias("w2"),
    )


def keeper_rows(tables: DataFrame) -> DataFrame:
    """Typed keeper appearances from tables 9 (home) and 16 (away); the Nation column dropped."""
    kt = tables.filter(F.col("table_idx").isin(HOME_KEEPER_TABLE, AWAY_KEEPER_TABLE))
    texts = F.transform("cells", lambda c: c["text"])
    kept = F.concat(F.slice(texts, 1, 1), F.slice(texts, 3, F.greatest(F.size(texts) - 2, F.lit(0))))
    kt = kt.withColumn("_v", kept)
    cols = []
    for i, (name, typ) in enumerate(KEEPER_COLUMNS):
        v = F.get("_v", i)
        if typ == "string":
            cols.append(v.alias(name))
        elif typ == "int":
            cols.append(FX.to_int(v).alias(name))
        else:
            cols.append(FX.to_double(v).alias(name))
    team = F.when(F.col("table_idx") == HOME_KEEPER_TABLE, F.col("home_id")).otherwise(F.col("away_id"))
    return kt.select(
        *cols, "match_id", "competition", "season", team.alias("team_id"),
        "page_id", "table_idx", "row_idx",
    )


def shot_rows(tables: DataFrame) -> DataFrame:
    """Shots from the all-shots table: third-last if 13 wide, else second-last if 13 wide."""
    shot_idx = (
        F.when(F.col("w3") == SHOT_TABLE_WIDTH, F.col("n_tables") - 3)
        .when(F.col("w2") == SHOT_TABLE_WIDTH, F.col("n_tables") - 2)
    )
    st = tables.filter(F.col("table_idx") == shot_idx)

    def t(i: int) -> Column:
        return F.get("cells", i)["text"]

    st = st.filter(F.coalesce(t(1), F.lit("")) != "")
    raw_player = t(1)
    team_id = FX.id_from_href(F.get("cells", 2)["href"], SQUAD_PREFIX)
    keeper = F.when(team_id == F.col("home_id"), F.col("away_keeper")).otherwise(F.col("home_keeper"))
    return st.select(
        FX.base_minute(t(0)).alias("minute"),
        FX.cut_at_paren(raw_player).alias("player"),
        t(2).alias("squad"),
        FX.to_double(t(3)).alias("xg"),
        FX.to_double(t(4)).alias("psxg"),
        t(5).alias("outcome"),
        FX.to_int(t(6)).alias("distance"),
        t(7).alias("bodypart"),
        F.when(FX.ends_with_penalty(raw_player), F.lit("Penalty")).otherwise(t(8)).alias("notes"),
        FX.blank_to_null(t(9)).alias("assist_player1"),
        t(10).alias("assist1"),
        FX.blank_to_null(t(11)).alias("assist_player2"),
        t(12).alias("assist2"),
        team_id.alias("team_id"),
        "match_id",
        keeper.alias("goalkeeper"),
        "competition",
        "season",
        "page_id",
        "row_idx",
    )


def chosen_match_pages(site_pages: DataFrame, fx: DataFrame, before: Column | None = None) -> DataFrame:
    """Latest successful match page per fixture match id, with the match context.

    ``before`` optionally restricts to fetches earlier than a per-competition cutoff column
    ``cutoff`` carried by ``fx``.
    """
    ctx = match_context(fx)
    if before is not None:
        ctx = ctx.join(fx.select("competition_id", "cutoff").distinct(), "competition_id")
    fetches = match_fetches(site_pages).join(ctx.select("match_id", *(["cutoff"] if before is not None else [])), "match_id")
    if before is not None:
        fetches = fetches.filter(F.col("fetched_at") < F.col("cutoff")).drop("cutoff")
    chosen = latest_per(fetches, ["match_id"])
    return chosen.join(ctx.drop("cutoff") if before is not None else ctx, "match_id")


KEEPER_OUT = [n for n, _t in KEEPER_COLUMNS] + ["match_id", "competition", "season", "team_id"]
SHOT_OUT = SHOT_COLUMNS + ["team_id", "match_id", "goalkeeper", "competition", "season"]


def match_details(competitions: DataFrame, site_pages: DataFrame, fx: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Keeper rows and shot rows of the played fixtures' match pages, from one parse.

    The parsed tables are checkpointed so both outputs reuse one extraction.
    """
    fx = fx if fx is not None else fixtures_internal(competitions, site_pages)
    tables = match_tables(site_pages, chosen_match_pages(site_pages, fx))
    work_root(site_pages.sparkSession)
    tables = tables.checkpoint()
    return keeper_rows(tables), shot_rows(tables)


def keeper_match_stats(competitions: DataFrame, site_pages: DataFrame) -> DataFrame:
    keepers, _ = match_details(competitions, site_pages)
    return keepers.select(*KEEPER_OUT)


def shots(competitions: DataFrame, site_pages: DataFrame) -> DataFrame:
    _, sh = match_details(competitions, site_pages)
    return sh.select(*SHOT_OUT)


# ----------------------------------------------------------------------------------------
# backlog
# ----------------------------------------------------------------------------------------
def match_detail_backlog(
    competitions: DataFrame,
    site_pages: DataFrame,
    stored_keeper_ids: DataFrame | None = None,
    stored_shot_ids: DataFrame | None = None,
) -> DataFrame:
    """Played fixtures still missing keeper stats or shots, capped per competition in fixture order.

    Without stored id sets, they are what the match pages fetched before each competition's
    latest schedule fetch yield.
    """
    fx = fixtures_internal(competitions, site_pages).withColumn("cutoff", F.col("inserted_timestamp"))
    if stored_keeper_ids is None or stored_shot_ids is None:
        tables = match_tables(site_pages, chosen_match_pages(site_pages, fx, before=F.col("cutoff")))
        tables = tables.checkpoint()  # read for both sets
        kp = keeper_rows(tables).select("match_id").distinct()
        sh = shot_rows(tables).select("match_id").distinct()
        stored_keeper_ids = stored_keeper_ids if stored_keeper_ids is not None else kp
        stored_shot_ids = stored_shot_ids if stored_shot_ids is not None else sh
    both = stored_keeper_ids.select("match_id").distinct().join(stored_shot_ids.select("match_id").distinct(), "match_id", "left_semi")
    pending = fx.join(both, "match_id", "left_anti").join(
        competitions.select("competition_id", "detail_cap"), "competition_id", "left"
    )
    w = Window.partitionBy("competition_id").orderBy("fixture_idx", "row_idx")
    ranked = pending.withColumn("position", (F.row_number().over(w) - 1).cast("int"))
    kept = ranked.filter(F.col("detail_cap").isNull() | (F.col("position") < F.col("detail_cap")))
    return kept.select("competition_id", "match_id", "url", "position")


def match_page_fetch_gaps(competitions: DataFrame, site_pages: DataFrame) -> DataFrame:
    """Played fixtures whose match page was never fetched successfully, and the run that refetches them.

    One row per competition and day on which a schedule first showed the matches as played.
    ``last_run`` is the run that completes the row when each run takes the competition's next
    ``detail_cap`` gaps: 1 without a cap, NULL for a cap below 1.
    """
    latest = latest_per(schedule_fetches(competitions, site_pages), ["competition_id"]).select("competition_id", "page_id")
    shown = fixtures_all_fetches(competitions, site_pages).filter(F.col("match_id").isNotNull())
    played_now = shown.groupBy("competition_id", "match_id").agg(
        F.to_date(F.min("inserted_timestamp")).alias("fetch_date"),
        F.max_by("page_id", F.struct("inserted_timestamp", "page_id")).alias("page_id"),
    ).join(latest, ["competition_id", "page_id"], "left_semi")
    success = (F.col("http_status") == 200) & (F.length("html") > 0)
    tried = _pages_at(site_pages, MATCH_PREFIX).groupBy(FX.id_from_href("url", MATCH_PREFIX).alias("match_id")).agg(
        F.count(F.lit(1)).alias("fetches"), F.count_if(success).alias("successes")
    )
    gaps = played_now.join(tried, "match_id", "left").filter(F.coalesce("successes", F.lit(0)) == 0)
    days = gaps.groupBy("competition_id", "fetch_date").agg(
        F.count(F.lit(1)).alias("gaps"),
        F.count_if(F.col("fetches").isNull()).alias("never_tried"),
        F.coalesce(F.sum("fetches"), F.lit(0)).alias("failed_fetches"),
        F.array_sort(F.collect_list("match_id")).alias("match_ids"),
    )
    caps = competitions.groupBy("competition_id").agg(F.max("detail_cap").alias("cap"))
    so_far = F.sum("gaps").over(Window.partitionBy("competition_id").orderBy("fetch_date"))
    run = F.when(F.col("cap").isNull(), 1).when(F.col("cap") >= 1, F.ceil(so_far / F.col("cap")))
    return days.join(caps, "competition_id").select(
        "competition_id", "fetch_date", "gaps", "never_tried", "failed_fetches", "match_ids", run.cast("int").alias("last_run")
    )
