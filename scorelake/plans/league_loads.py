"""Incremental football loads: fixture appends, slice replaces, CSV archives and the whole league load.

Every successful schedule fetch is one *run*. Replaying runs in ``fetched_at`` order one job
at a time would make the driver loop grow with the data, so each load is planned once over
all runs with the same result as the sequential replay:

* append by new keys: a match is written by the earliest run that shows it played;
* slice replace: each competition's slice ends as its latest run's rows;
* archive: every run's file becomes the next version of its name.

The stored tables are written with the load modes of :mod:`scorelake.sinks.loads`, so reruns
and restarts are idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorelake.operators.relational import dedupe_keep_first, ordinals_within, running_total
from scorelake.plans import football as FB
from scorelake.sinks import loads as L

APPEND_COLUMNS = ["match_id", "competition_id", "home_id", "away_id", "score", "date", "inserted_timestamp"]
SLICE_COLUMNS = ["match_id", "competition_id", "round", "home_id", "away_id", "score", "notes", "inserted_timestamp"]
#: Columns of the stored fixtures table (the ``extra`` map keeps the page's other columns).
STORED_FIXTURE_COLUMNS = FB.FIXTURE_COLUMNS + ["extra"]


def _mode(competitions: DataFrame, mode: str) -> DataFrame:
    return competitions.filter(F.col("load_mode") == mode).select("competition_id")


def run_rows(competitions: DataFrame, site_pages: DataFrame, mode: str) -> DataFrame:
    """Fixtures rows of every run of the competitions with the given load mode."""
    comps = competitions.join(_mode(competitions, mode), "competition_id", "left_semi")
    return FB.fixtures_all_fetches(comps, site_pages)


def first_showings(runs: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Rows a sequential append replay writes: not stored before, from the earliest run showing the match."""
    new = runs.filter(F.col("match_id").isNotNull())
    if stored is not None:
        new = new.join(stored.select("match_id").distinct(), "match_id", "left_anti")
    first = new.groupBy("match_id").agg(F.min(F.struct("inserted_timestamp", "page_id")).alias("__first"))
    return new.join(first, "match_id").filter(
        (F.col("inserted_timestamp") == F.col("__first.inserted_timestamp")) & (F.col("page_id") == F.col("__first.page_id"))
    ).drop("__first")


def fixtures_append_load(spark: SparkSession, competitions: DataFrame, site_pages: DataFrame, target: str) -> DataFrame:
    """Replay every append-mode schedule fetch into the fixtures table at ``target``."""
    runs = run_rows(competitions, site_pages, "append")
    stored = L.read_stored(spark, target)
    todo = first_showings(runs, stored).select(*STORED_FIXTURE_COLUMNS)
    L.append_new_keys(todo, target, "match_id")
    return spark.read.parquet(target).select(*APPEND_COLUMNS)


def load_run_report(spark: SparkSession, competitions: DataFrame, site_pages: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Per append-mode run: incoming rows, rows written (new match ids) and the stored total after it."""
    runs = run_rows(competitions, site_pages, "append")
    fetches = FB.schedule_fetches(competitions.join(_mode(competitions, "append"), "competition_id", "left_semi"), site_pages)
    incoming = runs.groupBy("page_id").agg(F.count(F.lit(1)).alias("incoming"))
    written = first_showings(runs, stored).groupBy("page_id").agg(F.count(F.lit(1)).alias("written"))
    base = stored.count() if stored is not None else 0
    per_run = (
        fetches.select("page_id", "competition_id", "fetched_at")
        .join(incoming, "page_id", "left")
        .join(written, "page_id", "left")
        .fillna(0, ["incoming", "written"])
    )
    totals = running_total(per_run, [], ["fetched_at", "page_id"], "written", "total")
    return totals.select(
        "page_id", "competition_id", "fetched_at",
        F.col("incoming").cast("long"), F.col("written").cast("long"), (F.col("total") + F.lit(base)).cast("long").alias("total"),
    )


def cup_slice_replace(spark: SparkSession, competitions: DataFrame, site_pages: DataFrame, target: str) -> DataFrame:
    """Each replace-mode competition's slice becomes the rows of its latest run; other slices stay."""
    comps = competitions.join(_mode(competitions, "replace"), "competition_id", "left_semi")
    latest = FB.latest_per(FB.schedule_fetches(comps, site_pages), ["competition_id"])
    rows = FB.fixtures_from_rows(FB.schedule_rows(latest, site_pages), FB.latest_season(comps, site_pages))
    L.replace_where(rows.select(*STORED_FIXTURE_COLUMNS), target, ["competition_id"], slices=latest.select("competition_id"))
    stored = L.read_current(spark, target)
    return stored.join(comps.select("competition_id"), "competition_id", "left_semi").select(*SLICE_COLUMNS)


#: Columns of the stored scores of all competitions.
STORED_SCORES = (
    "match_id string, venue string, competition_id long, team_id string, opponent string, "
    "score int, score_opp int, notes string, inserted_timestamp timestamp"
)


def _run_order(fetched_at: str) -> Column:
    """Runs follow each other by fetch time, ties by page."""
    return F.struct(F.col(fetched_at).alias("at"), F.col("page_id").alias("page"))


def league_scores_load(spark: SparkSession, competitions: DataFrame, site_pages: DataFrame, target: str) -> DataFrame:
    """Both teams' rows of every match, stored at ``target`` as a replay of all schedule fetches leaves them.

    Competitions in append mode keep a match as first stored. Those in replace mode hold the rows of their
    latest run only, so corrections arrive. While a replace-mode competition holds a match, an appending run
    finds its id stored and leaves it out.
    """
    runs = FB.fixtures_all_fetches(competitions, site_pages).filter(F.col("match_id").isNotNull())
    cups = _mode(competitions, "replace")
    fetches = FB.schedule_fetches(competitions, site_pages).join(cups, "competition_id", "left_semi")
    order = _run_order("fetched_at")
    until = F.lead(order).over(Window.partitionBy("competition_id").orderBy(order))
    spans = fetches.select("competition_id", "page_id", order.alias("since"), until.alias("until"))
    cup_rows = runs.join(spans, ["competition_id", "page_id"])

    held = cup_rows.select(F.col("match_id").alias("held_id"), "since", "until")
    leagues = runs.join(_mode(competitions, "append"), "competition_id", "left_semi").withColumn("run", _run_order("inserted_timestamp"))
    taken = (F.col("match_id") == F.col("held_id")) & (F.col("run") > F.col("since")) & (F.col("until").isNull() | (F.col("run") < F.col("until")))
    added = first_showings(leagues.join(held, taken, "left_anti"), None)

    schema = T.StructType.fromDDL(STORED_SCORES)
    added, replacing = (
        L.conform_to_schema(FB.scores_from_fixtures(rows), schema, required=["match_id"])
        for rows in (added, cup_rows.filter(F.col("until").isNull()))
    )
    L.append_and_replace(added, replacing, target, ["match_id"], fetches.select("competition_id"))
    return L.read_current(spark, target)


#: Texts of a fixture that a later schedule page can correct.
CORRECTABLE = ["round", "wk", "day", "date", "time", "home", "xg", "score", "xg_away", "away", "notes"]


def stored_fixture_corrections(competitions: DataFrame, site_pages: DataFrame) -> DataFrame:
    """Matches stored by appending loads that the competition's latest schedule changed or no longer lists.

    ``status`` is ``changed``, with the names of the differing columns, or ``withdrawn``. Where a page
    repeats a match, its first row counts.
    """
    leagues = competitions.join(_mode(competitions, "append"), "competition_id", "left_semi")
    runs = FB.fixtures_all_fetches(leagues, site_pages).filter(F.col("match_id").isNotNull())
    latest = FB.latest_per(FB.schedule_fetches(leagues, site_pages), ["competition_id"]).select("competition_id", "page_id")
    texts = F.struct(*CORRECTABLE)
    now = dedupe_keep_first(runs.join(latest, ["competition_id", "page_id"], "left_semi"), ["competition_id", "match_id"], ["fixture_idx"])
    stored = dedupe_keep_first(first_showings(runs, None), ["match_id"], ["competition_id", "fixture_idx"])
    both = stored.select("competition_id", "match_id", "inserted_timestamp", texts.alias("old")).join(
        now.select("competition_id", "match_id", texts.alias("new")), ["competition_id", "match_id"], "left"
    )
    gone = F.col("new").isNull()
    differing = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in sorted(CORRECTABLE)]))
    changed = F.when(gone, F.array().cast("array<string>")).otherwise(differing)
    return both.withColumn("changed", changed).filter(gone | (F.size("changed") > 0)).select(
        "competition_id", "match_id", F.when(gone, "withdrawn").otherwise("changed").alias("status"), "changed",
        F.col("old.score").alias("stored_score"), F.col("new.score").alias("latest_score"),
        F.col("inserted_timestamp").alias("stored_at"),
    )


# ----------------------------------------------------------------------------------------
# CSV archive
# ----------------------------------------------------------------------------------------
_TRAILER = ["url", "match_id", "home_id", "away_id", "competition", "season", "inserted_timestamp"]


def _archive_header_and_cells(rows: DataFrame) -> DataFrame:
    """Per fixture row: the archive's column names and values, in page order."""
    labels, cells = F.col("labels"), F.col("cells")
    names = F.transform(
        labels, lambda x: F.when(x == "xG.1", F.lit("xg_away")).otherwise(F.lower(F.regexp_replace(x, " ", "_")))
    )
    values = F.transform(cells, lambda c: c["text"])
    has_round = F.array_contains(labels, "Round")
    head = F.when(has_round, F.array().cast("array<string>")).otherwise(F.array(F.lit("round")))
    head_v = F.when(has_round, F.array().cast("array<string>")).otherwise(F.array(F.lit(FB.DEFAULT_ROUND)))
    trailer_v = F.array(
        *[F.date_format(F.col(c), "yyyy-MM-dd HH:mm:ss") if c == "inserted_timestamp" else F.col(c) for c in _TRAILER]
    )
    return rows.select(
        "*",
        F.concat(head, names, F.array(*[F.lit(c) for c in _TRAILER])).alias("__names"),
        F.concat(head_v, values, trailer_v).alias("__values"),
    )


def fixture_archive_csv(
    spark: SparkSession, competitions: DataFrame, site_pages: DataFrame, root: str, latest_only: bool = False,
    fetches: DataFrame | None = None,
) -> DataFrame:
    """Archive every run's fixtures as the next CSV version of the competition's archive file.

    All files are written by one job: lines are rendered in Spark, clustered by file and
    sorted header-first, so each version folder holds one CSV file. ``latest_only`` archives
    only each competition's latest run (one load run); ``fetches`` names the runs to archive.
    """
    fetches = FB.schedule_fetches(competitions, site_pages) if fetches is None else fetches
    if latest_only:
        fetches = FB.latest_per(fetches, ["competition_id"]).join(fetches.select("page_id", "url"), "page_id")
    seasons = FB.latest_season(competitions, site_pages)
    rows = FB.schedule_rows(fetches, site_pages, played_only=False).persist()
    fx = FB.fixtures_from_rows(FB.played(rows), seasons, keep_cells=True)
    names = competitions.select("competition_id", "archive_file")
    run_list = fetches.select("page_id", "competition_id", "fetched_at").join(names, "competition_id")
    run_list = ordinals_within(run_list, ["archive_file"], ["fetched_at", "page_id"], "__n")
    # checkpointed: the files written below must not change the numbers
    run_list = run_list.join(L.stored_versions(spark, root, "archive_file"), "archive_file", "left").withColumn(
        "version", (F.col("__n") + 1 + F.coalesce("stored", F.lit(0))).cast("int")
    ).drop("__n", "stored").checkpoint()
    body = _archive_header_and_cells(fx).join(run_list.select("page_id", "archive_file", "version"), "page_id")
    data_lines = body.select("archive_file", "version", F.col("fixture_idx").alias("__o"), L.csv_line(F.col("__values")).alias("value"))
    page_heads = _archive_header_and_cells(
        rows.groupBy("page_id").agg(F.min_by("labels", "row_idx").alias("labels"), F.min_by("cells", "row_idx").alias("cells"))
        .select("page_id", "labels", "cells", *[F.lit(None).cast("string").alias(c) for c in _TRAILER])
    )
    header_src = page_heads.join(run_list.select("page_id", "archive_file", "version"), "page_id").select(
        "archive_file", "version", "__names"
    )
    header_lines = header_src.select("archive_file", "version", F.lit(-1).cast("long").alias("__o"), L.csv_line(F.col("__names")).alias("value"))
    # runs without played rows still get a file with only a header line of the page columns
    lines = data_lines.unionByName(header_lines)
    (
        lines.repartition("archive_file", "version")
        .sortWithinPartitions("archive_file", "version", "__o")
        .drop("__o")
        .write.mode("append")
        .partitionBy("archive_file", "version")
        .text(root)
    )
    rows.unpersist()
    written = spark.read.text(root).join(run_list.select("archive_file", "version").distinct(), ["archive_file", "version"], "left_semi")
    counts = written.groupBy("archive_file", "version").agg((F.count(F.lit(1)) - 1).alias("rows"))
    return run_list.join(counts, ["archive_file", "version"], "left").select(
        "competition_id", "archive_file", "version", "fetched_at", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    )


def read_archive(spark: SparkSession, root: str, archive_file: str, version: int | None = None) -> DataFrame:
    """Read one archived CSV version (the highest by default) with its header."""
    base = f"{root}/{L.folder_of('archive_file', archive_file)}"
    versions = L.all_versions(spark, base)
    n = version if version is not None else versions[-1]
    return spark.read.option("header", "true").option("multiLine", "true").csv(f"{base}/version={n}")


# ----------------------------------------------------------------------------------------
# whole league load
# ----------------------------------------------------------------------------------------
def league_load(spark: SparkSession, competitions: DataFrame, site_pages: DataFrame, root: str) -> DataFrame:
    """One run of the football load for every competition, stored under ``root``.

    Loads teams, fixtures and team scores (append or slice replace by competition mode) from
    each competition's latest schedule, archives the run's fixtures as CSV, then extracts the
    capped backlog of match pages missing keeper stats or shots and appends both. Returns one
    report row per stored table: rows incoming, written and stored after the run.
    """
    seasons = FB.latest_season(competitions, site_pages)
    fx = FB.fixtures_internal(competitions, site_pages, seasons).persist()
    report = []

    def log(table: str, counts: dict[str, int]) -> None:
        report.append((table, counts["incoming"], counts["written"], counts["total"]))

    teams = FB.teams_from_fixtures(fx, competitions)
    log("teams", L.append_new_keys(teams, f"{root}/teams", "team_id"))

    fetched = FB.schedule_fetches(competitions, site_pages).select("competition_id")
    slices = _mode(competitions, "replace").join(fetched, "competition_id", "left_semi")
    tables = [
        ("fixtures", fx.select(*STORED_FIXTURE_COLUMNS), ["match_id"]),
        ("scores", FB.scores_from_fixtures(fx).select(*FB.SCORE_COLUMNS, "competition_id"), ["match_id", "venue"]),
    ]
    for table, rows, keys in tables:
        added = rows.join(_mode(competitions, "append"), "competition_id", "left_semi").select(*rows.columns)
        replacing = rows.join(slices, "competition_id", "left_semi").select(*rows.columns)
        log(table, L.append_and_replace(added, replacing, f"{root}/{table}", keys, slices))

    stored_k = L.read_stored(spark, f"{root}/gk_stats")
    stored_s = L.read_stored(spark, f"{root}/shots")
    empty = fx.select("match_id").limit(0)
    backlog = FB.match_detail_backlog(
        competitions, site_pages,
        stored_keeper_ids=stored_k.select("match_id") if stored_k is not None else empty,
        stored_shot_ids=stored_s.select("match_id") if stored_s is not None else empty,
    )
    todo = fx.join(backlog.select("match_id"), "match_id", "left_semi")
    keepers, shot_rows = FB.match_details(competitions, site_pages, todo)
    log("gk_stats", L.append_new_keys(keepers.select(*FB.KEEPER_OUT), f"{root}/gk_stats", "match_id", reject_null_keys=False))
    log("shots", L.append_new_keys(shot_rows.select(*FB.SHOT_OUT), f"{root}/shots", "match_id", reject_null_keys=False))

    archive = fixture_archive_csv(spark, competitions, site_pages, f"{root}/archive", latest_only=True)
    n_files = archive.count()
    report.append(("archive", n_files, n_files, n_files))
    fx.unpersist()
    return spark.createDataFrame(report, "table string, incoming long, written long, total long")


def league_load_rerun(spark: SparkSession, competitions: DataFrame, site_pages: DataFrame, root: str) -> DataFrame:
    """Run the league load twice into ``root`` and report per competition what the second run changed.

    Over unchanged pages it stores no fixture, team or score anew, and takes the next matches of the
    backlog: those that lack stored keeper rows or shots. Counts are 0 for competitions without fixtures.
    """

    def stored() -> dict[str, DataFrame]:
        tables = {t: L.read_current(spark, f"{root}/{t}") for t in ("fixtures", "scores")}
        return tables | {t: L.read_stored(spark, f"{root}/{t}") for t in ("teams", "gk_stats", "shots")}

    league_load(spark, competitions, site_pages, root)
    before = stored()
    league_load(spark, competitions, site_pages, root)
    after = stored()

    fx = FB.fixtures_internal(competitions, site_pages).select("competition_id", "match_id", "fixture_idx")
    owner = dedupe_keep_first(fx.dropna(subset=["match_id"]), ["match_id"], ["competition_id", "fixture_idx"])

    def count(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("competition_id").agg(F.count(F.lit(1)).alias(name))

    def differing(table: str) -> DataFrame:
        new, old = (t[table].drop("inserted_timestamp", "extra") for t in (after, before))
        return new.subtract(old)

    def backlog(tables: dict[str, DataFrame]) -> DataFrame:
        complete = tables["gk_stats"].join(tables["shots"], "match_id", "left_semi").select("match_id").distinct()
        return fx.join(complete, "match_id", "left_anti")

    def details(table: str) -> DataFrame:
        return after[table].select("match_id").join(before[table], "match_id", "left_anti").join(owner, "match_id")

    out = competitions.select("competition_id", "detail_cap")
    for part in (
        count(fx, "fixtures"), count(differing("fixtures"), "new_fixtures"), count(differing("teams"), "new_teams"),
        count(differing("scores"), "new_scores"), count(backlog(before), "backlog_before"), count(backlog(after), "backlog_after"),
        count(details("gk_stats"), "new_keeper_rows"), count(details("shots"), "new_shot_rows"),
    ):
        out = out.join(part, "competition_id", "left")
    counts = [c for c in out.columns if c not in ("competition_id", "detail_cap")]
    taken = F.greatest(F.lit(0), F.least("backlog_before", "detail_cap")).cast("long")
    return out.fillna(0, counts).withColumn("taken", taken).select(
        "competition_id", "fixtures", "new_fixtures", "new_teams", "new_scores", "backlog_before", "taken", "backlog_after",
        "new_keeper_rows", "new_shot_rows",
    )
