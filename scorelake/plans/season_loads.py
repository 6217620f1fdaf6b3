"""The football load at every schedule fetch of a season, into tables that later starts continue.

Every successful schedule fetch of a competition is a *run*. A start takes all runs that are not stored
yet, as one *load*: what each of them stores follows from the runs before it, which one pass over the
fixtures decides, and each table is written once. The load's report is written last and makes it visible
in all tables at once; a load that fails before leaves nothing behind that a reader sees, and the next start
takes its runs again.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorelake.functions import fields as FX
from scorelake.operators.relational import dedupe_keep_first
from scorelake.plans import football as FB
from scorelake.plans.league_loads import STORED_FIXTURE_COLUMNS, fixture_archive_csv
from scorelake.session import work_root
from scorelake.sinks import loads as L

RUN = ["competition_id", "page_id"]
TABLES = ["fixtures", "scores", "teams", "gk_stats", "shots", "report"]
REPORT_COLUMNS = [
    "competition_id", "page_id", "fetched_at", "incoming", "stored_fixtures", "new_teams", "backlog_before", "taken",
    "backlog_after", "new_keeper_rows", "new_shot_rows",
]
DECISIONS = (
    "competition_id long, page_id long, fixture_idx long, match_id string, stored boolean, "
    "waiting boolean, taken boolean, still_waiting boolean, new_keeper_rows long, new_shot_rows long"
)
_DECISIONS = pa.schema(
    [("competition_id", pa.int64()), ("page_id", pa.int64()), ("fixture_idx", pa.int64()), ("match_id", pa.string())]
    + [(c, pa.bool_()) for c in ("stored", "waiting", "taken", "still_waiting")]
    + [(c, pa.int64()) for c in ("new_keeper_rows", "new_shot_rows")]
)


# ----------------------------------------------------------------------------------------
# stored tables
# ----------------------------------------------------------------------------------------
def stored_table(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """A table as the finished loads under ``root`` leave it; None before the first.

    Of competitions in replace mode, fixtures and scores are those of the last load that ran them.
    """
    folder = f"{L.LOAD}="
    loads = [n for n in L.list_dirs(spark, f"{root}/report") if n.startswith(folder) and L.path_exists(spark, f"{root}/report/{n}/_SUCCESS")]
    if not loads:
        return None
    finished = F.col(L.LOAD).isin([int(n.removeprefix(folder)) for n in loads])
    rows = spark.read.parquet(f"{root}/{table}").filter(finished)
    if table in ("fixtures", "scores"):
        runs = spark.read.parquet(f"{root}/report").filter(finished & (F.col("load_mode") == "replace"))
        last = runs.groupBy("competition_id").agg(F.max(L.LOAD).alias("last"))
        rows = rows.join(last, "competition_id", "left").filter(F.col("last").isNull() | (F.col("last") == F.col(L.LOAD))).drop("last")
    return rows.drop(L.LOAD)


def _next_load(spark: SparkSession, root: str) -> int:
    names = [n for table in TABLES for n in L.list_dirs(spark, f"{root}/{table}") if n.startswith(f"{L.LOAD}=")]
    return 1 + max((int(n.partition("=")[2]) for n in names), default=0)


# ----------------------------------------------------------------------------------------
# what each run stores
# ----------------------------------------------------------------------------------------
class Season:
    """What the runs so far have stored of the matches that later runs show."""

    def __init__(self) -> None:
        self.holders: dict[str, dict[int, int]] = {}  # per match: competitions that stored it, and in which replacement
        self.replacements: dict[int, int] = {}
        self.details: dict[str, list[bool]] = {}  # per match: whether keeper rows and shots are stored

    def _is_stored(self, match: str) -> bool:
        return any(n == self.replacements.get(c, 0) for c, n in self.holders[match].items())

    def run(self, rows: list[dict[str, Any]]) -> Iterator[dict[str, Any]]:
        """Decide one run's fixtures rows, in page order."""
        competition, replaces, cap = (rows[0][c] for c in ("competition_id", "replaces", "detail_cap"))
        rows = [row for row in rows if row["match_id"] is not None]
        for row in rows:
            self.holders.setdefault(row["match_id"], dict.fromkeys(row["held_by"] or (), 0))
            self.details.setdefault(row["match_id"], [row["has_keepers"], row["has_shots"]])
        stored = [replaces or not self._is_stored(row["match_id"]) for row in rows]
        self.replacements[competition] = self.replacements.get(competition, 0) + replaces
        for row, new in zip(rows, stored, strict=True):
            if new:
                self.holders[row["match_id"]][competition] = self.replacements[competition]

        waiting = [not all(self.details[row["match_id"]]) for row in rows]
        left = len(rows) if cap is None else cap
        decided = []
        for row, new, waits in zip(rows, stored, waiting, strict=True):
            taken, added = waits and left > 0, [0, 0]
            left -= taken
            has = self.details[row["match_id"]]
            for i, found in enumerate((row["keeper_rows"], row["shot_rows"])):
                if taken and found and not has[i]:
                    added[i], has[i] = found, True
            decided.append((row, new, waits, taken, added))
        for row, new, waits, taken, added in decided:
            yield {c: row[c] for c in ("competition_id", "page_id", "fixture_idx", "match_id")} | {
                "stored": new, "waiting": waits, "taken": taken, "still_waiting": not all(self.details[row["match_id"]]),
                "new_keeper_rows": added[0], "new_shot_rows": added[1],
            }


def _decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    season, peers = Season(), None
    rows = (row for batch in batches for row in batch.to_pylist())
    for (group, *_), run in groupby(rows, key=itemgetter("peers", *RUN)):
        if group != peers:
            season, peers = Season(), group
        yield pa.RecordBatch.from_pylist(list(season.run(list(run))), _DECISIONS)


def decide_runs(runs: DataFrame, fx: DataFrame, found: DataFrame, held: DataFrame) -> DataFrame:
    """What every run does with each of its fixtures rows, as if the runs followed one another.

    ``found`` counts the keeper rows and shots that each match's page yields or the tables hold; ``held`` lists
    stored ``(competition_id, match_id)``. A run depends on all before it that share a match, so a competition
    is decided in one pass, together with others only if they list the same matches. Only ids and counts pass
    through it, and what it keeps in memory is an entry per match.
    """
    listed = fx.select("competition_id", "match_id").unionByName(held.select("competition_id", "match_id"))
    several = listed.groupBy("match_id").agg(F.collect_set("competition_id").alias("own")).filter(F.size("own") > 1)
    sharing = several.select(F.explode("own").alias("competition_id")).distinct().withColumn("shares", F.lit(True))
    holders = held.groupBy("match_id").agg(F.collect_set("competition_id").alias("held_by"))
    rows = (
        runs.join(fx.select(*RUN, "fixture_idx", "match_id"), RUN, "left")
        .join(sharing, "competition_id", "left")
        .join(found, "match_id", "left")
        .join(holders, "match_id", "left")
        .fillna(0, ["keeper_rows", "shot_rows"])
        .fillna(False, ["has_keepers", "has_shots"])
        .withColumn("replaces", F.col("load_mode") == "replace")
        .withColumn("peers", F.when(F.col("shares"), F.lit("shared")).otherwise(F.col("competition_id").cast("string")))
        .select("peers", "fetched_at", *RUN, "fixture_idx", "match_id", "replaces", "detail_cap", "held_by",
                "has_keepers", "has_shots", "keeper_rows", "shot_rows")
    )
    ordered = rows.repartition("peers").sortWithinPartitions("peers", "fetched_at", "page_id", "competition_id", "fixture_idx")
    return ordered.mapInArrow(_decide, DECISIONS)


def _first_teams(fx: DataFrame, competitions: DataFrame) -> DataFrame:
    """Every team as the first run that brings it shows it, home appearances first."""
    sides = [
        fx.select(F.col(f"{side}_id").alias("team_id"), F.col(side).alias("team_name"), "inserted_timestamp", *RUN, "fixture_idx", F.lit(i).alias("side"))
        for i, side in enumerate(("home", "away"))
    ]
    shown = sides[0].unionByName(sides[1]).filter(F.col("team_id").isNotNull())
    first = dedupe_keep_first(shown, ["team_id"], ["inserted_timestamp", "page_id", "competition_id", "side", "fixture_idx"])
    name = FX.strip_last_token("team_name", F.coalesce("strip_country", F.lit(False)))
    return first.join(competitions.select("competition_id", "strip_country"), "competition_id", "left").withColumn("team_name", name)


# ----------------------------------------------------------------------------------------
# the load
# ----------------------------------------------------------------------------------------
def season_load(spark: SparkSession, competitions: DataFrame, site_pages: DataFrame, root: str, at_most: int | None = None) -> DataFrame:
    """Load all runs that the tables under ``root`` lack, or the first ``at_most`` of them; report every stored run.

    Stores fixtures, scores, teams, keeper rows and shots, and archives each run's fixtures as a CSV version.
    Rows without a match id are left out. Stopping after any run and continuing later gives the same report. An
    archive keeps every upload, so a load that failed late leaves an extra version there.
    """
    work_root(spark)
    before = {table: stored_table(spark, root, table) for table in TABLES}
    fetches = FB.schedule_fetches(competitions, site_pages)
    if before["report"] is not None:
        fetches = fetches.join(before["report"].select(*RUN), RUN, "left_anti")
    if at_most is not None:
        fetches = fetches.orderBy("fetched_at", *reversed(RUN)).limit(at_most)
    fetches = fetches.select(*RUN, "fetched_at").checkpoint()
    if fetches.isEmpty() and before["report"] is not None:
        return before["report"].select(*REPORT_COLUMNS)
    runs = fetches.join(competitions.select("competition_id", "load_mode", "detail_cap"), "competition_id")
    seasons, rows = FB.seasons_and_schedules(competitions, site_pages, fetches)
    fx = FB.fixtures_from_rows(rows, seasons).filter(F.col("match_id").isNotNull()).checkpoint()

    def ids(table: str) -> DataFrame:
        return fx.select("match_id").limit(0) if before[table] is None else before[table].select("match_id").distinct()

    has = ids("gk_stats").withColumn("has_keepers", F.lit(True)).join(ids("shots").withColumn("has_shots", F.lit(True)), "match_id", "full")
    complete = has.filter("has_keepers and has_shots")
    keepers, shots = FB.match_details(competitions, site_pages, fx.join(complete, "match_id", "left_anti"))
    found = has.join(keepers.groupBy("match_id").agg(F.count(F.lit(1)).alias("keeper_rows")), "match_id", "full").join(
        shots.groupBy("match_id").agg(F.count(F.lit(1)).alias("shot_rows")), "match_id", "full"
    )
    held = fx.limit(0) if before["fixtures"] is None else before["fixtures"]
    decided = decide_runs(runs, fx, found, held.select("competition_id", "match_id")).checkpoint()

    last = FB.latest_per(runs, ["competition_id"]).select(*RUN)
    current = decided.filter("stored").join(runs.filter("load_mode = 'replace'").join(last, RUN, "left_anti"), RUN, "left_anti")
    kept = fx.join(current.select(*RUN, "fixture_idx"), [*RUN, "fixture_idx"], "left_semi")
    teams = _first_teams(fx, competitions)
    if before["teams"] is not None:
        teams = teams.join(before["teams"], "team_id", "left_anti")

    def taken(details: DataFrame, count: str) -> DataFrame:
        return details.join(decided.filter(F.col(count) > 0).select("match_id"), "match_id", "left_semi")

    load = _next_load(spark, root)
    tables = {
        "fixtures": kept.select(*STORED_FIXTURE_COLUMNS),
        "scores": FB.scores_from_fixtures(kept).select(*FB.SCORE_COLUMNS, "competition_id"),
        "teams": teams.select("team_id", "team_name", "inserted_timestamp", *RUN),
        "gk_stats": taken(keepers, "new_keeper_rows").select(*FB.KEEPER_OUT),
        "shots": taken(shots, "new_shot_rows").select(*FB.SHOT_OUT),
    }
    for table, new in tables.items():
        new.write.mode("errorifexists").parquet(f"{root}/{table}/{L.LOAD}={load}")
    fixture_archive_csv(spark, competitions, site_pages, f"{root}/archive", fetches=fetches)
    report = _report(runs, decided, spark.read.parquet(f"{root}/teams/{L.LOAD}={load}"), held)
    report.write.mode("errorifexists").parquet(f"{root}/report/{L.LOAD}={load}")
    return stored_table(spark, root, "report").select(*REPORT_COLUMNS)


def _report(runs: DataFrame, decided: DataFrame, teams: DataFrame, held: DataFrame) -> DataFrame:
    """One row per run of a load; ``held`` are the fixtures stored before it."""
    counts = decided.groupBy(*RUN).agg(
        F.count(F.lit(1)).alias("incoming"), F.count_if("stored").alias("added"), F.count_if("waiting").alias("backlog_before"),
        F.count_if("taken").alias("taken"), F.count_if("still_waiting").alias("backlog_after"),
        F.sum("new_keeper_rows").alias("new_keeper_rows"), F.sum("new_shot_rows").alias("new_shot_rows"),
    )
    out = runs.join(counts, RUN, "left").join(teams.groupBy(*RUN).agg(F.count(F.lit(1)).alias("new_teams")), RUN, "left")
    out = out.join(held.groupBy("competition_id").agg(F.count(F.lit(1)).alias("held")), "competition_id", "left")
    out = out.fillna(0, [c for c in out.columns if c not in (*RUN, "fetched_at", "load_mode", "detail_cap")])
    so_far = F.sum("added").over(Window.partitionBy("competition_id").orderBy("fetched_at", "page_id"))
    stored = F.when(F.col("load_mode") == "replace", F.col("added")).otherwise(F.col("held") + so_far)
    return out.withColumn("stored_fixtures", stored).select(*REPORT_COLUMNS, "load_mode")
