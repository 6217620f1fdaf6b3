"""Ice-hockey goalie statistics from daily fetches of a league statistics page.

Each successful fetch is a snapshot (first table, lower header level, last five columns
dropped). The history types every snapshot row, resolves drifting labels (``Tm``/``Team``,
``SA``/``Shots``) case-insensitively and keeps distinct rows with the snapshot date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorelake.functions import fields as FX
from scorelake.session import work_root
from scorelake.sources.html import html_table_scan, successful_pages

HOST = "stats.example-hockey.test"
DROP_LAST = 5
#: Rows that are repeated headers or summaries, not goalies.
NOT_PLAYERS = ["Player", "League Average"]

#: Output column -> labels that may carry it (compared in lower case).
HISTORY_FIELDS = [
    ("player", ["player"], "string"),
    ("age", ["age"], "int"),
    ("team", ["tm", "team"], "string"),
    ("games_played", ["gp"], "int"),
    ("games_started", ["gs"], "int"),
    ("wins", ["w"], "int"),
    ("losses", ["l"], "int"),
    ("ties", ["t/o"], "int"),
    ("goals_against", ["ga"], "int"),
    ("shots", ["sa", "shots"], "int"),
    ("saves", ["sv"], "int"),
    ("shutouts", ["so"], "int"),
    ("minutes_played", ["min"], "minutes"),
]
HISTORY_COLUMNS = [f for f, _l, _t in HISTORY_FIELDS] + ["created_date"]


def goalie_pages(site_pages: DataFrame) -> DataFrame:
    """Successful fetches of the goalie statistics pages."""
    return successful_pages(site_pages.filter(F.col("url").contains("://" + HOST + "/")))


def goalie_snapshot(site_pages: DataFrame) -> DataFrame:
    """One row per body row of table 0 of every goalie page fetch, named by league and date."""
    pages = goalie_pages(site_pages).select("page_id", "html", "url", "fetched_at")
    rows = html_table_scan(pages, keep=lambda i, n: i == 0, carry=["url", "fetched_at"]).filter(F.col("table_idx") == 0)
    labels = F.try_element_at("header", F.lit(-1))
    n_keep = F.greatest(F.size(labels) - DROP_LAST, F.lit(0))
    league = F.regexp_extract("url", r"/L(\d+)_", 1)
    snapshot = F.concat(F.lit("L"), league, F.lit("_goalie_stats_"), F.date_format("fetched_at", "yyyy-MM-dd"))
    return rows.select(
        "page_id",
        snapshot.alias("snapshot"),
        "row_idx",
        F.slice(labels, 1, n_keep).alias("labels"),
        F.slice("cells", 1, n_keep).alias("cells"),
    )


def _by_labels(labels: Column, cells: Column, names: list[str]) -> Column:
    lower = F.transform(labels, lambda x: F.lower(x))
    picks = []
    for name in names:
        pos = F.array_position(lower, name).cast("int")
        picks.append(F.when(pos > 0, F.try_element_at(cells, pos)))
    return F.coalesce(*picks) if len(picks) > 1 else picks[0]


def snapshot_date(snapshot: Column) -> Column:
    return FX.date_from_filename(snapshot)


def history_from_snapshots(snapshots: DataFrame) -> DataFrame:
    """Typed, dated, distinct goalie rows from snapshot rows ``(snapshot, labels, cells)``."""
    labels, cells = F.col("labels"), F.col("cells")
    cols = []
    for name, aliases, typ in HISTORY_FIELDS:
        raw = _by_labels(labels, cells, aliases)
        if typ == "int":
            raw = FX.to_int(raw)
        elif typ == "minutes":
            raw = FX.clock_to_minutes(raw)
        cols.append(raw.alias(name))
    typed = snapshots.select(*cols, snapshot_date(F.col("snapshot")).alias("created_date"))
    player = F.col("player")
    keep = player.isNotNull() & (F.trim(player) != "") & ~player.isin(NOT_PLAYERS)
    return typed.filter(keep).distinct()


def goalie_history(site_pages: DataFrame) -> DataFrame:
    return history_from_snapshots(goalie_snapshot(site_pages)).select(*HISTORY_COLUMNS)


def goalie_daily_deltas(history: DataFrame) -> DataFrame:
    """Changes between consecutive snapshot dates per goalie and team.

    A group with two rows on one date is left out: its order within the day is unknown.
    """
    g = ["player", "team"]
    per_day = Window.partitionBy(*g, "created_date")
    clean = history.withColumn("__n", F.count(F.lit(1)).over(per_day))
    ok = clean.withColumn("__most", F.max("__n").over(Window.partitionBy(*g))).filter("__most = 1")
    w = Window.partitionBy(*g).orderBy("created_date")

    def delta(c: str) -> Column:
        return (F.col(c) - F.lag(c).over(w))

    out = ok.select(
        *g, "created_date", F.lag("created_date").over(w).alias("prev_date"),
        delta("games_played").cast("int").alias("games_delta"),
        delta("goals_against").cast("int").alias("goals_against_delta"),
        delta("shots").cast("int").alias("shots_delta"),
        delta("saves").cast("int").alias("saves_delta"),
        delta("minutes_played").alias("minutes_delta"),
    )
    return out.filter(F.col("prev_date").isNotNull())


def goalie_team_splits(history: DataFrame) -> DataFrame:
    """Traded goalies' rows per team against their total row (team ``2TM``, ``3TM``), per goalie and date.

    ``mismatches`` names the figures whose sum over the teams differs from the total. Several total
    rows, or several rows of one team, are ``ambiguous`` and not compared; a figure with a NULL among
    its values has no difference.
    """
    is_total = F.coalesce(F.col("team").rlike(r"^[0-9]+TM$"), F.lit(False))
    figures = HISTORY_COLUMNS[HISTORY_COLUMNS.index("games_played") : HISTORY_COLUMNS.index("created_date")]

    def difference(c: str) -> Column:
        signed = F.sum(F.when(is_total, -F.col(c)).otherwise(F.col(c)))
        return F.when(F.count(c) == F.count(F.lit(1)), signed).alias(c)

    days = history.groupBy("player", "created_date").agg(
        F.count_if(is_total).alias("totals"),
        F.count_if(~is_total).alias("team_rows"),
        F.max(F.col("team").isNull().cast("int")).alias("unnamed"),
        F.array_sort(F.collect_set(F.when(~is_total, F.col("team")))).alias("teams"),
        F.max(F.when(is_total, F.regexp_extract("team", r"^[0-9]+", 0))).try_cast("int").alias("expected"),
        *[difference(c) for c in figures],
    ).filter("totals > 0")
    ambiguous = (F.col("totals") > 1) | (F.col("team_rows") > F.size("teams") + F.col("unnamed"))
    off = [F.when(F.abs(c) >= (0.01 if c == "minutes_played" else 1), F.lit(c)) for c in figures]
    found = F.when(ambiguous, F.array().cast("array<string>")).otherwise(F.array_sort(F.array_compact(F.array(*off))))
    status = (
        F.when(ambiguous, "ambiguous").when(~F.col("team_rows").eqNullSafe(F.col("expected")), "incomplete")
        .when(F.size(found) > 0, "mismatch").otherwise("ok")
    )
    shown = {"games_diff": "games_played", "shots_diff": "shots", "saves_diff": "saves"}
    return days.select(
        "player", "created_date", "teams",
        *[F.when(~ambiguous, F.col(c)).cast("long").alias(name) for name, c in shown.items()],
        found.alias("mismatches"), status.alias("status"),
    )


def goalie_column_renames(site_pages: DataFrame) -> DataFrame:
    """Columns that the page renamed, found by comparing players' values between consecutive snapshots of a url.

    A label that vanished is paired with each new one. Values agree if they are equal, or are numbers that differ
    by a tenth of the larger at most, since counts grow from day to day. ``renamed`` is true where a pair agrees
    more often than any other with one of its labels; others are only reported.
    """
    rows = goalie_snapshot(site_pages)
    first_labels = F.transform("labels", lambda x: F.lower(x))
    pages = goalie_pages(site_pages).select("page_id", "url", "fetched_at")
    layouts = rows.groupBy("page_id").agg(F.min_by("labels", "row_idx").alias("labels")).join(pages, "page_id")
    order = Window.partitionBy("url").orderBy("fetched_at", "page_id")  # one row a page
    layouts = layouts.withColumn("lower", first_labels)
    steps = layouts.select("page_id", "labels", "lower", *[F.lag(c).over(order).alias(f"prev_{c}") for c in ("page_id", "labels", "lower")])

    def only(labels: str, own: str, other: str) -> Column:
        """Places of the labels that the other snapshot lacks, each label once."""
        places = F.sequence(F.lit(0), F.size(own) - 1)
        new = F.filter(places, lambda i: ~F.array_contains(F.col(other), F.get(own, i)) & (F.array_position(F.col(own), F.get(own, i)) == i + 1))
        return F.transform(new, lambda i: F.struct(i.alias("at"), F.get(labels, i).alias("label")))

    steps = steps.filter((F.size("lower") > 0) & (F.size("prev_lower") > 0))
    pairs = steps.select("page_id", "prev_page_id", only("prev_labels", "prev_lower", "lower").alias("old"), only("labels", "lower", "prev_lower").alias("new"))
    pairs = pairs.filter((F.size("old") > 0) & (F.size("new") > 0))

    cell = F.get("cells", (F.array_position(first_labels, "player") - 1).cast("int"))
    players = rows.select("page_id", cell.alias("player"), "cells").filter((F.trim("player") != "") & ~F.col("player").isin(NOT_PLAYERS))
    players = players.groupBy("page_id", "player").agg(F.count(F.lit(1)).alias("n"), F.first("cells").alias("cells")).filter("n = 1").drop("n")
    before = players.select(F.col("page_id").alias("prev_page_id"), "player", F.col("cells").alias("prev_cells"))
    both = pairs.join(players, "page_id").join(before, ["prev_page_id", "player"])
    both = both.withColumn("old", F.explode("old")).withColumn("new", F.explode("new"))

    old, new = F.get("prev_cells", F.col("old.at")), F.get("cells", F.col("new.at"))
    number = lambda c: F.when(c.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"), c).try_cast("decimal(38,9)")
    near = F.abs(number(old) - number(new)) * 10 <= F.greatest(number(old), number(new))
    agree = (F.trim(old) != "") & (F.trim(new) != "") & ((old == new) | F.coalesce(near, F.lit(False)))
    out = both.groupBy("page_id", "prev_page_id", F.col("old.label").alias("old_label"), F.col("new.label").alias("new_label")).agg(
        F.count(F.lit(1)).alias("compared"), F.count_if(agree).alias("agreeing")
    )
    rivals = [F.sort_array(F.collect_list("agreeing").over(Window.partitionBy("page_id", c)), asc=False) for c in ("old_label", "new_label")]
    best = [(F.get(r, F.lit(0)) == F.col("agreeing")) & (F.coalesce(F.get(r, F.lit(1)), F.lit(-1)) < F.col("agreeing")) for r in rivals]
    return out.withColumn("renamed", best[0] & best[1]).filter("agreeing > 0").select(
        "page_id", "old_label", "new_label", "prev_page_id", "compared", "agreeing", "renamed"
    )


def goalie_save_leaders(history: DataFrame, top: int = 10, min_games: int = 10) -> DataFrame:
    """Top goalies by save percentage on the latest snapshot date (single-team rows only)."""
    latest = history.agg(F.max("created_date").alias("__d"))
    cand = history.join(latest, history["created_date"] == latest["__d"]).filter(
        (F.col("games_played") >= min_games) & (F.col("shots") > 0) & ~F.coalesce(F.col("team"), F.lit("")).endswith("TM")
    ).withColumn("save_pct", F.col("saves") / F.col("shots"))
    order = [F.col("save_pct").desc(), F.col("saves").desc(), F.col("player").asc(), F.col("team").asc()]
    ranked = cand.orderBy(*order).limit(top)
    w = Window.orderBy(*order)
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"), "player", "team", "games_played", "saves", "shots", "save_pct"
    )


# ----------------------------------------------------------------------------------------
# snapshot files
# ----------------------------------------------------------------------------------------
def save_goalie_snapshots(snapshots: DataFrame, root: str) -> DataFrame:
    """Write every snapshot as Parquet under ``<root>/snapshot=<name>/version=<n>/``.

    Columns are the snapshot's own labels, so files of different days may differ in schema.
    Several fetches of one name (one day) become versions 1, 2, ... in page order, after any
    versions already stored; nothing is overwritten. Returns ``(snapshot, page_id, version)``.
    """
    from scorelake.operators.columns import dedupe_labels
    from scorelake.sinks.loads import stored_versions

    spark = snapshots.sparkSession
    work_root(spark)
    snapshots = snapshots.persist()
    pages = snapshots.select("snapshot", "page_id").distinct()
    w = Window.partitionBy("snapshot").orderBy("page_id")
    # checkpointed: the files written below must not change the numbers
    versions = pages.join(stored_versions(spark, root, "snapshot"), "snapshot", "left").select(
        "snapshot", "page_id", (F.row_number().over(w) + F.coalesce("stored", F.lit(0))).cast("int").alias("version")
    ).checkpoint()
    rows = snapshots.join(versions, ["snapshot", "page_id"]).persist()
    for r in rows.select("labels").distinct().collect():
        labels = list(r["labels"])
        cols = dedupe_labels(labels)
        part = rows.filter(F.col("labels") == F.array(*[F.lit(x) for x in labels]))
        part.select(
            "snapshot", "version", "page_id", "row_idx", *[F.get("cells", i).alias(c) for i, c in enumerate(cols)]
        ).write.mode("append").partitionBy("snapshot", "version").parquet(root)
    rows.unpersist()
    snapshots.unpersist()
    return versions


def snapshots_from_files(spark, root: str) -> DataFrame:
    """Snapshot rows ``(snapshot, labels, cells)`` from stored snapshot files of any schema; none without files."""
    from scorelake.sources.parquet import parquet_scan

    wide = parquet_scan(spark, root, {"snapshot": T.StringType()})
    if not wide.columns:
        return spark.createDataFrame([], "snapshot string, labels array<string>, cells array<string>")
    data_cols = [c for c in wide.columns if c not in ("snapshot", "version", "page_id", "row_idx")]
    return wide.select(
        "snapshot",
        F.array(*[F.lit(c) for c in data_cols]).alias("labels"),
        F.array(*[F.col(f"`{c}`").cast("string") for c in data_cols]).alias("cells"),
    )
