"""Structured Streaming versions of the incremental loads.

Each stream reads a source table's folder with the file source and processes micro-batches
with ``foreachBatch``. Every batch handler is idempotent (merging by key, or appending only
rows not stored yet), so a restart from the checkpoint, which may replay the last batch,
neither loses nor repeats rows. Results are independent of arrival order and batch sizes.

Stored tables are versioned folders (see :mod:`scorelake.sinks.loads`): readers see the last
committed version, never a partly merged one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorelake.plans import football as FB
from scorelake.plans import hockey as HK
from scorelake.plans import youth as Y
from scorelake.sinks import loads as L
from scorelake.sources.delimited import csv_sniff_scan
from scorelake.sources.tables import EXPORT_LINES, SITE_PAGES


#: Files that a load takes in one micro-batch. A batch compares its rows with all stored ones, so many small
#: batches would read the stored table again and again.
FILES_PER_BATCH = 1000


def table_stream(spark: SparkSession, table_path: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """A file stream over one table, e.g. ``<root>/site_pages.parquet``: one file, or a folder of part files."""
    folder, name = os.path.split(table_path.rstrip("/"))
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if L.is_folder(spark, table_path):
        return reader.parquet(table_path)
    if name.endswith(".parquet") and "*" not in name:
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(folder)


def run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop."""
    query = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def merge_versioned(new_rows: DataFrame, root: str, key: list[str], order: list[str]) -> None:
    """Merge rows into the table at ``root`` keeping, per key, the row with the smallest ``order``.

    Only rows that are new or come before the stored one are written.
    """
    others = [c for c in new_rows.columns if c not in key]
    best = new_rows.groupBy(*key).agg(F.min_by(F.struct(*others), F.struct(*order)).alias("__r"))
    best = best.select(*key, *[F.col("__r")[c].alias(c) for c in others]).select(*new_rows.columns)
    current = L.read_current(new_rows.sparkSession, root)
    if current is not None:
        stored = current.select(*key, F.struct(*order).alias("__stored"))
        best = best.join(stored, key, "left").filter(F.col("__stored").isNull() | (F.struct(*order) < F.col("__stored")))
    L.replace_where(best.select(*new_rows.columns), root, key)


# ----------------------------------------------------------------------------------------
# fixtures
# ----------------------------------------------------------------------------------------
STREAM_FIXTURE_COLUMNS = ["match_id", "competition_id", "home_id", "away_id", "score", "date", "inserted_timestamp", "page_id"]


def fixture_stream_load(spark: SparkSession, competitions: DataFrame, pages_path: str, work: str) -> DataFrame:
    """Keep a fixtures table current from a stream of page fetches; one row per match from its earliest showing."""
    target = f"{work}/fixtures"
    empty_seasons = competitions.select("competition_id", F.lit(None).cast("string").alias("competition"), F.lit(None).cast("string").alias("season"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        fetches = FB.schedule_fetches(competitions, batch)
        rows = FB.fixtures_from_rows(FB.schedule_rows(fetches, batch), empty_seasons)
        rows = rows.filter(F.col("match_id").isNotNull()).select(*STREAM_FIXTURE_COLUMNS)
        merge_versioned(rows, target, ["match_id"], ["inserted_timestamp", "page_id"])

    run_available(table_stream(spark, pages_path, SITE_PAGES, FILES_PER_BATCH), handle, f"{work}/checkpoint")
    stored = L.read_current(spark, target)
    if stored is None:  # no file has arrived yet
        stored = FB.fixtures_all_fetches(competitions, spark.createDataFrame([], SITE_PAGES))
    return stored.select(*STREAM_FIXTURE_COLUMNS[:-1])


# ----------------------------------------------------------------------------------------
# match pages
# ----------------------------------------------------------------------------------------
def match_page_stream_shots(spark: SparkSession, competitions: DataFrame, site_pages: DataFrame, pages_path: str, work: str) -> DataFrame:
    """Shots and keeper rows from match pages as they stream in; each match from one page only.

    The page used for a match is its earliest successful fetch seen so far; a later refetch
    is skipped, and an earlier fetch arriving late replaces that match's rows. The fixture
    context comes from the stored schedules (``site_pages`` as a static table).
    """
    chosen_root, shots_root, keepers_root = f"{work}/chosen", f"{work}/shots", f"{work}/keepers"
    ctx = FB.match_context(FB.fixtures_internal(competitions, site_pages)).persist()

    def handle(batch: DataFrame, batch_id: int) -> None:
        fetches = FB.match_fetches(batch).join(ctx.select("match_id"), "match_id", "left_semi")
        earliest = fetches.groupBy("match_id").agg(
            F.min_by(F.struct("page_id", "fetched_at"), F.struct("fetched_at", "page_id")).alias("b")
        ).select("match_id", "b.page_id", "b.fetched_at")
        current = L.read_current(spark, chosen_root)
        if current is not None:
            better = earliest.join(current.select("match_id", F.struct("fetched_at", "page_id").alias("__cur")), "match_id", "left")
            earliest = better.filter(
                F.col("__cur").isNull() | (F.struct("fetched_at", "page_id") < F.col("__cur"))
            ).drop("__cur")
        earliest = earliest.persist()
        if earliest.limit(1).count() == 0:
            earliest.unpersist()
            return
        tables = FB.match_tables(batch, earliest.join(ctx, "match_id"))
        keepers = FB.keeper_rows(tables).select(*FB.KEEPER_OUT)
        shots = FB.shot_rows(tables).select(*FB.SHOT_OUT)
        changed = earliest.select("match_id")
        L.replace_where(keepers, keepers_root, ["match_id"], slices=changed)
        L.replace_where(shots, shots_root, ["match_id"], slices=changed)
        merge_versioned(earliest, chosen_root, ["match_id"], ["fetched_at", "page_id"])
        earliest.unpersist()

    run_available(table_stream(spark, pages_path, SITE_PAGES, FILES_PER_BATCH), handle, f"{work}/checkpoint")
    ctx.unpersist()
    stored = L.read_current(spark, shots_root)
    return stored if stored is not None else FB.shots(competitions, site_pages.limit(0))


def stream_keeper_rows(spark: SparkSession, work: str) -> DataFrame | None:
    """Keeper rows written alongside the shots by :func:`match_page_stream_shots`."""
    return L.read_current(spark, f"{work}/keepers")


# ----------------------------------------------------------------------------------------
# goalie history
# ----------------------------------------------------------------------------------------
def goalie_history_stream(spark: SparkSession, pages_path: str, work: str) -> DataFrame:
    """Append typed goalie rows of each arriving page, never storing a row that is stored already."""
    target = f"{work}/goalie_history"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = HK.history_from_snapshots(HK.goalie_snapshot(batch)).select(*HK.HISTORY_COLUMNS)
        stored = L.read_stored(spark, target)
        new = rows.subtract(stored) if stored is not None else rows.distinct()
        new.write.mode("append").parquet(target)

    run_available(table_stream(spark, pages_path, SITE_PAGES, FILES_PER_BATCH), handle, f"{work}/checkpoint")
    stored = L.read_stored(spark, target)
    return HK.goalie_history(spark.createDataFrame([], SITE_PAGES)) if stored is None else stored


# ----------------------------------------------------------------------------------------
# attendance turnout
# ----------------------------------------------------------------------------------------
CLUB_WIDE_FILE = "attendance_all_teams.csv"


def attendance_stream_counts(spark: SparkSession, drive_files: DataFrame, lines_path: str, work: str) -> DataFrame:
    """Running session turnout of the club-wide attendance export as its lines stream in.

    Data lines wait in a pending table until their file's first line (the header, which also
    decides the separator) has arrived; parsed lines are stored once per ``(file_id, line_no)``.
    """
    files = Y.current_files(drive_files, [CLUB_WIDE_FILE]).select("file_id").persist()
    pending_root, header_root, parsed_root = f"{work}/pending", f"{work}/headers", f"{work}/parsed"

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = batch.join(files, "file_id", "left_semi")
        heads = L.read_stored(spark, header_root)
        new_heads = lines.filter(F.col("line_no") == 1)
        if heads is not None:
            new_heads = new_heads.join(heads.select("file_id"), "file_id", "left_anti")
        new_heads.dropDuplicates(["file_id"]).write.mode("append").parquet(header_root)
        heads = L.read_stored(spark, header_root)
        pending = L.read_current(spark, pending_root)
        waiting = lines.filter(F.col("line_no") > 1)
        if pending is not None:
            waiting = waiting.unionByName(pending.select(*EXPORT_LINES.fieldNames()))
        parsed = L.read_stored(spark, parsed_root)
        if parsed is not None:
            waiting = waiting.join(parsed.select("file_id", "line_no"), ["file_id", "line_no"], "left_anti")
        waiting = waiting.dropDuplicates(["file_id", "line_no"]).persist()
        if heads is not None:
            ready = waiting.join(heads.select("file_id"), "file_id", "left_semi")
            cells = csv_sniff_scan(ready.unionByName(heads.select(*EXPORT_LINES.fieldNames())), dedupe=False)
            rows = Y.attendance_from_rows(Y.header_rows(cells))
            rows.write.mode("append").parquet(parsed_root)
            still = waiting.join(heads.select("file_id"), "file_id", "left_anti")
        else:
            still = waiting
        L.write_version(still.select(*EXPORT_LINES.fieldNames()), pending_root)
        waiting.unpersist()

    run_available(table_stream(spark, lines_path, EXPORT_LINES, FILES_PER_BATCH), handle, f"{work}/checkpoint")
    files.unpersist()
    parsed = L.read_stored(spark, parsed_root)
    if parsed is None:
        parsed = Y.attendance(drive_files, spark.createDataFrame([], EXPORT_LINES))
    rows = parsed.dropDuplicates(["file_id", "line_no"])
    return rows.groupBy("Trainingsteam", "Datum", "Zeit").agg(
        F.count(F.lit(1)).alias("listed"),
        F.count(F.when(F.col("Anwesend") == 1, 1)).alias("present"),
        F.count(F.when(F.col("Anwesend") == 0, 1)).alias("absent"),
    )
