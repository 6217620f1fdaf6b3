"""Streaming loads agree with their batch counterparts; goalie history reads drifting snapshots."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from scorelake.plans import football as FB
from scorelake.plans import hockey as HK
from scorelake.plans import youth as Y
from scorelake.sources.tables import read_table
from scorelake.streaming import incremental as S


def _rows(df, cols=None):
    return sorted((tuple(r) for r in (df.select(*cols) if cols else df).collect()), key=repr)


def test_fixture_stream_keeps_earliest_showing(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.01")
    comps, pages = read_table(spark, root, "competitions"), read_table(spark, root, "site_pages")
    got = S.fixture_stream_load(spark, comps, f"{root}/site_pages.parquet", f"{scratch}/s")
    runs = FB.fixtures_all_fetches(comps, pages)
    best = runs.groupBy("match_id").agg(F.min_by(F.struct(*S.STREAM_FIXTURE_COLUMNS[1:-1]), F.struct("inserted_timestamp", "page_id")).alias("b"))
    want = best.select("match_id", *[F.col("b")[c].alias(c) for c in S.STREAM_FIXTURE_COLUMNS[1:-1]])
    assert _rows(got) == _rows(want, got.columns)


def test_match_page_stream_equals_batch_shots(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.001")
    comps, pages = read_table(spark, root, "competitions"), read_table(spark, root, "site_pages")
    got = S.match_page_stream_shots(spark, comps, pages, f"{root}/site_pages.parquet", f"{scratch}/m")
    assert _rows(got) == _rows(FB.shots(comps, pages), got.columns)
    keepers = S.stream_keeper_rows(spark, f"{scratch}/m")
    assert _rows(keepers) == _rows(FB.keeper_match_stats(comps, pages), keepers.columns)


def test_goalie_history_from_files_and_stream(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.01")
    pages = read_table(spark, root, "site_pages")
    batch = HK.goalie_history(pages)
    snaps = HK.goalie_snapshot(pages)
    HK.save_goalie_snapshots(snaps, f"{scratch}/snap")
    labels = {tuple(r.labels) for r in snaps.select("labels").distinct().collect()}
    assert any("Tm" in x for x in labels) and any("Team" in x for x in labels)
    from_files = HK.history_from_snapshots(HK.snapshots_from_files(spark, f"{scratch}/snap")).select(*HK.HISTORY_COLUMNS)
    assert _rows(from_files) == _rows(batch)
    streamed = S.goalie_history_stream(spark, f"{root}/site_pages.parquet", f"{scratch}/g")
    assert _rows(streamed) == _rows(batch, streamed.columns)
    assert batch.filter(F.col("player").isin("Player", "League Average")).count() == 0


def test_attendance_stream_counts_equal_batch(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.01")
    files, lines = read_table(spark, root, "drive_files"), read_table(spark, root, "export_lines")
    got = S.attendance_stream_counts(spark, files, f"{root}/export_lines.parquet", f"{scratch}/a")
    club = Y.current_files(files, [S.CLUB_WIDE_FILE]).select("file_id")
    att = Y.attendance_rows(files, lines).join(club, "file_id", "left_semi")
    want = att.groupBy("Trainingsteam", "Datum", "Zeit").agg(
        F.count(F.lit(1)).alias("listed"),
        F.count(F.when(F.col("Anwesend") == 1, 1)).alias("present"),
        F.count(F.when(F.col("Anwesend") == 0, 1)).alias("absent"),
    )
    assert _rows(got) == _rows(want)


def test_streams_without_files_return_empty_tables(spark, data_root, scratch):
    import os

    from scorelake.sources.tables import read_table
    from scorelake.streaming import incremental as S

    os.makedirs(f"{scratch}/pages.parquet")
    comps = read_table(spark, f"{data_root}/sf0.001", "competitions")
    fixtures = S.fixture_stream_load(spark, comps, f"{scratch}/pages.parquet", f"{scratch}/a")
    goalies = S.goalie_history_stream(spark, f"{scratch}/pages.parquet", f"{scratch}/b")
    assert (fixtures.count(), fixtures.columns) == (0, S.STREAM_FIXTURE_COLUMNS[:-1])
    assert goalies.count() == 0 and "created_date" in goalies.columns


@pytest.mark.parametrize("load", ["matches", "attendance", "goalies", "fixtures"])
def test_files_that_wait_are_loaded_together(spark, data_root, scratch, load):
    root, work = f"{data_root}/sf0.001", f"{scratch}/{load}"
    name = "export_lines" if load == "attendance" else "site_pages"
    table, path = read_table(spark, root, name), f"{scratch}/{name}.parquet"
    table.repartition(3).write.parquet(path)
    comps = read_table(spark, root, "competitions")
    run = {
        "fixtures": lambda path, work: S.fixture_stream_load(spark, comps, path, work),
        "matches": lambda path, work: S.match_page_stream_shots(spark, comps, table, path, work),
        "goalies": lambda path, work: S.goalie_history_stream(spark, path, work),
        "attendance": lambda path, work: S.attendance_stream_counts(spark, read_table(spark, root, "drive_files"), path, work),
    }[load]
    got = _rows(run(path, work))
    assert [n for n in os.listdir(f"{work}/checkpoint/commits") if n.isdigit()] == ["0"]
    assert got == _rows(run(f"{root}/{name}.parquet", f"{work}-whole"))
