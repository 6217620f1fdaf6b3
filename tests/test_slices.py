"""Tables kept by slices: what a load writes, what readers see meanwhile, and odd slice keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from scorelake.plans import league_loads as LL
from scorelake.sinks import loads as L
from scorelake.streaming.incremental import merge_versioned


def rows(spark, *values):
    return spark.createDataFrame(list(values), "cup string, season int, v long")


def content(spark, root):
    return sorted((tuple(r) for r in L.read_current(spark, root).collect()), key=str)


def test_a_load_writes_only_its_slice(spark, scratch):
    root = f"{scratch}/t"
    L.replace_where(rows(spark, ("a", 1, 1), ("b", 1, 2), ("b", None, 3), (None, None, 4), ("x=/%: y", 1, 5)), root, ["cup", "season"])
    L.replace_where(rows(spark, ("b", None, 7), ("b", None, 8)), root, ["cup", "season"])
    assert content(spark, root) == sorted([("a", 1, 1), ("b", 1, 2), ("b", None, 7), ("b", None, 8), (None, None, 4), ("x=/%: y", 1, 5)], key=str)
    assert spark.read.parquet(f"{root}/rows/{L.LOAD}=2").count() == 2
    L.replace_where(rows(spark, ("c", 1, 9)), root, ["cup", "season"], slices=rows(spark, (None, None, 0), ("a", 1, 0)))
    assert {r[2] for r in content(spark, root)} == {2, 7, 8, 5, 9}


def test_readers_see_the_old_table_until_the_swap(spark, scratch, monkeypatch):
    root = f"{scratch}/t"
    L.replace_where(rows(spark, ("a", 1, 1), ("b", 1, 2)), root, ["cup"])
    reader = L.read_current(spark, root)

    def stop(*_):
        raise RuntimeError("stopped")  # made up for the test: the load ends after its rows are written

    with monkeypatch.context() as patched:
        patched.setattr(L, "_publish", stop)
        with pytest.raises(RuntimeError):
            L.replace_where(rows(spark, ("a", 1, 10)), root, ["cup"])
    assert content(spark, root) == [("a", 1, 1), ("b", 1, 2)]
    failing = rows(spark, ("a", 1, 11)).withColumn("v", F.raise_error(F.lit("stopped")).cast("long"))
    with pytest.raises(Exception, match="stopped"):
        L.replace_where(failing, root, ["cup"])
    assert content(spark, root) == [("a", 1, 1), ("b", 1, 2)]
    L.replace_where(rows(spark, ("a", 1, 12)), root, ["cup"])
    assert content(spark, root) == [("a", 1, 12), ("b", 1, 2)]
    assert sorted(tuple(r) for r in reader.collect()) == [("a", 1, 1), ("b", 1, 2)]  # a reader keeps what it opened


def test_slices_of_a_table_written_whole(spark, scratch):
    L.full_refresh(rows(spark, ("a", 1, 1), ("b", 1, 2)), scratch)
    L.replace_where(rows(spark, ("a", 1, 3)), scratch, ["cup"])
    assert content(spark, scratch) == [("a", 1, 3), ("b", 1, 2)]
    L.full_refresh(rows(spark, ("c", 1, 4)), scratch)
    assert content(spark, scratch) == [("c", 1, 4)]


def test_merging_writes_only_better_rows(spark, scratch):
    batch = lambda *values: spark.createDataFrame(list(values), "k string, at long, v string")
    merge_versioned(batch(("a", 5, "x"), ("a", 3, "y"), ("b", 1, "z")), scratch, ["k"], ["at"])
    merge_versioned(batch(("a", 4, "late"), ("b", 0, "early"), ("c", 9, "new")), scratch, ["k"], ["at"])
    assert content(spark, scratch) == [("a", 3, "y"), ("b", 0, "early"), ("c", 9, "new")]
    assert spark.read.parquet(f"{scratch}/rows/{L.LOAD}=2").count() == 2


@pytest.mark.parametrize("name", ["cup: 2030.csv", "50% = half+.csv", "a b.csv", "plain.csv"])
def test_names_of_archive_files_get_versions(spark, data_root, scratch, name):
    folder = f"{data_root}/sf0.001"
    comps = spark.read.parquet(f"{folder}/competitions.parquet").withColumn("archive_file", F.lit(name))
    pages = spark.read.parquet(f"{folder}/site_pages.parquet")
    for turn in (1, 2):
        LL.fixture_archive_csv(spark, comps, pages, scratch, latest_only=True)
        assert L.stored_versions(spark, scratch, "archive_file").collect() == [(name, turn * comps.count())]
    assert LL.read_archive(spark, scratch, name, 1).count() == LL.read_archive(spark, scratch, name, 2).count() > 0
