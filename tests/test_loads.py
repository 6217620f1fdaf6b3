"""Load modes and key-set joins on rows built by the tests."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from scorelake.operators.relational import anti_join, missing_in_any
from scorelake.plans import football as FB
from scorelake.plans import league_loads as LL
from scorelake.sinks import loads as L
from scorelake.sources.tables import read_table


def keys(spark, values, name="k"):
    return spark.createDataFrame([(v, f"row{i}") for i, v in enumerate(values)], f"{name} long, payload string")


def test_append_new_keys(spark, scratch):
    path = f"{scratch}/t"
    first = L.append_new_keys(keys(spark, [1, 1, 2]), path, "k")
    assert first == {"incoming": 3, "written": 3, "total": 3}
    second = L.append_new_keys(keys(spark, [2, 3, 3]), path, "k")
    assert second == {"incoming": 3, "written": 2, "total": 5}
    again = L.append_new_keys(keys(spark, [2, 3, 3]), path, "k")
    assert again["written"] == 0 and again["total"] == 5
    assert sorted(r.k for r in spark.read.parquet(path).collect()) == [1, 1, 2, 3, 3]


def test_anti_join_null_semantics(spark):
    stored = spark.createDataFrame([(1,), (None,)], "k long")
    new = spark.createDataFrame([(2,), (None,)], "k long")
    assert sorted(r.k for r in anti_join(new, stored, "k").collect() if r.k is not None) == [2]
    assert anti_join(new, stored, "k", null_aware=True).count() == 0
    empty = spark.createDataFrame([], "k long")
    assert sorted((r.k is None, r.k) for r in anti_join(new, empty, "k", null_aware=True).collect()) == [(False, 2), (True, None)]


def test_anti_join_plans_no_nested_loop(spark):
    stored = spark.range(100).withColumnRenamed("id", "k")
    new = spark.range(50, 150).withColumnRenamed("id", "k")
    out = anti_join(new, stored, "k", null_aware=True)
    out.collect()
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan


def test_missing_in_any(spark):
    all_keys = spark.createDataFrame([(i,) for i in range(1, 5)], "m long")
    a = spark.createDataFrame([(1,), (2,)], "m long")
    b = spark.createDataFrame([(2,), (3,)], "m long")
    assert sorted(r.m for r in missing_in_any(all_keys, a, b, "m").collect()) == [1, 3, 4]


def test_replace_where_and_versions(spark, scratch):
    root = f"{scratch}/slices"
    rows = spark.createDataFrame([("A", 1), ("A", 2), ("B", 3)], "s string, v long")
    L.replace_where(rows, root, ["s"])
    slices = spark.createDataFrame([("A",)], "s string")
    L.replace_where(rows.limit(0), root, ["s"], slices=slices)
    assert [tuple(r) for r in L.read_current(spark, root).collect()] == [("B", 3)]
    assert L.committed_versions(spark, root) == [1, 2]
    L.full_refresh(rows, root)
    assert L.read_current(spark, root).count() == 3


def test_conform_to_schema_rejects_missing_required(spark):
    import pytest
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.DoubleType())])
    df = spark.createDataFrame([("1", "2.5"), (None, "3")], "k string, v string")
    ok = L.conform_to_schema(df.filter("k is not null"), schema, required=["k"]).collect()
    assert [tuple(r) for r in ok] == [(1, 2.5)]
    with pytest.raises(Exception):
        L.conform_to_schema(df, schema, required=["k"]).collect()


def test_archive_latest_version_reads_back_latest_fixtures(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.001")
    comps, pages = read_table(spark, root, "competitions"), read_table(spark, root, "site_pages")
    report = LL.fixture_archive_csv(spark, comps, pages, f"{scratch}/archive").collect()
    runs = FB.schedule_fetches(comps, pages).count()
    assert len(report) == runs and sorted(r.version for r in report) == list(range(1, runs + 1))
    name = report[0].archive_file
    latest = LL.read_archive(spark, f"{scratch}/archive", name)
    want = FB.fixtures(comps, pages)
    got_cols = set(latest.columns)
    assert {"round", "wk", "home", "xg", "xg_away", "score", "match_id", "url", "attendance", "venue"} <= got_cols
    key = ["match_id", "home_id", "away_id", "score", "date", "round"]
    assert sorted(tuple(r) for r in latest.select(*key).collect()) == sorted(tuple(r) for r in want.select(*key).collect())
    # a second run adds versions and keeps the first ones
    LL.fixture_archive_csv(spark, comps, pages, f"{scratch}/archive")
    assert L.all_versions(spark, f"{scratch}/archive/archive_file={name}") == list(range(1, 2 * runs + 1))


def test_append_replay_is_idempotent_and_keeps_earliest(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.01")
    comps, pages = read_table(spark, root, "competitions"), read_table(spark, root, "site_pages")
    target = f"{scratch}/fx"
    out = LL.fixtures_append_load(spark, comps, pages, target)
    n = out.count()
    assert n == out.select("match_id").distinct().count()
    again = LL.fixtures_append_load(spark, comps, pages, target)
    assert again.count() == n
    runs = FB.fixtures_all_fetches(comps, pages)
    earliest = runs.groupBy("match_id").agg(F.min("inserted_timestamp").alias("t"))
    mism = out.join(earliest, "match_id").filter(F.col("t") != F.col("inserted_timestamp")).count()
    assert mism == 0
    report = LL.load_run_report(spark, comps, pages).orderBy("fetched_at", "page_id").collect()
    assert report[-1].total == n and sum(r.written for r in report) == n


def test_league_load_drains_the_backlog_by_the_cap(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.001")
    comps = read_table(spark, root, "competitions").withColumn("detail_cap", F.lit(6))
    pages = read_table(spark, root, "site_pages")
    played = FB.fixtures(comps, pages).count()
    seen = []
    for _ in range(3):
        report = {r.table: r for r in LL.league_load(spark, comps, pages, f"{scratch}/league").collect()}
        seen.append(spark.read.parquet(f"{scratch}/league/gk_stats").select("match_id").distinct().count())
        assert report["fixtures"].total == played
    assert seen == [min(6, played), min(12, played), min(18, played)]
    assert report["teams"].written == 0 and report["scores"].written == 0


def test_parquet_scan_reads_files_whose_types_drift(spark, scratch):
    from scorelake.sources.parquet import parquet_scan

    # made-up snapshot folders for the test: the same column as number, then as text
    spark.createDataFrame([(1, 30)], "gp long, sa long").write.parquet(f"{scratch}/snap/snapshot=a_2031-01-01")
    spark.createDataFrame([("2", "Shots", 40)], "gp string, team string, shots long").write.parquet(f"{scratch}/snap/snapshot=a_2031-01-02")
    df = parquet_scan(spark, f"{scratch}/snap", {"snapshot": "string"})
    got = sorted((r.snapshot, r.gp, r.sa, r.shots) for r in df.collect())
    assert got == [("a_2031-01-01", "1", 30, None), ("a_2031-01-02", "2", None, 40)]


def test_file_listing_and_sql_over_frames(spark, scratch):
    from scorelake.sources.files import file_listing
    from scorelake.sources.tables import sql_over_frames

    spark.range(3).write.parquet(f"{scratch}/t")
    files = file_listing(spark, f"{scratch}/t", "*.parquet")
    assert files.count() >= 1 and all(r.file_name.endswith(".parquet") and r.length > 0 for r in files.collect())
    out = sql_over_frames(spark, "SELECT count(*) AS n FROM {f} WHERE id >= :lo", {"lo": 1}, f=spark.range(3))
    assert out.first().n == 2


def test_appending_reads_only_files_that_may_hold_a_key(spark, scratch):
    path = f"{scratch}/t"
    named = lambda start: spark.range(start, start + 20_000).select(F.sha1(F.col("id").cast("string").cast("binary")).alias("k"), "id").coalesce(1)
    for start in range(0, 100_000, 20_000):
        L.append_new_keys(named(start), path, "k")
    new = named(99_995)  # the last five are stored
    few = new.filter("id < 100005")
    found = L.rows_with_keys(L.read_stored(spark, path), few, ["k"])
    assert found.count() == 5
    found.collect()

    def scans(node):
        inner = node.children()
        return [node] * ("Scan" in node.nodeName()) + [s for i in range(inner.size()) for s in scans(inner.apply(i))]

    read = [s.metrics().apply("numOutputRows").value() for s in scans(found._jdf.queryExecution().executedPlan())]
    assert read == [20_000]
    assert L.append_new_keys(few, path, "k") == {"incoming": 10, "written": 5, "total": 100_005}
    assert L.append_new_keys(new, path, "k")["written"] == 19_990
    assert L.append_new_keys(new.limit(0), path, "k")["total"] == 119_995
