"""Physical-plan properties: pruning, pushdown, no Python outside file handling, no html broadcast."""

from __future__ import annotations

import os

from scorelake.plans import football as FB
from scorelake.plans import youth as Y
from scorelake.plans.football_reports import league_standings
from scorelake.sources.tables import read_table

PYTHON_NODES = ("MapInArrow", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_drive_listing_prunes_columns(spark, sf001):
    plan = plan_of(Y.latest_file_versions(read_table(spark, sf001, "drive_files")))
    schema_line = next(line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line)
    assert "mime_type" not in schema_line


def test_status_filter_reaches_the_scan(spark, sf001):
    from scorelake.plans.hockey import goalie_pages

    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = goalie_pages(read_table(spark, sf001, "site_pages"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "PushedFilters" in plan and "EqualTo(http_status,200)" in plan


def test_delimited_exports_need_no_python(spark, sf001):
    att = Y.attendance(read_table(spark, sf001, "drive_files"), read_table(spark, sf001, "export_lines"))
    plan = plan_of(att)
    assert not any(node in plan for node in PYTHON_NODES)


def test_reports_need_no_python(spark):
    rows = [("C", "t1", 2, 1), ("C", "t2", 1, 2), ("C", "t1", 0, 0)]
    scores = spark.createDataFrame(rows, "competition string, team_id string, score int, score_opp int")
    assert not any(node in plan_of(league_standings(scores)) for node in PYTHON_NODES)


def test_page_html_is_never_broadcast(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    comps, pages = read_table(spark, root, "competitions"), read_table(spark, root, "site_pages")
    plan = plan_of(FB.keeper_match_stats(comps, pages))
    for block in plan.split("BroadcastExchange")[1:]:
        head = block.split("\n")[0:3]
        assert not any("html" in line for line in head)


def test_leading_lines_trim_before_the_shuffle(spark, sf001):
    from scorelake.sources.delimited import leading_lines

    plan = leading_lines(read_table(spark, sf001, "export_lines"), 4)._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    partial = [i for i, l in enumerate(lines) if "WindowGroupLimit" in l and "Partial" in l]
    exchange = [i for i, l in enumerate(lines) if "Exchange" in l]
    assert partial and exchange and max(partial) > min(exchange)
