"""Field parsing expressions on hand-made rows, including odd ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from scorelake.functions import fields as FX


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_parse_score_ignores_shootout_counts(spark):
    df = spark.createDataFrame([("2–1",), ("(4) 1–1 (3)",), ("",), ("Score",), (None,)], "s string")
    rows = df.select(FX.parse_score("s", 1).alias("h"), FX.parse_score("s", 2).alias("a")).collect()
    assert [(r.h, r.a) for r in rows] == [(2, 1), (1, 1), (None, None), (None, None), (None, None)]


def test_shootout_counts(spark):
    df = spark.createDataFrame([("(4) 1–1 (3)",), ("1–1",)], "s string")
    rows = df.select(FX.shootout_counts("s", 1).alias("p"), FX.shootout_counts("s", 2).alias("q")).collect()
    assert [(r.p, r.q) for r in rows] == [(4, 3), (None, None)]


def test_played_score_needs_digits_and_en_dash(spark):
    df = spark.createDataFrame([("2–1",), ("2-1",), ("",), (None,), ("Head-to-Head",)], "s string")
    assert [r.p for r in df.select(FX.has_played_score("s").alias("p")).collect()] == [True, False, False, False, False]


def test_base_minute(spark):
    df = spark.createDataFrame([("45+2",), ("90",), ("",), ("Minute",), (None,)], "m string")
    assert [r.m for r in df.select(FX.base_minute("m").alias("m")).collect()] == [45, 90, None, None, None]


def test_penalty_marker_and_name_cut(spark):
    df = spark.createDataFrame([("Ann Example (pen)",), ("Bo Sample",)], "p string")
    rows = df.select(FX.ends_with_penalty("p").alias("pen"), FX.cut_at_paren("p").alias("name")).collect()
    assert [(r.pen, r.name) for r in rows] == [(True, "Ann Example"), (False, "Bo Sample")]


def test_ids_from_links(spark):
    df = spark.createDataFrame([("/en/squads/ab12/2030/Alpha",), ("/en/squads/cd34/Beta-Stats",), (None,), ("/x/y",)], "h string")
    assert [r.i for r in df.select(FX.id_from_href("h", "/en/squads/").alias("i")).collect()] == ["ab12", "cd34", None, None]


def test_strip_last_token_only_where_flagged(spark):
    df = spark.createDataFrame([("Alpha City xx", True), ("Alpha City xx", False), ("Solo", True)], "n string, f boolean")
    assert [r.n for r in df.select(FX.strip_last_token("n", F.col("f")).alias("n")).collect()] == ["Alpha City", "Alpha City xx", "Solo"]


def test_clock_to_minutes(spark):
    df = spark.createDataFrame([("59:30",), ("1203:15",), ("125",), ("",), (None,)], "m string")
    assert [r.m for r in df.select(FX.clock_to_minutes("m").alias("m")).collect()] == [59.5, 1203.25, 125.0, None, None]


def test_names_and_initials_are_null_when_a_part_is_missing(spark):
    df = spark.createDataFrame([("Ann", "Example"), (None, "Example")], "f string, l string")
    rows = df.select(FX.full_name("f", "l").alias("n"), FX.initials("f", "l").alias("i")).collect()
    assert [(r.n, r.i) for r in rows] == [("Ann Example", "AE"), (None, None)]


def test_tokens(spark):
    df = spark.createDataFrame([("Club, Youth, U15",), ("Club",)], "t string")
    rows = df.select(FX.last_token("t").alias("last"), FX.first_token("t").alias("first")).collect()
    assert [(r.last, r.first) for r in rows] == [("U15", "Club"), ("Club", "Club")]


def test_to_int_rounds_through_double(spark):
    df = spark.createDataFrame([("12",), ("12.0",), (" 7 ",), ("",), ("x",)], "v string")
    assert [r.v for r in df.select(FX.to_int("v").alias("v")).collect()] == [12, 12, 7, None, None]


def test_date_series_inclusive_and_exclusive(spark):
    df = spark.createDataFrame([(dt.date(2030, 1, 30), dt.date(2030, 2, 2))], "a date, b date")
    inc = df.select(F.size(FX.date_series("a", "b")).alias("n")).first().n
    exc = df.select(F.size(FX.date_series("a", "b", inclusive=False)).alias("n")).first().n
    back = df.select(F.size(FX.date_series("b", "a")).alias("n")).first().n
    assert (inc, exc, back) == (4, 3, 0)


def test_date_parts(spark):
    df = spark.createDataFrame([(dt.date(2031, 1, 6),)], "d date")
    row = df.select(*[v.alias(k) for k, v in FX.date_parts("d").items()]).first().asDict()
    assert row == {"year": 2031, "month": 1, "month_name": "January", "day": 6, "day_name": "Monday",
                   "day_number": 6, "year_month": "2031-01"}


def test_normalized_name(spark):
    df = spark.createDataFrame([("  Jörn   KORWICK ",), ("Jörn Korwick",), (None,)], "n string")
    rows = [r.n for r in df.select(FX.normalized_name("n").alias("n")).collect()]
    assert rows[0] == rows[1] == "jörn korwick" and rows[2] is None


def test_date_from_filename(spark):
    df = spark.createDataFrame([("nhl_goalie_stats_2031-01-17.parquet",), ("L1_goalie_stats_2031-01-17",)], "f string")
    assert [r.d for r in df.select(FX.date_from_filename("f").alias("d")).collect()] == [dt.date(2031, 1, 17)] * 2
