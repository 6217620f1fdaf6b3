"""HTML table extraction: round trips through rendered pages and hand-written edge cases."""

from __future__ import annotations

from pyspark.sql import functions as F

from scorelake.plans import football as FB
from scorelake.sources.html import html_link_scan, html_table_scan, parse_tables


def _render_cell(text, href):
    esc = F.replace(F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")), F.lit(">"), F.lit("&gt;"))
    linked = F.concat(F.lit('<a href="'), href, F.lit('">'), esc, F.lit("</a>"))
    return F.concat(F.lit("<td>"), F.when(href.isNull(), esc).otherwise(linked), F.lit("</td>"))


def test_round_trip_through_rendered_pages(spark):
    # made-up cells for the test, including entities, Unicode, blanks and links
    rows = [
        (1, 0, "Jörn Ölund", "/en/players/aa/Jorn", "3 & 4", None),
        (1, 1, "", None, "<b>", None),
        (1, 2, "Åke  Grau", "/en/squads/x?a=1&b=2", "x", "/en/matches/m1/y"),
        (2, 0, "Solo", None, "1–0", "/en/matches/m2/z"),
    ]
    src = spark.createDataFrame(rows, "page_id long, r int, a string, a_href string, b string, b_href string")
    body = src.groupBy("page_id").agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct("r", "a", "a_href", "b", "b_href"))),
                lambda x: F.concat(F.lit("<tr>"), _render_cell(x["a"], x["a_href"]), _render_cell(x["b"], x["b_href"]), F.lit("</tr>")),
            ),
            "",
        ).alias("rows")
    )
    pages = body.select(
        "page_id",
        F.concat(
            F.lit("<html><body><!-- <table><tr><td>old</td></tr></table> -->"),
            F.lit("<table><thead><tr><th>A</th><th>B</th></tr></thead><tbody>"),
            "rows",
            F.lit("</tbody></table></body></html>"),
        ).alias("html"),
    )
    got = html_link_scan(pages).select("page_id", "row_idx", "n_tables", "header", "cells").collect()
    got = sorted((r.page_id, r.row_idx, r.n_tables, r.header, [(c.text, c.href) for c in r.cells]) for r in got)
    want = sorted(
        (p, r, 1, [["A", "B"]], [(" ".join(a.split()), ah), (b, bh)]) for p, r, a, ah, b, bh in rows
    )
    assert got == want


def test_hidden_commented_and_empty_tables_do_not_count():
    html = (
        "<!-- <table><tr><td>c</td></tr></table> -->"
        '<div style="display: none"><table><tr><td>hidden</td></tr></table></div>'
        "<table><tr><td> </td></tr></table>"
        '<table style="DISPLAY:NONE"><tr><td>h2</td></tr></table>'
        "<table><tr><td>visible</td></tr></table>"
    )
    tables = parse_tables(html)
    assert len(tables) == 1 and tables[0][1] == [[("visible", None)]]


def test_spans_padding_header_rules_and_footer_order():
    html = (
        "<table><tr><th>a</th><th colspan='2'>b &amp; c</th></tr>"
        "<tfoot><tr><td>foot</td></tr></tfoot>"
        "<tr><td rowspan=2>x<br>y</td><td><a href='/l1'>L</a><a href='/l2'>M</a></td></tr>"
        "<tr><td>z</td></tr></table>"
    )
    [(header, body)] = parse_tables(html)
    assert header == [["a", "b & c", "b & c"]]
    assert body == [
        [("x y", None), ("LM", "/l1"), ("", None)],
        [("x y", None), ("z", None), ("", None)],
        [("foot", None), ("", None), ("", None)],
    ]


def test_two_level_header_and_repeated_header_rows_stay_in_body():
    html = (
        "<table><thead><tr><th colspan=2></th><th>Group</th></tr><tr><th>P</th><th>Q</th><th>R</th></tr></thead>"
        "<tbody><tr><td>1</td><td>2</td><td>3</td></tr><tr><th>P</th><th>Q</th><th>R</th></tr></tbody></table>"
    )
    [(header, body)] = parse_tables(html)
    assert header == [["", "", "Group"], ["P", "Q", "R"]]
    assert [[t for t, _h in r] for r in body] == [["1", "2", "3"], ["P", "Q", "R"]]


def test_scan_keeps_positions_and_skips_failed_pages(spark):
    pages = spark.createDataFrame(
        [(1, "<table><tr><td>a</td></tr></table><table><tr><td>b</td></tr><tr><td>c</td></tr></table>"), (2, None), (3, "")],
        "page_id long, html string",
    )
    got = sorted(tuple(r) for r in html_table_scan(pages).select("page_id", "table_idx", "n_tables", "row_idx", "cells").collect())
    assert got == [(1, 0, 2, 0, ["a"]), (1, 1, 2, 0, ["b"]), (1, 1, 2, 1, ["c"])]


def test_keep_limits_tables_but_not_positions(spark):
    pages = spark.createDataFrame([(1, "".join(f"<table><tr><td>t{i}</td></tr></table>" for i in range(5)))], "page_id long, html string")
    got = [tuple(r) for r in html_table_scan(pages, keep=lambda i, n: i >= n - 2).select("table_idx", "cells").orderBy("table_idx").collect()]
    assert got == [(3, ["t3"]), (4, ["t4"])]


def test_tables_with_only_a_header(spark):
    page = "<table><tr><th>A</th><th>B</th></tr></table><table><tr><td>1</td></tr></table>"
    pages = spark.createDataFrame([(1, page)], "page_id long, html string")
    assert [r.table_idx for r in html_link_scan(pages).collect()] == [1]
    bare = html_link_scan(pages, bare_tables=True).filter("table_idx = 0").first()
    assert (bare.row_idx, bare.header, bare.cells) == (0, [["A", "B"]], None)


def test_long_tables_keep_all_rows(spark):
    rows = "".join(f"<tr><td>{i}</td></tr>" for i in range(5000))
    pages = spark.createDataFrame([(i, f"<table>{rows}</table><table><tr><td>end</td></tr></table>") for i in (1, 2)], "page_id long, html string")
    got = html_table_scan(pages.withColumn("tag", F.col("page_id") * 10), carry=["tag"]).groupBy("page_id", "tag").agg(F.count_distinct("table_idx", "row_idx").alias("n")).collect()
    assert {tuple(r) for r in got} == {(1, 10, 5001), (2, 20, 5001)}


def test_shot_table_without_shots_still_counts(spark):
    # a made-up match page: the third-last table has 13 columns but no rows, the second-last has 13 with a row
    cells = lambda tag: "<tr>" + "".join(f"<{tag}>{i}</{tag}>" for i in range(13)) + "</tr>"
    page = f"<table>{cells('th')}</table><table>{cells('td')}</table><table><tr><td>x</td></tr></table>"
    url = FB.MATCH_PREFIX + "m1/report"
    pages = spark.createDataFrame([(1, url, page)], "page_id long, url string, html string")
    chosen = spark.createDataFrame([(1, "m1", "h", "a", "c", "s")], "page_id long, match_id string, home_id string, away_id string, competition string, season string")
    tables = FB.match_tables(pages, chosen)
    assert {(r.w3, r.w2) for r in tables.collect()} == {(13, 13)}
    assert FB.shot_rows(tables).count() == 0


def test_broken_pages_take_time_in_proportion_to_their_size():
    import time

    from scorelake.sources.html import parse_tables

    table = "<table><tr><th>a</th></tr><tr><td>1</td></tr></table>"
    begun = time.process_time()
    for tail in ("<td " * 100_000, "1 > 0 " + "<td " * 100_000, "<!-- " + "<td>" * 100_000, "<! " * 100_000, "</td" * 100_000):
        assert parse_tables(table + tail) == [([["a"]], [[("1", None)]])]
    assert time.process_time() - begun < 2.5
    [(_, rows)] = parse_tables('<table><tr><td colspan="999999999">x</td><td rowspan="99999999999">y</td></tr></table>')
    assert len(rows) == 1 and len(rows[0]) == 1001
    assert parse_tables("<table><tr><td>1 < 2 <!-- gone") == [([], [[("1 < 2", None)]])]


def test_tables_that_are_not_wanted_are_skipped_over():
    import time

    cells = '<td class="n">1 &amp; 2</td><td><a href="/p?a=1&amp;b=2">A  b</a></td><td></td>'
    simple = f"<table><tr><th>x</th><th>y</th><th>z</th></tr>{f'<tr>{cells}</tr>' * 400}<tr><td rowspan=2>r</td></tr><tr>{cells}</tr></table>"
    [(header, body)] = parse_tables(simple)
    assert header == [["x", "y", "z", ""]] and len(body) == 402
    assert body[0] == [("1 & 2", None), ("A b", "/p?a=1&b=2"), ("", None), ("", None)]
    assert body[-1] == [("r", None), *body[0][:3]]
    assert parse_tables(simple.replace("<td", "<TD").replace("<tr", "<TR")) == [(header, body)]

    def seconds(keep):
        begun = time.process_time()
        for _ in range(20):
            parse_tables(simple, keep)
        return time.process_time() - begun

    assert min(seconds(lambda i, n: False) for _ in range(3)) * 2 < min(seconds(None) for _ in range(3))


def test_pages_of_one_block_are_parsed_by_several_tasks(spark):
    text = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(2000)), lambda i: F.sha2(F.concat_ws("-", "id", i), 256)), " ")
    pages = spark.range(60).coalesce(1).select(F.col("id").alias("page_id"), F.concat(F.lit("<table><tr><td>"), text, F.lit("</td></tr></table>")).alias("html"))
    tasks = html_link_scan(pages).groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 1 and sum(r["count"] for r in tasks) == 60


def test_skipped_tables_read_the_same_later():
    head = '<thead><tr><th colspan="2">A</th></tr><tr><th>x</th><th rowspan="1">y &amp; z</th></tr></thead>'
    simple = f'<table class="t">{head}<tbody><tr><td>1</td><td>b <a href="/p">c</a></td></tr></tbody><tfoot><tr><td>f</td></tr></tfoot></table>'
    parts = [simple, "<table><tr><td>&nbsp;</td></tr></table>", f'<div style="display:none">{simple}</div>', f"<table><tr><td>o {simple} p</td></tr></table>",
             simple.replace("<td>1", '<td style="display: none">1'), simple.replace("</tbody>", ""), f"<!-- {simple} -->", "<table></table>", simple]
    page = "\n".join(parts)
    whole = parse_tables(page)
    assert len(whole) == 6 and whole[0][1] == [[("1", None), ("b c", "/p")], [("f", None), ("", None)]]
    for wanted in range(6):
        assert parse_tables(page, lambda i, n: i == wanted) == [t if i == wanted else None for i, t in enumerate(whole)]


def _match_pages(spark, n):
    # made-up match pages
    row = "<tr>" + "".join(f"<td>{i}</td>" for i in range(13)) + "</tr>"
    html = F.lit(f"<table>{row}</table>" * 20)
    ids = F.col("id").cast("string")
    pages = spark.range(n).select(F.col("id").alias("page_id"), F.concat(F.lit(FB.MATCH_PREFIX), ids, F.lit("/report")).alias("url"), html.alias("html"))
    facts = [F.lit("x").alias(c) for c in ("home_id", "away_id", "competition", "season")]
    return pages, pages.select("page_id", F.col("page_id").cast("string").alias("match_id"), *facts)


def test_no_task_takes_many_pages(spark):
    pages, chosen = _match_pages(spark, 3000)
    held = FB.with_html(pages, chosen, FB.MATCH_PREFIX).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in held) == 3000 and max(r["count"] for r in held) < 2 * FB.PAGES_PER_TASK


def test_parsed_rows_and_html_are_not_sorted(spark, monkeypatch):
    pages, chosen = _match_pages(spark, 30)
    few = FB.match_tables(pages, chosen)
    monkeypatch.setattr(FB, "BROADCAST_MAX_ROWS", 10)
    many = FB.match_tables(pages, chosen)
    for tables in (few, many):
        plan = tables._jdf.queryExecution().executedPlan().toString()
        assert "Window" not in plan and "Sort " not in plan and "SortMergeJoin" not in plan
    rows = sorted(map(str, few.collect()))
    assert len(rows) == 4 * 30 and rows == sorted(map(str, many.collect()))
