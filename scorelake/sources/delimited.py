"""Delimited text exports stored one line per row: ``export_lines(file_id, line_no, line)``.

Every file may use its own separator. The separator is detected from each file's first line
and the lines are split with a quote-aware regular expression, all inside the JVM: no line
passes through Python and no file is gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorelake.operators.relational import join_checked, ordinals_within

#: Candidate separators in tie-break order.
DELIMITERS = [";", ",", "\t"]
BOM = "\ufeff"


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(file_id, line_no)``: rows equal in both are copies of one line."""
    return lines.dropDuplicates(["file_id", "line_no"])


def detect_delimiters(lines: DataFrame) -> DataFrame:
    """``(file_id, delimiter)``: the candidate occurring most often outside quotes in line 1."""
    first = lines.filter(F.col("line_no") == 1).select("file_id", "line")
    bare = F.regexp_replace(F.col("line"), '"[^"]*"', "")
    counts = [(F.length(bare) - F.length(F.replace(bare, F.lit(d)))).alias(f"n{i}") for i, d in enumerate(DELIMITERS)]
    c = first.select("file_id", *counts)
    n0, n1, n2 = F.col("n0"), F.col("n1"), F.col("n2")
    delim = F.when((n0 >= n1) & (n0 >= n2), F.lit(DELIMITERS[0])).when(n1 >= n2, F.lit(DELIMITERS[1])).otherwise(F.lit(DELIMITERS[2]))
    # several copies of line 1 are identical, so any one decides
    return c.select("file_id", delim.alias("delimiter")).groupBy("file_id").agg(F.first("delimiter").alias("delimiter"))


def split_line(line: Column, delimiter: Column) -> Column:
    """Split at the delimiter outside double quotes; quoted cells lose their quotes and ``""`` becomes ``"``."""
    # each match is one cell with the delimiter before it; an unclosed quote reaches to the end of the line
    cell = F.concat(delimiter, F.lit("((?:[^"), delimiter, F.lit('"]++|"[^"]*+(?:"|$))*+)'))
    parts = F.regexp_extract_all(F.concat(delimiter, line), cell, 1)

    def unquote(c: Column) -> Column:
        quoted = (F.length(c) >= 2) & c.startswith('"') & c.endswith('"')
        inner = F.substring(c, F.lit(2), F.length(c) - 2)
        return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(c)

    return F.transform(parts, unquote)


def csv_sniff_scan(lines: DataFrame, dedupe: bool = True) -> DataFrame:
    """Cells of every line after detecting each file's separator.

    Returns ``(file_id, line_no, delimiter, cells)``; a byte-order mark at the start of line 1
    is removed, cells are not trimmed, and a trailing separator gives a trailing ``''`` cell.
    """
    src = distinct_lines(lines) if dedupe else lines
    delims = detect_delimiters(src)
    line = F.when(F.col("line_no") == 1, F.regexp_replace("line", "^" + BOM, "")).otherwise(F.col("line"))
    joined = join_checked(src, delims, "file_id", "left")
    d = F.coalesce(F.col("delimiter"), F.lit(DELIMITERS[0]))
    return joined.select("file_id", "line_no", d.alias("delimiter"), split_line(line, d).alias("cells"))


def csv_scan(spark: SparkSession, path: str, sep: str = ",", header: bool = True, skip_lines: int = 0) -> DataFrame:
    """Read large regular CSV files (single separator, single layout), all columns as text.

    ``skip_lines`` physical lines are left out at the start of every file, whatever they hold; the header follows
    them. Large files are still read in splits. Blank lines are no rows, and with ``skip_lines`` a quoted cell
    must not hold a line break. Files of mixed layouts go through :func:`csv_sniff_scan` on the line table.
    """
    if not skip_lines:
        return spark.read.option("sep", sep).option("header", str(header).lower()).option("mode", "PERMISSIVE").csv(path)
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.struct(F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("row")).alias("place"),
        "value",
    )
    # the first lines of each file are cut out before any shuffle; they show where its header and rows begin
    leading = lines.withColumn("n", F.row_number().over(Window.partitionBy("file").orderBy("place"))).filter(F.col("n") <= skip_lines + 1)
    begins = leading.filter(F.col("n") == skip_lines + 1).select("file", F.col("place").alias("begin"), F.col("value").alias("first"))
    first = begins.orderBy("file").select(F.regexp_replace("first", "^" + BOM, "")).first()
    if first is None:
        return spark.createDataFrame([], T.StructType([]))
    names = split_names(spark, first[0], sep)
    after = F.col("place") > F.col("begin") if header else F.col("place") >= F.col("begin")
    rows = join_checked(lines, begins.select("file", "begin"), "file", "inner").filter(after & (F.trim("value") != ""))
    schema = ", ".join(f"c{i} string" for i in range(len(names)))
    return rows.select(F.from_csv("value", schema, {"sep": sep}).alias("row")).select("row.*").toDF(
        *(names if header else [f"_c{i}" for i in range(len(names))])
    )


def split_names(spark: SparkSession, line: str, sep: str) -> list[str]:
    """The cells of a header line; a blank or repeated one is named by its position."""
    cells = spark.range(1).select(split_line(F.lit(line), F.lit(sep)).alias("cells")).first()["cells"]
    return [c if c and c not in cells[:i] else f"{c}_c{i}" for i, c in enumerate(cells)]


def cell_by_label(header: Column, cells: Column, label: str) -> Column:
    """Cell under the first header label equal to ``label``; NULL when absent."""
    pos = F.array_position(header, label).cast("int")
    return F.when(pos > 0, F.try_element_at(cells, pos))


def leading_lines(lines: DataFrame, n: int) -> DataFrame:
    """The first ``n`` lines of each file in line order, with ``line_pos`` from 1.

    Planned as a per-file top-k (``WindowGroupLimit``) that trims each map task's output before
    the shuffle, so a very large file does not move whole.
    """
    w = Window.partitionBy("file_id").orderBy("line_no")
    return lines.withColumn("line_pos", F.row_number().over(w)).filter(F.col("line_pos") <= n)


def line_ordinals(lines: DataFrame, group: str = "file_id", order: str = "line_no", name: str = "line_pos") -> DataFrame:
    """0-based position of each line within its file, spread over many tasks for large files."""
    return ordinals_within(lines, [group], [order], name)
