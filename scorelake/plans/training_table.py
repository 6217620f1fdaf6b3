"""Training cells in a stored table whose start column turns from text into timestamps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.plans.youth import SKILL_FIRST_ITEM, SKILLS_FILE, current_files, lines_of
from scorelake.sinks.column_types import read_table_as_typed, recreate_table, retype_column
from scorelake.sources.delimited import csv_sniff_scan, distinct_lines, leading_lines

#: Minutes of a training cell, as exported.
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
#: A training start as a timestamp; other texts, and times that do not exist, give NULL.
START_AS_TIMESTAMP = r"""
    CASE WHEN trim(start) RLIKE '^[A-Za-z]{3} [0-9]{1,2}, [0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}$'
    THEN try_to_timestamp(trim(start), 'MMM d, yyyy HH:mm:ss') END
"""


def training_table_retype(drive_files: DataFrame, export_lines: DataFrame, root: str) -> DataFrame:
    """Store the training cells with their start as text, turn it into timestamps, and count rows by start.

    Cells without a player, team, start or a decimal number of minutes are left out. Rows whose start does not
    convert stay stored, with their text.
    """
    lines = distinct_lines(lines_of(export_lines, current_files(drive_files, [SKILLS_FILE])))
    heads = leading_lines(lines.select("file_id", "line_no"), 4)
    items, last = heads.filter("line_pos = 3"), heads.groupBy("file_id").agg(F.max("line_no").alias("head_no"))
    rows = csv_sniff_scan(lines, dedupe=False)
    names = rows.join(F.broadcast(items), ["file_id", "line_no"]).select("file_id", F.col("cells").alias("items"))
    data = rows.join(F.broadcast(last), "file_id").filter("line_no > head_no").join(F.broadcast(names), "file_id", "left")  # a row a file
    given = [F.coalesce(F.trim(F.get("cells", F.lit(i))) != "", F.lit(False)) for i in range(3)]
    cells = data.filter(given[0] & given[1] & given[2]).select(
        "file_id", "line_no", F.col("cells")[0].alias("player"), F.col("cells")[1].alias("team"), F.col("cells")[2].alias("start"),
        "items", F.posexplode("cells").alias("position", "minutes"),
    )
    cells = cells.filter((F.col("position") >= SKILL_FIRST_ITEM) & F.trim("minutes").rlike(DECIMAL))
    recreate_table(cells.select(
        "file_id", "line_no", "player", "team", "start", F.get("items", F.col("position")).alias("item"), F.trim("minutes").cast("double").alias("minutes"),
    ), root)
    spark = drive_files.sparkSession
    retype_column(spark, root, "start", START_AS_TIMESTAMP, "timestamp")
    stored = read_table_as_typed(spark, root)
    starts = stored.groupBy("file_id", F.col("as_stored")["start"].alias("start_text"), "start")
    return starts.agg(F.count(F.lit(1)).alias("rows"), F.sum("minutes").alias("minutes"))
