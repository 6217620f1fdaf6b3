"""CSV files whose quoted cells hold line breaks.

Whether a line starts a record depends on all double quotes before it in its file. Files are still read in
splits: every split counts its quotes and lines, a short list of these counts per file tells what each split
begins with, and only the lines of records that span several ones are brought together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorelake.session import work_root
from scorelake.sources.delimited import BOM, DELIMITERS, detect_delimiters, split_line


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of all CSV files under ``path``: ``file, record_no, first_line, lines, text``.

    A record ends at a line feed with an even number of double quotes before it in the file, so one whose quote
    is never closed runs to the file's end. Records and physical lines count from 1. A line feed at the end of a
    file ends its last line. Blank lines are records too; empty files have none.
    """
    work_root(spark)
    text = spark.read.option("lineSep", "\n").text(path)
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = text.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        "value",
        (quotes % 2).alias("odd"),
    )
    within = Window.partitionBy("file", "split").orderBy("place")
    lines = lines.withColumn("line", F.row_number().over(within)).withColumn("closed", F.sum("odd").over(within) % 2 == 0)
    # records that start up to this line, if the split begins outside quotes or inside them
    outside = F.sum(((F.col("closed").cast("int") + F.col("odd")) % 2 == 1).cast("int")).over(within)
    lines = lines.withColumn("outside", outside).withColumn("inside", F.col("line") - F.col("outside")).checkpoint()

    ends = lines.groupBy("file", "split").agg(F.max_by(F.struct("line", "closed", "outside", "inside"), "line").alias("end"))
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)  # one row a split
    ends = ends.withColumn("open", F.coalesce(F.sum((~F.col("end.closed")).cast("int")).over(before), F.lit(0)) % 2 == 1)
    starts = F.when(F.col("open"), F.col("end.inside")).otherwise(F.col("end.outside"))
    ends = ends.select(
        "file", "split", "open",
        F.coalesce(F.sum("end.line").over(before), F.lit(0)).alias("lines_before"),
        F.coalesce(F.sum(starts).over(before), F.lit(0)).alias("records_before"),
    )
    placed = lines.join(ends, ["file", "split"]).select(
        "file",
        (F.col("records_before") + F.when(F.col("open"), F.col("inside")).otherwise(F.col("outside"))).alias("record_no"),
        (F.col("lines_before") + F.col("line")).alias("first_line"),
        "value",
        ((F.col("odd") == 0) & (F.col("closed") != F.col("open"))).alias("whole"),
    )
    single = placed.filter("whole").select("file", "record_no", "first_line", F.lit(1).cast("long").alias("lines"), F.col("value").alias("text"))
    parts = placed.filter("not whole").groupBy("file", "record_no").agg(F.array_sort(F.collect_list(F.struct("first_line", "value"))).alias("parts"))
    joined = parts.select("file", "record_no", F.col("parts")[0]["first_line"].alias("first_line"), F.size("parts").cast("long").alias("lines"), F.array_join("parts.value", "\n").alias("text"))
    return single.unionByName(joined)


def multiline_csv_scan(spark: SparkSession, path: str, delimiters: DataFrame | None = None) -> DataFrame:
    """The cells of all records under ``path``: ``file, record_no, first_line, lines, cells``.

    ``delimiters`` names each file's separator (``file, delimiter``); by default it is detected from the first
    record. Quoted cells lose their quotes and keep their line feeds; a byte-order mark is removed.
    """
    records = csv_records(spark, path)
    if delimiters is None:
        first = records.filter("record_no = 1").select(F.col("file").alias("file_id"), F.col("record_no").alias("line_no"), F.col("text").alias("line"))
        delimiters = detect_delimiters(first).withColumnRenamed("file_id", "file")
    text = F.when(F.col("record_no") == 1, F.regexp_replace("text", "^" + BOM, "")).otherwise(F.col("text"))
    cells = split_line(text, F.coalesce("delimiter", F.lit(DELIMITERS[0])))
    return records.join(delimiters, "file", "left").select("file", "record_no", "first_line", "lines", cells.alias("cells"))
