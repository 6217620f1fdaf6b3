"""Date formats of exported columns, found from their values.

Some clubs export days first and some months first. A single value such as ``03/04/2031`` does not tell which,
but a whole column mostly does: a format counts if more of the column's values fit it than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.plans.youth import SKILLS_FILE, latest_file_versions, lines_of
from scorelake.sources.delimited import csv_sniff_scan, distinct_lines, leading_lines

#: Each date format with the texts it can match; days and months must exist besides.
DATE_PATTERNS = {
    "dd.MM.yyyy": r"[0-9]{2}\.[0-9]{2}\.[0-9]{4}",
    "MM.dd.yyyy": r"[0-9]{2}\.[0-9]{2}\.[0-9]{4}",
    "dd/MM/yyyy": r"[0-9]{2}/[0-9]{2}/[0-9]{4}",
    "MM/dd/yyyy": r"[0-9]{2}/[0-9]{2}/[0-9]{4}",
    "yyyy-MM-dd": r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "MMM d, yyyy": r"[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}",
}
#: What may follow the date: nothing, or a time of day.
TIME_PATTERNS = {"": "", " HH:mm": r" (?:[01][0-9]|2[0-3]):[0-5][0-9]", " HH:mm:ss": r" (?:[01][0-9]|2[0-3])(?::[0-5][0-9]){2}"}


def date_in_format(value: Column, date_format: str, time_format: str = "") -> Column:
    """The date of a text that fits the format as a whole; NULL if it does not."""
    date, time = DATE_PATTERNS[date_format], TIME_PATTERNS[time_format]
    return F.try_to_date(F.nullif(F.regexp_extract(value, f"^({date}){time}\\z", 1), F.lit("")), date_format)


def fitting_formats(value: Column) -> Column:
    """All formats that a text fits, each with the date it then means."""
    fits = [
        F.when(found.isNotNull(), F.struct(F.lit(d + t).alias("format"), found.alias("date")))
        for d in DATE_PATTERNS for t in TIME_PATTERNS for found in [date_in_format(value, d, t)]
    ]
    return F.when(value.rlike("[0-9]{4}"), F.array_compact(F.array(*fits)))


def export_date_formats(drive_files: DataFrame, export_lines: DataFrame) -> DataFrame:
    """The date format of every column of the current CSV exports that holds dates.

    ``formats`` are those that fit the most values, ``fitting`` how many. ``format`` and the first and last date
    are NULL where several formats fit equally well, so such columns can be reported instead of guessed.
    """
    files = latest_file_versions(drive_files).filter(F.col("file_name").endswith(".csv"))
    files = files.select("file_id", F.when(F.col("file_name") == SKILLS_FILE, 4).otherwise(1).alias("label_line"))
    lines = distinct_lines(lines_of(export_lines, files))
    labels = leading_lines(lines.select("file_id", "line_no"), 4).join(files, "file_id").filter("line_pos = label_line")
    labels = labels.select("file_id", F.col("line_no").alias("label_no"))
    rows = csv_sniff_scan(lines, dedupe=False).join(F.broadcast(labels), "file_id")  # one short row a file

    names = rows.filter("line_no = label_no").select("file_id", F.posexplode("cells").alias("position", "label"))
    names = names.select("file_id", "position", F.nullif(F.trim("label"), F.lit("")).alias("label"))
    values = rows.filter("line_no > label_no").select("file_id", F.posexplode("cells").alias("position", "value"))
    values = values.withColumn("value", F.trim("value")).filter("value <> ''")
    fits = values.select("file_id", "position", F.posexplode_outer(fitting_formats(F.col("value"))).alias("nth", "fit"))
    counts = fits.groupBy("file_id", "position", F.col("fit.format").alias("format")).agg(
        F.count_if(F.coalesce("nth", F.lit(0)) == 0).alias("values"),
        F.count("fit").alias("fitting"),
        F.min("fit.date").alias("first_date"),
        F.max("fit.date").alias("last_date"),
    )
    found = F.filter(F.collect_list(F.struct("fitting", "format", "first_date", "last_date")), lambda f: f["format"].isNotNull())
    columns = counts.groupBy("file_id", "position").agg(F.sum("values").alias("values"), F.max("fitting").alias("fitting"), found.alias("found")).filter("fitting > 0")
    best = F.filter("found", lambda f: f["fitting"] == F.col("fitting"))
    only = lambda name: F.when(F.size("best") == 1, F.col("best")[0][name]).alias(name)
    return columns.withColumn("best", best).join(names, ["file_id", "position"], "left").select(
        "file_id", "position", "label", "values", "fitting",
        F.array_sort("best.format").alias("formats"), only("format"), only("first_date"), only("last_date"),
    )
