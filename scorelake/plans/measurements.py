"""Body measurements from club workbooks (first sheet: labels, a units row, then data).

The first six columns identify a player and a measuring day; every later column is a
measure. The long table has one row per player, day and measure with a numeric value.
Works from cell rows, so workbooks with different measure columns need no schema merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.functions import fields as FX
from scorelake.session import work_root
from scorelake.operators.relational import running_total
from scorelake.sinks.loads import full_refresh, read_current
from scorelake.sources.workbook import checked_scan

ID_COLUMNS = ["name", "vorname", "team", "position", "birthday", "date"]
N_IDS = len(ID_COLUMNS)
LABEL_ROW = 1
FIRST_DATA_ROW = 3
COMMENT_LABEL = "Comment"
KEEPER_POSITION = "Goal"
MEASUREMENT_COLUMNS = ID_COLUMNS + ["variable", "value"]


#: Independent SQL statement of :func:`duplicate_workbook_files` over ``workbook_files`` and ``drive_files``.
DUPLICATE_WORKBOOK_FILES_SQL = """
WITH groups AS (
  SELECT content, min(file_id) AS group_file_id, count(*) AS copies
  FROM workbook_files GROUP BY content HAVING count(*) >= 2
)
SELECT w.file_id, g.group_file_id, g.copies, d.folder_id, d.file_name, d.version
FROM workbook_files w
JOIN groups g ON w.content = g.content
LEFT JOIN drive_files d ON d.file_id = w.file_id
"""


def cells_once(workbook_files: DataFrame) -> DataFrame:
    """Cells and errors of all workbooks, checkpointed because reports read them several times."""
    work_root(workbook_files.sparkSession)
    return checked_scan(workbook_files).checkpoint()


def _cell_text() -> F.Column:
    return F.coalesce(F.col("text"), F.col("number").cast("string"))


def measurements_from_cells(cells: DataFrame) -> DataFrame:
    """Long measurements (all positions) from workbook cells, blanks, zeros and comments dropped."""
    labels = cells.filter(F.col("row_num") == LABEL_ROW).select("file_id", "col_num", _cell_text().alias("label"))
    data = cells.filter(F.col("row_num") >= FIRST_DATA_ROW)
    ids = data.filter(F.col("col_num") <= N_IDS).groupBy("file_id", "row_num").agg(
        *[F.max(F.when(F.col("col_num") == i + 1, _cell_text())).alias(name) for i, name in enumerate(ID_COLUMNS)]
    )
    measures = (
        data.filter(F.col("col_num") > N_IDS)
        .join(labels, ["file_id", "col_num"])
        .filter(F.col("label").isNotNull() & (F.col("label") != COMMENT_LABEL))
        .select(
            "file_id", "row_num", F.col("label").alias("variable"),
            F.coalesce(F.col("number"), FX.to_double(F.col("text"))).alias("value"),
        )
        .filter(F.col("value").isNotNull() & (F.col("value") != 0))
    )
    return (
        measures.join(ids, ["file_id", "row_num"], "left")
        .select(
            "name", "vorname", "team", "position",
            FX.parse_date(F.col("birthday"), ["yyyy-MM-dd"]).alias("birthday"),
            "date", "variable", "value",
        )
        .distinct()
    )


def body_measurements_all_positions(workbook_files: DataFrame) -> DataFrame:
    """Every workbook's measurements in long form, for all playing positions."""
    return measurements_from_cells(cells_once(workbook_files)).select(*MEASUREMENT_COLUMNS)


def body_measurements(workbook_files: DataFrame) -> DataFrame:
    """Goalkeeper measurements: :func:`body_measurements_all_positions` with position ``Goal``."""
    return body_measurements_all_positions(workbook_files).filter(F.col("position") == KEEPER_POSITION)


def load_body_measurements(workbook_files: DataFrame, root: str) -> DataFrame:
    """Replace the goalkeeper measurements in ``<root>/measurements``; returns the stored table.

    Workbooks that can't be read are listed with the reason in ``<root>/unreadable``.
    """
    cells = cells_once(workbook_files)
    full_refresh(cells.filter("error is not null").select("file_id", "error"), f"{root}/unreadable")
    keepers = measurements_from_cells(cells).filter(F.col("position") == KEEPER_POSITION)
    full_refresh(keepers.select(*MEASUREMENT_COLUMNS), f"{root}/measurements")
    return read_current(cells.sparkSession, f"{root}/measurements")


def measure_column_fill(workbook_files: DataFrame) -> DataFrame:
    """Per workbook measure column (position 7 on, ``Comment`` included): present data cells."""
    cells = cells_once(workbook_files)
    labels = cells.filter((F.col("row_num") == LABEL_ROW) & (F.col("col_num") > N_IDS)).select(
        "file_id", "col_num", _cell_text().alias("label")
    )
    filled = cells.filter(F.col("row_num") >= FIRST_DATA_ROW).groupBy("file_id", "col_num").agg(
        F.count(F.lit(1)).alias("filled")
    )
    out = labels.join(filled, ["file_id", "col_num"], "left").withColumn("filled", F.coalesce("filled", F.lit(0)).cast("long"))
    return out.select("file_id", "col_num", "label", "filled", (F.col("filled") == 0).alias("empty"))


def duplicate_workbook_files(workbook_files: DataFrame, drive_files: DataFrame) -> DataFrame:
    """Workbooks whose bytes occur more than once, grouped by content digest (SHA-256)."""
    digests = workbook_files.select("file_id", F.sha2("content", 256).alias("digest"), F.length("content").alias("n"))
    groups = digests.groupBy("digest", "n").agg(
        F.min("file_id").alias("group_file_id"), F.count(F.lit(1)).alias("copies")
    ).filter(F.col("copies") >= 2)
    dups = digests.join(groups, ["digest", "n"])
    drive = drive_files.select("file_id", "folder_id", "file_name", "version")
    return dups.join(drive, "file_id", "left").select(
        "file_id", "group_file_id", "copies", "folder_id", "file_name", "version"
    )


def measurement_growth(workbook_files: DataFrame) -> DataFrame:
    """Per player and measure: values on the first and last measuring day and their change."""
    m = body_measurements_all_positions(workbook_files).withColumn("d", FX.parse_date(F.col("date"), ["yyyy-MM-dd"]))
    keys = ["name", "vorname", "birthday", "variable"]
    daily = m.filter(F.col("d").isNotNull()).groupBy(*keys, "d").agg(F.avg("value").alias("v"))
    out = daily.groupBy(*keys).agg(
        F.min("d").alias("first_date"),
        F.min_by("v", "d").alias("first_value"),
        F.max("d").alias("last_date"),
        F.max_by("v", "d").alias("last_value"),
        F.count(F.lit(1)).alias("dates"),
    )
    return out.select(
        *keys, "first_date", "first_value", "last_date", "last_value",
        (F.col("last_value") - F.col("first_value")).alias("change"), "dates",
    )


def measurement_median_approx(workbook_files: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median per age level (text after the last ``', '`` of team) and measure."""
    m = body_measurements_all_positions(workbook_files).withColumn("level", FX.last_token(F.col("team"), ", "))
    return m.groupBy("level", "variable").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", 0.5, accuracy).alias("median"),
    )


def measurement_percentiles(workbook_files: DataFrame) -> DataFrame:
    """Where each measurement stands among those of the same measure and age, from 0 to 100.

    ``percentile`` is the share of smaller values plus half that of equal ones, the row itself included. ``age``
    counts completed years; who is born on 29 February completes one on 1 March where there is no such day.
    Values are counted before they are put in order, so no group of peers is gathered in one task.
    """
    rows = body_measurements_all_positions(workbook_files).withColumn("date", FX.parse_date(F.col("date"), ["yyyy-MM-dd"]))
    month_day = lambda c: F.month(c) * 100 + F.dayofmonth(c)
    age = F.year("date") - F.year("birthday") - (month_day("date") < month_day("birthday")).cast("int")
    rows = rows.filter(F.col("date") >= F.col("birthday")).withColumn("age", age)
    equal = rows.groupBy("variable", "age", "value").agg(F.count(F.lit(1)).alias("equal"))
    up_to = running_total(equal, ["variable", "age"], ["value"], "equal", "up_to")
    peers = equal.groupBy("variable", "age").agg(F.sum("equal").alias("peers"))
    placed = up_to.join(peers, ["variable", "age"]).withColumn("percentile", 100 * (F.col("up_to") - F.col("equal") / 2) / F.col("peers"))
    return rows.join(placed, ["variable", "age", "value"]).select(*MEASUREMENT_COLUMNS, "age", "peers", "percentile")
