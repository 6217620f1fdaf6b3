"""Youth-club datasets from files exported to a shared drive.

Inputs: ``drive_files`` (one row per file version in a folder), ``export_lines`` (one row per
line of a CSV export) and ``workbook_files`` (XLSX content). Readers always load the current
version of each file name per folder.

Outputs: the goalkeeper roster (``keeper_dimension``), training content in long form
(``training_skills``, ``training_behaviours``), attendance per person and session, and a
calendar over the training period.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.functions import fields as FX
from scorelake.operators.relational import join_checked, left_self_join, union_all
from scorelake.sinks.loads import full_refresh, read_current
from scorelake.sources.delimited import cell_by_label, csv_sniff_scan, leading_lines, line_ordinals

ROSTER_FILE = "goalkeepers.csv"
SKILLS_FILE = "training_skills_export.csv"
ATTENDANCE_FILES = ["attendance_export.csv", "attendance_all_teams.csv"]

#: Identifier columns of the skills export (labels of its fourth line), then the first item cell.
SKILL_ID_LABELS = [
    "Player", "Team", "Training Start Datetime", "Training Team Name", "Training Text",
    "Training Unit Short Text", "Training Unit Description", "Training Unit Intensity Text",
]
SKILL_FIRST_ITEM = 8
SKILL_START_FORMAT = "MMM d, yyyy HH:mm:ss"
ATTENDANCE_START_FORMAT = "MM/dd/yyyy HH:mm"
ROSTER_BIRTH_FORMATS = ["dd.MM.yyyy", "d.M.yyyy"]
#: Behaviour recorded for build-up (``OFF``) rows, which have no behaviour columns of their own.
BUILD_UP_BEHAVIOUR = "Spielaufbau"


#: Independent SQL statement of :func:`latest_file_versions` over the ``drive_files`` table.
LATEST_FILE_VERSIONS_SQL = """
WITH ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY folder_id, file_name ORDER BY version DESC, modified_at DESC, file_id DESC) AS rn,
         count(*) OVER (PARTITION BY folder_id, file_name) AS versions
  FROM drive_files
)
SELECT folder_id, file_name, file_id, version, modified_at, size_bytes, versions
FROM ranked
WHERE rn = 1
"""


def _null_blank(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


# ----------------------------------------------------------------------------------------
# drive listing
# ----------------------------------------------------------------------------------------
def latest_file_versions(drive_files: DataFrame) -> DataFrame:
    """Per folder and exact file name, the current version readers must load, and the version count."""
    best = F.max_by(
        F.struct("file_id", "version", "modified_at", "size_bytes"),
        F.struct("version", "modified_at", "file_id"),
    ).alias("b")
    return drive_files.groupBy("folder_id", "file_name").agg(best, F.count(F.lit(1)).alias("versions")).select(
        "folder_id", "file_name", "b.file_id", "b.version", "b.modified_at", "b.size_bytes", "versions"
    )


def current_files(drive_files: DataFrame, names: list[str]) -> DataFrame:
    """``(file_id, folder_id, file_name)`` of the current version of the named files."""
    listing = latest_file_versions(drive_files.filter(F.col("file_name").isin(names)))
    return listing.select("file_id", "folder_id", "file_name")


def lines_of(export_lines: DataFrame, files: DataFrame) -> DataFrame:
    """Export lines of the chosen files (a semi join on file id)."""
    return join_checked(export_lines, files.select("file_id"), "file_id", "left_semi")


def header_rows(cells: DataFrame) -> DataFrame:
    """Data lines (after line 1) with the file's line-1 cells as ``header``."""
    header = cells.filter(F.col("line_no") == 1).select("file_id", F.col("cells").alias("header"))
    data = cells.filter(F.col("line_no") > 1)
    return join_checked(data, header, "file_id", "inner")


# ----------------------------------------------------------------------------------------
# roster
# ----------------------------------------------------------------------------------------
ROSTER_LABELS = ["Vorname", "Name", "Geburtsdatum", "Team", "Fuss", "Email"]


def keeper_dimension_from_cells(cells: DataFrame, files: DataFrame) -> DataFrame:
    """Roster rows with full name, initials and the day-first birth date."""
    rows = header_rows(cells).join(files.select("file_id", "folder_id"), "file_id")
    h, c = F.col("header"), F.col("cells")
    vals = {lab: _null_blank(cell_by_label(h, c, lab)) for lab in ROSTER_LABELS}
    return rows.select(
        "file_id",
        "folder_id",
        "line_no",
        vals["Vorname"].alias("Vorname"),
        vals["Name"].alias("Name"),
        FX.parse_date(vals["Geburtsdatum"], ROSTER_BIRTH_FORMATS).alias("Geburtsdatum"),
        vals["Team"].alias("Team"),
        vals["Fuss"].alias("Fuss"),
        vals["Email"].alias("Email"),
        FX.full_name(vals["Vorname"], vals["Name"]).alias("Player Name"),
        FX.initials(vals["Vorname"], vals["Name"]).alias("Initialen"),
    )


def keeper_dimension(drive_files: DataFrame, export_lines: DataFrame) -> DataFrame:
    files = current_files(drive_files, [ROSTER_FILE])
    return keeper_dimension_from_cells(csv_sniff_scan(lines_of(export_lines, files)), files)


# ----------------------------------------------------------------------------------------
# training content
# ----------------------------------------------------------------------------------------
def skill_cells_long(cells: DataFrame) -> DataFrame:
    """Unpivot a skills export: one row per data line and item cell with a value.

    Lines 2-4 in line order hold categories, item names and the identifier labels; data
    starts at line 5. ``index`` is ``item position x data lines + line position`` (0-based),
    assigned before blank cells are dropped, so one export cell keeps one index.
    """
    from scorelake.session import work_root

    # the split lines feed the header lookup, the line numbering and the data rows
    work_root(cells.sparkSession)
    cells = cells.checkpoint()
    heads = leading_lines(cells, 4)
    hdr = heads.groupBy("file_id").agg(
        F.max(F.when(F.col("line_pos") == 2, F.col("cells"))).alias("categories"),
        F.max(F.when(F.col("line_pos") == 3, F.col("cells"))).alias("items"),
        F.max(F.when(F.col("line_pos") == 4, F.col("cells"))).alias("labels"),
        F.max(F.when(F.col("line_pos") == 4, F.col("line_no"))).alias("last_header_line"),
    )
    data = join_checked(cells, hdr, "file_id", "inner").filter(F.col("line_no") > F.col("last_header_line"))
    data = line_ordinals(data, "file_id", "line_no", "row_pos")
    n_rows = data.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_rows"))
    data = join_checked(data, n_rows, "file_id", "inner")
    labels, cells_c = F.col("labels"), F.col("cells")
    ids = {lab: cell_by_label(labels, cells_c, lab) for lab in SKILL_ID_LABELS}
    width = F.greatest(F.size("categories"), F.size("items"), F.size("cells"))
    zipped = F.arrays_zip(
        F.slice("categories", SKILL_FIRST_ITEM + 1, width).alias("cat"),
        F.slice("items", SKILL_FIRST_ITEM + 1, width).alias("item"),
        F.slice("cells", SKILL_FIRST_ITEM + 1, width).alias("v"),
    )
    long = data.select(
        "file_id",
        "line_no",
        "row_pos",
        "n_rows",
        *[v.alias(k) for k, v in ids.items()],
        F.posexplode(zipped).alias("item_pos", "z"),
    )
    start = FX.parse_timestamp(F.col("Training Start Datetime"), SKILL_START_FORMAT)
    return long.select(
        (F.col("item_pos") * F.col("n_rows") + F.col("row_pos")).cast("long").alias("index"),
        "file_id",
        "line_no",
        *[F.col(f"`{k}`") for k in SKILL_ID_LABELS],
        F.col("z.cat").alias("category"),
        F.col("z.item").alias("item"),
        FX.to_int(_null_blank(F.col("z.v"))).alias("value"),
        F.to_date(start).alias("Datum"),
        FX.time_of_day(start).alias("Zeit"),
    ).filter(_null_blank(F.col("z.v")).isNotNull())


TRAINING_COLUMNS = [
    "index", "Keeper", "Datum", "Zeit", "Trainingsteam", "Titel", "Übung", "Notizen", "Intensität",
    "Kategorie", "Spielsituation", "Verhalten", "Dauer",
]

_JOIN_KEYS = ["file_id", "Player", "Training Start Datetime", "Training Unit Short Text"]


def _keys_given() -> Column:
    """Whether all join keys hold something: a blank key, like a missing one, matches nothing."""
    return reduce(lambda a, b: a & b, [F.col(k).cast("string") != "" for k in _JOIN_KEYS])



def _training_select(df: DataFrame, behaviour: Column, duration: Column, extra: list[Column] = ()) -> DataFrame:
    return df.select(
        "index",
        "file_id",
        F.col("Player").alias("Keeper"),
        "Datum",
        "Zeit",
        F.col("`Training Team Name`").alias("Trainingsteam"),
        F.col("`Training Text`").alias("Titel"),
        F.col("`Training Unit Short Text`").alias("Übung"),
        F.col("`Training Unit Description`").alias("Notizen"),
        F.col("`Training Unit Intensity Text`").alias("Intensität"),
        F.col("category").alias("Kategorie"),
        F.col("item").alias("Spielsituation"),
        behaviour.alias("Verhalten"),
        duration.alias("Dauer"),
        *extra,
    )


def training_skills_from_long(long: DataFrame) -> DataFrame:
    """Situation (``DEF``) rows with every behaviour of the same player, start and drill, plus build-up rows.

    The behaviour join is many-to-many, so one situation can repeat with several behaviours;
    the duration is the situation's own value.
    """
    joined = left_self_join(
        long,
        _JOIN_KEYS,
        F.col("category") == "DEF",
        (F.col("category") == "Verhalten") & _keys_given(),
        {"item": "__behaviour"},
    )
    defs = _training_select(joined, F.col("__behaviour"), F.col("value"))
    offs = _training_select(long.filter(F.col("category") == "OFF"), F.lit(BUILD_UP_BEHAVIOUR), F.col("value"))
    return union_all([defs, offs])


def skill_long(drive_files: DataFrame, export_lines: DataFrame) -> DataFrame:
    files = current_files(drive_files, [SKILLS_FILE])
    return skill_cells_long(csv_sniff_scan(lines_of(export_lines, files)))


def training_skills(drive_files: DataFrame, export_lines: DataFrame) -> DataFrame:
    return training_skills_from_long(skill_long(drive_files, export_lines))


def training_behaviours(drive_files: DataFrame, export_lines: DataFrame) -> DataFrame:
    """Behaviour-level variant: inner join, duration from the behaviour cell, Team kept.

    Build-up rows carry a NULL behaviour.
    """
    long = skill_long(drive_files, export_lines)
    beh = long.filter((F.col("category") == "Verhalten") & _keys_given()).select(
        *_JOIN_KEYS, F.col("item").alias("__behaviour"), F.col("value").alias("__bvalue")
    )
    defs = long.filter(F.col("category") == "DEF").join(beh, _JOIN_KEYS, "inner")
    team = F.col("Team")
    a = _training_select(defs, F.col("__behaviour"), F.col("__bvalue"), [team])
    b = _training_select(long.filter(F.col("category") == "OFF"), F.lit(None).cast("string"), F.col("value"), [team])
    return a.unionByName(b)


# ----------------------------------------------------------------------------------------
# attendance
# ----------------------------------------------------------------------------------------
ATTENDANCE_COLUMNS = [
    "file_id", "Keeper", "Position", "Team", "Stufe", "Titel", "Trainingsteam", "Datum", "Zeit",
    "Abwesenheitsgrund", "Anwesend",
]
#: Position of the unnamed presence flag (1-based).
PRESENCE_CELL = 8


def attendance_from_rows(rows: DataFrame) -> DataFrame:
    """Typed attendance from data lines carrying their file's ``header`` and ``cells``."""
    h, c = F.col("header"), F.col("cells")

    def cell(label: str) -> Column:
        return _null_blank(cell_by_label(h, c, label))

    team = cell("Team")
    start = FX.parse_timestamp(cell("Training Start Datetime"), ATTENDANCE_START_FORMAT)
    return rows.select(
        "file_id",
        cell("Person").alias("Keeper"),
        cell("Position").alias("Position"),
        team.alias("Team"),
        FX.last_token(team, ", ").alias("Stufe"),
        cell("Training Text").alias("Titel"),
        cell("Training Team").alias("Trainingsteam"),
        F.to_date(start).alias("Datum"),
        FX.time_of_day(start).alias("Zeit"),
        cell("Abscence Reason").alias("Abwesenheitsgrund"),
        FX.to_int(F.try_element_at(c, F.lit(PRESENCE_CELL))).alias("Anwesend"),
        "line_no",
    )


def attendance_rows(drive_files: DataFrame, export_lines: DataFrame) -> DataFrame:
    """Attendance rows with their ``line_no`` (for tracing and validation)."""
    files = current_files(drive_files, ATTENDANCE_FILES)
    return attendance_from_rows(header_rows(csv_sniff_scan(lines_of(export_lines, files))))


def attendance(drive_files: DataFrame, export_lines: DataFrame) -> DataFrame:
    return attendance_rows(drive_files, export_lines).select(*ATTENDANCE_COLUMNS)


def attendance_validation(drive_files: DataFrame, export_lines: DataFrame) -> DataFrame:
    """Per data line of the attendance files: ``ok``, or ``quarantined`` with the first failing check."""
    files = current_files(drive_files, ATTENDANCE_FILES)
    status = validate_attendance_rows(header_rows(csv_sniff_scan(lines_of(export_lines, files))))
    return status.select("file_id", "line_no", "status", "reason")


def validate_attendance_rows(rows: DataFrame) -> DataFrame:
    """Status and reason per attendance data line carrying ``header`` and ``cells``."""
    h, c = F.col("header"), F.col("cells")
    person = cell_by_label(h, c, "Person")
    start = cell_by_label(h, c, "Training Start Datetime")
    flag = F.try_element_at(c, F.lit(PRESENCE_CELL))
    good_start = start.rlike(r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}$") & FX.parse_timestamp(start, ATTENDANCE_START_FORMAT).isNotNull()
    reason = (
        F.when(F.size(c) != 8, F.lit("cell_count"))
        .when(F.coalesce(person, F.lit("")) == "", F.lit("missing_person"))
        .when(~F.coalesce(good_start, F.lit(False)), F.lit("bad_datetime"))
        .when(~F.coalesce(flag.isin("0", "1"), F.lit(False)), F.lit("bad_flag"))
    )
    return rows.select(
        "file_id", "line_no",
        F.when(reason.isNull(), F.lit("ok")).otherwise(F.lit("quarantined")).alias("status"),
        reason.alias("reason"),
        "cells",
    )


def youth_training_load(drive_files: DataFrame, export_lines: DataFrame, root: str) -> DataFrame:
    """Store every club's roster, training content and attendance under ``root``, each table replaced in full.

    Returns the rows stored per table and file that feeds it, 0 included. Blank lines are ignored. A load that
    fails leaves the table's last version in place.
    """
    lines = export_lines.filter(F.trim("line") != "")
    tables = {
        "goalies": ([ROSTER_FILE], keeper_dimension),
        "trainings": ([SKILLS_FILE], training_skills),
        "anwesenheiten": (ATTENDANCE_FILES, attendance),
    }
    reports = []
    for table, (names, rows_of) in tables.items():
        full_refresh(rows_of(drive_files, lines), f"{root}/{table}")
        stored = read_current(drive_files.sparkSession, f"{root}/{table}").groupBy("file_id").agg(F.count(F.lit(1)).alias("n"))
        counts = current_files(drive_files, names).join(stored, "file_id", "left")
        reports.append(counts.select(F.lit(table).alias("table_name"), "file_id", F.coalesce("n", F.lit(0)).cast("long").alias("rows")))
    return union_all(reports)


def load_validated_attendance(drive_files: DataFrame, export_lines: DataFrame, root: str) -> DataFrame:
    """Validate attendance lines, store good rows in ``<root>/attendance`` and bad lines with their
    reason in ``<root>/quarantine`` (both as full refreshes); returns the per-line statuses."""
    files = current_files(drive_files, ATTENDANCE_FILES)
    rows = header_rows(csv_sniff_scan(lines_of(export_lines, files)))
    from scorelake.session import work_root

    work_root(rows.sparkSession)
    rows = rows.checkpoint()
    status = validate_attendance_rows(rows)
    good = status.filter(F.col("status") == "ok").select("file_id", "line_no")
    full_refresh(attendance_from_rows(rows.join(good, ["file_id", "line_no"], "left_semi")).select(*ATTENDANCE_COLUMNS), f"{root}/attendance")
    full_refresh(status.filter(F.col("status") == "quarantined").select("file_id", "line_no", "reason", "cells"), f"{root}/quarantine")
    return status.select("file_id", "line_no", "status", "reason")


# ----------------------------------------------------------------------------------------
# calendar
# ----------------------------------------------------------------------------------------
CALENDAR_COLUMNS = ["date", "year", "month", "month_name", "day", "day_name", "day_number", "year_month"]


def calendar_between(bounds: DataFrame, inclusive: bool = True) -> DataFrame:
    """One row per day between ``bounds(lo, hi)`` (one row), with calendar attributes, ordered by date."""
    days = bounds.filter(F.col("lo").isNotNull() & F.col("hi").isNotNull()).select(
        F.explode(FX.date_series(F.col("lo"), F.col("hi"), inclusive)).alias("date")
    )
    parts = FX.date_parts(F.col("date"))
    return days.select("date", *[v.alias(k) for k, v in parts.items()]).orderBy("date")


def training_calendar(drive_files: DataFrame, export_lines: DataFrame) -> DataFrame:
    """One row per day from the first to the last training; every situation and build-up cell is of one."""
    cells = skill_long(drive_files, export_lines).filter(F.col("category").isin("DEF", "OFF"))
    bounds = cells.agg(F.min("Datum").alias("lo"), F.max("Datum").alias("hi"))
    return calendar_between(bounds).select(*CALENDAR_COLUMNS)
