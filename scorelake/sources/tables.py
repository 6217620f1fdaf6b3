"""Stored-table scans with declared schemas, and SQL over named frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COMPETITIONS = T.StructType(
    [
        T.StructField("competition_id", T.LongType()),
        T.StructField("history_url", T.StringType()),
        T.StructField("archive_file", T.StringType()),
        T.StructField("load_mode", T.StringType()),
        T.StructField("strip_country", T.BooleanType()),
        T.StructField("schedule_cron", T.StringType()),
        T.StructField("detail_cap", T.IntegerType()),
    ]
)

SITE_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("html", T.StringType()),
    ]
)

DRIVE_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("folder_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("modified_at", T.TimestampNTZType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("mime_type", T.StringType()),
    ]
)

EXPORT_LINES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

WORKBOOK_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

SCHEMAS = {
    "competitions": COMPETITIONS,
    "site_pages": SITE_PAGES,
    "drive_files": DRIVE_FILES,
    "export_lines": EXPORT_LINES,
    "workbook_files": WORKBOOK_FILES,
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``<root>/<name>.parquet`` with its declared schema (no inference, no partition typing)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


def table_scan(spark: SparkSession, path: str, columns: list[str] | None = None, fmt: str = "parquet") -> DataFrame:
    """Read a stored table whole, or only the named columns (pruned at the scan)."""
    df = spark.read.format(fmt).load(path)
    return df.select(*columns) if columns else df


def sql_over_frames(spark: SparkSession, text: str, args: dict | None = None, **frames: DataFrame) -> DataFrame:
    """Run SQL text over DataFrames named in the query, with bound parameters.

    Example: ``sql_over_frames(spark, "SELECT * FROM {f} WHERE x > :lo", {"lo": 3}, f=df)``.
    """
    return spark.sql(text, args=args, **frames)
