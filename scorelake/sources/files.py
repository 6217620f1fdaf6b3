"""File listings of a folder tree, read by Spark without opening file contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def file_listing(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """``(path, file_name, length, modified_at)`` of every file under ``root``.

    Uses the ``binaryFile`` source with only metadata columns selected, so contents are not read.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(root)
    return df.select(
        "path",
        F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
        "length",
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
    )
