"""Stored tables whose column types change over time.

A change is noted in a log beside the table and applied when the table is read, so stored files stay as they are
and keep the text of values that do not convert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.sinks.loads import full_refresh, read_current

LOG = "column string, type string, expression string"


def recreate_table(rows: DataFrame, root: str) -> None:
    """Replace the table at ``root``, its rows, columns and changed types."""
    full_refresh(rows, f"{root}/rows-as-stored")
    full_refresh(rows.sparkSession.createDataFrame([], LOG), f"{root}/types")


def retype_column(spark: SparkSession, root: str, column: str, expression: str, new_type: str) -> None:
    """From now on, read a stored column as what the SQL ``expression`` makes of it, or NULL.

    The expression sees the columns as stored, and replaces an earlier one of the same column.
    """
    log = read_current(spark, f"{root}/types").filter(F.col("column") != column)
    full_refresh(log.unionByName(spark.createDataFrame([(column, new_type, expression)], LOG)), f"{root}/types")


def read_table_as_typed(spark: SparkSession, root: str) -> DataFrame:
    """The table with its present types, and ``as_stored``: the text of every retyped column, also where it did not convert."""
    rows = read_current(spark, f"{root}/rows-as-stored")
    changed = {r["column"]: F.expr(r["expression"]).cast(r["type"]) for r in read_current(spark, f"{root}/types").collect()}
    texts = F.create_map(*[part for c in changed for part in (F.lit(c), F.col(f"`{c}`").cast("string"))]).cast("map<string,string>")
    return rows.select(*[changed[c].alias(c) if c in changed else F.col(f"`{c}`") for c in rows.columns], texts.alias("as_stored"))


def unconverted(spark: SparkSession, root: str, column: str) -> DataFrame:
    """The stored texts of a retyped column that did not convert, and how many rows have each."""
    text = F.col("as_stored")[column].alias("text")
    failed = read_table_as_typed(spark, root).filter(F.col(f"`{column}`").isNull() & text.isNotNull())
    return failed.groupBy(text).agg(F.count(F.lit(1)).alias("rows"))
