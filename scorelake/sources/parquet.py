"""Parquet folders whose files do not share one schema.

``mergeSchema`` fails as soon as a column changes type between files (a repeated header row
can turn a numeric column into text). Here each file's footer is read on an executor, the
files are read once per distinct schema, columns whose types disagree become text, and the
groups are stacked by name with missing columns as NULL.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorelake.sinks.loads import path_exists


def _footer_schemas(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import pyarrow.fs as pafs
    import pyarrow.parquet as pq

    for pdf in batches:
        out = []
        for path in pdf["path"]:
            fs, inner = pafs.FileSystem.from_uri(path)
            with fs.open_input_file(inner) as fh:
                schema = pq.read_schema(fh)
            out.append(",".join(f"{f.name}:{f.type}" for f in schema))
        yield pd.DataFrame({"path": pdf["path"], "schema": out})


def file_schemas(spark: SparkSession, root: str) -> DataFrame:
    """``(path, schema)`` of every Parquet file under ``root``; footers are read by executors."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], "path string, schema string")
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .load(root)
        .select("path")
    )
    return files.mapInPandas(_footer_schemas, "path string, schema string")


def parquet_scan(spark: SparkSession, root: str, partition_columns: dict[str, T.DataType] | None = None) -> DataFrame:
    """All Parquet files under ``root`` as one frame, whatever their schemas.

    ``partition_columns`` names ``key=value`` folder levels to keep as typed columns (read
    from each file's path), e.g. ``{"snapshot": StringType()}``.
    """
    groups = file_schemas(spark, root).groupBy("schema").agg(F.collect_list("path").alias("paths")).collect()
    if not groups:
        return spark.createDataFrame([], T.StructType([]))
    frames = []
    for g in groups:
        df = spark.read.parquet(*g["paths"])
        for name, dtype in (partition_columns or {}).items():
            df = df.withColumn(
                name, F.regexp_extract(F.col("_metadata.file_path"), f"/{name}=([^/]*)/", 1).cast(dtype)
            )
        frames.append(df)
    types: dict[str, set] = {}
    for df in frames:
        for f in df.schema.fields:
            types.setdefault(f.name, set()).add(f.dataType.simpleString())
    conflicted = {n for n, ts in types.items() if len(ts) > 1}
    out = None
    for df in frames:
        df = df.select(*[F.col(f"`{c}`").cast("string").alias(c) if c in conflicted else F.col(f"`{c}`") for c in df.columns])
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    return out
