"""Repeated labels, columns without values, and frames without rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def dedupe_labels(labels: Sequence[str], empty: str = "Unnamed: {i}") -> list[str]:
    """Repeated labels get ``.1``, ``.2``; an empty label becomes ``Unnamed: <position>``."""
    seen: dict[str, int] = {}
    out = []
    for i, lab in enumerate(labels):
        lab = lab if lab != "" else empty.format(i=i)
        if lab in seen:
            seen[lab] += 1
            out.append(f"{lab}.{seen[lab]}")
        else:
            seen[lab] = 0
            out.append(lab)
    return out


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Remove columns that hold no value at all (one aggregation pass)."""
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(df.columns)]).first()
    keep = [c for i, c in enumerate(df.columns) if counts[f"c{i}"] > 0]
    return df.select(*[F.col(f"`{c}`") for c in keep])


def empty_with_schema(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty frame that still has every column."""
    return spark.createDataFrame([], schema)
