"""Wide-to-long reshaping and paired-column mirroring."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unpivot(
    df: DataFrame,
    ids: Sequence[str],
    values: Sequence[str] | None = None,
    variable: str = "variable",
    value: str = "value",
    drop_nulls: bool = False,
) -> DataFrame:
    """Turn every non-identifier column into ``(variable, value)`` rows.

    ``drop_nulls=False`` keeps NULL values (``melt``); ``True`` drops them (SQL ``UNPIVOT``).
    Value columns must share one type.
    """
    values = list(values) if values is not None else [c for c in df.columns if c not in ids]
    out = df.unpivot([F.col(f"`{c}`") for c in ids], [F.col(f"`{c}`") for c in values], variable, value)
    return out.filter(F.col(value).isNotNull()) if drop_nulls else out


def unpivot_two_level(
    df: DataFrame, level1: Column | str, level2: Column | str, cells: Column | str, first: int
) -> DataFrame:
    """Unpivot a two-level header into ``(measure_pos, category, item, value)`` rows."""
    l1 = F.col(level1) if isinstance(level1, str) else level1
    l2 = F.col(level2) if isinstance(level2, str) else level2
    cel = F.col(cells) if isinstance(cells, str) else cells
    n = F.greatest(F.size(l1), F.size(l2), F.size(cel))
    zipped = F.arrays_zip(
        F.slice(l1, first + 1, n).alias("a"), F.slice(l2, first + 1, n).alias("b"), F.slice(cel, first + 1, n).alias("v")
    )
    return (
        df.select("*", F.posexplode(zipped).alias("__p", "__z"))
        .withColumn("measure_pos", F.col("__p") + F.lit(first))
        .withColumn("category", F.col("__z.a"))
        .withColumn("item", F.col("__z.b"))
        .withColumn("value", F.col("__z.v"))
        .drop("__p", "__z")
    )


def mirror_rows(df: DataFrame, sides: Sequence[tuple[str, dict[str, Column]]], tag: str = "venue") -> DataFrame:
    """One row per side, each side given as ``(tag value, {output column: expression})``.

    All sides must produce the same columns. No shuffle: rows are expanded in place.
    """
    structs = [F.struct(F.lit(name).alias(tag), *[e.alias(k) for k, e in cols.items()]) for name, cols in sides]
    keep = [c for c in df.columns if c not in sides[0][1] and c != tag]
    return df.select(*[F.col(f"`{c}`") for c in keep], F.inline(F.array(*structs)))
