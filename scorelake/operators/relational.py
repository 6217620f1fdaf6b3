"""Joins, de-duplication, ordinals, limits and unions.

Ordering ("first", "latest") always comes from explicit ordinal columns, never from the
physical order of a DataFrame. Keep-first style operators use ``min_by``/``max_by``
aggregates, which combine partially before the shuffle, so a hot key costs one small
partial row per map task instead of a whole group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows up to which a side is broadcast after its size has been counted.
BROADCAST_MAX_ROWS = 1_000_000


def join_checked(
    left: DataFrame,
    right: DataFrame,
    on,
    how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join, broadcasting ``right`` only when a count shows it is small enough.

    Above the bound the join is a sort-merge join (with adaptive skew handling). ``left`` is
    never broadcast: it is the wide side, and size estimates from compressed files can be far
    below its real size (page html compresses very well).
    """
    if how in ("inner", "left", "left_outer", "left_semi", "left_anti", "semi", "anti"):
        # materialise the small side once in the shared checkpoint folder, so that the size
        # check and the join read it instead of recomputing its plan twice
        from scorelake.session import work_root

        work_root(right.sparkSession)
        right = right.checkpoint()
        if right.count() <= max_rows:
            return left.join(F.broadcast(right), on, how)
    return left.hint("merge").join(right, on, how)


def anti_join(new: DataFrame, stored: DataFrame, keys: Sequence[str] | str, null_aware: bool = False) -> DataFrame:
    """Rows of ``new`` whose key is not in ``stored``.

    ``null_aware=True`` reproduces ``NOT IN``: one NULL stored key blocks every row, and a
    NULL incoming key passes only when ``stored`` is empty. Planned as a hash anti join plus a
    one-row aggregate of the stored keys, never as a nested-loop join.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    out = new.join(stored.select(*keys).dropna(), keys, "left_anti")
    if not null_aware:
        return out
    # one row of two numbers decides how NULLs behave
    flags = stored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys]), 1)).alias("nulls"),
    ).first()
    if flags["nulls"] > 0:
        return out.limit(0)
    if flags["n"] == 0:
        return out
    return out.filter(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))


def missing_in_any(keys: DataFrame, a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """Keys missing from ``a`` or from ``b``: anti join against keys present in both."""
    both = a.select(key).distinct().join(b.select(key).distinct(), key, "left_semi")
    return keys.join(both, key, "left_anti")


def left_self_join(df: DataFrame, keys: Sequence[str], left_filter: Column, right_filter: Column, right_cols: dict[str, str]) -> DataFrame:
    """Each row matching ``left_filter`` with every row matching ``right_filter`` on ``keys``.

    ``right_cols`` maps right-side column names to output names. NULL keys do not match.
    """
    right = df.filter(right_filter).select(*keys, *[F.col(f"`{c}`").alias(o) for c, o in right_cols.items()])
    return df.filter(left_filter).join(right, list(keys), "left")


def inner_merge(left: DataFrame, right: DataFrame, keys: Sequence[str], suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Inner join where NULL keys match each other; clashing non-key names get suffixes."""
    clash = (set(left.columns) & set(right.columns)) - set(keys)
    lft = left.select(*[F.col(f"`{c}`").alias(c + suffixes[0] if c in clash else c) for c in left.columns])
    rgt = right.select(*[F.col(f"`{c}`").alias(("__r_" + c) if c in keys else (c + suffixes[1] if c in clash else c)) for c in right.columns])
    cond = reduce(lambda a, b: a & b, [lft[k].eqNullSafe(rgt["__r_" + k]) for k in keys])
    return lft.join(rgt, cond, "inner").drop(*["__r_" + k for k in keys])


def align_by_ordinal(left: DataFrame, right: DataFrame, ordinal: str) -> DataFrame:
    """Put two frames side by side by a shared row ordinal."""
    return left.join(right, ordinal, "full")


def first_last_non_null(df: DataFrame, group: Sequence[str], ordinal: str, columns: Sequence[str], last: bool = False) -> DataFrame:
    """Per group, each column's first (or last) non-NULL value by ``ordinal``."""
    pick = F.max_by if last else F.min_by
    aggs = [pick(F.col(f"`{c}`"), F.when(F.col(f"`{c}`").isNotNull(), F.col(ordinal))).alias(c) for c in columns]
    return df.groupBy(*group).agg(*aggs)


def dedupe_keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep the first row per key by an explicit order (a ``min_by`` over a struct)."""
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    others = [c for c in df.columns if c not in keys]
    picked = F.min_by(F.struct(*[F.col(f"`{c}`") for c in others]), F.struct(*order_cols)).alias("__row")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col("__row")[c].alias(c) for c in others])


def running_total(
    df: DataFrame, group: Sequence[str], order: Sequence[str], value: Column | str, name: str = "running"
) -> DataFrame:
    """Cumulative sum of ``value`` within each group in ``order`` (current row included).

    A plain running-sum window sorts each group in one task, which breaks down when one group
    holds a large share of all rows (or when there is no group at all). Here rows are
    range-partitioned on ``(group, order)``; every partition sums locally, per-partition totals
    give each group's offsets (a table of at most groups x partitions rows), and a join adds
    them back.
    """
    from scorelake.session import work_root

    group, order = list(group), list(order)
    v = F.col(value) if isinstance(value, str) else value
    # the partition id is materialised (checkpointed): the rows are read twice below, and a
    # second range partitioning could sample different bounds and put a row elsewhere
    work_root(df.sparkSession)
    ranged = df.repartitionByRange(*group, *order).withColumn("__pid", F.spark_partition_id()).withColumn("__v", v).checkpoint()
    local_w = Window.partitionBy("__pid", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = ranged.withColumn("__local", F.sum("__v").over(local_w))
    totals = summed.groupBy(*group, "__pid").agg(F.sum("__v").alias("__n"))
    off_w = (Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))).orderBy("__pid").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.withColumn("__off", F.coalesce(F.sum("__n").over(off_w), F.lit(0))).drop("__n")
    offsets = offsets.select(F.col("__off"), *[F.col(f"`{c}`").alias(f"__g{i}") for i, c in enumerate([*group, "__pid"])])
    same = reduce(lambda a, b: a & b, [F.col(f"`{c}`").eqNullSafe(F.col(f"__g{i}")) for i, c in enumerate([*group, "__pid"])])
    return (
        summed.join(offsets, same)
        .drop(*[f"__g{i}" for i in range(len(group) + 1)])
        .withColumn(name, F.col("__off") + F.col("__local"))
        .drop("__pid", "__local", "__off", "__v")
    )


def ordinals_within(df: DataFrame, group: Sequence[str], order: Sequence[str], name: str = "pos") -> DataFrame:
    """0-based position of each row within its group by ``order``, without a per-group task."""
    return running_total(df, group, order, F.lit(1), name).withColumn(name, (F.col(name) - 1).cast("long"))


def limit(df: DataFrame, n: int, order: Sequence[Column | str]) -> DataFrame:
    """The first ``n`` rows by an explicit order (planned as a top-k, not a full sort)."""
    return df.orderBy(*order).limit(n)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack by position, keeping duplicates."""
    return reduce(DataFrame.union, frames)
