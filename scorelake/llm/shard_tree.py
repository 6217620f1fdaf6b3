"""Placement of rows on shards by weighted hash draws down a tree of regions, racks and shards.

Every row draws, at each level, one number per child from a hash of its key and the child's name,
``-ln(u) / weight``; the smallest draw wins. A child therefore receives rows in proportion to its
weight, and a change of one child's weight moves rows only between that child and its siblings.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorelake.llm.common import free_name, stored

#: Rows of one shard that are numbered together.
NUMBERED_TOGETHER = 1 << 16


@dataclass(frozen=True)
class Shard:
    """A shard with its place in the tree and its share of the rows."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def regular_tree(shards: int, racks: int = 2, shards_per_rack: int = 4) -> list[Shard]:
    """``shards`` equal shards, filled up rack by rack and region by region."""
    per_region = racks * shards_per_rack
    return [Shard(i, f"region{i // per_region}", f"rack{i % per_region // shards_per_rack}") for i in range(shards)]


def with_new_region(tree: Sequence[Shard], weight: float = 1.0) -> list[Shard]:
    """One more shard, alone in a region of its own.

    The region draws are the only ones that change, so rows move to the new shard and nowhere else.
    A shard added to an existing region would also stir the rows inside that region.
    """
    number = max((s.number for s in tree), default=-1) + 1
    return [*tree, Shard(number, f"region-of-{number}", "rack0", weight)]


def _draw(key: Column, names: Sequence[str], weights: Sequence[float]) -> Column:
    """Position of the child with the smallest weighted draw."""
    children = F.array(*[F.struct(F.lit(n).alias("name"), F.lit(float(w)).alias("weight"), F.lit(i).alias("at")) for i, (n, w) in enumerate(zip(names, weights, strict=True))])

    def score(child: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-F.ln(uniform) / child["weight"]).alias("score"), child["at"].alias("at"))

    return F.array_min(F.transform(children, score))["at"]


def shard_of(key: Column, tree: Sequence[Shard]) -> Column:
    """The number of the shard on which a key lives. Rows with a null key all live on one shard.

    Shards without weight take no rows. The expression depends on the key and the tree alone.
    """
    live = [s for s in tree if s.weight > 0]
    if not live:
        raise ValueError("the tree has no shard with a positive weight")

    def descend(path: str, shards: list[Shard], levels: list[str]) -> Column:
        if not levels:
            names = [f"{path}/{s.number}" for s in shards]
            numbers = F.array(*[F.lit(s.number) for s in shards])
            return numbers[_draw(key, names, [s.weight for s in shards])] if len(shards) > 1 else F.lit(shards[0].number)
        groups: dict[str, list[Shard]] = {}
        for s in shards:
            groups.setdefault(getattr(s, levels[0]), []).append(s)
        below = [descend(f"{path}/{name}", group, levels[1:]) for name, group in groups.items()]
        if len(below) == 1:
            return below[0]
        drawn = _draw(key, [f"{path}/{name}" for name in groups], [sum(s.weight for s in g) for g in groups.values()])
        out = F.when(drawn == 0, below[0])
        for i, column in enumerate(below[1:], 1):
            out = out.when(drawn == i, column)
        return out

    return descend("", live, ["region", "rack"]).cast("int")


def number_in_shard(placed: DataFrame, shard: str, order: str, name: str = "slot") -> DataFrame:
    """Number the rows of every shard from 0 without gaps.

    A shard may hold a large part of the table, so its rows are numbered in chunks of bounded size;
    the chunks' row counts, a few numbers per chunk, give each chunk its first number. The rows are
    stored once, since the chunks follow their stored order.
    """
    chunk, count, first, place = (free_name([*placed.columns, name], c) for c in ("chunk", "in_chunk", "first", "place"))
    rows = stored(placed).withColumn(place, F.monotonically_increasing_id())
    rows = rows.withColumn(chunk, F.floor(F.col(place) / NUMBERED_TOGETHER))
    sizes = rows.groupBy(shard, chunk).agg(F.count(F.lit(1)).alias(count))
    before = Window.partitionBy(shard).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(F.col(shard), F.col(chunk), F.coalesce(F.sum(count).over(before), F.lit(0)).alias(first))
    within = F.row_number().over(Window.partitionBy(shard, chunk).orderBy(order, place)) - 1
    return rows.withColumn(name, within).join(starts, [shard, chunk]).withColumn(name, F.col(first) + F.col(name)).select(*placed.columns, name)


def place_documents(docs: DataFrame, tree: Sequence[Shard], grown: Sequence[Shard]) -> DataFrame:
    """Shard, size and place in the shard of every document, and its shard in the ``grown`` tree.

    Returns ``doc_id, size, text_crc32, shard, slot, grown_shard``; ``size`` is the text's UTF-8 bytes
    plus eight for the id. A null text has no bytes. Repeated rows keep one slot each.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = docs.select(
        "doc_id",
        (F.octet_length(text).cast("long") + 8).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        shard_of(F.col("doc_id"), tree).alias("shard"),
        shard_of(F.col("doc_id"), grown).alias("grown_shard"),
    )
    return number_in_shard(placed, "shard", "doc_id").select("doc_id", "size", "text_crc32", "shard", "slot", "grown_shard")
