"""Near-duplicate documents: SimHash fingerprints linked by meeting in the middle.

Two fingerprints within two bits have a common neighbour within one bit of each. So every fingerprint
emits its 65 variants with at most one bit changed, and those that emit the same variant are near. For
three bits, half the radius is one and a half: the odd bit is absorbed by leaving out a block of bits, one
of three in turn, from the variants. Those that meet there may be near. To tell, some of them emit variants
with two changed bits, which the others reach with one. Fingerprints are never compared in pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorelake.llm.common import free_name, stored
from scorelake.llm.wordhash import text_batches, words_of_texts, xxh64

SHINGLE = 3
BITS = 64
#: The blocks of bits of which variants leave out one. More blocks make fewer strangers meet, and more variants.
BLOCKS = 3


def fingerprints(texts: list[bytes | None], shingle: int = SHINGLE) -> np.ndarray:
    """SimHash of every UTF-8 text, in which A to Z count as lower case.

    A bit is set if it is set in more than half of the XXH64 values (seed 42) of the text's shingles:
    ``shingle`` consecutive words joined by spaces, repeats included, or all words if there are fewer. A
    text without words has fingerprint zero.
    """
    parts = []
    for batch in text_batches(texts):
        words = words_of_texts([t.lower() for t in batch])
        counts = np.diff(words.first)
        shingles = np.where(counts > 0, np.maximum(1, counts - shingle + 1), 0)
        begins = np.cumsum(shingles) - shingles
        first = np.repeat(words.first[:-1] - begins, shingles) + np.arange(shingles.sum())
        last = first + np.repeat(np.minimum(shingle, counts), shingles)
        hashes = xxh64(words.buffer, words.starts[first], words.starts[last] - 1 - words.starts[first])
        out = np.zeros((len(batch), BITS), dtype=bool)
        for i, (at, n) in enumerate(zip(begins.tolist(), shingles.tolist(), strict=True)):
            out[i] = _bit_counts(hashes[at : at + n]) * 2 > n
        parts.append(np.packbits(out, axis=1, bitorder="little").view("<u8").ravel())
    return np.concatenate(parts) if parts else np.zeros(0, dtype=np.uint64)


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    whole = len(bits) - len(bits) % 255  # a byte holds the sum of 255 rows
    sums = bits[:whole].reshape(-1, 255, BITS).sum(axis=1, dtype=np.uint8)
    return sums.sum(axis=0, dtype=np.int64) + bits[whole:].sum(axis=0, dtype=np.int64)


def with_fingerprints(docs: DataFrame, into: str, shingle: int = SHINGLE) -> DataFrame:
    """Every row with the fingerprint of its text, as a long with the same bits."""
    text_at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = fingerprints([t.as_py() for t in batch.column(text_at).cast(pa.binary())], shingle)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found.view(np.int64))], [*batch.schema.names, into])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(into, T.LongType())]))


def _as_long(bits: int) -> Column:
    return F.lit(bits - (1 << BITS) if bits >> (BITS - 1) else bits).cast("long")


def _variants(value: Column, left_out: range = range(0)) -> Column:
    """The value without some bits, as it is and with each other bit changed."""
    bits = [b for b in range(BITS) if b not in left_out]
    masks = F.array(*[_as_long(m) for m in (0, *(1 << b for b in bits))])
    kept = value.bitwiseAND(_as_long(sum(1 << b for b in bits)))
    return F.transform(masks, lambda mask: kept.bitwiseXOR(mask))


def _two_changed(value: Column) -> Column:
    """The value with each two bits of the same half changed. Of any three bits, two are in the same half."""
    masks = F.array(*[_as_long(1 << a | 1 << b) for b in range(BITS) for a in range(b // (BITS // 2) * (BITS // 2), b)])
    return F.transform(masks, lambda mask: value.bitwiseXOR(mask))


def _are_stars(edges: DataFrame) -> bool:
    """Whether every larger end ``a`` of the distinct edges has one edge, and is nobody's smaller end ``b``."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(edges.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).filter("up > 0 and up + down > 1").isEmpty()


def connected(links: DataFrame) -> DataFrame:
    """The smallest member of the component of every node in ``links`` (columns ``a``, ``b``): ``node, root``.

    Each round links the larger neighbours of a node, and the node itself, to its smallest neighbour, then
    the same for the smaller neighbours, until all links are stars around the smallest member. A node's
    neighbours are never gathered: only their minimum is.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct())
    while not _are_stars(edges):
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.filter("a != m").select("a", F.col("m").alias("b")))
        large = stored(large.distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
        edges = stored(small.filter("a != b").distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def near_classes(prints: DataFrame) -> DataFrame:
    """The class of every distinct fingerprint in ``prints`` (column ``f``): ``f, class``.

    Fingerprints are in one class if links of three or fewer differing bits lead from one to the other.
    """
    # at most 65 fingerprints emit a variant, and all of them are within two bits: link them to the smallest
    met = Window.partitionBy("v")
    variants = prints.select("f", F.explode(_variants(F.col("f"))).alias("v"))
    two = connected(variants.withColumn("b", F.min("f").over(met)).filter("f != b").select(F.col("f").alias("a"), "b"))
    classes = stored(prints.join(two, prints["f"] == two["node"], "left").select("f", F.coalesce("root", "f").alias("c")))

    # three bits: only meetings of different classes still need a link
    blocks = [range(i * BITS // BLOCKS, (i + 1) * BITS // BLOCKS) for i in range(BLOCKS)]
    tagged = F.array(*[F.struct(F.lit(block.start).alias("block"), _variants(F.col("f"), block).alias("all")) for block in blocks])
    keys = F.flatten(F.transform(tagged, lambda t: F.transform(t["all"], lambda v: F.xxhash64(t["block"], v))))
    emitted = prints.select("f", F.explode(keys).alias("v"))
    shared = emitted.withColumn("low", F.min("f").over(met)).withColumn("high", F.max("f").over(met)).filter("low != high").select("f", "v")
    shared = stored(shared.join(classes, "f"))
    sizes = shared.groupBy("v", "c").count().groupBy("v")
    mixed = sizes.agg(F.max(F.struct("count", "c")).alias("most"), F.count("*").alias("classes")).filter("classes > 1")
    # of two classes that meet, one at least is not the largest there: it emits the many variants
    meeting = stored(shared.join(mixed, "v").groupBy("f", "c").agg(F.max(F.col("c") != F.col("most.c")).alias("smaller")))
    # all that emit a variant with at most one changed bit are within two bits, so of one class
    around = meeting.select("c", F.explode(_variants(F.col("f"))).alias("v")).groupBy("v").agg(F.min("c").alias("b"))
    beyond = meeting.filter("smaller").select(F.col("c").alias("a"), F.explode(_two_changed(F.col("f"))).alias("v"))
    three = connected(beyond.join(around, "v").select("a", "b"))
    return classes.join(three, classes["c"] == three["node"], "left").select("f", F.coalesce("root", "c").alias("class"))


def with_components(prints: DataFrame, own: str, into: str) -> DataFrame:
    """Every row, which has its fingerprint in ``own``, with the struct column ``into`` of ``mark_near_copies``."""
    ids = stored(prints.groupBy(F.col(own).alias("f")).agg(F.min("doc_id").alias("least")))
    classes = ids.join(near_classes(ids.select("f")), "f")
    smallest = classes.groupBy("class").agg(F.min("least").alias("component_id"))
    f, found = free_name([*prints.columns, into], "f"), free_name([*prints.columns, into], "found")
    marks = F.struct(F.lpad(F.lower(F.hex("f")), 16, "0").alias("fingerprint"), "component_id", F.col("class"))
    table = classes.join(smallest, "class").select(F.col("f").alias(f), marks.alias(found))
    return prints.join(table, F.col(own) == F.col(f)).withColumn(into, F.col(found)).drop(f, found)


def mark_near_copies(docs: DataFrame, into: str = "near", shingle: int = SHINGLE) -> DataFrame:
    """Every row with a struct column ``into``: ``fingerprint`` (16 hex digits), ``component_id`` and ``class``.

    Documents are linked if their fingerprints differ in three or fewer bits; ``component_id`` is the
    smallest ``doc_id`` that links lead to, null if no document there has an id, and ``class`` the smallest
    fingerprint there. Texts without words are linked like any others. ``into`` must not name a column of
    ``docs``.
    """
    own = free_name([*docs.columns, into], "own")
    return with_components(with_fingerprints(docs, own, shingle), own, into).select(*docs.columns, into)


def drop_near_copies(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """One document of each component, with the columns of ``docs``: the one with the smallest id.

    Rows that tie, or a component without ids, keep the row whose fingerprint and text digest are smallest;
    of rows that are equal in these too, one stays.
    """
    near, own, digest, copy, first = (free_name(docs.columns, n) for n in ("near", "own", "digest", "copy", "first"))
    marked = with_fingerprints(docs, own, shingle).withColumn(digest, F.xxhash64("text"))
    rank = F.struct(F.col("doc_id").isNull().alias("none"), F.col("doc_id").alias("id"), F.col(own).alias("f"), F.col(digest).alias("t"))
    grouped = with_components(stored(marked.select("doc_id", own, digest)), own, near).groupBy(f"{near}.class")
    stay = grouped.agg(F.min(rank).alias(first)).select(first)
    same = [F.col("doc_id").eqNullSafe(F.col(f"{first}.id")), F.col(own) == F.col(f"{first}.f"), F.col(digest) == F.col(f"{first}.t")]
    equal = Window.partitionBy("doc_id", own, digest).orderBy(own)
    return marked.join(stay, same).withColumn(copy, F.row_number().over(equal)).filter(F.col(copy) == 1).select(*docs.columns)
