"""Exact de-duplication by sorting the texts themselves.

Sampled splitters range-partition the texts, an external sort puts equal texts next to each other, and
comparing neighbours in full forms the groups. All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorelake.llm.common import free_name

#: A text with more than this share of all rows is sorted in several parts.
PART_SHARE = 1 / 1000
#: Characters of a text in a splitter; the digest after them keeps splitters short and parts long shared beginnings.
HEAD = 16


def mark_copies(docs: DataFrame, keep: str = "smallest", text: Column | None = None, into: str = "copies") -> DataFrame:
    """Every row with a struct column ``into``: ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    ``text`` is the normalised text to compare, by default the text unchanged; null counts as empty.
    Of equal texts the row with the ``smallest`` or ``largest`` ``doc_id`` is kept, a row without an id
    only if no other has one, and one row of those that tie. ``into`` must not name a column of ``docs``.

    A very frequent text would fill one task. Its rows are counted beforehand, with a partial count in
    every task, and sorted in parts of about a thousandth of the table; at most a thousand texts can be
    so frequent, which bounds what is broadcast.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep is 'smallest' or 'largest'")
    best = F.min if keep == "smallest" else F.max
    names = [*docs.columns, into]
    body, head, sha, part, parts, known, total = (free_name(names, n) for n in ("body", "head", "sha", "part", "parts", "known_id", "known_size"))
    rows = docs.withColumn(body, F.coalesce(text if text is not None else F.col("text"), F.lit("")))
    digest = F.sha2(F.col(body).cast("binary"), 256)

    share = max(1.0, docs.count() * PART_SHARE)
    frequent = (
        rows.select(digest.alias(sha), "doc_id")
        .groupBy(sha)
        .agg(best("doc_id").alias(known), F.count(F.lit(1)).alias(total))
        .filter(F.col(total) > F.lit(max(share, 2.0)))
        .withColumn(parts, F.ceil(F.col(total) / share))
    )
    rows = (
        rows.withColumn(sha, digest)
        .join(F.broadcast(frequent), sha, "left")
        .withColumn(part, F.coalesce(F.pmod(F.xxhash64("doc_id"), F.col(parts)), F.lit(0)))
        .withColumn(head, F.substring(body, 1, HEAD))
        .repartitionByRange(head, sha, part)
    )
    equal = Window.partitionBy(head, sha, part, body)
    order = F.col("doc_id").asc_nulls_last() if keep == "smallest" else F.col("doc_id").desc_nulls_last()
    keep_id = F.when(F.col(parts).isNull(), best("doc_id").over(equal)).otherwise(F.col(known))
    size = F.when(F.col(parts).isNull(), F.count(F.lit(1)).over(equal)).otherwise(F.col(total))
    first = F.row_number().over(equal.orderBy(order)) == 1
    kept = first & F.col("doc_id").eqNullSafe(keep_id)
    marks = F.struct(keep_id.alias("keep_id"), size.alias("group_size"), kept.alias("kept"), F.col(sha).alias("text_sha256"))
    return rows.withColumn(into, marks).select(*docs.columns, into)


def drop_copies(docs: DataFrame, keep: str = "largest") -> DataFrame:
    """One row of each group of equal texts, with the columns of ``docs``."""
    marks = free_name(docs.columns, "copies")
    return mark_copies(docs, keep, into=marks).filter(F.col(marks)["kept"]).select(*docs.columns)
