"""Removal of passages that documents with smaller ids already contain.

Most word windows occur once. A count-min sketch of all tasks' windows tells which may occur more often;
only those are grouped exactly. An estimate is never below the count, so no repeated window is lost.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorelake.llm.common import free_name, stored
from scorelake.llm.wordhash import Words, text_batches, words_of_texts, xxh64

WINDOW = 13
#: Words of the rarest part of a window, under which the sketch counts it.
PART = 7
#: Counters in each of the sketch's rows, a power of two. Beyond about as many windows' parts, more single windows pass it.
CELLS = 1 << 27
ROWS = 2
SLICE = 1 << 20
#: Windows that a task compares among themselves before it sends any.
TOGETHER = 3_000_000

MULTIPLIERS = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)]  # odd, with bits spread evenly


def _chained(hashes: np.ndarray, n: int, by: np.uint64) -> np.ndarray:
    """One hash for each ``n`` consecutive word hashes."""
    size = max(0, len(hashes) - n + 1)
    out = np.zeros(size, dtype=np.uint64)
    for i in range(n):
        out *= by
        out += hashes[i : i + size]
    return out


class Windows:
    """The windows of a batch of texts: where each starts and which part of it is counted in the sketch."""

    def __init__(self, texts: list[bytes], window: int, part: int):
        words: Words = words_of_texts(texts)
        self.first = words.first
        self.hashes = xxh64(words.buffer, words.starts[:-1], np.diff(words.starts) - 1)
        counts = np.maximum(0, np.diff(words.first) - window + 1)
        begins = np.cumsum(counts) - counts
        self.text = np.repeat(np.arange(len(texts)), counts)
        self.word = np.repeat(words.first[:-1] - begins, counts) + np.arange(counts.sum())
        parts = _chained(self.hashes, part, MULTIPLIERS[0])
        size = max(0, len(self.hashes) - window + 1)
        least = parts[:size].copy()
        for i in range(1, window - part + 1):
            np.minimum(least, parts[i : i + size], out=least)
        self.part = least[self.word]
        self.window = window

    def identities(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A 64-bit and a 32-bit hash of the chosen windows, independent of each other."""
        long = _chained(self.hashes, self.window, MULTIPLIERS[1])[self.word[chosen]]
        other = _chained(self.hashes ^ (self.hashes >> np.uint64(31)), self.window, MULTIPLIERS[0])[self.word[chosen]]
        return long, (other >> np.uint64(32)).astype(np.uint32)


def _cells(parts: np.ndarray, row: int, cells: int) -> np.ndarray:
    mixed = (parts ^ (parts >> np.uint64(32))) * MULTIPLIERS[row]
    return (mixed >> np.uint64(65 - cells.bit_length())).astype(np.int64)


def _counted(docs: pa.RecordBatch, window: int, part: int) -> Iterator[np.ndarray]:
    """The counted parts of a batch's windows, once for each run of windows that share one."""
    for texts in text_batches(t.as_py() for t in docs.column(0)):
        w = Windows(texts, window, part)
        if len(w.part):
            yield w.part[np.concatenate(([True], (w.part[1:] != w.part[:-1]) | (w.text[1:] != w.text[:-1])))]


def repeated_parts(docs: DataFrame, window: int = WINDOW, part: int = PART, cells: int = CELLS) -> list[bytes]:
    """The merged sketch of ``docs.text``: for each row, a bit per counter that says whether it is above one.

    Every task counts into a sketch of its own and sends it in slices; slices are added up where they meet.
    """

    slice_size = min(SLICE, cells)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted = [parts for batch in batches for parts in _counted(batch, window, part)]  # a fraction of the text's size
        for row in range(ROWS):
            sketch = np.zeros(cells, dtype=np.uint8)
            for parts in counted:
                hit = np.sort(_cells(parts, row, cells))
                again = hit[1:][hit[1:] == hit[:-1]]
                sketch[hit] = np.minimum(sketch[hit] + 1, 2)
                sketch[again] = 2
            for at in range(0, cells, slice_size):
                one = sketch[at : at + slice_size]
                if one.any():
                    bits = np.concatenate((np.packbits(one > 0), np.packbits(one > 1)))
                    yield pa.RecordBatch.from_arrays([pa.array([(row * cells + at) // slice_size]), pa.array([zlib.compress(bits, 1)])], ["slice", "bits"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, bits in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                new = np.frombuffer(zlib.decompress(bits), dtype=np.uint8).reshape(2, -1)
                old = sums.setdefault(number, np.zeros_like(new))
                old[1] |= new[1] | (old[0] & new[0])
                old[0] |= new[0]
        for number, (_, above) in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([above.tobytes()])], ["slice", "bits"])

    schema = "slice long, bits binary"
    merged = docs.select(F.col("text").cast("binary")).mapInArrow(count, schema).repartition("slice").mapInArrow(add, schema)
    slices = cells // slice_size
    rows = [np.zeros((slices, slice_size // 8), dtype=np.uint8) for _ in range(ROWS)]
    for number, bits in merged.toLocalIterator():  # ROWS * cells bits in all, whatever the input
        rows[number // slices][number % slices] = np.frombuffer(bits, dtype=np.uint8)
    return [r.tobytes() for r in rows]


def _may_repeat(w: Windows, sketch: list[np.ndarray]) -> np.ndarray:
    passed = np.ones(len(w.part), dtype=bool)
    for row, bits in enumerate(sketch):
        hit = _cells(w.part, row, 8 * len(bits))
        passed &= (bits[hit >> 3] >> (7 - (hit & 7)).astype(np.uint8) & 1).astype(bool)
    return passed


def _runs(words: np.ndarray, window: int) -> np.ndarray:
    """Sorted window starts as pairs: the first word and the one after the last of every covered stretch."""
    cut = np.flatnonzero(np.diff(words) > window) + 1
    return np.stack((words[np.concatenate(([0], cut))], words[np.concatenate((cut - 1, [len(words) - 1]))] + window), axis=1)


def _settled(found: list[tuple[np.ndarray, ...]], window: int) -> pa.RecordBatch:
    """What a task knows of windows that it holds together.

    A window that a smaller id of the same task has is repeated for certain: those go out as stretches of
    words. Of each distinct window, only the rows of the smallest id are left to compare with other tasks.
    """
    long, short, doc, digest, word = (np.concatenate(c) for c in zip(*found, strict=True))
    order = np.lexsort((doc, short, long))
    long, short, doc, digest, word = (c[order] for c in (long, short, doc, digest, word))
    new = np.concatenate(([True], (long[1:] != long[:-1]) | (short[1:] != short[:-1])))
    least = doc[np.flatnonzero(new)][np.cumsum(new) - 1]
    later = doc > least
    order = np.lexsort((word[later], digest[later], doc[later]))
    own, text, at = doc[later][order], digest[later][order], word[later][order]
    edges = np.flatnonzero(np.concatenate(([True], (own[1:] != own[:-1]) | (text[1:] != text[:-1]), [True]))) if len(own) else np.zeros(1, int)
    stretches = [_runs(at[a:b], window).astype("<i4").tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]
    heads, sent = edges[:-1], ~later
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.concatenate((long[sent].view(np.int64), own[heads] * 31 + text[heads]))),
            pa.array(np.concatenate((short[sent].view(np.int32), np.zeros(len(heads), dtype=np.int32)))),
            pa.array(np.concatenate((doc[sent], own[heads]))),
            pa.array(np.concatenate((digest[sent], text[heads])).astype(np.int32)),
            pa.array(np.concatenate((word[sent], np.full(len(heads), -1))).astype(np.int32)),
            pa.array([None] * int(sent.sum()) + stretches, pa.binary()),
        ],
        ["long", "short", "doc", "digest", "word", "stretches"],
    )


def cut_repeated_passages(docs: DataFrame, window: int = WINDOW, part: int = PART, cells: int = CELLS, together: int = TOGETHER) -> DataFrame:
    """Every row with ``n_words``, ``n_removed`` and ``kept``, the text's remaining words joined by spaces.

    Words are runs of characters other than ASCII white space. A word goes if it lies in ``window``
    consecutive words that also start in a document with a smaller ``doc_id``, judged on the input texts.
    Rows that share an id do not affect each other, and a row without an id counts as later than all with
    one. Null and empty texts have no words. The three columns must not exist in ``docs``.

    Windows are compared by 96 bits of hash. A frequent window costs a row per task, not one per document.
    """
    spark = docs.sparkSession
    last = np.iinfo(np.int64).max
    key, digest = free_name(docs.columns, "key"), free_name(docs.columns, "digest")
    keyed = docs.withColumn(key, F.coalesce(F.col("doc_id").cast("long"), F.lit(int(last))))
    shared = not keyed.groupBy(key).count().filter("count > 1").isEmpty()  # then the text tells such rows apart
    keyed = keyed.withColumn(digest, F.hash("text") if shared else F.lit(0))
    sketch = spark.sparkContext.broadcast(repeated_parts(docs, window, part, cells))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = [np.frombuffer(row, dtype=np.uint8) for row in sketch.value]
        found, size = [], 0
        for batch in batches:
            ids, digests, at = batch.column(1).to_numpy(), batch.column(2).to_numpy().astype(np.int64), 0
            for texts in text_batches(t.as_py() for t in batch.column(0)):
                w = Windows(texts, window, part)
                chosen = np.flatnonzero(_may_repeat(w, bits))
                text = w.text[chosen]
                if len(chosen):
                    found.append((*w.identities(chosen), ids[at + text], digests[at + text], w.word[chosen] - w.first[text]))
                at += len(texts)
                size += len(chosen)
                if size >= together:
                    yield _settled(found, window)
                    found, size = [], 0
        if found:
            yield _settled(found, window)

    schema = "long long, short int, doc long, digest int, word int, stretches binary"
    rows = keyed.select(F.col("text").cast("binary"), key, digest).mapInArrow(candidates, schema)
    equal = Window.partitionBy("long", "short")
    least = F.min(F.when(F.col("stretches").isNull(), F.col("doc"))).over(equal)
    repeated = rows.withColumn("least", least).filter(F.col("stretches").isNotNull() | (F.col("doc") > F.col("least")))
    words = repeated.groupBy("doc", "digest").agg(F.collect_list(F.when(F.col("word") >= 0, F.col("word"))).alias("words"), F.collect_list("stretches").alias("stretches"))
    found, starts = free_name(docs.columns, "stretches"), free_name(docs.columns, "words")
    words = words.select(F.col("doc").alias(f"{key}_"), F.col("digest").alias(f"{digest}_"), F.col("words").alias(starts), F.col("stretches").alias(found))
    joined = keyed.join(words, [F.col(key) == F.col(f"{key}_"), F.col(digest) == F.col(f"{digest}_")], "left").select(*docs.columns, starts, found)
    names = docs.columns
    text_at, width = names.index("text"), len(names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [_cut(*row, window) for row in zip(*(batch.column(i).to_pylist() for i in (text_at, width, width + 1)), strict=True)]
            columns = [pa.array(c, k) for c, k in zip(zip(*out, strict=True), (pa.int64(), pa.int64(), pa.string()), strict=True)] if out else [pa.array([], k) for k in (pa.int64(), pa.int64(), pa.string())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:width], *columns], [*names, "n_words", "n_removed", "kept"])

    more = [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("kept", T.StringType())]
    return joined.mapInArrow(cut, T.StructType([*docs.schema.fields, *more]))


def _cut(text: str | None, starts: Iterable[int] | None, stretches: list[bytes] | None, window: int) -> tuple[int, int, str]:
    words = (text or "").encode("utf-8", "replace").split()
    if not starts and not stretches:
        return len(words), 0, b" ".join(words).decode()
    change = np.zeros(len(words) + 1, dtype=np.int64)
    at = np.array(starts or [], dtype=np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + window, -1)
    for pairs in stretches or []:
        ends = np.frombuffer(pairs, dtype="<i4").reshape(-1, 2)
        np.add.at(change, ends[:, 0], 1)
        np.add.at(change, ends[:, 1], -1)
    stays = np.cumsum(change[:-1]) == 0
    return len(words), int((~stays).sum()), b" ".join([w for w, s in zip(words, stays.tolist(), strict=True) if s]).decode()
