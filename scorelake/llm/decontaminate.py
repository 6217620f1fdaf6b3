"""Marking of documents that repeat passages of a benchmark.

The benchmark's word windows form one Aho-Corasick automaton over words; each text passes through it
once, and hits are reported as character ranges of the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorelake.llm.common import free_name, stored

#: Words of a window; a shorter item is one window.
WINDOW = 10
#: Bytes of benchmark text in one automaton, which takes about a hundred times as much memory.
AUTOMATON_BYTES = 2 << 20

#: Letters A to Z in lower case, digits and all bytes of non-ASCII characters as they are, the rest a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
ORIGINAL_WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")

HITS = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("n_hit", T.LongType()),
        T.StructField("item_ids", T.ArrayType(T.StringType())),
        T.StructField("ranges", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
    ]
)
HITS_ARROW = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("item_ids", pa.list_(pa.string())),
        ("ranges", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ]
)


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8: runs of letters, digits and non-ASCII characters, A to Z lower-cased."""
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


class WindowScanner:
    """Finds every occurrence of the items' word windows in a text."""

    def __init__(self, items: Iterable[tuple[str | None, str | None]], window: int = WINDOW):
        import ahocorasick

        self.word_ids: dict[bytes, int] = {}
        self.windows: list[tuple[int, set[str]]] = []
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
        known: dict[tuple[int, ...], int] = {}
        for item_id, text in items:
            ids = [self.word_ids.setdefault(w, len(self.word_ids) + 1) for w in words_of(text)]
            size = min(window, len(ids))
            for at in range(len(ids) - size + 1 if size else 0):
                key = tuple(ids[at : at + size])
                if key not in known:
                    known[key] = len(self.windows)
                    self.windows.append((size, set()))
                    self.automaton.add_word(key, known[key])
                if item_id is not None:
                    self.windows[known[key]][1].add(item_id)
        if known:
            self.automaton.make_automaton()

    def scan(self, text: str | None) -> dict:
        """Word and hit counts, the items found (as sorted strings) and the hit ranges in characters."""
        words = words_of(text)
        covered, items = np.zeros(len(words) + 1, dtype=np.int32), set()
        ids = tuple(map(self.word_ids.get, words, [0] * len(words))) if self.windows else ()
        for last, found in self.automaton.iter(ids) if any(ids) else ():
            size, of = self.windows[found]
            covered[last - size + 1] += 1
            covered[last + 1] -= 1
            items |= of
        hit = np.cumsum(covered[:-1]) > 0
        n_hit = int(hit.sum())
        return {"n_words": len(words), "n_hit": n_hit, "item_ids": sorted(items), "ranges": self._ranges(text, hit) if n_hit else []}

    @staticmethod
    def _ranges(text: str, hit: np.ndarray) -> list[dict]:
        edges = np.flatnonzero(np.diff(np.concatenate(([0], hit.astype(np.int8), [0]))))
        spans = [m.span() for m in ORIGINAL_WORD.finditer(text)]
        return [{"start": spans[a][0], "end": spans[b - 1][1]} for a, b in zip(edges[::2], edges[1::2], strict=True)]


def _merged(old: dict | None, new: dict) -> dict:
    """The hits of two automata on the same text: joined ranges, recounted by the caller."""
    if not old:
        return new
    spans = sorted((r["start"], r["end"]) for r in [*old["ranges"], *new["ranges"]])
    joined: list[list[int]] = []
    for start, end in spans:
        if joined and start <= joined[-1][1]:
            joined[-1][1] = max(end, joined[-1][1])
        else:
            joined.append([start, end])
    return new | {"item_ids": sorted({*old["item_ids"], *new["item_ids"]}), "ranges": [{"start": a, "end": b} for a, b in joined]}


def _blocks(items: DataFrame, limit: int) -> list[list[tuple[str | None, str | None]]]:
    """The items in blocks of at most ``limit`` bytes of text (or one item)."""
    blocks, room = [[]], limit
    for row in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        size = len((row[1] or "").encode())
        if blocks[-1] and size > room:
            blocks.append([])
            room = limit
        blocks[-1].append((row[0], row[1]))
        room -= size
    return blocks


def mark_benchmark_passages(docs: DataFrame, items: DataFrame, into: str = "hits", window: int = WINDOW, automaton_bytes: int = AUTOMATON_BYTES) -> DataFrame:
    """Every row of ``docs`` with a struct column ``into``: ``n_words``, ``n_hit``, ``item_ids``, ``ranges``.

    A word is hit if it lies in an occurrence of ``window`` consecutive words of an item, or of the whole
    item if that has fewer. ``ranges`` are the hit passages as character offsets (end exclusive) of the
    original text, ``item_ids`` the items found, as sorted strings. Null and empty texts have no words, an
    item without words is never found, and one without an id hits words but is not listed. ``into`` must not
    name a column of ``docs``.

    A benchmark of more than ``automaton_bytes`` is scanned for in several passes over stored rows, one
    automaton each, so that memory stays bounded.
    """
    names = docs.columns
    earlier = free_name([*names, into], "earlier")
    blocks = _blocks(items, automaton_bytes)
    out = docs
    for number, block in enumerate(blocks):
        out = _scan(stored(out).withColumnRenamed(into, earlier) if number else out, block, window, into, earlier)
    return out


def _scan(docs: DataFrame, block: list, window: int, into: str, earlier: str) -> DataFrame:
    passed = [f for f in docs.schema.fields if f.name != earlier]
    text_at = docs.columns.index("text")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = WindowScanner(block, window)
        for batch in batches:
            texts = batch.column(text_at)
            before = batch.column(len(passed)).to_pylist() if batch.num_columns > len(passed) else None
            found = []
            for i, text in enumerate(texts):
                text = text.as_py()
                hits = scanner.scan(text)
                if before:
                    hits = _merged(before[i], hits)
                    hits["n_hit"] = sum(len(words_of(text[r["start"] : r["end"]])) for r in hits["ranges"])
                found.append(hits)
            columns = [batch.column(i) for i in range(len(passed))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found, HITS_ARROW)], [*[f.name for f in passed], into])

    ordered = docs.select(*[f"`{f.name}`" for f in passed], *([f"`{earlier}`"] if earlier in docs.columns else []))
    return ordered.mapInArrow(scan, T.StructType([*passed, T.StructField(into, HITS)]))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents without a benchmark passage."""
    hits = free_name(docs.columns, "hits")
    return mark_benchmark_passages(docs, items, into=hits).filter(F.col(hits)["n_hit"] == 0).select(*docs.columns)
