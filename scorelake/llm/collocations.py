"""Phrases whose words occur together far more often than apart, by dynamic itemset counting.

The texts fall into a few shards, which are scanned in turn, again and again. Single words are counted
from the first shard on. A longer phrase joins in at the next shard once both phrases it is made of, all but its
last and all but its first word, have been seen often enough, and is counted until it has met every shard once.
So lengths are counted side by side, and phrases with a rare part are never counted at all.

These counts are kept by hash, a few bytes for each phrase. What joins in when stands in an array of fixed size:
for each hash cell, the step from which phrases made of that cell's phrases count. Phrases that share a hash or
a cell can only seem more frequent than they are, so none is missed. A last scan counts those found by their text.
Which eighths of a cell hold frequent phrases is kept as well: that scan leaves out most rare phrases by it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorelake.llm.wordhash import numbered, numbered_words, xxh64
from scorelake.session import new_run_dir

#: Bytes of text whose phrases are counted together before they leave a task.
TOGETHER = 1 << 22
#: The step of cells whose phrases are still rare.
NEVER = 255
#: Each byte of a text as a lower-case letter, as a space between words, or as a cut between pieces.
BYTES = bytes(c + 32 if 65 <= c <= 90 else 32 if c == 9 else 10 if c in b".,;:!?\n\v\f\r" else c for c in range(256))
#: Bits of a phrase's hash that are kept, and of its range, which one task adds up.
KEY_BITS, RANGE_BITS = 36, 10
RANGES = 1 << RANGE_BITS
#: Keys that a task gathers before it passes them on.
KEYS = 4_000_000
#: Bits behind a key for its count while keys are sorted; higher counts need not be told apart.
COUNT_BITS = 63 - KEY_BITS
MOST = (1 << COUNT_BITS) - 1


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash of two hashes in order."""
    with np.errstate(over="ignore"):
        h = (a ^ (a >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + b
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
        return h ^ (h >> np.uint64(30))


def _at(steps: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """What the array, which has a power of two of cells, holds for each key."""
    return steps[keys >> KEY_BITS - len(steps).bit_length() + 1]


def _reached(eighths: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the eighth of a cell that each key falls into was reached."""
    part = keys >> KEY_BITS - len(eighths).bit_length() - 2
    return eighths[part >> 3] >> (part & 7).astype(np.uint8) & 1 == 1


def _sent(texts: DataFrame, *cells: np.ndarray) -> Callable[[], np.ndarray]:
    """Hands arrays of cells to tasks, squeezed: they are mostly alike, and each executor stores what is broadcast."""
    shape = len(cells), len(cells[0])
    data = texts.sparkSession.sparkContext.broadcast(pa.compress(np.concatenate(cells), codec="zstd", asbytes=True))
    return lambda: np.frombuffer(pa.decompress(data.value, shape[0] * shape[1], codec="zstd"), dtype=np.uint8).reshape(shape)


class Level(NamedTuple):
    """The distinct phrases of one length in some texts: their languages, words, hashes, and how often each occurs."""

    lang: np.ndarray
    members: np.ndarray
    keys: np.ndarray
    since: np.ndarray
    found: np.ndarray


def _levels(langs: np.ndarray, lang_of: np.ndarray, texts: list[bytes], steps: np.ndarray, step: int, longest: int) -> Iterator[tuple[pa.Array, Level]]:
    """The phrases of each length in turn whose parts had been seen often enough by ``step``."""
    ids, text, piece, vocabulary, hashes = numbered_words(texts, BYTES)
    if not len(ids):
        return
    ids, pairs = numbered(pa.array(lang_of[text] * len(vocabulary) + ids))
    lang, word = np.divmod(pairs.to_numpy(), len(vocabulary))
    names = [n.encode() for n in langs]
    starts = np.cumsum([0, *map(len, names)])
    of_names = xxh64(np.frombuffer(b"".join(names) + bytes(8), dtype=np.uint8), starts[:-1], np.diff(starts))
    members, hashes, since = word[:, None], _mixed(of_names[lang], hashes[word]), np.zeros(len(word), dtype=np.int64)
    at = np.arange(len(ids))  # the places where phrases of this length start
    for length in range(1, longest + 1):
        keys = (hashes >> np.uint64(64 - KEY_BITS)).astype(np.int64)
        yield vocabulary, Level(lang, members, keys, since, np.bincount(ids, minlength=len(members)))
        ready = _at(steps, keys).astype(np.int64)  # the step from which longer phrases may use each of these
        usable = ready[ids] <= step
        pair = usable[:-1] & usable[1:] & (at[1:] == at[:-1] + 1)
        if length == 1:
            pair &= piece[1:] == piece[:-1]
        first = np.flatnonzero(pair)
        if not len(first):
            return
        at, size = at[first], len(members)
        ids, pairs = numbered(pa.array(ids[first] * size + ids[first + 1]))
        a, b = np.divmod(pairs.to_numpy(), size)
        # a part's cell may have been reached by another phrase before the part itself could be counted
        lang, since = lang[a], np.maximum.reduce((ready[a], ready[b], since[a], since[b]))
        members, hashes = np.hstack((members[a], members[b][:, -1:])), _mixed(hashes[a], hashes[b])


def _text_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, list[bytes]]]:
    """Texts in groups that are counted together, with the distinct languages and that of each text."""
    langs, held, size = [], [], 0
    for batch in batches:
        for lang, text in zip(batch.column(0), batch.column(1), strict=True):
            langs.append(lang.as_py())
            held.append(text.as_py())
            size += len(held[-1])
            if size >= TOGETHER:
                yield *np.unique(np.array(langs, dtype=object), return_inverse=True), held
                langs, held, size = [], [], 0
    if held:
        yield *np.unique(np.array(langs, dtype=object), return_inverse=True), held


# ---- which phrases may be frequent ---------------------------------------------------------
def _joined(keys: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Keys and their counts as one number each, which sorts by key."""
    return keys << COUNT_BITS | np.minimum(found, MOST)


def _summed(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts; ``parts`` are let go."""
    rows = np.concatenate(parts)
    parts.clear()
    rows.sort()
    keys = rows >> COUNT_BITS
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    rows &= MOST
    return keys[first], np.add.reduceat(rows, first) if len(rows) else rows


def _squeezed(keys: np.ndarray, found: np.ndarray) -> bytes:
    """Sorted keys of one range and their counts in a few bytes each: gaps and counts, byte by byte."""
    rows = np.stack((np.diff(keys, prepend=0), found)).astype("<u4")
    return pa.compress(rows.view(np.uint8).reshape(2, -1, 4).transpose(0, 2, 1).tobytes(), codec="zstd", asbytes=True)


def _unsqueezed(data: bytes, size: int) -> np.ndarray:
    raw = np.frombuffer(pa.decompress(data, 8 * size, codec="zstd", asbytes=True), dtype=np.uint8)
    gaps, found = np.ascontiguousarray(raw.reshape(2, 4, -1).transpose(0, 2, 1)).view("<u4")[:, :, 0].astype(np.int64)
    return _joined(np.cumsum(gaps), found.astype(np.int64))


def _count_step(texts: DataFrame, steps: np.ndarray, eighths: np.ndarray, step: int, shards: int, longest: int, least: int) -> DataFrame:
    """Hash keys of all phrases that count in this step, a row for each range of keys: ``range, size, counts``."""
    cells = _sent(texts, steps, eighths)

    def packed(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        keys, found = _summed(held)
        bounds = np.searchsorted(keys, np.arange(RANGES + 1) << KEY_BITS - RANGE_BITS)
        rows = [(r, b - a, _squeezed(keys[a:b] - (r << KEY_BITS - RANGE_BITS), np.minimum(found[a:b], least))) for r, (a, b) in enumerate(zip(bounds.tolist(), bounds[1:].tolist(), strict=False)) if a < b]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), (pa.int32(), pa.int64(), pa.binary()), strict=True)], ["range", "size", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps, eighths = cells()
        held, size = [], 0
        for langs, lang_of, group in _text_groups(batches):
            for _, level in _levels(langs, lang_of, group, steps, step, longest):
                counts = (step < level.since + shards) & ~_reached(eighths, level.keys)
                held.append(_joined(level.keys[counts], level.found[counts]))
                size += len(held[-1])
            if size >= KEYS:
                yield from packed(held)
                held, size = [], 0
        if size:
            yield from packed(held)

    return texts.select("lang", "text").mapInArrow(run, "range int, size long, counts binary")


def _cells_reached(counts: DataFrame, least: int, cell_bits: int) -> np.ndarray:
    """For each hash cell, one bit for each eighth of it with a key that was found ``least`` times or more."""

    def run(group: pa.Table) -> pa.Table:
        parts = [_unsqueezed(data.as_py(), size.as_py()) for data, size in zip(group["counts"], group["size"], strict=True)]
        keys, found = _summed(parts)
        flags = np.zeros(8 << cell_bits - RANGE_BITS, dtype=bool)
        flags[keys[found >= least] >> KEY_BITS - cell_bits - 3] = True
        return pa.table({"range": pa.array([group["range"][0].as_py()], pa.int32()), "flags": [np.packbits(flags, bitorder="little").tobytes()]})

    out = np.zeros((RANGES, 1 << cell_bits - RANGE_BITS), dtype=np.uint8)
    for number, flags in counts.groupBy("range").applyInArrow(run, "range int, flags binary").collect():  # a byte a cell
        out[number] = np.frombuffer(flags, dtype=np.uint8)
    return out.ravel()


# ---- exact counts --------------------------------------------------------------------------
def _count_exactly(texts: DataFrame, steps: np.ndarray, eighths: np.ndarray, longest: int) -> DataFrame:
    """Occurrences of every phrase in an eighth that was reached; those of all words stand at the phrase of no words."""
    cells = _sent(texts, steps, eighths)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps, eighths = cells()
        for langs, lang_of, group in _text_groups(batches):
            for vocabulary, level in _levels(langs, lang_of, group, steps, NEVER - 1, longest):
                length = level.members.shape[1]
                chosen = np.flatnonzero(_reached(eighths, level.keys))
                words = [vocabulary.take(pa.array(column)) for column in level.members[chosen].T]
                phrases = pc.binary_join_element_wise(*words, pa.scalar(b" ", pa.large_binary())) if length > 1 else words[0]
                yield _rows(langs[level.lang[chosen]], phrases, length, level.found[chosen])
                if length == 1:
                    yield _rows(langs, pa.array([b""] * len(langs)), 0, np.bincount(level.lang, level.found, len(langs)).astype(np.int64))

    return texts.select("lang", "text").mapInArrow(run, "lang string, phrase binary, words int, found long")


def _rows(langs: np.ndarray, phrases: pa.Array, length: int, found: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array(langs, pa.string()), phrases.cast(pa.binary()), pa.array(np.full(len(langs), length, dtype=np.int32)), pa.array(found)]
    return pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "words", "found"])


def count_phrases(docs: DataFrame, longest: int = 3, least: int = 10, shards: int = 2, cell_bits: int = 24) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur ``least`` times or more in a language, and the words in all.

    Returns ``lang, phrase, words, found`` and ``lang, n``. A-Z count as a-z; null texts are empty, and a null
    language is ``und``. Words lie between spaces and tabs; phrases do not reach over ``.,;:!?`` or line breaks.
    There are ``2 ** cell_bits`` cells; once most are taken, more rare phrases are counted by text as well.
    """
    if longest * shards >= NEVER:
        raise ValueError("too many steps")
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "phrases")
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text")).filter("length(text) > 0")
    shard = F.pmod(F.xxhash64("text"), F.lit(shards))

    steps, eighths, step, joined = np.full(1 << cell_bits, NEVER, dtype=np.uint8), np.zeros(1 << cell_bits, dtype=np.uint8), 0, 0
    enough = min(least, MOST)
    while step < joined + shards:  # until the phrases that joined in last have met every shard
        _count_step(texts.filter(shard == step % shards), steps, eighths, step, shards, longest, enough).write.parquet(f"{folder}/step={step}")
        last = range(max(0, step - shards + 1), step + 1)  # a phrase counts in so many steps
        eighths |= _cells_reached(spark.read.parquet(*[f"{folder}/step={n}" for n in last]), enough, cell_bits)
        reached = (eighths != 0) & (steps == NEVER)
        step += 1
        if reached.any():
            steps[reached], joined = step, step
    together = texts.coalesce(max(spark.sparkContext.defaultParallelism, texts.rdd.getNumPartitions() // 4))  # each task has most frequent phrases
    found = _count_exactly(together, steps, eighths, longest).groupBy("lang", F.col("phrase").cast("string").alias("phrase"), "words").agg(F.sum("found").alias("found"))
    found.filter((F.col("found") >= least) | (F.col("words") == 0)).write.parquet(f"{folder}/phrases")
    found = spark.read.parquet(f"{folder}/phrases")
    return found.filter("words > 0"), found.filter("words = 0 and found > 0").select("lang", F.col("found").alias("n"))


#: ``floor(1000000 a a / (l r))`` in whole numbers of up to 38 digits.
SCORE = """
    cast(1000000 as decimal(7,0)) * cast(a as decimal(15,0)) * cast(a as decimal(15,0))
    div (cast(l as decimal(15,0)) * cast(r as decimal(15,0)))
"""


def rank_collocations(phrases: DataFrame, words: DataFrame, top: int = 2000, inside: int = 50) -> DataFrame:
    """The ``top`` phrases of each language by how much more often their parts occur together than apart.

    ``phrases`` and ``words`` are those of :func:`count_phrases`. A phrase is cut after each of its words; the
    cut with the lowest score ``1000000 a^2 / (l r)`` counts, the first of equal ones. Phrases that lie inside a
    longer one with at least ``inside`` percent of their occurrences are left out. Returns ``lang, rank, phrase,
    a, l, r, n, score``, with ties in score broken by ``a``, falling, and the phrase.
    """
    parts = phrases.select("lang", "phrase", "found")
    longer = phrases.filter("words > 1").withColumnRenamed("found", "a").withColumn("word", F.split("phrase", " "))
    text = lambda start, length: F.array_join(F.slice("word", start, length), " ")
    cuts = longer.select("lang", "phrase", "a", "word", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", text(F.lit(1), F.col("k")).alias("left"), text(F.col("k") + 1, F.size("word")).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.select("lang", F.col("phrase").alias(side), F.col("found").alias(count)), ["lang", side])
    scored = cuts.withColumn("score", F.expr(SCORE)).groupBy("lang", "phrase", "a")
    best = scored.agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    spans = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda n: F.transform(F.sequence(F.lit(1), F.col("words") - n + 1), lambda i: text(i, n))))
    around = longer.filter("words > 2").select("lang", "a", F.explode(spans).alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    kept = best.join(around, ["lang", "phrase"], "left").filter(F.coalesce(F.col("around") * 100 < F.col("a") * inside, F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    first = kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    rows = first.join(words, "lang")
    return rows.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
