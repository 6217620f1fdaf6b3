"""Removed passages against a dictionary of all windows."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from scorelake.llm import substring_dedup as S


def expected(rows, window):
    first = defaultdict(lambda: float("inf"))
    split = [(float("inf") if i is None else i, (t or "").encode().split()) for i, t in rows]
    for i, words in split:
        for a in range(len(words) - window + 1):
            key = tuple(words[a : a + window])
            first[key] = min(first[key], i)
    out = []
    for i, words in split:
        gone = {a + k for a in range(len(words) - window + 1) if first[tuple(words[a : a + window])] < i for k in range(window)}
        out.append((len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    return out


@pytest.mark.parametrize("together", [40, 3_000_000])
def test_cuts_match_dictionary(spark, together):
    rng = random.Random(4)
    passages = [" ".join(rng.choice(["a", "B", "c,", "é", " "]) for _ in range(n)) for n in (13, 14, 20, 40, 12)]
    text = lambda: "\n".join(rng.choice([*passages, " ".join(str(rng.random()) for _ in range(9)), "the \t the " * 9]) for _ in range(rng.randrange(7)))
    rows = [(i, text()) for i in range(60)] + [(None, passages[3]), (None, passages[3]), (7, passages[2]), (7, passages[2]), (61, None), (62, ""), (63, passages[3] + " x " * 20_000)]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(n, *r) for n, r in enumerate(rows)], "key int, doc_id long, text string").repartition(3)
    out = S.cut_repeated_passages(docs, cells=1 << 12, together=together).orderBy("key").collect()
    assert [(r["n_words"], r["n_removed"], r["kept"]) for r in out] == expected(rows, S.WINDOW)


def test_empty_table(spark):
    assert S.cut_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def unique(n):
    return " ".join(f"w{n}_{k}" for k in range(15))


@pytest.mark.parametrize(
    "parts",
    [
        [[unique(0), unique(1)]],
        [["one two", "one two", "", None]],
        [[unique(0), unique(0)], [unique(1), None]],
        [[unique(0)] * 256 + [unique(1), "one two"]],  # the last texts come in a batch of their own, after others were sent
    ],
    ids=["unique", "short", "one partition", "last batch"],
)
def test_texts_without_repeated_windows(spark, parts):
    rows = list(enumerate(text for part in parts for text in part))
    docs = spark.createDataFrame(spark.sparkContext.parallelize(parts, len(parts)).flatMap(lambda part: part).zipWithIndex().map(lambda r: (r[1], r[0])), "doc_id long, text string")
    out = S.cut_repeated_passages(docs, cells=1 << 16, together=40).orderBy("doc_id").collect()
    assert [(r["n_words"], r["n_removed"], r["kept"]) for r in out] == expected(rows, S.WINDOW)
