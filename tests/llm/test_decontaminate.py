"""Benchmark passages against a direct comparison of all windows."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from scorelake.llm.decontaminate import drop_contaminated, mark_benchmark_passages

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def expected(text, items, window=10):
    doc, hit, found = words(text), set(), set()
    for item_id, item in items:
        w = words(item)
        size = min(window, len(w))
        for a in range(len(w) - size + 1 if size else 0):
            for b in range(len(doc) - size + 1):
                if doc[b : b + size] == w[a : a + size]:
                    hit |= set(range(b, b + size))
                    found |= {str(item_id)} - {"None"}
    return len(doc), len(hit), sorted(found)


def made_up_rows():
    rng = random.Random(3)
    vocabulary = ["One", "two", "Três", "vier", "5", "ß", "İx", "straße"]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "--", "\x7f"]) for _ in range(n))
    items = [(i, text(14)) for i in range(4)] + [(4, "two, vier!"), (5, None), (6, "!?"), (None, text(12))]
    docs = [(i, text(30) + (items[i % 5][1] or "") + text(5)) for i in range(25)] + [(25, None), (26, ""), (None, items[0][1].upper()), (27, text(20_000))]
    return docs, items


def test_hits_match_direct_comparison(spark):
    docs, items = made_up_rows()
    docs_df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, earlier string")
    items_df = spark.createDataFrame(items, "item_id long, text string")
    small = [d for d in docs if len(d[1] or "") < 10_000]
    for limit in (1 << 20, 150):  # one automaton, and several
        rows = {r["text"]: r["hits"] for r in mark_benchmark_passages(docs_df, items_df, automaton_bytes=limit).collect()}
        for _, text in small:
            got = rows[text]
            assert (got["n_words"], got["n_hit"], got["item_ids"]) == expected(text, items)
            assert sum(len(words(text[r["start"] : r["end"]])) for r in got["ranges"]) == got["n_hit"]
            assert all(not text[r["start"] : r["end"]].startswith((" ", ",")) for r in got["ranges"])


def test_clean_documents_stay(spark):
    items = spark.createDataFrame([(1, "a b c d e f g h i j k")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "a b c d e f g h i x j k", 1), (2, "x A-b c, d e f g h i J", 2), (3, None, 3)], "doc_id long, text string, hits int")
    assert [r["doc_id"] for r in drop_contaminated(docs, items).orderBy("doc_id").collect()] == [1, 3]
    assert drop_contaminated(docs, items.filter(F.lit(False))).count() == 3
    assert drop_contaminated(docs.filter(F.lit(False)), items).count() == 0
