"""Balance, movement and numbering of rows on a tree of shards."""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import replace

from pyspark.sql import functions as F

from scorelake.llm import shard_tree as S


def shards(spark, tree, n=20_000):
    return [r[0] for r in spark.range(n).select(S.shard_of(F.col("id"), tree)).collect()]


def test_rows_follow_weights(spark):
    tree = [replace(s, weight=3.0) if s.number == 5 else s for s in S.regular_tree(12)]
    counts = Counter(shards(spark, tree))
    assert set(counts) == set(range(12))
    for s in tree:
        assert abs(counts[s.number] / 20_000 - s.weight / 14) < 0.015


def test_new_region_takes_rows_only_into_itself(spark):
    tree = S.regular_tree(24)
    for _ in range(3):
        grown = S.with_new_region(tree)
        moved = [b for a, b in zip(shards(spark, tree), shards(spark, grown), strict=True) if a != b]
        assert set(moved) == {grown[-1].number} and 0.5 < len(moved) / (20_000 / len(grown)) < 1.5
        tree = grown


def test_heavier_shard_takes_rows_within_changed_subtrees(spark):
    tree = S.regular_tree(24)
    heavier = [replace(s, weight=2.0) if s.number == 0 else s for s in tree]
    for a, b in zip(shards(spark, tree), shards(spark, heavier), strict=True):
        assert a == b or tree[b].region == tree[0].region


def test_slots_have_no_gaps(spark, monkeypatch):
    monkeypatch.setattr(S, "NUMBERED_TOGETHER", 7)
    rows = [(i, "é" * (i % 5)) for i in range(300)] + [(None, None), (None, ""), (1, "é"), (1, "é")]
    docs = spark.createDataFrame([(*r, "c") for r in rows], "doc_id long, text string, chunk string")
    tree = S.regular_tree(5)
    slots = defaultdict(list)
    out = S.place_documents(docs, tree, S.with_new_region(tree)).collect()
    for r in out:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())
    assert sorted(r["size"] for r in out) == sorted(8 + 2 * len(t or "") for _, t in rows)
    assert S.place_documents(docs.limit(0), tree, tree).count() == 0
