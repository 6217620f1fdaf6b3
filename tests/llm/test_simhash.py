"""Fingerprints by definition, and components against all pairs."""

from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from scorelake.llm import simhash as S


def fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def smallest_linked(prints):
    """For (id, fingerprint) rows, the smallest id reached over links of three bits."""
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i][1] ^ prints[j][1]).bit_count() <= 3 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    ids = lambda g: [p[0] for p, own in zip(prints, group, strict=True) if own == g and p[0] is not None]
    return [min(ids(g), default=None) for g in group]


def test_fingerprints_by_definition():
    rng = random.Random(5)
    texts = [None, "", " \n", "One", "one two", "É é A b\x1cc d", *["".join(rng.choice(["The ", "a\t", "Größe\n", "x" * 40 + " ", "日本 "]) for _ in range(n)) for n in (3, 4, 254, 257, 258, 900)]]
    got = S.fingerprints([None if t is None else t.encode() for t in texts])
    assert got.tolist() == [fingerprint(t) for t in texts]


@pytest.mark.parametrize("seed", [1, 2])
def test_components_match_all_pairs(spark, seed):
    rng = random.Random(seed)
    prints = []
    for _ in range(25):  # chains of fingerprints that differ in up to four bits
        f = rng.getrandbits(64)
        for _ in range(rng.randrange(1, 9)):
            prints.append((len(prints) if rng.random() < 0.9 else None, f))
            for b in rng.sample(range(64), rng.choice([0, 1, 2, 3, 3, 4])):
                f ^= 1 << b
    rows = [(i, f - (1 << 64) if f >> 63 else f, n) for n, (i, f) in enumerate(prints)]
    out = S.with_components(spark.createDataFrame(rows, "doc_id long, own long, f int"), "own", "near").orderBy("f").collect()
    assert [r["near"]["component_id"] for r in out] == smallest_linked(prints)
    assert [r["near"]["fingerprint"] for r in out] == [f"{f:016x}" for _, f in prints]


def test_large_family_is_not_compared_in_pairs(spark, monkeypatch):
    base = random.Random(3).getrandbits(63)
    family = [base ^ n for n in range(512)]
    near, far = base ^ 0b111 << 12, base ^ 0b1111 << 16
    kind, pairs = type(spark.range(0)), []
    join = kind.join

    def counted(self, other, on=None, how=None):
        if isinstance(on, str):
            sizes = [df.groupBy(on).agg(F.count("*").alias(n)) for df, n in ((self, "left"), (other, "right"))]
            pairs.append(join(*sizes, on).agg(F.sum(F.col("left") * F.col("right"))).first()[0] or 0)
        return join(self, other, on, how)

    monkeypatch.setattr(kind, "join", counted)
    out = S.near_classes(spark.createDataFrame([(f,) for f in [*family, near, far]], "f long")).collect()
    assert {r["f"]: r["class"] for r in out} == dict.fromkeys([*family, near], min(*family, near)) | {far: far}
    assert max(pairs) < 200 * len(out)


def test_one_document_of_each_component_stays(spark):
    base = " ".join(f"word{i}" for i in range(400))
    rows = [(5, base), (3, base + " end"), (9, "something else entirely, really"), (None, None), (None, ""), (7, "only"), (7, "only"), (1, " ")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, class string")
    linked = smallest_linked([(i, fingerprint(t)) for i, t in rows])
    out = S.drop_near_copies(docs)
    assert out.columns == docs.columns
    assert sorted(r["doc_id"] for r in out.collect()) == sorted(set(linked))
    assert S.drop_near_copies(docs.limit(0)).count() == 0
    assert S.mark_near_copies(docs).count() == len(rows)
