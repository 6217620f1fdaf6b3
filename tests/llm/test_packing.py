"""Packed sequences: the best filling against all subsets, and every id in exactly one piece."""

from __future__ import annotations

import os
from collections import defaultdict
from itertools import product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from scorelake.llm.packing import best_filling, pack, pack_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(0, 3), max_size=5), st.integers(1, 60))
def test_filling_has_least_slack(counts, size):
    chosen = best_filling(counts, size)
    assert all(c <= counts[n] for n, c in chosen.items())
    longest = max((n for n, c in counts.items() if c and n <= size), default=None)
    if longest is None:
        assert chosen == {}
        return
    sums = [sum(n * c for n, c in zip(counts, many, strict=True)) for many in product(*[range(c + 1) for c in counts.values()]) if dict(zip(counts, many, strict=True))[longest]]
    assert sum(n * c for n, c in chosen.items()) == max(s for s in sums if s <= size)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 300), max_size=60), st.integers(2, 64))
def test_sequences_are_full(lengths, size):
    full, left = pack(lengths, size)
    assert all(sum(p[2] for p in pieces) == size for pieces in full) and sum(p[2] for p in left) < size
    seen = [np.zeros(n, int) for n in lengths]
    for doc, start, length in [p for pieces in [*full, left] for p in pieces]:
        seen[doc][start : start + length] += 1
    assert all((s == 1).all() for s in seen)


def test_documents_survive_packing(spark):
    rows = [(i, "Some words, and more. " * (i * 7 % 60)) for i in range(200)] + [(None, "x"), (5, None), (5, "again"), (500, "word " * 9_000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, start int").repartition(3)
    pieces, sequences, by_doc = pack_documents(docs, PATH, size=512, window_tokens=8_000).collect(), defaultdict(list), defaultdict(list)
    for p in pieces:
        sequences[p["sequence_id"]].append(p)
        by_doc[p["doc_id"], p["doc_tokens"]].append(p)
        assert len(p["ids"]) == 4 * p["length"] > 0
    for own in sequences.values():
        ends = np.cumsum([p["length"] for p in sorted(own, key=lambda p: p["offset"])])
        assert sorted(p["offset"] for p in own) == [0, *ends[:-1]]
        assert ends[-1] <= 512 and (ends[-1] & (ends[-1] - 1)) == 0
    whole = Tokenizer.from_file(PATH)
    for doc_id, text in rows:
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 2]
        own = sorted(by_doc[doc_id, len(ids)], key=lambda p: p["start"])
        assert b"".join(p["ids"] for p in own) == np.array(ids, "<u4").tobytes()
    assert pack_documents(docs.limit(0), PATH).count() == 0
