"""Coded token ids: exact round trips, damage, and archives of documents."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from scorelake.llm import rans
from scorelake.llm.token_archive import read_archive, write_archive

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("n", [0, 1, 63, 65, 5_000, 65_536, 65_537, 300_001])
def test_round_trip(n):
    rng = np.random.default_rng(n)
    for ids in (np.minimum(rng.zipf(1.3, n), 50_000), np.full(n, 7), rng.integers(0, 1 << 32, n) if n < 1e4 else rng.integers(0, 60_000, n)):
        data = rans.encode(ids, more=np.arange(3))
        assert np.array_equal(rans.decode(data), ids.astype(np.uint32))
        assert rans.read_directory(data)[0]["more"].tolist() == [0, 1, 2]


def test_reads_from_any_block_near_the_entropy():
    ids = np.minimum(np.random.default_rng(1).zipf(1.5, 300_000), 5_000)
    data = rans.encode(ids)
    tokens = rans.read_directory(data)[0]["block_tokens"]
    assert np.array_equal(rans.decode(data, 2, 4), ids[tokens[:2].sum() : tokens[:4].sum()])
    share = np.unique(ids, return_counts=True)[1] / len(ids)
    assert len(data) < 1.05 * (-(share * np.log2(share)).sum() * len(ids) / 8) + 20_000


def test_damage_is_found():
    data = bytearray(rans.encode(np.random.default_rng(2).integers(0, 900, 5_000)))
    data[-1000] ^= 1
    with pytest.raises((ValueError, IndexError)):
        rans.decode(bytes(data))


def test_archive_holds_every_document_in_order(spark, scratch):
    rows = [(9, "nine é"), (3, None), (None, "no id"), (5, ""), (7, "word " * 3_000), (3, "three!"), (1, "a\n\n b"), (1, "a\n\n b")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, file int")
    files = write_archive(docs, scratch, PATH, file_tokens=500)
    got = read_archive(spark, scratch, files).orderBy("start").collect()
    whole, start = Tokenizer.from_file(PATH), 0
    want = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    assert len(got) == len(rows)
    for row, (doc_id, text) in zip(got, want, strict=True):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (doc_id, start, len(ids))
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        start += len(ids)
    assert files.count() > 1


def test_empty_archive(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert read_archive(spark, scratch, write_archive(docs, scratch, PATH)).count() == 0
