"""Archives compressed as one stream, rewritten and read back record by record."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import os
import random

import pytest

from scorelake.llm import warc

PAGES = [(4, "http://a b/é", "same"), (2, "http://x\r\ny", "same"), (9, None, None), (8, "u", ""), (5, "u", "\r\n\r\nWARC/1.1\r\n"), (6, "u", "é" * 200_000), (None, "u", "same"), (2, "u", "same")]


def test_round_trip(spark, scratch):
    rows = warc.captures(spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, first string")).collect()
    records = [warc.record(*r, "2030-01-01T00:00:00Z") for r in rows]
    os.makedirs(f"{scratch}/in")
    for i in range(3):  # one member, a member for each record, and an empty archive
        whole = [gzip.compress(b"".join(records[:5])), b"".join(map(gzip.compress, records[5:])), gzip.compress(b"")][i]
        with open(f"{scratch}/in/{i}.warc.gz", "wb") as f:
            f.write(whole)
    files = warc.normalise(spark, f"{scratch}/in", f"{scratch}/out").collect()
    assert sorted(f["records"] for f in files) == [0, len(PAGES) - 5, 5]
    smallest = {"same": 2, "": 8}
    want = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        again = page_id is not None and page_id > smallest.get(html or "", page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        want.append((page_id, len(payload), digest, "revisit" if again else "response", smallest[html or ""] if again else None, None if again else payload))
    got = [(*r[:5], None if r[5] is None else bytes(r[5])) for r in warc.read_records(spark, f"{scratch}/out").collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_records_survive_any_cut(monkeypatch):
    monkeypatch.setattr(warc, "READ", 7)
    texts = [random.Random(i).randbytes(i * 50) for i in range(9)]
    data = gzip.compress(b"".join(warc.record(i, "u", t, "response", None, "d") for i, t in enumerate(texts)))
    assert [warc.headers(warc.headers(block)[1])[1][:-4] for _, block in warc.records_of(io.BytesIO(data))] == texts
    with pytest.raises(ValueError):
        list(warc.records_of(io.BytesIO(gzip.compress(gzip.decompress(data)[:-30]))))


def test_written_streams_hold_all_pages(spark, scratch):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3)
    warc.write_streams(pages, f"{scratch}/crawled", "2030-01-01T00:00:00Z")
    warc.normalise(spark, f"{scratch}/crawled", f"{scratch}/out")
    assert sorted(str(r["page_id"]) for r in warc.read_records(spark, f"{scratch}/out").collect()) == sorted(str(p[0]) for p in PAGES)
