"""The whole way from documents to packed sequences against plain Python."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
from test_decontaminate import expected
from test_simhash import fingerprint, smallest_linked
from tokenizers import Tokenizer

import corpus_pipeline
from scorelake.llm.common import read_table

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
NOUNS = "river bridge market winter garden teacher letter engine harbour village morning window paper station forest".split()
VERBS = "crosses follows opens keeps leaves paints carries finds repairs remembers".split()


def made_up_documents():
    """Plain sentences and noise, with exact copies, near copies, benchmark passages, empty rows and a row without id."""
    rng = random.Random(11)
    sentence = lambda: f"The {rng.choice(NOUNS)} {rng.choice(VERBS)} the old {rng.choice(NOUNS)} near a quiet {rng.choice(NOUNS)}."
    good = [" ".join(sentence() for _ in range(rng.randrange(12, 30))) for _ in range(90)]
    noise = [" ".join(rng.choice(["$$$", "!!!", "CLICK", "###", "BUY", "0000"]) for _ in range(rng.randrange(60, 200))) for _ in range(60)]
    items = [(1, " ".join(sentence() for _ in range(2))), (2, None)]
    passages = [f"{text} {items[0][1].upper()} {text[:80]}" for text in good[:5]]
    near = [text + " Indeed." for text in good[5:20]]
    texts = [(t, 1) for t in [*good, *good[20:30], *good[20:30], *near, *passages]] + [(t, 0) for t in noise]
    rng.shuffle(texts)
    rows = [(i, t, "en", "made up", len(t)) for i, (t, _) in enumerate(texts)]
    n = len(rows)
    rows += [(None, good[31] + " A row without an id.", None, None, None), (n, "", "en", None, 0), (n + 1, None, None, "x", None), rows[3]]
    return rows, [(i, quality, 0) for i, (_, quality) in enumerate(texts)], items


def store(spark, folder, rows, labels, items):
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_all_stages_in_a_row(spark, scratch):
    rows, labels, items = made_up_documents()
    store(spark, scratch, rows, labels, items)
    accepted = corpus_pipeline.good_quality(spark, read_table(spark, scratch, "documents"), scratch).collect()
    quality = {i: q for i, q, _ in labels}
    judged = Counter(quality[r["doc_id"]] for r in accepted if r["doc_id"] in quality)
    assert judged[0] == 0 and judged[1] >= 0.95 * sum(quality.values())

    copies = defaultdict(list)
    for r in accepted:
        copies[r["text"] or ""].append(r["doc_id"])
    distinct = [(max(ids, key=lambda i: -1 if i is None else i), text) for text, ids in copies.items()]
    linked = smallest_linked([(i, fingerprint(text)) for i, text in distinct])
    apart = [(i, text) for (i, text), least in zip(distinct, linked, strict=True) if i == least]
    assert len(rows) > len(accepted) > len(distinct) > len(apart)
    clean = [(i, text) for i, text in apart if not expected(text, items)[1]]
    assert len(clean) < len(apart)

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = {i: [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for i, text in clean}
    got = defaultdict(list)
    for piece in sorted(corpus_pipeline.run(spark, scratch).collect(), key=lambda r: r["start"]):
        got[piece["doc_id"]] += np.frombuffer(piece["ids"], dtype="<u4").tolist()
    assert got == want


def test_no_documents(spark, scratch):
    _, labels, items = made_up_documents()
    store(spark, scratch, [], labels, items)
    assert corpus_pipeline.run(spark, scratch).count() == 0
