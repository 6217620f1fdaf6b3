"""The toxicity network: gradients by small differences, held-out accuracy, whole texts and odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorelake.llm import toxicity as X
from scorelake.llm.common import read_table


def test_gradients():
    texts = [b"one two, with some words", b"fine", b"", b"one two three four " * 200]
    words = X.inputs(texts)
    assert np.bincount(words.text).tolist() == [1, 1, 1, 49] and (words.windows[2] == -1).all()
    weights = {name: w.astype(np.float64) if w.dtype == np.float32 else w for name, w in X.new_weights(words, 1).items()}
    labels, emphasis = np.array([1.0, 0, 0] + [1.0] * 49), np.ones(52)
    found, _ = X._gradients(weights, words, labels, emphasis)
    for name, own in found.items():
        at, sides = np.unravel_index(np.abs(own).argmax(), own.shape), []
        for move in (0.01, -0.01):
            moved = {n: w.copy() for n, w in weights.items()}
            moved[name][at] += move
            sides.append(X._gradients(moved, words, labels, emphasis)[1])
        assert own[at] == pytest.approx((sides[0] - sides[1]) / 0.02, rel=1e-3)


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    docs, labels = read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "labels")
    held_out = F.pmod(F.col("doc_id"), F.lit(4)) == 1
    model = X.fit(docs, labels.filter(~held_out))
    scored = X.with_scores(docs, model).join(labels.filter(held_out), "doc_id")
    right = {r["toxic"]: r["right"] for r in scored.groupBy("toxic").agg(F.avg(((F.col("score") >= 0.5) == (F.col("toxic") == 1)).cast("double")).alias("right")).collect()}
    assert right[0] > 0.95 and right[1] > 0.85
    worst = scored.filter("toxic = 1 and score > 0.9").limit(1).collect()[0]["text"]
    harmless = docs.join(labels.filter("toxic = 0"), "doc_id").orderBy("doc_id").first()["text"].split()[:30]
    long = spark.createDataFrame([(1, " ".join(harmless * 500)), (2, " ".join(harmless * 500) + " " + worst)], docs.schema)
    first, second = (r["score"] for r in X.with_scores(long, model).orderBy("doc_id").collect())
    assert first < 0.5 < second  # the end of a long text counts


def test_odd_rows_and_labels(spark):
    rows = [(1, None, "x"), (None, "", "y"), (2, "w" * 50_000, None), (2, "a b " * 20_000, None), (3, "?!", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    for known in ([], [(1, 0), (1, None), (None, 1)], [(1, 0), (2, 1)], [(2, 1)]):
        out = X.with_scores(docs, X.fit(docs, spark.createDataFrame(known, none.schema))).collect()
        assert len(out) == len(rows) and all(0 <= r["score"] <= 1 for r in out)
    assert X.with_scores(docs.limit(0), X.fit(docs.limit(0), none)).count() == 0
