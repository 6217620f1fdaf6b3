"""Quality rules on held-out labels, and scores of odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from scorelake.llm import quality_rules as Q
from scorelake.llm.common import read_table


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.pmod(F.col("doc_id"), F.lit(3)) == 1
    model = Q.fit(docs, labels.filter(~held_out))
    assert 1 <= len(model.rules) < 200
    scored = Q.with_scores(docs, model).join(labels.filter(held_out), "doc_id")
    right = scored.groupBy("quality").agg(F.avg(((F.col("score") >= 0.5) == (F.col("quality") == 1)).cast("double")).alias("right"))
    assert all(r["right"] > 0.95 for r in right.collect())


def test_odd_rows_and_labels(spark):
    docs = spark.createDataFrame([(1, None, "x"), (None, "", "y"), (2, "word " * 100_000, None)], "doc_id long, text string, statistics string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    for labels in (none, spark.createDataFrame([(1, 1), (1, None), (None, 0)], none.schema)):
        out = Q.with_scores(docs, Q.fit(docs, labels)).collect()
        assert len(out) == 3 and all(0 <= r["score"] <= 1 for r in out)
    assert Q.drop_bad(docs, none).columns == docs.columns
    assert Q.drop_bad(docs.limit(0), none).count() == 0
