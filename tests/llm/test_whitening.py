"""Whitened embeddings: eigenvectors against numpy, exact distances, and odd vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorelake.llm import whitening as W


def matrices():
    random = np.random.default_rng(3)
    mixed = random.normal(size=(40, 40))
    turn = np.linalg.qr(mixed)[0]
    near = np.repeat([5.0, 5.0 - 1e-12, 2.0, 1.0], 10)
    return {
        "random": mixed @ mixed.T,
        "clusters": (turn * near) @ turn.T,
        "identity": np.eye(7),
        "diagonal": np.diag([3.0, 9.0, 1.0, 9.0]),
        "zero": np.zeros((3, 3)),
        "one": np.array([[4.0]]),
        "rank one": np.outer(mixed[0], mixed[0]) * 1e12,
    }


@pytest.mark.parametrize("name", matrices())
def test_components_are_eigenvectors(name):
    matrix = matrices()[name]
    matrix = (matrix + matrix.T) / 2
    values, vectors = W.leading_components(matrix, 8)
    expected = np.linalg.eigvalsh(matrix)[::-1][:8]
    scale = max(expected[0], 1e-280)
    assert np.abs(values - expected).max() <= 1e-13 * len(matrix) * scale
    assert np.abs(matrix @ vectors - vectors * values).max() <= 1e-13 * len(matrix) * scale
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() <= 1e-13


def test_whitened_vectors_and_exact_distances(spark):
    random = np.random.default_rng(5)
    data = (random.normal(size=(300, 12)) * np.linspace(1, 3, 12)).astype(np.float32).tolist()
    odd = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11]
    rows = [(i, v, "x") for i, v in enumerate([*data, *odd, data[0]])] + [(None, data[1], None)]
    df = spark.createDataFrame(rows, "id long, v array<float>, n string").repartition(3)
    model = W.fit(df, "v", 5)
    x = [[int(np.floor(np.float64(c) * 1024)) + 100_000 for c in v] for v in [*data, data[0], data[1]]]
    n, sums = len(x), [sum(column) for column in zip(*x, strict=True)]
    assert (model.n, model.sums.tolist()) == (n, sums)
    centred = np.array(x, float) - np.array(sums, float) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    np.testing.assert_allclose(model.variances, values[::-1][:5], rtol=1e-10)
    np.testing.assert_allclose(model.total, values.sum(), rtol=1e-10)
    assert model.identity_error < 1e-9
    out = W.whiten(df, model, "v").collect()
    assert len(out) == n and {r["n"] for r in out} == {"x", None}
    sign = np.sign((vectors[:, ::-1][:, :5] * model.components).sum(axis=0))
    for row in out:
        own = [int(np.floor(np.float64(c) * 1024)) + 100_000 for c in row["v"]]
        assert int(row["deviation"]) == sum((n * a - s) ** 2 for a, s in zip(own, sums, strict=True))
        expected = (np.array(own) - np.array(sums) / n) @ vectors[:, ::-1][:, :5] * sign / np.sqrt(values[::-1][:5])
        np.testing.assert_allclose(row["whitened"], expected, atol=1e-8)


def test_few_or_equal_vectors(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "id long, embedding array<double>")
    equal = W.whiten(df, W.fit(df)).collect()
    assert [(r["whitened"], int(r["deviation"])) for r in equal] == [([], 0)] * 2
    none = df.limit(0)
    assert W.fit(none) is None and W.whiten(none, None).count() == 0
    wide = df.withColumn("embedding", F.array(F.col("id") * 1e6, F.lit(0.0)))
    model = W.fit(wide)  # distances beyond 64 bits
    assert [int(r["deviation"]) for r in W.whiten(wide, model).collect()] == [(1024 * 10**6) ** 2] * 2
    with pytest.raises(ValueError, match="column already"):
        W.whiten(df.withColumn("Whitened", F.lit(1)), model)
