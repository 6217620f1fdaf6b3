"""Whitening of embeddings: projection on the leading principal components, each scaled to variance one.

Spark sums the vectors and then the products of the centred ones, in two scans. Their covariance, whose size
depends on the number of dimensions alone, is decomposed on the driver: Householder reflections make it
tridiagonal, bisection by Sturm counts finds the leading eigenvalues, and inverse iteration their vectors,
made orthogonal within clusters of near-equal eigenvalues. The components then travel to all rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Entries become whole numbers: this many steps to one unit, and an offset that keeps them positive.
STEPS, OFFSET = 1024, 100_000
#: The largest size of an entry, so that sums over 2^22 rows of a task stay exact.
LARGEST = float(1 << 30)
SPREAD = T.DecimalType(38, 0)


# ---- eigenvectors of a symmetric matrix --------------------------------------------------
def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Householder's reduction ``matrix = q @ t @ q.T``: the diagonal of ``t``, its side diagonal, and ``q``."""
    a, n = np.array(matrix, dtype=np.float64), len(matrix)
    q = np.eye(n)
    for k in range(n - 2):
        v = a[k + 1 :, k].copy()
        length = np.linalg.norm(v)
        if length == 0:
            continue
        v[0] += np.copysign(length, v[0])
        v /= np.linalg.norm(v)
        a[k + 1 :] -= 2 * np.outer(v, v @ a[k + 1 :])
        a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ v, v)
        q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ v, v)
    return np.diagonal(a).copy(), (np.diagonal(a, 1) + np.diagonal(a, -1)) / 2, q


def count_below(diagonal: np.ndarray, side: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sturm counts: how many eigenvalues of the tridiagonal matrix lie below each value of ``at``."""
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    below, pivot, squares = np.zeros(len(at), dtype=int), np.ones(len(at)), np.concatenate(([0.0], side**2))
    for d, s in zip(diagonal, squares, strict=True):
        pivot = d - at - s / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        below += pivot < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, side: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, falling, by bisection down to neighbouring floating-point numbers."""
    reach = np.abs(np.concatenate(([0.0], side))) + np.abs(np.concatenate((side, [0.0])))
    low = np.full(count, (diagonal - reach).min() - 1e-300)
    high = np.full(count, (diagonal + reach).max() * (1 + 1e-15) + 1e-300)
    fewer = len(diagonal) - np.arange(count)  # eigenvalues not above the one sought
    while True:
        middle = low + (high - low) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        above = count_below(diagonal, side, middle) >= fewer
        high, low = np.where(above, middle, high), np.where(above, low, middle)


def _solved(diagonal: np.ndarray, side: np.ndarray, at: float, right: np.ndarray, tiny: float) -> np.ndarray:
    """Solve ``(t - at) x = right`` by elimination with row exchanges; vanishing pivots become ``tiny``."""
    n, x = len(diagonal), right.copy()
    main, upper, second = diagonal - at, np.append(side, 0.0), np.zeros(n)
    for i in range(n - 1):
        below = side[i]
        if abs(below) > abs(main[i]):  # the row below leads
            factor = main[i] / below
            main[i], upper[i], second[i], main[i + 1], upper[i + 1] = below, main[i + 1], upper[i + 1], upper[i] - factor * main[i + 1], -factor * upper[i + 1]
            x[i], x[i + 1] = x[i + 1], x[i] - factor * x[i + 1]
        else:
            main[i] = main[i] if abs(main[i]) > tiny else tiny
            factor = below / main[i]
            main[i + 1] -= factor * upper[i]
            x[i + 1] -= factor * x[i]
    main[-1] = main[-1] if abs(main[-1]) > tiny else tiny
    for i in range(n - 1, -1, -1):
        known = (upper[i] * x[i + 1] if i + 1 < n else 0.0) + (second[i] * x[i + 2] if i + 2 < n else 0.0)
        x[i] = (x[i] - known) / main[i]
    return x


def tridiagonal_vectors(diagonal: np.ndarray, side: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors as columns, by inverse iteration.

    Each is kept orthogonal to those before it in its cluster, the run of eigenvalues that lie close together.
    """
    n, found, random = len(diagonal), [], np.random.default_rng(11)
    scale = max(np.abs(diagonal).max(), np.abs(side).max(initial=0.0)) or 1.0
    cluster = 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > 1e-3 * scale:
            cluster = k
        x = random.uniform(-1, 1, n)
        for _ in range(6):
            for _ in range(2):
                for other in found[cluster:]:
                    x -= (x @ other) * other
            x = _solved(diagonal, side, value, x / np.linalg.norm(x), np.finfo(float).eps * scale)
            x /= np.abs(x).max()
        for _ in range(2):
            for other in found[cluster:]:
                x -= (x @ other) * other
            x /= np.linalg.norm(x)
        found.append(x)
    return np.array(found).T


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    size = np.abs(matrix).max(initial=0.0) or 1.0
    diagonal, side, q = tridiagonal(matrix / size)
    values = leading_eigenvalues(diagonal, side, min(count, len(matrix)))
    return values * size, q @ tridiagonal_vectors(diagonal, side, values)


# ---- the model ---------------------------------------------------------------------------
@dataclass(frozen=True)
class Whitening:
    """What whitening needs: the number and sums of the vectors, and the components with their variances.

    ``total`` is the variance over all dimensions. ``identity_error`` is the largest entry by which the
    covariance of the whitened vectors differs from the identity, as measured over all of them.
    """

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        whole, rest = np.divmod(self.sums, self.n)
        return (x - whole) - rest / self.n

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components / np.sqrt(self.variances)


def usable(vector: Column) -> Column:
    """Whether a vector is there, has entries, and all of them are finite numbers."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.coalesce(vector.isNotNull() & (F.size(vector) > 0) & finite, F.lit(False))


def _whole_numbers(column: pa.Array) -> np.ndarray:
    """The vectors of a batch as rows of whole numbers."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if len(flat) % len(column) or (np.diff(column.offsets.to_numpy()) != len(flat) // len(column)).any():
        raise ValueError("the vectors differ in length")
    if np.abs(flat).max() > LARGEST:
        raise ValueError(f"an entry exceeds {LARGEST:.0f}")
    return (np.floor(STEPS * flat) + OFFSET).astype(np.int64).reshape(len(column), -1)


def _summed(vectors: DataFrame, values, kind: str) -> list[np.ndarray]:
    """The sums over all vectors of the arrays that ``values`` makes of a batch, added up cell by cell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = values(_whole_numbers(batch.column(0)))
                total = own if total is None else [a + b for a, b in zip(total, own, strict=True)]
        for part, array in enumerate(total or []):
            cells = array.ravel()
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(cells), part)), pa.array(np.arange(len(cells))), pa.array(cells)], ["part", "cell", "value"])

    rows = vectors.mapInArrow(run, f"part long, cell long, value {kind}").groupBy("part", "cell").agg(F.sum("value").alias("value")).toPandas()
    return [own.sort_values("cell")["value"].to_numpy() for _, own in rows.groupby("part")]


def fit(rows: DataFrame, vector: str = "embedding", components: int = 8) -> Whitening | None:
    """Find the leading components of all usable vectors in the column ``vector``.

    Null vectors, empty ones and those with null or non-finite entries are left out; the others must have one
    length. Components without variance cannot be scaled and are left out too. None if no vector is left.
    """
    vectors = rows.select(F.col(f"`{vector}`").cast("array<double>").alias("v")).filter(usable(F.col("v")))
    sums = _summed(vectors, lambda x: [np.array([len(x)]), x.sum(axis=0)], "long")
    if not sums:
        return None
    model = Whitening(int(sums[0][0]), sums[1].astype(np.int64), np.empty(0), np.empty(0), 0.0)

    def products(x: np.ndarray) -> list[np.ndarray]:
        centred = model.centred(x)
        return [centred.T @ centred]

    dims = len(model.sums)
    covariance = _summed(vectors, products, "double")[0].reshape(dims, dims) / model.n
    variances, found = leading_components(covariance, components)
    varied = variances > 1e-12 * np.trace(covariance)
    model = replace(model, components=found[:, varied], variances=variances[varied], total=float(np.trace(covariance)))
    if not varied.any():
        return model

    def check(x: np.ndarray) -> list[np.ndarray]:  # whitened vectors are centred: their mean is zero but for rounding
        own = model.whitened(x)
        return [own.T @ own, own.sum(axis=0)]

    squares, sums = _summed(vectors, check, "double")
    k = int(varied.sum())
    error = squares.reshape(k, k) / model.n - np.outer(sums, sums) / model.n**2 - np.eye(k)
    return replace(model, identity_error=float(np.abs(error).max()))


def _spread(model: Whitening, x: np.ndarray) -> pa.Array:
    """Every row's exact squared distance from the mean, times ``n`` squared."""
    away = model.n * x - model.sums
    if float(np.abs(away).max()) ** 2 * away.shape[1] < 2.0**62:
        return pa.array((away**2).sum(axis=1)).cast(pa.decimal128(38, 0), safe=False)
    return pa.array([Decimal(int(v)) for v in (away.astype(object) ** 2).sum(axis=1)], pa.decimal128(38, 0))


def whiten(rows: DataFrame, model: Whitening | None, vector: str = "embedding", into: str = "whitened", spread: str = "deviation") -> DataFrame:
    """The rows with a usable vector, each with its whitened one and its exact distance from the mean.

    ``into`` holds one number for each component, and ``spread`` the sum over the dimensions of
    ``(n x - sum)^2`` in whole numbers. Neither may name a column of ``rows``. Without a model there are no rows.
    """
    if {into.lower(), spread.lower()} & {c.lower() for c in rows.columns}:
        raise ValueError(f"{into} or {spread} is a column already")
    schema = T.StructType([*rows.schema.fields, T.StructField(into, T.ArrayType(T.DoubleType())), T.StructField(spread, SPREAD)])
    if model is None:
        return rows.sparkSession.createDataFrame([], schema)
    width, at, names = len(model.variances), rows.columns.index(vector), [f.name for f in schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _whole_numbers(batch.column(at))
                flat = pa.array((model.whitened(x) if width else np.empty((len(x), 0))).ravel())
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * width), flat)
                yield pa.RecordBatch.from_arrays([*batch.columns, lists, _spread(model, x)], names)

    return rows.filter(usable(F.col(f"`{vector}`").cast("array<double>"))).mapInArrow(run, schema)
