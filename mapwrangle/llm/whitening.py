"""Whitening embeddings: uncorrelated components of equal variance, most important first.

The covariance is summed up by the executors, centred before it is multiplied. Its eigenvectors are first found
in single precision and then corrected in double precision by Ogita and Aishima's iteration, which needs
matrix products only. Where eigenvalues lie too close together for it, the space that their vectors span is
settled by a small eigenproblem of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Eigenvalues below this part of their sum count as zero.
ZERO = 1e-12


@dataclass
class Whitening:
    """``axes`` has a unit eigenvector per row and ``variances`` their eigenvalues, largest first; ``sums`` the
    fitted vectors' sum per dimension, which is exact for integers."""

    n: int
    sums: list
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums], np.float64)

    def apply(self, vector: Column) -> Column:
        """The vector's whitened components, in order."""
        mean, scaled = self.mean, self.axes.T / np.sqrt(self.variances)

        @F.arrow_udf("array<double>")
        def project(vectors: pa.Array) -> pa.Array:
            out = (_matrix(vectors, len(mean)) - mean) @ scaled
            return pa.ListArray.from_arrays(pa.array(np.arange(len(out) + 1, dtype=np.int32) * out.shape[1]), pa.array(out.ravel()))

        return project(vector)


    def squared_deviation(self, vector: Column) -> Column:
        """The squared distance of a vector of integers from the mean, times n squared: exact, or null beyond 64 bits."""
        n, sums = self.n, np.array(self.sums, np.int64)

        @F.arrow_udf("long")
        def squares(vectors: pa.Array) -> pa.Array:
            away = n * vectors.flatten().to_numpy().reshape(-1, len(sums)) - sums
            fits = (away.astype(np.float64) ** 2).sum(1) < 2.0**63 * (1 - 1e-9)
            return pa.array((away * away).sum(1), mask=~fits)

        return squares(vector)


def _matrix(vectors: pa.Array, length: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)


def refine(a: np.ndarray, x: np.ndarray, steps: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of the symmetric matrix ``a``, ascending, and its eigenvectors as columns, from approximate ones."""
    size = np.linalg.norm(a, 2)
    for _ in range(steps):
        left = np.eye(len(a)) - x.T @ x
        s = x.T @ a @ x
        s = (s + s.T) / 2  # rounding differences would be divided by the gaps
        values = np.diag(s) / (1 - np.diag(left))
        order = np.argsort(values, kind="stable")
        x, values, left, s = x[:, order], values[order], left[np.ix_(order, order)], s[np.ix_(order, order)]
        error = np.linalg.norm(s - np.diag(values), 2) + size * np.linalg.norm(left, 2)
        near = 2 * error + 4 * np.finfo(float).eps * size
        gaps = values[None, :] - values[:, None]
        far = np.abs(gaps) > near
        correction = np.where(far, (s + values[None, :] * left) / np.where(far, gaps, 1), left / 2)
        x = x + x @ correction
        for first, last in _clusters(values, near):
            part = np.linalg.qr(x[:, first:last])[0]
            centre = values[first:last].mean()
            x[:, first:last] = part @ np.linalg.eigh(part.T @ (a @ part - centre * part))[1]
        if np.abs(correction).max() < 1e-15 * len(a):
            break
    x = x / np.linalg.norm(x, axis=0)
    values = np.einsum("ij,ij->j", x, a @ x)
    order = np.argsort(values, kind="stable")
    return values[order], x[:, order]


def _clusters(values: np.ndarray, near: float) -> list[tuple[int, int]]:
    """Ranges of two or more ascending values with no gap over ``near``."""
    edges = [0, *(np.flatnonzero(np.diff(values) > near) + 1), len(values)]
    return [(a, b) for a, b in zip(edges, edges[1:]) if b - a > 1]


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`refine`, starting from the eigenvectors in single precision."""
    scale = np.abs(a).max() or 1.0
    return refine(a, np.linalg.eigh((a / scale).astype(np.float32))[1].astype(np.float64))


def covariance(vectors: DataFrame, n: int, mean: np.ndarray) -> np.ndarray:
    """Covariance of the ``n`` rows of ``vectors(x)`` around ``mean``, with divisor ``n``.

    Every task sums up the products of its rows; these sums are summed on the executors, in as many tasks as
    the square root of theirs, before the driver adds the rest one by one."""
    d = len(mean)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((d, d))
        for batch in batches:
            centred = _matrix(batch.column(0), d) - mean
            total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(d * d)
        for batch in batches:
            for part in batch.column(0):
                total += np.frombuffer(part.as_buffer())
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    parts = vectors.select("x").mapInArrow(products, "total binary")
    sums = parts.repartition(max(1, math.isqrt(vectors.rdd.getNumPartitions()))).mapInArrow(add, "total binary")
    return sum((np.frombuffer(r.total) for r in sums.toLocalIterator()), np.zeros(d * d)).reshape(d, d) / n


def usable(vectors: DataFrame, column: str, below: float = math.inf) -> DataFrame:
    """The rows whose vector in ``column`` has only numbers of a size under ``below``, and the length that most
    such vectors have; null vectors and entries, NaN and infinities are out."""
    number = lambda c: c.isNotNull() & (F.abs(c) < below)  # false for NaN, which is above all numbers
    whole = vectors.where(F.col(column).isNotNull() & (F.size(column) > 0) & F.forall(column, number))
    lengths = whole.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return whole.where(F.size(column) == (lengths.length if lengths else 0))


def _sums(vectors: DataFrame) -> tuple[int, list]:
    by_place = vectors.select(F.posexplode("x").alias("place", "value")).groupBy("place").agg(F.count("*").alias("n"), F.sum("value").alias("total"))
    sums = sorted(by_place.collect())
    return (sums[0].n if sums else 0), [r.total for r in sums]


def fit(vectors: DataFrame, components: int = 16) -> Whitening:
    """The whitening of the rows of ``vectors(x)``, arrays of finite numbers of one length.

    Every row counts as often as it occurs. Components without variance are left out, so that equal rows, or
    none, have none."""
    n, sums = _sums(vectors)
    fitted = Whitening(n, sums, np.zeros((0, len(sums))), np.zeros(0), 0.0)
    if n:
        spread = covariance(vectors, n, fitted.mean)
        values, axes = eigenvectors(spread)
        fitted.total_variance = float(np.trace(spread))
        chosen = [i for i in range(len(values))[::-1] if values[i] > ZERO * fitted.total_variance][:components]
        fitted.axes, fitted.variances = axes[:, chosen].T, values[chosen]
    return fitted


def identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """How far the covariance of the whitened rows of ``vectors(x)`` is from the identity, at its worst entry."""
    if not len(fitted.variances):
        return 0.0
    whitened = vectors.select(fitted.apply(F.col("x")).alias("x"))
    n, sums = _sums(whitened)
    return float(np.abs(covariance(whitened, n, np.array(sums) / n) - np.eye(len(sums))).max())
