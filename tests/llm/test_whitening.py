"""Whitened embeddings against numpy's own eigenvectors, clustered eigenvalues included."""

import math

import numpy as np
import pytest

from mapwrangle.llm import jobs, whitening


@pytest.mark.parametrize("values", [
    np.r_[5, 5, 5, 1, 1 + 1e-9, 1 + 2e-9, np.linspace(0.2, 0.9, 26)], np.logspace(-8, 3, 32), np.ones(32), np.r_[np.zeros(5), np.linspace(1, 2, 27)],
])
def test_eigenvectors_are_exact_to_double_precision(values):
    q = np.linalg.qr(np.random.default_rng(0).normal(size=(32, 32)))[0]
    a = (q * values) @ q.T
    a = (a + a.T) / 2
    found, x = whitening.eigenvectors(a)
    assert np.allclose(found, np.sort(values), rtol=0, atol=1e-14 * values.max())
    assert np.abs(x.T @ x - np.eye(32)).max() < 1e-13
    assert np.abs(a @ x - x * found).max() < 1e-14 * values.max()


def _made_up(n=300, d=8):
    rng = np.random.default_rng(2)
    rows = [(i, [float(np.float32(v)) for v in r], "x") for i, r in enumerate(rng.normal(size=(n, d)) @ rng.normal(size=(d, d)))]
    rows += [(900 + i, rows[0][1], "copy") for i in range(50)]
    return rows + [(1000, None, ""), (1001, [1.0] * (d - 1) + [None], ""), (1002, [math.nan] + [1.0] * (d - 1), ""), (1003, [math.inf] * d, ""), (1004, [1.0], ""), (1005, [], "")]


def test_whitened_embeddings_equal_numpy(spark, tmp_path):
    rows = _made_up()
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, n string").repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = sorted(jobs.whitened_embeddings(spark, str(tmp_path)).collect())
    used = [(i, [math.floor(64 * c) + 1_000_000 for c in e]) for i, e, _ in rows if i < 1000]
    fit = np.array(sorted({tuple(x) for _, x in used}))
    n, sums = len(fit), [sum(map(int, c)) for c in fit.T]
    values, axes = np.linalg.eigh(np.cov((fit - fit.mean(0)).T, bias=True))
    expected = (np.array([x for _, x in used]) - fit.mean(0)) @ axes[:, ::-1] / np.sqrt(values[::-1])
    got = np.array([r.whitened for r in found]).reshape(len(used), 8)
    assert [r.vec_id for r in found[::8]] == [i for i, _ in used] and [r.component for r in found[:8]] == list(range(1, 9))
    assert np.abs(got - expected * np.sign((got * expected).sum(0))).max() < 1e-9
    assert [r.deviation for r in found[::8]] == [sum((n * a - s) ** 2 for a, s in zip(x, sums)) for _, x in used]
    assert np.allclose([r.explained for r in found[:8]], values[::-1] / values.sum()) and found[0].identity_error < 1e-9 and found[0].n == n


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_nothing_to_whiten(spark, tmp_path, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert jobs.whitened_embeddings(spark, str(tmp_path)).collect() == []
