"""Whitening against a plain eigendecomposition of the whole covariance."""

from __future__ import annotations

import numpy as np
import pytest

from metricframe.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, label int, x string"


def test_updates_equal_a_full_decomposition():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(600, 12)) * np.linspace(1, 50, 12)
    x[:, 4] = x[:, 5]
    x[:, 7] = 0
    x[:300] = x[0]
    own, other = whitening.Spectrum.empty(12), whitening.Spectrum.empty(12)
    own.add_vectors(x[:200])
    other.add_vectors(x[200:])
    own.combine(other)
    off = x - x.mean(axis=0)
    assert np.allclose(own.vectors * own.values @ own.vectors.T, off.T @ off, atol=1e-7 * own.values[-1])
    assert np.allclose(own.vectors.T @ own.vectors, np.eye(12), atol=1e-12)


def test_whitened_rows(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(500, 10)) * np.linspace(0.1, 1, 10)).astype("float32")
    vectors[100:150] = vectors[0]
    rows = [(i, v.tolist(), 0, "k") for i, v in enumerate(vectors)]
    odd = [(900, None, 0, "k"), (901, [None] + [0.5] * 9, 0, "k"), (902, [float("nan")] * 10, 0, "k"), (903, [float("inf")] * 10, 0, "k"), (904, [], 0, "k"), (905, [1.0], 0, "k")]
    out = whitening.whitened(spark.createDataFrame(rows + odd, SCHEMA).repartition(20)).toPandas()
    x = np.floor(vectors.astype(float) * 1024).astype(int) + 100_000
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(out) == 500 * 8 and set(out.n) == {500} and out.identity_error.max() < 1e-9
    for k in range(1, 9):
        c = out[out.component == k].sort_values("vec_id")
        plain = (x - x.mean(axis=0)) @ axes[:, -k] / np.sqrt(values[-k])
        assert np.allclose(c.whitened, plain, atol=1e-6) or np.allclose(c.whitened, -plain, atol=1e-6)
        assert np.allclose(c.explained, values[-k] / values.sum())
        assert c.deviation.tolist() == ((500 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [0.5, 1.0])], [(1, [0.5, 1.0]), (None, [0.5, 2.0])], [(1, [1e9, 0.0]), (2, [0.0, 0.0])]])
def test_few_rows(spark, rows):
    """No rows, one, a single direction, and entries too large for exact distances."""
    out = whitening.whitened(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert len(out) == 2 * sum(v is not None for _, v in rows)
    assert all(np.isfinite(r["whitened"]) and 0 <= r["explained"] <= 1 for r in out)
