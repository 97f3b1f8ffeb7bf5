"""Whitening against plain matrix arithmetic, on vectors made up for the tests."""

import math

import numpy as np
import pytest

from carelake.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string, deviation int"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, "x", 1) for i, v in enumerate(vectors)], SCHEMA)


def test_cross_products_are_exact():
    r = np.random.default_rng(1)
    for rows, top in ((1, 1), (64, 5), (100, 2**20), (3, 2**40)):
        numbers = r.integers(0, top, (rows, 5))
        numbers[:, 2] = 0
        want = numbers.astype(object).T @ numbers.astype(object)
        assert (whitening.cross_products(numbers) == want).all()


def test_whitening(spark):
    r = np.random.default_rng(2)
    base = (r.normal(size=(300, 20)) @ r.normal(size=(20, 20)) * 0.3).astype(np.float32)
    vectors = base.tolist() + [base[0].tolist()] * 500 + [None, [None] + [0.0] * 19, [math.nan] * 20, [math.inf] * 20, [1.5] * 7, []]
    rows = whitening.whole_numbers(frame(spark, vectors))
    model = whitening.fit(rows)
    padded = [v + [0.0] * (20 - len(v)) for v in vectors if v is not None and all(c is not None and math.isfinite(c) for c in v)]
    x = np.floor(64 * np.array(padded)).astype(np.int64) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    assert (model.n, model.sums) == (n, sums.tolist())
    centred = distinct - distinct.mean(axis=0)
    values = np.linalg.eigvalsh(centred.T @ centred / n)[::-1]
    assert np.allclose(model.explained, (values / values.sum())[:16], rtol=1e-9)
    got = sorted(whitening.whiten(rows, model).collect())
    assert [g.deviation for g in got] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    white = np.unique(np.array([g.whitened for g in got]).round(9), axis=0)
    assert white.shape == (n, 16) and np.abs(np.cov(white.T, bias=True) - np.eye(16)).max() < 1e-7
    assert model.identity_error < 1e-9


@pytest.mark.parametrize("vectors, components", [([], None), ([None], None), ([[1.0, 2.0]] * 3, 0), ([[0.0, 1.0], [0.0, 2.0]], 1), ([[]], 0)])
def test_few_vectors(spark, vectors, components):
    rows = whitening.whole_numbers(frame(spark, vectors))
    model = whitening.fit(rows)
    assert (model and len(model.explained)) == components
    got = whitening.whiten(rows, model).collect()
    assert len(got) == (0 if model is None else len(vectors))
    assert all(len(g.whitened) == components for g in got)
