"""Components found step by step, against the covariance's own eigenvectors."""

import numpy as np
from pyspark.sql import functions as F

from tickerlake.llm import whitening


def whitened(spark, vectors, k=4):
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>").withColumn("x", F.lit("x")).repartition(3)
    return sorted(whitening.whiten(table, k).collect(), key=lambda r: (r["vec_id"], r["component"]))


def by_eigenvectors(vectors, k):
    x = np.floor(np.array(vectors) * 256)
    fit = np.unique(x, axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    order = np.argsort(-values)[:k]
    return (x - fit.mean(axis=0)) @ vectors[:, order] / np.sqrt(values[order]), values[order] / values.sum(), fit


def test_equals_eigenvectors(spark):
    rng = np.random.default_rng(2)
    for n, width in ((60, 6), (400, 40)):
        vectors = (rng.normal(size=(n, width)) * np.linspace(3, 1, width)).tolist()
        vectors += vectors[:7]
        rows = whitened(spark, list(enumerate(vectors)))
        expected, explained, fit = by_eigenvectors(vectors, 4)
        got = np.array([r["whitened"] for r in rows]).reshape(-1, 4)
        signs = np.sign(got[0]) * np.sign(expected[0])
        assert np.allclose(got, expected * signs, atol=1e-9) and rows[0]["identity_error"] < 1e-9
        assert np.allclose([r["explained"] for r in rows[:4]], explained)
        x, sums = np.floor(np.array(vectors) * 256).astype(int).tolist(), fit.sum(axis=0).astype(int).tolist()
        assert [r["deviation"] for r in rows[::4]] == [sum((len(fit) * c - s) ** 2 for c, s in zip(v, sums)) for v in x]


def test_equal_and_vanishing_deviations():
    rng = np.random.default_rng(4)
    for values in ([5, 5, 5, 4, 4, *np.linspace(3, 1, 25)], [3, 2] + [0] * 28, [1] * 30, [0] * 30, [9, 8, 7, 6, *np.full(196, 0.1)]):
        width = len(values)
        x = np.linalg.qr(rng.normal(size=(250, width)))[0] * values @ np.linalg.qr(rng.normal(size=(width, width)))[0]
        found, vectors = whitening.leading_components(lambda w: (float((x @ w) @ (x @ w)), x.T @ (x @ w)), width, 4)
        assert np.allclose(found, [v for v in values[:4] if v], atol=1e-9)
        assert np.allclose(x.T @ (x @ vectors), vectors * found**2, atol=1e-9) and np.allclose(vectors.T @ vectors, np.eye(len(found)))


def test_odd_vectors(spark):
    nan, good = float("nan"), [(1, [0.5, -0.0]), (2, [0.25, 1.0]), (2, [0.25, 1.0]), (3, [0.0, 0.0])]
    odd = [(4, None), (5, []), (6, [None, 1.0]), (7, [nan, 1.0]), (8, [float("inf"), 1.0]), (9, [1e300, 1.0]), (10, [1.0])]
    rows = whitened(spark, good + odd)
    assert [(r["vec_id"], r["component"], r["n"]) for r in rows] == [(i, c, 3) for i, c in ((1, 1), (1, 2), (2, 1), (2, 1), (2, 2), (2, 2), (3, 1), (3, 2))]
    far = whitened(spark, [(1, [4e15, 1.0]), (2, [-4e15, 1.0]), (3, [0.0, 2.0])])
    assert far[0]["deviation"] is None and abs(far[0]["identity_error"]) < 1e-4
    assert whitened(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])]) == [] == whitened(spark, odd[:2])
