"""The classifier on held-out texts, and its fit against the optimum's conditions."""

import os

import numpy as np

from tickerlake.llm import quality
from tickerlake.tables import read_table


def test_held_out_accuracy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = quality.score_documents(spark, folder)
    assert got.count() == read_table(spark, folder, "documents").count()
    rows = got.join(read_table(spark, folder, "labels"), "doc_id").where("held_out").collect()
    assert len(rows) > 50
    assert np.mean([r["predicted"] == r["quality"] for r in rows]) > 0.95


def test_dual_coordinate_descent_meets_the_optimum(spark):
    rng = np.random.default_rng(2)
    rows = [np.unique(rng.integers(0, 30, 6)) for _ in range(80)]
    good = np.array([r.min() < 5 for r in rows])
    ratios = rng.normal(size=30)
    weights, constant = quality.fit_hinge(rows, good, ratios, rounds=3000)

    def loss(w, c):
        margins = [(1 if g else -1) * (w[r] @ (ratios[r] / np.linalg.norm(ratios[r])) + c) for r, g in zip(rows, good)]
        sides = np.where(good, 0.5 / good.mean(), 0.5 / (1 - good.mean()))
        return (w @ w + c * c) / 2 + (sides * np.maximum(0, 1 - np.array(margins))).sum()

    best = loss(weights, constant)
    for _ in range(200):
        assert loss(weights + rng.normal(size=30) * 0.01, constant + rng.normal() * 0.01) >= best - 1e-6


def test_log_ratios_equal_a_plain_count(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    marks = {r["doc_id"]: r["quality"] for r in labels.collect() if r["quality"] is not None}
    counts = np.ones((2, quality.N_FEATURES))
    for row in docs.collect():
        if row["doc_id"] in marks:
            for feature in set(quality.features((row["text"] or "").encode()).tolist()):
                counts[marks[row["doc_id"]], feature] += 1
    good, bad = counts[1] / counts[1].sum(), counts[0] / counts[0].sum()
    assert counts.sum() > counts.size + 1000
    np.testing.assert_allclose(np.abs(quality.train(docs, labels).weights[1]), np.abs(np.log(good / bad)), atol=1e-5)


def test_odd_rows(spark):
    texts = [(1, "good words here", 9), (2, "bad!! bad!! bad!!", 9), (2, "bad!! bad!! bad!!", 9), (3, None, 9), (None, "", 9), (4, "long " * 30000, 9)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, None), (None, 1), (1, 0)], "doc_id long, quality int")
    model = quality.train(docs, labels)
    scores = quality.score(docs, model).collect()
    assert len(scores) == 6 and all(0 <= r["score"] <= 1 for r in scores)
    assert {r["score"] > 0.5 for r in scores if r["doc_id"] == 1} == {True} and {r["score"] > 0.5 for r in scores if r["doc_id"] == 2} == {False}
    assert quality.keep_good(docs, model).where("doc_id = 2").count() == 0
    empty = quality.train(docs.limit(0), labels)
    assert {r["score"] for r in quality.score(docs, empty).collect()} == {0.5}
    assert quality.score(docs.limit(0), model).count() == 0
