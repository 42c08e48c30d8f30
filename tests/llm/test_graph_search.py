"""Found neighbours against comparing all vectors."""

import os

import numpy as np

from tickerlake.llm import graph_search
from tickerlake.tables import read_table


def by_query(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r["query_id"], r["rank"])):
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    return out


def test_recall_and_exact_scores(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    rows = read_table(spark, folder, "embeddings").toArrow()
    ids, vectors = rows["vec_id"].to_numpy(), np.stack(rows["embedding"].to_numpy()).astype(np.float64)
    got, hits, wanted = by_query(graph_search.nearest_embeddings(spark, folder).collect()), 0, 0
    assert set(got) == {int(i) for i in ids if i % 20 == 0}
    for i, v in zip(ids, vectors):
        if i % 20 == 0:
            scores = vectors @ v
            best = sorted((-s, j) for s, j in zip(scores, ids) if j != i)[:20]
            assert [s for _, s in got[i]] == sorted((s for _, s in got[i]), reverse=True) and len(got[i]) == 20
            exact = dict(zip(ids.tolist(), scores.tolist()))
            assert all(abs(exact[j] - s) < 1e-12 for j, s in got[i])
            hits, wanted = hits + len({j for _, j in best} & {j for j, _ in got[i]}), wanted + 20
    assert hits / wanted >= 0.9


def test_recall_in_separate_groups(spark):
    rng = np.random.default_rng(3)
    n, groups = graph_search.SHARD_VECTORS, 400
    vectors = rng.normal(size=(groups, 32))[np.arange(n) % groups] + 0.3 * rng.normal(size=(n, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    got, hits = by_query(graph_search.nearest(table.where("vec_id % 20 = 0"), table, 20).collect()), 0
    asked = range(0, n, 20)
    for i in asked:
        scores = vectors @ vectors[i]
        scores[i] = -np.inf
        hits += len(set(np.argsort(-scores)[:20].tolist()) & {j for j, _ in got[i]})
    assert hits / (20 * len(asked)) >= 0.95, hits / (20 * len(asked))


def test_odd_vectors_and_ties(spark):
    nan = float("nan")
    rows = [(i, [1.0, 0.0], 0) for i in range(40)] + [(50, None, 0), (51, [0.0, 0.0], 0), (52, [nan, 1.0], 0), (53, [None, 1.0], 0), (54, [0.5, 0.5], 0), (54, [0.5, 0.5], 0), (55, [1.0], 0), (None, [1.0, 1.0], 0)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score int")
    got = by_query(graph_search.nearest(vectors.where("vec_id in (3, 50, 51, 52, 54)"), vectors, 5).collect())
    assert got == {3: [(i, 1.0) for i in (0, 1, 2, 4, 5)], 54: [(i, 0.5) for i in range(5)]}
    few = by_query(graph_search.nearest(vectors.where("vec_id = 1"), vectors.where("vec_id in (1, 54)"), 5).collect())
    assert few == {1: [(54, 0.5)]}
    assert graph_search.nearest(vectors.limit(0), vectors, 5).count() == 0 and graph_search.nearest(vectors, vectors.limit(0), 5).count() == 0


def test_recall_over_many_shards(spark, monkeypatch):
    monkeypatch.setattr(graph_search, "SHARD_VECTORS", 400)
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(4000, 24))
    vectors[:40] *= 3  # near to all others, so their lists of neighbours are cut
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    got, hits = by_query(graph_search.nearest(table.where("vec_id % 20 = 0"), table, 20).collect()), 0
    for i in range(0, 4000, 20):
        scores = vectors @ vectors[i]
        scores[i] = -np.inf
        hits += len(set(np.argsort(-scores)[:20].tolist()) & {j for j, _ in got[i]})
    assert hits / 4000 >= 0.9, hits / 4000


def test_vectors_of_different_sizes(spark):
    long, short = [(i, [1.0, float(i), 0.5]) for i in range(9)], [(i, [1.0, float(i)]) for i in range(20, 25)]
    table = spark.createDataFrame(long + short, "vec_id long, embedding array<double>")
    got = by_query(graph_search.nearest(table.where("vec_id in (1, 20, 21, 22, 23)"), table, 2).collect())
    assert got == {1: [(8, 9.25), (7, 8.25)]}
