"""Nearest vectors by greedy search in a neighbour graph built with NN-descent.

Vectors are dealt at random to shards of a bounded size. Within its shard each
vector starts with random neighbours. In every round Spark joins the neighbours
of each vector with their own neighbours, and the best of all these stay: a
neighbour of a neighbour is likely a neighbour. A query walks the graph of every
shard from a few entry points, always on to the best vectors not yet visited, and
the best of all shards are its result. Vectors in separate groups have no neighbours
outside their group, so for the walk each also gets a few random links.

Equal vectors are one node of the graph, with as many of their smallest ids as a
result can hold, so large groups of copies cost nothing and lose nothing.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlake.session import cut_lineage
from tickerlake.tables import read_table

SHARD_VECTORS = 8192
QUERY_BLOCK = 4096
NEIGHBOURS = 16
ROUNDS = 5
#: Best vectors that a search keeps; it ends when the neighbours of all are known.
BEAM = 160
#: Random links from and to each vector, over which a search gets from one group to another.
RANDOM_LINKS = 16


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the rows that can take part: no null, zero or non-finite vectors."""
    v = F.col("embedding").cast("array<double>")
    whole = F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    return vectors.where("vec_id is not null").where(F.coalesce(whole, F.lit(False))).select("vec_id", v.alias("vector"))


def usual_size(vectors: DataFrame) -> int:
    """The most frequent number of components, the smallest of these on ties; 0 without vectors."""
    most = vectors.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return most["n"] if most else 0


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()) if len(column) else np.empty((0, 0))


def _best(places: np.ndarray, others: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Which of the pairs are among the ``k`` best of their place."""
    order = np.lexsort((others, -scores, places))
    starts = np.flatnonzero(np.r_[True, np.diff(places[order]) != 0])
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.r_[starts, len(order)]))
    return order[rank < k]


def build_graph(nodes: DataFrame, neighbours: int = NEIGHBOURS, rounds: int = ROUNDS) -> DataFrame:
    """``shard``, ``place`` and ``around``: for every node the places of its neighbours, in both directions.

    ``nodes`` has ``shard``, ``place`` (0, 1, ... within the shard), ``n`` (nodes of the shard) and ``vector``.
    """

    def improve(candidates: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        vectors = np.empty((len(shard), len(shard["vector"].iat[0])), np.float32)
        vectors[shard["place"].to_numpy()] = _matrix(shard["vector"])
        lists = candidates["found"].to_numpy()
        pairs = np.repeat(candidates["place"].to_numpy(), [len(x) for x in lists]).astype(np.int64) * len(shard) + np.concatenate(lists)
        places, others = np.divmod(np.unique(pairs), len(shard))
        places, others = places[places != others], others[places != others]
        cuts = range(0, len(places), 200_000)
        scores = np.concatenate([np.einsum("ij,ij->i", vectors[places[i : i + 200_000]], vectors[others[i : i + 200_000]]) for i in cuts] or [np.empty(0)])
        best = _best(places, others, scores, neighbours)
        return pd.DataFrame({"shard": candidates["shard"].iat[0], "place": places[best].astype(np.int32), "other": others[best].astype(np.int32)})

    random = F.transform(F.sequence(F.lit(1), F.lit(neighbours)), lambda j: F.pmod(F.xxhash64("shard", "place", j), F.col("n")).cast("int"))
    links = nodes.select("shard", "place", F.explode(random).alias("other"))
    for number in range(rounds + 1):
        both = links.union(links.select("shard", "other", "place")).where("place != other")
        around = cut_lineage(both.groupBy("shard", "place").agg(F.collect_set("other").alias("around")), "graph")
        if number == rounds:
            return around
        via = around.select("shard", "place", F.explode(F.slice(F.shuffle("around", 7), 1, 2 * neighbours)).alias("via"))
        theirs = around.select("shard", F.col("place").alias("via"), F.slice(F.shuffle("around", 8), 1, 2 * neighbours).alias("found"))
        own = around.select("shard", "place", F.col("around").alias("found"))
        found = via.join(theirs, ["shard", "via"]).select("shard", "place", "found").union(own)
        shards = nodes.select("shard", "place", "vector")
        links = found.groupBy("shard").cogroup(shards.groupBy("shard")).applyInPandas(lambda c, s: improve(c, s) if len(c) and len(s) else pd.DataFrame({"shard": [], "place": [], "other": []}), "shard int, place int, other int")


def walk(queries: np.ndarray, vectors: np.ndarray, around: np.ndarray, beam: int, step: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the best vectors that greedy search finds for each query, best first.

    ``around`` has the neighbours of each place, filled up with the place itself.
    """
    n, rows = len(vectors), np.arange(len(queries))[:, None]
    beam = min(beam, n)
    seen, open_ = np.zeros((len(queries), n), bool), np.zeros((len(queries), n), bool)
    start = np.linspace(0, n - 1, beam).astype(np.int64)
    best = np.broadcast_to(start, (len(queries), beam)).copy()
    scores = queries @ vectors[start].T
    seen[:, start] = open_[:, start] = True
    while True:
        order = np.argsort(-scores, axis=1, kind="stable")
        best, scores = np.take_along_axis(best, order, 1), np.take_along_axis(scores, order, 1)
        waiting = open_[rows, best] & (scores > -np.inf)
        if not waiting.any():
            return best, scores
        first = np.argsort(~waiting, axis=1, kind="stable")[:, :step]
        chosen = np.take_along_axis(best, first, 1)
        found = around[chosen].reshape(len(queries), -1)
        found = np.where(np.repeat(np.take_along_axis(waiting, first, 1), around.shape[1], axis=1), found, chosen[:, :1])
        open_[rows, chosen] = False
        found.sort(axis=1)
        new = ~seen[rows, found]
        new[:, 1:] &= found[:, 1:] != found[:, :-1]
        seen[rows, found] = True
        more = np.where(new, np.einsum("qd,qkd->qk", queries, vectors[found]), -np.inf)
        open_[np.nonzero(new)[0], found[new]] = True
        best, scores = np.concatenate([best, found], 1), np.concatenate([scores, more], 1)
        top = np.argpartition(-scores, beam - 1, axis=1)[:, :beam]
        best, scores = np.take_along_axis(best, top, 1), np.take_along_axis(scores, top, 1)


def nearest(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each of ``queries``: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both have ``vec_id`` and ``embedding``. A row with the query's own id is not its
    result. Ties go to the smaller id. Null, zero and non-finite vectors take no
    part, nor do vectors and queries with another number of components than most of ``vectors``. Rows that repeat id and vector count once; an id with several vectors
    may stand in a result with each. The search is approximate; scores are exact.
    """
    good = usable(vectors).distinct()
    size = usual_size(good)
    good = good.where(F.size("vector") == size)
    smallest = Window.partitionBy("vector").orderBy("vec_id")
    few = good.withColumn("rank", F.row_number().over(smallest)).where(F.col("rank") <= k + 1)
    distinct = cut_lineage(few.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "vectors")
    shards = max(1, math.ceil(distinct.count() / SHARD_VECTORS))
    shard = F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int")
    placed = distinct.withColumn("shard", shard).withColumn("place", F.row_number().over(Window.partitionBy("shard").orderBy("vector")) - 1)
    nodes = cut_lineage(placed.withColumn("n", F.count("*").over(Window.partitionBy("shard"))), "nodes")
    graph = build_graph(nodes)

    asked = cut_lineage(usable(queries).where(F.size("vector") == size).distinct(), "queries")
    blocks = max(1, math.ceil(asked.count() / QUERY_BLOCK))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    index = nodes.join(graph, ["shard", "place"], "left").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(queries: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(shard):
            shard = shard.sort_values("place")
            exact, ids = _matrix(shard["vector"]), shard["ids"].to_numpy()
            lists = [x if x is not None else [] for x in shard["around"]]
            around = np.repeat(np.arange(len(shard))[:, None], min(3 * NEIGHBOURS, max(1, *map(len, lists), 1)), axis=1)
            for i, x in enumerate(lists):
                if len(x) > around.shape[1]:  # a vector that is near many keeps the nearest
                    x = x[np.argsort(-(exact[x] @ exact[i]), kind="stable")[: around.shape[1]]]
                around[i, : len(x)] = x
            rng = np.random.default_rng(0)
            around = np.column_stack([around, *(rng.permutation(len(shard)) for _ in range(RANDOM_LINKS))])
            vectors, wanted, own = exact.astype(np.float32), _matrix(queries["vector"]), queries["vec_id"].to_numpy()
            for i in range(0, len(wanted), 128):
                best, _ = walk(wanted[i : i + 128].astype(np.float32), vectors, around, BEAM)
                for query, q, places in zip(own[i : i + 128], wanted[i : i + 128], best):
                    scores = exact[places] @ q
                    found = [(-s, v) for s, p in zip(scores.tolist(), places) for v in ids[p] if v != query]
                    out += [(query, v, -s) for s, v in sorted(found)[:k]]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    found = asked.groupBy("shard", "block").cogroup(index.groupBy("shard", "block")).applyInPandas(search, "query_id long, vec_id long, score double")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest others of every twentieth embedding."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest(vectors.where("vec_id % 20 = 0"), vectors, k=20)
