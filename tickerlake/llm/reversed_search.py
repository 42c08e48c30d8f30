"""Ranking all documents for a set of items, with the search turned round.

An index of documents would have to hold the whole corpus. Here the index is of the
items: it leads from each of their terms to the items with that term. It is small, so it travels
to the documents. The term counts of each document stream through it once, and each task
keeps the best documents of every item in a heap of fixed size. The heaps of all tasks are
merged at the end.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlake.llm.item_words import BLOCK_BYTES, WORD_BYTES, item_blocks
from tickerlake.session import cut_lineage
from tickerlake.tables import read_table

#: Scores of documents for items that are worked out at a time.
CELLS = 200_000
COUNTS = "doc_id long, n long, terms array<int>, counts array<long>"
FOUND = "item_id long, doc_id long, score long"


class Items:
    """Inverted index of a block of items: ``starts`` and ``holders`` give the items of each term."""

    def __init__(self, ids: list, texts: list[bytes]):
        of: dict = {}
        for i, text in zip(ids, texts):
            of.setdefault(i, set()).update(text.translate(WORD_BYTES).split())
        self.ids = list(of)
        self.terms = {term: i for i, term in enumerate(sorted(set().union(*of.values())))}
        pairs = np.array(sorted((self.terms[t], i) for i, terms in enumerate(of.values()) for t in terms), np.int64).reshape(-1, 2)
        self.holders = pairs[:, 1]
        self.starts = np.searchsorted(pairs[:, 0], np.arange(len(self.terms) + 1))


def _count(batches: Iterator[pa.RecordBatch], terms) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            words = text.as_py().translate(WORD_BYTES).split()
            if words:
                found = Counter(map(terms.value.get, words))
                found.pop(None, None)
                rows.append((doc_id, len(words), list(found), list(found.values())))
        columns = zip(*rows) if rows else [[]] * 4
        types = pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "n", "terms", "counts"])


class Ranking:
    """The ``k`` best documents of each item so far, in heaps with the worst on top."""

    def __init__(self, items: int, k: int):
        self.k, self.heaps, self.least = k, [[] for _ in range(items)], np.ones(items)

    def update(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """``scores`` has a row for each document and a column for each item."""
        for row, item in zip(*(x.tolist() for x in np.nonzero(scores >= self.least))):
            entry, heap = (int(scores[row, item]), -int(ids[row])), self.heaps[item]
            if len(heap) < self.k:
                heapq.heappush(heap, entry)
            else:
                heapq.heappushpop(heap, entry)
            if len(heap) == self.k:
                self.least[item] = heap[0][0]


def _rank(batches: Iterator[pa.RecordBatch], index, weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> Iterator[pa.RecordBatch]:
    items: Items = index.value
    width = len(items.ids)
    best, step = Ranking(width, k), max(1, CELLS // width)
    for whole in batches:
        for batch in (whole.slice(i, step) for i in range(0, whole.num_rows, step)):
            lengths = np.array([90 * n * n_docs // n_terms + 10 for n in batch.column(1).to_pylist()], np.int64)
            terms, counts = (c.flatten().to_numpy() for c in batch.columns[2:])
            doc = np.repeat(np.arange(len(lengths)), batch.column(2).value_lengths().to_numpy())
            values = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * lengths[doc]))
            sizes = items.starts[terms + 1] - items.starts[terms]
            holder = items.holders[np.repeat(items.starts[terms] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
            cells = np.repeat(doc, sizes) * width + holder
            # Sums of whole numbers far below 2**53 are exact in doubles.
            scores = np.bincount(cells, np.repeat(values, sizes), len(lengths) * width)
            best.update(batch.column(0).to_numpy(), scores.reshape(-1, width))
    rows = [(items.ids[i], -doc_id, score) for i, heap in enumerate(best.heaps) for score, doc_id in heap]
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=["item_id", "doc_id", "score"])


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``k`` documents that match each item best.

    Terms are runs of digits, letters and non-ASCII characters of ``text``; case of A-Z is ignored. Rare terms
    weigh more, repeats add less and less, and long documents count less. A score is a whole number;
    documents that score 0 are left out, and ties go to the smaller id. Null and empty texts have no terms.
    Documents without an id count for the weights but aren't ranked; repeated rows are ranked each.
    Items that share an id (or have none) are one, with the terms of all.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    found = spark.createDataFrame([], FOUND)
    for block in item_blocks(items, block_bytes):
        index = Items(block["item_id"].to_pylist(), block["text"].to_pylist())
        if not index.terms:
            continue
        terms, shared = (spark.sparkContext.broadcast(x) for x in (index.terms, index))  # bounded by block_bytes
        counted = cut_lineage(texts.mapInArrow(lambda b, terms=terms: _count(b, terms), COUNTS), "term-counts")
        n_docs, n_terms = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        holding = np.zeros(len(index.terms), np.int64)
        for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # a row for each term of the block
            holding[term] = n
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
        ranked = counted.where("doc_id is not null").mapInArrow(lambda b, i=shared, w=weights, n=n_docs, t=n_terms: _rank(b, i, w, n, t, k), FOUND)
        found = found.union(ranked)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def best_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return best_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
