"""From raw documents to training batches: drop poor texts, near copies and shared passages, then pack.

Each stage takes (spark, docs, folder): the documents that the one before kept,
and the folder of input tables. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm import length_buckets, quality, shared_windows, simhash_balls
from tickerlake.session import cut_lineage
from tickerlake.tables import read_table


def drop_poor_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones, takes for good."""
    return quality.keep_good(docs, quality.trained_on_tables(docs, folder))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group: that with the smallest id, or any if none has an id."""
    return simhash_balls.one_of_each_group(docs, n_words=4, distance=4)


def drop_shared_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without passages of 13 words or more that an earlier document has."""
    kept = shared_windows.remove_shared_passages(docs)
    own = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return kept.select(*[own.get(c, F.col(f"row.{c}")).alias(c) for c in docs.columns])


def pack_batches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training batches of similar lengths."""
    return length_buckets.pack_documents(docs)


STAGES = [
    ("quality classifier", drop_poor_texts),
    ("near duplicates", drop_near_copies),
    ("shared passages", drop_shared_passages),
    ("packing", pack_batches),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``, each result written before the next one reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
