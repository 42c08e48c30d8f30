"""Batches of similar lengths with the least padding.

Sequences in a batch are padded to one length. Dynamic programming over the
histogram of all lengths finds the bucket boundaries with the least padding in
total. Inside each bucket, batches take as many sequences as the token budget holds.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.token_files import text_encoder
from tickerlake.operators.ordering import sequence_number
from tickerlake.session import cut_lineage
from tickerlake.tables import read_table


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The up to ``buckets`` lengths to pad to that cost the least padding; ``lengths`` ascend."""
    n = len(lengths)
    rows, tokens = np.r_[0, np.cumsum(counts)], np.r_[0, np.cumsum(counts * lengths)]
    least, cuts = lengths * rows[1:] - tokens[1:], []  # least[j]: padding of the lengths up to j in the buckets so far
    for _ in range(min(buckets, n) - 1):
        before, cut = np.r_[0, least[:-1]], np.zeros(n, np.int64)
        for j in range(n):  # the last bucket has the lengths i to j, all padded to the last
            total = before[: j + 1] + lengths[j] * (rows[j + 1] - rows[: j + 1]) - (tokens[j + 1] - tokens[: j + 1])
            cut[j] = total.argmin()
            least[j] = total[cut[j]]
        cuts.append(cut)
    ends, last = [], n - 1
    while last >= 0:
        ends.append(int(lengths[last]))
        last = int(cuts.pop()[last]) - 1 if cuts else -1
    return ends[::-1]


def pack(docs: DataFrame, max_tokens: int = 2048, buckets: int = 16, batch_tokens: int = 65_536) -> DataFrame:
    """Sequences of at most ``max_tokens`` tokens, dealt to batches.

    ``docs`` has ``doc_id`` and ``n_tokens``. A longer document gives several
    sequences. Returns ``doc_id``, ``first_token``, ``n_tokens``, ``padded_tokens`` (the
    bucket), ``batch`` (counted in each bucket) and ``slot``. No batch exceeds
    ``batch_tokens`` with its padding, unless one sequence does. Batches mix documents by a
    hash. Null and zero lengths give no sequence; every other row does, repeated
    or not. Other columns are left out.
    """
    firsts = F.sequence(F.lit(0).cast("long"), F.col("n_tokens") - 1, F.lit(max_tokens).cast("long"))
    whole = docs.where("n_tokens > 0").select("doc_id", F.col("n_tokens").cast("long").alias("n_tokens"))
    cut = whole.select("doc_id", F.explode(firsts).alias("first_token"), F.col("n_tokens").alias("all"))
    sequences = cut.select("doc_id", "first_token", F.least(F.lit(max_tokens), F.col("all") - F.col("first_token")).alias("n_tokens"))
    histogram = sorted(tuple(r) for r in sequences.groupBy("n_tokens").count().collect())  # at most max_tokens rows
    ends = best_boundaries(*np.array(histogram, np.int64).T, buckets) if histogram else [max_tokens]
    padded = F.least(*[F.when(F.col("n_tokens") <= end, F.lit(end)) for end in ends], F.lit(ends[-1]))
    numbered = sequence_number(
        sequences.withColumn("padded_tokens", padded), [F.xxhash64("doc_id", "first_token"), "doc_id", "first_token", "n_tokens"], ["padded_tokens"], "number"
    )
    room = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("padded_tokens")))
    place = F.col("number") - 1
    return numbered.select("doc_id", "first_token", "n_tokens", "padded_tokens", F.floor(place / room).alias("batch"), (place % room).cast("int").alias("slot"))


def _count_tokens(batches: Iterator[pa.RecordBatch], tokenizer_json, by_word: bool) -> Iterator[pa.RecordBatch]:
    encode = text_encoder(tokenizer_json.value, by_word)
    for batch in batches:
        counts = pa.array([len(encode(t.as_py())) // 4 + 1 for t in batch.column(1)], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column(0), counts], names=["doc_id", "n_tokens"])


def token_counts(docs: DataFrame, tokenizer_file: str, by_word: bool = False) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every whole text with one end token; null texts count as empty."""
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = docs.sparkSession.sparkContext.broadcast(f.read())
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(lambda b: _count_tokens(b, tokenizer_json, by_word), "doc_id long, n_tokens long")


def pack_documents(docs: DataFrame) -> DataFrame:
    """Batches of all documents, measured in tokens of the lower-case word tokenizer."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(cut_lineage(token_counts(docs, tokenizer, by_word=True), "token-counts"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Length-bucketed batches of all documents."""
    return pack_documents(read_table(spark, folder, "documents"))
