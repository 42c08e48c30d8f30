"""Text quality by a support-vector machine on Naive Bayes features.

A text is read as two streams: its words, and their forms (the signs in a word,
whether it is all capitals, whether it repeats the word before). Single entries and
pairs of neighbours of either stream are features that a text has or has not. Each
is scaled by the logarithm of how much likelier it is in good texts than in bad
ones, counted over all labelled texts. On these scaled features a linear model is
fitted with hinge loss by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from string import punctuation

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.worker_memory import Remembered, held
from tickerlake.session import cut_lineage
from tickerlake.tables import read_table

N_FEATURES = 1 << 18
#: Labelled texts that the linear model is fitted on, at most; feature counts use all of them.
FIT_ROWS = 20_000
#: The sample comes to the driver in so many parts.
FIT_PARTS = 16
LETTERS = regex.compile(r"[\p{L}\p{M}\p{N}]+")


def word_form(word: bytes) -> int:
    """32 bits of a hash of a word's letters, and 32 of its form."""
    text = word.decode()
    letters = text.strip(punctuation)
    if letters.isalnum():
        form = text.replace(letters, "", 1) if len(letters) < len(text) else ""
    else:
        letters, form = "".join(LETTERS.findall(text)), LETTERS.sub("", text)
    if len(text) > 3 and text.isupper():
        form += "A"
    return xxhash.xxh32_intdigest(letters.lower()) << 32 | xxhash.xxh32_intdigest(form)


def features(text: bytes) -> np.ndarray:
    """Numbers of the features that a text has, ascending."""
    words, forms_of = text.split(), held("word forms", lambda: Remembered(word_form, 100_000))
    both = np.fromiter(map(forms_of.__getitem__, words), np.uint64, len(words))
    letters, forms = both >> np.uint64(32), both & np.uint64(0xFFFFFFFF)
    forms[1:] += (letters[1:] == letters[:-1]).astype(np.uint64) * np.uint64(0x51ED27)
    streams = [s * np.uint64(2 * i + 3) for i, s in enumerate((letters, forms, letters[:-1] * np.uint64(31) + letters[1:], forms[:-1] * np.uint64(37) + forms[1:]))]
    mixed = np.concatenate(streams) * np.uint64(0x9E3779B97F4A7C15)
    numbers = (mixed >> np.uint64(64 - 18)).astype(np.int32)
    numbers.sort()
    return numbers[np.diff(numbers, prepend=-1) != 0]


@dataclass(frozen=True)
class Model:
    """A weight for each feature, already scaled, and a constant."""

    weights: np.ndarray
    constant: float

    def score(self, text: bytes) -> float:
        """How likely the text is good, from 0 to 1."""
        has = features(text)
        margin = self.weights[0][has].sum() / max(1e-9, np.linalg.norm(self.weights[1][has])) + self.constant
        return float(1 / (1 + np.exp(-3 * np.clip(margin, -50, 50))))


def fit_hinge(rows: list[np.ndarray], good: np.ndarray, ratios: np.ndarray, cost: float = 1.0, rounds: int = 12) -> tuple[np.ndarray, float]:
    """Weights and constant of a linear hinge-loss model, by dual coordinate descent.

    A row has the values ``ratios`` at its features, brought to length 1. Both
    classes together weigh the same.
    """
    sign = np.where(good, 1.0, -1.0)
    limit = cost * np.where(good, 0.5 / max(1e-9, good.mean()), 0.5 / max(1e-9, 1 - good.mean()))
    scale = [1 / max(1e-9, np.linalg.norm(ratios[r])) for r in rows]
    weights, constant, dual, rng = np.zeros(len(ratios)), 0.0, np.zeros(len(rows)), np.random.default_rng(0)
    for _ in range(rounds):
        for i in rng.permutation(len(rows)):
            values = ratios[rows[i]] * scale[i]
            gradient = sign[i] * (weights[rows[i]] @ values + constant) - 1
            new = min(max(dual[i] - gradient / 2, 0.0), limit[i])  # a row and its constant have length 2 together
            if new != dual[i]:
                step = (new - dual[i]) * sign[i]
                weights[rows[i]] += step * values
                constant += step
                dual[i] = new
    return weights, constant


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, N_FEATURES), np.int64)
    for batch in batches:
        for good, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            counts[good, features(text.as_py())] += 1
    some = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(counts[1, some]), pa.array(counts[0, some])], names=["feature", "good", "bad"])


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        has = pa.array([features(t.as_py()) for t in batch.column(2)], pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), has], names=["doc_id", "good", "features"])


def _text() -> Column:
    return F.coalesce("text", F.lit("")).cast("binary").alias("text")


def train(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> Model:
    """Learn from ``labels`` (``doc_id``, ``quality`` 0 or 1) and the texts of ``docs``.

    Feature counts cover all labelled texts, the linear fit at most ``fit_rows`` of
    them, chosen by a hash of the id. Null labels are left out; an id labelled
    twice counts as good if any label says so. Without labels of both kinds every
    score is on the side of the one kind, or 0.5.
    """
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg((F.max("quality") > 0).cast("int").alias("good"))
    # Labels grow with the texts, so they are never broadcast; a partition of them is far smaller than one of texts.
    texts = docs.select("doc_id", _text()).join(known.hint("shuffle_hash"), "doc_id").select("good", "text")
    counted = texts.mapInArrow(_count, "feature int, good long, bad long").groupBy("feature").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    counts = np.ones((2, N_FEATURES))
    found = counted.toArrow()  # at most N_FEATURES rows
    counts[:, found["feature"].to_numpy()] += found["good"].to_numpy(), found["bad"].to_numpy()
    ratios = np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())

    order = F.xxhash64("doc_id"), F.col("doc_id")
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _text())
    chosen = known.select(F.col("doc_id").cast("long").alias("doc_id"), "good").join(ids.select("doc_id"), "doc_id", "left_semi").orderBy(*order).limit(fit_rows)
    fitted = ids.join(F.broadcast(chosen), "doc_id").select("doc_id", "good", "text").mapInArrow(_features, "doc_id long, good int, features array<int>")
    part = F.pmod(F.hash("doc_id"), F.lit(FIT_PARTS))
    sample = cut_lineage(fitted.select("doc_id", "good", "features", part.alias("part")), "sample")
    parts = [sample.where(F.col("part") == i).orderBy("doc_id", "features").select("good", "features").toArrow() for i in range(FIT_PARTS)]
    good = np.concatenate([p["good"].to_numpy() for p in parts]).astype(bool)
    if good.all() or not good.any():
        return Model(np.zeros((2, N_FEATURES), np.float32), 0.0 if not len(good) else 1.0 if good.all() else -1.0)
    weights, constant = fit_hinge([f.values.to_numpy() for p in parts for f in p["features"]], good, ratios)
    return Model(np.stack([weights * ratios, ratios]).astype(np.float32), constant)


def _score(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = pa.array([model.value.score(t.as_py()) for t in batch.column(1)], pa.float64())
        yield pa.RecordBatch.from_arrays([batch.column(0), scores], names=["doc_id", "score"])


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; null texts count as empty, which have a score too."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), _text()).mapInArrow(lambda b: _score(b, shared), "doc_id long, score double")


def _keep(batches: Iterator[pa.RecordBatch], model, least: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index("text"))
        yield batch.filter(pa.array([model.value.score((t.as_py() or "").encode()) >= least for t in texts], pa.bool_()))


def keep_good(docs: DataFrame, model: Model, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` with a score of at least ``least``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.mapInArrow(lambda b: _keep(b, shared, least), docs.schema)


def held_out() -> Column:
    """Whether a document is kept from training, to measure the model on."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def trained_on_tables(docs: DataFrame, folder: str) -> Model:
    """A model from the labelled texts of ``docs`` that aren't held out."""
    return train(docs, read_table(docs.sparkSession, folder, "labels").where(~held_out()))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, and whether it was held out of training."""
    docs = read_table(spark, folder, "documents")
    scored = score(docs, trained_on_tables(docs, folder))
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
