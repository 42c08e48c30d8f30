"""Document fingerprints that keep a fixed fraction of all shingle hashes.

Every run of 12 characters is hashed evenly over 32 bits, and every hash below a
fixed fraction of that range is kept. Whether a shingle is kept depends on the
shingle alone, so sketches of parts merge into the sketch of the whole, and the
share of one document found in another can be estimated however unequal their
lengths are.

A short text has few hashes or none below that fraction, so a sketch keeps its
smallest hashes up to a least number in any case. Two sketches are compared over
the range of hashes that both have in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.tables import read_table

SHINGLE_CHARS = 12
#: One hash in so many is kept.
SCALE = 16
#: So many of the smallest hashes are kept at least, if the text has them.
LEAST_HASHES = 32

_FACTORS = np.random.default_rng(20).integers(1, 2**63, SHINGLE_CHARS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

OUTPUT = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_chars", pa.int64()),
        ("edited_text", pa.string()),
        ("fingerprint", pa.string()),
        ("edited_fingerprint", pa.string()),
        ("near_edited", pa.float64()),
        ("near_next", pa.float64()),
        ("contained_in_edited", pa.float64()),
        ("contained_in_next", pa.float64()),
    ]
)
OUTPUT_DDL = (
    "doc_id long, n_chars long, edited_text string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double, contained_in_edited double, contained_in_next double"
)


def _always_kept(scale: int) -> int:
    """The largest hash that every sketch keeps."""
    return (1 << 32) // scale - 1


def sketch(text: str, scale: int = SCALE) -> np.ndarray:
    """Kept shingle hashes of ``text``, ascending. A shorter text is one shingle; an empty one has none."""
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
    if not len(codes):
        return np.empty(0, np.uint32)
    codes = np.pad(codes, (0, max(0, SHINGLE_CHARS - len(codes))))
    n = len(codes) - SHINGLE_CHARS + 1
    mixed = codes[:n] * _FACTORS[0]
    for i in range(1, SHINGLE_CHARS):
        mixed += codes[i : i + n] * _FACTORS[i]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    hashes = (mixed >> np.uint64(32)).astype(np.uint32)
    low = np.unique(hashes[hashes <= _always_kept(scale)])
    return low if len(low) >= LEAST_HASHES else np.unique(hashes)[:LEAST_HASHES]


def to_fingerprint(hashes: np.ndarray) -> str:
    """Eight hex digits a hash, ascending."""
    return hashes.astype(">u4").tobytes().hex()


def from_fingerprint(fingerprint: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(fingerprint), ">u4").astype(np.uint32)


def merge(*sketches: np.ndarray, scale: int = SCALE) -> np.ndarray:
    """The sketch of texts taken together, from sketches of the same ``scale``."""
    hashes = np.unique(np.concatenate(sketches))
    return hashes[: max(LEAST_HASHES, np.count_nonzero(hashes <= _always_kept(scale)))]


def _comparable(a: np.ndarray, b: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Both sketches up to the largest hash below which neither leaves one out."""
    last = min((max(_always_kept(scale), int(x[-1])) for x in (a, b) if len(x) >= LEAST_HASHES), default=(1 << 32) - 1)
    return a[a <= last], b[b <= last]


def containment(a: np.ndarray, b: np.ndarray, scale: int = SCALE) -> float:
    """Estimated share of the shingles of ``a`` that ``b`` has; for an empty sketch, whether both are empty.

    A short text may have no hash in the range that the sketch of a much longer one covers; that gives 0.
    """
    if not len(a):
        return float(not len(b))
    a, b = _comparable(a, b, scale)
    return len(np.intersect1d(a, b, assume_unique=True)) / len(a) if len(a) else 0.0


def likeness(a: np.ndarray, b: np.ndarray, scale: int = SCALE) -> float:
    """Estimated share of all shingles of two texts that they have in common; 1 for two empty sketches."""
    a, b = _comparable(a, b, scale)
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both) if len(a) or len(b) else 1.0


def _copy_borders(batches: Iterator[pa.RecordBatch], borders: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Adds each row's range, and a copy of each range's first rows for the range before."""
    for batch in batches:
        at = batch.column(0).to_numpy(zero_copy_only=False)
        part = np.searchsorted(borders, at)
        yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(np.zeros(len(at), bool)), *batch.columns], names=["part", "copied", *batch.schema.names])
        first = np.flatnonzero(borders[part] == at)
        if len(first):
            copies = batch.take(pa.array(first))
            yield pa.RecordBatch.from_arrays(
                [pa.array((part[first] + 1) % len(borders), pa.int32()), pa.array(np.ones(len(first), bool)), *copies.columns], names=["part", "copied", *batch.schema.names]
            )


def _compare(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Results for rows sorted by range, each with the row after it; copied rows only follow others."""
    held, done = None, []
    for batch in batches:
        for i in range(batch.num_rows):
            part, copied, _, doc_id, text = (batch.column(c)[i].as_py() for c in range(5))
            if held and held[0] == part:
                done.append(_compared(*held[1:], text, own := sketch(text)))
            elif not copied:
                own = sketch(text)
            held = None if copied else (part, doc_id, text, own)
            if len(done) >= rows:
                yield pa.RecordBatch.from_pylist(done, schema=OUTPUT)
                done = []
    if done:
        yield pa.RecordBatch.from_pylist(done, schema=OUTPUT)


def _compared(doc_id: int | None, text: str, own: np.ndarray, following: str, theirs: np.ndarray) -> dict:
    half = len(text) // 2
    edited_text = text[: len(text) - half] + following[:half]
    edited = sketch(edited_text)
    values = (doc_id, len(text), edited_text, to_fingerprint(own), to_fingerprint(edited))
    return dict(zip(OUTPUT.names, (*values, likeness(own, edited), likeness(own, theirs), containment(own, edited), containment(own, theirs))))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of an edited one, and how alike they are.

    The next document is the one with the next smaller ``doc_id``; after the last
    comes the first. The edited text has its later half replaced by the start of
    the next document. Null texts count as empty. Documents without an id come
    last; those that share an id follow each other, ordered by a hash of their
    texts. Other columns are left out. A single document is its own next one.

    Neighbours are found without a global sort in one task: ids are cut into
    ranges, and the first document of each range is copied to the one before.
    """
    spark = docs.sparkSession
    at = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    texts = docs.select(at.alias("at"), F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    n_ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    steps = [i / n_ranges for i in range(1, n_ranges)] + [1.0]
    borders = np.unique(np.array(texts.agg(F.percentile_approx("at", steps, 10_000)).collect()[0][0] or [0], np.int64))
    spread = texts.mapInArrow(lambda b: _copy_borders(b, borders), "part int, copied boolean, at long, doc_id long, text string")
    order = ["part", "copied", F.desc("at"), F.xxhash64("text")]
    return spread.repartition("part").sortWithinPartitions(*order).mapInArrow(_compare, OUTPUT_DDL)


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and their edited texts, with the digest of each edited text."""
    compared = compare_with_edits(read_table(spark, folder, "documents"))
    return compared.withColumn("edited_text", F.sha2("edited_text", 256)).withColumnRenamed("edited_text", "edited_sha256")
