"""Near-duplicate groups: SimHash fingerprints joined by meet-in-the-middle ball hashing.

Two fingerprints that differ in few bits have a value half-way between them. So
every fingerprint emits all its variants within half the distance, and whoever
meets on a variant is close. For an odd distance the halves differ: a fingerprint
emits within the larger half and marks what also lies within the smaller one; a
meeting counts if one of the two is marked.

A distance of 4 gives 2081 variants. They are dealt out by their leading bits, and
only the fingerprint travels, once for each set of leading bits that its variants
have (37 for 8 bits); its variants with those bits are made where it arrives. The
number of leading bits grows with the number of fingerprints, so a bucket keeps
its size. A bucket that many close fingerprints crowd into is worked on in
slices, each by its own task. Equal fingerprints count once, so exact copies cost nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.session import cut_lineage
from tickerlake.tables import read_table

SEED = 42
#: Variants that one task sorts at a time.
BUCKET_VARIANTS = 2_000_000


def simhash(text: bytes, n_words: int) -> int:
    """64 bits: each set if it is set in over half the hashes of all runs of ``n_words`` words, A-Z lower-cased.

    Words end at ASCII white space. A text with fewer words is one run; one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined, lengths = b" ".join(words), np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    first, last = (ends - lengths)[: max(1, len(words) - n_words + 1)].tolist(), ends[min(n_words, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(first, last)], ">u8")
    counts = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(">u8")[0])


def _fingerprint(batches: Iterator[pa.RecordBatch], n_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.fromiter((simhash(t.as_py(), n_words) for t in batch.column("text")), np.uint64, batch.num_rows)
        others = batch.select([n for n in batch.schema.names if n != "text"])
        yield pa.RecordBatch.from_arrays([*others.columns, pa.array(prints.view(np.int64))], names=[*others.schema.names, "fingerprint"])


def fingerprints(docs: DataFrame, n_words: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (its 64 bits as a long) of every row; null texts count as empty."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(lambda b: _fingerprint(b, n_words), "doc_id long, fingerprint long")


def flips(n_bits: int, most: int) -> np.ndarray:
    """All masks of ``n_bits`` bits with up to ``most`` bits set, fewest first."""
    return np.array([sum(1 << b for b in bits) for k in range(most + 1) for bits in combinations(range(n_bits), k)], np.uint64)


def _meetings(prints: np.ndarray, bucket: int, lead: int, distance: int, part: int, parts: int) -> np.ndarray:
    """Pairs of places in ``prints`` that meet on a variant with the leading bits ``bucket``; each meeting is joined to one of its members."""
    far, near = (distance + 1) // 2, distance // 2
    low = 64 - lead
    spent = np.bitwise_count((prints >> np.uint64(low)) ^ np.uint64(bucket)) if lead else np.zeros(len(prints), np.uint8)
    values, owners, marks = [], [], []
    for used in range(far + 1):
        mine = np.flatnonzero(spent == used)
        masks = flips(low, far - used)
        marked = np.bitwise_count(masks) + used <= near
        step = max(1, BUCKET_VARIANTS // len(masks))
        for some in (mine[i : i + step] for i in range(0, len(mine), step)):
            made = (prints[some] & np.uint64((1 << low) - 1))[:, None] ^ masks
            own, mark = np.broadcast_to(some[:, None], made.shape), np.broadcast_to(marked, made.shape)
            keep = (made * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(parts) == part if parts > 1 else np.ones(made.shape, bool)
            values.append(made[keep])
            owners.append(own[keep])
            marks.append(mark[keep])
    values, owners, marks = np.concatenate(values), np.concatenate(owners), np.concatenate(marks)
    order = np.lexsort((~marks, values)) if distance % 2 else np.argsort(values)
    values, owners, marks = values[order], owners[order], marks[order]
    starts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
    centre = np.repeat(starts, np.diff(np.r_[starts, len(values)]))  # a marked member, if there is one
    met = marks[centre] & (centre != np.arange(len(values)))
    pairs = np.unique(np.stack([owners[centre[met]], owners[met]], axis=1), axis=0)
    return pairs[np.bitwise_count(prints[pairs[:, 0]] ^ prints[pairs[:, 1]]) <= distance]


def _roots(pairs: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` places the smallest place that ``pairs`` connect it to."""
    root = list(range(n))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for a, b in pairs.tolist():
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return np.array([find(i) for i in range(n)])


def close_fingerprints(distinct: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all of ``fingerprint`` within ``distance`` bits of each other, directly or over others.

    Every chain of close fingerprints is connected, and nothing else is; of a
    group, only as many links are given as connect it.
    """
    n = distinct.count()
    variants = len(flips(64, (distance + 1) // 2))
    lead = min(24, max(0, math.ceil(math.log2(max(1, n * variants / BUCKET_VARIANTS)))))
    masks = F.array(*[F.lit(int(m)) for m in flips(lead, (distance + 1) // 2)])
    own = F.shiftrightunsigned("fingerprint", 64 - lead) if lead else F.lit(0).cast("long")
    sent = distinct.select("fingerprint", own.alias("own"), F.explode(masks).alias("mask")).select("fingerprint", F.col("own").bitwiseXOR(F.col("mask")).alias("bucket"), "mask")
    # Only fingerprints with the bucket's own leading bits have many variants there.
    crowded = distinct.groupBy(own.alias("bucket")).count().select("bucket", F.ceil(F.col("count") * variants / (4 * BUCKET_VARIANTS)).cast("int").alias("parts")).where("parts > 1")
    sliced = sent.join(crowded, "bucket", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    sliced = sliced.select("fingerprint", "bucket", "parts", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))

    def joined(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        bucket, part, parts = map(int, key)
        prints = np.sort(group["fingerprint"].to_numpy()).view(np.uint64)
        root = _roots(_meetings(prints, bucket, lead, distance, part, parts), len(prints))
        moved = root != np.arange(len(prints))
        return pd.DataFrame({"a": prints[moved].view(np.int64), "b": prints[root[moved]].view(np.int64)})

    return sliced.groupBy("bucket", "part", "parts").applyInPandas(joined, "a long, b long").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for every node of the links ``a``, ``b``.

    Each round hangs the larger neighbours of every node on the smallest one, then
    the smaller ones too. A round is written to the shared folder, so a lost
    executor costs one round at most.
    """
    a, b = F.col("a"), F.col("b")
    links = links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    before = None
    while True:
        links = cut_lineage(links.distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64(a, b).cast("decimal(38,0)"))).collect()[0]
        if now == before or not now[0]:
            roots = links.select(b.alias("node"), b.alias("root")).distinct()
            return links.select(a.alias("node"), b.alias("root")).union(roots)
        before = now
        both = links.union(links.select(b, a).toDF("a", "b"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.where(b > a).join(least, "a").select(b.alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        links = small.select("a", F.col("least").alias("b")).union(small.where(b != F.col("least")).select(b, F.col("least")))


def one_of_each_group(docs: DataFrame, n_words: int, distance: int) -> DataFrame:
    """The rows of ``docs`` without near duplicates: each group keeps that with the smallest doc_id, or any if none has an id.

    Ids may be missing or repeated, so rows are told apart by id and text; of equal ones one
    stays. Each fingerprint is reduced to its first document before groups are
    joined, so no task gets a whole group.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    own = [F.col("doc_id").isNull().alias("no_id"), F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"), F.md5(text).alias("digest")]
    prints = docs.select(*own, text.alias("text")).mapInArrow(lambda b: _fingerprint(b, n_words), "no_id boolean, id long, digest string, fingerprint long")
    first = cut_lineage(prints.groupBy("fingerprint").agg(F.min(F.struct("no_id", "id", "digest")).alias("first")), "fingerprints")
    roots = connected_components(close_fingerprints(first.select("fingerprint"), distance)).withColumnRenamed("node", "fingerprint")
    grouped = first.join(roots, "fingerprint", "left").groupBy(F.coalesce("root", "fingerprint")).agg(F.min("first").alias("first"))
    rows, key = docs.select(*own, F.struct(*docs.columns).alias("row")), ["no_id", "id", "digest"]
    return rows.join(grouped.select("first.*"), key, "left_semi").dropDuplicates(key).select("row.*")


def near_duplicate_groups(docs: DataFrame, n_words: int, distance: int) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id``: the smallest doc_id reachable over fingerprints within ``distance`` bits.

    Every row gives one row, repeated or not. Rows without an id belong to groups but
    name none, unless a group has no other. Texts without words all have
    fingerprint 0 and are linked like others. Other columns are left out.
    """
    prints = cut_lineage(fingerprints(docs, n_words), "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(close_fingerprints(first.select("fingerprint"), distance)).withColumnRenamed("node", "fingerprint")
    grouped = first.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    names = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(grouped.join(names, "root").select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word runs, fingerprints within four bits."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"), n_words=4, distance=4)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
