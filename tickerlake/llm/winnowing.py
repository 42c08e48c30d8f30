"""Finding benchmark passages in documents by winnowing.

Of every window of consecutive words only one short run of words is kept as its
fingerprint: that with the smallest hash. Equal windows have equal fingerprints, so a
passage that a document shares with an item can't be missed. Fingerprints of
documents are joined with those of the items, and each match is extended to the windows
that have it, which are compared word by word.

The items travel to the documents, not the other way round: texts are read once for each
block of items and never shuffled, however many documents hold the same passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.item_words import BLOCK_BYTES, WORD_BYTES, item_blocks
from tickerlake.session import cut_lineage
from tickerlake.tables import read_table

#: Words in a fingerprint.
SHORT_WORDS = 5
#: Text that is hashed at a time, unless one document has more.
CHUNK_BYTES = 250_000
FACTOR = 0x9E3779B97F4A7C15
HITS = "n_words long, spans array<struct<first:int,words:int>>, items array<string>"


def powers(factor: int, n: int) -> np.ndarray:
    """1, factor, factor², ... modulo 2**64."""
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(max(0, n - 1), factor, np.uint64)])


class SpanHashes:
    """Hashes of any stretch of a sequence of numbers, equal for equal stretches, from running sums."""

    def __init__(self, values: np.ndarray):
        n = len(values) + 1
        self.sums = np.r_[np.uint64(0), np.cumsum(values * powers(FACTOR, n)[:-1], dtype=np.uint64)]
        self.shift = powers(pow(FACTOR, -1, 2**64), n)

    def __call__(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        found = (self.sums[end] - self.sums[first]) * self.shift[first]
        found = (found ^ found >> np.uint64(32)) * np.uint64(FACTOR)
        return found ^ found >> np.uint64(29)


class Words:
    """Words of several texts: their places in ``data``, their hashes, and how many words of its text follow each, itself included."""

    def __init__(self, texts: list[bytes]):
        self.data = b" ".join(texts).translate(WORD_BYTES)
        code = np.frombuffer(self.data, np.uint8)
        change = np.flatnonzero(np.diff(np.r_[False, code != 32, False].astype(np.int8)))
        self.starts, self.ends = change[::2], change[1::2]
        self.hashes = SpanHashes(code.astype(np.uint64))(self.starts, self.ends)
        until = np.searchsorted(self.starts, np.cumsum([len(t) + 1 for t in texts]))
        self.counts = np.diff(np.r_[0, until])
        self.left = np.repeat(until, self.counts) - np.arange(len(self.starts))
        self.spans = SpanHashes(self.hashes)

    def text(self, first: int, words: int) -> bytes:
        """``words`` words, joined by one space."""
        return b" ".join(self.data[self.starts[first] : self.ends[first + words - 1]].split())

    def windows(self, words: int) -> np.ndarray:
        """First words of all windows of ``words`` words; none crosses texts."""
        return np.flatnonzero(self.left >= words)

    def fingerprints(self, first: np.ndarray, words: int) -> np.ndarray:
        """Hash of the fingerprint of each window: the smallest of its short runs, leftmost on ties."""
        short = min(SHORT_WORDS, words)
        if not len(first):
            return np.empty(0, np.uint64)
        runs = np.arange(len(self.hashes) - short + 1)
        hashes = self.spans(runs, runs + short)
        least, span, width = hashes & np.uint64(0xFFFFFFFF00000000) | runs.astype(np.uint64), 1, words - short + 1
        while 2 * span <= width:
            least, span = np.minimum(least[:-span], least[span:]), 2 * span
        if span < width:
            least = np.minimum(least[: len(least) - (width - span)], least[width - span :])
        return hashes[(least[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)]


class Items:
    """Windows of a block of items, by fingerprint and by hash."""

    def __init__(self, ids: list[str | None], texts: list[bytes], words: int):
        self.ids, self.words = np.array(ids, object), Words(texts)
        item = np.repeat(np.arange(len(texts)), self.words.counts)
        sizes = np.minimum(self.words.counts, words)
        self.by_size, self.texts = {}, {}
        for size in np.unique(sizes[sizes > 0]).tolist():
            first = self.words.windows(size)
            first = first[sizes[item[first]] == size]
            hashes = self.words.spans(first, first + size)
            order = np.argsort(hashes, kind="stable")
            prints = np.unique(self.words.fingerprints(first, size))
            maybe = np.zeros(1 << 20, bool)
            maybe[prints & np.uint64(0xFFFFF)] = True
            self.by_size[size] = maybe, prints, hashes[order], first[order], item[first[order]]

    def holding(self, size: int, a: int, b: int, text: bytes) -> np.ndarray:
        """Items that hold ``text``, one of the windows ``a`` to ``b``, which have one hash; they are read once."""
        if (size, a) not in self.texts:
            _, _, _, first, item = self.by_size[size]
            found: dict[bytes, list[int]] = {}
            for f, i in zip(first[a:b].tolist(), item[a:b].tolist()):
                found.setdefault(self.words.text(f, size), []).append(i)
            self.texts[size, a] = {t: np.unique(i) for t, i in found.items()}
        return self.texts[size, a].get(text, np.empty(0, np.int64))

    def search(self, texts: list[bytes]) -> list[tuple[int, list[dict], list[str]]]:
        """For each text its number of words, the spans that item windows cover, and the ids of the items they are from."""
        docs = Words(texts)
        doc = np.repeat(np.arange(len(texts)), docs.counts)
        change = np.zeros(len(doc) + 1, np.int64)
        windows: list[dict[bytes, np.ndarray]] = [{} for _ in texts]
        for size, (maybe, prints, hashes, _, _) in self.by_size.items():
            first = docs.windows(size)
            wanted = docs.fingerprints(first, size)
            near = np.flatnonzero(maybe[wanted & np.uint64(0xFFFFF)])
            near = near[prints[np.minimum(np.searchsorted(prints, wanted[near]), len(prints) - 1)] == wanted[near]]
            first = first[near]
            own = docs.spans(first, first + size)
            a, b = np.searchsorted(hashes, own), np.searchsorted(hashes, own, side="right")
            for f, x, y in zip(*(c[b > a].tolist() for c in (first, a, b))):
                text = docs.text(f, size)
                holding = self.holding(size, x, y, text)
                if len(holding):
                    change[f] += 1
                    change[f + size] -= 1
                    windows[doc[f]][text] = holding
        hit = np.cumsum(change)[:-1] > 0
        ends = np.cumsum(docs.counts)
        out = []
        for a, b, held in zip((ends - docs.counts).tolist(), ends.tolist(), windows):
            spans, ids = [], []
            if held:
                edges = np.flatnonzero(np.diff(np.r_[False, hit[a:b], False].astype(np.int8))).tolist()
                spans = [{"first": s, "words": e - s} for s, e in zip(edges[::2], edges[1::2])]
                ids = sorted({i for i in self.ids[np.unique(np.concatenate(list(held.values())))] if i is not None})
            out.append((b - a, spans, ids))
        return out


def _search(batches: Iterator[pa.RecordBatch], items) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [t.as_py() for t in batch.column(0)]
        sizes = np.cumsum([len(t) for t in texts]) // CHUNK_BYTES
        cuts = np.flatnonzero(np.r_[True, sizes[1:] != sizes[:-1], True]) if texts else [0]
        found = [r for a, b in zip(cuts, cuts[1:]) for r in items.value.search(texts[a:b])]
        spans = pa.array([r[1] for r in found], pa.list_(pa.struct([("first", pa.int32()), ("words", pa.int32())])))
        yield pa.RecordBatch.from_arrays([batch.column(1), pa.array([r[0] for r in found], pa.int64()), spans, pa.array([r[2] for r in found], pa.list_(pa.string()))], names=["row", "n_words", "spans", "items"])


def shared_with_items(docs: DataFrame, items: DataFrame, words: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``row`` (the columns of ``docs``), ``n_words``, ``spans`` and ``items`` for every document.

    A span is a stretch of the document's ``text`` that windows of ``words`` words from ``text`` of ``items``
    cover (``first`` word and number of ``words``); an item with fewer words is one window. ``items`` has
    the ids of these items as text, sorted. Case of A-Z is ignored. Null texts have no words. Items
    without an id mark words but aren't named; rows that share an id are told apart only by their texts.
    Spans overlap only if the items are more than one block (``block_bytes``).
    """
    spark = docs.sparkSession
    blocks, parts = item_blocks(items, block_bytes), []
    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    rows = docs.select(text, F.struct(*docs.columns).alias("row"))

    def part(rows: DataFrame, block: pa.Table) -> DataFrame:
        ids = block["item_id"].cast(pa.string()).to_pylist()
        index = spark.sparkContext.broadcast(Items(ids, block["text"].to_pylist(), words))  # bounded by block_bytes
        return rows.mapInArrow(lambda b: _search(b, index), f"row {rows.schema['row'].dataType.simpleString()}, {HITS}")

    none = pa.table({"item_id": pa.array([], pa.string()), "text": pa.array([], pa.binary())})
    first, second = next(blocks, none), next(blocks, None)
    if second is None:
        return part(rows, first)
    numbered = cut_lineage(rows.select("text", F.struct(F.monotonically_increasing_id().alias("number"), "row").alias("row")), "numbered")
    for block in (first, second, *blocks):
        parts.append(cut_lineage(part(numbered.select("text", F.struct("row.number").alias("row")), block).where("size(spans) > 0"), "hits"))
    hits = parts[0]
    for more in parts[1:]:
        hits = hits.union(more)
    merged = hits.groupBy("row.number").agg(F.flatten(F.collect_list("spans")).alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    counted = part(numbered, none).select("row.number", "row.row", "n_words")
    return counted.join(merged, "number", "left").select("row", "n_words", *(F.coalesce(c, F.array()).alias(c) for c in ("spans", "items")))


def covered_words(spans: Column | str) -> Column:
    """Number of words that ``spans`` cover, each counted once."""

    def add(state: Column, span: Column) -> Column:
        end = F.greatest(state["upto"], span["first"] + span["words"])
        return F.struct(end.alias("upto"), (state["n"] + end - F.greatest(state["upto"], span["first"])).alias("n"))

    return F.aggregate(F.array_sort(spans), F.struct(F.lit(0).alias("upto"), F.lit(0).alias("n")), add, lambda s: s["n"].cast("long"))


def contamination_digests(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which of its items."""
    found = shared_with_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    hit = covered_words("spans")
    return found.select("row.doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
