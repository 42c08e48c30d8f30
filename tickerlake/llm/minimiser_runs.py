"""Finding repeated windows over a corpus: windows that share a minimiser travel together.

A window is a fixed number of units (bytes or words). Its minimiser is the short run of
units with the smallest hash in it, so equal windows have equal minimisers. The
windows of a document that share one follow each other; they are sent as one packed
string to the minimiser's bucket, where all copies of a window meet.

Before sending, equal strings among a few megabytes of text are reduced to the
earliest one and the others are marked as repeats, so a passage that a third of all
documents share is sent once for each such portion. A document has hundreds of
minimisers, hence no bucket gets more than a small part of all rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text that is packed at a time, and text that is hashed at a time.
PORTION_BYTES = 4_000_000
CHUNK_BYTES = 250_000
#: Bytes of strings that are searched at a time, unless one minimiser has more.
SEARCH_BYTES = 2_000_000
#: Text for which there is a bucket at least; its strings take about twice as much memory.
BUCKET_BYTES = 32_000_000

RUN = np.dtype([("minimiser", "<u4"), ("size", "<u4"), ("first", "<i4"), ("units", "<i4"), ("key", "<i4"), ("at", "<i8"), ("again", "?")])
SPANS_DDL = "at long, key int, first int, units int"

#: Turns texts into packed bytes, starts and ends of their units there, hashes of the short runs, and the number of units of each text.
Reader = Callable[[list[bytes]], tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
#: Gets strings with their rows of RUN, sorted by minimiser; gives row number, first unit within the string, and number of units of each repeated stretch.
Finder = Callable[[list[bytes], np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def minimiser_runs(hashes: np.ndarray, units: np.ndarray, window: int, short: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and last window of each run of windows with one minimiser, its hash, and whether it stands there more than once.

    No window crosses texts. Text that repeats itself keeps its minimiser for long;
    such runs are cut every ``window`` windows.
    """
    n, width = int(units.sum()), window - short + 1
    if n < window:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, bool)
    least, span = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(len(hashes), dtype=np.uint64), 1  # ties go to the left
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[: len(least) - (width - span)], least[width - span :])
    place = (least[: n - window + 1] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    least = hashes[place]
    ends = np.cumsum(units)
    long = units >= window
    inside = np.zeros(n + 2, np.int32)
    np.add.at(inside, (ends - units)[long], 1)
    np.add.at(inside, (ends - window + 1)[long], -1)
    inside = np.cumsum(inside[: n - window + 1]) > 0
    changes = least[1:] != least[:-1]
    first = np.flatnonzero(np.r_[True, changes | ~inside[:-1]] & inside)
    last = np.flatnonzero(np.r_[changes | ~inside[1:], True] & inside)
    pieces = (last - first) // window + 1
    starts = np.repeat(first, pieces) + window * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    ends = np.minimum(starts + window - 1, np.repeat(last, pieces))
    return starts, ends, least[starts], place[starts] != place[ends]


def _first_equal(strings: list[bytes]) -> np.ndarray:
    """For each string the place of the first one equal to it."""
    seen: dict[bytes, int] = {}
    return np.fromiter((seen.setdefault(s, i) for i, s in enumerate(strings)), np.int64, len(strings))


def _repeats(strings: list[bytes], runs: np.ndarray, within: bool) -> np.ndarray:
    """Which strings wholly repeat an earlier one; ``runs`` are in order of document and place."""
    equal = _first_equal(strings)
    earlier = runs["at"][equal] < runs["at"]
    if within:
        earlier |= (runs["key"][equal] != runs["key"]) | (runs["first"][equal] != runs["first"])
    return earlier


def _pack(batches: Iterator[pa.RecordBatch], read: Reader, window: int, short: int, buckets: int, within: bool) -> Iterator[pa.RecordBatch]:
    packer = zstandard.ZstdCompressor(level=3)

    def chunk(rows: list[tuple[int, int, bytes]]) -> tuple[list[bytes], np.ndarray]:
        data, starts, ends, hashes, units = read([text for _, _, text in rows])
        first, last, minimisers, again = minimiser_runs(hashes, units, window, short)
        offsets = np.cumsum(units) - units
        doc = np.searchsorted(offsets + units, first, side="right")
        runs = np.empty(len(first), RUN)
        runs["at"], runs["key"] = np.array([r[0] for r in rows], np.int64)[doc], np.array([r[1] for r in rows], np.int32)[doc]
        runs["first"], runs["units"] = first - offsets[doc], last - first + window
        # The upper half orders runs within a bucket, the lower one chooses the bucket.
        runs["minimiser"], runs["size"], runs["again"] = minimisers >> np.uint64(32), minimisers & np.uint64(0xFFFFFFFF), within & again
        return [data[a:b] for a, b in zip(starts[first].tolist(), ends[last + window - 1].tolist())] if len(first) else [], runs

    def portion(rows: list[tuple[int, int, bytes]]) -> Iterator[pa.RecordBatch]:
        rows.sort()
        sizes = np.cumsum([len(text) for _, _, text in rows]) // CHUNK_BYTES
        cuts = np.flatnonzero(np.r_[True, sizes[1:] != sizes[:-1], True])
        chunks = [chunk(rows[a:b]) for a, b in zip(cuts, cuts[1:])]
        strings, runs = [s for some, _ in chunks for s in some], np.concatenate([r for _, r in chunks])
        if not len(runs):
            return
        bucket = runs["size"] % np.uint32(buckets)
        repeat = _repeats(strings, runs, within)
        runs["size"] = np.where(repeat, 0, np.fromiter(map(len, strings), np.int64, len(strings)))
        order = np.argsort(bucket, kind="stable")
        cuts = np.flatnonzero(np.r_[True, np.diff(bucket[order].astype(np.int64)) != 0, True])
        packed = []
        for a, b in zip(cuts, cuts[1:]):
            some = order[a:b]
            packed.append(packer.compress(len(some).to_bytes(4, "little") + _by_field(runs[some]) + b"".join([strings[i] for i in some[~repeat[some]].tolist()])))
        yield pa.RecordBatch.from_arrays([pa.array(bucket[order[cuts[:-1]]].astype(np.int32)), pa.array(packed, pa.binary())], names=["bucket", "packed"])

    held, size = [], 0
    for batch in batches:
        for i in range(batch.num_rows):
            held.append(tuple(batch.column(c)[i].as_py() for c in range(3)))
            size += len(held[-1][2])
            if size >= PORTION_BYTES:
                yield from portion(held)
                held, size = [], 0
    if held:
        yield from portion(held)


def _by_field(runs: np.ndarray) -> bytes:
    """Values of one field after another, which compress better than rows."""
    return b"".join(runs[name].tobytes() for name in RUN.names)


def _unpack(packed: list[bytes]) -> tuple[np.ndarray, bytes]:
    unpacker, all_runs, texts = zstandard.ZstdDecompressor(), [], []
    for data in map(unpacker.decompress, packed):
        n, at = int.from_bytes(data[:4], "little"), 4
        runs = np.empty(n, RUN)
        for name in RUN.names:
            runs[name] = np.frombuffer(data, RUN[name], n, at)
            at += n * RUN[name].itemsize
        all_runs.append(runs)
        texts.append(data[at:])
    return np.concatenate(all_runs), b"".join(texts)


def _shared(runs: np.ndarray) -> np.ndarray:
    """Which of the runs, sorted by minimiser, can hold a repeated window: those whose minimiser occurs again."""
    same = runs["minimiser"][1:] == runs["minimiser"][:-1]
    return np.r_[same, False] | np.r_[False, same] | runs["again"] if len(runs) else np.empty(0, bool)


def _portions(places: np.ndarray, runs: np.ndarray) -> Iterator[np.ndarray]:
    """``places`` in portions of about SEARCH_BYTES, with all runs of a minimiser in one."""
    if not len(places):
        return
    new = np.flatnonzero(np.r_[True, np.diff(runs["minimiser"][places].astype(np.int64)) != 0])
    before = np.r_[0, np.cumsum(runs["size"][places], dtype=np.int64)][new] // SEARCH_BYTES
    yield from np.split(places, new[1:][np.diff(before) > 0])


def _find(batches: Iterator[pa.RecordBatch], find: Finder, within: bool) -> Iterator[pa.RecordBatch]:
    rows = ((bucket.as_py(), packed.as_py()) for batch in batches for bucket, packed in zip(batch.column(0), batch.column(1)))
    for _, group in groupby(rows, key=lambda r: r[0]):
        runs, text = _unpack([packed for _, packed in group])
        ends = np.cumsum(runs["size"], dtype=np.int64)
        found = [runs[runs["size"] == 0]]
        order = np.lexsort((runs["first"], runs["key"], runs["at"], runs["minimiser"]))
        order = order[runs["size"][order] > 0]
        order = order[_shared(runs[order])]
        runs, ends = runs[order], ends[order]
        strings = [text[a:b] for a, b in zip((ends - runs["size"]).tolist(), ends.tolist())]
        del text, ends, order
        repeat = _repeats(strings, runs, within)
        found.append(runs[repeat])
        left = np.flatnonzero(~repeat)
        left = left[_shared(runs[left])]
        for mine in _portions(left, runs):
            row, first, units = find([strings[i] for i in mine.tolist()], runs[mine])
            some = runs[mine][row]
            some["first"] += first.astype(np.int32)
            some["units"] = units
            found.append(some)
        spans = np.concatenate(found)
        yield pa.RecordBatch.from_arrays([pa.array(spans[name]) for name in ("at", "key", "first", "units")], names=["at", "key", "first", "units"])


def repeated_spans(docs: DataFrame, read: Reader, find: Finder, window: int, short: int, within: bool) -> DataFrame:
    """Each row of ``docs`` as ``doc_id``, ``text`` (bytes), ``spans`` (the units that repeated windows cover) and ``row`` (all its other columns).

    A window is repeated if it also starts in a document with a smaller id or, with
    ``within``, earlier in the same one. Spans (``first`` unit and number of ``units``)
    may overlap; without any, ``spans`` is null. Null texts count as empty. Documents
    without an id count as the first. Rows that share id and text are one document
    and get the same spans.
    """
    text = F.coalesce("text", F.lit(""))
    at = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    others = [docs[c] for c in docs.columns if c not in ("doc_id", "text")] or [F.lit(True).alias("given")]
    texts = docs.select(at.alias("at"), F.hash(text).alias("key"), text.cast("binary").alias("text"), F.col("doc_id").cast("long").alias("doc_id"), F.struct(*others).alias("row"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(size / BUCKET_BYTES))
    packed = texts.select("at", "key", "text").mapInArrow(lambda b: _pack(b, read, window, short, buckets, within), "bucket int, packed binary")
    spans = packed.repartition(buckets, "bucket").sortWithinPartitions("bucket").mapInArrow(lambda b: _find(b, find, within), SPANS_DDL)
    by_doc = spans.groupBy("at", "key").agg(F.collect_list(F.struct("first", "units")).alias("spans"))
    return texts.join(by_doc, ["at", "key"], "left").select("doc_id", "text", "spans", "row")


def covered(spans: list[dict] | None, n_units: int) -> np.ndarray:
    """Which of ``n_units`` units the spans cover."""
    change = np.zeros(n_units + 1, np.int32)
    if spans:
        first = np.array([s["first"] for s in spans])
        np.add.at(change, first, 1)
        np.add.at(change, first + np.array([s["units"] for s in spans]), -1)
    return np.cumsum(change[:-1]) > 0
