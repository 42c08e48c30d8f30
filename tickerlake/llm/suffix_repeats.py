"""Removing repeated byte strings with enhanced suffix arrays.

Stretches that may hold a repeat meet by minimiser (see ``minimiser_runs``). There
the suffixes are sorted, the lengths of the common prefixes of neighbours are
taken, and one scan with a stack gives the tree of common-prefix intervals. An
interval whose suffixes have different bytes before them is a maximal repeat: it
can't be longer on either side. Each is given with all its occurrences, and all
but the earliest are removed. Repeats that always follow the same byte are part of
a longer one and are left out, most of them before any sorting.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.minimiser_runs import covered, repeated_spans
from tickerlake.tables import read_table

SHORT_BYTES = 16
#: Suffixes sorted at a time.
PORTION_SUFFIXES = 300_000
DIVERSE = -1
OUTPUT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])


def read_bytes(texts: list[bytes]) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All texts in one, where its bytes start and end, hashes of 16 bytes each, and bytes by text."""
    data = b"".join(texts)
    eight = np.ndarray(max(0, len(data) - 7), "<u8", data, strides=(1,)) if len(data) > 7 else np.empty(0, np.uint64)
    hashes = eight[:-8] * np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(32)
    hashes += eight[8:]
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0x94D049BB133111EB)
    places = np.arange(len(data) + 1)
    return data, places[:-1], places[1:], hashes, np.fromiter(map(len, texts), np.int64, len(texts))


def repeat_groups(common: list[int], before: list[int], least: int) -> Iterator[tuple[int, int, int]]:
    """Maximal repeats of sorted suffixes: first and last-but-one place, and length.

    ``common[i]`` is the length of the common prefix of suffixes i-1 and i,
    ``before`` the byte before each suffix, or DIVERSE at the start of a text.
    """
    stack: list[list[int]] = []  # length, first place, byte before all of it
    for i in range(1, len(before) + 1):
        length = common[i] if i < len(before) else 0
        first, byte = i - 1, before[i - 1]
        while stack and stack[-1][0] > length:
            deep, first, other = stack.pop()
            byte = byte if byte == other else DIVERSE
            if byte == DIVERSE:
                yield first, i, deep
        if length >= least:
            if stack and stack[-1][0] == length:
                stack[-1][2] = byte if byte == stack[-1][2] else DIVERSE
            else:
                stack.append([length, first, byte])


def _window_hashes(data: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` bytes: those of the longest power of two, at either end."""
    hashes, length, factor = data.astype(np.uint64) + np.uint64(1), 1, np.uint64(0x9E3779B97F4A7C15)

    def joined(gap: int) -> np.ndarray:
        mixed = hashes[: len(hashes) - gap] * factor
        mixed ^= mixed >> np.uint64(31)
        return mixed * factor + hashes[gap:]

    while 2 * length <= n:
        hashes, length = joined(length), 2 * length
    return joined(n - length) if length < n else hashes


def find_repeats(strings: list[bytes], runs: np.ndarray, n_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What all occurrences but the earliest of every maximal repeat of at least ``n_bytes`` bytes cover."""
    sizes = np.fromiter(map(len, strings), np.int64, len(strings))
    width = int(sizes.max())
    # UTF-8 has no byte above 247, so 0 is free to end each string and sorts first.
    data = np.frombuffer(b"\xff".join(strings) + b"\xff" * (width + 1), np.uint8) + np.uint8(1)
    starts = np.cumsum(sizes + 1) - sizes - 1
    windows = sizes - n_bytes + 1
    row = np.repeat(np.arange(len(strings)), windows)
    offset = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    place = starts[row] + offset
    before = np.where(offset > 0, data[place - 1].astype(np.int16), DIVERSE)

    # Only windows that occur again and don't always follow the same byte can start a maximal repeat.
    hashes = _window_hashes(data, n_bytes)[place]
    order = np.argsort(hashes)
    cuts = np.flatnonzero(np.r_[True, hashes[order[1:]] != hashes[order[:-1]]])
    some = before[order]
    diverse = (np.minimum.reduceat(some, cuts) == DIVERSE) | (np.minimum.reduceat(some, cuts) != np.maximum.reduceat(some, cuts))
    counts = np.diff(np.r_[cuts, len(order)])
    wanted = diverse & (counts > 1)
    order, counts = order[np.repeat(wanted, counts)], counts[wanted]

    rank = np.lexsort((runs["first"][row[order]] + offset[order], runs["key"][row[order]], runs["at"][row[order]]))
    fields = [(runs["first"][row[order]] + offset[order])[rank], runs["key"][row[order]][rank], runs["at"][row[order]][rank]]
    changed = np.r_[False, np.any([f[1:] != f[:-1] for f in fields], axis=0)] if len(rank) else np.empty(0, bool)
    when = np.empty(len(order), np.int64)
    when[rank] = np.cumsum(changed)  # copies of one row count as one place

    change = np.zeros(len(data), np.int32)  # by how much the number of repeats that cover a byte changes there
    ends, start = np.cumsum(counts), 0
    while start < len(order):
        end = int(ends[min(len(ends) - 1, np.searchsorted(ends, start + PORTION_SUFFIXES))])
        mine, at = order[start:end], when[start:end]
        suffixes = np.lib.stride_tricks.as_strided(data, (len(data) - width, width), (1, 1))[place[mine]]
        sort = np.argsort(suffixes.view(f"S{width}").ravel(), kind="stable")
        mine, at, suffixes = mine[sort], at[sort], suffixes[sort]
        differ = suffixes[1:] != suffixes[:-1]
        common = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
        common = np.minimum(common, (sizes[row[mine]] - offset[mine])[1:])
        for a, b, length in repeat_groups([0, *common.tolist()], before[mine].tolist(), n_bytes):
            later = place[mine[a:b][at[a:b] > at[a:b].min()]]
            change[later] += 1
            change[later + length] -= 1
        start = end
    edges = np.flatnonzero(np.diff(np.r_[False, np.cumsum(change) > 0].astype(np.int8)))
    first, end = edges[::2], edges[1::2]  # a string's last byte is followed by one that nothing covers
    own = np.searchsorted(starts, first, side="right") - 1
    return own, first - starts[own], (end - first).astype(np.int32)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in (whole.slice(i, 1000) for i in range(0, whole.num_rows, 1000)):
            out = []
            for doc_id, text, spans in zip(*(c.to_pylist() for c in batch.columns)):
                removed = n_spans = 0
                kept = text
                if spans:
                    gone = covered(spans, len(text))
                    removed, n_spans = int(gone.sum()), int(np.count_nonzero(np.diff(np.r_[False, gone].astype(np.int8)) == 1))
                    kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                out.append((doc_id, len(text), removed, n_spans, kept))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), OUTPUT.types)], schema=OUTPUT)


def remove_repeats(docs: DataFrame, n_bytes: int = 100) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the bytes ``kept`` after removing repeats.

    A byte of the UTF-8 text goes if a string of ``n_bytes`` bytes that covers it also
    starts earlier: in a document with a smaller id, or before it in the same one.
    Repeats are judged on the input. ``n_spans`` counts the stretches removed. Null
    texts count as empty. Documents without an id count as the first; of several
    texts with one id the order is that of their hashes; rows that share id and text
    are one document and get the same result. Other columns are left out.
    """
    spans = repeated_spans(docs, read_bytes, lambda s, r: find_repeats(s, r, n_bytes), n_bytes, SHORT_BYTES, within=True)
    return spans.drop("row").mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeat_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes removed from each document as repeats, and the digest of those kept."""
    kept = remove_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
