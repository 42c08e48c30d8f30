"""Removing passages that documents share: word windows counted by super-k-mer partitioning.

Windows of consecutive words travel to their minimiser's bucket in packed strings
(see ``minimiser_runs``). There the windows themselves are sorted, so equal ones
stand together and are told apart exactly, not by hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.minimiser_runs import covered, repeated_spans
from tickerlake.tables import read_table

SHORT_WORDS = 3
WHITE_SPACE = r"[\x20\x09-\x0D]+"
OUTPUT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())])


def read_words(texts: list[bytes]) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of all texts joined by one space, where they start and end, hashes of three words each, and words by text."""
    by_text = [t.split() for t in texts]
    words = [w for ws in by_text for w in ws]
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1][: len(words)]
    one = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    three = (one[:-2] * np.uint64(3) + one[1:-1]) * np.uint64(5) + one[2:] if len(one) > 2 else one[:0]
    three ^= three >> np.uint64(31)
    return b" ".join(words), starts, ends, three * np.uint64(0x9E3779B97F4A7C15), np.fromiter(map(len, by_text), np.int64, len(texts))


def find_windows(strings: list[bytes], runs: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows that a document with a smaller id has too, by sorting the windows of each minimiser."""
    found = []
    cuts = np.flatnonzero(np.r_[True, runs["minimiser"][1:] != runs["minimiser"][:-1], True]).tolist()
    at = runs["at"].tolist()
    for a, b in zip(cuts, cuts[1:]):
        if at[a] == at[b - 1]:  # sorted by document
            continue
        windows = []
        for i in range(a, b):
            words = strings[i].split(b" ")
            windows += [(words[j : j + n_words], at[i], i, j) for j in range(len(words) - n_words + 1)]
        windows.sort()
        window, earliest = None, 0
        for words, doc, i, j in windows:
            if words != window:
                window, earliest = words, doc
            elif doc > earliest:
                found.append((i, j))
    row, first = np.array(sorted(found), np.int64).reshape(-1, 2).T
    new = np.flatnonzero(np.r_[True, (np.diff(row) != 0) | (np.diff(first) > n_words)][: len(row)])  # others continue the window before
    last = np.r_[new[1:], len(row)][: len(new)] - 1
    return row[new], first[new], (first[last] - first[new] + n_words).astype(np.int32)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in (whole.slice(i, 1000) for i in range(0, whole.num_rows, 1000)):
            out = []
            for doc_id, text, spans in zip(*(c.to_pylist() for c in batch.columns[:3])):
                words = text.split()
                gone = covered(spans, len(words)) if spans else np.zeros(len(words), bool)
                if spans:
                    text = cut_words(text, words, gone)
                out.append((doc_id, len(words), int(gone.sum()), text.decode()))
            yield pa.RecordBatch.from_arrays([*(pa.array(c, t) for c, t in zip(zip(*out), OUTPUT.types)), batch.column(3)], names=[*OUTPUT.names, "row"])


def cut_words(text: bytes, words: list[bytes], gone: np.ndarray) -> bytes:
    """``text`` without the words marked in ``gone`` and the white space after each; the rest keeps its form."""
    starts, at = [], 0
    for word in words:
        at = text.index(word, at)
        starts.append(at)
        at += len(word)
    starts.append(len(text))
    change = np.flatnonzero(np.diff(np.r_[True, gone, True].astype(np.int8))).tolist()
    kept = b"".join(text[starts[a] : starts[b]] for a, b in zip(change[::2], change[1::2]))
    return (text[: starts[0]] + kept) if words else text


def remove_shared_passages(docs: DataFrame, n_words: int = 13) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed``, the ``text`` left after removing shared passages, and ``row`` with all other columns.

    A word goes if a window of ``n_words`` words that covers it also stands in a
    document with a smaller id; what is left is judged on the input. Repeats within
    one document stay. Null texts count as empty. Rows that share an id never
    remove each other's words; documents without an id count as the first. Every
    row gives one row.
    """
    spans = repeated_spans(docs, read_words, lambda s, r: find_windows(s, r, n_words), n_words, SHORT_WORDS, within=False)
    return spans.mapInArrow(_cut, f"doc_id long, n_words long, n_removed long, text string, row {spans.schema['row'].dataType.simpleString()}")


def passage_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from each document, and the digest of those kept, joined by one space."""
    kept = remove_shared_passages(read_table(spark, folder, "documents"))
    words = F.trim(F.regexp_replace("text", WHITE_SPACE, " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
