"""Byte-pair encoding and decoding as streams with bounded memory.

Byte-pair merging looks at a whole piece of text, yet what stands right of a
place can change the tokens left of it only so far. How far follows from the
merge list alone: a merge across a boundary can be spoilt only by an earlier
merge at the right edge of its right part, that one by a still earlier merge, and
so on. ``MergeTable.lookahead`` is the length of the longest such chain in bytes.
The encoder reads a piece bit by bit, merges what it holds, emits the tokens that
end at least that far before the end, and keeps the rest. Text left of a final
boundary never matters again, so memory stays constant however long a piece is.

The decoder is a state machine from bytes to text. A token may end within a
character; its bytes wait for the rest.
"""

from __future__ import annotations

import codecs
import json
import os
from array import array
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.token_files import byte_letters
from tickerlake.llm.worker_memory import Remembered, held
from tickerlake.tables import read_table

#: How byte-level tokenizers cut text before merging: endings, words, numbers, signs, white space.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A place where every text is cut, so long texts can be handled in segments.
SEGMENT_END = regex.compile(r"(?<=\p{L})(?= \p{L})")
SEGMENT_CHARS = 65_536
READ_BYTES = 512
NO_MERGE = 1 << 62

OUTPUT = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32())), ("decoded", pa.string())])


class MergeTable:
    """Merges of a byte-level vocabulary, by token ids."""

    def __init__(self, vocabulary: dict[str, int], merges: Iterable[str | list[str]]):
        letters = byte_letters()
        self.bytes_of = {i: bytes(letters[c] for c in token) for token, i in vocabulary.items() if all(c in letters for c in token)}
        self.byte_ids = [0] * 256
        for letter, byte in letters.items():
            self.byte_ids[byte] = vocabulary[letter]
        self.merged: dict[tuple[int, int], int] = {}  # rank and new id in one number, so that the least comes first
        pairs = []
        for rank, merge in enumerate(merges):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pairs.append((vocabulary[left], vocabulary[right], vocabulary[left + right]))
            self.merged[pairs[-1][:2]] = rank << 32 | pairs[-1][2]
        self.lookahead = self._sufficient_lookahead(pairs)

    def _sufficient_lookahead(self, pairs: list[tuple[int, int, int]]) -> int:
        """The most bytes right of a boundary that can decide whether a merge crosses it."""
        parts = {new: (rank, right) for rank, (_, right, new) in enumerate(pairs)}
        ranks: dict[int, list[int]] = {}  # for each left part: ranks of its merges so far, and the farthest that any of them looks
        reach: dict[int, list[int]] = {}
        longest = 0
        for rank, (left, right, _) in enumerate(pairs):
            beyond, token, limit = 0, right, rank
            while True:  # the right part, its own right part, and so on: each could be taken by an earlier merge
                if n := bisect_left(ranks.get(token, []), limit):
                    beyond = max(beyond, reach[token][n - 1])
                if token not in parts:
                    break
                limit, token = parts[token]
            looks = len(self.bytes_of[right]) + beyond
            ranks.setdefault(left, []).append(rank)
            reach.setdefault(left, []).append(max(looks, reach[left][-1] if reach.get(left) else 0))
            longest = max(longest, looks)
        return longest

    def merge(self, held: bytes) -> list[int]:
        """Tokens of ``held`` as if nothing followed."""
        ids = [self.byte_ids[b] for b in held]
        find = self.merged.get
        pairs = [find(p, NO_MERGE) for p in zip(ids, ids[1:])]
        while pairs and (best := min(pairs)) != NO_MERGE:
            i = pairs.index(best)
            ids[i : i + 2] = [best & 0xFFFFFFFF]
            del pairs[i]
            if i < len(pairs):
                pairs[i] = find((ids[i], ids[i + 1]), NO_MERGE)
            if i:
                pairs[i - 1] = find((ids[i - 1], ids[i]), NO_MERGE)
        return ids

    def stream(self, chunks: Iterable[bytes]) -> Iterator[int]:
        """Tokens of a piece that arrives in chunks, each as soon as it is final."""
        held = b""
        for chunk in chunks:
            held += chunk
            final, end = len(held) - self.lookahead, 0
            if final > 0:
                for token in self.merge(held):
                    if end + len(self.bytes_of[token]) > final:
                        break
                    end += len(self.bytes_of[token])
                    yield token
                held = held[end:]
        yield from self.merge(held)


class TextDecoder:
    """Turns token ids into text as they come; invalid bytes become U+FFFD."""

    def __init__(self, bytes_of: dict[int, bytes]):
        self.bytes_of, self.state = bytes_of, codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int], last: bool = False) -> str:
        return self.state.decode(b"".join(map(self.bytes_of.__getitem__, ids)), last)


def segments(text: str) -> Iterator[str]:
    """``text`` in parts that can be encoded one after the other."""
    start = 0
    while len(text) - start > SEGMENT_CHARS and (cut := SEGMENT_END.search(text, start + SEGMENT_CHARS)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def codec(tokenizer_json: str) -> tuple[Callable[[str], bytes], Callable[[], TextDecoder]]:
    """``new_codec``, kept in the worker."""
    return held(("codec", tokenizer_json), lambda: new_codec(tokenizer_json))


def new_codec(tokenizer_json: str) -> tuple[Callable[[str], bytes], Callable[[], TextDecoder]]:
    """Encoder (text to little-endian 32-bit ids) and maker of decoders for a byte-level tokenizer file."""
    spec = json.loads(tokenizer_json)
    table = MergeTable(spec["model"]["vocab"], spec["model"]["merges"])
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    bytes_of = table.bytes_of | {i: content.encode() for content, i in special.items()}

    def encode_piece(piece: str) -> bytes:
        data = piece.encode()
        return array("I", table.stream(data[i : i + READ_BYTES] for i in range(0, len(data), READ_BYTES))).tobytes()

    pieces = Remembered(encode_piece, 300_000)
    cut = regex.compile("|".join(f"({regex.escape(s)})" for s in sorted(special, key=len, reverse=True)) or r"(?!)")

    def encode(text: str) -> bytes:
        found = []
        start = 0
        for m in cut.finditer(text):
            found += [b"".join(map(pieces.__getitem__, PIECES.findall(s))) for s in segments(text[start : m.start()])]
            found.append(array("I", [special[m[0]]]).tobytes())
            start = m.end()
        found += [b"".join(map(pieces.__getitem__, PIECES.findall(s))) for s in segments(text[start:])]
        return b"".join(found)

    return encode, lambda: TextDecoder(bytes_of)


def _round_trip(batches: Iterator[pa.RecordBatch], tokenizer_json, rows: int = 512) -> Iterator[pa.RecordBatch]:
    encode, new_decoder = codec(tokenizer_json.value)
    for whole in batches:
        for batch in (whole.slice(i, rows) for i in range(0, whole.num_rows, rows)):
            ids = [np.frombuffer(encode(t.as_py()), "<i4") for t in batch.column(1)]
            texts = [new_decoder().feed(i.tolist(), last=True) for i in ids]
            offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists, pa.array(texts, pa.string())], schema=OUTPUT)


def encode_and_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, token ``ids`` of the whole text, and the text ``decoded`` from them.

    Null texts count as empty: no ids and an empty text. Special tokens written in
    a text get their own ids. Every row gives one row, repeated or not; other
    columns are left out.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = docs.sparkSession.sparkContext.broadcast(f.read())
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(lambda b: _round_trip(b, tokenizer_json), "doc_id long, ids array<int>, decoded string")


def encoding_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens, digest of the ids and digest of the decoded text for every document."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    both = encode_and_decode(read_table(spark, folder, "documents"), tokenizer)
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
