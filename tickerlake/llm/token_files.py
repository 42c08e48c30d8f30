"""Token ids in compact files: byte planes, compressed, with a chunk index.

Documents are encoded in order of their id, and each ends with an end id. A
chunk holds whole documents, about a million ids. Its ids are cut into blocks of
a fixed size; each block is turned into four planes (all lowest bytes, all second
bytes, and so on) that compress far better than the ids themselves, and each
plane is compressed with zstandard on its own.

A set of token files is a folder with

* ``chunks``: Parquet rows of ``part``, ``chunk``, ``first_id`` (place of the first
  id within the part), ``n_ids``, ``doc_ids``, ``doc_lengths``, ``blocks``;
* ``index``: one row a chunk without its ids: ``part``, ``chunk``, ``start`` (ids of
  all chunks before it), ``n_ids``, ``n_docs``.

Spark commits the files, so a lost executor leaves no half-written chunk, and a
chunk can be read alone.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickerlake.llm.worker_memory import Remembered, held
from tickerlake.session import new_work_dir
from tickerlake.tables import read_table

BLOCK_IDS = 65_536
CHUNK_IDS = 1_048_576

CHUNKS = pa.schema(
    [
        ("part", pa.int32()),
        ("chunk", pa.int32()),
        ("first_id", pa.int64()),
        ("n_ids", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_lengths", pa.list_(pa.int64())),
        ("blocks", pa.list_(pa.list_(pa.binary()))),
    ]
)
CHUNKS_DDL = "part int, chunk int, first_id long, n_ids long, doc_ids array<bigint>, doc_lengths array<bigint>, blocks array<array<binary>>"
DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("part", pa.int32()), ("place", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])
DOCUMENTS_DDL = "doc_id long, part int, place long, n_tokens long, ids binary"


def byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: visible ones stand for themselves, the others follow from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def text_encoder(tokenizer_json: str, by_word: bool) -> Callable[[bytes], bytes]:
    """``new_text_encoder``, kept in the worker."""
    return held(("text encoder", tokenizer_json, by_word), lambda: new_text_encoder(tokenizer_json, by_word))


def new_text_encoder(tokenizer_json: str, by_word: bool) -> Callable[[bytes], bytes]:
    """A function from UTF-8 text to ids (little-endian, 32 bits each).

    ``by_word`` is for tokenizers that drop white space, ignore case and part
    letters, digits and signs before merging. Words, and the runs of letters in
    them, are then encoded once and looked up after that.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: bytes) -> bytes:
        return array("I", tokenizer.encode(text.decode(), add_special_tokens=False).ids).tobytes()

    if not by_word:
        return encode
    # Visible Latin signs have one form only. An apostrophe starts endings such as 's, which the tokenizer parts itself.
    plain = regex.compile(r"[!-&(-~\u00A1-\u024F]+").fullmatch
    runs = regex.compile(r"\p{L}+|\p{N}|[^\p{L}\p{N}]+").findall
    model, signs_of = tokenizer.model, {byte: sign for sign, byte in byte_letters().items()}

    def encode_run(run: str) -> bytes:
        signs = run if run.isascii() else run.encode().decode("latin-1").translate(signs_of)
        return array("I", [t.id for t in model.tokenize(signs)]).tobytes()

    letters = Remembered(encode_run, 250_000)

    def encode_word(word: bytes) -> bytes:
        low = word.decode().lower()
        if low.isascii() and low.isalpha():
            return letters[low]
        return b"".join(map(letters.__getitem__, runs(low))) if plain(low) and "<|" not in low else encode(word)

    words = Remembered(encode_word, 250_000)
    # Special tokens are told apart by case, so texts that may hold one keep theirs.
    return lambda text: b"".join(map(words.__getitem__, (text if b"<|" in text else text.lower()).split()))


def to_planes(ids: np.ndarray, block_ids: int = BLOCK_IDS) -> list[list[bytes]]:
    """Blocks of four compressed byte planes each, lowest bytes first."""
    packer = zstandard.ZstdCompressor(level=3)
    blocks = (ids[i : i + block_ids].astype("<u4", copy=False) for i in range(0, len(ids), block_ids))
    return [[packer.compress(plane.tobytes()) for plane in block.view(np.uint8).reshape(-1, 4).T] for block in blocks]


def from_planes(blocks: list[list[bytes]]) -> np.ndarray:
    """The ids of ``to_planes``."""
    unpacker = zstandard.ZstdDecompressor()
    planes = ([np.frombuffer(unpacker.decompress(p), np.uint8) for p in block] for block in blocks)
    return np.concatenate([np.stack(p, axis=1).reshape(-1).view("<u4") for p in planes] or [np.empty(0, "<u4")])


def _write_chunks(batches: Iterator[pa.RecordBatch], tokenizer_json, by_word: bool, end_id: int, chunk_ids: int) -> Iterator[pa.RecordBatch]:
    encode, end = text_encoder(tokenizer_json.value, by_word), array("I", [end_id]).tobytes()
    part, chunk, first, held, doc_ids, lengths = TaskContext.get().partitionId(), 0, 0, [], [], []

    def row() -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(held), "<u4")
        return pa.RecordBatch.from_pylist([dict(zip(CHUNKS.names, (part, chunk, first, len(ids), doc_ids, lengths, to_planes(ids))))], schema=CHUNKS)

    size = 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = encode(text.as_py()) + end
            held.append(ids)
            doc_ids.append(doc_id)
            lengths.append(len(ids) // 4)
            size += len(ids) // 4
            if size >= chunk_ids:
                yield row()
                chunk, first, size, held, doc_ids, lengths = chunk + 1, first + size, 0, [], [], []
    if held:
        yield row()


def _read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            part, _, first, _, doc_ids, lengths, blocks = (batch.column(c)[i].as_py() for c in CHUNKS.names)
            ids, ends = from_planes(blocks).tobytes(), np.cumsum(lengths)
            starts = ends - lengths
            texts = [ids[4 * a : 4 * b] for a, b in zip(starts, ends)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array([part] * len(texts), pa.int32()), pa.array(first + starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(texts, pa.binary())],
                schema=DOCUMENTS,
            )


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, by_word: bool = False, chunk_ids: int = CHUNK_IDS) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) and write them to ``path`` in order of doc_id.

    Null texts count as empty and give the end id alone. Documents without an id
    come first; those that share an id follow each other, ordered by a hash of
    their texts. Other columns are ignored. An empty table gives empty files.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = spark.sparkContext.broadcast(f.read())
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    chunks = ordered.mapInArrow(lambda b: _write_chunks(b, tokenizer_json, by_word, end_id, chunk_ids), CHUNKS_DDL)
    chunks.write.parquet(f"{path}/chunks")

    chunks = spark.read.schema(CHUNKS_DDL).parquet(f"{path}/chunks")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = chunks.groupBy("part").agg(F.sum("n_ids").alias("n"))  # a row for each writing task at most
    offsets = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    index = chunks.join(F.broadcast(offsets), "part")
    index.select("part", "chunk", (F.col("before") + F.col("first_id")).alias("start"), "n_ids", F.size("doc_ids").alias("n_docs")).write.parquet(f"{path}/index")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files: ``doc_id``, ``start`` (ids of all documents before), ``n_tokens``, ``ids`` (little-endian, 32 bits each)."""
    index = spark.read.schema("part int, chunk int, start long, n_ids long, n_docs int").parquet(f"{path}/index")
    documents = spark.read.schema(CHUNKS_DDL).parquet(f"{path}/chunks").mapInArrow(_read_chunks, DOCUMENTS_DDL)
    starts = index.where("chunk = 0").select("part", F.col("start").alias("part_start"))  # a row for each writing task
    return documents.join(F.broadcast(starts), "part").select("doc_id", (F.col("part_start") + F.col("place")).alias("start"), "n_tokens", "ids")


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and return each one's place, length and checksum as read back."""
    path = new_work_dir(spark, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(read_table(spark, folder, "documents"), path, tokenizer, end_id=2, by_word=True)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
