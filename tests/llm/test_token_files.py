"""Token files give back exactly what the tokenizer makes of each text."""

import os
import zlib
from array import array

import numpy as np
import pytest
from tokenizers import Tokenizer

from tickerlake.llm import token_files
from tickerlake.tables import read_table


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def expected(rows, tokenizer_file, end_id):
    tokenizer, start, out = Tokenizer.from_file(tokenizer_file), 0, []
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [end_id]
        out.append((doc_id, start, len(ids), array("I", ids).tobytes()))
        start += len(ids)
    return out


ODD = [
    None, "", " \n\t ", "Plain words, plain words.", "IT'S we'll 'S ''s can't", "<|endoftext|> x<|endoftext|>y <|ENDOFTEXT|>", "A\u030a K \u0130 \u03a3\u03a3 \u1e9e",
    "a\u00a0b\u2003c\x1cd\x85e\u2028f", "\u0301 x \u0301", "12 345 \u0661\u00bd", "\U0001f600\U0001f468\u200d\U0001f469 z", "ab" * 5000, "word " * 5000, "</w> a</w>",
]


def test_odd_texts_round_trip(spark, scratch, tokenizer_file):
    rows = list(enumerate(ODD))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, ids string, part int").repartition(5)
    token_files.write_token_files(docs, f"{scratch}/t", tokenizer_file, end_id=2, by_word=True, chunk_ids=1000)
    got = token_files.read_token_files(spark, f"{scratch}/t").orderBy("doc_id").collect()
    assert [(r["doc_id"], r["start"], r["n_tokens"], bytes(r["ids"])) for r in got] == expected(rows, tokenizer_file, 2)


def test_repeated_and_missing_ids_keep_every_row(spark, scratch, tokenizer_file):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c"), (1, "d e f")], "doc_id long, text string")
    token_files.write_token_files(docs, f"{scratch}/t", tokenizer_file, end_id=2)
    got = token_files.read_token_files(spark, f"{scratch}/t").orderBy("start").collect()
    assert [r["doc_id"] for r in got] == [None, 1, 1, 1]
    assert sum(r["n_tokens"] for r in got[:-1]) == got[-1]["start"]


def test_empty_table(spark, scratch, tokenizer_file):
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/t", tokenizer_file, end_id=2)
    assert token_files.read_token_files(spark, f"{scratch}/t").count() == 0


def test_planes_round_trip():
    ids = np.random.default_rng(1).integers(0, 2**32, 1000, dtype=np.uint32)
    for n in (0, 1, 99, 100, 101, 1000):
        assert (token_files.from_planes(token_files.to_planes(ids[:n], 100)) == ids[:n]).all()


def test_whole_table(spark, data_dir, tokenizer_file):
    folder = os.path.join(data_dir, "sf0.001")
    rows = read_table(spark, folder, "documents").select("doc_id", "text").orderBy("doc_id").collect()
    got = token_files.token_file_digests(spark, folder).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(d, s, n, zlib.crc32(ids)) for d, s, n, ids in expected(rows, tokenizer_file, 2)]
