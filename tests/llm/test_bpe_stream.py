"""The streaming encoder gives the tokenizer library's ids, and decoding gives its text."""

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from tickerlake.llm import bpe_stream
from tickerlake.tables import read_table


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


@pytest.fixture(scope="module")
def codec(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as f:
        return bpe_stream.codec(f.read())


ODD = [
    "", " ", "  \n\n \t x", "we'll 'S 's don't", "<|endoftext|>a<|endoftext|><|endoftext", "é́\U0001f468‍\U0001f469 \x00\x1c\x85 z",
    "a" * 3000, "-" * 3001, " " * 2000 + "x", "=-" * 900, "中文" * 700, "abc" * 60_000, "word and " * 20_000,
]


def same(text, library, codec):
    encode, new_decoder = codec
    ids = memoryview(encode(text)).cast("I").tolist()
    assert ids == library.encode(text, add_special_tokens=False).ids
    assert new_decoder().feed(ids, last=True) == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("text", ODD, ids=range(len(ODD)))
def test_odd_texts(text, library, codec):
    same(text, library, codec)


def test_random_long_pieces(library, codec):
    rng = random.Random(5)
    for letters in ("ab", "aeiounrst", "-=_*", "éèa", "the", "0189"):
        for _ in range(10):
            same("".join(rng.choice(letters) for _ in range(rng.randrange(1, 4000))), library, codec)


def test_any_cut_of_the_stream_gives_the_same_tokens(tokenizer_file):
    import json

    with open(tokenizer_file, encoding="utf-8") as f:
        model = json.load(f)["model"]
    table, rng = bpe_stream.MergeTable(model["vocab"], model["merges"]), random.Random(6)
    for _ in range(20):
        piece = "".join(rng.choice("etaoinshr") for _ in range(1500)).encode()
        cuts = sorted(rng.sample(range(1500), 30))
        assert list(table.stream(piece[a:b] for a, b in zip([0, *cuts], [*cuts, None]))) == table.merge(piece)


def test_decoder_waits_for_whole_characters_and_marks_broken_ones(library, codec):
    ids = library.encode("\U0001f600中", add_special_tokens=False).ids
    decoder = codec[1]()
    assert "".join(decoder.feed([i]) for i in ids) == "\U0001f600中"
    for cut in range(len(ids)):
        assert codec[1]().feed(ids[:cut], last=True) == library.decode(ids[:cut], skip_special_tokens=False)


def test_tables(spark, data_dir, tokenizer_file, library):
    odd = spark.createDataFrame([(1, None, 1), (1, None, 1), (None, "x y", 2)], "doc_id long, text string, ids int")
    assert sorted((r["doc_id"] or 0, r["decoded"]) for r in bpe_stream.encode_and_decode(odd, tokenizer_file).collect()) == [(0, "x y"), (1, ""), (1, "")]
    assert bpe_stream.encode_and_decode(odd.limit(0), tokenizer_file).count() == 0
    folder = os.path.join(data_dir, "sf0.001")
    texts = {r["doc_id"]: r["text"] or "" for r in read_table(spark, folder, "documents").collect()}
    for r in bpe_stream.encoding_digests(spark, folder).collect():
        ids = library.encode(texts[r["doc_id"]], add_special_tokens=False).ids
        assert r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
