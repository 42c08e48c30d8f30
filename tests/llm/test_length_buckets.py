"""Bucket boundaries against all choices, and batches against their budget."""

import os
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer

from tickerlake.llm import length_buckets as lb
from tickerlake.tables import read_table


def test_boundaries_have_the_least_padding():
    rng = np.random.default_rng(7)
    for n in (1, 2, 5, 9):
        lengths = np.sort(rng.choice(np.arange(1, 60), n, replace=False))
        counts = rng.integers(1, 20, n)

        def padding(ends):
            return sum(c * (min(e for e in ends if e >= x) - x) for x, c in zip(lengths, counts))

        for buckets in (1, 2, 3, 12):
            ends = lb.best_boundaries(lengths, counts, buckets)
            assert len(ends) <= buckets
            choices = [(*some, lengths[-1]) for k in range(min(buckets, n)) for some in combinations(lengths[:-1], k)]
            assert padding(ends) == min(map(padding, choices))


def test_batches_hold_every_token_once_within_the_budget(spark):
    rows = [(i % 90, i * 7 % 50) for i in range(200)] + [(500, 1234), (501, None), (None, 5), (7, 3), (7, 3)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, n_tokens int, batch string")
    got = lb.pack(docs, max_tokens=100, buckets=4, batch_tokens=300).collect()
    assert sum(r["n_tokens"] for r in got) == sum(n or 0 for _, n in rows)
    batches = {}
    for r in got:
        assert 0 < r["n_tokens"] <= r["padded_tokens"] <= 100
        batches.setdefault((r["padded_tokens"], r["batch"]), []).append(r["slot"])
    assert len({b for b, _ in batches}) == 4
    for (padded, _), slots in batches.items():
        assert sorted(slots) == list(range(len(slots))) and len(slots) * padded <= 300
    full = sum(len(s) == 300 // p for (p, _), s in batches.items())
    assert full >= len(batches) - 4
    assert lb.pack(docs.limit(0)).count() == 0


def test_lengths_are_those_of_the_tokenizer(spark, data_dir):
    docs = read_table(spark, os.path.join(data_dir, "sf0.001"), "documents")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    expected = {r["doc_id"]: len(tokenizer.encode(r["text"] or "", add_special_tokens=False).ids) + 1 for r in docs.collect()}
    assert {r["doc_id"]: r["n_tokens"] for r in lb.token_counts(docs, path, by_word=True).collect()} == expected
