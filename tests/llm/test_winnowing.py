"""Benchmark passages found by winnowing, against comparing all windows."""

import random
import re

from pyspark.sql import functions as F

from tickerlake.llm import winnowing

WORD = "[^\x00-\x2f\x3a-\x60\x7b-\x7f]+"


def words_of(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def all_windows(docs, items, size):
    windows = {}
    for item, text in items:
        words = words_of(text)
        n = min(size, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[i : i + n]), set()).add(item)
    out = []
    for doc, text in docs:
        words, hit, found = words_of(text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if tuple(words[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[tuple(words[i : i + n])]
        out.append((doc, len(words), len(hit), sorted(str(i) for i in found if i is not None)))
    return sorted(out, key=str)


def found(spark, docs, items, size, **options):
    docs = spark.createDataFrame(docs, "doc_id long, text string").withColumn("row", F.lit(1)).withColumn("items", F.lit("x"))
    got = winnowing.shared_with_items(docs, spark.createDataFrame(items, "item_id long, text string"), size, **options)
    assert got.select("row.items", "row.row").distinct().count() <= 1
    rows = got.select("row.doc_id", "n_words", winnowing.covered_words("spans"), "items").collect()
    return sorted((tuple(r) for r in rows), key=str)


def made_up(rng, n, longest, vocabulary):
    return [" ".join(rng.choices(vocabulary, k=rng.randrange(longest))) for _ in range(n)]


def test_equals_comparing_all_windows(spark):
    rng = random.Random(5)
    few, many = ["a", "B", "c1"], [f"w{i}" for i in range(300)]
    for size, vocabulary in ((10, few), (7, few), (10, many), (3, many)):
        items = list(enumerate(made_up(rng, 20, 25, vocabulary)))
        texts = made_up(rng, 40, 60, vocabulary) + [f"{x}, {items[i][1]}! {x}" for i, x in enumerate(made_up(rng, 10, 9, many))]
        docs = list(enumerate(texts))
        expected = all_windows(docs, items, size)
        assert found(spark, docs, items, size) == expected
        assert found(spark, docs, items, size, block_bytes=200) == expected


def test_odd_rows(spark):
    passage = "One two three four-five SIX seven eight nine ten eleven"
    docs = [(1, passage), (1, passage), (None, passage.upper()), (2, None), (3, ""), (4, "?! ..."), (5, "x " * 50_000 + passage), (6, "short  ITEM")]
    items = [(7, passage), (7, passage), (None, passage + " twelve"), (8, None), (9, "?"), (10, "Short item"), (11, passage)]
    assert found(spark, docs, items, 10) == all_windows(docs, items, 10)
    assert found(spark, docs, items[:0], 10) == all_windows(docs, [], 10)
    assert found(spark, docs[:0], items, 10) == []
