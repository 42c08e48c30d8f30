"""Documents ranked for items, against scoring every document for every item."""

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tickerlake.llm import reversed_search

TERM = "[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+"


def terms_of(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(TERM, text or "")]


def score_all(docs, items, k):
    counts = [(i, Counter(terms_of(t))) for i, t in docs if terms_of(t)]
    n_docs, n_terms = len(counts), sum(sum(c.values()) for _, c in counts)
    wanted, out = {}, []
    for item, text in items:
        wanted.setdefault(item, set()).update(terms_of(text))
    for item, terms in wanted.items():
        scores = []
        for doc, found in counts:
            m, score = 10 + 90 * sum(found.values()) * n_docs // n_terms, 0
            for t in terms & set(found):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in c for _, c in counts) + 1)))
                score += weight * (10**9 * found[t] // (1000 * found[t] + 8 * m))
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out += [(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


def ranked(spark, docs, items, k, **options):
    docs = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("x")).repartition(3)
    items = spark.createDataFrame(items, "item_id long, text string")
    return sorted((tuple(r) for r in reversed_search.best_documents(docs, items, k, **options).collect()), key=str)


def test_equals_scoring_all(spark):
    rng = random.Random(9)
    vocabulary = [f"t{int(rng.paretovariate(0.7))}" for _ in range(500)]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.randrange(80)))) for i in range(300)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randrange(12)))) for i in range(30)]
    expected = score_all(docs, items, 10)
    assert len(expected) > 200
    assert ranked(spark, docs, items, 10) == expected
    assert ranked(spark, docs, items, 10, block_bytes=100) == expected


def test_odd_rows(spark):
    docs = [(1, "Red fox"), (1, "Red fox"), (5, "red FOX!"), (4, "red fox"), (None, "red fox"), (2, None), (3, ""), (6, "..."), (7, "fox " * 20_000 + "Été"), (8, "blue whale")]
    items = [(1, "red fox"), (1, "red  red"), (2, None), (3, "?"), (None, "été fox"), (4, "unheard of")]
    assert ranked(spark, docs, items, 3) == score_all(docs, items, 3)
    assert ranked(spark, docs[:0], items, 3) == [] and ranked(spark, docs, items[:0], 3) == []
