"""Removed passages against a plain dictionary of all windows."""

import hashlib
import os
import random
import re

import pytest

from tickerlake.llm import minimiser_runs, shared_windows
from tickerlake.tables import read_table


def plainly(rows, n=13):
    words = [(d, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for d, t in rows]
    first = {}
    for d, ws in words:
        for i in range(len(ws) - n + 1):
            w = tuple(ws[i : i + n])
            first[w] = min(first.get(w, d), d)
    out = []
    for d, ws in words:
        gone = set()
        for i in range(len(ws) - n + 1):
            if first[tuple(ws[i : i + n])] < d:
                gone.update(range(i, i + n))
        kept = " ".join(w for i, w in enumerate(ws) if i not in gone)
        out.append((d, len(ws), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out)


def digest(rows):
    return sorted((r["doc_id"], r["n_words"], r["n_removed"], hashlib.sha256(" ".join(re.findall(r"[^\x20\x09-\x0D]+", r["text"])).encode()).hexdigest()) for r in rows)


@pytest.mark.parametrize("portion", [4_000_000, 2_000])
def test_made_up_passages(spark, portion, monkeypatch):
    rng = random.Random(3)
    monkeypatch.setattr(minimiser_runs, "PORTION_BYTES", portion)
    passages = [[f"w{rng.randrange(40)}" for _ in range(rng.randrange(5, 60))] for _ in range(12)]
    rows = []
    for d in range(80):
        parts = [w for _ in range(rng.randrange(6)) for w in rng.choice(passages) + [f"é{rng.randrange(9999)}"] * rng.randrange(3)]
        rows.append((d, rng.choice([" ", "\n\n", " \t "]).join(parts)))
    rows += [(80, "a a " * 400), (81, "a a " * 300), (82, None), (83, ""), (84, "a"), (85, rows[5][1])]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, key int").repartition(7)
    assert digest(shared_windows.remove_shared_passages(docs).collect()) == plainly(rows)


def test_repeated_and_missing_ids(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(2, text), (2, text), (2, text + " more"), (None, "x y"), (5, "new " + text)]
    got = shared_windows.remove_shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in got) == [(0, 0), (2, 0), (2, 0), (2, 0), (5, 30)]
    assert [r["text"] for r in got if r["doc_id"] == 5] == ["new "]
    assert shared_windows.remove_shared_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_whole_table(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rows = [(r["doc_id"], r["text"]) for r in read_table(spark, folder, "documents").collect()]
    assert sorted(tuple(r) for r in shared_windows.passage_digests(spark, folder).collect()) == plainly(rows)
