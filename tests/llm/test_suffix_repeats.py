"""Removed bytes against a plain dictionary of all byte strings."""

import hashlib
import os
import random

import pytest

from tickerlake.llm import minimiser_runs, suffix_repeats
from tickerlake.tables import read_table


def plainly(rows, n=100):
    seen, out = set(), []
    for d, t in sorted((d, (t or "").encode()) for d, t in rows):
        gone = bytearray(len(t))
        for i in range(len(t) - n + 1):
            if t[i : i + n] in seen:
                gone[i : i + n] = b"\1" * n
            seen.add(t[i : i + n])
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out.append((d, len(t), sum(gone), (b"\0" + gone).count(b"\0\1"), hashlib.sha256(kept).hexdigest()))
    return out


def digest(rows):
    return sorted((r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], hashlib.sha256(r["kept"]).hexdigest()) for r in rows)


@pytest.mark.parametrize("portion,suffixes", [(4_000_000, 300_000), (5_000, 50)])
def test_made_up_repeats(spark, portion, suffixes, monkeypatch):
    rng = random.Random(4)
    monkeypatch.setattr(minimiser_runs, "PORTION_BYTES", portion)
    monkeypatch.setattr(suffix_repeats, "PORTION_SUFFIXES", suffixes)
    passages = ["".join(rng.choice("abcdé \n") for _ in range(rng.randrange(20, 500))) for _ in range(14)]
    rows = [(d, "".join(p[rng.randrange(30) :] + "x" * rng.randrange(3) for p in rng.choices(passages, k=rng.randrange(7)))) for d in range(90)]
    rows += [(100, "a" * 700), (101, "a" * 99), (102, "ab" * 400), (103, None), (104, ""), (105, rows[7][1]), (106, "\0" * 250), (107, "line\n" * 5000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, at int").repartition(7)
    assert digest(suffix_repeats.remove_repeats(docs).collect()) == plainly(rows)


def test_repeated_and_missing_ids(spark):
    text = "".join(random.Random(1).choices("abcdefgh", k=150))
    rows = [(2, text), (2, text), (None, "x"), (5, "new " + text)]
    got = suffix_repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in got) == [(0, 0), (2, 0), (2, 0), (5, 150)]
    assert suffix_repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_groups_are_maximal_and_complete():
    text = "xabcdexyabcdeyxabcdf"
    suffixes = sorted(range(len(text)), key=lambda i: text[i:])
    common = [0] + [len(os.path.commonprefix([text[a:], text[b:]])) for a, b in zip(suffixes, suffixes[1:])]
    before = [ord(text[i - 1]) if i else -1 for i in suffixes]
    groups = {text[suffixes[a] : suffixes[a] + n]: sorted(suffixes[a:b]) for a, b, n in suffix_repeats.repeat_groups(common, before, 4)}
    assert groups == {"abcde": [1, 8], "abcd": [1, 8, 15], "xabcd": [0, 14]}


def test_whole_table(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rows = [(r["doc_id"], r["text"]) for r in read_table(spark, folder, "documents").collect()]
    assert sorted(tuple(r) for r in suffix_repeats.repeat_digests(spark, folder).collect()) == plainly(rows)
