"""Sketches against exact shingle sets, and edited texts against a plain loop."""

import hashlib
import os

import numpy as np
import pytest

from tickerlake.llm import scaled_sketch as ss
from tickerlake.tables import read_table


def shingles(text):
    return {text[i : i + ss.SHINGLE_CHARS] for i in range(max(1, len(text) - ss.SHINGLE_CHARS + 1))} if text else set()


def test_estimates_follow_exact_shares(data_dir, spark):
    texts = [r["text"] for r in read_table(spark, os.path.join(data_dir, "sf0.001"), "documents").collect() if r["text"] and len(r["text"]) > 3000]
    for a, b in zip(texts, texts[1:]):
        mixed = a[: len(a) // 2] + b[: len(b) // 3]
        exact = len(shingles(a) & shingles(mixed)) / len(shingles(a) | shingles(mixed))
        assert ss.likeness(ss.sketch(a), ss.sketch(mixed)) == pytest.approx(exact, abs=0.15)
        assert ss.containment(ss.sketch(a[:2000]), ss.sketch(a)) == 1


def test_short_texts():
    letters = np.random.default_rng(5).integers(97, 123, 4000, np.uint8).tobytes().decode()
    for n in (1, 5, 12, 20, 40, 42, 100, 200, 400, 800):
        for start in (0, 1000, 2000):
            a, other = letters[start : start + n], letters[start + 900 :][:n]
            edited = a[: n - n // 4] + other[: n // 4]
            exact = len(shingles(a) & shingles(edited)) / len(shingles(a) | shingles(edited))
            tolerance = 0.3 if n > 42 else 1e-9
            assert ss.likeness(ss.sketch(a), ss.sketch(edited)) == pytest.approx(exact, abs=tolerance)
            assert ss.containment(ss.sketch(a), ss.sketch(edited)) == pytest.approx(len(shingles(a) & shingles(edited)) / len(shingles(a)), abs=tolerance)
            assert ss.likeness(ss.sketch(a), ss.sketch(other)) == (a == other)
            if n >= 12:
                parts = ss.merge(ss.sketch(a), ss.sketch(other), ss.sketch(a[-11:] + other[:11]))
                assert (parts == ss.sketch(a + other)).all()


def test_sketches_merge():
    a, b = "some text that is long enough " * 9 + "end", "another text of other words, also long " * 7
    parts = ss.merge(ss.sketch(a, 2), ss.sketch(b, 2), ss.sketch(a[-11:] + b[:11], 2), scale=2)
    assert (parts == ss.sketch(a + b, 2)).all()
    assert (ss.from_fingerprint(ss.to_fingerprint(parts)) == parts).all()
    assert ss.likeness(ss.sketch(""), ss.sketch("")) == 1 and ss.containment(ss.sketch("x" * 5, 1), ss.sketch("")) == 0


def plainly(rows):
    rows = sorted(((d, t or "") for d, t in rows), reverse=True)
    out = {}
    for (d, t), (_, following) in zip(rows, rows[1:] + rows[:1]):
        half = len(t) // 2
        edited = t[: len(t) - half] + following[:half]
        out[d] = (len(t), hashlib.sha256(edited.encode()).hexdigest(), ss.to_fingerprint(ss.sketch(t)), ss.to_fingerprint(ss.sketch(edited)), ss.likeness(ss.sketch(t), ss.sketch(following)))
    return out


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_whole_tables(spark, data_dir, size):
    folder = os.path.join(data_dir, size)
    rows = [tuple(r) for r in read_table(spark, folder, "documents").select("doc_id", "text").collect()]
    got = ss.fingerprint_documents(spark, folder).collect()
    assert len(got) == len(rows)
    names = ("n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_next")
    assert {r["doc_id"]: tuple(r[n] for n in names) for r in got} == plainly(rows)


def test_likeness_to_edited_texts_follows_exact_shares(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    texts = sorted(((r["doc_id"], r["text"] or "") for r in read_table(spark, folder, "documents").collect()), reverse=True)
    near = {r["doc_id"]: r["near_edited"] for r in ss.fingerprint_documents(spark, folder).collect()}
    errors = []
    for (doc_id, text), (_, following) in zip(texts, texts[1:] + texts[:1]):
        half = len(text) // 2
        before, after = shingles(text), shingles(text[: len(text) - half] + following[:half])
        exact = len(before & after) / len(before | after) if before | after else 1.0
        errors.append(abs(near[doc_id] - exact))
    assert len(errors) == len(near) and np.mean(errors) < 0.06 and max(errors) < 0.35


def test_odd_rows(spark):
    docs = spark.createDataFrame([(5, "same \U0001f600 text", 1), (5, "same \U0001f600 text", 1), (None, "no id", 2), (7, None, 3), (1, "", 3)], "doc_id long, text string, part int")
    got = ss.compare_with_edits(docs).collect()
    assert sorted((r["doc_id"] or 0, r["n_chars"]) for r in got) == [(0, 5), (1, 0), (5, 11), (5, 11), (7, 0)]
    assert {r["edited_text"] for r in got if r["doc_id"] is None} == {"no "}  # the first document, which comes next, is empty
    one = ss.compare_with_edits(docs.where("doc_id = 7")).collect()
    assert [r["near_next"] for r in one] == [1.0]
    assert ss.compare_with_edits(docs.limit(0)).count() == 0
