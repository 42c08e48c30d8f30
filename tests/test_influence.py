"""Author scores equal the exact solution of their equations."""

import os
from collections import Counter

import numpy as np
import pytest

from tickerlake.operators import influence
from tickerlake.plans import forum
from tickerlake.tables import read_table


def exact_influence(comments):
    """{author: (replies, repliers, score)} by solving the linear equations of (id, parent_id, author) rows."""
    author_of = {i: a for i, _, a in comments if a not in (None, "[deleted]")}
    links = Counter()
    for i, parent, _ in comments:
        giver, author = author_of.get(i), author_of.get((parent or "")[3:]) if (parent or "").startswith("t1_") else None
        if giver and author and giver != author:
            links[giver, author] += 1
    names = sorted({a for pair in links for a in pair})
    at, n = {a: k for k, a in enumerate(names)}, len(names)
    moves = np.zeros((n, n))
    for (giver, author), count in links.items():
        moves[at[author], at[giver]] = count
    given = moves.sum(axis=0)
    moves = np.where(given > 0, moves / np.where(given > 0, given, 1), 1 / max(n, 1))
    scores = np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / max(n, 1)))
    return {a: (sum(c for (_, b), c in links.items() if b == a), sum(b == a for _, b in links), scores[at[a]]) for a in names}


def check(got, comments):
    expected = exact_influence(comments)
    rows = {r["author"]: (r["replies"], r["repliers"], r["score"]) for r in got.collect()}
    assert rows.keys() == expected.keys()
    for author, (replies, repliers, score) in expected.items():
        assert rows[author] == (replies, repliers, pytest.approx(score, rel=0.01))
    return rows


def test_small_forum(spark):
    rows = [
        ("1", "t3_x", "ann"), ("2", "t1_1", "bob"), ("3", "t1_1", "cat"), ("4", "t1_2", "ann"), ("5", "t1_2", "ann"), ("6", "t1_3", "ann"),
        ("7", "t1_1", "ann"),  # to oneself
        ("8", "t1_1", "[deleted]"), ("9", "t1_8", "dan"), ("10", "t1_1", None), ("11", "t1_99", "eve"), ("12", None, "eve"),
        ("13", "t1_2", "Bob"), ("14", "t1_13", "bob"), ("15", "t1_4", "fay"),
    ]
    scores = check(influence.author_influence(spark.createDataFrame(rows, "id string, parent_id string, author string")), rows)
    assert set(scores) == {"ann", "bob", "cat", "Bob", "fay"}


def test_forum_without_replies(spark):
    rows = spark.createDataFrame([("1", "t3_x", "ann")], "id string, parent_id string, author string")
    assert influence.author_influence(rows).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_whole_table(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    kept = forum.dedup_by_key(spark, folder).select("id", "parent_id", "author")
    scores = check(forum.author_influence(spark, folder), [tuple(r) for r in kept.collect()])
    assert sum(score for _, _, score in scores.values()) == pytest.approx(1)
