"""Near-duplicate groups against comparing every pair."""

import os
import random
import re

import numpy as np
import pytest
import xxhash

from tickerlake.llm import simhash_balls as sb
from tickerlake.tables import read_table


def plain_simhash(text, n_words):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text))
    runs = [" ".join(words[i : i + n_words]) for i in range(max(1, len(words) - n_words + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, distance):
    """Smallest id reachable, by trying all pairs."""
    values, ids = np.array([p for _, p in prints], np.uint64), [i for i, _ in prints]
    group = list(range(len(ids)))
    for i in range(len(ids)):
        for j in np.flatnonzero(np.bitwise_count(values ^ values[i]) <= distance):
            a, b = group[i], group[j]
            if a != b:
                group = [min(a, b) if g in (a, b) else g for g in group]
    return {ids[i]: min(ids[j] for j in range(len(ids)) if group[j] == group[i]) for i in range(len(ids))}


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 5])
@pytest.mark.parametrize("crowd", [2_000_000, 3_000])
def test_links_connect_exactly_what_is_close(spark, distance, crowd, monkeypatch):
    monkeypatch.setattr(sb, "BUCKET_VARIANTS", crowd if distance < 5 else 2_000_000)
    rng = random.Random(distance)
    prints = []
    for _ in range(12):
        centre = rng.getrandbits(64)
        for _ in range(6):
            prints.append(centre)
            centre ^= sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 8)))
    rows = list(enumerate(dict.fromkeys(prints)))
    signed = np.array([p for _, p in rows], np.uint64).view(np.int64).tolist()
    links = sb.close_fingerprints(spark.createDataFrame([(s,) for s in signed], "fingerprint long"), distance)
    roots = {r["node"]: r["root"] for r in sb.connected_components(links).collect()}
    expected = plain_groups(rows, distance)
    got = {}
    for i, s in enumerate(signed):
        got.setdefault(roots.get(s, s), []).append(i)
    assert {i: min(g) for g in got.values() for i in g} == expected


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(200, 200)]
    got = {r["node"]: r["root"] for r in sb.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 160)}


def test_odd_rows(spark):
    rows = [(4, None), (3, ""), (9, " \t"), (5, "Only Three words"), (6, "only three WORDS"), (6, "only three WORDS"), (None, "alone and without an id, quite alone"), (7, "É é\x0bx y z " * 3000)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, fingerprint int")
    got = sb.near_duplicate_groups(docs, 4, 4).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in got) == [(0, 0), (3, 3), (4, 3), (5, 5), (6, 5), (6, 5), (7, 7), (9, 3)]
    assert {r["doc_id"]: r["fingerprint"] % 2**64 for r in got} == {i: plain_simhash(t or "", 4) for i, t in rows}
    assert sb.near_duplicate_groups(docs.limit(0), 4, 4).count() == 0


def test_whole_table(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    prints = [(r["doc_id"], plain_simhash(r["text"] or "", 4)) for r in read_table(spark, folder, "documents").collect()]
    groups = plain_groups(prints, 4)
    got = sb.document_groups(spark, folder).collect()
    assert sorted(tuple(r) for r in got) == sorted((i, f"{p:016x}", groups[i]) for i, p in prints)
