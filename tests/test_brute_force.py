"""Jobs without a reference statement, checked against plain-Python versions over whole tables."""

import json
import math
import os
import random
import statistics
import unicodedata
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tickerlake.functions.text import STOP_WORDS
from tickerlake.operators import forecast, mentions
from tickerlake.plans import forum as forum_jobs
from tickerlake.plans import mentions as mention_jobs


def _word_char(ch: str) -> bool:
    return unicodedata.category(ch)[0] in ("L", "N")


def _spans(text: str, symbols: set[str]) -> list[tuple[int, int, str]]:
    found = set()
    for symbol in {w.upper() for w in text.split(" ")} & symbols:
        at = text.find(symbol)
        while at >= 0:
            end = at + len(symbol)
            before = text[at - 1] if at > 0 else ""
            after = text[end] if end < len(text) else ""
            if not (before and _word_char(before)) and not (after and _word_char(after)):
                found.add((at, end, "TKR"))
            at = text.find(symbol, end)
    return sorted(found)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_spans_match_plain_python(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    listings = pq.read_table(os.path.join(folder, "ticker_listings.parquet"), columns=["ticker", "market"]).to_pylist()
    symbols = {r["ticker"] for r in listings if r["market"] == "stocks" and r["ticker"].upper() not in STOP_WORDS}
    spark_symbols = spark.createDataFrame([(s,) for s in sorted(symbols)], "ticker string")
    got = mentions.ticker_spans(mention_jobs._span_comments(spark, folder), spark_symbols).collect()
    assert got, "no comments"
    for row in got:
        expected = _spans(row.text, symbols)
        assert [(s.start, s.end, s.label) for s in row.spans] == expected, row.comment_id


def _decoded(text):
    """The JSON value of ``text``, unwrapping strings that themselves hold JSON."""
    if text is None:
        return None
    value = json.loads(text)
    while isinstance(value, str):
        try:
            value = json.loads(value)
        except ValueError:
            break
    return value


def _canonical(value):
    return None if value is None else json.dumps(value, sort_keys=True)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_nested_fields_round_trip(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    expected = Counter()
    for table, source, field in (("raw_comments", "comment", "all_awardings"), ("raw_submissions", "submission", "gildings")):
        for r in pq.read_table(os.path.join(folder, f"{table}.parquet"), columns=["id", "created_utc", field]).to_pylist():
            expected[(source, r["id"], r["created_utc"], _canonical(_decoded(r[field])))] += 1
    got = Counter()
    for r in forum_jobs.serialize_nested(spark, folder).collect():
        value = None if r.nested is None else json.loads(r.nested)
        assert not isinstance(value, str), r.nested
        got[(r.source, r.id, r.created_utc, _canonical(value))] += 1
    assert got == expected


def test_backtest_equals_forecasts_from_cut_series(spark):
    past, pred, k = 3, 4, 2
    rng = random.Random(5)
    prices = {name: [round(rng.uniform(5, 15), 2) for _ in range(n)] for name, n in (("a", 31), ("b", 14), ("c", 13), ("d", 40))}
    prices["d"][7] = 0.0  # leaves the series out
    cut = [(f"{name} {n}", i, p) for name, ps in prices.items() for n in range(len(ps) - pred, 0, -pred) for i, p in enumerate(ps[:n])]
    whole = [(name, i, p) for name, ps in prices.items() for i, p in enumerate(ps)]
    errors = {}
    for r in forecast.analogue_forecast(spark.createDataFrame(cut, "key string, i int, p double"), "key", "i", "p", past, pred, k).collect():
        name, n = r.key.split()
        if "d" != name:
            errors.setdefault(name, []).append(r.forecast - prices[name][int(n) + r.h - 1])
    got = {r.key: r for r in forecast.backtest(spark.createDataFrame(whole, "key string, i int, p double"), "key", "i", "p", past, pred, k).collect()}
    assert set(got) == set(errors) == {"a", "b"}
    for name, found in errors.items():
        assert got[name].origins * pred == len(found)
        assert got[name].rmse == pytest.approx(math.sqrt(sum(e * e for e in found) / len(found)))
        assert got[name].median_abs == pytest.approx(statistics.median(map(abs, found)))
