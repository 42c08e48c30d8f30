"""The dictionary join broadcasts only a dictionary within the row bound, and gives the same rows either way."""

from tickerlake.operators.lookup import bounded_broadcast


def _hinted(df) -> bool:
    return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()


def test_small_dictionary_is_broadcast_and_large_is_not(spark):
    words = spark.createDataFrame([("a", "GME"), ("b", "the"), ("c", "GME"), ("c", "AMC")], "comment_id string, ticker string")
    symbols = spark.createDataFrame([("GME",), ("AMC",), ("TSLA",)], "ticker string")
    small = words.join(bounded_broadcast(symbols, max_rows=3), "ticker")
    large = words.join(bounded_broadcast(symbols, max_rows=2), "ticker")
    assert _hinted(small)
    assert not _hinted(large)
    assert sorted(small.collect()) == sorted(large.collect())
    assert sorted((r.comment_id, r.ticker) for r in small.collect()) == [("a", "GME"), ("c", "AMC"), ("c", "GME")]
