"""Hand-built rows with edge cases and hand-worked expected values."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tickerlake.operators import activity, audit, clean, conversations, forecast, market, mentions
from tickerlake.plans import storage
from tickerlake.sources.store import DayTable

COMMENT_DDL = "created_utc bigint, retrieved_on bigint, id string, parent_id string, link_id string, author string, submission_id string, body string, subreddit string"


def comments(spark, rows):
    return spark.createDataFrame(rows, COMMENT_DDL)


def test_insert_ignore_keeps_the_stored_row(spark, scratch):
    table = DayTable(spark, f"{scratch}/store")
    table.commit(comments(spark, [(100, 1, "a", "t3_x", "t3_x", "u", "x", "old", "s")]))
    batch = comments(spark, [(100, 2, "a", "t3_x", "t3_x", "u", "x", "new", "s"), (101, 3, "a", "t3_x", "t3_x", "u", "x", "x", "s"), (101, 3, "a", "t3_x", "t3_x", "u", "x", "x", "s")])
    storage.insert_comment_batch(table, batch)
    got = sorted((r.created_utc, r.id, r.body) for r in table.read().collect())
    assert got == [(100, "a", "old"), (101, "a", "x")]
    version = table.current_version()
    storage.insert_comment_batch(table, batch)
    assert table.current_version() == version


def test_upsert_replaces_the_stored_row(spark, scratch):
    table = DayTable(spark, f"{scratch}/store")
    table.commit(comments(spark, [(100, 1, "a", None, "t3_x", "u", "x", "old", "s"), (102, 1, "b", None, "t3_x", "u", "x", "keep", "s")]))
    storage.merge_comment_batch(table, comments(spark, [(100, 5, "a", None, "t3_x", "u", "x", "new", "s"), (100, 4, "a", None, "t3_x", "u", "x", "older", "s")]))
    got = sorted((r.created_utc, r.id, r.body) for r in table.read().collect())
    assert got == [(100, "a", "new"), (102, "b", "keep")]


def test_conform_comments_takes_thread_from_link_id(spark):
    df = clean.conform_comments(comments(spark, [(10, None, "c", "t3_abc", "t3_abc", "u", None, "b", "s"), (11, 12, "d", "t1_c", "nolink", "u", None, "b", "s")]))
    got = {r.id: (r.submission_id, r.retrieved_on) for r in df.collect()}
    assert got == {"c": ("abc", 10), "d": (None, 12)}


def test_edited_coercion(spark):
    df = spark.createDataFrame([("true",), ("false",), ("1622505600",), ("1.5",), ("abc",), (None,)], "edited string")
    got = [r[0] for r in df.select(clean.edited_epoch(F.col("edited"))).collect()]
    assert got == [0, 0, 1622505600, None, None, None]


@pytest.mark.parametrize(
    "slug,expected",
    [
        ("daily_discussion_thread_for_june_02_2021", dt.date(2021, 6, 2)),
        ("daily_discussion_thread_for_JUNE_2_2021", dt.date(2021, 6, 2)),
        ("daily_discussion_thread_for_june_02_20", None),
        ("daily_discussion_thread_for_jun_02_2021", None),
        ("june_02_2021", None),
        ("daily_discussion_thread_for_june_31_2021", None),
        ("no_date_here", None),
    ],
)
def test_slug_dates(spark, slug, expected):
    link = f"https://www.forum.example/r/stockforum/comments/abc/{slug}/"
    got = spark.createDataFrame([(link,)], "full_link string").select(audit.slug_date(F.col("full_link"))).first()[0]
    assert got == expected


def test_comment_status_splits_a_thread_at_midnight(spark):
    df = comments(spark, [(1622591999, 1, "a", None, "t3_t", "u", None, "b", "s"), (1622592000, 1, "b", None, "t3_t", "u", None, "b", "s")])
    got = sorted((r.date, r.submission_id, r.n_comments) for r in activity.submission_comments_status(df).collect())
    assert got == [(dt.date(2021, 6, 1), "t", 1), (dt.date(2021, 6, 2), "t", 1)]


def test_busiest_thread_count_belongs_to_its_thread(spark):
    rows = [(1622592000 + i, 1, f"a{i}", None, "t3_a", "u", None, "b", "s") for i in range(5)]
    rows += [(1622592000 + i, 1, f"z{i}", None, "t3_z", "u", None, "b", "s") for i in range(2)]
    got = activity.busiest_thread_per_day(comments(spark, rows)).collect()
    assert [(r.submission_id, r.n_comments) for r in got] == [("a", 5)]


def test_rolling_stats_full_frames_only(spark):
    daily = spark.createDataFrame([(dt.date(2021, 6, d), c) for d, c in ((1, 2), (2, 4), (3, 6))], "date date, n long")
    got = activity.rolling_stats(daily, "n", 2).orderBy("date").collect()
    assert [r.mean for r in got] == [None, 3.0, 5.0]
    assert got[0].std is None and math.isclose(got[1].std, 1.414214, rel_tol=1e-6) and math.isclose(got[2].std, 1.414214, rel_tol=1e-6)


def test_underfilled_days_against_the_week_max(spark):
    busiest = spark.createDataFrame([(dt.date(2021, 6, 7), 100), (dt.date(2021, 6, 8), 50), (dt.date(2021, 6, 9), 49)], "date date, n_comments long")
    assert [r.n_comments for r in activity.underfilled_days(busiest).collect()] == [49]


def test_missing_dates_calendar_and_business(spark):
    present = spark.createDataFrame([(dt.date(2021, 6, 4),), (dt.date(2021, 6, 8),)], "date date")
    calendar = audit.days_between("2021-06-04", "2021-06-08", spark)
    cal = sorted(r.date.day for r in audit.missing_dates(present, calendar, business=False).collect())
    bus = sorted(r.date.day for r in audit.missing_dates(present, calendar, business=True).collect())
    assert cal == [5, 6, 7] and bus == [7]


def test_batches_of_400(spark):
    listed = spark.createDataFrame([("t", f"c{i:04d}") for i in range(801)], "submission_id string, comment_id string")
    got = audit.batch_comment_ids(listed, spark.createDataFrame([("t",)], "submission_id string")).orderBy("batch_no").collect()
    assert [r.n_ids for r in got] == [400, 400, 1]
    assert got[0].ids.split(",")[0] == "c0000" and got[2].ids == "c0800"


def test_the_three_matchers_differ(spark):
    symbols = spark.createDataFrame([("GME",), ("AMC",), ("TSLA",)], "ticker string")
    c = comments(spark, [(1, 1, "k", None, "t3_x", "u", None, "GME GME amc TSLA,", "s")])
    assert mentions.tickers_exact(c, symbols).first().tickers == ["GME"]
    titles = spark.createDataFrame([("s1", "GME GME amc TSLA,")], "id string, title string")
    assert mentions.tickers_in_titles(titles, symbols).first().tickers == {"AMC": 1, "GME": 1}
    tags = spark.createDataFrame([], "comment_id string, token string, pos string")
    gated = mentions.tickers_per_comment(mentions.noun_gated_mentions(c, symbols, tags)).first().tickers
    assert gated == ["AMC", "GME"]


def test_noun_gate_applies_only_to_tagged_comments(spark):
    symbols = spark.createDataFrame([("GME",), ("AMC",)], "ticker string")
    c = comments(spark, [(1, 1, "k1", None, "t3_x", "u", None, "gme and amc", "s"), (1, 1, "k2", None, "t3_x", "u", None, "gme", "s")])
    tags = spark.createDataFrame([("k1", "gme", "VERB"), ("k1", "AMC:", "PROPN")], "comment_id string, token string, pos string")
    got = sorted((r.comment_id, r.ticker) for r in mentions.noun_gated_mentions(c, symbols, tags).collect())
    assert got == [("k1", "AMC"), ("k2", "GME")]


def test_spans_are_whole_words_in_code_points(spark):
    symbols = spark.createDataFrame([("GME",)], "ticker string")
    c = comments(spark, [(1, 1, "a", None, "t3_x", "u", None, "buy GME not GMEX GME", "s"), (1, 1, "b", None, "t3_x", "u", None, "\U0001F680 GME (GME) GME's", "s"), (1, 1, "c", None, "t3_x", "u", None, "nothing", "s")])
    got = {r.comment_id: [(s.start, s.end, s.label) for s in r.spans] for r in mentions.ticker_spans(c, symbols).collect()}
    assert got == {"a": [(4, 7, "TKR"), (17, 20, "TKR")], "b": [(2, 5, "TKR"), (7, 10, "TKR")], "c": []}


def test_returns_on_the_session_calendar(spark):
    closes = spark.createDataFrame([("Q", dt.date(2021, 6, 1), 100.0), ("Q", dt.date(2021, 6, 2), 110.0), ("Q", dt.date(2021, 6, 4), 121.0)], "ticker string, date date, close double")
    sessions = spark.createDataFrame([(dt.date(2021, 6, d),) for d in (1, 2, 3, 4)], "date date")
    got = market.simple_returns(market.on_session_calendar(closes, sessions)).orderBy("date").collect()
    assert [r.ret for r in got] == [0.0, pytest.approx(0.1), 0.0, 0.0]


def test_analogue_forecast_worked_example(spark):
    prices = spark.createDataFrame([("S", i, p) for i, p in enumerate([1.0, 2.0, 8.0, 8.0, 24.0, 120.0])], "ticker string, day int, close double")
    best = forecast.similar_windows(prices, "ticker", "day", "close", past=1, pred=1, k=2).orderBy("rank").collect()
    assert [(r.start_index, r.rmse) for r in best] == [(2, 1.0), (1, 3.0)]
    got = forecast.analogue_forecast(prices, "ticker", "day", "close", past=1, pred=1, k=2).collect()
    assert [(r.h, r.forecast) for r in got] == [(1, pytest.approx(210.0))]


def _brute_force_forecast(p, past, pred, k):
    r = [p[j + 1] / p[j] for j in range(len(p) - 1)]
    m = len(r)
    q = r[m - past:]
    cands = []
    for i in range(m - past - pred):
        e = math.sqrt(sum((r[i + t] - q[t]) ** 2 for t in range(past)) / past)
        cands.append((e, i))
    best = sorted(cands)[:k]
    if len(best) < k:
        return None
    exact = [i for e, i in best if e == 0]
    w = {i: (1 / len(exact) if i in exact else 0.0) for e, i in best} if exact else {i: (1 / e) / sum(1 / x for x, _ in best) for e, i in best}
    out, level = [], p[-1]
    for h in range(1, pred + 1):
        level *= sum(w[i] * r[i + past + h - 1] for _, i in best)
        out.append(level)
    return out


def test_analogue_forecast_matches_brute_force(spark):
    import random

    rnd = random.Random(7)
    series = {f"S{s}": [100.0] for s in range(3)}
    for name, p in series.items():
        for _ in range(60):
            p.append(round(p[-1] * (1 + rnd.uniform(-0.05, 0.05)), 2))
    rows = [(name, i, v) for name, p in series.items() for i, v in enumerate(p)]
    df = spark.createDataFrame(rows, "ticker string, day int, close double")
    got = {}
    for r in forecast.analogue_forecast(df, "ticker", "day", "close", past=5, pred=4, k=3).collect():
        got.setdefault(r.ticker, {})[r.h] = r.forecast
    for name, p in series.items():
        expected = _brute_force_forecast(p, 5, 4, 3)
        assert [got[name][h] for h in range(1, 5)] == pytest.approx(expected)


def test_short_or_non_positive_series_give_no_forecast(spark):
    df = spark.createDataFrame([("A", 0, 1.0), ("A", 1, 2.0), ("B", 0, 1.0), ("B", 1, 0.0), ("B", 2, 3.0), ("B", 3, 4.0)], "ticker string, day int, close double")
    assert forecast.analogue_forecast(df, "ticker", "day", "close", past=1, pred=1, k=1).count() == 0


def test_split_is_stable_and_near_one_third(spark):
    ids = spark.range(20000).select(F.concat(F.lit("c"), F.col("id").cast("string")).alias("comment_id"))
    a = mentions.train_test_split(ids, 0.33, 42)
    b = mentions.train_test_split(ids.repartition(3).orderBy(F.rand(1)), 0.33, 42)
    share = a.where("split = 'test'").count() / 20000
    assert abs(share - 0.33) < 0.01
    assert a.join(b, ["comment_id", "split"]).count() == 20000


def test_deleted_share_counts_each_comment_once(spark):
    rows = comments(
        spark,
        [
            (86400, 1, "a", "t3_x", "t3_x", "u", "x", "hello", "s"),
            (86400, 2, "a", "t3_x", "t3_x", "[deleted]", "x", "[deleted]", "s"),  # later retrieval of a
            (86401, 1, "b", "t3_x", "t3_x", "v", "x", "[removed]", "s"),
            (86402, 1, "c", "t3_x", "t3_x", "w", "x", None, "s"),
            (86402, 1, "c", "t3_x", "t3_x", "w", "x", None, "s"),
            (172800, 1, "d", "t3_y", "t3_y", None, "y", "ok", "s"),
            (None, 1, "e", "t3_y", "t3_y", "[deleted]", "y", "[deleted]", "s"),
            (172800, 1, None, "t3_y", "t3_y", "[deleted]", "y", "[deleted]", "s"),
        ],
    )
    got = {r.date: tuple(r)[1:] for r in activity.deleted_share_per_day(rows).collect()}
    assert got == {dt.date(1970, 1, 2): (3, 1, 1, 2 / 3), dt.date(1970, 1, 3): (1, 0, 0, 0.0)}


def test_next_session_skips_weekends_and_holidays(spark):
    sessions = spark.createDataFrame([(dt.date(2021, 7, d),) for d in (1, 2, 6, 7)], "date date")
    got = sorted((r.day, r.next_session) for r in market.next_session_days(sessions).collect())
    assert got == [
        (dt.date(2021, 7, 1), dt.date(2021, 7, 2)),
        (dt.date(2021, 7, 2), dt.date(2021, 7, 6)),
        (dt.date(2021, 7, 3), dt.date(2021, 7, 6)),
        (dt.date(2021, 7, 4), dt.date(2021, 7, 6)),
        (dt.date(2021, 7, 5), dt.date(2021, 7, 6)),
        (dt.date(2021, 7, 6), dt.date(2021, 7, 7)),
    ]


def test_mention_lead_and_correlation(spark):
    daily = spark.createDataFrame(
        [(dt.date(2021, 7, 2), "A", 1), (dt.date(2021, 7, 3), "A", 3), (dt.date(2021, 7, 6), "A", 2), (dt.date(2021, 7, 7), "A", 9), (dt.date(2021, 7, 2), "B", 4)],
        "date date, ticker string, mentions bigint",
    )
    returns = spark.createDataFrame(
        [("A", dt.date(2021, 7, 6), 0.1), ("A", dt.date(2021, 7, 7), 0.3), ("B", dt.date(2021, 7, 6), -0.2)],
        "ticker string, date date, ret double",
    )
    sessions = spark.createDataFrame([(dt.date(2021, 7, d),) for d in (1, 2, 6, 7)], "date date")
    lead = mentions.mention_return_lead(daily, returns, market.next_session_days(sessions))
    got = sorted(tuple(r) for r in lead.collect())
    assert got == [
        (dt.date(2021, 7, 2), "A", 1, dt.date(2021, 7, 6), 0.1),
        (dt.date(2021, 7, 2), "B", 4, dt.date(2021, 7, 6), -0.2),
        (dt.date(2021, 7, 3), "A", 3, dt.date(2021, 7, 6), 0.1),
        (dt.date(2021, 7, 6), "A", 2, dt.date(2021, 7, 7), 0.3),
    ]
    corr = {r.ticker: (r.days, r.corr_next_return) for r in mentions.mention_return_correlation(lead).collect()}
    xs, ys = [1, 3, 2], [0.1, 0.1, 0.3]
    mx, my = sum(xs) / 3, sum(ys) / 3
    cov = sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / 3
    sx = math.sqrt(sum((x - mx) ** 2 for x in xs) / 3)
    sy = math.sqrt(sum((y - my) ** 2 for y in ys) / 3)
    assert corr["A"][0] == 3 and corr["A"][1] == pytest.approx(cov / (sx * sy))
    assert corr["B"] == (1, None)


def test_top_authors_per_month(spark):
    jan, feb = 1609459200, 1612137600  # 2021-01-01 and 2021-02-01, 00:00 UTC
    rows = comments(
        spark,
        [
            (jan, 1, "a1", "t3_x", "t3_x", "zed", "x", "b", "s"),
            (jan, 2, "a1", "t3_x", "t3_x", "zed", "x", "b", "s"),  # the same comment again
            (jan, 1, "a2", "t3_x", "t3_x", "amy", "x", "b", "s"),
            (jan, 1, "a3", "t3_x", "t3_x", "[deleted]", "x", "b", "s"),
            (jan, 1, "a4", "t3_x", "t3_x", "[deleted]", "x", "b", "s"),
            (jan, 1, "a5", "t3_x", "t3_x", None, "x", "b", "s"),
            (jan, 1, "a6", "t3_x", "t3_x", "bob", "x", "b", "s"),
            (jan, 1, "a7", "t3_x", "t3_x", "bob", "x", "b", "s"),
            (feb, 1, "b1", "t3_y", "t3_y", "zed", "y", "b", "s"),
            (None, 1, "b2", "t3_y", "t3_y", "zed", "y", "b", "s"),
        ],
    )
    got = sorted(tuple(r) for r in activity.top_authors(rows, 2).collect())
    assert got == [
        (dt.date(2021, 1, 1), 1, "bob", 2),
        (dt.date(2021, 1, 1), 2, "amy", 1),
        (dt.date(2021, 2, 1), 1, "zed", 1),
    ]


def test_sized_conf_scales_and_caps():
    from tickerlake.session import sized_conf

    assert sized_conf(10 * 1024**2)["spark.sql.shuffle.partitions"] == "200"
    assert sized_conf(1024**4)["spark.sql.shuffle.partitions"] == "8192"
    assert sized_conf(100 * 1024**4)["spark.sql.shuffle.partitions"] == "819200"
    assert sized_conf(100 * 1024**4, most_partitions=100_000)["spark.sql.shuffle.partitions"] == "100000"


def test_conversations_of_long_chains_and_circles(spark):
    chain = [(f"n{i}", f"t1_n{i - 1}" if i else "t3_x", "t3_x", f"u{i % 3}") for i in range(21)]
    # Two comments that answer each other, one below them, and one whose parent was never stored.
    others = [("p", "t1_q", "t3_y", "u"), ("q", "t1_p", "t3_y", "u"), ("r", "t1_q", "t3_y", "u"), ("s", "t1_gone", "t3_z", None), ("s", "t1_gone", "t3_z", "[deleted]")]
    df = spark.createDataFrame(chain + others, "id string, parent_id string, link_id string, author string")
    assert sorted(map(tuple, conversations.conversation_trees(df).collect())) == [("n0", "x", 21, 21, 3), ("s", "z", 1, 1, 0)]
    assert conversations.conversation_trees(df.limit(0)).count() == 0


def test_sentences_are_scored_once_and_not_for_each_word(spark, capsys):
    # A comment made up for this test: one long sentence of many different words.
    body = "gme up up down " + " ".join(f"w{n}" for n in range(500))
    rows = comments(spark, [(0, 1, "a", "t3_x", "t3_x", "u", "x", body, "s")])
    got = mentions.ticker_sentiment(rows, spark.createDataFrame([("GME",), ("W7",)], "ticker string"))
    assert sorted((r.ticker, r.sentences, round(r.sentiment, 6)) for r in got.collect()) == [("GME", 1, 0.333333), ("W7", 1, 0.333333)]
    capsys.readouterr()
    got.explain()
    after_explode, _, before = capsys.readouterr().out.partition("Generate explode(words")
    assert "bullish" in before and "bullish" not in after_explode
