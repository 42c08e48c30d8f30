"""Stock-symbol mentions in forum text.

The symbol dictionary joins the exploded words with a hash join, instead of
testing every symbol against every comment; it is broadcast after its row
count is checked (``lookup.bounded_broadcast``).  The matchers differ on purpose:

* exact: case-sensitive words split on single spaces, no stop list;
* titles: upper-cased words split on any white space, stop list applied;
* noun-gated: lower-case tokens of the matching text, stop list applied, kept
  only where the tagger marked the token as a noun when tags exist;
* spans: whole-word upper-case occurrences with character offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.columns import thread_of, utc_date_of_epoch
from tickerlake.functions.text import UNICODE_SPACE_RUN, article_text, match_text_for_lookup
from tickerlake.operators.lookup import bounded_broadcast

NOUN_TAGS = ("NOUN", "PROPN")
# Words that count for and against a stock in a sentence.
POSITIVE_WORDS = ("bullish", "buy", "gains", "green", "moon", "rocket", "strong", "up")
NEGATIVE_WORDS = ("bearish", "down", "dump", "fud", "loss", "puts", "red", "sell")


def noun_gated_mentions(comments: DataFrame, symbols: DataFrame, tags: DataFrame, carry: Sequence[Column] = ()) -> DataFrame:
    """Distinct (comment_id, ticker) pairs, ticker upper case, plus the ``carry`` columns of the comment.

    A symbol is mentioned when its lower case equals a token of the comment's
    matching text and, if the comment has any tag rows, one of them tags that
    token (normalized the same way) NOUN or PROPN.

    The tags are first reduced to one noun set per comment (partial
    aggregation, so repeated tag rows collapse map-side; a set is bounded by
    one comment's text). They join the comments on the comment id, which the
    comment dedup has already partitioned by. Tokens are then exploded,
    gated and matched against the broadcast symbol dictionary in one pass.
    Columns a later step needs (thread, day) are carried along instead of
    being joined back from the comments.
    """
    is_noun = F.col("pos").isin(*NOUN_TAGS)
    noun_sets = tags.groupBy("comment_id").agg(
        F.collect_set(F.when(is_noun, match_text_for_lookup("token"))).alias("nouns")
    )
    gated = comments.select(F.col("id").alias("comment_id"), "body", *carry).join(noun_sets, "comment_id", "left")
    extra = [c for c in gated.columns if c not in ("comment_id", "body", "nouns")]
    tokens = gated.select(
        "comment_id", *extra, "nouns", F.explode(F.array_distinct(F.split(match_text_for_lookup("body"), " "))).alias("token")
    ).where(F.col("nouns").isNull() | F.array_contains("nouns", F.col("token")))
    lookup = bounded_broadcast(symbols.select(F.lower("ticker").alias("token"), F.upper("ticker").alias("ticker")).distinct())
    return tokens.join(lookup, "token").select("comment_id", "ticker", *extra).distinct()


def tickers_per_comment(mentions: DataFrame) -> DataFrame:
    """(comment_id, tickers): ascending distinct symbols per comment."""
    return mentions.groupBy("comment_id").agg(F.array_sort(F.collect_set("ticker")).alias("tickers"))


def tickers_exact(comments: DataFrame, symbols: DataFrame) -> DataFrame:
    """Per comment, symbols equal to a single-space-separated word (case-sensitive); NULL when none."""
    words = comments.select(F.col("id").alias("comment_id"), F.explode(F.array_distinct(F.split("body", " "))).alias("ticker"))
    found = tickers_per_comment(words.join(bounded_broadcast(symbols.select("ticker").distinct()), "ticker"))
    return comments.select(F.col("id").alias("comment_id")).join(found, "comment_id", "left")


def _title_words(titles: DataFrame) -> DataFrame:
    return titles.select("id", F.explode(F.array_distinct(F.split(F.upper("title"), UNICODE_SPACE_RUN))).alias("ticker"))


def named_in_titles(titles: DataFrame, symbols: DataFrame) -> DataFrame:
    """Distinct ids of submissions with a symbol among the upper-cased words of any of their titles."""
    return _title_words(titles).join(bounded_broadcast(symbols.select("ticker").distinct()), "ticker").select("id").distinct()


def tickers_in_titles(titles: DataFrame, symbols: DataFrame) -> DataFrame:
    """Per submission, a presence map symbol -> 1 of symbols among the upper-cased title words; NULL when none."""
    found = (
        _title_words(titles)
        .join(bounded_broadcast(symbols.select("ticker").distinct()), "ticker")
        .groupBy("id")
        .agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("ticker", F.lit(1).cast("bigint"))))).alias("tickers"))
    )
    return titles.select("id").join(found, "id", "left")


def found_in_tags(tags: DataFrame, symbols: DataFrame) -> DataFrame:
    """(comment_id, tickers text): PROPN tokens that, upper-cased and stripped of '$' and end punctuation, are symbols."""
    cleaned = F.regexp_replace(F.regexp_replace(F.upper("token"), r"^\$+", ""), r"[,.!?]+$", "")
    propn = tags.where(F.col("pos") == "PROPN").select("comment_id", cleaned.alias("ticker"))
    hits = propn.join(bounded_broadcast(symbols.select("ticker").distinct()), "ticker")
    return hits.groupBy("comment_id").agg(F.array_join(F.array_sort(F.collect_set("ticker")), ", ").alias("tickers"))


def nouns_in_tags(tags: DataFrame, symbols: DataFrame) -> DataFrame:
    """(comment_id, tickers text): tokens tagged as nouns that, upper-cased, are symbols."""
    nouns = tags.where(F.col("pos").isin(*NOUN_TAGS)).select("comment_id", F.upper("token").alias("ticker"))
    hits = nouns.join(bounded_broadcast(symbols.select("ticker").distinct()), "ticker")
    return hits.groupBy("comment_id").agg(F.array_join(F.array_sort(F.collect_set("ticker")), ", ").alias("tickers"))


def ticker_sentiment(comments: DataFrame, symbols: DataFrame) -> DataFrame:
    """Per UTC day and symbol, the sentences that mention it and their mean sentiment from -1 to 1.

    A sentence scores (positive - negative) / (positive + negative) of its words, or 0 without either.
    """
    sentences = comments.select(utc_date_of_epoch("created_utc").alias("date"), F.explode(F.split("body", r"[.!?\n]")).alias("sentence"))
    worded = sentences.select("date", F.regexp_extract_all(F.lower("sentence"), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)).alias("words"))
    good = F.size(F.filter("words", lambda w: w.isin(*POSITIVE_WORDS))).alias("good")
    bad = F.size(F.filter("words", lambda w: w.isin(*NEGATIVE_WORDS))).alias("bad")
    # Counted in a step of its own: what stands beside an explode is computed again for each exploded word.
    counted = worded.select("date", good, bad, F.array_distinct("words").alias("words"))
    score = F.when(F.expr("good + bad > 0"), F.expr("(good - bad) / (good + bad)")).otherwise(0.0)
    words = counted.select("date", score.alias("score"), F.explode("words").alias("word"))
    lookup = bounded_broadcast(symbols.select(F.lower("ticker").alias("word"), F.upper("ticker").alias("ticker")).distinct())
    return words.join(lookup, "word").groupBy("date", "ticker").agg(F.count("*").alias("sentences"), F.avg("score").alias("sentiment"))


def takeoff_lead_time(daily: DataFrame, returns: DataFrame, least: float = 0.10) -> DataFrame:
    """Per mentioned symbol with returns, the days from its first mention to the next session with a return above ``least``.

    ``daily`` has a row per day and ``ticker`` with a mention. Without such a session the last three columns are NULL.
    """
    first = daily.groupBy("ticker").agg(F.min("date").alias("first_mention"))
    took_off = F.when((F.col("date") > F.col("first_mention")) & (F.col("ret") > least), F.struct("date", "ret"))
    found = returns.join(first, "ticker").groupBy("ticker", "first_mention").agg(F.min(took_off).alias("takeoff"))
    return found.select(
        "ticker",
        "first_mention",
        F.col("takeoff.date").alias("takeoff"),
        F.col("takeoff.ret").alias("takeoff_return"),
        F.date_diff("takeoff.date", "first_mention").alias("lead_days"),
    )


def enrich_with_tickers(analytics: DataFrame, found: DataFrame) -> DataFrame:
    """Left-join ', '-joined symbol text onto analytics rows as arrays; no match stays NULL."""
    arrays = found.select("comment_id", F.split("tickers", ", ").alias("tickers"))
    return analytics.join(arrays, "comment_id", "left")


def _occurrence_starts(text, symbol):
    """0-based starts of every occurrence of ``symbol`` in ``text``, in code points."""
    pieces = F.split(text, F.concat(F.lit("\\Q"), symbol, F.lit("\\E")), -1)
    return F.aggregate(
        F.slice(pieces, 1, F.size(pieces) - 1),
        F.struct(F.lit(0).alias("pos"), F.array().cast("array<int>").alias("acc")),
        lambda acc, piece: F.struct(
            (acc["pos"] + F.char_length(piece) + F.char_length(symbol)).alias("pos"),
            F.array_append(acc["acc"], acc["pos"] + F.char_length(piece)).alias("acc"),
        ),
        lambda acc: acc["acc"],
    )


def ticker_spans(comments: DataFrame, symbols: DataFrame) -> DataFrame:
    """(comment_id, text, spans): whole-word upper-case symbol spans in the cleaned text.

    ``comments`` holds one row per id with a non-NULL body.  Offsets are code
    points, 0-based, end exclusive; a span qualifies when some space-separated
    word, upper-cased, equals the symbol.
    """
    cleaned = comments.select(F.col("id").alias("comment_id"), article_text("body").alias("text"))
    words = cleaned.select("comment_id", "text", F.explode(F.array_distinct(F.transform(F.split("text", " "), F.upper))).alias("ticker"))
    return word_spans(cleaned, words.join(bounded_broadcast(symbols.select("ticker").distinct()), "ticker"))


def word_spans(cleaned: DataFrame, qualified: DataFrame) -> DataFrame:
    """``cleaned`` (comment_id, text) with the ``spans`` of all whole-word occurrences of its ``qualified`` (comment_id, text, ticker) symbols."""
    starts = qualified.select("comment_id", "text", "ticker", F.explode(_occurrence_starts(F.col("text"), F.col("ticker"))).alias("start"))
    end = F.col("start") + F.char_length("ticker")
    before = F.when(F.col("start") == 0, F.lit("")).otherwise(F.substring("text", F.col("start"), F.lit(1)))
    after = F.substring("text", end + 1, F.lit(1))
    alnum = r"^[\p{L}\p{N}]$"
    spans = (
        starts.where(~before.rlike(alnum) & ~after.rlike(alnum))
        .groupBy("comment_id")
        .agg(F.array_sort(F.collect_set(F.struct(F.col("start").cast("int").alias("start"), end.cast("int").alias("end"), F.lit("TKR").alias("label")))).alias("spans"))
    )
    empty = F.array().cast("array<struct<start:int,end:int,label:string>>")
    return cleaned.join(spans, "comment_id", "left").select("comment_id", "text", F.coalesce("spans", empty).alias("spans"))


def split_label(id_col: str, test_share: float, seed: int):
    """'test' or 'train' from a hash of (seed, id): stable across runs and partitionings."""
    unit = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1_000_000_007)) / F.lit(1_000_000_007.0)
    return F.when(unit < test_share, "test").otherwise("train")


def train_test_split(ids: DataFrame, test_share: float = 0.33, seed: int = 42, id_col: str = "comment_id") -> DataFrame:
    return ids.withColumn("split", split_label(id_col, test_share, seed))


def thread_dated_comments(comments: DataFrame) -> DataFrame:
    """(comment_id, submission_id, date) of deduplicated comments."""
    return comments.select(F.col("id").alias("comment_id"), thread_of().alias("submission_id"), utc_date_of_epoch("created_utc").alias("date"))


def ticker_counts_per_submission(dated: DataFrame, mentions: DataFrame) -> DataFrame:
    """Per (thread, symbol): mentioning comments, the thread dated by its earliest comment.

    ``mentions`` holds distinct (comment_id, ticker, submission_id) rows (the
    thread carried by the matcher); ``dated`` every comment, for the dates.
    """
    thread_date = dated.groupBy("submission_id").agg(F.min("date").alias("thread_date"))
    counts = mentions.groupBy("submission_id", "ticker").agg(F.count("*").alias("mentions"))
    return counts.join(thread_date, "submission_id").select("submission_id", "ticker", "thread_date", "mentions")


def daily_ticker_counts(per_thread: DataFrame) -> DataFrame:
    """Per (thread date, symbol): mentions summed over threads dated that day."""
    return per_thread.groupBy("thread_date", "ticker").agg(F.sum("mentions").cast("bigint").alias("mentions"))


def daily_mentions(mentions: DataFrame) -> DataFrame:
    """(date, ticker, mentions): comments mentioning each symbol per UTC day of the comment.

    ``mentions`` holds distinct (comment_id, ticker, date) rows.
    """
    return mentions.where(F.col("date").isNotNull()).groupBy("date", "ticker").agg(F.count("*").alias("mentions"))


def mention_return_lead(daily: DataFrame, returns: DataFrame, next_days: DataFrame) -> DataFrame:
    """Daily mention counts beside the simple return of the next session after the mention day.

    ``returns`` holds (ticker, date, ret) on session days; ``next_days`` maps
    each calendar day to the next session (a calendar-sized table, broadcast
    after its size is checked). Rows without a next-session return drop out.
    """
    lead = daily.join(bounded_broadcast(next_days.withColumnRenamed("day", "date")), "date")
    after = returns.select("ticker", F.col("date").alias("next_session"), F.col("ret").alias("next_return"))
    return lead.join(after, ["ticker", "next_session"]).select("date", "ticker", "mentions", "next_session", "next_return")


def mention_return_correlation(lead: DataFrame) -> DataFrame:
    """Per symbol: mention days and the Pearson correlation of mentions with the next-session return.

    The correlation is the population covariance over the product of the
    population standard deviations: NULL when either series is constant,
    which includes a single day. The moments are aggregated partially
    map-side, so a heavily mentioned symbol is no hot group.
    """
    x = F.col("mentions").cast("double")
    spread = F.stddev_pop(x) * F.stddev_pop("next_return")
    return lead.groupBy("ticker").agg(
        F.count("*").alias("days"),
        F.when(spread > 0, F.try_divide(F.covar_pop(x, "next_return"), spread)).alias("corr_next_return"),
    )
