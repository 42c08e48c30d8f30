"""Symbol-mention jobs: matchers, per-thread and daily counts, the analytics table and span labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions.columns import in_utc_days, thread_of, utc_date_of_epoch
from tickerlake.functions.text import STOP_WORDS
from tickerlake.operators import activity, mentions, recognizer
from tickerlake.plans import sqlparts
from tickerlake.operators.clean import stock_symbols, ticker_universe
from tickerlake.operators.dedup import dedup_comments, first_per_key
from tickerlake.operators.market import next_session_days
from tickerlake.plans import market as market_jobs
from tickerlake.session import cut_lineage, new_work_dir
from tickerlake.sources.store import VersionedTable, bucketed_ids, holds_files, partitioned_writer, refresh_partitions, update_columns, upsert
from tickerlake.tables import read_table

COUNT_RANGE = ("2021-05-01", "2021-12-31")
TEXT_COLUMNS = ("created_utc", "retrieved_on", "id", "parent_id", "link_id", "author", "submission_id", "body")
SERIES_TICKER = "QRKT"
TEST_SHARE = 0.33
SPLIT_SEED = 42
ANALYTICS_COLUMNS = ("created_utc", "submission_id", "parent_id", "comment_id", "author", "body", "tickers")


def _texts(spark: SparkSession, folder: str) -> DataFrame:
    """Comments with the columns up to their body. Copies that agree in these are alike to all matchers, so the rest needn't be compared."""
    return read_table(spark, folder, "raw_comments").select(*TEXT_COLUMNS)


def _keyed_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Comments with an id and a creation time, one per id."""
    return dedup_comments(_texts(spark, folder).where(F.col("created_utc").isNotNull()))


def _symbols(spark: SparkSession, folder: str, stop_words: bool = True) -> DataFrame:
    listings = read_table(spark, folder, "ticker_listings")
    return stock_symbols(listings) if stop_words else stock_symbols(listings, None)


def tickers_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Case-sensitive symbol words in comment bodies."""
    comments = dedup_comments(_texts(spark, folder))
    return mentions.tickers_exact(comments, _symbols(spark, folder, stop_words=False))


def tickers_in_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Presence map of symbols in each submission title."""
    subs = read_table(spark, folder, "raw_submissions").where(F.col("id").isNotNull())
    titles = first_per_key(subs, ["id"], [F.col("retrieved_on").desc_nulls_last(), F.col("title").asc_nulls_first()])
    return mentions.tickers_in_titles(titles.select("id", "title"), _symbols(spark, folder))


def tickers_noun_gated(spark: SparkSession, folder: str) -> DataFrame:
    """Symbols in processed comments that the tagger marked as nouns."""
    tags = read_table(spark, folder, "token_tags")
    raw = _texts(spark, folder)
    processed = raw.join(tags.select(F.col("comment_id").alias("id")).distinct(), "id", "left_semi")
    found = mentions.noun_gated_mentions(dedup_comments(processed), _symbols(spark, folder), tags)
    return mentions.tickers_per_comment(found)


def enrich_with_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Analytics rows with the symbol lists found from tagged proper nouns."""
    found = mentions.found_in_tags(read_table(spark, folder, "token_tags"), _symbols(spark, folder, stop_words=False))
    analytics = dedup_comments(_texts(spark, folder)).select(F.col("id").alias("comment_id"), "created_utc")
    return mentions.enrich_with_tickers(analytics, found)


def _mention_pairs(spark: SparkSession, folder: str, comments: DataFrame, *carry, only: str | None = None) -> DataFrame:
    symbols = _symbols(spark, folder)
    if only:
        symbols = symbols.where(F.upper("ticker") == only)
    return mentions.noun_gated_mentions(comments, symbols, read_table(spark, folder, "token_tags"), carry)


def _per_thread_counts(spark: SparkSession, folder: str, only: str | None = None) -> DataFrame:
    comments = _keyed_comments(spark, folder).where(in_utc_days("created_utc", *COUNT_RANGE))
    dated = mentions.thread_dated_comments(comments)
    pairs = _mention_pairs(spark, folder, comments, thread_of().alias("submission_id"), only=only)
    return mentions.ticker_counts_per_submission(dated, pairs)


def ticker_counts_per_submission(spark: SparkSession, folder: str) -> DataFrame:
    """Per thread and symbol, the comments mentioning it; threads dated by their earliest comment."""
    return _per_thread_counts(spark, folder)


def daily_ticker_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Daily mention series of one symbol.

    The symbol is applied to the dictionary, before matching, so only its
    mentions are counted at all; thread dates still come from every comment.
    """
    per_thread = _per_thread_counts(spark, folder, only=SERIES_TICKER)
    return mentions.daily_ticker_counts(per_thread).select("thread_date", "ticker", "mentions")


def daily_ticker_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Per-thread symbol counts, then the daily series per symbol; both are stored."""
    comments = _keyed_comments(spark, folder)
    dated = mentions.thread_dated_comments(comments)
    per_thread = mentions.ticker_counts_per_submission(dated, _mention_pairs(spark, folder, comments, thread_of().alias("submission_id")))
    work = new_work_dir(spark, "daily_ticker_mentions")
    partitioned_writer(per_thread, "thread_date").parquet(f"{work}/thread_ticker_counts")
    stored = spark.read.parquet(f"{work}/thread_ticker_counts")
    mentions.daily_ticker_counts(stored).write.parquet(f"{work}/daily_ticker_counts")
    return spark.read.parquet(f"{work}/daily_ticker_counts").select(F.col("thread_date").cast("date"), "ticker", "mentions")


def mention_return_lead(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and symbol, the comments mentioning it beside the next session's simple return.

    Mentions are dated by the comment's UTC day and found by the noun-gated
    matcher; returns come from the session-calendar series of each stock. A
    mention day maps to the first session strictly after it, so the pairing
    shows whether talk on a day runs ahead of the next price move.
    """
    comments = _keyed_comments(spark, folder)
    daily = mentions.daily_mentions(_mention_pairs(spark, folder, comments, utc_date_of_epoch("created_utc").alias("date")))
    next_days = next_session_days(read_table(spark, folder, "trading_sessions"))
    return mentions.mention_return_lead(daily, market_jobs.stock_returns(spark, folder), next_days)


def mention_return_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol, how strongly daily mention counts move with the next session's return."""
    return mentions.mention_return_correlation(mention_return_lead(spark, folder))


def takeoff_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """How long before a stock takes off the forum first mentions it."""
    comments = _keyed_comments(spark, folder)
    daily = _mention_pairs(spark, folder, comments, utc_date_of_epoch("created_utc").alias("date"))
    return mentions.takeoff_lead_time(daily, market_jobs.stock_returns(spark, folder))


def ticker_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and stock symbol, the mean sentiment of the comment sentences that mention it."""
    matchable = ticker_universe(read_table(spark, folder, "ticker_listings")).where("matchable")
    return mentions.ticker_sentiment(_keyed_comments(spark, folder), matchable)


def daily_submission_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, how many submissions arrived, and how many are daily threads, lost their author or text, or name a stock."""
    submissions = read_table(spark, folder, "raw_submissions")
    return activity.daily_submission_report(submissions, mentions.named_in_titles(submissions, _symbols(spark, folder)))


def analytics_rows(comments: DataFrame) -> DataFrame:
    """Comments in the shape of the analytics table, without their symbols."""
    return comments.select(
        F.timestamp_seconds("created_utc").alias("created_utc"),
        thread_of().alias("submission_id"),
        "parent_id",
        F.col("id").alias("comment_id"),
        "author",
        "body",
        utc_date_of_epoch("created_utc").alias("date"),
    )


def set_comment_tickers(spark: SparkSession, updates: DataFrame, table: str) -> DataFrame:
    """Set the symbols of stored analytics rows from ``updates`` (``comment_id``, symbols joined by ', '); returns the table.

    No rows are added. Only days on which a row changes are written again, so a
    second run writes nothing. Their new rows are complete in the shared folder
    before the old ones are replaced.
    """
    stored = spark.read.parquet(table)
    new = updates.select("comment_id", F.split("tickers", ", ").alias("tickers"))
    changed = stored.join(new.withColumnRenamed("tickers", "new"), "comment_id").where(~F.col("tickers").eqNullSafe(F.col("new")))
    days = [r["date"] for r in changed.select("date").distinct().collect()]
    if days:
        updated = update_columns(stored.where(F.col("date").isin(days)), new, ["comment_id"], ["tickers"])
        refresh_partitions(cut_lineage(updated, "comment-tickers"), table, "date")
    return spark.read.parquet(table).select(*ANALYTICS_COLUMNS)


def stored_comment_ids(spark: SparkSession, table: str) -> DataFrame:
    """``comment_id`` of all rows of an analytics table, from a narrow table beside it that joins need not shuffle."""
    ids = bucketed_ids(spark, f"{table}-ids", "comment_id")
    if holds_files(spark, table):
        stored, known = spark.read.parquet(table), spark.table(ids)
        if stored.count() != known.count():  # from the file footers; they differ if a load ended before its ids were added
            add_comment_ids(stored.select("comment_id").join(known, "comment_id", "left_anti"), ids)
    return spark.table(ids)


def add_comment_ids(new: DataFrame, ids: str) -> None:
    """Add ids, one file for each bucket."""
    cut_lineage(new, "new-ids").repartition(int(new.sparkSession.conf.get("spark.sql.shuffle.partitions")), "comment_id").write.insertInto(ids)


def update_analytics_table(spark: SparkSession, raw_comments: DataFrame, symbols: DataFrame, tags: DataFrame, table: str) -> DataFrame:
    """Add comments not yet in the analytics table, with their symbols, laid out by day.

    Running it on part of the comments and then on all of them gives the same
    table as one full run.
    """
    done = stored_comment_ids(spark, table).withColumnRenamed("comment_id", "id")
    comments = cut_lineage(dedup_comments(raw_comments.where(F.col("created_utc").isNotNull())).join(done, "id", "left_anti"), "new-comments")
    found = mentions.tickers_per_comment(mentions.noun_gated_mentions(comments, symbols, tags))
    rows = analytics_rows(comments).join(found, "comment_id", "left")
    partitioned_writer(rows, "date").mode("append").parquet(table)
    add_comment_ids(comments.select(F.col("id").alias("comment_id")), bucketed_ids(spark, f"{table}-ids", "comment_id"))
    return spark.read.parquet(table).select(*ANALYTICS_COLUMNS)


def update_analytics(spark: SparkSession, folder: str) -> DataFrame:
    """Build the analytics table from all comments, starting empty."""
    table = f"{new_work_dir(spark, 'update_analytics')}/comment_analytics"
    return update_analytics_table(
        spark, read_table(spark, folder, "raw_comments"), _symbols(spark, folder), read_table(spark, folder, "token_tags"), table
    )


def _span_comments(spark: SparkSession, folder: str) -> DataFrame:
    raw = _texts(spark, folder).where(F.col("body").isNotNull())
    return dedup_comments(raw)


def ticker_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-word symbol spans per comment."""
    return mentions.ticker_spans(_span_comments(spark, folder), _symbols(spark, folder)).select("comment_id", "spans")


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded hash split of comment ids, one third test."""
    ids = read_table(spark, folder, "raw_comments").where(F.col("id").isNotNull()).select(F.col("id").alias("comment_id")).distinct()
    return mentions.train_test_split(ids, TEST_SHARE, SPLIT_SEED)


def ticker_span_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Span labels of the training comments, upserted into the label table by comment id."""
    spans = mentions.ticker_spans(_span_comments(spark, folder), _symbols(spark, folder))
    split = spans.withColumn("split", mentions.split_label("comment_id", TEST_SHARE, SPLIT_SEED))
    work = new_work_dir(spark, "ticker_span_labels")
    split.where(F.col("split") == "test").select("comment_id").write.parquet(f"{work}/test_ids")
    labels = VersionedTable(spark, f"{work}/labels")
    upsert(labels, split.where(F.col("split") == "train").select("comment_id", "text", "spans"), ["comment_id"])
    return labels.read()


def train_symbol_recognizer(spark: SparkSession, labelled: DataFrame, store: str) -> DataFrame:
    """Learn from the training comments of ``labelled`` (comment_id, text, spans) and mark the others.

    Under ``store``, ``recognizer`` keeps what was learned, and ``accuracy`` how well it did on the held-out comments.
    """
    split = labelled.withColumn("split", mentions.split_label("comment_id", TEST_SHARE, SPLIT_SEED))
    recognizer.learn(split.where("split = 'train'")).write.parquet(f"{store}/recognizer")
    held_out = split.where("split = 'test'")
    marked = cut_lineage(recognizer.recognize(held_out.select("comment_id", "text"), spark.read.parquet(f"{store}/recognizer")), "marked")
    recognizer.span_accuracy(marked, held_out).write.parquet(f"{store}/accuracy")
    return marked.select("comment_id", "spans")


def symbol_recognizer(spark: SparkSession, folder: str) -> DataFrame:
    """Stock symbols in the held-out comments, as a recognizer trained on the other comments finds them."""
    labelled = cut_lineage(mentions.ticker_spans(_span_comments(spark, folder), _symbols(spark, folder)), "labelled")
    return train_symbol_recognizer(spark, labelled, new_work_dir(spark, "symbol_recognizer"))


# Reference statements (DuckDB) of what the jobs above return.
_KEYED = f"SELECT * FROM ({sqlparts.DEDUP_COMMENTS.replace('WHERE id IS NOT NULL', 'WHERE id IS NOT NULL AND created_utc IS NOT NULL')})"
_IN_RANGE = f"{sqlparts.utc_day('created_utc')} BETWEEN DATE '{COUNT_RANGE[0]}' AND DATE '{COUNT_RANGE[1]}'"
_STOCKS = "SELECT DISTINCT ticker FROM ticker_listings WHERE market = 'stocks'"


def _per_thread_sql(comments: str) -> str:
    return f"""
    WITH c AS (SELECT id, body, created_utc, {sqlparts.THREAD} AS thread FROM ({comments})),
         m AS ({sqlparts.noun_gated(comments, STOP_WORDS)}),
         d AS (SELECT thread, min({sqlparts.utc_day('created_utc')}) AS thread_date FROM c GROUP BY 1)
    SELECT c.thread AS submission_id, m.ticker, any_value(d.thread_date) AS thread_date, count(*) AS mentions
    FROM m JOIN c ON c.id = m.comment_id JOIN d ON d.thread = c.thread GROUP BY 1, 2
    """


TICKERS_EXACT_SQL = f"""
WITH c AS ({sqlparts.DEDUP_COMMENTS}),
     f AS (SELECT id, list_sort(list(DISTINCT w)) AS tickers FROM (SELECT id, unnest(string_split(body, ' ')) AS w FROM c)
           WHERE w IN ({_STOCKS}) GROUP BY 1)
SELECT c.id AS comment_id, f.tickers FROM c LEFT JOIN f USING (id)
"""

TICKERS_IN_TITLES_SQL = f"""
WITH t AS (SELECT id, title FROM (SELECT id, title, row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC NULLS LAST, title ASC NULLS FIRST) AS rn
                                  FROM raw_submissions WHERE id IS NOT NULL) WHERE rn = 1),
     w AS (SELECT DISTINCT id, unnest(regexp_split_to_array(upper(title), '{sqlparts.WHITE_SPACE_RUN}')) AS word FROM t),
     f AS (SELECT id, map(list_sort(list(word)), list_transform(list(word), lambda x: 1::BIGINT)) AS tickers FROM w
           WHERE word IN (SELECT ticker FROM ({_STOCKS}) WHERE upper(ticker) NOT IN ({sqlparts.stop_list(STOP_WORDS)})) GROUP BY 1)
SELECT t.id, f.tickers FROM t LEFT JOIN f USING (id)
"""

TICKERS_NOUN_GATED_SQL = f"""
WITH c AS (SELECT * FROM ({sqlparts.DEDUP_COMMENTS}) WHERE id IN (SELECT comment_id FROM token_tags))
SELECT comment_id, list_sort(list(ticker)) AS tickers FROM ({sqlparts.noun_gated('SELECT * FROM c', STOP_WORDS)}) GROUP BY 1
"""

ENRICH_WITH_TICKERS_SQL = f"""
WITH f AS (SELECT comment_id, array_to_string(list_sort(list(DISTINCT t)), ', ') AS tickers
           FROM (SELECT comment_id, regexp_replace(regexp_replace(upper(token), '^\\$+', ''), '[,.!?]+$', '') AS t FROM token_tags WHERE pos = 'PROPN')
           WHERE t IN ({_STOCKS}) GROUP BY 1)
SELECT c.id AS comment_id, c.created_utc, string_split(f.tickers, ', ') AS tickers
FROM ({sqlparts.DEDUP_COMMENTS}) c LEFT JOIN f ON f.comment_id = c.id
"""

TICKER_COUNTS_PER_SUBMISSION_SQL = _per_thread_sql(f"SELECT * FROM ({_KEYED}) WHERE {_IN_RANGE}")

DAILY_TICKER_COUNTS_SQL = f"""
SELECT thread_date, ticker, sum(mentions)::BIGINT AS mentions FROM ({_per_thread_sql(f"SELECT * FROM ({_KEYED}) WHERE {_IN_RANGE}")})
WHERE ticker = '{SERIES_TICKER}' GROUP BY 1, 2
"""

DAILY_TICKER_MENTIONS_SQL = f"""
SELECT thread_date, ticker, sum(mentions)::BIGINT AS mentions FROM ({_per_thread_sql(_KEYED)}) GROUP BY 1, 2
"""

UPDATE_ANALYTICS_SQL = f"""
WITH c AS ({_KEYED}),
     f AS (SELECT comment_id, list_sort(list(ticker)) AS tickers FROM ({sqlparts.noun_gated('SELECT * FROM c', STOP_WORDS)}) GROUP BY 1)
SELECT to_timestamp(created_utc) AS created_utc, {sqlparts.THREAD} AS submission_id, parent_id, id AS comment_id, author, body, f.tickers
FROM c LEFT JOIN f ON f.comment_id = c.id
"""

MENTION_RETURN_LEAD_SQL = f"""
WITH c AS ({_KEYED}),
     m AS ({sqlparts.noun_gated('SELECT * FROM c', STOP_WORDS)}),
     daily AS (SELECT {sqlparts.utc_day('c.created_utc')} AS date, m.ticker, count(*) AS mentions
               FROM m JOIN c ON c.id = m.comment_id GROUP BY 1, 2),
     s AS (SELECT DISTINCT date FROM trading_sessions),
     nx AS (SELECT d.date AS day, min(s.date) AS next_session FROM (SELECT DISTINCT date FROM daily) d JOIN s ON s.date > d.date
            WHERE d.date >= (SELECT min(date) FROM s) GROUP BY 1),
     r AS ({market_jobs.SIMPLE_RETURNS_SQL})
SELECT daily.date, daily.ticker, daily.mentions, nx.next_session, r.ret AS next_return
FROM daily JOIN nx ON nx.day = daily.date JOIN r ON r.ticker = daily.ticker AND r.date = nx.next_session
"""

MENTION_RETURN_CORRELATION_SQL = f"""
SELECT ticker, count(*) AS days,
       CASE WHEN count(*) >= 2 AND stddev_pop(mentions) > 0 AND stddev_pop(next_return) > 0
            THEN corr(mentions::DOUBLE, next_return) END AS corr_next_return
FROM ({MENTION_RETURN_LEAD_SQL}) GROUP BY 1
"""

TAKEOFF_LEAD_TIME_SQL = f"""
WITH c AS ({_KEYED}),
     m AS ({sqlparts.noun_gated('SELECT * FROM c', STOP_WORDS)}),
     f AS (SELECT m.ticker, min({sqlparts.utc_day('c.created_utc')}) AS first_mention FROM m JOIN c ON c.id = m.comment_id GROUP BY 1),
     r AS ({market_jobs.SIMPLE_RETURNS_SQL}),
     t AS (SELECT r.ticker, min(r.date) AS takeoff FROM r JOIN f ON f.ticker = r.ticker WHERE r.date > f.first_mention AND r.ret > 0.10 GROUP BY 1)
SELECT f.ticker, f.first_mention, t.takeoff, r.ret AS takeoff_return, CAST(t.takeoff - f.first_mention AS INTEGER) AS lead_days
FROM f LEFT JOIN t ON t.ticker = f.ticker LEFT JOIN r ON r.ticker = f.ticker AND r.date = t.takeoff
WHERE f.ticker IN (SELECT ticker FROM r)
"""

TICKER_SENTIMENT_SQL = f"""
WITH c AS (SELECT {sqlparts.utc_day('created_utc')} AS date, unnest(regexp_split_to_array(body, '[.!?\\n]')) AS sentence FROM ({_KEYED})),
     w AS (SELECT date, regexp_extract_all(lower(sentence), '[\\p{{L}}\\p{{Nd}}]+') AS words FROM c),
     n AS (SELECT date, list_distinct(words) AS words,
                  len(list_filter(words, lambda x: x IN ({sqlparts.stop_list(mentions.POSITIVE_WORDS)}))) AS p,
                  len(list_filter(words, lambda x: x IN ({sqlparts.stop_list(mentions.NEGATIVE_WORDS)}))) AS n FROM w),
     s AS (SELECT date, CASE WHEN p + n > 0 THEN (p - n) / (p + n) ELSE 0.0 END AS score, unnest(words) AS word FROM n),
     t AS (SELECT DISTINCT lower(ticker) AS word, upper(ticker) AS ticker FROM ticker_listings
           WHERE market = 'stocks' AND NOT starts_with(ticker, 'X:') AND NOT starts_with(ticker, 'C:')
             AND upper(ticker) NOT IN ({sqlparts.stop_list(STOP_WORDS)}))
SELECT date, ticker, count(*) AS sentences, avg(score) AS sentiment FROM s JOIN t USING (word) GROUP BY 1, 2
"""

DAILY_SUBMISSION_REPORT_SQL = f"""
WITH w AS (SELECT DISTINCT id, unnest(regexp_split_to_array(upper(title), '{sqlparts.WHITE_SPACE_RUN}')) AS word FROM raw_submissions),
     n AS (SELECT DISTINCT id, true AS named FROM w
           WHERE word IN (SELECT ticker FROM ({_STOCKS}) WHERE upper(ticker) NOT IN ({sqlparts.stop_list(STOP_WORDS)}))),
     s AS (SELECT id, min(created_utc) AS first, bool_or(contains(title, 'Daily Discussion Thread')) AS daily,
                  bool_or(author IS NULL OR author = '[deleted]') AS author, bool_or(selftext = '[deleted]') AS deleted,
                  bool_or(selftext = '[removed]') AS removed
           FROM raw_submissions WHERE id IS NOT NULL AND created_utc IS NOT NULL GROUP BY 1)
SELECT {sqlparts.utc_day('first')} AS date, count(*) AS submissions, count(*) FILTER (WHERE daily) AS daily_threads,
       count(*) FILTER (WHERE author) AS author_deleted, count(*) FILTER (WHERE deleted) AS text_deleted,
       count(*) FILTER (WHERE removed) AS text_removed, count(*) FILTER (WHERE named) AS with_ticker
FROM s LEFT JOIN n USING (id) GROUP BY 1
"""
