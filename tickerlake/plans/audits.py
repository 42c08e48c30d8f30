"""Completeness audits and reference-data jobs: what is missing, what to fetch, which symbols exist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions.columns import in_utc_days
from tickerlake.functions.text import STOP_WORDS
from tickerlake.operators import audit, clean
from tickerlake.plans import sqlparts
from tickerlake.operators.activity import completion_snapshot as snapshot_rows
from tickerlake.operators.dedup import dedup_comments
from tickerlake.session import new_work_dir
from tickerlake.sources.store import refresh_partitions
from tickerlake.tables import read_table

AUDIT_RANGE = ("2021-06-01", "2021-11-30")
FETCH_RANGE = ("2021-05-01", "2021-12-31")
SNAPSHOT_AS_OF = "2021-12-01"
BATCH_SIZE = 400


def thread_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Daily thread links grouped by the date in their slug; unreadable links go to a reject list."""
    links = audit.dated_links(read_table(spark, folder, "raw_submissions"))
    work = new_work_dir(spark, "thread_dates")
    links.write.parquet(f"{work}/links")
    stored = spark.read.parquet(f"{work}/links")
    stored.where(F.col("thread_date").isNull()).select("full_link").write.parquet(f"{work}/rejected_links")
    return audit.thread_dates(stored)


def reconcile_threads(spark: SparkSession, folder: str) -> DataFrame:
    """Dated forum threads missing locally, and stored threads without a dated forum match."""
    return audit.reconcile_threads(read_table(spark, folder, "raw_submissions"), read_table(spark, folder, "raw_comments"))


def missing_comment_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Per thread, the listed comment ids that are not stored."""
    return audit.missing_comment_ids(read_table(spark, folder, "comment_manifest"), read_table(spark, folder, "raw_comments"))


def attach_submission_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Listed comment ids joined to the stored comment bodies."""
    return audit.attach_submission_ids(read_table(spark, folder, "comment_manifest"), dedup_comments(read_table(spark, folder, "raw_comments")))


def comments_for_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Comments of the daily and weekend discussion threads."""
    threads = (
        read_table(spark, folder, "raw_submissions")
        .where(F.col("link_flair_text").isin(*audit.DAILY_FLAIRS))
        .select(F.col("id").alias("submission_id"))
        .distinct()
    )
    comments = read_table(spark, folder, "raw_comments")
    return audit.comments_for_submissions(comments, threads).select("id", "created_utc", "retrieved_on", "submission_id", "link_id", "body")


def unprocessed_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Comment ids the tagger has not processed."""
    return audit.unprocessed_comments(read_table(spark, folder, "raw_comments"), read_table(spark, folder, "token_tags"))


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The most recent completion snapshot."""
    return audit.latest_snapshot(read_table(spark, folder, "completion_snapshots"))


def submissions_to_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Stored or discovered threads the latest completion snapshot does not list."""
    return audit.submissions_to_refresh(
        read_table(spark, folder, "raw_comments"),
        read_table(spark, folder, "raw_submissions"),
        read_table(spark, folder, "completion_snapshots"),
    )


def missing_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar days and weekdays of the audit range with no daily thread."""
    present = audit.thread_days(read_table(spark, folder, "raw_submissions"))
    calendar = audit.days_between(*AUDIT_RANGE, spark)
    cal = audit.missing_dates(present, calendar, business=False).select(F.lit("calendar").alias("mode"), "date")
    bus = audit.missing_dates(present, calendar, business=True).select(F.lit("business").alias("mode"), "date")
    return cal.unionByName(bus)


def plan_backfill_windows(spark: SparkSession, folder: str) -> DataFrame:
    """One epoch search interval per calendar day without a daily thread."""
    present = audit.thread_days(read_table(spark, folder, "raw_submissions"))
    missing = audit.missing_dates(present, audit.days_between(*AUDIT_RANGE, spark), business=False)
    return audit.plan_backfill_windows(missing)


def batch_comment_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Listed comment ids of threads created in the fetch range, cut into batches of 400."""
    threads = (
        read_table(spark, folder, "raw_submissions")
        .where(in_utc_days("created_utc", *FETCH_RANGE))
        .select(F.col("id").alias("submission_id"))
    )
    listed = audit.listed_ids(read_table(spark, folder, "comment_manifest"))
    return audit.batch_comment_ids(listed, threads, BATCH_SIZE)


def backfill_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Audit daily threads against listed ids; store undated threads, missing ids and a completion snapshot."""
    subs = read_table(spark, folder, "raw_submissions")
    daily = clean.select_threads(subs).select(F.col("id").alias("submission_id"), "full_link").distinct()
    result, undated, missing_ids = audit.backfill_audit(
        daily, read_table(spark, folder, "comment_manifest"), read_table(spark, folder, "raw_comments")
    )
    work = new_work_dir(spark, "backfill_comments")
    undated.write.parquet(f"{work}/quarantine")
    missing_ids.write.parquet(f"{work}/missing_ids")
    result.write.parquet(f"{work}/audit")
    stored = spark.read.parquet(f"{work}/audit")
    snapshot = stored.where("complete").select(F.current_timestamp().alias("insert_date"), "submission_id")
    snapshot.write.mode("append").parquet(f"{work}/completion_snapshots")
    return stored


def completion_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Record today's set of threads with stored comments, replacing an earlier snapshot of the same day."""
    rows = snapshot_rows(read_table(spark, folder, "raw_comments"), SNAPSHOT_AS_OF)
    table = f"{new_work_dir(spark, 'completion_snapshot')}/snapshots"
    refresh_partitions(rows, table, "as_of")
    return (
        spark.read.parquet(table)
        .where(F.col("as_of") == F.lit(SNAPSHOT_AS_OF).cast("date"))
        .select(F.col("as_of").cast("date").alias("as_of"), "submission_id")
    )


def all_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Active and inactive symbol listings in one listing."""
    return audit.all_tickers(read_table(spark, folder, "ticker_listings"))


def set_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Listed stock symbols without a company profile."""
    stocks = read_table(spark, folder, "ticker_listings").where(F.col("market") == "stocks").select("ticker")
    profiled = read_table(spark, folder, "company_profiles").select(F.col("symbol").alias("ticker"))
    return audit.set_difference(stocks, profiled)


def unmatched_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Earnings rows whose ticker has no price bars at all."""
    earnings = read_table(spark, folder, "earnings_dates").where(F.col("date_text").isNotNull())
    return audit.unmatched_rows(earnings, read_table(spark, folder, "daily_bars"), "ticker").select("ticker", "date_text")


def ticker_universe(spark: SparkSession, folder: str) -> DataFrame:
    """Asset class of every listed symbol and whether it may be matched in text."""
    return clean.ticker_universe(read_table(spark, folder, "ticker_listings"))


def company_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Company profiles renamed, with tag columns folded into an array."""
    return clean.company_dimension(read_table(spark, folder, "company_profiles"))


# Reference statements (DuckDB) of what the jobs above return.
_SLUG_DATE = """CASE WHEN len(string_split(string_split(full_link, '/')[-2], '_')) >= 4
    AND regexp_matches(array_to_string(string_split(string_split(full_link, '/')[-2], '_')[-3:], '-'), '^[A-Za-z]+-[0-9]{1,2}-[0-9]{4}$')
    THEN CAST(try_strptime(array_to_string(string_split(string_split(full_link, '/')[-2], '_')[-3:], '-'), '%B-%d-%Y') AS DATE) END"""

_LISTED = """SELECT DISTINCT submission_id, comment_id FROM (SELECT submission_id, unnest(comment_ids) AS comment_id FROM comment_manifest)
    WHERE comment_id IS NOT NULL"""

THREAD_DATES_SQL = f"""
SELECT thread_date, list_sort(list(full_link)) AS links, count(*) AS n_links FROM (
    SELECT DISTINCT full_link, {_SLUG_DATE} AS thread_date FROM raw_submissions WHERE link_flair_text = 'Daily Discussion')
WHERE thread_date IS NOT NULL GROUP BY 1
"""

RECONCILE_THREADS_SQL = f"""
WITH remote AS (SELECT split_part(full_link, '/', 7) AS submission_id, min(thread_date) AS thread_date
                FROM (SELECT full_link, {_SLUG_DATE} AS thread_date FROM raw_submissions WHERE link_flair_text = 'Daily Discussion')
                WHERE thread_date IS NOT NULL GROUP BY 1),
     stored AS (SELECT DISTINCT {sqlparts.after_underscore('link_id')} AS submission_id FROM raw_comments
                WHERE {sqlparts.after_underscore('link_id')} IN (SELECT id FROM raw_submissions WHERE link_flair_text = 'Daily Discussion'))
SELECT submission_id, 'missing' AS status, thread_date FROM remote WHERE submission_id NOT IN (SELECT submission_id FROM stored)
UNION ALL
SELECT submission_id, 'undated', NULL::DATE FROM stored WHERE submission_id NOT IN (SELECT submission_id FROM remote)
"""

MISSING_COMMENT_IDS_SQL = f"""
WITH listed AS ({_LISTED}),
     stored AS (SELECT DISTINCT id FROM raw_comments WHERE id IS NOT NULL),
     adv AS (SELECT submission_id, count(*) AS n_advertised FROM listed GROUP BY 1)
SELECT m.submission_id, list_sort(list(comment_id)) AS missing_ids, count(*) AS n_missing, any_value(n_advertised) AS n_advertised
FROM listed m JOIN adv USING (submission_id)
WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.id = m.comment_id) GROUP BY 1
"""

ATTACH_SUBMISSION_IDS_SQL = f"""
SELECT l.submission_id, l.comment_id, c.created_utc, c.body FROM ({_LISTED}) l JOIN ({sqlparts.DEDUP_COMMENTS}) c ON c.id = l.comment_id
"""

COMMENTS_FOR_SUBMISSIONS_SQL = f"""
SELECT id, created_utc, retrieved_on, submission_id, link_id, body FROM raw_comments
WHERE {sqlparts.THREAD} IN (SELECT id FROM raw_submissions WHERE link_flair_text IN ('Daily Discussion', 'Weekend Discussion'))
"""

UNPROCESSED_COMMENTS_SQL = """
SELECT DISTINCT id AS comment_id FROM raw_comments c WHERE id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM token_tags t WHERE t.comment_id = c.id)
"""

LATEST_SNAPSHOT_SQL = """
SELECT * FROM completion_snapshots WHERE insert_date = (SELECT max(insert_date) FROM completion_snapshots)
"""

SUBMISSIONS_TO_REFRESH_SQL = f"""
WITH done AS (SELECT unnest(submission_ids_completed) AS submission_id FROM completion_snapshots
              WHERE insert_date = (SELECT max(insert_date) FROM completion_snapshots))
SELECT DISTINCT submission_id FROM (
    SELECT {sqlparts.after_underscore('link_id')} AS submission_id FROM raw_comments
    UNION ALL SELECT id FROM raw_submissions) c
WHERE submission_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM done WHERE done.submission_id = c.submission_id)
"""

_PRESENT = f"""SELECT DISTINCT {sqlparts.utc_day('created_utc')} AS date FROM raw_submissions
    WHERE link_flair_text IN ('Daily Discussion', 'Weekend Discussion') AND created_utc IS NOT NULL"""
_CALENDAR = f"""SELECT CAST(d AS DATE) AS date FROM range(DATE '{AUDIT_RANGE[0]}', DATE '{AUDIT_RANGE[1]}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)"""

MISSING_DATES_SQL = f"""
SELECT 'calendar' AS mode, date FROM ({_CALENDAR}) WHERE date NOT IN ({_PRESENT})
UNION ALL
SELECT 'business', date FROM ({_CALENDAR}) WHERE date NOT IN ({_PRESENT}) AND isodow(date) <= 5
"""

PLAN_BACKFILL_WINDOWS_SQL = f"""
SELECT date, CAST(epoch(date - INTERVAL 1 DAY) AS BIGINT) AS after_epoch, CAST(epoch(date + INTERVAL 1 DAY) AS BIGINT) AS before_epoch
FROM ({_CALENDAR}) WHERE date NOT IN ({_PRESENT})
"""

BATCH_COMMENT_IDS_SQL = f"""
WITH threads AS (SELECT DISTINCT id FROM raw_submissions
                 WHERE {sqlparts.utc_day('created_utc')} BETWEEN DATE '{FETCH_RANGE[0]}' AND DATE '{FETCH_RANGE[1]}'),
     numbered AS (SELECT submission_id, comment_id,
                         CAST(floor((row_number() OVER (PARTITION BY submission_id ORDER BY comment_id) - 1) / {BATCH_SIZE}) AS INTEGER) AS batch_no
                  FROM ({_LISTED}) WHERE submission_id IN (SELECT id FROM threads))
SELECT submission_id, batch_no, array_to_string(list_sort(list(comment_id)), ',') AS ids, CAST(count(*) AS INTEGER) AS n_ids
FROM numbered GROUP BY 1, 2
"""

BACKFILL_COMMENTS_SQL = f"""
WITH daily AS (SELECT DISTINCT id AS submission_id, full_link FROM raw_submissions
               WHERE link_flair_text = 'Daily Discussion' AND contains(title, 'Daily Discussion Thread')
                 AND NOT contains(title, 'Agricultural') AND stickied),
     dated AS (SELECT submission_id, min(thread_date) AS thread_date
               FROM (SELECT submission_id, {_SLUG_DATE} AS thread_date FROM daily) WHERE thread_date IS NOT NULL GROUP BY 1),
     listed AS (SELECT * FROM ({_LISTED}) WHERE submission_id IN (SELECT submission_id FROM dated)),
     stored AS (SELECT DISTINCT {sqlparts.after_underscore('link_id')} AS submission_id, id AS comment_id FROM raw_comments
                WHERE id IS NOT NULL AND starts_with(link_id, 't3_')),
     counts AS (SELECT l.submission_id, count(*) AS advertised, count(s.comment_id) AS stored
                FROM listed l LEFT JOIN stored s ON s.submission_id = l.submission_id AND s.comment_id = l.comment_id GROUP BY 1)
SELECT d.submission_id, d.thread_date, coalesce(advertised, 0) AS advertised, coalesce(stored, 0) AS stored,
       coalesce(advertised, 0) - coalesce(stored, 0) AS missing,
       coalesce(advertised, 0) - coalesce(stored, 0) = 0 AND coalesce(advertised, 0) > 0 AS complete
FROM dated d LEFT JOIN counts c USING (submission_id)
"""

COMPLETION_SNAPSHOT_SQL = f"""
SELECT DISTINCT DATE '{SNAPSHOT_AS_OF}' AS as_of, {sqlparts.after_underscore('link_id')} AS submission_id FROM raw_comments WHERE id IS NOT NULL
"""

ALL_TICKERS_SQL = """
SELECT ticker, name, market, locale, type, NULL::TIMESTAMPTZ AS last_updated_utc, 'active' AS listed FROM ticker_listings WHERE active
UNION ALL
SELECT ticker, name, market, NULL, NULL, last_updated_utc, 'inactive' FROM ticker_listings WHERE NOT active
"""

SET_DIFFERENCE_SQL = """
SELECT ticker FROM ticker_listings WHERE market = 'stocks' EXCEPT SELECT symbol FROM company_profiles
"""

UNMATCHED_ROWS_SQL = """
SELECT ticker, date_text FROM earnings_dates e WHERE date_text IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM daily_bars b WHERE b.ticker = e.ticker)
"""

TICKER_UNIVERSE_SQL = f"""
SELECT ticker, CASE WHEN starts_with(ticker, 'X:') THEN 'crypto' WHEN starts_with(ticker, 'C:') THEN 'currency' ELSE 'stock' END AS asset_class,
       NOT starts_with(ticker, 'X:') AND NOT starts_with(ticker, 'C:') AND bool_or(market = 'stocks')
       AND upper(ticker) NOT IN ({", ".join(f"'{w}'" for w in STOP_WORDS)}) AS matchable
FROM ticker_listings GROUP BY ticker
"""

COMPANY_DIMENSION_SQL = """
SELECT symbol AS ticker, name AS company_name, industry, sector, exchange, ceo, marketcap,
       CASE WHEN tag_1 IS NOT NULL AND tag_2 IS NOT NULL AND tag_3 IS NOT NULL THEN [tag_1, tag_2, tag_3] ELSE []::VARCHAR[] END AS tags
FROM company_profiles
"""
