"""Forum activity jobs: daily views, rolling statistics, profiles and thread rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions.columns import utc_date_of_epoch
from tickerlake.operators import activity, clean, conversations, influence
from tickerlake.plans import sqlparts
from tickerlake.operators.dedup import dedup_comments, latest_submissions
from tickerlake.tables import read_table, table_path

RUN_DATE = "2021-12-01"
DASHBOARD_ROWS = 30
ROLLING_ROWS = 7
LOOKBACK_AS_OF = "2021-11-30"
LOOKBACK_DAYS = 7
WINDOW_DAYS = ("2021-06-01", "2021-11-30")
TOP_K = 1000
TOP_AUTHORS = 10


def _comments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_comments")


def _submissions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_submissions")


def submission_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: the distinct submission ids and their count."""
    return activity.submission_status(_submissions(spark, folder).select("created_utc", "id"))


def submission_comments_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per comment day and thread: the distinct comment ids and their count."""
    return activity.submission_comments_status(_comments(spark, folder))


def daily_comment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: stored comments summed over threads, and the number of active threads."""
    return activity.daily_comment_counts(_comments(spark, folder))


def comments_per_submission(spark: SparkSession, folder: str) -> DataFrame:
    """Per thread: every stored comment id (repeats kept), the row count and the run date."""
    return activity.comments_per_submission(_comments(spark, folder), RUN_DATE)


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct comment subreddit spellings."""
    return activity.distinct_values(_comments(spark, folder), "subreddit")


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One-row profile of the comment table."""
    return activity.table_profile(_comments(spark, folder))


def table_row_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of the comment table; Parquet answers it from row-group metadata without reading columns."""
    return spark.read.parquet(table_path(folder, "raw_comments")).select().agg(F.count("*").alias("estimated_rows")).select(
        F.lit("raw_comments").alias("table_name"), "estimated_rows"
    )


def daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct ids per UTC day of the raw comments."""
    return activity.daily_activity(_comments(spark, folder))


def busiest_thread_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, the thread with the most distinct comments."""
    return activity.busiest_thread_per_day(_comments(spark, folder))


def underfilled_threads(spark: SparkSession, folder: str) -> DataFrame:
    """Days whose busiest thread falls more than half below the week's busiest day."""
    return activity.underfilled_days(activity.busiest_thread_per_day(_comments(spark, folder)))


def compare_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, advertised comment counts beside distinct stored comments."""
    return activity.compare_daily_counts(latest_submissions(_submissions(spark, folder)), _comments(spark, folder))


def rolling_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 7-row mean and deviation of daily submission counts."""
    keyed = _submissions(spark, folder).where(F.col("created_utc").isNotNull())
    daily = keyed.groupBy(utc_date_of_epoch("created_utc").alias("date")).agg(F.count_distinct("id").alias("n_submissions"))
    return activity.rolling_stats(daily, "n_submissions", ROLLING_ROWS)


def activity_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Daily submission and comment activity with trailing 30-row statistics."""
    return activity.activity_dashboard(_submissions(spark, folder), _comments(spark, folder), DASHBOARD_ROWS)


def conversation_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Each conversation with its comments, depth and authors, replies followed to any depth."""
    return conversations.conversation_trees(_comments(spark, folder).select("id", "parent_id", "link_id", "author"))


def threads_by_comment_count(spark: SparkSession, folder: str) -> DataFrame:
    """Threads of the last week with comments, busiest first."""
    return activity.threads_by_comment_count(latest_submissions(_submissions(spark, folder)), LOOKBACK_AS_OF, LOOKBACK_DAYS)


def top_threads_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """For each day, the top threads created within a day either side."""
    return activity.top_threads_per_window(latest_submissions(_submissions(spark, folder)), *WINDOW_DAYS, TOP_K)


def conform_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Raw submissions projected onto the seven store columns."""
    return clean.conform_submissions(_submissions(spark, folder))


def conform_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Raw comments projected onto the nine store columns."""
    return clean.conform_comments(_comments(spark, folder))


def coerce_wide_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Loosely typed comment fields coerced to fixed types."""
    return clean.coerce_wide_comments(_comments(spark, folder))


def serialize_nested(spark: SparkSession, folder: str) -> DataFrame:
    """Nested award fields as JSON text encoded exactly once."""
    return clean.serialize_nested(_comments(spark, folder), _submissions(spark, folder))


def analytics_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Comments in the analytics shape."""
    return clean.analytics_projection(_comments(spark, folder))


def select_daily_threads(spark: SparkSession, folder: str) -> DataFrame:
    """Stickied daily discussion threads."""
    return clean.select_threads(_submissions(spark, folder)).select("id", "created_utc", "title", "full_link", "retrieved_on")


def filter_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Comments by the moderator account or by bot-like authors."""
    return clean.filter_authors(_comments(spark, folder)).select("id", "author", "created_utc", "match")


def normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    """Matching text, tokens and article text of comment bodies."""
    return clean.normalize_text(_comments(spark, folder))


def dedup_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """The first comment row per id under a fixed order."""
    return dedup_comments(_comments(spark, folder))


def deleted_share_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, the share of comments that some retrieval shows deleted or removed.

    A rising share on a day marks threads whose archive lost content after
    the fact, which a reload from fresher dumps cannot bring back.
    """
    return activity.deleted_share_per_day(_comments(spark, folder))

def top_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, the most active commenters: who carries the conversation."""
    return activity.top_authors(_comments(spark, folder), TOP_AUTHORS)

def author_influence(spark: SparkSession, folder: str) -> DataFrame:
    """The forum's authors by who replies to them, where replies from influential authors count for more."""
    # Copies that differ in no other of these columns are alike here, so the texts needn't be compared.
    columns = ("id", "retrieved_on", "created_utc", "parent_id", "link_id", "author")
    return influence.author_influence(dedup_comments(read_table(spark, folder, "raw_comments").select(*columns)))


# Reference statements (DuckDB) of what the jobs above return.
_DAY = sqlparts.utc_day("created_utc")
_KEYED = f"SELECT {_DAY} AS date, {sqlparts.THREAD} AS submission_id, id FROM raw_comments WHERE created_utc IS NOT NULL AND id IS NOT NULL"

SUBMISSION_STATUS_SQL = f"""
SELECT {_DAY} AS date, list_sort(list(DISTINCT id)) AS ids, count(DISTINCT id) AS n_submissions
FROM raw_submissions WHERE created_utc IS NOT NULL GROUP BY 1
"""

SUBMISSION_COMMENTS_STATUS_SQL = f"""
SELECT date, submission_id, list_sort(list(DISTINCT id)) AS comment_ids, count(DISTINCT id) AS n_comments
FROM ({_KEYED}) GROUP BY 1, 2
"""

DAILY_COMMENT_COUNTS_SQL = f"""
SELECT date, sum(n)::BIGINT AS comments, count(*) AS threads
FROM (SELECT date, submission_id, count(DISTINCT id) AS n FROM ({_KEYED}) GROUP BY 1, 2) GROUP BY 1
"""

COMMENTS_PER_SUBMISSION_SQL = f"""
SELECT {sqlparts.THREAD} AS submission_id, list_sort(list(id)) AS comment_ids, count(*) AS n_rows, DATE '{RUN_DATE}' AS run_date
FROM raw_comments WHERE id IS NOT NULL GROUP BY 1
"""

DISTINCT_VALUES_SQL = "SELECT DISTINCT subreddit FROM raw_comments"

TABLE_PROFILE_SQL = """
SELECT count(*) AS n_rows, count(DISTINCT link_id) AS n_threads, min(created_utc) AS min_created,
       max(created_utc) AS max_created, count(*) FILTER (WHERE created_utc IS NULL OR id IS NULL) AS null_keys,
       count(DISTINCT id) AS n_ids
FROM raw_comments
"""

TABLE_ROW_ESTIMATE_SQL = "SELECT 'raw_comments' AS table_name, count(*) AS estimated_rows FROM raw_comments"

DAILY_ACTIVITY_SQL = f"""
SELECT {_DAY} AS date, count(*) AS n_rows, count(DISTINCT id) AS n_ids FROM raw_comments WHERE created_utc IS NOT NULL GROUP BY 1
"""

_BUSIEST = f"""
SELECT date, arg_max(submission_id, (n, submission_id)) AS submission_id, max(n) AS n_comments
FROM (SELECT date, submission_id, count(DISTINCT id) AS n FROM ({_KEYED}) GROUP BY 1, 2) GROUP BY 1
"""

BUSIEST_THREAD_PER_DAY_SQL = _BUSIEST

UNDERFILLED_THREADS_SQL = f"""
SELECT * FROM (
    SELECT date, n_comments, week_max, (n_comments - week_max) / week_max * 100.0 AS pct
    FROM (SELECT date, n_comments, max(n_comments) OVER (PARTITION BY date_trunc('week', date)) AS week_max FROM ({_BUSIEST})))
WHERE pct < -50
"""

COMPARE_DAILY_COUNTS_SQL = f"""
WITH adv AS (SELECT {_DAY} AS date, sum(coalesce(num_comments, 0))::BIGINT AS advertised FROM ({sqlparts.LATEST_SUBMISSIONS}) GROUP BY 1),
     sto AS (SELECT {_DAY} AS date, count(DISTINCT id) AS stored FROM raw_comments WHERE created_utc IS NOT NULL GROUP BY 1)
SELECT coalesce(adv.date, sto.date) AS date, coalesce(advertised, 0) AS advertised, coalesce(stored, 0) AS stored
FROM adv FULL OUTER JOIN sto ON adv.date = sto.date
"""

ROLLING_STATS_SQL = f"""
SELECT date, n_submissions,
       CASE WHEN count(*) OVER w = {ROLLING_ROWS} THEN avg(n_submissions) OVER w END AS mean,
       CASE WHEN count(*) OVER w = {ROLLING_ROWS} THEN stddev_samp(n_submissions) OVER w END AS std
FROM (SELECT {_DAY} AS date, count(DISTINCT id) AS n_submissions FROM raw_submissions WHERE created_utc IS NOT NULL GROUP BY 1)
WINDOW w AS (ORDER BY date ROWS BETWEEN {ROLLING_ROWS - 1} PRECEDING AND CURRENT ROW)
"""

ACTIVITY_DASHBOARD_SQL = f"""
WITH s AS (SELECT {_DAY} AS date, count(DISTINCT id) AS submissions FROM raw_submissions
           WHERE created_utc IS NOT NULL AND id IS NOT NULL GROUP BY 1),
     c AS (SELECT date, sum(n)::BIGINT AS comments, count(*) AS active_threads
           FROM (SELECT date, submission_id, count(DISTINCT id) AS n FROM ({_KEYED}) GROUP BY 1, 2) GROUP BY 1),
     d AS (SELECT coalesce(s.date, c.date) AS date, coalesce(submissions, 0) AS submissions,
                  coalesce(comments, 0) AS comments, coalesce(active_threads, 0) AS active_threads
           FROM s FULL OUTER JOIN c ON s.date = c.date)
SELECT date, submissions, comments, active_threads,
       CASE WHEN count(*) OVER w = {DASHBOARD_ROWS} THEN avg(submissions) OVER w END AS submissions_mean,
       CASE WHEN count(*) OVER w = {DASHBOARD_ROWS} THEN stddev_samp(submissions) OVER w END AS submissions_std,
       CASE WHEN count(*) OVER w = {DASHBOARD_ROWS} THEN avg(comments) OVER w END AS comments_mean,
       CASE WHEN count(*) OVER w = {DASHBOARD_ROWS} THEN stddev_samp(comments) OVER w END AS comments_std
FROM d WINDOW w AS (ORDER BY date ROWS BETWEEN {DASHBOARD_ROWS - 1} PRECEDING AND CURRENT ROW)
"""

THREADS_BY_COMMENT_COUNT_SQL = f"""
SELECT row_number() OVER (ORDER BY num_comments DESC, id ASC) AS rank, id, num_comments, created_utc
FROM ({sqlparts.LATEST_SUBMISSIONS})
WHERE {_DAY} BETWEEN DATE '{LOOKBACK_AS_OF}' - INTERVAL {LOOKBACK_DAYS - 1} DAY AND DATE '{LOOKBACK_AS_OF}' AND num_comments > 0
"""

TOP_THREADS_PER_WINDOW_SQL = f"""
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '{WINDOW_DAYS[0]}', DATE '{WINDOW_DAYS[1]}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
     subs AS (SELECT id, coalesce(num_comments, 0) AS num_comments, created_utc FROM ({sqlparts.LATEST_SUBMISSIONS}))
SELECT day, CAST(rank AS INTEGER) AS rank, id, num_comments FROM (
    SELECT day, id, num_comments, row_number() OVER (PARTITION BY day ORDER BY num_comments DESC, id ASC) AS rank
    FROM days JOIN subs ON subs.created_utc > epoch(day - INTERVAL 1 DAY) AND subs.created_utc < epoch(day + INTERVAL 1 DAY))
WHERE rank <= {TOP_K}
"""

CONFORM_SUBMISSIONS_SQL = "SELECT created_utc, id, author, url, title, selftext, stickied FROM raw_submissions"

CONFORM_COMMENTS_SQL = f"""
SELECT created_utc, coalesce(retrieved_on, created_utc) AS retrieved_on, id, parent_id, link_id, author,
       {sqlparts.THREAD} AS submission_id, body, subreddit
FROM raw_comments
"""

COERCE_WIDE_COMMENTS_SQL = """
SELECT id, created_utc,
       CASE WHEN json_type(TRY_CAST(edited AS JSON)) = 'BOOLEAN' THEN 0
            WHEN json_type(TRY_CAST(edited AS JSON)) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(edited AS BIGINT) END AS edited,
       coalesce(author_premium, false) AS author_premium, coalesce(locked, false) AS locked,
       coalesce(total_awards_received, 0) AS total_awards_received, 'r/' || subreddit AS subreddit_prefixed
FROM raw_comments
"""

ANALYTICS_PROJECTION_SQL = """
SELECT to_timestamp(created_utc) AS created_utc, submission_id, parent_id, id AS comment_id, author, body FROM raw_comments
"""

SELECT_DAILY_THREADS_SQL = """
SELECT id, created_utc, title, full_link, retrieved_on FROM raw_submissions
WHERE link_flair_text = 'Daily Discussion' AND contains(title, 'Daily Discussion Thread')
  AND NOT contains(title, 'Agricultural') AND stickied
"""

FILTER_AUTHORS_SQL = """
SELECT id, author, created_utc, CASE WHEN author = 'ForumModBot' THEN 'exact' ELSE 'substring' END AS match
FROM raw_comments WHERE author = 'ForumModBot' OR contains(author, 'bot')
"""

DEDUP_BY_KEY_SQL = sqlparts.DEDUP_COMMENTS

NORMALIZE_TEXT_SQL = f"""
SELECT id, match_text, CASE WHEN match_text = '' THEN []::VARCHAR[] ELSE string_split(match_text, ' ') END AS tokens, article_text
FROM (SELECT id, lower(replace(replace(trim(regexp_replace(body, '{sqlparts.WHITE_SPACE_RUN}', ' ', 'g')), ':', ''), ';', '')) AS match_text,
             replace(replace(body, chr(10), ' '), '''', '') AS article_text
      FROM raw_comments WHERE body IS NOT NULL)
"""

DELETED_SHARE_PER_DAY_SQL = f"""
WITH p AS (SELECT id, min(created_utc) AS created_utc,
                  bool_or(coalesce(body = '[deleted]' OR author = '[deleted]', false)) AS is_deleted,
                  bool_or(coalesce(body = '[removed]', false)) AS is_removed
           FROM raw_comments WHERE id IS NOT NULL AND created_utc IS NOT NULL GROUP BY 1)
SELECT {sqlparts.utc_day('created_utc')} AS date, count(*) AS comments,
       count(*) FILTER (WHERE is_deleted) AS deleted, count(*) FILTER (WHERE is_removed) AS removed,
       count(*) FILTER (WHERE is_deleted OR is_removed) / count(*) AS gone_share
FROM p GROUP BY 1
"""

TOP_AUTHORS_SQL = f"""
SELECT month, rank, author, comments FROM (
    SELECT month, author, comments, row_number() OVER (PARTITION BY month ORDER BY comments DESC, author ASC) AS rank
    FROM (SELECT CAST(date_trunc('month', {sqlparts.utc_day('created_utc')}) AS DATE) AS month, author, count(DISTINCT id) AS comments
          FROM raw_comments WHERE id IS NOT NULL AND created_utc IS NOT NULL AND author IS NOT NULL AND author <> '[deleted]'
          GROUP BY 1, 2))
WHERE rank <= {TOP_AUTHORS}
"""

CONVERSATION_TREES_SQL = f"""
WITH RECURSIVE o AS (SELECT id, CASE WHEN starts_with(min(parent_id), 't1_') THEN substr(min(parent_id), 4) END AS parent, min(link_id) AS link_id
                     FROM raw_comments WHERE id IS NOT NULL GROUP BY 1),
     t AS (SELECT o.id, o.id AS root_id, 1 AS level FROM o LEFT JOIN o p ON p.id = o.parent WHERE p.id IS NULL
           UNION ALL SELECT o.id, t.root_id, t.level + 1 FROM o JOIN t ON o.parent = t.id),
     a AS (SELECT t.root_id, count(DISTINCT c.author) AS authors FROM t JOIN raw_comments c ON c.id = t.id WHERE c.author <> '[deleted]' GROUP BY 1),
     s AS (SELECT root_id, count(*) AS comments, max(level) AS depth FROM t GROUP BY 1)
SELECT s.root_id, {sqlparts.after_underscore('o.link_id')} AS submission_id, s.comments, s.depth, coalesce(a.authors, 0) AS authors
FROM s JOIN o ON o.id = s.root_id LEFT JOIN a ON a.root_id = s.root_id
"""
