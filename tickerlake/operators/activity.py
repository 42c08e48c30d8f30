"""Daily activity aggregates, rolling statistics and thread rankings.

Counts are taken from rows with Spark's partial (map-side) aggregation; id
arrays are built only where the result is the array itself.
"""

from __future__ import annotations

import datetime as dt
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.columns import after_first_underscore, epoch_of_py_date, thread_of, utc_date_of_epoch
from tickerlake.operators.ordering import sequence_number


def keyed_comments(comments: DataFrame) -> DataFrame:
    """(date, submission_id, id) of comments with a creation time and an id."""
    return comments.where(F.col("created_utc").isNotNull() & F.col("id").isNotNull()).select(
        utc_date_of_epoch("created_utc").alias("date"), thread_of().alias("submission_id"), "id"
    )


def submission_status(submissions: DataFrame) -> DataFrame:
    """Per UTC day: the ascending distinct submission ids and their count."""
    return (
        submissions.where(F.col("created_utc").isNotNull())
        .groupBy(utc_date_of_epoch("created_utc").alias("date"))
        .agg(F.array_sort(F.collect_set("id")).alias("ids"))
        .select("date", "ids", F.size("ids").cast("bigint").alias("n_submissions"))
    )


def daily_submission_report(submissions: DataFrame, named: DataFrame) -> DataFrame:
    """Per UTC day of a submission's first row, how many there are and how many any row marks as each kind.

    ``named`` holds the ids of submissions that name a stock, each once.
    """
    marks = {
        "daily_threads": F.col("title").contains("Daily Discussion Thread"),
        "author_deleted": F.col("author").isNull() | (F.col("author") == "[deleted]"),
        "text_deleted": F.col("selftext") == "[deleted]",
        "text_removed": F.col("selftext") == "[removed]",
    }
    per_id = (
        submissions.where(F.col("id").isNotNull() & F.col("created_utc").isNotNull())
        .groupBy("id")
        .agg(F.min("created_utc").alias("first"), *[F.bool_or(mark).alias(name) for name, mark in marks.items()])
        .join(named.select("id", F.lit(True).alias("with_ticker")), "id", "left")
    )
    counts = [F.count_if(F.coalesce(name, F.lit(False))).alias(name) for name in (*marks, "with_ticker")]
    return per_id.groupBy(utc_date_of_epoch("first").alias("date")).agg(F.count("*").alias("submissions"), *counts)


def submission_comments_status(comments: DataFrame) -> DataFrame:
    """Per (UTC day, thread): the ascending distinct comment ids and their count."""
    return (
        keyed_comments(comments)
        .groupBy("date", "submission_id")
        .agg(F.array_sort(F.collect_set("id")).alias("comment_ids"))
        .select("date", "submission_id", "comment_ids", F.size("comment_ids").cast("bigint").alias("n_comments"))
    )


def thread_day_counts(comments: DataFrame) -> DataFrame:
    """(date, submission_id, n): distinct comments per UTC day and thread, counted from rows."""
    return keyed_comments(comments).distinct().groupBy("date", "submission_id").agg(F.count("*").alias("n"))


def daily_comment_counts(comments: DataFrame) -> DataFrame:
    """Per day: comments summed over threads and the number of active threads."""
    return (
        thread_day_counts(comments)
        .groupBy("date")
        .agg(F.sum("n").cast("bigint").alias("comments"), F.count("*").cast("bigint").alias("threads"))
    )


def comments_per_submission(comments: DataFrame, run_date: dt.date | str) -> DataFrame:
    """Per thread: every stored comment id (repeats kept, ascending), the row count and the run date."""
    return (
        comments.where(F.col("id").isNotNull())
        .groupBy(thread_of().alias("submission_id"))
        .agg(F.array_sort(F.collect_list("id")).alias("comment_ids"), F.count("*").alias("n_rows"))
        .withColumn("run_date", F.lit(str(run_date)).cast("date"))
    )


def completion_snapshot(comments: DataFrame, as_of: dt.date | str) -> DataFrame:
    """(as_of, submission_id) for every thread that has stored comments."""
    return (
        comments.where(F.col("id").isNotNull())
        .select(after_first_underscore("link_id").alias("submission_id"))
        .distinct()
        .select(F.lit(str(as_of)).cast("date").alias("as_of"), "submission_id")
    )


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    return df.select(column).distinct()


def table_profile(comments: DataFrame) -> DataFrame:
    """One-row profile: rows, threads, time range, rows with NULL keys, distinct ids."""
    return comments.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("link_id").alias("n_threads"),
        F.min("created_utc").alias("min_created"),
        F.max("created_utc").alias("max_created"),
        F.count_if(F.col("created_utc").isNull() | F.col("id").isNull()).alias("null_keys"),
        F.count_distinct("id").alias("n_ids"),
    )


def daily_activity(comments: DataFrame) -> DataFrame:
    """Rows and distinct ids per UTC day, straight from the facts."""
    return (
        comments.where(F.col("created_utc").isNotNull())
        .groupBy(utc_date_of_epoch("created_utc").alias("date"))
        .agg(F.count("*").alias("n_rows"), F.count_distinct("id").alias("n_ids"))
    )


def busiest_thread_per_day(comments: DataFrame) -> DataFrame:
    """Per day, the thread with most distinct comments; ties go to the greatest thread id."""
    best = F.max(F.struct(F.col("n"), F.col("submission_id"))).alias("best")
    return (
        thread_day_counts(comments)
        .groupBy("date")
        .agg(best)
        .select("date", F.col("best.submission_id").alias("submission_id"), F.col("best.n").alias("n_comments"))
    )


def compare_daily_counts(latest_submissions: DataFrame, comments: DataFrame) -> DataFrame:
    """Per day: advertised comment counts beside distinct stored comments; a missing side is 0."""
    advertised = latest_submissions.groupBy(utc_date_of_epoch("created_utc").alias("date")).agg(
        F.sum(F.coalesce("num_comments", F.lit(0))).cast("bigint").alias("advertised")
    )
    stored = (
        comments.where(F.col("created_utc").isNotNull())
        .groupBy(utc_date_of_epoch("created_utc").alias("date"))
        .agg(F.count_distinct("id").alias("stored"))
    )
    return advertised.join(stored, "date", "full").select(
        "date", F.coalesce("advertised", F.lit(0)).alias("advertised"), F.coalesce("stored", F.lit(0)).alias("stored")
    )


def trailing(value: str, n: int, order: str = "date") -> tuple[Column, Column]:
    """Trailing mean and sample deviation over ``n`` rows, NULL until the frame holds ``n`` rows.

    The series must already hold one row per day; the window has no partition
    key, so it is meant for such day-grain series only.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    w = Window.orderBy(order).rowsBetween(-(n - 1), 0)
    full = F.count(value).over(w) == n
    return F.when(full, F.avg(value).over(w)), F.when(full, F.stddev_samp(value).over(w))


def rolling_stats(daily: DataFrame, value: str, n: int, order: str = "date") -> DataFrame:
    mean, std = trailing(value, n, order)
    return daily.select("*", mean.alias("mean"), std.alias("std"))


def underfilled_days(busiest: DataFrame, pct: float = -50.0) -> DataFrame:
    """Days whose busiest thread is more than ``-pct`` percent below the Monday-Sunday week's maximum."""
    week = Window.partitionBy(F.date_trunc("week", F.col("date")))
    return (
        busiest.select("date", "n_comments", F.max("n_comments").over(week).alias("week_max"))
        .withColumn("pct", (F.col("n_comments") - F.col("week_max")) / F.col("week_max") * 100.0)
        .where(F.col("pct") < pct)
    )


def activity_dashboard(submissions: DataFrame, comments: DataFrame, n: int = 30) -> DataFrame:
    """Daily submissions, comments and active threads with trailing mean and deviation."""
    subs = (
        submissions.where(F.col("created_utc").isNotNull() & F.col("id").isNotNull())
        .groupBy(utc_date_of_epoch("created_utc").alias("date"))
        .agg(F.count_distinct("id").alias("submissions"))
    )
    coms = daily_comment_counts(comments).withColumnRenamed("threads", "active_threads")
    days = subs.join(coms, "date", "full").select(
        "date",
        F.coalesce("submissions", F.lit(0)).cast("bigint").alias("submissions"),
        F.coalesce("comments", F.lit(0)).cast("bigint").alias("comments"),
        F.coalesce("active_threads", F.lit(0)).cast("bigint").alias("active_threads"),
    )
    s_mean, s_std = trailing("submissions", n)
    c_mean, c_std = trailing("comments", n)
    return days.select(
        "*",
        s_mean.alias("submissions_mean"),
        s_std.alias("submissions_std"),
        c_mean.alias("comments_mean"),
        c_std.alias("comments_std"),
    )


def threads_by_comment_count(latest: DataFrame, as_of: dt.date | str, days: int) -> DataFrame:
    """Threads created in the ``days`` days ending on ``as_of`` with comments, busiest first.

    The date filter reaches the scan as an epoch range. The global rank comes
    from ``sequence_number`` (a range-partitioned sort plus per-task offsets),
    not from a window without a partition key, which would run in one task.
    """
    as_of = dt.date.fromisoformat(str(as_of))
    lo = epoch_of_py_date(as_of - dt.timedelta(days=days - 1))
    hi = epoch_of_py_date(as_of) + 86400
    recent = latest.where((F.col("created_utc") >= lo) & (F.col("created_utc") < hi) & (F.col("num_comments") > 0))
    ranked = sequence_number(recent.select("id", "num_comments", "created_utc"), [F.col("num_comments").desc(), F.col("id").asc()], name="rank")
    return ranked.select(F.col("rank").cast("bigint").alias("rank"), "id", "num_comments", "created_utc")


def top_threads_per_window(latest: DataFrame, start: dt.date | str, end: dt.date | str, k: int) -> DataFrame:
    """For each day d, the top ``k`` threads created strictly between d-1 and d+1 (00:00 UTC).

    A thread created at instant t belongs to the day of t and, unless t is
    exactly midnight, to the next day as well; each thread is expanded to
    those (at most two) days and ranked per day.
    """
    day = utc_date_of_epoch("created_utc")
    on_midnight = F.col("created_utc") % 86400 == 0
    days = F.when(on_midnight, F.array(day)).otherwise(F.array(day, F.date_add(day, 1)))
    candidates = (
        latest.where(F.col("created_utc").isNotNull())
        .select("id", F.coalesce("num_comments", F.lit(0)).alias("num_comments"), F.explode(days).alias("day"))
        .where(F.col("day").between(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date")))
    )
    w = Window.partitionBy("day").orderBy(F.col("num_comments").desc(), F.col("id").asc())
    return (
        candidates.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("day", F.col("rank").cast("int").alias("rank"), "id", "num_comments")
    )


def deleted_share_per_day(comments: DataFrame) -> DataFrame:
    """Per UTC day of creation: comments, and how many any retrieval shows deleted or removed.

    Each id is reduced first (partial aggregation map-side, so repeated
    retrievals of one comment never meet in one task): it counts as deleted
    when some retrieval has body or author '[deleted]', as removed when some
    retrieval has body '[removed]'. ``gone_share`` is the share either way.
    """
    per_id = (
        comments.where(F.col("id").isNotNull() & F.col("created_utc").isNotNull())
        .groupBy("id")
        .agg(
            F.min("created_utc").alias("created_utc"),
            F.bool_or(F.coalesce((F.col("body") == "[deleted]") | (F.col("author") == "[deleted]"), F.lit(False))).alias("deleted"),
            F.bool_or(F.coalesce(F.col("body") == "[removed]", F.lit(False))).alias("removed"),
        )
    )
    daily = per_id.groupBy(utc_date_of_epoch("created_utc").alias("date")).agg(
        F.count("*").alias("comments"),
        F.count_if("deleted").alias("deleted"),
        F.count_if("removed").alias("removed"),
        F.count_if(F.col("deleted") | F.col("removed")).alias("gone"),
    )
    return daily.select("date", "comments", "deleted", "removed", (F.col("gone") / F.col("comments")).alias("gone_share"))


def top_authors(comments: DataFrame, k: int) -> DataFrame:
    """Per calendar month (UTC), the ``k`` authors with most distinct comments.

    NULL and '[deleted]' authors are left out; ties go to the smaller name.
    Counts come from partial aggregation; the ``rank <= k`` filter becomes a
    window-group limit that keeps each task's top ``k`` per month before the
    shuffle, so a month's ranking never holds more than ``k`` rows per task.
    """
    known = comments.where(
        F.col("id").isNotNull() & F.col("created_utc").isNotNull() & F.col("author").isNotNull() & (F.col("author") != "[deleted]")
    )
    month = F.trunc(utc_date_of_epoch("created_utc"), "month")
    counts = known.groupBy(month.alias("month"), "author").agg(F.count_distinct("id").alias("comments"))
    w = Window.partitionBy("month").orderBy(F.col("comments").desc(), F.col("author").asc())
    ranked = counts.select("month", F.row_number().over(w).alias("rank"), "author", "comments")
    return ranked.where(F.col("rank") <= k)
