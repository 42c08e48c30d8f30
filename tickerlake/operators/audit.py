"""Completeness audits: which days, threads and comments are missing, and what to fetch next."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.columns import after_first_underscore, epoch_of_date, thread_of, utc_date_of_epoch
from tickerlake.operators.ordering import sequence_number

DAILY_FLAIRS = ("Daily Discussion", "Weekend Discussion")


def slug_of(link: Column) -> Column:
    """The slug of a thread link: the second-to-last '/' segment (links end with '/')."""
    return F.try_element_at(F.split(link, "/"), F.lit(-2))


def slug_date(link: Column | str) -> Column:
    """Date named by the last three '_' tokens of the slug, read as full month, day, year.

    NULL when the slug has fewer than four tokens, a short month name, a
    two-digit year, a day of three digits or an impossible date. A link without a
    slug has none.
    """
    tokens = F.split(slug_of(link), "_")
    last3 = F.array_join(F.slice(tokens, -3, 3), "-")
    return F.when((F.size(tokens) >= 4) & last3.rlike(r"^[^-]+-\d{1,2}-\d{4}$"), F.try_to_date(last3, "MMMM-d-yyyy"))


def thread_id_of_link(link: Column) -> Column:
    """The thread id in a link: its 7th '/'-separated segment."""
    return F.split_part(link, F.lit("/"), F.lit(7))


def dated_links(submissions: DataFrame, flair: str = "Daily Discussion") -> DataFrame:
    """(full_link, thread_date) for distinct links of the flair; thread_date NULL when unreadable."""
    return (
        submissions.where(F.col("link_flair_text") == flair)
        .select("full_link")
        .distinct()
        .withColumn("thread_date", slug_date(F.col("full_link")))
    )


def thread_dates(links: DataFrame) -> DataFrame:
    """Per thread date: the ascending distinct links and their count (dated links only)."""
    return (
        links.where(F.col("thread_date").isNotNull())
        .groupBy("thread_date")
        .agg(F.array_sort(F.collect_set("full_link")).alias("links"))
        .select("thread_date", "links", F.size("links").cast("bigint").alias("n_links"))
    )


def reconcile_threads(submissions: DataFrame, comments: DataFrame, flair: str = "Daily Discussion") -> DataFrame:
    """Dated remote threads missing locally, and stored threads with no dated remote row."""
    flaired = submissions.where(F.col("link_flair_text") == flair)
    remote = (
        flaired.select(thread_id_of_link(F.col("full_link")).alias("submission_id"), slug_date(F.col("full_link")).alias("thread_date"))
        .where(F.col("thread_date").isNotNull())
        .groupBy("submission_id")
        .agg(F.min("thread_date").alias("thread_date"))
    )
    flaired_ids = flaired.select(F.col("id").alias("submission_id")).distinct()
    stored = (
        comments.select(after_first_underscore("link_id").alias("submission_id"))
        .distinct()
        .join(flaired_ids, "submission_id", "left_semi")
        .withColumn("stored", F.lit(True))
    )
    both = remote.join(stored, "submission_id", "full")
    return both.where(F.col("thread_date").isNull() | F.col("stored").isNull()).select(
        "submission_id",
        F.when(F.col("stored").isNull(), "missing").otherwise("undated").alias("status"),
        F.when(F.col("stored").isNull(), F.col("thread_date")).alias("thread_date"),
    )


def listed_ids(manifest: DataFrame) -> DataFrame:
    """Distinct (submission_id, comment_id) over all listed id arrays; NULL lists and ids ignored."""
    return (
        manifest.select("submission_id", F.explode("comment_ids").alias("comment_id"))
        .where(F.col("comment_id").isNotNull())
        .distinct()
    )


def stored_ids(comments: DataFrame) -> DataFrame:
    return comments.where(F.col("id").isNotNull()).select(F.col("id").alias("comment_id")).distinct()


def missing_comment_ids(manifest: DataFrame, comments: DataFrame) -> DataFrame:
    """Per thread with gaps: the listed ids not stored (ascending), their count and the listed count."""
    listed = listed_ids(manifest)
    advertised = listed.groupBy("submission_id").agg(F.count("*").alias("n_advertised"))
    missing = (
        listed.join(stored_ids(comments), "comment_id", "left_anti")
        .groupBy("submission_id")
        .agg(F.array_sort(F.collect_list("comment_id")).alias("missing_ids"))
    )
    return missing.join(advertised, "submission_id").select(
        "submission_id", "missing_ids", F.size("missing_ids").cast("bigint").alias("n_missing"), "n_advertised"
    )


def attach_submission_ids(manifest: DataFrame, deduped_comments: DataFrame) -> DataFrame:
    """Listed (thread, comment id) pairs joined to the stored comment bodies."""
    bodies = deduped_comments.select(F.col("id").alias("comment_id"), "created_utc", "body")
    return listed_ids(manifest).join(bodies, "comment_id").select("submission_id", "comment_id", "created_utc", "body")


def comments_for_submissions(comments: DataFrame, thread_ids: DataFrame) -> DataFrame:
    """Comments whose thread is one of ``thread_ids`` (column ``submission_id``); a semi join never doubles rows."""
    return comments.join(thread_ids.select(F.col("submission_id").alias("_thread")), thread_of() == F.col("_thread"), "left_semi")


def unprocessed_comments(comments: DataFrame, tags: DataFrame) -> DataFrame:
    """Distinct comment ids with no tag rows (NOT EXISTS semantics, NULL-safe)."""
    done = tags.select("comment_id").where(F.col("comment_id").isNotNull())
    return stored_ids(comments).join(done, "comment_id", "left_anti")


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """All snapshot rows sharing the greatest insert_date."""
    newest = snapshots.agg(F.max("insert_date").alias("insert_date"))
    return snapshots.join(newest, "insert_date", "left_semi")


def submissions_to_refresh(comments: DataFrame, submissions: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Stored or discovered threads that the latest completion snapshot does not list."""
    stored = comments.select(after_first_underscore("link_id").alias("submission_id"))
    discovered = submissions.select(F.col("id").alias("submission_id"))
    done = latest_snapshot(snapshots).select(F.explode("submission_ids_completed").alias("submission_id"))
    candidates = stored.unionByName(discovered).where(F.col("submission_id").isNotNull()).distinct()
    return candidates.join(done.where(F.col("submission_id").isNotNull()), "submission_id", "left_anti")


def days_between(start: dt.date | str, end: dt.date | str, spark) -> DataFrame:
    """One row per calendar day from ``start`` to ``end`` inclusive (a bounded range of dates)."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date"))).alias("date")
    )


def thread_days(submissions: DataFrame, flairs: Sequence[str] = DAILY_FLAIRS) -> DataFrame:
    """UTC days on which a daily or weekend thread was created."""
    return (
        submissions.where(F.col("link_flair_text").isin(*flairs) & F.col("created_utc").isNotNull())
        .select(utc_date_of_epoch("created_utc").alias("date"))
        .distinct()
    )


def missing_dates(present: DataFrame, calendar: DataFrame, business: bool) -> DataFrame:
    """Calendar days (or Monday-Friday days) with no present row."""
    days = calendar
    if business:
        days = days.where(F.dayofweek("date").between(2, 6))
    return days.join(present, "date", "left_anti")


def plan_backfill_windows(missing: DataFrame) -> DataFrame:
    """One (d - 1 day, d + 1 day) epoch search interval per missing day."""
    return missing.select(
        "date",
        epoch_of_date(F.date_sub("date", 1)).alias("after_epoch"),
        epoch_of_date(F.date_add("date", 1)).alias("before_epoch"),
    )


def batch_comment_ids(listed: DataFrame, threads: DataFrame, size: int = 400) -> DataFrame:
    """Cut each thread's ascending distinct listed ids into comma-joined batches of ``size``.

    Positions within a thread come from ``sequence_number``, which splits a
    thread with very many ids over many tasks; each batch is then a group
    of at most ``size`` ids.
    """
    pairs = listed.join(threads.select("submission_id").distinct(), "submission_id", "left_semi")
    numbered = sequence_number(pairs, ["comment_id"], ["submission_id"], "_pos")
    numbered = numbered.withColumn("batch_no", F.floor((F.col("_pos") - 1) / size).cast("int"))
    return (
        numbered.groupBy("submission_id", "batch_no")
        .agg(F.array_sort(F.collect_list("comment_id")).alias("_ids"))
        .select("submission_id", "batch_no", F.array_join("_ids", ",").alias("ids"), F.size("_ids").alias("n_ids"))
    )


def unmatched_rows(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Rows of ``left`` whose ``key`` equals no ``key`` of ``right``."""
    return left.join(right.select(key).where(F.col(key).isNotNull()).distinct(), key, "left_anti")


def set_difference(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of ``a`` not in ``b`` (EXCEPT DISTINCT)."""
    return a.subtract(b)


def all_tickers(listings: DataFrame) -> DataFrame:
    """Active and inactive listings, which carry different columns, stacked by name."""
    active = listings.where(F.col("active")).select("ticker", "name", "market", "locale", "type").withColumn("listed", F.lit("active"))
    inactive = (
        listings.where(~F.col("active")).select("ticker", "name", "market", "last_updated_utc").withColumn("listed", F.lit("inactive"))
    )
    stacked = active.unionByName(inactive, allowMissingColumns=True)
    return stacked.select("ticker", "name", "market", "locale", "type", "last_updated_utc", "listed")


MEDIA_FIELDS = ("all_awardings", "media_metadata", "media", "media_embed", "secure_media", "secure_media_embed")


def merge_archives(*archives: DataFrame, media_fields: Sequence[str] = MEDIA_FIELDS) -> DataFrame:
    """Stack archives on their shared columns, minus media fields, and drop exact duplicate rows."""
    first = archives[0]
    shared = [c for c in first.columns if all(c in a.columns for a in archives[1:]) and c not in media_fields]
    stacked = first.select(*shared)
    for a in archives[1:]:
        stacked = stacked.unionByName(a.select(*shared))
    return stacked.distinct()


def backfill_audit(daily_threads: DataFrame, manifest: DataFrame, comments: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Audit dated daily threads against listed ids.

    Returns (per-thread audit, undated threads, missing ids per thread).
    ``daily_threads`` holds (submission_id, full_link).
    """
    dated = daily_threads.withColumn("thread_date", slug_date(F.col("full_link")))
    undated = dated.groupBy("submission_id").agg(F.max("thread_date").alias("thread_date")).where(F.col("thread_date").isNull())
    threads = dated.where(F.col("thread_date").isNotNull()).groupBy("submission_id").agg(F.min("thread_date").alias("thread_date"))
    listed = listed_ids(manifest).join(threads.select("submission_id"), "submission_id", "left_semi")
    stored = (
        comments.where(F.col("id").isNotNull() & F.col("link_id").startswith("t3_"))
        .select(after_first_underscore("link_id").alias("submission_id"), F.col("id").alias("comment_id"))
        .distinct()
        .withColumn("is_stored", F.lit(True))
    )
    marked = listed.join(stored, ["submission_id", "comment_id"], "left")
    counts = marked.groupBy("submission_id").agg(
        F.count("*").alias("advertised"), F.count_if(F.col("is_stored").isNotNull()).alias("stored")
    )
    audit = (
        threads.join(counts, "submission_id", "left")
        .select(
            "submission_id",
            "thread_date",
            F.coalesce("advertised", F.lit(0)).cast("bigint").alias("advertised"),
            F.coalesce("stored", F.lit(0)).cast("bigint").alias("stored"),
        )
        .withColumn("missing", F.col("advertised") - F.col("stored"))
        .withColumn("complete", (F.col("missing") == 0) & (F.col("advertised") > 0))
    )
    missing_ids = (
        marked.where(F.col("is_stored").isNull())
        .groupBy("submission_id")
        .agg(F.array_sort(F.collect_list("comment_id")).alias("missing_ids"))
    )
    return audit, undated.select("submission_id"), missing_ids
