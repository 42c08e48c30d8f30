"""Storage jobs: scans, archives, exports, quarantine, idempotent loads and view refreshes."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlake.functions.columns import epoch_of_py_date, in_utc_days, thread_of, utc_date_of_epoch
from tickerlake.operators import activity, audit, clean
from tickerlake.operators.dedup import ascending, first_per_key, first_per_key_by_columns
from tickerlake.operators.threads import author_name
from tickerlake.plans import sqlparts
from tickerlake.schemas import (
    COMMENT_STORE_COLUMNS,
    COMPANY_EXPORT_SCHEMA,
    LISTING_SCHEMA,
    LOAD_LOG_SCHEMA,
    RAW_COMMENT_SCHEMA,
    RAW_SUBMISSION_SCHEMA,
    SUBMISSION_FEED_SCHEMA,
    SUBMISSION_STORE_COLUMNS,
    comment_page_schema,
)
from tickerlake.session import cut_lineage, new_work_dir
from tickerlake.sources import files
from tickerlake.sources.store import (
    DayTable,
    VersionedTable,
    append_new_keys,
    holds_files,
    insert_ignore,
    merge_days,
    refresh_partitions,
)
from tickerlake.tables import read_table

SCAN_COLUMNS = ("id", "created_utc", "author", "body")
SCAN_RANGE = ("2021-07-01", "2021-07-31")
DUMP_RANGE = ("2021-08-01", "2021-08-31")
LOAD_RANGE = ("2021-05-01", "2021-12-31")
COMMENT_KEYS = ("created_utc", "id")
EXPORT_COLUMNS = ("symbol", "name", "sector", "marketcap", "tags")


def scan_table(spark: SparkSession, folder: str) -> DataFrame:
    """Chosen comment columns for one UTC date range (the range filter reaches the Parquet scan)."""
    return read_table(spark, folder, "raw_comments").where(in_utc_days("created_utc", *SCAN_RANGE)).select(*SCAN_COLUMNS)


def write_json_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Archive one month of comments as gzipped JSON and read the archive back."""
    rows = read_table(spark, folder, "raw_comments").where(in_utc_days("created_utc", *DUMP_RANGE))
    path = f"{new_work_dir(spark, 'write_json_dump')}/comments"
    files.write_json_dump(rows, path)
    return files.read_json_lines(spark, path, RAW_COMMENT_SCHEMA)


def write_time_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Lay the comments out in one folder per UTC day and read them back."""
    path = f"{new_work_dir(spark, 'write_time_partitioned')}/comments"
    files.write_time_partitioned(read_table(spark, folder, "raw_comments"), path)
    back = spark.read.parquet(path)
    return back.select(F.col("date").cast("date").alias("date"), *RAW_COMMENT_SCHEMA.fieldNames())


def export_delimited(spark: SparkSession, folder: str) -> DataFrame:
    """Export the company dimension as tab-separated text and read it back."""
    profiles = read_table(spark, folder, "company_profiles")
    rows = profiles.where(~clean.profile_all_null(profiles)).select(
        "symbol", "name", "sector", "marketcap", F.array_join(clean.tag_array(), ", ").alias("tags")
    )
    path = f"{new_work_dir(spark, 'export_delimited')}/companies"
    files.write_delimited(rows, path, sep="\t")
    return files.read_delimited(spark, path, COMPANY_EXPORT_SCHEMA, sep="\t")


def quarantine_records(spark: SparkSession, folder: str) -> DataFrame:
    """Tag each comment record with the first rule it fails; rejected rows go to a quarantine folder."""
    tagged = clean.quarantine_reason(read_table(spark, folder, "raw_comments"))
    work = new_work_dir(spark, "quarantine_records")
    tagged.where(F.col("reason").isNotNull()).write.parquet(f"{work}/quarantine")
    tagged.where(F.col("reason").isNull()).drop("reason").write.parquet(f"{work}/good")
    rejected = spark.read.parquet(f"{work}/quarantine").select("id", "created_utc", "retrieved_on", "reason")
    good = spark.read.parquet(f"{work}/good").select("id", "created_utc", "retrieved_on", F.lit(None).cast("string").alias("reason"))
    return good.unionByName(rejected)


def drop_null_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Count and remove comment rows with no thread or no body and profile rows with no details."""
    comments = read_table(spark, folder, "raw_comments")
    profiles = read_table(spark, folder, "company_profiles")
    no_thread = F.col("submission_id").isNull() & F.col("link_id").isNull()
    no_body = F.col("body").isNull()
    no_detail = clean.profile_all_null(profiles)
    work = new_work_dir(spark, "drop_null_rows")
    comments.where(~no_thread & ~no_body).write.parquet(f"{work}/comments")
    profiles.where(~no_detail).write.parquet(f"{work}/company_profiles")
    c = comments.agg(F.count("*").alias("n"), F.count_if(no_thread).alias("t"), F.count_if(no_body).alias("b"))
    p = profiles.agg(F.count("*").alias("n"), F.count_if(no_detail).alias("d"))
    comment_rules = c.select(
        F.inline(
            F.array(
                F.struct(F.lit("comments_no_thread").alias("rule"), F.col("t").alias("removed"), (F.col("n") - F.col("t")).alias("kept")),
                F.struct(F.lit("comments_no_body").alias("rule"), F.col("b").alias("removed"), (F.col("n") - F.col("b")).alias("kept")),
            )
        )
    )
    profile_rule = p.select(F.lit("profiles_all_null").alias("rule"), F.col("d").alias("removed"), (F.col("n") - F.col("d")).alias("kept"))
    return comment_rules.unionByName(profile_rule)


def load_company_profiles_into(spark: SparkSession, profiles: DataFrame, store: str) -> DataFrame:
    """Company dimension keyed by symbol: all-NULL detail rows dropped, only new symbols appended."""
    detail = [c for c in clean.PROFILE_DETAIL_COLUMNS if not c.startswith("tag_")]
    rows = profiles.where(~clean.profile_all_null(profiles)).select("symbol", *detail, clean.tag_array().alias("tags"))
    one_per_symbol = first_per_key(rows.where(F.col("symbol").isNotNull()), ["symbol"], ascending([*detail, "tags"]))
    append_new_keys(spark, store, one_per_symbol, ["symbol"])
    return spark.read.parquet(store).select("symbol", *detail, "tags")


def load_company_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Build the company dimension and insert it into an empty store."""
    store = f"{new_work_dir(spark, 'load_company_profiles')}/companies"
    return load_company_profiles_into(spark, read_table(spark, folder, "company_profiles"), store)


def _in_range(epoch: str, start: dt.date | str | None, end: dt.date | str | None):
    """Epoch on UTC dates ``start``..``end``; an open bound when None."""
    cond = F.col(epoch).isNotNull()
    if start is not None:
        cond = cond & (F.col(epoch) >= epoch_of_py_date(start))
    if end is not None:
        cond = cond & (F.col(epoch) < epoch_of_py_date(end) + 86400)
    return cond


def update_submissions_store(
    spark: SparkSession,
    raw: DataFrame,
    store: str,
    view: str,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
) -> DataFrame:
    """Load landed submissions created from ``start`` to ``end`` (open when None) and refresh the daily view.

    Rows without a key are rejected; within the batch the earliest retrieval
    wins; stored keys are never replaced, so a second load appends nothing.
    The daily view is recomputed only for the days the batch touches.
    """
    declared = raw.select(*[F.col(f.name).cast(f.dataType) for f in RAW_SUBMISSION_SCHEMA.fields])
    batch = declared.where(_in_range("created_utc", start, end) & F.col("id").isNotNull())
    ordered = batch.select(*SUBMISSION_STORE_COLUMNS, "retrieved_on")
    one_per_key = first_per_key_by_columns(ordered, list(COMMENT_KEYS), ["retrieved_on"]).drop("retrieved_on")
    dated = one_per_key.withColumn("date", utc_date_of_epoch("created_utc"))
    stored, touched = append_new_keys(spark, store, dated, list(COMMENT_KEYS), partition_col="date")
    refresh_partitions(activity.submission_status(touched), view, "date")
    return stored.select(*SUBMISSION_STORE_COLUMNS)


def update_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Load every landed submission into an empty store and refresh the daily status view."""
    work = new_work_dir(spark, "update_submissions")
    return update_submissions_store(spark, read_table(spark, folder, "raw_submissions"), f"{work}/submissions", f"{work}/submission_status")


def refresh_comment_status(comments: DataFrame, view: str) -> None:
    """Recompute the per-day, per-thread comment view for all days of ``comments``."""
    refresh_partitions(activity.submission_comments_status(comments), view, "date")


def merge_comment_status(spark: SparkSession, batch: DataFrame, view: str) -> None:
    """Add the ids of newly landed comments to the per-day, per-thread comment view.

    Only the batch and the view's rows of its days are read, not the comments behind
    them. Ids are kept as sets, so repeated comments and batches change nothing.
    """
    added = cut_lineage(activity.submission_comments_status(batch), "added")
    days = [r[0] for r in added.select("date").distinct().collect()]  # a short list
    if not days:
        return
    if holds_files(spark, view):
        added = added.unionByName(read_comment_status(spark, view).where(F.col("date").isin(days)))
        ids = F.array_sort(F.array_distinct(F.flatten(F.collect_list("comment_ids")))).alias("comment_ids")  # two lists at most
        merged = added.groupBy("date", "submission_id").agg(ids).withColumn("n_comments", F.size("comment_ids").cast("bigint"))
        added = cut_lineage(merged, "merged")  # the view can't be read while it is replaced
    refresh_partitions(added, view, "date")


def read_comment_status(spark: SparkSession, view: str) -> DataFrame:
    return spark.read.parquet(view).select(F.col("date").cast("date"), "submission_id", "comment_ids", "n_comments")


def conformed_batch(raw: DataFrame) -> DataFrame:
    """Store rows of landed comments: thread filled in, NULL keys rejected, one row per key.

    Within the batch the smallest retrieval time wins, then the smallest other
    columns in table order.
    """
    return one_per_comment_key(keyed_rows(clean.store_comments(raw)))


def keyed_rows(rows: DataFrame) -> DataFrame:
    """Store rows with a key, and their UTC day."""
    return rows.where(F.col("created_utc").isNotNull() & F.col("id").isNotNull()).withColumn("date", utc_date_of_epoch("created_utc"))


def one_per_comment_key(rows: DataFrame) -> DataFrame:
    return first_per_key_by_columns(rows, list(COMMENT_KEYS), ["retrieved_on"])


def insert_comments(spark: SparkSession, batch: DataFrame, store: str, view: str) -> DataFrame:
    """Append new comment keys to the day-partitioned store, then refresh the view for the touched days."""
    stored, touched = append_new_keys(spark, store, batch, list(COMMENT_KEYS), partition_col="date")
    refresh_comment_status(touched.drop("date"), view)
    return stored.select(*COMMENT_STORE_COLUMNS)


def update_comments_store(
    spark: SparkSession,
    raw_submissions: DataFrame,
    raw_comments: DataFrame,
    store: str,
    view: str,
    start: dt.date | str,
    end: dt.date | str,
) -> DataFrame:
    """Load landed comments of submissions created from ``start`` to ``end`` and refresh the comment view."""
    threads = raw_submissions.where(in_utc_days("created_utc", start, end)).select(F.col("id").alias("submission_id")).distinct()
    # Copies of a key may name different threads: keep those of the range, then choose one.
    in_range = raw_comments.withColumn("submission_id", thread_of()).join(threads, "submission_id", "left_semi").select(raw_comments.columns)
    return insert_comments(spark, conformed_batch(in_range), store, view)


def update_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Load the comments of submissions created in the load range into an empty store."""
    work = new_work_dir(spark, "update_comments")
    return update_comments_store(
        spark,
        read_table(spark, folder, "raw_submissions"),
        read_table(spark, folder, "raw_comments"),
        f"{work}/comments",
        f"{work}/submission_comments_status",
        *LOAD_RANGE,
    )


def load_landing(spark: SparkSession, submissions: DataFrame, comments: DataFrame, stores: str) -> None:
    """Load landed submissions and comments into the stores in folder ``stores`` and refresh both daily status views."""
    update_submissions_store(spark, submissions, f"{stores}/submissions", f"{stores}/submission_status")
    insert_comments(spark, conformed_batch(comments), f"{stores}/comments", f"{stores}/submission_comments_status")


def stored_dashboard(spark: SparkSession, stores: str, rows: int = 30) -> DataFrame:
    """Daily submissions and comments with trailing statistics over ``rows`` days, read from the stored status views."""
    submissions = spark.read.parquet(f"{stores}/submission_status").select(
        F.lit("submissions").alias("series"), F.col("date").cast("date").alias("date"), F.col("n_submissions").alias("n")
    )
    comments = read_comment_status(spark, f"{stores}/submission_comments_status").groupBy("date").agg(F.sum("n_comments").alias("n"))
    trailing = Window.partitionBy("series").orderBy("date").rowsBetween(1 - rows, 0)
    full = F.count("*").over(trailing) == rows
    return submissions.unionByName(comments.withColumn("series", F.lit("comments"))).select(
        "series", "date", "n", F.when(full, F.avg("n").over(trailing)).alias("n_mean"), F.when(full, F.stddev_samp("n").over(trailing)).alias("n_std")
    )


def load_and_log(spark: SparkSession, rows: DataFrame, store: str, log: str, load: str) -> DataFrame:
    """Append the new keys of landed comments to the store and one row about this load to the log; returns the store.

    The landed rows are parsed once; they are counted in the copy that is then loaded.
    """
    landed = cut_lineage(clean.store_comments(rows), "landed", compression="zstd")
    keyless = F.col("created_utc").isNull() | F.col("id").isNull()
    read, rejected = landed.agg(F.count("*"), F.count_if(keyless)).first()
    before = spark.read.parquet(store).count() if holds_files(spark, store) else 0  # from the file footers
    stored, _ = append_new_keys(spark, store, keyed_rows(landed), list(COMMENT_KEYS), "date", prefer=["retrieved_on"])
    entry = spark.createDataFrame([(load, read, rejected, before, stored.count())], LOAD_LOG_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(log)
    return stored.select(*COMMENT_STORE_COLUMNS)


def read_load_log(spark: SparkSession, log: str) -> DataFrame:
    """All loads with their ``growth``: rows added over the rows before, NULL for an empty store."""
    return spark.read.schema(LOAD_LOG_SCHEMA).parquet(log).withColumn("growth", F.try_divide(F.col("rows_after") - F.col("rows_before"), "rows_before"))


def reload_comment_dumps(spark: SparkSession, dump_paths: str | Sequence[str], store: str, log: str) -> DataFrame:
    """Reload overlapping JSON-array dumps into a partly filled comment store, and log the rows before and after.

    Dumps are stacked; rows are conformed, keyless rows rejected, repeats of a
    key reduced to one row, and only new keys appended. Returns the store.
    """
    return load_and_log(spark, files.read_json_dumps(spark, dump_paths, RAW_COMMENT_SCHEMA), store, log, "reload")


def log_store_growth(spark: SparkSession, dumps: dict[str, str], store: str, log: str) -> DataFrame:
    """Load dumps (month to path) one after another, the oldest month first, and return how much each grew the store."""
    for month, path in sorted(dumps.items()):
        load_and_log(spark, files.read_json_dumps(spark, path, RAW_COMMENT_SCHEMA), store, log, month)
    return read_load_log(spark, log).withColumn("month", F.col("load").cast("date")).select("month", "rows_read", "rejected", "rows_before", "rows_after", "growth")


def load_submission_feeds(spark: SparkSession, feeds: str | Sequence[str], store: str, view: str) -> DataFrame:
    """Load submissions of several feeds, whose authors are text or objects, into one store."""
    landed = spark.read.schema(SUBMISSION_FEED_SCHEMA).json(feeds if isinstance(feeds, str) else list(feeds))
    return update_submissions_store(spark, landed.withColumn("author", author_name("author")), store, view)


def load_ticker_listings(spark: SparkSession, pages: str | Sequence[str], published: str) -> DataFrame:
    """Stack the saved pages of all symbol listings, publish them as headed tab-separated text, and return the listing."""
    listing = cut_lineage(files.read_result_pages(spark, pages, LISTING_SCHEMA), "listing")
    files.write_delimited(listing, published, sep="\t")
    return listing


def missing_ids(manifest: DataFrame, stored: DataFrame) -> DataFrame:
    """Listed comments that aren't stored: one row for each ``submission_id`` and ``comment_id``."""
    return audit.listed_ids(manifest).join(audit.stored_ids(stored), "comment_id", "left_anti").select("submission_id", "comment_id")


def repair_comment_store(spark: SparkSession, manifest: DataFrame, archive: DataFrame, store: str, reports: str) -> DataFrame:
    """Load the comments that the forum lists and the store lacks from ``archive``, audit again, and return the store.

    Each run adds a version to two tables under ``reports``: ``still_missing`` has the listed comments
    that the archive lacks too, and ``complete_threads`` the threads with all their listed
    comments. A second run loads nothing.
    """
    lacking = missing_ids(manifest, spark.read.parquet(store)).select(F.col("comment_id").alias("id")).distinct()
    # The archive is filtered before its copies are compared: only few of its rows are wanted.
    wanted = archive.join(lacking, "id", "left_semi").select(archive.columns)
    stored, _ = append_new_keys(spark, store, conformed_batch(wanted), list(COMMENT_KEYS), partition_col="date")
    left = cut_lineage(missing_ids(manifest, stored), "missing")
    VersionedTable(spark, f"{reports}/still_missing").commit(left)
    threads = audit.listed_ids(manifest).select("submission_id").distinct()
    VersionedTable(spark, f"{reports}/complete_threads").commit(threads.join(left, "submission_id", "left_anti"))
    return stored.select(*COMMENT_STORE_COLUMNS)


def flatten_comment_pages(pages: DataFrame, depth: int) -> DataFrame:
    """Flatten thread records whose replies nest ``depth`` levels into (submission_id, id, parent_id, depth)."""
    level = pages.select("submission_id", F.explode("replies").alias("node"))
    out = level.select("submission_id", "node.id", "node.parent_id", F.lit(1).alias("depth"))
    for d in range(2, depth + 1):
        level = level.select("submission_id", F.explode("node.replies").alias("node"))
        out = out.unionByName(level.select("submission_id", "node.id", "node.parent_id", F.lit(d).alias("depth")))
    return out


def read_comment_pages(spark: SparkSession, path: str, depth: int) -> DataFrame:
    """Read nested thread records with the declared depth and flatten them."""
    return flatten_comment_pages(spark.read.schema(comment_page_schema(depth)).json(path), depth)


def insert_comment_batch(table: DayTable, batch: DataFrame) -> int:
    """Insert store rows keyed by (created_utc, id); stored rows win, the batch's earliest retrieval per new key is added."""
    one_per_key = first_per_key_by_columns(batch, list(COMMENT_KEYS), ["retrieved_on"])
    return insert_ignore(table, one_per_key, list(COMMENT_KEYS))


def merge_comment_batch(table: DayTable, batch: DataFrame) -> int:
    """Merge store rows keyed by (created_utc, id); the batch's latest retrieval per key replaces the stored row."""
    one_per_key = first_per_key_by_columns(batch, list(COMMENT_KEYS), ["retrieved_on"], largest=True)
    return merge_days(table, one_per_key, list(COMMENT_KEYS))


# Reference statements (DuckDB) of what the jobs above return.
_DAY = sqlparts.utc_day("created_utc")
_RAW_COLUMNS = ", ".join(RAW_COMMENT_SCHEMA.fieldNames())
_STORE_DEDUP_ORDER = "retrieved_on ASC NULLS LAST, parent_id, link_id, author, submission_id, body, subreddit"


def _one_per_comment_key(rows_sql: str) -> str:
    cols = ", ".join(COMMENT_STORE_COLUMNS)
    order = ", ".join(f"{c} ASC NULLS FIRST" if c != "retrieved_on" else "retrieved_on ASC NULLS LAST" for c in _STORE_DEDUP_ORDER.replace(" ASC NULLS LAST", "").split(", "))
    return f"""
    SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY created_utc, id ORDER BY {order}) AS rn FROM ({rows_sql})
                        WHERE created_utc IS NOT NULL AND id IS NOT NULL) WHERE rn = 1
    """


_CONFORMED = f"""SELECT created_utc, retrieved_on, id, parent_id, link_id, author, {sqlparts.THREAD} AS submission_id, body, subreddit
    FROM raw_comments"""

SCAN_TABLE_SQL = f"""
SELECT {", ".join(SCAN_COLUMNS)} FROM raw_comments WHERE {_DAY} BETWEEN DATE '{SCAN_RANGE[0]}' AND DATE '{SCAN_RANGE[1]}'
"""

WRITE_JSON_DUMP_SQL = f"""
SELECT {_RAW_COLUMNS} FROM raw_comments WHERE {_DAY} BETWEEN DATE '{DUMP_RANGE[0]}' AND DATE '{DUMP_RANGE[1]}'
"""

WRITE_TIME_PARTITIONED_SQL = f"SELECT {_DAY} AS date, {_RAW_COLUMNS} FROM raw_comments WHERE created_utc IS NOT NULL"

EXPORT_DELIMITED_SQL = """
SELECT symbol, name, sector, marketcap,
       CASE WHEN tag_1 IS NOT NULL AND tag_2 IS NOT NULL AND tag_3 IS NOT NULL THEN tag_1 || ', ' || tag_2 || ', ' || tag_3 ELSE '' END AS tags
FROM company_profiles
WHERE coalesce(name, industry, description, url, logo, ceo, exchange, sector, CAST(marketcap AS VARCHAR), tag_1, tag_2, tag_3) IS NOT NULL
"""

QUARANTINE_RECORDS_SQL = """
SELECT id, created_utc, retrieved_on,
       CASE WHEN created_utc IS NULL THEN 'missing_created_utc'
            WHEN id IS NULL OR trim(id) = '' THEN 'missing_id'
            WHEN edited IS NOT NULL AND edited NOT IN ('true', 'false') AND NOT regexp_matches(edited, '^-?[0-9]+$') THEN 'bad_edited' END AS reason
FROM raw_comments
"""

DROP_NULL_ROWS_SQL = """
SELECT 'comments_no_thread' AS rule, count(*) FILTER (WHERE submission_id IS NULL AND link_id IS NULL) AS removed,
       count(*) FILTER (WHERE NOT (submission_id IS NULL AND link_id IS NULL)) AS kept FROM raw_comments
UNION ALL
SELECT 'comments_no_body', count(*) FILTER (WHERE body IS NULL), count(*) FILTER (WHERE body IS NOT NULL) FROM raw_comments
UNION ALL
SELECT 'profiles_all_null', count(*) FILTER (WHERE d IS NULL), count(*) FILTER (WHERE d IS NOT NULL)
FROM (SELECT coalesce(name, industry, description, url, logo, ceo, exchange, sector, CAST(marketcap AS VARCHAR), tag_1, tag_2, tag_3) AS d
      FROM company_profiles)
"""

LOAD_COMPANY_PROFILES_SQL = """
SELECT symbol, name, industry, description, url, logo, ceo, exchange, sector, marketcap, tags FROM (
    SELECT *, CASE WHEN tag_1 IS NOT NULL AND tag_2 IS NOT NULL AND tag_3 IS NOT NULL THEN [tag_1, tag_2, tag_3] ELSE []::VARCHAR[] END AS tags,
           row_number() OVER (PARTITION BY symbol ORDER BY name NULLS FIRST, industry NULLS FIRST, description NULLS FIRST, url NULLS FIRST,
               logo NULLS FIRST, ceo NULLS FIRST, exchange NULLS FIRST, sector NULLS FIRST, marketcap NULLS FIRST, tags NULLS FIRST) AS rn
    FROM company_profiles
    WHERE symbol IS NOT NULL
      AND coalesce(name, industry, description, url, logo, ceo, exchange, sector, CAST(marketcap AS VARCHAR), tag_1, tag_2, tag_3) IS NOT NULL)
WHERE rn = 1
"""

UPDATE_SUBMISSIONS_SQL = """
SELECT created_utc, id, author, url, title, selftext, stickied FROM (
    SELECT *, row_number() OVER (PARTITION BY created_utc, id ORDER BY retrieved_on ASC NULLS LAST, author NULLS FIRST, url NULLS FIRST,
        title NULLS FIRST, selftext NULLS FIRST, stickied NULLS FIRST) AS rn
    FROM raw_submissions WHERE created_utc IS NOT NULL AND id IS NOT NULL) WHERE rn = 1
"""

UPDATE_COMMENTS_SQL = _one_per_comment_key(
    f"""SELECT * FROM ({_CONFORMED}) WHERE submission_id IN (SELECT id FROM raw_submissions
        WHERE {_DAY} BETWEEN DATE '{LOAD_RANGE[0]}' AND DATE '{LOAD_RANGE[1]}')"""
)
