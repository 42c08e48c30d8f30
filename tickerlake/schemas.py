"""Declared schemas of landed records and stored tables.

Input is loosely typed JSON or CSV; every reader binds these schemas by name so
unknown keys drop out and missing keys become NULL.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# The nine columns of the comment store, in store order.
COMMENT_STORE_COLUMNS = (
    "created_utc",
    "retrieved_on",
    "id",
    "parent_id",
    "link_id",
    "author",
    "submission_id",
    "body",
    "subreddit",
)

# The seven columns of the submission store, in store order.
SUBMISSION_STORE_COLUMNS = ("created_utc", "id", "author", "url", "title", "selftext", "stickied")

COMMENT_STORE_SCHEMA = _struct(
    ("created_utc", LongType()),
    ("retrieved_on", LongType()),
    ("id", StringType()),
    ("parent_id", StringType()),
    ("link_id", StringType()),
    ("author", StringType()),
    ("submission_id", StringType()),
    ("body", StringType()),
    ("subreddit", StringType()),
)

# A landed comment record with the loosely typed fields the forum API returns.
RAW_COMMENT_SCHEMA = _struct(
    *[(f.name, f.dataType) for f in COMMENT_STORE_SCHEMA.fields],
    ("edited", StringType()),
    ("author_premium", BooleanType()),
    ("locked", BooleanType()),
    ("total_awards_received", LongType()),
    ("all_awardings", StringType()),
    ("score", LongType()),
)

SUBMISSION_STORE_SCHEMA = _struct(
    ("created_utc", LongType()),
    ("id", StringType()),
    ("author", StringType()),
    ("url", StringType()),
    ("title", StringType()),
    ("selftext", StringType()),
    ("stickied", BooleanType()),
)

RAW_SUBMISSION_SCHEMA = _struct(
    *[(f.name, f.dataType) for f in SUBMISSION_STORE_SCHEMA.fields],
    ("full_link", StringType()),
    ("link_flair_text", StringType()),
    ("num_comments", LongType()),
    ("retrieved_on", LongType()),
    ("subreddit", StringType()),
    ("gildings", StringType()),
)

# One saved API response page: the records of one thread.
API_PAGE_SCHEMA = _struct(
    ("submission_id", StringType()),
    ("data", ArrayType(_struct(*[(f.name, f.dataType) for f in COMMENT_STORE_SCHEMA.fields if f.name != "submission_id"]))),
)

# A landed submission whose author may be text or an object.
SUBMISSION_FEED_SCHEMA = _struct(*[(f.name, VariantType() if f.name == "author" else f.dataType) for f in RAW_SUBMISSION_SCHEMA.fields])

# A landed thread record: its comments list nests to any depth.
THREAD_RECORD_SCHEMA = _struct(("submission_id", StringType()), ("comments", VariantType()))

# A symbol as the market API lists it.
LISTING_SCHEMA = _struct(
    ("ticker", StringType()),
    ("name", StringType()),
    ("market", StringType()),
    ("locale", StringType()),
    ("type", StringType()),
    ("active", BooleanType()),
    ("last_updated_utc", TimestampType()),
)

# A saved page of a price load, in a folder named for the day of the load; times are epoch milliseconds.
PRICE_PAGE_SCHEMA = (
    "ticker string, results array<struct<t: bigint, o: double, h: double, l: double, c: double, v: double, vw: double, n: bigint>>, insert_date date"
)

# One row for each load into a store.
LOAD_LOG_SCHEMA = "load string, rows_read bigint, rejected bigint, rows_before bigint, rows_after bigint"

# One line of an hourly quote file, before the epoch column is dropped.
PRICE_CSV_SCHEMA = _struct(
    ("unix_timestamp", LongType()),
    ("date", StringType()),
    ("symbol", StringType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("volume", DoubleType()),
)

# The company export as it reads back from tab-separated text.
COMPANY_EXPORT_SCHEMA = _struct(
    ("symbol", StringType()),
    ("name", StringType()),
    ("sector", StringType()),
    ("marketcap", DoubleType()),
    ("tags", StringType()),
)

PRICE_STORE_SCHEMA = "ticker string, date date, open double, high double, low double, close double, volume double, vwap double, trades bigint"


def comment_reply_schema(depth: int) -> StructType:
    """A reply node nested ``depth`` levels deep: each level holds the next in ``replies``."""
    node = _struct(("id", StringType()), ("parent_id", StringType()))
    for _ in range(depth - 1):
        node = _struct(("id", StringType()), ("parent_id", StringType()), ("replies", ArrayType(node)))
    return node


def comment_page_schema(depth: int) -> StructType:
    """A thread record whose top-level ``replies`` nest down to ``depth`` levels."""
    return _struct(("submission_id", StringType()), ("replies", ArrayType(comment_reply_schema(depth))))
