"""Projections, filters and cleaning of landed forum and market records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.columns import thread_of, utc_date_of_epoch_millis
from tickerlake.functions.text import STOP_WORDS, article_text, match_text, tokens_of
from tickerlake.operators.dedup import first_per_key
from tickerlake.schemas import COMMENT_STORE_COLUMNS, SUBMISSION_STORE_COLUMNS, SUBMISSION_STORE_SCHEMA, COMMENT_STORE_SCHEMA


def _project(df: DataFrame, schema) -> DataFrame:
    """Bind columns by name; a column the input lacks becomes a typed NULL."""
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def conform_submissions(raw: DataFrame) -> DataFrame:
    """The seven submission store columns; absent fields are NULL."""
    return _project(raw, SUBMISSION_STORE_SCHEMA)


def conform_comments(raw: DataFrame, fill_retrieved: bool = True) -> DataFrame:
    """The nine comment store columns.

    ``submission_id`` keeps the value the request supplied, else the thread
    read from ``link_id``; a missing ``retrieved_on`` may take ``created_utc``.
    """
    df = _project(raw, COMMENT_STORE_SCHEMA)
    df = df.withColumn("submission_id", thread_of("submission_id", "link_id"))
    if fill_retrieved:
        df = df.withColumn("retrieved_on", F.coalesce("retrieved_on", "created_utc"))
    return df.select(*COMMENT_STORE_COLUMNS)


def store_comments(raw: DataFrame) -> DataFrame:
    """The nine store columns with the thread filled in but retrieval time left as landed."""
    return conform_comments(raw, fill_retrieved=False)


def edited_epoch(c):
    """``edited`` JSON text as an epoch: booleans give 0, integers themselves, anything else NULL."""
    v = F.try_parse_json(c)
    kind = F.schema_of_variant(v)
    return (
        F.when(kind == "BOOLEAN", F.lit(0).cast("bigint"))
        .when(kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.try_variant_get(v, "$", "bigint"))
        .when(kind.rlike(r"^DECIMAL\(\d+,0\)$"), F.try_variant_get(v, "$", "bigint"))
    )


def coerce_wide_comments(raw: DataFrame) -> DataFrame:
    """Fixed types for loosely typed comment fields."""
    return raw.select(
        "id",
        "created_utc",
        edited_epoch(F.col("edited")).alias("edited"),
        F.coalesce("author_premium", F.lit(False)).alias("author_premium"),
        F.coalesce("locked", F.lit(False)).alias("locked"),
        F.coalesce("total_awards_received", F.lit(0).cast("bigint")).alias("total_awards_received"),
        F.concat(F.lit("r/"), F.col("subreddit")).alias("subreddit_prefixed"),
    )


def _json_values(text):
    """The JSON values in comma-separated ``text``, strings decoded and all else as written; NULL if it isn't JSON."""
    return F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>")


def encode_json_once(c):
    """JSON text encoded once; a JSON string that itself holds an object or array is decoded first.

    The text is kept as written, so large numbers and repeated keys keep their value. What isn't JSON gives NULL.
    """
    inner = F.get(_json_values(c), F.lit(0))
    double_encoded = F.ltrim(c).startswith('"') & F.ltrim(inner).rlike(r"^[\[{]") & (F.size(_json_values(inner)) == 1)
    return F.when(double_encoded, inner).when(F.size(_json_values(c)) == 1, c)


def serialize_nested(comments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Nested award and gilding fields stored as JSON text encoded exactly once."""
    c = comments.select(F.lit("comment").alias("source"), "id", "created_utc", encode_json_once(F.col("all_awardings")).alias("nested"))
    s = submissions.select(F.lit("submission").alias("source"), "id", "created_utc", encode_json_once(F.col("gildings")).alias("nested"))
    return c.unionByName(s)


def quarantine_reason(df: DataFrame) -> DataFrame:
    """Add ``reason``: the first rule a comment record fails, NULL when it is good."""
    edited = F.col("edited")
    bad_edited = edited.isNotNull() & ~edited.isin("true", "false") & ~edited.rlike(r"^-?[0-9]+$")
    reason = (
        F.when(F.col("created_utc").isNull(), "missing_created_utc")
        .when(F.col("id").isNull() | (F.trim(F.col("id")) == ""), "missing_id")
        .when(bad_edited, "bad_edited")
    )
    return df.withColumn("reason", reason)


def analytics_projection(comments: DataFrame) -> DataFrame:
    """Analytics shape: timestamp from epoch, ``id`` as ``comment_id``."""
    return comments.select(
        F.timestamp_seconds("created_utc").alias("created_utc"),
        "submission_id",
        "parent_id",
        F.col("id").alias("comment_id"),
        "author",
        "body",
    )


def select_threads(
    submissions: DataFrame,
    flair: str = "Daily Discussion",
    phrase: str = "Daily Discussion Thread",
    exclude: str = "Agricultural",
    stickied: bool | None = True,
) -> DataFrame:
    """Daily discussion threads: exact flair, title phrase without the excluded word, stickied flag."""
    cond = (F.col("link_flair_text") == flair) & F.col("title").contains(phrase) & ~F.col("title").contains(exclude)
    if stickied is not None:
        cond = cond & (F.col("stickied") == F.lit(stickied))
    return submissions.where(F.coalesce(cond, F.lit(False)))


def filter_authors(comments: DataFrame, exact: str = "ForumModBot", substring: str = "bot") -> DataFrame:
    """Comments by one account or by authors containing a case-sensitive substring."""
    author = F.col("author")
    return comments.where((author == exact) | author.contains(substring)).withColumn(
        "match", F.when(author == exact, "exact").otherwise("substring")
    )


def normalize_text(comments: DataFrame) -> DataFrame:
    """Matching text, its tokens and the article text of each non-NULL body."""
    m = match_text("body")
    return (
        comments.where(F.col("body").isNotNull())
        .select("id", m.alias("match_text"), article_text("body").alias("article_text"))
        .select("id", "match_text", tokens_of(F.col("match_text")).alias("tokens"), "article_text")
    )


PROFILE_DETAIL_COLUMNS = ("name", "industry", "description", "url", "logo", "ceo", "exchange", "sector", "marketcap", "tag_1", "tag_2", "tag_3")


def profile_all_null(profiles: DataFrame):
    """True when every profile field other than ``symbol`` is NULL."""
    cols = [c for c in profiles.columns if c != "symbol"]
    return F.coalesce(*[F.col(c).cast("string") for c in cols]).isNull()


def tag_array():
    """The three tag columns as one array, empty unless all three are present."""
    tags = [F.col("tag_1"), F.col("tag_2"), F.col("tag_3")]
    all_present = tags[0].isNotNull() & tags[1].isNotNull() & tags[2].isNotNull()
    return F.when(all_present, F.array(*tags)).otherwise(F.array().cast("array<string>"))


def company_dimension(profiles: DataFrame) -> DataFrame:
    """Renamed profile columns with the tags folded into an array."""
    return profiles.select(
        F.col("symbol").alias("ticker"),
        F.col("name").alias("company_name"),
        "industry",
        "sector",
        "exchange",
        "ceo",
        "marketcap",
        tag_array().alias("tags"),
    )


def stock_symbols(listings: DataFrame, stop_words: Sequence[str] | None = STOP_WORDS) -> DataFrame:
    """Distinct stock tickers, optionally without common-word symbols (case ignored)."""
    df = listings.where(F.col("market") == "stocks")
    if stop_words:
        df = df.where(~F.upper(F.col("ticker")).isin(*stop_words))
    return df.select("ticker").distinct()


def ticker_universe(listings: DataFrame, stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """Asset class of each ticker and whether a stock symbol may be matched in text."""
    t = F.col("ticker")
    asset = F.when(t.startswith("X:"), "crypto").when(t.startswith("C:"), "currency").otherwise("stock")
    return (
        listings.groupBy("ticker")
        .agg(F.bool_or(F.col("market") == "stocks").alias("_stock_listing"))
        .select(
            "ticker",
            asset.alias("asset_class"),
            ((asset == "stock") & F.col("_stock_listing") & ~F.upper(t).isin(*stop_words)).alias("matchable"),
        )
    )


def normalize_bars(bars: DataFrame) -> DataFrame:
    """Named daily OHLCV rows, one per (ticker, date).

    Of repeated bars the greatest close wins, then rows with a volume-weighted
    price, then rows with a trade count.
    """
    named = bars.select(
        "ticker",
        utc_date_of_epoch_millis("t").alias("date"),
        F.col("o").alias("open"),
        F.col("h").alias("high"),
        F.col("l").alias("low"),
        F.col("c").alias("close"),
        F.col("v").alias("volume"),
        F.col("vw").alias("vwap"),
        F.col("n").alias("trades"),
    )
    order = [
        F.col("close").desc_nulls_last(),
        F.col("vwap").isNull().asc(),
        F.col("trades").isNull().asc(),
        *[F.col(c).desc_nulls_last() for c in ("open", "high", "low", "volume", "vwap", "trades")],
    ]
    return first_per_key(named, ["ticker", "date"], order)


def daily_closes(bars: DataFrame) -> DataFrame:
    """(ticker, date, close): one close per ticker and UTC day, the greatest among repeats."""
    return bars.groupBy("ticker", utc_date_of_epoch_millis("t").alias("date")).agg(F.max("c").alias("close"))
