"""Daily rankings of stock symbols, kept up to date while comments arrive.

The state is a stored set of (date, ticker, id) mentions, to which each micro-batch adds
those it lacks. Only the days that a batch touches are ranked again. A replayed batch adds
nothing and ranks its days as before, so a restart never counts a comment twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerlake.functions.columns import utc_date_of_epoch
from tickerlake.operators.lookup import bounded_broadcast
from tickerlake.schemas import RAW_COMMENT_SCHEMA
from tickerlake.sources.store import append_new_keys, refresh_partitions
from tickerlake.streaming.ingest import landed_json, start_batches

MENTION_KEYS = ("date", "ticker", "id")


def word_mentions(comments: DataFrame, symbols: DataFrame) -> DataFrame:
    """(date, ticker, id), each once, of comments with a word that equals a symbol; a word is a run of letters and digits."""
    words = F.array_distinct(F.regexp_extract_all("body", F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)))
    dated = comments.where("created_utc is not null and id is not null").select(utc_date_of_epoch("created_utc").alias("date"), "id", F.explode(words).alias("ticker"))
    return dated.join(bounded_broadcast(symbols.select("ticker").distinct()), "ticker").select(*MENTION_KEYS).distinct()


def top_per_day(mentions: DataFrame, k: int) -> DataFrame:
    """(date, rank, ticker, comments) of each day's ``k`` most mentioned symbols, ties to the smaller one."""
    counts = mentions.groupBy("date", "ticker").agg(F.count("*").alias("comments"))
    place = F.row_number().over(Window.partitionBy("date").orderBy(F.desc("comments"), "ticker"))
    return counts.withColumn("rank", place).where(F.col("rank") <= k).select("date", "rank", "ticker", "comments")


def start_top_tickers(
    spark: SparkSession,
    landing: str,
    symbols: DataFrame,
    mentions_path: str,
    ranking_path: str,
    checkpoint: str,
    k: int = 10,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Rank the symbols that landed comments mention, in ``ranking_path`` by day."""

    def _each(batch: DataFrame, batch_id: int) -> None:
        _, touched = append_new_keys(spark, mentions_path, word_mentions(batch, symbols), list(MENTION_KEYS), partition_col="date")
        refresh_partitions(top_per_day(touched, k), ranking_path, "date")

    return start_batches(landed_json(spark, landing, RAW_COMMENT_SCHEMA, max_files_per_trigger), _each, checkpoint, available_now)


def read_ranking(spark: SparkSession, ranking_path: str) -> DataFrame:
    return spark.read.schema("rank int, ticker string, comments bigint, date date").parquet(ranking_path).select("date", "rank", "ticker", "comments")
