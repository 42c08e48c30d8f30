"""Reading the input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FORUM_TABLES = ("raw_submissions", "raw_comments", "comment_manifest", "completion_snapshots", "token_tags")
MARKET_TABLES = (
    "ticker_listings",
    "company_profiles",
    "daily_bars",
    "earnings_dates",
    "trading_sessions",
    "load_manifest",
    "price_csv_lines",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))
