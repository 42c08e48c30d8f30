"""Keeping one row per key under a fixed order.

A ``row_number() = 1`` filter lets Catalyst insert a partial window-group
limit before the shuffle, so repeated keys are thinned map-side; keys here
(ids, (ticker, day)) are close to unique, so no group is hot.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ascending(columns: Iterable[str]) -> list[Column]:
    """Smallest first, NULLs first."""
    return [F.col(c).asc_nulls_first() for c in columns]


def descending(columns: Iterable[str]) -> list[Column]:
    """Largest first, NULLs last."""
    return [F.col(c).desc_nulls_last() for c in columns]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def first_per_key_by_columns(df: DataFrame, keys: Sequence[str], leading: Sequence[str], largest: bool = False) -> DataFrame:
    """One row per key: order by ``leading`` then every other column in table order.

    The smallest row wins: a known value in a ``leading`` column beats a NULL
    one, and remaining ties go to the smallest other columns, NULLs first.
    ``largest`` keeps the greatest row instead (NULLs last throughout).
    """
    rest = [c for c in df.columns if c not in keys and c not in leading]
    if largest:
        order = descending([*leading, *rest])
    else:
        order = [*[F.col(c).asc_nulls_last() for c in leading], *ascending(rest)]
    return first_per_key(df, keys, order)


def dedup_comments(comments: DataFrame) -> DataFrame:
    """One comment per non-NULL id: smallest retrieved_on, then created_utc, then the other columns."""
    return first_per_key_by_columns(comments.where(F.col("id").isNotNull()), ["id"], ["retrieved_on", "created_utc"])


def latest_submissions(submissions: DataFrame) -> DataFrame:
    """One submission per id: the largest retrieved_on, then the largest num_comments."""
    return first_per_key(
        submissions.where(F.col("id").isNotNull()),
        ["id"],
        [F.col("retrieved_on").desc_nulls_last(), F.col("num_comments").desc_nulls_last(), *ascending(["created_utc", "full_link", "title"])],
    )
