"""Thread records as the forum sends them: comments in containers nested to any depth, authors as objects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.schemas import COMMENT_STORE_COLUMNS, COMMENT_STORE_SCHEMA
from tickerlake.session import cut_lineage

LEVELS_AT_ONCE = 4


def author_name(author: Column | str) -> Column:
    """The name in an author field (a variant), which is text in one source and an object in another.

    Text stays as it is, even if it looks like an object. No author gives NULL.
    """
    text = F.schema_of_variant(author) == "STRING"
    return F.when(text, F.try_variant_get(author, "$", "string")).otherwise(F.try_variant_get(author, "$.name", "string"))


def _inner_items(item: Column) -> Column:
    """What stands in place of an item once its container is opened; a comment stays as it is."""
    inner = F.coalesce(F.try_variant_get(item, "$.comments", "array<variant>"), F.array().cast("array<variant>"))
    return F.when(F.try_variant_get(item, "$.comments", "variant").isNull(), F.array(item)).otherwise(inner)


def thread_comments(records: DataFrame) -> DataFrame:
    """Store rows of all comments in ``records``: ``submission_id`` and ``comments``, a variant list of items.

    An item is a comment, or a container with a ``comments`` list of its own. Each
    round opens ``LEVELS_AT_ONCE`` levels of containers in all threads and writes the
    comments as columns; only deeper containers are written as they are, for the next
    round. So the depth need not be known. Empty containers give no rows.
    """
    found, level = None, records.select("submission_id", F.col("comments").alias("items"))
    while True:
        items = F.try_variant_get("items", "$", "array<variant>")
        for _ in range(LEVELS_AT_ONCE):
            items = F.flatten(F.transform(items, _inner_items))
        opened = level.select("submission_id", F.explode(items).alias("item")).withColumn("items", F.try_variant_get("item", "$.comments", "variant"))
        opened = cut_lineage(opened.select(*map(_field, COMMENT_STORE_COLUMNS), "items"), "thread-items", compression="zstd")
        comments = opened.where("items is null").select(*COMMENT_STORE_COLUMNS)
        found = comments if found is None else found.union(comments)
        level = opened.where("items is not null").select("submission_id", "items")
        if level.isEmpty():
            return found


def _field(name: str) -> Column:
    if name == "submission_id":
        return F.col(name)
    if name == "author":
        return author_name(F.try_variant_get("item", "$.author", "variant")).alias(name)
    return F.try_variant_get("item", f"$.{name}", COMMENT_STORE_SCHEMA[name].dataType.simpleString()).alias(name)
