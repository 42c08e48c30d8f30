"""Reply trees of comments, followed to any depth.

Every comment points to its parent. In each round a comment takes over the pointer
of the one it points to, which doubles the distance covered, so a chain of n replies
takes about log2(n) joins. Comments that have reached their root rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.columns import after_first_underscore
from tickerlake.session import cut_lineage


def conversation_roots(replies: DataFrame) -> DataFrame:
    """(id, root_id, level) of comments that a root starts, whose own level is 0.

    ``replies`` has one row per ``id``, with its ``parent`` or NULL. A comment whose
    parent is not among them is a root. Comments in a circle, or below one, have none.
    """
    stored = replies.select(F.col("id").alias("parent"), F.lit(True).alias("stored"))
    linked = replies.select("id", "parent").join(stored, "parent", "left")
    state = linked.select(
        "id",
        F.when(F.col("stored"), F.col("parent")).otherwise(F.col("id")).alias("up"),
        F.when(F.col("stored"), 1).otherwise(0).cast("bigint").alias("level"),
        F.col("stored").isNull().alias("at_root"),
    )
    waiting = None
    while True:
        state = cut_lineage(state, "conversations")
        left = state.where(~F.col("at_root")).count()
        # Were any comment still on its way, one nearer to the root would have arrived in this round.
        if left in (0, waiting):
            return state.where("at_root").select("id", F.col("up").alias("root_id"), "level")
        waiting = left
        ahead = state.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("level").alias("more"), F.col("at_root").alias("arrived"))
        moved = state.where(~F.col("at_root")).drop("at_root").join(ahead, "up")
        state = state.where("at_root").unionByName(
            moved.select("id", F.col("next").alias("up"), (F.col("level") + F.col("more")).alias("level"), F.col("arrived").alias("at_root"))
        )


def conversation_trees(comments: DataFrame) -> DataFrame:
    """Per conversation: the comment that starts it, its thread, and its comments, depth and distinct authors.

    An id with several rows takes its smallest parent and link; authors count over all rows.
    """
    parent = F.when(F.col("parent_id").startswith("t1_"), F.substring("parent_id", 4, 2147483647))
    keyed = comments.where(F.col("id").isNotNull())
    one_per_id = keyed.groupBy("id").agg(F.min("parent_id").alias("parent_id"), F.min("link_id").alias("link_id"))
    placed = conversation_roots(one_per_id.select("id", parent.alias("parent")))
    sizes = placed.groupBy("root_id").agg(F.count("*").alias("comments"), (F.max("level") + 1).cast("int").alias("depth"))
    known = keyed.where(F.col("author") != "[deleted]").select("id", "author").distinct()
    authors = known.join(placed, "id").select("root_id", "author").distinct().groupBy("root_id").agg(F.count("*").alias("authors"))
    threads = one_per_id.select(F.col("id").alias("root_id"), after_first_underscore("link_id").alias("submission_id"))
    return (
        sizes.join(threads, "root_id")
        .join(authors, "root_id", "left")
        .select("root_id", "submission_id", "comments", "depth", F.coalesce("authors", F.lit(0).cast("bigint")).alias("authors"))
    )
