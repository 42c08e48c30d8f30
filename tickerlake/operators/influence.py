"""Influence of authors: who gets replies, and from whom.

An author's score is a small fixed part plus a share of the scores of those who reply to
them, split by how often each replies to whom. It is found by repeated joins of the
scores with the reply counts. Scores are first computed without the authors who reply to no
one, and scaled to a sum of 1 at the end. That gives the same result as handing
these authors' scores out evenly, without a global sum in every step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.session import cut_lineage

DAMPING = 0.85
STEPS_PER_WRITE = 4


def linked_replies(comments: DataFrame) -> DataFrame:
    """(giver, author, n): how often one author replied to another; ``comments`` has one row per id.

    Replies to comments that aren't stored, to oneself, and from or to deleted authors don't count.
    """
    known = comments.where(F.col("author") != "[deleted]")
    replies = known.where(F.col("parent_id").startswith("t1_")).select(
        F.expr("substring(parent_id, 4)").alias("id"), F.col("author").alias("giver")
    )
    pairs = replies.join(known.select("id", "author"), "id").where("giver != author")
    return pairs.groupBy("giver", "author").agg(F.count("*").alias("n"))


def author_influence(comments: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """(author, replies, repliers, score) of all authors who gave or received a linked reply; scores sum to 1.

    Steps go on until no score grows by more than ``tolerance`` of itself. As each step adds at most
    ``DAMPING`` times what the last one added, scores then lie within about six times that of the solution.
    """
    links = cut_lineage(linked_replies(comments), "replies")
    given = links.groupBy("giver").agg(F.sum("n").alias("given"))
    shares = links.join(given, "giver").select("giver", "author", (DAMPING * F.col("n") / F.col("given")).alias("share"))
    authors = links.select(F.explode(F.array("giver", "author")).alias("author")).distinct()
    # A link without a share from each author to themselves keeps those in who get no replies, and carries their last score.
    shares = cut_lineage(shares.unionByName(authors.select(F.col("author").alias("giver"), "author", F.lit(0.0).alias("share"))), "shares")
    scores = authors.select("author", F.lit(1.0).alias("score"))
    growth = 1.0
    while growth is not None and growth > tolerance:  # None: no authors at all
        for _ in range(STEPS_PER_WRITE):
            passed = shares.join(scores.select(F.col("author").alias("giver"), "score"), "giver")
            own = F.max(F.when(F.col("giver") == F.col("author"), F.col("score")))
            scores = passed.groupBy("author").agg((1 + F.sum(F.col("share") * F.col("score"))).alias("score"), own.alias("before"))
        scores = cut_lineage(scores, "influence")
        growth = scores.agg(F.max(1 - F.col("before") / F.col("score"))).first()[0]
    total = scores.agg(F.sum("score").alias("total"))
    received = links.groupBy("author").agg(F.sum("n").alias("replies"), F.count("*").alias("repliers"))
    scaled = scores.join(F.broadcast(total)).select("author", (F.col("score") / F.col("total")).alias("score"))
    return scaled.join(received, "author", "left").na.fill(0, ["replies", "repliers"]).select("author", "replies", "repliers", "score")
