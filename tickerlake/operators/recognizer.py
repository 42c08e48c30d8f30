"""Recognizing stock symbols in text by what labelled texts teach, without a list of symbols.

Candidates are the words in capitals. For each, the recognizer keeps how often labelled
texts mark it, apart for texts where it also stands between spaces and those where
it is only glued to other signs, as in ``$QRKT``. For a word never seen it takes
the share of symbols among the known words of its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.operators.lookup import bounded_broadcast
from tickerlake.operators.mentions import word_spans

CAPITAL_WORD = r"(?<![\p{L}\p{N}])[\p{Lu}\p{N}]*\p{Lu}[\p{Lu}\p{N}]*(?![\p{L}\p{N}])"
MODEL_COLUMNS = ("word", "length", "alone", "share")


def _capital_words() -> Column:
    """Structs of ``alone`` and ``words``: the distinct words of ``text`` that stand between spaces somewhere, and the others."""
    words = F.regexp_extract_all("text", F.lit(CAPITAL_WORD), F.lit(0))
    standing = F.transform(F.split("text", " "), F.upper)
    return F.array(
        F.struct(F.lit(True).alias("alone"), F.array_intersect(words, standing).alias("words")),
        F.struct(F.lit(False).alias("alone"), F.array_except(words, standing).alias("words")),
    )


def learn(labels: DataFrame) -> DataFrame:
    """The recognizer as a table, from labelled texts (``text``, ``spans``).

    It has one row for each known ``word`` and ``alone``, and one without a word for each ``length`` and ``alone``.
    """
    named = F.transform("spans", lambda s: F.substring("text", s["start"] + 1, s["end"] - s["start"]))
    groups = labels.select(named.alias("named"), F.inline(_capital_words()))
    marks = F.array(
        F.struct(F.lit(1).alias("marked"), F.array_intersect("words", "named").alias("words")),
        F.struct(F.lit(0).alias("marked"), F.array_except("words", "named").alias("words")),
    )
    seen = groups.select("alone", F.inline(marks)).select("alone", "marked", F.explode("words").alias("word"))
    known = seen.groupBy("word", "alone").agg(F.avg("marked").alias("share")).withColumn("length", F.char_length("word"))
    unseen = known.groupBy("length", "alone").agg(F.avg("share").alias("share")).withColumn("word", F.lit(None).cast("string"))
    return known.select(*MODEL_COLUMNS).unionByName(unseen.select(*MODEL_COLUMNS))


def recognize(texts: DataFrame, model: DataFrame) -> DataFrame:
    """(comment_id, text, spans) of ``texts`` (comment_id, text), with the words that are likelier a symbol than not."""
    found = texts.select("comment_id", "text", F.inline(_capital_words())).select("comment_id", "text", "alone", F.explode("words").alias("word"))
    known = model.where("word is not null").select("word", "alone", "share")
    by_length = model.where("word is null").select("length", "alone", F.col("share").alias("usual"))
    judged = (
        found.withColumn("length", F.char_length("word"))
        .join(bounded_broadcast(known), ["word", "alone"], "left")
        .join(bounded_broadcast(by_length), ["length", "alone"], "left")
    )
    return word_spans(texts, judged.where(F.coalesce("share", "usual") >= 0.5).select("comment_id", "text", F.col("word").alias("ticker")))


def span_accuracy(found: DataFrame, true: DataFrame) -> DataFrame:
    """One row: the spans ``found`` and ``true``, how many are ``right``, and the shares ``precision`` and ``recall``."""
    both = found.select("comment_id", F.col("spans").alias("found")).join(true.select("comment_id", F.col("spans").alias("true")), "comment_id")
    counts = both.agg(
        F.sum(F.size("found")).alias("found"), F.sum(F.size("true")).alias("true"), F.sum(F.size(F.array_intersect("found", "true"))).alias("right")
    )
    return counts.select("*", F.try_divide("right", "found").alias("precision"), F.try_divide("right", "true").alias("recall"))
