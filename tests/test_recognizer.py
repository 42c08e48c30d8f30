"""The symbol recognizer on small texts and on held-out comments."""

import os

from pyspark.sql import functions as F

from tickerlake.operators import recognizer
from tickerlake.operators.mentions import ticker_spans
from tickerlake.plans import mentions

LABELLED = "comment_id string, text string, spans array<struct<start:int,end:int,label:string>>"


def test_learned_words_and_shapes(spark):
    rows = [  # made up for the test
        ("1", "buy QRKT NOW", [(4, 8, "TKR")]),
        ("2", "QRKT or VLTA, said the CEO", [(0, 4, "TKR")]),
        ("3", "$VLTA and VLTA", [(1, 5, "TKR"), (10, 14, "TKR")]),
        ("4", "", []),
    ]
    model = recognizer.learn(spark.createDataFrame(rows, LABELLED))
    texts = [("a", "\U0001f600 QRKT NOW qrkt QRKTX (QRKT)"), ("b", "NEBU stands alone, THE doesn't count"), ("c", "only $VLTA"), ("d", ""), ("e", "NOW")]
    got = recognizer.recognize(spark.createDataFrame(texts, "comment_id string, text string"), model)
    spans = {r["comment_id"]: [(s["start"], s["end"]) for s in r["spans"]] for r in got.collect()}
    assert spans == {"a": [(2, 6), (23, 27)], "b": [(0, 4)], "c": [], "d": [], "e": []}


def test_untrained_recognizer_marks_nothing(spark):
    model = recognizer.learn(spark.createDataFrame([], LABELLED))
    assert [r["spans"] for r in recognizer.recognize(spark.createDataFrame([("a", "QRKT")], "comment_id string, text string"), model).collect()] == [[]]


def test_held_out_comments(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.01")
    labelled = ticker_spans(mentions._span_comments(spark, folder), mentions._symbols(spark, folder))
    marked = mentions.train_symbol_recognizer(spark, labelled, scratch)
    held_out = mentions.train_test_split(spark, folder).where("split = 'test'").join(labelled, "comment_id")
    assert marked.count() == held_out.count() == marked.select("comment_id").distinct().count()
    report = spark.read.parquet(f"{scratch}/accuracy").first()
    assert report["true"] == held_out.agg(F.sum(F.size("spans"))).first()[0] >= 500
    assert report["precision"] >= 0.9 and report["recall"] >= 0.9, report
