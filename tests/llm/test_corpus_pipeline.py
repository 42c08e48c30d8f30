"""The pipeline's stages keep clean documents and what each decides takes effect."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from tickerlake.session import new_work_dir
from tickerlake.tables import read_table


def test_stages(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = read_table(spark, folder, "documents")
    labels = {r["doc_id"]: r["quality"] for r in read_table(spark, folder, "labels").collect()}
    good = corpus_pipeline.drop_poor_texts(spark, docs, folder)
    kept = {r["doc_id"] for r in good.collect()}
    assert {i for i, q in labels.items() if q == 1} - kept == set() and good.schema == docs.schema
    single = corpus_pipeline.drop_near_copies(spark, good, folder)
    assert single.columns == docs.columns and single.count() == single.select("text").distinct().count() <= good.count()
    cut = corpus_pipeline.drop_shared_passages(spark, single, folder)
    assert cut.columns == docs.columns and cut.count() == single.count()
    assert cut.where("n_chars != length(text)").count() == 0
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()} <= {r["doc_id"] for r in single.collect()}


def test_near_copies_without_id(spark):
    texts = [(None, "one two three four five"), (4, "One two  three four five"), (3, "one two three four five"), (None, "six seven eight nine ten"), (None, "Six seven eight  nine ten"), (None, "red green blue white black"), (3, "north south east west centre")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    kept = [(r["doc_id"], r["text"].lower().split()[0]) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    assert sorted(kept, key=str) == [(3, "north"), (3, "one"), (None, "red"), (None, "six")]


def test_rows_without_id_or_text(spark, data_dir):
    docs = spark.createDataFrame([(1, "one two three four five", "en", "a", 23), (1, "one two three four five", "en", "a", 23), (None, None, None, None, None)], "doc_id long, text string, lang string, source string, n_chars long")
    assert corpus_pipeline.drop_near_copies(spark, docs, "").count() == 2
    assert corpus_pipeline.drop_shared_passages(spark, docs, "").count() == 3
    assert corpus_pipeline.drop_near_copies(spark, docs.limit(0), "").count() == 0


def test_clashing_column_names_and_empty_tables(spark, data_dir):
    names = ("row_id", "number", "row", "component_id", "n_words", "spans", "score", "at", "key")
    docs = spark.createDataFrame([(1, "one two three four five"), (2, "one two three four five"), (3, "red green blue white black")], "doc_id long, text string")
    for name in names:
        docs = docs.withColumn(name, F.concat(F.lit(name), F.col("doc_id").cast("string")))
    for stage in (corpus_pipeline.drop_near_copies, corpus_pipeline.drop_shared_passages):
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        assert all(r[name] == f"{name}{r['doc_id']}" for r in kept.collect() for name in names)
    folder = new_work_dir(spark, "empty")
    for table in ("documents", "labels"):
        read_table(spark, os.path.join(data_dir, "sf0.001"), table).limit(0).write.parquet(f"{folder}/{table}.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
