"""sequence_number equals row_number() and spreads a hot group over several tasks."""

from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from tickerlake.operators.audit import batch_comment_ids
from tickerlake.operators.ordering import sequence_number


def _skewed(spark):
    # One hot group with most rows, a few small groups and a NULL group.
    hot = spark.range(0, 5000).select(F.lit("hot").alias("g"), F.format_string("%06d", "id").alias("k"))
    small = spark.range(0, 60).select(F.format_string("g%02d", F.col("id") % 7).alias("g"), F.format_string("%06d", "id").alias("k"))
    nulls = spark.createDataFrame([(None, "b"), (None, "a")], "g string, k string")
    return hot.unionByName(small).unionByName(nulls).repartition(13)


def test_grouped_numbers_equal_row_number(spark):
    df = _skewed(spark)
    got = sequence_number(df, ["k"], ["g"], "n")
    expected = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy("k")))
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, expected.collect()))


def test_global_numbers_equal_row_number(spark):
    df = _skewed(spark)
    got = sequence_number(df, [F.col("g").desc_nulls_last(), F.col("k").asc()], name="n")
    expected = df.withColumn("n", F.row_number().over(Window.orderBy(F.col("g").desc_nulls_last(), F.col("k").asc())))
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, expected.collect()))
    assert sorted(r.n for r in got.collect()) == list(range(1, df.count() + 1))


def test_hot_group_is_split_over_tasks(spark):
    # Tiny test data would otherwise be merged into one task by adaptive execution.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = _skewed(spark)
        tagged = sequence_number(df, ["k"], ["g"], "n").where(F.col("g") == "hot")
        spread = tagged.select(F.spark_partition_id().alias("p")).distinct().count()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert spread > 1


def test_batches_of_a_hot_thread(spark):
    listed = spark.range(0, 801).select(F.lit("t").alias("submission_id"), F.format_string("c%04d", "id").alias("comment_id"))
    listed = listed.unionByName(spark.createDataFrame([("u", "x")], "submission_id string, comment_id string")).repartition(5)
    threads = spark.createDataFrame([("t",), ("u",), ("none",)], "submission_id string")
    rows = {(r.submission_id, r.batch_no): (r.ids, r.n_ids) for r in batch_comment_ids(listed, threads, 400).collect()}
    assert sorted(rows) == [("t", 0), ("t", 1), ("t", 2), ("u", 0)]
    assert rows[("t", 0)][0].split(",") == [f"c{i:04d}" for i in range(400)]
    assert rows[("t", 2)] == ("c0800", 1)
    assert rows[("u", 0)] == ("x", 1)
