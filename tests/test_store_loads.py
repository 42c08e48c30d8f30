"""Loading twice, after a crash, or from nothing leaves the store right and reads only touched days."""

import datetime as dt
import glob
import os
import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.compare import rows_of_spark
from tickerlake.operators.audit import slug_date
from tickerlake.operators.clean import store_comments
from tickerlake.plans import forum, storage
from tickerlake.plans.mentions import stored_comment_ids, update_analytics_table
from tickerlake.session import cut_lineage, shared_dir
from tickerlake.sources.store import DayTable, append_new_keys, insert_ignore, merge_days
from tickerlake.streaming.ingest import start_live_ingest, store_batch
from tickerlake.tables import read_table


def files_by_day(store):
    return {d: sorted(os.listdir(d)) for d in glob.glob(f"{store}/date=*")}


def test_second_load_appends_nothing_even_without_success_marker(spark, data_dir, scratch):
    raw = read_table(spark, os.path.join(data_dir, "sf0.001"), "raw_submissions")
    once = storage.update_submissions_store(spark, raw, f"{scratch}/s", f"{scratch}/v").count()
    os.remove(f"{scratch}/s/_SUCCESS")
    again = storage.update_submissions_store(spark, raw, f"{scratch}/s", f"{scratch}/v")
    assert again.count() == once == again.select("created_utc", "id").distinct().count()


def test_only_touched_days_are_read_and_rewritten(spark, data_dir, scratch):
    raw = read_table(spark, os.path.join(data_dir, "sf0.001"), "raw_submissions")
    storage.update_submissions_store(spark, raw, f"{scratch}/s", f"{scratch}/v")
    before = files_by_day(f"{scratch}/v")
    day = sorted(before)[3].rsplit("=", 1)[1]
    storage.update_submissions_store(spark, raw, f"{scratch}/s", f"{scratch}/v", day, day)
    after = files_by_day(f"{scratch}/v")
    assert {os.path.basename(d) for d in before if before[d] != after[d]} == {f"date={day}"}


def test_stored_keys_are_found_by_a_partition_filter(spark, scratch, capsys):
    rows = [(dt.date(2021, 7, d), d) for d in range(1, 9)]
    append_new_keys(spark, f"{scratch}/c", spark.createDataFrame(rows, "date date, id int"), ["id"], "date")
    _, touched = append_new_keys(spark, f"{scratch}/c", spark.createDataFrame(rows[:2], "date date, id int"), ["id"], "date")
    touched.explain("formatted")
    filters = [line for line in capsys.readouterr().out.splitlines() if "PartitionFilters" in line]
    assert "2021-07-01" in filters[0] and "2021-07-03" not in filters[0] and touched.count() == 2


def test_first_load_without_rows_gives_an_empty_store(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    tables = [read_table(spark, folder, t) for t in ("raw_submissions", "raw_comments")]
    assert storage.update_comments_store(spark, *tables, f"{scratch}/c", f"{scratch}/v", "1999-01-01", "1999-01-02").count() == 0


def test_copy_in_a_thread_of_the_range_is_kept(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    submissions, comments = (read_table(spark, folder, t) for t in ("raw_submissions", "raw_comments"))
    thread = submissions.where("created_utc is not null and id is not null").first()
    day = dt.datetime.fromtimestamp(thread["created_utc"], dt.timezone.utc).date()
    row = comments.where("created_utc is not null and id is not null").limit(1).drop("submission_id", "retrieved_on")
    copies = row.join(spark.createDataFrame([("elsewhere", 1), (thread["id"], 2)], "submission_id string, retrieved_on long")).select(comments.columns)
    got = storage.update_comments_store(spark, submissions, copies, f"{scratch}/c", f"{scratch}/v", day, day).collect()
    assert [r["submission_id"] for r in got] == [thread["id"]]


@pytest.mark.parametrize("link,day", [("a/x_june_02_2021/", dt.date(2021, 6, 2)), ("a/x_june_2_2021/", dt.date(2021, 6, 2)), ("a/x_june_002_2021/", None), ("nothing", None), (None, None)])
def test_days_in_links(spark, link, day):
    assert spark.createDataFrame([(link,)], "link string").select(slug_date("link")).first()[0] == day


def test_a_batch_of_one_day_writes_one_day(spark, scratch):
    # Comments made up for this test.
    table, day = DayTable(spark, f"{scratch}/store"), 86400
    rows = lambda *given: spark.createDataFrame([(t, i, b) for t, i, b in given], "created_utc long, id string, body string")
    table.commit(rows((0, "a", "old"), (day, "b", "old"), (2 * day, "c", "old")))
    before = dict(table.folders())
    merge_days(table, rows((day, "b", "new"), (day + 1, "d", "new")), ["created_utc", "id"])
    after = dict(table.folders())
    assert {d for d in after if after[d] != before[d]} == {"1970-01-02"}
    earlier = spark.read.parquet(*before.values())
    assert {r["body"] for r in earlier.collect()} == {"old"}  # readers of the version before are not disturbed
    insert_ignore(table, rows((0, "a", "new"), (0, "e", "new")), ["created_utc", "id"])
    assert sorted((r["id"], r["body"]) for r in table.read().collect()) == [("a", "old"), ("b", "new"), ("c", "old"), ("d", "new"), ("e", "new")]
    assert [d for d, _ in table.folders()] == ["1970-01-01", "1970-01-01", "1970-01-02", "1970-01-03"]
    version = table.current_version()
    assert insert_ignore(table, rows((0, "a", "x")), ["created_utc", "id"]) == version == merge_days(table, rows().limit(0), ["created_utc", "id"])


def test_a_failed_write_is_not_seen(spark, scratch):
    table = DayTable(spark, f"{scratch}/store")
    table.commit(spark.createDataFrame([(0, "a")], "created_utc long, id string"))
    broken = spark.createDataFrame([(0, "b"), (86400, "c")], "created_utc long, id string").withColumn("id", F.when(F.col("id") == "c", F.raise_error(F.lit("lost"))).otherwise(F.col("id")))
    with pytest.raises(Exception, match="lost"):
        table.commit(broken, replace=True)
    assert [r["id"] for r in table.read().collect()] == ["a"]


def analytics(spark, data_dir, table, raw):
    symbols, tags = spark.createDataFrame([("GME",)], "ticker string"), read_table(spark, os.path.join(data_dir, "odd"), "token_tags")
    return sorted(update_analytics_table(spark, raw, symbols, tags, table).collect(), key=str)


def test_analytics_loaded_in_parts_equal_one_load(spark, data_dir, scratch):
    raw = read_table(spark, os.path.join(data_dir, "odd"), "raw_comments").where("id is not null")
    early = raw.where(F.pmod(F.xxhash64("id"), F.lit(3)) == 0)
    whole = analytics(spark, data_dir, f"{scratch}/whole", raw)
    part = analytics(spark, data_dir, f"{scratch}/parts", early)
    assert 0 < len(part) < len(whole) == len(analytics(spark, data_dir, f"{scratch}/whole", raw))
    # The second load finds ids that the first one did not get to record.
    os.rename(f"{scratch}/parts-ids", f"{scratch}/lost-ids")
    assert analytics(spark, data_dir, f"{scratch}/parts", raw) == whole


def test_stored_comment_ids_are_not_shuffled(spark, data_dir, scratch, capsys):
    raw = read_table(spark, os.path.join(data_dir, "odd"), "raw_comments")
    analytics(spark, data_dir, f"{scratch}/t", raw)
    ids = stored_comment_ids(spark, f"{scratch}/t").hint("merge")
    raw.select(F.col("id").alias("comment_id")).join(ids, "comment_id", "left_anti").explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in plan


@pytest.mark.parametrize("batches", [1, 3])
def test_merged_comment_view_equals_a_full_rebuild(spark, data_dir, scratch, batches):
    folder = os.path.join(data_dir, "odd")
    raw = read_table(spark, folder, "raw_comments")
    for n in [*range(batches), 0]:  # the first batch comes again
        storage.merge_comment_status(spark, raw.where(F.pmod(F.xxhash64("id", "retrieved_on"), F.lit(batches)) == n), f"{scratch}/view")
    storage.merge_comment_status(spark, raw.limit(0), f"{scratch}/view")
    merged, rebuilt = storage.read_comment_status(spark, f"{scratch}/view"), forum.submission_comments_status(spark, folder)
    assert rows_of_spark(merged) == rows_of_spark(rebuilt.select(merged.columns))


def copies_of_batches(spark):
    return len(glob.glob(f"{shared_dir(spark).removeprefix('file:')}/tickerlake/batch-*"))


def test_reloaded_dumps_are_not_copied_again(spark, data_dir, scratch):
    raw, before = read_table(spark, os.path.join(data_dir, "odd"), "raw_comments"), copies_of_batches(spark)
    for load in ("first", "second"):
        stored = storage.load_and_log(spark, raw, f"{scratch}/c", f"{scratch}/log", load)
    assert copies_of_batches(spark) == before
    assert rows_of_spark(stored) == rows_of_spark(storage.conformed_batch(raw).drop("date"))
    assert {r["load"]: r["growth"] for r in storage.read_load_log(spark, f"{scratch}/log").collect()} == {"first": None, "second": 0.0}


def test_arriving_comments_are_copied_once_and_stored_ones_stay(spark, data_dir, scratch):
    raw, before = read_table(spark, os.path.join(data_dir, "sf0.001"), "raw_comments"), copies_of_batches(spark)
    for part, body in ((raw.where("created_utc % 2 = 0"), "first"), (raw, "second")):
        part.withColumn("body", F.lit(body)).write.json(f"{scratch}/landing/{body}")
        start_live_ingest(spark, f"{scratch}/landing/*", f"{scratch}/c", f"{scratch}/checkpoint", f"{scratch}/rejected").awaitTermination()
    assert copies_of_batches(spark) == before
    stored = spark.read.parquet(f"{scratch}/c")
    assert stored.where("(created_utc % 2 = 0) <> (body = 'first')").isEmpty()
    assert stored.count() == storage.conformed_batch(raw).count()


@pytest.mark.parametrize("most_broadcast", [0, 1_000_000])
def test_comments_are_shuffled_once_into_the_store(spark, scratch, monkeypatch, capsys, most_broadcast):
    monkeypatch.setattr("tickerlake.sources.store.MAX_BROADCAST_ROWS", most_broadcast, raising=False)
    write = DataFrameWriter.parquet

    def explained(writer, path, *args, **options):
        if path == f"{scratch}/c":
            writer._df.explain()
        return write(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", explained)
    # Comments made up for this test: 150 keys on 18 days, copies with and without a retrieval time.
    key, retrieved = F.col("id") % 150, F.when(F.col("id") % 4 > 0, F.col("id") % 7)
    made = spark.range(600).select((key * 10_000).alias("created_utc"), retrieved.alias("retrieved_on"), F.concat(F.lit("c"), key).alias("id"), F.col("id").cast("string").alias("author"))
    rows = storage.keyed_rows(store_comments(made))
    for part, body in ((rows.where("created_utc % 2 = 0"), "first"), (rows, "second")):
        store_batch(spark, cut_lineage(part.withColumn("body", F.lit(body)), "landed"), f"{scratch}/c")
        plan = capsys.readouterr().out
        assert len(re.findall(r"(?<!Broadcast)Exchange |RebalancePartitions", plan)) == 1, plan
    expected = storage.one_per_comment_key(rows.withColumn("body", F.when(F.col("created_utc") % 2 == 0, "first").otherwise("second")))
    assert rows_of_spark(spark.read.parquet(f"{scratch}/c").select(expected.columns)) == rows_of_spark(expected)
