"""Landed records in their odder forms: nested JSON, author forms, containers, folder names."""

import glob
import json
import os

from pyspark.sql import functions as F

from tickerlake.operators.clean import encode_json_once
from tickerlake.operators.threads import author_name, thread_comments
from tickerlake.plans import storage
from tickerlake.session import shared_dir


def pairs(text):
    """A JSON value with repeated keys and exact numbers kept."""
    return json.loads(text, object_pairs_hook=list, parse_float=str, parse_int=str)


def test_nested_json_keeps_its_value(spark):
    once = ['{"a":1,"a":2}', "[" + "9" * 42 + "]", '{"x":1e400}', '{"x":0.10000000000000000001}', '[{"b": [1, "two, \\"2\\""]}]', " [ ] ", "{}"]
    table = spark.createDataFrame([(t, t) for t in once] + [(t, json.dumps(t)) for t in once], "once string, given string")
    for row in table.select("once", encode_json_once(F.col("given")).alias("nested")).collect():
        assert pairs(row["nested"]) == pairs(row["once"])
    bad = spark.createDataFrame([(None,), ("{",), ('{"a":1} x',), ("",)], "given string")
    assert [r[0] for r in bad.select(encode_json_once(F.col("given"))).collect()] == [None] * 4


def test_author_forms(spark):
    # Authors made up for this test.
    given = {'"ann"': "ann", '{"name":"ann","id":5}': "ann", '"{\\"name\\":\\"x\\"}"': '{"name":"x"}', "null": None, '{"id":5}': None, '"[deleted]"': "[deleted]"}
    table = spark.createDataFrame([(t,) for t in given] + [(None,)], "text string").select("text", author_name(F.parse_json("text")).alias("name"))
    assert {r["text"]: r["name"] for r in table.collect()} == given | {None: None}


def test_containers_of_any_depth(spark):
    # Comments made up for this test.
    comment = lambda i: {"id": i, "created_utc": 7, "body": f"text \u00e9 {i}", "author": {"name": i}}
    deep = {"comments": [comment("d")]}
    for _ in range(5):
        deep = {"comments": [deep, {"comments": []}]}
    rows = [("t", json.dumps([comment("a"), {"comments": [comment("b")]}, deep])), ("u", "[]"), ("v", None), (None, json.dumps([comment("c")]))]
    records = spark.createDataFrame(rows, "submission_id string, text string").select("submission_id", F.parse_json("text").alias("comments"))
    got = sorted((r["id"], r["submission_id"], r["author"], r["body"]) for r in thread_comments(records).collect())
    assert got == [(i, t, i, f"text \u00e9 {i}") for i, t in (("a", "t"), ("b", "t"), ("c", None), ("d", "t"))]
    assert thread_comments(records.limit(0)).count() == 0


def test_nested_comments_are_not_written_for_each_container_around_them(spark):
    # Comments made up for this test, each four containers deep.
    nested = [{"id": f"c{n}", "body": "text"} for n in range(3)]
    for _ in range(4):
        nested = [{"comments": nested}]
    records = spark.createDataFrame([("t", json.dumps(nested))], "submission_id string, text string").select("submission_id", F.parse_json("text").alias("comments"))
    written = lambda: len(glob.glob(f"{shared_dir(spark).removeprefix('file:')}/tickerlake/thread-items-*"))
    before = written()
    assert sorted(r["id"] for r in thread_comments(records).collect()) == ["c0", "c1", "c2"]
    assert written() == before + 1


def test_loading_again_logs_no_growth(spark, scratch):
    # Comments made up for this test.
    rows = spark.createDataFrame([(86400 * i, f"c{i}", "t3_x") for i in range(5)] + [(None, "c9", "t3_x")], "created_utc long, id string, link_id string")
    for load in ("first", "again"):
        storage.load_and_log(spark, rows, f"{scratch}/store", f"{scratch}/log", load)
    log = sorted(tuple(r) for r in storage.read_load_log(spark, f"{scratch}/log").collect())
    assert log == [("again", 6, 1, 5, 5, 0.0), ("first", 6, 1, 0, 5, None)]
