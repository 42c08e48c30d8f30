"""URL verdicts against a plain loop over the rules."""

import os

from pyspark.sql import functions as F

from tickerlake.llm import url_rules
from tickerlake.tables import read_table


def judged_plainly(url, rules):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if c.isascii() else c for c in rest[:cut])
    path = rest[cut:].split("?")[0].split("#")[0]
    fitting = []
    for rule, verdict in rules:
        domain, slash, start = (rule or "").partition("/")
        if slash and (host == domain or host.endswith("." + domain)) and path.startswith("/" + start):
            fitting.append((len(rule), rule, verdict))
    _, rule, verdict = max(fitting, default=(0, None, "allow"))
    return host, path, rule, verdict


def check(pages, rules, spark):
    table = spark.createDataFrame(rules, "rule string, verdict string")
    got = url_rules.judge_urls(pages, table).collect()
    urls = {r["page_id"]: r["url"] for r in pages.collect()}
    assert len(got) == pages.count()
    for r in got:
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == judged_plainly(urls[r["page_id"]], rules), urls[r["page_id"]]


def test_odd_urls(spark):
    urls = [
        None, "", "no scheme", "https://", "http://EXAMPLE.com", "http://example.com/", "http://example.com/en", "http://example.com/en/",
        "https://WWW.Example.com/en/x?y#z", "https://notexample.com/en/", "https://a.b.example.com/en/x", "http://x.net?/fr/", "http://x.net/fr/#a",
        "http://net/es/", "http://x.net//fr/", "a://b://net/fr/", "http://É.com/en/\nq", "http://x.com/" + "en/" * 2000,
    ]
    pages = spark.createDataFrame([(i, u, "taken", "taken") for i, u in enumerate(urls)], "page_id long, url string, host string, rule string")
    check(pages, url_rules.PAGE_RULES, spark)


def test_many_rules_are_told_apart_exactly(spark):
    rules = [(f"h{i}.example.org/{'a/' * (i % 3)}", ("allow", "block")[i % 2]) for i in range(0, 300, 3)]
    pages = spark.range(3000).select(
        F.col("id").alias("page_id"), F.format_string("http://w%d.h%d.example.org/a/a/%d", F.col("id") % 7, F.col("id") % 300, "id").alias("url")
    )
    check(pages, rules, spark)


def test_no_pages_and_no_rules(spark):
    none = spark.createDataFrame([], "page_id long, url string")
    rules = spark.createDataFrame(url_rules.PAGE_RULES, "rule string, verdict string")
    assert url_rules.judge_urls(none, rules).count() == 0
    one = spark.createDataFrame([(1, "http://x.com/")], "page_id long, url string")
    assert url_rules.judge_urls(one, rules.limit(0)).collect()[0]["verdict"] == "allow"


def test_all_pages(spark, data_dir):
    check(read_table(spark, os.path.join(data_dir, "sf0.01"), "pages"), url_rules.PAGE_RULES, spark)
