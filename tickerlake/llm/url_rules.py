"""Judging URLs by host-and-path rules with a cascade of Bloom filters.

A Bloom filter never misses a listed key but lets some others through. The
cascade repairs that for every key that can occur: level 1 holds the listed
keys; level 2 holds the unlisted keys of the corpus that level 1 lets through;
level 3 the listed keys that level 2 lets through; and so on until nothing
slips through. The first level that does not hold a key decides, and the answer
is exact for every key of the corpus. The filters travel as constants inside
the plan, so judging a table takes no join and no shuffle.

The first level is sized so that about as many keys slip through as are listed.
The whole cascade then takes some ``1.44 * log2(corpus keys / listed keys) + 4``
bits a listed key: it follows the rule list, hardly the corpus.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.session import cut_lineage
from tickerlake.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Rules for the crawled pages: a host and the start of a path, and what they mean.
PAGE_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]


@dataclass(frozen=True)
class BloomLevel:
    """One filter of a cascade: its bits, packed eight to a byte, and its number of hashes."""

    number: int
    n_bits: int
    n_hashes: int
    bits: bytes = b""

    def positions(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(self.number), F.lit(j)), F.lit(self.n_bits)) for j in range(self.n_hashes)]

    def holds(self, key: Column) -> Column:
        held = F.lit(True)
        for position in self.positions(key):
            byte = F.substring(F.lit(self.bits), (F.floor(position / 8) + 1).cast("int"), F.lit(1))
            held = held & (F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (position % 8).cast("int")) == 1)
        return held


def _level(keys: DataFrame, n_keys: int, number: int, rate: float) -> BloomLevel:
    """A filter of ``keys`` that lets through about ``rate`` of all others."""
    n_hashes = max(1, round(-math.log2(rate)))
    level = BloomLevel(number, max(64, math.ceil(n_keys * n_hashes / math.log(2))), n_hashes)
    position = keys.select(F.explode(F.array(*level.positions(F.col("key")))).alias("position"))
    by_byte = position.groupBy(F.floor(F.col("position") / 8).alias("byte")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1), (F.col("position") % 8).cast("int"))).alias("value")
    )
    bits = bytearray(level.n_bits // 8 + 1)
    for row in by_byte.toLocalIterator():  # at most the filter's own bytes
        bits[row["byte"]] = row["value"]
    return BloomLevel(level.number, level.n_bits, level.n_hashes, bytes(bits))


def build_cascade(keys: DataFrame) -> list[BloomLevel]:
    """Filters that tell the listed keys from all others exactly.

    ``keys`` has one row for each key: ``key`` string, ``listed`` boolean. Keys
    outside this table may be told wrongly. Without listed keys the cascade is
    empty and holds nothing.
    """
    inside, outside = keys.where("listed"), keys.where("not listed")
    sizes = {r["listed"]: r["count"] for r in keys.groupBy("listed").count().collect()}
    n_keys, n_others = sizes.get(True, 0), sizes.get(False, 0)
    levels: list[BloomLevel] = []
    while n_keys:
        rate = min(0.5, n_keys / (n_others or 1)) if not levels else 0.5
        levels.append(_level(inside, n_keys, len(levels), rate))
        slipped = outside.where(levels[-1].holds(F.col("key")))
        inside, outside, n_keys = slipped, inside, slipped.count()
    return levels


def in_cascade(levels: list[BloomLevel], key: Column) -> Column:
    """Whether ``key`` is listed: the first level that does not hold it decides."""
    found = F.lit(len(levels) % 2 == 1)
    for level in reversed(levels):
        found = F.when(~level.holds(key), F.lit(level.number % 2 == 1)).otherwise(found)
    return found


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both empty without ``://`` or for null.

    The host ends at the first ``/``, ``?`` or ``#`` and has A-Z lower-cased; the
    path ends at the first ``?`` or ``#``.
    """
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise(F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def rule_keys(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """Every rule that could fit: the host or a parent domain, and a start of the path."""
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.array_compact(F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in path_lengths]))
    return F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda s: F.concat(d, s))))


def judge_urls(pages: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Each page's host, path, the longest rule that fits it, and allow or block.

    ``rules`` has ``rule`` (host and start of a path, like ``net/fr/``) and
    ``verdict`` (``allow`` or ``block``). A rule fits its host and all subdomains.
    A page that no rule fits is allowed. Repeated rules count once; of one rule
    with both verdicts, block holds. Rules without ``/`` and null rules fit
    nothing. Every page row gives one row, repeated or not; other columns of
    ``pages`` are left out, so their names don't matter.
    """
    host, path = url_parts(F.col(url_column))
    parted = pages.select(F.col(id_column), host.alias("host"), path.alias("path"))
    rules = rules.where("instr(rule, '/') > 0").groupBy("rule").agg(F.max("verdict").alias("verdict"))
    lengths = rules.select((F.length("rule") - F.instr("rule", "/") + 1).alias("n")).distinct().orderBy("n")
    candidates = rule_keys(F.col("host"), F.col("path"), [r["n"] for r in lengths.collect()])  # no more than the longest path has characters

    # The complete key universe: what any page could ask for, and the rules themselves.
    asked = parted.select("host", "path").distinct().select(F.explode(candidates).alias("key"), F.lit(None).cast("string").alias("verdict"))
    universe = asked.union(rules.select("rule", "verdict")).groupBy("key").agg(F.max("verdict").alias("verdict"))
    universe = cut_lineage(universe, "url-keys")
    blocked, allowed = (build_cascade(universe.select("key", F.coalesce(F.col("verdict") == v, F.lit(False)).alias("listed"))) for v in ("block", "allow"))

    fitting = F.filter(candidates, lambda k: in_cascade(blocked, k) | in_cascade(allowed, k))
    longest = F.array_max(F.transform(fitting, lambda k: F.struct(F.length(k).alias("n"), k.alias("rule"))))["rule"]
    judged = parted.withColumn("rule", longest)
    return judged.withColumn("verdict", F.when(F.col("rule").isNotNull() & in_cascade(blocked, F.col("rule")), "block").otherwise("allow"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every crawled page judged by the page rules."""
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")) for rule, verdict in PAGE_RULES])
    return judge_urls(read_table(spark, folder, "pages"), spark.range(1).select(F.inline(rules)))
