"""URL filters: which entry of a list fits an address, from a cascade of Bloom filters.

A Bloom filter never misses a listed key but also passes some that are not listed.
So a second filter holds those, a third the listed keys that the second passes, and
so on until nothing is left to correct. For keys that the cascade was built over,
here all that the corpus has, the answer is exact: the first filter that does not
pass a key decides. The filters reach the rows as scalar subqueries, so the table of
pages is never joined or shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrank.llm.stored import passing_tables, stored

PART_KEYS = 20_000_000  # a cascade holds about 2 bytes a listed key; longer lists are applied part by part
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Addresses for all subdomains of a host below a path; the longest that fits an address decides.
RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]

# Words of host names that stand for advertising, gambling, adult or fake offers.
UNWANTED = ("ads", "adult", "bet", "bets", "casino", "escort", "gambling", "lottery", "pills", "poker", "porn", "sex",
            "slots", "spam", "tracker", "viagra", "warez", "xxx")


@dataclass
class Filter:
    """One Bloom filter: a table of one row with its bits as `words`, their number, and the hashes of a key."""

    table: DataFrame
    bits: int
    hashes: int
    seed: int

    def places(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(F.lit(self.seed + i), key), F.lit(self.bits)) for i in range(self.hashes)]

    def passes(self, key: Column) -> Column:
        words, found = self.table.scalar(), F.lit(True)
        for place in self.places(key):
            found &= F.bit_get(F.get(words, F.shiftright(place, 6).cast("int")), place.bitwiseAND(63).cast("int")) == 1
        return found


def bloom_filter(keys: DataFrame, count: int, hashes: int, seed: int) -> Filter:
    """A filter of the `count` distinct values of `key`, with `hashes` hashes a key; half of its bits are set."""
    made = Filter(keys, 64 * math.ceil(count * hashes / math.log(2) / 64), hashes, seed)
    place = F.explode(F.array(*made.places(F.col("key")))).alias("place")
    words = keys.select(place).selectExpr("shiftright(place, 6) as word", "shiftleft(1L, cast(place & 63 as int)) as bits")
    gaps = keys.sparkSession.range(made.bits // 64).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
    words = words.union(gaps).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    row = words.agg(F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"].alias("words"))
    made.table = stored(row, "filter")
    return made


@dataclass
class Cascade:
    """Filters of listed keys and, in turn, of those that the one before passes wrongly."""

    filters: list[Filter]

    def lists(self, key: Column) -> Column:
        """Whether a key is listed; exact for every key that the cascade was built over."""
        found = F.lit(len(self.filters) % 2 == 1)
        for i, step in reversed(list(enumerate(self.filters))):
            found = F.when(step.passes(key), found).otherwise(F.lit(i % 2 == 1))
        return found


def cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """A cascade of the `key`s in `listed` over those in `universe`; null and repeated keys count for nothing."""
    filters = []
    with passing_tables(listed.sparkSession) as store:
        universe = universe.select("key").where("key is not null").distinct()
        inside = store(universe.join(listed.select("key").distinct(), "key", "left_semi"), "listed")
        outside = store(universe.join(inside, "key", "left_anti"), "unlisted")
        left, others = inside.count(), outside.count()
        while left:
            hashes = 4 if filters else max(1, round(math.log2(1 + others / left)))
            filters.append(bloom_filter(inside, left, hashes, 1000 * len(filters)))
            wrong = store(outside.where(filters[-1].passes(F.col("key"))), "wrong")
            inside, outside, left = wrong, inside, wrong.count()
    return Cascade(filters)


def _slashes(path: Column) -> Column:
    return F.length(path) - F.length(F.replace(path, F.lit("/"), F.lit("")))


def keys_of(host: Column, path: Column, depths: list[tuple[int, int]]) -> list[Column]:
    """The host's last labels and the path up to a slash, for each (labels, slashes); null where there are fewer."""
    return [F.when((_labels(host) >= labels) & (_slashes(path) >= slashes),
                   F.concat(F.substring_index(host, ".", -labels), F.substring_index(path, "/", slashes), F.lit("/")))
            for labels, slashes in depths]


def _labels(host: Column) -> Column:
    return F.length(host) - F.length(F.replace(host, F.lit("."), F.lit(""))) + 1


def with_address(pages: DataFrame) -> DataFrame:
    """`pages` with `host` (A-Z in lower case) and `path` of `url`; both are empty where it is null or has no `://`."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract("url", parts, 1), CAPITALS, SMALL)
    return pages.withColumns({"host": F.coalesce(host, F.lit("")),
                              "path": F.coalesce(F.regexp_extract("url", parts, 2), F.lit(""))})


def fitting_entry(pages: DataFrame, entries: DataFrame, out: str) -> DataFrame:
    """`pages` with the longest `key` of `entries` that fits `host` and `path`, as column `out`; null if none does.

    A key is a host and a path that ends in a slash, as `example.org/` or `org/news/`.
    It fits its host and all subdomains, for paths that start with its own. The work
    per page grows with the number of different depths in `entries`, not with its length.
    Other columns of `pages` stay; one named `out` gives way.
    """
    path = F.expr("substring(key, instr(key, '/'))")
    entries = entries.select("key").where("key like '%/'").distinct()
    depths = entries.select(_labels(F.substring_index("key", "/", 1)).alias("labels"), _slashes(path).alias("slashes"))
    depths = [tuple(r) for r in depths.distinct().orderBy("labels", "slashes").collect()]
    keys = keys_of(F.col("host"), F.col("path"), depths)
    parts = math.ceil(entries.count() / PART_KEYS)
    pages = pages.withColumn(out, F.lit(None).cast("string"))
    if not parts:
        return pages
    universe = stored(pages.select(F.explode(F.array(*keys)).alias("key")).where("key is not null").distinct(), "keys")
    for part in range(parts):
        mine = F.pmod(F.xxhash64("key"), F.lit(parts)) == part
        known = cascade(entries.where(mine), universe.where(mine))
        hits = [(k, (F.pmod(F.xxhash64(k), F.lit(parts)) == part) & known.lists(k)) for k in keys]
        sized = [F.when(hit, F.struct(F.length(k).alias("size"), k.alias("key")))
                 for k, hit in [(F.col(out), F.col(out).isNotNull()), *hits]]
        pages = pages.withColumn(out, F.greatest(*sized)["key"])
        if part + 1 < parts:
            pages = stored(pages, "pages")
    return pages


def unwanted_hosts(pages: DataFrame) -> DataFrame:
    """The `key`s of all hosts in `pages` that have an unwanted word between dots and hyphens."""
    hosts = pages.select("host").distinct()
    return hosts.where(F.arrays_overlap(F.split("host", "[.-]"), F.array(*map(F.lit, UNWANTED)))).select(
        F.concat("host", F.lit("/")).alias("key"))


def judge(pages: DataFrame, rules: DataFrame, unwanted: DataFrame | None = None) -> DataFrame:
    """`pages` with `host`, `path`, the `rule` that decides and a `verdict`, `allow` or `block`.

    `rules` has a `key` and its `verdict`; if a key stands there with both, it blocks.
    Where no rule fits, a page is blocked if its host, or one above it, is `unwanted`
    (`key`s as well; by default `unwanted_hosts` of these pages). Pages without an address
    are allowed. Columns of `pages` with the name of a new one give way to it.
    """
    pages = with_address(pages)
    judged = fitting_entry(pages, rules, "rule")
    blocked = cascade(rules.where("verdict = 'block'"), rules)
    judged = fitting_entry(judged, unwanted_hosts(pages) if unwanted is None else unwanted, "verdict")
    by_host = F.when(F.col("verdict").isNotNull(), "block").otherwise("allow")
    by_rule = F.when(blocked.lists(F.col("rule")), "block").otherwise("allow")
    return judged.withColumn("verdict", F.when(F.col("rule").isNotNull(), by_rule).otherwise(by_host))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each address in `pages` may be used, by `RULES` and, where none fits, by unwanted words in its host."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    rules = spark.createDataFrame(RULES, "key string, verdict string")
    return judge(pages, rules).select("page_id", "host", "path", "rule", "verdict")
