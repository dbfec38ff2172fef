"""URL rules looked up in Bloom filter cascades.

A rule is a host with a path prefix, such as ``example.net/en/``. Each url has a
few keys that a rule could equal: its host's suffixes joined with prefixes of
its path. A cascade answers exactly, for all keys of the corpus, which of them
are listed: its first filter holds the listed keys, the second the corpus's
other keys that pass the first by chance, the third the listed keys that pass
the second, and so on until nothing passes by chance. Urls are then judged in
one pass, without a join with the list.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.storage import stored

#: Rules (host, path prefix) with their verdicts.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Listed keys in one cascade, which takes about two bytes for each and is sent to every executor.
#: A longer list is dealt to several cascades, applied one after the other.
KEYS_PER_CASCADE = 8_000_000


@dataclass(frozen=True)
class Level:
    """A Bloom filter of ``size`` bits with ``probes`` bits per key; ``salt`` sets levels apart."""

    size: int
    probes: int
    salt: int
    words: np.ndarray | None = None

    def bits(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Bit numbers of each key, one row per probe."""
        step = (second | np.uint64(1)) + np.uint64(2 * self.salt)
        turns = np.arange(1, self.probes + 1, dtype=np.uint64)[:, None]
        mixed = first[None, :] + turns * step[None, :]
        mixed ^= mixed >> np.uint64(29)
        return (mixed * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(11)) % np.uint64(self.size)

    def passes(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        at = self.bits(first, second)
        return ((self.words[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1)).all(axis=0)


@dataclass(frozen=True)
class Cascade:
    levels: list[Level] = field(default_factory=list)

    def depth(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """How many levels each key passes before the first that it doesn't."""
        depth, alive = np.zeros(len(first), np.int64), np.arange(len(first))
        for level in self.levels:
            alive = alive[level.passes(first[alive], second[alive])]
            depth[alive] += 1
        return depth

    def listed(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self.depth(first, second) % 2 == 1


def _unsigned(column: pd.Series) -> np.ndarray:
    return column.to_numpy(np.int64).view(np.uint64)


def build_cascade(keys: DataFrame) -> Cascade:
    """A cascade over ``keys``: first, second (two hashes of a key, no pair twice) and listed.

    The driver receives only the filters' words.
    """
    counts = {r["listed"]: r["count"] for r in keys.groupBy("listed").count().collect()}
    if not counts.get(True):
        return Cascade()
    rate = min(0.5, counts[True] / max(1, counts.get(False, 0)))
    levels: list[Level] = []
    waiting = counts[True]
    while waiting:
        side, cascade = len(levels) % 2 == 0, Cascade(list(levels))
        size = max(64, math.ceil(waiting * 1.4427 * math.log2(1 / rate)))
        level = Level(size, max(1, round(math.log2(1 / rate))), len(levels))

        def words(batches: Iterator[pd.DataFrame], cascade=cascade, level=level) -> Iterator[pd.DataFrame]:
            for rows in batches:
                first, second = _unsigned(rows["first"]), _unsigned(rows["second"])
                left = cascade.depth(first, second) == len(cascade.levels)
                at = np.unique(level.bits(first[left], second[left]))
                starts = np.flatnonzero(np.diff(at >> np.uint64(6), prepend=np.uint64(2**63)))
                masks = np.uint64(1) << (at & np.uint64(63))
                ored = np.bitwise_or.reduceat(masks, starts) if len(at) else masks
                yield pd.DataFrame({"word": (at[starts] >> np.uint64(6)).astype(np.int64), "mask": ored.view(np.int64)})

        held = (keys.filter(F.col("listed") == side).select("first", "second")
                .mapInPandas(words, "word long, mask long").groupBy("word").agg(F.bit_or("mask").alias("mask")).toPandas())
        bits = np.zeros(size // 64 + 1, np.uint64)
        bits[held["word"].to_numpy()] = _unsigned(held["mask"])
        levels.append(Level(level.size, level.probes, level.salt, bits))
        cascade, rate = Cascade(list(levels)), 0.5

        def by_chance(batches: Iterator[pd.DataFrame], cascade=cascade) -> Iterator[pd.DataFrame]:
            for rows in batches:
                deep = cascade.depth(_unsigned(rows["first"]), _unsigned(rows["second"])) == len(cascade.levels)
                yield pd.DataFrame({"n": [int(deep.sum())]})

        waiting = (keys.filter(F.col("listed") != side).select("first", "second")
                   .mapInPandas(by_chance, "n long").agg(F.sum("n")).first()[0] or 0)
    return Cascade(levels)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty for null or a text without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda n: F.coalesce(F.regexp_extract(url, pattern, n), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def _keys(lengths: list[int]) -> Column:
    """Every key of a url that a rule could equal, the longest first."""
    labels = F.split("host", r"\.", -1)
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    ends = F.filter(F.array(*[F.lit(n) for n in lengths]), lambda n: n <= F.char_length("path"))
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(ends, lambda n: F.concat(h, F.substring("path", F.lit(1), n)))))
    return F.transform(F.reverse(F.array_sort(F.transform(keys, lambda k: F.struct(F.char_length(k).alias("size"), k.alias("key"))))),
                       lambda k: F.struct(k["key"].alias("key"), F.xxhash64(k["key"]).alias("first"),
                                          F.xxhash64(k["key"], F.lit(1)).alias("second")))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow",
               keys_per_cascade: int = KEYS_PER_CASCADE) -> DataFrame:
    """Host, path, rule and verdict of every page's ``url``, by the longest rule that fits.

    ``rules`` has host, path and verdict (allow or block; a rule listed as both
    blocks). Urls without a rule, null ones among them, get ``default`` and a
    null rule. Other columns of ``pages`` stay, except for those four names.
    """
    host, path = split_url(F.col("url"))
    urls = pages.drop("host", "path", "rule", "verdict", "_keys").withColumns({"host": host, "path": path})
    listed = rules.select(F.concat(F.translate("host", UPPER, LOWER), "path").alias("key"), F.char_length("path").alias("size"), "verdict")
    # One entry per length of a rule's path: at most the length of a url.
    lengths = [r["size"] for r in listed.select("size").distinct().collect()]
    if not lengths:
        return urls.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    urls = urls.withColumn("_keys", _keys(sorted(lengths)))
    marked = (listed.groupBy(F.xxhash64("key").alias("first"), F.xxhash64("key", F.lit(1)).alias("second"))
              .agg(F.min(F.col("verdict") != "block").alias("allowed")))
    universe = stored(urls.select(F.explode("_keys").alias("k")).select("k.first", "k.second").distinct()
                      .join(marked, ["first", "second"], "left"), "url-keys")
    parts = 1 + universe.filter(F.col("allowed").isNotNull()).count() // keys_per_cascade
    urls = urls.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    for part in range(parts):
        own = universe.filter(F.pmod("first", F.lit(parts)) == part)
        cascades = {verdict: build_cascade(own.select("first", "second", F.coalesce(F.col("allowed") == (verdict == "allow"), F.lit(False)).alias("listed")))
                    for verdict in ("block", "allow")}
        urls = _apply(urls, cascades, part, parts)
    return urls.drop("_keys")


def _apply(urls: DataFrame, cascades: dict[str, Cascade], part: int, parts: int) -> DataFrame:
    """Give each url the longest of its keys that a cascade lists, if longer than the rule it has."""
    shared = urls.sparkSession.sparkContext.broadcast(cascades)

    @F.pandas_udf("struct<at:int, verdict:string>")
    def first_listed(first: pd.Series, second: pd.Series) -> pd.DataFrame:
        sizes = first.map(len).to_numpy()
        one, two = (np.concatenate([*x, np.empty(0, np.int64)]).astype(np.int64) for x in (first, second))
        owner, at = np.repeat(np.arange(len(sizes)), sizes), np.arange(len(one)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        place, verdicts = np.full(len(sizes), -1), np.full(len(sizes), None, object)
        for verdict, cascade in shared.value.items():
            hit = np.flatnonzero(cascade.listed(one.view(np.uint64), two.view(np.uint64)) & (one % parts == part))[::-1]
            best = np.full(len(sizes), 2**30)
            best[owner[hit]] = at[hit]  # the last write wins: the longest key
            better = (best < 2**30) & ((place < 0) | (best < place))
            place[better], verdicts[better] = best[better], verdict
        return pd.DataFrame({"at": place.astype(np.int32), "verdict": verdicts})

    found = urls.withColumn("_hit", first_listed(F.col("_keys.first"), F.col("_keys.second")))
    rule = F.when(F.col("_hit.at") >= 0, F.get("_keys", F.col("_hit.at"))["key"])
    better = F.coalesce(F.char_length(rule) > F.coalesce(F.char_length("rule"), F.lit(-1)), F.lit(False))
    return found.withColumns({"rule": F.when(better, rule).otherwise(F.col("rule")),
                              "verdict": F.when(better, F.col("_hit.verdict")).otherwise(F.col("verdict"))}).drop("_hit")


def url_verdicts_at(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of every page's url under ``RULES``."""
    rules = spark.range(1).select(F.explode(F.create_map(*[F.lit(x) for kv in RULES.items() for x in kv])).alias("rule", "verdict"))
    rules = rules.select(F.substring_index("rule", "/", 1).alias("host"), F.expr("substring(rule, locate('/', rule))").alias("path"), "verdict")
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
