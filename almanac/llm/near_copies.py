"""Near-copy detection by b-bit MinHash.

A document is the set of its word shingles. For many hash functions the smallest
value over the set is kept. Groups of minima are the keys under which documents
meet as candidates; the lowest bits of all minima, packed into a few integers,
estimate a pair's similarity by counting equal bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.links import connected
from almanac.llm.storage import NO_ID, documents, expect_long_rows, make_room, plain_text, stored

BANDS, ROWS = 32, 4
#: Hash functions. The first BANDS * ROWS make up the bands; of each minimum one bit is kept.
HASHES = 512
#: Ids that every executor is sent; more are joined by a shuffle.
BROADCAST_IDS = 2_000_000
_rng = np.random.default_rng(11)
BYTE = _rng.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FACTOR = _rng.integers(0, 2**31, (HASHES, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
PLACE = np.uint64(0x9E3779B97F4A7C15)
#: A-Z in lower case; the other bytes as they are. Words end at space, tab, line breaks and form feeds.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str, block: int = 1 << 22) -> np.ndarray:
    """A 64-bit hash of each word."""
    data, found, at = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8), [], 0
    while at < len(data):
        end = min(len(data), at + block)
        if end < len(data):  # end the block with a word
            gaps = np.flatnonzero(IS_SPACE[data[at:end]])
            while not len(gaps) and end < len(data):
                gaps = np.flatnonzero(IS_SPACE[data[end:end + block]]) + end - at
                end = min(len(data), end + block)
            end = at + int(gaps[-1]) + 1 if len(gaps) else len(data)
        part = LOWER[data[at:end]]
        at = end
        inside = ~IS_SPACE[part]
        starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
        if not len(starts):
            continue
        letters = np.flatnonzero(inside)
        first = np.searchsorted(letters, starts)
        offset = np.arange(len(letters)) - np.repeat(first, np.diff(first, append=len(letters)))
        powers = np.cumprod(np.full(int(offset.max()) + 1, PLACE, np.uint64))
        found.append(mix(np.add.reduceat(BYTE[part[letters]] * powers[offset], first)))
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def shingles(text: str, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words; a shorter text is one run; none without words."""
    own = word_hashes(text)
    if not len(own):
        return own
    size = min(words, len(own))
    total = np.zeros(len(own) - size + 1, np.uint64)
    for i in range(size):
        total = total * PLACE + own[i:len(own) - size + 1 + i]
    return np.unique(mix(total + np.uint64(size)))


def digest(own: np.ndarray) -> int:
    """One number for a set of hashes; equal sets and hardly any others share it."""
    total = lambda x: x.sum(dtype=np.uint64, keepdims=True)
    return int(mix(total(mix(own ^ PLACE)) + total(own) * PLACE).view(np.int64)[0])


def minima(own: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set that isn't empty."""
    found, short = np.full(HASHES, np.iinfo(np.uint32).max, np.uint32), (own >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(own), 512):
        found = np.minimum(found, (short[at:at + 512] * FACTOR).min(axis=1))
    return found.astype(np.uint64)


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """Per document: n_shingles, a digest of its set, its band keys and its packed bits; the last two null for an empty set."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        make_room()
        for rows in batches:
            out = []
            for text in rows["text"]:
                own = shingles(text, words)
                if not len(own):
                    out.append((0, 0, 0, None, None))
                    continue
                smallest = mix(minima(own))  # a product's low bits would say little about its size
                weights = PLACE * np.arange(1, ROWS + 1, dtype=np.uint64) | np.uint64(1)
                keys = mix((smallest[:BANDS * ROWS].reshape(BANDS, ROWS) * weights).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
                low = np.packbits((smallest & np.uint64(1)).astype(np.uint8)).view(np.uint64)
                out.append((len(own), digest(own), digest(own ^ BYTE[0]), keys.view(np.int64), low.view(np.int64)))
            yield pd.concat([rows[["doc_id"]].reset_index(drop=True),
                             pd.DataFrame(out, columns=["n_shingles", "digest", "digest2", "bands", "low"])], axis=1)

    return (docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), plain_text().alias("text"))
            .mapInPandas(sketch, "doc_id long, n_shingles long, digest long, digest2 long, bands array<long>, low array<long>"))


def equal_minima(one: str, other: str) -> Column:
    """How many of the packed bits are equal in two signatures."""
    differing = [F.bit_count(F.get(one, F.lit(i)).bitwiseXOR(F.get(other, F.lit(i)))) for i in range(HASHES // 64)]
    return F.lit(HASHES) - sum(differing[1:], differing[0])


def _least_equal(percent: int) -> int:
    """Equal bits below which a pair's similarity is under ``percent``, but for one pair in some 300,000.

    The bits of two different minima are equal by chance half of the time.
    """
    share = (1 + percent / 100) / 2
    return int(HASHES * share - 4.5 * (HASHES * share * (1 - share)) ** 0.5)


def _full_sets(ids: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """doc_id and ``own``, the whole shingle set, of the documents in ``ids``."""

    def own(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for at in range(0, len(rows), 500):
                part = rows.iloc[at:at + 500]
                yield pd.DataFrame({"doc_id": part["doc_id"], "own": [shingles(t, words).view(np.int64) for t in part["text"]]})

    ids = stored(ids, "compared")
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    texts = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), plain_text().alias("text"))
    return texts.join(ids, "doc_id", "left_semi").mapInPandas(own, "doc_id long, own array<long>")


def _confirmed(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The ``pairs`` (one, other) whose full sets are at least ``percent`` alike."""
    ids = pairs.select(F.col("one").alias("doc_id")).union(pairs.select("other")).distinct()
    sets = stored(_full_sets(ids, docs, words).dropDuplicates(["doc_id"]), "sets")
    first = pairs.join(sets.select(F.col("doc_id").alias("one"), F.col("own").alias("a")), "one")
    both = first.join(sets.select(F.col("doc_id").alias("other"), F.col("own").alias("b")), "other")
    shared = F.size(F.array_intersect("a", "b"))
    return both.filter(100 * shared >= percent * (F.size("a") + F.size("b") - shared)).select("one", "other")


def _pairs_across(open_: DataFrame, bands: DataFrame, docs: DataFrame, words: int, percent: int, alike: Column) -> DataFrame:
    """Pairs (one, other) of different components that share a band key and may be ``percent`` alike.

    Shingles that no other document in question has can't be shared. They bound
    a pair's similarity, which leaves few pairs even in a large group of
    documents that are each edited in other places.
    """
    end = lambda frame, name: frame.select("band", *[F.col(c).alias(f"{c}_{name}") for c in frame.columns if c != "band"])
    join = (F.col("one.band") == F.col("other.band")) & alike
    sides = lambda frame: (end(frame, "one").alias("one"), end(frame, "other").alias("other"))
    one, other = sides(open_)
    doubtful = stored(one.join(other, join & (F.col("part_one") != F.col("part_other")), "left_semi")
                      .select(F.col("doc_id_one").alias("doc_id")).distinct(), "doubtful")
    found = (_full_sets(doubtful, docs, words).select("doc_id", F.explode("own").alias("shingle"))
             .groupBy("shingle").agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last")))
    lonely = found.filter("doc_id = last").groupBy("doc_id").agg(F.count("*").alias("lonely"))
    lonely = stored(doubtful.join(lonely, "doc_id", "left").select("doc_id", F.coalesce("lonely", F.lit(0)).alias("lonely")), "lonely")
    one, other = sides(open_.join(lonely, "doc_id").join(bands, "doc_id"))
    most = F.least(F.col("n_one") - F.col("lonely_one"), F.col("n_other") - F.col("lonely_other"))
    possible = 100 * most >= percent * (F.col("n_one") + F.col("n_other") - most)
    # A pair that meets under several band keys counts under the smallest.
    once = F.array_min(F.array_intersect("bands_one", "bands_other")) == F.col("one.band")
    return (one.join(other, join & possible & (F.col("part_one") < F.col("part_other")) & once)
            .select(F.col("doc_id_one").alias("one"), F.col("doc_id_other").alias("other")))


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every row of ``docs``.

    Two documents are linked if their sets of ``words``-word shingles share at
    least ``percent`` in a hundred of their union. A component is what links
    connect; its smallest doc_id names it and is the document that is kept. A
    null or empty text, or one without words, is linked with nothing. A doc_id
    names one document; its repeated rows get equal results.

    Equal sets are one set from the start. Under each band key, every set is
    first compared with the most central one there. Then only sets that are still
    in different components are compared with each other, so a large group of
    copies costs about one comparison for each of them.
    """
    expect_long_rows(docs.sparkSession)
    features = stored(signatures(docs, words), "signatures")
    sets = (features.filter("n_shingles > 0").groupBy("digest", "digest2", "n_shingles")
            .agg(F.min(F.struct("doc_id", "bands", "low")).alias("own")))
    sets = stored(sets.select("digest", "digest2", "n_shingles", "own.*"), "distinct-sets")
    keyed = sets.select("doc_id", F.explode("bands").alias("band"))
    shared = keyed.groupBy("band").agg(F.count("*").alias("size")).filter("size > 1")
    met = stored(keyed.join(shared, "band"), "met")
    # The original of a group of copies meets more of them than they meet each other.
    weight = met.groupBy("doc_id").agg(F.sum("size").alias("weight"))
    centre = met.join(weight, "doc_id").groupBy("band").agg(F.max(F.struct("weight", F.bitwise_not("doc_id").alias("id"))).alias("top"))
    stars = (met.join(centre.select("band", F.bitwise_not("top.id").alias("one")), "band")
             .filter("doc_id <> one").select("one", F.col("doc_id").alias("other")).distinct())

    sizes = sets.select("doc_id", F.col("n_shingles").alias("n"), "low")
    alike = ((100 * F.least("n_one", "n_other") >= percent * F.greatest("n_one", "n_other"))
             & (equal_minima("low_one", "low_other") >= _least_equal(percent)))
    side = lambda name: sizes.select(F.col("doc_id").alias(name), F.col("n").alias(f"n_{name}"), F.col("low").alias(f"low_{name}"))
    stars = stored(stars.join(side("one"), "one").join(side("other"), "other").filter(alike).select("one", "other"), "pairs")
    links = stored(_confirmed(stars, docs, words, percent), "confirmed")
    components = connected(links).withColumnRenamed("id", "doc_id")

    placed = met.select("band", "doc_id").join(components, "doc_id", "left").select("band", "doc_id", F.coalesce("component", "doc_id").alias("part"))
    split = placed.groupBy("band").agg(F.min("part").alias("low"), F.max("part").alias("high")).filter("low < high").select("band")
    open_ = stored(placed.join(split, "band", "left_semi").join(sizes, "doc_id"), "open")
    across = stored(_pairs_across(open_, sets.select("doc_id", "bands"), docs, words, percent, alike), "pairs")
    more = _confirmed(across, docs, words, percent)
    components = connected(links.unionByName(more)).withColumnRenamed("id", "first")

    firsts = sets.select("digest", "digest2", "n_shingles", F.col("doc_id").alias("first")).join(components, "first", "left")
    # Documents without words, which may be many, don't meet at one key of the join.
    own = features.select("doc_id", "n_shingles", "digest", "digest2")
    found = own.filter("n_shingles > 0").join(
        firsts.select("digest", "digest2", "n_shingles", F.coalesce("component", "first").alias("component_id")),
        ["digest", "digest2", "n_shingles"])
    found = found.unionByName(own.filter("n_shingles = 0"), allowMissingColumns=True)
    found = found.select(*[F.nullif(c, F.lit(NO_ID)).alias(n) for c, n in (
        (F.col("doc_id"), "doc_id"), (F.coalesce("component_id", "doc_id"), "component_id"))], "n_shingles")
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def near_copies_at(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles."""
    return near_copies(documents(spark, folder), words=4)
