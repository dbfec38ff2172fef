"""Ranked lexical search through hashed max-sketches.

A term's impact on a document grows with how often it occurs there and shrinks
with the document's length. A document's sketch has a fixed number of cells, and
each cell holds the largest impact of the terms hashed to it. The cells of a
query's terms, weighted by how rare these terms are, add up to a bound that the
document's score can't exceed. Documents are scored exactly in descending order
of that bound, until it falls below the scores already found.

The documents are read twice: once to count them and the queries' terms, once to
search. All queries are looked up in each batch of documents together, and only
the best documents of each task are shuffled.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.llm.storage import NO_ID, documents

#: Cells of a sketch, and documents whose sketches lie in memory together.
CELLS, TOGETHER = 4096, 500
#: Bytes and number of queries that are sent to every task at once; more are searched in several rounds.
QUERY_BYTES, QUERY_ROWS = 16 << 20, 20_000
#: Bytes of a text whose terms are counted at once.
PART = 1 << 20
#: A term is a run of ASCII letters, digits and characters beyond ASCII. Only A-Z are lower-cased.
TERMS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
#: Numbers of the two totals among the term counts.
DOCUMENTS, ALL_TERMS = -1, -2


def term_counts(text: bytes | None) -> Counter[bytes]:
    """Occurrences of each term of a UTF-8 text; only a part of it is split at a time."""
    found: Counter[bytes] = Counter()
    at, text = 0, text or b""
    while at < len(text):
        # No character but the first 128 holds a byte of these, so a part may end at any of them.
        end = at + PART
        while end < len(text) and TERMS[text[end]] != 32:
            end += 1
        found.update(text[at:end].translate(TERMS).split())
        at = end
    return found


@dataclass(frozen=True)
class Queries:
    """Terms of a round's queries: per query the id, the terms' numbers and how often it repeats them."""

    ids: list[int | None]
    terms: dict[bytes, int]
    uses: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def read(cls, rows: Iterable[tuple[int | None, bytes | None]]) -> Queries:
        ids, terms, uses = [], {}, []
        for query_id, text in rows:
            counts = term_counts(text)
            ids.append(query_id)
            uses.append((np.array([terms.setdefault(t, len(terms)) for t in counts], np.int64), np.array(list(counts.values()), np.int64)))
        return cls(ids, terms, uses)


@dataclass(frozen=True)
class Statistics:
    """Documents with terms, all their terms, and per query term the documents that hold it."""

    documents: int
    all_terms: int
    holding: np.ndarray

    @property
    def weights(self) -> np.ndarray:
        """Weight of each term: higher for rarer ones, and 0 for those that no document holds."""
        top = 2 * self.documents + 2
        return np.array([math.floor(1000 * math.log(top / (2 * int(n) + 1))) if n else 0 for n in self.holding], np.int64)

    def length_part(self, terms: int) -> int:
        """How much a document's length dampens its impacts: 100 at the mean length."""
        return 100 - 25 + 25 * terms * self.documents // self.all_terms


def impact(occurrences, length_part):
    return 1_000_000_000 * occurrences // (1000 * occurrences + 12 * length_part)


def measure(docs: DataFrame, queries: Queries) -> Statistics:
    """Count the documents, their terms, and the documents that hold each query term."""
    shared = docs.sparkSession.sparkContext.broadcast(queries.terms)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, found = shared.value, Counter()
        for batch in batches:
            for text in batch.column(0):
                terms = term_counts(text.as_py())
                if terms:
                    found[DOCUMENTS] += 1
                    found[ALL_TERMS] += terms.total()
                    found.update(known[t] for t in terms.keys() & known.keys())
        yield pa.RecordBatch.from_pydict({"term": pa.array(found.keys(), pa.int64()), "n": pa.array(found.values(), pa.int64())})

    counts = docs.select(F.col("text").cast("binary")).mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    totals = {r["term"]: r["n"] for r in counts.collect()}  # one row for each query term
    return Statistics(totals.get(DOCUMENTS, 0), totals.get(ALL_TERMS, 0), np.array([totals.get(t, 0) for t in range(len(queries.terms))], np.int64))


class Searcher:
    """Keeps the best documents of each query while batches of documents pass."""

    def __init__(self, queries: Queries, statistics: Statistics, count: int):
        self.statistics, self.count = statistics, count
        names, weights = list(queries.terms), statistics.weights
        cell_of = np.array([hash(t) % CELLS for t in names], np.int64)
        self.best: list[list[tuple[int, int]]] = [[] for _ in queries.ids]  # heaps of (score, -doc_id)
        self.asked = []
        for query, (terms, uses) in enumerate(queries.uses):
            weight = weights[terms] * uses
            held = weight > 0
            if held.any():
                exact = [(names[t], int(w)) for t, w in zip(terms[held], weight[held], strict=True)]
                self.asked.append((query, cell_of[terms[held]], weight[held].astype(np.float64), exact))

    def sketches(self, docs: list[Counter[bytes]], lengths: list[int]) -> np.ndarray:
        """Cells by documents: the largest impact of the document's terms hashed to each cell."""
        sizes = [len(terms) for terms in docs]
        total = sum(sizes)
        cell = np.fromiter((hash(t) for terms in docs for t in terms), np.int64, total) % CELLS
        times = np.fromiter((n for terms in docs for n in terms.values()), np.int64, total)
        out = np.zeros((CELLS, len(docs)))
        np.maximum.at(out.reshape(-1), cell * len(docs) + np.repeat(np.arange(len(docs)), sizes), impact(times, np.repeat(lengths, sizes)).astype(np.float64))
        return out

    def search(self, ids: list[int], docs: list[Counter[bytes]]) -> None:
        lengths = [self.statistics.length_part(terms.total()) for terms in docs]
        sketches = self.sketches(docs, lengths)
        for query, cells, weights, exact in self.asked:
            best = self.best[query]
            bounds = weights @ sketches[cells]
            least = best[0][0] if len(best) == self.count else 1
            likely = np.flatnonzero(bounds >= least)
            for at in likely[np.argsort(-bounds[likely], kind="stable")]:
                if len(best) == self.count and bounds[at] < best[0][0]:
                    break
                terms, length = docs[at], lengths[at]
                score = sum(weight * impact(terms[t], length) for t, weight in exact if t in terms)
                if score > 0:
                    (heapq.heappush if len(best) < self.count else heapq.heappushpop)(best, (score, -ids[at]))


def _search_round(docs: DataFrame, queries: Queries, count: int) -> DataFrame:
    """The best documents that each task finds for each query."""
    shared = docs.sparkSession.sparkContext.broadcast((queries, measure(docs, queries)))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, statistics = shared.value
        searcher = Searcher(queries, statistics, count)
        for batch in batches:
            for at in range(0, len(batch), TOGETHER):
                part = batch.slice(at, TOGETHER)
                held = [(i, terms) for i, text in zip(part.column(0).to_pylist(), part.column(1), strict=True) if (terms := term_counts(text.as_py()))]
                if held:
                    searcher.search(*map(list, zip(*held, strict=True)))
        rows = [(q, queries.ids[q], -d, s) for q, best in enumerate(searcher.best) for s, d in best]
        columns = zip(*rows, strict=True) if rows else [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "item_id", "doc_id", "score"])

    return docs.select(F.coalesce("doc_id", F.lit(NO_ID)).cast("long").alias("doc_id"), F.col("text").cast("binary")).mapInArrow(
        search, "query long, item_id long, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, count: int = 20) -> DataFrame:
    """item_id, rank, doc_id and score of the ``count`` best documents for each query.

    ``docs`` has doc_id and text, ``queries`` has item_id and text; further columns
    don't matter. Only documents with a score above 0 are returned; equal scores
    are ranked by ascending doc_id, null first. Null and empty texts match nothing.
    Each row of ``docs`` is a document and each row of ``queries`` a query of its
    own, also where ids repeat or are null.
    """
    asked = queries.select(F.col("item_id").cast("long"), F.col("text").cast("binary").alias("text"))
    size = asked.agg(F.count("*").alias("rows"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    rounds = 1 + max(size["rows"] // QUERY_ROWS, size["bytes"] // QUERY_BYTES)
    own = F.pmod(F.xxhash64("item_id", "text"), F.lit(rounds))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    found = None
    for turn in range(rounds):
        part = Queries.read(asked.filter(own == turn).orderBy("item_id", "text").collect())
        best = (_search_round(docs, part, count).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)
                .select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"))
        found = best if found is None else found.unionByName(best)
    return found


def benchmark_matches_at(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
