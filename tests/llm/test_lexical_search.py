"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import almanac.llm.lexical_search as lexical_search
from almanac.llm.lexical_search import benchmark_matches_at, search, term_counts
from tests.conftest import data_dir
from tests.llm.rows import given, table

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def ranked(docs, items, count=20):
    """item position to its best (score, doc_id), by scoring all documents."""
    counts = {i: Counter(own) for i, t in docs.items() if (own := terms(t))}
    n, total = len(counts), sum(c.total() for c in counts.values())
    holding = Counter(t for c in counts.values() for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in counts.items():
            m = 100 - 25 + (25 * c.total() * n) // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if c[t])
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:count], 1)]
    return sorted(out)


def rows(found):
    return sorted(tuple(r) for r in found.select("item_id", "rank", "doc_id", "score").collect())


def test_terms_are_cut_as_the_pattern_says(monkeypatch):
    monkeypatch.setattr(lexical_search, "PART", 7)
    for text in ("Don't STOP at ÉCOLE_9 İstanbul x\x7fy", "", "ab" * 40, "中文,字 中文\n中文", "\x00a\x85b"):
        assert term_counts(text.encode()) == {t.encode(): n for t, n in Counter(terms(text)).items()}


def test_equals_scoring_all_documents(spark):
    draw = random.Random(4)
    words = [f"w{i}" for i in range(300)] + ["École", "naïve", "中文"]
    docs = [" ".join(draw.choices(words, [1 / (i + 1) for i in range(len(words))], k=draw.choice([1, 5, 40, 900]))) for _ in range(700)]
    docs += [docs[3]] * 40 + [None, "", " .,! ", "unique and alone"]  # copies tie
    items = [(i, " ".join(draw.choices(words, k=12))) for i in range(25)]
    items += [(90, None), (91, ""), (92, "nowhere"), (93, "W0 w0 w0 alone"), (94, docs[3])]
    queries = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, score long")
    assert rows(search(table(spark, docs).repartition(5), queries)) == ranked(dict(enumerate(docs)), items)


def test_many_queries_are_searched_in_rounds(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERY_ROWS", 3)
    docs = {i: f"common word{i % 7} number{i}" for i in range(60)}
    items = [(i, f"word{i} common number{2 * i}") for i in range(8)]
    found = search(table(spark, docs.values()), spark.createDataFrame(items, "item_id long, text string"), count=4)
    assert rows(found) == ranked(docs, items, 4)


def test_empty_tables_and_null_ids(spark):
    queries = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert rows(search(table(spark, []), queries)) == []
    assert rows(search(table(spark, ["a"]), queries.limit(0))) == []
    docs = spark.createDataFrame([(None, "a x"), (4, "a x"), (4, "a x"), (9, "y")], "doc_id long, text string")
    assert [r.doc_id for r in search(docs, queries).orderBy("rank").collect()] == [None, 4, 4]


def test_given_documents(spark):
    folder = data_dir("sf0.001")
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
    assert rows(benchmark_matches_at(spark, folder)) == ranked(given(spark), items)
