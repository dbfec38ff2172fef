"""Components against a comparison of all pairs of full shingle sets."""

import random
import re

from almanac.llm import near_copies
from almanac.llm.links import connected
from tests.conftest import data_dir
from tests.llm.rows import given, table


def brute(texts, words, percent=80):
    sets = {}
    for i, text in texts.items():
        own = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        sets[i] = {tuple(own[k:k + words]) for k in range(max(1, len(own) - words + 1))} if own else set()
    part = {i: i for i in sets}

    def root(i):
        while part[i] != i:
            i = part[i]
        return i

    ids = sorted(i for i in sets if sets[i])
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            shared = len(sets[a] & sets[b])
            if 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
                low, high = sorted((root(a), root(b)))
                part[high] = low
    return {i: (len(sets[i]), root(i), root(i) == i) for i in sets}


def found(frame):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in frame.collect()}


def test_query_equals_all_pairs(spark):
    assert found(near_copies.near_copies_at(spark, data_dir("sf0.001"))) == brute(given(spark), 4)


def test_group_of_edited_copies_and_odd_texts(spark):
    rng = random.Random(2)
    first = [f"w{rng.randrange(10**6)}" for _ in range(60)]
    texts = [None, "", " \n ", "one", "ONE", "one two", "É a b c d", "é a b c d", "x" * 300_000]
    for _ in range(120):
        own = list(first)
        for _ in range(rng.randrange(4)):
            own[rng.randrange(60)] = f"v{rng.randrange(10**6)}"
        texts.append(" ".join(own))
    assert found(near_copies.near_copies(table(spark, texts), words=5)) == brute(dict(enumerate(texts)), 5)
    assert near_copies.near_copies(table(spark, ["a"]).limit(0)).count() == 0


def test_long_chains_connect(spark):
    rows = [(i, i + 1) for i in range(100, 160)] + [(5, 200), (200, 3), (7, 7)]
    links = spark.createDataFrame(rows, "one long, other long")
    assert {r.id: r.component for r in connected(links).collect()} == {**{i: 100 for i in range(101, 161)}, 5: 3, 200: 3}
