"""Removed bytes against a dictionary of all strings of 100 bytes."""

import hashlib
import random

import numpy as np
import pandas as pd

from almanac.llm import induced_sort, repeats
from tests.conftest import data_dir
from tests.llm.rows import given, table


def brute(texts, length=100):
    seen, out = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = bytearray(len(data))
        for a in range(len(data) - length + 1):
            part = data[a:a + length]
            if part in seen:
                gone[a:a + length] = b"\1" * length
            seen.add(part)
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[i] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def found(frame):
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in frame.collect()}


def odd_texts():
    rng = random.Random(4)
    words = lambda n: " ".join(f"w{rng.randrange(9999)}é" for _ in range(n))
    shared = words(40)
    return [None, "", "a" * 99, "a" * 100, "a" * 350, "a" * 101 + "b" * 120, "ab" * 200, shared, shared, words(5) + shared[3:200] + words(9),
            shared[150:] + shared[:150], "é" * 300, "x" + "é" * 300, *[words(30) + shared[:110] + words(3) for _ in range(20)], "\0" * 150]


def test_query_equals_brute_force(spark):
    assert found(repeats.repeats_at(spark, data_dir("sf0.001"))) == brute(given(spark))


def test_odd_texts(spark):
    texts = odd_texts()
    result = repeats.remove_repeats(table(spark, texts))
    assert found(result) == brute(dict(enumerate(texts)))
    assert result.columns[:5] == ["doc_id", "text", "blob", "n", "start"]
    left = {r.doc_id: r.text for r in result.collect()}
    assert left[0] is None and left[8] == "" and left[7] == texts[7]
    assert repeats.remove_repeats(table(spark, ["a"]).limit(0)).count() == 0


def test_repeated_rows_and_missing_ids(spark):
    rng = random.Random(5)
    words = lambda n: " ".join(f"w{rng.randrange(9999)}" for _ in range(n))
    twice, shared, short = words(60), words(40), words(4)
    lone = [words(50) for _ in range(6)]
    rows = [(1, twice), (1, twice), (2, short), (2, short), (None, lone[0] + shared), (None, shared + lone[1]), (None, lone[2]), (None, None),
            (None, lone[3]), (None, lone[3]), (3, lone[4]), (3, lone[5]), (4, lone[4] + lone[2])]
    result = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    left = sorted((r.doc_id or 0, r.text or "") for r in result)
    whole = [(i or 0, t or "") for i, t in rows if t not in (rows[4][1], rows[5][1], rows[12][1])]
    assert [x for x in left if x in whole] == sorted(whole)
    cut = [r for r in result if r.n_removed]
    assert len(result) == len(rows) and len(cut) == 2
    # The shared passage stays in one of the texts without an id, and the later document loses both of its parts.
    assert sum(shared in (r.text or "") for r in result) == 1
    assert {r.doc_id: len(r.text) < 10 for r in cut} == {None: False, 4: True}


def test_large_groups_are_dealt_out_again(spark):
    rng = random.Random(7)
    words = lambda n: " ".join(f"w{rng.randrange(9999)}" for _ in range(n))
    phrase, passage = "Licensed to everyone under the terms below. ", words(30)
    texts = [*odd_texts(), *[words(30) + phrase + words(30) for _ in range(60)], *[words(9) + passage + words(rng.randrange(9)) for _ in range(60)]]
    for limit in (2, 15):
        assert found(repeats.remove_repeats(table(spark, texts), limit=limit)) == brute(dict(enumerate(texts)))


def test_a_task_holds_few_pieces_of_a_large_group(monkeypatch):
    held = []
    monkeypatch.setattr(repeats, "_spans", lambda rows, *_: held.append(sum(map(len, rows))) or iter(()))
    text = "".join(chr(97 + i % 26) for i in range(176)).encode()
    rows = lambda route, n, at: pd.DataFrame({"route": route, "doc_id": range(at, at + n), "twin": 0, "place": 76, "stop": 0, "near": 0,
                                              "before": text[:76][::-1], "after": text[76:]})
    batches = [rows(1, 5, 0), *[rows(2, 10, at) for at in range(0, 1000, 10)], pd.concat([rows(2, 3, 1000), rows(3, 7, 0)])]
    out = pd.concat(repeats._sort_pieces(100, 10, limit=20)(iter(batches)))
    assert sum(held) == 12 and max(held) <= 70
    assert len(out) == 1003 * 8 and out["doc_id"].nunique() == 1003 and out["route"].nunique() == 8


def test_groups_beyond_memory_give_the_same(spark, monkeypatch):
    rng = np.random.default_rng(6)
    n, length = 300, 12
    text = rng.integers(97, 99, (n, 20), dtype=np.uint8)
    text = text[np.lexsort(text[:, ::-1][:, :12].T)]
    leading, after = text[:, :8][:, ::-1], text[:, 8:]
    common = np.append(0, np.where((after[1:] != after[:-1]).any(1), (after[1:] != after[:-1]).argmax(1), 12)).astype(np.int32)
    reach, nearest, age = rng.integers(0, 9, n), np.zeros(n, np.int64), rng.permutation(n)
    one = induced_sort.repeated_suffixes(common, leading, reach, nearest, age, length, np.zeros(n, np.int64), None)
    many = induced_sort.repeated_suffixes(common, leading, reach, nearest, age, length, None, None, block=7, in_memory=50)
    assert (one == many).all()
    for distance in range(9):
        own = [i for i in range(n) if reach[i] >= distance]
        strings = {i: bytes(text[i, 8 - distance:20 - distance]) for i in own}
        expected = {i for i in own if any(strings[j] == strings[i] and age[j] < age[i] for j in own)}
        assert {i for i in range(n) if int(one[i, 0]) >> distance & 1} == expected
