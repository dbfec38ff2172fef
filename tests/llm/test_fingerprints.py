"""Fingerprints against set operations on the paragraphs themselves."""

import hashlib
import re
from collections import Counter

import pytest

from almanac.llm import fingerprints
from tests.conftest import data_dir
from tests.llm.rows import given, table


def share(one, two):
    parts = [Counter(re.findall(r"[^.\n]{0,255}[.\n]|[^.\n]{1,256}", t)) for t in (one, two)]
    total = lambda c: sum(len(p) * n for p, n in c.items())
    return total(parts[0] & parts[1]) / total(parts[0] | parts[1]) if one or two else 1.0


def check(rows, texts):
    ids = sorted(texts)
    assert len(rows) == len(ids)
    following = dict(zip(ids, [*ids[1:], ids[0]], strict=True))
    for r in rows:
        text, other = texts[r.doc_id], texts[following[r.doc_id]]
        n = len(text) // 4
        edited = text[:len(text) - n] + other[:n]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert r.near_edited == pytest.approx(share(text, edited), abs=1e-9)
        assert r.near_next == pytest.approx(share(text, other), abs=1e-9)
        assert (r.fingerprint == r.edited_fingerprint) == (text == edited)


def test_query_recovers_the_differing_paragraphs(spark, monkeypatch):
    check(fingerprints.fingerprints_at(spark, data_dir("sf0.001")).collect(), given(spark))
    monkeypatch.setattr(fingerprints, "RANGE_BYTES", 50_000)
    check(fingerprints.fingerprints_at(spark, data_dir("sf0.001")).collect(), given(spark))


def test_odd_texts(spark):
    texts = [None, "", "a.", "a.a.a.", "a.a.", "x" * 1000, "🙂.\n\n" * 200, "a.b." * 3000]
    pairs = table(spark, texts).selectExpr("doc_id", "n", "text", "text as edited", "'a.' as other")
    rows = fingerprints.compare_versions(pairs).collect()
    assert all(r.near_edited == 1 and r.fingerprint == r.edited_fingerprint for r in rows)
    assert [r.near_other for r in rows] == pytest.approx([share(t or "", "a.") for t in texts])
    assert fingerprints.compare_versions(pairs.limit(0)).count() == 0
    assert fingerprints.with_next_text(table(spark, ["a"]).limit(0)).count() == 0
    assert fingerprints.with_next_text(table(spark, ["a"])).first()["next_text"] == "a"
