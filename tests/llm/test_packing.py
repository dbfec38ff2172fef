"""Packing: every token in exactly one piece, sequences without gaps or padding."""

import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from almanac.llm import packing
from tests.conftest import data_dir
from tests.llm.rows import given, table


def check(pieces, texts, size):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    assert by_doc.keys() == texts.keys()
    for doc_id, own in by_doc.items():
        ids, at = [*library.encode(texts[doc_id] or "", add_special_tokens=False).ids, 2], 0
        for p in sorted(own, key=lambda p: p.start):
            assert p.start == at and p.doc_tokens == len(ids)
            assert p.ids_crc32 == zlib.crc32(np.array(ids[at:at + p.length], "<u4").tobytes())
            at += p.length
        assert at == len(ids)
    short = 0
    for own in by_sequence.values():
        at = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= size and at & (at - 1) == 0
        short += at < size
    return short


def test_query_keeps_every_token(spark):
    assert check(packing.packed_pieces_at(spark, data_dir("sf0.001")).collect(), given(spark), 4096) <= 12


def test_small_ranges_and_odd_texts(spark):
    texts = [None, "", "a b c", "a b c", "word " * 400, "🙂 x"] * 3
    rows = packing.pack(table(spark, texts), size=16, range_bytes=500).collect()
    check(rows, dict(enumerate(texts)), 16)
    assert all(len(r.ids) == r.length for r in rows)
    assert packing.pack(table(spark, ["a"]).limit(0)).count() == 0


def test_curve_steps_to_neighbouring_cells():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = packing.hilbert_key(grid, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_like_texts_lie_close(spark):
    texts = given(spark, "sf0.01")
    langs = {r.doc_id: r.lang for r in spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").collect()}
    points = np.stack([packing.project(t) for t in texts.values()])
    order = np.argsort(packing.curve_order(points, np.array(list(texts)), points.mean(0), points.std(0)))
    tags = np.array([langs[i] for i in texts])[order]
    assert (tags[1:] == tags[:-1]).mean() > (np.unique(tags, return_counts=True)[1] / len(tags) @ (np.unique(tags, return_counts=True)[1] / len(tags))) + 0.2
