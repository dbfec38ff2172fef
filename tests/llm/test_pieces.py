"""Streaming piece search against the library and an exhaustive search."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from almanac.llm import pieces, tokens
from tests.conftest import data_dir
from tests.llm.rows import given, table

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = ["", " ", "  two  spaces  ", "line\n\n\tbreak", "🙂𝔘é", "a" * 400, "the" * 300, " " * 70 + "x", "Ünïcode straße"]


@pytest.fixture(scope="module")
def model():
    with open(PATH, "rb") as file:
        return pieces.PieceModel(file.read())


def test_ids_equal_the_library(spark, model):
    library = SentencePieceProcessor(model_file=PATH)
    for text in [*ODD, *given(spark).values()]:
        ids = model.encode(text)
        assert ids.tolist() == library.encode(text), text[:80]
        assert model.decode(ids) == library.decode(ids.tolist()) == text


def test_parts_give_the_same_ids(model, monkeypatch):
    library = SentencePieceProcessor(model_file=PATH)
    monkeypatch.setattr(tokens, "PART", 9)
    monkeypatch.setattr(pieces, "TOGETHER", 100)
    for text in [*ODD, " ".join(ODD), "a  b   c " * 30, "word\u3000 next " * 9]:
        assert model.encode(text).tolist() == library.encode(text), text[:80]


def test_streaming_gives_the_same_ids_without_words(model):
    library = SentencePieceProcessor(model_file=PATH)
    text = " ".join(["the quick brown fox", "unbelievable", "x" * 90] * 20)
    given_out = list(model.segment([c for c in model.normalize(text)]))
    assert [model.ids[p] for part in given_out for p in part] == library.encode(text)
    assert len(given_out) > 20 and max(len("".join(p)) for p in given_out) < 120


def test_unigram_way_has_the_best_score(model):
    with open(PATH, "rb") as file:
        other = pieces.PieceModel(file.read(), "unigram")
    rng = random.Random(5)
    for _ in range(40):
        text = "".join(rng.choice("thea n▁") for _ in range(rng.randrange(1, 60)))
        best = [0.0]
        for end in range(1, len(text) + 1):
            best.append(max(best[b] + (other.scores[other.ids[text[b:end]]] if text[b:end] in other.ids else other.worst)
                            for b in range(max(0, end - 16), end) if text[b:end] in other.ids or b == end - 1))
        found = [p for part in other.segment(list(text)) for p in part]
        assert "".join(found) == text
        assert sum(other.scores[other.ids[p]] if p in other.ids else other.worst for p in found) == pytest.approx(best[-1])


def test_query_restores_every_text(spark):
    rows = pieces.piece_ids_at(spark, data_dir("sf0.001")).collect()
    assert len(rows) == len(given(spark)) and all(r.restored and r.n_pieces == len(r.ids) for r in rows)


def test_null_and_empty(spark):
    found = pieces.decode_pieces(pieces.encode_pieces(table(spark, [None, "", "a"])))
    assert [(len(r.ids), r.decoded) for r in found.collect()] == [(0, ""), (0, ""), (1, "a")]
    assert found.limit(0).count() == 0
    again = pieces.encode_pieces(found.filter("text = 'a'").withColumn("text", found["decoded"]))  # replaces the ids that are there
    assert [len(r.ids) for r in again.union(again).collect()] == [1, 1]
    assert pieces.encode_pieces(table(spark, [])).count() == 0
