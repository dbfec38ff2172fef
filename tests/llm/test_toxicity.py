"""Toxic sentences: held-out labels, located sentences and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

from almanac.llm.toxicity import SENTENCE, fit, score, toxicity_at, train
from tests.conftest import data_dir
from tests.llm.rows import table

CLEAN_WORDS = [a + b for a in ("ba", "le", "mi", "ro", "tu", "sen") for b in ("dan", "fel", "gor", "hin", "kus", "lom", "nar", "pid")]


def made_up(seed, count, sentences=12):
    """Documents and labels; a toxic one has a single sentence with a slur, which is inflected at its end."""
    draw = random.Random(seed)
    texts, labels, places = [], [], []
    for _ in range(count):
        own = [" ".join(draw.choices(CLEAN_WORDS, k=8)) for _ in range(draw.randint(1, sentences))]
        toxic = draw.random() < 0.3
        at = draw.randrange(len(own))
        if toxic:
            own[at] += draw.choice([" grumpf", " vexelor", " vexelan", " vexelu"])
        texts.append(". ".join(own) + ".")
        labels.append(int(toxic or draw.random() < 0.03))  # a few labels have no reason
        places.append(at if toxic else None)
    return texts, labels, places


def test_learns_sentences_from_labels_of_documents():
    model = train(*made_up(1, 900)[:2])
    texts, _, places = made_up(2, 400)
    for text, place in zip(texts, places, strict=True):
        sentences = [m.span() for m in SENTENCE.finditer(text)]
        assert [(a, b) for a, b, s in model.offending(text) if s >= 0.5] == ([] if place is None else [sentences[place]])
    assert model.offending(" ".join(t for t, p in zip(texts, places, strict=True) if p is None) * 20) == []


def test_scores_of_odd_rows(spark):
    texts, labels, _ = made_up(3, 600)
    docs = table(spark, texts)
    model = fit(docs, spark.createDataFrame([*enumerate(labels), (None, 1), (3, None), (10**6, 1)], "doc_id long, toxic int"))
    odd = [None, "", " .!?\n", "GRUMPF", "badan lefel. Grumpf mihin! rogor", "x" * 200_000, "grumpf"]
    rows = score(table(spark, odd), model).orderBy("doc_id").collect()
    assert [r.predicted for r in rows] == [0, 0, 0, 1, 1, 0, 1]
    assert rows[0].score == 0.0 and rows[3].score == rows[6].score and rows[0].blob == "n0"
    assert [(s.start, s.end) for s in rows[4].sentences] == [(12, 26)]


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(0, 0), (1, 0)]])
def test_without_both_labels_everything_is_clean(spark, labels):
    docs = table(spark, ["some text", "more text"])
    found = score(docs, fit(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))).collect()
    assert [(r.predicted, r.sentences) for r in found] == [(0, []), (0, [])] and max(r.score for r in found) < 1e-6
    assert score(docs.limit(0), fit(docs.limit(0), spark.createDataFrame(labels, "doc_id long, toxic int"))).count() == 0


def test_held_out_labels(spark):
    folder = data_dir("sf0.1")
    found = toxicity_at(spark, folder).filter("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").select("toxic", "predicted").collect()
    toxic, clean = ([r.predicted for r in found if r.toxic == t] for t in (1, 0))
    assert len(toxic) > 50 and sum(toxic) / len(toxic) > 0.8 and sum(clean) / len(clean) < 0.01
