"""Gradients against finite differences, and accuracy on documents kept from training."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from almanac.llm import language
from tests.conftest import data_dir
from tests.llm.rows import table


def test_gradients():
    rng = np.random.default_rng(3)
    network = language.Network.start(["a", "b", "c"], 5, rng)
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    words, targets = rng.integers(0, 256, (4, 6)), np.array([0, 1, 2, 1])
    loss = lambda: -network.label(words)[:, np.arange(4), targets].mean()
    found = network.gradients(words, targets)
    for name, weight in network.weights.items():
        at = np.unravel_index(np.abs(found[name]).argmax(), weight.shape)
        before = weight[at]
        weight[at] = before + 1e-2
        up = loss()
        weight[at] = before - 1e-2
        down = loss()
        weight[at] = before
        assert abs((up - down) / 2e-2 - found[name][at]) < 2e-3 + 0.02 * abs(found[name][at]), name


def test_held_out_accuracy(spark):
    truth = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("doc_id", "lang")
    found = language.languages_at(spark, data_dir("sf0.01"))
    assert found.columns == ["doc_id", "held_out", "lang_pred", "score"]
    row = found.join(truth, "doc_id").filter("held_out and lang is not null").agg(
        F.count("*").alias("n"), F.avg((F.col("lang") == F.col("lang_pred")).cast("int")).alias("right")).first()
    assert row.n > 150 and row.right > 0.97


def test_texts_without_letters(spark):
    network = language.train(["the and of", "der die und"], ["en", "de"], passes=30)
    rows = language.identify(table(spark, [None, "", "123 !?", "the the", "x" * 5000]), network).collect()
    assert [r.lang_pred for r in rows][:4] == ["und", "und", "und", "en"]
    assert all(0 <= r.score <= 1 for r in rows)
    assert language.identify(table(spark, ["a"]).limit(0), network).count() == 0


def test_pooled_words_equal_labelling_each_text(monkeypatch):
    monkeypatch.setattr(language, "WORDS_KEPT", 3)
    monkeypatch.setattr(language, "TOGETHER", 20)
    network = language.train(["the and of", "der die und"], ["en", "de"], passes=3)
    texts = ["The end, 12 of it!", "", "die straße " + "x" * 60, "the the der", "..."]
    for text, found in zip(texts, language.Labeller(network).pool_all(texts), strict=True):
        labels = [network.label(np.frombuffer(w, np.uint8)[None])[:, 0] for w in language.word_parts(text)]
        want = np.concatenate(labels).mean(axis=0) if labels else np.zeros(2)
        assert np.allclose(found, want, atol=1e-5), text


def test_every_position_is_labelled():
    assert b"".join(language.word_parts("Ab, 12!\n\tç" + "y" * 50)) == "ab,12!ç".encode() + b"y" * 50


@pytest.mark.parametrize("rows", [[], [(1, "some text", None)], [(1, " ", "en"), (2, "words", None)], [(4, None, "en")]])
def test_tables_without_anything_to_learn(spark, scratch_dir, rows):
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{scratch_dir}/documents.parquet")
    assert [(r.lang_pred, r.score) for r in language.languages_at(spark, scratch_dir).collect()] == [("und", 0.0)] * len(rows)


def test_sample_is_balanced_and_repeatable(spark):
    texts = [(f"text number {i}", "en" if i % 50 else "de") for i in range(5000)]
    docs = spark.createDataFrame(texts, "text string, lang string")
    sample = language.training_sample(docs, 1000)
    assert 700 < len(sample[0]) < 1200 and sample[1].count("de") == 100
    assert language.training_sample(docs.repartition(7), 1000) == sample
