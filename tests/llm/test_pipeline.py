"""The stages' decisions on small made-up documents, and the whole pipeline."""

import random

import corpus_pipeline as pipeline
from almanac.llm.storage import stored
from tests.conftest import data_dir


def test_each_stage_acts_and_leaves_clean_texts(spark):
    rng = random.Random(8)
    words = {"en": ["the", "and", "thing", "that", "with", "shall"], "de": ["der", "und", "nicht", "schön", "über", "zeit"]}
    make = lambda lang, n: " ".join(rng.choice(words[lang]) + str(rng.randrange(99)) for _ in range(n))
    shared, first = make("en", 60), make("de", 80)
    texts = [(make("en", 70), "en"), (first, "de"), (first + " neu", "de"), ("12345 !!", None), (None, None), (make("en", 50) + " " + shared, "en"),
             (shared + " " + make("en", 50), None), (make("de", 50) + " token=abcdef0123 ende", "de")]  # the token is made up
    docs = spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, (t, lang) in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    kept = []
    for _, stage in pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, ""), "stage")
        assert docs.columns == list(pipeline.COLUMNS)
        kept.append({r.doc_id: r for r in docs.collect()})
    assert sorted(kept[0]) == [0, 1, 2, 5, 6, 7] and kept[0][6].lang == "en"
    assert sorted(kept[1]) == sorted(kept[2]) == sorted(kept[3]) == [0, 1, 5, 6, 7]
    assert kept[2][5].text == texts[5][0] and shared not in kept[2][6].text and len(kept[2][6].text) > 100
    assert "[SECRET]" in kept[3][7].text and kept[3][0].text == texts[0][0]


def test_repeated_and_missing_ids_lose_no_texts(spark):
    rng = random.Random(9)
    make = lambda: " ".join(f"w{rng.randrange(9999)}" for _ in range(30))
    one, other, *lone = [make() for _ in range(6)]
    rows = [(1, one), (1, one), (1, other), *[(None, t) for t in lone], (2, make()), (0, other + " end")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    left = pipeline.drop_near_copies(spark, docs, "")
    # Of the near copies under 0 and 1, that with an id to itself stays; the other text under 1 isn't touched.
    assert sorted(r.text for r in left.collect()) == sorted({t for _, t in rows} - {other})


def test_run_on_given_documents(spark):
    rows = pipeline.run(spark, data_dir("sf0.001"))
    assert rows.count() > 100 and rows.filter("size(ids) <> length").count() == 0


def test_tables_without_rows_or_languages(spark):
    docs = spark.createDataFrame([(1, "abc", None, None, None)], "doc_id long, text string, lang string, source string, n_chars long")
    for frame, left in ((docs, 1), (docs.limit(0), 0)):
        for _, stage in pipeline.STAGES:
            frame = stored(stage(spark, frame, ""), "stage")
        assert frame.count() == left
