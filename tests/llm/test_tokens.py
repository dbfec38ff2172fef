"""Token ids and counts against the library on whole texts."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from almanac.llm import token_counts, tokens
from tests.conftest import data_dir
from tests.llm.rows import given, table

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = ["", " \n\t ", "It's THE end.,., x!!y 12ab", "a\x1cb \x1d c", "é ́ ÀÉ, straße. ΑΣ σ", "<|endoftext|>a <|ENDOFTEXT|>",
       "don't 'S 'll x'S", " a b\u0085c", "word" * 500, "🙂🙂 𝔘x, ...", "ǅa. K", "TARİHİ. TARİHİ, İ., İSTANBUL."]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


@pytest.mark.parametrize(("chunk", "overlap"), [(32768, 512), (40, 4), (7, 1)])
def test_ids_equal_the_library(library, chunk, overlap):
    with open(PATH, encoding="utf-8") as file:
        encoder = tokens.TextEncoder(file.read(), chunk, overlap)
    for text in [*ODD, " ".join(ODD), "".join(ODD) * 3, "x" * 300 + " " + "y" * 300]:
        got = np.frombuffer(encoder.encode(text), encoder.dtype).tolist()
        assert got == library.encode(text, add_special_tokens=False).ids, text


def test_words_in_parts_and_a_bounded_store(library, monkeypatch):
    monkeypatch.setattr(tokens, "PART", 5)
    monkeypatch.setattr(tokens, "WORDS_KEPT", 50)
    with open(PATH, encoding="utf-8") as file:
        encoder = tokens.TextEncoder(file.read())
    unspaced = "".join(chr(0x4E00 + i * 7 % 20000) for i in range(90_000))
    for text in [*ODD, " ".join(ODD), unspaced, "  ".join(unspaced[i:i + 300] for i in range(0, 90_000, 300))]:
        assert np.frombuffer(encoder.encode_words(text), encoder.dtype).tolist() == library.encode(text, add_special_tokens=False).ids
    assert max(map(len, encoder.words)) <= tokens.LONGEST_KEPT and len(encoder.words) < 400


def test_query_counts_whole_texts(spark, library):
    texts = given(spark)
    rows = token_counts.token_counts_at(spark, data_dir("sf0.001")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        n = len(library.encode(texts[row.doc_id], add_special_tokens=False))
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(texts[row.doc_id].encode()), n, n > 2048)


def test_null_and_empty(spark):
    rows = token_counts.count_tokens(table(spark, [None, "", "a b"])).collect()
    assert [(r.n_bytes, r.n_tokens) for r in rows] == [(0, 0), (0, 0), (3, 2)]
    assert token_counts.count_tokens(table(spark, ["a"]).limit(0)).count() == 0
    repeated = token_counts.count_tokens(spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a")], "doc_id long, text string"))
    assert sorted(r.n_tokens for r in repeated.collect()) == [1, 2, 2]
