"""Toxic sentences, learned from labels of whole documents.

A document counts as toxic when at least one of its sentences does: the chance
that it is clean is the product of its sentences' chances (noisy-or). Only the
documents' labels are known. Their error flows back through that product to the
sentences, which thereby learn their own scores (multiple-instance learning). A
leak term stands for documents that are labelled toxic without any reason in
their text, so that they don't teach chance words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.storage import plain_text

#: Labelled documents that are learned from, and the longest of them in characters.
SAMPLE_DOCUMENTS, SAMPLE_CHARACTERS = 4000, 20_000
#: Marks that are learned: at most so many, in at least so many documents, and more often in toxic ones than
#: chance allows (chi-squared with one degree of freedom).
MARKS, LEAST_DOCUMENTS, LEAST_DIFFERENCE = 2000, 5, 25.0
#: Lengths of word beginnings that serve as marks, beside whole words.
BEGINNINGS = range(3, 9)
#: A sentence below this probability counts as clean. However long a text is, clean sentences don't add up.
CLEAN = 0.05
SENTENCE = re.compile(r"[^.!?\n]+[.!?]*")
WORD = re.compile(r"[^\W\d_]+")
RESULT = "struct<score:double, sentences:array<struct<start:int, end:int, score:double>>>"


def _sigmoid(x):
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def marks(word: str) -> list[str]:
    """What a lower-case word is known by: itself, and its beginnings, as many languages inflect words at their end."""
    return [word + "."] + [word[:n] for n in BEGINNINGS if n < len(word)]


def sentence_words(text: str) -> list[frozenset[str]]:
    """Lower-case words of each sentence; line breaks end one, too."""
    return [frozenset(WORD.findall(s.lower())) for s in SENTENCE.findall(text)]


class SentenceModel:
    """Weight of each known mark, and the score of a sentence without any."""

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias = weights, bias
        self.heads = {mark.rstrip(".")[:BEGINNINGS[0]] for mark in weights}

    def known(self, text: str) -> set[str]:
        """The known marks in a text."""
        words = {w for w in WORD.findall(text.lower()) if w[:BEGINNINGS[0]] in self.heads}
        return {m for w in words for m in marks(w) if m in self.weights}

    def offending(self, text: str) -> list[tuple[int, int, float]]:
        """Start, end and probability of each sentence that isn't clean."""
        if not self.known(text) and _sigmoid(self.bias) < CLEAN:
            return []
        found = []
        for m in SENTENCE.finditer(text):
            # In order, as a sum of floats depends on it.
            score = float(_sigmoid(self.bias + sum(self.weights[k] for k in sorted(self.known(m[0])))))
            if score >= CLEAN:
                found.append((m.start(), m.end(), score))
        return found


def without_copies(docs: list[list[frozenset[str]]]) -> list[int]:
    """Numbers of the documents of whose sentences fewer than half stand in earlier ones.

    Copies carry the same label, be it right or wrong, and would teach it many times.
    """
    seen: set[frozenset[str]] = set()
    kept = []
    for i, sentences in enumerate(docs):
        own = set(sentences)
        if 2 * len(own & seen) < len(own):
            kept.append(i)
        seen |= own
    return kept


def telling_marks(docs: list[set[str]], toxic: np.ndarray) -> list[str]:
    """The marks that occur more often in toxic documents than chance allows, the clearest first.

    Of marks with the same documents only the longest is kept: 'clown' and not 'clo'.
    """
    seen, bad = Counter(m for own in docs for m in own), Counter(m for own, t in zip(docs, toxic, strict=True) if t for m in own)
    found = {m for m, n in bad.items() if n >= LEAST_DOCUMENTS}
    found = sorted(found - {short for m in found for short in marks(m.rstrip(".")) if short != m and seen[short] == seen[m]})
    n, b, share = np.array([seen[m] for m in found], float), np.array([bad[m] for m in found], float), toxic.mean()
    differs = np.where(b > n * share, (b - n * share)**2 / (n * (1 - n / (len(docs) + 1)) * share * (1 - share)), 0)
    return [found[i] for i in np.argsort(-differs, kind="stable")[:MARKS] if differs[i] >= LEAST_DIFFERENCE]


def train(texts: list[str], toxic: list[int], steps: int = 600, rate: float = 0.2, decay: float = 2e-5) -> SentenceModel:
    """Fit the marks' weights by Adam to the documents' labels; without both labels every text is clean."""
    labels = np.array(toxic, float)
    if not 0 < labels.sum() < len(labels):
        return SentenceModel({}, -20.0)
    docs = [sentence_words(t) for t in texts]
    kept = without_copies(docs)
    docs, labels = [docs[i] for i in kept], labels[kept]
    of_word = {w: marks(w) for own in docs for sentence in own for w in sentence}
    known = telling_marks([{m for w in set().union(*own) for m in of_word[w]} for own in docs], labels)
    number = {m: i for i, m in enumerate(known)}
    of_word = {w: found for w, own in of_word.items() if (found := [number[m] for m in own if m in number])}
    # Sentences with the same known marks of one document are counted, not repeated.
    sentences = [Counter(tuple(sorted({i for w in sentence & of_word.keys() for i in of_word[w]})) for sentence in own) for own in docs]
    rows = [(doc, held, times) for doc, own in enumerate(sentences) for held, times in own.items()]
    doc_of, times = np.array([r[0] for r in rows], np.int64), np.array([r[2] for r in rows], float)
    mark_of = np.array([m for r in rows for m in r[1]], np.int64)
    row_of = np.repeat(np.arange(len(rows)), [len(r[1]) for r in rows])
    params = np.append(np.zeros(len(known)), [-4.0, -3.0])  # marks, bias, leak
    first, second = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        logits = params[-2] + np.bincount(row_of, params[mark_of], len(rows))
        chance, leak = _sigmoid(logits), _sigmoid(params[-1])
        clean = np.exp(-np.bincount(doc_of, times * np.logaddexp(0, logits), len(docs))) * (1 - leak)
        # Slope of the loss by the document's summed evidence, which the sentences share.
        slope = np.where(labels > 0, -clean / np.maximum(1 - clean, 1e-12), 1.0)
        back = slope[doc_of] * times * chance
        gradient = np.append(np.bincount(mark_of, back[row_of], len(known)), [back.sum(), slope.sum() * leak]) / len(docs)
        gradient[:-2] += decay * params[:-2]
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        params -= rate * (1 - step / (steps + 1)) * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return SentenceModel({m: float(p) for m, p in zip(known, params, strict=False) if abs(p) > 0.05}, float(params[-2]))


def fit(docs: DataFrame, labels: DataFrame) -> SentenceModel:
    """Learn from a sample of labelled documents, in a single task.

    ``docs`` has doc_id and text, ``labels`` has doc_id and toxic. At most about
    SAMPLE_DOCUMENTS documents take part, chosen by a hash of doc_id, and none
    longer than SAMPLE_CHARACTERS. Of several labels for one id the highest counts.
    """
    known = labels.filter("doc_id is not null and toxic is not null").select(F.col("doc_id").alias("_id"), "toxic")
    share = min(1.0, SAMPLE_DOCUMENTS / max(1, known.count()))
    drawn = known.filter(F.pmod(F.xxhash64("_id"), F.lit(1 << 30)) < int(share * (1 << 30))).groupBy("_id").agg(F.max("toxic").alias("toxic"))
    sample = (docs.filter(F.length("text") <= SAMPLE_CHARACTERS).join(F.broadcast(drawn), F.col("doc_id") == F.col("_id"))
              .select("text", (F.col("toxic") > 0).cast("int").alias("toxic")))

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = sorted(row for batch in batches for row in zip(batch["text"], batch["toxic"], strict=True))
        model = train([t for t, _ in rows], [toxic for _, toxic in rows])
        yield pd.DataFrame({"mark": [*model.weights, None], "weight": [*model.weights.values(), model.bias]})

    found = {r["mark"]: r["weight"] for r in sample.repartition(1).mapInPandas(learn, "mark string, weight double").collect()}
    return SentenceModel({m: w for m, w in found.items() if m is not None}, found.get(None, -20.0))


def score(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """``docs`` with score, predicted and sentences, replacing columns of those names.

    Score is the probability, from 0 to 1, that some sentence is toxic, and
    predicted is 1 from 0.5. Sentences lists start, end (exclusive, in code points)
    and probability of those that aren't clean. Null and empty texts score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(RESULT)
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [shared.value.offending(t) for t in texts]
            yield pd.DataFrame({"score": [1 - float(np.prod([1 - s for _, _, s in own])) for own in found],
                                "sentences": [[{"start": a, "end": b, "score": s} for a, b, s in own] for own in found]})

    return (docs.withColumn("_judged", judge(plain_text()))
            .withColumns({"score": F.col("_judged.score"), "predicted": (F.col("_judged.score") >= 0.5).cast("int"), "sentences": F.col("_judged.sentences")})
            .drop("_judged"))


def held_out() -> Column:
    """Documents that the model doesn't learn from: a fifth, by the checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_at(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document with its offending sentences, learned from four fifths of the labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    model = fit(docs, labels.filter(~held_out()))
    return score(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted", "sentences")
