"""Language identification by a bidirectional recurrent network over bytes.

Two gated recurrent layers read the bytes between two white spaces, one from each
end, and every position gets a probability for each language. A document's
probabilities pool those of all its positions. As the layers start afresh at each
word, equal words are labelled once per task, however often they occur.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.storage import expect_long_rows, make_room, plain_text

#: Training sample: so many documents, balanced over languages, and so many characters of each.
SAMPLE_DOCUMENTS, SAMPLE_CHARACTERS = 4000, 300
#: Longer words are read in parts of this many bytes.
LONGEST = 24
#: Words whose scores a task keeps, about 30 MB; when they are more, the rare ones go.
WORDS_KEPT = 150_000
#: Words labelled at once; their states fit into a core's cache.
BATCH = 512
#: Characters of texts that are labelled together.
TOGETHER = 1_000_000


def _sigmoid(x: np.ndarray) -> np.ndarray:
    out = np.tanh(0.5 * x)
    out *= 0.5
    out += 0.5
    return out


@dataclass
class Network:
    """Weights: per direction the gates' inputs for each byte, recurrence and bias; then the output layer."""

    languages: list[str]
    weights: dict[str, np.ndarray]

    @classmethod
    def start(cls, languages: list[str], hidden: int, rng: np.random.Generator) -> Network:
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(hidden)).astype(np.float32)
        weights = {}
        for way in ("forth", "back"):
            weights |= {f"{way}_in": draw(256, 3 * hidden), f"{way}_rec": draw(hidden, 3 * hidden), f"{way}_bias": np.zeros(3 * hidden, np.float32)}
        return cls(languages, weights | {"out": draw(2 * hidden, len(languages)), "out_bias": np.zeros(len(languages), np.float32)})

    def _read(self, way: str, words: np.ndarray, keep: list | None) -> np.ndarray:
        """States after each byte (position, word, unit), in the direction of ``way``."""
        w_in, w_rec, bias = (self.weights[f"{way}_{k}"] for k in ("in", "rec", "bias"))
        n = w_rec.shape[0]
        state = np.zeros((len(words), n), np.float32)
        states = np.empty((words.shape[1], *state.shape), np.float32)
        steps = range(words.shape[1])
        for t in steps if way == "forth" else reversed(steps):
            given, recurrent = w_in.take(words[:, t], axis=0), state @ w_rec
            recurrent += bias
            gates = _sigmoid(given[:, :2 * n] + recurrent[:, :2 * n])
            update, reset = gates[:, :n], gates[:, n:]
            new = reset * recurrent[:, 2 * n:]
            new += given[:, 2 * n:]
            np.tanh(new, out=new)
            if keep is not None:
                keep.append((t, state, update, reset, new, recurrent[:, 2 * n:]))
            state = np.subtract(state, new, out=states[t])
            state *= update
            state += new
        return states

    def label(self, words: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Log-probabilities (position, word, language) for words of one length, given as rows of bytes."""
        both = np.concatenate([self._read(way, words, None if keep is None else keep.setdefault(way, []))
                               for way in ("forth", "back")], axis=2)
        if keep is not None:
            keep["states"] = both
        scores = both @ self.weights["out"] + self.weights["out_bias"]
        scores -= scores.max(axis=2, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=2, keepdims=True))

    def gradients(self, words: np.ndarray, targets: np.ndarray) -> dict[str, np.ndarray]:
        """Back-propagation through time of the mean loss over all positions."""
        keep: dict = {}
        error = np.exp(self.label(words, keep))
        error[:, np.arange(len(words)), targets] -= 1
        error /= error.shape[0] * error.shape[1]
        flat, states = error.reshape(-1, error.shape[2]), keep["states"].reshape(-1, keep["states"].shape[2])
        found = {"out": states.T @ flat, "out_bias": flat.sum(axis=0)}
        from_output, n = error @ self.weights["out"].T, states.shape[1] // 2
        for half, way in enumerate(("forth", "back")):
            w_rec = self.weights[f"{way}_rec"]
            found |= {f"{way}_{k}": np.zeros_like(self.weights[f"{way}_{k}"]) for k in ("in", "rec", "bias")}
            later = np.zeros((len(words), n), np.float32)
            for t, before, update, reset, new, recurrent in reversed(keep[way]):
                total = later + from_output[t][:, half * n:(half + 1) * n]
                d_new = total * (1 - update) * (1 - new * new)
                d_update = total * (before - new) * update * (1 - update)
                d_reset = d_new * recurrent * reset * (1 - reset)
                d_recurrent = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
                np.add.at(found[f"{way}_in"], words[:, t], np.concatenate([d_update, d_reset, d_new], axis=1))
                found[f"{way}_rec"] += before.T @ d_recurrent
                found[f"{way}_bias"] += d_recurrent.sum(axis=0)
                later = total * update + d_recurrent @ w_rec.T
        return found


def word_parts(text: str) -> list[bytes]:
    """Lower-case words as bytes, with their digits and punctuation; long ones in parts."""
    words = text.lower().encode("utf-8", "replace").split()
    if max(map(len, words), default=0) <= LONGEST:
        return words
    return [w[i:i + LONGEST] for w in words for i in range(0, len(w), LONGEST)]


def _by_length(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indexes and bytes of the words of each length."""
    groups = defaultdict(list)
    for i, word in enumerate(words):
        groups[len(word)].append(i)
    for length, own in groups.items():
        yield np.array(own), np.frombuffer(b"".join([words[i] for i in own]), np.uint8).reshape(-1, length)


def train(texts: list[str], languages: list[str], hidden: int = 16, passes: int = 4, batch: int = 512, steps: int = 600, seed: int = 1) -> Network:
    """Fit a network to texts of known language by Adam, in at least so many passes and steps."""
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    network = Network.start(names, hidden, rng)
    words, targets = [], []
    for text, language in zip(texts, languages, strict=True):
        own = word_parts(text)
        words += own
        targets += [names.index(language)] * len(own)
    target = np.array(targets)
    batches = []
    for own, rows in _by_length(words):
        order = rng.permutation(len(own))
        batches += [(rows[order[i:i + batch]], target[own[order[i:i + batch]]]) for i in range(0, len(own), batch)]
    first = {k: np.zeros_like(v) for k, v in network.weights.items()}
    second = {k: np.zeros_like(v) for k, v in network.weights.items()}
    passes = max(passes, -(-steps // len(batches)))
    step, steps, largest = 0, passes * len(batches), max(len(rows) for rows, _ in batches)
    for _ in range(passes):
        for i in rng.permutation(len(batches)):
            step += 1
            rate = 0.02 * (1 - step / (steps + 1)) * len(batches[i][0]) / largest
            for k, g in network.gradients(*batches[i]).items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                network.weights[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return network


class Labeller:
    """Pools the positions' log-probabilities of whole texts."""

    def __init__(self, network: Network):
        self.network, self.known = network, {}
        self.scores = np.empty((0, len(network.languages) + 1), np.float32)
        self.met = np.empty(0, np.int64)

    def pool_all(self, texts: Iterable[str]) -> np.ndarray:
        """``pool`` for any number of texts, some at a time."""
        found, waiting, size = [], [], 0
        for text in texts:
            waiting.append(text)
            size += len(text)
            if size > TOGETHER:
                found.append(self.pool(waiting))
                waiting, size = [], 0
        return np.concatenate([*found, self.pool(waiting)])

    def _forget(self) -> None:
        """Keep the words that several texts had, at most half of the store."""
        often = np.argsort(-self.met, kind="stable")[:WORDS_KEPT // 2]
        often = np.sort(often[self.met[often] > 1])
        place = np.full(len(self.met), -1)
        place[often] = np.arange(len(often))
        self.known = {w: int(place[i]) for w, i in self.known.items() if place[i] >= 0}
        self.scores, self.met = self.scores[often], self.met[often] // 2

    def pool(self, texts: list[str]) -> np.ndarray:
        """Per text the mean over positions for each language; zeros for a text without words."""
        if len(self.known) > WORDS_KEPT:
            self._forget()
        parts = [word_parts(t) for t in texts]
        new = list({w for own in parts for w in own if w not in self.known})
        added = np.empty((len(new), self.scores.shape[1]), np.float32)
        for own, rows in _by_length(new):
            for at in range(0, len(own), BATCH):
                labels = self.network.label(rows[at:at + BATCH])
                added[own[at:at + BATCH], :-1] = labels.sum(axis=0)
                added[own[at:at + BATCH], -1] = len(labels)
        self.known.update(zip(new, range(len(self.scores), len(self.scores) + len(new)), strict=True))
        self.scores = np.concatenate([self.scores, added])
        self.met = np.concatenate([self.met, np.zeros(len(new), np.int64)])
        out = np.zeros((len(texts), self.scores.shape[1] - 1))
        for i, own in enumerate(parts):
            if own:
                at = np.fromiter(map(self.known.__getitem__, own), np.int64, len(own))
                self.met[at] += 1  # once for each text
                total = self.scores.take(at, axis=0).sum(axis=0, dtype=np.float64)
                out[i] = total[:-1] / total[-1]
        return out


def training_sample(labelled: DataFrame, documents: int = SAMPLE_DOCUMENTS, characters: int = SAMPLE_CHARACTERS) -> tuple[list[str], list[str]]:
    """Passages and languages of about ``documents`` rows of ``text`` and ``lang``, equally many of each language if there are.

    The rows and the passage in each follow from a hash of the text. Only the drawn rows leave their tasks.
    """
    labelled = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\S")).select("text", "lang")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return [], []
    wanted, open_languages, left = {}, sorted(counts, key=counts.get), documents
    for n, language in enumerate(open_languages):  # what a rare language can't fill goes to the others
        wanted[language] = min(counts[language], left // (len(counts) - n))
        left -= wanted[language]
    share = F.create_map(*[F.lit(x) for k, n in wanted.items() for x in (k, n / counts[k])])[F.col("lang")]
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    start = F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.lit(1), F.char_length("text") - characters)).cast("int") + 1
    rows = labelled.filter(draw < share).select("lang", F.substring("text", start, F.lit(characters)).alias("part")).collect()
    rows.sort()
    return [r["part"] for r in rows], [r["lang"] for r in rows]


def fit(labelled: DataFrame, **options) -> Network | None:
    """A network for the languages of ``labelled``; None where no row has both words and a language."""
    texts, languages = training_sample(labelled)
    return train(texts, languages, **options) if any(map(word_parts, texts)) else None


def identify(docs: DataFrame, network: Network | None) -> DataFrame:
    """``docs`` with lang_pred and score, replacing columns of those names.

    A null text or one without any letter is ``und`` with score 0, and so is every
    text without a network. Score is the predicted language's share of the pooled
    probability, from 0 to 1. Equal texts get equal results.
    """
    if network is None:
        return docs.withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0)})
    expect_long_rows(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(pickle.dumps(network))
    names = np.array(network.languages, object)

    @F.pandas_udf("struct<lang:string, score:double>")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        make_room()
        labeller = Labeller(pickle.loads(model.value))
        for texts in batches:
            pooled = np.exp(labeller.pool_all(texts))
            yield pd.DataFrame({"lang": names[pooled.argmax(axis=1)], "score": pooled.max(axis=1) / pooled.sum(axis=1)})

    letters: Column = plain_text().rlike(r"\p{L}")
    # Spark would otherwise label each text a second time for a filter on the result.
    found = docs.withColumn("_found", predict.asNondeterministic()(plain_text()))
    return (found.withColumns({"lang_pred": F.when(letters, F.col("_found.lang")).otherwise("und"),
                               "score": F.when(letters, F.col("_found.score")).otherwise(0.0)}).drop("_found"))


def held_out() -> Column:
    """Documents that no model here learns from: a quarter, by the checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def languages_at(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, by a network that learns from three quarters of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    network = fit(docs.filter(~held_out()))
    return identify(docs.select("doc_id", "text"), network).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
