"""SentencePiece encoding and decoding by a streaming Viterbi search.

The search keeps, for each position, the best way to reach it. Only positions
within the longest piece's length can still be continued; once the ways to all
of them run through one boundary, the ids before it are final and leave the
window. Texts are read in parts, so that memory is bounded by the window and a
part, not by the text. Where a model's pieces don't reach over the start of a
word, a word's ids are kept for its next occurrence instead of searched again.

Two kinds of models are read. For ``unigram`` the best way has the highest sum
of piece scores. For ``bpe`` it is the one that merging in order of score leads
to: each prefix has exactly one such way, and it is the one whose neighbouring
pieces merging would leave side by side.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.storage import documents, expect_long_rows, kept
from almanac.llm.tokens import parts

SPACE = "▁"
#: A word with the spaces before it.
UNIT = re.compile(" *[^ ]+| +")
#: Words with their ids and pairs of pieces that a worker keeps, about 130 and 170 MB, and the longest such word.
WORDS_KEPT, PAIRS_KEPT, LONGEST_KEPT = 650_000, 1_000_000, 40
#: Characters whose new words are learned together.
TOGETHER = 2_000_000


class PieceModel:
    """Pieces with scores, and the two directions between text and ids."""

    def __init__(self, model: bytes, kind: str = "bpe"):
        from sentencepiece import SentencePieceProcessor

        read = SentencePieceProcessor(model_proto=model)
        ids = range(read.get_piece_size())
        special = lambda i: read.is_control(i) or read.is_unknown(i) or read.is_byte(i)
        self.ids = {read.id_to_piece(i): i for i in ids if not special(i) and not read.is_unused(i)}
        self.scores = [read.get_score(i) for i in ids]
        self.bytes = {int(read.id_to_piece(i)[3:5], 16): i for i in ids if read.is_byte(i)}
        self.unknown, self.merging = read.unk_id(), kind == "bpe"
        self.longest = max(map(len, self.ids))
        self.worst = min(self.scores) - 10
        self.normalize = read.normalize
        self.prefix = read.normalize("a").startswith(SPACE)
        # Where no piece reaches over the start of a word, words are independent of each other.
        self.by_word = not any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        # Pieces can be looked up with plain spaces too: strings without SPACE are cut and hashed faster.
        self.ids |= {piece.replace(SPACE, " "): i for piece, i in self.ids.items()}
        self.same = {piece: piece for piece in self.ids}  # one string for each piece, however often it is kept
        self.words: dict[str, bytes] = {}
        self.pairs: dict[tuple[str, str], bool] = {}
        spelled = {i: piece.replace(SPACE, " ").encode() for piece, i in self.ids.items()}
        spelled |= {i: bytes([b]) for b, i in self.bytes.items()} | {self.unknown: " ⁇ ".encode()}
        self.spelled = [spelled.get(i, b"") for i in ids]

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text by merging the best neighbours first, the left ones of equals."""
        parts = list(text)
        while True:
            best, at = None, 0
            for n in range(len(parts) - 1):
                known = self.ids.get(parts[n] + parts[n + 1])
                if known is not None and (best is None or self.scores[known] > best):
                    best, at = self.scores[known], n
            if best is None:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging leaves these two pieces as they are; nothing stands left of a text's first."""
        key = (left, right)
        if key not in self.pairs:
            if len(self.pairs) > PAIRS_KEPT:
                self.pairs.clear()
            self.pairs[key] = self.merged(left + right) == ([left, right] if left else [right])
        return self.pairs[key]

    def _extend(self, window: str, last: list[str], score: list[float], stop: int) -> None:
        if self.merging:
            self._extend_merged(window, last, stop)
        else:
            self._extend_scored(window, last, score, stop)

    def _extend_merged(self, window: str, last: list[str], stop: int) -> None:
        """Add the last piece of the way that merging leads to, for each position up to ``stop``.

        As only one piece can be right, the likely ones come first: the piece
        before with one character more, and that character alone.
        """
        known, pairs = self.same.get, self.pairs
        for end in range(len(last), stop + 1):
            for begin in (max(0, end - 1 - len(last[-1])), end - 1):
                piece = known(window[begin:end])
                if piece is not None and (pairs.get((last[begin], piece)) or self.stay_apart(last[begin], piece)):
                    break
            else:
                for begin in range(max(0, end - self.longest), end):
                    piece = known(window[begin:end])
                    if piece is not None and self.stay_apart(last[begin], piece):
                        break
                else:
                    piece = window[end - 1:end]  # a character of its own, as no piece fits
            last.append(piece)

    def _extend_scored(self, window: str, last: list[str], score: list[float], stop: int) -> None:
        """Add last piece and score of the best way to each position up to ``stop``."""
        for end in range(len(last), stop + 1):
            best = (window[end - 1:end], score[end - 1] + self.worst)
            for begin in range(max(0, end - self.longest), end):
                known = self.ids.get(window[begin:end])
                if known is not None and score[begin] + self.scores[known] > best[1]:
                    best = (window[begin:end], score[begin] + self.scores[known])
            last.append(best[0])
            score.append(best[1])

    def segment(self, parts: Iterable[str]) -> Iterator[list[str]]:
        """Pieces of a normalized text that arrives in parts, given out as soon as they are final."""
        window, last, score, checked = "", [""], [0.0], 0
        for part in parts:
            window += part
            while len(last) <= len(window):
                end = min(len(window), checked + self.longest)
                self._extend(window, last, score, end)
                if end - checked < self.longest:
                    continue
                final, checked = self._shared_boundary(last), end
                if final:
                    yield self._way(last, final)
                    window, last, checked = window[final:], last[final:], end - final
                    score = [x - score[final] for x in score[final:]]
        yield self._way(last, len(window))

    def _shared_boundary(self, last: list[str]) -> int:
        """The boundary that the ways to all positions from which a piece can still start have in common."""
        alive = set(range(max(0, len(last) - self.longest), len(last)))
        while len(alive) > 1:
            top = max(alive)
            alive.remove(top)
            alive.add(top - len(last[top]))
        return alive.pop()

    @staticmethod
    def _way(last: list[str], end: int) -> list[str]:
        found = []
        while end:
            found.append(last[end])
            end -= len(last[end])
        return found[::-1]

    def _packed(self, pieces: Iterable[str]) -> bytes:
        """Ids of pieces; characters without a piece are spelled in bytes."""
        out: list[int] = []
        for piece in pieces:
            known = self.ids.get(piece)
            if known is not None:
                out.append(known)
            else:
                out += [self.bytes.get(b, self.unknown) for b in piece.encode()]
        return array("i", out).tobytes()

    def _learn(self, words: Iterable[str]) -> None:
        """Find the ids of new words. In sorted order, each continues the search where it parts from the one before."""
        before, last, score = "", [""], [0.0]
        for word in sorted(words):
            if len(word) > LONGEST_KEPT:
                self.words[word] = self._packed(chain.from_iterable(self.segment([word])))
                continue
            shared, most = 0, min(len(before), len(word))
            while shared < most and before[shared] == word[shared]:
                shared += 1
            del last[shared + 1:], score[shared + 1:]
            self._extend(word, last, score, len(word))
            self.words[word] = self._packed(self._way(last, len(word)))
            before = word

    def plain(self, text: str) -> Iterator[str]:
        """The normalized text in parts that end before a space, with plain spaces."""
        for n, part in enumerate(parts(text)):
            found = self.normalize(part).replace(SPACE, " ")
            yield found[1:] if n and self.prefix else found  # only a text's start gets a space of its own

    def encode_all(self, texts: Iterable[str]) -> list[np.ndarray]:
        """Ids of each text."""
        if not self.by_word:
            return [np.frombuffer(self._packed(chain.from_iterable(self.segment(self.plain(text)))), "i4") for text in texts]
        done: list[list[bytes]] = []
        waiting: list[tuple[int, list[str]]] = []
        size = 0
        for n, text in enumerate(texts):
            done.append([])
            for part in self.plain(text):
                waiting.append((n, UNIT.findall(part)))
                size += len(part)
                if size > TOGETHER:
                    self._look_up(waiting, done)
                    waiting, size = [], 0
        self._look_up(waiting, done)
        return [np.frombuffer(b"".join(own), "i4") for own in done]

    def _look_up(self, waiting: list[tuple[int, list[str]]], done: list[list[bytes]]) -> None:
        """Add the ids of each part's words to those of its text."""
        if len(self.words) > WORDS_KEPT:
            self.words.clear()
        new = set().union(*[words for _, words in waiting]).difference(self.words)
        self._learn(new)
        for n, words in waiting:
            done[n].append(b"".join(map(self.words.__getitem__, words)))
        for word in new:
            if len(word) > LONGEST_KEPT:
                del self.words[word]

    def encode(self, text: str) -> np.ndarray:
        return self.encode_all([text])[0]

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.spelled.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


def read_model(spark: SparkSession, path: str | None = None, name: str = "piece_bpe_32k.model"):
    """The model file as a broadcast variable; by default ``name`` in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def _loaded(model: bytes, kind: str) -> PieceModel:
    return kept(("pieces", kind, model), lambda: PieceModel(model, kind))


def encode_pieces(docs: DataFrame, model: str | None = None, kind: str = "bpe") -> DataFrame:
    """``docs`` with ``ids``, the piece ids of the whole ``text``, and ``restored``, whether they spell that text.

    A null or empty text has no ids. Columns of those names are replaced. Repeated
    rows are encoded each for itself.
    """
    expect_long_rows(docs.sparkSession)
    shared = read_model(docs.sparkSession, model)

    @F.pandas_udf("struct<ids:array<int>, restored:boolean>")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        loaded = _loaded(shared.value, kind)
        for texts in batches:
            texts = texts.fillna("")
            ids = loaded.encode_all(texts)
            yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "restored": [loaded.decode(i) == t for i, t in zip(ids, texts, strict=True)]})

    found = docs.withColumn("_pieces", encoded("text"))
    return found.withColumns({"ids": F.col("_pieces.ids"), "restored": F.col("_pieces.restored")}).drop("_pieces")


def decode_pieces(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``docs`` with ``decoded``, the text that ``ids`` spell; null ids spell the empty text."""
    shared = read_model(docs.sparkSession, model)

    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decode = _loaded(shared.value, "bpe").decode
        for ids in batches:
            yield pd.Series([decode(i) if i is not None else "" for i in ids], dtype=object)

    return docs.withColumn("decoded", decoded("ids"))


def piece_ids_at(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text."""
    return encode_pieces(documents(spark, folder)).select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", "restored")
