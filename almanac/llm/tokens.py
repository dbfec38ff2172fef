"""Token ids of whole texts from a ``tokenizers`` file, for texts of any length.

Huge texts are encoded in overlapping chunks. Two neighbouring chunks are
spliced at a boundary that both share and that is proven stable: a token that
starts right after white space, where no token and no merge can reach across.
Without such a boundary in the overlap, the overlap is widened.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import SparkSession

from almanac.llm.storage import kept

#: A text is encoded whole up to this many characters, and in chunks of this size beyond it.
CHUNK = 32_768
OVERLAP = 512
#: Words whose ids a worker keeps, and the longest of them: about 60 MB. It starts afresh when they are more.
WORDS_KEPT, LONGEST_KEPT = 300_000, 40
#: Characters that are split into words at once.
PART = 1 << 16
SPACES = " \t\n\r"
#: Splitting that drops white space, so that no token depends on what lies beyond it.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_END = re.compile(r"\w ")
#: Python's split() breaks words at these characters, the tokenizer doesn't.
SEPARATORS = re.compile("[\x1c-\x1f]")


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies: itself if printable, else the next from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(others)}


BYTE_LETTERS = _byte_letters()


def spelled(word: str) -> str:
    return word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_LETTERS)


def lowered(text: str) -> str:
    """Lower case where that can't change the ids: in Latin-1 texts without special tokens."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return text
    return text if "<|" in text else text.lower()


def parts(text: str) -> Iterator[str]:
    """A text in parts of about PART characters, each but the last ending between a word and a space."""
    at = 0
    while len(text) - at > PART and (found := WORD_END.search(text, at + PART)):
        yield text[at:found.end() - 1]
        at = found.end() - 1
    yield text[at:]


class WordIds(dict):
    """Ids of a word (a text without white space), encoded when first met."""

    def __init__(self, tokenizer, dtype):
        super().__init__()
        self.tokenizer, self.dtype = tokenizer, dtype

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(".,")
        # Lower case can end a stem with a mark (that of U+0130), which joins the punctuation behind it.
        if stem != word and stem.isalpha() and max(stem) < "ɐ" and stem.lower().isalpha():
            ids = self[stem] + self[word[len(stem):]]
        elif word.isalpha() and max(word) < "Ā":
            lower = word.lower()
            ids = self[lower] if lower != word else self.pack([t.id for t in self.tokenizer.model.tokenize(spelled(word))])
        else:
            ids = self.pack(self.tokenizer.encode(word, add_special_tokens=False).ids)
        if len(word) <= LONGEST_KEPT:
            self[word] = ids
        return ids

    def pack(self, ids: list[int]) -> bytes:
        return np.array(ids, self.dtype).tobytes()


class TextEncoder:
    """Ids of texts as little-endian bytes of ``dtype``, as the library gives them for the whole text."""

    def __init__(self, definition: str, chunk: int = CHUNK, overlap: int = OVERLAP):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.chunk, self.overlap = chunk, overlap
        self.by_word = json.dumps(WORD_PATTERN)[1:-1] in json.dumps(json.loads(definition).get("pre_tokenizer"))
        self.words = WordIds(self.tokenizer, self.dtype)

    def encode(self, text: str) -> bytes:
        if len(text) > self.chunk:
            return b"".join(self.spliced(text))
        return self.encode_words(text)

    def encode_words(self, text: str) -> bytes:
        """Ids of a text word by word where the tokenizer allows it, else of the whole text at once."""
        if not self.by_word:
            return self.words.pack(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return b"".join(map(self._part, parts(text)))

    def _part(self, text: str) -> bytes:
        if SEPARATORS.search(text):
            return self.words.pack(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if len(self.words) > WORDS_KEPT:
            self.words.clear()
        return b"".join(map(self.words.__getitem__, lowered(text).split()))

    def count(self, text: str) -> int:
        return len(self.encode(text)) // self.dtype.itemsize

    def _chunk(self, text: str, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        found = self.tokenizer.encode(text[start:end], add_special_tokens=False)
        return np.array(found.ids, self.dtype), np.array([a for a, _ in found.offsets], np.int64) + start

    def spliced(self, text: str):
        """Ids of a long text, chunk by chunk."""
        begin, end = 0, min(len(text), self.chunk)  # all tokens before ``begin`` are out
        ids, starts = self._chunk(text, begin, end)
        while end < len(text):
            overlap = self.overlap
            while True:
                after = max(begin, end - overlap)
                following, next_starts = self._chunk(text, after, next_end := min(len(text), end + self.chunk))
                shared = np.intersect1d(starts, next_starts)
                stable = [p for p in shared[::-1].tolist() if p > after and text[p - 1] in SPACES]
                if stable:
                    cut = stable[0]
                    yield ids[starts < cut].tobytes()
                    ids, starts = following[next_starts >= cut], next_starts[next_starts >= cut]
                    begin = cut
                    break
                if after == begin:  # the widened chunk holds all that isn't out yet
                    ids, starts = following, next_starts
                    break
                overlap *= 4
            end = next_end
        yield ids.tobytes()


def read_definition(spark: SparkSession, path: str | None = None, name: str = "word_bpe_49k.json"):
    """The tokenizer file's text as a broadcast variable; by default ``name`` in ``$TOKENIZER_DIR``.

    Only the process that plans the job needs the file, a few megabytes.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encoder(definition: str) -> TextEncoder:
    """One encoder per worker process; its known words serve all tasks that run there."""
    return kept(("tokens", definition), lambda: TextEncoder(definition))
