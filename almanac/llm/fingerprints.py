"""Document fingerprints that tell two versions' differing paragraphs.

A fingerprint is an invertible Bloom lookup table of the text's paragraphs:
each paragraph's digest is added to three cells. Subtracting two tables cancels
what both texts hold, and peeling cells that are left with a single digest
recovers the differing ones. When more differ than the cells can hold, both
tables are built again, larger.

Paragraphs end at a full stop or line break, or after 256 characters. A digest's
last byte is the paragraph's length, so that likeness can weigh paragraphs by it.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from almanac.llm.storage import NO_ID, documents, plain_text, range_of

#: Cells in each of the three parts of a fingerprint.
WIDTH = 16
RANGE_BYTES, MOST_RANGES = 32 << 20, 100_000
ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


def paragraph_digests(text: Column) -> Column:
    """64-bit digests of a text's paragraphs, in order."""
    parts = F.regexp_extract_all(text, F.lit(r"[^.\n]{0,255}+[.\n]|[^.\n]{1,256}"), F.lit(0))
    return F.transform(parts, lambda p: F.xxhash64(p).bitwiseAND(F.lit(-256)).bitwiseOR(F.char_length(p).cast("long") - 1))


def _mix(keys: np.ndarray, turn: int) -> np.ndarray:
    mixed = (keys ^ (keys >> np.uint64(31))) * ODD[turn]
    return mixed ^ (mixed >> np.uint64(29))


@dataclass
class Paragraphs:
    """Digests of many texts: ``keys`` and the number of the text that each belongs to."""

    keys: np.ndarray
    owner: np.ndarray
    texts: int

    @classmethod
    def of(cls, digests: pd.Series) -> Paragraphs:
        """Repeated paragraphs of a text get digests of their own, by how often they came before."""
        owner = np.repeat(np.arange(len(digests)), [len(d) for d in digests])
        keys = np.concatenate([*digests, np.empty(0, np.int64)]).astype(np.int64).view(np.uint64)
        order = np.lexsort((keys, owner))
        keys, owner = keys[order], owner[order]
        first = np.ones(len(keys), bool)
        first[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
        at = np.arange(len(keys))
        before = (at - np.maximum.accumulate(np.where(first, at, 0))).astype(np.uint64)
        again = before > 0
        keys[again] = (_mix(keys[again] + before[again], 3) & ~np.uint64(255)) | (keys[again] & np.uint64(255))
        return cls(keys, owner, len(digests))

    def some(self, chosen: np.ndarray) -> Paragraphs:
        """The texts with these (ascending) numbers, numbered anew."""
        number = np.full(self.texts, -1)
        number[chosen] = np.arange(len(chosen))
        held = number[self.owner] >= 0
        return Paragraphs(self.keys[held], number[self.owner[held]], len(chosen))

    def sizes(self) -> np.ndarray:
        """Characters of each text."""
        return np.bincount(self.owner, _lengths(self.keys), self.texts)


def _lengths(keys: np.ndarray) -> np.ndarray:
    return (keys & np.uint64(255)).astype(np.int64) + 1


class Cells:
    """One table per text, all of the same width: counts, combined digests and combined checks."""

    def __init__(self, texts: int, width: int):
        self.width, self.texts = width, texts
        self.count = np.zeros(texts * 3 * width, np.int64)
        self.key, self.check = np.zeros((2, texts * 3 * width), np.uint64)

    @classmethod
    def build(cls, paragraphs: Paragraphs, width: int) -> Cells:
        cells = cls(paragraphs.texts, width)
        cells.add(paragraphs.owner, paragraphs.keys, 1)
        return cells

    def add(self, owner: np.ndarray, keys: np.ndarray, sign: np.ndarray | int) -> None:
        checks = _mix(keys, 3)
        for part in range(3):
            at = (owner * 3 + part) * self.width + (_mix(keys, part) % np.uint64(self.width)).astype(np.int64)
            np.add.at(self.count, at, sign)
            np.bitwise_xor.at(self.key, at, keys)
            np.bitwise_xor.at(self.check, at, checks)

    def minus(self, other: Cells) -> Cells:
        left = Cells(self.texts, self.width)
        left.count, left.key, left.check = self.count - other.count, self.key ^ other.key, self.check ^ other.check
        return left

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Characters found only in the first and only in the second text, and whether all were recovered."""
        only = np.zeros((2, self.texts))
        idle = 0
        part = np.arange(len(self.count)) // self.width % 3
        live = np.arange(len(self.count))
        turn = 0
        while idle < 3:
            live = live[self.count[live] != 0] if turn % 3 == 0 else live
            single = live[(np.abs(self.count[live]) == 1) & (part[live] == turn % 3)]
            single = single[self.check[single] == _mix(self.key[single], 3)]
            turn, idle = turn + 1, 0 if len(single) else idle + 1
            owner, keys, sign = single // (3 * self.width), self.key[single], self.count[single]
            for side, own in enumerate((1, -1)):
                only[side] += np.bincount(owner[sign == own], _lengths(keys[sign == own]), self.texts)
            self.add(owner, keys, -sign)
        empty = ((self.count == 0) & (self.key == 0)).reshape(self.texts, -1).all(axis=1)
        return only[0], only[1], empty

    def text(self) -> list[str]:
        """Each table in base64."""
        rows = np.concatenate([x.reshape(self.texts, -1).view(np.uint8) for x in
                               (self.count.astype("<i4"), self.key.astype("<u8"), self.check.astype("<u4"))], axis=1)
        return [base64.b64encode(r.tobytes()).decode() for r in rows]


def likeness(one: Paragraphs, two: Paragraphs, first: Cells, second: Cells) -> np.ndarray:
    """Shared part of each pair of texts, by characters of paragraphs, from 0 to 1; 1 for two empty texts."""
    size_one, size_two = one.sizes(), two.sizes()
    only_one, only_two, done = first.minus(second).peel()
    open_ = np.flatnonzero(~done)
    many = np.bincount(one.owner, minlength=one.texts) + np.bincount(two.owner, minlength=one.texts)
    width = np.maximum(2 * first.width, 1 << np.ceil(np.log2(np.maximum(many, 1) * 0.5)).astype(np.int64))
    while len(open_):
        for size in np.unique(width[open_]).tolist():
            own = open_[width[open_] == size]
            for at in range(0, len(own), max(1, (1 << 20) // size)):
                some = own[at:at + max(1, (1 << 20) // size)]
                only_one[some], only_two[some], done[some] = Cells.build(one.some(some), size).minus(Cells.build(two.some(some), size)).peel()
        open_ = open_[~done[open_]]
        width[open_] *= 2
    union = size_two + only_one
    return np.where(union > 0, (size_one - only_one) / np.maximum(union, 1), 1.0)


def with_next_text(docs: DataFrame) -> DataFrame:
    """doc_id, text and next_text: the text of the next document by doc_id; the first follows the last.

    Documents are dealt into ranges of ids of about equal size. The first ones
    of a range are also put at the end of the range before it. Rows with one
    doc_id follow each other in order of their texts; null ids come first.
    """
    docs = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), plain_text().alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = min(MOST_RANGES, 1 + size // RANGE_BYTES)
    shares = [i / ranges for i in range(1, ranges)]
    borders = sorted(set(docs.agg(F.percentile_approx("doc_id", shares, 20 * ranges)).first()[0] or [])) if shares else []
    placed = docs.withColumn("range", range_of(F.col("doc_id"), borders))
    heads = placed.groupBy("range").agg(F.min("doc_id").alias("doc_id")).orderBy("range").collect()
    if not heads:
        return docs.withColumn("next_text", F.lit(""))
    before = docs.sparkSession.createDataFrame([(h["doc_id"], heads[i - 1]["range"]) for i, h in enumerate(heads)], "doc_id long, range int")
    following = docs.join(F.broadcast(before), "doc_id").select("doc_id", "text", "range", F.lit(True).alias("guest"))
    order = Window.partitionBy("range").orderBy("guest", "doc_id", "text")
    return (placed.withColumn("guest", F.lit(False)).unionByName(following)
            .withColumn("next_text", F.lead("text").over(order)).filter("not guest")
            .select(F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "text", "next_text"))


def compare_versions(pairs: DataFrame, width: int = WIDTH) -> DataFrame:
    """``pairs`` with a fingerprint for each of text, edited and other, and likeness of the first to the others.

    Adds fingerprint, edited_fingerprint, near_edited and near_other. Null texts count as empty.
    """

    @F.pandas_udf("struct<fingerprint:string, edited_fingerprint:string, near_edited:double, near_other:double>")
    def compare(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for at in range(0, len(batch[0]), 2000):
                texts = [Paragraphs.of(column.iloc[at:at + 2000]) for column in batch]
                cells = [Cells.build(t, width) for t in texts]
                parts.append(pd.DataFrame({
                    "fingerprint": cells[0].text(), "edited_fingerprint": cells[1].text(),
                    "near_edited": likeness(texts[0], texts[1], cells[0], cells[1]),
                    "near_other": likeness(texts[0], texts[2], cells[0], cells[2])}))
            yield pd.concat(parts, ignore_index=True) if parts else pd.DataFrame(
                columns=["fingerprint", "edited_fingerprint", "near_edited", "near_other"])

    found = compare(*[paragraph_digests(plain_text(c)) for c in ("text", "edited", "other")])
    return pairs.withColumn("_found", found).select(*pairs.columns, "_found.*")


def fingerprints_at(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of a version whose last quarter is the next document's start."""
    docs = with_next_text(documents(spark, folder))
    size = F.char_length("text")
    quarter = F.floor(size / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - quarter), F.substring("next_text", F.lit(1), quarter))
    found = compare_versions(docs.select("doc_id", "text", edited.alias("edited"), F.col("next_text").alias("other")))
    return found.select("doc_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                        "fingerprint", "edited_fingerprint", "near_edited", F.col("near_other").alias("near_next"))
