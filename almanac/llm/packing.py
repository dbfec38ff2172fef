"""Packing documents into token sequences along a space-filling curve.

Each document becomes a point in a few dimensions: a random projection of its
hashed letter groups. Documents are ordered by the point's place on a Hilbert
curve, so that neighbours in a sequence resemble each other, and are laid end to
end. A range of the curve is one partition; only the cuts between sequences and
the last sequences of a range depend on where it ends.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.storage import NO_ID, documents, expect_long_rows, plain_text, stored
from almanac.llm.tokens import encoder, read_definition

DIMENSIONS, BITS, BUCKETS = 3, 10, 4096
DIRECTIONS = np.random.default_rng(7).standard_normal((BUCKETS, DIMENSIONS))
#: Text bytes in one range of the curve, which one task packs.
RANGE_BYTES = 32 << 20
#: Most ranges of one run, which bounds the list of borders; ranges grow beyond it.
MOST_RANGES = 100_000
#: Bytes of ids after which a task hands its pieces on.
HELD_BYTES = 2 << 20
PIECE = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
         "offset long, ids array<int>")


def project(text: str, block: int = 1 << 20) -> np.ndarray:
    """A text's point: the mean of random directions given to its groups of three bytes."""
    data, counts = np.frombuffer(text.encode(), np.uint8), np.zeros(BUCKETS)
    for at in range(0, len(data) - 2, block):
        part = data[at:at + block + 2].astype(np.uint32)
        mixed = (part[:-2] * np.uint32(0x9E3779B1) + part[1:-1] * np.uint32(0x85EBCA6B) + part[2:] * np.uint32(0xC2B2AE35))
        counts += np.bincount(mixed >> np.uint32(20), minlength=BUCKETS)
    return counts @ DIRECTIONS / max(1, len(data) - 2)


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of integer points (rows of coordinates below 2**bits)."""
    x = points.T.astype(np.int64).copy()
    n = len(x)
    for level in range(bits - 1, 0, -1):  # undo the rotations and reflections, from large cells to small
        bit, below = 1 << level, (1 << level) - 1
        for i in range(n):
            flip = (x[i] & bit) != 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(flip, below, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[n - 1] & (1 << level), (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | x[i] >> level & 1
    return key


def curve_order(points: np.ndarray, ids: np.ndarray, centre: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Sort key: place on the curve, then a hash of the id, which spreads groups of equal texts."""
    grid = np.clip((points - centre) / (6 * spread) + 0.5, 0, 1 - 1e-9) * (1 << BITS)
    tie = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - 62 + DIMENSIONS * BITS)
    return hilbert_key(grid.astype(np.int64)) << (62 - DIMENSIONS * BITS) | tie.astype(np.int64)


def cut(lengths: int, size: int) -> list[int]:
    """Lengths of the sequences that hold what is left at a range's end: powers of two, which need no padding."""
    return [1 << b for b in range(size.bit_length(), -1, -1) if lengths >> b & 1]


class Sequences:
    """Lays documents end to end and cuts full sequences off."""

    def __init__(self, size: int, first_id: int, keep_ids: bool):
        self.size, self.next_id, self.keep_ids = size, first_id, keep_ids
        self.waiting: list[tuple[int, int, int, np.ndarray]] = []
        self.filled = 0

    def add(self, doc_id: int, ids: np.ndarray) -> Iterator[tuple]:
        start = 0
        while start < len(ids):
            part = ids[start:start + self.size - self.filled]
            self.waiting.append((doc_id, start, len(ids), part))
            start += len(part)
            self.filled += len(part)
            if self.filled == self.size:
                yield from self.close([self.size])

    def close(self, sizes: list[int] | None = None) -> Iterator[tuple]:
        pieces, self.waiting = self.waiting[::-1], []
        for size in cut(self.filled, self.size) if sizes is None else sizes:
            offset = 0
            while offset < size:
                doc_id, start, total, ids = pieces.pop()
                part, rest = ids[:size - offset], ids[size - offset:]
                if len(rest):
                    pieces.append((doc_id, start + len(part), total, rest))
                yield (doc_id, start, len(part), zlib.crc32(part.astype("<u4").tobytes()), total, self.next_id, offset,
                       part.astype(np.int32) if self.keep_ids else None)
                offset += len(part)
            self.next_id += 1
        self.filled = 0


def pack(docs: DataFrame, tokenizer: str | None = None, size: int = 4096, end_id: int = 2,
         keep_ids: bool = True, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Pieces of documents in sequences of ``size`` tokens, a power of two.

    A document's tokens are its text's ids and then ``end_id``; null counts as
    the empty text, so it is ``end_id`` alone. Every token lies in exactly one
    piece. Sequences hold ``size`` tokens; what is left at the end of a range is
    cut into smaller powers of two, so nothing needs padding. Rows that repeat a
    ``doc_id`` are documents of their own. ``ids`` is null without ``keep_ids``.
    """
    spark = docs.sparkSession
    expect_long_rows(spark)
    definition = read_definition(spark, tokenizer)
    texts = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), plain_text().alias("text"))

    @F.pandas_udf("array<double>")
    def place(column: pd.Series) -> pd.Series:
        return pd.Series([project(t) for t in column])

    points = stored(texts.select("doc_id", F.octet_length("text").alias("size"), place("text").alias("point")), "points")
    summary = points.agg(F.sum("size").alias("size"), *[f(F.col("point")[i]) for i in range(DIMENSIONS) for f in (F.avg, F.stddev_pop)]).first()
    figures = np.array([x or 0.0 for x in summary[1:]]).reshape(-1, 2)
    centre, spread = figures[:, 0], np.maximum(figures[:, 1], 1e-12)
    ranges = min(MOST_RANGES, 1 + int(summary["size"] or 0) // range_bytes)

    @F.pandas_udf("long")
    def order(ids: pd.Series, where: pd.Series) -> pd.Series:
        return pd.Series(curve_order(np.stack(where.to_numpy()), ids.to_numpy(np.int64), centre, spread))

    borders = np.empty(0, np.int64)
    if ranges > 1:
        shares = [i / ranges for i in range(1, ranges)]
        borders = np.unique(points.select(order("doc_id", "point").alias("key")).agg(F.percentile_approx("key", shares, 20 * ranges)).first()[0])

    def tokenize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(definition.value).encode_words
        for rows in (batch.iloc[at:at + 1000] for batch in batches for at in range(0, len(batch), 1000)):
            ids = rows["doc_id"].to_numpy(np.int64)
            keys = curve_order(np.stack([project(t) for t in rows["text"]]), ids, centre, spread)
            yield pd.DataFrame({"doc_id": rows["doc_id"], "range": np.searchsorted(borders, keys, "right"), "key": keys,
                                "ids": [encode(t) for t in rows["text"]]})

    def lay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        dtype, last = encoder(definition.value).dtype, None
        sequences = Sequences(size, 0, keep_ids)
        columns = [c.split()[0] for c in PIECE.split(", ")]
        for rows in batches:
            out, held = [], 0
            for doc_id, where, ids in zip(rows["doc_id"], rows["range"], rows["ids"], strict=True):
                if where != last:
                    out += sequences.close()
                    sequences, last = Sequences(size, int(where) << 40, keep_ids), where
                out += sequences.add(doc_id, np.append(np.frombuffer(ids, dtype), dtype.type(end_id)))
                held += len(ids)
                if held > HELD_BYTES:
                    yield pd.DataFrame(out, columns=columns)
                    out, held = [], 0
            yield pd.DataFrame(out, columns=columns)
        yield pd.DataFrame(list(sequences.close()), columns=columns)

    return (texts.mapInPandas(tokenize, "doc_id long, range long, key long, ids binary")
            .repartition("range").sortWithinPartitions("range", "key", "doc_id", "ids")
            .mapInPandas(lay, PIECE).withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID))))


def packed_pieces_at(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's tokens lie in sequences of 4096."""
    return pack(documents(spark, folder), keep_ids=False).drop("ids")
