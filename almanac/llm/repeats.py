"""Exact removal of repeated passages by external suffix sorting.

Every byte goes that lies in a string of 100 bytes which also starts earlier:
in a document with a smaller id, or further ahead in the same one. The first
occurrence stays. Different texts under one id, or without one, are documents of
their own, in the order of a hash of their text.

Strings that are equal have the same anchor: of their runs of 24 bytes, the one
with the smallest hash. Anchors that occur once can't lie in a repeated string
and leave early. Around each of the others a piece of text is cut out that holds
all strings with this anchor. Spark deals the pieces out by anchor and sorts
them by the text from the anchor on; induced sorting then gives the order of all
other suffixes, whose common prefixes tell the repeats.

A phrase that stands in many documents gives a group of pieces that may not fit
into memory. Such a group is dealt out again by longer runs around the anchor,
and what is still large after that by whole strings, whose groups only need to be
read in order.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from almanac.llm.induced_sort import repeated_suffixes
from almanac.llm.near_copies import BYTE, mix
from almanac.llm.storage import NO_ID, documents, make_room, plain_text

LENGTH, ANCHOR = 100, 24
#: Bytes that are scanned at a time; the low bits of a hash make room for a position among them.
SCAN = 1 << 19
PLACE_BITS = np.uint64(20)
#: A document: its id, and a number that tells apart different texts under one id.
KEY = ["_id", "_twin"]
SPAN = [*KEY, "start", "stop"]
PIECES_DDL = "route long, doc_id long, twin long, place long, stop long, near int, before binary, after binary"
PIECE = pa.schema([("route", pa.int64()), ("doc_id", pa.int64()), ("twin", pa.int64()), ("place", pa.int64()), ("stop", pa.int64()),
                   ("near", pa.int32()), ("before", pa.binary()), ("after", pa.binary())])
#: Pieces whose suffixes are sorted in memory; a group of over twice as many spills
#: to disk, and one of LARGE times as many is dealt out again.
PIECES, LARGE = 200_000, 3
#: Starts of strings that pieces of a large group are narrowed to.
STARTS = 10
#: Pieces that a task remembers, to send equal ones once.
PIECES_SEEN = 500_000


def anchors(data: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all strings of ``length`` bytes: hash, place, and first and last start of the strings that have it."""
    found = []
    width = length - ANCHOR + 1
    for at in range(0, len(data) - length + 1, SCAN):
        part = BYTE[data[at:at + SCAN + length - 1]]
        factor, step, total, held = np.array([0x9E3779B97F4A7C15], np.uint64), 1, None, 0
        for bit in range(ANCHOR.bit_length()):  # hashes of runs of 1, 2, 4, ... bytes make up those of ANCHOR bytes
            if ANCHOR >> bit & 1:
                total = part if total is None else total[:len(part) - held] * factor + part[held:]
                held += step
            part = part[:len(part) - step] * factor + part[step:]
            factor, step = factor * factor, step * 2
        hashes = mix(total[:len(data[at:at + SCAN + length - 1]) - ANCHOR + 1])
        least = (hashes >> PLACE_BITS << PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
        span = 1
        while span * 2 <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if width > span:
            least = np.minimum(least[:len(least) - (width - span)], least[width - span:])
        place = (least & np.uint64((1 << int(PLACE_BITS)) - 1)).astype(np.int64)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        last = np.append(first[1:], len(place)) - 1
        found.append((hashes[place[first]], place[first] + at, first + at, last + at))
    if not found:
        return np.empty(0, np.uint64), *np.empty((3, 0), np.int64)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _bytes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-8"), np.uint8)


def _pack(place: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Place and both distances in one number, leaving the lowest bit free."""
    return place << 17 | (place - first) << 9 | (place - last) << 1


def _find_anchors(length: int):
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        make_room()
        for rows in batches:
            own = [anchors(_bytes(t), length) for t in rows["text"]]
            if not own:
                continue
            keys = np.concatenate([a[0] for a in own]).view(np.int64)
            docs, twins = (np.repeat(rows[c].to_numpy(np.int64), [len(a[0]) for a in own]) for c in ("doc_id", "twin"))
            spot = np.concatenate([_pack(*a[1:]) for a in own])
            # Keys met twice in this batch are known to repeat. One row of each goes
            # on to tell the other batches; the rest are dealt out by document.
            order = np.argsort(keys, kind="stable")
            same = keys[order[1:]] == keys[order[:-1]]
            again, known = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
            again[order[1:][same]] = True
            known[order[1:][same]] = known[order[:-1][same]] = True
            home = mix(docs.view(np.uint64) + twins.view(np.uint64) + np.uint64(1)).view(np.int64)
            yield pd.DataFrame({"route": np.where(again, home, keys), "doc_id": docs, "twin": twins, "spot": spot | known})
    return scan


def _keep_repeated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of rows sorted by route: those that share it, and those marked in the lowest bit of ``spot``."""
    waiting = None  # the last row of the batch before, and whether it repeats
    for rows in batches:
        if not len(rows):
            continue
        routes, docs, twins, spots = (rows[c].to_numpy() for c in ("route", "doc_id", "twin", "spot"))
        if waiting is not None:
            routes, docs, twins, spots = (np.append(w, x) for w, x in zip(waiting, (routes, docs, twins, spots), strict=True))
        same = routes[1:] == routes[:-1]
        spots = spots.copy()
        spots[1:][same] |= 1
        spots[:-1][same] |= 1
        waiting = routes[-1], docs[-1], twins[-1], spots[-1]
        keep = (spots[:-1] & 1) == 1
        yield pd.DataFrame({"_id": docs[:-1][keep], "_twin": twins[:-1][keep], "spot": spots[:-1][keep] >> 1})
    if waiting is not None and waiting[3] & 1:
        yield pd.DataFrame({"_id": [waiting[1]], "_twin": [waiting[2]], "spot": [waiting[3] >> 1]})


def _route(run: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(run, digest_size=8).digest(), "little", signed=True)


def _cut_pieces(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make_room()
        seen: set[bytes] = set()  # documents come in order, so what was seen lies further ahead
        before = None
        for rows in batches:
            out = []
            if len(seen) > PIECES_SEEN:
                seen.clear()
            for doc_id, twin, text, spots in zip(*(rows.column(c) for c in (*KEY, "_text", "_spots")), strict=True):
                key = doc_id.as_py(), twin.as_py()
                if key == before:  # another copy of the same document
                    continue
                before, data, gone = key, text.as_buffer().to_pybytes(), []
                for spot in np.unique(spots.values.to_numpy()).tolist():
                    place, far, near = spot >> 16, spot >> 8 & 255, spot & 255
                    piece = data[place - far:place - near + length]
                    mark = piece + bytes([far])
                    if mark in seen:  # an equal piece has been sent
                        if gone and gone[-1][1] >= place - far:
                            gone[-1][1] = place - near + length
                        else:
                            gone.append([place - far, place - near + length])
                        continue
                    seen.add(mark)
                    out.append((_route(piece[far:far + ANCHOR]),
                                *key, place, 0, near, piece[:far][::-1], piece[far:]))
                out += [(key[1], *key, a, b, 0, b"", b"") for a, b in gone]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True) if out else [[]] * len(PIECE), PIECE.types, strict=True)], schema=PIECE)
    return cut


def _matrix(column: list[bytes], width: int) -> np.ndarray:
    return np.frombuffer(b"".join([x.ljust(width, b"\0") for x in column]), np.uint8).reshape(-1, width)


def _known(doc_id: np.ndarray, twin: np.ndarray, start: np.ndarray, stop: np.ndarray) -> pd.DataFrame:
    """Repeated spans among pieces: rows with a ``stop`` and without text, dealt out by document.

    Spans that touch become one.
    """
    order = np.lexsort((start, twin, doc_id))
    doc_id, twin, start, stop = (x[order] for x in (doc_id, twin, start, stop))
    document = np.cumsum(np.append(0, (np.diff(doc_id) != 0) | (np.diff(twin) != 0))[:len(order)])
    # With room for the longest text between documents, one running maximum serves them all.
    room = document * (int(stop.max(initial=0)) + 1)
    reached = np.maximum.accumulate(stop + room)
    head = np.flatnonzero(np.append(True, (start + room)[1:] > reached[:-1])[:len(order)])
    last = np.append(head[1:], len(order))[:len(head)] - 1
    return pd.DataFrame({"route": twin[head], "doc_id": doc_id[head], "twin": twin[head], "place": start[head], "stop": (reached - room)[last],
                         "near": 0, "before": b"", "after": b""})


def _later(strings: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Of whole strings in order of text and place: which are the first of their text, and which start later than that."""
    after, place = strings["after"].to_numpy(), strings[["doc_id", "twin", "place"]].to_numpy(np.int64)
    first = np.append(True, after[1:] != after[:-1])
    head = np.maximum.accumulate(np.where(first, np.arange(len(after)), 0))
    return first, (place != place[head]).any(axis=1)


def _narrowed(rows: pd.DataFrame, length: int, starts: int) -> Iterator[pd.DataFrame]:
    """Pieces divided so that each holds at most ``starts`` strings, routed by the run that these have in common.

    Equal strings have their anchor at the same distance, so they stay together.
    Of single strings only the first of each text goes on; the others are known
    to repeat.
    """
    out = []
    for doc_id, twin, place, near, before, after in zip(*(rows[c].tolist() for c in ("doc_id", "twin", "place", "near", "before", "after")), strict=True):
        reach, text = len(before), before[::-1] + after
        for low in range(near - near % starts, reach + 1, starts):
            at, far, close = reach - low, min(reach, low + starts - 1), max(near, low)
            out.append((_route(text[at:at + length - starts + 1]), doc_id, twin, place - low, 0, close - low,
                        text[reach - far:at][::-1], text[at:reach - close + length]))
    found = pd.DataFrame(out, columns=PIECE.names)
    if starts == 1:
        found = found.sort_values(["after", "doc_id", "twin", "place"], ignore_index=True)
        first, later = _later(found)
        doc_id, twin, place = (found[c].to_numpy(np.int64)[later] for c in ("doc_id", "twin", "place"))
        yield _known(doc_id, twin, place, place + length)
        found = found[first]
    yield found


class _Group:
    """Pieces in the order of their anchors and following text, collected until whole groups are at hand.

    ``add`` gives whole groups, and whether they are to be dealt out again. Of a
    group with more than LARGE times ``limit`` pieces no more than that is held.
    """

    def __init__(self, limit: int):
        self.limit = limit
        self.rows: list[pd.DataFrame] = []
        self.size, self.large = 0, None

    def add(self, rows: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, bool]]:
        if self.large is not None:  # the group that is being dealt out goes on
            end = int(np.searchsorted(rows["route"].to_numpy(), self.large, "right"))
            if end:
                yield rows.iloc[:end], True
            if end == len(rows):
                return
            rows, self.large = rows.iloc[end:], None
        self.rows.append(rows)
        self.size += len(rows)
        if self.size >= self.limit and self.rows[0]["route"].iat[0] != rows["route"].iat[-1]:
            held = pd.concat(self.rows, ignore_index=True)
            cut = int(np.searchsorted(held["route"].to_numpy(), held["route"].iat[-1]))
            self.rows, self.size = [held.iloc[cut:]], len(held) - cut
            yield held.iloc[:cut], False
        if self.size > LARGE * self.limit:  # all of one group
            self.large, held, self.rows, self.size = rows["route"].iat[-1], self.rows, [], 0
            for part in held:
                yield part, True


def _spans(rows: list[pd.DataFrame], length: int, limit: int) -> Iterator[pd.DataFrame]:
    """Repeated spans of whole groups of pieces, as rows among pieces."""
    n, width = sum(map(len, rows)), length - ANCHOR + 1
    with tempfile.TemporaryFile() as file:
        external = n > 2 * limit
        leading = np.memmap(file, np.uint8, "w+", shape=(n, width)) if external else np.empty((n, width), np.uint8)
        common, at, last = np.zeros(n, np.int32), 0, None
        for part in rows:
            leading[at:at + len(part)] = _matrix(part["before"].tolist(), width)
            after, route = _matrix(part["after"].tolist(), length), part["route"].to_numpy()
            if last is not None:
                after, route = np.concatenate([last[0], after]), np.append(last[1], route)
            differ = after[1:] != after[:-1]
            shared = np.where(differ.any(axis=1), differ.argmax(axis=1), length)
            shared[route[1:] != route[:-1]] = 0
            common[at + (last is None):at + len(part)] = shared
            last, at = (after[-1:], route[-1]), at + len(part)
        column = lambda name: np.concatenate([r[name].to_numpy(np.int64) for r in rows])
        doc_id, twin, place, near, route = (column(c) for c in ("doc_id", "twin", "place", "near", "route"))
        reach = np.concatenate([np.array([len(b) for b in r["before"]], np.int64) for r in rows])
        order = np.lexsort((place, twin, doc_id))
        age = np.empty(n, np.int64)
        fresh = np.append(True, np.any([np.diff(x[order]) != 0 for x in (doc_id, twin, place)], axis=0))
        age[order] = np.cumsum(fresh)
        group = None if external else np.cumsum(np.append(0, np.diff(route) != 0))
        marks = repeated_suffixes(common, leading, reach, near, age, length, group, None)
    hit = np.flatnonzero(marks.any(axis=1))
    for at in range(0, len(hit), limit):
        own = hit[at:at + limit]
        flags = np.unpackbits(marks[own].view(np.uint8), axis=1, bitorder="little")
        edges = np.diff(np.pad(flags, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        (piece, low), (_, high) = np.nonzero(edges == 1), np.nonzero(edges == -1)
        at_piece = own[piece]
        yield _known(doc_id[at_piece], twin[at_piece], place[at_piece] - high + 1, place[at_piece] - low + length)


def _sort_pieces(length: int, starts: int, limit: int = PIECES):
    """Spans of the groups that fit into memory; pieces of the others, narrowed to ``starts`` strings."""
    def sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group = _Group(limit)
        for rows in batches:
            known = rows["stop"].to_numpy() > 0
            if known.any():
                yield _known(*(rows[c].to_numpy()[known] for c in ("doc_id", "twin", "place", "stop")))
            if not known.all():
                for whole, large in group.add(rows[~known]):
                    yield from _narrowed(whole, length, starts) if large else _spans([whole], length, limit)
        if group.size:
            yield from _spans(group.rows, length, limit)
    return sort


def _compare_strings(length: int):
    """Spans of whole strings that come in order of text and place, and those known before."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        head = None  # the first string with the text that came last
        for rows in batches:
            known = rows["stop"].to_numpy() > 0
            if known.any():
                yield rows[known][["doc_id", "twin", "place", "stop"]].set_axis(SPAN, axis=1)
            if not known.all():
                strings = pd.concat([head, rows[~known]], ignore_index=True)
                first, later = _later(strings)
                head = strings.iloc[[np.flatnonzero(first)[-1]]]
                found = strings[later]
                yield found.assign(stop=found["place"] + length)[["doc_id", "twin", "place", "stop"]].set_axis(SPAN, axis=1)
    return compare


def repeated_spans(keyed: DataFrame, length: int = LENGTH, limit: int = PIECES) -> DataFrame:
    """_id, _twin, start and stop (bytes) of text covered by strings of ``length`` bytes that start earlier elsewhere.

    ``keyed`` has ``_id``, ``_twin`` and ``_text``, without nulls; rows that share
    the first two have equal texts. Spans of a document may overlap. ``length`` is
    from 40 to 150.
    """
    texts = keyed.select(F.col("_id").alias("doc_id"), F.col("_twin").alias("twin"), F.col("_text").alias("text"))
    found = (texts.mapInPandas(_find_anchors(length), "route long, doc_id long, twin long, spot long")
             .repartition("route").sortWithinPartitions("route").mapInPandas(_keep_repeated, "_id long, _twin long, spot long"))
    spots = found.groupBy(*KEY).agg(F.collect_list("spot").alias("_spots"))
    pieces = keyed.join(spots, KEY).sortWithinPartitions(*KEY).mapInArrow(
        _cut_pieces(length), PIECES_DDL)
    for starts in (STARTS, 1):
        pieces = (pieces.repartition("route").sortWithinPartitions("route", "after")
                  .mapInPandas(_sort_pieces(length, starts, limit), PIECES_DDL))
    return (pieces.repartition("route").sortWithinPartitions("route", "after", "doc_id", "twin", "place")
            .mapInPandas(_compare_strings(length), "_id long, _twin long, start long, stop long"))


def remove_repeats(docs: DataFrame, length: int = LENGTH, limit: int = PIECES) -> DataFrame:
    """``docs`` with the repeated bytes taken out of ``text``.

    Adds n_bytes, n_removed, n_spans and kept_sha256 (of the remaining bytes),
    replacing columns of these names. ``text`` keeps characters whole: one that
    is cut stays. A null text counts as empty and stays null. Rows with
    equal doc_id (or none) and equal text are copies of one document and don't
    count as repeats of each other. A task sorts about ``limit`` pieces of text at
    a time in memory.
    """
    # Both joins below read the same rows by KEY, so the texts are shuffled once.
    keyed = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("_id"), F.xxhash64(plain_text()).alias("_twin"), plain_text().alias("_text"),
                        F.struct("doc_id", F.col("text").isNull().alias("_null"), *[F.col(c) for c in docs.columns if c not in ("doc_id", "text")]).alias("_row"))
    spans = repeated_spans(keyed, length, limit).groupBy(*KEY).agg(F.collect_list(F.struct("start", "stop")).alias("_spans"))

    done = keyed.join(spans, KEY, "left").mapInArrow(_without_spans, StructType(
        [keyed.schema["_row"], *StructType.fromDDL("_text string, n_bytes long, n_removed long, n_spans long, kept_sha256 string")]))
    text = F.when(~F.col("_row._null"), F.col("_text")).alias("text")
    added = ("n_bytes", "n_removed", "n_spans", "kept_sha256")
    return done.select(*[text if c == "text" else F.col("_row")[c].alias(c) for c in docs.columns if c not in added], *added)


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the spans out of each text, and pass ``_row`` on as it is."""
    for rows in batches:
        out = []
        for text, spans in zip(rows.column("_text"), rows.column("_spans"), strict=True):
            data = text.as_buffer().to_pybytes()
            kept, readable, at, shown, gone, count = [], [], 0, 0, 0, 0
            if spans.is_valid:
                start, stop = (spans.values.field(c).to_numpy() for c in ("start", "stop"))
                order = np.argsort(start, kind="stable")
                start, stop = start[order], np.maximum.accumulate(stop[order])
                heads = np.flatnonzero(np.append(True, start[1:] > stop[:-1]))
                for a, b in zip(start[heads].tolist(), stop[np.append(heads[1:], len(stop)) - 1].tolist(), strict=True):
                    kept.append(data[at:a])
                    at, gone, count = b, gone + b - a, count + 1
                    while a < b and data[a] & 0xC0 == 0x80:  # a character that is cut stays
                        a += 1
                    while a < b < len(data) and data[b] & 0xC0 == 0x80:
                        b -= 1
                    readable.append(data[shown:a])
                    shown = b
            kept.append(data[at:])
            readable.append(data[shown:])
            out.append((b"".join(readable).decode("utf-8"), len(data), gone, count, hashlib.sha256(b"".join(kept)).hexdigest()))
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string())
        columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True) if out else [[]] * 5, kinds, strict=True)]
        yield pa.RecordBatch.from_arrays([rows.column("_row"), *columns], ["_row", "_text", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def repeats_at(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats 100 bytes that start earlier, and a digest of what is left."""
    return remove_repeats(documents(spark, folder)).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
