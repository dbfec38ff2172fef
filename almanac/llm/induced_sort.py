"""Induced sorting of suffixes that share an anchor.

All suffixes here belong to pieces of text around an anchor, a short string that
the pieces of a group have in common. The order of the suffixes that start at
the anchor induces the order of those that start one byte earlier: they are put
into a queue by their leading byte, in the order of the suffixes behind it. The
common prefix of two neighbours follows in the same way: one byte more than the
least common prefix between them before. Repeated, this sorts the suffixes at
every distance from the anchor.

The queue keeps tuples of a piece and its common prefix with the one before. It
holds blocks of them in memory up to a limit and the others in a temporary file.
The pieces' own columns stay in memory.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator

import numpy as np

#: Tuples in a block, and in all blocks that the queue keeps in memory.
BLOCK, IN_MEMORY = 1 << 18, 1 << 21
TUPLE = np.dtype([("piece", "<i8"), ("common", "<i4")])


class SuffixQueue:
    """Gives tuples back by leading key, and for each key in the order they came."""

    def __init__(self, folder: str, in_memory: int = IN_MEMORY):
        self.folder, self.in_memory = folder, in_memory
        self.blocks: list[tuple[np.ndarray, np.ndarray]] = []  # keys and tuples, sorted by key
        self.held, self.file = 0, None

    def push(self, keys: np.ndarray, tuples: np.ndarray) -> None:
        self.held += len(tuples)
        if self.held > self.in_memory:
            self.file = self.file or tempfile.TemporaryFile(dir=self.folder)
            start = self.file.seek(0, 2)
            self.file.write(tuples.tobytes())
            self.file.flush()
            tuples = np.memmap(self.file, TUPLE, "r", start, len(tuples)) if len(tuples) else tuples
        self.blocks.append((keys, tuples))

    def pop(self) -> Iterator[np.ndarray]:
        """Blocks of tuples in order. A single block comes back as it is."""
        if len(self.blocks) == 1:
            yield self.blocks[0][1]
            return
        parts, size = [], 0
        for key in np.unique(np.concatenate([np.unique(k) for k, _ in self.blocks])) if self.blocks else ():
            for keys, tuples in self.blocks:
                start, end = np.searchsorted(keys, [key, key + 1])
                for at in range(start, end, BLOCK):
                    parts.append(np.array(tuples[at:min(end, at + BLOCK)]))
                    size += len(parts[-1])
                    if size >= BLOCK:
                        yield np.concatenate(parts)
                        parts, size = [], 0
        if parts:
            yield np.concatenate(parts)


def range_minima(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Least of ``values[first:last + 1]`` for each pair; ``first`` isn't above ``last``."""
    bounds = np.empty(2 * len(first), np.int64)
    bounds[::2], bounds[1::2] = first, last + 1
    return np.minimum.reduceat(np.append(values, values[-1:]), bounds)[::2] if len(first) else values[:0]


def induce(blocks: Iterable[np.ndarray], leading: np.ndarray, reach: np.ndarray, distance: int, queue: SuffixQueue,
           group: np.ndarray | None) -> None:
    """Put the suffixes one byte before those of ``blocks`` into ``queue``.

    ``leading`` has each piece's byte at ``distance`` before the anchor. Pieces
    that don't reach that far leave. ``group`` tells the pieces' groups, in
    ascending order; it is None when all belong to one, which may fill several
    blocks.
    """
    since = np.full(256, -1)  # for each byte: the least common prefix since it last led a suffix
    for tuples in blocks:
        piece, common = tuples["piece"], tuples["common"].astype(np.int64)
        stays = np.flatnonzero(reach[piece] >= distance)
        keys = np.asarray(leading[piece[stays], distance - 1]).astype(np.int64)
        if group is not None:
            keys += group[piece[stays]] << 8
        order = np.argsort(keys, kind="stable")
        at, keys = stays[order], keys[order]
        out = np.zeros(len(at), TUPLE)
        out["piece"] = piece[at]
        follows = np.flatnonzero(keys[1:] == keys[:-1]) + 1
        out["common"][follows] = 1 + range_minima(common, at[follows - 1] + 1, at[follows])
        if group is None and len(common):
            leads = np.flatnonzero(np.diff(keys, prepend=-1))
            ends = np.append(leads[1:], len(keys)) - 1
            reached = np.minimum.accumulate(common)
            out["common"][leads] = 1 + np.minimum(since[keys[leads]], reached[at[leads]])
            behind = np.minimum.accumulate(common[::-1])[::-1]
            absent = np.ones(256, bool)
            absent[keys[leads]] = False
            since[absent] = np.minimum(since[absent], reached[-1])
            since[keys[leads]] = np.append(behind, 1 << 30)[at[ends] + 1]
        queue.push(keys, out)


def mark_repeats(source: Callable[[], Iterable[np.ndarray]], age: np.ndarray, length: int, distance: int,
                 nearest: np.ndarray, marks: np.ndarray) -> None:
    """Mark the pieces whose suffix shares ``length`` bytes with that of an older piece.

    ``nearest`` is the smallest distance at which a piece counts. A run of equal
    strings may go on over several blocks; a first pass finds the oldest piece
    of the runs at the blocks' ends.
    """

    def runs(tuples: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ages = np.where(nearest[tuples["piece"]] <= distance, age[tuples["piece"]], np.iinfo(np.int64).max)
        heads = np.flatnonzero(tuples["common"] < length)
        heads = heads if len(heads) and heads[0] == 0 else np.append(0, heads)
        return ages, heads, np.minimum.reduceat(ages, heads)

    ends = []
    for tuples in source():
        _, heads, least = runs(tuples)
        ends.append([least[0], least[-1], len(heads) == 1, tuples["common"][0] >= length])
    for order in (range(1, len(ends)), range(len(ends) - 1, 0, -1)):
        for i in order:
            if ends[i][3]:
                oldest = min(ends[i][0], ends[i - 1][1])
                for end, side in ((ends[i], 0), (ends[i - 1], 1)):
                    end[side] = oldest
                    if end[2]:
                        end[1 - side] = oldest
    for tuples, (first, last, _, _) in zip(source(), ends, strict=True):
        ages, heads, least = runs(tuples)
        least[0], least[-1] = min(first, least[0]), min(last, least[-1])
        if len(least) == 1:
            least[0] = min(first, last)
        later = (ages > np.repeat(least, np.diff(heads, append=len(ages)))) & (ages < np.iinfo(np.int64).max)
        marks[tuples["piece"][later], distance >> 6] |= np.uint64(1) << np.uint64(distance & 63)


def repeated_suffixes(common: np.ndarray, leading: np.ndarray, reach: np.ndarray, nearest: np.ndarray, age: np.ndarray,
                      length: int, group: np.ndarray | None, folder: str, block: int = BLOCK, in_memory: int = IN_MEMORY) -> np.ndarray:
    """For each piece a bit mask of the distances at which an older piece has the same ``length`` bytes.

    Pieces come in the order of their text from the anchor on, with the common
    prefix (``common``) of each with the one before, 0 at the start of a group.
    """
    marks = np.zeros((len(common), 2), np.uint64)
    size = block if group is None else max(1, len(common))
    blocks = []
    for at in range(0, len(common), size):
        tuples = np.zeros(min(size, len(common) - at), TUPLE)
        tuples["piece"], tuples["common"] = np.arange(at, at + len(tuples)), common[at:at + len(tuples)]
        blocks.append(tuples)
    source = lambda: blocks
    for distance in range(int(reach.max(initial=0)) + 1):
        if distance:
            queue = SuffixQueue(folder, in_memory)
            induce(source(), leading, reach, distance, queue, group)
            source = queue.pop
        mark_repeats(source, age, length, distance, nearest, marks)
    return marks
