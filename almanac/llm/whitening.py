"""Embedding whitening by an incremental eigendecomposition.

Each task keeps the spectrum (eigenvalues and eigenvectors) of the scatter of
the vectors that it has read. A further vector changes that scatter by a centred
rank-one matrix; the new eigenvalues are the roots of a secular equation, from
which directions that the vector doesn't touch are set aside first (deflation).
Many rows at once are condensed to as many vectors as they have entries, so that
a row costs little and a block of rows a fixed number of such updates.
Two spectra are combined the same way, one eigenvector at a time. A last pass
over the data measures the scatter along the combined eigenvectors and rotates
them once more (Rayleigh-Ritz), which removes the rounding errors that have
added up. What leaves a task depends on the vectors' length, not on their number.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.storage import stored

#: Vectors are scaled and shifted to whole numbers: floor(SCALE * entry) + SHIFT.
SCALE, SHIFT = 64, 1_000_000
#: Entries of this size and more count as not finite: their sums would leave 64 bits.
TOO_LARGE = 2.0**40
#: Spectra that one task combines.
MERGED = 16
EPS = np.finfo(np.float64).eps
STATE = "n long, sums array<long>, values array<double>, vectors array<double>"


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of ``1 + sum(weights / (poles - root))``, one above each of the ascending poles.

    Each root is given as its distance from the nearer pole, and that pole's
    number, so that differences between roots and poles keep their precision.
    """
    k, ones = len(poles), np.ones(len(poles))
    above = np.append(poles[1:], poles[-1] + 1.001 * weights.sum())
    middle = (poles + above) / 2
    high = 1 + (weights[:, None] / (poles[:, None] - middle)).sum(axis=0) < 0
    high[-1] = False
    near = np.arange(k) + high
    far = poles[:, None] - poles[near]
    left, right = poles - poles[near], above - poles[near]
    half = (right - left) / 2
    low, top = np.where(high, left + half, left), np.where(high, right, left + half)
    top[-1] = right[-1]
    root = (low + top) / 2
    below = (np.arange(k)[:, None] <= np.arange(k)).astype(np.float64)
    for _ in range(80):
        gap = far - root
        terms = weights[:, None] / gap
        value, size = 1 + ones @ terms, 1 + ones @ np.abs(terms)
        done = (np.abs(value) <= 4 * EPS * k * size) | (top - low <= 4 * EPS * np.maximum(np.abs(low), np.abs(top)))
        if done.all():
            break
        low, top = np.where(value < 0, root, low), np.where(value < 0, top, root)
        # Two simple poles that agree with the sum's value and slopes here have their root close to the true one.
        slopes = terms / gap
        lower, both = ones @ (slopes * below), ones @ slopes
        a, b = left - root, right - root
        p = (a + b) * value - a * b * both
        q, c = a * b * value, value - a * lower - b * (both - lower)
        with np.errstate(all="ignore"):
            width = np.sqrt(np.maximum(p * p - 4 * q * c, 0))
            step = root + np.where(p <= 0, (p - width) / (2 * c), 2 * q / (p + width))
        inside = (step > low) & (step < top)
        root = np.where(done, root, np.where(inside, step, (low + top) / 2))
    return root, near


@dataclass
class Spectrum:
    """Scatter about the mean of ``n`` vectors, as ascending eigenvalues and eigenvectors in columns."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size), np.zeros(size), np.eye(size))

    def add_rank_one(self, weight: float, vector: np.ndarray) -> None:
        """Add ``weight * outer(vector, vector)`` to the scatter."""
        along = self.vectors.T @ vector
        total = weight * (along @ along)
        least = 8 * EPS * max(self.values[-1], total)
        if total <= least:
            return
        # Deflation: equal eigenvalues are rotated until one direction alone meets the vector ...
        ends = np.flatnonzero(np.append(np.diff(self.values) > least, True)) + 1
        starts = np.append(0, ends[:-1])
        for start, end in zip(starts[ends - starts > 1], ends[ends - starts > 1], strict=True):
            own = along[start:end]
            if np.abs(own[:-1]).max() > 0:
                mirror = own.copy()
                length = np.copysign(np.sqrt(own @ own), own[-1])
                mirror[-1] += length
                block = self.vectors[:, start:end]
                block -= np.outer(block @ mirror, mirror * (2 / (mirror @ mirror)))
                along[start:end] = 0
                along[end - 1] = -length
        # ... and directions that the vector hardly meets stay as they are.
        met = np.flatnonzero(weight * np.abs(along) * np.sqrt(along @ along) > least)
        if not len(met):
            return
        poles, part = self.values[met], along[met]
        root, near = secular_roots(poles, weight * part * part)
        gap = poles[:, None] - poles[near] - root
        # The vector for which these roots are exact keeps the new eigenvectors at right angles.
        between = poles - poles[:, None]
        np.fill_diagonal(between, weight)
        exact = np.copysign(np.sqrt(np.abs(np.prod(-gap / between, axis=1))), part)
        turn = exact[:, None] / gap
        self.vectors[:, met] = self.vectors[:, met] @ (turn / np.sqrt((turn * turn).sum(axis=0)))
        self.values[met] = poles[near] + root
        order = np.argsort(self.values, kind="stable")
        self.values, self.vectors = self.values[order], self.vectors[:, order]

    def add(self, vector: np.ndarray, times: int = 1) -> None:
        """Take in a vector that occurs so many times."""
        away = vector - self.mean
        if self.n:
            self.add_rank_one(self.n * times / (self.n + times), away)
        self.n += times
        self.mean = self.mean + away * (times / self.n)

    def add_all(self, rows: np.ndarray) -> None:
        """Take in many vectors, in at most as many updates as a vector has entries.

        A triangular matrix has the same scatter as the rows about their mean, but no more rows than columns.
        """
        if len(rows) <= rows.shape[1]:
            for vector in rows:
                self.add(vector)
            return
        mean = rows.mean(axis=0)
        self.add(mean, len(rows))
        for vector in np.linalg.qr(rows - mean, mode="r"):
            self.add_rank_one(1.0, vector)

    def combine(self, other: Spectrum) -> None:
        """Take in all vectors of another spectrum."""
        self.add(other.mean, other.n)
        for value, vector in zip(other.values, other.vectors.T, strict=True):
            if value > 0:
                self.add_rank_one(value, vector)


@dataclass(frozen=True)
class Whitening:
    """What the vectors are centred and projected by: exact sums, and components by falling variance."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        """Mean without SHIFT, rounded once."""
        return np.array([(int(s) - self.n * SHIFT) / self.n for s in self.sums])

    def spread(self, count: int) -> np.ndarray:
        """Standard deviations of the first ``count`` components; NaN where nothing varies but rounding."""
        own = self.variances[:count]
        return np.sqrt(np.where(own > 64 * EPS * self.variances[:1].sum(), own, np.nan))


def _whole(entries: pa.ListArray, size: int) -> np.ndarray:
    """Rows of floor(SCALE * entry), without SHIFT."""
    return np.floor(SCALE * entries.flatten().to_numpy(zero_copy_only=False).astype(np.float64)).reshape(-1, size)


def usable(vectors: DataFrame, column: str = "embedding") -> tuple[DataFrame, int]:
    """The rows whose vector has the usual length and only finite entries, and that length.

    Null and empty vectors are left out. Of equally frequent lengths the shortest counts as usual.
    """
    fine = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(TOO_LARGE)))
    held = vectors.filter(F.coalesce(fine & (F.size(column) > 0), F.lit(False)))
    size = held.agg(F.mode(F.size(column), True)).first()[0] or 0
    return held.filter(F.size(column) == F.lit(size)), size


def _summed(parts: DataFrame, column: str) -> np.ndarray:
    """Sum of equally long arrays, entry by entry."""
    rows = parts.select(F.posexplode(column).alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value")).collect()
    out = np.zeros(len(rows))
    for row in rows:
        out[row["at"]] = row["value"]
    return out


def scatter(rows: DataFrame, size: int, centre: np.ndarray, basis: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums over all rows of the vectors projected on ``basis``, and of these projections' outer products."""
    shared = rows.sparkSession.sparkContext.broadcast((centre, basis))

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, basis = shared.value
        first, second = np.zeros(basis.shape[1]), np.zeros((basis.shape[1],) * 2)
        for batch in batches:
            y = (_whole(batch.column(0), size) - centre) @ basis
            first += y.sum(axis=0)
            second += y.T @ y
        yield pa.RecordBatch.from_pydict({"sums": [np.append(first, second.ravel())]})

    found = _summed(rows.select("embedding").mapInArrow(measure, "sums array<double>"), "sums")
    k = basis.shape[1]
    return found[:k], found[k:].reshape(k, k)


def _state(spectrum: Spectrum, sums: np.ndarray) -> dict[str, list]:
    return {"n": [spectrum.n], "sums": [sums], "values": [spectrum.values], "vectors": [spectrum.vectors.ravel()]}


def fit(vectors: DataFrame, size: int) -> Whitening | None:
    """Components of all ``vectors`` (column embedding, each of ``size`` finite entries); None without any."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum, sums = Spectrum.empty(size), np.zeros(size, np.int64)
        for batch in batches:
            rows = _whole(batch.column(0), size)
            sums += rows.astype(np.int64).sum(axis=0) + len(rows) * SHIFT
            spectrum.add_all(rows)
        if spectrum.n:
            yield pa.RecordBatch.from_pydict(_state(spectrum, sums))

    def merge(states: pd.DataFrame) -> pd.DataFrame:
        total, sums = Spectrum.empty(size), np.zeros(size, np.int64)
        for row in states.sort_values("at").itertuples():
            mean = (row.sums - row.n * SHIFT) / row.n
            total.combine(Spectrum(row.n, mean, row.values_, row.vectors.reshape(size, size)))
            sums = sums + row.sums
        return pd.DataFrame(_state(total, sums) | {"at": [states["at"].iloc[0] // MERGED]})

    states = stored(vectors.select("embedding").mapInArrow(read, STATE).withColumn("at", F.spark_partition_id().cast("long")), "spectra")
    left = (states.agg(F.max("at")).first()[0] or 0) + 1
    states = states.withColumnRenamed("values", "values_")
    while left > 1:
        states = states.groupBy(F.floor(F.col("at") / MERGED)).applyInPandas(merge, f"{STATE}, at long").withColumnRenamed("values", "values_")
        left = -(-left // MERGED)
    last = states.first()
    if last is None:
        return None
    basis = np.array(last["vectors"]).reshape(size, size)
    start = Whitening(last["n"], np.array(last["sums"], np.int64), np.zeros(size), basis)
    first, second = scatter(vectors, size, start.mean, basis)
    variances, turn = np.linalg.eigh(second / start.n - np.outer(first, first) / start.n**2)
    components = basis @ turn[:, ::-1]
    components *= np.sign(components[np.abs(components).argmax(axis=0), np.arange(size)])
    return Whitening(start.n, start.sums, np.maximum(variances[::-1], 0), components)


def whiten(vectors: DataFrame, size: int, found: Whitening, count: int) -> DataFrame:
    """vec_id, deviation and the ``count`` whitened entries of each vector.

    Deviation is the exact sum of (n*x - sum)^2 over the entries x, null where that
    leaves 64 bits. An entry is null along a component on which all vectors agree.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(found)

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        mean, spread = own.mean, own.spread(count)
        for batch in batches:
            rows = _whole(batch.column(1), size)
            out = (rows - mean) @ own.components[:, :count] / spread
            away = own.n * (rows - mean)
            fits = (away * away).sum(axis=1) < 2.0**62
            exact = own.n * (rows.astype(np.int64) + SHIFT) - own.sums
            flat = pa.array(out.ravel(), from_pandas=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array((exact * exact).sum(axis=1), mask=~fits),
                 pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, count, dtype=np.int32), flat)], ["vec_id", "deviation", "whitened"])

    return vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(
        project, "vec_id long, deviation long, whitened array<double>")


def whitened(vectors: DataFrame, count: int = 32) -> DataFrame:
    """One row per vector and component: the vectors uncorrelated and scaled to unit variance.

    ``vectors`` has vec_id and embedding. Vectors that are null, empty, of unusual
    length or not finite are left out; repeated rows and null ids count and are
    returned like others. Columns: vec_id, component (from 1, by falling variance),
    n (vectors used), deviation, whitened, explained (share of the whole variance)
    and identity_error (largest difference between the whitened entries' covariance
    and the identity). Whitened is null along a component without variance.
    """
    spark = vectors.sparkSession
    rows, size = usable(vectors.select("vec_id", "embedding"))
    found = fit(rows, size) if size else None
    if found is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    count = min(count, size)
    varying = int(np.isfinite(found.spread(count)).sum())
    first, second = scatter(rows, size, found.mean, found.components[:, :varying] / found.spread(varying))
    error = np.abs(second / found.n - np.outer(first, first) / found.n**2 - np.eye(varying)).max(initial=0)
    total = found.variances.sum()
    explained: Column = F.lit([float(v / total) if total else 0.0 for v in found.variances[:count]])
    return (whiten(rows, size, found, count)
            .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(found.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("at")).alias("explained"), F.lit(float(error)).alias("identity_error")))


def whitened_at(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings along their 32 strongest components."""
    return whitened(spark.read.parquet(f"{folder}/embeddings.parquet"))
