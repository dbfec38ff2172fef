"""Approximate nearest neighbours through learned partitions.

A bounded sample of the vectors is linked to its nearest neighbours, and the
graph is cut into parts of equal size that few links cross. A small classifier
learns the parts from the vectors. Every vector then lies in its most probable
part; a query looks through its several most probable parts and ranks what it
finds there by exact distance.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.storage import stored

#: About so many vectors are what the parts are learned from.
SAMPLE = 8192
#: Vectors a part should hold, and the most parts that the sample can tell apart.
PART_ROWS, MOST_PARTS = 1000, 256
#: Share of the sample's true neighbours that lie in the parts a query looks through.
COVERAGE = 0.97
#: Rows and queries that are compared in one task.
BLOCK_ROWS, BLOCK_QUERIES = 50_000, 5_000


def nearest_in(sample: np.ndarray, count: int) -> np.ndarray:
    """Numbers of each vector's nearest others."""
    squares, out = (sample**2).sum(axis=1), []
    for at in range(0, len(sample), 512):
        far = squares - 2 * sample[at:at + 512] @ sample.T
        far[np.arange(len(far)), at + np.arange(len(far))] = np.inf
        out.append(np.argpartition(far, count - 1, axis=1)[:, :count])
    return np.concatenate(out)


def cut_graph(vectors: np.ndarray, links: np.ndarray, parts: int, rounds: int = 20) -> np.ndarray:
    """Part of each vector: halves of equal size, halved again, exchanging vectors while fewer links are cut."""
    label = np.zeros(len(vectors), np.int64)
    start, end = np.repeat(np.arange(len(links)), links.shape[1]), links.ravel()
    while label.max() + 1 < parts:
        side = np.zeros(len(vectors), np.int64)
        for part in range(label.max() + 1):
            own = np.flatnonzero(label == part)
            centred = vectors[own] - vectors[own].mean(axis=0)
            along = centred @ np.linalg.svd(centred, full_matrices=False)[2][0] if len(own) > 1 else np.zeros(len(own))
            side[own[np.argsort(along, kind="stable")[len(own) // 2:]]] = 1
        inside = label[start] == label[end]
        a, b = start[inside], end[inside]
        for _ in range(rounds):
            across = np.where(side[a] != side[b], 1, -1)
            gain = np.bincount(a, across, len(side)) + np.bincount(b, across, len(side))
            moved = 0
            for part in range(label.max() + 1):
                own = np.flatnonzero(label == part)
                left, right = (own[side[own] == s] for s in (0, 1))
                left, right = left[np.argsort(-gain[left])], right[np.argsort(-gain[right])]
                n = min(len(left), len(right), 1 + len(own) // 20)
                n = int((gain[left[:n]] + gain[right[:n]] > 0).sum())
                side[left[:n]], side[right[:n]] = 1, 0
                moved += n
            if not moved:
                break
        label = 2 * label + side
    return label


@dataclass
class Router:
    """A network with one hidden layer that gives each part's score for a vector."""

    centre: np.ndarray
    scale: float
    weights: list[np.ndarray]
    looked_through: int = 1

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.maximum((vectors - self.centre) / self.scale @ w1 + b1, 0) @ w2 + b2

    def best(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """The most probable parts, best first."""
        return np.argsort(-self.scores(vectors), axis=1, kind="stable")[:, :count]


def learn_router(sample: np.ndarray, parts: int, neighbours: int = 10, hidden: int = 128, passes: int = 30) -> Router:
    """Cut the sample's neighbour graph into ``parts`` (a power of two) and learn to tell them."""
    rng = np.random.default_rng(3)
    links = nearest_in(sample, min(neighbours, len(sample) - 1))
    label = cut_graph(sample, links, parts)
    # A vector's neighbours count as well: what is searched for lies in their parts.
    target = np.zeros((len(sample), parts), np.float32)
    np.add.at(target, (np.arange(len(sample)), label), 0.5)
    for column in links.T:
        np.add.at(target, (np.arange(len(sample)), label[column]), 0.5 / links.shape[1])
    draw = lambda a, b: rng.standard_normal((a, b)) * np.sqrt(2 / a)
    router = Router(sample.mean(axis=0), float(sample.std()) or 1.0, [draw(sample.shape[1], hidden), np.zeros(hidden), draw(hidden, parts) * 0.1, np.zeros(parts)])
    first, second = ([np.zeros_like(w) for w in router.weights] for _ in range(2))
    inputs, step = (sample - router.centre) / router.scale, 0
    for turn in range(passes):
        for rows in np.array_split(rng.permutation(len(sample)), max(1, len(sample) // 256)):
            step += 1
            w1, b1, w2, b2 = router.weights
            inner = np.maximum(inputs[rows] @ w1 + b1, 0)
            out = inner @ w2 + b2
            out = np.exp(out - out.max(axis=1, keepdims=True))
            error = (out / out.sum(axis=1, keepdims=True) - target[rows]) / len(rows)
            back = error @ w2.T * (inner > 0)
            for i, g in enumerate((inputs[rows].T @ back, back.sum(axis=0), inner.T @ error, error.sum(axis=0))):
                first[i] = 0.9 * first[i] + 0.1 * g
                second[i] = 0.99 * second[i] + 0.01 * g * g
                rate = 0.005 * (1 - turn / passes)
                router.weights[i] = router.weights[i] - rate * first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-8)
    order = router.best(sample, parts)
    place = np.argsort(order, axis=1)  # of each part in a vector's order
    found = np.sort(np.take_along_axis(place, order[:, 0][links], axis=1).ravel())
    router.looked_through = int(found[int(COVERAGE * (len(found) - 1))]) + 1
    return router


def fit_router(rows: DataFrame, total: int, parts: int) -> Router:
    """Learn the parts of ``rows`` from a sample, in a single task; only the small network reaches the driver.

    A hash of vec_id draws the sample, so that no other vector leaves its task.
    """
    draw = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30))
    sample = rows.filter(draw < int(min(1.0, SAMPLE / total) * (1 << 30))).select("vec_id", F.col("embedding").cast("array<float>").alias("embedding"))

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.concat(list(batches), ignore_index=True).sort_values("vec_id", kind="stable")
        yield pd.DataFrame({"router": [pickle.dumps(learn_router(np.stack(held["embedding"]), parts))]})

    return pickle.loads(sample.repartition(1).mapInPandas(learn, "router binary").first()[0])


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding of vectors of the usual length whose components are all finite and not all zero."""
    held = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).filter("vec_id is not null and embedding is not null")
    held = held.filter(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0))
    size = held.agg(F.mode(F.size("embedding"), True)).first()[0]
    return held.filter(F.size("embedding") == F.lit(size))


def _closest(count: int):
    def compare(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        columns = ["query_id", "vec_id", "score"]
        if not len(queries) or not len(rows):
            return pd.DataFrame({c: [] for c in columns})
        data, ids = np.stack(rows["embedding"]), rows["vec_id"].to_numpy()
        squares, found = (data**2).sum(axis=1), []
        for query_id, query in zip(queries["vec_id"], queries["embedding"], strict=True):
            rough = squares - 2 * data @ query + query @ query
            near = np.flatnonzero(ids != query_id)
            if len(near) > count:  # rounding can't hide a row that belongs to the nearest
                limit = np.partition(rough[near], count - 1)[count - 1]
                near = near[rough[near] <= limit + 1e-9 * (squares.max() + query @ query)]
            score = np.sqrt(((data[near] - query)**2).sum(axis=1))
            best = np.lexsort((ids[near], score))[:count]
            found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near[best]], "score": score[best]}))
        return pd.concat(found, ignore_index=True)
    return compare


def _ranked(queries: DataFrame, index: DataFrame, count: int) -> DataFrame:
    """Nearest rows of ``index`` for ``queries``, both with vec_id, embedding and part.

    Large parts are compared in blocks, each in a task of its own.
    """
    blocks = (index.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("row_blocks"))
              .join(queries.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_QUERIES).alias("query_blocks")), "part"))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("long")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    blocks = F.broadcast(blocks)  # one row for each part
    left = queries.join(blocks, "part").select("part", "vec_id", "embedding", own("query_blocks").alias("a"), every("row_blocks").alias("b"))
    right = index.join(blocks, "part").select("part", "vec_id", "embedding", every("query_blocks").alias("a"), own("row_blocks").alias("b"))
    found = left.groupBy("part", "a", "b").cogroup(right.groupBy("part", "a", "b")).applyInPandas(
        _closest(count), "query_id long, vec_id long, score double")
    best = F.slice(F.array_sort(F.collect_list(F.struct("score", "vec_id"))), 1, count)
    return found.groupBy("query_id").agg(best.alias("best"))


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 10) -> DataFrame:
    """query_id, rank, vec_id and score of the ``count`` nearest ``vectors`` found for each query but itself.

    Both tables have vec_id and embedding. Score is the Euclidean distance; ties
    go to the smaller vec_id. Vectors that are null, zero, of unusual length or
    not finite take no part. A query whose parts hold too few vectors looks
    through all parts. Rows with the query's vec_id are the query itself, so
    repeated rows don't find each other; other queries find each of them.
    """
    spark = vectors.sparkSession
    rows = usable(vectors)
    total = rows.count()
    parts = 1 << max(0, min(MOST_PARTS, total // PART_ROWS).bit_length() - 1)
    router = spark.sparkContext.broadcast(fit_router(rows, total, parts) if parts > 1 else None)

    def likely(n: int):
        @F.pandas_udf("array<int>")
        def route(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for column in batches:
                yield pd.Series(list(router.value.best(np.stack(column), n).astype(np.int32)) if len(column) else [], dtype=object)
        return route("embedding") if parts > 1 else F.array(F.lit(0))

    index = stored(rows.withColumn("part", likely(1)[0]), "parts")
    looked = router.value.looked_through if parts > 1 else 1
    asked = usable(queries).join(rows.limit(1).select(F.size("embedding").alias("_n")), F.size("embedding") == F.col("_n")).drop("_n")
    found = stored(_ranked(asked.withColumn("part", F.explode(likely(looked))), index, count), "nearest")
    short = found.filter(F.size("best") < min(count, total - 1)).select("query_id")
    missing = asked.join(found.filter(F.size("best") >= min(count, total - 1)).select(F.col("query_id").alias("vec_id")), "vec_id", "left_anti")
    if looked < parts and missing.limit(1).count():
        again = _ranked(missing.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))), index, count)
        found = found.join(short, "query_id", "left_anti").unionByName(again)
    return (found.select("query_id", F.posexplode("best").alias("rank", "hit"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", "hit.score"))


def nearest_vectors_at(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    return nearest(vectors, vectors.filter("vec_id % 100 = 0"))
