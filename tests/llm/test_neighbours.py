"""Neighbours against all distances."""

import numpy as np
import pytest

from almanac.llm import neighbours
from tests.conftest import data_dir


def brute(ids, data, query, count=10):
    score = np.sqrt(((data - data[query])**2).sum(axis=1))
    order = [i for i in np.lexsort((ids, score)) if i != query][:count]
    return [(int(ids[i]), float(score[i])) for i in order]


def by_query(frame):
    out = {}
    for r in sorted(frame.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def test_recall_on_given_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PART_ROWS", 100)
    rows = spark.read.parquet(f"{data_dir('sf0.1')}/embeddings.parquet").toPandas()
    ids, data = rows["vec_id"].to_numpy(), np.stack(rows["embedding"]).astype(np.float64)
    found = by_query(neighbours.nearest_vectors_at(spark, data_dir("sf0.1")))
    hits = []
    for i in np.flatnonzero(ids % 100 == 0):
        true = brute(ids, data, i)
        assert len(found[ids[i]]) == 10
        hits += [v in dict(found[ids[i]]) for v, _ in true]
    assert len(found) == 20 and np.mean(hits) >= 0.9


def test_odd_vectors(spark):
    vectors = [None, [0.0, 0.0], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [1.0, 2.0], [1.0, 2.0], [1.0, 2.0], [3.0, 1.0], [1.0]]
    frame = spark.createDataFrame([(i, v, i) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, rank int")
    found = by_query(neighbours.nearest(frame, frame))
    assert set(found) == {5, 6, 7, 8}
    assert found[6] == [(5, 0.0), (7, 0.0), (8, pytest.approx(5**0.5))]
    assert neighbours.nearest(frame.limit(0), frame.limit(0)).count() == 0


@pytest.mark.parametrize("clusters", [0, 300])
def test_recall_with_default_parts(spark, clusters):
    rng = np.random.default_rng(clusters)
    data = rng.standard_normal((40_000, 16))
    if clusters:
        data = data * 0.3 + rng.standard_normal((clusters, 16))[rng.integers(0, clusters, len(data))]
    data = data.astype(np.float32).astype(np.float64)
    ids = np.arange(len(data))
    frame = spark.createDataFrame(list(zip(ids.tolist(), data.tolist())), "vec_id long, embedding array<double>").repartition(8)
    found = by_query(neighbours.nearest(frame, frame.filter("vec_id % 400 = 0")))
    assert len(found) == 100
    assert np.mean([v in dict(found[i]) for i in range(0, len(data), 400) for v, _ in brute(ids, data, i)]) >= 0.9


def test_repeated_and_null_ids(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [2.0, 0.0]), (None, [1.0, 0.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert {r.vec_id for r in neighbours.nearest(frame, frame.filter("vec_id = 1")).collect()} == {2}
    assert [r.vec_id for r in neighbours.nearest(frame, frame.filter("vec_id = 2")).orderBy("rank").collect()] == [1, 1]
