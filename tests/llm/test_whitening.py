"""Whitened embeddings against numpy's own eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from almanac.llm.whitening import Spectrum, whitened, whitened_at
from tests.conftest import data_dir

SCHEMA = "vec_id long, embedding array<float>, n long, at string"


def expected(vectors: dict[int, list[float]]):
    """Whole vectors, whitened entries up to sign, explained shares and exact deviations."""
    x = np.floor(64 * np.array(list(vectors.values()), np.float32).astype(np.float64)).astype(np.int64) + 1_000_000
    n, total = len(x), x.sum(axis=0)
    centred = x - total / n
    values, ways = np.linalg.eigh(centred.T @ centred / n)
    values, ways = values[::-1], ways[:, ::-1]
    with np.errstate(all="ignore"):
        return centred @ ways / np.sqrt(values), values / values.sum(), ((n * x - total)**2).sum(axis=1)


def check(spark, vectors, table, count=32):
    rows = whitened(table, count).collect()
    want, share, deviation = expected(vectors)
    order = {v: i for i, v in enumerate(vectors)}
    count = min(count, want.shape[1])
    assert len(rows) == len(vectors) * count
    got = np.full((len(vectors), count), np.nan)
    for r in rows:
        got[order[r.vec_id], r.component - 1] = r.whitened
        assert r.n == len(vectors) and r.deviation == deviation[order[r.vec_id]]
        assert abs(r.explained - share[r.component - 1]) <= 1e-10 and r.identity_error < 1e-9
    signs = np.sign((got * want[:, :count]).sum(axis=0))
    assert np.allclose(got * signs, want[:, :count], atol=1e-7)


def test_equals_a_direct_decomposition_over_many_tasks(spark):
    rng = np.random.default_rng(5)
    mixed = rng.standard_normal((3000, 40)) * np.linspace(0.1, 3, 40)
    vectors = {i: [float(v) for v in row] for i, row in enumerate(mixed @ np.linalg.qr(rng.standard_normal((40, 40)))[0])}
    vectors |= {i: vectors[0] for i in range(3000, 4000)}  # one vector in a quarter of all rows
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in vectors.items()], SCHEMA).repartition(37)
    check(spark, vectors, table)


def test_odd_rows_take_no_part(spark):
    vectors = {0: [0.5, 1.0, -2.0], 1: [0.0, 0.0, 0.0], 2: [3.0, 1.5, 0.25], 3: [-1.0, 4.0, 2.0], 4: [0.5, 1.0, -2.0]}
    odd = [None, [], [1.0], [1.0, None, 2.0], [float("nan"), 1.0, 1.0], [float("inf"), 0.0, 0.0], [1e30, 0.0, 0.0]]
    rows = [(i, v, 7, "x") for i, v in vectors.items()] + [(100 + i, v, 7, "x") for i, v in enumerate(odd)]
    check(spark, vectors, spark.createDataFrame(rows, SCHEMA), count=2)


def test_null_and_repeated_ids_are_returned(spark):
    rows = [(None, [1.0, 0.0], 0, ""), (None, [0.0, 2.0], 0, ""), (5, [3.0, 1.0], 0, ""), (5, [3.0, 1.0], 0, "")]
    found = whitened(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.vec_id or 0, r.component, r.n) for r in found) == sorted((i, c, 4) for i in (0, 0, 5, 5) for c in (1, 2))


@pytest.mark.parametrize("rows", [[], [(1, None, 0, "")]])
def test_without_vectors_there_are_no_rows(spark, rows):
    assert whitened(spark.createDataFrame(rows, SCHEMA)).collect() == []


def test_a_direction_without_variance_gives_null(spark):
    found = whitened(spark.createDataFrame([(i, [float(i), 7.0], 0, "") for i in range(5)], SCHEMA)).collect()
    assert all((r.whitened is None) == (r.component == 2) for r in found)
    alone = whitened(spark.createDataFrame([(1, [1.0, 2.0], 0, "")], SCHEMA)).collect()
    assert [(r.whitened, r.deviation, r.explained) for r in alone] == [(None, 0, 0.0)] * 2


def test_given_embeddings(spark):
    folder = data_dir("sf0.001")
    given = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    rows = whitened_at(spark, folder).collect()
    vectors = {r.vec_id: r.embedding for r in given if r.embedding and all(v is not None and np.isfinite(v) for v in r.embedding)}
    assert len(rows) == 32 * len(vectors)
    want, _, deviation = expected(vectors)
    order = {v: i for i, v in enumerate(vectors)}
    assert all(r.deviation == deviation[order[r.vec_id]] and abs(abs(r.whitened) - abs(want[order[r.vec_id], r.component - 1])) < 1e-6 for r in rows)


def test_spectra_combine_in_any_shares():
    rng = np.random.default_rng(2)
    rows = np.floor(50 * rng.standard_normal((200, 12)))
    rows[:, 3], rows[:, 4] = 9, rows[:, 5]  # a constant entry and two equal ones
    for cut in (1, 7, 100, 199):
        first, second = Spectrum.empty(12), Spectrum.empty(12)
        for row in rows[:cut]:
            first.add(row)
        second.add_all(rows[cut:])
        first.combine(second)
        away = rows - rows.mean(axis=0)
        assert np.allclose(first.vectors * first.values @ first.vectors.T, away.T @ away, atol=1e-7)
        assert np.allclose(first.vectors.T @ first.vectors, np.eye(12), atol=1e-11)
