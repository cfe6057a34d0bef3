"""Whitening and exact search over made-up vectors, against plain linear algebra and brute force."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeops.llm import topk, vectors, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, row int, steps string"
ODD = [(None, [1.0, 2.0, 3.0]), (50, None), (100, [1.0, None, 2.0]), (150, [1.0, math.nan, 2.0]), (200, [1.0, math.inf, 2.0]), (250, [1.0]), (300, [])]


@pytest.fixture(scope="module")
def table(spark):
    """Builds a table of (vec_id, embedding) with further columns whose names could clash."""
    return lambda rows: spark.createDataFrame([(i, v, 0, 0, "x") for i, v in rows], SCHEMA)


def random_vectors(n, size, seed=1):
    rng = np.random.default_rng(seed)
    return [(i, (rng.normal(size=size) * np.arange(1, size + 1)).astype(np.float32).tolist()) for i in range(n)]


def test_packed_rows_come_back():
    rows = np.array([[1, -2], [32767, 0], [-32768, 1], [2**31, 5], [0, 0], [70000, -1]])
    assert vectors.unpack(vectors.pack(rows), 2).tolist() == rows.tolist()
    assert vectors.unpack(vectors.pack(rows[:0]), 2).shape == (0, 2)


def test_whitening_matches_a_full_decomposition(spark, table):
    rows = random_vectors(300, 20)
    found = whitening.whiten(spark, table(rows + rows[:40] + ODD[1:]), 6).orderBy("vec_id", "component").toPandas()
    x = np.floor(64 * np.array([v for _, v in rows])) + 1_000_000
    centred = x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    expected = centred @ axes[:, ::-1][:, :6] / np.sqrt(values[::-1][:6])
    single = found[found.vec_id >= 40]
    whitened = single.whitened.to_numpy().reshape(-1, 6)
    assert np.allclose(np.abs(whitened), np.abs(expected[40:]), atol=1e-9)
    assert len(found) == 340 * 6 and set(found.n) == {300} and found.identity_error.max() < 1e-9
    assert np.allclose(single.explained[:6], values[::-1][:6] / values.sum())
    assert single.deviation.tolist()[::6] == [int(sum((300 * int(c) - int(s)) ** 2 for c, s in zip(v, x.sum(0)))) for v in x[40:]]


def test_eigenvectors_by_products_alone():
    rng = np.random.default_rng(2)
    axes = np.linalg.qr(rng.normal(size=(400, 400)))[0]
    values = np.concatenate([[9.0, 9.0, 5.0, 4.9999, 3.0, 2.0], rng.uniform(0, 1.5, 394)])
    matrix = axes * values @ axes.T
    found, vectors_ = whitening.leading_eigenvectors(lambda x: matrix @ x, 400, 6)
    assert np.allclose(found, values[:6], atol=1e-12) and np.abs(matrix @ vectors_ - vectors_ * found).max() < 1e-12


@pytest.mark.parametrize("rows", [[], ODD, [(1, [1.0, 2.0])], [(i, [1.0, 2.0]) for i in range(5)]], ids=["empty", "odd", "single", "equal"])
def test_vectors_without_variance_give_no_components(spark, table, rows):
    assert whitening.whiten(spark, table(rows)).collect() == []


@pytest.mark.parametrize("scale", [1, 3000, 3_000_000])
def test_search_matches_brute_force(spark, table, monkeypatch, scale):
    monkeypatch.setattr(topk, "BLOCK_ROWS", 16)
    rng = random.Random(4)
    rows = [(i, [rng.choice([0.0, 0.0, 0.25, -0.5, 1.0]) * scale for _ in range(6)]) for i in range(0, 2000, 5)]
    rows += rows[:30] + [(None, rows[3][1])]
    found = topk.nearest(spark, table(rows + ODD[1:]), F.col("vec_id") % 50 == 0).collect()
    expected = []
    for at, (query, own) in enumerate(rows):
        if query is not None and query % 50 == 0:
            scores = [(-int(sum(math.floor(256 * a) * math.floor(256 * b) for a, b in zip(own, v))), math.inf if i is None else i) for j, (i, v) in enumerate(rows) if j != at]
            expected += [(query, rank + 1, None if i == math.inf else i, -s) for rank, (s, i) in enumerate(sorted(scores)[:5])]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_search_of_few_rows(spark, table):
    assert topk.nearest(spark, table([]), F.col("vec_id") == 0).collect() == []
    found = topk.nearest(spark, table([(0, [1.0]), (1, [2.0]), (2, [-1.0])]), F.col("vec_id") == 0).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 1, 131072), (0, 2, 2, -65536)]
