"""Neighbour search against all inner products."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitalwatch.llm import nearest_neighbours as nn

SCHEMA = "vec_id long, embedding array<double>, rank int, block string, score string"


def table(spark, rows):
    return spark.createDataFrame([(i, v, 0, "x", "y") for i, v in rows], SCHEMA).repartition(5)


def plain(vectors, query, k):
    scores = sorted((-float((v * vectors[query]).sum()), i) for i, v in vectors.items() if i != query)
    return [(i, -s) for s, i in scores[:k]]


def test_chi_square_bound():
    assert nn.chi_square_bound(0.95, 8) == pytest.approx(15.507, abs=1e-3)
    assert nn.chi_square_bound(0.9, 2) == pytest.approx(4.605, abs=1e-3)


@pytest.mark.parametrize("scale", [0.0, 0.5])
def test_recall_over_many_blocks_and_norms(spark, monkeypatch, scale):
    monkeypatch.setattr(nn, "BLOCK_ROWS", 300)
    draw = np.random.default_rng(2)
    centres = draw.standard_normal((30, 24))
    rows = np.vstack([centres[i % 30] + 0.6 * draw.standard_normal(24) for i in range(3000)])
    rows = rows / np.linalg.norm(rows, axis=1, keepdims=True) * (1 + scale * draw.random((3000, 1)))
    vectors = dict(enumerate(rows))
    found = {}
    for r in nn.nearest_neighbours(table(spark, [(i, v.tolist()) for i, v in vectors.items()]), F.col("vec_id") % 50 == 0).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    hits = 0
    for query in range(0, 3000, 50):
        own = sorted(found[query])
        assert [rank for rank, *_ in own] == list(range(1, 21))
        assert all(score == pytest.approx(float(vectors[i] @ vectors[query]), abs=1e-12) for _, i, score in own)
        hits += len({i for _, i, _ in own} & {i for i, _ in plain(vectors, query, 20)})
    assert hits >= 0.95 * 60 * 20


def test_many_equal_vectors_odd_ones_and_few_rows(spark, monkeypatch):
    monkeypatch.setattr(nn, "BLOCK_ROWS", 200)
    draw = np.random.default_rng(3)
    rows = [(i, [0.1, 0.7, 0.3]) for i in range(1000, 2500)] + [(i, draw.standard_normal(3).tolist()) for i in range(800)]
    odd = [None, [], [0.0] * 3, [1.0, None, 2.0], [1.0, float("nan"), 2.0], [1.0, float("inf"), 2.0], [50.0, 50.0]]
    found = nn.nearest_neighbours(table(spark, rows + [(5000 + i, v) for i, v in enumerate(odd)] + [(None, [9.0] * 3)]), F.col("vec_id") % 500 == 0)
    got = {q: [i for _, i in sorted((r["rank"], r.vec_id) for r in found.collect() if r.query_id == q)] for q in (0, 500, 1000, 1500, 2000)}
    vectors = {i: np.array(v) for i, v in rows}
    assert {r.query_id for r in found.collect()} == set(got)
    assert all(ids == [i for i, _ in plain(vectors, q, 20)] for q, ids in got.items())
    few = nn.nearest_neighbours(table(spark, rows[:3]), F.lit(True))
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in few.collect()) == [
        (1000, 1, 1001), (1000, 2, 1002), (1001, 1, 1000), (1001, 2, 1002), (1002, 1, 1000), (1002, 2, 1001)]
    assert nn.nearest_neighbours(table(spark, rows[:1]), F.lit(True)).count() == 0
    assert nn.nearest_neighbours(table(spark, rows).limit(0), F.lit(True)).count() == 0
