"""Vector searches against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from adsight.llm import vectors
from adsight.llm.multi_index import nearest_neighbours
from adsight.llm.pivot_search import top_products


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(0)
    made = rng.normal(0, 1, (900, 16)).astype(np.float32)
    made[100:300] = made[100]  # a vector that repeats, so scores tie
    return made


@pytest.fixture(scope="module")
def table(spark, points):
    odd = [(2000, None), (2020, []), (2040, [0.0] * 16), (2060, [float("nan")] * 16), (2080, [None] * 16), (None, [1.0] * 16)]
    return spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)] + odd, "vec_id long, embedding array<float>").withColumn("score", F.lit("clash"))


def test_neighbours_are_found_and_scored_exactly(table, points):
    rows = nearest_neighbours(table, F.col("id") % 20 == 0, 20).collect()
    exact = points.astype(float) @ points.astype(float).T
    found, wanted = {}, 0
    for r in rows:
        assert abs(r.score - exact[r.query_id, r.vec_id]) < 1e-9 and r.query_id != r.vec_id
        found.setdefault(r.query_id, {})[r.rank] = (-r.score, r.vec_id)
    assert set(found) == set(range(0, 900, 20)) and all([f[i] for i in range(1, 21)] == sorted(f.values()) for f in found.values())
    for q, f in found.items():
        last = np.sort(np.delete(exact[q], q))[-20]
        wanted += sum(-s >= last - 1e-9 for s, _ in f.values())
    assert wanted / (20 * len(found)) >= 0.9


def test_largest_products_are_exact(table, points):
    whole = np.floor(256 * points.astype(float)).astype(np.int64)
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_products(table, F.col("id") % 50 == 0, 5).where("query_id < 900").collect()}
    zero = (2040, 0)  # the zero vector takes part here
    for q in range(0, 900, 50):
        scores = sorted([(-int(whole[q] @ whole[i]), i) for i in range(900) if i != q] + [(zero[1], zero[0])])[:5]
        assert [got[q, k] for k in range(1, 6)] == [(i, -s) for s, i in scores]


def test_empty_tables(table):
    assert nearest_neighbours(table.limit(0), F.col("id") % 20 == 0, 20).count() == 0
    assert top_products(table.limit(0), F.col("id") % 50 == 0, 5).count() == 0


def test_parts_of_many_blocks_are_dealt_out(table, points, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 10)
    monkeypatch.setattr(vectors, "GROUP_BLOCKS", 2)
    test_largest_products_are_exact(table, points)
    test_neighbours_are_found_and_scored_exactly(table, points)


def test_vectors_of_one_component(spark):
    table = spark.createDataFrame([(i, [float(i % 7 - 3)]) for i in range(100)], "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, F.col("id") == 0, 5).collect()
    assert [(r.vec_id, r.score) for r in found] == [(7 * i, 9.0) for i in range(1, 6)]
    assert top_products(table, F.col("id") == 0, 5, scale=1).count() == 5
