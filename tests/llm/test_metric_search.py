from __future__ import annotations

import random

import pytest

from clusterlens.llm import metric_search


def brute(vectors, queries, k):
    out = []
    for q, x in queries:
        scores = sorted((-sum(a * b for a, b in zip(x, y)), v) for v, y in vectors if v != q)[:k]
        out += [(q, i + 1, v, -s) for i, (s, v) in enumerate(scores)]
    return sorted(out)


@pytest.mark.parametrize("cell", [4_096, 90])
def test_equals_brute_force(spark, monkeypatch, cell):
    monkeypatch.setattr(metric_search, "CELL_ROWS", cell)
    monkeypatch.setattr(metric_search, "QUERY_ROWS", cell)
    rng = random.Random(3)
    centres = [[rng.randrange(-900, 900) for _ in range(6)] for _ in range(9)]
    vectors = [(i, [c + rng.randrange(-40, 40) for c in rng.choice(centres)]) for i in range(1_500)]
    vectors += [(2_000 + i, centres[0]) for i in range(400)] + [(3_000, [0] * 6)]
    odd = [(None, [1] * 6), (4_000, None), (4_001, [1, 2])]
    frame = spark.createDataFrame([(*x, 1) for x in vectors + odd], "vec_id long, vector array<long>, score int")
    got = metric_search.top_products(frame, frame.where("vec_id % 20 = 0"))
    assert sorted(map(tuple, got.collect())) == brute(vectors, [v for v in vectors if v[0] % 20 == 0], 10)


def test_small_and_empty_tables(spark):
    frame = spark.createDataFrame([(0, [1, 2]), (1, [3, 4]), (2, [5, 6])], "vec_id long, vector array<long>")
    assert sorted(map(tuple, metric_search.top_products(frame, frame.where("vec_id = 0")).collect())) == [(0, 1, 2, 17), (0, 2, 1, 11)]
    assert metric_search.top_products(frame.limit(0), frame).count() == 0
    assert metric_search.top_products(frame, frame.limit(0)).count() == 0


def test_large_components_keep_exact_scores(spark):
    rng = random.Random(4)
    vectors = [(i, [rng.randrange(-1000, 1000) for _ in range(4)]) for i in range(300)]
    vectors += [(500, [10**14 + 1, 3, 0, 0]), (501, [10**10, -(10**10), 7, 1]), (502, [2**31, 1, 1, 1])]
    frame = spark.createDataFrame(vectors, "vec_id long, vector array<long>")
    got = metric_search.top_products(frame, frame.where("vec_id % 20 = 0 and vec_id < 500"))
    assert sorted(map(tuple, got.collect())) == brute(vectors, [v for v in vectors if v[0] % 20 == 0 and v[0] < 500], 10)
