"""The vector search against all inner products."""

from __future__ import annotations

import numpy as np
import pytest

from skytally.llm.nearest import nearest

FIELDS = "id long, vector array<int>"


def plain(queries: dict[int, list[int]], vectors: list[tuple[int, list[int]]], k: int) -> set[tuple]:
    out = set()
    for q, own in queries.items():
        scores = sorted((-sum(a * b for a, b in zip(own, v)), i) for i, v in vectors if i != q)
        out |= {(q, rank + 1, i, -score) for rank, (score, i) in enumerate(scores[:k])}
    return out


@pytest.mark.parametrize("scale", [10, 3000, 2_000_000])
@pytest.mark.parametrize("clusters", [False, True])
def test_matches_are_those_of_all_products(spark, scale, clusters):
    draw = np.random.default_rng(1)
    points = draw.normal(size=(600, 8)) * scale
    if clusters:
        points = points * 0.01 + np.repeat(draw.normal(size=(6, 8)) * scale, 100, 0)
    vectors = [(i, v.astype(int).tolist()) for i, v in enumerate(points)]
    vectors += [(1000 + i, vectors[7][1]) for i in range(80)]  # one vector many times
    df = spark.createDataFrame(vectors, FIELDS)
    got = nearest(df.where("id % 20 = 7"), df, 5, pivots=16, block_numbers=800)
    assert {tuple(r) for r in got.collect()} == plain({i: v for i, v in vectors if i % 20 == 7}, vectors, 5)


def test_odd_vectors(spark):
    vectors = [(1, [1, 2]), (2, [3]), (3, None), (4, [1, None]), (5, []), (6, [0, 0, 9])]
    df = spark.createDataFrame(vectors, FIELDS).selectExpr("*", "1 as block", "2 as cell")
    got = {tuple(r) for r in nearest(df, df, 5).collect()}
    usable = [(i, v) for i, v in vectors if i not in (3, 4)]
    assert got == plain(dict(usable), usable, 5)
    nothing = df.where("false")
    assert nearest(df, nothing).count() == nearest(nothing, df).count() == 0
    assert nearest(df.where("id = 1"), df.where("id = 1")).count() == 0
