"""Nearest vectors against all distances."""

from __future__ import annotations

import numpy as np
import pytest

from tablecraft.llm import nearest_vectors as nv

SCHEMA = "vec_id long, embedding array<float>, cell long, score string"


def clustered(n: int, width: int = 24) -> np.ndarray:
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(n // 40, width))
    return (centres[draw.integers(0, len(centres), n)] + 0.2 * draw.normal(size=(n, width))).astype(np.float32)


def neighbours(df) -> dict:
    found = {}
    for r in df.orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    return found


def test_recall_over_many_cells(spark, monkeypatch):
    monkeypatch.setattr(nv, "BLOCK", 64)
    vectors = clustered(3000)
    vectors[500:900] = vectors[7]  # more like vectors than a block holds
    df = spark.createDataFrame([(i, v.tolist(), 0, "") for i, v in enumerate(vectors)], SCHEMA).repartition(4)
    found = neighbours(nv.nearest_vectors(df, df.where("vec_id % 50 = 0")))
    exact, hits = vectors.astype(np.float64), 0
    assert sorted(found) == list(range(0, 3000, 50))
    for query, rows in found.items():
        distance = np.sqrt(np.square(exact - exact[query]).sum(axis=1))
        distance[query] = np.inf
        order = np.lexsort((np.arange(3000), distance))[:10]
        hits += len({i for _, i, _ in rows} & set(order))
        assert [r for r, _, _ in rows] == list(range(1, 11))
        assert [s for _, _, s in rows] == pytest.approx([distance[i] for _, i, _ in rows], abs=1e-12)
        assert [(s, i) for _, i, s in rows] == sorted((s, i) for _, i, s in rows)
    assert hits >= 0.9 * 10 * len(found)


def test_the_tree_deals_every_point_into_the_box_it_lies_in():
    vectors = clustered(2000).astype(np.float64)
    tree = nv.fit_tree(vectors[:500], 4)
    cells = tree.cells(vectors)
    assert set(cells) == set(range(16))
    assert (tree.squared_distances(vectors)[np.arange(2000), cells] == 0).all()


def test_rows_that_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 0.0]), (3, None), (4, [nan, 1.0]), (5, [1.0, None]), (6, [inf, 1.0]),
            (7, []), (8, [1.0]), (None, [1.0, 1.0]), (9, [4.0, 4.0]), (0, [1.0, 0.0])]
    df = spark.createDataFrame([(*r, 0, "") for r in rows], SCHEMA)
    assert neighbours(nv.nearest_vectors(df, df)) == {
        0: [(1, 1, 0.0), (2, 9, 5.0)], 1: [(1, 0, 0.0), (2, 0, 0.0), (3, 9, 5.0)], 9: [(1, 0, 5.0), (2, 0, 5.0), (3, 1, 5.0)]}
    assert nv.nearest_vectors(df, df.limit(0)).count() == nv.nearest_vectors(df.limit(0), df.limit(0)).count() == 0
