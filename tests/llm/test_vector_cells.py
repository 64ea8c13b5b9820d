"""The vector search over cells: whole results when cells are cut, and far cells left out."""

import numpy as np
import pandas as pd

from tabgrade.llm import nearest


def _clusters():
    """Six tight clusters, one of them with half of all vectors, and some equal vectors."""
    rng = np.random.default_rng(5)
    centres = rng.integers(-900, 900, (6, 8))
    which = np.where(rng.random(600) < 0.5, 0, rng.integers(0, 6, 600))
    vectors = centres[which] + rng.integers(-12, 13, (600, 8))
    vectors[:15] = vectors[0]
    return vectors


def test_equals_brute_force_when_cells_are_cut(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_VALUES", 8 * 50)
    vectors = _clusters()
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<bigint>")
    got = nearest.top_k(rows, rows.where("vec_id % 5 = 0"), k=7, pivots=6).collect()
    want = set()
    for q in range(0, 600, 5):
        best = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:7]
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_large_components_and_fewer_vectors_than_k(spark):
    big = 3_000_000_000
    rows = spark.createDataFrame([(1, [big, 1]), (2, [big, 2]), (3, [-big]), (4, [])], "vec_id long, vector array<bigint>")
    got = nearest.top_k(rows.where("vec_id > 1"), rows.where("vec_id = 3"), k=5).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(3, 1, 4, 0), (3, 2, 2, -big * big)]


def test_far_cells_are_left_out():
    vectors = pd.Series([[100, 0], [99, 1], [0, 100], [1, 99]])
    pivots = nearest.Pivots(np.array([[100.0, 0.0], [0.0, 100.0]]), 10000.0, 10000.0)
    distances = pivots.distances(pivots.matrix(vectors), False)
    least = np.stack([distances[:, :2].min(1), distances[:, 2:].min(1)])
    most = np.stack([distances[:, :2].max(1), distances[:, 2:].max(1)])
    asked = pd.DataFrame({"vec_id": [1, 2], "vector": [[100, 0], [100, 0]], "cell": [0, 0], "floor": [9900, 50]})
    got = next(nearest._reach(pivots, least, most)(iter([asked])))
    assert got["cells"].tolist() == [[], [1]]
