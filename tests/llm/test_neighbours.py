"""Nearest vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerlens.llm.nearest_neighbours import nearest_vectors

VECTORS = "vec_id bigint, embedding array<float>, score string, cell int"


def _search(spark, rows, k=20):
    vectors = spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], "x", 1) for i, v in rows], VECTORS)
    found: dict[int, list] = {}
    for r in nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), k).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(found[r["query_id"]])
    return found


@pytest.mark.parametrize("kind", ["clusters", "no clusters", "different lengths"])
def test_most_neighbours_are_found(spark, kind):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 24))
    if kind == "clusters":
        vectors = rng.normal(size=(30, 24))[rng.integers(0, 30, 3000)] + 0.2 * vectors
    if kind == "different lengths":
        vectors *= rng.uniform(0.2, 3, size=(3000, 1))
    vectors = vectors.astype(np.float32)
    found = _search(spark, enumerate(vectors.tolist()))
    exact, hits = vectors.astype(float), 0
    for q in range(0, 3000, 20):
        scores = exact @ exact[q]
        scores[q] = -np.inf
        assert [s for _, s in found[q]] == pytest.approx([scores[i] for i, _ in found[q]])
        hits += len({i for i, _ in found[q]} & set(np.argsort(-scores)[:20].tolist()))
    assert hits >= 0.9 * 20 * 150


def test_copies_ties_and_unusable_vectors(spark):
    odd = [(100, None), (101, [0, 0]), (102, [None, 1]), (103, [float("nan"), 1]), (104, [float("inf"), 1]), (105, [1]), (None, [5, 5])]
    rows = [(i, [1, 0]) for i in range(60)] + [(i, [0, 1]) for i in range(60, 65)] + odd + [(3, [1, 0])]
    found = _search(spark, rows, k=4)
    assert found == {
        0: [(i, 1.0) for i in (1, 2, 3, 4)],
        20: [(i, 1.0) for i in (0, 1, 2, 3)],
        40: [(i, 1.0) for i in (0, 1, 2, 3)],
        60: [(i, 1.0) for i in (61, 62, 63, 64)],
    }


def test_small_and_empty_tables(spark):
    assert _search(spark, []) == {}
    assert _search(spark, [(0, None)]) == {}
    assert _search(spark, [(0, [1, 2])]) == {}
    assert _search(spark, [(0, [1, 2]), (1, [3, -1]), (2, [0, 1])]) == {0: [(2, 2.0), (1, 1.0)]}
