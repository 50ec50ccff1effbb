"""Nearest neighbours against brute force."""

from __future__ import annotations

import numpy as np

from boxoffice.llm import cross_polytope


def frame(spark, rows):
    return spark.createDataFrame([(i, v, 0, 1) for i, v in rows], "vec_id long, vector array<float>, bucket int, rank int")


def brute_force(rows, queries, k):
    """``query id: [(id, cosine)]``, the best first."""
    ids = np.array([i for i, _ in rows])
    vectors = np.float32([v for _, v in rows]).astype(float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    best = {}
    for q in queries:
        likeness = (vectors * vectors[ids == q][0]).sum(axis=1).round(12)
        order = [n for n in np.lexsort([ids, -likeness]) if ids[n] != q][:k]
        best[q] = [(int(ids[n]), likeness[n]) for n in order]
    return best


def searched(spark, rows, queries, k=5):
    vectors = frame(spark, rows)
    found = {}
    for r in cross_polytope.nearest(vectors, vectors.where(vectors.vec_id.isin(queries)), k).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(found[r["query_id"]])
    return found


def test_finds_nine_of_ten_true_neighbours_of_unstructured_vectors(spark):
    drawn = np.random.default_rng(1).normal(size=(3_000, 64))
    rows, queries = [(i, v.tolist()) for i, v in enumerate(drawn)], list(range(0, 3_000, 30))
    found, true = searched(spark, rows, queries), brute_force(rows, queries, 5)
    assert {len(v) for v in found.values()} == {5} and len(found) == len(queries)
    hits = sum(len({i for i, _ in found[q]} & {i for i, _ in true[q]}) for q in queries)
    assert hits >= 0.9 * 5 * len(queries)


def test_copies_and_small_tables_are_ranked_exactly(spark):
    drawn = np.random.default_rng(2).normal(size=(4, 6)).tolist()
    rows = [(i, drawn[0]) for i in range(40, 0, -1)] + [(50, drawn[1]), (51, drawn[2]), (52, [-x for x in drawn[0]])]
    found, true = searched(spark, rows, [3, 50, 52]), brute_force(rows, [3, 50, 52], 5)
    assert found[3] == [(i, found[3][0][1]) for i in (1, 2, 4, 5, 6)]
    assert [i for i, _ in found[52]][0] in (50, 51)
    for q in (50, 52):
        assert [i for i, _ in found[q]] == [i for i, _ in true[q]]
        assert np.allclose([s for _, s in found[q]], [s for _, s in true[q]], atol=1e-12)


def test_every_query_gets_as_many_as_there_are(spark):
    rows = [(i, v) for i, v in enumerate(np.eye(4).tolist())]
    assert {q: len(v) for q, v in searched(spark, rows, [0, 2]).items()} == {0: 3, 2: 3}
    lonely = [(0, [-1.0, 0.0, 0.0, 0.0])] + [(i, [1.0, i / 1000, 0.0, 0.0]) for i in range(1, 200)]
    assert len(searched(spark, lonely, [0])[0]) == 5


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 1.0]), (1, [3e38, 3e38]), (2, None), (3, [None, 1.0]), (4, [nan, 1.0]), (5, [inf, 0.0]), (6, [0.0, 0.0]),
            (7, []), (8, [2.0]), (9, [1.0, 1.0, 1.0]), (None, [1.0, 1.0]), (10, [1e-40, 1e-40]), (0, [1.0, 1.0])]
    found = searched(spark, rows, [0, 2, 6])
    assert list(found) == [0] and sorted(i for i, _ in found[0]) == [1, 8, 9, 10]
    assert [i for i, _ in found[0]][2:] == [9, 8]
    assert searched(spark, rows[2:3], [2]) == {} and searched(spark, [], [1]) == {}
    assert searched(spark, rows[:1], [0]) == {}
