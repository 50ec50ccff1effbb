"""Clusters against plain arithmetic on Python integers."""

from __future__ import annotations

import math
from hashlib import sha256

import numpy as np
import pytest

from boxoffice.llm import centroid_clusters
from boxoffice.llm.hadamard import coarse_to_fine, walsh_hadamard


def plain_clusters(rows, count, rounds):
    """The same clusters by comparing every vector with every centroid."""
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted((sha256(b"1:%d" % i).hexdigest(), v) for i, v in kept if i is not None)[:count]
    centroids = [v for _, v in first]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        members = {}
        for _, v in kept:
            members.setdefault(near(v)[1], []).append(v)
        for n, own in members.items():
            centroids[n] = [sum(column) // len(own) for column in zip(*own)]
    placed = [(i, *near(v)[::-1]) for i, v in kept]
    inertia = {n: sum(d for _, m, d in placed if m == n) for n in range(len(centroids))}
    digest = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return [(i, n, min(d, 2**63 - 1), inertia[n], sum(inertia.values()), digest[n]) for i, n, d in placed]


def assert_same(spark, rows, count=16, rounds=3):
    vectors = spark.createDataFrame(
        [(i, v, 1, "x") for i, v in rows], "vec_id long, vector array<float>, cluster int, inertia string")
    found = centroid_clusters.cluster(vectors, count, rounds).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, plain_clusters(rows, count, rounds)))


def as_rows(numbers, start=0):
    return [(i, [float(x) for x in v]) for i, v in enumerate(np.float32(numbers), start)]


def test_equals_comparing_all_centroids(spark):
    drawn = np.random.default_rng(3)
    middles = drawn.normal(size=(12, 64))
    rows = as_rows(middles[drawn.integers(0, 12, 400)] + drawn.normal(size=(400, 64)) / 4)
    assert_same(spark, rows)


def test_odd_rows(spark):
    drawn = np.random.default_rng(4)
    nan, inf = float("nan"), float("inf")
    rows = as_rows(drawn.normal(size=(30, 64)))
    rows += [rows[3], rows[3], (900, rows[3][1]), (None, rows[5][1]), (901, None), (902, []), (903, [1.0] * 63), (904, [1.0] * 65),
             (905, [None] + [1.0] * 63), (906, [nan] + [1.0] * 63), (907, [-inf] + [1.0] * 63), (908, [0.0] * 64)]
    assert_same(spark, rows)
    assert_same(spark, rows[:5])  # fewer vectors than centroids
    assert_same(spark, rows, count=2, rounds=0)
    assert_same(spark, [])


def test_components_beyond_plain_integers(spark):
    drawn = np.random.default_rng(5)
    assert_same(spark, as_rows(drawn.normal(size=(40, 64)) * 200_000), count=5)
    assert_same(spark, as_rows(drawn.normal(size=(10, 64))) + [(50, [2e5] + [0.0] * 63)], count=4)


def test_larger_components_than_any_distance_still_give_a_row_each(spark):
    vectors = spark.createDataFrame([(1, [3e38] * 64), (2, [-3e38] * 64), (3, [0.0] * 64)], "vec_id long, vector array<float>")
    found = centroid_clusters.cluster(vectors, count=2).collect()
    assert len(found) == 3 and all(0 <= r["distance"] <= 2**63 - 1 for r in found)


@pytest.mark.parametrize("width", [1, 2, 8, 64])
def test_the_transform_keeps_distances(width):
    a, b = np.random.default_rng(width).integers(-99, 99, (2, 5, width))
    gaps = walsh_hadamard(a) - walsh_hadamard(b)
    assert ((gaps**2).sum(1) == width * ((a - b) ** 2).sum(1)).all()
    assert sorted(coarse_to_fine(width)) == list(range(width))
