"""Clusters of vectors around moving centroids, in whole numbers throughout.

Vectors and centroids are compared by their Walsh-Hadamard transforms, whose
squared distance is the plain one times the number of components. For every
vector the differences are added up from coarse to fine coefficients. A centroid
whose sum so far exceeds the whole distance of the one that led after the
first few is strictly worse and drops out; those that stay go through all
coefficients.

A round is one pass over the table without a shuffle: each task sums up its
vectors by cluster, and only these sums travel. A vector takes part if it has
exactly 64 components, none of them null or not finite. Repeated rows count
as often as they occur, and a null ``vec_id`` never gives a first centroid. An
empty table gives no rows. Distances beyond 64 bits are given as the largest
number that fits; scaled components beyond plus or minus 2**90 count as that.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice.llm.hadamard import coarse_to_fine, walsh_hadamard
from boxoffice.tables import load

WIDTH = 64
SCALE = 64
FARTHEST, LARGEST = 2.0**90, 2**63 - 1
PLAIN = 2**20  # components up to this size keep all sums within 64 bits
STEPS = (4, 16, WIDTH)  # coefficients compared by the end of each step
ROWS_AT_ONCE = 2_048
ORDER = coarse_to_fine(WIDTH)


def takes_part(vector: Column) -> Column:
    """Whether a vector has all its components, each a finite number."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce((F.size(vector) == WIDTH) & finite, F.lit(False))


def whole_numbers(vectors: pa.Array) -> np.ndarray:
    """``floor(64 * x)`` of every component; Python integers where 64 bits might not do."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, WIDTH)
    values = np.clip(np.floor(values * SCALE), -FARTHEST, FARTHEST)
    if np.abs(values).max(initial=0) <= PLAIN:
        return values.astype(np.int64)
    return np.array([[int(x) for x in row] for row in values], object)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the centroid nearest to each vector; ties to the smaller number."""
    points, centres = walsh_hadamard(vectors)[:, ORDER], walsh_hadamard(centroids)[:, ORDER]
    every = np.arange(len(points))
    sums = np.zeros((len(points), len(centres)), np.result_type(points, centres))
    left, done, bound = np.ones(sums.shape, bool), 0, None
    for end in STEPS:
        rows, numbers = np.nonzero(left)
        gaps = points[rows, done:end] - centres[numbers, done:end]
        sums[rows, numbers] += (gaps * gaps).sum(axis=1)
        if bound is None:
            leader = sums.argmin(axis=1)
            gaps = points[:, end:] - centres[leader, end:]
            bound = sums[every, leader] + (gaps * gaps).sum(axis=1)
        left &= (sums <= bound[:, None]).astype(bool)
        done = end
    best = np.where(left, sums, sums.max(initial=0) + 1).argmin(axis=1)
    return best, sums[every, best] // WIDTH


def assigned(vectors: pa.Array, centroids: list[list[int]]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Vectors in whole numbers, their clusters and distances, some rows at a time."""
    plain = max((abs(x) for c in centroids for x in c), default=0) <= PLAIN
    centres = np.array(centroids, np.int64 if plain else object).reshape(-1, WIDTH)
    for start in range(0, len(vectors), ROWS_AT_ONCE):
        points = whole_numbers(vectors.slice(start, ROWS_AT_ONCE))
        yield points, *nearest(points, centres)


def cluster_sums(vectors: DataFrame, centroids: list[list[int]]) -> dict[int, list[int]]:
    """Per non-empty cluster: the sum of each component, the number of vectors, and the sum of distances."""
    kind = pa.list_(pa.decimal128(38, 0))

    def sum_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), WIDTH + 2), object)
        for batch in batches:
            for points, clusters, distances in assigned(batch["vector"], centroids):
                for c in np.unique(clusters):
                    own = clusters == c
                    capped = sum(min(int(d), LARGEST) for d in distances[own])
                    sums[c] += np.array([*points[own].sum(axis=0).tolist(), int(own.sum()), capped], object)
        found = [c for c in range(len(centroids)) if sums[c][WIDTH]]
        yield pa.record_batch([pa.array(found, pa.int32()), pa.array([list(sums[c]) for c in found], kind)], ["cluster", "sums"])

    parts = vectors.select("vector").mapInArrow(sum_up, "cluster int, sums array<decimal(38,0)>")
    totals = parts.select("cluster", F.posexplode("sums")).groupBy("cluster", "pos").agg(F.sum("col").alias("total"))
    found: dict[int, list[int]] = {}
    for row in totals.collect():  # as many rows as centroids have components
        found.setdefault(row["cluster"], [0] * (WIDTH + 2))[row["pos"]] = int(row["total"])
    return found


def first_centroids(vectors: DataFrame, count: int) -> list[list[int]]:
    """The vectors with the smallest hashes of their ids, in that order."""
    order = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.where("vec_id is not null").orderBy(order, "vector").limit(count).select("vector").toArrow()
    return [[int(x) for x in row] for row in whole_numbers(rows["vector"].combine_chunks())]


def cluster(vectors: DataFrame, count: int = 16, rounds: int = 3) -> DataFrame:
    """``(vec_id, vector)`` rows by ``cluster``, with distances, their sums and a digest of the centroid."""
    vectors = vectors.select("vec_id", "vector").where(takes_part(F.col("vector")))
    centroids = first_centroids(vectors, count)
    for _ in range(rounds):
        for number, sums in cluster_sums(vectors, centroids).items():
            centroids[number] = [total // sums[WIDTH] for total in sums[:WIDTH]]
    inertia = {number: sums[WIDTH + 1] for number, sums in cluster_sums(vectors, centroids).items()}
    facts = [(number, min(own, LARGEST), min(sum(inertia.values()), LARGEST),
              sha256(",".join(map(str, centroids[number])).encode()).hexdigest()) for number, own in inertia.items()]
    about = vectors.sparkSession.createDataFrame(
        facts, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")

    @F.arrow_udf("struct<cluster:int,distance:bigint>")
    def place(found: pa.Array) -> pa.Array:
        parts = [(c, [min(int(x), LARGEST) for x in d]) for _, c, d in assigned(found, centroids)]
        columns = [pa.array(np.concatenate([c for c, _ in parts] or [[]]), pa.int32()),
                   pa.array([x for _, d in parts for x in d], pa.int64())]
        return pa.StructArray.from_arrays(columns, ["cluster", "distance"])

    placed = vectors.select("vec_id", place("vector").alias("p")).select("vec_id", "p.cluster", "p.distance")
    return placed.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", *about.columns[1:])  # a row per centroid


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every complete vector among sixteen."""
    return cluster(load(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector")))
