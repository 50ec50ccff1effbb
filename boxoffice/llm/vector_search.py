"""Exact top-k inner products by Fagin's threshold algorithm.

Candidates are grouped by the signed axis along which they are largest, and of each
group the highest and lowest value of every component is known. A query first
meets a bounded sample of the candidates, whose kth best score its final kth cannot
fall below, and then only those groups that could hold a better one.

Within a group, one list of the vectors per dimension is sorted by that component.
The lists are read from the end that the query's sign favours, all to the same
depth, and every vector met is scored in full. What no list has shown yet cannot
score more than the components at that depth do together; when the kth best score
exceeds this bound, the search ends. Large groups are split into blocks and
their queries into batches, each pair searched in a task of its own.

Components are floor(1024 * x), and scores are exact; one beyond 64 bits is given as
the nearest number that fits. Vectors that are null, or hold a null or a non-finite
component, take no part; missing trailing components count as zero. Rows with the
query's own id are not its candidates. Of repeated query ids the smallest vector is
searched. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxoffice.llm.statistics import share_of
from boxoffice.tables import load

SCALE = 1024
SAMPLE = 2_048
BLOCK, BATCH = 65_536, 8_192  # vectors and queries that meet in one task
LARGEST = 2**63 - 1


def scaled(vector: Column) -> Column:
    """Whole components (as doubles, which hold them exactly), or null for a vector that takes no part."""
    sound = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))

    @F.arrow_udf("array<double>")
    def floors(vectors: pa.Array) -> pa.Array:
        lists = vectors.cast(pa.list_(pa.float64()))
        values = np.floor(lists.flatten().to_numpy(zero_copy_only=False) * SCALE)
        offsets = np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy())])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))

    return F.when(sound, floors(vector))


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows of doubles, filled up with zeros."""
    lengths, values = vectors.value_lengths().to_numpy(), vectors.flatten().to_numpy()
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = values
    return out


def signed_axes(vectors: np.ndarray) -> np.ndarray:
    """Twice the place of each vector's largest component, plus one if that is negative."""
    place = np.abs(vectors).argmax(axis=1)
    return 2 * place + (vectors[np.arange(len(vectors)), place] < 0)


def in_type(values: np.ndarray, largest: float) -> np.ndarray:
    """Whole numbers in the fastest type that keeps sums up to ``largest`` exact."""
    if largest < 2**53:
        return values
    return values.astype(np.int64) if largest < 2**63 else np.vectorize(int, otypes=[object])(values)


def kth_best(scores: np.ndarray, k: int):
    return (np.sort(scores) if scores.dtype == object else np.partition(scores, len(scores) - k))[len(scores) - k]


def top_of_block(
    ids: np.ndarray, vectors: np.ndarray, order: np.ndarray, query_id: int, query: np.ndarray, k: int, floor: float = -np.inf
) -> tuple[np.ndarray, np.ndarray]:
    """``(ids, scores)`` of the block's k best vectors for one query, ties to smaller ids.

    Scores below ``floor`` are of no interest and may be left out.
    """
    n = len(ids)
    up, down = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
    scores, seen = np.zeros(n, vectors.dtype), ids == query_id
    own, depth, step = seen.copy(), 0, 4 * k
    while not seen.all():
        end = min(depth + step, n) if len(up) + len(down) else n
        met = np.zeros(n, bool)
        if end == n:
            met[:] = True
        else:
            met[order[n - end : n - depth, up].ravel()] = True
            met[order[depth:end, down].ravel()] = True
        new = np.flatnonzero(met & ~seen)
        scores[new] = vectors[new] @ query
        seen[new] = True
        depth, step = end, 2 * step
        if depth < n:
            known = scores[seen & ~own]
            bound = vectors[order[n - depth, up], up] @ query[up] + vectors[order[depth - 1, down], down] @ query[down]
            if floor > bound or len(known) >= k and kth_best(known, k) > bound:
                break
    rows = np.flatnonzero(seen & ~own & (scores >= floor).astype(bool))
    if len(rows) > k:
        rows = rows[(scores[rows] >= kth_best(scores[rows], k)).astype(bool)]
    rows = rows[np.lexsort([ids[rows], -scores[rows]])][:k]
    return ids[rows], scores[rows]


def _search(k: int, width: int):
    """Searches one block for all queries of one batch."""

    def search(found: pa.Table, asked: pa.Table) -> pa.Table:
        all_ids, vectors = found["vec_id"].to_numpy(), matrix(found["vector"].combine_chunks(), width)
        sizes, parts, out = np.abs(vectors).max(axis=1, initial=0), [], []
        for rows in (sizes < 2**20, sizes >= 2**20):  # few large vectors must not slow down the others
            if rows.any():
                order = np.argsort(vectors[rows], axis=0, kind="stable").astype(np.int32)
                parts.append((all_ids[rows], vectors[rows], order, sizes[rows].max(), {}))
        queries = matrix(asked["vector"].combine_chunks(), width)
        for query_id, query, floor in zip(asked["query_id"].to_pylist(), queries, asked["floor"].to_pylist()):
            for ids, rows, order, largest, by_type in parts:
                most = float(largest) * float(np.abs(query).max()) * width
                typed = in_type(query, most)
                if typed.dtype not in by_type:
                    by_type[typed.dtype] = in_type(rows, most)
                best, scores = top_of_block(ids, by_type[typed.dtype], order, query_id, typed, k, floor)
                kept = [max(-LARGEST, min(int(s), LARGEST)) for s in scores]
                out.append((np.full(len(best), query_id), best, np.array(kept, np.int64)))
        columns = [np.concatenate(c).astype(np.int64) for c in zip(*out)] or [np.zeros(0, np.int64)] * 3
        return pa.table(columns, ["query_id", "vec_id", "score"])

    return search


def extents(candidates: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """By signed axis: the number of vectors, and the highest and lowest value of each component."""

    def of_part(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, high = np.zeros(2 * width, np.int64), np.full((2 * width, width), -np.inf)
        low = -high
        for batch in batches:
            vectors = matrix(batch["vector"], width)
            axes = signed_axes(vectors)
            counts += np.bincount(axes, minlength=2 * width)
            np.maximum.at(high, axes, vectors)
            np.minimum.at(low, axes, vectors)
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(used.astype(np.int32)), pa.array(counts[used]), pa.array(list(high[used]), pa.list_(pa.float64())),
                               pa.array(list(low[used]), pa.list_(pa.float64()))], ["axis", "n", "high", "low"])

    parts = candidates.select("vector").mapInArrow(of_part, "axis int, n bigint, high array<double>, low array<double>")
    places = parts.select("axis", "n", F.posexplode(F.arrays_zip("high", "low"))).groupBy("axis", "pos").agg(
        F.sum("n").alias("n"), F.max("col.high").alias("high"), F.min("col.low").alias("low"))
    counts, high, low = np.zeros(2 * width, np.int64), np.zeros((2 * width, width)), np.zeros((2 * width, width))
    for r in places.collect():  # as many rows as a vector has pairs of components, at most
        counts[r["axis"]] = r["n"]
        high[r["axis"], r["pos"]], low[r["axis"], r["pos"]] = r["high"], r["low"]
    return counts, high, low


def worth_searching(queries: DataFrame, sample: pa.Table, limits: tuple, k: int, width: int) -> DataFrame:
    """``(query_id, vector, floor, axis)``: for each query, the groups that may hold one of its k best.

    ``floor`` is the score that the sample shows to be reached k times.
    """
    counts, high, low = limits
    ids, known = sample["vec_id"].to_numpy(), matrix(sample["vector"].combine_chunks(), width)
    largest = max(np.abs(high).max(initial=0), np.abs(low).max(initial=0))

    def look(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted, rows, axes, floors = matrix(batch["vector"], width), [], [], []
            for row, (query_id, query) in enumerate(zip(batch["vec_id"].to_pylist(), wanted)):
                rounding = 1e-15 * width**2 * largest * np.abs(query).max()
                scores = (known @ query)[ids != query_id]
                floor = kth_best(scores, k) - rounding if len(scores) >= k else -np.inf
                most = np.maximum(high * query, low * query).sum(axis=1) + rounding
                worth = np.flatnonzero((most >= floor) & (counts > 0))
                rows.append(np.full(len(worth), row))
                axes.append(worth)
                floors.append(np.full(len(worth), floor))
            picked = batch.take(pa.array(np.concatenate(rows))) if rows else batch
            axes, floors = (np.concatenate(c) if c else np.zeros(0) for c in (axes, floors))
            yield pa.record_batch([picked["vec_id"], picked["vector"], pa.array(floors), pa.array(axes.astype(np.int32))],
                                  ["query_id", "vector", "floor", "axis"])

    return queries.select("vec_id", "vector").mapInArrow(look, "query_id bigint, vector array<double>, floor double, axis int")


def top_k(candidates: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``(query_id, rank, vec_id, score)``; both inputs are ``(vec_id, vector)`` with whole components."""
    shape = candidates.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    width = max(shape["width"] or 1, queries.agg(F.max(F.size("vector"))).first()[0] or 1)
    drawn = candidates.where(share_of(F.col("vec_id"), 13) < SAMPLE / max(shape["n"], 1)).select("vec_id", "vector")
    limits = extents(candidates, width)
    asked = worth_searching(queries, drawn.limit(2 * SAMPLE).toArrow(), limits, k, width)
    loads = {r["axis"]: r["n"] for r in asked.groupBy("axis").agg(F.count("*").alias("n")).collect()}
    splits = F.broadcast(candidates.sparkSession.createDataFrame(  # a row for each signed axis
        [(axis, -(-int(limits[0][axis]) // BLOCK), -(-n // BATCH)) for axis, n in loads.items()], "axis int, blocks int, batches int"))

    @F.arrow_udf("int")
    def axis_of(vectors: pa.Array) -> pa.Array:
        return pa.array(signed_axes(matrix(vectors, width)), pa.int32())

    # dealt by hashes of the ids, so a task that runs again gets the same rows
    part = lambda key, count: F.pmod(F.xxhash64(key), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    left = candidates.select("vec_id", "vector", axis_of("vector").alias("axis")).join(splits, "axis").select(
        "vec_id", "vector", "axis", part("vec_id", "blocks").alias("block"), every("batches").alias("batch"))
    right = asked.join(splits, "axis").select(
        "query_id", "vector", "floor", "axis", every("blocks").alias("block"), part("query_id", "batches").alias("batch"))
    cell = ["axis", "block", "batch"]
    found = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(
        _search(k, width), "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best partners of every hundredth vector among all others."""
    vectors = load(spark, data_dir, "embeddings").select("vec_id", scaled(F.col("embedding")).alias("vector"))
    vectors = vectors.where(F.col("vector").isNotNull() & F.col("vec_id").isNotNull())
    queries = vectors.where(F.col("vec_id") % 100 == 0).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    return top_k(vectors, queries)
